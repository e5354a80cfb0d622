"""Resolve run delete and renumber requests (moves) as if sequentially, with bounded work per task.

A move's outcome depends only on earlier moves involving the same run numbers, so the connected
components of the renumbering graph are replayed in parallel. A component too large for one task
is split in half by request id, and the second half starts from the state left by the first. The
halves usually break into small components; only a true dependency chain stays sequential.

A run is identified by its ``origin``, the number it had before the first request.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from orrery.model import RUN, RUNS, get_table_and_descendants
from orrery.operators.graphs import connected_components
from orrery.operators.groups import transform_by_group_size
from orrery.operators.lookup import Lookup
from orrery.operators.ordering import split_into_batches, with_preceding
from orrery.plans.cascades import DELETE_REQUEST, NEW_NUMBER, RENUMBER_REQUEST
from orrery.plans.export_rules import NOT_FOUND
from orrery.sources.folders import checkpointed, written
from orrery.sources.metrics import run_with_row_count
from orrery.sources.store import Store

MOVES_FOR_ONE_TASK = 200_000

DELETED = "DELETED"
RENUMBERED = "RENUMBERED"
REJECTED = "REJECTED"

_BOTH_ENDS = (
    f"inline(array(({RUN} AS number, true AS leave), (new AS number, false AS leave)))"
)
_SUCCEEDED = f"outcome IN ('{DELETED}', '{RENUMBERED}')"
_first_request_id_sql = "min(if({}, id_pedido, NULL))".format
_last_request_id_sql = "max(if({}, id_pedido, NULL))".format


def has_operation(*operations: str) -> Column:
    """Return whether a request has one of the given operation types."""
    return col("operacao").isin(*operations)


def _ends(moves: DataFrame) -> DataFrame:
    """Explode each move into two rows: its source ``number`` (``leave`` is true) and its target."""
    return moves.selectExpr("*", _BOTH_ENDS)


def _with_run_aggregates(
    moves: DataFrame,
    source_aggs: Mapping[str, str],
    target_aggs: Mapping[str, str],
    *input_dfs: DataFrame,
) -> DataFrame:
    """Join SQL aggregates over ``input_dfs`` to each move on its source and target run numbers."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs
    )
    agg_exprs = (
        expr(sql).alias(name) for name, sql in {**source_aggs, **target_aggs}.items()
    )
    aggregates = Lookup(combined.groupBy("number").agg(*agg_exprs), ["number"])
    for join_key, agg_columns in ((RUN, source_aggs), ("new", target_aggs)):
        enriched = aggregates.left_join(
            moves.selectExpr("struct(*) AS move", f"{join_key} AS number")
        )
        moves = enriched.select("move.*", *agg_columns)
    return moves


def _get_candidate_moves(requests: DataFrame, source: Store) -> DataFrame:
    """Return moves with the initial state of their source (``holder``) and target (``new_in_use``).

    Excludes moves that fail against the initial state and that no earlier move could unblock.
    """
    is_renumber = has_operation(RENUMBER_REQUEST) & (col(NEW_NUMBER) != col(RUN))
    moves = requests.where(
        (has_operation(DELETE_REQUEST) | is_renumber) & col(RUN).isNotNull()
    )
    moves = moves.select(
        "id_pedido", RUN, when(is_renumber, col(NEW_NUMBER)).alias("new")
    )
    moves = _with_run_aggregates(
        moves,
        {
            "holder": "max(if(header, number, NULL))",
            "first_arrival": _first_request_id_sql("NOT leave"),
        },
        {
            "new_in_use": "count(header) > 0",
            "first_departure": _first_request_id_sql("leave"),
        },
        _ends(moves),
        *(
            source.read(t).selectExpr(f"{RUN} number", f"{t == RUNS} header")
            for t in get_table_and_descendants(RUNS)
        ),
    )
    return (
        moves.fillna({"new_in_use": False})
        .where("holder IS NOT NULL OR first_arrival < id_pedido")
        .where("NOT new_in_use OR first_departure < id_pedido")
        .drop("first_arrival", "first_departure")
    )


def _drop_superseded_moves(moves: DataFrame) -> DataFrame:
    """Drop moves whose source is already permanently vacant or target permanently occupied."""
    enriched = _with_run_aggregates(
        moves,
        {
            "last_arrival": _last_request_id_sql("NOT leave"),
            "first_try": _first_request_id_sql("leave"),
        },
        {
            "last_departure": _last_request_id_sql("leave"),
            "first_claim": _first_request_id_sql("NOT leave"),
        },
        _ends(moves),
    )
    enriched = checkpointed(enriched)
    # A source number is vacant after a delete, or after a move that is first to a free target.
    vacates_source = (
        "leave AND (new IS NULL OR (NOT new_in_use AND id_pedido = first_claim))"
    )
    # Once a run that has not moved yet requests a target, it is occupied by that run or another.
    occupies_target = "NOT leave AND holder IS NOT NULL AND id_pedido = first_try"
    enriched = _with_run_aggregates(
        enriched,
        {
            "empty_for_good": _first_request_id_sql(
                f"{vacates_source} AND (id_pedido < last_arrival) IS NOT TRUE"
            )
        },
        {
            "taken_for_good": _first_request_id_sql(
                f"{occupies_target} AND (id_pedido < last_departure) IS NOT TRUE"
            )
        },
        _ends(enriched),
    )
    is_superseded = "id_pedido > empty_for_good OR id_pedido > taken_for_good"
    return enriched.where(f"({is_superseded}) IS NOT TRUE").select(moves.columns)


def _replay_groups(moves: DataFrame) -> DataFrame:
    """Replay each ``group`` of moves in request order. A group must not span partitions."""
    id_fields = dict.fromkeys(["id_pedido", RUN, "new", "origin"], pa.int64())
    schema = pa.schema({**id_fields, "outcome": pa.string()})

    def replay_partition(batches):
        group, origin_by_number = None, {}
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["group"] != group:
                    group, origin_by_number = row["group"], {}
                old, new = row[RUN], row["new"]
                row["origin"] = origin = origin_by_number.get(old, row["holder"])
                new_in_use = (
                    origin_by_number[new] is not None
                    if new in origin_by_number
                    else row["new_in_use"]
                )
                if origin is None:
                    row["outcome"] = NOT_FOUND
                elif new is None:
                    row["outcome"], origin_by_number[old] = DELETED, None
                elif new_in_use:
                    row["outcome"] = REJECTED
                else:
                    row["outcome"], origin_by_number[old], origin_by_number[new] = (
                        RENUMBERED,
                        None,
                        origin,
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_moves = moves.sortWithinPartitions("group", "id_pedido")
    return sorted_moves.mapInArrow(replay_partition, from_arrow_schema(schema))


def _with_replayed_state(moves: DataFrame, replayed: DataFrame) -> DataFrame:
    """Update ``holder`` and ``new_in_use`` to reflect the moves already replayed."""
    latest_holder_sql = "max_by(if(leave, NULL, origin), id_pedido)"
    enriched = _with_run_aggregates(
        moves,
        {"handovers": "count(*)", "last_holder": latest_holder_sql},
        {"now_in_use": f"{latest_holder_sql} IS NOT NULL"},
        _ends(replayed.where(_SUCCEEDED)),
    )
    state = {
        "holder": expr("if(handovers > 0, last_holder, holder)"),
        "new_in_use": coalesce("now_in_use", "new_in_use"),
    }
    return enriched.withColumns(state).select(moves.columns)


def _replay_in_batches(moves: DataFrame, size: int, limit: int) -> DataFrame:
    """Replay ``size`` materialized moves in groups of at most ``limit`` rows."""
    if size <= limit:
        return _replay_groups(moves.withColumn("group", lit(0)).coalesce(1))

    def replay_in_halves(large_groups: DataFrame) -> DataFrame:
        earlier, later = split_into_batches(
            large_groups.drop("group"), col("id_pedido"), 2
        )
        replayed = written(
            _replay_in_batches(*run_with_row_count(earlier, written), limit)
        )
        return replayed.unionByName(
            _replay_in_batches(
                *run_with_row_count(_with_replayed_state(later, replayed), written),
                limit,
            )
        )

    components = connected_components(moves.selectExpr(f"{RUN} AS a", "new AS b")).toDF(
        RUN, "group"
    )
    grouped = (
        Lookup(components, [RUN])
        .left_join(moves)
        .withColumn("group", coalesce("group", RUN))
    )
    return transform_by_group_size(
        written(grouped), ["group"], limit, _replay_groups, replay_in_halves
    )


def replay_moves(
    requests: DataFrame, source: Store, limit: int = MOVES_FOR_ONE_TASK
) -> DataFrame:
    """Return the ``outcome`` and ``origin`` of each delete or renumber request that might succeed.

    ``new`` is the target run number, or null for a delete.
    """
    moves, size = run_with_row_count(
        _get_candidate_moves(requests, source), checkpointed
    )
    if size > limit:
        moves, size = run_with_row_count(_drop_superseded_moves(moves), written)
    return _replay_in_batches(moves, size, limit)


def with_origins(
    requests: DataFrame, size: int, replayed: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add the ``origin`` of the run each request refers to, and whether the request ``moved`` it.

    ``size`` is the request count. The origin is null if no run has the number at that time.
    Requests and incoming renumberings are ordered per run number and processed in blocks, so this
    handles skewed numbers with arbitrarily many requests or reassignments.
    """
    successful_moves = Lookup(replayed.where(_SUCCEEDED).drop("outcome"), ["id_pedido"])
    vacate_sql = "if(moved, named_struct('origin', bigint(NULL)), NULL) AS handover"
    reassignments = successful_moves.rows.where("new IS NOT NULL").selectExpr(
        "id_pedido", f"new AS {RUN}", "named_struct('origin', origin) AS handover"
    )
    events = successful_moves.flag(
        requests.where(f"{RUN} IS NOT NULL"), "moved"
    ).selectExpr("*", vacate_sql)
    events = events.unionByName(reassignments, allowMissingColumns=True)
    events = with_preceding(
        events,
        [RUN],
        "id_pedido",
        lasts=["handover"],
        size=size + successful_moves.size,
    )
    origin_sql = (
        "if(preceding_handover IS NULL, holder, preceding_handover.origin) AS origin"
    )
    return (
        events.where("moved IS NOT NULL")
        .join(runs.selectExpr(RUN, f"{RUN} AS holder"), RUN, "left")
        .selectExpr(*requests.columns, origin_sql, "moved")
        .unionByName(requests.where(f"{RUN} IS NULL"), allowMissingColumns=True)
    )
