"""Store ratings, and set each run's review status from its latest score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, when

from orrery.functions import rules
from orrery.functions.clock import DEFAULT_NOW
from orrery.functions.text import message
from orrery.model import (
    RATINGS,
    REQUESTS,
    REVIEW_STORE_TABLES,
    REVIEWED_RUNS,
    RUN,
    Field,
    Table,
    as_nullable,
)
from orrery.operators.changes import update_where
from orrery.operators.constraints import conform_to_schema
from orrery.operators.files import rewrite_touched
from orrery.operators.lookup import Lookup
from orrery.operators.ordering import add_row_numbers
from orrery.plans.ids import last_id
from orrery.plans.receipts import REASON, read_receipts_since, get_unprocessed_records
from orrery.sources.store import (
    Transaction,
    Properties,
    Store,
    open_store,
    standalone_table_path,
    create_scratch_store,
)
from orrery.sources.tables import read_validated_input

RATING_REQUEST = "AVALIAR"

RATING_QUARANTINE = Table(
    "rating_quarantine", (*REQUESTS.fields, REASON), key=REQUESTS.key
)
RATING_RECEIPTS = Table(
    "rating_receipts",
    (
        Field("id_pedido", "bigint"),
        REASON,
        *as_nullable(Field(RUN, "bigint"), Field("id_avaliacao", "bigint")),
    ),
    key=REQUESTS.key,
)


def rating_rejection_reason(in_review: Column, needs_score: bool) -> Column:
    """Return the first constraint that a rating violates, or null if it is valid."""
    required_columns = (
        {RUN, "avaliador", "nota_interesse"} if needs_score else {RUN, "avaliador"}
    )
    return rules.first_match(
        [
            *rules.field_violation_conditions(
                field for field in RATINGS.fields if field.name in required_columns
            ),
            (rules.OUT_OF_RANGE, rules.violates_any_check(RATINGS)),
            (rules.NO_PARENT, ~in_review),
        ]
    )


def validate_rating_requests(
    requests: DataFrame, reviewed: DataFrame, needs_score: bool
) -> DataFrame:
    """Add each request's :func:`rating_rejection_reason` as ``reason``."""
    reason = rating_rejection_reason(col("reviewed").isNotNull(), needs_score)
    reviewed_keys = reviewed.select(RUN, lit(True).alias("reviewed"))
    return requests.join(reviewed_keys, RUN, "left").select(
        *requests.columns, reason.alias("reason")
    )


def _with_new_status(
    reviewed: DataFrame, validated: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Update each reviewed run with the ``new_status`` of its highest-id accepted request.

    Stored receipts have no status, so if one has the highest id the run's status is unchanged.
    """
    latest_status = (
        validated.unionByName(receipts, allowMissingColumns=True)
        .filter(col("reason").isNull())
        .groupBy(RUN)
        .agg(max_by("new_status", "id_pedido").alias("new_status"))
    )
    new_status = col("new_status")
    return update_where(
        reviewed.join(latest_status, RUN, "left"),
        new_status.isNotNull(),
        {"status_avaliacao": new_status},
    )


def apply_ratings(
    requests: DataFrame,
    review_store: str,
    now: datetime,
    two_way: bool = False,
    marks: Properties | None = None,
) -> DataFrame:
    """Apply the rating requests in ``requests`` in a single transaction.

    The request with the highest id sets a run's status, even if a lower id arrives later. The
    two-way variant accepts a null score and never dismisses a run. Returns the newly processed
    requests, each with its rating id and reply, or with its rejection reason.
    Only the header files that contain a rated run are rewritten.
    """
    store = open_store(requests.sparkSession, review_store)
    reviewed = store.read(REVIEWED_RUNS)
    requests = conform_to_schema(requests, REQUESTS).filter(
        col("operacao") == RATING_REQUEST
    )
    receipts = read_receipts_since(store, RATING_RECEIPTS, requests)
    validated = validate_rating_requests(
        get_unprocessed_records(requests, receipts, "id_pedido"), reviewed, not two_way
    )

    # Sort rejected requests last so that they do not consume ids.
    is_accepted = col("reason").isNull()
    next_id = last_id(store, RATINGS) + 1
    status_for_score = rules.two_way_rating_status if two_way else rules.rating_status
    validated = add_row_numbers(
        validated, [~is_accepted, "id_pedido"], "id_avaliacao", next_id
    ).withColumns(
        {
            "id_avaliacao": when(is_accepted, col("id_avaliacao")),
            "new_status": when(is_accepted, status_for_score(col("nota_interesse"))),
        }
    )

    change = Transaction(store, marks, now=now)
    rated_runs = Lookup(validated.filter(is_accepted).select(RUN).distinct(), [RUN])
    rewrite_touched(
        change,
        REVIEWED_RUNS,
        rated_runs,
        lambda runs: _with_new_status(runs, validated, receipts),
    )
    change.append(
        RATINGS, conform_to_schema(validated.filter(is_accepted), RATINGS, now)
    )
    change.append(RATING_QUARANTINE, validated.filter(~is_accepted))
    change.append(RATING_RECEIPTS, validated).publish()
    # Raters expect this exact text. Rejected requests have a null status, so their reply is null.
    status = col("new_status")
    reply = message("Simulação ", col(RUN), " avaliada com sucesso. Status: ", status)
    return validated.select(
        "id_pedido", RUN, "id_avaliacao", "reason", reply.alias("resultado")
    )


def rate_delivery(
    spark: SparkSession,
    requests: str,
    review_store: str,
    now: datetime,
    two_way: bool = False,
    marks: Properties | None = None,
) -> DataFrame:
    """Apply a folder of rating requests to the review store and return the responses."""
    incoming = read_validated_input(spark, requests, REQUESTS)
    return apply_ratings(incoming, review_store, now, two_way, marks)


def _dry_run(
    spark: SparkSession, folder: str, two_way: bool
) -> tuple[DataFrame, Store]:
    root = create_scratch_store(spark, folder, REVIEW_STORE_TABLES)
    responses = rate_delivery(
        spark, standalone_table_path(folder, REQUESTS), root, DEFAULT_NOW, two_way
    )
    return responses, open_store(spark, root)


def rating_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the rating requests and return the response to each."""
    return _dry_run(spark, folder, two_way=False)[0]


def rate_simulations(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the rating requests and return each reviewed run's status and rating statistics."""
    responses, store = _dry_run(spark, folder, two_way=False)
    new_rating_counts = responses.groupBy(RUN).agg(
        count("id_avaliacao").alias("new_ratings")
    )
    rating_stats = (
        store.read(RATINGS)
        .groupBy(RUN)
        .agg(
            count("*").alias("qtd_avaliacoes"),
            F.max("id_avaliacao").alias("last_rating_id"),
        )
    )
    return (
        store.read(REVIEWED_RUNS)
        .select(RUN, "status_avaliacao")
        .join(new_rating_counts, RUN, "left")
        .join(rating_stats, RUN, "left")
        .fillna(0, ["new_ratings", "qtd_avaliacoes"])
    )


def rate_simulations_two_way(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the two-way rating rule and return each reviewed run's status and mean score."""
    _, store = _dry_run(spark, folder, two_way=True)
    rating_stats = (
        store.read(RATINGS)
        .groupBy(RUN)
        .agg(
            count("*").alias("num_avaliacoes"),
            avg("nota_interesse").alias("media_notas"),
        )
    )
    statuses = store.read(REVIEWED_RUNS).select(RUN, "status_avaliacao")
    return statuses.join(rating_stats, RUN, "left").fillna(0, ["num_avaliacoes"])
