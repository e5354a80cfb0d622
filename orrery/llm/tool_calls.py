"""Format chat logs as canonical JSON in which every tool call is followed by its result.

An assistant message can contain any number of tool call blocks::

    <tool_call>{"id": "b", "name": "read", "arguments": {"page": {"$result": "a"}}}</tool_call>

``{"$result": "a"}`` references the result of call ``a``, which must therefore come first.
A result is a message with the role ``tool`` and can be logged at any turn::

    {"tool_call_id": "b", "content": ...}
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orrery.llm.batches import BATCH_BYTES, split_batches_by_bytes
from orrery.llm.joins import skew_left_join
from orrery.llm.json_values import (
    to_canonical_json,
    check_schema,
    exceeds_max_depth,
    parse_object,
    find_schema_violations,
)
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table
from orrery.operators.lookup import Lookup
from orrery.operators.ordering import add_row_numbers, with_preceding
from orrery.sources.folders import written

ROLES = ("system", "user", "assistant", "tool")
BYTES_PER_PART = 1 << 22

# Approximate per-message overhead in a transcript, excluding the text.
_MESSAGE_BYTES = 32
_CALL_TAG = "<tool_call>"
_CALL_BLOCK = re.compile(rf"{_CALL_TAG}(.*?)(?:</tool_call>|\Z)", re.DOTALL)

# An event is a call, a result, plain text, or a call's dependency ("need") on a result from an
# earlier turn.
_EVENTS = pa.schema(
    {
        **{name: pa.int64() for name in ("conv_id", "turn", "message", "step")},
        **{name: pa.string() for name in ("kind", "call_id", "json")},
        "faults": pa.list_(pa.string()),
    }
)
_TRANSCRIPTS = pa.schema(
    {
        **{
            name: pa.int64()
            for name in ("conv_id", "part", "n_parts", "n_messages", "n_calls")
        },
        "valid": pa.bool_(),
        "faults": pa.list_(pa.string()),
        "json": pa.string(),
    }
)


def topological_order(dependencies: Sequence[set[int]]) -> tuple[list[int], list[int]]:
    """Sort nodes topologically, breaking ties by lowest index.

    Return the sorted nodes and, separately, the nodes that are in a cycle or depend on one.
    """
    in_degree = [len(node_deps) for node_deps in dependencies]
    dependents = defaultdict(list)
    for node, node_deps in enumerate(dependencies):
        for dependency in node_deps:
            dependents[dependency].append(node)
    ready = [node for node, count in enumerate(in_degree) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order, [node for node, count in enumerate(in_degree) if count]


def _is_reference(value) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def _collect_references(value) -> set[str]:
    if _is_reference(value):
        return {value["$result"]}
    if not isinstance(value, (dict, list)):
        return set()
    children = value.values() if isinstance(value, dict) else value
    return set().union(*map(_collect_references, children))


def _parse_call(block: str) -> dict | None:
    call = parse_object(block) or {}
    arguments = call.get("arguments", {})
    # Many logs store the arguments as a JSON-encoded string.
    arguments = parse_object(arguments) if isinstance(arguments, str) else arguments
    has_id_and_name = isinstance(call.get("id"), str) and isinstance(
        call.get("name"), str
    )
    if has_id_and_name and isinstance(arguments, dict):
        return {"id": call["id"], "name": call["name"], "arguments": arguments}
    return None


def _build_event(
    kind: str, step: int, message: dict | None, call_id=None, faults=()
) -> dict:
    json = to_canonical_json(message) if message else ""
    return {
        "kind": kind,
        "step": step,
        "json": json,
        "call_id": call_id,
        "faults": list(faults),
    }


def _describe_parse_error(kind: str, text: str) -> str:
    return (
        f"{kind} nested too deeply" if exceeds_max_depth(text) else f"malformed {kind}"
    )


def _parse_assistant_events(text: str, tools: Mapping[str, Mapping]) -> Iterator[dict]:
    """Yield a message's plain text at step 0, then its calls at odd steps in dependency order."""
    calls = []

    def extract_call(match: re.Match) -> str:
        call = _parse_call(match[1])
        calls.extend([call] if call else [])
        return "" if call else match[0]

    if content := _CALL_BLOCK.sub(extract_call, text).strip():
        faults = [
            _describe_parse_error("call", block)
            for block in _CALL_BLOCK.findall(content)
        ]
        yield _build_event(
            "text", 0, {"role": "assistant", "content": content}, faults=faults
        )
    index_by_id = {call["id"]: index for index, call in enumerate(calls)}
    references = [_collect_references(call["arguments"]) for call in calls]
    dependencies = [
        {index_by_id[ref_id] for ref_id in ref_ids & index_by_id.keys()}
        for ref_ids in references
    ]
    order, cyclic = topological_order(dependencies)
    for rank, index in enumerate(order + cyclic):
        call, faults = calls[index], ["cyclic calls"] * (rank >= len(order))
        if call["name"] in tools:
            violations = find_schema_violations(
                call["arguments"], tools[call["name"]], _is_reference
            )
            faults += [
                f"invalid arguments: {call['name']} {violation}"
                for violation in violations
            ]
        else:
            faults.append(f"unknown tool: {call['name']}")
        message = {"role": "assistant", "tool_call": call}
        yield _build_event("call", 2 * rank + 1, message, call["id"], faults)
        for ref_id in sorted(references[index] - index_by_id.keys()):
            yield _build_event("need", 2 * rank + 1, None, ref_id)


def _parse_result_event(text: str) -> dict:
    result = parse_object(text) or {}
    if not isinstance(call_id := result.get("tool_call_id"), str):
        return _build_event(
            "text",
            0,
            {"role": "tool", "content": text},
            None,
            [_describe_parse_error("result", text)],
        )
    return _build_event("result", 0, {**result, "role": "tool"}, call_id)


def _parse_tool_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            events = []
            for row in batch.to_pylist():
                if row["role"] == "tool":
                    events.append(row | _parse_result_event(row["text"]))
                else:
                    events.extend(
                        row | event
                        for event in _parse_assistant_events(row["text"], tools)
                    )
            yield pa.RecordBatch.from_pylist(events, _EVENTS)

    return messages.mapInArrow(parse_batches, from_arrow_schema(_EVENTS))


def _link_results_to_calls(events: DataFrame) -> DataFrame:
    """Position each result directly after its call and flag missing or ambiguous links.

    Events are first aggregated to one row per join key so a reused call id cannot fan out the join.
    """
    position = struct("turn", "message", "step")
    kind = col("kind")
    position_aggs = [
        agg_fn(when(kind == event_kind, position)).alias(f"{prefix}_{event_kind}")
        for event_kind in ("call", "result")
        for prefix, agg_fn in (("first", F.min), ("last", F.max))
    ]
    keyed_df = events.withColumn("identifier", struct("conv_id", "call_id"))
    link = struct(*position_aggs).alias("link")
    links_df = keyed_df.groupBy("identifier").agg(link, F.count("*").alias("uses"))
    joined_df = skew_left_join(
        keyed_df, written(links_df), "identifier", "link"
    ).select("*", "link.*")
    fault_checks = {
        "repeated call id": "kind = 'call' AND first_call != last_call",
        "call without result": "kind = 'call' AND first_result IS NULL",
        "several results": "kind = 'call' AND first_result != last_result",
        "result without call": "kind = 'result' AND first_call IS NULL",
        "unresolved reference": "kind = 'need' AND (first_call.turn < turn) IS NOT TRUE",
    }
    link_faults = array_compact(
        array(*(when(expr(check), name) for name, check in fault_checks.items()))
    )
    after_call = col("first_call").withField("step", col("first_call.step") + 1)
    new_position = coalesce(when(kind == "result", after_call), position)
    columns = {name: new_position[name] for name in ("turn", "message", "step")}
    columns["faults"] = concat("faults", link_faults)
    return joined_df.withColumns(columns).select(events.columns)


def _pieces(events: Iterable[dict]) -> Iterator[dict]:
    """Serialise one part's sorted events. Only a call's extra results overflow into more rows."""
    messages, faults, totals, previous_kind = [], set(), Counter(), None

    def build_row() -> dict:
        counts = {"n_messages": len(messages), "n_calls": totals["calls"]}
        json = f'{{"messages":[{",".join(messages)}]}}'
        return {**counts, "valid": not faults, "faults": sorted(faults), "json": json}

    for event, _ in groupby(events):
        if (
            totals["chars"] >= 2 * BYTES_PER_PART
            and previous_kind == event["kind"] == "result"
        ):
            yield build_row()
            messages, faults, totals = [], {"overflow of results"}, Counter()
        previous_kind = event["kind"]
        faults.update(event["faults"])
        if event["kind"] != "need":
            plain_message = {"role": event["role"], "content": event["text"]}
            messages.append(event["json"] or to_canonical_json(plain_message))
            totals["chars"] += len(messages[-1])
            totals["calls"] += event["kind"] == "call"
    yield build_row()


def _serialise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events = (
        row
        for batch in split_batches_by_bytes(batches, "text", "json")
        for row in batch.to_pylist()
    )
    rows, buffered_chars = [], 0
    for (conv_id, part, n_parts), part_events in groupby(
        events, itemgetter(*_TRANSCRIPTS.names[:3])
    ):
        for transcript in _pieces(part_events):
            rows.append(
                {"conv_id": conv_id, "part": part, "n_parts": n_parts, **transcript}
            )
            buffered_chars += len(transcript["json"])
            if buffered_chars >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _TRANSCRIPTS)
                rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, _TRANSCRIPTS)


def _split_long_conversations(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns, which are null except in long conversations.

    Parts are split at message boundaries by cumulative size. Results have already been assigned
    to the message containing their call, so a split never separates a call from its result.
    """
    size_agg = expr(
        f"sum(octet_length(text) + octet_length(json) + {_MESSAGE_BYTES}L) AS size"
    )
    sizes_df = messages.withColumn("json", lit("")).groupBy("conv_id").agg(size_agg)
    long_convs = Lookup(
        sizes_df.where(col("size") > BYTES_PER_PART).drop("size"), ["conv_id"]
    )
    if not long_convs.size:
        return events.withColumns(
            dict.fromkeys(["part", "n_parts"], lit(None).cast("bigint"))
        )
    key_cols = ["conv_id", "turn", "message"]
    ranked_df = add_row_numbers(
        long_convs.matching(events).groupBy(key_cols).agg(size_agg).dropna(),
        key_cols,
        "rank",
    )
    cumulative_df = with_preceding(ranked_df, ["conv_id"], "rank", sums=["size"])
    binned_df = written(
        cumulative_df.selectExpr(
            *key_cols, f"nvl(preceding_size, 0) div {BYTES_PER_PART} AS cut"
        )
    )
    bins_df = binned_df.selectExpr("conv_id", "cut", "1L AS parts").distinct()
    parts_df = with_preceding(bins_df, ["conv_id"], "cut", sums=["parts"]).join(
        bins_df.groupBy("conv_id").agg(F.count("*").alias("n_parts")), "conv_id"
    )
    parts_df = parts_df.selectExpr(
        "conv_id", "cut", "nvl(preceding_parts, 0) AS part", "n_parts"
    )
    return Lookup(
        binned_df.join(parts_df, ["conv_id", "cut"]).drop("cut"), key_cols
    ).left_join(events)


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Build linked, validated transcripts from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    ``tools`` maps each tool name to the JSON Schema of its arguments. The output columns are
    ``conv_id``, ``part``, ``n_parts``, ``n_messages``, ``n_calls``, ``valid``, ``faults`` and the
    canonical ``json``. Validation errors are recorded in ``faults`` and never drop a message.
    Each conversation produces one row unless it exceeds ``BYTES_PER_PART``, in which case it is
    split into ``n_parts`` of roughly that size and distributed across tasks. A split never
    separates a call from its result.

    Null text is treated as empty, and a null or unknown role is flagged as invalid. A message with
    a null ``conv_id`` or ``turn`` cannot be ordered, so it becomes its own invalid part with a
    negative part number. Rows are deduplicated, and messages in the same turn are ordered by hash.
    A reused call id links to its first call. Other columns are ignored, and empty input produces
    no rows.
    """
    for schema in tools.values():
        check_schema(schema)
    role = col("role").cast("string")
    cleaned_df = messages.select(
        cast_id("conv_id"), cast_id("turn"), role, coalesce_to_empty("text")
    )
    cleaned_df = cleaned_df.withColumn("message", xxhash64("turn", "role", "text"))
    has_calls = role.eqNullSafe("assistant") & col("text").contains(_CALL_TAG)
    uses_tools = role.eqNullSafe("tool") | has_calls
    parsed_df = written(_parse_tool_events(cleaned_df.where(uses_tools), tools))
    unknown_role = when(~coalesce(role.isin(*ROLES), lit(False)), "unknown role")
    plain_text_df = cleaned_df.where(~uses_tools).withColumns(
        {"kind": lit("text"), "step": lit(0), "faults": array(unknown_role)}
    )
    has_call_id = col("call_id").isNotNull()
    events = _link_results_to_calls(parsed_df.where(has_call_id)).unionByName(
        parsed_df.where(~has_call_id)
    )
    events = plain_text_df.unionByName(events, allowMissingColumns=True)
    events = events.withColumns(
        {name: coalesce_to_empty(name) for name in ("text", "json")}
    )

    has_null_key = col("conv_id").isNull() | col("turn").isNull()
    orphan_part = when(has_null_key, -1 - shiftrightunsigned("message", 1))
    part_columns = {
        "part": coalesce(orphan_part, "part", lit(0)),
        "n_parts": coalesce("n_parts", lit(1)),
        "faults": array_compact(
            array_append("faults", when(has_null_key, "unplaced message"))
        ),
    }
    return (
        _split_long_conversations(events, cleaned_df)
        .withColumns(part_columns)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", "turn", "message", "step", "json", "call_id"
        )
        .mapInArrow(_serialise, from_arrow_schema(_TRANSCRIPTS))
    )


def conversation_transcripts(
    spark: SparkSession, folder: str, tools: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Format a folder's conversations as canonical JSON, with tool calls linked and validated."""
    return format_conversations(
        read_corpus_table(spark, folder, "conversations"), tools or {}
    )
