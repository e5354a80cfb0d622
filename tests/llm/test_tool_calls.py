"""Tests for formatting chat turns as transcripts. All conversations are synthetic."""

import json
import random

import pytest

from orrery.llm import joins, tool_calls
from orrery.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse_object,
    find_schema_violations,
)
from orrery.llm.tool_calls import format_conversations, topological_order
from tests.llm.support import make_df
from tests.support import values

_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_SUM_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 3,
        },
        "unit": {"enum": ["m", 1]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def call(call_id: str, *terms, name: str = "sum") -> str:
    terms = [{"$result": term} if isinstance(term, str) else term for term in terms]
    body = json.dumps(
        {"name": name, "id": call_id, "arguments": {"terms": terms}}, indent=1
    )
    return f"<tool_call>{body}</tool_call>"


def result(call_id: str, content=0) -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def format_rows(spark, rows):
    return format_conversations(
        make_df(spark, rows, _MESSAGE_SCHEMA), {"sum": _SUM_TOOL_SCHEMA}
    )


def test_canonical_json_normalizes_equivalent_values():
    value = parse_object('{ "b": [1.0, 1e2, -0.0, 0.5], "a": "\\u00e9\\n" }')
    assert to_canonical_json(value) == '{"a":"é\\n","b":[1,100,0,0.5]}'


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[]",
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a": "\\ud800"}',
        '{"a":' * 101 + "1" + "}" * 101,
    ],
)
def test_parse_object_rejects_invalid_or_unserializable_input(text):
    assert parse_object(text) is None


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ({"terms": [0, 2], "unit": 1}, []),
        ({"unit": True}, ["$ required", "$.unit enum"]),
        ({"terms": [True, -1]}, ["$.terms[0] type", "$.terms[1] minimum"]),
        ({"terms": [1] * 4}, ["$.terms maxItems"]),
        ({"terms": None, "x": 1}, ["$.terms type", "$.x not allowed"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert (
        list(find_schema_violations(arguments, _SUM_TOOL_SCHEMA, lambda _: False))
        == expected
    )


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


def test_topological_order_separates_cycles_and_their_dependents():
    assert topological_order([{2}, set(), {1}, {4}, {3}, {4}, set()]) == (
        [1, 2, 0, 6],
        [3, 4, 5],
    )


def test_orders_calls_by_dependency_and_pairs_them_with_results(spark):
    rows = [
        (1, 5, "tool", result("a", 3.0)),
        (1, 4, "assistant", "Seven."),
        (1, 1, "assistant", f"Adding. {call('b', 'a', 4)}{call('a', 1, 2)}"),
        (1, None, "tool", result("b", 7)),
        (1, 0, "user", "1 + 2 + 4?"),
    ]
    expected = (
        '{"messages":[{"content":"1 + 2 + 4?","role":"user"},'
        '{"content":"Adding.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"terms":[1,2]},"id":"a","name":"sum"}},'
        '{"content":3,"role":"tool","tool_call_id":"a"},'
        '{"role":"assistant","tool_call":'
        '{"arguments":{"terms":[{"$result":"a"},4]},"id":"b","name":"sum"}},'
        '{"content":7,"role":"tool","tool_call_id":"b"},'
        '{"content":"Seven.","role":"assistant"}]}'
    )
    assert values(format_rows(spark, rows * 2)) == [(1, 0, 1, 7, 2, True, [], expected)]


@pytest.mark.parametrize("rows_per_key, broadcast_bytes", [(1000, 1 << 20), (1, 0)])
def test_reports_each_validation_error(
    spark, monkeypatch, rows_per_key, broadcast_bytes
):
    monkeypatch.setattr(joins, "ROWS_PER_KEY", rows_per_key)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    cases = {
        "": [call("a"), result("a"), call("b", "a"), result("b")],
        "call without result": [call("a")],
        "result without call": [result("a")],
        "several results": [call("a"), result("a", 1), result("a", 2)],
        "repeated call id": [call("a"), call("a"), result("a")],
        "unresolved reference": [call("b", "a"), result("b"), call("a"), result("a")],
        "cyclic calls": [call("a", "a"), result("a")],
        "unknown tool: div": [call("a", name="div"), result("a")],
        "invalid arguments: sum $.terms[0] minimum": [call("a", -1), result("a")],
        "malformed call": ['<tool_call>{"id": '],
        "malformed result": ["done"],
        "result nested too deeply": [result("a", json.loads("[" * 100 + "]" * 100))],
    }
    rows = [
        (conv_id, turn, "assistant" if text.startswith("<") else "tool", text)
        for conv_id, texts in enumerate(cases.values())
        for turn, text in enumerate(texts)
    ]
    actual = values(format_rows(spark, rows), "conv_id", "faults", "n_messages")
    assert [(",".join(row[1]), row[2]) for row in actual] == [
        (error, len(texts)) for error, texts in cases.items()
    ]


def test_edge_case_rows_are_not_dropped(spark):
    rows = [
        (None, 0, "user", "a"),
        (1, None, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", ""),
    ]
    actual = format_rows(spark, rows).collect()
    assert sorted((row.part < 0, row.n_messages, row.faults) for row in actual) == [
        (False, 2, ["unknown role"]),
        *[(True, 1, ["unplaced message"])] * 2,
    ]
    assert format_rows(spark, []).collect() == []


def test_splits_long_conversation_without_data_loss(spark, monkeypatch):
    monkeypatch.setattr(tool_calls, "BYTES_PER_PART", 10_000)
    texts = [str(turn) * (500_000 if turn == 7 else 1) for turn in range(2500)]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    actual = values(format_rows(spark, rows), "part", "n_parts", "json")
    assert [row[:2] for row in actual] == [(part, 10) for part in range(10)]
    assert [
        msg["content"] for row in actual for msg in json.loads(row[2])["messages"]
    ] == texts


def test_reconstructs_transcripts_from_shuffled_logs(spark, monkeypatch):
    monkeypatch.setattr(tool_calls, "BYTES_PER_PART", 3000)
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(20):
        messages = expected[conv_id] = []
        for turn in range(1020, 1021 + conv_id):
            # Each call depends on the previous one, so the topological order is unique.
            call_ids = [f"{turn}-{n}" for n in range(rng.randint(0, 3))]
            calls = [
                call(call_id, *call_ids[n - 1 : n])
                for n, call_id in enumerate(call_ids)
            ]
            shuffled_calls = "".join(rng.sample(calls, len(calls)))
            rows.append((conv_id, turn, "assistant", f"Turn {turn}{shuffled_calls}"))
            messages.append({"role": "assistant", "content": f"Turn {turn}"})
            for call_id, block in zip(call_ids, calls):
                tool_result = result(
                    call_id, "x" * rng.choice([1, 1, 1, 4000 * (conv_id > 9)])
                )
                rows.append((conv_id, turn + rng.randint(1, 5000), "tool", tool_result))
                messages.append(
                    {"role": "assistant", "tool_call": json.loads(block[11:-12])}
                )
                messages.append({"role": "tool", **json.loads(tool_result)})
    actual = {conv_id: [] for conv_id in expected}
    parts = sorted(format_rows(spark, rng.sample(rows, len(rows))).collect())
    for row in parts:
        messages = json.loads(row.json)["messages"]
        assert row.valid and row.n_parts == sum(
            other.conv_id == row.conv_id for other in parts
        )
        assert row.n_calls == sum(message["role"] == "tool" for message in messages)
        actual[row.conv_id] += messages
    assert actual == expected and parts[5].n_parts == 1 < parts[-1].n_parts
