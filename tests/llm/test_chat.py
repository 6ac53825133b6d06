"""Tests for chat formatting and tool call validation. All chat turns and tool calls are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from starcast.llm import chat
from starcast.llm.chat import format_chats
from starcast.llm.tool_calls import (
    canonical_json,
    check_schema,
    matches_schema,
    parse_json,
)
from tests.helpers import make_df
from tests.llm.helpers import with_conflicting_columns

TOOLS = {
    "add": {
        "type": "object",
        "required": ["terms"],
        "properties": {
            "terms": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "integer", "maximum": 9},
            },
            "mode": {"enum": ["fast", 1]},
            "note": {"type": ["string", "null"], "maxLength": 3},
        },
        "additionalProperties": False,
    }
}


def make_tool_call(
    call_id: str, *depends_on: str, name: str = "add", terms: list | None = None
) -> str:
    payload = {
        "name": name,
        "id": call_id,
        "arguments": {"terms": terms or [1]},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(payload)}</tool_call>"


def result(call_id: str, content: str = "ok") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def collect_formatted_chats(spark, rows, **options) -> list:
    messages_df = with_conflicting_columns(
        make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )
    return (
        format_chats(messages_df, TOOLS, **options)
        .orderBy("conv_id", "part", "section", "transcript")
        .collect()
    )


def test_transcript_is_canonical_json(spark):
    raw_call = '<tool_call>{"name": "add", "id": "a", "arguments": "{\\"terms\\": [1.0, 2], \\"mode\\": 1}"}</tool_call>'
    messages = [
        (1, 2, *result("a", "3")),
        (1, 1, "assistant", f"Sure.\n{raw_call}"),
        (1, 0, "user", 'é"'),
    ]
    (row,) = collect_formatted_chats(spark, messages)
    assert row.transcript == (
        '{"messages":[{"content":"é\\"","role":"user"},{"content":"Sure.","role":"assistant","tool_calls":'
        '[{"arguments":{"mode":1,"terms":[1,2]},"depends_on":[],"id":"a","name":"add"}]},'
        '{"content":"3","role":"tool","tool_call_id":"a"}]}'
    )
    assert (row.n_messages, row.n_calls, row.problems) == (3, 1, [])


def test_orders_calls_and_results_by_dependency_across_parts(spark, spread_out):
    turns = [
        (
            "assistant",
            make_tool_call("d", "b", "c")
            + make_tool_call("c", "a")
            + make_tool_call("b", "a")
            + make_tool_call("a"),
        ),
        ("user", "still there?"),
        *map(result, "dbac"),
        ("assistant", make_tool_call("e", "d")),
        result("e"),
    ]
    rows = collect_formatted_chats(
        spark,
        [(1, turn, *message) for turn, message in enumerate(turns)],
        turns_per_part=3,
    )
    first_part, last_part = (json.loads(row.transcript)["messages"] for row in rows)
    assert [call["id"] for call in first_part[0]["tool_calls"]] == list("acbd")
    assert [message.get("tool_call_id") for message in first_part + last_part] == [
        None,
        *"acbd",
        None,
        None,
        "e",
    ]
    assert [(row.part, row.problems) for row in rows] == [(0, []), (2, [])]


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        (
            ["unknown_tool"],
            [("assistant", make_tool_call("a", name="divide")), result("a")],
        ),
        (
            ["invalid_arguments"],
            [("assistant", make_tool_call("a", terms=[10])), result("a")],
        ),
        (
            ["dependency_cycle"],
            [
                ("assistant", make_tool_call("a", "b") + make_tool_call("b", "a")),
                result("a"),
                result("b"),
            ],
        ),
        (
            ["unmet_dependency"],
            [
                ("assistant", make_tool_call("a", "b")),
                result("a"),
                ("assistant", make_tool_call("b")),
                result("b"),
            ],
        ),
        (["unmet_dependency"], [("assistant", make_tool_call("a", "z")), result("a")]),
        (
            ["duplicate_call_id"],
            [
                ("assistant", make_tool_call("a")),
                result("a"),
                ("assistant", make_tool_call("a")),
            ],
        ),
        (["missing_result"], [("assistant", make_tool_call("a"))]),
        (
            ["orphan_result"],
            [("assistant", make_tool_call("a")), result("a"), result("a", "again")],
        ),
        (
            ["missing_result", "orphan_result"],
            [result("a"), ("assistant", make_tool_call("a"))],
        ),
        (
            ["malformed_call"],
            [
                (
                    "assistant",
                    '<tool_call>{"id": 1}</tool_call><tool_call>' + "[" * 100_000,
                )
            ],
        ),
        (
            ["malformed_result"],
            [("tool", "plain text"), ("tool", None), ("tool", "[" * 100_000)],
        ),
        (["missing_role"], [(None, "who said this?")]),
        (
            [],
            [
                ("user", make_tool_call("a")),
                ("assistant", None),
                ("critic", "word " * 200_000),
            ],
        ),
    ]
    rows = [
        (i, turn, *message)
        for i, (_, turns) in enumerate(cases)
        for turn, message in enumerate(turns)
    ]
    for row, (expected_problems, turns) in zip(
        collect_formatted_chats(spark, rows), cases, strict=True
    ):
        assert (row.problems, row.n_messages) == (expected_problems, len(turns))
        assert canonical_json(json.loads(row.transcript)) == row.transcript


def test_handles_tied_turns_duplicates_and_null_keys(spark):
    tied_rows = [
        (1, 0, *result("a")),
        (1, 0, "assistant", make_tool_call("a")),
        (1, 0, "user", "hi"),
        (1, 0, "system", "be kind"),
    ]
    rows = collect_formatted_chats(
        spark,
        tied_rows * 2
        + [(None, 0, "user", "a"), (None, 1, "user", "b"), (1, None, "user", "c")],
    )
    assert [(row.conv_id, row.part, row.n_messages, row.problems) for row in rows] == [
        *[(None, None, 1, ["unplaced"])] * 2,
        (1, None, 1, ["unplaced"]),
        (1, 0, 4, []),
    ]
    assert [m["role"] for m in json.loads(rows[-1].transcript)["messages"]] == [
        "system",
        "user",
        "assistant",
        "tool",
    ]
    assert collect_formatted_chats(spark, []) == []


def test_splits_oversized_turn_into_sections(spark, spread_out):
    skewed_rows = [(1, 0, "user" if i % 9 else None, f"message {i}") for i in range(99)]
    rows = [
        *skewed_rows,
        *skewed_rows[:20],
        (1, 0, "assistant", make_tool_call("a")),
        (1, 1, *result("a")),
        (2, 0, "user", "calm"),
    ]
    unsplit_rows = collect_formatted_chats(spark, rows)
    split_rows = collect_formatted_chats(spark, rows, section_messages=50)
    assert [(row.conv_id, row.section, row.n_messages) for row in split_rows] == [
        (1, 0, 50),
        (1, 1, 51),
        (2, 0, 1),
    ]

    def flatten_messages(transcripts: list) -> list:
        return [
            message
            for row in transcripts
            for message in json.loads(row.transcript)["messages"]
        ]

    assert flatten_messages(split_rows) == flatten_messages(unsplit_rows)


def test_join_distributes_skewed_call_id_across_partitions(
    spark, spread_out, monkeypatch
):
    call_and_result = [("assistant", make_tool_call("a")), result("a")]
    rows = [
        (i, turn, *message)
        for i, n in ((1, 400), (2, 1))
        for turn, message in enumerate(call_and_result * n)
    ]
    max_partition_sizes = []
    original_lookup = chat.lookup

    def spy_lookup(*args):
        joined_df = original_lookup(*args)
        max_partition_sizes.append(
            max(
                n
                for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
        )
        return joined_df

    monkeypatch.setattr(chat, "lookup", spy_lookup)
    assert [
        (row.conv_id, row.n_messages, row.n_calls, row.problems)
        for row in collect_formatted_chats(spark, rows)
    ] == [
        (1, 800, 400, ["duplicate_call_id", "orphan_result"]),
        (2, 2, 1, []),
    ]
    assert len(max_partition_sizes) == 3 and max(max_partition_sizes) < 150


@pytest.mark.parametrize(
    ("arguments", "is_valid"),
    [
        ('{"terms": [1, 9.0], "mode": "fast", "note": null}', True),
        ('{"terms": []}', False),
        ('{"terms": [true]}', False),
        ('{"terms": [1.5]}', False),
        ('{"terms": [1], "mode": true}', False),
        ('{"terms": [1], "note": "long"}', False),
        ('{"terms": [1], "extra": 0}', False),
        ("{}", False),
        ("[]", False),
    ],
)
def test_validates_arguments_against_schema(arguments, is_valid):
    assert matches_schema(parse_json(arguments), TOOLS["add"]) == is_valid


@pytest.mark.parametrize("text", ["NaN", "1e999", '"\\ud800"', "{'a': 1}"])
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="pattern"):
        check_schema({"properties": {"name": {"pattern": "a+"}}})
