"""Conversion of chat logs into canonical JSON transcripts in which every tool result follows its call.

Each message is parsed independently. Calls, dependencies and results are then hash-joined on the call id, and
transcripts are split into parts of bounded length, so no step holds a whole conversation in memory. Skewed call
ids, such as one reused by an agent stuck in a loop, are salted in those joins.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.tool_calls import (
    Schema,
    canonical_json,
    check_schema,
    matches_schema,
    topological_sort_calls,
    parse_json,
    split_calls,
)
from starcast.operators.ordering import add_row_numbers
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.workspace import materialize

_CALL_KEY = ["conv_id", "call_id"]
_PART_KEY = ["conv_id", "part"]
_READING_TYPE = "json string, calls array<string>, needs array<string>, answers string, problems array<string>"


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    turns_per_part: int = 1024,
    section_messages: int = 4096,
) -> DataFrame:
    """Return ``n_messages``, ``n_calls``, ``problems`` and the JSON ``transcript`` per conversation and ``part``.

    ``messages`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``tools`` maps
    each tool name to the JSON Schema of its arguments. Part ``p`` contains the turns starting at
    ``p * turns_per_part`` and the results of their calls. A message's calls and their results are sorted in
    dependency order. If shared turn numbers push a part over ``section_messages`` messages, it is split in order
    into one row per ``section`` of that size. Every other part has a single section 0.

    Duplicate rows are counted once. Messages with the same turn are ordered by role (system, user, assistant, tool)
    and then by hash. Null text is treated as empty. No message is dropped; validation errors are listed in the
    sorted ``problems`` column:

    - ``malformed_call``, ``malformed_result``, ``unknown_tool``, ``invalid_arguments``, ``missing_role``;
    - ``dependency_cycle`` (calls keep their original order) and ``unmet_dependency`` (no earlier call matches);
    - ``duplicate_call_id`` (the first call owns the id) and ``missing_result``;
    - ``orphan_result``: the result is not the first one after its call, and stays at its original turn;
    - ``unplaced``: a message with a null ``conv_id`` or ``turn`` becomes a separate transcript with a null part.
    """
    parsed = materialize(_parse_messages(messages, tools))
    positioned = parsed.where("conv_id IS NOT NULL AND place.turn IS NOT NULL")
    calls = positioned.selectExpr(
        "conv_id", "place", "posexplode(calls) AS (rank, call_id)"
    )
    links = materialize(
        _link_calls_to_results(
            calls, positioned.selectExpr("conv_id", "answers AS call_id", "place")
        )
    )

    # Only tool results need the join, which repositions them after their calls.
    tool_results = parsed.where("answers IS NOT NULL").withColumn(
        "call_id", F.col("answers")
    )
    result_entries = _join_on_call_id(tool_results, links).selectExpr(
        "conv_id",
        "if(place <=> answer, owner.place, place) AS place",
        "if(place <=> answer, owner.rank, -1) AS rank",
        "json",
        "0 AS n_calls",
        "if(place <=> answer, problems, array_append(problems, 'orphan_result')) AS problems",
    )
    other_entries = parsed.where("answers IS NULL").selectExpr(
        "conv_id", "place", "-1", "json", "size(calls)", "problems"
    )
    link_errors = _validate_call_links(positioned, calls, links).selectExpr(
        "conv_id", "place", "-1", "NULL", "0", "array(problem)"
    )
    part = F.expr(f"nvl2(conv_id, place.turn DIV {turns_per_part}, NULL)")
    entries = (
        result_entries.union(other_entries).union(link_errors).withColumn("part", part)
    )
    positions = positioned.select("conv_id", part.alias("part"), "place")
    return _build_transcripts(_with_sections(entries, positions, section_messages))


def _join_on_call_id(
    rows: DataFrame, lookup_table: DataFrame, how: str = "left"
) -> DataFrame:
    """Hash-join rows to a lookup table that has one row per conversation and call id."""
    return lookup(
        mark_hot_keys(rows, _CALL_KEY),
        lookup_table.hint("shuffle_hash"),
        _CALL_KEY,
        how,
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return each call id's first call (``owner``) and the position of the first result after it (``answer``)."""
    first_calls = calls.groupBy(_CALL_KEY).agg(
        F.expr("min(struct(place, rank)) AS owner")
    )
    later_results = _join_on_call_id(
        results.where("call_id IS NOT NULL"), first_calls, "inner"
    ).where("place > owner.place")
    combined = later_results.unionByName(first_calls, allowMissingColumns=True)
    return combined.groupBy(*_CALL_KEY, "owner").agg(F.min("place").alias("answer"))


def _validate_call_links(
    messages: DataFrame, calls: DataFrame, links: DataFrame
) -> DataFrame:
    """Return a ``problem`` row for each incorrectly linked call or dependency, at the position of its message."""
    dependencies = messages.selectExpr(
        "conv_id", "place", "NULL AS rank", "explode(needs) AS call_id"
    )
    problem = F.expr("""CASE
        WHEN rank IS NULL THEN if(owner.place < place, NULL, 'unmet_dependency')
        WHEN struct(place, rank) != owner THEN 'duplicate_call_id'
        WHEN answer IS NULL THEN 'missing_result'
    END""")
    validated = _join_on_call_id(calls.union(dependencies), links).withColumn(
        "problem", problem
    )
    return validated.where("problem IS NOT NULL")


def _with_sections(
    entries: DataFrame, positions: DataFrame, section_messages: int
) -> DataFrame:
    """Add the ``section`` column. Row numbers are computed only for oversized parts, distributed across tasks."""
    oversized_parts = materialize(
        positions.groupBy(_PART_KEY).count().where(f"count > {section_messages}")
    )
    if oversized_parts.isEmpty():
        return entries.withColumn("section", F.expr("0L"))
    oversized_positions = materialize(
        lookup(positions, oversized_parts, _PART_KEY, "left_semi").distinct()
    )
    numbered = lookup(
        entries,
        add_row_numbers(oversized_positions, _PART_KEY, ["place"], "number").drop(
            "part"
        ),
        ["conv_id", "place"],
    )
    return numbered.withColumn(
        "section", F.expr(f"coalesce(number DIV {section_messages}, 0)")
    )


def _build_transcripts(entries: DataFrame) -> DataFrame:
    """Concatenate each section's ``json`` entries in order. Entries with null ``json`` only contribute problems."""
    grouped = entries.groupBy(
        *_PART_KEY, "section", F.expr("nvl2(part, NULL, place) AS lone_place")
    ).agg(
        F.expr(
            "sort_array(collect_set(struct(place, rank, json, n_calls)) FILTER (WHERE json IS NOT NULL)) AS listed"
        ),
        F.expr("flatten(collect_set(problems)) AS problems"),
    )
    return grouped.selectExpr(
        "conv_id",
        "part",
        "section",
        "bigint(size(listed)) AS n_messages",
        "aggregate(listed.n_calls, 0L, (total, n) -> total + n) AS n_calls",
        "array_sort(array_union(problems, if(part IS NULL, array('unplaced'), array()))) AS problems",
        """concat('{"messages":[', array_join(listed.json, ','), ']}') AS transcript""",
    )


def _parse_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse each message into the ``_ParsedMessage`` fields and ``place``, its sort key within the conversation."""
    for schema in tools.values():
        check_schema(schema)
    parsed_schema = StructType.fromDDL(_READING_TYPE)
    arrow_type = to_arrow_type(parsed_schema)

    @F.arrow_udf(parsed_schema)
    def parse_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist())
        return pa.array(
            [vars(_parse_message(role, text, tools)) for role, text in pairs],
            arrow_type,
        )

    typed = messages.selectExpr(
        "conv_id",
        "bigint(turn) turn",
        "string(role) role",
        "coalesce(string(text), '') text",
    )
    role_order = F.expr(
        "array_position(array('system', 'user', 'assistant', 'tool'), role) AS speaker"
    )
    sort_key = F.struct("turn", role_order, F.xxhash64("role", "text").alias("hash"))
    return typed.select(
        "conv_id",
        sort_key.alias("place"),
        F.inline(F.array(parse_batch("role", "text"))),
    )


@dataclass
class _ParsedMessage:
    """A message's canonical ``json`` and the call ids it issues, depends on from other messages, or responds to."""

    json: str
    calls: list[str] = field(default_factory=list)
    needs: list[str] = field(default_factory=list)
    answers: str | None = None
    problems: list[str] = field(default_factory=list)


def _parse_message(
    role: str | None, text: str, tools: Mapping[str, Schema]
) -> _ParsedMessage:
    if role == "assistant":
        return _parse_tool_calls(text, tools)
    if role == "tool" and (result := _parse_tool_result(text)):
        return result
    problems = {None: ["missing_role"], "tool": ["malformed_result"]}.get(role, [])
    return _ParsedMessage(
        canonical_json({"role": role, "content": text}), problems=problems
    )


def _parse_tool_result(text: str) -> _ParsedMessage | None:
    try:
        result = parse_json(text)
    except ValueError:
        return None
    if not isinstance(result, dict) or not isinstance(result.get("tool_call_id"), str):
        return None
    return _ParsedMessage(
        canonical_json({"content": None} | result | {"role": "tool"}),
        answers=result["tool_call_id"],
    )


def _parse_tool_calls(text: str, tools: Mapping[str, Schema]) -> _ParsedMessage:
    content, parsed_calls, n_malformed = split_calls(text)
    sorted_calls = topological_sort_calls(parsed_calls)
    calls = sorted_calls or parsed_calls
    errors = {
        "malformed_call": n_malformed,
        "dependency_cycle": sorted_calls is None,
        "unknown_tool": any(call.name not in tools for call in calls),
        "invalid_arguments": not all(
            matches_schema(call.arguments, tools.get(call.name, True)) for call in calls
        ),
    }
    message = {"role": "assistant", "content": content}
    if calls:
        message |= {
            "content": content.strip(),
            "tool_calls": [vars(call) for call in calls],
        }
    call_ids = [call.id for call in calls]
    external_deps = sorted(
        {dep for call in calls for dep in call.depends_on}.difference(call_ids)
    )
    return _ParsedMessage(
        canonical_json(message),
        call_ids,
        external_deps,
        problems=[name for name, found in errors.items() if found],
    )
