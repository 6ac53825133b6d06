"""Parse, validate and order the tool calls in a chat message, and serialize canonical JSON.

An assistant message makes a call with ``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>``,
which may list the ids of other calls under ``depends_on``. A message with the role ``tool`` responds to a call with
``{"tool_call_id": ..., "content": ...}``.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from typing import Any

_OPEN, _CLOSE = "<tool_call>", "</tool_call>"

_JSON_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}

# The supported subset of JSON Schema validation keywords, plus annotation-only keywords.
_SUPPORTED_KEYWORDS = {
    *("type", "enum", "required", "properties", "additionalProperties", "items"),
    *("minimum", "maximum", "minLength", "maxLength", "minItems", "maxItems"),
    *("title", "description", "default", "examples"),
}

Schema = Mapping[str, Any] | bool


@dataclass(frozen=True)
class Call:
    """A single tool call."""

    id: str
    name: str
    arguments: Any
    depends_on: list[str]


def parse_json(text: str) -> Any:
    """Parse strict JSON, normalizing ``1.0`` to ``1``. Raise ``ValueError`` if the input has no canonical form."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        canonical_json([[[value]]]).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping, so equal values produce identical text."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def split_calls(text: str) -> tuple[str, list[Call], int]:
    """Split a message into its text, its tool calls in their original order, and a count of malformed calls.

    Malformed calls are left in the text.
    """
    prefix, *segments = text.split(_OPEN)
    text_parts, calls = [prefix], []
    for segment in segments:
        body, closing_tag, suffix = segment.partition(_CLOSE)
        call = _parse_call(body) if closing_tag else None
        calls += [call] if call else []
        text_parts.append(suffix if call else _OPEN + segment)
    return "".join(text_parts), calls, len(segments) - len(calls)


def _parse_call(body: str) -> Call | None:
    try:
        match parse_json(body):
            case {"id": str(call_id), "name": str(name), **others}:
                arguments, dependencies = others.get("arguments", {}), others.get(
                    "depends_on", []
                )
                if isinstance(dependencies, list) and all(
                    isinstance(dep, str) for dep in dependencies
                ):
                    # Some chat APIs send the arguments as a JSON-encoded string.
                    arguments = (
                        parse_json(arguments)
                        if isinstance(arguments, str)
                        else arguments
                    )
                    return Call(call_id, name, arguments, sorted(set(dependencies)))
    except ValueError:
        pass
    return None


def topological_sort_calls(calls: list[Call]) -> list[Call] | None:
    """Sort calls by dependency level, keeping the original order within each level. Return None if there is a cycle.

    Dependencies on calls outside the message are ignored.
    """
    index_by_id = {call.id: index for index, call in reversed(list(enumerate(calls)))}
    graph = {
        index: [index_by_id[dep] for dep in call.depends_on if dep in index_by_id]
        for index, call in enumerate(calls)
    }
    sorter, order = TopologicalSorter(graph), []
    try:
        sorter.prepare()
    except CycleError:
        return None
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    return [calls[index] for index in order]


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses keywords or types that ``matches_schema`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS | set(
        _type_names(schema)
    ) - set(_JSON_TYPES):
        raise ValueError(f"not supported in a tool's schema: {sorted(unsupported)}")
    for subschema in (
        *schema.get("properties", {}).values(),
        schema.get("items"),
        schema.get("additionalProperties"),
    ):
        check_schema(subschema or True)


def matches_schema(value: Any, schema: Schema) -> bool:
    """Return whether a parsed JSON value is valid against the schema."""
    if isinstance(schema, bool):
        return schema

    def in_bounds(number: float, min_key: str, max_key: str) -> bool:
        return schema.get(min_key, -math.inf) <= number <= schema.get(max_key, math.inf)

    if not any(type(value) in _JSON_TYPES[name] for name in _type_names(schema)):
        return False
    options = schema.get("enum", [value])
    if not any(
        value == option and isinstance(value, bool) == isinstance(option, bool)
        for option in options
    ):
        return False
    match value:
        case dict():
            properties = schema.get("properties", {})
            additional_schema = schema.get("additionalProperties", True)
            has_required = all(name in value for name in schema.get("required", []))
            return has_required and all(
                matches_schema(child, properties.get(name, additional_schema))
                for name, child in value.items()
            )
        case list():
            item_schema = schema.get("items", True)
            return in_bounds(len(value), "minItems", "maxItems") and all(
                matches_schema(item, item_schema) for item in value
            )
        case str():
            return in_bounds(len(value), "minLength", "maxLength")
        case bool() | None:
            return True
    return in_bounds(value, "minimum", "maximum")


def _type_names(schema: Mapping[str, Any]) -> list[str]:
    names = schema.get("type", list(_JSON_TYPES))
    return [names] if isinstance(names, str) else names
