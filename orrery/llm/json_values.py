"""Strict JSON parsing, schema validation and canonical serialisation."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping

MAX_NESTING_DEPTH = 100

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# JSON Schema keywords that validate a single value, mapped to (applicable type, predicate).
_KEYWORD_VALIDATORS = {
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_KEYWORDS = {
    *_KEYWORD_VALIDATORS,
    "type",
    "enum",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() else value


def _is_within_depth(value, max_depth: int) -> bool:
    if not isinstance(value, (dict, list)):
        return True
    children = value.values() if isinstance(value, dict) else value
    return max_depth > 0 and all(
        _is_within_depth(child, max_depth - 1) for child in children
    )


def parse_object(text: str) -> dict | None:
    """Parse a JSON object. Return None unless it is valid, serialisable and within the depth limit."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        to_canonical_json(value).encode()
    except (ValueError, RecursionError):
        return None
    return (
        value
        if isinstance(value, dict) and _is_within_depth(value, MAX_NESTING_DEPTH)
        else None
    )


def exceeds_max_depth(text: str) -> bool:
    """Return whether the text is rejected for its nesting depth rather than for invalid syntax."""
    try:
        return not _is_within_depth(json.loads(text), MAX_NESTING_DEPTH)
    except (ValueError, RecursionError) as error:
        return isinstance(error, RecursionError)


def to_canonical_json(value) -> str:
    """Serialise to compact JSON with keys in code point order and minimal escaping.

    Whole numbers parsed by :func:`parse_object` are written without a fraction or exponent.
    """
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError for schema keywords that :func:`find_schema_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def find_schema_violations(
    value, schema: Mapping | bool, should_skip, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each violation, ignoring values that match ``should_skip``."""
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or should_skip(value):
        return
    value_types = {name for name, types in _TYPES.items() if type(value) in types}
    allowed_types = schema.get("type", value_types)
    if value_types.isdisjoint(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        yield f"{path} type"
    if "enum" in schema and not any(
        value == option and isinstance(value, bool) == isinstance(option, bool)
        for option in schema["enum"]
    ):
        yield f"{path} enum"
    for keyword, (json_type, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and json_type in value_types
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if "object" in value_types:
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name, child in value.items():
            yield from find_schema_violations(
                child, properties.get(name, additional), should_skip, f"{path}.{name}"
            )
    if "array" in value_types:
        for index, child in enumerate(value):
            yield from find_schema_violations(
                child, schema.get("items", True), should_skip, f"{path}[{index}]"
            )
