"""Canonical JSON serialisation, and validation for the JSON Schema subset in tool definitions."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any]

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Constraint keyword -> (JSON type it applies to, predicate).
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda text, bound: len(text) >= bound),
    "maxLength": ("string", lambda text, bound: len(text) <= bound),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, bound: len(items) >= bound),
    "maxItems": ("array", lambda items, bound: len(items) <= bound),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "properties",
    "required",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse(text: str) -> Any:
    """Parse strict JSON, with whole numbers as integers. Raise ``ValueError`` on invalid input."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        # Reject infinities and unpaired surrogates, which cannot be serialised as UTF-8 JSON.
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    return value


def to_canonical_json(value: Any) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` for unsupported keywords, which ``find_violations`` would ignore."""
    if (
        unsupported := schema.keys()
        - _LIMITS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [*schema.get("properties", {}).values(), *schema.get("anyOf", ())]
    for subschema in (
        *subschemas,
        schema.get("items"),
        schema.get("additionalProperties"),
    ):
        if isinstance(subschema, Mapping):
            check_schema(subschema)


def get_reference_id(value: Any) -> str | None:
    """Return the id from a ``{"$ref": id}`` reference to a call's result, otherwise ``None``."""
    is_reference = isinstance(value, dict) and value.keys() == {"$ref"}
    return value["$ref"] if is_reference and isinstance(value["$ref"], str) else None


def find_reference_ids(value: Any) -> set[str]:
    """Return all call ids referenced by a value, at any nesting depth."""
    call_ids, stack = set(), [value]
    while stack:
        value = stack.pop()
        if (call_id := get_reference_id(value)) is not None:
            call_ids.add(call_id)
        elif isinstance(value, dict | list):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return call_ids


def find_violations(
    value: Any, schema: Schema | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``path:keyword`` for each violation. References satisfy any schema except ``False``."""
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or not schema or get_reference_id(value) is not None:
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if type(types) is str else types)
    ):
        yield f"{path}:type"
        return
    if "enum" in schema and not any(
        _json_equal(value, option) for option in schema["enum"]
    ):
        yield f"{path}:enum"
    if "anyOf" in schema and all(
        any(find_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path}:anyOf"
    for keyword, (json_type, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}:{keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key}:required" for key in missing)
        for key, item in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from find_violations(item, subschema, f"{path}.{key}")


def _json_equal(value: Any, expected: Any) -> bool:
    """Compare values using JSON semantics, where 1 equals 1.0 but not true."""
    return to_canonical_json(value) == to_canonical_json(
        parse(to_canonical_json(expected))
    )
