"""Strict JSON parsing, used as a fallback for the few payloads Spark's parser cannot validate."""

import json
import re
from collections.abc import Mapping
from decimal import Decimal, InvalidOperation
from typing import Any

from txrisk.schema import REQUEST_FIELDS

_PLAIN_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)
_MAX_DEPTH_PER_PASS = 100


def _number(text: str) -> Decimal:
    """Parse a JSON number as an arbitrary-precision Decimal."""
    try:
        return Decimal(text)
    except InvalidOperation:
        # Clamp exponents of 19 or more digits; a 17-digit exponent coerces to the same result.
        mantissa, _, exponent = text.lower().partition("e")
        return Decimal(f"{mantissa}e{'-' if exponent.startswith('-') else ''}{10**16}")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=_number, parse_float=_number, parse_constant=_reject_constant
)


def _truncate_deep_nesting(text: str) -> str:
    """Validate deeply nested values, innermost first, and replace them with empty arrays.

    No request field is read at that depth, so these values only need to be valid JSON.
    """
    tokens, bracket_stack = [], []
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            bracket_stack.append(len(tokens))
        tokens.append(token)
        if token in ("]", "}") and bracket_stack:
            start = bracket_stack.pop()
            if bracket_stack and len(bracket_stack) % _MAX_DEPTH_PER_PASS == 0:
                _DECODER.decode("".join(tokens[start:]))
                tokens[start:] = ["[]"]
    if bracket_stack:
        raise ValueError("a bracket is never closed")
    return "".join(tokens)


def _decode_json(text: str) -> Any:
    try:
        return _DECODER.decode(text)
    except RecursionError:
        return _DECODER.decode(_truncate_deep_nesting(text))


def _coerce_value(value: Any, dtype: str) -> str | float | int | None:
    """Coerce a JSON value to ``dtype``, or return None if it is incompatible."""
    if dtype == "string":
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )
    if isinstance(value, str) and _PLAIN_NUMBER.fullmatch(value):
        value = Decimal(value)
    if not isinstance(value, Decimal):
        return None
    if dtype == "double":
        return float(value)
    return (
        int(value)
        if -(2**63) <= value < 2**63 and value == value.to_integral()
        else None
    )


def _parse_record(record: Any, column_mapping: Mapping[str, str]) -> dict | None:
    """Extract typed fields from a JSON object, listing missing or null fields in ``absent``."""
    if not isinstance(record, dict):
        return None
    normalized = {
        column_mapping[key]: value
        for key, value in record.items()
        if key in column_mapping
    } | record
    fields = {
        name: _coerce_value(normalized.get(name), dtype)
        for name, dtype in REQUEST_FIELDS.items()
    }
    return fields | {
        "absent": [name for name in REQUEST_FIELDS if normalized.get(name) is None]
    }


def parse_records(
    payload: bytes, as_array: bool, column_mapping: Mapping[str, str]
) -> list | None:
    """Parse a JSON object, or an array of objects if ``as_array`` is set, into a list of records.

    Return None if the payload is malformed or has the wrong structure. Null array elements are
    preserved as None. ``column_mapping`` maps key aliases to canonical names.
    """
    try:
        decoded = _decode_json(payload.decode(errors="replace"))
    except ValueError:
        return None
    items = decoded if as_array else [decoded]
    if not isinstance(items, list) or not all(
        isinstance(item, dict | None) for item in items
    ):
        return None
    return [_parse_record(item, column_mapping) for item in items]
