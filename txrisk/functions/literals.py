"""Helpers for safely embedding identifiers and literals in SQL strings."""

import json
import math
import zlib
from collections.abc import Iterable, Mapping, Sequence

_KEYS_PER_BUCKET = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Build a double literal that round-trips without losing precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    number = float(value)
    return f"{number!r}D" if math.isfinite(number) else f"CAST('{number}' AS DOUBLE)"


def text(value: str) -> str:
    """Build a string literal.

    Values come from data, so they are hex-encoded to prevent SQL injection and variable
    substitution.
    """
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def constant(value: str | int | float) -> str:
    """Build a literal whose SQL type matches the Python value."""
    if isinstance(value, str):
        return text(value)
    return double(value) if isinstance(value, float) else str(value)


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def name_at_index(names: Iterable[str], index: str) -> str:
    """Return the name at a 0-based index. Grouping by index is cheaper than grouping by name."""
    return f"CAST({array(map(text, names))} AS ARRAY<STRING>)[{index}]"


def struct(**fields: str) -> str:
    """Build a named struct from the given expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def lookup(key: str, mapping: Mapping[str, float | None]) -> str:
    """Look up the string ``key`` in a small map literal of doubles, returning null if absent."""
    if not mapping:
        return double(None)
    entries = ", ".join(
        f"{text(name)}, {double(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})"


def position(key: str, keys: Sequence[str]) -> str:
    """Return the 1-based index of the string ``key`` in the distinct ``keys``, or null if absent.

    Spark map lookups are linear scans, so the keys are hashed into small buckets to support any
    number of them. The buckets are serialized as one JSON literal to keep the expression small.
    """
    buckets = [{} for _ in range(len(keys) // _KEYS_PER_BUCKET + 1)]
    for index, name in enumerate(keys, start=1):
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = index
    hash_table = f"from_json({text(json.dumps(buckets))}, 'array<map<string, int>>')"
    bucket_index = f"int(crc32({key}) % {len(buckets)})" if len(buckets) > 1 else "0"
    return f"try_element_at({hash_table}[{bucket_index}], {key})"


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once and expose it by name to later bindings and ``body``."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def without_whole_stage_codegen(value: str) -> str:
    """Wrap an expression in an identity lambda to disable whole-stage codegen for its projection.

    Spark normally fuses a whole stage into one Java method. The JVM does not JIT-compile methods
    over 8,000 bytes, making them ten times slower. A projection containing a lambda is not fused,
    so it compiles to smaller methods.
    """
    return let("same", same=value)
