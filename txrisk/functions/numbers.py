"""SQL expressions for missing values, numeric parsing, binning and deterministic sampling."""

from collections.abc import Sequence

from txrisk.functions.literals import double

# Digits with an optional minus sign and fraction. Exponents, separators and spaces are rejected.
NUMBER_PATTERN = r"r'^-?\d+(\.\d+)?\z'"
INTEGER_PATTERN = r"r'^-?\d+\z'"


def number(value: str) -> str:
    """Cast a numeric value to double, converting NaN to null so that both count as missing."""
    return f"nanvl(CAST({value} AS DOUBLE), NULL)"


def parse_number(field: str, sql_type: str = "double") -> str:
    """Parse a plain numeric string as ``sql_type``, returning null for any other input."""
    pattern = NUMBER_PATTERN if sql_type == "double" else INTEGER_PATTERN
    return f"CASE WHEN {field} RLIKE {pattern} THEN try_cast({field} AS {sql_type}) END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(count: str, total: str) -> str:
    """Return ``count`` as a percentage of ``total``, rounded half-even to two decimals."""
    return f"bround({safe_divide(f'100D * {count}', total)}, 2)"


def map_bins(
    value: str, edges: Sequence[float], bin_values: Sequence[str], if_missing: str
) -> str:
    """Map ``value`` to the ``bin_values`` entry for its right-closed bin.

    ``edges`` are the inner edges in ascending order, so the first and last bins are unbounded.
    Null and NaN map to ``if_missing``.
    """
    when_clauses = "".join(
        f" WHEN {value} <= {double(edge)} THEN {bin_value}"
        for edge, bin_value in zip(edges, bin_values)
    )
    is_missing = f"{value} IS NULL OR isnan({value})"
    return f"CASE WHEN {is_missing} THEN {if_missing}{when_clauses} ELSE {bin_values[len(edges)]} END"


def bin_number(value: str, edges: Sequence[float]) -> str:
    """Return the 1-based index of the right-closed bin for ``value``, or null if it is missing."""
    bin_numbers = [str(i + 1) for i in range(len(edges) + 1)]
    return map_bins(value, edges, bin_numbers, "NULL")


def deterministic_uniform(seed: int, *keys: str) -> str:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 11) / {double(2**53)})"
