"""Exact order statistics without a global sort or a single-partition shuffle.

Each pass splits the value ranges that contain a target rank into buckets, counts rows per bucket
with map-side aggregation, and keeps only the buckets that contain a target rank. Ranges shrink
by a factor of thousands per pass, so a trillion distinct values take three or four passes. Each
pass collects only one row per target rank to the driver.
"""

from collections import defaultdict
from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.literals import array, double, struct, text
from txrisk.storage.scratch import materialize

# Ranges with at most this many input rows are sorted directly in a single task.
DIRECT_LIMIT = 50_000
_BUCKETS_PER_RANGE = 4_096
_BUCKETS_PER_DOUBLING = 128
# Offset that keeps log2 positive even for the smallest positive double.
_EXPONENT_SHIFT = 1_100

# Ranges spanning several magnitudes use log-scale buckets, which suit long-tailed distributions.
_BUCKET_EXPR = f"""CASE
    WHEN is_small THEN value
    WHEN high - low < least(abs(low), abs(high))
    THEN floor((value - low) / (high - low) * {_BUCKETS_PER_RANGE})
    WHEN value = 0 THEN 0
    ELSE signum(value) * rint((log2(abs(value)) + {_EXPONENT_SHIFT}) * {_BUCKETS_PER_DOUBLING}) END"""


class ValueRange(NamedTuple):
    """A contiguous range of a column's sorted values and the zero-based target ranks within it."""

    column_name: str
    low: float
    high: float
    first_rank: int
    row_count: int
    entries: int
    ranks: list[int]

    def settles(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the range bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.row_count - 1 else None


def find_values_at_ranks(
    counts_df: DataFrame, ranges: Iterable[ValueRange], direct_limit: int = DIRECT_LIMIT
) -> dict[tuple[str, int], float]:
    """Find the value at each target (column, rank) from ``column_name, value, row_count`` rows."""
    rank_values = {}
    for pass_no in count():
        unresolved = []
        for value_range in ranges:
            bound_values = {
                rank: value_range.settles(rank) for rank in value_range.ranks
            }
            rank_values |= {
                (value_range.column_name, rank): value
                for rank, value in bound_values.items()
            }
            if remaining_ranks := [
                rank for rank, value in bound_values.items() if value is None
            ]:
                unresolved.append(value_range._replace(ranks=remaining_ranks))
        if not unresolved:
            break
        in_range_df = _filter_to_ranges(counts_df, unresolved, direct_limit)
        if pass_no == 1 and any(
            value_range.entries > direct_limit for value_range in unresolved
        ):
            # Materialize the few rows left by the first pass so later passes avoid a full scan.
            in_range_df = materialize(in_range_df)
            counts_df = in_range_df.select("column_name", "value", "row_count")
        ranges = _narrow_ranges(in_range_df, unresolved)
    return rank_values


def _filter_to_ranges(
    counts_df: DataFrame, ranges: list[ValueRange], direct_limit: int
) -> DataFrame:
    """Filter to rows within the given ranges, adding the matching range's index and bounds."""
    bounds_by_column = defaultdict(list)
    for range_no, value_range in enumerate(ranges):
        bounds_by_column[value_range.column_name].append(
            struct(
                range_no=str(range_no),
                low=double(value_range.low),
                high=double(value_range.high),
                is_small=str(value_range.entries <= direct_limit),
            )
        )
    map_args = ", ".join(
        f"{text(name)}, {array(bounds)}" for name, bounds in bounds_by_column.items()
    )
    exploded_df = counts_df.selectExpr(
        "*", f"inline(try_element_at(map({map_args}), column_name))"
    )
    return exploded_df.filter("value BETWEEN low AND high")


def _narrow_ranges(
    in_range_df: DataFrame, ranges: list[ValueRange]
) -> list[ValueRange]:
    """Split each range into buckets and return those that contain a target rank."""
    buckets_df = in_range_df.groupBy(
        "range_no", F.expr(_BUCKET_EXPR).alias("cell")
    ).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("count(*) AS entries"),
    )
    preceding_count_expr = (
        "sum(row_count) OVER (PARTITION BY range_no ORDER BY cell) - row_count"
    )
    target_offsets = array(
        array(f"{rank - r.first_rank}L" for rank in r.ranks) for r in ranges
    )
    matched_df = (
        buckets_df.selectExpr("*", f"{preceding_count_expr} AS before")
        .selectExpr("*", f"explode({target_offsets}[range_no]) AS place")
        .filter("place >= before AND place < before + row_count")
    )
    narrowed = {}
    for row in matched_df.collect():
        name = ranges[row.range_no].column_name
        base_rank = ranges[row.range_no].first_rank
        first_rank = base_rank + row.before
        bucket = ValueRange(
            name, row.low, row.high, first_rank, row.row_count, row.entries, []
        )
        narrowed.setdefault((name, first_rank), bucket).ranks.append(
            base_rank + row.place
        )
    return list(narrowed.values())
