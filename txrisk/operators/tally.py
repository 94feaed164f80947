"""Value counts for multiple columns, computed in a single scan.

Value counts are sufficient for any single-column statistic. Quantiles, outlier bounds, bins,
histograms and distinct counts are all derived from them, so the source table is read only once,
and map-side aggregation collapses heavily skewed values before the shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from txrisk.functions import literals
from txrisk.functions.kinds import NUMERIC, TEXT, get_columns_by_kind
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import number
from txrisk.operators.selection import ValueRange, find_values_at_ranks
from txrisk.storage.scratch import materialize
from txrisk.storage.tables import create_small_table

ROW_COUNT_WEIGHTS = {"row_count": "1"}
MEDIAN = Fraction(1, 2)


def _sum_weights(
    df: DataFrame, struct_exprs: Mapping[str, str], weights: Mapping[str, str]
) -> DataFrame:
    """Unpivot the columns and sum the weights per column and distinct value."""
    exploded_df = df.selectExpr(
        f"inline({literals.array(struct_exprs.values())})",
        *(f"CAST({weight} AS BIGINT) AS {name}" for name, weight in weights.items()),
    )
    return (
        exploded_df.groupBy(
            *(name for name in exploded_df.columns if name not in weights)
        )
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in weights))
        .selectExpr(
            f"{literals.name_at_index(struct_exprs, 'position')} AS column_name",
            "value",
            *weights,
        )
    )


def count_numeric_values(
    df: DataFrame,
    columns: Sequence[str],
    weights: Mapping[str, str] = ROW_COUNT_WEIGHTS,
) -> DataFrame:
    """Sum the weights per ``column_name`` and numeric ``value`` (null for missing values)."""
    if not columns:
        weight_fields = ", ".join(f"{name} bigint" for name in weights)
        return create_small_table(
            df.sparkSession, [], f"column_name string, value double, {weight_fields}"
        )

    def build_struct(position: int, name: str) -> str:
        # Distinct longs or decimals can cast to the same double, so also group by their hash.
        is_lossy_cast = isinstance(df.schema[name].dataType, (LongType, DecimalType))
        id_expr = f"xxhash64({quoted(name)})" if is_lossy_cast else "0L"
        return literals.struct(
            position=str(position), value=number(quoted(name)), id=id_expr
        )

    return _sum_weights(
        df, {name: build_struct(i, name) for i, name in enumerate(columns)}, weights
    )


def count_text_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``row_count`` per ``column_name`` and ``value`` cast to string (null if missing)."""
    columns = get_columns_by_kind(df, TEXT) if columns is None else columns
    if not columns:
        schema = "column_name string, value string, row_count bigint"
        return create_small_table(df.sparkSession, [], schema)
    struct_exprs = {
        name: literals.struct(
            position=str(position), value=f"CAST({quoted(name)} AS STRING)"
        )
        for position, name in enumerate(columns)
    }
    return _sum_weights(df, struct_exprs, ROW_COUNT_WEIGHTS)


def interpolate(low: float, high: float, fraction: Fraction) -> float:
    """Interpolate linearly between two numbers using their exact decimal representations.

    This avoids floating-point error: 1/10 of the way from 0 to 3 equals the literal 0.3.
    """
    if fraction == 0 or low == high:
        return low
    if not (math.isfinite(low) and math.isfinite(high)):
        return low + high
    start = Fraction(repr(low))
    end = Fraction(repr(high))
    return float(start + (end - start) * fraction)


class ColumnStats(NamedTuple):
    """A column's non-null, missing and distinct counts, and its minimum, maximum and mean."""

    value_count: int = 0
    missing_count: int = 0
    distinct_count: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None


class NumericTally:
    """Materialized value counts of numeric columns and the statistics derived from them."""

    def __init__(self, counts: DataFrame, columns: Sequence[str]):
        self.counts = counts
        self.columns = list(columns)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        weights: Mapping[str, str] = ROW_COUNT_WEIGHTS,
    ) -> "NumericTally":
        """Compute value counts for the given columns, defaulting to all numeric columns."""
        columns = get_columns_by_kind(df, NUMERIC) if columns is None else columns
        return cls(materialize(count_numeric_values(df, columns, weights)), columns)

    def values(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the counts of non-null values, optionally filtered to ``columns``."""
        non_null_df = self.counts.filter("value IS NOT NULL")
        return (
            non_null_df
            if columns is None
            else non_null_df.filter(F.col("column_name").isin(*columns))
        )

    @cached_property
    def extents(self) -> dict[str, ColumnStats]:
        value_count = "coalesce(sum(row_count) FILTER (WHERE value IS NOT NULL), 0)"
        agg_exprs = (
            value_count,
            f"sum(row_count) - {value_count}",
            "count(value)",
            "min(value)",
            "max(value)",
            f"if(min(value) < max(value), sum(value * row_count) / {value_count}, min(value))",
        )
        rows = self.counts.groupBy("column_name").agg(*map(F.expr, agg_exprs)).collect()
        stats_by_column = {name: ColumnStats(*stats) for name, *stats in rows}
        return {name: stats_by_column.get(name, ColumnStats()) for name in self.columns}

    @cached_property
    def scatter(self) -> dict[str, float]:
        """The sum of squared deviations from the mean, per column."""
        mean_expr = literals.lookup(
            "column_name", {c: stats.mean for c, stats in self.extents.items()}
        )
        sum_of_squares = F.expr(f"sum(row_count * pow(value - {mean_expr}, 2))")
        sums_by_column = dict(
            self.values().groupBy("column_name").agg(sum_of_squares).collect()
        )
        return {name: sums_by_column.get(name, 0.0) for name in self.columns}

    def at_ranks(
        self, ranks: Mapping[str, Sequence[int]]
    ) -> dict[tuple[str, int], float]:
        """Return the values at the given zero-based ranks in each column's sort order."""
        initial_ranges = (
            ValueRange(
                name,
                stats.low,
                stats.high,
                0,
                stats.value_count,
                stats.distinct_count,
                list(ranks[name]),
            )
            for name, stats in self.extents.items()
            if name in ranks
        )
        return find_values_at_ranks(self.values(), initial_ranges)

    def quantiles(
        self, probabilities: Sequence[Fraction], impute_missing: bool = False
    ) -> dict[str, list[float]]:
        """Compute exact, linearly interpolated quantiles for each column with non-null values.

        With ``impute_missing``, the quantiles describe the column after median imputation.
        Imputed values form a contiguous run in the middle of the sorted column, so the ranks on
        either side are known in advance and the median does not need a separate pass.
        """

        def to_observed_rank(stats: ColumnStats, rank: int) -> Fraction:
            """Map a rank in the optionally imputed column to its rank among non-null values."""
            imputed_count = stats.missing_count if impute_missing else 0
            imputed_start = (stats.value_count + 1) // 2
            if imputed_start <= rank < imputed_start + imputed_count:
                return (stats.value_count - 1) * MEDIAN
            return Fraction(rank if rank < imputed_start else rank - imputed_count)

        def locate_quantile(
            stats: ColumnStats, probability: Fraction
        ) -> tuple[Fraction, Fraction, Fraction]:
            rank = (
                stats.value_count + impute_missing * stats.missing_count - 1
            ) * probability
            return (
                to_observed_rank(stats, math.floor(rank)),
                to_observed_rank(stats, math.ceil(rank)),
                rank % 1,
            )

        def value_at(name: str, rank: Fraction) -> float:
            lower = rank_values[name, math.floor(rank)]
            upper = rank_values[name, math.ceil(rank)]
            return interpolate(lower, upper, rank % 1)

        positions_by_column = {
            name: [locate_quantile(stats, probability) for probability in probabilities]
            for name, stats in self.extents.items()
            if stats.value_count
        }
        rank_values = self.at_ranks(
            {
                name: _get_bounding_ranks(positions)
                for name, positions in positions_by_column.items()
            }
        )
        return {
            name: [
                interpolate(value_at(name, a), value_at(name, b), weight)
                for a, b, weight in positions
            ]
            for name, positions in positions_by_column.items()
        }

    def medians(self) -> dict[str, float]:
        """Compute the exact median of each column with non-null values."""
        return {name: median for name, (median,) in self.quantiles([MEDIAN]).items()}


def _get_bounding_ranks(
    positions: Sequence[tuple[Fraction, Fraction, Fraction]],
) -> list[int]:
    ranks = [rank for lower, upper, _ in positions for rank in (lower, upper)]
    return sorted(
        {round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)}
    )
