"""Approximate statistics in bounded memory: one scan, and no shuffle of rows or distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from txrisk.functions import literals
from txrisk.functions.kinds import NUMERIC, TEXT, null_if_missing
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import number
from txrisk.operators.layout import coalesce_for_sketching
from txrisk.operators.profiling.columns import compute_column_stats
from txrisk.operators.profiling.outliers import QUARTILES, Box

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
RANK_ERROR = 0.001
HEAVY_HITTER_THRESHOLD = 0.01
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def sketch_quantiles(
    df: DataFrame, probabilities: Sequence[float], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return the exact count and range, and quantile ``estimates``, per non-empty numeric column."""
    probabilities_expr = literals.array(map(literals.double, probabilities))
    accuracy = round(3 / rank_error)

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        value = number(quoted(field.name))
        return {
            "value_count": f"count({value})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            "estimates": f"percentile_approx({value}, {probabilities_expr}, {accuracy})",
        }

    return compute_column_stats(
        coalesce_for_sketching(df), build_agg_exprs, NUMERIC
    ).filter("value_count > 0")


def approx_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return one estimate per numeric column and percentile, within ``rank_error`` in rank."""
    return (
        sketch_quantiles(df, [pct / 100 for pct in percentiles], rank_error)
        .selectExpr(
            "column_name", "value_count", "posexplode(estimates) AS (at, estimate)"
        )
        .selectExpr(
            "column_name",
            f"{literals.array(map(str, percentiles))}[at] AS pct",
            "value_count",
            "estimate",
        )
    )


def approx_outlier_counts(df: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Count outliers exactly against fences derived from approximate quartiles, in two scans."""
    quartile_rows = sketch_quantiles(df, QUARTILES, rank_error).collect()
    boxes = {row.column_name: Box.around(*row.estimates) for row in quartile_rows}

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        value = number(quoted(field.name))
        box = boxes.get(field.name, Box())
        box_exprs = {
            name: literals.double(stat) for name, stat in box._asdict().items()
        }
        outlier_count = f"count({box.fence_passed(value)})"
        return {
            "value_count": f"count({value})",
            **box_exprs,
            "outlier_count": outlier_count,
        }

    return (
        compute_column_stats(df, build_agg_exprs, NUMERIC)
        .filter("value_count > 0")
        .drop("median", "row_count")
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog."""

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        value = null_if_missing(field)
        hash_expr = f"CASE WHEN {value} IS NOT NULL THEN xxhash64({value}) END"
        return {
            "value_count": f"count({value})",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_REGISTER_BITS}))",
        }

    return compute_column_stats(coalesce_for_sketching(df), build_agg_exprs).drop(
        "row_count"
    )


def approx_top_values(
    df: DataFrame, threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find the heavy hitters in each text column.

    Returns every value with a relative frequency of at least ``threshold``, and none below half of
    it. A frequent-items sketch has a frequency error of at most 3.5 / (items tracked). The sketch
    is sized to keep this well below ``threshold / 4``, the margin between the cutoff and each bound.
    """
    top_k = round(2 / threshold) + 1
    max_items_tracked = round(30 / threshold)

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        return {
            "value_count": f"count({name})",
            "leaders": f"approx_top_k({name}, {top_k}, {max_items_tracked})",
        }

    return (
        compute_column_stats(coalesce_for_sketching(df), build_agg_exprs, TEXT)
        .selectExpr("*", "inline(leaders) AS (column_value, count_estimate)")
        .filter("column_value IS NOT NULL")
        .filter(f"count_estimate >= {literals.double(0.75 * threshold)} * value_count")
        .select("column_name", "column_value", "value_count", "count_estimate")
    )
