"""Data for distribution charts: value counts, histograms and density curves."""

import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.kinds import NUMERIC, TEXT, get_columns_by_kind
from txrisk.operators.tally import (
    ColumnStats,
    NumericTally,
    count_numeric_values,
    count_text_values,
    interpolate,
)
from txrisk.storage.tables import create_small_table

# Maximum cardinality at which a column's values are charted individually.
DISCRETE_LIMIT = 10
CATEGORY_LIMIT = 25
TOP_CATEGORIES = 10

HISTOGRAM_BINS = 40
CURVE_POINTS = 200
# A Gaussian kernel underflows to 0 in double precision this many bandwidths from its centre.
_KERNEL_CUTOFF = 39


def _ensure_all_columns(counts_df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a zero-count placeholder row per column, so every column appears even for empty input."""
    placeholder_rows = ((name, None, 0) for name in columns)
    return counts_df.union(
        create_small_table(
            counts_df.sparkSession, placeholder_rows, counts_df.schema.simpleString()
        )
    )


def count_all_text_values(df: DataFrame) -> DataFrame:
    """Return value counts with every text column represented, for per-column reports."""
    return _ensure_all_columns(count_text_values(df), get_columns_by_kind(df, TEXT))


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return the exact distinct count and suggested chart type for each numeric and text column."""

    def summarize_cardinality(
        counts_df: DataFrame, limit: int, low_chart: str, high_chart: str
    ) -> DataFrame:
        cardinality_df = counts_df.groupBy("column_name").agg(
            F.count("value").alias("distinct_count")
        )
        chart_expr = (
            f"if(distinct_count <= {limit}, '{low_chart}', '{high_chart}') AS chart"
        )
        return cardinality_df.selectExpr("*", chart_expr)

    numeric_columns = get_columns_by_kind(df, NUMERIC)
    numeric_counts_df = _ensure_all_columns(
        count_numeric_values(df, numeric_columns), numeric_columns
    )
    return summarize_cardinality(
        numeric_counts_df, DISCRETE_LIMIT, "counts", "histogram"
    ).unionByName(
        summarize_cardinality(
            count_all_text_values(df),
            CATEGORY_LIMIT,
            "all_values",
            f"top_{TOP_CATEGORIES}",
        )
    )


def _top_values_per_partition(text_counts_df: DataFrame, top_k: int) -> DataFrame:
    """Return each column's ``top_k`` most frequent values within each partition of the value counts.

    An extra row per column has a null value and holds the partition's number of non-null values
    in ``entries``. Ranking all value counts would sort whole partitions, whereas each task here
    holds only one batch and the running top-k.
    """
    sort_keys = [("row_count", "descending"), ("value", "ascending")]

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_rows, distinct_counts = {}, Counter()
        for batch in batches:
            for name in batch["column_name"].unique().to_pylist():
                column_rows = batch.filter(
                    pc.equal(batch["column_name"], name)
                ).drop_null()
                distinct_counts[name] += len(column_rows)
                rows = (
                    pa.concat_batches([top_rows[name], column_rows])
                    if name in top_rows
                    else column_rows
                )
                if len(rows) > top_k:
                    rows = rows.take(pc.select_k_unstable(rows, top_k, sort_keys))
                top_rows[name] = rows
        for name, rows in top_rows.items():
            rows = rows.append_column("entries", pa.repeat(0, len(rows)))
            yield rows
            yield pa.record_batch(
                [[name], [None], [0], [distinct_counts[name]]], schema=rows.schema
            )

    schema = "column_name string, value string, row_count bigint, entries bigint"
    return text_counts_df.select("column_name", "value", "row_count").mapInArrow(
        select_top_k, schema
    )


def modes(text_counts_df: DataFrame) -> DataFrame:
    """Return each column's mode (the smallest value on ties) and distinct count."""
    mode_expr = (
        "min(struct(-row_count AS rank, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return (
        _top_values_per_partition(text_counts_df, 1)
        .groupBy("column_name")
        .agg(F.expr(f"{mode_expr} AS best"), F.expr("sum(entries) AS distinct_count"))
        .selectExpr(
            "column_name",
            "best.value AS mode_value",
            "-best.rank AS mode_count",
            "distinct_count",
        )
    )


def category_frequencies(text_counts_df: DataFrame) -> DataFrame:
    """Rank values by descending frequency, keeping only the top ten for high-cardinality columns.

    Only each partition's top values are ranked, so an ID column is never fully sorted or shuffled
    to one partition. One rank beyond ``CATEGORY_LIMIT`` is enough to detect high cardinality.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value)"
    )
    return (
        _top_values_per_partition(text_counts_df, CATEGORY_LIMIT + 1)
        .filter("value IS NOT NULL")
        .selectExpr(
            "column_name", "value AS column_value", "row_count", f"{rank_expr} AS place"
        )
        .filter(f"place <= {CATEGORY_LIMIT + 1}")
        .selectExpr("*", "max(place) OVER (PARTITION BY column_name) AS last_place")
        .filter(f"last_place <= {CATEGORY_LIMIT} OR place <= {TOP_CATEGORIES}")
        .drop("last_place")
    )


def _get_continuous_columns(tally: NumericTally) -> dict[str, ColumnStats]:
    return {
        name: stats
        for name, stats in tally.extents.items()
        if stats.distinct_count > DISCRETE_LIMIT
    }


def _get_plottable_columns(tally: NumericTally) -> dict[str, ColumnStats]:
    return {
        name: stats
        for name, stats in _get_continuous_columns(tally).items()
        if 0 < stats.high - stats.low < math.inf
    }


def _linspace(stats: ColumnStats, num_steps: int) -> list[float]:
    return [
        interpolate(stats.low, stats.high, Fraction(i, num_steps))
        for i in range(num_steps + 1)
    ]


def discrete_counts(tally: NumericTally) -> DataFrame:
    """Return value counts for low-cardinality numeric columns."""
    discrete_columns = [
        name for name in tally.columns if name not in _get_continuous_columns(tally)
    ]
    return tally.values(discrete_columns).selectExpr(
        "column_name", "value AS column_value", "row_count"
    )


def histograms(tally: NumericTally, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count rows in equal-width, left-closed bins for each continuous column, including empty bins."""
    spark = tally.counts.sparkSession
    edges = {
        name: _linspace(stats, num_bins)
        for name, stats in _get_plottable_columns(tally).items()
    }
    edges_df = create_small_table(
        spark, edges.items(), "column_name string, edges array<double>"
    )
    # Find the nearest edge by division, then compare against it to assign the bin exactly.
    nearest_edge = (
        f"int(rint((value - edges[0]) / (edges[{num_bins}] - edges[0]) * {num_bins}))"
    )
    bin_counts_df = (
        tally.values()
        .join(F.broadcast(edges_df), "column_name")
        .groupBy(
            "column_name",
            F.expr(
                f"least({nearest_edge} + int(value >= edges[{nearest_edge}]), {num_bins})"
            ).alias("bin_no"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )
    all_bins_df = create_small_table(
        spark,
        (
            (name, bin_no, lo, hi)
            for name, column_edges in edges.items()
            for bin_no, (lo, hi) in enumerate(pairwise(column_edges), start=1)
        ),
        "column_name string, bin_no int, lo double, hi double",
    )
    return all_bins_df.join(bin_counts_df, ["column_name", "bin_no"], "left").fillna(
        0, ["row_count"]
    )


def compute_density_curves(
    tally: NumericTally, num_points: int = CURVE_POINTS, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth, scaled to histogram counts.

    Each distinct value contributes only to the grid points within its kernel cutoff.
    """
    spark = tally.counts.sparkSession
    kde_params, grid_rows = [], []
    for name, stats in _get_plottable_columns(tally).items():
        count = stats.value_count
        value_range = stats.high - stats.low
        bandwidth = math.sqrt(tally.scatter[name] / (count - 1)) * count**-0.2
        scale = value_range / num_bins / (bandwidth * math.sqrt(2 * math.pi))
        grid_values = _linspace(stats, num_points - 1)
        kde_params.append(
            (name, grid_values, value_range / (num_points - 1), bandwidth)
        )
        grid_rows += [
            (name, point_no, x, bandwidth, scale)
            for point_no, x in enumerate(grid_values, start=1)
        ]

    kernel_radius = f"{literals.double(_KERNEL_CUTOFF)} * bandwidth"
    first_index = f"greatest(floor((value - {kernel_radius} - grid[0]) / step), 0)"
    last_index = (
        f"least(ceil((value + {kernel_radius} - grid[0]) / step), {num_points - 1})"
    )
    distance = "((value - grid[point_no - 1]) / bandwidth)"
    kde_params_schema = (
        "column_name string, grid array<double>, step double, bandwidth double"
    )
    kernel_sums_df = (
        tally.values()
        .join(
            F.broadcast(create_small_table(spark, kde_params, kde_params_schema)),
            "column_name",
        )
        .selectExpr(
            "*",
            f"explode(sequence(int({first_index}) + 1, int({last_index}) + 1)) AS point_no",
        )
        .groupBy("column_name", "point_no")
        .agg(F.expr(f"sum(row_count * exp(-0.5D * {distance} * {distance})) AS mass"))
    )
    grid_schema = "column_name string, point_no int, grid_value double, bandwidth double, scale double"
    return (
        create_small_table(spark, grid_rows, grid_schema)
        .join(kernel_sums_df, ["column_name", "point_no"], "left")
        .selectExpr("*", "round(coalesce(mass, 0) * scale, 6) AS curve_height")
        .drop("mass", "scale")
    )
