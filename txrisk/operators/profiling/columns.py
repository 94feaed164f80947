"""Table shape, missing counts, ranges and moments, computed in one scan without shuffling values."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from txrisk.functions import literals, verdicts
from txrisk.functions.kinds import (
    NUMERIC,
    get_columns_by_kind,
    get_column_kind,
    payload_bytes,
    null_if_missing,
)
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import number, percent
from txrisk.operators.tally import NumericTally
from txrisk.storage.tables import create_small_table

_BYTES_PER_MB = 1_048_576


def aggregate_columns(
    df: DataFrame,
    build_agg_exprs: Callable[[StructField], dict[str, str]],
    kind: str | None = None,
) -> DataFrame:
    """Aggregate all columns, or those of one kind, in a single scan.

    Returns one row with ``row_count`` and ``columns``, an array of structs holding each column's
    name and aggregates. The number of Spark jobs does not grow with the number of columns.
    """
    fields = [field for field in df.schema if kind in (None, get_column_kind(field))]
    agg_fields = fields
    if not fields:
        # An empty array still needs an element type, so derive it from a placeholder column.
        df = df.selectExpr("string(NULL) AS gap")
        agg_fields = df.schema.fields
    stats_array = literals.array(
        literals.struct(column_name=literals.text(field.name), **build_agg_exprs(field))
        for field in agg_fields
    )
    columns_expr = f"slice({stats_array}, 1, {len(fields)}) AS columns"
    return df.selectExpr("count(*) AS row_count", columns_expr)


def compute_column_stats(
    df: DataFrame,
    build_agg_exprs: Callable[[StructField], dict[str, str]],
    kind: str | None = None,
) -> DataFrame:
    """Return one row per column: ``column_name``, its aggregates and the table's ``row_count``."""
    return aggregate_columns(df, build_agg_exprs, kind).selectExpr(
        "inline(columns)", "row_count"
    )


def _missing_count_exprs(field: StructField) -> dict[str, str]:
    return {"missing_count": f"count(*) - count({null_if_missing(field)})"}


def overview(df: DataFrame) -> DataFrame:
    """Report the table's shape and each column's type, kind, missing count and uncompressed size."""

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        return {
            "column_no": str(df.columns.index(field.name) + 1),
            "data_type": literals.text(field.dataType.simpleString()),
            "kind": f"'{get_column_kind(field)}'",
            **_missing_count_exprs(field),
            "payload_bytes": f"coalesce(sum({payload_bytes(field)}), 0)",
        }

    table_bytes = (
        "aggregate(columns.payload_bytes, 0L, (total, bytes) -> total + bytes)"
    )
    return (
        aggregate_columns(df, build_agg_exprs)
        .selectExpr("inline(columns)", "row_count", f"{table_bytes} AS table_bytes")
        .selectExpr(
            "column_name",
            "column_no",
            "data_type",
            "kind",
            "missing_count",
            "row_count",
            f"{len(df.columns)} AS column_count",
            "payload_bytes",
            f"round(table_bytes / {_BYTES_PER_MB}, 2) AS table_mb",
        )
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return ``missing_count`` (nulls and NaNs) and ``row_count`` for each column."""
    return compute_column_stats(df, _missing_count_exprs)


def _sample_moment_exprs(
    n: str, std: str, skew: str, kurtosis: str, is_constant: str
) -> list[str]:
    """Build SQL for ``std`` and for ``skew`` and ``kurtosis`` bias-corrected from population values."""
    statistics = {
        "std": (2, std),
        "skew": (3, f"{skew} * sqrt({n} * ({n} - 1)) / ({n} - 2)"),
        "kurtosis": (
            4,
            f"(({n} + 1) * ({kurtosis}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))",
        ),
    }
    return [
        f"CASE WHEN {n} >= {min_count} THEN if({is_constant}, 0D, {sql}) END AS {name}"
        for name, (min_count, sql) in statistics.items()
    ]


def compute_moments(df: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, skew and excess kurtosis per numeric column.

    These require at least 1, 2, 3 and 4 values respectively, and are null otherwise. Skew and
    kurtosis are bias-corrected. All but the mean are 0 for a constant column.
    """
    numeric_columns = get_columns_by_kind(df, NUMERIC)
    values_expr = f"CAST({literals.array(number(quoted(name)) for name in numeric_columns)} AS ARRAY<DOUBLE>)"
    # One null per column guarantees an output row even for empty input, and affects no statistic.
    placeholder_df = create_small_table(
        df.sparkSession,
        enumerate([None] * len(numeric_columns)),
        "at int, value double",
    )
    builtin_exprs = "stddev_samp(value)", "skewness(value)", "kurtosis(value)"
    moment_exprs = _sample_moment_exprs(
        "double(count(value))", *builtin_exprs, "min(value) = max(value)"
    )
    return (
        df.selectExpr(f"posexplode({values_expr}) AS (at, value)")
        .union(placeholder_df)
        .groupBy("at")
        .agg(F.expr("avg(value) AS mean"), *map(F.expr, moment_exprs))
        .selectExpr(
            f"{literals.name_at_index(numeric_columns, 'at')} AS column_name",
            "* EXCEPT (at)",
        )
    )


def compute_moments_from_tally(tally: NumericTally) -> DataFrame:
    """Compute the statistics of ``compute_moments`` from existing value counts, avoiding a scan."""
    means_df = create_small_table(
        tally.counts.sparkSession,
        [
            (name, stats.value_count, stats.mean, stats.low == stats.high)
            for name, stats in tally.extents.items()
        ],
        "column_name string, n double, mean double, is_constant boolean",
    )
    power_sums = (
        F.expr(f"sum(row_count * pow(value - mean, {p})) AS m{p}") for p in (2, 3, 4)
    )
    joined_df = tally.values().join(F.broadcast(means_df), "column_name")
    sums_df = means_df.join(
        joined_df.groupBy("column_name").agg(*power_sums), "column_name", "left"
    )
    skew = "try_divide(sqrt(n) * m3, pow(m2, 1.5D))"
    kurtosis = "try_divide(n * m4, m2 * m2) - 3"
    moment_exprs = _sample_moment_exprs(
        "n", "sqrt(m2 / (n - 1))", skew, kurtosis, "is_constant"
    )
    return sums_df.selectExpr("column_name", "mean", *moment_exprs)


def compute_column_ranges(df: DataFrame) -> DataFrame:
    """Compute each numeric column's min and max; ``kept`` flags those with multiple distinct values."""

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        min_expr = f"min({null_if_missing(field)})"
        max_expr = f"max({null_if_missing(field)})"
        return {
            "min_value": f"double({min_expr})",
            "max_value": f"double({max_expr})",
            "kept": f"coalesce({min_expr} < {max_expr}, false)",
        }

    return compute_column_stats(df, build_agg_exprs, NUMERIC).drop("row_count")


def rank_columns(report_df: DataFrame, score_column: str) -> DataFrame:
    """Add a ``place`` rank to a per-column report, ordered by score descending, then by name."""
    sorted_rows = F.expr(
        f"sort_array(collect_list(struct(-{score_column}, column_name, struct(*) AS row)))"
    )
    ranked_df = report_df.agg(sorted_rows.alias("entries")).selectExpr(
        "posexplode(entries) AS (at, entry)"
    )
    return ranked_df.selectExpr("entry.row.*", "at + 1 AS place")


def build_missing_report(missing_counts_df: DataFrame) -> DataFrame:
    """Rank columns with missing values, highest percentage first, and recommend an action for each.

    Expects the output of ``count_missing`` or ``overview``.
    """
    missing_pct_df = missing_counts_df.filter("missing_count > 0").selectExpr(
        "column_name",
        "missing_count",
        f"{percent('missing_count', 'row_count')} AS missing_pct",
    )
    report_df = missing_pct_df.selectExpr(
        "*", f"{verdicts.recommend_missing_value_action('missing_pct')} AS advice"
    )
    return rank_columns(report_df, "missing_pct")


def with_insight(
    moments_df: DataFrame,
    skew_threshold: float = verdicts.SKEW_THRESHOLD,
    kurtosis_threshold: float = verdicts.KURTOSIS_THRESHOLD,
) -> DataFrame:
    """Add ``insight``, describing the distribution shape from unrounded ``skew`` and ``kurtosis``."""
    insight = verdicts.describe_distribution_shape(
        "skew", "kurtosis", skew_threshold, kurtosis_threshold
    )
    return moments_df.selectExpr("*", f"{insight} AS insight")
