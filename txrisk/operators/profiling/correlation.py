"""Pairwise-complete Pearson correlations for many columns in a single scan.

The number of pairs is quadratic in the column count, which is too many for one SQL aggregation.
Instead, each task reduces its partition to co-moments with a few matrix products, and Spark merges
the partial results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.kinds import NUMERIC, get_columns_by_kind
from txrisk.functions.literals import quoted
from txrisk.operators.profiling.columns import rank_columns
from txrisk.storage.tables import create_small_table

TOP_CORRELATED = 10

_MATRIX_SCHEMA = (
    "column_a string, column_b string, pair_count bigint, correlation double"
)
# Per-partition aggregates for columns a and b, over the rows where both are present.
_PARTIAL_SCHEMA = (
    "a bigint, b bigint, n double, product double,"
    " mean_a double, scatter_a double, low_a double, high_a double,"
    " mean_b double, scatter_b double, low_b double, high_b double"
)

Batches = Iterator[pa.RecordBatch]


def _make_co_moments_fn(num_columns: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def compute_co_moments(batches: Batches) -> Batches:
        n, sums, sum_squares, sum_products = np.zeros((4, num_columns, num_columns))
        mins, maxs = np.full((2, num_columns, num_columns), np.nan)
        shift = np.full(num_columns, np.nan)
        for batch in filter(len, batches):
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_present = ~np.isnan(values)
            # Shift by a typical value to avoid catastrophic cancellation in the sums of squares.
            for a in np.flatnonzero(np.isnan(shift) & is_present.any(axis=1)):
                shift[a] = np.nanmedian(values[a])
            shifted = np.where(is_present, values - shift[:, None], 0.0)
            weights = is_present.astype(float)
            n += weights @ weights.T
            sums += shifted @ weights.T
            sum_squares += shifted**2 @ weights.T
            sum_products += shifted @ shifted.T
            for b in range(num_columns):
                paired_values = (
                    values
                    if is_present[b].all()
                    else values.compress(is_present[b], axis=1)
                )
                mins[:, b] = np.fmin(
                    mins[:, b], np.fmin.reduce(paired_values, axis=1, initial=np.nan)
                )
                maxs[:, b] = np.fmax(
                    maxs[:, b], np.fmax.reduce(paired_values, axis=1, initial=np.nan)
                )
        shifted_means = sums / np.maximum(n, 1)
        column_stats = {
            "mean": shift[:, None] + shifted_means,
            "scatter": sum_squares - sums * shifted_means,
            "low": mins,
            "high": maxs,
        }
        a, b = np.indices(n.shape)
        matrices = (
            {"a": a, "b": b, "n": n, "product": sum_products - sums * shifted_means.T}
            | {f"{name}_a": matrix for name, matrix in column_stats.items()}
            | {f"{name}_b": matrix.T for name, matrix in column_stats.items()}
        )
        yield pa.RecordBatch.from_pydict(
            {
                name: pa.array(matrix.ravel(), from_pandas=True)
                for name, matrix in matrices.items()
            }
        )

    return compute_co_moments


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the correlation of each ordered pair of non-constant numeric columns, to 3 decimals.

    Returns one row per pair, using all rows where both values are present. The correlation is null
    if either column is constant on those rows.
    """
    columns = get_columns_by_kind(df, NUMERIC) if columns is None else list(columns)
    if not columns:
        return create_small_table(df.sparkSession, [], _MATRIX_SCHEMA)
    numeric_df = df.selectExpr(
        *(f"double({quoted(c)}) AS c{i}" for i, c in enumerate(columns))
    )
    partials_df = numeric_df.mapInArrow(
        _make_co_moments_fn(len(columns)), _PARTIAL_SCHEMA
    )

    def mean_delta_expr(mean_column: str) -> str:
        pair_window = "OVER (PARTITION BY a, b)"
        return f"{mean_column} - try_divide(sum(n * {mean_column}) {pair_window}, sum(n) {pair_window})"

    merged_df = (
        partials_df.selectExpr(
            "*", *(f"{mean_delta_expr(f'mean_{side}')} AS d{side}" for side in "ab")
        )
        .groupBy("a", "b")
        .agg(
            F.expr("bigint(sum(n)) AS pair_count"),
            F.expr("sum(product + n * da * db) AS product"),
            F.expr(
                "sqrt(sum(scatter_a + n * da * da) * sum(scatter_b + n * db * db)) AS norm"
            ),
            F.expr(
                "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"
            ),
        )
    )
    return (
        merged_df.selectExpr(
            "*",
            "bool_or(a = b AND both_vary) OVER (PARTITION BY a) AS a_varies",
            "bool_or(a = b AND both_vary) OVER (PARTITION BY b) AS b_varies",
        )
        .where("a_varies AND b_varies")
        .selectExpr(
            f"{literals.name_at_index(columns, 'int(a)')} AS column_a",
            f"{literals.name_at_index(columns, 'int(b)')} AS column_b",
            "pair_count",
            "CASE WHEN both_vary THEN round(try_divide(product, norm), 3) END AS correlation",
        )
    )


def correlation_ranking(matrix_df: DataFrame, top_k: int = TOP_CORRELATED) -> DataFrame:
    """Return the ``top_k`` columns by mean absolute correlation, including self-correlation.

    Correlations are summed as integer thousandths, so equal means tie exactly.
    """
    mean_expr = (
        "round(avg(rint(abs(correlation) * 1000)) / 1000, 6) AS mean_abs_correlation"
    )
    means_df = matrix_df.groupBy(F.col("column_a").alias("column_name")).agg(
        F.expr(mean_expr)
    )
    return rank_columns(means_df, "mean_abs_correlation").where(f"place <= {top_k}")
