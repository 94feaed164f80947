"""Check that approximate queries stay within their error bounds of exact pandas results."""

import pytest

from tests.helpers import NAN, collect_by_key, read_pandas_table
from txrisk.operators.profiling import sketches
from txrisk.plans import profiling
from txrisk.storage.tables import create_small_table


def assert_within_rank_error(
    values, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + rank_error) * values.count() + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * values.count() - 1


@pytest.fixture(scope="module")
def payments(small_data):
    return read_pandas_table(small_data, "payments")


def test_quantiles(spark, small_data, payments):
    rows = profiling.estimate_quantiles(spark, small_data).collect()
    assert len(rows) == 5 * len(sketches.PERCENTILES)
    for row in rows:
        assert row.value_count == payments[row.column_name].count()
        assert_within_rank_error(
            payments[row.column_name], row.estimate, row.pct / 100, 0.001
        )


def test_quantiles_of_sorted_input_in_many_partitions(spark):
    for row in sketches.approx_quantiles(spark.range(0, 400_000, 1, 40)).collect():
        assert row.estimate == pytest.approx(row.pct * 4_000, abs=400)


def test_outlier_counts_are_exact_for_estimated_iqr_fences(spark, small_data, payments):
    rows = profiling.estimate_iqr_outliers(spark, small_data).collect()
    assert len(rows) == 5
    for row in rows:
        values = payments[row.column_name]
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_within_rank_error(values, row.q1, 0.25, 0.001)
        assert_within_rank_error(values, row.q3, 0.75, 0.001)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert (
            row.outlier_count
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )


def test_distinct_counts(spark, small_data, payments):
    rows = collect_by_key(
        profiling.estimate_distinct_counts(spark, small_data), "column_name"
    )
    for name, values in payments.items():
        assert rows[name].value_count == values.count()
        assert rows[name].distinct_estimate == pytest.approx(
            values.nunique(), rel=0.05, abs=1
        )


def test_top_values(spark, small_data, payments):
    estimates = profiling.estimate_top_values(spark, small_data).toPandas()
    for name, values in payments.select_dtypes("object").items():
        counts = values.value_counts()
        total = values.count()
        top_values = estimates[estimates.column_name == name].set_index("column_value")
        assert set(counts[counts >= 0.01 * total].index) <= set(top_values.index)
        assert (counts[top_values.index] >= 0.005 * total).all() and (
            top_values.value_count == total
        ).all()
        assert (
            (top_values.count_estimate - counts[top_values.index]).abs()
            <= 0.005 * total
        ).all()


def test_top_values_finds_one_percent_value_among_unique_ids_and_nulls(spark):
    word_expr = "CASE WHEN id >= 200000 THEN NULL WHEN id % 100 = 0 THEN '' ELSE string(id) END AS word"
    [row] = sketches.approx_top_values(
        spark.range(0, 900_000, 1, 30).selectExpr(word_expr)
    ).collect()
    assert row[:3] == ("word", "", 200_000)
    assert row.count_estimate == pytest.approx(2_000, abs=1_000)


def test_columns_with_only_missing_values(spark):
    df = create_small_table(spark, [(NAN, None), (None, None)], "x double, word string")
    assert sketches.approx_quantiles(df).isEmpty()
    assert sketches.approx_top_values(df).isEmpty()
    assert sketches.approx_outlier_counts(df).isEmpty()
    assert sketches.approx_distinct_counts(df).collect() == [
        ("x", 0, 0),
        ("word", 0, 0),
    ]
    assert sketches.approx_quantiles(df.select("word")).isEmpty()
