import math
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, column, read_pandas_table
from txrisk.operators.sampling import (
    exact_sample,
    sample_candidates,
    with_fold,
    with_train_test_split,
)
from txrisk.plans import labelling, profiling


def test_sample_is_a_deterministic_subset_of_exact_size(spark, small_data):
    payments_df = spark.read.parquet(f"{small_data}/payments.parquet")
    sample_df = profiling.sample_rows(spark, small_data)
    assert sample_df.count() == 1000
    assert sample_df.exceptAll(payments_df).isEmpty()
    assert_same_rows(sample_df, exact_sample(payments_df.repartition(7), 1000))
    assert sample_df.intersectAll(exact_sample(payments_df, 1000, seed=7)).count() < 100
    for name in ("customer_id", "product_category"):
        sample_freqs = sample_df.toPandas()[name].value_counts(normalize=True)
        population_freqs = read_pandas_table(small_data, "payments")[name].value_counts(
            normalize=True
        )
        assert sample_freqs.subtract(population_freqs, fill_value=0).abs().max() < 0.08


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS x", "map('k', 1) AS `a.b`"
    )
    sample_counts = Counter(column(exact_sample(df, 900), "x"))
    assert 240 < sample_counts.pop(-1) < 360
    assert set(sample_counts.values()) == {1}


def test_small_sample_of_large_table_prefilters_rows_and_weights_duplicates(spark):
    value_expr = (
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 - id DIV 60 ELSE id END AS x"
    )
    df = spark.range(3_000_000).selectExpr(value_expr)
    sampled_values = sorted(column(exact_sample(df, 600), "x"))
    assert sampled_values == sorted(column(exact_sample(df.coalesce(3), 600), "x"))
    group_counts = Counter(max(min(x, 0), -2) for x in sampled_values)
    assert group_counts.total() == 600 and all(
        160 < count < 240 for count in group_counts.values()
    )

    fingerprints_df = spark.range(100_000).selectExpr(
        "if(id < 5000, 0, id) AS fingerprint"
    )
    assert (
        sample_candidates(fingerprints_df, "100000 - fingerprint", 1e-4, seed=1).count()
        == 5_000 + 800
    )


def test_rows_differing_only_in_null_position_are_not_duplicates(spark):
    column_exprs = ("if(id < 200, 'v', NULL) AS a", "if(id < 200, NULL, 'v') AS b")
    df = spark.range(400).selectExpr(*column_exprs)
    assert set(exact_sample(df, 100).collect()) == {("v", None), (None, "v")}


@pytest.mark.parametrize("size", [None, 0, 5, 6])
def test_sample_returns_all_rows_when_size_is_unset_or_at_least_row_count(spark, size):
    assert exact_sample(spark.range(5), size).count() == 5


@pytest.mark.parametrize(
    "rows, share, tested", [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7)]
)
def test_split_rounds_test_size_up_without_float_error(spark, rows, share, tested):
    assert (
        with_train_test_split(spark.range(rows), "id", share)
        .where("side = 'test'")
        .count()
        == tested
    )


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="repeats"):
        with_train_test_split(spark.range(10).selectExpr("1 AS id"), "id")


def test_split_is_exact_unbiased_and_independent_of_partitioning(spark, small_data):
    split_df = labelling.train_test_split(spark, small_data)
    assert_same_rows(
        split_df,
        with_train_test_split(split_df.drop("side").repartition(5), "transaction_id"),
    )
    payments_pdf = read_pandas_table(small_data, "payments").drop_duplicates(
        "transaction_id"
    )
    split_pdf = (
        split_df.drop("customer_id").toPandas().merge(payments_pdf, validate="1:1")
    )
    is_test = split_pdf.side == "test"
    assert (len(split_pdf), is_test.sum()) == (
        len(payments_pdf),
        math.ceil(len(payments_pdf) / 5),
    )
    for group_key in (
        split_pdf.customer_id,
        split_pdf.product_category,
        split_pdf.transaction_start_time.str[:7],
    ):
        group_stats = (
            is_test.groupby(group_key).agg(["mean", "size"]).query("size >= 1000")
        )
        assert len(group_stats) and group_stats["mean"].between(0.13, 0.27).all()


def test_folds_are_balanced_within_each_class(spark, small_data):
    folds_df = labelling.stratified_folds(spark, small_data)
    recomputed_df = with_fold(
        folds_df.drop("fold").repartition(3), "transaction_id", "is_high_risk"
    )
    assert_same_rows(folds_df, recomputed_df)
    payments_pdf = read_pandas_table(small_data, "payments").drop_duplicates()
    labelled_pdf = payments_pdf.merge(read_pandas_table(small_data, "risk_labels"))
    folds_pdf = folds_df.toPandas().merge(labelled_pdf, validate="1:1")
    fold_sizes = folds_pdf.groupby(["is_high_risk", "fold"]).size().unstack()
    assert len(folds_pdf) == len(labelled_pdf) and list(fold_sizes.columns) == [0, 1, 2]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    large_categories_pdf = folds_pdf.groupby("product_category").filter(
        lambda group: len(group) >= 1000
    )
    fold_fractions = large_categories_pdf.groupby("product_category").fold.value_counts(
        normalize=True
    )
    assert fold_fractions.between(0.25, 0.42).all()


def test_class_smaller_than_fold_count_is_assigned_to_folds(spark):
    folds_df = with_fold(spark.range(9).selectExpr("id", "int(id < 2) AS y"), "id", "y")
    fold_sizes = Counter((row.y, row.fold) for row in folds_df.collect())
    assert sorted(size for (label, _), size in fold_sizes.items() if label == 1) == [
        1,
        1,
    ]
    assert sorted(size for (label, _), size in fold_sizes.items() if label == 0) == [
        2,
        2,
        3,
    ]
