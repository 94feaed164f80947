import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    NAN,
    collect_by_key,
    column,
    read_pandas_table,
    get_physical_plan,
)
from txrisk.jobs.profile import compare_runs, run_profile
from txrisk.operators.profiling import columns, correlation, distributions, outliers
from txrisk.operators.profiling.profile import ProfileSettings
from txrisk.operators.tally import NumericTally, count_text_values
from txrisk.plans import profiling
from txrisk.storage.tables import create_small_table

FIVE_ROW_CSV = "A,B,Category\n1,0.1,X\n2,0.2,X\n3,0.3,Y\n4,0.4,Y\n100,0.5,Z\n"
NO_DISTRIBUTION_SETTINGS = ProfileSettings(include_distributions=False)


def make_double_df(spark, **values):
    return create_small_table(
        spark, zip(*values.values()), ", ".join(f"{c} double" for c in values)
    )


def test_profiling_csv_directory_writes_all_reports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "five.csv").write_text(FIVE_ROW_CSV)
    run = run_profile(spark, tmp_path / "in", tmp_path / "runs")

    summary = collect_by_key(run.report("numeric_summary"), "column_name")
    assert summary["A"][1:6] == (22, 3, 43.6177, 2.2324, 4.9869)
    assert (
        summary["A"].insight
        == "Highly right-skewed (skew=2.23) | Leptokurtic (kurt=4.99)"
    )
    assert summary["B"][1:] == (
        0.3,
        0.3,
        0.1581,
        0,
        -1.2,
        "Symmetric | Platykurtic (kurt=-1.20)",
    )
    assert run.report("modes").collect() == [("Category", "X", 2, 3)]
    assert collect_by_key(run.report("outliers"), "column_name")["A"][1:] == (
        2,
        4,
        -1,
        7,
        1,
        20,
    )
    assert (
        column(run.report("correlation_ranking"), "mean_abs_correlation")
        == [0.8625] * 2
    )
    assert run.report("missing").isEmpty() and run.report("histograms").isEmpty()
    assert run.report("discrete_counts").count() == 10
    assert run.settings() == ProfileSettings()
    assert (
        run.folder.path.rpartition("/")[2] in run.summary()
        and "43.6177" in run.summary()
    )


def test_settings_apply_and_earlier_runs_stay_unchanged(spark, tmp_path):
    df = spark.range(100).selectExpr("pow(id, 4) AS x")
    first_run = run_profile(spark, df, tmp_path, NO_DISTRIBUTION_SETTINGS, "first")
    lenient_settings = ProfileSettings(
        skew_threshold=9, sample_size=50, include_distributions=False
    )
    second_run = run_profile(spark, df, tmp_path, lenient_settings, "second")

    assert column(first_run.report("numeric_summary"), "insight")[0].startswith(
        "Highly right"
    )
    assert column(second_run.report("numeric_summary"), "insight")[0].startswith(
        "Symmetric"
    )
    assert column(second_run.report("column_sheet"), "row_count") == [50]
    assert (
        second_run.settings() == lenient_settings
        and "histograms" not in second_run.folder.children()
    )
    with pytest.raises(FileExistsError):
        run_profile(spark, df, tmp_path, NO_DISTRIBUTION_SETTINGS, "first")
    with pytest.raises(ValueError, match="keep_values"):
        compare_runs(first_run, second_run)


def test_missing_or_empty_input_raises_without_writing(spark, tmp_path):
    for source in (None, spark.range(0), tmp_path / "nowhere"):
        with pytest.raises(ValueError, match="absent or empty"):
            run_profile(spark, source, tmp_path)
    assert not list(tmp_path.iterdir())


def test_any_schema_can_be_profiled(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "id AS `dotted.name`",
        "CAST(id / 4 AS DECIMAL(9, 2)) AS `it's ``quoted```",
        "float(NULL) AS value",
        "if(id = 0, double('inf'), id) AS unbounded",
        "string(NULL) AS column_name",
        "id % 2 = 0 AS flag",
        "if(id < 3, NULL, map('k', array(double('nan')))) AS nested",
        "timestamp_seconds(id) AS row_count",
    )
    column_stats = collect_by_key(
        run_profile(spark, df, tmp_path).report("column_sheet"), "column_name"
    )
    expected_kinds = ["numeric"] * 4 + ["text"] + ["other"] * 3
    assert [column_stats[name].kind for name in df.columns] == expected_kinds
    assert [column_stats[name].missing_count for name in df.columns] == [
        0,
        0,
        40,
        0,
        40,
        0,
        3,
        0,
    ]
    assert [column_stats[name].median for name in df.columns[:4]] == [
        19.5,
        4.875,
        None,
        20.5,
    ]
    assert [column_stats[name].outlier_count for name in df.columns[2:5]] == [
        0,
        1,
        None,
    ]


def test_compare_runs_handles_empty_and_non_numeric_data(spark, tmp_path):
    settings = ProfileSettings(include_distributions=False, keep_values=True)
    text_df = spark.range(4).selectExpr("string(id % 3) AS word")
    old_run = run_profile(
        spark, text_df.limit(0), tmp_path, settings, "old", allow_empty=True
    )
    new_run = run_profile(spark, text_df, tmp_path, settings, "new")
    assert compare_runs(old_run, new_run).collect() == [
        ("word", None, 0, 0, 3, 3, None, None)
    ]


@pytest.mark.parametrize("tallied", [False, True])
def test_moments_are_null_for_too_few_values_and_zero_for_constants(spark, tallied):
    df = make_double_df(
        spark,
        one=[7.0, None, NAN, None],
        two=[1.0, 3.0, None, None],
        three=[0.1, 0.1, 0.1, NAN],
        constant=[0.1] * 4,
    )
    moments_df = (
        columns.compute_moments_from_tally(NumericTally.of(df))
        if tallied
        else columns.compute_moments(df)
    )
    actual = {
        name: row[2:] for name, row in collect_by_key(moments_df, "column_name").items()
    }
    assert actual == {
        "one": (None, None, None),
        "two": (pytest.approx(2**0.5), None, None),
        "three": (0, 0, None),
        "constant": (0, 0, 0),
    }


def test_missing_value_advice_uses_percentage_rounded_half_to_even(spark):
    null_counts = {
        "half_down": 201,
        "up_to_five": 999,
        "below_five": 998,
        "thirty": 6000,
        "tied": 6000,
    }
    column_exprs = (
        f"if(id < {count}, NULL, '') AS {name}" for name, count in null_counts.items()
    )
    df = spark.range(20_000).selectExpr("id", *column_exprs)
    report = (
        columns.build_missing_report(columns.count_missing(df))
        .orderBy("place")
        .collect()
    )
    assert [
        (row.column_name, row.missing_pct, row.advice.split()[0]) for row in report
    ] == [
        ("thirty", 30, "High"),
        ("tied", 30, "High"),
        ("up_to_five", 5, "Advanced"),
        ("below_five", 4.99, "Impute"),
        ("half_down", 1, "Impute"),
    ]


def test_iqr_bounds_are_inclusive_and_rare_flag_values_are_outliers(spark):
    df = make_double_df(
        spark, x=[-1.0, 2.0, 3.0, 4.0, 7.0, None], flag=[0.0] * 5 + [1.0]
    )
    stats = collect_by_key(outliers.spread(NumericTally.of(df)), "column_name")
    assert (
        stats["x"].whisker_low,
        stats["x"].whisker_high,
        stats["x"].outlier_count,
    ) == (-1, 7, 0)
    assert (stats["flag"].above_count, stats["flag"].outlier_pct) == (1, 16.67)


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    df = make_double_df(spark, x=[round(0.1 * step, 1) for step in range(1, 42)])
    counts = column(
        distributions.histograms(NumericTally.of(df)), "row_count", order="bin_no"
    )
    assert counts == [1] * 39 + [2]


def test_frequencies_are_limited_to_top_10_only_above_25_distinct_values(spark):
    df = spark.range(650).selectExpr(
        "string(id % 25) AS few", "string(id % 26) AS many"
    )
    ranked_df = distributions.category_frequencies(count_text_values(df))
    assert dict(ranked_df.groupBy("column_name").count().collect()) == {
        "few": 25,
        "many": 10,
    }
    top_values = column(
        ranked_df.where("column_name = 'many'"), "column_value", order="place"
    )
    assert top_values[:3] == ["0", "1", "10"]
    assert "WindowGroupLimit" in get_physical_plan(ranked_df)


def test_only_top_values_per_partition_are_ranked(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    counts_df = spark.range(3_000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 'even', 'odd') AS column_name",
        "nullif(string(id), '0') AS value",
        "CASE id WHEN 0 THEN 9L WHEN 2998 THEN 5L ELSE 1L END AS row_count",
    )
    modes_df = distributions.modes(counts_df)
    ranked_df = distributions.category_frequencies(counts_df)
    assert sorted(modes_df.collect()) == [
        ("even", "2998", 5, 1_499),
        ("odd", "1", 1, 1_500),
    ]
    top_values = column(
        ranked_df.where("column_name = 'odd'"), "column_value", order="place"
    )
    assert top_values == sorted(map(str, range(1, 3_000, 2)))[:10]
    for report_df in modes_df, ranked_df:
        assert "Sort" not in get_physical_plan(report_df).rpartition("MapInArrow")[2]
    assert (
        distributions._top_values_per_partition(counts_df, 4).dropna().count()
        == 3 * 2 * 4
    )


def test_correlations_are_pairwise_complete_and_numerically_stable(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {"a": base, "offset": 1e9 + base + rng.normal(size=600), "constant": 4.2}
    )
    pdf["spike"] = np.where(pdf.index == 0, 1e15, base * 2 + rng.normal(size=600))
    pdf["early"] = np.where((pdf.index > 0) & (pdf.index < 300), base**3, np.nan)
    pdf["late"] = np.where(pdf.index >= 300, -base, np.nan)
    pdf["step"] = np.where(pdf.index < 300, 0.1, base)
    actual_pdf = correlation.compute_correlation_matrix(
        spark.createDataFrame(pdf).repartition(5)
    ).toPandas()

    non_constant_pdf = pdf.drop(columns="constant").sort_index(axis=1)
    matrix = actual_pdf.pivot(index="column_a", columns="column_b")
    np.testing.assert_allclose(
        matrix["correlation"], non_constant_pdf.corr().round(3), atol=1e-12
    )
    non_null_mask = non_constant_pdf.notna().astype(int)
    np.testing.assert_array_equal(matrix["pair_count"], non_null_mask.T @ non_null_mask)


def test_profiles_of_unrelated_tables_match_pandas(spark, tiny_data):
    rows = profiling.profile_any_tables(spark, tiny_data).collect()
    tables = {
        name: read_pandas_table(tiny_data, name)
        for name in {row.table_name for row in rows}
    }
    assert (
        len(rows) == sum(pdf.shape[1] for pdf in tables.values()) and len(tables) == 4
    )
    for row in rows:
        values = tables[row.table_name][row.column_name]
        assert (row.row_count, row.missing_count) == (len(values), values.isna().sum())
        if pd.api.types.is_numeric_dtype(values):
            expected = (
                "numeric",
                *values.agg(["nunique", "mean", "median", "std"]),
                None,
            )
        elif pd.api.types.is_string_dtype(values):
            expected = ("text", values.nunique(), None, None, None, values.mode()[0])
        else:
            expected = ("other", None, None, None, None, None)
        assert (row.kind, *row[5:]) == pytest.approx(expected)


def test_sampled_profile_approximates_full_table(spark, small_data, tmp_path):
    payments_pdf = read_pandas_table(small_data, "payments")
    column_stats = profiling.sampled_profile(spark, small_data, tmp_path).collect()
    assert (
        len(column_stats) == 5
        and '"sample_size": 10000' in (tmp_path / "settings.json").read_text()
    )
    for row in column_stats:
        values = payments_pdf[row.column_name]
        assert row.sample_count == 10_000
        assert row.missing_pct == pytest.approx(100 * values.isna().mean(), abs=2.5)
        assert (values < row.median).sum() <= 0.53 * values.count()
        assert (values > row.median).sum() <= 0.53 * values.count()


def test_table_smaller_than_sample_size_is_fully_profiled(spark, tiny_data):
    amounts = read_pandas_table(tiny_data, "payments").amount
    row = collect_by_key(profiling.sampled_profile(spark, tiny_data), "column_name")[
        "amount"
    ]
    expected = (
        len(amounts),
        100 * amounts.isna().mean(),
        *amounts.agg(["mean", "median", "std"]),
    )
    assert row[1:] == pytest.approx(expected)
