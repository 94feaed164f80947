import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.helpers import (
    NAN,
    assert_same_rows,
    column,
    read_pandas_table,
    make_payments,
    get_physical_plan,
)
from txrisk.operators.features.categories import IndicatorEncoder, ModeImputer
from txrisk.operators.features.cleaning import (
    MedianImputer,
    SparseColumnDropper,
    Standardizer,
    input_array_expr,
)
from txrisk.operators.features.encoder import FeatureEncoder, FeatureModel
from txrisk.operators.features.woe import WoeEncoder
from txrisk.plans import features
from txrisk.schema import LABEL, NUMERIC_FEATURES
from txrisk.storage.tables import create_small_table, write_table


def make_single_column_df(spark, dtype: str, *values):
    return create_small_table(spark, ([value] for value in values), f"x {dtype}")


def labelled(spark, *overrides):
    payments = make_payments(spark, *overrides)
    return payments.selectExpr("*", f"int(substr(transaction_id, 2)) % 2 AS {LABEL}")


def test_drops_only_columns_above_missing_threshold_at_fit_time(spark):
    exprs = (
        "if(id < 7, NULL, '') AS seventy",
        "if(id < 8, double('nan'), id) AS `eighty.pct`",
    )
    model = SparseColumnDropper().fit(spark.range(10).selectExpr(*exprs))
    assert model.transform(spark.range(8, 10).selectExpr(*exprs)).columns == ["seventy"]
    with pytest.raises(ValueError, match="empty"):
        SparseColumnDropper().fit(spark.range(0))


def test_imputes_nulls_and_nans_with_interpolated_median(spark):
    df = make_single_column_df(
        spark, "double", 1.0, 2.0, 3.0, 4.0, None, NAN
    ).selectExpr("x", "int(NULL) AS y")
    imputed = MedianImputer(["x", "y"]).fit(df).transform(df)
    assert (
        column(imputed, "x") == [1, 2, 3, 4, 2.5, 2.5]
        and column(imputed, "y") == [None] * 6
    )


@pytest.mark.parametrize(
    "kind, values, mode",
    [
        ("int", [10, 2], 2),
        ("string", ["10", "2"], "10"),
        ("string", ["🎲", "～"], "～"),
        ("string", [], None),
    ],
)
def test_mode_ties_resolve_to_smallest_value_in_column_type(spark, kind, values, mode):
    df = make_single_column_df(spark, kind, *values, None)
    assert column(ModeImputer(["x"]).fit(df).transform(df), "x") == [*values, mode]


def test_standardizer_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = make_single_column_df(spark, "double", 1.0, 3.0, NAN).selectExpr(
        "x", "0.1D AS y"
    )
    scaled = Standardizer(["x", "y"]).fit(df).transform(df)
    assert scaled.collect() == [(-1, 0), (1, 0), (None, 0)]


def test_first_level_unseen_values_and_nulls_encode_as_zeros(spark):
    model = IndicatorEncoder(["x"]).fit(
        make_single_column_df(spark, "int", 10, 2, 3, None)
    )
    encoded = model.transform(
        make_single_column_df(spark, "bigint", 3, 10, 2, 99, None)
    ).drop("x")
    assert encoded.columns == ["x_3", "x_10"]
    assert encoded.collect() == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_indicator_encoder_supports_arbitrary_string_levels(spark, tmp_path):
    levels = [
        "",
        "A",
        "a",
        "a ",
        "a.b",
        "it's `x`",
        "${spark.master}",
        "\\",
        "水",
        "火",
        "z" * 3000,
    ]
    df = make_single_column_df(spark, "string", *levels)
    model = IndicatorEncoder(["x"]).fit(df)
    stored = write_table(model.transform(df), tmp_path / "rows").orderBy("x").drop("x")
    assert np.array_equal(stored.collect(), np.eye(len(levels))[:, 1:])
    names = column(df.selectExpr(f"{model.active_text()} AS names"), "names")
    assert names == ["", *(f"x_{level}" for level in levels[1:])]


def test_indicator_encoder_rejects_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        IndicatorEncoder(["id"], most_levels=5).fit(spark.range(6))


def test_woe_bins_are_right_closed_and_fixed_at_fit_time(spark):
    rows = zip([1] * 6 + [2] * 3 + [3] * 2, [0] * 7 + [1] * 4)
    df = create_small_table(spark, rows, f"x int, {LABEL} int").selectExpr(
        "*", "5 AS constant"
    )
    model = WoeEncoder(["x", "constant", "absent"]).fit(df)
    assert (model.edges["x"], model.good["x"], model.bad["x"]) == (
        [1, 2, 3],
        [7, 0],
        [2, 2],
    )

    test_df = make_single_column_df(
        spark, "double", 0.0, 2.0, 2.01, 9.0, None, NAN
    ).selectExpr("x", "6 AS constant")
    safe = pytest.approx(0.538997, abs=1e-6)
    risky = pytest.approx(-2.169054, abs=1e-6)
    assert column(model.transform(test_df), "woe_x") == [
        safe,
        safe,
        risky,
        risky,
        safe,
        safe,
    ]
    assert column(model.transform(test_df), "woe_constant") == [None] * 6
    assert model.ranking(spark).collect()[1] == ("constant", 0, 0, 2)
    with pytest.raises(ValueError, match="both classes"):
        WoeEncoder(["x"]).fit(df.where(f"{LABEL} = 0"))


def test_approximate_bins_are_near_deciles_with_exact_counts(spark, small_data):
    rows = features.labelled_history(spark, small_data).features().toPandas()
    woe_table = features.approx_woe_table(spark, small_data).toPandas()
    total_good = (rows[LABEL] == 0).sum()
    total_bad = (rows[LABEL] == 1).sum()
    assert set(woe_table.feature) == set(NUMERIC_FEATURES)
    for name, bins in woe_table.sort_values("bin_no").groupby("feature"):
        values, edges = rows[name].dropna(), [bins.lo.iloc[0], *bins.hi]
        assert (edges[0], edges[-1]) == (values.min(), values.max())
        ranks = [
            ((values < edge).mean() - 0.005, (values <= edge).mean() + 0.005)
            for edge in edges
        ]
        assert all(
            any(low <= decile / 10 <= high for low, high in ranks)
            for decile in range(11)
        )
        counts = pd.crosstab(
            pd.cut(values, edges, include_lowest=True), rows[LABEL], dropna=False
        )
        assert (list(bins.good), list(bins.bad)) == (list(counts[0]), list(counts[1]))
        odds = (bins.good + 0.5) / total_good / ((bins.bad + 0.5) / total_bad)
        np.testing.assert_allclose(bins.woe, np.log(odds))


def test_stages_support_spark_ml_pipeline_save_and_load(spark, tmp_path):
    rows = ({"amount": i or None, "channel_id": "ab"[i % 2]} for i in range(9))
    df = labelled(spark, *rows)
    stages = [
        SparseColumnDropper(),
        MedianImputer(["amount"]),
        ModeImputer(),
        IndicatorEncoder(),
    ]
    stages += [Standardizer(["amount"]), WoeEncoder(["amount"])]
    fitted = Pipeline(stages=stages).fit(df)
    fitted.save(str(tmp_path / "steps"))
    reloaded = PipelineModel.load(str(tmp_path / "steps"))
    assert reloaded.stages == fitted.stages
    assert_same_rows(reloaded.transform(df), fitted.transform(df))


def test_feature_encoder_excludes_dropped_columns(spark, tmp_path):
    null_fields = {"channel_id": None, "transaction_value": None}
    df = labelled(
        spark, {"currency_code": "ZZZ"}, {"product_id": "prod_2"}, *[null_fields] * 8
    )
    FeatureEncoder().fit(df).save(str(tmp_path / "features"))
    model = FeatureModel.load(str(tmp_path / "features"))
    assert list(model.inputs())[8:] == [
        "product_id_prod_2",
        "amount_vs_avg",
        "fraud_result",
    ]
    vectors = model.vectorize(df)
    assert vectors.columns == [*df.columns, "features"]
    second_vector = column(vectors, "features", order="transaction_id")[1]
    assert second_vector.toArray().tolist() == [0] * 8 + [1, 1, 0]


def test_missing_categorical_column_encodes_as_zeros_and_logs_warning(spark, caplog):
    df = labelled(spark, {}, *[{"channel_id": "chan_2"}] * 3)
    model = FeatureEncoder().fit(df)
    index = list(model.inputs()).index("channel_id_chan_2")
    with caplog.at_level(logging.WARNING):
        without_channel = model.vectorize(df.drop("channel_id"))
    assert "channel_id" in caplog.text
    assert [vector[index] for vector in column(without_channel, "features")] == [0] * 4
    assert sum(vector[index] for vector in column(model.vectorize(df), "features")) == 3


def test_feature_encoder_scales_after_imputation(spark):
    df = labelled(
        spark, *({"amount": amount} for amount in (1.0, 2.0, 9.0, 50.0, None, NAN))
    )
    scaled = column(FeatureEncoder().fit(df).transform(df), "scaled_amount")
    assert (np.mean(scaled), np.std(scaled)) == pytest.approx((0, 1))


def test_numeric_levels_match_by_value_across_types(spark):
    int_model = IndicatorEncoder(["x"]).fit(make_single_column_df(spark, "int", 1, 3))
    assert column(
        int_model.transform(make_single_column_df(spark, "double", 3.0, 3.5, NAN)),
        "x_3",
    ) == [1, 0, 0]
    double_model = IndicatorEncoder(["x"]).fit(
        make_single_column_df(spark, "double", 0.5, 1e20)
    )
    active = make_single_column_df(spark, "double", 1e20, 0.5, 7.0).selectExpr(
        f"{double_model.active_text()} AS set"
    )
    assert column(active, "set") == ["x_1e+20", "", ""]


def test_feature_encoder_fails_if_required_column_is_too_sparse(spark):
    with pytest.raises(ValueError, match="amount"):
        FeatureEncoder().fit(labelled(spark, {}, {}, *[{"amount": NAN}] * 8))


def test_input_array_aligns_columns_and_logs_missing_inputs(spark, caplog):
    df = spark.sql(
        "SELECT '2.5' AS text, 'many' AS word, double('nan') AS gap, 1 AS extra"
    )
    with caplog.at_level(logging.WARNING):
        inputs = input_array_expr(df, ["fraud_result", "gap", "text", "word"])
    assert df.selectExpr(inputs).first()[0] == [0, 0, 2.5, 0]
    assert "fraud_result" in caplog.text


def test_model_inputs_are_non_null_numeric_and_exclude_identifiers(spark, tiny_data):
    payments = read_pandas_table(tiny_data, "payments")
    inputs = features.model_inputs(spark, tiny_data).toPandas()
    encoded = features.feature_table(spark, tiny_data).toPandas()
    assert len(inputs) == len(payments) and inputs.drop(columns=LABEL).notna().all(
        axis=None
    )
    assert set(inputs) & set(payments) == {"transaction_value", "fraud_result"}
    assert not [name for name in inputs if "year" in name or "currency" in name]
    assert (
        inputs.product_id_prod_3.sum()
        == encoded.indicators.str.contains(r"prod_3\b").sum()
    )
    for name in ("woe_amount", "woe_transaction_count", "amount_vs_avg"):
        assert math.isclose(inputs[name].sum(), encoded[name].sum())


def test_encoding_plan_avoids_windows_python_udfs_and_unused_columns(
    spark, tiny_data, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(features.feature_table(spark, tiny_data))
    for unwanted in ("Window", "Python", "Cartesian", "NestedLoop", "batch_id"):
        assert unwanted not in plan
