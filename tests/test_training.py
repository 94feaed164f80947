import logging
import math
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import SparseVector

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    column,
    read_pandas_table,
    pairwise_auc,
    run_sql,
)
from txrisk.operators.layout import fit_partitions
from txrisk.operators.learning.candidates import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    TREE,
    Candidate,
    format_hyperparameters,
)
from txrisk.operators.learning.coefficients import (
    AUDITED_FEATURES,
    fit_woe_coefficients,
)
from txrisk.operators.learning.examples import (
    encode_examples,
    build_fold_splits,
    build_labelled_examples,
    split_examples,
)
from txrisk.operators.learning.model import RiskModel
from txrisk.operators.scoring.export import to_scorecard
from txrisk.operators.scoring.models import load_model
from txrisk.plans import features, scoring_sql, training
from txrisk.schema import LABEL
from txrisk.storage.files import Location
from txrisk.storage.tables import write_table

STANDARD_SETTINGS = {
    "logistic": ["c=0.1", "c=1"],
    "tree": ["depth=5", "depth=10"],
    "forest": ["depth=5", "depth=10"],
    "boosted": ["rate=0.1"],
}


@pytest.fixture(scope="module")
def history(spark, tiny_data):
    return features.labelled_history(spark, tiny_data)


@pytest.fixture(scope="module")
def known(tiny_data):
    """Return the deduplicated labelled payments as a pandas DataFrame."""
    return (
        read_pandas_table(tiny_data, "payments")
        .merge(read_pandas_table(tiny_data, "risk_labels"))
        .drop_duplicates()
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic,
        training.train_tree,
        training.train_forest,
        training.train_boosted,
    ],
)
def test_classifier_meets_auc_threshold_balances_classes_and_reloads(
    spark, tiny_data, history, known, tmp_path, query
):
    predictions_df = query(spark, tiny_data, tmp_path)
    rows = predictions_df.toPandas().merge(known, validate="1:1")
    test_rows = rows[rows.side == "test"]
    train_rows = rows[rows.side == "train"]
    assert (len(rows), len(test_rows)) == (len(known), math.ceil(len(known) / 5))
    assert pairwise_auc(test_rows[LABEL], test_rows.probability) >= 0.8
    assert 0.4 <= train_rows.groupby(LABEL).probability.mean().mean() <= 0.6

    rescored_df = RiskModel.load(Location(spark, tmp_path / "model")).score(
        build_labelled_examples(history)
    )
    columns = ("transaction_id", "probability")
    assert_same_rows(rescored_df.select(*columns), predictions_df.select(*columns))


def test_default_hyperparameters(spark):
    forest = FOREST.build(1000, depth=10)
    boosted = BOOSTED.build(1000, rate=0.1)
    assert (forest.getNumTrees(), forest.getFeatureSubsetStrategy()) == (100, "sqrt")
    assert forest.getSeed() == boosted.getSeed() == 42
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), boosted.getStepSize()) == (
        100,
        6,
        0.1,
    )


@pytest.mark.parametrize(
    "hold_out", [split_examples, lambda examples: build_fold_splits(examples)[1]]
)
def test_holdout_data_does_not_leak_into_fitted_encoder(history, hold_out):
    split_df = hold_out(build_labelled_examples(history))
    perturbed_df = split_df.selectExpr(
        f"* EXCEPT (amount, {LABEL})",
        "if(side = 'test', 1E9, amount) AS amount",
        f"if(side = 'test', 1 - {LABEL}, {LABEL}) AS {LABEL}",
    )
    baseline, perturbed = (
        encode_examples(df).features for df in (split_df, perturbed_df)
    )
    assert (baseline.bins, baseline.amount_mean) == (
        perturbed.bins,
        perturbed.amount_mean,
    )


def test_logistic_coefficients_match_newtons_method(spark, small_data):
    encoded = features.feature_table(spark, small_data).toPandas()
    labels = read_pandas_table(small_data, "payments").merge(
        read_pandas_table(small_data, "risk_labels")
    )
    rows = encoded.merge(labels[["transaction_id", LABEL]].drop_duplicates())
    x = (
        rows[[f"woe_{name}" for name in AUDITED_FEATURES]]
        .assign(intercept=1.0)
        .to_numpy()
    )
    y = rows[LABEL].to_numpy()
    weights = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = np.diag([1.0] * 8 + [0.0])
    coefficients = np.zeros(9)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty, gradient
        )
    actual_df = training.fit_logistic_coefficients(spark, small_data)
    assert column(actual_df, "feature") == [*AUDITED_FEATURES, "intercept"]
    assert column(actual_df, "coefficient") == pytest.approx(coefficients, rel=1e-4)


def test_single_bin_feature_has_zero_weight(history):
    fitted = fit_woe_coefficients(history, ["transaction_count", "transaction_year"])
    assert fitted.converged and fitted.weights["transaction_year"] == 0


def test_default_grid_search(spark, tiny_data, known, tmp_path):
    rows = training.grid_search(spark, tiny_data, tmp_path).toPandas()
    assert rows.groupby("candidate").setting.agg(list).to_dict() == STANDARD_SETTINGS
    assert (rows.payment_count == len(known)).all() and (rows.mean_auc >= 0.75).all()
    np.testing.assert_allclose(
        rows.mean_auc, rows[["auc_0", "auc_1", "auc_2"]].mean(axis=1)
    )
    best = rows.loc[rows.groupby("candidate").mean_auc.idxmax()]
    assert set(best.index) == set(rows.index[rows.is_best])
    for name, params in zip(best.candidate, best.setting):
        assert (
            format_hyperparameters(
                RiskModel.load(Location(spark, tmp_path / name)).setting
            )
            == params
        )


def test_high_cardinality_products_are_encoded_sparsely(spark, small_data, tmp_path):
    payments_df = spark.read.parquet(f"{small_data}/payments.parquet").distinct()
    product_expr = (
        "concat('p', row_number() OVER (ORDER BY transaction_id) % 20000) AS product_id"
    )
    high_cardinality_df = payments_df.selectExpr("* EXCEPT (product_id)", product_expr)
    write_table(high_cardinality_df, tmp_path / "payments.parquet")
    (tmp_path / "risk_labels.parquet").symlink_to(f"{small_data}/risk_labels.parquet")

    rows = (
        features.feature_table(spark, tmp_path)
        .toPandas()
        .merge(read_pandas_table(tmp_path, "payments"))
    )
    decoded_ids = rows.indicators.str.extract(r"product_id_(p\d+)")[0].fillna("p0")
    assert decoded_ids.nunique() == 20_000 and (decoded_ids == rows.product_id).all()

    predictions_df = training.train_logistic(spark, tmp_path, tmp_path / "out")
    test_rows = predictions_df.where("side = 'test'").toPandas()
    assert pairwise_auc(test_rows[LABEL], test_rows.probability) >= 0.8
    model = RiskModel.load(Location(spark, tmp_path / "out/model"))
    vector = model.features.vectorize(payments_df.limit(1)).first().features
    assert (
        isinstance(vector, SparseVector)
        and vector.size > 15_000
        and vector.numNonzeros() <= 16
    )


def test_training_on_stored_features_returns_holdout_rows(
    spark, tiny_data, known, tmp_path
):
    candidates = [LOGISTIC.at(c=0.1), TREE.at(depth=3)]
    rows = training.train_on_stored_features(
        spark, tiny_data, tmp_path, candidates
    ).toPandas()
    assert (
        rows.transaction_id.nunique()
        == math.ceil(len(known) / 5)
        == len(rows.merge(known)) / 2
    )
    for _, group in rows.groupby("candidate"):
        y_pred = group.probability > 0.5
        y_true = group[LABEL] == 1
        np.testing.assert_allclose(
            group.f1_score, 2 * sum(y_pred & y_true) / (sum(y_pred) + sum(y_true))
        )
        assert (group.is_winner == (group.f1_score == rows.f1_score.max())).all()
        assert pairwise_auc(group[LABEL], group.probability) >= 0.8

    stored = spark.read.parquet(str(tmp_path / "features")).toPandas()
    assert (
        list(load_model(spark, tmp_path / "registry").features.inputs())
        == list(stored)[2:]
    )
    joined = stored.merge(known, validate="1:1")
    np.testing.assert_allclose(
        joined.fee, joined.transaction_value - joined.amount.abs()
    )


def test_custom_candidates_are_tuned_and_first_is_selected_on_tie(
    spark, tiny_data, tmp_path
):
    tree = DecisionTreeClassifier(seed=1)
    candidates = [Candidate.from_grid(name, tree, maxDepth=[0, 3]) for name in "ab"]
    runs = collect_by_key(
        training.tune_custom_candidates(spark, tiny_data, tmp_path, candidates),
        "candidate",
    )
    assert [(runs[name].best_params, runs[name].is_winner) for name in "ab"] == [
        ("maxDepth=3", True),
        ("maxDepth=3", False),
    ]
    with pytest.raises(ValueError, match="only a logistic"):
        to_scorecard(load_model(spark, tmp_path / "registry"))


def test_top_features_are_ranked_by_importance(spark, tiny_data):
    ranked = training.top_features(spark, tiny_data).toPandas()
    for _, group in ranked.groupby("candidate"):
        assert (
            list(group.place) == list(range(1, 11))
            and group.importance.is_monotonic_decreasing
        )
    forest = ranked[ranked.candidate == "forest"]
    assert (
        "transaction_count" in list(forest.feature[:3]) and forest.importance.sum() <= 1
    )


def test_split_by_customer_has_no_customer_overlap(spark, tiny_data, known):
    rows = {
        row[:2]: row
        for row in training.compare_holdout_splits(spark, tiny_data).collect()
    }
    by_row = rows["row", "tree"]
    by_customer = rows["customer", "tree"]
    assert len(rows) == 4
    assert by_row[2:5] == (
        len(known),
        known.customer_id.nunique(),
        math.ceil(len(known) / 5),
    )
    assert by_customer[5:7] == (math.ceil(known.customer_id.nunique() / 5), 0)
    assert by_row.shared_customers > 0 and by_row.test_auc > by_customer.test_auc


def test_published_model_round_trips_and_loads_from_fallback(
    spark, tiny_data, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        scored = training.publish_and_reload_model(
            spark, tiny_data, tmp_path
        ).toPandas()
    assert "transaction_value, fraud_result" in caplog.text
    assert (scored.probability_before == scored.probability_after).all()
    low_activity = scored[scored.transaction_count <= 5]
    high_activity = scored[scored.transaction_count > 20]
    assert (
        low_activity.probability_after.mean() > high_activity.probability_after.mean()
    )

    # Deliberately corrupt the registry entry to force the fallback.
    (tmp_path / "registry/payer_risk/version=1/card.json").write_text("{")
    for registry in ("registry", "nowhere"):
        for fallback in ("fallback", "fallback/payer_risk/version=1"):
            assert (
                load_model(
                    spark, tmp_path / registry, fallback=tmp_path / fallback
                ).version
                == 1
            )


def test_exported_scorecard_matches_model_scores(spark, tiny_data, history, tmp_path):
    terms_df = training.export_scorecard(spark, tiny_data, tmp_path)
    scorecard, model = (
        load_model(spark, tmp_path / name) for name in ("scorecards", "registry")
    )
    assert [term.name for term in scorecard.terms] == list(model.features.inputs())
    assert column(terms_df, "weight", "term_no") == [
        term.weight for term in scorecard.terms
    ]
    assert_same_rows(
        scorecard.score(history.features()), model.score(history.features())
    )


def test_trained_model_matches_scorecard_on_batch_requests(spark, tiny_data, tmp_path):
    responses_df = training.serve_trained_model(spark, tiny_data, tmp_path)
    scorecard = to_scorecard(load_model(spark, tmp_path / "registry"))
    scorecard.as_table(spark).write.parquet(str(tmp_path / "model_registry.parquet"))
    (tmp_path / "batch_requests.parquet").symlink_to(
        f"{tiny_data}/batch_requests.parquet"
    )
    assert_same_rows(responses_df, run_sql(tmp_path, scoring_sql.SCORE_BATCH_CALLS))
