"""Named queries that train, tune, compare and publish models."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.verdicts import risk_band
from txrisk.jobs import studies, train
from txrisk.jobs.score import score_batch_calls
from txrisk.operators.features.derived import with_date_features
from txrisk.operators.features.encoder import FeatureEncoder
from txrisk.operators.learning.candidates import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    STANDARD_CANDIDATES,
    TREE,
    Candidate,
)
from txrisk.operators.learning.coefficients import fit_woe_coefficients
from txrisk.operators.learning.examples import encode_examples, build_labelled_examples
from txrisk.operators.learning.model import RiskModel
from txrisk.operators.learning.registry import FALLBACK, REGISTRY, publish_model
from txrisk.operators.scoring.export import to_scorecard
from txrisk.operators.scoring.models import load_model
from txrisk.plans.features import labelled_history
from txrisk.schema import AMOUNT, LABEL, PAYMENT_ID, SEED
from txrisk.sources.requests import get_valid_requests
from txrisk.sources.tables import read_table
from txrisk.storage.scratch import resolve_output_folder, scratch_scope
from txrisk.storage.tables import create_small_table, write_table

_LEADERBOARD = (
    "candidate",
    "run_order",
    "test_count",
    "best_params",
    "tp",
    "fp",
    "fn",
    "tn",
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
    "roc_auc_hard",
    "roc_auc",
    "is_winner",
)


def _train(
    spark: SparkSession, data_dir: str, output: str | None, candidate: Candidate
) -> DataFrame:
    folder = resolve_output_folder(spark, output, f"train_{candidate.name}")
    return train.train_model(labelled_history(spark, data_dir), candidate, folder)


def train_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the interpretable main model, a logistic regression."""
    return _train(spark, data_dir, output, LOGISTIC.at(c=1))


def train_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a decision tree as an interpretable challenger model."""
    return _train(spark, data_dir, output, TREE.at(depth=5))


def train_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a random forest as a benchmark."""
    return _train(spark, data_dir, output, FOREST.at(depth=10))


def train_boosted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save gradient-boosted trees to measure the main model's accuracy trade-off."""
    return _train(spark, data_dir, output, BOOSTED)


def grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate every hyperparameter combination of the four classifier families."""
    folder = resolve_output_folder(spark, output, "grid_search")
    return studies.grid_search(labelled_history(spark, data_dir), folder)


def train_and_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and register a model from raw payments, and return one row per tracked run."""
    folder = resolve_output_folder(spark, output, "train_and_register")
    runs = train.train_and_register(read_table(spark, data_dir, "payments"), folder)
    return runs.select(*_LEADERBOARD)


def train_on_stored_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: Sequence[Candidate] = STANDARD_CANDIDATES,
) -> DataFrame:
    """Write the encoded payments and their ``fee`` to a feature table and train on it alone.

    Return one row per candidate and held-out payment.
    """
    folder = resolve_output_folder(spark, output, "train_on_stored_features")
    with scratch_scope(spark):
        examples = build_labelled_examples(labelled_history(spark, data_dir))
        encoder_model = FeatureEncoder(plain_inputs=()).fit(examples)
        with_fee = examples.selectExpr("*", f"transaction_value - abs({AMOUNT}) AS fee")
        encoded = encoder_model.levels.transform(encoder_model.transform(with_fee))
        features = encoded.selectExpr(
            PAYMENT_ID, LABEL, *encoder_model.inputs().values(), "fee"
        )
        stored_features = write_table(features, folder / "features")
    runs = train.train_on_features(stored_features, folder, candidates=candidates)
    predictions = train.latest_predictions(spark, folder)
    return predictions.join(runs, "candidate").selectExpr(
        "candidate",
        f"ids.{PAYMENT_ID}",
        f"actual AS {LABEL}",
        "probability",
        "best_params AS best_setting",
        "f1_score",
        "is_winner",
    )


def build_challenger_candidates() -> list[Candidate]:
    """Build example custom candidates beyond the four standard classifiers."""
    return [
        Candidate.from_grid(
            "elastic_net",
            LogisticRegression(),
            regParam=[0.001, 0.01],
            elasticNetParam=[0.5],
        ),
        Candidate.from_grid("naive_bayes", NaiveBayes(), modelType=["gaussian"]),
        Candidate.from_grid(
            "small_forest",
            RandomForestClassifier(numTrees=20, seed=SEED),
            impurity=["gini", "entropy"],
        ),
    ]


def tune_custom_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Tune, evaluate and track candidates on a shared train/test split, and register the best."""
    folder = resolve_output_folder(spark, output, "tune_custom_candidates")
    runs = train.run_session(
        labelled_history(spark, data_dir),
        folder,
        candidates or build_challenger_candidates(),
    )
    return runs.select(*_LEADERBOARD)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features for the logistic regression and a random forest."""
    candidates = [LOGISTIC.at(c=1), FOREST.at(depth=5)]
    return studies.top_features(labelled_history(spark, data_dir), candidates)


def compare_holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a row-level split inflates metrics compared with a customer-level split."""
    candidates = [LOGISTIC.at(c=1), TREE.at(depth=10)]
    return studies.holdout_check(labelled_history(spark, data_dir), candidates)


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged coefficients of a logistic regression on Weight of Evidence features."""
    fitted = fit_woe_coefficients(labelled_history(spark, data_dir))
    rows = [*fitted.weights.items(), ("intercept", fitted.intercept)]
    return create_small_table(spark, rows, "feature string, coefficient double")


def _fit_main_model(spark: SparkSession, data_dir: str) -> RiskModel:
    """Fit the feature encoder and logistic regression on all labelled payments."""
    with scratch_scope(spark):
        examples = encode_examples(
            build_labelled_examples(labelled_history(spark, data_dir))
        )
        model = RiskModel.fit(examples, LOGISTIC.at(c=1))
    return replace(model, run_id=f"{datetime.now(UTC):%Y%m%d_%H%M%S}")


def publish_and_reload_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the main model and score the requests with both the original and a reloaded copy."""
    folder = resolve_output_folder(spark, output, "publish_and_reload_model")
    published = publish_model(_fit_main_model(spark, data_dir), folder)
    reloaded = load_model(spark, folder / REGISTRY, fallback=folder / FALLBACK)

    requests = with_date_features(
        get_valid_requests(read_table(spark, data_dir, "score_requests"))
    )
    original_scores = published.score(requests).withColumnRenamed(
        "probability", "probability_before"
    )
    return reloaded.score(original_scores).selectExpr(
        "request_id",
        "transaction_count",
        "probability_before",
        "probability AS probability_after",
        f"{risk_band('probability')['risk_level']} AS risk_level",
    )


def serve_trained_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the main model and score the logged batch calls using that registry."""
    folder = resolve_output_folder(spark, output, "serve_trained_model")
    publish_model(_fit_main_model(spark, data_dir), folder)
    calls = read_table(spark, data_dir, "batch_requests")
    results = score_batch_calls(calls, folder / REGISTRY, folder / "calls")
    return results.responses.read().drop("received_at")


def export_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the main model, export it as a scorecard and return the scorecard's terms."""
    folder = resolve_output_folder(spark, output, "export_scorecard")
    model = publish_model(_fit_main_model(spark, data_dir), folder)
    scorecard_df = to_scorecard(model).as_table(spark)
    stored_scorecard = write_table(
        scorecard_df, folder / "scorecards" / f"part={model.version}"
    )
    return stored_scorecard.selectExpr(
        "intercept", "posexplode(terms) AS (at, term)"
    ).selectExpr(
        "at + 1 AS term_no",
        "term.kind",
        "term.feature",
        "term.category",
        "array_size(term.woe) AS bin_count",
        "term.if_missing",
        "term.weight",
        "intercept",
    )
