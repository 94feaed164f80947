"""Backtest every registered version of a model against known customer outcomes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.features.derived import (
    PaymentHistory,
    compute_mean_amount,
    with_amount_ratio,
)
from txrisk.operators.learning import metrics
from txrisk.operators.learning.examples import build_labelled_examples
from txrisk.operators.scoring.models import load_versions
from txrisk.schema import LABEL, MODEL_NAME
from txrisk.session import run_concurrently
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.scratch import materialize, scratch_scope
from txrisk.storage.stores import NumberedFolders
from txrisk.storage.tables import create_small_table

_VERSION_KEY = ["model_version"]
_METRIC_COLUMNS = [
    "tp",
    "fp",
    "fn",
    "tn",
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
]


def backtest_versions(
    payments: DataFrame,
    labels: DataFrame,
    registry: AnyPath,
    output: AnyPath,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Compute each version's confusion matrix, metrics and exact ROC AUC without refitting.

    The evaluation set is the deduplicated payments of the customers in ``labels``. Customer
    aggregates and the mean amount are computed over all payments. The report is written as the
    next revision in ``<output>/<model_name>``. The registry is not modified.
    """
    spark = payments.sparkSession
    models = load_versions(spark, registry, model_name)
    history = PaymentHistory(payments, labels)
    revisions = NumberedFolders(Location(spark, output) / model_name, "revision")
    with scratch_scope(spark), revisions.publish_next() as staging_dir:
        tasks = [
            lambda: build_labelled_examples(history),
            lambda: compute_mean_amount(payments),
        ]
        examples = with_amount_ratio(*run_concurrently(spark, tasks))
        scored_dfs = (
            model.score(examples).selectExpr(
                f"{model.version} AS model_version", f"{LABEL} AS actual", "probability"
            )
            for model in models
        )
        scores = materialize(reduce(DataFrame.union, scored_dfs))
        report = (
            create_small_table(
                spark, ([model.version] for model in models), "model_version int"
            )
            .join(
                metrics.classification_metrics(scores, _VERSION_KEY),
                _VERSION_KEY,
                "left",
            )
            .join(metrics.roc_auc(scores, _VERSION_KEY), _VERSION_KEY, "left")
            .fillna(0, _METRIC_COLUMNS)
        )
        example_count = F.expr("tp + fp + fn + tn AS example_count")
        report.select(
            *_VERSION_KEY, example_count, *_METRIC_COLUMNS, "roc_auc"
        ).write.parquet(staging_dir.path)
    return spark.read.parquet(revisions.latest().path)
