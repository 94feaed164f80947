"""Named queries that evaluate tracked training runs on their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.promote import register_winners
from txrisk.operators.learning import metrics
from txrisk.sources.tables import read_table
from txrisk.storage.scratch import resolve_output_folder


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the holdout predictions."""
    return read_table(spark, data_dir, "holdout_scores").distinct()


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and five classification metrics for each run."""
    return metrics.classification_metrics(_read_holdout_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return metrics.roc_auc(_read_holdout_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC for each run using bounded-size sketches."""
    return metrics.approx_roc_auc(_read_holdout_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision curves per run, to check the approve and reject thresholds."""
    return metrics.threshold_sweep(_read_holdout_scores(spark, data_dir))


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed bad outcomes per run and risk band."""
    return metrics.band_outcomes(_read_holdout_scores(spark, data_dir))


def register_best_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the best run of every training session as the next model version."""
    return register_winners(
        read_table(spark, data_dir, "training_runs"),
        _read_holdout_scores(spark, data_dir),
        read_table(spark, data_dir, "model_registry"),
        resolve_output_folder(spark, output, "register_best_runs"),
    )
