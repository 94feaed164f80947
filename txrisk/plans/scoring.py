"""Named queries that score with the registered scorecards and audit their decisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import score
from txrisk.jobs.backtest import backtest_versions
from txrisk.operators.features.derived import PaymentHistory, with_date_features
from txrisk.operators.learning.registry import FALLBACK, REGISTRY
from txrisk.operators.scoring import audit
from txrisk.operators.scoring.models import publish_scorecard
from txrisk.operators.scoring.scorecard import Scorecard, load_latest_scorecards
from txrisk.sources.requests import get_valid_requests
from txrisk.sources.tables import read_table, table_path
from txrisk.storage.scratch import resolve_output_folder
from txrisk.storage.tables import write_table


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_date_features(
        get_valid_requests(read_table(spark, data_dir, "score_requests"))
    )


def _load_latest_scorecards(
    spark: SparkSession, data_dir: str, count: int = 1
) -> list[Scorecard]:
    return load_latest_scorecards(read_table(spark, data_dir, "model_registry"), count)


def score_batch_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and score the logged batch calls, and return the stored responses."""
    results = score.score_batch_calls(
        read_table(spark, data_dir, "batch_requests"),
        table_path(data_dir, "model_registry"),
        resolve_output_folder(spark, output, "score_batch_calls"),
    )
    return results.responses.read().drop("received_at")


def rescore_payment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the full payment history with the latest model and save the results."""
    return score.rescore_history(
        read_table(spark, data_dir, "payments"),
        table_path(data_dir, "model_registry"),
        resolve_output_folder(spark, output, "rescore_payment_history"),
    )


def score_partner_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV files with partner-specific column names and score each file as one batch."""
    return score.score_partner_files(
        spark,
        read_table(spark, data_dir, "partner_csv"),
        table_path(data_dir, "model_registry"),
        resolve_output_folder(spark, output, "score_partner_files"),
    )


def score_through_outage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lost_at: datetime = datetime(2026, 2, 19),
) -> DataFrame:
    """Simulate a registry outage and return each valid request's response and model source.

    The latest scorecard is published with a fallback copy and scores requests before ``lost_at``.
    A second run receives all requests and an empty registry, and scores the rest with the fallback.
    """
    folder = resolve_output_folder(spark, output, "score_through_outage")
    publish_scorecard(*_load_latest_scorecards(spark, data_dir), folder)
    sink = folder / "sink"
    fallback = folder / FALLBACK
    request_log = read_table(spark, data_dir, "score_requests")
    pre_outage_requests = request_log.filter(f"received_at < TIMESTAMP_NTZ '{lost_at}'")
    score.score_request_log(
        pre_outage_requests, folder / REGISTRY, sink, fallback=fallback
    )
    with folder.temporary_child() as empty_registry:
        empty_registry.make_folder()
        results = score.score_request_log(
            request_log, empty_registry, sink, fallback=fallback
        )
    return results.responses.read().drop("received_at", "known_customer")


def backtest_model_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each registered model version against the known labels over the full history."""
    return backtest_versions(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "risk_labels"),
        table_path(data_dir, "model_registry"),
        resolve_output_folder(spark, output, "backtest_model_versions"),
    )


def align_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the requests as the latest model's input matrix and return the nonzero inputs."""
    [scorecard] = _load_latest_scorecards(spark, data_dir)
    folder = resolve_output_folder(spark, output, "align_features")
    matrix = write_table(
        audit.build_input_matrix(_load_valid_requests(spark, data_dir), scorecard),
        folder / "matrix",
    )
    (folder / "terms.json").write_json([term.name for term in scorecard.terms])
    return audit.explode_nonzero_inputs(matrix, scorecard)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increased risk most for each request that was not approved."""
    [scorecard] = _load_latest_scorecards(spark, data_dir)
    return audit.get_top_risk_reasons(_load_valid_requests(spark, data_dir), scorecard)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk band migration of logged requests from the previous model to the latest."""
    latest, previous = _load_latest_scorecards(spark, data_dir, 2)
    return audit.compute_band_migration(
        _load_valid_requests(spark, data_dir), previous, latest
    )


def compute_request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from payment history to live requests, to detect when to retrain."""
    [scorecard] = _load_latest_scorecards(spark, data_dir)
    history = PaymentHistory(read_table(spark, data_dir, "payments"))
    return audit.feature_drift(
        history.feature_counts(), _load_valid_requests(spark, data_dir), scorecard
    )
