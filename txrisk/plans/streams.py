"""Named queries that stream all available data from a table and return the result.

When rerun with the same ``output``, each resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.ingest import DeliveryStore
from txrisk.jobs.score import RequestResults
from txrisk.schema import CUSTOMER
from txrisk.sources.tables import read_table, table_path, table_stream_path
from txrisk.storage.files import Location
from txrisk.storage.scratch import resolve_output_folder
from txrisk.streaming import deliveries, payments, requests


def _get_sink_and_checkpoint(
    spark: SparkSession, output: str | None, job: str
) -> tuple[Location, Location]:
    folder = resolve_output_folder(spark, output, job)
    return folder / "sink", folder / "progress"


def _get_log_and_registry_paths(data_dir: str) -> tuple[str, str]:
    return table_stream_path(data_dir, "score_requests"), table_path(
        data_dir, "model_registry"
    )


def stream_delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered CSV files and return the per-file audit log."""
    sink, checkpoint = _get_sink_and_checkpoint(spark, output, "stream_delivery_audit")
    source = table_stream_path(data_dir, "payment_csv")
    deliveries.ingest_line_tables(spark, source, sink, checkpoint).awaitTermination()
    return DeliveryStore(sink).ledger()


def stream_customer_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each customer's latest payment time and amount statistics."""
    sink, checkpoint = _get_sink_and_checkpoint(
        spark, output, "stream_customer_figures"
    )
    source = table_stream_path(data_dir, "payments")
    payments.track_customer_aggregates(
        spark, source, sink, checkpoint
    ).awaitTermination()
    return payments.get_customer_aggregates_table(spark, sink).read()


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily missing-value counts and summary statistics for each numeric column."""
    sink, checkpoint = _get_sink_and_checkpoint(spark, output, "stream_daily_profile")
    source = table_stream_path(data_dir, "payments")
    payments.track_daily_profile(spark, source, sink, checkpoint).awaitTermination()
    return payments.get_daily_profile_table(spark, sink).read()


def score_request_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the request stream and return exactly one response per valid request."""
    sink, checkpoint = _get_sink_and_checkpoint(spark, output, "score_request_stream")
    requests.score_requests(
        spark, *_get_log_and_registry_paths(data_dir), sink, checkpoint
    ).awaitTermination()
    responses = RequestResults.at(sink).responses.read()
    return responses.drop("received_at", "known_customer", "model_source")


def stream_score_with_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score requests, overriding caller-supplied aggregates with those from the payment history."""
    sink, checkpoint = _get_sink_and_checkpoint(
        spark, output, "stream_score_with_history"
    )
    history = read_table(spark, data_dir, "payments")
    source, registry = _get_log_and_registry_paths(data_dir)
    query = requests.score_requests_with_history(
        history, source, registry, sink, checkpoint
    )
    query.awaitTermination()
    responses = RequestResults.at(sink).responses.read()
    return responses.select(
        "request_id", CUSTOMER, "known_customer", "probability_of_default", "risk_level"
    )


def stream_hourly_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hourly counts of requests, invalid requests and decisions."""
    sink, checkpoint = _get_sink_and_checkpoint(
        spark, output, "stream_hourly_decisions"
    )
    source, registry = _get_log_and_registry_paths(data_dir)
    requests.track_hourly_decisions(
        spark, source, registry, sink, checkpoint
    ).awaitTermination()
    return requests.get_hourly_decisions_table(spark, sink).read()


def stream_latest_decision(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest risk decision for each customer."""
    sink, checkpoint = _get_sink_and_checkpoint(spark, output, "stream_latest_decision")
    source, registry = _get_log_and_registry_paths(data_dir)
    requests.track_latest_decisions(
        spark, source, registry, sink, checkpoint
    ).awaitTermination()
    return requests.get_latest_decisions_table(spark, sink).read()
