"""Score individual requests as they arrive and monitor the resulting decisions.

The source is a landing directory of Parquet files with ``request_id``, ``received_at`` and the
raw JSON ``payload``. Every stream loads its model first, so it fails fast if none is available.
``fallback`` is the backup model to use if the registry cannot be read, and ``names`` holds extra
aliases for request fields. ``progress`` is the checkpoint location and ``pace`` is the trigger
configuration.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.verdicts import RISK_BANDS
from txrisk.jobs.score import REQUEST_KEY_SCHEMA, RequestResults
from txrisk.operators.features.customers import summarize_customers
from txrisk.operators.scoring.models import find_model, load_model
from txrisk.operators.scoring.responses import build_responses, with_history_figures
from txrisk.schema import CUSTOMER, CUSTOMER_FIGURES, REQUEST_LOG_SCHEMA
from txrisk.sources.requests import IS_VALID, validate_requests
from txrisk.sources.tables import build_file_stream_reader
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.scratch import materialize
from txrisk.storage.stores import (
    ArrivalLog,
    KeyedTable,
    NumberedFolders,
    collect_received_hours,
)
from txrisk.streaming.runner import Pace, start


def _read_validated_request_stream(
    spark: SparkSession, source: AnyPath, pace: Pace, names: Mapping[str, str] | None
) -> DataFrame:
    reader = build_file_stream_reader(spark, pace.files_per_batch).schema(
        REQUEST_LOG_SCHEMA
    )
    return validate_requests(reader.parquet(str(source)), names)


def score_requests(
    spark: SparkSession,
    source: AnyPath,
    registry: AnyPath,
    sink: AnyPath,
    progress: AnyPath,
    pace: Pace = Pace(),
    fallback: AnyPath | None = None,
    names: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Score each request once, using only its own fields. See ``RequestResults``."""
    resolved_model = find_model(spark, registry, fallback=fallback)
    process_batch = partial(
        RequestResults.at(Location(spark, sink)).answer, found=resolved_model
    )
    return start(
        _read_validated_request_stream(spark, source, pace, names),
        process_batch,
        progress,
        pace,
    )


def score_requests_with_history(
    history_df: DataFrame,
    source: AnyPath,
    registry: AnyPath,
    sink: AnyPath,
    progress: AnyPath,
    pace: Pace = Pace(),
    fallback: AnyPath | None = None,
    names: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Like ``score_requests``, but override known customers' aggregates from payment history.

    A snapshot of the customer aggregates is written to the sink each time the stream starts.
    """
    spark = history_df.sparkSession
    resolved_model = find_model(spark, registry, fallback=fallback)
    snapshots = NumberedFolders(Location(spark, sink) / "customer_figures", "revision")
    with snapshots.publish_next() as staging:
        summarize_customers(history_df).select(
            CUSTOMER, *CUSTOMER_FIGURES
        ).write.parquet(staging.path)
    customers_df = spark.read.parquet(snapshots.latest().path)

    process_batch = partial(
        RequestResults.at(Location(spark, sink)).answer,
        found=resolved_model,
        with_figures=partial(with_history_figures, customers=customers_df),
    )
    return start(
        _read_validated_request_stream(spark, source, pace, names),
        process_batch,
        progress,
        pace,
    )


def get_hourly_decisions_table(spark: SparkSession, sink: AnyPath) -> KeyedTable:
    """Return the table maintained by ``track_hourly_decisions``."""
    return KeyedTable(Location(spark, sink) / "hours", ["hour_start"], buckets=1)


def _aggregate_hourly_decisions(decisions_df: DataFrame) -> DataFrame:
    levels = [level for _, level, _ in reversed(RISK_BANDS)]
    return (
        decisions_df.groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr("count_if(risk_level IS NULL) AS invalid_count"),
            *(
                F.expr(f"count_if(risk_level = '{level}') AS {level.lower()}_count")
                for level in levels
            ),
            F.expr("avg(probability) AS mean_probability"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )


def track_hourly_decisions(
    spark: SparkSession,
    source: AnyPath,
    registry: AnyPath,
    sink: AnyPath,
    progress: AnyPath,
    pace: Pace = Pace(),
    fallback: AnyPath | None = None,
    names: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Maintain deduplicated hourly counts of requests, invalid requests and decisions.

    Decisions are appended to a deduplicated log. The hours affected by a batch are then recomputed
    from that log, which keeps the counts correct for both late requests and replayed batches.
    """
    model = load_model(spark, registry, fallback=fallback)
    hourly_table = get_hourly_decisions_table(spark, sink)
    schema = f"{REQUEST_KEY_SCHEMA}, probability double, risk_level string"
    decision_log = ArrivalLog(Location(spark, sink) / "decisions", "request_id", schema)
    decisions_df = build_responses(
        _read_validated_request_stream(spark, source, pace, names), model
    ).selectExpr(
        "request_id",
        "received_at",
        *(
            f"if({IS_VALID}, {name}, NULL) AS {name}"
            for name in ("probability", "risk_level")
        ),
    )

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        affected_hours = collect_received_hours(deduplicated_df)
        decision_log.append_new(deduplicated_df, affected_hours)
        hourly_table.upsert(
            _aggregate_hourly_decisions(decision_log.read(affected_hours))
        )

    return start(decisions_df, process_batch, progress, pace)


def get_latest_decisions_table(spark: SparkSession, sink: AnyPath) -> KeyedTable:
    """Return the table maintained by ``track_latest_decisions``."""
    return KeyedTable(Location(spark, sink), [CUSTOMER])


def track_latest_decisions(
    spark: SparkSession,
    source: AnyPath,
    registry: AnyPath,
    sink: AnyPath,
    progress: AnyPath,
    pace: Pace = Pace(),
    fallback: AnyPath | None = None,
    names: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Maintain the decision for each customer's most recently received valid request.

    The state is a maximum per customer, so duplicate or late requests cannot replace a newer one.
    """
    model = load_model(spark, registry, fallback=fallback)
    risk_columns = ("probability_of_default", "risk_level", "recommendation")
    decision_columns = ("request_id", "received_at", *risk_columns)
    latest_df = (
        build_responses(
            _read_validated_request_stream(spark, source, pace, names).filter(IS_VALID),
            model,
        )
        .groupBy(CUSTOMER)
        .agg(
            F.max_by(
                F.struct(*decision_columns), F.struct("received_at", "request_id")
            ).alias("latest")
        )
        .select(CUSTOMER, "latest.*")
    )
    return start(
        latest_df,
        get_latest_decisions_table(spark, sink).upsert,
        progress,
        pace,
        "update",
    )
