"""Batch scoring jobs for logged calls and requests, partner files and the full payment history.

Every job loads its model first, so it fails fast if none is available. ``fallback`` is a backup
to use if the registry cannot be read, and ``names`` provides aliases for field names.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.jobs.ingest import ingest_folder, ingest_lines, filter_by_files
from txrisk.operators.features.derived import (
    PaymentHistory,
    compute_mean_amount,
    with_amount_ratio,
)
from txrisk.operators.scoring.models import ModelLookupResult, find_model, load_model
from txrisk.operators.scoring.responses import (
    RESPONSE_COLUMNS,
    build_responses,
    with_call_aggregates,
    with_decision,
    with_file_aggregates,
)
from txrisk.schema import (
    CUSTOMER,
    MODEL_NAME,
    PARTNER_COLUMN_MAPPING,
    PAYMENT_ID,
    to_ddl,
)
from txrisk.session import run_concurrently
from txrisk.sources.requests import (
    ERROR_SUMMARY,
    IS_VALID,
    validate_batch_calls,
    validate_requests,
)
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.scratch import materialize, scratch_scope
from txrisk.storage.stores import (
    ArrivalLog,
    KeyedTable,
    NumberedFolders,
    collect_received_hours,
)

REQUEST_KEY_SCHEMA = "request_id bigint, received_at timestamp_ntz"
_CALL_KEY_SCHEMA = "call_id bigint, received_at timestamp_ntz"


def _with_null_known_customer(requests: DataFrame) -> DataFrame:
    return requests.withColumn("known_customer", F.lit(None).cast("boolean"))


class RequestResults(NamedTuple):
    """Output tables for single requests. Each request is written to exactly one of them.

    ``known_customer`` is null in responses scored without a payment history, and
    ``model_source`` records whether the model came from the registry or its fallback.
    """

    responses: ArrivalLog
    rejects: ArrivalLog

    @classmethod
    def at(cls, output_dir: Location) -> "RequestResults":
        schema = (
            f"{CUSTOMER} string, known_customer boolean, {to_ddl(RESPONSE_COLUMNS)}"
        )
        schema = f"{REQUEST_KEY_SCHEMA}, {schema}, model_source string"
        return cls(
            ArrivalLog(output_dir / "responses", "request_id", schema),
            ArrivalLog(
                output_dir / "rejects",
                "request_id",
                f"{REQUEST_KEY_SCHEMA}, reason string",
            ),
        )

    def answer(
        self,
        validated_df: DataFrame,
        found: ModelLookupResult,
        with_figures: Callable[[DataFrame], DataFrame] = _with_null_known_customer,
    ) -> None:
        """Append responses for new valid requests and rejects for new invalid ones."""
        with scratch_scope(validated_df.sparkSession):
            requests = materialize(validated_df.distinct())
            hours = collect_received_hours(requests)
            responses_df = build_responses(
                with_figures(requests.filter(IS_VALID)), found.model
            )
            responses_df = responses_df.withColumn("model_source", F.lit(found.source))
            rejects_df = requests.filter(f"NOT {IS_VALID}").withColumn(
                "reason", F.expr(ERROR_SUMMARY)
            )
            run_concurrently(
                validated_df.sparkSession,
                [
                    lambda: self.responses.append_new(responses_df, hours),
                    lambda: self.rejects.append_new(rejects_df, hours),
                ],
            )


def score_request_log(
    log: DataFrame,
    registry: AnyPath,
    output: AnyPath,
    model_name: str = MODEL_NAME,
    fallback: AnyPath | None = None,
    names: Mapping[str, str] | None = None,
) -> RequestResults:
    """Score logged single requests from their own fields, skipping those already in ``output``."""
    model_lookup = find_model(log.sparkSession, registry, model_name, fallback)
    results = RequestResults.at(Location(log.sparkSession, output))
    results.answer(validate_requests(log, names), model_lookup)
    return results


class CallResults(NamedTuple):
    """Output tables for batch calls."""

    responses: ArrivalLog
    rejects: ArrivalLog

    @classmethod
    def at(cls, output_dir: Location) -> "CallResults":
        schema = f"{_CALL_KEY_SCHEMA}, record_no int, {CUSTOMER} string, {to_ddl(RESPONSE_COLUMNS)}"
        return cls(
            ArrivalLog(output_dir / "responses", "call_id", schema),
            ArrivalLog(
                output_dir / "rejects", "call_id", f"{_CALL_KEY_SCHEMA}, reason string"
            ),
        )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add each call's rejection ``reason`` to all of its records, or null if it is accepted."""
    record_reason = f"concat_ws(': ', concat('record ', record_no), {ERROR_SUMMARY})"
    record_error = f"if({IS_VALID}, NULL, struct(record_no, {record_reason} AS reason))"
    first_error = f"min({record_error}) OVER (PARTITION BY call_id)"
    return records.selectExpr("*", f"({first_error}).reason AS reason")


def score_batch_calls(
    calls: DataFrame,
    registry: AnyPath,
    output: AnyPath,
    model_name: str = MODEL_NAME,
    fallback: AnyPath | None = None,
    names: Mapping[str, str] | None = None,
) -> CallResults:
    """Score every record in new batch calls, computing customer aggregates within each call.

    One invalid record rejects the entire call. Calls already in ``output`` are not written again.
    """
    spark = calls.sparkSession
    model = load_model(spark, registry, model_name, fallback)
    results = CallResults.at(Location(spark, output))
    responses_df = build_responses(
        with_call_aggregates(with_rejection_reason(validate_batch_calls(calls, names))),
        model,
    )
    columns = (
        "call_id",
        "received_at",
        "record_no",
        CUSTOMER,
        "reason",
        *RESPONSE_COLUMNS,
    )
    with scratch_scope(spark):
        outcomes_df = materialize(responses_df.select(*columns))
        hours = collect_received_hours(outcomes_df)
        rejects_df = outcomes_df.filter(
            "reason IS NOT NULL AND coalesce(record_no, 1) = 1"
        )
        run_concurrently(
            spark,
            [
                lambda: results.responses.append_new(
                    outcomes_df.filter("reason IS NULL"), hours
                ),
                lambda: results.rejects.append_new(rejects_df, hours),
            ],
        )
    return results


def score_partner_files(
    spark: SparkSession,
    source: DataFrame | AnyPath,
    registry: AnyPath,
    output: AnyPath,
    names: Mapping[str, str] = PARTNER_COLUMN_MAPPING,
    model_name: str = MODEL_NAME,
    fallback: AnyPath | None = None,
) -> DataFrame:
    """Ingest a folder of CSV files, or a DataFrame of their lines, and score each file as a batch.

    Valid and quarantined records go to the ``DeliveryStore`` in ``<output>/deliveries``. Returns
    all decisions, one per record; previously scored files add no rows.
    """
    model = load_model(spark, registry, model_name, fallback)
    output_dir = Location(spark, output)
    decisions = KeyedTable(output_dir / "decisions", ["file_id", "line_no"])
    if isinstance(source, DataFrame):
        store = ingest_lines(source, output_dir / "deliveries", names)
    else:
        store = ingest_folder(spark, source, output_dir / "deliveries", names)

    def score_and_upsert(records: DataFrame) -> None:
        file_records = filter_by_files(
            store.records(), materialize(records.select("file_id").distinct())
        )
        scored_df = build_responses(
            with_file_aggregates(materialize(file_records)), model
        )
        decisions.upsert(
            scored_df.select(*decisions.keys, PAYMENT_ID, CUSTOMER, *RESPONSE_COLUMNS)
        )

    store.feed("decisions", score_and_upsert)
    return decisions.read()


def _revisions(output_dir: Location, model_name: str, version: int) -> NumberedFolders:
    return NumberedFolders(output_dir / model_name / f"version={version}", "revision")


def rescore_history(
    payments: DataFrame,
    registry: AnyPath,
    output: AnyPath,
    model_name: str = MODEL_NAME,
    fallback: AnyPath | None = None,
) -> DataFrame:
    """Score every payment with the latest model, using aggregates over the full table.

    Publishes the scores as a new revision for that model version and returns them. Scores for
    other versions are unchanged.
    """
    spark = payments.sparkSession
    model = load_model(spark, registry, model_name, fallback)
    output_dir = Location(spark, output)
    revisions = _revisions(output_dir, model.name, model.version)
    with scratch_scope(spark), revisions.publish_next() as staging_dir:
        scans = [
            PaymentHistory(payments).features,
            lambda: compute_mean_amount(payments),
        ]
        scores = with_decision(
            model.score(with_amount_ratio(*run_concurrently(spark, scans))), model
        )
        scores.select(PAYMENT_ID, CUSTOMER, *RESPONSE_COLUMNS).write.parquet(
            staging_dir.path
        )
    return read_history_scores(output_dir, model.version, model.name)


def read_history_scores(
    output_dir: Location, version: int, model_name: str = MODEL_NAME
) -> DataFrame:
    """Read the latest revision of the scores that ``rescore_history`` wrote for a model version."""
    return output_dir.spark.read.parquet(
        _revisions(output_dir, model_name, version).latest().path
    )
