"""Incrementally update the payment history and the customer RFM table from new deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.kinds import null_if_missing
from txrisk.jobs.ingest import DeliveryStore
from txrisk.operators.features.customers import (
    select_customer_activity,
    summarize_customers,
    with_recency,
)
from txrisk.operators.joins import lookup_join
from txrisk.schema import AMOUNT, CUSTOMER, PAYMENT_COLUMNS, PAYMENT_ID, TIME
from txrisk.session import run_concurrently
from txrisk.sources.payment_csv import DELIVERY_ORDER
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.scratch import materialize
from txrisk.storage.stores import KeyedTable


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the last delivered record for each payment, with its delivery order as ``source``."""
    value_columns = [
        name for name in records.columns if name not in (PAYMENT_ID, *DELIVERY_ORDER)
    ]
    latest = F.max(
        F.struct(F.struct(*DELIVERY_ORDER).alias("source"), *value_columns)
    ).alias("latest")
    return records.groupBy(PAYMENT_ID).agg(latest).select(PAYMENT_ID, "latest.*")


def _ingest_and_initialize(
    table: KeyedTable, initial_df: DataFrame, store: DeliveryStore, lines: DataFrame
) -> None:
    """Ingest the deliveries and concurrently initialize the table if it does not exist."""
    actions = [lambda: store.load(lines)]
    if not table.exists():
        actions.append(lambda: table.upsert(initial_df))
    run_concurrently(lines.sparkSession, actions)


def merge_deliveries(
    history: DataFrame, lines: DataFrame, output: AnyPath
) -> DataFrame:
    """Upsert delivered records into a table initialized from ``history``, one row per payment.

    ``change_kind`` is 'kept', 'inserted' or 'replaced'. Each stored row tracks its source delivery,
    so merges are idempotent and independent of file order. Only changed rows are written.
    """
    output_dir = Location(history.sparkSession, output)
    store = DeliveryStore(output_dir / "deliveries")
    target = KeyedTable(output_dir / "payments", [PAYMENT_ID])
    source_type = lines.select(*DELIVERY_ORDER).schema.simpleString()
    initial_df = (
        history.selectExpr(
            *(f"{null_if_missing(history.schema[c])} AS {c}" for c in PAYMENT_COLUMNS)
        )
        .distinct()
        .selectExpr(
            "*", "'kept' AS change_kind", f"CAST(NULL AS {source_type}) AS source"
        )
    )

    def upsert_newer(records: DataFrame) -> None:
        latest_df = materialize(_get_latest_records(records))
        stored_df = target.read(latest_df).selectExpr(
            PAYMENT_ID, "struct(change_kind, source) AS stored"
        )
        matched_df = lookup_join(
            stored_df, latest_df.select(PAYMENT_ID), PAYMENT_ID, "left_semi"
        )
        change_kind = "if(stored.change_kind <> 'inserted', 'replaced', 'inserted')"
        target.upsert(
            latest_df.join(matched_df, PAYMENT_ID, "left")
            .filter("stored.source IS NULL OR source > stored.source")
            .selectExpr(*PAYMENT_COLUMNS, f"{change_kind} AS change_kind", "source")
        )

    _ingest_and_initialize(target, initial_df, store, lines)
    store.feed("payments", upsert_newer)
    return target.read().drop("source")


def refresh_customers(
    history: DataFrame, lines: DataFrame, output: AnyPath
) -> DataFrame:
    """Refresh the stored customer RFM table, upserting only changed customers.

    A correction can retract a customer's latest payment, which a running aggregate cannot undo, so
    the metrics are recomputed in one scan of four columns. The table stores each customer's latest
    payment time; recency is derived at read time, so it also updates for unchanged customers.
    """
    output_dir = Location(history.sparkSession, output)
    store = DeliveryStore(output_dir / "deliveries")
    customers = KeyedTable(output_dir / "customers", [CUSTOMER])
    history = history.select(PAYMENT_ID, CUSTOMER, AMOUNT, TIME)
    initial_df = select_customer_activity(summarize_customers(history)).withColumn(
        "is_new", F.lit(False)
    )

    def upsert_changed(_: DataFrame) -> None:
        delivered_df = store.records().select(*DELIVERY_ORDER, *history.columns)
        latest_df = materialize(
            _get_latest_records(delivered_df).select(*history.columns)
        )
        unchanged_df = lookup_join(
            history, latest_df.select(PAYMENT_ID), PAYMENT_ID, "left_anti"
        )
        current_df = select_customer_activity(
            summarize_customers(unchanged_df.union(latest_df))
        )
        customers.upsert(_get_changed_customers(current_df, customers.read()))

    _ingest_and_initialize(customers, initial_df, store, lines)
    store.feed("customers", upsert_changed)
    return with_recency(customers.read().filter("frequency > 0"))


def _get_changed_customers(current_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return customers whose metrics changed. Those with no remaining payments get frequency 0."""
    metrics = "struct(last_instant, frequency, monetary)"
    empty_metrics = literals.struct(
        last_instant="bigint(NULL)", frequency="0L", monetary="0D"
    )
    previous_df = stored_df.selectExpr(CUSTOMER, f"{metrics} AS before", "is_new")
    return (
        current_df.selectExpr(CUSTOMER, f"{metrics} AS now")
        .unionByName(previous_df, allowMissingColumns=True)
        .groupBy(CUSTOMER)
        .agg(
            F.expr(f"coalesce(max(now), {empty_metrics}) AS now"),
            F.expr("max(before) AS before"),
            F.expr("coalesce(max(is_new), true) AS is_new"),
        )
        .filter("NOT now <=> before")
        .select(CUSTOMER, "now.*", "is_new")
    )
