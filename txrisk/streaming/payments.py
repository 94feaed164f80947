"""Running aggregates over a stream of payments.

There is no watermark, so late payments are always counted. The state has one entry per customer
or per day and column, never per payment. Each micro-batch upserts the aggregates that changed;
since they are cumulative, replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions import literals, times
from txrisk.functions.kinds import NUMERIC, get_columns_by_kind
from txrisk.functions.numbers import number
from txrisk.operators.features.customers import summarize_customers
from txrisk.schema import CUSTOMER, CUSTOMER_FIGURES, PAYMENT_SCHEMA, TIME
from txrisk.sources.tables import build_file_stream_reader
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.stores import KeyedTable
from txrisk.streaming.runner import Pace, start


def _read_payment_stream(
    spark: SparkSession, source: AnyPath, trigger: Pace
) -> DataFrame:
    return (
        build_file_stream_reader(spark, trigger.files_per_batch)
        .schema(PAYMENT_SCHEMA)
        .parquet(str(source))
    )


def get_customer_aggregates_table(spark: SparkSession, sink: AnyPath) -> KeyedTable:
    """Return the table maintained by ``track_customer_aggregates``."""
    return KeyedTable(Location(spark, sink), [CUSTOMER])


def track_customer_aggregates(
    spark: SparkSession,
    source: AnyPath,
    sink: AnyPath,
    checkpoint_dir: AnyPath,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Maintain each customer's latest payment time, payment count and four amount aggregates."""
    payments_df = _read_payment_stream(spark, source, trigger).filter(
        f"{CUSTOMER} IS NOT NULL"
    )
    last_time_expr = f"{times.utc_timestamp('last_instant')} AS last_time"
    summary_df = summarize_customers(payments_df)
    aggregates_df = summary_df.selectExpr(
        CUSTOMER, last_time_expr, "frequency", *CUSTOMER_FIGURES
    )
    return start(
        aggregates_df,
        get_customer_aggregates_table(spark, sink).upsert,
        checkpoint_dir,
        trigger,
        "update",
    )


def compute_daily_profile(payments_df: DataFrame) -> DataFrame:
    """Compute row and missing counts, mean, stddev, min and max per numeric column and UTC day.

    Payments without a valid time are grouped under 'unknown'.
    """
    numeric_columns = get_columns_by_kind(payments_df, NUMERIC)
    return (
        payments_df.selectExpr(
            f"{times.utc_date(times.to_epoch_seconds(TIME))} AS day", *numeric_columns
        )
        .selectExpr(
            "day",
            f"posexplode({literals.array(map(number, numeric_columns))}) AS (at, value)",
        )
        .groupBy("day", "at")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(*) - count(value) AS missing_count"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS std"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .selectExpr(
            "coalesce(string(day), 'unknown') AS payment_day",
            f"{literals.name_at_index(numeric_columns, 'at')} AS column_name",
            "* EXCEPT (day, at)",
        )
    )


def get_daily_profile_table(spark: SparkSession, sink: AnyPath) -> KeyedTable:
    """Return the table maintained by ``track_daily_profile``."""
    return KeyedTable(Location(spark, sink), ["payment_day", "column_name"], buckets=1)


def track_daily_profile(
    spark: SparkSession,
    source: AnyPath,
    sink: AnyPath,
    checkpoint_dir: AnyPath,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Maintain the result of ``compute_daily_profile`` over all payments received so far."""
    profile_df = compute_daily_profile(_read_payment_stream(spark, source, trigger))
    return start(
        profile_df,
        get_daily_profile_table(spark, sink).upsert,
        checkpoint_dir,
        trigger,
        "update",
    )
