"""Streaming ingestion of CSV deliveries. Read the results with ``DeliveryStore``."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.jobs.ingest import DeliveryStore
from txrisk.schema import CSV_LINE_SCHEMA
from txrisk.sources.csv_files import add_line_numbers, read_text
from txrisk.sources.tables import build_file_stream_reader
from txrisk.storage.files import AnyPath, Location
from txrisk.streaming.runner import Pace, start


def ingest_csv_files(
    spark: SparkSession,
    source: AnyPath,
    sink: AnyPath,
    checkpoint_dir: AnyPath,
    trigger: Pace = Pace(),
    column_aliases: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Ingest every CSV file that is moved into the ``source`` directory.

    Spark's file source processes each path once. If senders reuse file names, use
    ``ingest_folder`` instead.
    """
    store = DeliveryStore(Location(spark, sink), column_aliases)
    text_df = read_text(
        build_file_stream_reader(spark, trigger.files_per_batch), str(source)
    )
    return start(
        text_df,
        lambda batch_df: store.load(add_line_numbers(batch_df)),
        checkpoint_dir,
        trigger,
    )


def ingest_line_tables(
    spark: SparkSession,
    source: AnyPath,
    sink: AnyPath,
    checkpoint_dir: AnyPath,
    trigger: Pace = Pace(),
    column_aliases: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Ingest deliveries that arrive as Parquet tables of numbered lines, whole or in parts."""
    store = DeliveryStore(Location(spark, sink), column_aliases)
    lines_df = (
        build_file_stream_reader(spark, trigger.files_per_batch)
        .schema(CSV_LINE_SCHEMA)
        .parquet(str(source))
    )
    return start(lines_df, store.load, checkpoint_dir, trigger)
