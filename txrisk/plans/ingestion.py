"""Named queries over raw input: delivered CSV files and logged JSON requests."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.ingest import ingest_lines
from txrisk.jobs.upkeep import merge_deliveries, refresh_customers
from txrisk.schema import PAYMENT_COLUMNS
from txrisk.sources import payment_csv, requests
from txrisk.sources.tables import read_table
from txrisk.storage.scratch import resolve_output_folder


def ingest_payment_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered files, quarantine invalid lines and return the stored records."""
    lines = read_table(spark, data_dir, "payment_csv")
    store = ingest_lines(
        lines, resolve_output_folder(spark, output, "ingest_payment_csv")
    )
    return store.records().select("file_id", *PAYMENT_COLUMNS)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid CSV lines with their rejection reasons, for reporting to the sender."""
    classified_df = payment_csv.classify_lines(
        read_table(spark, data_dir, "payment_csv")
    )
    return classified_df.filter("outcome = 'bad'").select(
        "file_id", "line_no", "reason", "line_text"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to detect schema drift."""
    return payment_csv.infer_column_types(read_table(spark, data_dir, "payment_csv"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric fields of complete lines, using 0 for unparseable values to keep every row."""
    return payment_csv.coerce_numbers(read_table(spark, data_dir, "payment_csv"))


def merge_payment_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered payments and corrections and return the updated payment history."""
    history, lines = (
        read_table(spark, data_dir, name) for name in ("payments", "payment_csv")
    )
    return merge_deliveries(
        history, lines, resolve_output_folder(spark, output, "merge_payment_csv")
    )


def refresh_customer_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply delivered payments and corrections to the stored customer RFM table and return it."""
    history, lines = (
        read_table(spark, data_dir, name) for name in ("payments", "payment_csv")
    )
    return refresh_customers(
        history, lines, resolve_output_folder(spark, output, "refresh_customer_rfm")
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid scoring requests into a typed DataFrame."""
    return requests.get_valid_requests(read_table(spark, data_dir, "score_requests"))


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors for each invalid scoring request."""
    return requests.get_validation_errors(read_table(spark, data_dir, "score_requests"))


def batch_call_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all batch call validation errors; ``record_no`` is null for a malformed payload."""
    records = requests.validate_batch_calls(
        read_table(spark, data_dir, "batch_requests")
    )
    return records.selectExpr("call_id", "record_no", "inline(faults)")
