"""Batch and streaming readers for input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader

from txrisk.functions.literals import quoted
from txrisk.schema import AMOUNT, CUSTOMER, PAYMENT_COLUMNS, PAYMENT_ID, TIME
from txrisk.storage.files import AnyPath

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
_CORRUPT_RECORD_COLUMN = "_malformed_row"
# Payment column aliases used in exports, lowercased and with separators removed.
_COLUMN_ALIASES = {"value": "transactionvalue"}


def table_path(data_dir: AnyPath, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: AnyPath, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_stream_path(data_dir: AnyPath, name: str) -> str:
    """Return the table path as a glob, since a streaming source cannot monitor a single file."""
    return f"{data_dir}/{{{name}.parquet}}"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a streaming reader for files arriving in a directory.

    By default, Spark skips files modified more than a week before the newest file. Late-arriving
    files may retain an old modification time, so the age limit is effectively disabled.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _resolve_csv_options(spark: SparkSession, path: str) -> dict:
    """Return options for reading CSV files losslessly; raise ``ValueError`` on a malformed row.

    Files are splittable only if no quoted field spans multiple lines, so that is checked first.
    """
    has_unbalanced_quotes = """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    is_multiline = not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    options = _CSV_OPTIONS | {"multiLine": is_multiline}
    string_schema = spark.read.csv(path, **options).schema
    if string_schema.names:
        schema = StructType(
            [*string_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        )
        df = spark.read.csv(
            path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
        )
        if malformed := df.filter(f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL").first():
            raise ValueError(
                f"a row in {path} does not fit its header: {malformed[-1][:200]!r}"
            )
    return options


def read_csv_with_inferred_schema(spark: SparkSession, path: AnyPath) -> DataFrame:
    """Read CSV files that share a header, inferring the schema from all rows.

    Dates and timestamps remain strings, and quoted fields may span multiple lines. A row with
    too many or too few fields raises ``ValueError``.
    """
    options = _resolve_csv_options(spark, str(path))
    inferred_schema = spark.read.csv(str(path), inferSchema=True, **options).schema
    temporal_types = (DateType, TimestampType, TimestampNTZType)
    fields = [
        (
            StructField(field.name, StringType())
            if isinstance(field.dataType, temporal_types)
            else field
        )
        for field in inferred_schema
    ]
    return spark.read.csv(str(path), schema=StructType(fields), **options)


def normalize_payment_schema(df: DataFrame) -> DataFrame:
    """Normalize a payment export to the canonical 16-column schema.

    Column matching ignores case and separators, so ``CustomerId`` matches ``customer_id``.
    Transaction ID, customer ID, amount and time are required; other missing columns become null.
    """

    def normalize_name(name: str) -> str:
        normalized = re.sub(r"[\W_]", "", name).lower()
        return _COLUMN_ALIASES.get(normalized, normalized)

    def build_source_expr(name: str) -> str:
        field = source_fields.get(normalize_name(name))
        if field is None:
            return "NULL"
        column = quoted(field.name)
        if isinstance(field.dataType, TimestampType):
            return f"date_format({column}, 'yyyy-MM-dd HH:mm:ssXXX')"
        if isinstance(field.dataType, (TimestampNTZType, DateType)):
            return f"substring_index(string(CAST({column} AS TIMESTAMP_NTZ)), '.', 1)"
        # Cast via double: exports often write integer columns containing nulls as floats (3.0).
        return f"double({column})" if PAYMENT_COLUMNS[name] == "int" else column

    source_fields = {normalize_name(field.name): field for field in df.schema}
    missing_columns = [
        name
        for name in (PAYMENT_ID, CUSTOMER, AMOUNT, TIME)
        if normalize_name(name) not in source_fields
    ]
    if missing_columns:
        raise ValueError(f"the payments lack the columns {missing_columns}")
    return df.selectExpr(
        *(
            f"CAST({build_source_expr(name)} AS {dtype}) AS {name}"
            for name, dtype in PAYMENT_COLUMNS.items()
        )
    )


def read_payments(
    spark: SparkSession, path: AnyPath, file_format: str = "parquet"
) -> DataFrame:
    """Read a well-formed payment export and normalize it to the canonical schema.

    Files with malformed lines must go through ingestion instead.
    """
    options = _resolve_csv_options(spark, str(path)) if file_format == "csv" else {}
    return normalize_payment_schema(spark.read.load(str(path), file_format, **options))
