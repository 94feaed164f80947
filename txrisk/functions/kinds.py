"""Helpers that derive a column's kind, missing values and value sizes from its data type."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from txrisk.functions.literals import quoted

NUMERIC, TEXT, OTHER = "numeric", "text", "other"

# Bytes per value for fixed-width types.
_TYPE_BYTE_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    LongType: 8,
    DoubleType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
    DecimalType: 16,
}


def get_column_kind(field: StructField) -> str:
    """Classify a field as numeric (including integer codes), text or other.

    Date, timestamp, boolean and nested types are classified as other.
    """
    if isinstance(field.dataType, NumericType):
        return NUMERIC
    return TEXT if isinstance(field.dataType, StringType) else OTHER


def get_columns_by_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [field.name for field in df.schema if get_column_kind(field) == kind]


def null_if_missing(field: StructField) -> str:
    """Return the column with NaN converted to null. Empty strings do not count as missing."""
    column = quoted(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"if(isnan({column}), NULL, {column})"
    return column


def payload_bytes(field: StructField) -> str:
    """Return a value's uncompressed size in bytes, or null if it is missing.

    Nested values are measured by their string representation.
    """
    byte_width = _TYPE_BYTE_WIDTHS.get(type(field.dataType))
    if byte_width:
        return f"if({null_if_missing(field)} IS NULL, NULL, {byte_width})"
    return f"octet_length(CAST({quoted(field.name)} AS STRING))"
