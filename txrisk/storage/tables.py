"""Helpers for validating, creating and writing DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from txrisk.storage.files import AnyPath


def require_non_empty(
    df: DataFrame | None, description: str = "the input table"
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if it is ``None`` or has no columns or rows."""
    if df is None or not df.columns or df.isEmpty():
        raise ValueError(f"{description} is absent or empty")
    return df


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted state or results without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(df: DataFrame, path: AnyPath) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def cache_report(report_df: DataFrame) -> DataFrame:
    """Materialize a report on the driver so that reusing it does not rescan the source.

    Use only for reports whose size depends on the source's column count, not its row count.
    """
    return report_df.sparkSession.createDataFrame(report_df.toArrow(), report_df.schema)
