"""Read a directory of CSV files as a DataFrame of numbered lines.

A file ID combines path, size and modification time, so a reused file name counts as a new file.
Large files are read in input splits like any text file, so no single task has to read a whole file.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from txrisk.functions.times import utc_timestamp
from txrisk.storage.scratch import materialize

MODIFIED_MILLIS = "unix_millis(_metadata.file_modification_time)"
FILE_ID = f"concat_ws(';', _metadata.file_path, _metadata.file_size, {MODIFIED_MILLIS})"


def read_text(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    since_millis: int | None = None,
) -> DataFrame:
    """Read text files as one row per line, with its file ID, split offset and delivery time.

    Files that were last modified before ``since_millis`` are not opened.
    """
    text_df = reader.text(path)
    if since_millis is not None:
        text_df = text_df.filter(
            f"_metadata.file_modification_time >= timestamp_millis({since_millis})"
        )
    return text_df.selectExpr(
        f"{FILE_ID} AS file_id",
        "_metadata.file_block_start AS split_start",
        f"{utc_timestamp(f'{MODIFIED_MILLIS} / 1000')} AS delivered_at",
        "value AS line_text",
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to the output of ``read_text``.

    Lines are numbered in read order within each split, then offset by the line counts of the
    file's preceding splits.
    """
    lines_df = materialize(
        text_df.withColumn("serial", F.monotonically_increasing_id())
    )
    preceding_count = (
        "sum(line_count) OVER (PARTITION BY file_id ORDER BY split_start) - line_count"
    )
    offsets_df = (
        lines_df.groupBy("file_id", "split_start")
        .agg(F.expr("count(*) AS line_count"), F.expr("min(serial) AS first_serial"))
        .selectExpr(
            "file_id", "split_start", f"{preceding_count} + 1 - first_serial AS shift"
        )
    )
    return lines_df.join(offsets_df, ["file_id", "split_start"]).selectExpr(
        "file_id", "serial + shift AS line_no", "delivered_at", "line_text"
    )
