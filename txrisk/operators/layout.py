"""Partitioning helpers that control how work is distributed across tasks."""

import math

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.literals import quoted, struct

FIT_PARTITIONS_SETTING = "spark.txrisk.fit.partitions"
FIT_ROWS_SETTING = "spark.txrisk.fit.rowsPerPartition"
_MIN_FIT_PARTITIONS = 4
# A forest of 100 trees caches about 200 MB for this many rows.
_DEFAULT_ROWS_PER_FIT_PARTITION = 250_000
# Maximum number of partial sketches merged by a single task.
_MAX_PARTIAL_SKETCHES = 8_192
# Maximum number of copies of a row that a task generates at once.
_COPIES_PER_CHUNK = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_fit_partition(spark: SparkSession) -> int:
    """Return the limit on the average number of rows per training partition."""
    max_rows = int(
        spark.conf.get(FIT_ROWS_SETTING, str(_DEFAULT_ROWS_PER_FIT_PARTITION))
    )
    if max_rows < 1:
        raise ValueError(f"{FIT_ROWS_SETTING} must be positive")
    return max_rows


def fit_partitions(spark: SparkSession, num_rows: int = 0) -> int:
    """The partitions to fit on: ``spark.txrisk.fit.partitions``, doubled until the ``rows`` fit.

    Spark ML seeds each partition's draws by its number, so this is part of a model's recipe and
    is saved with it. The setting, if unset, is fixed on first use at half the session's cores,
    four at least.
    """
    if spark.conf.get(FIT_PARTITIONS_SETTING, None) is None:
        half_parallelism = spark.sparkContext.defaultParallelism // 2
        spark.conf.set(
            FIT_PARTITIONS_SETTING, max(half_parallelism, _MIN_FIT_PARTITIONS)
        )
    num_partitions = int(spark.conf.get(FIT_PARTITIONS_SETTING))
    rows_per_partition = get_rows_per_fit_partition(spark)
    while 0 < num_partitions * rows_per_partition < num_rows:
        num_partitions *= 2
    return num_partitions


def compute_partition_count(df: DataFrame, num_rows: int) -> int:
    """Return a partition count that uses all cores and respects the rows-per-partition limit.

    Return 0 if all rows fit in a single partition.
    """
    required = math.ceil(num_rows / get_rows_per_fit_partition(df.sparkSession))
    return (
        max(required, df.sparkSession.sparkContext.defaultParallelism)
        if required > 1
        else 0
    )


def spread(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an aggregation or join; 0 leaves partitioning to Spark.

    Raising the session's shuffle partitions does not bound task size. Partial aggregation holds
    the keys of a whole input split, and adaptive execution coalesces partitions by compressed size.
    """
    return df.repartition(num_partitions, *map(quoted, keys)) if num_partitions else df


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by a unique key into ``fit_partitions`` partitions and sort each by that key.

    This makes seeded training reproducible regardless of input order or cluster.
    The rows are counted first, so the input should be materialized.
    """
    num_partitions = fit_partitions(df.sparkSession, df.count())
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of input partitions before a sketch aggregation.

    Each task sends one partial sketch to a single merge task. Coalescing bounds that task's work
    for any input size, without a shuffle.
    """
    return df.coalesce(_MAX_PARTIAL_SKETCHES)


def project_with_pushdown_barrier(
    df: DataFrame, keep: list[str], **columns: str
) -> DataFrame:
    """Select ``keep`` and add expensive columns, blocking pushdown of later filters on them.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse the
    same text repeatedly. Spark does not push these filters below a generator.
    """
    return df.selectExpr(*map(quoted, keep), f"inline(array({struct(**columns)}))")


def replicate_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbered from 1 in ``copy_no``.

    Rows with more than ``chunk`` copies are split into chunks and repartitioned to avoid skew.
    """
    unchunked = df.filter(f"{count_col} <= {chunk}").selectExpr("*", "1L AS _first")
    chunked = (
        df.filter(f"{count_col} > {chunk}")
        .selectExpr("*", f"explode(sequence(1L, {count_col}, {chunk}L)) AS _first")
        .repartition(get_shuffle_partitions(df), count_col, "_first")
    )
    sequence_expr = f"sequence(_first, least({count_col}, _first + {chunk - 1}))"
    return (
        unchunked.unionByName(chunked)
        .selectExpr("*", f"explode({sequence_expr}) AS copy_no")
        .drop("_first")
    )
