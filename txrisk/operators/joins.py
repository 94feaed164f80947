"""A many-to-one join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.kinds import payload_bytes
from txrisk.functions.literals import quoted
from txrisk.operators.layout import (
    coalesce_for_sketching,
    get_shuffle_partitions,
    spread,
)

# Keys with less than 1 / _MAX_HOT_KEYS of the rows are left to adaptive query execution.
_MAX_HOT_KEYS = 1_000
_BYTES_PER_FIELD = 8
# Spark's broadcast threshold assumes compressed file sizes; sizes measured here are uncompressed.
_COMPRESSION_RATIO = 4


def _can_broadcast(df: DataFrame) -> bool:
    """Measure the table against the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    max_bytes = _COMPRESSION_RATIO * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if max_bytes <= 0:
        return False
    size_exprs = (
        f"coalesce({payload_bytes(f)}, 0L) + {_BYTES_PER_FIELD}" for f in df.schema
    )
    [(size_bytes,)] = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= max_bytes


def _find_hot_keys(
    df: DataFrame, key: str, key_counts: DataFrame | None, num_partitions: int
) -> list:
    """Return the keys that would each fill at least half a shuffle partition. May include null."""
    max_keys = min(2 * num_partitions, _MAX_HOT_KEYS)
    if key_counts is None:
        top_k_expr = f"approx_top_k({quoted(key)}, {max_keys}, {10 * max_keys})"
        [(total, top_keys)] = (
            coalesce_for_sketching(df).selectExpr("count(*)", top_k_expr).collect()
        )
    else:
        counts = key_counts.toDF("key", "rows")
        [(total,)] = counts.selectExpr("sum(rows)").collect()
        top_keys = counts.orderBy(F.desc("rows")).limit(max_keys).collect()
    return [value for value, count in top_keys if count * max_keys >= total]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    key_counts: DataFrame | None = None,
    num_partitions: int = 0,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key: left, inner, left_semi or left_anti.

    The lookup table is broadcast if its measured size is small enough. Otherwise the join is
    split: rows with hot keys avoid a shuffle by joining to a broadcast of their lookup rows (at
    most 1,000), while the rest are shuffled as usual, into ``num_partitions`` if given.

    Hot keys come from ``key_counts``, a DataFrame of keys and row counts, or else from one
    approximate top-k pass. Both inputs may be scanned more than once, so they should be
    materialized or cheap to recompute.
    """
    if _can_broadcast(lookup_df):
        joined = df.join(F.broadcast(lookup_df), key, how)
    elif hot_keys := _find_hot_keys(
        df, key, key_counts, num_partitions or get_shuffle_partitions(df)
    ):
        in_hot_keys = F.col(quoted(key)).isin(
            [value for value in hot_keys if value is not None]
        )
        is_hot = F.when(F.isnull(quoted(key)), None in hot_keys).otherwise(in_hot_keys)
        joined = spread(df.filter(~is_hot), num_partitions, key).join(
            lookup_df, key, how
        )
        joined = joined.union(
            df.filter(is_hot).join(F.broadcast(lookup_df.filter(is_hot)), key, how)
        )
    else:
        joined = spread(df, num_partitions, key).join(lookup_df, key, how)
    lookup_cols = [name for name in joined.columns if name not in df.columns]
    return joined.selectExpr(*map(quoted, df.columns + lookup_cols))
