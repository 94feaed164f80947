import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from txrisk.operators.joins import lookup_join
from txrisk.operators.layout import replicate_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are duplicates with one hot key, and a third have a null key."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'k0' WHEN 1 THEN concat('k', id % 1000) END AS key"
    )
    return spark.range(0, 24_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS payload", key_expr
    )


@pytest.fixture
def table(spark):
    return spark.range(500).selectExpr("concat('k', id) AS key", "id AS found")


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_split_matches_regular_join(rows, table, no_broadcast, how):
    joined_df = lookup_join(rows, table, "key", how)
    assert_same_rows(joined_df, rows.join(table, "key", how).select(*joined_df.columns))


def test_hot_and_null_keys_do_not_skew_partitions(rows, table, no_broadcast, setting):
    setting("spark.sql.adaptive.enabled", "false")
    assert largest_partition_fraction(rows.join(table, "key", "left")) > 1 / 3
    assert largest_partition_fraction(lookup_join(rows, table, "key")) < 0.15
    joined_df = lookup_join(rows, table, "key", key_counts=rows.groupBy("key").count())
    assert largest_partition_fraction(joined_df) < 0.15


def test_broadcasts_only_small_tables_or_hot_keys(rows, table, setting):
    assert "SortMergeJoin" not in get_physical_plan(lookup_join(rows, table, "key"))
    setting("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(rows.filter("key <> 'k0'"), table, "key")
    )
    shuffle_plan, broadcast_plan = get_physical_plan(
        lookup_join(rows, table, "key")
    ).split("BroadcastExchange")
    assert "SortMergeJoin" in shuffle_plan and "= k0" in broadcast_plan


def test_lookup_join_handles_empty_inputs(rows, table, no_broadcast):
    assert lookup_join(rows.limit(0), table, "key").count() == 0
    assert lookup_join(rows, table.limit(0), "key").count() == rows.count()


def test_replicated_rows_are_distributed_across_partitions(spark):
    counts_df = spark.sql(
        "VALUES ('few', 2L), ('edge', 10L), ('many', 1005L) AS t(name, copies)"
    )
    replicated_df = replicate_rows(counts_df, "copies", chunk=10)
    expected = [
        (name, n, i) for name, n in counts_df.collect() for i in range(1, n + 1)
    ]
    assert sorted(replicated_df.collect()) == sorted(expected)
    assert largest_partition_fraction(replicated_df) < 0.3
