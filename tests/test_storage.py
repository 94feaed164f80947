from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from tests.helpers import column
from txrisk.plans.catalog import named_queries
from txrisk.session import run_concurrently
from txrisk.storage.files import Location
from txrisk.storage.scratch import materialize, scratch_scope, get_shared_folder
from txrisk.storage.stores import ArrivalLog, KeyedTable, collect_received_hours
from txrisk.storage.tables import create_small_table


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


def test_publish_cleans_up_on_failure_and_never_overwrites(folder, tmp_path):
    target = folder / "result"
    with pytest.raises(ZeroDivisionError), target.publish() as staging_dir:
        (staging_dir / "half.txt").write_text("half")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())

    with target.publish() as staging_dir:
        (staging_dir / "whole.txt").write_text("naïve 水")
    with pytest.raises(FileExistsError), target.publish():
        pass
    assert (target / "whole.txt").read_text() == "naïve 水"


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, folder):
    table = KeyedTable(folder, ["key"], compact_after=2, buckets=2)
    expected = {}
    for step, keys in enumerate([["a", "b", None], ["b", "c"], [None, "b"], ["a"], []]):
        table.upsert(
            create_small_table(
                spark, ((key, step) for key in keys), "key string, step int"
            )
        )
        expected |= dict.fromkeys(keys, step)
        rows = table.read().collect()
        assert dict(rows) == expected and len(rows) == len(expected)
    assert len(table.read().inputFiles()) <= 4 and table.superseded()


def test_small_upserts_modify_one_bucket_without_rewriting_base_files(spark, folder):
    table = KeyedTable(folder, ["id"], compact_after=3)
    table.upsert(spark.range(40_000).selectExpr("id", "sha2(string(id), 256) AS value"))
    base_files = set(table.read().inputFiles())
    for step in range(7):
        updates_df = spark.range(1).selectExpr("id", f"'step {step}' AS value")
        table.upsert(updates_df)
        files = set(table.read().inputFiles())
        assert base_files < files and len(files - base_files) < 3
    assert table.read().count() == 40_000 and table.read(updates_df).count() < 6_000
    assert table.read(updates_df).filter("id = 0").collect() == [(0, "step 6")]
    assert len({str(path).rpartition("/")[2] for path in table.superseded()}) == 1


def test_deduplicated_log_reads_only_requested_hours(spark, folder):
    schema = "id int, received_at timestamp_ntz"
    log = ArrivalLog(folder, "id", schema)
    assert log.read().isEmpty()
    for ids in ([1, 2], [2, 3], [1]):
        batch_df = create_small_table(
            spark, ((i, datetime(2026, 1, i, 23, 59)) for i in ids), schema
        )
        log.append_new(batch_df, collect_received_hours(batch_df))
    assert sorted(column(log.read(), "id")) == [1, 2, 3]
    [only_file] = log.read([datetime(2026, 1, 2, 23)]).inputFiles()
    assert "received_day=2026-01-02" in only_file
    assert log.read([datetime(2026, 1, 2, hour) for hour in (3, 21, 22)]).isEmpty()


def test_daily_partition_is_compacted_as_batches_arrive(spark, folder):
    schema = "id int, received_at timestamp_ntz"
    log = ArrivalLog(folder, "id", schema, merge_after=3)
    for batch_id in range(10):
        records = {
            (i, datetime(2026, 1, 1) + timedelta(hours=i)) for i in (0, batch_id)
        }
        df = create_small_table(spark, records, schema)
        log.append_new(df, collect_received_hours(df))
        assert len(log.read().inputFiles()) <= 4
    for df in (log.read(), spark.read.parquet(folder.path)):
        assert sorted(column(df, "id")) == list(range(10))
    assert (len(log.read().inputFiles()), len(log.superseded())) == (2, 12)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    root = get_shared_folder(spark).path.removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    [unscoped_file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch_scope(spark):
        [df] = run_concurrently(
            spark, [lambda: materialize(spark.range(1).coalesce(1))]
        )
        [scoped_file] = df.inputFiles()
    assert (
        Location(spark, unscoped_file).exists()
        and not Location(spark, scoped_file).exists()
    )


def test_retained_result_is_readable_after_scratch_scope_exits(spark):
    with scratch_scope(spark) as retain:
        result_df = retain(materialize(spark.range(3)))
    assert result_df.count() == 3


@pytest.mark.parametrize(
    "query",
    [
        "rescore_payment_history",
        "refresh_customer_rfm",
        "build_training_table",
        "train_tree",
    ],
)
def test_jobs_clean_up_intermediate_tables(spark, tiny_data, tmp_path, query):
    before = set(get_shared_folder(spark).children())
    assert named_queries()[query](spark, tiny_data, tmp_path / "output").collect()
    assert not [
        name
        for name in set(get_shared_folder(spark).children()) - before
        if "scratch" in name
    ]


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
