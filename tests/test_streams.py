"""Check that streams match batch results despite out-of-order data, restarts and replays."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import HEADER, assert_same_rows, column, make_csv_line, run_sql
from txrisk.jobs.ingest import DeliveryStore
from txrisk.jobs.score import RequestResults
from txrisk.plans import streams, streams_sql
from txrisk.sources.tables import table_path, table_stream_path
from txrisk.storage.files import Location
from txrisk.storage.stores import ArrivalLog, KeyedTable
from txrisk.streaming import deliveries, requests
from txrisk.streaming.runner import Pace

# Maps each query to its source table and the write (class, method) to inject a failure after.
STREAMS = {
    streams.stream_customer_figures: ("payments", KeyedTable, "upsert"),
    streams.stream_daily_profile: ("payments", KeyedTable, "upsert"),
    streams.score_request_stream: ("score_requests", ArrivalLog, "append_new"),
    streams.stream_score_with_history: ("score_requests", ArrivalLog, "append_new"),
    streams.stream_hourly_decisions: ("score_requests", ArrivalLog, "append_new"),
    streams.stream_latest_decision: ("score_requests", KeyedTable, "upsert"),
}


def inject_failure_after_write(patch, sink_class: type, method_name: str) -> None:
    """Patch a method to raise after writing, so the batch is replayed over its own output."""
    original_write = getattr(sink_class, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped before the progress was saved")

    patch.setattr(sink_class, method_name, write_then_fail)


@pytest.mark.parametrize("query", STREAMS)
def test_stream_matches_batch_despite_late_rows_duplicates_and_crash(
    spark, tiny_data, tmp_path, monkeypatch, query
):
    source_table, sink_class, method_name = STREAMS[query]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    landing_dir = data_dir / f"{source_table}.parquet"
    landing_dir.mkdir(parents=True)
    for name in {"payments", "model_registry"} - {source_table}:
        shutil.copyfile(f"{tiny_data}/{name}.parquet", data_dir / f"{name}.parquet")
    rows = pq.read_table(f"{tiny_data}/{source_table}.parquet")
    rows = pa.concat_tables([rows, rows[:40]])
    first_indices, second_indices = np.array_split(
        np.random.default_rng(4).permutation(len(rows)), 2
    )

    pq.write_table(rows.take(first_indices), landing_dir / "first.parquet")
    query(spark, str(data_dir), output_dir)
    pq.write_table(rows.take(second_indices), landing_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_write(patch, sink_class, method_name)
        query(spark, str(data_dir), output_dir)

    expected = run_sql(data_dir, getattr(streams_sql, query.__name__.upper()))
    assert_same_rows(query(spark, str(data_dir), output_dir), expected)


def test_each_request_is_written_to_exactly_one_sink(spark, tiny_data, tmp_path):
    streams.score_request_stream(spark, tiny_data, tmp_path)
    results = RequestResults.at(Location(spark, tmp_path / "sink"))
    responses_df = results.responses.read()
    rejects_df = results.rejects.read()
    input_ids = pq.read_table(f"{tiny_data}/score_requests.parquet")[
        "request_id"
    ].to_pylist()
    output_ids = column(responses_df, "request_id") + column(rejects_df, "request_id")
    assert sorted(output_ids) == sorted(set(input_ids))
    assert all(":" in reason for reason in column(rejects_df, "reason"))


@pytest.mark.parametrize(
    "stream",
    [
        requests.score_requests,
        requests.track_hourly_decisions,
        requests.track_latest_decisions,
    ],
)
def test_stream_does_not_start_without_model(spark, tmp_path, stream):
    with pytest.raises(LookupError):
        stream(
            spark,
            tmp_path,
            tmp_path / "registry",
            tmp_path / "sink",
            tmp_path / "progress",
        )
    assert not spark.streams.active and not list(tmp_path.iterdir())


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def run_ingestion() -> DeliveryStore:
        paths = (landing_dir, tmp_path / "sink", tmp_path / "progress")
        deliveries.ingest_csv_files(
            spark, *paths, Pace(files_per_batch=1)
        ).awaitTermination()
        return DeliveryStore(Location(spark, tmp_path / "sink"))

    # The truncated line is synthetic test data.
    (landing_dir / "a.csv").write_text(f"{HEADER}\n{make_csv_line('t1')}\nt9,cut\n")
    (landing_dir / "only_header.csv").write_text(HEADER)
    assert run_ingestion().ledger().count() == 2

    (landing_dir / "b.csv").write_text(f"{HEADER}\n{make_csv_line('t2')}\n")
    os.utime(landing_dir / "b.csv", (1e9, 1e9))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_write(patch, DeliveryStore, "load")
        run_ingestion()
    store = run_ingestion()
    assert sorted(column(store.ledger(), "line_count")) == [1, 2, 3]
    assert sorted(column(store.records(), "transaction_id")) == ["t1", "t2"]
    assert column(store.quarantine(), "line_text") == ["t9,cut"]


def test_ingest_line_tables_handles_files_split_across_micro_batches(
    spark, tiny_data, tmp_path
):
    paths = landing_dir, sink_dir, _ = [
        tmp_path / name for name in ("landing", "sink", "progress")
    ]
    landing_dir.mkdir()
    lines = pq.read_table(f"{tiny_data}/payment_csv.parquet")
    for part in (0, 1):
        pq.write_table(
            lines.take(np.arange(part, len(lines), 2)), landing_dir / f"{part}.parquet"
        )
    deliveries.ingest_line_tables(
        spark, *paths, Pace(files_per_batch=1)
    ).awaitTermination()
    ledger_df = DeliveryStore(Location(spark, sink_dir)).ledger()
    assert_same_rows(ledger_df, run_sql(tiny_data, streams_sql.STREAM_DELIVERY_AUDIT))


def test_stream_uses_fallback_model_when_registry_is_missing(
    spark, tiny_data, tmp_path
):
    source_path = table_stream_path(tiny_data, "score_requests")
    fallback_path = table_path(tiny_data, "model_registry")
    paths = _, sink_dir, _ = [tmp_path / name for name in ("lost", "sink", "progress")]
    requests.score_requests(
        spark, source_path, *paths, fallback=fallback_path
    ).awaitTermination()
    responses_df = RequestResults.at(Location(spark, sink_dir)).responses.read()
    assert set(column(responses_df, "model_source")) == {"fallback"}
