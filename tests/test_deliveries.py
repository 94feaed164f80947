"""Tests for CSV parsing, ingestion and incremental updates. The malformed lines are synthetic."""

import csv
import io

import pytest

from tests.helpers import (
    HEADER,
    PARTNER_HEADER,
    assert_same_rows,
    collect_by_key,
    column,
    make_csv_line,
    make_csv_lines_df,
    make_payments,
)
from txrisk.jobs import ingest
from txrisk.jobs.ingest import DeliveryStore, ingest_folder, ingest_lines
from txrisk.jobs.upkeep import merge_deliveries, refresh_customers
from txrisk.schema import PARTNER_COLUMN_MAPPING, PAYMENT_COLUMNS, TIME
from txrisk.sources import payment_csv
from txrisk.sources.csv_files import add_line_numbers, read_text
from txrisk.sources.tables import read_csv_with_inferred_schema, read_payments
from txrisk.storage.files import Location
from txrisk.storage.stores import KeyedTable
from txrisk.storage.tables import create_small_table


def test_split_fields_round_trips_csv_writer_output(spark):
    fields = [
        "",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '","',
        "back\\slash",
        "水🎲",
        '"' * 20_000,
        "",
    ]
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerow(fields)
    lines = create_small_table(
        spark, ([line] for line in buffer.getvalue().splitlines()), "line string"
    )
    assert (
        column(lines.selectExpr(f"{payment_csv.split_fields('line')} AS f"), "f")
        == [fields] * 2
    )


def test_malformed_lines_get_a_rejection_reason(spark):
    cases = {
        make_csv_line("t", amount="-007.50", country_code="-2147483648"): None,
        make_csv_line("t", product_category='an "inner" quote'): None,
        "": "wrong_field_count",
        make_csv_line("t") + ",": "wrong_field_count",
        make_csv_line("t", fraud_result='"0'): "broken_quoting",
        make_csv_line("t", batch_id='"a"b'): "broken_quoting",
        make_csv_line('""'): "no_transaction_id",
        HEADER: "bad_number:country_code",
        make_csv_line("t", country_code="2147483648"): "bad_number:country_code",
        make_csv_line("t", pricing_strategy="3.0"): "bad_number:pricing_strategy",
    } | {
        make_csv_line("t", amount=amount): "bad_number:amount"
        for amount in ('"12,500.00"', "1e3", "+1", " 1", "1.", ".5", "NaN", "１")
    }
    classified = payment_csv.classify_lines(make_csv_lines_df(spark, [HEADER, *cases]))
    assert column(classified, "reason", order="line_no") == [None, *cases.values()]


def test_columns_are_resolved_from_each_file_header(spark):
    original = [HEADER, make_csv_line("t", amount="7")]
    reversed_columns = [",".join(reversed(line.split(","))) for line in original]
    duplicate_column = [HEADER.replace("batch_id", "amount"), make_csv_line("t")]
    lines = make_csv_lines_df(
        spark, original, reversed_columns, duplicate_column, [make_csv_line("t")]
    )
    first, second = (
        payment_csv.parse_payment_records(lines).select(*PAYMENT_COLUMNS).collect()
    )
    assert first == second and (first.amount, first.subscription_id) == (7, None)


def test_infers_types_per_file_including_header_only_files(spark):
    drifted = [
        make_csv_line("1", batch_id=str(2**63), amount=""),
        make_csv_line("2", batch_id="3"),
        "cut",
    ]
    lines = make_csv_lines_df(spark, [HEADER, *drifted], [HEADER], drifted)
    inferred = {
        row[:2]: row[2:] for row in payment_csv.infer_column_types(lines).collect()
    }
    assert len(inferred) == 2 * len(PAYMENT_COLUMNS)
    assert inferred[1, "transaction_id"] == ("bigint", 2, 0)
    assert inferred[1, "batch_id"] == ("double", 2, 0)
    assert inferred[1, "amount"] == ("double", 1, 1)
    assert inferred[1, TIME] == ("string", 2, 0)
    assert inferred[1, "subscription_id"] == ("empty", 0, 2)
    assert {inferred[2, name] for name in PAYMENT_COLUMNS} == {("empty", 0, 0)}


def test_coercion_counts_replaced_fields_but_not_literal_zeros(spark):
    dirty = make_csv_line(
        "", country_code="1.5", amount='"12,500.00"', transaction_value=""
    )
    coerced = payment_csv.coerce_numbers(
        make_csv_lines_df(spark, [HEADER, dirty, HEADER, "cut"])
    )
    assert sorted(coerced.collect()) == [
        (1, 2, 1.5, 0, 0, 2, 0, 2),
        (1, 3, 0, 0, 0, 0, 0, 5),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, 3001)))
    text = read_text(spark.read, str(tmp_path))
    assert text.select("split_start").distinct().count() > 3
    numbered = add_line_numbers(text)
    assert (
        numbered.count() == 6000
        and numbered.filter("string(line_no) <> line_text").isEmpty()
    )


def test_folder_ingestion_is_idempotent_and_incremental(spark, tmp_path):
    inbox = tmp_path / "in box"
    output = tmp_path / "store"
    inbox.mkdir()
    (inbox / "día 1.csv").write_text(
        f"﻿{HEADER}\r\n{make_csv_line('t1')}\r\n\r\n{make_csv_line('t1')}"
    )
    (inbox / "headless.csv").write_text(make_csv_line("t2"))
    for _ in range(2):
        store = ingest_folder(spark, inbox, output)
        assert column(store.records(), "line_no", order="line_no") == [2, 4]
        reasons = sorted(column(store.quarantine(), "reason"))
        assert reasons == ["no_proper_header", "wrong_field_count"]

    (inbox / "later.csv").write_text(f"{HEADER}\n{make_csv_line('t3')}\n")
    store = ingest_folder(spark, inbox, output)
    assert sorted(column(store.records(), "transaction_id")) == ["t1", "t1", "t3"]
    assert sorted(row[1:] for row in store.ledger().collect()) == [
        (False, 1, 0, 1, 0, 0),
        (True, 2, 1, 0, 1, 100),
        (True, 4, 2, 1, 1, 200),
    ]


def test_reused_file_name_is_ingested_as_new_delivery(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for payment_id in ("monday", "tuesday"):
        (tmp_path / "inbox/daily.csv").write_text(
            f"{PARTNER_HEADER}\n{make_csv_line(payment_id)}\n"
        )
        store = ingest_folder(
            spark, tmp_path / "inbox", tmp_path / "store", PARTNER_COLUMN_MAPPING
        )
    assert sorted(column(store.records(), "transaction_id")) == ["monday", "tuesday"]


def test_header_aliases_require_a_column_mapping(spark):
    mixed_header = HEADER.replace("amount", "Amount")
    lines = make_csv_lines_df(
        spark, [PARTNER_HEADER], [mixed_header], [PARTNER_HEADER.upper()]
    )
    for mapping, expected in (
        (None, ["bad"] * 3),
        (PARTNER_COLUMN_MAPPING, ["header", "header", "bad"]),
    ):
        assert (
            column(payment_csv.classify_lines(lines, mapping), "outcome", "file_id")
            == expected
        )


def test_ingests_file_chunks_in_any_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "_LOADS_PER_FULL_LEDGER", 2)
    body = [make_csv_line("t1"), "cut", make_csv_line("t1"), make_csv_line("t2")]
    lines = make_csv_lines_df(spark, [HEADER, *body], body, [HEADER])
    for predicate in ("line_no IN (2, 3)", "line_no < 4", "line_no < 4", "true"):
        store = ingest_lines(lines.filter(predicate), tmp_path / "parts")
        header_count = sum(column(store.ledger(), "header_ok"))
        stored_count = (
            header_count + store.records().count() + store.quarantine().count()
        )
        assert stored_count == lines.filter(predicate).count()
    full_load_store = ingest_lines(lines, tmp_path / "whole")
    for read_table in (
        DeliveryStore.records,
        DeliveryStore.quarantine,
        DeliveryStore.ledger,
    ):
        assert_same_rows(read_table(store), read_table(full_load_store))


def test_reads_quoted_multiline_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,note\n1,"two\nlines, ""quoted"""\n2,\n3,plain\n')
    df = read_csv_with_inferred_schema(spark, tmp_path)
    assert df.dtypes == [("n", "int"), ("note", "string")]
    assert df.collect() == [(1, 'two\nlines, "quoted"'), (2, None), (3, "plain")]


@pytest.mark.parametrize("line", [make_csv_line("t") + ",surplus", "t,cut"])
def test_rejects_rows_with_wrong_field_count(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{make_csv_line('t')}\n{line}\n")
    with pytest.raises(ValueError, match="does not fit its header"):
        read_csv_with_inferred_schema(spark, tmp_path)
    with pytest.raises(ValueError, match="does not fit its header"):
        read_payments(spark, tmp_path, "csv")


def test_empty_input_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        ingest_lines(make_csv_lines_df(spark), tmp_path / "store")
    for folder in (tmp_path, tmp_path / "nowhere"):
        with pytest.raises(ValueError, match="empty"):
            ingest_folder(spark, folder, tmp_path / "store")


@pytest.fixture
def history(spark):
    return make_payments(
        spark,
        {"transaction_id": "kept", "customer_id": "untouched"},
        {"transaction_id": "moved", "customer_id": "loser"},
        {"transaction_id": "moved", "customer_id": "loser"},
        {"transaction_id": "newest", "customer_id": None, TIME: "2026-03-01T10:00:00Z"},
    )


@pytest.fixture
def deliveries(spark):
    earlier = [
        HEADER,
        make_csv_line("moved", customer_id="passing"),
        make_csv_line("fresh", amount="1"),
    ]
    later = [
        HEADER,
        make_csv_line("fresh", amount="2"),
        make_csv_line("fresh", amount="3"),
        make_csv_line("moved", amount=""),
        make_csv_line(
            "newest", customer_id="", transaction_start_time="2026-01-06T10:00:00Z"
        ),
    ]
    return make_csv_lines_df(spark, earlier, later)


def test_merge_is_order_independent_and_idempotent(history, deliveries, tmp_path):
    expected = merge_deliveries(history, deliveries, tmp_path / "at_once")
    merged = collect_by_key(expected, "transaction_id")
    assert {key: (row.change_kind, row.amount) for key, row in merged.items()} == {
        "kept": ("kept", 100),
        "moved": ("replaced", None),
        "newest": ("replaced", 100),
        "fresh": ("inserted", 3),
    }
    for name, order in {"forwards": (1, 2), "backwards": (2, 1, 2)}.items():
        for file_id in order:
            file_lines = deliveries.filter(f"file_id = {file_id}")
            actual = merge_deliveries(history, file_lines, tmp_path / name)
        assert_same_rows(actual, expected)


def test_interrupted_merge_leaves_target_readable(
    spark, history, deliveries, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DeliveryStore, "feed", raise_interrupt)
        merge_deliveries(history, deliveries, tmp_path)
    target = KeyedTable(Location(spark, tmp_path / "payments"), ["transaction_id"])
    assert column(target.read(), "change_kind") == ["kept"] * 3
    assert merge_deliveries(history, deliveries, tmp_path).count() == 4


def test_corrections_retract_replaced_payments_from_aggregates(
    history, deliveries, tmp_path
):
    def apply_delivery(file_id: int) -> dict:
        df = refresh_customers(
            history, deliveries.filter(f"file_id = {file_id}"), tmp_path
        )
        return {
            customer: row[1:]
            for customer, row in collect_by_key(df, "customer_id").items()
        }

    assert apply_delivery(1) == {
        "untouched": (59, 1, 100, False),
        "passing": (59, 1, 100, True),
        "c1": (59, 1, 1, True),
    }
    assert (
        apply_delivery(2)
        == apply_delivery(2)
        == {"untouched": (5, 1, 100, False), "c1": (5, 2, 3, True)}
    )
    second_refresh = history.sparkSession.read.parquet(
        str(tmp_path / "customers/revision=3")
    )
    assert set(column(second_refresh, "customer_id")) == {"passing", "c1", None}
