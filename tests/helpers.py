"""Test data builders and assertion helpers. All rows generated here are synthetic."""

import io
import json
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.scoring.scorecard import Scorecard, Term
from txrisk.schema import (
    CSV_LINE_SCHEMA,
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    REQUEST_LOG_SCHEMA,
)
from txrisk.storage.tables import create_small_table

NAN = float("nan")
HEADER = ",".join(PAYMENT_COLUMNS)
PARTNER_HEADER = HEADER.replace("transaction_value", "value").title().replace("_", "")
# Daylight saving time starts two hours after this in the test session's time zone.
FIRST_ARRIVAL = datetime(2026, 3, 8)

PAYMENT = dict.fromkeys(PAYMENT_COLUMNS) | {
    "batch_id": "b1",
    "account_id": "a1",
    "customer_id": "c1",
    "currency_code": "XTS",
    "country_code": 999,
    "provider_id": "prov_1",
    "product_id": "prod_1",
    "product_category": "bills",
    "channel_id": "chan_1",
    "amount": 100.0,
    "transaction_value": 100.0,
    "transaction_start_time": "2026-01-01T10:00:00Z",
    "pricing_strategy": 2,
    "fraud_result": 0,
}

REQUEST = {
    "customer_id": "c1",
    "transaction_start_time": "2026-02-03T04:05:06Z",
    "product_category": "bills",
    "channel_id": "chan_1",
    "currency_code": "XTS",
    "provider_id": "prov_1",
    "product_id": "prod_1",
    "amount": 100.0,
    "total_transaction_amount": 300.0,
    "average_transaction_amount": 100.0,
    "transaction_variability": 5.5,
    "transaction_count": 3,
    "transaction_hour": 4,
    "transaction_day": 3,
    "transaction_month": 2,
    "transaction_year": 2026,
    "pricing_strategy": 2,
}


def make_payments(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one payment row per dict of overrides, applied on top of the ``PAYMENT`` defaults."""
    rows = (
        PAYMENT | {"transaction_id": f"t{i}"} | override
        for i, override in enumerate(overrides)
    )
    return create_small_table(
        spark, (list(row.values()) for row in rows), PAYMENT_SCHEMA
    )


def make_csv_line(transaction_id: str, **overrides: str) -> str:
    """Build a payment CSV line, inserting the given field values verbatim."""
    values = PAYMENT | {"transaction_id": transaction_id} | overrides
    return ",".join("" if value is None else str(value) for value in values.values())


def make_csv_lines_df(spark: SparkSession, *files: list[str]) -> DataFrame:
    """Build a DataFrame of CSV lines. Files are numbered from 1 and arrive one day apart."""
    rows = (
        (file_id, line_no, FIRST_ARRIVAL + timedelta(days=file_id), text)
        for file_id, lines in enumerate(files, start=1)
        for line_no, text in enumerate(lines, start=1)
    )
    return create_small_table(spark, rows, CSV_LINE_SCHEMA)


def make_call_log(
    spark: SparkSession, payloads: list[str | None], key: str = "request_id"
) -> DataFrame:
    """Build a request log with sequential IDs from 0 and timestamps 30 minutes apart."""
    rows = (
        (i, FIRST_ARRIVAL + timedelta(minutes=30 * i), p)
        for i, p in enumerate(payloads)
    )
    return create_small_table(spark, rows, REQUEST_LOG_SCHEMA).withColumnRenamed(
        "request_id", key
    )


def make_request_json(**overrides) -> str:
    return json.dumps(REQUEST | overrides)


def make_scorecard(*terms: Term, version: int = 1) -> Scorecard:
    return Scorecard(
        "payer_risk", version, intercept=0.0, amount_mean=50.0, terms=list(terms)
    )


def register_test_scorecard(
    spark: SparkSession, data_dir: Path, scorecard: Scorecard
) -> str:
    """Append a scorecard to the model registry in ``data_dir`` and return the registry path."""
    path = str(data_dir / "model_registry.parquet")
    scorecard.as_table(spark).write.mode("append").parquet(path)
    return path


def pairwise_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    margins = np.subtract.outer(
        *(y_score[y_true == label].to_numpy() for label in (1, 0))
    )
    return (np.sign(margins).mean() + 1) / 2


def column(df: DataFrame, name: str, order: str | None = None) -> list:
    return [row[name] for row in (df.orderBy(order) if order else df).collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and with float tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1]
    null_counts = [
        {name: table[name].null_count for name in table.column_names}
        for table in tables
    ]
    assert null_counts[0] == null_counts[1]
    sort_fields = sorted(schemas[0], key=lambda field: pa.types.is_floating(field[1]))
    left, right = (
        t.sort_by([(name, "ascending") for name, _ in sort_fields]) for t in tables
    )
    pd.testing.assert_frame_equal(
        left.to_pandas(), right.to_pandas(), rtol=1e-11, atol=1e-7
    )
