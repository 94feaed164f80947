"""Check the named queries against their SQL on small synthetic tables of edge cases.

A third of the payments are duplicates of one row, some columns are entirely null or NaN, keys
differ only in case, and some inputs contain no valid records.
"""

import random
import shutil

import pytest

from tests.helpers import (
    HEADER,
    NAN,
    PARTNER_HEADER,
    assert_same_rows,
    make_csv_line,
    make_csv_lines_df,
    make_call_log,
    make_payments,
    make_request_json,
    run_sql,
)
from tests.test_sql_statements import SQL_QUERIES
from txrisk.schema import TIME
from txrisk.storage.tables import create_small_table

CUSTOMERS = ["c1", "C1", "c1 ", "", "é", "é", "it's", None]
TIMES = [
    "2025-12-31T23:30:00-04:30",
    "2026-01-01 00:00:00",
    "2026-01-20T05:00:00+03:00",
    "",
    None,
]
AMOUNTS = [0.1, 0.2, -0.3, 0.0, -0.0, 7.77, 250.0, 99_999.99, NAN, None]


@pytest.fixture(scope="module")
def odd_data(spark, tiny_data, tmp_path_factory):
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("odd")
    random_rows = [
        {
            "customer_id": rng.choice(CUSTOMERS),
            "amount": rng.choice(
                [*AMOUNTS, round(rng.uniform(-50, 900), 2)] * 2 + [i + 0.5]
            ),
            "product_category": rng.choice(["", "A", "a", "a|b", "🎲", "～", None]),
            "pricing_strategy": rng.choice([-1, 2, 10, None]),
            TIME: rng.choice(TIMES),
        }
        for i in range(80)
    ]
    incomplete_rows = [
        {"customer_id": "no_amount", "amount": NAN},
        {"customer_id": "no_time", TIME: "soon"},
    ]
    duplicates = [{"transaction_id": "copied"}] * 40
    empty_columns = {"channel_id": None, "fraud_result": None, "transaction_value": NAN}

    corrections = [
        make_csv_line("copied", customer_id="C1", amount=""),
        make_csv_line(
            "t3", customer_id="", product_category="🎲", pricing_strategy="10"
        ),
        make_csv_line(
            "new", customer_id="newcomer", transaction_start_time="2026-02-01 00:00:00"
        ),
        make_csv_line("new", customer_id='"it\'s"', amount="-0"),
    ]
    malformed_lines = [
        "",
        HEADER,
        make_csv_line("x", amount="1e3"),
        make_csv_line("x", country_code="1" * 30),
        '"',
    ]
    records = [
        make_request_json(customer_id=customer_id, amount=i)
        for i, customer_id in enumerate(CUSTOMERS)
    ]
    batch_payloads = [f"[{','.join(records[:end])}]" for end in (0, 1, 7, 8)]
    requests_df = make_call_log(
        spark, [*records, make_request_json(customer_id="no_amount"), None, "{}", "[]"]
    )
    scores = [
        (9001, 1, 1, 0.5),
        (9001, 1, 1, 0.5),
        (9001, 2, None, 0.7),
        (9012, 1, 0, NAN),
    ]
    tables = {
        "payments": make_payments(
            spark,
            *(
                row | empty_columns
                for row in random_rows + incomplete_rows + duplicates
            ),
        ),
        "risk_labels": create_small_table(
            spark,
            [
                ("c1", 0),
                ("C1", 1),
                ("", 1),
                ("é", 0),
                ("no_amount", 1),
                ("never_paid", 1),
            ],
            "customer_id string, is_high_risk int",
        ),
        "payment_csv": make_csv_lines_df(
            spark, [HEADER, *corrections, *malformed_lines], [HEADER], corrections
        ),
        "partner_csv": make_csv_lines_df(
            spark, [PARTNER_HEADER, *corrections, *malformed_lines], [HEADER.upper()]
        ),
        "score_requests": requests_df.union(requests_df),
        "batch_requests": make_call_log(
            spark, [*batch_payloads, None, "[null]", "[1]"], key="call_id"
        ),
        "holdout_scores": create_small_table(
            spark,
            scores,
            "run_id bigint, example_id bigint, actual int, probability double",
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    for name in ("model_registry", "training_runs"):
        shutil.copyfile(f"{tiny_data}/{name}.parquet", data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_its_sql(spark, odd_data, no_broadcast, name):
    query, sql = SQL_QUERIES[name]
    assert_same_rows(query(spark, odd_data), run_sql(odd_data, sql))
