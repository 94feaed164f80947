"""Check every named query that has a SQL equivalent against DuckDB's result for that SQL."""

import inspect
from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, run_sql

QUERY_GROUPS = (
    "profiling",
    "ingestion",
    "features",
    "labelling",
    "evaluation",
    "scoring",
    "streams",
)


def load_sql_queries() -> dict[str, tuple]:
    queries = {}
    for group in QUERY_GROUPS:
        query_module, sql_module = (
            import_module(f"txrisk.plans.{group}{suffix}") for suffix in ("", "_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if not name.startswith("_") and hasattr(sql_module, name.upper()):
                queries[name] = (query, getattr(sql_module, name.upper()))
    return queries


SQL_QUERIES = load_sql_queries()

QUERIES_WITH_LOOKUP_JOINS = (
    "attach_label",
    "feature_table",
    "high_risk_label",
    "merge_payment_csv",
    "refresh_customer_rfm",
    "stream_score_with_history",
)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(spark, small_data, name):
    query, sql = SQL_QUERIES[name]
    expected = run_sql(small_data, sql)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, small_data), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUP_JOINS)
def test_lookup_joins_match_reference_sql_without_broadcast(
    spark, tiny_data, no_broadcast, name
):
    query, sql = SQL_QUERIES[name]
    assert_same_rows(query(spark, tiny_data), run_sql(tiny_data, sql))
