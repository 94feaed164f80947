import math
import random
import statistics
from fractions import Fraction
from itertools import permutations

import pytest

from tests.helpers import NAN, collect_by_key, make_payments
from txrisk.operators.features.customers import (
    compute_customer_rfm,
    summarize_customers,
)
from txrisk.operators.features.derived import PaymentHistory, compute_mean_amount
from txrisk.operators.features.woe import compute_quantile_bins
from txrisk.schema import CUSTOMER_FIGURES, TIME


def make_payments_with_amounts(spark, **amounts):
    rows = (
        {"customer_id": customer, "amount": amount}
        for customer, values in amounts.items()
        for amount in values
    )
    return make_payments(spark, *rows)


def collect_customer_aggregates(payments) -> dict[str, tuple]:
    rows = collect_by_key(summarize_customers(payments), "customer_id")
    return {
        customer: tuple(row[name] for name in CUSTOMER_FIGURES)
        for customer, row in rows.items()
    }


def test_aggregates_ignore_nulls_and_nans(spark):
    actual = collect_customer_aggregates(
        make_payments_with_amounts(
            spark, none=[None, NAN], one=[5.0, NAN], two=[1000.0, 2000.0, None]
        )
    )
    assert actual["none"] == (0, None, 0, None)
    assert actual["one"] == (5, 5, 1, None)
    assert actual["two"] == (3000, 1500, 2, pytest.approx(707.1067811865476))


def test_mathematically_equal_aggregates_are_equal_doubles(spark):
    actual = collect_customer_aggregates(
        make_payments_with_amounts(
            spark,
            parts=[0.1, 0.2],
            whole=[0.3],
            cancelled=[0.1, 0.2, -0.3],
            low=[0.1, 0.7, 2.3],
            high=[9_000_000.1, 9_000_000.7, 9_000_002.3],
            steady=[0.1] * 7,
        )
    )
    assert actual["parts"][0] == actual["whole"][0] == 0.3
    assert actual["cancelled"][:2] == (0, 0)
    assert actual["low"][3] == actual["high"][3]
    assert actual["steady"][1::2] == (0.1, 0)


def test_aggregates_are_independent_of_row_order(spark):
    rng = random.Random(1)
    amounts = [round(rng.lognormvariate(7, 2), 2) for _ in range(500)]
    shuffled = make_payments_with_amounts(
        spark, c=rng.sample(amounts, len(amounts))
    ).repartition(5)
    assert collect_customer_aggregates(
        make_payments_with_amounts(spark, c=amounts).coalesce(1)
    ) == collect_customer_aggregates(shuffled)


def test_aggregates_are_accurate_for_high_precision_and_large_amounts(spark):
    cases = {
        "fine": [1e-9, 2e-9, 1 / 3],
        "vast": [1e30, -2e25, 7.0],
        "many_large": [9.9e10, -9.9e10, 9.8e10] * 40,
    }
    for customer, actual in collect_customer_aggregates(
        make_payments_with_amounts(spark, **cases)
    ).items():
        amounts = cases[customer]
        expected = (
            sum(amounts),
            statistics.fmean(amounts),
            len(amounts),
            statistics.stdev(amounts),
        )
        assert actual == pytest.approx(expected, rel=1e-12)


def test_reordered_high_precision_amounts_create_no_spurious_bins(spark):
    orders = permutations([0.10001, 0.20002, 0.30007])
    payments = make_payments_with_amounts(
        spark, **{f"c{i}": order for i, order in enumerate(orders)}
    )
    [aggregates] = set(collect_customer_aggregates(payments).values())
    assert aggregates == (0.6001, pytest.approx(0.6001 / 3), 3, pytest.approx(0.10003))
    assert {
        row[0]
        for row in compute_quantile_bins(PaymentHistory(payments).tally).collect()
    } == {"amount"}


def test_large_totals_are_independent_of_partitioning(spark):
    amount_expr = "double(pmod(xxhash64(id), 200000000000)) / 10000 AS amount"
    df = spark.range(200_000).selectExpr(
        "'c' AS customer_id", amount_expr, f"'' AS {TIME}"
    )
    [(total, *_)] = {
        collect_customer_aggregates(df.repartition(count))["c"] for count in (1, 3, 7)
    }
    assert (
        total == float(sum(Fraction(repr(row.amount)) for row in df.collect())) > 1e12
    )


def test_stddev_is_square_root_of_exact_variance(spark):
    rng, cases = random.Random(2), {}
    for i in range(200):
        scale, offset = 10 ** rng.randint(-3, 14), rng.choice([0, 0, 123_456.7, -9e11])
        amounts = (
            offset + rng.uniform(-scale, scale) for _ in range(rng.randint(2, 9))
        )
        cases[f"c{i}"] = [float(f"{round(amount, 9):.14g}") for amount in amounts]
    for customer, actual in collect_customer_aggregates(
        make_payments_with_amounts(spark, **cases)
    ).items():
        variance = statistics.variance(
            Fraction(repr(amount)) for amount in cases[customer]
        )
        assert actual[3] == math.sqrt(Fraction(math.floor(variance * 10**24), 10**24))


def test_null_customer_ids_get_null_aggregates(spark):
    payments = make_payments(spark, {"customer_id": None}, {"customer_id": None})
    features = PaymentHistory(payments).features()
    assert features.select(*CUSTOMER_FIGURES).collect() == [(None,) * 4] * 2


def test_offsetting_amounts_have_zero_mean(spark):
    assert (
        compute_mean_amount(
            make_payments_with_amounts(spark, a=[0.1, 0.2], b=[-0.3, NAN])
        )
        == 0
    )


def test_recency_counts_whole_days_to_global_max_timestamp(spark):
    last_seen = {
        None: "2026-01-10T01:00:00Z",
        "last_night": "2026-01-09T23:00:00Z",
        "a_day_exactly": "2026-01-09T04:00:00+03:00",
        "almost_a_day": "2026-01-08T21:00:01-04:00",
        "undated": "2026-02-30T00:00:00Z",
    }
    rows = (
        {"customer_id": customer, TIME: timestamp}
        for customer, timestamp in last_seen.items()
    )
    rfm = collect_by_key(
        compute_customer_rfm(make_payments(spark, *rows)), "customer_id"
    )
    recency = {customer: row.recency for customer, row in rfm.items()}
    assert recency == {
        "last_night": 0,
        "a_day_exactly": 1,
        "almost_a_day": 0,
        "undated": None,
    }
