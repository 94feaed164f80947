import logging
import math

import pytest

from tests.helpers import (
    HEADER,
    PARTNER_HEADER,
    collect_by_key,
    make_scorecard,
    column,
    make_csv_line,
    make_call_log,
    make_payments,
    register_test_scorecard,
    make_request_json,
)
from txrisk.jobs.backtest import backtest_versions
from txrisk.jobs.score import (
    read_history_scores,
    rescore_history,
    score_batch_calls,
    score_partner_files,
)
from txrisk.operators.features.derived import PaymentHistory
from txrisk.operators.scoring import audit
from txrisk.operators.scoring.models import find_model, load_model, publish_scorecard
from txrisk.operators.scoring.scorecard import (
    BINNED,
    INDICATOR,
    PLAIN,
    Term,
    load_latest_scorecards,
)
from txrisk.sources.requests import get_valid_requests
from txrisk.storage.files import Location
from txrisk.storage.tables import create_small_table


def plain(feature: str, weight: float = 1.0, if_missing: float = 0.0) -> Term:
    return Term(PLAIN, feature, None, None, None, if_missing, weight)


def logistic(log_odds: float) -> float:
    return round(1 / (1 + math.exp(-log_odds)), 4)


def make_batch_payload(*records: str) -> str:
    return f"[{','.join(records)}]"


def test_terms_handle_bin_edges_categories_and_missing_values(spark):
    scorecard = make_scorecard(
        Term(BINNED, "amount", None, [0.0, 10.0], [1.0, 2.0, 3.0], 9.0, 1.0),
        Term(INDICATOR, "pricing_strategy", "10", None, None, 1.0, 0.5),
        Term(INDICATOR, "pricing_strategy", "10", None, None, 0.0, 0.25),
        plain("not_in_the_table", if_missing=-4.0),
    )
    cases = [(-1e9, 10), (0.0, 2), (10.0, None), (10.01, 10), (float("nan"), 2)]
    payments_df = make_payments(
        spark, *({"amount": a, "pricing_strategy": p} for a, p in cases)
    )
    inputs = column(
        scorecard.complete(payments_df).selectExpr(f"{scorecard.inputs()} AS inputs"),
        "inputs",
    )
    assert inputs == [
        [1, 1, 1, -4],
        [1, 0, 0, -4],
        [2, 1, 0, -4],
        [3, 1, 1, -4],
        [9, 0, 0, -4],
    ]
    expected = [logistic(a + b / 2 + c / 4 + d) for a, b, c, d in inputs]
    assert column(scorecard.score(payments_df), "probability") == pytest.approx(
        expected, abs=1e-4
    )


def test_batch_calls_are_scored_independently_rejected_atomically_and_written_once(
    spark, tmp_path
):
    scorecard = make_scorecard(
        plain("transaction_count", 0.1), plain("amount_vs_avg", if_missing=-3.0)
    )
    registry_path = register_test_scorecard(spark, tmp_path, scorecard)
    payloads = [
        make_batch_payload(
            *[make_request_json(amount=10)] * 2,
            make_request_json(amount=40, customer_id="c2"),
        ),
        make_batch_payload(
            *(make_request_json(amount=amount) for amount in (0.1, 0.2, -0.3))
        ),
        make_batch_payload(make_request_json(), make_request_json(amount="many")),
        "[]",
        None,
    ]
    calls_df = make_call_log(spark, payloads, key="call_id")
    for input_df in (calls_df.filter("call_id IN (0, 2)"), calls_df, calls_df):
        results = score_batch_calls(input_df, registry_path, tmp_path / "out")

    responses_df = results.responses.read().orderBy("call_id", "record_no")
    log_odds = [0.7, 0.7, 2.1, -2.7, -2.7, -2.7]
    assert column(responses_df, "probability_of_default") == [*map(logistic, log_odds)]
    reasons = {
        key: row.reason
        for key, row in collect_by_key(results.rejects.read(), "call_id").items()
    }
    assert reasons == {2: "record 2: amount:wrong_type", 4: "*:not_array"}


def test_scoring_fails_fast_when_model_is_missing(spark, tmp_path):
    registry_path = register_test_scorecard(
        spark, tmp_path, make_scorecard(plain("amount"))
    )
    for path, model_name in (
        (tmp_path / "nowhere", "payer_risk"),
        (registry_path, "another_model"),
    ):
        with pytest.raises(LookupError):
            load_model(spark, path, model_name)
    with pytest.raises(LookupError, match="2 are needed"):
        load_latest_scorecards(spark.read.parquet(registry_path), 2)


def test_rescore_overwrites_only_scores_of_same_model_version(spark, tmp_path):
    for version, num_payments in ((9, 1), (10, 2), (None, 3)):
        if version:
            registry_path = register_test_scorecard(
                spark, tmp_path, make_scorecard(plain("amount"), version=version)
            )
        rescore_history(
            make_payments(spark, *[{}] * num_payments),
            registry_path,
            tmp_path / "scores",
        )
    score_dfs = [
        read_history_scores(Location(spark, tmp_path / "scores"), version)
        for version in (9, 10)
    ]
    assert [column(df, "model_version") for df in score_dfs] == [[9], [10, 10, 10]]


def test_risk_reasons_have_positive_contributions_and_break_ties_by_term_order(spark):
    scorecard = make_scorecard(
        plain("transaction_day"), plain("amount", -1.0), plain("transaction_count")
    )
    requests_df = get_valid_requests(
        make_call_log(
            spark, [make_request_json(amount=1), make_request_json(amount=100)]
        )
    )
    reasons = audit.get_top_risk_reasons(requests_df, scorecard).collect()
    assert reasons == [(0, 1, "transaction_day", 3), (0, 2, "transaction_count", 3)]


@pytest.mark.parametrize("state", ["absent", "empty", "no_version", "unreadable"])
def test_fallback_model_is_used_when_registry_is_unavailable(
    spark, tmp_path, caplog, state
):
    scorecard = make_scorecard(plain("amount"))
    unavailable_path = tmp_path / "lost"
    for _ in range(2):
        publish_scorecard(scorecard, Location(spark, tmp_path))
    assert spark.read.parquet(str(tmp_path / "registry")).count() == 1
    assert find_model(spark, tmp_path / "registry", fallback=unavailable_path) == (
        scorecard,
        "registry",
    )

    if state != "absent":
        (
            unavailable_path / "payer_risk"
            if state == "no_version"
            else unavailable_path
        ).mkdir(parents=True)
    if state == "unreadable":
        # The table is corrupted on purpose.
        (unavailable_path / "part-0.parquet").write_text("no Parquet")
    with caplog.at_level(logging.WARNING):
        assert find_model(spark, unavailable_path, fallback=tmp_path / "fallback") == (
            scorecard,
            "fallback",
        )
    assert "cannot load payer_risk" in caplog.text
    with pytest.raises(LookupError):
        find_model(spark, unavailable_path, fallback=tmp_path / "nowhere")


def test_batch_jobs_accept_fallback_model(spark, tmp_path):
    unavailable_path = tmp_path / "lost"
    fallback_path = register_test_scorecard(
        spark, tmp_path, make_scorecard(plain("amount", 0.01))
    )
    calls_df = make_call_log(
        spark, [make_batch_payload(make_request_json())], key="call_id"
    )
    responses_df = score_batch_calls(
        calls_df, unavailable_path, tmp_path / "calls", fallback=fallback_path
    ).responses.read()
    scores_df = rescore_history(
        make_payments(spark, {}),
        unavailable_path,
        tmp_path / "scores",
        fallback=fallback_path,
    )
    for df in (responses_df, scores_df):
        assert column(df, "probability_of_default") == [logistic(1)]


def test_partner_files_are_scored_independently_and_idempotently(spark, tmp_path):
    scorecard = make_scorecard(
        plain("transaction_count", 0.1, 7.0), plain("amount_vs_avg", if_missing=-3.0)
    )
    input_dir = tmp_path / "inbox"
    registry_path = register_test_scorecard(spark, tmp_path, scorecard)
    input_dir.mkdir()
    # The malformed line and header are synthetic test data.
    files = {
        "a": [
            PARTNER_HEADER,
            make_csv_line("a1", amount="10"),
            make_csv_line("a2", amount="30"),
            '"cut',
        ],
        "b": [
            HEADER,
            make_csv_line("b1", amount="5"),
            make_csv_line("b2", amount="-5", customer_id=""),
        ],
        "c": [PARTNER_HEADER.replace("BatchId", "amount"), make_csv_line("c1")],
    }
    for name, lines in files.items():
        (input_dir / f"{name}.csv").write_text("\n".join(lines))
    expected_log_odds = {"a1": 0.7, "a2": 1.7, "b1": -2.9, "b2": -2.3}
    for _ in range(2):
        decisions_df = score_partner_files(
            spark, input_dir, registry_path, tmp_path / "out"
        )
        rows = collect_by_key(decisions_df, "transaction_id")
        actual = {key: row.probability_of_default for key, row in rows.items()}
        assert actual == {
            key: logistic(log_odds) for key, log_odds in expected_log_odds.items()
        }


def test_backtest_scores_each_labelled_payment_once_per_version(spark, tmp_path):
    for version, weight in ((1, 1.0), (3, 0.0)):
        registry_path = register_test_scorecard(
            spark, tmp_path, make_scorecard(plain("amount", weight), version=version)
        )
    payment_rows = [
        ("bad", 2),
        ("bad", -1),
        ("good", -1),
        ("good", 1),
        ("good", -2),
        ("unknown", 9),
    ]
    payments_df = make_payments(
        spark,
        *(
            {"customer_id": customer_id, "amount": amount}
            for customer_id, amount in payment_rows
        ),
    )
    labels_df = create_small_table(
        spark, [("bad", 1), ("good", 0)], "customer_id string, is_high_risk int"
    )
    report_df = backtest_versions(
        payments_df.union(payments_df), labels_df, registry_path, tmp_path / "out"
    )
    assert sorted(report_df.collect()) == [
        (1, 5, 1, 1, 1, 2, 0.6, 0.5, 0.5, 0.5, 0.75),
        (3, 5, 0, 0, 2, 3, 0.6, 0, 0, 0, 0.5),
    ]
    with pytest.raises(LookupError):
        backtest_versions(
            payments_df, labels_df, registry_path, tmp_path / "out", "another_model"
        )


def test_band_migration_matches_hand_computed_values(spark):
    payloads = [make_request_json(amount=amount) for amount in (2, 3, 0)]
    requests_df = get_valid_requests(make_call_log(spark, payloads))
    migration_df = audit.compute_band_migration(
        requests_df,
        make_scorecard(plain("amount")),
        make_scorecard(plain("amount", -1.0)),
    )
    high_band_mean = (logistic(2) + logistic(3)) / 2
    assert {row[:2]: row[2:] for row in migration_df.collect()} == {
        ("High", "Low"): pytest.approx(
            (2, 1, high_band_mean, 1 - high_band_mean), abs=1e-4
        ),
        ("Medium", "Medium"): (1, 1, 0.5, 0.5),
    }


def test_drift_is_population_stability_index_of_smoothed_proportions(spark):
    scorecard = make_scorecard(
        Term(BINNED, "amount", None, [10.0], [1.0, 2.0], 0.0, 1.0)
    )
    history = PaymentHistory(
        make_payments(spark, *({"amount": a} for a in (1.0, 10.0, 11.0, None)))
    )
    requests_df = get_valid_requests(
        make_call_log(spark, [make_request_json(amount=50)])
    )
    rows = (
        audit.feature_drift(history.feature_counts(), requests_df, scorecard)
        .orderBy("bin_no")
        .collect()
    )
    expected_psi = (0.25 - 0.625) * math.log(0.25 / 0.625) + (0.75 - 0.375) * math.log(
        0.75 / 0.375
    )
    assert [row[2:] for row in rows] == [
        pytest.approx((2, 0, 0.625, 0.25, expected_psi)),
        pytest.approx((1, 1, 0.375, 0.75, expected_psi)),
    ]
