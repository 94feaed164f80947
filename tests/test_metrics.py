from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.helpers import collect_by_key, column
from txrisk.jobs.promote import register_winners
from txrisk.plans import evaluation
from txrisk.storage.tables import create_small_table


def make_scores(spark, rows):
    return create_small_table(
        spark, rows, "run_id bigint, actual int, probability double"
    )


def test_approx_roc_auc_is_close_to_exact_for_every_run(spark, small_data):
    approx_by_run = collect_by_key(
        evaluation.approx_roc_auc(spark, small_data), "run_id"
    )
    exact_by_run = collect_by_key(evaluation.roc_auc(spark, small_data), "run_id")
    assert approx_by_run.keys() == exact_by_run.keys()
    for run_id, row in exact_by_run.items():
        assert tuple(approx_by_run[run_id]) == pytest.approx(tuple(row), abs=0.005)


def test_new_sessions_append_versions_without_changing_existing_ones(spark, tmp_path):
    runs_df = create_small_table(
        spark,
        [
            (11, 1, 2, "tied_later", datetime(2026, 1, 5)),
            (12, 1, 1, "tied_earlier", datetime(2026, 1, 5)),
            (21, 2, 1, "finds_nothing", datetime(2026, 1, 6)),
            (31, 3, 1, "logged_late", datetime(2026, 1, 1)),
        ],
        "run_id long, session_id long, run_order int, candidate string, started_at timestamp_ntz",
    )
    probability_by_run = {11: 0.9, 12: 0.6, 21: 0.1, 31: 0.9, 99: 0.9}
    scores_df = make_scores(
        spark, ((run_id, 1, p) for run_id, p in probability_by_run.items())
    )
    existing_versions = [("payer_risk", 4), ("other", 9)]
    registry_df = create_small_table(
        spark, existing_versions, "model_name string, model_version int"
    )
    register_winners(runs_df.where("session_id < 3"), scores_df, registry_df, tmp_path)
    for _ in range(2):
        registered_df = register_winners(runs_df, scores_df, registry_df, tmp_path)
        actual = sorted(registered_df.select("model_version", "candidate").collect())
        assert actual == [(5, "tied_earlier"), (6, "logged_late")]
