"""Check named queries on a few synthetic payments against values computed by hand or with NumPy."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import NAN, collect_by_key, column, make_payments, run_sql
from txrisk.operators.learning.segments import INITIAL_CENTROIDS
from txrisk.plans import common_sql, labelling, labelling_sql, profiling
from txrisk.schema import PAYMENT_COLUMNS
from txrisk.storage.tables import create_small_table, write_table

AMOUNTS = [-50.0, *map(float, range(1, 12)), 100.0]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    rows = [{"amount": amount} for amount in AMOUNTS] + [
        {"amount": NAN, "customer_id": "é"}
    ]
    labels_df = create_small_table(
        spark, [("c1", 1)], "customer_id string, is_high_risk int"
    )
    write_table(make_payments(spark, *rows), data_dir / "payments.parquet")
    write_table(labels_df, data_dir / "risk_labels.parquet")
    return data_dir


def test_preview_returns_first_ids_in_lexicographic_order(spark, data):
    ids = column(profiling.preview_rows(spark, data), "transaction_id")
    assert ids == ["t0", "t1", "t10", "t11", "t12"]


def test_payload_size_counts_utf8_bytes_and_skips_missing_values(spark, data):
    rows = collect_by_key(profiling.table_overview(spark, data), "column_name")
    column_names = (
        "transaction_id",
        "customer_id",
        "subscription_id",
        "amount",
        "country_code",
    )
    expected = [10 * 2 + 4 * 3, 14 * 2, 0, 13 * 8, 14 * 4]
    assert [rows[name].payload_bytes for name in column_names] == expected


def test_outliers_are_outside_iqr_fences(spark, data):
    rows = profiling.find_outlier_payments(spark, data).collect()
    assert sorted(
        (row.transaction_id, row.outlier_value, row.fence) for row in rows
    ) == [
        ("t0", -50, 3 - 1.5 * 6),
        ("t12", 100, 9 + 1.5 * 6),
    ]


def test_drop_constant_columns_writes_only_varying_column(spark, data, tmp_path):
    report_df = profiling.drop_constant_columns(spark, data, tmp_path / "kept")
    assert column(report_df.where("kept"), "column_name") == ["amount"]
    written = pd.read_parquet(tmp_path / "kept")
    assert written.shape == (14, 1) and sorted(written.amount.dropna()) == AMOUNTS


def test_density_curve_matches_gaussian_kde(spark, data):
    bandwidth = np.std(AMOUNTS, ddof=1) * len(AMOUNTS) ** -0.2
    distances = np.subtract.outer(np.linspace(-50, 100, 200), AMOUNTS) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    curve_df = profiling.density_curves(spark, data)
    heights = column(curve_df, "curve_height", order="point_no")
    np.testing.assert_allclose(heights, expected * len(AMOUNTS) * 150 / 40, atol=1e-6)


def test_training_set_validation_reports_failures_and_raises_in_strict_mode(
    spark, data
):
    assert labelling.validate_training_set(spark, data).collect() == [
        ("not_empty", 14, True),
        ("all_labelled", 1, False),
        ("no_label_feature", 0, True),
        ("two_classes", 1, False),
    ]
    with pytest.raises(ValueError, match="all_labelled: observed 1"):
        labelling.validate_training_set(spark, data, strict=True)


def test_profiling_empty_table_returns_one_row_per_column(spark, tmp_path):
    write_table(make_payments(spark), tmp_path / "payments.parquet")
    counts_df = profiling.distinct_counts(spark, tmp_path).select(
        "column_name", "distinct_count"
    )
    assert dict(counts_df.collect()) == dict.fromkeys(PAYMENT_COLUMNS, 0)
    assert (
        column(profiling.compute_categorical_modes(spark, tmp_path), "mode_value")
        == [None] * 11
    )


def test_label_deliveries_uses_centroids_fitted_on_history(spark, small_data, data):
    rfm_columns = ["recency", "frequency", "monetary"]
    history_rfm = (
        run_sql(small_data, labelling_sql.CUSTOMER_RFM)
        .to_pandas()
        .dropna()[rfm_columns]
    )
    with_clause = (
        f"WITH {common_sql.CSV_CTE}, {common_sql.parsed_times_cte('timed', 'records')}"
    )
    delivery_rfm = (
        run_sql(small_data, f"{with_clause} {common_sql.rfm_sql('timed')}")
        .to_pandas()
        .dropna()
    )

    def standardise_and_assign(rfm: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        points = (
            (rfm[rfm_columns] - history_rfm.mean()) / history_rfm.std(ddof=0)
        ).to_numpy()
        return points, ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    centroids = np.array(INITIAL_CENTROIDS)
    for _ in range(300):
        points, assignments = standardise_and_assign(history_rfm)
        for segment in set(assignments):
            centroids[segment] = points[assignments == segment].mean(axis=0)
    delivery_rfm["segment"] = standardise_and_assign(delivery_rfm)[1]

    rows = labelling.label_deliveries(spark, small_data).toPandas()
    assert len(rows) == run_sql(small_data, f"{with_clause} FROM timed").num_rows
    labelled = rows[rows.customer_id.isin(delivery_rfm.customer_id)]
    assert (
        rows.drop(labelled.index)[[*rfm_columns, "segment", "is_high_risk"]]
        .isna()
        .all(axis=None)
    )
    expected = labelled[["customer_id"]].merge(delivery_rfm, how="left")
    np.testing.assert_allclose(
        labelled[[*rfm_columns, "segment"]], expected.iloc[:, 1:], atol=1e-6
    )
    assert (
        labelled.is_high_risk == (labelled.segment == centroids[:, 1].argmin())
    ).all()
    with pytest.raises(ValueError, match="at least 3 customers"):
        labelling.label_deliveries(spark, data)
