import json

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_by_key, run_sql
from txrisk.operators.features.customers import RFM_COLUMNS
from txrisk.operators.features.encoder import FeatureModel
from txrisk.operators.learning.segments import (
    INITIAL_CENTROIDS,
    Segmenter,
    Segments,
    refine_segments,
)
from txrisk.plans import features_sql, labelling
from txrisk.schema import LABEL
from txrisk.storage.tables import create_small_table


def make_rfm_df(spark, points):
    rows = ((f"c{i}", *point) for i, point in enumerate(points))
    schema = "customer_id string, recency long, frequency long, monetary double"
    return create_small_table(spark, rows, schema)


def standardise_rfm(customers) -> np.ndarray:
    points = customers[list(RFM_COLUMNS)].to_numpy(float)
    return (points - points.mean(axis=0)) / points.std(axis=0)


def assign_nearest_centroid(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2).argmin(axis=1)


def reference_kmeans(points: np.ndarray, iterations: int) -> np.ndarray:
    centroids = np.array(INITIAL_CENTROIDS)
    for _ in range(iterations):
        assignments = assign_nearest_centroid(points, centroids)
        for segment in set(assignments):
            centroids[segment] = points[assignments == segment].mean(axis=0)
    return assignments


def test_segments_are_converged_ordered_and_deterministic(spark, small_data, tmp_path):
    segments_df = labelling.rfm_segments(spark, small_data, tmp_path / "segments")
    customers = segments_df.toPandas()
    points = standardise_rfm(customers)
    centroids = [
        points[customers.segment == segment].mean(axis=0) for segment in range(3)
    ]
    assert (
        assign_nearest_centroid(points, centroids) == customers.segment
    ).mean() >= 0.99
    assert customers.groupby("segment").frequency.mean().is_monotonic_increasing
    assert (customers[LABEL] == (customers.segment == 0)).all()
    repartitioned_df = segments_df.drop("segment", LABEL).repartition(7)
    assert Segmenter().fit(repartitioned_df) == Segments.load(
        str(tmp_path / "segments")
    )


def test_frequency_ties_are_broken_by_recency_then_monetary_value(spark):
    rfm_df = make_rfm_df(
        spark, [(0, 2, 900.0), (0, 2, 5.0), (90, 2, 5.0)] * 4 + [(None, 1, 0.0)]
    )
    rows = collect_by_key(Segmenter().fit(rfm_df).transform(rfm_df), "customer_id")
    assert [rows[f"c{i}"][4:] for i in (0, 1, 2, 12)] == [
        (2, 0),
        (1, 0),
        (0, 1),
        (None, None),
    ]


@pytest.mark.parametrize("seed", [1, 42])
def test_outliers_do_not_inflate_high_risk_segment(spark, seed):
    lapsed = [(80 + i % 30, 2, 50.0) for i in range(300)]
    active = [(i % 15, 12, 400.0) for i in range(700)]
    rfm_df = make_rfm_df(spark, [*lapsed, *active, (0, 3_000, 3e6), (3, 100, 1e6)])
    labelled_df = Segmenter(seed=seed).fit(rfm_df).transform(rfm_df)
    assert labelled_df.where(f"{LABEL} = 1").count() == len(lapsed)


def test_fit_raises_on_too_few_distinct_customers(spark):
    with pytest.raises(ValueError, match="at least 3 distinct"):
        Segmenter().fit(make_rfm_df(spark, [(1, 1, 1.0), (2, 1, 1.0)] * 5))


@pytest.mark.parametrize("iterations", [1, 2, 300])
def test_refine_segments_matches_lloyds_algorithm(spark, small_data, iterations):
    rfm_df = labelling.customer_rfm(spark, small_data).dropna()
    model, _ = refine_segments(rfm_df, max_iterations=iterations)
    customers = model.transform(rfm_df).toPandas()
    assert np.array_equal(
        customers.segment, reference_kmeans(standardise_rfm(customers), iterations)
    )


def test_refined_segments_report_size_and_label_lowest_frequency_high_risk(
    spark, tiny_data
):
    refined_df = labelling.refine_rfm_segments(spark, tiny_data)
    customers = refined_df.join(
        labelling.customer_rfm(spark, tiny_data), "customer_id"
    ).toPandas()
    by_segment = customers.groupby("segment").frequency
    assert (customers.segment_size == by_segment.transform("size")).all()
    assert (customers[LABEL] == (customers.segment == by_segment.mean().idxmin())).all()


def test_empty_segment_keeps_centroid_and_is_never_high_risk(spark):
    centroids = [(0.0, -50.0, 0.0), (0.0, 1.0, 0.0), (0.0, -1.0, 0.0)]
    model, _ = refine_segments(
        make_rfm_df(spark, [(3, 1, 0.0), (3, 9, 0.0)]), centroids
    )
    assert (model.centres[0], model.high_risk) == ([0, -50, 0], 2)


def test_segment_count_sweep_metrics_match_saved_models(spark, small_data, tmp_path):
    rows = collect_by_key(
        labelling.segment_count_sweep(spark, small_data, tmp_path), "k"
    )
    points = standardise_rfm(
        labelling.customer_rfm(spark, small_data).dropna().toPandas()
    )
    assert (
        list(rows) == [2, 3, 4, 5, 6]
        and rows[6].within_scatter < rows[2].within_scatter
    )
    for k, row in rows.items():
        assignments = assign_nearest_centroid(
            points, Segments.load(str(tmp_path / f"k={k}")).centres
        )
        clusters = [points[assignments == segment] for segment in range(k)]
        within_scatter = sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )
        sizes = list(map(len, clusters))
        least_active = min(clusters, key=lambda c: c[:, 1].mean())
        total_scatter = (points**2).sum()
        expected = (
            len(points),
            total_scatter,
            within_scatter,
            min(sizes),
            max(sizes),
            len(least_active),
        )
        assert row[1:] == pytest.approx(expected)


def test_training_table_matches_feature_table_for_derived_labels(
    spark, tiny_data, tmp_path
):
    training_df = labelling.build_training_table(spark, tiny_data, tmp_path / "out")
    labels_df = training_df.select("customer_id", LABEL).dropna().distinct()
    assert_same_rows(
        labels_df, labelling.rfm_segments(spark, tiny_data).select(*labels_df.columns)
    )

    labels_df.write.parquet(str(tmp_path / "risk_labels.parquet"))
    (tmp_path / "payments.parquet").symlink_to(f"{tiny_data}/payments.parquet")
    assert_same_rows(
        training_df.drop(*labels_df.columns),
        run_sql(tmp_path, features_sql.FEATURE_TABLE),
    )

    roles = json.loads((tmp_path / "out" / "columns.json").read_text())
    assert (
        roles["features"]
        == FeatureModel.load(str(tmp_path / "out" / "features")).inputs()
    )
    stored_df = spark.read.parquet(str(tmp_path / "out" / "rows"))
    assert set(roles["features"].values()) <= set(stored_df.columns) - {
        *roles["ids"],
        roles["label"],
    }
