"""Customer segmentation by recency, frequency and monetary value (RFM), and a proxy risk label.

Payment data has no default labels, so the least active segment is used as a proxy for high risk.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals, money
from txrisk.operators.features.base import FittedStep, Step
from txrisk.operators.features.cleaning import Scales, Standardizer
from txrisk.operators.features.customers import RFM_COLUMNS
from txrisk.operators.layout import repartition_deterministically
from txrisk.schema import CUSTOMER, LABEL, SEED
from txrisk.session import run_concurrently
from txrisk.storage.scratch import cached

NUM_SEGMENTS = 3
MAX_ITERATIONS = 300
# Standardised RFM centroids for lapsed, regular and high-activity customers.
INITIAL_CENTROIDS = ((1.2, -0.2, -0.1), (-0.6, 0.0, 0.0), (-0.7, 3.0, 2.0))

# K-means has converged once no centroid moves more than this many standard deviations.
_TOLERANCE = 1e-4
# A few extreme customers can trap a single run in a poor local optimum, such as two outliers
# versus everyone else. Run several initialisations with consecutive seeds and keep the best.
_NUM_INITIALIZATIONS = 4

Centroids = Sequence[Sequence[float]]


def _nearest_centroid_expr(scales: Scales, centroids: Centroids) -> str:
    """Build SQL for the nearest centroid's index: the lowest on ties, null if recency is null."""

    def squared_distance_expr(centroid: Sequence[float]) -> str:
        diffs = (
            f"({scales.scaled(name)} - {literals.double(coord)})"
            for name, coord in zip(RFM_COLUMNS, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = literals.array(map(squared_distance_expr, centroids))
    return f"int(array_position({distances}, array_min({distances})) - 1)"


@dataclass
class Segments(FittedStep):
    """Adds ``segment`` (the nearest centroid) and ``is_high_risk`` to a customer RFM table."""

    scales: Scales
    centres: list[list[float]]
    high_risk: int

    @classmethod
    def at(cls, scales: Scales, centroids: Centroids) -> "Segments":
        """Create segments from centroids, marking the lowest-frequency one as high risk."""
        frequencies = [frequency for _, frequency, _ in centroids]
        return cls(
            scales, list(map(list, centroids)), frequencies.index(min(frequencies))
        )

    @classmethod
    def around(
        cls, rfm_df: DataFrame, centroids: Centroids = INITIAL_CENTROIDS
    ) -> "Segments":
        """Create segments from fixed centroids, fitting only the scales on ``rfm_df``."""
        return cls.at(
            Standardizer(RFM_COLUMNS).fit(_filter_clusterable_customers(rfm_df)),
            centroids,
        )

    def _transform(self, rfm_df: DataFrame) -> DataFrame:
        segmented_df = rfm_df.selectExpr(
            "*", f"{_nearest_centroid_expr(self.scales, self.centres)} AS segment"
        )
        return segmented_df.selectExpr(
            "*", f"int(segment = {self.high_risk}) AS {LABEL}"
        )


class SegmentProfile(NamedTuple):
    """A segment's size, mean RFM values and within-cluster sum of squares in standardised units."""

    segment: int
    size: int
    recency: float
    frequency: float
    monetary: float
    scatter: float


def profile_segments(
    rfm_df: DataFrame, scales: Scales, centroids: Centroids
) -> list[SegmentProfile]:
    """Return profiles of the non-empty segments, ordered from least to most active.

    Sorts by mean frequency ascending, then mean recency descending, then mean monetary value
    ascending.
    """
    total_variance = " + ".join(
        f"var_pop({scales.scaled(name)})" for name in RFM_COLUMNS
    )
    agg_exprs = ("count(*)", "avg(recency)", "avg(frequency)", money.mean("monetary"))
    rows = (
        _filter_clusterable_customers(rfm_df)
        .groupBy(F.expr(_nearest_centroid_expr(scales, centroids)))
        .agg(*map(F.expr, agg_exprs), F.expr(f"count(*) * ({total_variance})"))
        .collect()
    )
    profiles = (SegmentProfile(*row) for row in rows)
    return sorted(
        profiles, key=lambda p: (p.frequency, -p.recency, p.monetary, p.segment)
    )


def _filter_clusterable_customers(rfm_df: DataFrame) -> DataFrame:
    """Drop customers with null recency (no valid timestamp), as they cannot be clustered."""
    return rfm_df.filter("recency IS NOT NULL")


def _prepare_clustering_input(rfm_df: DataFrame) -> DataFrame:
    return repartition_deterministically(
        _filter_clusterable_customers(rfm_df), CUSTOMER
    ).select(*RFM_COLUMNS)


def _fit_kmeans(
    points: DataFrame, scales: Scales, count: int, seed: int
) -> tuple[Segments, list[SegmentProfile]]:
    features_df = points.select(
        array_to_vector(F.expr(literals.array(map(scales.scaled, RFM_COLUMNS)))).alias(
            "features"
        )
    )

    def fit_once(run_index: int) -> tuple[float, int, Centroids]:
        kmeans = KMeans(
            k=count, seed=seed + run_index, maxIter=MAX_ITERATIONS, tol=_TOLERANCE
        )
        # Later runs sample more candidate centroids, in case earlier ones found too few.
        kmeans_model = kmeans.setInitSteps(kmeans.getInitSteps() + run_index).fit(
            features_df
        )
        cost = round(kmeans_model.summary.trainingCost, 3)
        return (
            cost,
            run_index,
            [centroid.tolist() for centroid in kmeans_model.clusterCenters()],
        )

    fit_tasks = [
        partial(fit_once, run_index) for run_index in range(_NUM_INITIALIZATIONS)
    ]
    for _, _, centroids in sorted(run_concurrently(points.sparkSession, fit_tasks)):
        profiles = profile_segments(points, scales, centroids)
        if len(profiles) == count:
            ordered_segments = Segments(
                scales, [centroids[p.segment] for p in profiles], high_risk=0
            )
            return ordered_segments, [
                p._replace(segment=i) for i, p in enumerate(profiles)
            ]
    raise ValueError(f"the customers do not form {count} clusters")


def cluster_customers(
    rfm_df: DataFrame, segment_counts: Sequence[int], seed: int = SEED
) -> list[tuple[Segments, list[SegmentProfile]]]:
    """Run k-means for each segment count, reusing the same cached input.

    Segments are numbered from least to most active, so segment 0 is the high-risk one.
    """
    with cached(_prepare_clustering_input(rfm_df)) as points:
        if points.distinct().count() < max(segment_counts):
            raise ValueError(
                f"clustering needs at least {max(segment_counts)} distinct customers"
            )
        scales = Standardizer(RFM_COLUMNS).fit(points)
        fit_tasks = [
            partial(_fit_kmeans, points, scales, count, seed)
            for count in segment_counts
        ]
        return run_concurrently(rfm_df.sparkSession, fit_tasks)


@dataclass
class Segmenter(Step):
    """Clusters customers with k-means on standardised RFM features."""

    segments: int = NUM_SEGMENTS
    seed: int = SEED

    def _fit(self, rfm_df: DataFrame) -> Segments:
        [(model, _)] = cluster_customers(rfm_df, [self.segments], self.seed)
        return model


def refine_segments(
    rfm_df: DataFrame,
    centroids: Centroids = INITIAL_CENTROIDS,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[Segments, list[SegmentProfile]]:
    """Run Lloyd's algorithm from the given centroids until convergence or the iteration limit.

    Segment IDs stay stable across labelling runs. Spark ML's k-means does not accept initial
    centroids, so each iteration runs as one small aggregation over the cached input.
    """
    with cached(_prepare_clustering_input(rfm_df)) as points:
        scales = Standardizer(RFM_COLUMNS).fit(points)
        means = F.expr(
            literals.array(f"avg({scales.scaled(name)})" for name in RFM_COLUMNS)
        )
        centroids, prev_segment_expr = [list(centroid) for centroid in centroids], "-1"
        for _ in range(max_iterations - 1):
            segment_expr = _nearest_centroid_expr(scales, centroids)
            rows = (
                points.selectExpr(
                    "*", f"{segment_expr} AS segment", f"{prev_segment_expr} AS before"
                )
                .groupBy("segment")
                .agg(
                    means.alias("mean"),
                    F.expr("count_if(segment <> before) AS arrivals"),
                )
                .collect()
            )
            if not any(row.arrivals for row in rows):
                break
            updated = {row.segment: row.mean for row in rows}
            centroids, prev_segment_expr = [
                updated.get(i, c) for i, c in enumerate(centroids)
            ], segment_expr
        profiles = profile_segments(points, scales, centroids)
    return Segments(scales, centroids, profiles[0].segment if profiles else 0), profiles
