"""Scorecard audits: model inputs, reason codes, risk band migration and feature drift.

``requests_df`` must hold deduplicated, valid requests with date features derived from their
timestamps.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals, verdicts
from txrisk.operators.features.woe import SMOOTHING, count_by_bin
from txrisk.operators.scoring.scorecard import BINNED, Scorecard
from txrisk.operators.tally import count_numeric_values
from txrisk.schema import CUSTOMER
from txrisk.session import run_concurrently
from txrisk.storage.tables import create_small_table

NUM_REASONS = 3

_DRIFT_SCHEMA = (
    "feature string, bin_no int, history_count bigint, request_count bigint,"
    " history_share double, request_share double, feature_drift double"
)


def _term_name_expr(scorecard: Scorecard, index_expr: str) -> str:
    return literals.name_at_index((term.name for term in scorecard.terms), index_expr)


def build_input_matrix(requests_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Build an ``inputs`` array per request, with one value per term in model order."""
    return scorecard.complete(requests_df).selectExpr(
        "request_id", f"{scorecard.inputs()} AS inputs"
    )


def explode_nonzero_inputs(matrix_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Convert ``build_input_matrix`` output to sparse rows with each term's position and name."""
    return (
        matrix_df.selectExpr("request_id", "posexplode(inputs) AS (at, input_value)")
        .filter("input_value <> 0")
        .selectExpr(
            "request_id",
            "at + 1 AS term_no",
            f"{_term_name_expr(scorecard, 'at')} AS feature_name",
            "input_value",
        )
    )


def get_top_risk_reasons(
    requests_df: DataFrame, scorecard: Scorecard, num_reasons: int = NUM_REASONS
) -> DataFrame:
    """Return the terms with the largest positive risk contribution for each unapproved request."""
    flagged_df = scorecard.score(requests_df).filter(
        f"probability >= {literals.double(verdicts.REVIEW_THRESHOLD)}"
    )
    # Sort ascending on the negated contribution so that ties go to the earlier term.
    contributions = literals.array(
        literals.struct(
            negated=f"{literals.double(-term.weight)} * {term.input()}", at=str(index)
        )
        for index, term in enumerate(scorecard.terms)
    )
    top_contributions = f"slice(sort_array({contributions}), 1, {num_reasons})"
    return (
        scorecard.complete(flagged_df)
        .selectExpr("request_id", f"posexplode({top_contributions}) AS (rank, reason)")
        .filter("reason.negated < 0")
        .selectExpr(
            "request_id",
            "rank + 1 AS place",
            f"{_term_name_expr(scorecard, 'reason.at')} AS feature_name",
            "-reason.negated AS contribution",
        )
    )


def compute_band_migration(
    requests_df: DataFrame, old_scorecard: Scorecard, new_scorecard: Scorecard
) -> DataFrame:
    """Count requests and customers per risk band transition between two scorecard versions."""
    for prefix, scorecard in (("old", old_scorecard), ("new", new_scorecard)):
        level_expr = verdicts.risk_band("probability")["risk_level"]
        requests_df = scorecard.score(requests_df).selectExpr(
            "* EXCEPT (probability)",
            f"probability AS {prefix}",
            f"{level_expr} AS {prefix}_level",
        )
    return requests_df.groupBy("old_level", "new_level").agg(
        F.expr("count(*) AS request_count"),
        F.expr(f"count(DISTINCT {CUSTOMER}) AS customer_count"),
        F.expr("avg(old) AS mean_old"),
        F.expr("avg(new) AS mean_new"),
    )


def feature_drift(
    history_counts_df: DataFrame, requests_df: DataFrame, scorecard: Scorecard
) -> DataFrame:
    """Compare historical and request feature distributions over the scorecard's fixed bins.

    ``feature_drift`` is the population stability index (PSI) of the smoothed bin proportions.
    A PSI above about 0.25 is a common threshold for retraining.
    """
    spark = requests_df.sparkSession
    edges = {
        term.feature: term.edges for term in scorecard.terms if term.kind == BINNED
    }
    if not edges:
        return create_small_table(spark, [], _DRIFT_SCHEMA)
    history_bins, request_bins = run_concurrently(
        spark,
        [
            lambda: count_by_bin(history_counts_df, edges),
            lambda: count_by_bin(count_numeric_values(requests_df, list(edges)), edges),
        ],
    )

    def to_proportions(counts: list[int]) -> list[float]:
        return [
            (count + SMOOTHING) / (sum(counts) + SMOOTHING * len(counts))
            for count in counts
        ]

    rows = []
    for feature, inner_edges in edges.items():
        bins = range(1, len(inner_edges) + 2)
        baseline, current = (
            [binned[feature][bin_no]["row_count"] for bin_no in bins]
            for binned in (history_bins, request_bins)
        )
        psi = math.fsum(
            (b - a) * math.log(b / a)
            for a, b in zip(to_proportions(baseline), to_proportions(current))
        )
        bin_stats = zip(
            bins, baseline, current, to_proportions(baseline), to_proportions(current)
        )
        rows += [(feature, *stats, psi) for stats in bin_stats]
    return create_small_table(spark, rows, _DRIFT_SCHEMA)
