"""Decile binning and Weight of Evidence (WoE) encoding against a 0/1 risk label.

A bin's WoE is log(share of good rows / share of bad rows), so positive values mean lower risk.
Edges are fixed at fit time and never recomputed for new data. Values outside the fitted range
fall into the first or last bin.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import bin_number, map_bins
from txrisk.operators.features.base import FittedStep, Step
from txrisk.operators.features.derived import label_weight_exprs
from txrisk.operators.profiling.sketches import sketch_quantiles
from txrisk.operators.tally import MEDIAN, NumericTally, count_numeric_values
from txrisk.schema import LABEL, NUMERIC_FEATURES
from txrisk.storage.tables import create_small_table

NUM_BINS = 10
# Added to both counts of every bin, so that an empty bin has a finite WoE.
SMOOTHING = 0.5
SKETCH_RANK_ERROR = 0.005

BinCounts = dict[str, dict[int | None, Counter]]


def compute_quantile_edges(
    tally: NumericTally, num_bins: int = NUM_BINS, fill_gaps: bool = False
) -> tuple[dict[str, list[float]], dict[str, float]]:
    """Return each column's distinct quantile edges, from minimum to maximum, and its median.

    With ``fill_gaps``, edges are computed after imputing missing values with the median.
    """
    quantiles = tally.quantiles(
        [MEDIAN, *(Fraction(i, num_bins) for i in range(num_bins + 1))], fill_gaps
    )
    edges = {name: sorted(set(quantiles.get(name, [])[1:])) for name in tally.columns}
    return edges, {name: values[0] for name, values in quantiles.items()}


def count_by_bin(
    counts: DataFrame,
    inner_edges: Mapping[str, Sequence[float]],
    fill_values: Mapping[str, float] | None = None,
) -> BinCounts:
    """Sum a tally's weights by column and bin. Nulls without a fill value go to bin ``None``."""
    imputed_expr = (
        f"coalesce(value, {literals.lookup('column_name', fill_values or {})})"
    )
    cases = " ".join(
        f"WHEN {literals.text(name)} THEN {bin_number('value', edges)}"
        for name, edges in inner_edges.items()
    )
    imputed = counts.withColumn("value", F.expr(imputed_expr))
    return _collect_bins(
        imputed.withColumn("value", F.expr(f"CASE column_name {cases} END"))
    )


def _collect_bins(binned: DataFrame) -> BinCounts:
    weight_cols = [
        name for name in binned.columns if name not in ("column_name", "value")
    ]
    bin_counts = defaultdict(lambda: defaultdict(Counter))
    for name, bin_no, *sums in (
        binned.groupBy("column_name", "value").sum(*weight_cols).collect()
    ):
        bin_counts[name][bin_no].update(dict(zip(weight_cols, sums)))
    return bin_counts


def compute_quantile_bins(tally: NumericTally, num_bins: int = NUM_BINS) -> DataFrame:
    """Return each column's right-closed quantile bins and row counts, excluding missing values."""
    edges, _ = compute_quantile_edges(tally, num_bins)
    counts = count_by_bin(
        tally.counts, {name: bounds[1:-1] for name, bounds in edges.items()}
    )
    return create_small_table(
        tally.counts.sparkSession,
        (
            (name, bin_no, lo, hi, counts[name][bin_no]["row_count"])
            for name in edges
            for bin_no, (lo, hi) in enumerate(pairwise(edges[name]), start=1)
        ),
        "feature string, bin_no int, lo double, hi double, row_count bigint",
    )


@dataclass
class WoeBins(FittedStep):
    """Adds ``woe_<feature>`` for each feature; null if the feature was constant at fit time.

    ``edges`` run from each feature's minimum to its maximum. A missing value is assigned to the
    bin containing the feature's entry in ``medians``, and stays null if there is no entry.
    """

    medians: dict[str, float]
    edges: dict[str, list[float]]
    good: dict[str, list[int]]
    bad: dict[str, list[int]]
    woe: dict[str, list[float]]
    total_good: int
    total_bad: int

    @classmethod
    def from_tally(cls, tally: NumericTally, num_bins: int = NUM_BINS) -> "WoeBins":
        """Fit on exact, median-imputed quantiles of a tally built with ``label_weight_exprs``."""
        edges, medians = compute_quantile_edges(tally, num_bins, fill_gaps=True)
        inner_edges = {name: bounds[1:-1] for name, bounds in edges.items()}
        return cls._from_counts(
            medians, edges, count_by_bin(tally.counts, inner_edges, medians)
        )

    @classmethod
    def from_sketch(
        cls,
        df: DataFrame,
        columns: Sequence[str] = NUMERIC_FEATURES,
        label: str = LABEL,
        num_bins: int = NUM_BINS,
    ) -> "WoeBins":
        """Fit on approximate quantiles in two scans and bounded memory, ignoring missing values."""
        probabilities = [i / num_bins for i in range(1, num_bins)]
        quantiles = sketch_quantiles(
            df.select(*map(quoted, columns)), probabilities, SKETCH_RANK_ERROR
        )
        edges = {name: [] for name in columns} | {
            row.column_name: sorted({row.min_value, *row.estimates, row.max_value})
            for row in quantiles.collect()
        }
        binned = df.withColumns(
            {
                c: F.expr(bin_number(quoted(c), bounds[1:-1]))
                for c, bounds in edges.items()
            }
        )
        counts = count_numeric_values(binned, columns, label_weight_exprs(label=label))
        return cls._from_counts({}, edges, _collect_bins(counts))

    @classmethod
    def _from_counts(
        cls, medians: dict[str, float], edges: dict[str, list[float]], counts: BinCounts
    ) -> "WoeBins":
        totals = sum(counts[next(iter(edges))].values(), Counter())
        if not (totals["good"] and totals["bad"]):
            raise ValueError("Weight of Evidence needs rows of both classes")

        def counts_per_bin(label: str) -> dict[str, list[int]]:
            return {
                c: [counts[c][i][label] for i in range(1, len(bounds))]
                for c, bounds in edges.items()
            }

        def compute_woe(good: int, bad: int) -> float:
            good_share = (good + SMOOTHING) / totals["good"]
            bad_share = (bad + SMOOTHING) / totals["bad"]
            return math.log(good_share / bad_share)

        good = counts_per_bin("good")
        bad = counts_per_bin("bad")
        woe = {name: list(map(compute_woe, good[name], bad[name])) for name in edges}
        return cls(medians, edges, good, bad, woe, totals["good"], totals["bad"])

    @staticmethod
    def column(feature: str) -> str:
        """Return the name of a feature's encoded column."""
        return f"woe_{feature}"

    def woe_of_gap(self, feature: str) -> float | None:
        """Return the WoE for missing values, taken from the bin containing the median."""
        if feature not in self.medians or not self.woe[feature]:
            return None
        return self.woe[feature][
            bisect_left(self.edges[feature][1:-1], self.medians[feature])
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        def woe_expr(name: str) -> str:
            if not self.woe[name]:
                return literals.double(None)
            inner_edges = self.edges[name][1:-1]
            woe_values = [*map(literals.double, self.woe[name])]
            if_missing = literals.without_whole_stage_codegen(
                literals.double(self.woe_of_gap(name))
            )
            return map_bins(quoted(name), inner_edges, woe_values, if_missing)

        return df.withColumns(
            {self.column(name): F.expr(woe_expr(name)) for name in self.edges}
        )

    def bin_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bin, including empty bins."""
        return create_small_table(
            spark,
            (
                (
                    name,
                    i + 1,
                    lo,
                    hi,
                    self.good[name][i],
                    self.bad[name][i],
                    self.woe[name][i],
                )
                for name, edges in self.edges.items()
                for i, (lo, hi) in enumerate(pairwise(edges))
            ),
            "feature string, bin_no int, lo double, hi double, good bigint, bad bigint, woe double",
        )

    def information_value(self, feature: str) -> float:
        """Return the information value (IV): how well the bins separate good and bad rows."""
        return math.fsum(
            (good / self.total_good - bad / self.total_bad) * woe
            for good, bad, woe in zip(
                self.good[feature], self.bad[feature], self.woe[feature]
            )
        )

    def ranking(self, spark: SparkSession) -> DataFrame:
        """Rank the features by descending information value."""
        ranked_features = sorted(
            self.edges, key=lambda name: (-self.information_value(name), name)
        )
        return create_small_table(
            spark,
            (
                (name, len(self.woe[name]), self.information_value(name), rank)
                for rank, name in enumerate(ranked_features, start=1)
            ),
            "feature string, bin_count int, information_value double, place int",
        )


@dataclass
class WoeEncoder(Step):
    """Fits the bins and their WoE. Unlabelled rows affect the edges but not the class counts.

    Columns missing from the input are skipped.
    """

    columns: Sequence[str] = NUMERIC_FEATURES
    label: str = LABEL
    bins: int = NUM_BINS

    def _fit(self, df: DataFrame) -> WoeBins:
        columns = [name for name in self.columns if name in df.columns]
        tally = NumericTally.of(df, columns, label_weight_exprs(label=self.label))
        return WoeBins.from_tally(tally, self.bins)
