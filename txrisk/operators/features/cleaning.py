"""Preprocessing steps: sparse column removal, imputation, scaling and numeric coercion."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.kinds import null_if_missing
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import number
from txrisk.operators.features.base import FittedStep, Step
from txrisk.operators.profiling.columns import count_missing
from txrisk.operators.tally import NumericTally
from txrisk.schema import NUMERIC_FEATURES

log = logging.getLogger(__name__)

SPARSITY_THRESHOLD = 0.70


@dataclass
class SparseColumns(FittedStep):
    """Drops the columns that were too sparse at fit time, regardless of their later contents."""

    dropped: list[str]
    missing_counts: dict[str, int]
    row_count: int

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped)


@dataclass
class SparseColumnDropper(Step):
    """Finds the columns whose fraction of nulls and NaNs is strictly above ``threshold``."""

    threshold: float = SPARSITY_THRESHOLD

    def _fit(self, df: DataFrame) -> SparseColumns:
        column_stats = count_missing(df).collect()
        if not column_stats or not (row_count := column_stats[0].row_count):
            raise ValueError("the input table is empty")
        missing_counts = {row.column_name: row.missing_count for row in column_stats}
        dropped = [
            name
            for name, count in missing_counts.items()
            if count / row_count > self.threshold
        ]
        return SparseColumns(dropped, missing_counts, row_count)


def with_filled_count(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Add ``filled_count``, the number of missing values in each row that ``fills`` will impute."""
    missing_flags = [
        f"int({null_if_missing(df.schema[name])} IS NULL)" for name in fills
    ]
    return df.selectExpr("*", f"{' + '.join(['0', *missing_flags])} AS filled_count")


@dataclass
class Medians(FittedStep):
    """Casts columns to double and imputes their medians. Nulls remain if no median was fitted."""

    columns: list[str]
    medians: dict[str, float]

    @classmethod
    def from_tally(cls, tally: NumericTally) -> "Medians":
        return cls(tally.columns, tally.medians())

    def _transform(self, df: DataFrame) -> DataFrame:
        def impute_expr(name: str) -> str:
            return f"coalesce({number(quoted(name))}, {literals.double(self.medians.get(name))})"

        return df.withColumns(
            {name: F.expr(impute_expr(name)) for name in self.columns}
        )


@dataclass
class MedianImputer(Step):
    """Learns the exact, interpolated median of each column."""

    columns: Sequence[str] = NUMERIC_FEATURES

    def _fit(self, df: DataFrame) -> Medians:
        return Medians.from_tally(NumericTally.of(df, self.columns))


@dataclass
class Scales(FittedStep):
    """Centres and scales columns, in place or under a ``prefix``. Missing values stay missing."""

    means: dict[str, float | None]
    deviations: dict[str, float]
    prefix: str = ""

    @classmethod
    def from_tally(
        cls,
        tally: NumericTally,
        prefix: str = "",
        fills: Mapping[str, float] | None = None,
    ) -> "Scales":
        """Compute means and standard deviations, adjusted for imputation with ``fills`` if given."""
        means, stddevs = {}, {}
        for name, stats in tally.extents.items():
            count = stats.value_count
            mean = stats.mean
            sum_sq_dev = tally.scatter[name]
            if fills and name in fills:
                num_missing = stats.missing_count
                delta = fills[name] - mean
                sum_sq_dev += delta**2 * count * num_missing / (count + num_missing)
                count, mean = count + num_missing, mean + delta * num_missing / (
                    count + num_missing
                )
            means[name], stddevs[name] = mean, math.sqrt(sum_sq_dev / max(count, 1))
        return cls(means, stddevs, prefix)

    def scaled(self, name: str) -> str:
        """Build SQL for a column's z-score. A constant column is divided by 1 and becomes 0."""
        mean = self.means[name]
        divisor = self.deviations[name] or 1.0
        return f"(({number(quoted(name))} - {literals.double(mean)}) / {literals.double(divisor)})"

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {self.prefix + c: F.expr(self.scaled(c)) for c in self.means}
        )


@dataclass
class Standardizer(Step):
    """Learns each column's mean and population standard deviation."""

    columns: Sequence[str] = NUMERIC_FEATURES

    def _fit(self, df: DataFrame) -> Scales:
        def moments_expr(name: str) -> str:
            value = number(quoted(name))
            has_variance = f"min({value}) < max({value})"
            constant_moments = f"array(min({value}), 0D)"
            return f"if({has_variance}, array(avg({value}), stddev_pop({value})), {constant_moments})"

        [row] = df.selectExpr(*map(moments_expr, self.columns)).collect()
        means, stddevs = zip(*row)
        return Scales(dict(zip(self.columns, means)), dict(zip(self.columns, stddevs)))


def input_array_expr(df: DataFrame, input_cols: Sequence[str]) -> str:
    """Build SQL that assembles ``input_cols``, in order, into an array of doubles.

    Missing or unparseable values become 0. A column missing from the DataFrame also becomes 0 and
    logs a warning.
    """
    available_cols = set(df.columns)
    if missing_cols := ", ".join(
        name for name in input_cols if name not in available_cols
    ):
        log.warning(
            "the input lacks these trained features, which count as 0: %s", missing_cols
        )
    cast_template = "coalesce(nanvl(try_cast({} AS DOUBLE), 0D), 0D)"
    return literals.array(
        cast_template.format(quoted(c)) if c in available_cols else "0D"
        for c in input_cols
    )
