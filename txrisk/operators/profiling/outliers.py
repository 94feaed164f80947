"""Outlier detection using Tukey's fences, 1.5 interquartile ranges (IQR) beyond the quartiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import number, percent
from txrisk.operators.tally import MEDIAN, NumericTally
from txrisk.storage.tables import create_small_table

IQR_MULTIPLIER = 1.5
QUARTILES = (Fraction(1, 4), MEDIAN, Fraction(3, 4))

BOX_COLUMNS = (
    "column_name",
    "min_value",
    "whisker_low",
    "q1",
    "median",
    "q3",
    "whisker_high",
    "max_value",
    "below_count",
    "above_count",
)
OUTLIER_COLUMNS = (
    "column_name",
    "q1",
    "q3",
    "lower_fence",
    "upper_fence",
    "outlier_count",
    "outlier_pct",
)


class Box(NamedTuple):
    """A column's quartiles and IQR fences; all None if it has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(cls, q1: float, median: float, q3: float) -> "Box":
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        return cls(q1, median, q3, q1 - fence_offset, q3 + fence_offset)

    def fence_passed(self, value: str) -> str:
        """Build SQL returning the fence that ``value`` lies strictly beyond, or null if none."""
        lower = literals.double(self.lower_fence)
        upper = literals.double(self.upper_fence)
        return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} END"


def compute_exact_box_stats(tally: NumericTally) -> dict[str, Box]:
    """Compute exact quartiles and fences for each column in ``tally``."""
    quartiles = tally.quantiles(QUARTILES)
    return {
        name: Box.around(*quartiles[name]) if name in quartiles else Box()
        for name in tally.columns
    }


def spread(tally: NumericTally) -> DataFrame:
    """Return one row per column with its distinct count, ``BOX_COLUMNS`` and ``OUTLIER_COLUMNS``."""
    boxes = compute_exact_box_stats(tally)
    lower = literals.lookup(
        "column_name", {c: box.lower_fence for c, box in boxes.items()}
    )
    upper = literals.lookup(
        "column_name", {c: box.upper_fence for c, box in boxes.items()}
    )
    outlier_stats_df = (
        tally.counts.selectExpr(
            "*", f"value < {lower} AS is_below", f"value > {upper} AS is_above"
        )
        .groupBy("column_name")
        .agg(
            F.expr(
                "min(value) FILTER (WHERE NOT (is_below OR is_above)) AS whisker_low"
            ),
            F.expr(
                "max(value) FILTER (WHERE NOT (is_below OR is_above)) AS whisker_high"
            ),
            F.expr("sum(if(is_below, row_count, 0)) AS below_count"),
            F.expr("sum(if(is_above, row_count, 0)) AS above_count"),
            F.expr("sum(row_count) AS table_rows"),
        )
    )
    column_stats_df = create_small_table(
        tally.counts.sparkSession,
        (
            (c, stats.distinct_count, stats.low, stats.high, *boxes[c])
            for c, stats in tally.extents.items()
        ),
        "column_name string, distinct_count bigint, min_value double, max_value double,"
        " q1 double, median double, q3 double, lower_fence double, upper_fence double",
    )
    outlier_count = "coalesce(below_count + above_count, 0)"
    return (
        column_stats_df.join(outlier_stats_df, "column_name", "left")
        .selectExpr(
            "*",
            f"{outlier_count} AS outlier_count",
            f"{percent(outlier_count, 'table_rows')} AS outlier_pct",
        )
        .drop("table_rows")
    )


def box_stats(spread_df: DataFrame) -> DataFrame:
    """Select box plot statistics from the output of ``spread``, skipping columns with no values."""
    return spread_df.filter("median IS NOT NULL").select(*BOX_COLUMNS)


def summarize_outliers(spread_df: DataFrame) -> DataFrame:
    """Select the fences, outlier count and outlier percentage of all rows from ``spread`` output."""
    return spread_df.select(*OUTLIER_COLUMNS)


def find_outlier_rows(
    df: DataFrame, boxes: Mapping[str, Box], keep: Sequence[str]
) -> DataFrame:
    """Return each distinct combination of the ``keep`` columns and a column's outlier value."""

    def outlier_struct_expr(name: str, box: Box) -> str:
        value = number(quoted(name))
        return literals.struct(
            column_name=literals.text(name),
            outlier_value=value,
            fence=box.fence_passed(value),
        )

    outlier_structs = literals.array(
        outlier_struct_expr(name, box) for name, box in boxes.items()
    )
    return (
        df.selectExpr(*map(quoted, keep), f"inline({outlier_structs})")
        .filter("fence IS NOT NULL")
        .distinct()
        .selectExpr("*", "if(outlier_value < fence, 'low', 'high') AS side")
    )
