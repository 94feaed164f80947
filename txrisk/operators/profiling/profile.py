"""Full table profiling, with all reports derived from a few shared scans."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import verdicts
from txrisk.functions.kinds import NUMERIC, TEXT
from txrisk.operators.profiling import columns, correlation, distributions, outliers
from txrisk.operators.sampling import exact_sample
from txrisk.operators.tally import NumericTally, count_text_values
from txrisk.schema import SEED
from txrisk.session import run_concurrently
from txrisk.storage.scratch import materialize
from txrisk.storage.tables import cache_report


@dataclass(frozen=True)
class ProfileSettings:
    """Profiling options and thresholds for flagging unusual distributions.

    ``sample_size`` profiles a seeded sample instead of the full table. ``include_distributions``
    adds value counts, histograms, densities and box plot statistics. ``keep_values`` stores every
    distinct value with its count, which is required to compare two runs later.
    """

    skew_threshold: float = verdicts.SKEW_THRESHOLD
    kurtosis_threshold: float = verdicts.KURTOSIS_THRESHOLD
    sample_size: int | None = None
    seed: int = SEED
    include_distributions: bool = True
    keep_values: bool = False


def rounded_stat_exprs(*names: str) -> list[str]:
    """Build SQL expressions that round the named statistics to four decimals for reporting."""
    return [f"round({name}, 4) AS {name}" for name in names]


class TableProfile:
    """Profiling reports for one table. Each scan runs lazily and at most once."""

    def __init__(self, df: DataFrame, settings: ProfileSettings = ProfileSettings()):
        sample_df = exact_sample(df, settings.sample_size, settings.seed)
        self.table = df if sample_df is df else materialize(sample_df)
        self.settings = settings

    @cached_property
    def numbers(self) -> NumericTally:
        return NumericTally.of(self.table)

    @cached_property
    def texts(self) -> DataFrame:
        counts_df = count_text_values(self.table)
        is_reused = self.settings.include_distributions or self.settings.keep_values
        return materialize(counts_df) if is_reused else counts_df

    @cached_property
    def spread(self) -> DataFrame:
        return cache_report(outliers.spread(self.numbers))

    @cached_property
    def modes(self) -> DataFrame:
        return cache_report(distributions.modes(self.texts))

    @cached_property
    def overview(self) -> DataFrame:
        return cache_report(columns.overview(self.table))

    @cached_property
    def statistics(self) -> DataFrame:
        """One row per column with all its unrounded statistics; null where one does not apply."""
        spread_df, modes_df, overview_df = run_concurrently(
            self.table.sparkSession,
            [lambda: self.spread, lambda: self.modes, lambda: self.overview],
        )
        moments_df = columns.compute_moments_from_tally(self.numbers)
        stats_df = spread_df.join(moments_df, "column_name").unionByName(
            modes_df, allowMissingColumns=True
        )
        distinct_count = F.expr(
            f"coalesce(distinct_count, CASE WHEN kind = '{TEXT}' THEN 0 END)"
        )
        joined_df = overview_df.join(stats_df, "column_name", "left")
        return cache_report(joined_df.withColumn("distinct_count", distinct_count))

    def column_sheet(self) -> DataFrame:
        """Return the key summary statistics for each column."""
        return self.statistics.selectExpr(
            "column_name",
            "kind",
            "row_count",
            "missing_count",
            *rounded_stat_exprs("mean", "median", "std", "skew", "kurtosis"),
            "outlier_count",
            "mode_value",
        )

    def numeric_summary(self) -> DataFrame:
        """Return each numeric column's moments, median and distribution shape description."""
        summary_df = columns.with_insight(
            self.statistics.filter(f"kind = '{NUMERIC}'"),
            self.settings.skew_threshold,
            self.settings.kurtosis_threshold,
        )
        return summary_df.selectExpr(
            "column_name",
            *rounded_stat_exprs("mean", "median", "std", "skew", "kurtosis"),
            "insight",
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return all reports enabled by the settings, keyed by name."""
        stats_df, matrix_df = run_concurrently(
            self.table.sparkSession,
            [
                lambda: self.statistics,
                lambda: cache_report(
                    correlation.compute_correlation_matrix(self.table)
                ),
            ],
        )
        reports = {
            "overview": self.overview,
            "statistics": stats_df,
            "column_sheet": self.column_sheet(),
            "numeric_summary": self.numeric_summary(),
            "modes": self.modes,
            "missing": columns.build_missing_report(stats_df),
            "outliers": outliers.summarize_outliers(self.spread),
            "correlations": matrix_df,
            "correlation_ranking": correlation.correlation_ranking(matrix_df),
        }
        if self.settings.include_distributions:
            reports |= {
                "category_frequencies": distributions.category_frequencies(self.texts),
                "discrete_counts": distributions.discrete_counts(self.numbers),
                "histograms": distributions.histograms(self.numbers),
                "densities": distributions.compute_density_curves(self.numbers),
                "box_stats": outliers.box_stats(self.spread),
            }
        if self.settings.keep_values:
            reports |= {"number_values": self.numbers.counts, "text_values": self.texts}
        return reports
