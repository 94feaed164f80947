"""Named queries that profile the payments table and other tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions import verdicts
from txrisk.functions.kinds import NUMERIC, get_columns_by_kind
from txrisk.functions.literals import quoted
from txrisk.jobs.profile import (
    ProfileRun,
    compare_runs,
    new_run_id,
    profile_tables,
    run_profile,
)
from txrisk.operators.features.derived import PaymentHistory
from txrisk.operators.profiling import (
    columns,
    correlation,
    distributions,
    outliers,
    sketches,
)
from txrisk.operators.profiling.profile import (
    ProfileSettings,
    TableProfile,
    rounded_stat_exprs,
)
from txrisk.operators.sampling import exact_sample, take_first_by_key
from txrisk.operators.tally import NumericTally, count_text_values
from txrisk.schema import CUSTOMER, PAYMENT_COLUMNS, PAYMENT_ID, SEED
from txrisk.session import run_concurrently
from txrisk.sources.payment_csv import parse_payment_records
from txrisk.sources.tables import read_table
from txrisk.storage.scratch import materialize, resolve_output_folder
from txrisk.storage.tables import cache_report, require_non_empty, write_table


def profile_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a full payments profile under a run ID and return its per-column summary."""
    payments = read_table(spark, data_dir, "payments")
    run = run_profile(
        spark, payments, resolve_output_folder(spark, output, "profile_run")
    )
    return run.report("column_sheet")


def compare_profile_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save profiles of the payment history and delivered records, and compare them by column."""
    history = read_table(spark, data_dir, "payments")
    delivered = parse_payment_records(
        read_table(spark, data_dir, "payment_csv")
    ).select(*PAYMENT_COLUMNS)
    folder = resolve_output_folder(spark, output, "compare_profile_runs")
    settings = ProfileSettings(include_distributions=False, keep_values=True)

    def save_profile(df: DataFrame, name: str) -> ProfileRun:
        return run_profile(
            spark, df, folder, settings, new_run_id(name), allow_empty=True
        )

    tasks = [
        lambda: save_profile(history, "history"),
        lambda: save_profile(materialize(delivered), "delivered"),
    ]
    return compare_runs(*run_concurrently(spark, tasks))


def profile_any_tables(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = ("lineitem", "orders", "events", "embeddings"),
) -> DataFrame:
    """Profile tables with different schemas in one run, choosing statistics by column type."""
    column_stats = profile_tables(
        spark, {name: read_table(spark, data_dir, name) for name in tables}
    )
    count_columns = ("row_count", "missing_count", "distinct_count")
    return column_stats.select(
        "table_name",
        "column_name",
        "kind",
        *count_columns,
        "mean",
        "median",
        "std",
        "mode_value",
    )


def sampled_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Profile the numeric columns of a seeded sample and save the result with its size and seed."""
    settings = ProfileSettings(sample_size=size, seed=seed, include_distributions=False)
    profile = TableProfile(select_by_type(spark, data_dir), settings)
    column_stats = profile.statistics.selectExpr(
        "column_name",
        "row_count AS sample_count",
        "try_divide(100D * missing_count, row_count) AS missing_pct",
        "mean",
        "median",
        "std",
    )
    folder = resolve_output_folder(spark, output, "sampled_profile")
    (folder / "settings.json").write_json(asdict(settings))
    return write_table(column_stats, folder / "columns")


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the first payments by transaction ID."""
    return take_first_by_key(read_table(spark, data_dir, "payments"), PAYMENT_ID, rows)


def sample_rows(
    spark: SparkSession, data_dir: str, size: int | None = 1_000, seed: int = SEED
) -> DataFrame:
    """Return a seeded sample of exactly ``size`` payments."""
    return exact_sample(read_table(spark, data_dir, "payments"), size, seed)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the payments table by data type."""
    payments = read_table(spark, data_dir, "payments")
    return payments.select(*map(quoted, get_columns_by_kind(payments, NUMERIC)))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments table's row and column counts, and each column's type and size."""
    payments = require_non_empty(read_table(spark, data_dir, "payments"))
    return columns.overview(payments).drop("kind", "missing_count")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moments, median and distribution description of each numeric column."""
    settings = ProfileSettings(include_distributions=False)
    return TableProfile(select_by_type(spark, data_dir), settings).numeric_summary()


def describe_distributions(
    spark: SparkSession,
    data_dir: str,
    skew_threshold: float = verdicts.SKEW_THRESHOLD,
    kurtosis_threshold: float = verdicts.KURTOSIS_THRESHOLD,
) -> DataFrame:
    """Describe each numeric column's distribution based on its skewness and kurtosis."""
    moments = columns.compute_moments(read_table(spark, data_dir, "payments"))
    insights = columns.with_insight(moments, skew_threshold, kurtosis_threshold)
    return insights.selectExpr(
        "column_name", *rounded_stat_exprs("skew", "kurtosis"), "insight"
    )


def report_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with missing values by descending missing rate, with a recommended action."""
    return columns.build_missing_report(
        columns.count_missing(read_table(spark, data_dir, "payments"))
    )


def drop_constant_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the non-constant numeric columns and report which columns were retained."""
    payments = read_table(spark, data_dir, "payments")
    report = cache_report(columns.compute_column_ranges(payments))
    if non_constant_columns := [
        quoted(row.column_name) for row in report.collect() if row.kept
    ]:
        write_table(
            payments.select(*non_constant_columns),
            resolve_output_folder(spark, output, "drop_constant_columns"),
        )
    return report


def _compute_numeric_stats(spark: SparkSession, data_dir: str) -> NumericTally:
    return NumericTally.of(read_table(spark, data_dir, "payments"))


def count_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the IQR fences of each numeric column, using exact quartiles."""
    return outliers.summarize_outliers(
        outliers.spread(_compute_numeric_stats(spark, data_dir))
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column."""
    return outliers.box_stats(outliers.spread(_compute_numeric_stats(spark, data_dir)))


def find_outlier_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with IQR outliers, to help distinguish errors from valid large payments."""
    payments = read_table(spark, data_dir, "payments")
    box_plot_stats = outliers.compute_exact_box_stats(NumericTally.of(payments))
    outlier_rows = outliers.find_outlier_rows(
        payments, box_plot_stats, keep=[PAYMENT_ID, CUSTOMER]
    )
    return outlier_rows.select(
        PAYMENT_ID, "column_name", CUSTOMER, "outlier_value", "side", "fence"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of non-constant numeric columns."""
    return correlation.compute_correlation_matrix(
        read_table(spark, data_dir, "payments")
    )


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top raw and derived features by mean absolute correlation, to find redundancy."""
    features = PaymentHistory(read_table(spark, data_dir, "payments")).features()
    return correlation.correlation_ranking(
        correlation.compute_correlation_matrix(features)
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count and recommended chart type for each column."""
    return distributions.count_distinct_values(read_table(spark, data_dir, "payments"))


def compute_categorical_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent value of each text column, with its count."""
    payments = read_table(spark, data_dir, "payments")
    return distributions.modes(distributions.count_all_text_values(payments))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each text column's values by frequency, keeping the top ten if cardinality is high."""
    return distributions.category_frequencies(
        count_text_values(read_table(spark, data_dir, "payments"))
    )


def discrete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each low-cardinality numeric column."""
    return distributions.discrete_counts(_compute_numeric_stats(spark, data_dir))


def compute_numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram for each high-cardinality numeric column."""
    return distributions.histograms(_compute_numeric_stats(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate to overlay on each histogram."""
    return distributions.compute_density_curves(_compute_numeric_stats(spark, data_dir))


def estimate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each numeric column in a single scan."""
    return sketches.approx_quantiles(read_table(spark, data_dir, "payments"))


def estimate_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using IQR fences derived from approximate quartiles."""
    return sketches.approx_outlier_counts(read_table(spark, data_dir, "payments"))


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in bounded memory."""
    return sketches.approx_distinct_counts(read_table(spark, data_dir, "payments"))


def estimate_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values of each text column, such as a hot customer key."""
    return sketches.approx_top_values(read_table(spark, data_dir, "payments"))
