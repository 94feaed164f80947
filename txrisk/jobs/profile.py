"""Profile a table and store the reports and settings under a run id."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.profiling.profile import ProfileSettings, TableProfile
from txrisk.session import run_concurrently
from txrisk.sources.tables import read_csv_with_inferred_schema
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.scratch import scratch_scope
from txrisk.storage.tables import require_non_empty

# Reports included in the Markdown summary, mapped to their section headings.
_SUMMARY_SECTIONS = {
    "overview": "Columns and sizes",
    "numeric_summary": "Numeric columns",
    "modes": "Most frequent text values",
    "missing": "Gaps",
    "outliers": "Values beyond the fences",
    "correlation_ranking": "Most correlated columns",
}


@dataclass(frozen=True)
class ProfileRun:
    """A stored run: one Parquet table per report, ``settings.json`` and ``summary.md``."""

    folder: Location

    def report(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)

    def settings(self) -> ProfileSettings:
        return ProfileSettings(**(self.folder / "settings.json").read_json())

    def summary(self) -> str:
        return (self.folder / "summary.md").read_text()


def new_run_id(prefix: str = "profile") -> str:
    """Generate a run id that sorts by UTC start time."""
    return f"{prefix}_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"


def run_profile(
    spark: SparkSession,
    source: DataFrame | AnyPath | None,
    output: AnyPath,
    settings: ProfileSettings = ProfileSettings(),
    run_id: str | None = None,
    allow_empty: bool = False,
) -> ProfileRun:
    """Profile a DataFrame or CSV folder and write the reports to ``<output>/<run_id>``.

    Runs are published atomically and are immutable, so reusing a run id raises an error. Empty
    input also raises an error unless ``allow_empty`` is set.
    """
    if source is not None and not isinstance(source, DataFrame):
        source = (
            read_csv_with_inferred_schema(spark, source)
            if Location(spark, source).children()
            else None
        )
    source_df = (
        source if allow_empty and source is not None else require_non_empty(source)
    )
    run_id = run_id or new_run_id()
    run_dir = Location(spark, output) / run_id
    with scratch_scope(spark), run_dir.publish() as staging_dir:
        reports = TableProfile(source_df, settings).reports()
        writes = [
            partial(df.write.parquet, (staging_dir / name).path)
            for name, df in reports.items()
        ]
        summary, *_ = run_concurrently(
            spark, [partial(_render_summary, run_id, reports), *reversed(writes)]
        )
        (staging_dir / "summary.md").write_text(summary)
        (staging_dir / "settings.json").write_json(asdict(settings))
    return ProfileRun(run_dir)


def _render_summary(run_id: str, reports: Mapping[str, DataFrame]) -> str:
    """Render the per-column reports as Markdown."""

    def format_row(cells) -> str:
        cell_texts = (
            "" if cell is None else " ".join(str(cell).splitlines()) for cell in cells
        )
        return "| " + " | ".join(text.replace("|", r"\|") for text in cell_texts) + " |"

    size_columns = ("row_count", "column_count", "table_mb")
    size_summary = "{:,} rows, {} columns, {} MB".format(
        *reports["overview"].select(*size_columns).first()
    )
    parts = [f"# Profile {run_id}", size_summary]
    for name, heading in _SUMMARY_SECTIONS.items():
        report = reports[name].drop(*size_columns)
        columns, rows = report.columns, report.collect()
        markdown_table = "\n".join(
            map(format_row, [columns, ["---"] * len(columns), *rows])
        )
        parts += [f"## {heading}", markdown_table if rows else "None."]
    return "\n\n".join(parts) + "\n"


def compare_runs(old_run: ProfileRun, new_run: ProfileRun) -> DataFrame:
    """Compare missing percentages, distinct counts and medians for every column in either run.

    Also counts the values that appear only in the new run. Only the stored reports are read, so
    both runs must have been created with ``keep_values``.
    """
    if not (old_run.settings().keep_values and new_run.settings().keep_values):
        raise ValueError("only runs that were stored with keep_values can be compared")

    def select_statistics(run: ProfileRun, prefix: str) -> DataFrame:
        return run.report("statistics").selectExpr(
            "column_name",
            f"try_divide(100D * missing_count, row_count) AS {prefix}_missing_pct",
            f"distinct_count AS {prefix}_distinct",
            f"median AS {prefix}_median",
        )

    def find_unseen_values(report_name: str) -> DataFrame:
        old_values = old_run.report(report_name)
        unseen_df = (
            new_run.report(report_name)
            .dropna()
            .join(old_values, ["column_name", "value"], "left_anti")
        )
        return unseen_df.select("column_name")

    unseen_values = find_unseen_values("number_values").union(
        find_unseen_values("text_values")
    )
    unseen_counts = unseen_values.groupBy("column_name").count()
    return (
        select_statistics(old_run, "old")
        .join(select_statistics(new_run, "new"), "column_name", "full")
        .join(unseen_counts, "column_name", "left")
        .selectExpr(
            "column_name",
            "old_missing_pct",
            "new_missing_pct",
            "old_distinct",
            "new_distinct",
            "coalesce(count, 0) AS unseen_count",
            "old_median",
            "new_median",
        )
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the column statistics of tables with arbitrary schemas, tagged by ``table_name``."""

    def compute_statistics(name: str) -> DataFrame:
        profile = TableProfile(
            tables[name], ProfileSettings(include_distributions=False)
        )
        return profile.statistics.select(F.lit(name).alias("table_name"), "*")

    statistics_dfs = run_concurrently(
        spark, [partial(compute_statistics, name) for name in tables]
    )
    return reduce(DataFrame.unionByName, statistics_dfs)
