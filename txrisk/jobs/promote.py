"""Select the best run of each tracked training session and assign it the next model version."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.literals import lookup
from txrisk.operators.learning.metrics import classification_metrics
from txrisk.schema import MODEL_NAME
from txrisk.storage.files import AnyPath, Location
from txrisk.storage.scratch import materialize
from txrisk.storage.stores import NumberedFolders
from txrisk.storage.tables import create_small_table

_VERSION_SCHEMA = "session_id bigint, run_id bigint, candidate string, f1_score double, model_version int"


def select_best_runs(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each session's run with the highest positive test F1, taking the earliest on ties."""
    run_struct = F.struct("run_id", "candidate", "f1_score", "started_at")
    return (
        runs.join(classification_metrics(scores).filter("f1_score > 0"), "run_id")
        .groupBy("session_id")
        .agg(
            F.max_by(run_struct, F.struct("f1_score", -F.col("run_order"))).alias(
                "winner"
            )
        )
        .select("session_id", "winner.*")
    )


def register_winners(
    runs: DataFrame,
    scores: DataFrame,
    registry: DataFrame,
    output: AnyPath,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Append unregistered best runs to the version table at ``output`` and return the table.

    Numbering continues from the model's highest version in the scorecard ``registry`` or the
    version table.
    """
    spark = runs.sparkSession
    parts = NumberedFolders(Location(spark, output) / model_name, "part")

    def read_versions() -> DataFrame:
        if not (part_ids := parts.numbers()):
            return create_small_table(spark, [], _VERSION_SCHEMA)
        return spark.read.schema(_VERSION_SCHEMA).parquet(
            *(parts[part_id].path for part_id in part_ids)
        )

    existing_versions = read_versions()
    registry_versions = registry.filter(F.col("model_name") == model_name).select(
        "model_version"
    )
    [(max_version,)] = (
        registry_versions.union(existing_versions.select("model_version"))
        .agg(F.max("model_version"))
        .collect()
    )
    new_runs = materialize(
        select_best_runs(runs, scores).join(existing_versions, "run_id", "left_anti")
    )
    if not new_runs.isEmpty():
        with parts.publish_next() as staging_dir:
            _assign_versions(new_runs, after=max_version or 0).select(
                *existing_versions.columns
            ).write.parquet(staging_dir.path)
    return read_versions()


def _assign_versions(best_runs: DataFrame, after: int) -> DataFrame:
    """Assign consecutive versions in start-time order, beginning at ``after + 1``.

    Each version is the run's row number within its day plus a cumulative offset for earlier days.
    """
    day_expr = "string(date(started_at))"
    daily_counts = dict(sorted(best_runs.groupBy(F.expr(day_expr)).count().collect()))
    daily_offsets = dict(
        zip(daily_counts, accumulate(daily_counts.values(), initial=after))
    )
    row_number = (
        f"row_number() OVER (PARTITION BY {day_expr} ORDER BY started_at, session_id)"
    )
    return best_runs.selectExpr(
        "*", f"int({lookup(day_expr, daily_offsets)}) + {row_number} AS model_version"
    )
