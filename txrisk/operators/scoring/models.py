"""Load serving models from a registry, with an optional fallback.

A registry is a ``ModelRegistry`` directory of trained models or a Parquet table of scorecards.
"""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.learning.model import RiskModel
from txrisk.operators.learning.registry import FALLBACK, REGISTRY, ModelRegistry
from txrisk.operators.scoring.scorecard import Scorecard, load_latest_scorecards
from txrisk.schema import MODEL_NAME
from txrisk.storage.files import AnyPath, Location

log = logging.getLogger(__name__)

ServingModel = Scorecard | RiskModel

_MODEL_LOAD_ERRORS = (
    LookupError,
    OSError,
    TypeError,
    ValueError,
    Py4JJavaError,
    PySparkException,
)


class ModelLookupResult(NamedTuple):
    """A loaded model and its ``source``, either 'registry' or 'fallback'."""

    model: ServingModel
    source: str


def _read_scorecard_rows(registry_dir: Location, name: str) -> DataFrame:
    return registry_dir.spark.read.parquet(registry_dir.path).filter(
        F.col("model_name") == name
    )


def load_versions(
    spark: SparkSession,
    registry_path: AnyPath,
    name: str = MODEL_NAME,
    num_versions: int | None = None,
) -> list[ServingModel]:
    """Load all versions of a model, or the latest ``num_versions``, newest first.

    Raises ``LookupError`` if no version exists.
    """
    registry_dir = Location(spark, registry_path)
    model_registry = ModelRegistry(registry_dir)
    if versions := model_registry.versions(name):
        return [
            model_registry.load(version, name)
            for version in versions[::-1][:num_versions]
        ]
    if not registry_dir.children() or (registry_dir / name).exists():
        raise LookupError(f"there is no version of {name} at {registry_dir}")
    scorecards_df = _read_scorecard_rows(registry_dir, name)
    return load_latest_scorecards(
        scorecards_df, num_versions or max(scorecards_df.count(), 1), name
    )


def find_model(
    spark: SparkSession,
    registry_path: AnyPath,
    name: str = MODEL_NAME,
    fallback: AnyPath | None = None,
) -> ModelLookupResult:
    """Return the latest model version and its source, or raise ``LookupError`` if none exists.

    If the registry is missing, empty or unreadable, log a warning and load from ``fallback``,
    which is either a backup registry written at publish time or a single saved model's directory.
    """
    try:
        return ModelLookupResult(
            *load_versions(spark, registry_path, name, 1), REGISTRY
        )
    except _MODEL_LOAD_ERRORS as error:
        if fallback is None:
            raise
        reason = str(error).partition("\n")[0]
        log.warning(
            "cannot load %s from %s (%s); using %s",
            name,
            registry_path,
            reason,
            fallback,
        )
    fallback_dir = Location(spark, fallback)
    if (fallback_dir / "card.json").exists():
        return ModelLookupResult(RiskModel.load(fallback_dir), FALLBACK)
    return ModelLookupResult(*load_versions(spark, fallback_dir, name, 1), FALLBACK)


def load_model(
    spark: SparkSession,
    registry_path: AnyPath,
    name: str = MODEL_NAME,
    fallback: AnyPath | None = None,
) -> ServingModel:
    """Return the model resolved by ``find_model``, without its source."""
    return find_model(spark, registry_path, name, fallback).model


def publish_scorecard(scorecard: Scorecard, output_dir: Location) -> None:
    """Idempotently append a scorecard to ``registry`` and ``fallback`` under ``output_dir``."""
    for registry_dir in (output_dir / FALLBACK, output_dir / REGISTRY):
        same_version = F.col("model_version") == scorecard.version
        has_files = any(name.endswith(".parquet") for name in registry_dir.children())
        if (
            not has_files
            or _read_scorecard_rows(registry_dir, scorecard.name)
            .filter(same_version)
            .isEmpty()
        ):
            scorecard.as_table(output_dir.spark).write.mode("append").parquet(
                registry_dir.path
            )
