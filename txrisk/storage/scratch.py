"""Scratch storage for intermediate results that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.storage.files import AnyPath, Location

log = logging.getLogger(__name__)

_SCRATCH_PREFIX = "txrisk-scratch"
_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="txrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back to truncate its lineage.

    Parquet gives downstream steps column pruning and accurate size statistics. The files are
    deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    return _materialize_in_scope(_scope.get(), table)


def _materialize_in_scope(scope: Location | None, table: DataFrame) -> DataFrame:
    spark = table.sparkSession
    scratch_dir = scope or get_shared_folder(spark).session_child(_SCRATCH_PREFIX)
    target = scratch_dir / uuid.uuid4().hex
    table.write.parquet(target.path)
    return spark.read.schema(table.schema).parquet(target.path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized within this context on exit, so scratch files do not accumulate.

    Yields a function that materializes into the parent scope, for results needed after exit.
    """
    materialize_in_parent = partial(_materialize_in_scope, _scope.get())
    with get_shared_folder(spark).temporary_child(_SCRATCH_PREFIX) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield materialize_in_parent
        finally:
            _scope.reset(token)


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage.

    Unlike ``materialize``, this preserves partitioning and order, which seeded model fits rely on.
    """
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def resolve_output_folder(
    spark: SparkSession, output_path: AnyPath | None, job_name: str
) -> Location:
    """Return a job's output location, defaulting to a unique path under the shared directory."""
    if output_path is not None:
        return Location(spark, output_path)
    default_dir = (
        get_shared_folder(spark) / "txrisk-output" / f"{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, default_dir)
    return default_dir
