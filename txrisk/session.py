"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Use RocksDB because per-customer streaming state outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "txrisk", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which never affect results."""
    config = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group and scheduler pool, so cancelling the caller's
    jobs cancels these too.
    """
    make_inheritable = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


class ResourceBudget:
    """A weighted semaphore for a resource, such as memory, shared by concurrent actions."""

    def __init__(self, total: int):
        self._total = self._free = total
        self._changed = Condition()

    @contextmanager
    def taken(self, amount: int) -> Iterator[None]:
        """Acquire ``amount``, blocking until it is available, and release it on exit.

        A request that exceeds the total acquires the whole budget and runs exclusively.
        """
        amount = min(amount, self._total)
        with self._changed:
            self._changed.wait_for(lambda: amount <= self._free)
            self._free -= amount
        try:
            yield
        finally:
            with self._changed:
                self._free += amount
                self._changed.notify_all()
