"""Trigger configuration and startup for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.storage.files import AnyPath
from txrisk.storage.scratch import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default a stream processes all available files and then stops.

    With an ``interval`` such as ``"1 minute"`` it keeps running. ``files_per_batch`` spreads a
    backlog over several micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_dir: AnyPath,
    trigger: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df)

    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint_dir))
        .foreachBatch(process_batch)
        .trigger(**trigger_kwargs)
        .start()
    )
