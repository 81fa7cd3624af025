"""Helpers for starting streaming queries that write their micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aislewise.defaults import BATCH_INTERVAL
from aislewise.sources.collections import Collection
from aislewise.sources.store import Store


@dataclass(frozen=True)
class RunConfig:
    """Trigger interval and pre-commit hook for a streaming query."""

    interval: str | None = BATCH_INTERVAL
    """Trigger interval between micro-batches. If None, the stream processes all available data and stops."""
    before_commit: Callable[[int], None] | None = None
    """Called with the batch id after each write. If it raises, the stream stops and replays the batch on restart."""


LIVE = RunConfig()
CATCH_UP = RunConfig(interval=None)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its id, checkpointing in the store under ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if run.before_commit:
            run.before_commit(batch_id)

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.progress_path(name)
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_stateful_stream(
    stream_df: DataFrame,
    store: Store,
    target: Collection,
    output_mode: str,
    run: RunConfig,
) -> StreamingQuery:
    """Append the output of a stateful streaming query to a collection."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.holds(target, batch_id):
            # A replayed batch is already stored, but it must still be computed for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.append(target, batch_id, batch_df)

    return start_stream(stream_df, store, target.name, write_batch, run, output_mode)
