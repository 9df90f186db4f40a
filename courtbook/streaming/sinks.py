"""Helpers for starting streams and committing their micro-batches to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from courtbook.schemas.types import BIGINT, extend
from courtbook.sources.keyed_log import KeyedLog
from courtbook.sources.store import Store

DEFAULT_INTERVAL_SECONDS = 30
BATCH_ID = "batch_id"

# Stages a micro-batch's changes and returns the folders of each changed dataset.
StageBatch = Callable[[DataFrame], Mapping[str, list[str]]]


def start_stream(
    writer: DataStreamWriter, root: str, interval_seconds: int | None
) -> StreamingQuery:
    """Start a stream checkpointed under `root`; with no interval, process available data and stop."""
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.option("checkpointLocation", f"{root}/_progress").start()


def commit_batch(
    store: Store, stage_batch: StageBatch, batch_df: DataFrame, batch_id: int
) -> None:
    """Stage a micro-batch and commit it with its id. A replayed batch leaves the store unchanged."""
    last_committed_id = store.manifest().notes.get(BATCH_ID, -1)
    if batch_id < last_committed_id:
        raise RuntimeError(
            f"{store.folder.path} is ahead of its stream, whose progress was lost"
        )
    if batch_id > last_committed_id:
        staged_folders = stage_batch(
            batch_df.withColumn(BATCH_ID, lit(batch_id).cast(BIGINT))
        )
        store.commit(staged_folders, **{BATCH_ID: batch_id})
    else:
        # Spark only advances a stream's state when the batch is computed, so force evaluation.
        batch_df.write.format("noop").mode("overwrite").save()


def start_commit_stream(
    changes: DataFrame,
    store: Store,
    stage_batch: StageBatch,
    interval_seconds: int | None,
) -> StreamingQuery:
    """Start an update-mode stream that stages and commits each micro-batch with its `batch_id`."""
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: commit_batch(store, stage_batch, batch_df, batch_id)
    )
    return start_stream(writer, store.folder.path, interval_seconds)


def aggregate_log(name: str, schema: StructType, keys: Sequence[str]) -> KeyedLog:
    """Create a keyed log for a streaming aggregate that keeps each key's latest row by batch id."""
    return KeyedLog(name, extend(schema, **{BATCH_ID: BIGINT}), keys, [BATCH_ID])
