"""Run streaming queries in micro-batches, resuming from a checkpoint."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import with_sql_columns
from paysieve.runtime import get_shuffle_partitions
from paysieve.sources import files
from paysieve.sources.outputs import KeyedTable

# Late data is never dropped, so state only grows. RocksDB keeps it on disk, off the heap,
# and changelog checkpointing saves only what each batch changed.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A mounted file system already has checksums and an atomic rename. Spark's own layer for both
# spawns several processes per state file there, which doubles the batch duration.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_STREAM_START_LOCK = threading.Lock()
_TRIGGER_INTERVAL = "200 milliseconds"
_POLL_SECONDS = 0.05


class MicroBatch(NamedTuple):
    """One micro-batch. After a failure it is replayed with the same rows, number and label."""

    rows: DataFrame
    number: int
    label: str


@dataclass(frozen=True)
class Run:
    """Run configuration for a stream. By default the stream stops after processing all available input.

    With an ``interval`` such as "10 seconds" it keeps waiting for more, and with ``idle_seconds`` until
    no input has arrived for that long. ``max_batches`` stops it once that many batches are committed. The
    next run with the same ``progress_dir`` resumes from that checkpoint.
    """

    progress_dir: str
    interval: str | None = None
    max_batches: int | None = None
    idle_seconds: float | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval is None and self.idle_seconds is None:
            return {"availableNow": True}
        return {"processingTime": self.interval or _TRIGGER_INTERVAL}


@contextmanager
def _apply_stream_defaults(spark: SparkSession, run: Run) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a stream copies them when it starts."""
    # There is one state store per shuffle partition, and no adaptive execution to coalesce small ones.
    defaults = {
        **_STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    if files.is_local_path(spark, run.progress_dir):
        defaults.update(_MOUNTED_CHECKPOINT_DEFAULTS)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    run: Run,
    output_mode: str = "append",
) -> None:
    """Pass every micro-batch to ``handler``, which must be idempotent because the last batch may be replayed."""
    spark = stream.sparkSession
    n_processed, idle_since = 0, time.monotonic()
    batch_deferred, stop_requested = threading.Event(), threading.Event()

    def defer_batch_to_next_run() -> None:
        """Block until the query stops, then raise an interrupt that Spark treats as a graceful shutdown."""
        batch_deferred.set()
        while not stop_requested.is_set() or query.isActive:
            time.sleep(_POLL_SECONDS)
        spark._jvm.Thread.currentThread().interrupt()
        spark._jvm.Thread.sleep(1)
        raise InterruptedError("the stream has done its batches")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal n_processed, idle_since
        if n_processed == run.max_batches:
            defer_batch_to_next_run()
        idle_since = math.inf
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(MicroBatch(batch_df, batch_id, f"batch-{batch_id}-{query_id}"))
        n_processed, idle_since = n_processed + 1, time.monotonic()

    def should_stop() -> bool:
        """Check the stop conditions. A batch is committed once the query starts the next one or is waiting."""
        limit_reached = n_processed == run.max_batches
        is_idle = (
            run.idle_seconds is not None
            and time.monotonic() - idle_since >= run.idle_seconds
        )
        if (limit_reached or is_idle) and (status := query.status)[
            "message"
        ].startswith("Waiting"):
            return limit_reached or not status["isDataAvailable"]
        return batch_deferred.is_set()

    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**run.trigger)
    )
    with _STREAM_START_LOCK, _apply_stream_defaults(spark, run):
        query = writer.start(checkpointLocation=run.progress_dir)
    try:
        while not query.awaitTermination(_POLL_SECONDS) and not should_stop():
            pass
    finally:
        stop_requested.set()
        query.stop()


def save_state_only(batch: MicroBatch) -> None:
    """Write an already stored batch to the noop sink, because its state would otherwise not be committed."""
    batch.rows.write.save(format="noop", mode="append")


def upsert_aggregates(
    aggregates: DataFrame, key_columns: list[str], path: str, run: Run
) -> DataFrame:
    """Upsert the groups that each batch changes into the table at ``path``; return the table."""
    schema = with_sql_columns(aggregates, batch_no="0L").schema
    table = KeyedTable(
        aggregates.sparkSession, path, schema, key_columns, order=["batch_no"]
    )

    def upsert_batch(batch: MicroBatch) -> None:
        if table.has(batch.label):
            save_state_only(batch)
        else:
            table.upsert(
                with_sql_columns(batch.rows, batch_no=f"{batch.number}L"),
                batch.label,
                unique=True,
            )

    for_each_batch(aggregates, upsert_batch, run, output_mode="update")
    return table.read().drop("batch_no")
