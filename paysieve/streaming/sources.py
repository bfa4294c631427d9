"""Streaming sources: a Kafka topic, a directory of incoming files, or a replay of a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from paysieve.runtime import task_count
from paysieve.sources import files
from paysieve.sources.outputs import VersionedOutput
from paysieve.sources.tables import SCHEMAS, read_table, table_path
from paysieve.streaming.kafka import KafkaTopic

REPLAY_BATCHES = 3
BYTES_PER_SLICE = (1 << 20, 128 << 20)


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder``, using an input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is repartitioned into staging files in
    ``work_dir``. A restarted stream reuses those files and stages new ones for rows added since.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    staging = VersionedOutput(spark, f"{work_dir}/{table}")
    if not staging.current_folders and len(df.inputFiles()) >= n_batches:
        return read_folder_stream(
            spark, folder, table, math.ceil(len(df.inputFiles()) / n_batches)
        )
    files_per_batch = task_count(
        files.size_in_bytes(spark, folder) / n_batches, *BYTES_PER_SLICE
    )
    if not staging.has(fingerprint := files.fingerprint(spark, folder)):
        if staging.current_folders:
            df = df.exceptAll(
                spark.read.schema(df.schema).parquet(*staging.current_folders)
            )
        with staging.writing(fingerprint) as staging_dir:
            df.repartition(n_batches * files_per_batch).write.parquet(staging_dir)
    return read_folder_stream(spark, f"{staging.path}/*", table, files_per_batch)


def read_message_stream(
    spark: SparkSession, address: str, group: str, batch_size: int | None = None
) -> DataFrame:
    """Stream request messages from ``kafka://servers/topic`` or from a directory of incoming Parquet files.

    Each micro-batch reads at most ``batch_size`` Kafka messages or files.
    """
    if topic := KafkaTopic.at(address):
        return topic.messages(spark, group, batch_size)
    return read_folder_stream(spark, address, "request_messages", batch_size)
