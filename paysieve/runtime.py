"""Spark session setup, the shared checkpoint directory and execution helpers used by all jobs."""

from __future__ import annotations

import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_ROW_GROUP_BYTES = 128 << 20
_MAX_CONCURRENT_JOBS = 8
_DEFAULT_TASK_COUNT = 8


def create_session(
    app_name: str = "paysieve", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SESSION_DEFAULTS, **(extra_conf or {})}).getOrCreate()


def _is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="paysieve-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` into a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``df`` in columnar format, in memory or on disk. A checkpoint alone decodes full rows on each scan."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count: the session's explicit setting, otherwise at least one per core."""
    conf_key = "spark.sql.shuffle.partitions"
    n_cores = spark.sparkContext.defaultParallelism
    if configured_partitions := spark.conf.get(conf_key, None):
        return int(configured_partitions)
    return (
        n_cores
        if _is_local_mode(spark)
        else max(n_cores, int(spark.conf.get(conf_key)))
    )


def task_count(total_work: float, min_per_task: float, max_per_task: float) -> int:
    """Return the task count: eight, unless the work per task would fall outside ``min_per_task`` to ``max_per_task``.

    The count is independent of cluster size because Spark ML seeds its random sampling per partition.
    """
    return max(
        1,
        min(_DEFAULT_TASK_COUNT, math.ceil(total_work / min_per_task)),
        math.ceil(total_work / max_per_task),
    )


def repartition_by_index(df: DataFrame, index_expr: str) -> DataFrame:
    """Repartition by ``index_expr`` modulo the partition count, storing the partition ID in ``_task``."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.selectExpr(
        "*", f"int(pmod({index_expr}, {n_partitions})) AS _task"
    ).repartitionById(n_partitions, "_task")


def repartition_if_small(
    df: DataFrame, below_bytes: int = _ROW_GROUP_BYTES
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Spark assigns a Parquet row group, or a few megabytes of shuffle data, to a single task, so a small
    input would leave most cores idle. Larger inputs are returned unchanged, without a shuffle.
    """
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        int(str(plan_leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if source_bytes < below_bytes
        else df
    )


def map_concurrently(func: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Apply ``func``, which submits Spark jobs, to the items concurrently and return results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return results in input order."""
    return map_concurrently(lambda action: action(), actions)


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
