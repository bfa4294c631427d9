"""Versioned job outputs with atomic commits.

Every write goes to a new numbered directory under the output path and is committed once that
directory contains a ``_SUCCESS`` marker. Readers therefore never see partial results, a failed job
leaves the previous version intact, and nothing is ever deleted. Each output supports only one
writer at a time.

A directory holds a ``full`` snapshot, a labelled append, or a ``since-<number>`` compaction of all
appends from that commit number onwards. Only the directories in the current version are opened.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.operators.keyed import latest_per_key
from paysieve.sources import files

log = logging.getLogger(__name__)

MAX_APPENDS = 32

_FULL_LABEL = "full"
_COMPACTED_PREFIX = "since-"
_SUCCESS_MARKER = "_SUCCESS"
_COMMIT_DIR_PATTERN = re.compile(r"(\d{8,})-(.+)")


class _Commit(NamedTuple):
    number: int
    label: str
    folder: str

    @property
    def first_number(self) -> int:
        """The number of the earliest commit that this commit covers."""
        if self.label == _FULL_LABEL:
            return 0
        return (
            int(self.label.removeprefix(_COMPACTED_PREFIX))
            if self.label.startswith(_COMPACTED_PREFIX)
            else self.number
        )


class VersionedOutput:
    """Tracks the commits under one path: full snapshots and labelled appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        matches = filter(
            None, map(_COMMIT_DIR_PATTERN.fullmatch, files.list_names(spark, path))
        )
        attempts = sorted(
            _Commit(int(match[1]), match[2], f"{path}/{match[0]}") for match in matches
        )
        self._last_number = attempts[-1].number if attempts else 0
        self._last_attempts = {commit.label: commit for commit in attempts}
        self._current: list[_Commit] = []
        for commit in reversed(attempts):
            if (
                not self._current or commit.number < self._current[0].first_number
            ) and self._is_finished(commit):
                self._current.insert(0, commit)

    def _is_finished(self, commit: _Commit) -> bool:
        return files.exists(self.spark, f"{commit.folder}/{_SUCCESS_MARKER}")

    @contextmanager
    def writing(self, label: str = _FULL_LABEL) -> Iterator[str]:
        """Yield a new directory to write to, and commit it if the block succeeds."""
        self._last_number += 1
        commit = _Commit(
            self._last_number, label, f"{self.path}/{self._last_number:08d}-{label}"
        )
        yield commit.folder
        if not self._is_finished(commit):
            files.write_bytes(self.spark, f"{commit.folder}/{_SUCCESS_MARKER}", b"")
        self._last_attempts[label] = commit
        self._current = [
            *(
                previous
                for previous in self._current
                if previous.number < commit.first_number
            ),
            commit,
        ]
        log.info("wrote %s", commit.folder)

    def has(self, label: str) -> bool:
        """Return whether an append with this label was ever committed."""
        return label in self._last_attempts and self._is_finished(
            self._last_attempts[label]
        )

    @property
    def current_folders(self) -> list[str]:
        """The directories of the latest snapshot and subsequent appends, oldest first."""
        return [commit.folder for commit in self._current]

    def latest_folder(self) -> str:
        """Return the directory of the latest successful commit."""
        if not self._current:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._current[-1].folder


class VersionedTable(VersionedOutput):
    """A table that supports full overwrites and idempotent appends, identified by label.

    Once there are more than ``max_additions`` append directories, the newer ones are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        max_additions: int = MAX_APPENDS,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self._format = file_format
        self._max_additions = max_additions
        self._bytes_in = lru_cache(4 * max_additions)(
            partial(files.size_in_bytes, spark)
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        with self.writing() as commit_dir:
            df.write.partitionBy(*partition_by).save(commit_dir, self._format)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, unless this label has already been committed."""
        if not self.has(label):
            with self.writing(label) as commit_dir:
                df.write.save(commit_dir, self._format)
            self.compact()

    def compact(self) -> None:
        """Compact the accumulated appends once they exceed the limit.

        A directory is rewritten only together with at least as many bytes of newer data, which limits
        write amplification to a few rewrites per row, however long a stream runs.
        """
        appends = [commit for commit in self._current if commit.label != _FULL_LABEL]
        if len(appends) <= self._max_additions:
            return
        sizes = [self._bytes_in(commit.folder) for commit in appends]
        start = next(
            i
            for i, size in enumerate(sizes)
            if size <= sum(sizes[i + 1 :]) or i == len(sizes) - 2
        )
        compacted_df = self._content([commit.folder for commit in appends[start:]])
        with self.writing(
            f"{_COMPACTED_PREFIX}{appends[start].first_number}"
        ) as commit_dir:
            compacted_df.hint("rebalance").write.save(commit_dir, self._format)

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._scan(self.current_folders)

    def read_addition(self, label: str) -> DataFrame:
        """Read the rows appended under a label."""
        return self._scan([self._last_attempts[label].folder])

    def _content(self, commit_dirs: list[str]) -> DataFrame:
        return self._scan(commit_dirs)

    def _scan(self, commit_dirs: list[str]) -> DataFrame:
        if self.schema is None and not commit_dirs:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not commit_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(commit_dirs, self._format, self.schema)


class KeyedTable(VersionedTable):
    """A merge-on-read Parquet table that keeps the latest row per key, as ranked by ``order``.

    An upsert writes only the changed rows and readers deduplicate, so its cost scales with the batch
    rather than the table. Beyond ``max_changes`` directories, the deltas are compacted together. They
    are merged into the base only once they are no longer small relative to it, which keeps the
    compaction cost proportional too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str],
        max_changes: int = 64,
    ):
        super().__init__(spark, path, schema, max_additions=max_changes)
        self.key = list(key)
        self.order = list(order)

    def upsert(self, df: DataFrame, label: str, unique: bool = False) -> None:
        """Upsert rows, once per label. Set ``unique`` to skip deduplication if ``df`` has no duplicate keys."""
        self.append(df if unique else self._winners(df), label)

    def merge(self, df: DataFrame) -> None:
        """Upsert a one-off load and compact it immediately, unless it is small relative to the table."""
        self.upsert(df, f"load-{self._last_number + 1}")
        self.compact(max_folders=1)

    def compact(self, max_folders: int | None = None) -> None:
        """Compact the accumulated deltas into a new snapshot, or into a larger delta while they are small."""
        if (
            len(self.current_folders) > (max_folders or self._max_additions)
            and not self._is_mostly_unchanged()
        ):
            self.replace(self.read())
        super().compact()

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        commit_dirs = self.current_folders
        if len(commit_dirs) <= 1:
            return self._scan(commit_dirs)
        if not self._is_mostly_unchanged():
            return self._content(commit_dirs)
        # Most of the table is unchanged, so only rows with updated keys need to be shuffled.
        base_df = self._scan(commit_dirs[:1])
        delta_df = self._scan(commit_dirs[1:])
        join_condition = [base_df[name].eqNullSafe(delta_df[name]) for name in self.key]
        candidates_df = base_df.join(delta_df, join_condition, "left_semi").unionByName(
            delta_df
        )
        return base_df.join(delta_df, join_condition, "left_anti").unionByName(
            self._winners(candidates_df)
        )

    def _content(self, commit_dirs: list[str]) -> DataFrame:
        return self._winners(self._scan(commit_dirs))

    def _is_mostly_unchanged(self) -> bool:
        base_bytes, *delta_bytes = map(self._bytes_in, self.current_folders)
        return base_bytes > 8 * sum(delta_bytes)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.order)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df, partition_by)
    return table.read().selectExpr(*df.columns) if partition_by else table.read()


def publish_documents(spark: SparkSession, path: str, **documents: Any) -> None:
    """Atomically replace the JSON documents at ``path``, omitting any that are ``None``."""
    with VersionedOutput(spark, path).writing() as commit_dir:
        for name, document in documents.items():
            if document is not None:
                files.write_json(spark, f"{commit_dir}/{name}.json", document)


def read_documents(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the latest JSON documents published at ``path``, keyed by name."""
    commit_dir = VersionedOutput(spark, path).latest_folder()
    return {
        name.removesuffix(".json"): files.read_json(spark, f"{commit_dir}/{name}")
        for name in files.list_names(spark, commit_dir)
        if name.endswith(".json")
    }
