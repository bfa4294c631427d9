"""The audit table, which stores the latest decision for each transaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import with_sql_columns, to_named_columns, text
from paysieve.functions.reasons import top_reason
from paysieve.functions.times import truncate_to_day, to_utc
from paysieve.operators.audit import WRITE_ORDER, get_latest_records
from paysieve.operators.keyed import latest_per_key
from paysieve.runtime import run_concurrently
from paysieve.sources import files
from paysieve.sources.outputs import KeyedTable, VersionedTable
from paysieve.sources.tables import SCHEMAS, read_table

AUDIT_COLUMNS = (
    "transaction_id",
    "logged_at",
    "amount",
    "risk_score",
    "decision",
    "supervised_prob",
    "anomaly_score",
    "model_version",
    "latency_ms",
    "top_reason",
)

_JOURNAL_SCHEMA = "transaction_id string, log_date date, write_id bigint"


class AuditLog:
    """A table of the ten audit columns, upserted by ``transaction_id``.

    Each row also stores its source write or message ID, so conflicts resolve independently of
    arrival order. The highest ``message_id`` takes precedence. Imported writes have no ``message_id``
    and rank below any message; among them, the latest ``logged_at`` wins, then the highest ``write_id``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._table = KeyedTable(
            spark,
            path,
            f"{SCHEMAS['audit_writes']}, message_id bigint",
            key=["transaction_id"],
            order=["message_id", *WRITE_ORDER],
        )

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return bool(self._table.current_folders)

    def read(self) -> DataFrame:
        """Return the latest record for each transaction, or an empty DataFrame if the table does not exist."""
        return self._table.read().select(*AUDIT_COLUMNS)

    def read_in_order(self) -> DataFrame:
        """Return the latest records with ``write_id`` (falling back to ``message_id``) as a timestamp tiebreaker."""
        return self._table.read().selectExpr(
            *AUDIT_COLUMNS, "coalesce(write_id, message_id) AS write_id"
        )

    def apply_writes(self, writes_df: DataFrame) -> None:
        """Upsert imported writes into the table, creating it if needed."""
        self._table.merge(with_sql_columns(writes_df, message_id="bigint(NULL)"))

    def record(self, responses_df: DataFrame, batch_label: str | None = None) -> None:
        """Upsert scored requests as a streaming micro-batch named ``batch_label``, or as a one-off load."""
        audit_df = responses_df.select(
            "message_id",
            "transaction_id",
            "amount",
            "risk_score",
            "decision",
            "anomaly_score",
            "model_version",
            *to_named_columns(
                write_id="bigint(NULL)",
                logged_at=to_utc("now()"),
                supervised_prob="supervised_probability",
                latency_ms="processing_time_ms",
                top_reason=top_reason("top_reasons"),
            ),
        )
        if batch_label is None:
            self._table.merge(audit_df)
        else:
            self._table.upsert(audit_df, batch_label)

    def merge_days(self, writes_df: DataFrame) -> DataFrame:
        """Merge new or changed days in date order and return merge statistics for all days.

        Changes are detected from a fingerprint of each day's writes. All pending days are staged in a
        single shuffle, since one merge job per day would rescan the growing table each time. Each day is
        then committed separately, so an interrupted run leaves the table at the last completed day and
        the next run resumes from there.
        """
        journal = VersionedTable(self._spark, f"{self._path}/journal", _JOURNAL_SCHEMA)
        dated_df = with_sql_columns(
            writes_df, log_date=truncate_to_day("logged_at"), message_id="bigint(NULL)"
        )
        fingerprint_expr = (
            "hex(xxhash64(count(*), sum(CAST(xxhash64(write_id) AS decimal(28)))))"
        )
        fingerprints_df = dated_df.groupBy(
            *to_named_columns(day="string(log_date)")
        ).agg(*to_named_columns(fingerprint=fingerprint_expr))
        commit_labels = {
            day: f"day-{day}-{fingerprint}"
            for day, fingerprint in sorted(fingerprints_df.collect())
        }
        if pending_days := [
            day for day, label in commit_labels.items() if not self._table.has(label)
        ]:
            pending_df = dated_df.filter(
                f"string(log_date) IN ({', '.join(map(text, pending_days))})"
            )
            staging = VersionedTable(self._spark, f"{self._path}/staging")
            changes_df = latest_per_key(
                pending_df, ["log_date", "transaction_id"], WRITE_ORDER
            )
            run_concurrently(
                lambda: staging.replace(changes_df, ["log_date"]),
                lambda: journal.append(
                    self._journal_entries(pending_df, journal),
                    f"merge-{uuid.uuid4().hex}",
                ),
            )
            for day in pending_days:
                with self._table.writing(commit_labels[day]) as commit_dir:
                    files.move(
                        self._spark,
                        f"{staging.latest_folder()}/log_date={day}",
                        commit_dir,
                    )
            self._table.compact()
        return _build_merge_report(journal.read())

    def _journal_entries(
        self, pending_df: DataFrame, journal: VersionedTable
    ) -> DataFrame:
        """Return the pending writes, plus null-dated entries for pending IDs in the table but not in the journal."""
        entries_df = pending_df.select("transaction_id", "log_date", "write_id")
        if not self.exists():
            return entries_df
        existing_ids_df = (
            self._table.read()
            .select("transaction_id")
            .join(entries_df, "transaction_id", "semi")
        )
        return entries_df.unionByName(
            existing_ids_df.join(journal.read(), "transaction_id", "anti"),
            allowMissingColumns=True,
        )


def _build_merge_report(journal_df: DataFrame) -> DataFrame:
    """Compute per-day merge statistics from the journal. An ID counts as an insert on the first day it appears."""
    write_counts_df = journal_df.groupBy("transaction_id", "log_date").agg(
        *to_named_columns(writes="count(DISTINCT write_id)")
    )
    is_first = "row_number() OVER (PARTITION BY transaction_id ORDER BY log_date NULLS FIRST) = 1"
    agg_columns = to_named_columns(
        n_writes="sum(writes)",
        n_inserted="count_if(is_new)",
        n_replaced="count_if(NOT is_new)",
    )
    daily_stats_df = (
        with_sql_columns(write_counts_df, is_new=is_first)
        .filter("log_date IS NOT NULL")
        .groupBy("log_date")
        .agg(*agg_columns)
    )
    return with_sql_columns(
        daily_stats_df, n_table_rows="sum(n_inserted) OVER (ORDER BY log_date)"
    )


def read_latest_records(
    spark: SparkSession, data_dir: str, audit_dir: str | None, *columns: str
) -> DataFrame:
    """Return the latest record for each transaction, with its ID, timestamp, ``write_id`` and ``columns``.

    Reads the audit table written by a scoring job at ``audit_dir``, or the data directory's
    ``audit_writes`` table if ``audit_dir`` is None.
    """
    if audit_dir is None:
        return get_latest_records(read_table(spark, data_dir, "audit_writes"), *columns)
    audit_log = AuditLog(spark, audit_dir)
    if not audit_log.exists():
        raise FileNotFoundError(f"there is no audit table at {audit_dir}")
    return audit_log.read_in_order().select("transaction_id", *WRITE_ORDER, *columns)
