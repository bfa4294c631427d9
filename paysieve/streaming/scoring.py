"""The scoring stream: validate, score, log and alert, with the same code as the batch job."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.decisions import IS_ALERT
from paysieve.models.release import ModelRelease
from paysieve.models.serving import (
    DEFAULT_REASON_COUNT,
    RESPONSE_SCHEMA,
    build_responses,
)
from paysieve.runtime import run_concurrently, materialize
from paysieve.settings import Policy
from paysieve.sources.audit_log import AuditLog
from paysieve.sources.outputs import VersionedTable
from paysieve.sources.requests import (
    filter_valid_requests,
    validate_and_deduplicate,
    filter_invalid_messages,
)
from paysieve.streaming.runner import MicroBatch, Run, for_each_batch


class AlertSink(Protocol):
    """A destination for alerts. After a failure, the last batch is replayed with the same label."""

    def append(self, rows: DataFrame, label: str) -> None:
        """Publish one batch of responses."""


def create_alert_file_sink(spark: SparkSession, path: str) -> VersionedTable:
    """Create a JSON Lines sink that stores every alert exactly once."""
    return VersionedTable(spark, path, RESPONSE_SCHEMA, "json")


def get_responses_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of all responses written under ``output_dir``, each with its request's amount."""
    return VersionedTable(
        spark, f"{output_dir}/responses", f"{RESPONSE_SCHEMA}, amount double"
    )


def score_stream(
    messages: DataFrame,
    release: ModelRelease,
    descriptions: Mapping[str, str],
    output_dir: str,
    run: Run,
    alert_sink: AlertSink | None = None,
    policy: Policy | None = None,
    reason_count: int = DEFAULT_REASON_COUNT,
) -> None:
    """Deduplicate and score a stream of request messages.

    Every batch appends its invalid messages to ``quarantine`` and the results for valid ones to ``responses``.
    It then upserts the stored responses into ``audit`` and sends each REVIEW or DECLINE to ``alert_sink``. All four
    skip batches already written, so they stay consistent even if the release changes between a crash and the restart.
    """
    spark = messages.sparkSession
    responses = get_responses_table(spark, output_dir)
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine")
    audit_log = AuditLog(spark, f"{output_dir}/audit")

    def process_batch(batch: MicroBatch) -> None:
        validated = materialize(batch.rows)
        batch_responses = build_responses(
            filter_valid_requests(validated),
            release,
            descriptions,
            policy,
            ["amount"],
            reason_count,
        )
        run_concurrently(
            lambda: responses.append(batch_responses, batch.label),
            lambda: quarantine.append(filter_invalid_messages(validated), batch.label),
        )
        stored_responses = responses.read_addition(batch.label)
        run_concurrently(
            lambda: audit_log.record(stored_responses, batch.label),
            lambda: alert_sink
            and alert_sink.append(
                stored_responses.drop("amount").filter(IS_ALERT), batch.label
            ),
        )

    for_each_batch(validate_and_deduplicate(messages), process_batch, run)
