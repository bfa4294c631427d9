"""Streaming jobs that replay the stored tables as streams of several micro-batches.

Each job checkpoints under ``output_dir``, so a second call with the same directory resumes where
the first one stopped. ``max_batches`` stops a job early. Every job returns a snapshot of its output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import to_named_columns, text
from paysieve.functions.reasons import top_reason
from paysieve.models.serving import DEFAULT_REASON_COUNT
from paysieve.operators.drift import TRACKED_FEATURES
from paysieve.operators.velocity import WINDOW_HOURS
from paysieve.runtime import (
    run_concurrently,
    map_concurrently,
    new_scratch_path,
    task_count,
)
from paysieve.settings import Policy
from paysieve.sources import files
from paysieve.sources.audit_log import AuditLog
from paysieve.sources.outputs import VersionedOutput, publish_documents, read_documents
from paysieve.sources.releases import (
    LIVE_RELEASE,
    SHADOW_RELEASE,
    resolve_release_with_descriptions,
    resolve_release,
    save_release,
)
from paysieve.sources.tables import read_history, read_table, table_path
from paysieve.streaming import monitors
from paysieve.streaming.kafka import KafkaTopic
from paysieve.streaming.learning import OnlineLearner, replay_history_by_day
from paysieve.streaming.live_metrics import bucket_count, run_metrics_stream
from paysieve.streaming.runner import Run, for_each_batch, upsert_aggregates
from paysieve.streaming.scoring import (
    create_alert_file_sink,
    score_stream,
    get_responses_table,
)
from paysieve.streaming.sources import (
    BYTES_PER_SLICE,
    read_folder_stream,
    read_message_stream,
    replay_table,
)

DEFAULT_GROUP = "scoring"

_BATCHES_PER_PHASE = 2


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> DataFrame:
    return replay_table(spark, data_dir, table, f"{output_dir}/replay")


def _build_run_config(output_dir: str, max_batches: int | None = None) -> Run:
    return Run(f"{output_dir}/progress", max_batches=max_batches)


def stream_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
    release: str = LIVE_RELEASE,
    policy: Policy | None = None,
    source: str | None = None,
    alert_sink: str | None = None,
    progress_dir: str | None = None,
    interval: str | None = None,
    group: str = DEFAULT_GROUP,
    batch_size: int | None = None,
    idle_seconds: float | None = None,
    reasons: int = DEFAULT_REASON_COUNT,
) -> DataFrame:
    """Score a stream of requests and publish one JSON alert for each REVIEW or DECLINE.

    ``source`` and ``alert_sink`` are directories or ``kafka://servers/topic``; by default the stored topic
    is replayed and alerts go to ``alerts``. A batch reads at most ``batch_size`` messages or files from
    the source. The job stops when its input is exhausted, unless ``interval`` (e.g. "10 seconds") or
    ``idle_seconds`` is set. Without an ``output_dir``, the response, audit and quarantine tables are
    stored with the checkpoint. Returns the alerts that were written as files.
    """
    output_dir = output_dir or (
        f"{progress_dir}/outputs" if progress_dir else new_scratch_path(spark, "alerts")
    )

    def read_messages() -> DataFrame:
        if source:
            return read_message_stream(spark, source, group, batch_size)
        return _replay_table(spark, data_dir, "request_messages", output_dir)

    stream, (model_release, descriptions) = run_concurrently(
        read_messages,
        lambda: resolve_release_with_descriptions(spark, data_dir, release),
    )
    topic = KafkaTopic.at(alert_sink or "")
    file_sink = create_alert_file_sink(
        spark, alert_sink if alert_sink and not topic else f"{output_dir}/alerts"
    )
    run = Run(
        progress_dir or f"{output_dir}/progress", interval, max_batches, idle_seconds
    )
    score_stream(
        stream,
        model_release,
        descriptions,
        output_dir,
        run,
        topic or file_sink,
        policy,
        reasons,
    )
    return file_sink.read()


def consume_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    source: str,
    release_dir: str,
    alert_sink: str | None = None,
    group: str = DEFAULT_GROUP,
    reasons: int = DEFAULT_REASON_COUNT,
    batch_size: int | None = None,
    idle_seconds: float = 10.0,
) -> DataFrame:
    """Score a live source as one consumer group, using the release currently published at ``release_dir``.

    The consumer processes its backlog, waits for more, and stops after ``idle_seconds`` without input.
    Each group keeps its checkpoint and outputs in its own subdirectory of ``output_dir``; ``data_dir``
    only supplies reason descriptions. Returns all responses that the group has stored.
    """
    group_dir = f"{output_dir}/{group}"
    locations = {
        "source": source,
        "alert_sink": alert_sink,
        "release": f"{release_dir}/",
    }
    consumer_options = {
        "group": group,
        "batch_size": batch_size,
        "idle_seconds": idle_seconds,
    }
    stream_fraud_alerts(
        spark, data_dir, group_dir, **locations, **consumer_options, reasons=reasons
    )
    return get_responses_table(spark, group_dir).read().drop("amount")


def stream_release_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rollout_at: str = "2031-04-04 00:00:00",
    old_release: str = LIVE_RELEASE,
    new_release: str = SHADOW_RELEASE,
    group: str = DEFAULT_GROUP,
    reasons: int = DEFAULT_REASON_COUNT,
    batch_size: int | None = None,
) -> DataFrame:
    """Simulate a rollout: stop a consumer, replace the old release with the new one, and resume.

    Messages sent before ``rollout_at`` (UTC) reach ``inbox`` first, and the rest while the consumer is
    down. Both runs call ``consume_requests`` with a zero idle timeout, since their input is already available.
    Returns every stored response with its record count in ``alerts``.
    """
    output_dir = output_dir or new_scratch_path(spark, "rollout")
    inbox = VersionedOutput(spark, f"{output_dir}/inbox")
    release_dir = f"{output_dir}/release"
    alerts_dir = f"{output_dir}/alerts"
    messages = read_table(spark, data_dir, "request_messages")
    table_bytes = files.size_in_bytes(spark, table_path(data_dir, "request_messages"))
    files_per_batch = task_count(
        table_bytes / (2 * _BATCHES_PER_PHASE), *BYTES_PER_SLICE
    )
    is_before_rollout = f"sent_at < CAST({text(rollout_at)} AS timestamp_ntz)"
    for phase, release, condition in (
        ("before", old_release, is_before_rollout),
        ("after", new_release, f"NOT {is_before_rollout}"),
    ):
        save_release(spark, resolve_release(spark, data_dir, release), release_dir)
        if not inbox.has(phase):
            with inbox.writing(phase) as folder:
                messages.filter(condition).repartition(
                    _BATCHES_PER_PHASE * files_per_batch
                ).write.parquet(folder)
        # A resumed simulation must not score post-rollout messages with the old release.
        if phase == "after" or not inbox.has("after"):
            locations = output_dir, f"{inbox.path}/*", release_dir, alerts_dir
            responses = consume_requests(
                spark,
                data_dir,
                *locations,
                group,
                reasons,
                batch_size or files_per_batch,
                0.0,
            )
    alert_counts = (
        create_alert_file_sink(spark, alerts_dir).read().groupBy("message_id").count()
    )
    return responses.join(alert_counts, "message_id", "left").select(
        *(
            "message_id",
            "transaction_id",
            "model_version",
            "supervised_probability",
            "anomaly_score",
        ),
        *(
            "risk_score",
            "decision",
            *to_named_columns(
                top_reason=top_reason("top_reasons"), n_alerts="coalesce(count, 0L)"
            ),
        ),
    )


def stream_audit_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str = LIVE_RELEASE,
    policy: Policy | None = None,
) -> DataFrame:
    """Simulate a recovery: seed ``audit``, stop the scoring stream after one batch, and restart it."""
    output_dir = output_dir or new_scratch_path(spark, "restart")
    audit_log = AuditLog(spark, f"{output_dir}/audit")
    messages, (model_release, descriptions), _ = run_concurrently(
        lambda: _replay_table(spark, data_dir, "request_messages", output_dir),
        lambda: resolve_release_with_descriptions(spark, data_dir, release),
        lambda: audit_log.exists()
        or audit_log.apply_writes(read_table(spark, data_dir, "audit_writes")),
    )
    for run in (
        _build_run_config(output_dir, max_batches=1),
        _build_run_config(output_dir),
    ):
        score_stream(
            messages, model_release, descriptions, output_dir, run, policy=policy
        )
    return AuditLog(spark, f"{output_dir}/audit").read()


def stream_hourly_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
    release: str = LIVE_RELEASE,
    policy: Policy | None = None,
) -> DataFrame:
    """Score the request topic and upsert hourly message, rejection and decision counts into ``hours``."""
    output_dir = output_dir or new_scratch_path(spark, "hourly")
    messages, model_release = run_concurrently(
        lambda: _replay_table(spark, data_dir, "request_messages", output_dir),
        lambda: resolve_release(spark, data_dir, release),
    )
    hourly_decisions = monitors.hourly_decisions(messages, model_release, policy)
    return upsert_aggregates(
        hourly_decisions,
        ["hour_start"],
        f"{output_dir}/hours",
        _build_run_config(output_dir, max_batches),
    )


def stream_account_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
    hours: Sequence[int] = WINDOW_HOURS,
) -> DataFrame:
    """Upsert each account's valid request count per window (1, 6 and 24 hours by default) into ``counts``."""
    output_dir = output_dir or new_scratch_path(spark, "velocity")
    counts = monitors.requests_per_window(
        _replay_table(spark, data_dir, "request_messages", output_dir), hours
    )
    key_columns = ["account_id", "window_hours", "window_start"]
    return upsert_aggregates(
        counts,
        key_columns,
        f"{output_dir}/counts",
        _build_run_config(output_dir, max_batches),
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
    features: Sequence[str] = TRACKED_FEATURES,
) -> DataFrame:
    """Compute each feature's daily PSI against a saved ``baseline`` and upsert it into ``statuses``."""
    output_dir = output_dir or new_scratch_path(spark, "drift")
    baseline_path = f"{output_dir}/baseline"

    def load_or_fit_baseline() -> monitors.DriftBaseline:
        if not VersionedOutput(spark, baseline_path).current_folders:
            fitted = monitors.DriftBaseline.fit(
                read_history(spark, data_dir, features), features
            )
            publish_documents(spark, baseline_path, bins=asdict(fitted))
        return monitors.DriftBaseline(**read_documents(spark, baseline_path)["bins"])

    messages, baseline = run_concurrently(
        lambda: _replay_table(spark, data_dir, "request_messages", output_dir),
        load_or_fit_baseline,
    )
    statuses = monitors.daily_stability(messages, baseline)
    key_columns = ["sent_date", "feature"]
    return upsert_aggregates(
        statuses,
        key_columns,
        f"{output_dir}/statuses",
        _build_run_config(output_dir, max_batches),
    )


def stream_live_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
    expected_transactions: int | None = None,
) -> DataFrame:
    """Maintain the count, share, mean risk and mean latency of each logged decision in ``figures``.

    The first run sizes the state buckets for ``expected_transactions``, which defaults to the number of
    writes. If the log outgrows this, results stay correct but each write becomes more expensive.
    """
    output_dir = output_dir or new_scratch_path(spark, "metrics")
    layout_path = f"{output_dir}/layout"
    if not VersionedOutput(spark, layout_path).current_folders:
        expected_count = (
            expected_transactions or read_table(spark, data_dir, "audit_writes").count()
        )
        publish_documents(spark, layout_path, buckets=bucket_count(expected_count))
    writes = _replay_table(spark, data_dir, "audit_writes", output_dir)
    buckets = read_documents(spark, layout_path)["buckets"]
    return run_metrics_stream(
        writes, output_dir, _build_run_config(output_dir, max_batches), buckets
    )


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
    threshold: float = Policy().decline_threshold,
) -> DataFrame:
    """Maintain the labelled ``cohort`` table from audit writes and feedback, regardless of arrival order."""
    output_dir = output_dir or new_scratch_path(spark, "cohort")
    writes, feedback = map_concurrently(
        lambda table: _replay_table(spark, data_dir, table, output_dir),
        ("audit_writes", "label_feedback"),
    )
    changes = monitors.match_scores_with_labels(writes, feedback, threshold)
    cohort = upsert_aggregates(
        changes,
        ["transaction_id"],
        f"{output_dir}/cohort",
        _build_run_config(output_dir, max_batches),
    )
    return cohort.filter("outcome IS NOT NULL")


def stream_online_learning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
    memory: float = 1.0,
) -> DataFrame:
    """Replay the history by day: score each day into ``scores``, train on it, and save the model to ``models``."""
    output_dir = output_dir or new_scratch_path(spark, "online")
    inbox = f"{output_dir}/inbox"
    learner = OnlineLearner(spark, output_dir, memory)

    def process_inbox() -> None:
        for_each_batch(
            read_folder_stream(spark, f"{inbox}/*", "card_transactions"),
            learner,
            _build_run_config(output_dir),
        )

    # A day that an interrupted run left unfinished must not share a batch with the next one.
    if files.exists(spark, inbox):
        process_inbox()
    fingerprint = files.fingerprint(spark, table_path(data_dir, "card_transactions"))
    for _ in islice(
        replay_history_by_day(
            read_history(spark, data_dir), fingerprint, f"{output_dir}/replay", inbox
        ),
        max_batches,
    ):
        process_inbox()
    return learner.scores()
