"""Tests that streaming jobs match batch results, including after restarts, crashes and redeliveries."""

import json
import threading
import time
from contextlib import contextmanager
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from paysieve.models.online import OnlineModel
from paysieve.operators.splits import filter_usable_rows
from paysieve.plans import scoring
from paysieve.sources.audit_log import AuditLog
from paysieve.sources.outputs import VersionedOutput, VersionedTable
from paysieve.sources.releases import resolve_release, save_release
from paysieve.sources.tables import SCHEMAS, read_table
from paysieve.streaming import jobs, kafka
from paysieve.streaming.live_metrics import build_changelog
from paysieve.streaming.runner import Run, for_each_batch
from paysieve.streaming.sources import read_folder_stream, replay_table
from tests.expected import assert_audited, assert_responses, expected_responses
from tests.sample_tables import N_INVALID_PAYLOADS, audit_writes, make_history
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    make_df,
    records,
    roc_auc,
    write_tables,
)


def crash_after_writing(job, *args, output=""):
    """Run a job and inject a failure after a batch is written to `output`, before the checkpoint commit."""
    original_writing = VersionedOutput.writing

    @contextmanager
    def write_and_fail(self, *write_args):
        with original_writing(self, *write_args) as output_dir:
            yield output_dir
        if self.path.endswith(output):
            raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(VersionedOutput, "writing", write_and_fail)
        job(*args)


@pytest.mark.parametrize(
    "job, output, name",
    [
        (jobs.stream_hourly_decisions, "hours", "hourly_decisions"),
        (jobs.stream_account_velocity, "counts", "requests_per_window"),
        (jobs.stream_drift_monitor, "statuses", "daily_stability"),
        (jobs.stream_live_metrics, "figures", "live_metrics"),
        (jobs.stream_label_join, "cohort", "cohort_outcomes"),
    ],
)
def test_monitors_do_not_double_count_after_crash(
    spark, awkward, tmp_path, job, output, name
):
    crash_after_writing(job, spark, awkward, str(tmp_path), output=output)
    assert VersionedOutput(spark, f"{tmp_path}/{output}").current_folders
    assert_same_rows(
        job(spark, awkward, str(tmp_path)), run_sql_definition(name, awkward)
    )


def test_alerts_are_written_exactly_once(spark, awkward, tmp_path):
    responses = expected_responses(awkward, "linear_r3")
    alerts = [row for row in responses if row["decision"] != "APPROVE"]
    assert (
        0
        < jobs.stream_fraud_alerts(spark, awkward, str(tmp_path), max_batches=1).count()
        < len(alerts)
    )
    crash_after_writing(
        jobs.stream_fraud_alerts, spark, awkward, str(tmp_path), output="alerts"
    )
    assert_responses(jobs.stream_fraud_alerts(spark, awkward, str(tmp_path)), alerts)
    assert_audited(AuditLog(spark, f"{tmp_path}/audit").read(), responses)
    assert (
        len(
            collect_by_key(
                VersionedTable(spark, f"{tmp_path}/quarantine").read(), "message_id"
            )
        )
        == N_INVALID_PAYLOADS
    )


def test_audit_table_is_consistent_after_restart(spark, awkward):
    audit_df = jobs.stream_audit_restart(spark, awkward)
    assert_audited(
        audit_df,
        expected_responses(awkward, "linear_r3"),
        run_sql_definition("audit_table", awkward),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_fraud_alerts,
        jobs.stream_audit_restart,
        jobs.stream_online_learning,
        jobs.stream_release_rollout,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert records(job(spark, empty)) == []


def test_multi_file_table_streams_without_staging_and_preserves_session_config(
    spark, awkward, tmp_path
):
    writes_df = read_table(spark, awkward, "audit_writes")
    writes_df.repartition(6).write.parquet(f"{tmp_path}/audit_writes.parquet")
    original_conf = dict(spark.conf.getAll)
    batch_sizes = []
    stream = replay_table(spark, str(tmp_path), "audit_writes", f"{tmp_path}/work")
    for_each_batch(
        stream,
        lambda batch: batch_sizes.append(batch.rows.count()),
        Run(f"{tmp_path}/progress"),
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, writes_df.count())
    assert not (tmp_path / "work").exists()
    assert spark.conf.getAll == original_conf


def test_live_source_directory_is_processed_until_stream_stops(
    spark, awkward, tmp_path
):
    source_dir, sink_dir, checkpoint_dir = (
        f"{tmp_path}/{name}" for name in ("inbox", "sink", "progress")
    )
    alerts = [
        row
        for row in expected_responses(awkward, "linear_r3")
        if row["decision"] != "APPROVE"
    ]
    for run_options in ({"interval": "1 second", "max_batches": 1}, {}):
        read_table(spark, awkward, "request_messages").write.parquet(
            source_dir, mode="append"
        )
        paths = {
            "source": source_dir,
            "alert_sink": sink_dir,
            "progress_dir": checkpoint_dir,
        }
        assert_responses(
            jobs.stream_fraud_alerts(spark, awkward, **paths, **run_options), alerts
        )
    assert_audited(
        AuditLog(spark, f"{checkpoint_dir}/outputs/audit").read(),
        expected_responses(awkward, "linear_r3"),
    )


def test_each_bounded_run_commits_one_batch_and_outputs_default_to_checkpoint_dir(
    spark, awkward, tmp_path
):
    responses = expected_responses(awkward, "linear_r3")
    checkpoint_dir = tmp_path / "progress"
    paths = {"alert_sink": f"{tmp_path}/sink", "progress_dir": str(checkpoint_dir)}
    for n_batches in (1, 2, 3):
        alerts_df = jobs.stream_fraud_alerts(spark, awkward, max_batches=1, **paths)
        assert len(list(checkpoint_dir.glob("commits/[0-9]"))) == n_batches
        assert (
            len(VersionedOutput(spark, paths["alert_sink"]).current_folders)
            == n_batches
        )
    assert_responses(
        alerts_df, [row for row in responses if row["decision"] != "APPROVE"]
    )
    assert_audited(AuditLog(spark, f"{checkpoint_dir}/outputs/audit").read(), responses)
    assert (
        VersionedTable(spark, f"{checkpoint_dir}/outputs/quarantine").read().count()
        == N_INVALID_PAYLOADS
    )


def test_resumed_stream_processes_new_rows(spark, awkward, tmp_path):
    for writes in (audit_writes()[::2], audit_writes()):
        data_dir = write_tables(tmp_path / "in", audit_writes=writes)
        metrics_df = jobs.stream_live_metrics(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(metrics_df, run_sql_definition("live_metrics", awkward))


def test_live_metrics_changelog_emits_only_changed_rows(spark, tmp_path):
    def make_write(write_id, transaction_id, minute):
        return {
            "write_id": write_id,
            "transaction_id": transaction_id,
            "logged_at": datetime(2031, 3, 9, 7, minute),
        }

    signs = []
    for writes in (
        [make_write(i, f"t{i}", 5) for i in range(500)],
        [make_write(500, "t1", 6), make_write(501, "t2", 4)],
    ):
        make_df(writes, SCHEMAS["audit_writes"]).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        changelog = build_changelog(
            read_folder_stream(spark, f"{tmp_path}/in", "audit_writes"), buckets=8
        )
        for_each_batch(
            changelog,
            lambda batch: signs.append(sorted(batch.rows.toPandas().sign)),
            Run(f"{tmp_path}/at"),
        )
    assert signs == [[1] * 500, [-1, 1]]


def test_rollout_scores_each_message_once_with_active_release(spark, awkward, tmp_path):
    sent_at_by_id = {
        row["message_id"]: row["sent_at"]
        for row in run_sql_definition("valid_requests", awkward)
    }
    rollout_at = sorted(sent_at_by_id.values())[len(sent_at_by_id) // 2]
    new_release_responses = records(scoring.score_requests_explained(spark, awkward))
    responses = [
        row
        for row in expected_responses(awkward, "linear_r3")
        if sent_at_by_id[row["message_id"]] < rollout_at
    ]
    responses += [
        row
        for row in new_release_responses
        if sent_at_by_id[row["message_id"]] >= rollout_at
    ]
    for row in responses:
        row.update(
            top_reason=row["top_reasons"][0]["description"],
            n_alerts=int(row["decision"] != "APPROVE"),
        )

    actual_df = jobs.stream_release_rollout(
        spark, awkward, str(tmp_path), str(rollout_at)
    )
    expected = [{name: row[name] for name in actual_df.columns} for row in responses]
    assert_same_rows(actual_df, expected)
    read_table(spark, awkward, "request_messages").coalesce(1).write.parquet(
        f"{tmp_path}/inbox/redelivered"
    )
    assert_same_rows(
        jobs.stream_release_rollout(spark, awkward, str(tmp_path), str(rollout_at)),
        expected,
    )
    audit_rows = collect_by_key(
        AuditLog(spark, f"{tmp_path}/scoring/audit").read(), "transaction_id"
    )
    assert audit_rows.keys() == {row["transaction_id"] for row in responses}


def test_consumer_waits_for_input_and_each_group_reads_full_backlog(
    spark, awkward, tmp_path
):
    source_dir = tmp_path / "inbox"
    release_dir = f"{tmp_path}/release"
    save_release(spark, resolve_release(spark, awkward, "linear_r3"), release_dir)
    messages_df = read_table(spark, awkward, "request_messages").coalesce(1)
    messages_df.where("message_id % 2 = 0").write.parquet(str(source_dir))
    messages_df.where("message_id % 2 = 1").write.parquet(f"{tmp_path}/late")

    def consume(group, **options):
        return jobs.consume_requests(
            spark,
            awkward,
            str(tmp_path),
            str(source_dir),
            release_dir,
            group=group,
            **options,
        )

    def deliver_late_file_after_first_commit():
        while not (tmp_path / "first/progress/commits/0").exists():
            time.sleep(0.1)
        next((tmp_path / "late").glob("*.parquet")).rename(source_dir / "late.parquet")

    threading.Thread(target=deliver_late_file_after_first_commit, daemon=True).start()
    expected = expected_responses(awkward, "linear_r3")
    assert_responses(consume("first", idle_seconds=4), expected)
    expected_single_reason = [
        {**row, "top_reasons": row["top_reasons"][:1]} for row in expected
    ]
    assert_responses(
        consume("second", reasons=1, batch_size=1, idle_seconds=0),
        expected_single_reason,
    )
    assert (
        len(VersionedOutput(spark, f"{tmp_path}/second/responses").current_folders) == 2
    )


def test_kafka_reader_options_set_group_id_earliest_offsets_and_rate_limit():
    assert kafka.KafkaTopic("a:9092", "payments").reader_options("risk", 500) == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "payments",
        "kafka.group.id": "risk",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_only_kafka_uris_parse_as_topics():
    assert kafka.KafkaTopic.at("kafka://a:9092,b:9092/payments") == kafka.KafkaTopic(
        "a:9092,b:9092", "payments"
    )
    assert kafka.KafkaTopic.at("hdfs://a/payments") is None


def test_converts_between_kafka_records_and_messages(spark):
    sent_at = datetime(2031, 3, 9, 7, tzinfo=timezone.utc)
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = kafka.from_kafka_records(
        make_df([(b"12", b"{}", 1, 5, sent_at), (b"x", None, 0, 6, sent_at)], schema)
    )
    first, second = records(messages_df)
    assert first["message_id"] < second["message_id"]
    assert [first[name] for name in ("account_id", "sent_at", "payload")] == [
        12,
        datetime(2031, 3, 9, 7),
        "{}",
    ]
    assert (second["account_id"], second["payload"]) == (None, None)
    record = kafka.to_kafka_records(messages_df).first()
    assert json.loads(record.value)["message_id"] == int(record.key)


def test_online_model_detects_next_day_fraud(spark, realistic):
    scores_pdf = jobs.stream_online_learning(spark, realistic).toPandas()
    assert sorted(scores_pdf.row_id) == sorted(
        row["row_id"] for row in run_sql_definition("time_split", realistic)
    )
    both_classes_seen_day = scores_pdf.groupby("is_fraud").day_no.min().max()
    assert scores_pdf.probability.isna().equals(
        scores_pdf.day_no <= both_classes_seen_day
    )
    assert (
        roc_auc(*scores_pdf.dropna()[["is_fraud", "probability"]].to_numpy().T) > 0.85
    )


def test_online_learning_trains_on_each_day_once_without_label_leakage(
    spark, awkward, tmp_path
):
    flipped_history = make_history()
    for row in flipped_history:
        if (row["time_s"] or 0) >= 2 * 86400:
            row["is_fraud"] = {0: 1, 1: 0}.get(row["is_fraud"])
    args = (
        spark,
        write_tables(tmp_path / "in", card_transactions=flipped_history),
        f"{tmp_path}/out",
    )
    jobs.stream_online_learning(*args, max_batches=1)
    crash_after_writing(jobs.stream_online_learning, *args, output="models")
    resumed_df = jobs.stream_online_learning(*args).drop("is_fraud")
    assert_same_rows(
        resumed_df,
        records(jobs.stream_online_learning(spark, awkward).drop("is_fraud")),
    )
    assert len(VersionedOutput(spark, f"{tmp_path}/out/models").current_folders) == 4


def test_payments_added_to_history_are_scored_once(spark, awkward, tmp_path):
    for payments in (
        [row for row in make_history() if (row["time_s"] or 0) < 130_000],
        make_history(),
    ):
        data_dir = write_tables(tmp_path / "in", card_transactions=payments)
        scores_df = jobs.stream_online_learning(spark, data_dir, f"{tmp_path}/out")
    assert (
        collect_by_key(scores_df, "row_id").keys()
        == collect_by_key(run_sql_definition("time_split", awkward), "row_id").keys()
    )


def test_incremental_training_matches_batch_training(spark, awkward):
    payments_df = filter_usable_rows(read_table(spark, awkward, "card_transactions"))
    incremental_model = (
        OnlineModel()
        .updated(payments_df.where("time_s < 90000"))
        .updated(payments_df.where("time_s >= 90000"))
    )
    batch_model = OnlineModel().updated(payments_df)
    scores = np.array(
        payments_df.selectExpr(
            incremental_model.probability(), batch_model.probability()
        ).collect()
    )
    assert scores[:, 0] == pytest.approx(scores[:, 1], abs=1e-9)
