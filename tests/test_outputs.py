"""Tests for versioned outputs, the audit table and the shared scratch directory."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from paysieve import runtime
from paysieve.plans import operations
from paysieve.sources import files
from paysieve.sources.audit_log import AuditLog
from paysieve.sources.outputs import (
    MAX_APPENDS,
    KeyedTable,
    VersionedOutput,
    VersionedTable,
    publish,
)
from tests import sample_tables
from tests.support import assert_same_rows, run_sql_definition, make_df, write_tables

ROWS_SCHEMA = "k string, version int, v string"


def content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    first_version_df = publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(4).selectExpr(
                "IF(id < 3, id, raise_error('made-up failure')) AS id"
            ),
            str(tmp_path),
        )
    assert content(VersionedTable(spark, str(tmp_path))) == [(0,), (1,)]
    assert publish(spark.range(5), str(tmp_path)).count() == 5
    assert first_version_df.count() == 2


def test_append_is_idempotent_per_label_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for label in ("a", "b", "a"):
        VersionedTable(spark, str(tmp_path)).append(spark.range(1), label)
    assert content(VersionedTable(spark, str(tmp_path))) == [(0,), (0,)]
    assert (tmp_path / "notes.txt").exists()


def test_read_before_first_write_requires_schema(spark, tmp_path):
    assert content(VersionedTable(spark, str(tmp_path), ROWS_SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    "untouched_rows", [0, 20_000], ids=["small table", "large table"]
)
def test_upsert_keeps_latest_version_before_and_after_compaction(
    spark, tmp_path, untouched_rows
):
    untouched = [(f"k{i}", 1, f"v{i}") for i in range(untouched_rows)]
    table = KeyedTable(
        spark, str(tmp_path), ROWS_SCHEMA, ["k"], ["version"], max_changes=3
    )
    table.merge(
        make_df(
            [*untouched, ("a", 5, "stored"), ("b", 1, "stored"), (None, 1, "stored")],
            ROWS_SCHEMA,
        )
    )
    table.upsert(
        make_df(
            [("a", 4, "late"), ("b", 2, "new"), ("b", 3, None), (None, 2, "new")],
            ROWS_SCHEMA,
        ),
        "one",
    )
    table.upsert(make_df([("c", 1, "new")], ROWS_SCHEMA), "two")
    expected = sorted(
        [
            *untouched,
            ("a", 5, "stored"),
            ("b", 3, None),
            ("c", 1, "new"),
            (None, 2, "new"),
        ],
        key=repr,
    )
    assert content(table) == expected

    base_dir = table.current_folders[0]
    table.upsert(make_df([("c", 0, "late")], ROWS_SCHEMA), "three")
    table.upsert(make_df([("c", 9, "replayed label")], ROWS_SCHEMA), "two")
    assert table.current_folders[:-1] == (
        [base_dir] if untouched else []
    ), "small changes must not rewrite a large table"
    assert content(table) == expected

    table.merge(make_df(expected, ROWS_SCHEMA))
    assert len(table.current_folders) == 1
    assert content(table) == expected


def test_opening_table_after_200_appends_checks_bounded_number_of_paths(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(200):
        with table.writing(f"batch-{batch_id}") as batch_dir:
            Path(batch_dir).mkdir()
            pq.write_table(pa.table({"id": [batch_id]}), f"{batch_dir}/part.parquet")
        table.compact()
    checked_paths, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: checked_paths.append(path)
        or original_exists(session, path),
    )
    reopened = VersionedTable(spark, str(tmp_path), "id bigint")
    assert len(checked_paths) <= MAX_APPENDS + 1
    reopened.append(spark.range(5), "batch-7")
    assert sorted(row.id for row in reopened.read().collect()) == list(range(200))


def test_daily_merge_backfills_partial_load_idempotently(spark, awkward, tmp_path):
    cutoff = sample_tables.START_TIME + timedelta(days=9, hours=12)
    early_writes = [
        write
        for write in sample_tables.audit_writes()
        if write["logged_at"] < cutoff and write["write_id"] % 50
    ]
    operations.audit_daily_merge(
        spark,
        write_tables(tmp_path / "early", audit_writes=early_writes),
        str(tmp_path),
    )
    file_listings = []
    for _ in range(2):
        report_df = operations.audit_daily_merge(spark, awkward, str(tmp_path))
        assert_same_rows(report_df, run_sql_definition("daily_merge_report", awkward))
        assert_same_rows(
            AuditLog(spark, f"{tmp_path}/audit").read(),
            run_sql_definition("audit_table", awkward),
        )
        file_listings.append(sorted((tmp_path / "audit").rglob("*")))
    assert file_listings[0] == file_listings[1]


def test_daily_merge_updates_rows_written_by_another_job(spark, awkward, tmp_path):
    operations.audit_upsert(spark, awkward, str(tmp_path))
    assert {
        row.n_inserted
        for row in operations.audit_daily_merge(spark, awkward, str(tmp_path)).collect()
    } == {0}


def test_audit_upsert_is_idempotent(spark, awkward, tmp_path):
    operations.audit_upsert(spark, awkward, str(tmp_path))
    assert_same_rows(
        operations.audit_upsert(spark, awkward, str(tmp_path)),
        run_sql_definition("audit_table", awkward),
    )


def test_daily_merge_resumes_after_a_failed_day(spark, awkward, tmp_path, monkeypatch):
    expected_report = sorted(
        run_sql_definition("daily_merge_report", awkward),
        key=lambda row: row["log_date"],
    )
    original_move = files.move

    def fail_on_sixth_day(session, source, target):
        if str(expected_report[5]["log_date"]) in source:
            raise OSError("made-up failure")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_on_sixth_day)
        operations.audit_daily_merge(spark, awkward, str(tmp_path))
    assert (
        AuditLog(spark, f"{tmp_path}/audit").read().count()
        == expected_report[4]["n_table_rows"]
    )

    for _ in range(2):
        assert_same_rows(
            operations.audit_daily_merge(spark, awkward, str(tmp_path)), expected_report
        )
    assert_same_rows(
        AuditLog(spark, f"{tmp_path}/audit").read(),
        run_sql_definition("audit_table", awkward),
    )


def test_dashboard_refresh_replaces_all_panels_in_one_version(
    spark, awkward, empty, tmp_path
):
    for data_dir in (empty, awkward):
        operations.dashboard_refresh(spark, data_dir, str(tmp_path))
    latest_dir = VersionedOutput(spark, f"{tmp_path}/dashboard").latest_folder()
    definitions = {
        "kpi": "operations_summary",
        "decision": "decision_breakdown",
        "histogram": "risk_histogram",
        "recent": "recent_transactions",
        "drift": "audit_amount_drift",
    }
    for panel, name in definitions.items():
        assert_same_rows(
            spark.read.parquet(f"{latest_dir}/{panel}"),
            run_sql_definition(name, awkward),
        )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
