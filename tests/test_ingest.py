"""Tests for ingesting CSV exports and JSON requests. All lines and payloads, valid or malformed, are synthetic."""

import csv
import json
import math
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from paysieve.columns import PCA_COLUMNS, RAW_INPUT_COLUMNS
from paysieve.plans import ingest, sampling, scoring
from paysieve.sources import csv_exports
from paysieve.sources.outputs import VersionedTable, read_documents
from paysieve.sources.requests import validate_requests
from tests.sample_tables import PAYLOADS, messages
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    make_df,
    records,
    write_tables,
)

HEADER_NAMES = list(csv_exports.HEADERS.values())


def line(headers=HEADER_NAMES, **values):
    return ",".join(str(values.get(name, 0)) for name in headers)


def make_payment(file_name, **overrides):
    return {
        "file_name": file_name,
        **dict.fromkeys(csv_exports.HEADERS, 0.0),
        "is_fraud": 0,
        **overrides,
    }


REORDERED_HEADERS = ["Memo", *reversed(HEADER_NAMES)]
BAD_LINES = [
    ",".join(HEADER_NAMES),
    line()[:-2],
    line() + ",0",
    line(Amount='"1,5"'),
    *(
        line(V7=value)
        for value in ("many", "inf", "1e999", "0x10", "1d", "nan", "1 2", '"1')
    ),
    *(line(Class=value) for value in (2, -1, 0.5)),
]
EXPORTS = {
    "plain.csv": [
        ",".join(HEADER_NAMES),
        line(Time=1),
        "",
        "   ",
        *BAD_LINES,
        line(Time=1),
        line(Class="1.0", V1="NA"),
    ],
    "001": [
        ",".join(f'"{name}"' for name in REORDERED_HEADERS),
        line(
            REORDERED_HEADERS,
            Memo='"a, ""b"""',
            Time=" 2 ",
            V1=' "-1.5E+1" ',
            V2="+.5",
            V3='""',
            Amount="NaN",
            Class="",
        ),
    ],
    "no amount+%41.csv": [",".join(HEADER_NAMES).replace("Amount", "amount"), line()],
    "_twice.csv": [",".join([*HEADER_NAMES, "V1"]), line([*HEADER_NAMES, "V1"])],
    "late_header.csv": ["", ",".join(HEADER_NAMES), line()],
    "only_header.csv": [",".join(HEADER_NAMES)],
}


def write_export_lines(data_dir):
    rows = [
        (name, line_no, text)
        for name, lines in EXPORTS.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return write_tables(
        data_dir, export_lines=[(i, *row) for i, row in enumerate(reversed(rows))]
    )


def test_lines_are_loaded_or_quarantined_and_rerun_is_idempotent(
    spark, tmp_path, monkeypatch
):
    data_dir = write_export_lines(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    expected_rejects = Counter(("plain.csv", text) for text in BAD_LINES)
    for name in ("no amount+%41.csv", "_twice.csv", "late_header.csv"):
        expected_rejects.update((name, text) for text in EXPORTS[name][1:])

    for lines_per_part in (csv_exports.LINES_PER_PART, 3):
        monkeypatch.setattr(csv_exports, "LINES_PER_PART", lines_per_part)
        assert_same_rows(
            ingest.load_transaction_files(spark, data_dir, output_dir),
            [
                *[make_payment("plain.csv", time_s=1.0)] * 2,
                make_payment("plain.csv", v1=None, is_fraud=1),
                make_payment(
                    "001",
                    time_s=2.0,
                    v1=-15.0,
                    v2=0.5,
                    v3=None,
                    amount=None,
                    is_fraud=None,
                ),
            ],
        )
        quarantine = records(VersionedTable(spark, f"{output_dir}/quarantine").read())
        assert (
            Counter(
                (row["file_name"], row["line_text"])
                for row in quarantine
                if row["reason"]
            )
            == expected_rejects
        )
    profile = read_documents(spark, f"{output_dir}/report")["profile"]
    assert (profile["n_rows"], profile["n_frauds"], profile["fraud_pct"]) == (
        4,
        1,
        pytest.approx(100 / 3),
    )


def test_header_applies_to_all_input_splits_of_a_file(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "\r\n".join([",".join(HEADER_NAMES), *(line(Time=i) for i in range(500))])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        payments_df, quarantine_df = csv_exports.read_exports(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        payments_df, [make_payment("big.csv", time_s=float(i)) for i in range(500)]
    )
    assert quarantine_df.isEmpty()


def test_subdirectories_are_loaded_and_hidden_files_are_reported(spark, tmp_path):
    for i, name in enumerate(
        ["a.csv", "sub/deep/c.csv", "day=1/d.csv", "_b.csv", ".old/e.csv"]
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join([",".join(HEADER_NAMES), line(Time=i)]))
    (tmp_path / "_SUCCESS").touch()
    payments_df, quarantine_df = csv_exports.read_exports(spark, str(tmp_path))
    assert_same_rows(
        payments_df,
        [make_payment(f"{name}.csv", time_s=float(i)) for i, name in enumerate("acd")],
    )
    assert {
        row.file_name for row in quarantine_df.collect() if "not read" in row.reason
    } == {"_b.csv", ".old/e.csv"}


def test_headers_are_detected_when_partitioning_changes_between_scans(
    spark, tmp_path, monkeypatch
):
    for name in "abcdef":
        (tmp_path / name).write_text(
            "\n".join(
                [
                    ",".join(HEADER_NAMES),
                    *(line(Time=i) for i in range(30)),
                    ",".join(HEADER_NAMES),
                ]
            )
        )
    original_materialize = csv_exports.materialize

    def materialize_then_change_partitioning(df):
        materialized_df = original_materialize(df)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        return materialized_df

    monkeypatch.setattr(
        csv_exports, "materialize", materialize_then_change_partitioning
    )
    try:
        payments_df, quarantine_df = csv_exports.read_exports(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert (payments_df.count(), quarantine_df.count()) == (180, 6)


def test_loading_realistic_exports_matches_python_csv_reader(spark, realistic):
    lines_by_file, expected = defaultdict(list), []
    for row in (
        pq.read_table(f"{realistic}/export_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        lines_by_file[row["file_name"]].append(
            [field.strip() for field in next(csv.reader([row["line_text"]]), [])]
        )
    for name, (header, *lines) in lines_by_file.items():
        for fields in lines:
            if sorted(header) != sorted(HEADER_NAMES) or len(fields) != len(header):
                continue
            if all(
                re.fullmatch(r"|NA|NaN|[-+]?\d*\.?\d+([eE][-+]?\d+)?", field)
                for field in fields
            ):
                parsed = dict(
                    zip(
                        header,
                        (
                            None if field in ("", "NA", "NaN") else float(field)
                            for field in fields
                        ),
                    )
                )
                values = {
                    column: parsed[key] for column, key in csv_exports.HEADERS.items()
                }
                if values["is_fraud"] in (0, 1, None):
                    expected.append(
                        make_payment(
                            name,
                            **{
                                **values,
                                "is_fraud": {0: 0, 1: 1}.get(values["is_fraud"]),
                            },
                        )
                    )
    assert_same_rows(ingest.load_transaction_files(spark, realistic), expected)


def test_empty_input_loads_no_rows_and_missing_directory_raises(spark, empty, tmp_path):
    assert ingest.load_transaction_files(spark, empty).isEmpty()
    with pytest.raises(FileNotFoundError):
        ingest.load_csv_exports(spark, str(tmp_path / "missing"))


def test_export_round_trips_exactly_and_overwrites_previous_export(
    spark, awkward, realistic, tmp_path
):
    for data_dir in (realistic, awkward):
        exported_df = ingest.export_transaction_files(spark, data_dir, str(tmp_path))
        source_rows = pq.read_table(f"{data_dir}/card_transactions.parquet").to_pylist()
        assert sorted(map(repr, records(exported_df))) == sorted(map(repr, source_rows))
    exports = [
        path.read_text().splitlines()
        for path in (tmp_path / "transactions_csv").rglob("*.csv")
    ]
    assert {lines[0] for lines in exports} == {
        ",".join(["row_id", "account_id", *HEADER_NAMES[1:29], "Time,Amount,Class"])
    }
    assert sum(len(lines) - 1 for lines in exports) == len(source_rows)


def test_export_can_be_loaded_as_history_in_new_data_dir(spark, awkward, tmp_path):
    ingest.export_transaction_files(spark, awkward, str(tmp_path))
    ingest.load_csv_exports(
        spark, f"{tmp_path}/transactions_csv", history_dir=f"{tmp_path}/data"
    )
    split_rows = collect_by_key(
        sampling.time_split(spark, f"{tmp_path}/data"), "row_id"
    ).values()
    assert Counter((row["time_s"], row["split_name"]) for row in split_rows) == Counter(
        (row["time_s"], row["split_name"])
        for row in run_sql_definition("time_split", awkward)
    )


def test_validation_reports_first_invalid_field(spark):
    messages_df = make_df(
        enumerate(payload for payload, _ in PAYLOADS),
        "message_id bigint, payload string",
    )
    validated = collect_by_key(validate_requests(messages_df), "message_id")
    assert [
        (payload, validated[i]["failed_field"])
        for i, (payload, _) in enumerate(PAYLOADS)
    ] == PAYLOADS
    assert [validated[0][name] for name in ("transaction_id", "time_s", "v1")] == [
        "tx_000000000000",
        3600.0,
        0.0,
    ]


def parse_payload_strictly(payload):
    """Parse with Python's json module; return the first invalid field's name, or [time, *components, amount]."""

    def parse_number(value):
        if isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", value
        ):
            value = float(value)
        return value if isinstance(value, float) and math.isfinite(value) else math.nan

    try:
        request = json.loads(payload, parse_int=float, parse_constant=int)
    except ValueError:
        return "payload"
    if not isinstance(request, dict):
        return "payload"
    amount = parse_number(request.get("amount"))
    time = parse_number(3600.0 if request.get("time") is None else request["time"])
    components = {
        name: parse_number(request.get(name.upper(), request.get(name, 0.0)))
        for name in PCA_COLUMNS
    }
    checks = {
        "transaction_id": isinstance(request.get("transaction_id"), str | None),
        "amount": amount > 0,
        "time": time >= 0,
        "timestamp": isinstance(request.get("timestamp"), str | None),
        **{name: math.isfinite(value) for name, value in components.items()},
    }
    return next(
        (name for name, is_valid in checks.items() if not is_valid),
        [time, *components.values(), amount],
    )


def test_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = Random(0)
    fuzz_tokens = [
        *'{}[]",:\\ \t\n-+.0e5é',
        "",
        "null",
        "true",
        "NaN",
        '"V7":',
        '"v7":"8",',
        '{"a":1,"a":[{}]}',
        "//",
    ]
    payloads = []
    for payload in rng.choices(
        [payload for payload, _ in PAYLOADS if payload], k=20_000
    ):
        for _ in range(rng.choice((1, 1, 2))):
            start = rng.randrange(len(payload) + 1)
            payload = (
                payload[:start]
                + rng.choice(fuzz_tokens)
                + payload[start + rng.choice((0, 0, 1, 4)) :]
            )
        payloads.append(payload)
    for row in records(
        validate_requests(
            make_df(enumerate(payloads), "message_id bigint, payload string")
        )
    ):
        payload = payloads[row["message_id"]]
        assert (
            row["failed_field"] or [row[name] for name in RAW_INPUT_COLUMNS]
        ) == parse_payload_strictly(payload), payload


def test_rejected_messages_are_quarantined_once_and_unchanged(spark, awkward, tmp_path):
    scoring.rejected_requests(spark, awkward, str(tmp_path))
    quarantine = collect_by_key(
        VersionedTable(spark, f"{tmp_path}/quarantine").read(), "message_id"
    )
    failed_fields = dict(PAYLOADS)
    expected = {
        m["message_id"]: (m["sent_at"], m["payload"])
        for m in messages()
        if failed_fields.get(m["payload"])
    }
    assert {
        key: (row["sent_at"], row["payload"]) for key, row in quarantine.items()
    } == expected
    assert all(row["failed_field"] in row["reason"] for row in quarantine.values())
