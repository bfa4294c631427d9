"""Expected responses and audit rows, shared by the batch and streaming scoring tests."""

import pyarrow.parquet as pq

from paysieve.operators.features import FEATURES
from tests.support import assert_same_rows, collect_by_key, run_sql_definition, records


def expected_responses(data_dir, version, contributions=None):
    """Return the expected response for each valid request, including the request's amount."""
    catalog = collect_by_key(
        pq.read_table(f"{data_dir}/feature_catalog.parquet").to_pylist(), "feature"
    )
    requests = collect_by_key(
        run_sql_definition("valid_requests", data_dir), "message_id"
    )

    def build_reason(feature, fallback_prefix, value):
        description = (
            catalog[feature]["description"] or f"{fallback_prefix} on {feature}"
        )
        return {
            "feature": feature,
            "description": description,
            "contribution": round(value, 4),
        }

    def build_top_reasons(message_id):
        feature_contributions = (
            zip(FEATURES, contributions[message_id]) if contributions else ()
        )
        top_contributions = sorted(
            (pair for pair in feature_contributions if pair[1] > 0),
            key=lambda pair: -pair[1],
        )[:3]
        return [
            build_reason(name, "Abnormal behavior", value)
            for name, value in top_contributions
        ] or [
            build_reason(name, "Elevated deviation", abs(requests[message_id][name]))
            for name in ("v14", "v10", "v4")
        ]

    return [
        {
            "message_id": row["message_id"],
            "transaction_id": row["transaction_id"],
            "risk_score": round(row["risk"], 4),
            "decision": row["decision"],
            "supervised_probability": row["probability"],
            "anomaly_score": row["anomaly_score"],
            "thresholds": {"review_threshold": 0.30, "decline_threshold": 0.65},
            "top_reasons": build_top_reasons(row["message_id"]),
            "model_version": version,
            "amount": requests[row["message_id"]]["amount"],
        }
        for row in run_sql_definition("scored_requests", data_dir)
        if row["model_version"] == version
    ]


def assert_responses(actual, expected):
    """Assert that the responses match; processing times only need to be non-negative."""
    rows = records(actual)
    assert all(row.pop("processing_time_ms") >= 0 for row in rows)
    assert_same_rows(
        rows,
        [{name: row[name] for name in row if name != "amount"} for row in expected],
    )


def assert_audited(audit_log, responses, existing_rows=()):
    """Assert that the log holds each transaction's response with the highest message id, or else its existing row."""
    rows = collect_by_key(audit_log, "transaction_id")
    latest_responses = {
        row["transaction_id"]: row
        for row in sorted(responses, key=lambda row: row["message_id"])
    }
    expected = [
        row for row in existing_rows if row["transaction_id"] not in latest_responses
    ]
    for transaction_id, response in latest_responses.items():
        assert (
            rows[transaction_id].pop("logged_at")
            and rows[transaction_id].pop("latency_ms") >= 0
        )
        expected.append(
            {
                **{
                    name: response[name]
                    for name in ("transaction_id", "amount", "risk_score", "decision")
                },
                "supervised_prob": response["supervised_probability"],
                "anomaly_score": response["anomaly_score"],
                "model_version": response["model_version"],
                "top_reason": response["top_reasons"][0]["description"],
            }
        )
    assert_same_rows(list(rows.values()), expected)
