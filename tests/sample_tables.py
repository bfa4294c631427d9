"""Small input tables covering edge cases. All payments, IDs and malformed payloads are synthetic."""

import json
from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from paysieve.columns import PCA_COLUMNS
from paysieve.operators.features import FEATURES

# The week in which daylight saving time starts in New York.
START_TIME = datetime(2031, 3, 7)

# Synthetic payloads, each paired with the field expected to fail validation (None if valid).
PAYLOADS = [
    ('{"amount": 5}', None),
    ('{"amount": "12.5", "time": "7200", "V3": "-1e-2"}', None),
    ('{"amount": 1, "time": null, "transaction_id": null, "timestamp": null}', None),
    ('{"amount": 1, "time": 0, "transaction_id": "", "timestamp": "noon"}', None),
    ('{"amount": 10, "time": 21600, "V1": 2, "v1": "junk", "v2": 3}', None),
    ('{"amount": -1, "amount": 2}', None),
    ('{"amount": "x", "amount": 2, "V1": null, "V1": 4}', None),
    (
        '\n {\n"amount": 1.99,\t"basket": {"amount": -3, "V1": null, "a": 1, "a": 2}} \r\n',
        None,
    ),
    (
        '{"amount": 3, "transaction_id": " Tx_\\u00e9 \\"null\\" ", "memo": "NaN, ]"}',
        None,
    ),
    (
        '{"\\u0061mount": 2E+1, "seal": [1], "items": 2, "unparsed": "x", "Time": -1}',
        None,
    ),
    (None, "payload"),
    ("", "payload"),
    ("null", "payload"),
    ("17", "payload"),
    ('"text"', "payload"),
    ('[{"amount": 1}]', "payload"),
    ('{"amount": 1', "payload"),
    ("{'amount': 1}", "payload"),
    ('{"amount": 1,}', "payload"),
    ('{"amount": 01}', "payload"),
    ('{"amount": 1, "memo": NaN}', "payload"),
    ('{"amount": 1} trailing', "payload"),
    ('{"amount": 1}, {"amount": 2}', "payload"),
    ('{"amount": 1}, {}]}', "payload"),
    ('{}], "items": [{}, {"amount": 2}', "payload"),
    ('{"transaction_id": 7}', "transaction_id"),
    ('{"amount": 1, "transaction_id": ["a"]}', "transaction_id"),
    ("{}", "amount"),
    ('{"Amount": 4}', "amount"),
    ('{"amount": 0, "time": -1}', "amount"),
    ('{"amount": null}', "amount"),
    ('{"amount": true}', "amount"),
    ('{"amount": 1e999}', "amount"),
    ('{"amount": "12,50"}', "amount"),
    ('{"amount": "1d"}', "amount"),
    ('{"amount": "Infinity"}', "amount"),
    ('{"amount": [1]}', "amount"),
    ('{"amount": 1, "time": -0.5, "timestamp": 3}', "time"),
    ('{"amount": 1, "time": ""}', "time"),
    ('{"amount": 1, "timestamp": 3, "V1": null}', "timestamp"),
    ('{"amount": 1, "V10": null, "v2": "n/a"}', "v2"),
    ('{"amount": 1, "V28": null, "v28": 1}', "v28"),
    ('{"amount": 1, "V5": {"x": 1}, "V6": 2}', "v5"),
]
N_INVALID_PAYLOADS = sum(field is not None for _, field in PAYLOADS)


def _pick(rng, options):
    return options[rng.integers(len(options))]


def make_history(n_rows=900, fraud_every=25, seed=1):
    """Generate skewed payments: a third share one account and a third share a timestamp spanning a split boundary."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        is_fraud = int(i % fraud_every == 0)
        row = dict(zip(PCA_COLUMNS, rng.normal(size=28).round(2).tolist()))
        row.update(
            row_id=2**60 + 7 * (i * 389 % n_rows),
            account_id=1 if i % 3 == 0 else int(rng.integers(2, 40)),
            time_s=(
                151_200.0
                if i % 3 == 1
                else float(rng.integers(-2, 72) * 3600 + _pick(rng, (0, 0.5, 7)))
            ),
            amount=_pick(
                rng,
                (
                    0.0,
                    1.99,
                    2.0,
                    10.0,
                    -40.0,
                    *rng.lognormal(3, 1, 9).round(2).tolist(),
                ),
            ),
            v4=row["v4"] + 2.0 * is_fraud,
            v14=row["v14"] - 2.5 * is_fraud,
            v12=max(row["v12"], 0.0),
            v28=0.1,
            is_fraud=is_fraud,
        )
        rows.append(row)
    for i in range(fraud_every, 9 * fraud_every, fraud_every):
        rows[i] = {**rows[0], "row_id": rows[i]["row_id"], "time_s": 60.0}
    invalid_values = {
        "time_s": (None, nan, inf),
        "amount": (None, nan, -inf),
        "v10": (None, nan, inf),
    }
    overrides = [
        (name, value) for name, values in invalid_values.items() for value in values
    ]
    for i, (name, value) in enumerate(
        [*overrides, ("is_fraud", None), ("is_fraud", 2), ("account_id", None)]
    ):
        rows[i + 1][name] = value
    return rows


def messages(n_rows=150, seed=2):
    """Generate valid requests (a third share one transaction ID), then edge-case payloads and redeliveries."""
    rng = np.random.default_rng(seed)
    payloads = []
    for i in range(n_rows):
        request = {name.upper(): round(rng.normal() * 1.5, 3) for name in PCA_COLUMNS}
        request.update(
            transaction_id="hot" if i % 3 == 0 else f"t{i % 130}",
            amount=round(rng.lognormal(4.5, 1), 2),
            time=round(rng.uniform(0, 90_000), 1),
        )
        payloads.append(json.dumps(request))
    rows = [
        {
            "message_id": 3 * i + (2**50 if i % 2 else 0),
            "account_id": _pick(rng, (None, 1, 1, 1, 2, 3, 4)),
            "sent_at": START_TIME + timedelta(minutes=30 * int(rng.integers(200))),
            "payload": payload,
        }
        for i, payload in enumerate([*payloads, *(payload for payload, _ in PAYLOADS)])
    ]
    return rows + rows[::4] + rows[:1] * 60


def audit_writes(n_rows=400, seed=3):
    """Generate three weeks of audit writes with a hot key, tied timestamps, duplicates and invalid values."""
    rng = np.random.default_rng(seed)

    def sample_score():
        return _pick(
            rng, (None, nan, 0.30, 0.65, 1.5, *rng.random(15).round(3).tolist())
        )

    rows = [
        {
            "write_id": i * 37 % n_rows,
            "transaction_id": (
                "hot"
                if i % 3 == 0
                else _pick(rng, ("t", "t", "t", "T", " t")) + str(i % 170)
            ),
            "logged_at": START_TIME
            + timedelta(minutes=150 * int(rng.integers(200)), microseconds=i % 2),
            "amount": _pick(
                rng, (None, inf, 0.0, *rng.lognormal(3, 1, 9).round(2).tolist())
            ),
            "risk_score": sample_score(),
            "decision": _pick(
                rng,
                ("APPROVE", "APPROVE", "REVIEW", "DECLINE", "decline", "OTHER", None),
            ),
            "supervised_prob": sample_score(),
            "anomaly_score": sample_score(),
            "model_version": _pick(rng, ("m1", "m1", "M1", "it's", "unknown", None)),
            "latency_ms": _pick(
                rng, (None, nan, 1e18, *rng.lognormal(1, 1, 30).tolist())
            ),
            "top_reason": _pick(rng, (None, 'said "é"', "x" * 3000)),
        }
        for i in range(n_rows)
    ]
    return rows + rows[::5]


def label_feedback(n_rows=500, seed=4):
    """Generate label feedback with confirmed, reversed, conflicting and duplicate labels."""
    rng = np.random.default_rng(seed)
    rows = [
        {
            "feedback_id": i * 13 % n_rows,
            "transaction_id": (
                "hot"
                if i % 3 == 0
                else _pick(rng, (None, *[f"t{rng.integers(190)}"] * 20))
            ),
            "reported_at": START_TIME + timedelta(days=int(rng.integers(20, 110))),
            "ground_truth_label": _pick(rng, (None, -1, 1, 1, 0, 0, 0, 0)),
        }
        for i in range(n_rows)
    ]
    return rows + rows[::7]


def holdout_scores(n_rows=300, seed=5):
    """Generate holdout scores that, depending on the model, are tie-free, rounded, constant or invalid on all fraud."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        is_fraud = _pick(rng, (None, 2, 1, 1, *[0] * 8))
        probability = float(1 / (1 + np.exp(1.5 - 3 * (is_fraud == 1) - rng.normal())))
        rows.append(
            {
                "case_id": i,
                "is_fraud": is_fraud,
                "p_logistic": _pick(rng, (None, nan, -1.0, *[probability] * 20)),
                "p_forest": _pick(
                    rng, (-0.0, 1.0, 0.30000000000000004, *[round(probability, 1)] * 9)
                ),
                "p_boosted_a": 0.5,
                "p_boosted_b": -1.0 if is_fraud == 1 else probability,
                "p_calibrated": _pick(
                    rng, (inf, 0.375, 0.8125, *[round(probability, 2)] * 9)
                ),
                "anomaly_raw": _pick(
                    rng, (None, nan, -inf, *[round(-probability, 2)] * 9)
                ),
            }
        )
    return rows


def make_random_tree(rng, depth, leaf_range, features=(4, 10, 14, 34, 41)):
    """Build an unbalanced tree that can split on the same feature more than once along a path."""
    nodes, queue = [], [(1000, 0)]
    for n_rows, level in queue:
        if level == depth or n_rows < 2 or (level and rng.random() < 0.2):
            nodes.append((-1, 0.0, -1, -1, rng.uniform(*leaf_range), n_rows))
            continue
        feature = _pick(rng, features)
        n_left = int(rng.integers(1, n_rows))
        threshold = (
            _pick(rng, (0.0, rng.normal())) if feature < 30 else rng.uniform(1, 9)
        )
        nodes.append((feature, threshold, len(queue), len(queue) + 1, 0.0, n_rows))
        queue += [(n_left, level + 1), (n_rows - n_left, level + 1)]
    column_names = (
        "split_feature",
        "split_at",
        "left_node",
        "right_node",
        "leaf_value",
        "node_rows",
    )
    return dict(zip(column_names, map(list, zip(*nodes))))


def make_static_tables(seed=6):
    """Build the static tables: two small model releases, the feature catalog and policy scenarios."""
    rng = np.random.default_rng(seed)
    folds, trees = [], []

    def add_trees(version, kind, fold_no, leaf_range):
        for tree_no, depth in enumerate((0, 3, 4, 5)):
            key_fields = {
                "model_version": version,
                "tree_kind": kind,
                "fold_no": fold_no,
                "tree_no": tree_no,
            }
            trees.append(
                {
                    "tree_key": str(key_fields),
                    **key_fields,
                    **make_random_tree(rng, depth, leaf_range),
                }
            )

    scales = [
        50_000.0 if name == "time_s" else 200.0 if name == "amount" else 4.0
        for name in FEATURES
    ]
    for fold_no in range(3):
        weights = rng.normal(0, 0.6, 46).tolist()
        knots = ([-2.0, -0.5, 0.5, 1.0 + fold_no], [0.0, 0.1, 0.1, 1.0])
        folds.append(
            (
                f"l{fold_no}",
                "linear_r3",
                fold_no,
                0.3,
                [0.5] * 46,
                scales,
                weights,
                *knots,
            )
        )
        folds.append(
            (
                f"b{fold_no}",
                "boosted_r4",
                fold_no,
                -0.2,
                [],
                [],
                [],
                *(knots if fold_no else ([0.0], [0.7])),
            )
        )
        add_trees("boosted_r4", "classifier", fold_no, (-1, 1.5))
    for version in ("linear_r3", "boosted_r4"):
        add_trees(version, "detector", 0, (2, 12))
    special_chars_suffix = ' "isn\'t" \\ ${usual} – é'
    return {
        "feature_catalog": [
            (name, i, name + special_chars_suffix if i % 4 == 2 else None)
            for i, name in enumerate(FEATURES)
        ],
        "model_releases": [
            ("linear_r3", "linear", 60.0, 25.0, 45.0, 10.0, -0.7, -0.55),
            ("boosted_r4", "boosted", 70.0, 30.0, 50.0, 9.0, -0.68, -0.5),
        ],
        "model_folds": folds,
        "model_trees": trees,
        "policy_scenarios": [
            ("defaults", None, None, None, None, None, None),
            ("it's broken", nan, inf, nan, -inf, nan, inf),
            ("crossed", 0.6, 0.4, 3.0, 2.0, 5.0, 900.0),
            ("off", 0.0, None, 0.0, 0.0, None, None),
            ("negative", 0.1, 0.2, 1.0, -2.0, None, None),
        ],
    }


def make_all_tables():
    """Return the rows of every sample table, keyed by table name."""
    return {
        **make_static_tables(),
        "card_transactions": make_history(),
        "request_messages": messages(),
        "audit_writes": audit_writes(),
        "label_feedback": label_feedback(),
        "holdout_scores": holdout_scores(),
    }
