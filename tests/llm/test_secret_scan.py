"""Tests that the rules report exactly their matches and the network detects unseen secrets without flagging prose."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.learning import sigmoid
from paysieve.llm.secret_labels import (
    sample_corpus_findings,
    generate_synthetic_findings,
)
from paysieve.llm.secret_network import CharacterNetwork, encode
from paysieve.llm.secret_scan import (
    CANDIDATE_PATTERNS,
    RULES,
    fit_secret_model,
    mask_secrets,
    recall_threshold,
    secret_spans,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_paragraph,
)
from tests.support import make_df

# All credentials in this file are fake test data.
HEX = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
TOKEN = "ghp_Zq81LmXv04TbNw72KcYd59RfHs36JgPe1Ua0"
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "paſswd",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "Q7Q7Q7",
    HEX[:16],
    "é😀",
    "a.b",
    "\n",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_synthetic_findings(spark))


def find_rule_matches(text, whole=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "token=", HEX]), max_size=25).map(
        "".join
    )
)
def test_rule_spans_match_reference_regexes_in_order(model, text):
    assert [
        span[:3] for span in model.scan(pa.array([text]))[0] if span[0] in RULES
    ] == find_rule_matches(text)


def test_detects_unseen_secrets_with_few_false_positives_and_calibrated_probabilities(
    spark, model
):
    holdout_rows = generate_synthetic_findings(spark, 4000, seed=7).collect()
    probabilities = sigmoid(
        model.network.logits([tuple(row[1:4]) for row in holdout_rows])
        / model.temperature
    )
    labels = np.array([row.is_secret for row in holdout_rows])
    kinds = np.array([row.kind for row in holdout_rows])
    for kind in CANDIDATE_PATTERNS:
        is_flagged = probabilities[kinds == kind] >= model.thresholds[kind]
        is_secret = labels[kinds == kind]
        assert (
            is_flagged[is_secret].mean() >= 0.95
            and is_flagged[~is_secret].mean() <= 0.05
        )
    assert (
        np.mean((probabilities - labels) ** 2) < 0.02
        and abs(probabilities.mean() - labels.mean()) < 0.01
    )


def test_scans_long_texts_in_full_without_flagging_clean_texts(model):
    long_text = make_paragraph(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Donaudampfschifffahrtsgesellschaft keyboard: international",
        f"{long_text} 😀 {TOKEN} token={HEX}",
    ]
    *clean_results, detected_spans = [
        row[0]
        for row in make_documents_df(texts)
        .coalesce(1)
        .select(secret_spans(model))
        .collect()
    ]
    assert clean_results == [[]] * len(clean_results)
    matches = [(span.kind, texts[-1][span.start : span.end]) for span in detected_spans]
    assert matches == [("opaque", TOKEN), ("assign", HEX), ("hex", HEX)]


def test_masking_is_idempotent_and_preserves_rows_and_columns(model):
    texts = [
        f'é token = "{HEX}", {TOKEN}',
        "postgres://app:Xk29!mQv7Lp@db.example",
        "nothing here",
        "",
        None,
    ]
    expected_texts = [
        'é token = "[SECRET]", [SECRET]',
        "postgres://app:[SECRET]@db.example",
        *texts[2:],
    ]
    docs_df = make_df(
        [(None, text, "own") for text in texts * 2], f"{DOCUMENTS_SCHEMA}, spans string"
    )
    masked_twice_df = mask_secrets(mask_secrets(docs_df, model), model)
    assert [tuple(row) for row in masked_twice_df.collect()] == [
        (None, text, "own") for text in expected_texts * 2
    ]
    assert mask_secrets(make_documents_df([]), model).collect() == []


def test_corpus_sampling_labels_only_unambiguous_candidates(spark):
    docs_df = make_documents_df(
        [
            f"secret: {HEX}",
            "a Donaudampfschifffahrtsgesellschaft",
            TOKEN,
            "token=placeholder",
            None,
        ]
        * 2
    )
    actual = {
        (row.value, row.is_secret) for row in sample_corpus_findings(docs_df).collect()
    }
    assert actual == {(HEX, True), ("Donaudampfschifffahrtsgesellschaft", False)}


def test_reports_every_candidate_without_valid_training_data(spark):
    schema = "kind string, before string, value string, after string, is_secret boolean"
    model = fit_secret_model(
        make_df([("url", None, None, None, True), (None, "", "x", "", None)], schema)
    )
    assert [span[:3] for span in model.scan(pa.array(["a" * 20]))[0]] == [
        ("opaque", 0, 20)
    ]


def test_threshold_meets_target_recall():
    probabilities = np.arange(1, 100) / 100
    assert [
        recall_threshold(probabilities, recall) for recall in (1, 0.995, 0.9, 0.1)
    ] == [0, 0, 0.1, 0.5]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = CharacterNetwork.untrained(rng)
    labels = np.array([1.0, 0.0])
    network.weights = {
        name: weight.astype(float) for name, weight in network.weights.items()
    }
    candidates = [("key = ", TOKEN, "\n"), ("a long ", "ordinaryword", " here")]

    def compute_loss():
        logits = network.logits(candidates)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(encode(candidates)[0], labels).items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )
