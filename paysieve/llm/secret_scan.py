"""Detect and mask credentials in text.

Matches of the three strict rules are always reported. Looser patterns generate additional candidates,
and a character-level CNN trained on labelled findings scores every match in context. Each loose
pattern has its own threshold, calibrated to a minimum recall.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from paysieve.functions.draws import DEFAULT_SEED, random_key
from paysieve.functions.literals import with_sql_columns
from paysieve.llm.arrays import merge_ranges, to_rows, to_strings
from paysieve.llm.frames import fit_in_one_task, make_text_udf
from paysieve.llm.learning import Weights, fit_temperature, sigmoid, train
from paysieve.llm.secret_network import (
    AFTER_CHARS,
    BEFORE_CHARS,
    CharacterNetwork,
    encode,
)
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

MAX_TRAINING_ROWS = 20_000
MIN_RECALL = 0.97
MASK = "[SECRET]"

# Maps each kind to a regex that captures the value, and the minimum value length. Rules take precedence.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
CANDIDATE_PATTERNS = {
    "keyword": (
        r"""(?i:(?:key|pass|pwd|secret|token|auth|credential)[\w-]{0,12}["']?\x20*[:=]\x20*["']?|bearer\x20)"""
        r"""([^\s"',;]{8,})""",
        8,
    ),
    "url": (r"://[^\s/:@]+:([^\s/@]{4,})@", 4),
    "opaque": (r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{19,}={0,2})", 20),
}
KINDS = (*RULES, *CANDIDATE_PATTERNS)

_TRAINING_STEPS = 500
_CALIBRATION_EVERY = 4


class Candidate(NamedTuple):
    """A candidate secret at code point offsets ``[start, end)`` in the text at index ``row``.

    For rules, ``match_start`` is the start of the full match, including the key name in an assignment.
    """

    row: int
    kind: str
    start: int
    end: int
    context: tuple[str, str, str]
    match_start: int


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each kind, prefiltering texts with Arrow's faster regex engine."""
    for kind, (pattern, min_length) in (RULES | CANDIDATE_PATTERNS).items():
        rows = pc.indices_nonzero(
            pc.match_substring_regex(texts.cast(pa.large_binary()), pattern)
        )
        for row, text in zip(rows.to_pylist(), to_strings(texts.take(rows))):
            for match in re.finditer(pattern, text, re.ASCII):
                value = match[1] if kind in RULES else match[1].rstrip(".")
                start = match.start(1)
                end = match.start(1) + len(value)
                if len(value) >= min_length:
                    context = (
                        text[max(start - BEFORE_CHARS, 0) : start],
                        value,
                        text[end : end + AFTER_CHARS],
                    )
                    yield Candidate(
                        row,
                        kind,
                        start,
                        end,
                        context,
                        match.start() if kind in RULES else start,
                    )


@dataclass(frozen=True)
class SecretModel:
    """A trained network, its calibration temperature and a probability threshold per candidate pattern."""

    network: CharacterNetwork
    temperature: float
    thresholds: dict[str, float]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's findings in the ``secret_spans`` format, sorted by start offset and then ``KINDS`` order."""
        candidates = sorted(
            find_candidates(texts),
            key=lambda candidate: (candidate.start, KINDS.index(candidate.kind)),
        )
        probs = sigmoid(
            self.network.logits([candidate.context for candidate in candidates])
            / self.temperature
        ).round(4)
        findings = [[] for _ in texts]
        max_end = [0] * len(texts)
        for (row, kind, start, end, _, match_start), prob in zip(
            candidates, probs.tolist()
        ):
            if kind in RULES or (prob >= self.thresholds[kind] and end > max_end[row]):
                findings[row].append((kind, start, end, prob, match_start))
                max_end[row] = max(max_end[row], end)
        return findings

    def mask(self, texts: pa.Array, mask: str) -> list[str | None]:
        """Return the texts with each merged range of findings replaced by ``mask``."""
        masked = [
            text if scalar.is_valid else None
            for text, scalar in zip(to_strings(texts), texts)
        ]
        for row, findings in enumerate(self.scan(texts)):
            if findings:
                starts, ends = zip(
                    *merge_ranges(*np.array([finding[1:3] for finding in findings]).T)
                )
                masked[row] = mask.join(
                    masked[row][end:start]
                    for end, start in zip((0, *ends), (*starts, None))
                )
        return masked


def recall_threshold(probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, with an expected recall of at least ``min_recall``.

    ``probs`` are the predicted probabilities of held-out true secrets, among which a new secret's rank is
    uniformly distributed. With too few samples to calibrate, returns 0 so that every candidate passes.
    """
    rank = math.floor((1 - min_recall) * (len(probs) + 1) + 1e-9)
    return min(float(np.sort(probs)[rank - 1]), 0.5) if rank else 0.0


def _fit_network(
    batches: list[pa.RecordBatch], min_recall: float, seed: int
) -> tuple[Weights, float, dict]:
    """Train and calibrate the network on the sampled findings, returning its weights, temperature and thresholds."""
    rows = list(to_rows(batches))
    contexts = [row[1:4] for row in rows]
    kinds = np.array([row[0] for row in rows], str)
    labels = np.array([row[4] for row in rows], bool)
    # Keep all findings of a secret in the same split so that recall is measured on unseen secrets.
    # Non-secret values, such as placeholders, recur in practice and may appear in both splits.
    group_keys = [
        context[1] if is_secret else context
        for context, is_secret in zip(contexts, labels)
    ]
    group_ids = {
        key: group_id for group_id, key in enumerate(dict.fromkeys(group_keys), 1)
    }
    is_holdout = np.array(
        [group_ids[key] % _CALIBRATION_EVERY == 0 for key in group_keys], bool
    )

    rng = np.random.default_rng(seed)
    network = CharacterNetwork.untrained(rng)
    if contexts:
        characters, candidate_idx = encode(
            [contexts[row] for row in np.flatnonzero(~is_holdout)]
        )
        train(
            network,
            characters,
            labels[~is_holdout][candidate_idx],
            rng,
            _TRAINING_STEPS,
            rate=0.01,
            batch_rows=48,
        )
    logits = network.logits([contexts[row] for row in np.flatnonzero(is_holdout)])
    temperature = fit_temperature(logits, labels[is_holdout])
    probs = sigmoid(logits / temperature).round(4)
    thresholds = {
        kind: recall_threshold(
            probs[(labels & (kinds == kind))[is_holdout]], min_recall
        )
        for kind in CANDIDATE_PATTERNS
    }
    return network.weights, temperature, thresholds


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> SecretModel:
    """Fit a model on labelled findings with columns ``kind``, ``before``, ``value``, ``after`` and ``is_secret``.

    Samples up to ``max_training_rows`` distinct findings and holds out a quarter to calibrate the
    temperature and thresholds. Rows with a null value or label are dropped, and null context is treated
    as empty. With no training data, the model reports every candidate.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("min_recall must be above 0 and at most 1")
    valid_findings = findings.select(
        "kind", "before", "value", "after", "is_secret"
    ).dropna(subset=["value", "is_secret"])
    keyed_findings = with_sql_columns(
        valid_findings.fillna("").distinct(),
        turn=random_key(", ".join(valid_findings.columns), "findings", seed),
    )
    fit = partial(_fit_network, min_recall=min_recall, seed=seed)
    weights, temperature, thresholds = fit_in_one_task(
        keyed_findings.orderBy("turn").limit(max_training_rows), "turn", fit
    )
    return SecretModel(CharacterNetwork(weights), temperature, thresholds)


def secret_spans(model: SecretModel, text: Column | str = "text") -> Column:
    """Return all findings in a text as an array of ``(kind, start, end, probability, match_start)`` structs.

    ``start`` is the offset of the secret. ``match_start`` equals it except for ``assign``, where it points to the key name.
    Offsets are zero-based code points, and ``end`` is exclusive. Rule matches are always included; other
    candidates are included if they meet their threshold and are not contained in another finding. Null or
    empty text returns an empty array.
    """
    span_schema = "struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>"
    return make_text_udf(model.scan, f"array<{span_schema}>")(text)


def mask_secrets(docs: DataFrame, model: SecretModel, mask: str = MASK) -> DataFrame:
    """Replace detected secrets in ``text`` with ``mask``, preserving nulls, all rows and all other columns."""
    return docs.withColumn(
        "text", make_text_udf(lambda texts: model.mask(texts, mask), "string")("text")
    )
