"""Labelled findings to bootstrap the secret model until manually reviewed findings are available.

Real credentials cannot be shipped, so synthetic ones are generated in common public formats, along with
similar-looking negative examples. Corpus candidates that can be labelled with high confidence are added
so that the network also learns the languages in the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from paysieve.functions.draws import DEFAULT_SEED, random_key
from paysieve.llm.frames import map_rows, make_text_udf
from paysieve.llm.secret_scan import CANDIDATE_PATTERNS, find_candidates
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

SYNTHETIC_LINES = 8000
MAX_CORPUS_FINDINGS = 2000

_FINDING_SCHEMA = "struct<kind: string, before: string, value: string, after: string, is_secret: boolean>"
_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
# Documented prefixes of widely used access tokens.
_TOKEN_PREFIXES = "ghp_ gho_ github_pat_ glpat- xoxb- xoxp- sk_live_ sk- AIza ya29. npm_ hf_ SG.".split()
_SECRET_NAMES = "password pwd passphrase secret_key client_secret access_key private_key api-key auth token".split()
_PUBLIC_NAMES = "id request_id checksum sha256 etag commit integrity version path file class name".split()
_SETTING_NAMES = "keyboard keyword author authority passenger tokenizer secretary primary_key sort_key".split()
_PLACEHOLDERS = "[SECRET] [REDACTED] <password> ******** xxxxxxxx ${%s} {{%s}} <%s> $%s your_%s_here env[%s]".split()
_SYLLABLES = """
    a al an and ar at au be ble ch co com con da de der di e ed en er es ex ge i ie in ing is it ka la le li lo ly ma
    ment mi ne no o of on or ou pa per po pre pro que ra re ri ro sa sch se sh st ta te ter th the ti tion to tra u
    un ung ur us va ver wh zu""".split()


class _SyntheticLineGenerator:
    """Generates synthetic values and their surrounding context."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def noise(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def words(self, min_words: int, max_words: int) -> list[str]:
        return [
            self.noise(_SYLLABLES, 1, 4)
            for _ in range(self.random.randint(min_words, max_words))
        ]

    def token(self) -> str:
        return self.pick(
            lambda: self.pick(*_TOKEN_PREFIXES) + self.noise(_BASE62, 20, 50),
            lambda: "ASIA" + self.noise(string.ascii_uppercase + "234567", 16, 16),
            lambda: ".".join(
                prefix + self.noise(_BASE62 + "-_", 18, 44)
                for prefix in ("eyJ", "eyJ", "")
            ),
            lambda: self.noise(_BASE62 + "+/", 30, 64) + self.pick("", "=", "=="),
            lambda: self.noise(_BASE62, 20, 48),
        )()

    def password(self) -> str:
        return self.pick(
            lambda: self.noise(_BASE62 + "!#$%&*?", 8, 20),
            lambda: self.noise(_BASE62, 8, 20),
            lambda: self.noise(_SYLLABLES, 3, 5).title()
            + self.noise(string.digits, 2, 4)
            + self.noise("!#$?", 0, 1),
        )()

    def digest(self) -> str:
        return self.pick(
            lambda: self.noise(self.pick(_HEX, _HEX.upper()), 20, 64),
            lambda: "-".join(self.noise(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
        )()

    def placeholder(self) -> str:
        return self.pick(*_PLACEHOLDERS).replace(
            "%s", self.pick(str.upper, str.lower)("_".join(self.words(2, 3)))
        )

    def prose(self) -> str:
        apply_case = self.pick(str.lower, str.lower, str.title, str.upper)
        return self.pick(
            lambda: apply_case(self.noise(_SYLLABLES, 4, 16)),
            lambda: apply_case(self.noise(_SYLLABLES, 8, 16)),
            lambda: self.pick("", "_", "-", ".", "/").join(
                map(apply_case, self.words(3, 8))
            ),
            lambda: "/".join(["", *self.words(2, 5), self.noise(string.digits, 1, 8)])
            + self.pick("", ".html", ".py"),
            lambda: self.noise(string.digits + self.pick("", "-", "."), 20, 40),
            lambda: self.noise(_BASE62 + "-_" * 20, 1, 2) * self.random.randint(20, 40),
        )()

    def assignment(self, names: list[str]) -> tuple[str, str]:
        quote = self.pick("", '"', "'")
        name = self.pick(str.lower, str.upper, str.title)(self.pick(*names))
        return name + self.pick("=", " = ", ": ", '": ') + quote, quote

    def line(self) -> tuple[str, str, str, bool]:
        """Generate a labelled line as ``(before, value, after, is_secret)``."""
        secret, public, setting = map(
            self.assignment, (_SECRET_NAMES, _PUBLIC_NAMES, _SETTING_NAMES)
        )
        user, host = self.words(2, 2)
        url = (
            f"{self.pick('https', 'postgres', 'redis', 'ftp')}://{user}:",
            f"@{host}.example",
        )
        standalone = self.pick(("", ""), ("", ""), ('"', '"'), ("(", ")"))
        bearer = ("Authorization: Bearer ", "")
        generate_value, contexts, is_secret = self.pick(
            (self.token, (secret, standalone, bearer), True),
            (self.token, (standalone,), True),
            (self.password, (secret, url), True),
            (self.digest, (secret, bearer), True),
            (self.digest, (public, standalone), False),
            (self.placeholder, (secret, url, bearer), False),
            (self.prose, (public, setting), False),
            (self.prose, (standalone,), False),
        )
        prefix, suffix = self.pick(*contexts)
        suffix += self.pick(" ", " ", "\n", ", ") + " ".join(self.words(0, 3))
        return (
            " ".join([*self.words(0, 6), prefix]),
            generate_value(),
            suffix,
            is_secret,
        )


def generate_synthetic_findings(
    spark: SparkSession, num_lines: int = SYNTHETIC_LINES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled candidates found in ``num_lines`` synthetic lines. No value is a real credential."""

    def generate_rows(_: Iterator[tuple]) -> Iterator[tuple]:
        generator = _SyntheticLineGenerator(seed)
        lines = [generator.line() for _ in range(num_lines)]
        for candidate in find_candidates(
            pa.array(["".join(line[:3]) for line in lines], pa.string())
        ):
            before, _, _, is_secret = lines[candidate.row]
            if candidate.kind in CANDIDATE_PATTERNS and candidate.start == len(before):
                yield candidate.kind, *candidate.context, is_secret

    return map_rows(spark.range(0, 1, 1, 1), generate_rows, _FINDING_SCHEMA)


def _label_by_heuristics(texts: pa.Array) -> Iterator[list[tuple]]:
    findings = [[] for _ in texts]
    for row, kind, _, _, (before, value, after), _ in find_candidates(texts):
        is_word = (
            value.isalpha()
            and (value[1:].islower() or value.isupper())
            and not value.startswith("AKIA")
        )
        if kind == "access" or (kind == "assign" and sum(map(str.isdigit, value)) >= 3):
            findings[row].append((kind, before, value, after, True))
        elif kind == "opaque" and is_word:
            findings[row].append((kind, before, value, after, False))
    return findings


def sample_corpus_findings(
    docs: DataFrame, max_rows: int = MAX_CORPUS_FINDINGS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``max_rows`` heuristically labelled findings from across all documents.

    Access keys and assigned values with at least three digits are labelled as secrets, long plain words as non-secrets.
    """
    findings = docs.select(
        inline(make_text_udf(_label_by_heuristics, f"array<{_FINDING_SCHEMA}>")("text"))
    )
    return (
        findings.distinct()
        .orderBy(expr(random_key("before, value, after, kind", "corpus", seed)))
        .limit(max_rows)
    )
