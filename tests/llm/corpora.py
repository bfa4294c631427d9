"""Small synthetic corpora for testing the text operators."""

import re
import string
from random import Random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÄÖ äö x y 😀 \x00 z",
    "w" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri on ble th er än çé".split()
_VOCABULARY = [
    "".join(Random(i).choices(_SYLLABLES, k=1 + min(i // 15, 3))) for i in range(4000)
]
_FREQUENCIES = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]


def prose(seed, count: int) -> list[str]:
    """Sample `count` synthetic words from a Zipf-like distribution to mimic natural language."""
    return Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=count)


def make_paragraph(seed, count: int = 120) -> str:
    """Generate a paragraph of `count` synthetic words grouped into sentences."""
    words = prose(seed, count)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def junk(seed: int, count: int = 120) -> str:
    """Generate low-quality text with symbols, all caps, list separators or repeated words, depending on the seed."""
    words = prose(seed, count)
    return (
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(count // 6)),
    )[seed % 4]


def replace_random_words(words: list[str], num_edits: int, seed) -> str:
    """Replace `num_edits` random words with out-of-vocabulary words and return the joined text."""
    edit_positions = set(Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"new{seed}x{i}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def make_documents_df(texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def split(text, lower: bool = False, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Tokenize text with a regex, optionally lowercasing ASCII letters first."""
    return re.findall(pattern, (text or "").translate(_LOWER if lower else {}))


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
