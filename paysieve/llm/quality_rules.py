"""Quality rules in pure Spark SQL: repetition counts and similarity to trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets, as in DSIR (Xie et al., 2023). Their
counts give one multinomial for the trusted texts and one for the raw corpus, and a document's score
is the mean log ratio of the two over its n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from paysieve.functions.literals import double, to_named_columns
from paysieve.llm.frames import unique_column_name, with_struct_fields
from paysieve.runtime import materialize

BUCKETS = 1 << 15

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WORDS = 3
_POSITION_BITS = 31
_UNITS_PER_NAT = 1000
_PRIOR_PER_BUCKET = 10


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), body)[0]


def _split_words() -> Column:
    """Split ``text`` on ASCII whitespace. Splitting on one literal character is much faster than matching each word."""
    normalized = regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def _drop_first(values: Column, n: int = 1) -> Column:
    return F.slice(values, 1 + n, size(values))


def _sum_by(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def _extend_ngram_hash(ngram: Column, word: Column) -> Column:
    """Combine the hashes of an n-gram and the next word into the hash of the extended n-gram."""
    return shiftrightunsigned(ngram, 7).bitwiseXOR(word)


def _bucket_counts(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Count unigrams and bigrams per hash bucket. The last word forms a bigram with the end of the text.

    Avoiding lambdas lets Spark compile all of this into one loop. The outer explode stops it from splitting
    each text a second time to filter out empty ones.
    """
    tokenized = docs.select(_split_words().alias("words"))
    exploded = tokenized.selectExpr(
        "words", "posexplode_outer(words) AS (place, word)"
    ).filter("word IS NOT NULL")
    word_hash = xxhash64("word")
    next_word_hash = expr("xxhash64(coalesce(get(words, place + 1), ''))")
    ngrams = exploded.select(
        explode(array(word_hash, _extend_ngram_hash(word_hash, next_word_hash))).alias(
            "ngram"
        )
    )
    return ngrams.groupBy(expr(f"int(pmod(ngram, {num_buckets})) AS bucket")).count()


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, num_buckets: int = BUCKETS
) -> list[int]:
    """Return each bucket's log ratio of trusted to raw n-gram probability, in thousandths of a nat.

    Trusted counts are smoothed towards the raw distribution, so sparse counts give log ratios near 0.
    All are 0 if either corpus has no words. Integer values keep downstream sums exact.
    """
    corpus_counts = _bucket_counts(raw, num_buckets).selectExpr(
        "bucket", "count AS raw", "0L AS good"
    )
    corpus_counts = corpus_counts.union(
        _bucket_counts(trusted, num_buckets).selectExpr("bucket", "0L", "count")
    )
    counts = materialize(
        corpus_counts.groupBy("bucket").agg(
            *to_named_columns(raw="sum(raw)", good="sum(good)")
        )
    )
    raw_total, trusted_total = counts.agg(F.sum("raw"), F.sum("good")).first()
    if not raw_total or not trusted_total:
        return [0] * num_buckets
    prior = _PRIOR_PER_BUCKET * num_buckets
    raw_prob = f"((raw + 1) / {double(raw_total + num_buckets)})"
    trusted_prob = f"((good + {prior} * {raw_prob}) / {double(trusted_total + prior)})"
    ratio_expr = f"int(round({_UNITS_PER_NAT} * ln({trusted_prob} / {raw_prob})))"
    ratios = dict(counts.selectExpr("bucket", ratio_expr).collect())
    return [ratios.get(bucket, 0) for bucket in range(num_buckets)]


def _log_ratio(ngrams: Column, log_ratios: Sequence[int]) -> Column:
    lookup = split(lit(",".join(map(str, log_ratios))), ",").cast("array<bigint>")
    total = _sum_by(ngrams, lambda ngram: lookup[pmod(ngram, lit(len(log_ratios)))])
    return total / _UNITS_PER_NAT / greatest(size(ngrams), lit(1))


def _sorted_window_hashes(word_hashes: Column, bigram_hashes: Column) -> Column:
    """Pack each window's hash (high bits) and position (low bits), then sort. Without nulls, Spark sorts primitives."""

    def pack_window(third_word_hash: Column, position: Column) -> Column:
        return coalesce(
            shiftleft(
                _extend_ngram_hash(bigram_hashes[position], third_word_hash),
                _POSITION_BITS,
            ).bitwiseOR(position),
            lit(0),
        )

    return sort_array(transform(_drop_first(word_hashes, 2), pack_window))


def _find_adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return each element of a sorted array once per adjacent element with the same key."""
    indices = sequence(lit(0), size(sorted_values))
    match_indices = F.filter(
        indices, lambda i: key(get(sorted_values, i)) == key(get(sorted_values, i + 1))
    )
    return flatten(
        transform(
            match_indices, lambda i: array(sorted_values[i], sorted_values[i + 1])
        )
    )


def _find_repeat_candidates(windows: Column, words: Column) -> Column:
    """Return windows with duplicate hashes as sorted phrases and positions, so hash collisions can be ruled out."""

    def decode_window(window: Column) -> Column:
        position = window.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        phrase = concat_ws(
            " ", *(words[position + offset] for offset in range(_REPEAT_WORDS))
        )
        return struct(phrase.alias("phrase"), position.alias("place"))

    hash_matches = _find_adjacent_duplicates(
        windows, lambda window: shiftright(window, _POSITION_BITS)
    )
    return sort_array(transform(array_distinct(hash_matches), decode_window))


def _count_repeated_words(candidates: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def count_covered_words(positions: Column) -> Column:
        gaps = zip_with(
            positions,
            _drop_first(positions),
            lambda position, next_position: next_position - position,
        )
        return _sum_by(gaps, lambda gap: least(gap, lit(_REPEAT_WORDS)))

    return _bind(
        sort_array(
            _find_adjacent_duplicates(
                candidates, lambda candidate: candidate.phrase
            ).place
        ),
        count_covered_words,
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _bind(
        lines,
        lambda nonblank_lines: size(nonblank_lines)
        - size(array_distinct(nonblank_lines)),
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[int],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, without a shuffle.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` (words in three-word windows that occur more
    than once) and ``log_ratio``. ``base_failed`` flags texts that are too short or too repetitive, and
    ``kept`` flags the remaining texts whose log ratio meets the threshold.

    Null text is treated as empty: its metrics are 0 and it fails. Rows are evaluated independently, so
    identical texts get identical results. The added columns overwrite input columns of the same names.
    """
    df, temp_columns = docs, []

    def add_temp_column(value: Column) -> Column:
        """Add a temporary column. Spark never inlines generator output, so lambdas and later filters don't recompute it."""
        nonlocal df
        temp_columns.append(name := unique_column_name(df, "step"))
        df = df.withColumn(name, value).withColumn(name, explode(array(name)))
        return col(name)

    text, words = coalesce("text", lit("")), add_temp_column(_split_words())
    word_hashes = add_temp_column(transform(words, lambda word: xxhash64(word)))
    bigram_hashes = add_temp_column(
        zip_with(
            word_hashes,
            _drop_first(concat(word_hashes, array(xxhash64(lit(""))))),
            _extend_ngram_hash,
        )
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(
            add_temp_column(
                _find_repeat_candidates(
                    add_temp_column(_sorted_window_hashes(word_hashes, bigram_hashes)),
                    words,
                )
            )
        ),
    }
    fields = [count.cast("bigint").alias(name) for name, count in counts.items()]
    metrics = add_temp_column(
        struct(
            *fields,
            _log_ratio(concat(word_hashes, bigram_hashes), log_ratios).alias(
                "log_ratio"
            ),
        )
    )
    df = with_struct_fields(df, metrics).drop(*temp_columns)
    failed = expr(
        f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    )
    return df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("log_ratio") >= thresholds.min_log_ratio),
        }
    )
