"""Jobs that apply each text operator to a whole table in a data directory and return one row per input row.

The directory holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. See each
operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from paysieve.functions.literals import double_array, to_named_columns
from paysieve.llm.decontamination import mark_contamination
from paysieve.llm.frames import broadcast_if_small, read_corpus, read_text_table
from paysieve.llm.main_text import extract_main_text
from paysieve.llm.mixing import (
    MixConfig,
    build_mix_schedule,
    compute_source_targets,
    compute_document_sizes,
)
from paysieve.llm.near_duplicates import group_near_duplicates
from paysieve.llm.quality_classifier import (
    MIN_SCORE,
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from paysieve.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    fit_log_ratios,
)
from paysieve.llm.repeated_passages import remove_repeats
from paysieve.llm.secret_labels import (
    sample_corpus_findings,
    generate_synthetic_findings,
)
from paysieve.llm.secret_scan import (
    KINDS,
    RULES,
    SecretModel,
    fit_secret_model,
    secret_spans,
)
from paysieve.llm.sketches import SimilarityConfig
from paysieve.llm.token_counts import token_count, resolve_tokenizer_path
from paysieve.llm.warc import read_archives, write_archives
from paysieve.runtime import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)

_IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier on the labels in ``data_dir``, holding out a fifth of the ids for testing."""
    return fit_quality_model(
        docs,
        read_text_table(docs.sparkSession, data_dir, "labels").filter(
            f"NOT {_IS_HELD_OUT}"
        ),
    )


def train_secret_scanner(docs: DataFrame) -> SecretModel:
    """Fit the secret scanner on synthetic findings and automatically labelled findings from the corpus."""
    return fit_secret_model(
        generate_synthetic_findings(docs.sparkSession).union(
            sample_corpus_findings(docs)
        )
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code-point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("struct(source IS NULL AS is_null, source) AS entry")
    )
    ranked = sources.selectExpr(
        "posexplode(sort_array(collect_list(entry))) AS (place, entry)"
    )
    return ranked.select(
        *to_named_columns(
            source="entry.source",
            weight=f"{double_array(weights)}[place % {len(weights)}]",
        )
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=4),
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return group_near_duplicates(read_corpus(spark, data_dir), similarity)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts and a digest of the rule-based findings.

    A rule's span covers its full match, so an assignment's span runs from its name to the end of its value.
    """

    def to_match_span(span: Column) -> Column:
        rank = array_position(lit(list(KINDS)), span.kind).alias("rank")
        return struct(
            span.match_start.alias("start"),
            rank,
            span.kind.alias("kind"),
            span.end.alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        matches = sort_array(transform(spans, to_match_span))
        return array_join(
            transform(
                matches, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_corpus(spark, data_dir)
    return docs.select(
        "doc_id", secret_spans(train_secret_scanner(docs)).alias("found")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest joined by single spaces."""
    cleaned = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using positively labelled documents as trusted text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    trusted_ids = materialize(
        read_text_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    log_ratios = fit_log_ratios(
        docs, docs.join(broadcast_if_small(trusted_ids), "doc_id", "semi")
    )
    return apply_quality_rules(docs, log_ratios, limits).drop("text")


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives in a new directory and read the records back. A corrupt record fails the job."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(read_text_table(spark, data_dir, "pages"), archive_dir)
    raise_error_expr = "raise_error(concat_ws(' ', path, 'at', offset, error))"
    return read_archives(spark, archive_dir).select(
        *to_named_columns(
            page_id=f"IF(error IS NULL, bigint(headers['warc-page-id']), {raise_error_expr})",
            payload_bytes="IF(record_type = 'revisit', bigint(http_headers['content-length']), length(payload))",
            payload_digest="substring_index(headers['warc-payload-digest'], ':', -1)",
            record_type="record_type",
            refers_to="bigint(headers['warc-refers-to-page-id'])",
        )
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return the number of words each document contributes to the mix, its shards and its source's target."""
    doc_sizes = compute_document_sizes(read_corpus(spark, data_dir))
    targets = compute_source_targets(
        doc_sizes, assign_round_robin_weights(doc_sizes), recipe
    )
    schedule_by_doc = build_mix_schedule(doc_sizes, targets, recipe).groupBy(
        "row_key", "copy"
    )
    usage = schedule_by_doc.agg(
        *to_named_columns(taken="sum(size)", shards="sort_array(collect_list(shard))")
    )
    joined = doc_sizes.join(usage, ["row_key", "copy"], "left")
    joined = joined.join(
        broadcast_if_small(targets.select("source_key", "source_size", "target")),
        "source_key",
    )
    output_columns = to_named_columns(
        taken="coalesce(taken, 0L)", source="source", shards="concat_ws(',', shards)"
    )
    return joined.select("doc_id", "size", "source_size", "target", *output_columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``max_tokens``."""
    counts = read_corpus(spark, data_dir).select(
        "doc_id",
        *to_named_columns(n_bytes="bigint(coalesce(octet_length(text), 0))"),
        token_count(resolve_tokenizer_path(tokenizer, tokenizer_dir)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    marked = mark_contamination(docs, read_text_table(spark, data_dir, "benchmark"))
    item_columns = to_named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return marked.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each document's quality score, its predicted class and whether its label was held out."""
    docs = read_corpus(spark, data_dir)
    scored = with_quality_score(
        docs.select("doc_id", "text"), train_quality_classifier(docs, data_dir)
    )
    scored = scored.select("doc_id", *to_named_columns(held_out=_IS_HELD_OUT), "score")
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))
