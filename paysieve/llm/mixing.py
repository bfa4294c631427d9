"""Mix sources to target weights in pure Spark SQL, producing shuffled shards of roughly equal size.

Each source's documents are randomly ordered, repeated if the target exceeds the source size, truncated
at the target and divided into blocks of words. A splitting tree assigns the blocks to shards, and each
shard is then shuffled independently. Document text is joined in only after the schedule is built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct

from paysieve.functions.draws import DEFAULT_SEED, random_key
from paysieve.functions.literals import with_sql_columns, double, to_named_columns, text
from paysieve.llm.frames import broadcast_if_small, unique_column_name
from paysieve.llm.splitting_tree import assign_blocks_to_shards
from paysieve.llm.words import WHITESPACE_TOKEN_PATTERN
from paysieve.operators.running import running_totals
from paysieve.runtime import materialize

_SOURCE_KEY = "xxhash64(source IS NULL, source)"
_ROW_KEY = (
    "struct(doc_id, xxhash64(source IS NULL, source, text IS NULL, text) AS content)"
)
_COPIES_PER_ROW = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``share`` is the target fraction of all words, and ``max_epochs`` caps the uses per document."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 8192
    shard_blocks: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            not self.share >= 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "share must not be negative, and epochs, block and shard sizes must be positive"
            )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``source``, ``source_key`` and ``size`` in words for each document.

    Null text has size 0, and a null source is treated as its own source. Duplicate rows (same id,
    source and text) count as separate documents, distinguished by ``copy``.
    """
    size_expr = (
        f"bigint(coalesce(regexp_count(text, {text(WHITESPACE_TOKEN_PATTERN)}), 0))"
    )
    rows = docs.select(
        *to_named_columns(row_key=_ROW_KEY, source="source", size=size_expr)
    )
    copy_counts = rows.groupBy("row_key", "source", "size").agg(
        *to_named_columns(copies="count(*)")
    )
    chunks = copy_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_ROW})) AS first"
    )
    copy_expr = f"explode(sequence(first, least(first + {_COPIES_PER_ROW}, copies) - 1)) AS copy"
    columns = (
        "row_key",
        "row_key.doc_id",
        "source",
        f"{_SOURCE_KEY} AS source_key",
        "size",
        copy_expr,
    )
    return materialize(chunks.repartition("row_key", "first").selectExpr(*columns))


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count from ``source`` and ``weight`` rows.

    Targets are proportional to the weights, capped at ``max_epochs`` times the source size, with the excess
    redistributed. Weights for the same source are summed; a source without a positive weight gets a target of 0.
    """
    sizes = doc_sizes.select("source", "size", lit(None).cast("double").alias("weight"))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')").selectExpr(
        "source", "NULL", "double(weight)"
    )
    totals = to_named_columns(
        source_size="sum(size)", weight="coalesce(sum(weight), 0D)"
    )
    sources = materialize(
        sizes.union(valid_weights)
        .groupBy("source")
        .agg(*totals)
        .filter("source_size IS NOT NULL")
    )

    # Words per unit of weight can only increase as sources hit their cap, so iterate until no more do.
    words_per_weight = 0.0
    cap = f"({config.max_epochs} * source_size)"
    while True:
        is_capped = f"{double(words_per_weight)} * weight > {cap}"
        remaining_words = f"{double(config.share)} * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        next_words_per_weight = sources.selectExpr(
            f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return with_sql_columns(
                sources,
                source_key=_SOURCE_KEY,
                target=f"least({double(words_per_weight)} * weight, double({cap}))",
            )
        words_per_weight = next_words_per_weight


def _with_repeat_counts(positioned: DataFrame) -> DataFrame:
    """Add ``uses``: one per full epoch of the source, plus one for documents in the final partial epoch.

    The partial epoch takes documents in order while they fit, then the one that best closes the gap to the target.
    """
    remainder = "target - floor(target / source_size) * source_size"
    positioned = materialize(
        with_sql_columns(positioned, rest=remainder, fits=f"size_so_far <= {remainder}")
    )
    gaps = materialize(
        positioned.groupBy("source_key").agg(
            *to_named_columns(gap="max(rest) - max(IF(fits, size_so_far, 0))")
        )
    )
    candidates = positioned.join(broadcast_if_small(gaps), "source_key").filter(
        "NOT fits AND size < 2 * gap"
    )
    best_fits = candidates.groupBy("source_key").agg(
        *to_named_columns(closer="min_by(turn, struct(abs(size - gap), turn))")
    )
    joined = positioned.join(
        broadcast_if_small(materialize(best_fits)), "source_key", "left"
    )
    return with_sql_columns(
        joined, uses="int(floor(target / source_size)) + int(fits OR turn <=> closer)"
    )


def build_mix_schedule(
    doc_sizes: DataFrame, targets: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document use: the ``doc_sizes`` columns, ``epoch``, ``shard`` and ``position`` in the shard.

    Documents are never split, so a source can miss its target by up to half a document. Repeat counts
    within a source differ by at most one, and documents without words are excluded. The result is
    deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    source_targets = targets.select("source_key", "source_size", "target")
    quotas = source_targets.selectExpr(
        "source_key", f"ceil(target / {config.block_words}) AS quota"
    )
    num_shards = max(
        1, math.ceil((quotas.agg(F.sum("quota")).first()[0] or 0) / config.shard_blocks)
    )
    blocks = materialize(assign_blocks_to_shards(quotas, num_shards, config.seed))

    with_sort_key = with_sql_columns(
        doc_sizes.filter("size > 0"),
        turn=random_key("row_key, copy", "documents", config.seed),
    )
    positioned = running_totals(with_sort_key, "turn", {"size": ["source_key"]}).join(
        broadcast_if_small(source_targets), "source_key"
    )
    schedule = (
        _with_repeat_counts(positioned)
        .filter("uses > 0")
        .selectExpr("*", "explode(sequence(0, uses - 1)) AS epoch")
    )
    end_offset = "least(epoch * source_size + size_so_far, target)"
    schedule = with_sql_columns(
        schedule, block=f"ceil({end_offset} / {config.block_words}) - 1"
    )
    schedule = schedule.join(broadcast_if_small(blocks), ["source_key", "block"])
    shard_window = Window.partitionBy("shard").orderBy(
        expr(random_key("turn, epoch", "shards", config.seed))
    )
    return schedule.select(
        *doc_sizes.columns,
        "epoch",
        "shard",
        (row_number().over(shard_window) - 1).alias("position"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus: one row per document use, with ``epoch``, ``shard`` and ``position``.

    Each partition holds complete, sorted shards. The three columns overwrite input columns of the same
    names. Empty input gives empty output; see ``compute_document_sizes`` for null and duplicate handling.
    """
    doc_sizes = compute_document_sizes(docs)
    schedule = build_mix_schedule(
        doc_sizes, compute_source_targets(doc_sizes, weights, config), config
    )
    schedule_col = unique_column_name(docs, "use")
    schedule = schedule.select(
        "row_key", struct("epoch", "shard", "position").alias(schedule_col)
    )
    rows = docs.select(expr(_ROW_KEY).alias("row_key"), struct("*").alias("row"))
    if doc_sizes.filter("copy > 0").count():
        rows = rows.groupBy("row_key").agg(
            *to_named_columns(row="min_by(row, xxhash64(to_json(row)))")
        )
    mixed = schedule.join(rows, "row_key").select("row.*", schedule_col)
    mixed = mixed.withColumns(
        {field: col(schedule_col)[field] for field in ("epoch", "shard", "position")}
    ).drop(schedule_col)
    return mixed.repartition("shard").sortWithinPartitions("shard", "position")
