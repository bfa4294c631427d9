"""Near-duplicate document detection with bottom-k MinHash.

1. Sketch each document with a single hash function, and collapse documents with identical shingle sets.
2. Build an inverted index of sketch values. Similar sketches differ in few values, so they must share
   one of their rarest values (prefix filtering), and boilerplate rarely produces a candidate.
3. Group each document under a leader, the most typical document in any of its posting lists. Compare
   each group in blocks that all include the leader, which connects even a huge group in linear time.
4. Handle documents that share a posting list but are still disconnected. Exact bounds from the full sets
   prune most pairs without generating them. The rest are compared block by block, so no edge is lost.

Both passes filter pairs with the union sketch and verify them on the full sets. Each task holds at most
two blocks and emits a spanning forest instead of all pairs. No posting list is collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from paysieve.functions.arrow import to_arrays
from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.llm.arrays import slice_by_text_bytes
from paysieve.llm.components import connected_components
from paysieve.llm.frames import (
    broadcast_if_small,
    checkpoint_and_clean_shuffle,
    unique_column_name,
)
from paysieve.llm.sketches import SimilarityConfig, shingle_sets, find_spanning_edges

BLOCK_DOCUMENTS = 512

_SHINGLES_PER_SLOT = 1000
_HAS_MULTIPLE_LABELS = "min(label) != max(label)"
_CANDIDATE_GROUP_KEYS = ["value", "at_main"]


def _hash_documents(docs: DataFrame, width: int, sketch_size: int | None) -> DataFrame:
    """Return each row's text hash and its shingle set's size, 128-bit fingerprint and ``sketch_size`` smallest values."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"]):
                sets = list(shingle_sets(batch["text"][row_slice], width))
                sketches = [shingles[:sketch_size] for shingles in sets]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "text_key": batch["text_key"][row_slice],
                        "n_shingles": pa.array(map(len, sets), pa.int64()),
                        "fingerprint": pa.array(
                            map(xxhash.xxh3_128_digest, sets), pa.binary()
                        ),
                        "shingles": to_arrays(
                            np.concatenate(sketches), list(map(len, sketches))
                        ),
                    }
                )

    schema = "doc_id bigint, text_key bigint, n_shingles bigint, fingerprint binary, shingles array<bigint>"
    return docs.selectExpr(
        "bigint(doc_id)", "xxhash64(text) AS text_key", "text"
    ).mapInArrow(hash_texts, schema)


def _with_group_aggregates(
    df: DataFrame, key: list[str], having: str = "true", **aggregates: str
) -> DataFrame:
    """Join per-group aggregates onto a materialized DataFrame, keeping only groups that satisfy ``having``.

    Unlike a window, this allows partial aggregation of hot keys before the shuffle and lets Spark split the skewed join.
    """
    return df.join(
        checkpoint_and_clean_shuffle(
            df.groupBy(*key).agg(*to_named_columns(**aggregates)).filter(having)
        ),
        key,
    )


def _build_inverted_index(sets: DataFrame, max_missing: str) -> DataFrame:
    """Index each document by its ``max_missing + 1`` rarest values, one more than a similar document can lack.

    ``skipped`` counts the document's values that are rarer than the indexed one. Unshared values are not indexed.
    """
    doc_columns = "doc_id", "variant", "n_shingles", "held"
    sized = with_sql_columns(sets, variant="hash(fingerprint)", held="size(shingles)")
    values = sized.selectExpr(*doc_columns, "explode(shingles) AS value")
    ranked = (
        _with_group_aggregates(values, ["value"], "holders > 1", holders="count(*)")
        .repartition("doc_id", "variant")
        .groupBy(*doc_columns)
        .agg(
            *to_named_columns(
                ranked="collect_list(struct(holders, value))",
                unshared="held - count(*)",
                typical="sum(ln(holders)) / held",
            )
        )
    )
    prefix = f"slice(sort_array(ranked).value, 1, int(greatest(0, {max_missing} + 1 - unshared)))"
    postings = ranked.selectExpr("*", f"posexplode({prefix}) AS (place, value)")
    return checkpoint_and_clean_shuffle(
        postings.selectExpr(
            "doc_id", "n_shingles", "typical", "value", "unshared + place AS skipped"
        )
    )


def _build_sketch_index(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    size_bound = f"n_shingles * {100 - similarity.percent} DIV {similarity.percent}"
    return _build_inverted_index(
        sketches, f"least({similarity.allowed_misses}, {size_bound})"
    )


def _block_count(block_documents: int, members: str = "true") -> str:
    """Return SQL for the number of blocks a group's members need. A long document occupies several slots."""
    return f"int(ceil(sum(IF({members}, greatest(1, n_shingles / {_SHINGLES_PER_SLOT}), 0)) / {block_documents}))"


def _assign_leader_groups(postings: DataFrame, block_documents: int) -> DataFrame:
    """Return each indexed document's ``leader`` and the number of ``blocks`` in that leader's group."""
    with_heads = _with_group_aggregates(
        postings,
        ["value"],
        "members > 1",
        head="max(struct(typical, doc_id))",
        members="count(*)",
    )
    assignments = checkpoint_and_clean_shuffle(
        with_heads.groupBy("doc_id").agg(
            *to_named_columns(leader="max(head).doc_id", n_shingles="max(n_shingles)")
        )
    )
    return checkpoint_and_clean_shuffle(
        _with_group_aggregates(
            assignments, ["leader"], blocks=_block_count(block_documents)
        )
    )


def _assign_leader_blocks(leader_groups: DataFrame) -> DataFrame:
    members = leader_groups.selectExpr(
        "doc_id", "leader", "pmod(hash(doc_id), blocks) AS number"
    )
    block_counts = leader_groups.select("leader", "blocks").distinct()
    assignments = members.union(
        block_counts.selectExpr("leader", "leader", "explode(sequence(0, blocks - 1))")
    )
    return with_sql_columns(
        assignments,
        label="doc_id",
        block="xxhash64(leader, number)",
        partner="xxhash64(leader, number)",
    )


def _with_component(
    df: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    joined = df.join(broadcast_if_small(components.toDF(node, name)), node, "left")
    return joined.withColumn(name, coalesce(name, node))


def _find_unresolved_documents(
    postings: DataFrame, leader_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return documents in posting lists that are neither fully connected nor fully compared, with one ``leader`` per list."""
    labelled = postings.select("doc_id", "value").join(
        _with_component(leader_groups, components, "doc_id", "label"), "doc_id"
    )
    is_unresolved = (
        f"{_HAS_MULTIPLE_LABELS} AND (min(leader) != max(leader) OR max(blocks) > 1)"
    )
    aggregates = {"is_open": is_unresolved, "chief": "max(struct(blocks, leader))"}
    unresolved = _with_group_aggregates(
        checkpoint_and_clean_shuffle(labelled), ["value"], "is_open", **aggregates
    )
    return checkpoint_and_clean_shuffle(
        unresolved.select("doc_id", "chief.leader").distinct()
    )


def _diff_against_leaders(unresolved: DataFrame, sets: DataFrame) -> DataFrame:
    """Reduce each set to the shingles its leader lacks, plus one sentinel value for all the shingles they share."""
    leaders = sets.selectExpr(
        "doc_id AS leader", "fingerprint AS original", "shingles AS common"
    )
    joined = unresolved.join(sets, "doc_id").join(leaders, "leader")
    values = "transform(array_append(array_except(shingles, common), 0L), shingle -> xxhash64(original, shingle))"
    diff_columns = to_named_columns(
        fingerprint="concat(fingerprint, original)", shingles=values
    )
    return checkpoint_and_clean_shuffle(
        joined.select("doc_id", "n_shingles", *diff_columns)
    )


def _find_candidate_groups(
    diffs: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Build two-sided candidate groups so that any two similar documents in different components share a group.

    A pair is grouped under its rarest shared value. The values a document skips before that one bound the
    overlap, and therefore the size of a match (``reach``). The smaller document is on the ``is_host`` side.
    A posting list's main component is the host side of a separate group, so it is never compared with itself.
    """
    postings = _build_inverted_index(diffs, f"n_shingles * {100 - percent} DIV 100")
    max_match_size = (
        f"(n_shingles - skipped) * {100 + percent} DIV {percent} - n_shingles"
    )
    postings = with_sql_columns(
        _with_component(postings, components, "doc_id", "label"), reach=max_match_size
    )
    cross_component = _with_group_aggregates(
        postings,
        ["value"],
        "apart",
        apart=_HAS_MULTIPLE_LABELS,
        main="min_by(label, skipped)",
    )
    roles = """stack(3,
        true, label = main, reach >= n_shingles,
        false, false, true,
        false, true, label != main) AS (is_host, at_main, applies)"""
    candidates = checkpoint_and_clean_shuffle(
        cross_component.selectExpr(
            "doc_id", "label", "n_shingles", "reach", "value", roles
        ).filter("applies")
    )
    bounds = {
        "smallest_host": "min(IF(is_host, n_shingles, NULL))",
        "host_reach": "max(IF(is_host, reach, NULL))",
        "guest_reach": "max(IF(is_host, NULL, reach))",
    }
    within_bounds = "IF(is_host, n_shingles <= guest_reach, n_shingles <= host_reach AND reach >= smallest_host)"
    return checkpoint_and_clean_shuffle(
        _with_group_aggregates(candidates, _CANDIDATE_GROUP_KEYS, **bounds)
        .filter(within_bounds)
        .drop(*bounds)
    )


def _assign_candidate_blocks(
    candidate_groups: DataFrame, block_documents: int
) -> DataFrame:
    """Pair every block on the ``is_host`` side with every block on the other side.

    Groups with mostly the same documents tend to have the same minimum hash. They are merged into one bucket
    (``room``) to avoid shuffling a set once per shingle.
    """
    aggregates = {
        "apart": _HAS_MULTIPLE_LABELS,
        "room": "xxhash64(min(xxhash64(doc_id)), at_main)",
    }
    bucketed = _with_group_aggregates(
        candidate_groups, _CANDIDATE_GROUP_KEYS, "apart", **aggregates
    )
    bucketed = checkpoint_and_clean_shuffle(
        bucketed.select("room", "is_host", "doc_id", "label", "n_shingles").distinct()
    )
    block_counts = {
        "hosts": _block_count(block_documents, "is_host"),
        "guests": _block_count(block_documents, "NOT is_host"),
    }
    assignments = _with_group_aggregates(
        bucketed, ["room"], "hosts > 0 AND guests > 0", **block_counts
    )
    assignments = assignments.selectExpr(
        "*", "explode(sequence(0, IF(is_host, guests, hosts) - 1)) AS number"
    )
    block_key = (
        "xxhash64(room, is_host, pmod(hash(doc_id), IF(is_host, hosts, guests)))"
    )
    return with_sql_columns(
        assignments, block=block_key, partner="xxhash64(room, NOT is_host, number)"
    )


def _links(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``block`` with its ``partner`` block on the full shingle sets and return the spanning edges."""
    allowed_misses = similarity.allowed_misses
    block_pair_columns = (
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block > partner AS across",
    )
    return (
        seats.selectExpr("doc_id", "label", *block_pair_columns)
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("low", "high")
        .applyInArrow(
            lambda rows: find_spanning_edges(rows, similarity, allowed_misses),
            "label bigint, linked bigint",
        )
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for each row."""
    hashed = checkpoint_and_clean_shuffle(
        _hash_documents(docs, similarity.shingle_words, similarity.sketch_size)
    )
    is_linkable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    aggregates = to_named_columns(
        doc_id="min(doc_id)", n_shingles="first(n_shingles)", shingles="first(shingles)"
    )
    sketches = checkpoint_and_clean_shuffle(
        hashed.filter(is_linkable).groupBy("fingerprint").agg(*aggregates)
    )

    postings = _build_sketch_index(sketches, similarity)
    leader_groups = _assign_leader_groups(postings, block_documents)
    candidates = docs.select("doc_id", "text").join(
        broadcast_if_small(leader_groups.select("doc_id")), "doc_id", "semi"
    )
    sets = checkpoint_and_clean_shuffle(
        _hash_documents(candidates, similarity.shingle_words, None).dropDuplicates(
            ["doc_id", "fingerprint"]
        )
    )
    components = connected_components(
        _links(_assign_leader_blocks(leader_groups), sets, similarity)
    )
    if (
        unresolved := _find_unresolved_documents(postings, leader_groups, components)
    ).count():
        candidate_groups = _find_candidate_groups(
            _diff_against_leaders(unresolved, sets), components, similarity.percent
        )
        assignments = _assign_candidate_blocks(candidate_groups, block_documents)
        components = connected_components(
            components.union(_links(assignments, sets, similarity))
        )

    fingerprint_components = _with_component(
        sketches.select("fingerprint", "doc_id"), components, "doc_id", "component_id"
    )
    linked = hashed.filter(is_linkable).join(
        fingerprint_components.drop("doc_id"), "fingerprint"
    )
    singletons = with_sql_columns(hashed.filter(~is_linkable), component_id="doc_id")
    return linked.unionByName(singletons).select(
        "doc_id", "text_key", "n_shingles", "component_id"
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Text is
    split on whitespace, with A to Z lower-cased. Rows with null text, no words or a null id are never
    linked and are kept; a null id gives a null component. Rows with the same id share their edges.
    Other columns are ignored. ``block_documents`` only affects how the work is partitioned.
    """
    groups = _assign_components(docs, similarity, block_documents)
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` keeps, with all their columns.

    Rows that share a kept id are deduplicated deterministically. All rows with a null id are kept.
    """
    groups = _assign_components(docs, similarity, BLOCK_DOCUMENTS).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        *to_named_columns(kept="min(component_id) = doc_id", copies="count(*)")
    )
    flagged_ids = checkpoint_and_clean_shuffle(
        id_stats.filter("NOT kept OR copies > 1").select("doc_id", "kept")
    )
    join_key = unique_column_name(docs, "special")
    same_id = col("doc_id") == col(join_key)
    unique_docs = docs.join(
        broadcast_if_small(flagged_ids.select("doc_id").toDF(join_key)), same_id, "anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id").toDF(join_key)
    if duplicate_ids.count() == 0:
        return unique_docs
    duplicates = docs.join(broadcast_if_small(duplicate_ids), same_id, "semi").select(
        struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("row.doc_id").agg(
        *to_named_columns(row="min_by(row, xxhash64(to_json(row)))")
    )
    return unique_docs.union(deduplicated.select("row.*"))
