"""Extract the main text of web pages using a wrapper inferred for each host from all of its pages.

Each task aligns the pages in its partition and emits one row per term, keyed by host and path. These
rows are merged in two stages, and each page then looks up its own terms. No term is ever dropped, and
no row holds a host's entire wrapper.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from paysieve.llm.article_slots import (
    ExtractionGuide,
    build_fallback_guide,
    extract_article,
    hash_page_content,
    compute_term_stats,
)
from paysieve.llm.frames import map_rows, checkpoint_and_clean_shuffle
from paysieve.llm.html_tokens import Token, Tokenizer
from paysieve.llm.wrappers import Term, child_path, merge_terms
from paysieve.operators.keyed import salted_join
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

MAX_BROADCAST_BYTES = 32 << 20

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_TASKS_PER_MERGE = 256
_TAGS_PER_FLUSH = 200_000
_WIDTH_PER_FLUSH = 256
_TERM_SCHEMA = "host string, path string, term string"
_TEXT_SCHEMA = "page_id bigint, url string, text string"
_GUIDE_COLUMNS = ("term_id", "weight", "is_template", "is_thread")
_GUIDE_BYTES = 18


def _with_host(pages: DataFrame) -> DataFrame:
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    html = coalesce("html", lit("")).cast("binary")
    return pages.select(
        col("page_id").cast("bigint"), "url", html.alias("html"), host.alias("host")
    )


def _term_id(host: str, path: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{host}/{path}".encode()) - (1 << 63)


def _infer_partition_terms(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Infer a wrapper per host from one partition's pages and yield its terms.

    Terms are flushed whenever the tag count reaches its limit or a wrapper gets too wide to align quickly.
    """
    tokenizer = Tokenizer()
    wrappers = defaultdict(Term)
    tag_count = 0

    def flush(*hosts: str) -> Iterator[tuple]:
        for host in hosts:
            for path, term in wrappers.pop(host).split():
                yield host, path, json.dumps(term.to_data())

    for host, html in pages:
        page = tokenizer.parse(html.decode(errors="replace"))
        wrappers[host].learn(page, hash_page_content(page))
        tag_count += 1 + html.count(b"<")
        if wrappers[host].seen % 64 == 0 and any(
            len(term.terms) > _WIDTH_PER_FLUSH for term in wrappers[host].walk()
        ):
            yield from flush(host)
        if tag_count >= _TAGS_PER_FLUSH:
            yield from flush(*wrappers)
            tag_count = 0
    yield from flush(*wrappers)


def _merge_adjacent_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge the terms of consecutive rows that match on all other columns, the first two being host and path."""
    for (host, path, *_), group in groupby(rows, key=lambda row: row[:-1]):
        yield host, path, json.dumps(
            merge_terms(Term.from_data(json.loads(row[-1])) for row in group).to_data()
        )


def _compute_term_weights(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Compute weights for terms sorted children first. Each term is buffered only until its parent arrives."""
    pending = {}
    for host, path, term_json in rows:
        term = Term.from_data(json.loads(term_json))
        subpaths = [child_path(path, child.key) for child in term.terms]
        children = [pending.pop(subpath) for subpath in subpaths]
        stats = compute_term_stats(term, [stats for stats, *_ in children])
        for subpath, (_, *metadata), guide in zip(
            subpaths, children, stats.guide.inner.values()
        ):
            yield host, subpath, *metadata, _term_id(host, subpath), *guide[:-1]
        stats.guide.inner.clear()
        if path:
            pending[path] = stats, term.seen, term.expression()
        else:
            yield host, path, term.seen, term.expression(), _term_id(
                host, path
            ), *stats.guide[:-1]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer each host's wrapper and return one row per term, keyed by ``host`` and ``path``.

    Each row has the term's occurrence count (``seen``), its ``expression`` down to its direct children,
    and the guide columns needed for extraction. The empty path is the page root. Pages whose url is null
    or has no host are excluded.
    """

    def merge_by_key(terms: DataFrame, *key_cols: str) -> DataFrame:
        sorted_terms = (
            terms.select(*key_cols, "term")
            .repartition(*key_cols)
            .sortWithinPartitions(*key_cols, "term")
        )
        return map_rows(sorted_terms, _merge_adjacent_terms, _TERM_SCHEMA)

    partial_terms = map_rows(
        _with_host(pages).filter("host != ''").select("host", "html"),
        _infer_partition_terms,
        _TERM_SCHEMA,
    )
    partial_terms = partial_terms.withColumn(
        "team", expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    )
    terms = merge_by_key(
        merge_by_key(partial_terms, "host", "path", "team"), "host", "path"
    )
    children_first = terms.repartition("host").sortWithinPartitions(
        "host", desc("path")
    )
    metadata_schema = "host string, path string, seen bigint, expression string"
    guide_schema = (
        "term_id bigint, weight double, is_template boolean, is_thread boolean"
    )
    return checkpoint_and_clean_shuffle(
        map_rows(
            children_first, _compute_term_weights, f"{metadata_schema}, {guide_schema}"
        )
    )


def _get_page_terms(host: str, page: Token) -> dict[int, tuple[int | None, str]]:
    """Map each of a page's term ids to its parent id and its own key, in breadth-first order."""
    ids_by_path = {"": _term_id(host, "")}
    terms = {ids_by_path[""]: (None, "")}
    queue = [("", page)]
    for path, token in queue:
        for child in token.children:
            subpath = child_path(path, child.key)
            if subpath not in ids_by_path:
                ids_by_path[subpath] = _term_id(host, subpath)
                terms[ids_by_path[subpath]] = ids_by_path[path], child.key
            if child.children:
                queue.append((subpath, child))
    return terms


def _extract_page_text(
    page: Token, terms: dict[int, tuple], guide_rows: Iterator[tuple]
) -> str:
    """Extract a page's text using the ``guide_rows`` for its terms, or a fallback guide if the root has none."""
    guides = {term_id: ExtractionGuide(*values, {}) for term_id, *values in guide_rows}
    for term_id, (parent_id, key) in terms.items():
        if term_id in guides and parent_id in guides:
            guides[parent_id].inner[key] = guides[term_id]
    return extract_article(
        page, guides.get(next(iter(terms))) or build_fallback_guide(page)
    )


def _extract_with_broadcast(pages: DataFrame, guides: DataFrame) -> DataFrame:
    table = guides.toArrow().sort_by("term_id")
    broadcast_guides = pages.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = Tokenizer()
        columns = broadcast_guides.value
        for page_id, url, html, host in rows:
            page = tokenizer.parse(html.decode(errors="replace"))
            terms = _get_page_terms(host, page)
            low, high = (
                np.searchsorted(columns[0], list(terms), side)
                for side in ("left", "right")
            )
            yield page_id, url, _extract_page_text(
                page,
                terms,
                zip(*(column[low[low < high]].tolist() for column in columns)),
            )

    return map_rows(pages, extract_partition, _TEXT_SCHEMA)


def _extract_with_join(pages: DataFrame, guides: DataFrame) -> DataFrame:
    def list_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = Tokenizer()
        for page_key, host, html in rows:
            for term_id in _get_page_terms(
                host, tokenizer.parse(html.decode(errors="replace"))
            ):
                yield page_key, term_id

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = Tokenizer()
        for page_id, url, html, host, guide_rows in rows:
            page = tokenizer.parse(html.decode(errors="replace"))
            yield page_id, url, _extract_page_text(
                page,
                _get_page_terms(host, page),
                (tuple(row.values()) for row in guide_rows or ()),
            )

    # Key collisions are harmless: pages that share a key receive each other's terms and ignore the extras.
    keyed_pages = pages.withColumn("page_key", xxhash64("page_id", "url", "html"))
    pages_with_host = keyed_pages.filter("host != ''").select(
        "page_key", "host", "html"
    )
    page_terms = map_rows(
        pages_with_host, list_terms, "page_key bigint, term_id bigint"
    )
    matched_terms = salted_join(
        checkpoint_and_clean_shuffle(page_terms),
        guides,
        ["term_id"],
        spread_by="page_key",
    )
    page_guides = checkpoint_and_clean_shuffle(
        matched_terms.groupBy("page_key").agg(
            collect_set(struct(*_GUIDE_COLUMNS)).alias("known")
        )
    )
    return map_rows(
        keyed_pages.join(page_guides.hint("merge"), "page_key", "left").drop(
            "page_key"
        ),
        extract_partition,
        _TEXT_SCHEMA,
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, whitespace is collapsed and blocks are joined with a single space.
    Null pages, empty pages and pages with no article produce empty text. Any page or section not covered
    by a wrapper is evaluated on its own. Duplicate rows are preserved, ids are passed through, and other
    columns are ignored. ``wrappers`` may come from an earlier crawl; by default they are inferred from ``pages``.
    Above ``max_broadcast_bytes`` they are joined to the pages instead of broadcast, with the same result.
    """
    guides = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        *_GUIDE_COLUMNS
    )
    extract = (
        _extract_with_broadcast
        if guides.count() * _GUIDE_BYTES <= max_broadcast_bytes
        else _extract_with_join
    )
    return extract(_with_host(pages), guides)
