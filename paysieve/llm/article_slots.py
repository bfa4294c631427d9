"""Identify the article slots in a site's wrapper (its learned template) and extract their text from a page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import xxhash

from paysieve.llm.html_tokens import (
    ARTICLE,
    COMMENTS,
    FURNITURE,
    HEADER,
    HEADINGS,
    MAIN,
    SUSPECT,
    TEXT,
    Token,
)
from paysieve.llm.wrappers import Term
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

# Prose tags hold body text; flow tags also include elements that structure it without starting a separate section.
_PROSE_TAGS = frozenset(
    [TEXT, *HEADINGS, *"blockquote caption dd dt figcaption li p pre td th".split()]
)
_FLOW_TAGS = _PROSE_TAGS - {"td"} | frozenset("dl figure ol ul".split())
_NON_CONTAINER_TAGS = _PROSE_TAGS | frozenset("tbody tfoot thead tr".split())
_CONTAINER_TAGS = frozenset("article div section".split())
_LIKELY_BOILERPLATE_ROLES = (SUSPECT, COMMENTS)
_MIN_CONTENT_RATIO = 0.34
_BOX_WEIGHT, _RECORD_WEIGHT = 0.5, 0.25
_ARTICLE_BONUS, _TITLE_BONUS = 8, 2


class ExtractionGuide(NamedTuple):
    """Extraction hints for the tokens that match a wrapper term, with child guides by key in ``inner``.

    ``weight`` is the mean length of content text, excluding template and link text. Text in nested
    containers is down-weighted, especially in repeated ones such as teasers. ``is_thread`` marks a
    comment thread that follows an article.
    """

    weight: float
    is_template: bool
    is_thread: bool
    inner: dict[str, list]


class TermStats(NamedTuple):
    """A term's weighted, content (``fresh``) and total (``whole``) text lengths across all pages.

    ``fresh_tags`` lists the tags with content. Repeated tags also appear with a plus, so ``p+`` indicates body
    text. The flags describe the term's structure, so its parent can be weighted from child stats alone.
    """

    guide: ExtractionGuide
    weighted: float
    fresh: float
    whole: float
    fresh_tags: set[str]
    is_line: bool
    is_record: bool
    repeats_entries: bool


def _get_tag(term: Term) -> str:
    return re.split("[.>]", term.key)[0]


def _is_text_only(term: Term) -> bool:
    return all(child.key == TEXT for child in term.terms)


def _is_comment_record(term: Term) -> bool:
    """Check whether a term looks like a user comment: an article, or a div that always has a byline and text."""
    required_tags = [_get_tag(child) for child in term.terms if not child.optional]
    has_byline = len(required_tags) > 1 and not set(required_tags) & {
        *HEADINGS[:3],
        "figure",
        "ol",
        "pre",
        "table",
        "ul",
    }
    return _get_tag(term) == "article" or (_get_tag(term) == "div" and has_byline)


def _has_repeated_entries(
    container: Term, stats_by_term: dict[Term, TermStats]
) -> bool:
    """Check whether a container repeats one entry type: comments, or nested/optional items under a fixed heading."""
    entries = [term for term in container.terms if term.repeated]
    if _get_tag(container) not in _CONTAINER_TAGS or len(entries) != 1:
        return False
    first_child = container.terms[0]
    entry = entries[0]
    has_fixed_heading = (
        _get_tag(first_child) in HEADINGS
        and stats_by_term[first_child].guide.is_template
    )
    is_container = (
        _get_tag(entry) in _CONTAINER_TAGS and not stats_by_term[entry].is_line
    )
    return stats_by_term[entry].is_record or (
        has_fixed_heading and (is_container or entry.optional)
    )


def compute_term_stats(term: Term, child_stats: list[TermStats]) -> TermStats:
    """Aggregate child stats into a term's stats. A comment thread must follow a title and all body text."""
    stats_by_term = dict(zip(term.terms, child_stats, strict=True))
    thread_candidates = set()
    for child, stats in reversed(stats_by_term.items()):
        if "h1" not in stats.fresh_tags and stats.repeats_entries:
            thread_candidates.add(child)
        elif _get_tag(child) in _FLOW_TAGS and stats.fresh_tags:
            break
    weighted = content = (term.chars - term.link_chars) * term.novelty
    total = term.chars
    child_guides = {}
    content_tags = set()
    for child, stats in stats_by_term.items():
        is_thread = (
            child in thread_candidates
            and "p+" in content_tags
            and not content_tags.isdisjoint(HEADINGS[:2])
        )
        child_guides[child.key] = stats.guide._replace(is_thread=is_thread)
        if not is_thread:
            is_line = stats.is_line and (child.repeated or child.key.startswith("div>"))
            is_flow = is_line or child.key == "section" or _get_tag(child) in _FLOW_TAGS
            weighted += stats.weighted * (
                1 if is_flow else _RECORD_WEIGHT if child.repeated else _BOX_WEIGHT
            )
            content = content + stats.fresh
            total = total + stats.whole
            content_tags = content_tags | stats.fresh_tags
    guide = ExtractionGuide(
        round(weighted / term.seen, 2),
        content < _MIN_CONTENT_RATIO * total,
        False,
        child_guides,
    )
    if content and not guide.is_template:
        content_tags |= {_get_tag(term), _get_tag(term) + "+" * term.repeated}
    structure_flags = (
        _is_text_only(term),
        _is_comment_record(term),
        _has_repeated_entries(term, stats_by_term),
    )
    return TermStats(guide, weighted, content, total, content_tags, *structure_flags)


def _compute_subtree_stats(term: Term) -> TermStats:
    return compute_term_stats(
        term, [_compute_subtree_stats(child) for child in term.terms]
    )


def build_guide(wrapper: Term) -> ExtractionGuide:
    """Build the extraction guide for a wrapper."""
    return _compute_subtree_stats(wrapper).guide


def _iter_content_texts(token: Token) -> Iterator[str]:
    if token.text:
        yield token.text
    for child in token.children:
        if child.role not in (FURNITURE, *_LIKELY_BOILERPLATE_ROLES) or child.landmarks:
            yield from _iter_content_texts(child)


def hash_page_content(page: Token) -> int:
    """Hash the page's text, excluding boilerplate, so that duplicates of an article get the same hash."""
    return xxhash.xxh32_intdigest(" ".join(_iter_content_texts(page)).encode())


def build_fallback_guide(token: Token) -> ExtractionGuide:
    """Build a guide from the token alone, for content that no wrapper covers."""
    wrapper = Term(token.key)
    wrapper.learn(token, 0)
    return build_guide(wrapper)


def _is_page_container(container: Token, page: Token) -> bool:
    """Check whether suspected boilerplate, such as a form, actually wraps the page's title or main content."""
    if container.landmarks:
        return container.landmarks == page.landmarks or 2 * container.chars > page.chars
    content_chars = sum(
        child.chars for child in container.children if child.role in (None, ARTICLE)
    )
    return (
        container.role == SUSPECT
        and not page.landmarks
        and page.chars < 2 * content_chars < 2 * container.chars
    )


class _TokenMatch:
    """A page token paired with the guide of its matching wrapper term."""

    def __init__(
        self,
        token: Token,
        guide: ExtractionGuide,
        parent: _TokenMatch | None,
        page: Token,
    ):
        self.token = token
        self.guide = guide
        self.parent = parent
        is_likely_boilerplate = (
            token.role in _LIKELY_BOILERPLATE_ROLES or guide.is_thread
        )
        is_pruned = token.role == FURNITURE or (
            is_likely_boilerplate and not _is_page_container(token, page)
        )
        self.is_furniture = is_pruned or token.role == HEADER
        self.children = []
        for child in () if is_pruned else token.children:
            child_guide = guide.inner.get(child.key)
            self.children.append(
                _TokenMatch(
                    child,
                    (
                        ExtractionGuide(*child_guide)
                        if child_guide
                        else build_fallback_guide(child)
                    ),
                    self,
                    page,
                )
            )

    def boxes(self) -> Iterator[_TokenMatch]:
        """Yield candidate article containers in post-order (children first)."""
        for child in self.children:
            if not child.is_furniture and child.token.tag != TEXT:
                yield from child.boxes()
        if self.token.tag not in _FLOW_TAGS:
            yield self

    def lineage(self) -> list[_TokenMatch]:
        return [self, *(self.parent.lineage() if self.parent else ())]

    def merit(self) -> float:
        """Score this candidate by its term's weight minus boilerplate, boosted for article markup and titles."""
        boilerplate = [
            child
            for child in self.children
            if child.is_furniture and not child.guide.is_thread
        ]
        boilerplate_weights = {
            child.token.key: child.guide.weight for child in boilerplate
        }
        weight = max(
            self.guide.weight - _BOX_WEIGHT * sum(boilerplate_weights.values()), 0.01
        )
        if self.token.role == ARTICLE:
            return (
                _ARTICLE_BONUS * weight * (_TITLE_BONUS if self.token.landmarks else 1)
            )
        return weight * (
            _TITLE_BONUS
            if any(child.token.tag == "h1" for child in self.children)
            else 1
        )

    def headings(self, tags: tuple[str, ...]) -> Iterator[_TokenMatch]:
        """Yield the headings in this subtree that match ``tags``, skipping template text and links."""
        if self.token.tag in tags and not self.guide.is_template:
            yield self
        else:
            for child in self.children:
                yield from child.headings(tags)

    def read(self, exempt: list[_TokenMatch]) -> Iterator[str]:
        """Yield this subtree's text, skipping boilerplate and template or link containers not in ``exempt``."""
        token = self.token
        is_site_name = token.tag == "h1" and not self.parent.parent
        is_container = (
            token.tag not in _NON_CONTAINER_TAGS
            or (token.tag == "p" and token.key != "p")
            or is_site_name
        )
        if token.role == HEADER and any(
            match.token.role in (ARTICLE, MAIN) for match in self.lineage()
        ):
            yield from _iter_titles(token)
        elif self in exempt or not (
            self.is_furniture or (is_container and self.guide.is_template)
        ):
            if token.text:
                yield token.text
            for child in self.children:
                yield from child.read(exempt)


def _iter_titles(token: Token) -> Iterator[str]:
    if token.tag in HEADINGS[:2]:
        yield from _iter_content_texts(token)
    else:
        for child in token.children:
            yield from _iter_titles(child)


def _find_preceding_title(body: _TokenMatch) -> list[_TokenMatch]:
    """Find the title that precedes the article body, if any, ignoring the page-level header."""
    if body.token.landmarks or not body.parent:
        return []
    preceding = body.parent.children[: body.parent.children.index(body)]
    if any(child.token.tag in HEADINGS for child in body.children[:1]):
        preceding = [match for match in preceding if match.token.tag == "h1"]
    elif not body.parent.parent:
        preceding = [match for match in preceding if match.token.role != HEADER]
    titles = [title for match in preceding for title in match.headings(("h1",))]
    return titles[-1:] or [
        match
        for match in preceding[-1:]
        if match.token.tag == "h2" and not match.guide.is_template
    ]


def extract_article(page: Token, guide: ExtractionGuide) -> str:
    """Extract text in document order from the highest-scoring container, or from its enclosing article.

    If any sibling articles have a top-level heading, only those are included. A title that precedes
    the selected region is prepended.
    """
    best_match = max(
        _TokenMatch(page, guide, None, page).boxes(), key=_TokenMatch.merit
    )
    path_to_root = best_match.lineage()
    region = next(
        (match for match in path_to_root if match.token.tag == "article"), best_match
    )
    siblings = region.parent.children if region.parent else [region]
    parts = [match for match in siblings if match.token.key == region.token.key]
    if region.token.tag == "article":
        parts = [match for match in parts if match.token.landmarks] or parts
    return " ".join(
        text
        for part in _find_preceding_title(parts[0]) + parts
        for text in part.read(path_to_root)
    )
