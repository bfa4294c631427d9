"""Tokenize HTML into balanced block tags and text nodes, repairing malformed markup as a browser would.

Inline tags are merged into the surrounding text, and scripts, styles and comments are dropped. Each tag
has a key, used to align pages from the same site, and a role inferred from its markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

TEXT = "#text"
# Roles: boilerplate; likely boilerplate; user comments; a header, which may contain the title; the article;
# the main content area.
FURNITURE = "furniture"
SUSPECT = "suspect"
COMMENTS = "comments"
HEADER = "header"
ARTICLE = "article"
MAIN = "main"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# HTML element categories.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span
    strike strong sub sup time tt u var""".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param picture source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
_LAYOUT_TAGS = frozenset("div table td tr".split())
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "option": {"option"},
}
# ARIA roles, and keywords in class names and ids, that identify boilerplate around an article.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_COMMENT_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies)( \(\d+\))?:?|\d+ responses?", re.IGNORECASE
)
_HEADER_WORDS = frozenset("header masthead".split())
# These names describe an element's topic or surroundings (e.g. "has-sidebar"), not its own role.
_DESCRIPTIVE_NAME = re.compile(r"\b(tag|category|has|with|no)-\S*")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_MAX_DEPTH = 100
_MAX_ORDINAL = 8
_MAX_CACHED_TAGS = 10_000


class Token:
    """A text node, or an element with its child tokens.

    ``chars`` is the subtree's total text length, and ``landmarks`` counts its ``h1`` headings and main content areas.
    """

    def __init__(
        self,
        tag: str,
        key: str,
        role: str | None = None,
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.key = key
        self.role = role
        self.text = text
        self.link_chars = link_chars
        self.children: list[Token] = []
        self.chars = len(text)
        self.landmarks = int(tag == "h1" or role == MAIN)


def _classify_tag(tag: str, raw_attrs: str) -> tuple[str, str | None]:
    """Return a tag's key and role. The key omits digits in the class or id, since they vary between pages."""
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    words = {
        word.lower()
        for word in re.findall(
            r"[A-Z]?[a-z0-9]+|[A-Z]+", _DESCRIPTIVE_NAME.sub("", names)
        )
    }
    role = attributes.get("role")
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )
    key = ".".join([tag, *re.sub(r"\d+", "", names).split()[:1]])
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return key, FURNITURE
    if tag == "header" or (words & _HEADER_WORDS and tag not in HEADINGS):
        return key, HEADER
    if words & _COMMENT_WORDS and tag not in _INLINE_TAGS:
        return key, COMMENTS
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return key, SUSPECT
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return key, ARTICLE
    return key, MAIN if "main" in (tag, role) else None


def _is_comments_heading(first_child: Token) -> bool:
    """Return whether a container's first child is a heading such as "3 comments"."""
    return first_child.tag in HEADINGS[1:] and any(
        _COMMENT_HEADING.fullmatch(token.text) for token in first_child.children
    )


def _unescape(text: str) -> str:
    """Decode character references, capped at eight digits (already beyond Unicode) to avoid Python's int parsing limit."""
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


class Tokenizer:
    """Parses HTML pages into token trees, caching tag classifications across pages."""

    def __init__(self):
        self._known: dict[tuple[str, str], tuple[str, str | None]] = {}

    def parse(self, page: str) -> Token:
        """Parse a page and return its root token. Nesting beyond ``_MAX_DEPTH`` is flattened without losing text."""
        self._open, self._pieces, self._link_chars = [Token("", "")], [], 0
        pos, in_link = 0, False
        while True:
            match = _MARKUP.search(page, pos)
            if fragment := page[pos : match.start() if match else None]:
                self._pieces.append(_unescape(fragment))
                self._link_chars += len(self._pieces[-1]) if in_link else 0
            if not match:
                break
            pos, (is_end, tag, raw_attrs) = match.end(), match.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            elif tag in _RAW_TEXT_TAGS and not is_end:
                end_match = re.compile(
                    rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE
                ).search(page, pos)
                pos = end_match.end() if end_match else len(page)
            elif is_end:
                in_link = in_link and tag != "a" and tag in _INLINE_TAGS
                self._end(tag)
            else:
                in_link = in_link or (tag == "a" and "href" in raw_attrs.lower())
                self._start(tag, raw_attrs)
        self._flush()
        while len(self._open) > 1:
            self._close()
        return self._close()

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].children.append(
                    Token(TEXT, TEXT, None, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _INLINE_TAGS and tag != "span":
            return
        if (tag, raw_attrs) not in self._known:
            if len(self._known) >= _MAX_CACHED_TAGS:
                self._known.clear()
            self._known[tag, raw_attrs] = _classify_tag(tag, raw_attrs)
        key, role = self._known[tag, raw_attrs]
        # Track a span only if it may be boilerplate, or is nested in such a span and needed to balance end tags.
        if (
            tag == "span"
            and role not in (FURNITURE, SUSPECT)
            and self._open[-1].tag != "span"
        ):
            return
        self._flush()
        is_block = tag not in ("span", "button", "label", "svg")
        while tag in _CLOSED_BY.get(self._open[-1].tag, ()) or (
            is_block and self._open[-1].tag in ("p", "span")
        ):
            self._close()
        if (
            len(self._open) < _MAX_DEPTH
            and not raw_attrs.endswith(('"/', " /"))
            and raw_attrs != "/"
        ):
            self._open[-1].children.append(token := Token(tag, key, role))
            self._open.append(token)

    def _end(self, tag: str) -> None:
        if tag in _INLINE_TAGS and self._open[-1].tag != tag:
            return
        self._flush()
        if any(token.tag == tag for token in reversed(self._open)):
            while self._close().tag != tag:
                pass

    def _close(self) -> Token:
        """Close the innermost tag. Layout tags with no class or id are keyed by their first child and ordinal."""
        token, key_counts = self._open.pop(), None
        for child in token.children:
            token.chars += child.chars
            token.landmarks += child.landmarks
            if child.key in _LAYOUT_TAGS and child.children:
                key_counts = key_counts or Counter()
                key = f"{child.tag}>{child.children[0].tag}"
                key_counts[key] += 1
                child.key = f"{key}:{min(key_counts[key], _MAX_ORDINAL)}"
        if (
            token.tag in ("div", "section")
            and token.children
            and _is_comments_heading(token.children[0])
        ):
            token.role = token.role or COMMENTS
        return token
