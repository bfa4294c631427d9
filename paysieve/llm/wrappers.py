"""Site wrappers: union-free regular expressions inferred from pages, based on RoadRunner (Crescenzi et al., 2001).

A wrapper is initialized from one page's token stream and aligned with each subsequent page. A token
present on only one side becomes optional. A token that matches an earlier term closes a repeated
group. Text positions become slots, which track how much their text varies. Two wrappers can be merged
with the same alignment, so a site's pages can be partitioned across any number of tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from copy import copy

import xxhash

from paysieve.llm.html_tokens import TEXT, Token
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

_SKETCH_SIZE = 64
_HASH_RANGE = 1 << 32


def _update_sketch(sketch: list[int], hash_value: int) -> None:
    """Add a hash to a k-minimum-values (KMV) sketch, used to estimate the distinct count."""
    index = bisect_left(sketch, hash_value)
    if index < _SKETCH_SIZE and sketch[index : index + 1] != [hash_value]:
        sketch.insert(index, hash_value)
        del sketch[_SKETCH_SIZE:]


def _estimate_distinct_count(sketch: list[int]) -> float:
    return (
        len(sketch)
        if len(sketch) < _SKETCH_SIZE
        else (_SKETCH_SIZE - 1) * _HASH_RANGE / sketch[-1]
    )


def child_path(parent_path: str, key: str) -> str:
    """Return the path of a child term. Keys contain no spaces, so sorting by path keeps each subtree contiguous."""
    return f"{parent_path}{key} "


class Term:
    """A wrapper node: either a text slot or a tag containing a sequence of child terms with unique keys.

    A ``repeated`` term starts a repeated group, or continues the previous sibling's group if it is ``joined``.
    """

    _FIELDS = (
        "key",
        "optional",
        "repeated",
        "joined",
        "seen",
        "chars",
        "link_chars",
        "texts",
        "uses",
    )

    def __init__(self, key: str = "", optional: bool = False):
        self.key = key
        self.optional = optional
        self.repeated = False
        self.joined = False
        self.seen = self.chars = self.link_chars = 0
        self.texts: list[int] = []
        self.uses: list[int] = []
        self.terms: list[Term] = []

    def _group_around(self, first: int, last: int) -> tuple[int, int]:
        while self.terms[first].joined:
            first -= 1
        while last + 1 < len(self.terms) and self.terms[last + 1].joined:
            last += 1
        return first, last

    def _repeat(self, first: int, last: int) -> None:
        """Mark terms ``first`` through ``last`` as a repeated group, merging any overlapping groups."""
        start, end = self._group_around(first, last)
        group = self.terms[start : end + 1]
        extends_existing_group = any(term.repeated for term in group) and not all(
            term.joined for term in group[1:]
        )
        for index, term in enumerate(group, start):
            term.optional |= extends_existing_group or not first <= index <= last
            term.repeated, term.joined = True, index > start

    def _align(self, input_keys: Iterable[str]) -> Iterator[Term]:
        """Generalize the child sequence to accept ``input_keys``, yielding the matching term for each key."""
        keys = [term.key for term in self.terms]
        cursor = -1
        known_keys = set(keys)
        for key in input_keys:
            if key not in known_keys:
                known_keys.add(key)
                # Insert the new term after the current group; it joins the group only if the input loops back to it.
                insert_index = (
                    self._group_around(cursor, cursor)[1] + 1 if cursor >= 0 else 0
                )
                keys.insert(insert_index, key)
                self.terms.insert(insert_index, Term(key, optional=self.seen > 0))
            index = (
                cursor + 1
                if keys[cursor + 1 : cursor + 2] == [key]
                else keys.index(key)
            )
            if index <= cursor:
                self._repeat(index, cursor)
            for skipped in self.terms[cursor + 1 : index]:
                skipped.optional = True
            cursor = index
            yield self.terms[index]
        for skipped in self.terms[cursor + 1 :]:
            skipped.optional = True

    def learn(self, token: Token, content_hash: int) -> None:
        """Update the wrapper from a page. ``content_hash`` keeps duplicate content from counting as boilerplate."""
        if token.tag == TEXT:
            text_hash = xxhash.xxh32_intdigest(token.text.encode())
            self.chars += token.chars
            self.link_chars += token.link_chars
            _update_sketch(self.texts, text_hash)
            _update_sketch(
                self.uses,
                xxhash.xxh32_intdigest(text_hash.to_bytes(4, "little"), content_hash),
            )
        else:
            for term, child in zip(
                list(self._align(child.key for child in token.children)), token.children
            ):
                term.learn(child, content_hash)
        self.seen += 1

    def merge(self, other: Term) -> None:
        """Merge another wrapper into this one in place, so it accepts any page that either accepts."""
        aligned_terms = list(self._align(term.key for term in other.terms))
        index_by_term = {term: index for index, term in enumerate(self.terms)}
        for index, (child, other_child) in enumerate(zip(aligned_terms, other.terms)):
            child.optional |= other_child.optional
            child.merge(other_child)
            if other_child.repeated and not other_child.joined:
                group_indices = [
                    index_by_term[term]
                    for term in aligned_terms[
                        index : other._group_around(index, index)[1] + 1
                    ]
                ]
                self._repeat(min(group_indices), max(group_indices))
        self.seen += other.seen
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.texts = sorted({*self.texts, *other.texts})[:_SKETCH_SIZE]
        self.uses = sorted({*self.uses, *other.uses})[:_SKETCH_SIZE]

    def walk(self) -> Iterator[Term]:
        """Iterate over this term and its descendants in breadth-first order."""
        queue = [self]
        for term in queue:
            queue.extend(term.terms)
        return iter(queue)

    def split(self) -> Iterator[tuple[str, Term]]:
        """Yield each term's path and a shallow copy whose children keep only their keys and structural flags."""
        stack = [("", self)]
        while stack:
            path, term = stack.pop()
            stack.extend((child_path(path, child.key), child) for child in term.terms)
            shallow_copy = copy(term)
            shallow_copy.terms = [
                Term(child.key, child.optional) for child in term.terms
            ]
            for stub, child in zip(shallow_copy.terms, term.terms):
                stub.repeated, stub.joined = child.repeated, child.joined
            yield path, shallow_copy

    @property
    def novelty(self) -> float:
        """A slot's distinct texts per distinct (text, content hash) pair: near 1 for content, near 0 for boilerplate."""
        return min(
            1.0,
            _estimate_distinct_count(self.texts)
            / max(_estimate_distinct_count(self.uses), 1),
        )

    def expression(self) -> str:
        """Render the wrapper as a human-readable regular expression over tokens."""
        pattern = ""
        for index, term in enumerate(self.terms):
            first, last = self._group_around(index, index)
            pattern += "(" * (term.repeated and index == first)
            pattern += f"({term.expression()})?" if term.optional else term.expression()
            pattern += ")+" * (term.repeated and index == last)
        return (
            TEXT
            if self.key == TEXT
            else f"<{self.key}>{pattern}</>" if self.key else pattern
        )

    def to_data(self) -> list:
        """Serialize the wrapper to JSON-compatible nested lists."""
        return [
            *(getattr(self, field) for field in self._FIELDS),
            [term.to_data() for term in self.terms],
        ]

    @classmethod
    def from_data(cls, data: list) -> Term:
        """Deserialize a wrapper from the output of ``to_data``."""
        term = cls()
        vars(term).update(
            zip(cls._FIELDS, data),
            terms=[cls.from_data(child_data) for child_data in data[-1]],
        )
        return term


def merge_terms(terms: Iterable[Term]) -> Term:
    """Merge one or more terms by balanced pairwise reduction, to avoid realigning a large term with each small one."""
    stack: list[Term] = []
    for count, term in enumerate(terms, 1):
        stack.append(term)
        while len(stack) > count.bit_count():
            stack[-2].merge(stack.pop())
    while len(stack) > 1:
        stack[-2].merge(stack.pop())
    return stack[0]
