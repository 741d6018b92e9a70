"""Union-free regular expressions over a page's tags and text nodes, inferred by alignment.

An expression is a sequence of terms, each of which may be optional or repeated; there is no alternation. Aligning
two expressions produces one that matches the pages of both. Differing text nodes become a slot, a term present on
only one side becomes optional, and consecutive repeats become a repeated group. Based on Crescenzi, Mecca and
Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001).
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from heapq import merge
from html import escape
from operator import attrgetter

TEXT, LINKS, GROUP = "#text", "#links", "#group"
# Layout elements. Two of them can share a label while having unrelated content.
CONTAINER_TAGS = frozenset("center div section table td tr".split())

_MAX_GROUP_TERMS = 4
_MAX_TEXT_HASHES = 16


@dataclass(slots=True)
class Term:
    """An expression node: a text node, a group of terms, or an element (start tag, child terms and end tag).

    ``seen`` counts occurrences across the aligned pages. A text node also tracks the total ``chars`` and
    ``link_chars`` of those occurrences, their smallest 32-bit ``hashes``, and the indices of its ``blocks`` in the
    page being extracted. ``facts`` caches values derived from a finalized term; a copy starts without this cache.
    """

    label: str
    children: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    hashes: tuple[int, ...] = ()
    blocks: tuple[int, ...] = ()
    facts: dict | None = field(default=None, init=False, repr=False, compare=False)

    @property
    def tag(self) -> str:
        """The first word of the label. The remaining words are an element's id, classes and role."""
        return self.label.partition(" ")[0]

    @property
    def is_slot(self) -> bool:
        """Whether this is a text node, including one that is mostly links."""
        return self.label in (TEXT, LINKS)

    @property
    def key(self) -> str:
        """The alignment key: terms with equal keys can be aligned. Containers must match up to their first text node."""
        if self.label == GROUP:
            return f"({' '.join(child.key for child in self.children)})"
        key = self.label
        children = self.children if self.tag in CONTAINER_TAGS else ()
        while children:
            key = key if children[0].label == GROUP else f"{key}>{children[0].label}"
            children = children[0].children
        return key

    @property
    def distinct_texts(self) -> float:
        """The number of distinct texts in a slot: exact for small counts, otherwise a k-minimum values estimate."""
        if len(self.hashes) < _MAX_TEXT_HASHES:
            return len(self.hashes)
        return min(self.seen, (_MAX_TEXT_HASHES - 1) * 2**32 / self.hashes[-1])

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all of its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def expression(self, constants: bool = True) -> str:
        """Render the term in regular expression notation, e.g. ``<ul>(<li>#text</>)+</>``."""
        inner = "".join([child.expression(constants) for child in self.children])
        if self.is_slot:
            inner = (
                "#constant" if constants and self.distinct_texts == 1 else self.label
            )
        elif self.label != GROUP:
            inner = f"<{escape(self.label)}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner

    def to_json(self) -> str:
        """Serialize the term for ``from_json``, omitting its ``blocks``."""

        def serialize(term: Term) -> list:
            stats = [term.seen, term.chars, term.link_chars, term.hashes]
            return [
                term.label,
                [serialize(child) for child in term.children],
                term.optional,
                term.repeated,
                *stats,
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialize a term written by ``to_json``."""

        def deserialize(label: str, children: list, *rest) -> Term:
            return cls(
                label,
                tuple(deserialize(*child) for child in children),
                *rest[:-1],
                tuple(rest[-1]),
            )

        return deserialize(*json.loads(text))


def align(left: Term, right: Term) -> Term:
    """Merge two terms with the same key into one that matches everything either of them matches."""
    return Term(
        left.label,
        _align_sequences(left.children, right.children) if not left.is_slot else (),
        left.optional or right.optional,
        left.repeated or right.repeated,
        left.seen + right.seen,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        tuple(sorted({*left.hashes, *right.hashes})[:_MAX_TEXT_HASHES]),
        left.blocks + right.blocks,
    )


def fold_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse each run of matching terms, then of matching pairs, triples and so on, into one repeated term."""
    width = 1
    while width <= _MAX_GROUP_TERMS and 2 * width <= len(terms):
        keys, folded, start = [term.key for term in terms], [], 0
        while start < len(terms):
            end = start + width
            while keys[end : end + width] == keys[start : start + width]:
                end += width
            if end == start + width:
                folded.append(terms[start])
                start += 1
            else:
                folded.append(
                    _align_all(
                        [
                            _make_group(terms[i : i + width])
                            for i in range(start, end, width)
                        ]
                    )
                )
                folded[-1].repeated = True
                start = end
        terms, width = folded, width + 1
    return tuple(terms)


def _make_group(terms: list[Term] | tuple[Term, ...]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(GROUP, tuple(terms), seen=min(term.seen for term in terms))
    )


def _align_all(terms: list[Term]) -> Term:
    """Align terms by divide and conquer, to avoid repeatedly copying the block indices of a long run."""
    middle = len(terms) // 2
    return (
        align(_align_all(terms[:middle]), _align_all(terms[middle:]))
        if middle
        else terms[0]
    )


def _align_sequences(
    left: tuple[Term, ...], right: tuple[Term, ...]
) -> tuple[Term, ...]:
    if [term.key for term in left] == [term.key for term in right]:
        return tuple(map(align, left, right))
    left, right = _group_matching_runs(right, left), _group_matching_runs(left, right)
    matcher = SequenceMatcher(
        None, [term.key for term in left], [term.key for term in right], autojunk=False
    )
    aligned: list[Term] = []
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_terms = left[left_start:left_end]
        right_terms = right[right_start:right_end]
        if opcode == "equal":
            aligned += map(align, left_terms, right_terms)
        else:
            # Merge by key: aligning wrappers that list the same alternatives in opposite orders would duplicate some.
            unmatched = merge(left_terms, right_terms, key=attrgetter("key"))
            aligned += (
                term if term.optional else replace(term, optional=True)
                for term in unmatched
            )
    return tuple(aligned)


def _group_matching_runs(
    other: tuple[Term, ...], terms: tuple[Term, ...]
) -> tuple[Term, ...]:
    """Group each run in ``terms`` that matches one repetition of a repeated group in ``other``."""
    for pattern in dict.fromkeys(
        tuple(child.key for child in term.children)
        for term in other
        if term.label == GROUP
    ):
        keys = tuple(term.key for term in terms)
        grouped = []
        start = 0
        while start < len(terms):
            width = len(pattern) if keys[start : start + len(pattern)] == pattern else 1
            grouped.append(_make_group(terms[start : start + width]))
            start += width
        terms = tuple(grouped)
    return terms
