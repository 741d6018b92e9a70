"""Identify which slots of a wrapper contain the article.

For each slot, the wrapper records the amount of text across a host's pages, how much of it was link text, and how
often it changed. The article is the element where variable prose is concentrated. Within it, constant template text,
link lists, containers around the body text, and elements marked up as boilerplate are excluded.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import wraps
from itertools import chain, pairwise
from typing import TypeVar

from assayhouse.llm.html.markup import HEADINGS, UNWANTED_WORDS, name_words
from assayhouse.llm.html.wrappers import CONTAINER_TAGS, GROUP, LINKS, Term

# Tags, and keywords in ids, classes and roles, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = UNWANTED_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related
    replies reply share sidebar signup social subscribe toolbar widget""".split()
)
# Keywords that indicate the article, and the container that wraps it together with a sidebar.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTAINER_WORDS = frozenset("content layout main page".split())
# Tags used for body text rather than page layout.
_PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

_MIN_TEMPLATE_PAGES = 5
_TEMPLATE_SHARE = 0.9
_LINK_SHARE = 0.6
_STOCK_TEXT_VARIETY = 0.3
_SENTENCE_CHARS = 80

_Fact = TypeVar("_Fact")


def find_article_blocks(wrapper: Term) -> list[int]:
    """Return the sorted indices of the article's text blocks in the page aligned with the wrapper."""
    titles, article = _find_article(wrapper)
    slots = [slot for term in titles + _body_parts(article) for slot in _slots(term)]
    # If no text varies, the pages are duplicates and template text cannot be distinguished from content.
    if any(slot.distinct_texts > 1 for slot in slots):
        slots = [
            slot
            for slot in slots
            if _has_variable_text(slot) or slot.seen < _TEMPLATE_SHARE * article.seen
        ]
    return sorted(block for slot in slots for block in slot.blocks)


def _memoize_per_term(compute: Callable[[Term], _Fact]) -> Callable[[Term], _Fact]:
    """Cache results per term. Wrapper terms absent from a page are shared across pages and need no recomputation."""

    @wraps(compute)
    def memoized(term: Term) -> _Fact:
        if term.facts is None:
            term.facts = {}
        if compute not in term.facts:
            term.facts[compute] = compute(term)
        return term.facts[compute]

    return memoized


def _find_article(element: Term) -> tuple[list[Term], Term]:
    """Descend from the page root as long as a single layout child is, or contains, the article.

    Returns the title, if it directly precedes an element that has none of its own, and the article element.
    """
    titles = []
    while element.tag != "article":
        children = _content_children_in_page(element)
        candidates = [
            child
            for child in children
            if not child.is_slot and child.tag not in _PROSE_TAGS
        ]
        semantic_candidates = [
            child for child in candidates if _declares_article(child)
        ]
        if not semantic_candidates and (
            not candidates
            or any(
                child.tag == "h1" and _has_variable_text(child) for child in children
            )
        ):
            break
        best = max(
            semantic_candidates or candidates,
            key=lambda child: _prose_weight(child, element),
        )
        direct_prose_chars = sum(map(_count_prose_chars, children)) - sum(
            map(_count_prose_chars, candidates)
        )
        prev_siblings = [
            child for child, next_child in pairwise(children) if next_child is best
        ]
        has_heading = any(
            sibling.tag in HEADINGS and _has_variable_text(sibling)
            for sibling in prev_siblings
        )
        if not semantic_candidates and (
            best.repeated
            or has_heading
            or _count_prose_chars(best) <= direct_prose_chars
        ):
            break
        for heading in filter(None, map(_opening_heading, prev_siblings)):
            if heading.tag == "h1" and _has_variable_text(heading):
                titles = [heading]
        element = best
    return (
        []
        if titles and (_opening_heading(element) or _contains_tag(element, "h1"))
        else titles
    ), element


def _body_parts(article: Term) -> list[Term]:
    """Return the article's content children, trimming asides at both ends and dropping low-cardinality boilerplate."""
    if not (children := _content_children_in_page(article)):
        return []
    main_child = max(children, key=lambda child: _prose_weight(child, article))

    def is_secondary_container(child: Term) -> bool:
        return (
            child.key != main_child.key
            and child.tag in ("div", "section")
            and not _contains_tag(child, "h1")
        )

    def is_aside(child: Term) -> bool:
        return is_secondary_container(child) and (
            _contains_records(child)
            or article.tag != "article"
            and child.label != "section"
        )

    def is_low_cardinality(child: Term) -> bool:
        return (
            is_secondary_container(child) or child.label != child.tag
        ) and _distinct_text_ratio(child) < _STOCK_TEXT_VARIETY * _distinct_text_ratio(
            main_child
        )

    body_indices = [
        index for index, child in enumerate(children) if not is_aside(child)
    ]
    return [
        child
        for child in children[body_indices[0] : body_indices[-1] + 1]
        if not is_low_cardinality(child)
    ]


@_memoize_per_term
def _content_children(element: Term) -> tuple[Term, ...]:
    """Return the direct child slots and elements, excluding boilerplate and link lists."""
    children = []
    for child in element.children:
        if child.label == GROUP:
            children += [
                replace(member, repeated=True) for member in _content_children(child)
            ]
        elif child.is_slot or not (
            _is_boilerplate(child, element) or _is_link_list(child)
        ):
            children.append(child)
    return tuple(children)


def _content_children_in_page(element: Term) -> list[Term]:
    return [child for child in _content_children(element) if _is_in_page(child)]


@_memoize_per_term
def _is_in_page(term: Term) -> bool:
    return any(slot.blocks for slot in _slots(term))


def _slots(term: Term) -> tuple[Term, ...]:
    return (term,) if term.is_slot else _inner_slots(term)


@_memoize_per_term
def _inner_slots(element: Term) -> tuple[Term, ...]:
    return tuple(chain.from_iterable(map(_slots, _content_children(element))))


@_memoize_per_term
def _tags(term: Term) -> tuple[str, ...]:
    return tuple({term.tag}.union(*map(_tags, term.children)))


def _contains_tag(element: Term, *tags: str) -> bool:
    return any(tag in _tags(element) for tag in tags)


def _has_variable_text(term: Term) -> bool:
    return any(
        slot.distinct_texts > 1 or slot.seen <= _MIN_TEMPLATE_PAGES
        for slot in _slots(term)
    )


def _distinct_text_ratio(term: Term) -> float:
    """Return the highest ratio of distinct texts to occurrences among the term's slots.

    The current page may have been counted twice: once during learning and once during extraction.
    """
    return max(
        slot.distinct_texts / max(slot.distinct_texts, slot.seen - 1)
        for slot in _slots(term)
    )


@_memoize_per_term
def _count_prose_chars(term: Term) -> int:
    """Count the non-link characters in slots that are not known to be constant."""
    return sum(
        slot.chars - slot.link_chars
        for slot in _slots(term)
        if _has_variable_text(slot)
    )


def _is_record(term: Term) -> bool:
    """Return whether the term is a repeated element with nested structure, such as a user comment."""
    return (
        term.repeated
        and term.tag in ("article", "div", "li")
        and not all(child.is_slot for child in term.children)
    )


@_memoize_per_term
def _contains_records(element: Term) -> bool:
    return _is_record(element) or any(map(_contains_records, element.children))


def _prose_weight(child: Term, parent: Term) -> float:
    """Return the child's prose length per occurrence of its parent. A list of records counts as a single record."""
    if child.is_slot:
        return _count_prose_chars(child) / parent.seen
    repeats = (
        1
        if _is_record(child) or not child.repeated
        else max(1, child.seen / parent.seen)
    )
    return repeats * _inner_prose_weight(child)


@_memoize_per_term
def _inner_prose_weight(element: Term) -> float:
    """Sum the prose weights of the element's content children.

    Children absent from the page are scaled by their frequency. Otherwise, containers accumulated from many layouts
    would outweigh any text.
    """
    total = 0.0
    for child in _content_children(element):
        frequency = (
            1
            if child.is_slot or _is_in_page(child)
            else min(1, child.seen / element.seen)
        )
        total += frequency * _prose_weight(child, element)
    return total


@_memoize_per_term
def _declares_article(term: Term) -> bool:
    if term.tag in ("article", "main"):
        is_secondary = (term.repeated or _is_teaser(term)) and not _contains_tag(
            term, "h1"
        )
        return not is_secondary and _is_in_page(term)
    return any(map(_declares_article, _content_children(term)))


def _opening_heading(term: Term) -> Term | None:
    while term.children and term.tag not in HEADINGS:
        term = term.children[0]
    return term if term.tag in HEADINGS else None


def _is_teaser(element: Term) -> bool:
    """Return whether this is an article element whose title is a link."""
    heading = _opening_heading(element) if element.tag == "article" else None
    return heading is not None and all(
        child.label == LINKS for child in heading.children
    )


@_memoize_per_term
def _is_link_list(element: Term) -> bool:
    if (
        element.tag not in CONTAINER_TAGS
        and element.tag not in ("ul", "ol")
        and not element.label.startswith("p ")
    ):
        return False
    chars, link_chars, n_sentence_slots = _text_totals(element)
    return (
        not n_sentence_slots
        and link_chars > _LINK_SHARE * chars
        and not _contains_tag(element, "article", "main", "h1")
    )


@_memoize_per_term
def _text_totals(term: Term) -> tuple[int, ...]:
    """Count the characters, link characters and sentence-length slots in the term's subtree."""
    counts = (
        term.chars,
        term.link_chars,
        term.chars - term.link_chars > _SENTENCE_CHARS * term.seen,
    )
    return (
        tuple(map(sum, zip(counts, *map(_text_totals, term.children))))
        if term.children
        else counts
    )


def _is_boilerplate(element: Term, parent: Term) -> bool:
    if element.tag == parent.tag == "article" and _is_reply(element, parent):
        return True
    markers = _boilerplate_markers(element)
    if (
        not markers
        or markers == {"header"}
        and _is_article_header(element, parent)
        or _wraps_article(element, markers)
    ):
        return False
    if not _contains_tag(element, "h1"):
        return not _contains_tag(element, "main")
    # A form or layout element may wrap the whole page, and the article's own header contains its title.
    return not (
        element.tag == "form"
        or parent.tag == "article"
        or _contains_tag(element, "article", "main")
    )


@_memoize_per_term
def _boilerplate_markers(element: Term) -> frozenset[str]:
    markers = _BOILERPLATE_WORDS & name_words(element.label)
    return markers | {element.tag} if element.tag in _BOILERPLATE_TAGS else markers


def _is_reply(element: Term, parent: Term) -> bool:
    """Return whether a nested article is a comment, as HTML implies when the parent has paragraphs of its own."""
    parent_content = (
        child
        for child in parent.children
        if not _boilerplate_markers(child) and not _contains_tag(child, "article")
    )
    return not _contains_tag(element, "h1") and any(
        _contains_tag(child, "p") for child in parent_content
    )


def _is_article_header(header: Term, parent: Term) -> bool:
    """Return whether a header contains an article or section title rather than the site name."""
    in_article = parent.tag in (
        "article",
        "main",
        "section",
    ) or not _ARTICLE_WORDS.isdisjoint(name_words(header.label))
    return in_article and any(
        term.tag in HEADINGS and _has_variable_text(term) for term in header.walk()
    )


def _wraps_article(element: Term, markers: frozenset[str]) -> bool:
    """Return whether this is a form wrapping a page and its navigation, or a container named after its sidebar."""
    if markers == {"form"}:
        is_page_container = any(
            child.tag == "nav" or _is_link_list(child) for child in element.children
        )
    elif markers == {"sidebar"} and _CONTAINER_WORDS & name_words(element.label):
        is_page_container = any(
            _boilerplate_markers(child) & {"aside", "sidebar"}
            for child in element.children
        )
    else:
        return False
    content = (child for child in element.children if not _boilerplate_markers(child))
    return is_page_container and any(
        _contains_tag(child, *HEADINGS) and _contains_tag(child, "p")
        for child in content
    )
