"""Parse possibly malformed HTML into a balanced stream of block tags and text."""

import re
from functools import lru_cache
from html import unescape

import xxhash

from assayhouse.llm.html.wrappers import LINKS, TEXT, Term, fold_repeats

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords in ids and classes that indicate ads or hidden text, even on inline elements.
UNWANTED_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement hidden promo sponsor sponsored".split()
)

# Block tags start a new text block, while break tags only insert a space.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav object ol p pre section select summary svg
    table td template th tr ul video""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_INLINE_TAGS = frozenset("a b em font i ins small span strong".split())
_TAGS_ALLOWED_IN_PARAGRAPHS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_ENDS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_MAX_DEPTH = 96
_MAX_LABEL_CHARS = 200

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# A multi-word heading id is an anchor slug generated from its text, unless it is a name like ``comments-title``.
_ANCHOR = re.compile(r"[-_](?!title|head)")
# Names like ``has-sidebar``, ``tag-cookies`` or ``overflow-hidden`` describe the content rather than the element.
_DESCRIPTIVE_NAME = re.compile(r" (?:has|with|without|no|tag|category|overflow)[-_]\S*")


def parse_page(html: str) -> tuple[Term, list[str]]:
    """Parse a page and return its term tree, with repeats collapsed, and its text blocks.

    Inline tags are stripped and their text is kept. Scripts, styles, comments, the title, and inline elements that
    are hidden or marked as ads are dropped.
    """
    builder, position = _PageBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    return builder.finish(), builder.blocks


@lru_cache(maxsize=1024)
def name_words(label: str) -> frozenset[str]:
    """Return the lowercased keywords that identify an element, taken from its tag, id, classes and role."""
    return frozenset(
        map(
            str.lower,
            re.findall("[A-Z]?[a-z0-9]+|[A-Z]+", _DESCRIPTIVE_NAME.sub("", label)),
        )
    )


@lru_cache(maxsize=1024)
def _build_label(tag: str, attributes: str) -> str:
    tokens = []
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "id" and tag in HEADINGS and _ANCHOR.search(value):
            continue
        if name.lower() in ("id", "class", "role"):
            # Strip numeric ids, which differ from page to page.
            numeric_id_pattern = "[0-9]+" if name.lower() == "id" else "[0-9]{3,}"
            tokens += re.findall(
                r"[A-Za-z0-9_-]+", re.sub(numeric_id_pattern, "", value)
            )
        elif (
            name.lower() == "hidden"
            or name.lower() == "style"
            and _HIDING_STYLE.search(value.lower())
        ):
            tokens.insert(0, "hidden")
    return " ".join([tag, *tokens])[:_MAX_LABEL_CHARS]


class _PageBuilder:
    def __init__(self):
        self.blocks: list[str] = []
        self._tags, self._open = ["body"], [("body", [])]
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Stack holding the tag of the inline element being skipped, plus one entry per nested tag of the same name.
        self._muting: list[str] = []

    def add_text(self, text: str) -> None:
        if self._muting:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        self._link_chars += self._in_link * len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self._end_block()
            tags_to_close = _IMPLIED_ENDS.get(
                tag, () if tag in _TAGS_ALLOWED_IN_PARAGRAPHS else ("p", *HEADINGS)
            )
            while self._tags[-1] in tags_to_close or len(self._tags) > _MAX_DEPTH:
                self._close()
            if tag != "svg" or not attributes.endswith("/"):
                self._tags.append(tag)
                self._open.append(
                    (_build_label(tag, attributes) if attributes else tag, [])
                )
        elif tag in _BREAK_TAGS:
            self._pieces.append(" ")
        elif self._muting:
            self._muting += [tag] * (tag == self._muting[0])
        elif (
            attributes
            and tag in _INLINE_TAGS
            and UNWANTED_WORDS & name_words(_build_label(tag, attributes))
        ):
            self._muting = [] if attributes.endswith("/") else [tag]
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self._muting and tag == self._muting[0]:
            self._muting.pop()
        elif tag == "a":
            self._in_link = False
        elif tag != "body" and tag in self._tags:
            self._end_block()
            self._in_link = False
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._pieces.append(" ")

    def finish(self) -> Term:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return Term("body", fold_repeats(self._open[0][1]))

    def _end_block(self) -> None:
        self._muting.clear()
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            slot = Term(
                LINKS if 2 * link_chars > len(text) else TEXT,
                chars=len(text),
                link_chars=link_chars,
            )
            slot.hashes, slot.blocks = (xxhash.xxh32_intdigest(text.encode()),), (
                len(self.blocks),
            )
            self._open[-1][1].append(slot)
            self.blocks.append(text)
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        """Close the innermost open element and return its tag. Elements without any text produce no term."""
        label, children = self._open.pop()
        if children:
            self._open[-1][1].append(Term(label, fold_repeats(children)))
        return self._tags.pop()
