"""Parse a web page into blocks of visible text, each with its containing element."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape


class Landmark(IntEnum):
    """An element's semantic role, inferred from its markup. For nested landmarks, the highest value applies."""

    NONE = 0
    CONTENT = 1
    ARTICLE = 2
    BOILERPLATE = 3


# Standard HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords matched against class names, ids and roles.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond responses search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Truncate to eight digits, which is already outside the Unicode range, to stay under Python's int conversion limit.
_DECIMAL_REFERENCE = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``holder`` is its nearest block-level ancestor; ``unseen`` and ``linked`` are inherited."""

    tag: str
    holder: "Element | None" = None
    landmark: Landmark = Landmark.NONE
    unseen: bool = False
    linked: bool = False


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries, with its link density."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed page: text ``blocks`` and block-level ``elements`` in document order, parents first.

    Malformed markup is accepted.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body")]
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_TEXT_ENDS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
        self._add_text(html[position:])
        self._end_block()

    def _holder(self) -> Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.holder

    def _add_text(self, raw: str) -> None:
        if raw and not self._open[-1].unseen:
            self._parts.append(
                unescape(_DECIMAL_REFERENCE.sub(r"\1", raw)) if "&" in raw else raw
            )
            self._link_chars += (
                len(self._parts[-1].strip()) if self._open[-1].linked else 0
            )

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars / len(text), 1.0), self._holder())
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or not is_block
            and attributes.endswith((" /", '"/'))
        ):
            return
        if tag == "a":
            self._end(tag)
        while is_block and (
            (open_tag := self._holder().tag) == "p"
            or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._end(open_tag)
        parent, (landmark, is_hidden) = self._open[-1], _classify_tag(tag, attributes)
        in_link = parent.linked or tag == "a" and "href" in attributes.lower()
        element = Element(
            tag, self._holder(), landmark, parent.unseen or is_hidden, in_link
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag not in _NON_TEXT_TAGS and self._open[-1].tag in _BLOCK_TAGS:
            # An unmatched inline end tag does not close the enclosing block.
            return
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, attributes: str) -> tuple[Landmark, bool]:
    """Return an element's landmark and whether it is hidden, ignoring its ancestors."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    words = set()
    for name in " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role", "itemprop")
    ).split():
        parts = [part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if _MODIFIER_WORDS.isdisjoint(parts):
            words.update(parts)
    if tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS):
        return Landmark.BOILERPLATE, is_hidden
    if tag == "article":
        return Landmark.ARTICLE, is_hidden
    return (
        Landmark.CONTENT
        if tag == "main" or not words.isdisjoint(_CONTENT_WORDS)
        else Landmark.NONE
    ), is_hidden
