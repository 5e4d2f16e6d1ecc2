"""Split an HTML page into visible text blocks in a single pass that tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block tags nested in these neither end the current text block nor close the enclosing paragraph.
_SCOPE_BOUNDARY_TAGS = frozenset("button foreignobject object template".split())
_HIDDEN_TAGS = _SCOPE_BOUNDARY_TAGS | frozenset(
    "audio canvas datalist label select svg video".split()
)
# CSS classes of inline ads, which block-level classification cannot remove.
_INLINE_AD_NAMES = frozenset("ad ads adsbygoogle advert advertisement".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no valid code point is this large.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A DOM node. ``box`` is the nearest block-level element, which may be the node itself."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    depth: int = 0
    box: Element | None = None
    is_link: bool = False
    is_hidden: bool = False
    is_sealed: bool = False


@dataclass(eq=False)
class Block:
    """Text between two block boundaries, with its containing element and link density."""

    text: str
    owner: Element
    link_share: float


def split_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and the block-level elements (root first) in document order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` counts as
    whitespace, and two in a row end a block. Unmatched end tags are ignored and missing ones are
    inferred.
    """
    page = _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", page)
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, raw_attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag and tag != "br":
            parser.end_tag(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.start_tag(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks, parser.boxes


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Treat <html> and <body> as visible: pages only hide them until their scripts have loaded.
    if not attributes or tag in ("html", "body"):
        return False
    if tag not in _BLOCK_TAGS and _INLINE_AD_NAMES.intersection(
        attributes.get("class", "").split()
    ):
        return True
    if "hidden" in attributes and attributes["hidden"].lower() != "until-found":
        return True
    return bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))


class _BlockParser:
    def __init__(self) -> None:
        root = Element("", {}, None)
        root.box = root
        self.blocks: list[Block] = []
        self.boxes = [root]
        self._stack = [root]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._length = self._linked = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._parts.append(text := html.unescape(raw_text))
            if length := len(text.strip()):
                self._length += length
                self._linked += length * element.is_link
                self._after_break = False

    def end_block(self) -> None:
        if self._length:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._stack[-1].box, self._linked / self._length)
            )
        self._parts, self._length, self._linked = [], 0, 0

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS and not self._stack[-1].is_sealed
        if is_block:
            self.end_block()
            while (block_element := self._stack[-1].box).tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(block_element)
        elif tag == "br" and not self._stack[-1].is_hidden:
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self.end_tag(tag)
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and raw_attributes.endswith("/")):
            return
        matches = _ATTRIBUTE_PATTERN.findall(raw_attributes) if raw_attributes else ()
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        parent = self._stack[-1]
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_hidden = (
            parent.is_hidden or tag in _HIDDEN_TAGS or _is_hidden(tag, attributes)
        )
        in_scope_boundary = parent.is_sealed or tag in _SCOPE_BOUNDARY_TAGS
        element = Element(
            tag,
            attributes,
            parent.box,
            len(self._stack),
            parent.box,
            is_link,
            is_hidden,
            in_scope_boundary,
        )
        if is_block:
            element.box = element
            self.boxes.append(element)
        self._stack.append(element)
        self._open[tag].append(element)

    def end_tag(self, tag: str) -> None:
        element = self._open[tag][-1] if self._open[tag] else None
        if tag in _BLOCK_TAGS and not (element and element.is_sealed):
            self.end_block()
        # An inline end tag such as </b> or </a> doesn't close a paragraph opened inside its element.
        if element and (
            tag in _BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or element.box is self._stack[-1].box
        ):
            self._close(element)

    def _close(self, element: Element) -> None:
        while len(self._stack) > element.depth:
            self._open[self._stack.pop().tag].pop()
