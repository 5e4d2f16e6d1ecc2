"""Features for classifying HTML text blocks as main content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise, takewhile
from typing import NamedTuple

from pledgebook.llm.html_blocks import Block, Element

# Tags, ARIA roles and class/id tokens that identify the regions of a page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs byline comment commentlist comments consent cookie cookies copyright crumbs "
    "discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo rail recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_NAMES = frozenset(("head", "header"))
_CONTENT_NAMES = frozenset(
    "article body content entry main post prose story text".split()
)
_LAYOUT_TAGS = frozenset(("article", "div", "form", "section"))
_PARAGRAPH_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes that describe an element's contents or topic ("has-sidebar", "tag-menu"), not its role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S+"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\d+ (?:comments?|replies|responses?)\b|comments \(\d+\)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"©|cookies|rights reserved|advertisement|sponsored|subscribe|privacy policy"
)
_LONG_BLOCK_CHARS = 400


class BlockFeatures(NamedTuple):
    """A block's features, each in [0, 1]. The first six are derived from explicit markup."""

    in_article: float
    in_main: float
    named_content: float
    tagged_chrome: float
    named_chrome: float
    beside_article: float
    in_core: float
    link_share: float
    length: float
    ends_sentence: float
    is_paragraph: float
    sounds_like_notice: float
    constant: float


NUM_MARKUP_FEATURES = 6


class _MarkupFlags(NamedTuple):
    in_article: bool = False
    in_main: bool = False
    named_content: bool = False
    tagged_chrome: bool = False
    named_chrome: bool = False

    def is_chrome(self) -> bool:
        return self.tagged_chrome or self.named_chrome


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> list[BlockFeatures]:
    """Extract the features of each block on a page."""
    main_ancestors = _with_ancestors(elements, "main")
    h1_ancestors = _with_ancestors(elements, "h1")
    boilerplate_sections = _find_boilerplate_by_heading(blocks, elements) - h1_ancestors
    flags = _propagate_markup_flags(elements, main_ancestors, boilerplate_sections)
    if wrappers := _find_content_wrappers(blocks, elements, flags, h1_ancestors):
        flags = _propagate_markup_flags(
            elements, main_ancestors | wrappers, boilerplate_sections
        )
    candidates = [block for block in blocks if not flags[block.owner].is_chrome()]
    article_blocks = [block for block in candidates if flags[block.owner].in_article]
    if not _has_substantial_content(article_blocks, candidates):
        article_blocks = []
    main_blocks = [block for block in candidates if flags[block.owner].in_main]
    content = _find_main_content(
        article_blocks or main_blocks or candidates, elements, h1_ancestors
    )
    content.add(_find_headline(candidates, content))
    return [
        BlockFeatures(
            *flags[block.owner],
            bool(article_blocks)
            and not flags[block.owner].in_article
            and block.owner not in content,
            block.owner in content,
            block.link_share,
            min(math.log(len(block.text), _LONG_BLOCK_CHARS), 1),
            block.text[-1] in ".!?。",
            block.owner.tag in _PARAGRAPH_TAGS,
            len(block.text) < _LONG_BLOCK_CHARS
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
            1,
        )
        for block in blocks
    ]


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _has_substantial_content(subset: list[Block], blocks: list[Block]) -> bool:
    """Check that ``subset`` has an h1 or enough non-link text. Always true if no block is an h1."""
    has_headline = any(block.owner.tag == "h1" for block in subset)
    if has_headline or not any(block.owner.tag == "h1" for block in blocks):
        return True
    return 4 * sum(map(_non_link_text_length, subset)) >= sum(
        map(_non_link_text_length, blocks)
    )


def _find_boilerplate_by_heading(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find sections that start with a boilerplate heading such as "3 comments"."""
    headings = {
        block.owner
        for block in blocks
        if block.owner.tag in ("h2", "h3", "h4")
        and _BOILERPLATE_HEADING_PATTERN.match(block.text)
    }
    parents = (
        elem
        for elem, child in pairwise(elements)
        if child in headings and child.parent is elem
    )
    return {elem for elem in parents if elem.tag in ("div", "section")}


def _with_ancestors(elements: list[Element], *tags: str) -> set[Element]:
    matches = set()
    for elem in reversed(elements[1:]):
        if elem.tag in tags or elem in matches:
            matches.update((elem, elem.parent))
    return matches


def _find_content_wrappers(
    blocks: list[Block],
    elements: list[Element],
    flags: dict[Element, _MarkupFlags],
    h1_ancestors: set[Element],
) -> set[Element]:
    """Find elements that are flagged as boilerplate ("sidebar-left") but wrap the main content.

    A wrapper contains an h1, or is a form containing an article or nav element. It must also have
    more than twice as much non-link text as the unflagged part of the page.
    """
    forms = {
        elem
        for elem in _with_ancestors(elements, "article", "nav")
        if elem.tag == "form"
    }
    candidates = {
        elem
        for elem in h1_ancestors | forms
        if elem.tag in _LAYOUT_TAGS and flags[elem].is_chrome()
    }
    if not candidates:
        return set()
    text_lengths: Counter[Element] = Counter()
    for block in blocks:
        text_lengths[block.owner] += _non_link_text_length(block) * (
            block.owner.tag != "h1"
        )
    unflagged_length = sum(
        length for elem, length in text_lengths.items() if not flags[elem].is_chrome()
    )
    for elem in reversed(elements[1:]):
        text_lengths[elem.parent] += text_lengths[elem]
    return {elem for elem in candidates if text_lengths[elem] > 2 * unflagged_length}


def _propagate_markup_flags(
    elements: list[Element], wrappers: set[Element], boilerplate_sections: set[Element]
) -> dict[Element, _MarkupFlags]:
    flags = {elements[0]: _MarkupFlags()}
    for elem in elements[1:]:
        inherited = flags[elem.parent]
        tag = elem.tag
        attributes = elem.attributes
        if elem in boilerplate_sections:
            inherited = inherited._replace(named_chrome=True)
        if tag in ("html", "body") or (not attributes and tag in ("p", "li", "div")):
            flags[elem] = inherited
            continue
        role = attributes.get("role", "").lower()
        # Ignore heading ids, which usually just repeat the heading text.
        elem_id = "" if tag in _PARAGRAPH_TAGS - {"p"} else attributes.get("id", "")
        classes = _DESCRIPTIVE_CLASS_PATTERN.sub("", attributes.get("class", ""))
        tokens = [
            *_NAME_TOKEN_PATTERN.findall(f"{classes} {elem_id}"),
            attributes.get("aria-label", ""),
        ]
        names = set(map(str.lower, tokens))
        may_be_boilerplate = elem not in wrappers
        # A header inside the article holds its headline, so it is not boilerplate.
        may_be_page_header = may_be_boilerplate and not (
            inherited.in_article or inherited.in_main
        )
        flags[elem] = _MarkupFlags(
            inherited.in_article
            or "article" in (tag, role)
            or attributes.get("itemprop") == "articleBody",
            inherited.in_main or "main" in (tag, role),
            inherited.named_content or bool(names & _CONTENT_NAMES),
            inherited.tagged_chrome
            or (
                may_be_boilerplate
                and (tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES)
            )
            or (
                may_be_page_header
                and tag == "header"
                and not names & _CONTENT_NAMES - {"main"}
            ),
            inherited.named_chrome
            or (may_be_boilerplate and bool(names & _BOILERPLATE_NAMES))
            or (
                may_be_page_header
                and bool(names & _HEADER_NAMES)
                and not inherited.named_content
            ),
        )
    return flags


def _find_main_content(
    candidates: list[Block], elements: list[Element], h1_ancestors: set[Element]
) -> set[Element]:
    """Return the subtree of the container with the most nearby non-link text, or of its article."""
    scores: Counter[Element] = Counter()
    for block in candidates:
        elem = block.owner
        for weight in (0, 1, 0.5) if elem.tag in _PARAGRAPH_TAGS else (1, 0.7, 0.35):
            scores[elem] += weight * _non_link_text_length(block)
            if not (elem := elem.parent):
                break
    if not scores:
        return set()
    best = article = max(
        scores, key=lambda elem: scores[elem] * (3 if elem in h1_ancestors else 1)
    )
    while article and article.tag != "article":
        article = article.parent

    def sibling_key(elem: Element) -> tuple:
        return elem.parent, elem.tag, elem.attributes.get("class")

    # Content that is split, e.g. by an ad, continues in siblings with the same tag and class.
    include_siblings = not article and (
        best.tag == "section" or "class" in best.attributes
    )
    content = {article or best}
    for elem in elements:
        if elem.parent in content or (
            include_siblings and sibling_key(elem) == sibling_key(best)
        ):
            content.add(elem)
    return content


def _find_headline(blocks: list[Block], content: set[Element]) -> Element | None:
    """Return the first h1 in the main content, falling back to the last h1 before it."""
    preceding = takewhile(lambda block: block.owner not in content, blocks)
    candidates = [block.owner for block in blocks if block.owner in content]
    candidates += reversed([block.owner for block in preceding])
    return next((elem for elem in candidates if elem.tag == "h1"), None)
