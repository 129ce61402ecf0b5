"""Extract the visible text lines of a web page with their markup metadata. Malformed HTML is parsed leniently."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches comments, raw text elements, tags and declarations.
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
# Truncate to eight digits: that already exceeds every code point, and int() rejects thousands of digits.
DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden(?![\w-])|aria-hidden=.?true|display:\s*none|visibility:\s*hidden"""
)
ARTICLE_MARKER_PATTERN = re.compile(
    r"""(?:role=.?(?:main|article)|itemprop=.?articleBody)\b""", re.IGNORECASE
)

# Tags grouped by their effect on text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body details dialog div fieldset footer form header main menu nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset(
    "address blockquote caption center dd dl dt figcaption figure li ol p pre summary ul".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS | HEADING_TAGS | PROSE_TAGS | frozenset("table td th tr".split())
)
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Tags and class, id or role keywords that identify boilerplate around the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget
    """.split())

# Sentinel container ids for ``Line.box``: directly in the body, and known to be part of the article.
BODY, CERTAIN = 0, -1


class Line(NamedTuple):
    text: str
    tag: str
    box: int
    is_furniture: bool


class Page(NamedTuple):
    title: str
    lines: list[Line]
    marks_article: bool


@dataclass(slots=True, eq=False)
class _Element:
    """A block element spanning the lines from ``first`` to ``stop`` (exclusive)."""

    tag: str
    parent: "_Element | None"
    box: int
    first: int
    is_furniture: bool = False
    is_marked: bool = False
    stop: float = float("inf")
    has_headline: bool = False
    weight: int = 0


class _PageParser:
    """Collects a page's block elements, and its lines as (text, element, is_link_only) tuples."""

    def __init__(self, html: str):
        self.block = _Element("body", None, BODY, 0)
        self.title, self.elements, self.lines = "", [self.block], []
        self.open = []
        self.depths = Counter()
        self.hidden = 0
        self.pieces, self.has_plain_text = [], False
        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for raw_tag, content, tag, attributes, text in zip(
            *(parts[field::5] for field in range(1, 6))
        ):
            if tag and tag[0] == "/":
                self._close(tag[1:].lower())
            elif tag:
                self._open(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or content
            if text:
                self._add_text(text)
        self._end_line()

    def _add_text(self, text: str) -> None:
        if not self.hidden:
            self.pieces.append(
                text := unescape(
                    DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)
                    if "&#" in text
                    else text
                )
            )
            if not self.has_plain_text and not self.depths["a"]:
                self.has_plain_text = any(map(str.isalnum, text))

    def _end_line(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.lines.append(
                    (
                        text,
                        self.block,
                        not self.has_plain_text and any(map(str.isalnum, text)),
                    )
                )
            self.pieces, self.has_plain_text = [], False

    def _open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_line()
        if tag in VOID_TAGS or (
            not is_block
            and attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        while is_block and (
            self.block.tag == "p" or self.block.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self.block.tag)
        is_hidden = tag in NON_TEXT_TAGS or bool(
            attributes
            and tag not in ("html", "body")
            and HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
        )
        self.open.append((tag, is_hidden, is_block))
        self.depths[tag] += 1
        self.hidden += is_hidden
        if is_block:
            container_id = (
                len(self.elements)
                if tag in CONTAINER_TAGS and tag != "body"
                else self.block.box
            )
            is_boilerplate = tag in BOILERPLATE_TAGS or bool(
                attributes and tag != "body" and _has_boilerplate_name(attributes)
            )
            has_article_marker = tag in ("article", "main") or bool(
                attributes and ARTICLE_MARKER_PATTERN.search(attributes)
            )
            self.block = _Element(
                tag,
                self.block,
                container_id,
                len(self.lines),
                is_boilerplate,
                has_article_marker,
            )
            self.elements.append(self.block)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline tag never closes a visible block."""
        closed_tag = None
        while (
            self.depths[tag]
            and closed_tag != tag
            and (tag in BLOCK_TAGS or self.hidden or not self.open[-1][2])
        ):
            closed_tag, is_hidden, is_block = self.open.pop()
            self.depths[closed_tag] -= 1
            self.hidden -= is_hidden
            if is_block:
                self._end_line()
                self.block.stop = len(self.lines)
                self.block = self.block.parent


def parse_page(html: str) -> Page:
    """Parse a page into lines, flagging boilerplate by markup, link lists and position outside the article."""
    parser = _PageParser(html.removeprefix("\ufeff"))
    article = _find_article(parser.elements, parser.lines)
    lines, text_lengths = [], Counter()
    for index, (text, element, is_link_only) in enumerate(parser.lines):
        is_headline = element.tag == "h1" and article.tag != "body"
        is_menu = is_link_only and (
            article.tag == "body"
            or element.tag != "p"
            and element.tag not in HEADING_TAGS
        )
        is_outside = not article.first <= index < article.stop
        is_boilerplate = is_outside or (
            (element.is_furniture or is_menu) and not is_headline
        )
        lines.append(Line(text, element.tag, element.box, is_boilerplate))
        text_lengths[element.box] += 0 if is_boilerplate else len(text)
    if article.is_marked and text_lengths:
        main_container_id = max(text_lengths, key=text_lengths.get)
        lines = [
            Line(
                text,
                tag,
                (
                    CERTAIN
                    if container_id == main_container_id or tag == "h1"
                    else container_id
                ),
                is_boilerplate,
            )
            for text, tag, container_id, is_boilerplate in lines
        ]
    return Page(parser.title, lines, article.is_marked)


def _has_boilerplate_name(attributes: str) -> bool:
    parts = NAME_PART_PATTERN.findall(
        " ".join(CLASS_ID_ROLE_PATTERN.findall(attributes))
    )
    return any(part.lower() in BOILERPLATE_NAMES for part in parts)


def _find_article(
    elements: list[_Element], lines: list[tuple[str, _Element, bool]]
) -> _Element:
    """Return the marked article, else the innermost container with a headline and most of the text, else the body."""
    root, descendants = elements[0], elements[1:]
    for element in reversed(descendants):
        element.has_headline |= element.tag == "h1"
        element.parent.has_headline |= element.has_headline
    marked = [element for element in descendants if element.is_marked]
    # Ancestors of the main article are wrappers, not boilerplate, even if they are forms or named "with-sidebar".
    wrapper = next(
        (
            element
            for element in marked
            if element.has_headline or element.tag == "main"
        ),
        None,
    )
    wrapper = next(
        (
            element
            for element in marked
            if element.has_headline and element.tag == "article"
        ),
        wrapper,
    )
    while wrapper:
        wrapper.is_furniture, wrapper = False, wrapper.parent
    for element in descendants:
        element.is_furniture |= element.parent.is_furniture
    for text, element, is_link_only in lines:
        element.weight += 0 if element.is_furniture or is_link_only else len(text)
    for element in reversed(descendants):
        element.parent.weight += element.weight

    marked = [
        element
        for element in marked
        if element.weight or element.has_headline and not element.is_furniture
    ]
    tag_counts = Counter(element.tag for element in marked)
    candidates = [
        el
        for el in marked
        if el.has_headline or tag_counts[el.tag] == 1 or 2 * el.weight >= root.weight
    ]
    if candidates:
        return max(
            candidates,
            key=lambda element: (
                element.has_headline,
                element.tag == "article",
                element.weight,
            ),
        )
    fallbacks = (
        el
        for el in reversed(descendants)
        if el.has_headline and el.tag in CONTAINER_TAGS and el.stop - el.first > 1
    )
    return next(
        (element for element in fallbacks if 2 * element.weight > root.weight), root
    )
