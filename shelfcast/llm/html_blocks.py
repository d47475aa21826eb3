"""Parse a page's visible text into blocks, each linked to its node in the tree of block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags start a new block, void tags have no end tag, and skipped tags are excluded from text extraction.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TRUNCATED_TAG = re.compile(r"<(?:[/!?a-zA-Z][^<>]*)?\Z")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An element that delimits blocks. ``names`` holds lowercase tokens from its class, id, role and itemprop."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    depth: int


@dataclass(slots=True)
class Block:
    """The text between two ``Element`` boundaries.

    ``link_share`` is its link density. ``is_glued`` is true if it follows the previous block without whitespace.
    """

    text: str
    link_share: float
    element: Element
    is_glued: bool


def parse_blocks(
    html: str, hint_names: frozenset[str] = frozenset()
) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and elements in document order, tolerating unclosed, unmatched or truncated tags.

    Includes block-level elements and any inline elements with a name token in ``hint_names``.
    """
    parser = _BlockParser(hint_names)
    # HTMLParser may reject marked sections and very long numeric character references; treat them as browsers do.
    parser.feed(
        _OVERSIZED_CHAR_REF.sub("�", _TRUNCATED_TAG.sub("", html)).replace(
            "<![", "<!_["
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: Element
    unread: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self, hint_names: frozenset[str]):
        super().__init__()
        self.telling, self.may_glue = hint_names, False
        self.elements = [Element("body", frozenset(), None, 0)]
        self.blocks: list[Block] = []
        self.open = [_OpenElement("", self.elements[0], False, False)]
        self.open_tags = Counter()
        self.parts, self.linked_parts = [], []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "hr":
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        raw_names = (
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            if attributes
            else ""
        )
        names = frozenset(map(str.lower, _NAME_PARTS.findall(raw_names)))
        element = (
            self._new_element(tag, names)
            if tag in _BLOCK_TAGS or names & self.telling
            else self.open[-1].element
        )
        parent = self.open[-1]
        is_hidden = attributes and (
            "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        in_link = parent.linked or tag == "a" and "href" in attributes
        self.open.append(
            _OpenElement(
                tag,
                element,
                parent.unread or tag in _SKIPPED_TAGS or bool(is_hidden),
                in_link,
            )
        )
        self.open_tags[tag] += 1

    def _new_element(self, tag: str, names: frozenset[str]) -> Element:
        in_skipped_tag = self.open[-1].unread and any(
            self.open_tags[name] for name in _SKIPPED_TAGS
        )
        if not in_skipped_tag:
            self.end_block(is_inline=tag not in _BLOCK_TAGS)
            while tag in _BLOCK_TAGS and (parent_tag := self.open[-1].element.tag) in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.handle_endtag(parent_tag)
        parent = self.open[-1].element
        self.elements.append(Element(tag, names, parent, parent.depth + 1))
        return self.elements[-1]

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self.open[-1].unread:
            self.end_block()
        # A misnested inline end tag does not close the block elements inside it.
        closes_blocks = (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or self.open[-1].unread
        )
        closed_tag = None
        while (
            self.open_tags[tag]
            and closed_tag != tag
            and (closes_blocks or self.open[-1].tag not in _BLOCK_TAGS)
        ):
            if (
                self.open[-1].element is not self.open[-2].element
                and not self.open[-1].unread
            ):
                self.end_block(is_inline=self.open[-1].tag not in _BLOCK_TAGS)
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.parts.append(data)
            if self.open[-1].linked:
                self.linked_parts.append(data)

    def end_block(self, is_inline: bool = False) -> None:
        if words := (raw_text := "".join(self.parts)).split():
            n_link_chars = sum(map(len, "".join(self.linked_parts).split()))
            text = " ".join(words)
            is_contiguous = self.may_glue and not raw_text[0].isspace()
            self.blocks.append(
                Block(
                    text,
                    n_link_chars / (len(text) - len(words) + 1),
                    self.open[-1].element,
                    is_contiguous,
                )
            )
        self.may_glue = is_inline and (
            not raw_text[-1].isspace() if raw_text else self.may_glue
        )
        self.parts, self.linked_parts = [], []
