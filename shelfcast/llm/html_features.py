"""Per-block features for the boilerplate classifier, taken from each block's text and its ancestor elements.

Landmarks, class/id/role names and text ratios are all encoded as numeric features. None is a hard rule.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from shelfcast.llm.html_blocks import HEADINGS, Block, Element

FEATURES = tuple(
    """bias log_words link_share ends_sentence is_paragraph is_heading is_headline in_densest in_article in_main
    outside_article minor_article in_header furniture_tag furniture_name vague_name""".split()
)
# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement adverts alertdialog aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar
    nav navbar navigation newsletter notice pager pagination popup promo replies respond sidebar signup sponsor
    sponsored subscribe toolbar topbar topnav widget""".split()
)
# Keywords that indicate boilerplate on some pages but article topics or sections on others.
_AMBIGUOUS_NAMES = frozenset(
    """advertising alert copyright dialog disclaimer discussion foot login modal recommended related reply responses
    search share sharing side social trending""".split()
)
BOILERPLATE_HINT_NAMES = _BOILERPLATE_NAMES | _AMBIGUOUS_NAMES
# Keywords that indicate a layout wrapper (e.g. "has-sidebar") or the main content container.
_LAYOUT_NAMES = frozenset("enabled has layout no with".split())
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
# Tags that are part of the surrounding text flow and do not count as containers.
_TEXT_FLOW_TAGS = (
    _PARAGRAPH_TAGS
    | HEADINGS
    | frozenset("dd dl dt figcaption figure li ol ul".split())
)


def block_features(
    blocks: list[Block], elements: list[Element]
) -> list[tuple[float, ...]]:
    """Compute ``FEATURES`` for each block. ``elements`` must be in document order, parents before children."""
    outline = _Outline(blocks, elements)
    tag_scores = outline.inherited(
        lambda element: element.tag in _BOILERPLATE_TAGS and outline.apartness(element)
    )
    name_scores = outline.inherited(
        lambda element: element.names & _BOILERPLATE_NAMES
        and outline.name_weight(element)
    )
    ambiguous = outline.inherited(
        lambda element: element.names & _AMBIGUOUS_NAMES
        and outline.name_weight(element)
    )
    in_header = outline.inherited(
        lambda element: "header" in (element.tag, *element.names)
        and outline.apartness(element)
    )
    in_main = outline.inherited(lambda element: element.tag == "main")
    content_lengths = Counter(
        {
            node: size * (1 - max(tag_scores[node], name_scores[node])) ** 2
            for node, size in outline.own_text.items()
        }
    )
    article_ratios = outline.article_lengths(content_lengths)
    in_article = outline.inherited(article_ratios.__contains__)
    length_ratio = outline.inherited(article_ratios.get)
    in_densest = outline.inherited(
        (
            [] if article_ratios else outline.densest(content_lengths, in_header)
        ).__contains__
    )

    def extract_features(block: Block) -> tuple[float, ...]:
        element = block.element
        is_title = element.tag in HEADINGS and (
            in_article[element] or in_densest[element] > in_densest[elements[0]]
        )
        return (
            1.0,
            math.log(min(block.text.count(" ") + 1, 100)),
            block.link_share,
            block.text[-1] in ".!?…。",
            element.tag in _PARAGRAPH_TAGS,
            element.tag in HEADINGS,
            element.tag == "h1",
            in_densest[element],
            in_article[element],
            in_main[element],
            bool(article_ratios) and not in_article[element],
            in_article[element] - length_ratio[element],
            0.0 if is_title else in_header[element],
            tag_scores[element],
            name_scores[element],
            ambiguous[element],
        )

    return [tuple(map(float, extract_features(block))) for block in blocks]


class _Outline:
    """Distribution of a page's non-link text and headlines over its DOM tree."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self.elements, self.own_text = elements, Counter()
        for block in blocks:
            self.own_text[block.element] += len(block.text) * (1 - block.link_share)
        self.text = self.summed_up(self.own_text)
        self.leads = self.summed_up(
            Counter(element for element in elements if element.tag in ("h1", "main"))
        )
        self.stories = self.summed_up(
            Counter(
                element for element in self.leads if element.tag in ("article", "main")
            )
        )

    def summed_up(self, values: Counter) -> Counter:
        """Sum ``values`` over each element and its descendants."""
        totals = values.copy()
        for element in reversed(self.elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def inherited(
        self, score_fn: Callable[[Element], float | None]
    ) -> dict[Element, float]:
        """Return the maximum of ``score_fn`` over each element and its ancestors."""
        max_scores = {None: 0.0}
        for element in self.elements:
            max_scores[element] = max(
                max_scores[element.parent], score_fn(element) or 0.0
            )
        return max_scores

    def apartness(self, element: Element) -> float:
        """Score a separate page section as 1, and a content wrapper (a "with-sidebar" layout or a form) closer to 0."""
        if element.tag in ("aside", "footer", "nav"):
            return 1.0
        if element in self.stories:
            return 0.0
        may_wrap = (
            element in self.leads
            or element.tag == "form"
            or element.names & _LAYOUT_NAMES
        )
        return (
            (1 - self.text[element] / (self.text[self.elements[0]] + 1)) ** 2
            if may_wrap
            else 1.0
        )

    def name_weight(self, element: Element) -> float:
        """Weight an element's boilerplate keywords, discounting them when it has many other names."""
        return (
            self.apartness(element)
            * (len(element.names & BOILERPLATE_HINT_NAMES) / len(element.names)) ** 0.25
        )

    def article_lengths(self, content_lengths: Counter) -> dict[Element, float]:
        """Map each non-empty ``<article>`` (or ``<main>``, if there are none) to its length relative to the longest."""
        totals = self.summed_up(content_lengths)
        for tag in ("article", "main"):
            if lengths := {
                element: length
                for element, length in totals.items()
                if element.tag == tag and length
            }:
                max_length = max(lengths.values())
                return {
                    element: length / max_length for element, length in lengths.items()
                }
        return {}

    def densest(
        self, content_lengths: Counter, in_header: dict[Element, float]
    ) -> list[Element]:
        """Find the container with the most text at shallow depth, boosting those with a headline or content keyword."""
        scores, with_headline = Counter(), set()
        for element, length in content_lengths.items():
            container = _find_container(element)
            length = length * (1 - in_header[element])
            scores[container] += length
            if container.parent:
                scores[container.parent] += length * (
                    0.9 if container is element else 0.5
                )
            if element.tag == "h1" and not in_header[element]:
                with_headline |= {container, container.parent} - {self.elements[0]}
        for element in scores:
            scores[element] *= (4 if element in with_headline else 1) * (
                1.5 if element.names & _CONTENT_NAMES else 1
            )
        return [element for element, _ in scores.most_common(1)]


def _find_container(element: Element, max_depth: int = 8) -> Element:
    """Return the nearest ancestor-or-self that is not a text-flow element, going up at most ``max_depth`` levels."""
    for _ in range(max_depth):
        if element.tag not in _TEXT_FLOW_TAGS:
            break
        element = element.parent
    return element
