"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A logistic classifier predicts each block's log-odds of being content, which set the capacity of its edge from
the source or to the sink. Adjacent blocks and DOM siblings are connected by pairwise edges that penalize
differing labels. The minimum cut then gives the optimal labelling for the whole page: a short line inside an
article is kept, while a long one surrounded by navigation is dropped.

Landmarks and class names are ordinary features (see ``html_features``), so text features and neighbouring
blocks can outweigh any of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.html_blocks import Element, parse_blocks
from shelfcast.llm.html_features import FEATURES, BOILERPLATE_HINT_NAMES, block_features
from shelfcast.llm.min_cut import min_cut_labels
from shelfcast.llm.support.batches import map_rows
from shelfcast.llm.support.corpus import bounded_sample, draw, sanitize_text
from shelfcast.sources.scratch import Workspace

# Default feature weights (log-odds) before fitting to a corpus, pretrained on labelled pages with synthetic layouts.
PRIOR_WEIGHTS = {
    "bias": -5.6,
    "log_words": -0.2,
    "link_share": -5.9,
    "ends_sentence": -0.7,
    "is_paragraph": 3.2,
    "is_heading": 2.7,
    "is_headline": 0.7,
    "in_densest": 9.6,
    "in_article": 9.7,
    "in_main": 1.5,
    "outside_article": 0.5,
    "minor_article": -6.6,
    "in_header": -11.5,
    "furniture_tag": -9.7,
    "furniture_name": -12.7,
    "vague_name": -2.1,
}
# Penalties for assigning different labels to adjacent sibling blocks and to siblings with the same tag.
_ADJACENT, _SIBLINGS = 1.5, 1.0
_UNITS_PER_LOG_ODDS = 100
_LANDMARKS = frozenset("article aside dialog footer form header main menu nav".split())


def extract_main_text(
    pages_df: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the main text from each row's full ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_kept`` for every input row, including duplicates
    and rows with null IDs or URLs. Other columns are ignored, and empty input produces no rows.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in document
    order. Null, empty or boilerplate-only HTML produces an empty string. Blocks that score equally as content
    and boilerplate are dropped.
    """
    weight_vector = _to_weight_vector(weights)

    def extract(page_id: int | None, url: str | None, html: str) -> Iterator[tuple]:
        page = Page(html)
        labels = page.labels(weight_vector)
        yield page_id, url, page.text(labels), len(labels), sum(labels)

    input_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html"),
    )
    return map_rows(
        input_df,
        extract,
        "page_id long, url string, text string, n_blocks long, n_kept long",
        "html",
    )


def fit_block_weights(
    pages_df: DataFrame,
    truth: str | None = None,
    prior: Mapping[str, float] = PRIOR_WEIGHTS,
    stiffness: float = 0.1,
    sample_pages: int = 2000,
    max_blocks: int = 50_000,
) -> dict[str, float]:
    """Fit the block classifier using the ground-truth main text in the column named by ``truth``.

    Without ground truth, self-train on pages that have an ``<article>`` or ``<main>`` element: blocks are
    pseudo-labelled using ``prior``, then landmarks and name tokens are masked so that the model generalizes to
    pages without them. Samples about ``sample_pages`` pages and uses at most ``max_blocks`` of their blocks.
    ``stiffness`` is the L2 regularization strength toward the prior, which is returned if there is no training data.
    """
    prior_vector = _to_weight_vector(prior)

    def generate_examples(html: str, truth: str | None) -> Iterator[tuple]:
        page = Page(html)
        if truth is not None:
            yield from zip(
                page.features(), (block.text in truth for block in page.blocks)
            )
        elif any(element.tag in ("article", "main") for element in page.elements):
            pseudo_labels = page.labels(prior_vector)
            page.hide_landmarks()
            yield from zip(page.features(), pseudo_labels)

    input_df = pages_df.select(
        sanitize_text("html"),
        (F.col(truth) if truth else F.lit(None)).cast("string").alias("truth"),
    )
    with Workspace(pages_df.sparkSession) as workspace:
        sample_df = input_df.filter(draw("html") * pages_df.count() < sample_pages)
        examples_df = map_rows(
            sample_df,
            generate_examples,
            "features array<double>, label boolean",
            "html",
        )
        example_counts_df = workspace.stage(
            examples_df.groupBy("features", "label").count()
        )
        table = bounded_sample(
            example_counts_df, max_blocks, "features", "label"
        ).toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(prior_vector))
    )
    weights = _fit_logistic_regression(
        features,
        table["label"].to_numpy(),
        table["count"].to_numpy(),
        prior_vector,
        stiffness,
    )
    return dict(zip(FEATURES, weights.tolist()))


def _to_weight_vector(weights: Mapping[str, float]) -> np.ndarray:
    return np.array([weights.get(name, 0.0) for name in FEATURES])


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    stiffness: float,
):
    """Fit a logistic regression using the Jaakkola-Jordan curvature bound, so that updates never overshoot."""
    weighted_features = features.T * counts / max(counts.sum(), 1)
    weights = prior.copy()
    while True:
        log_odds = features @ weights + 1e-12
        centered_probs = np.tanh(log_odds / 2) / 2
        curvature = weighted_features * (
            centered_probs / log_odds
        ) @ features + stiffness * np.eye(len(prior))
        step = np.linalg.solve(
            curvature,
            weighted_features @ (0.5 + centered_probs - labels)
            + stiffness * (weights - prior),
        )
        weights -= step
        if np.abs(step).max() < 1e-4:
            return weights


class Page:
    """An HTML page parsed into text blocks and elements."""

    def __init__(self, html: str):
        self.blocks, self.elements = parse_blocks(html, BOILERPLATE_HINT_NAMES)

    def features(self) -> list[tuple[float, ...]]:
        """Return one feature vector per block, with values in ``FEATURES`` order."""
        return block_features(self.blocks, self.elements)

    def hide_landmarks(self) -> None:
        """Replace landmark tags with ``div`` and clear every element's name tokens, in place."""
        for element in self.elements:
            element.tag, element.names = (
                "div" if element.tag in _LANDMARKS else element.tag
            ), frozenset()

    def labels(self, weights: np.ndarray, smoothness: float = 1.0) -> list[bool]:
        """Return whether each block is content (source side of the min cut). ``smoothness`` scales pairwise costs."""
        log_odds = np.reshape(self.features(), (-1, len(weights))) @ weights
        edges = (
            (a, b, round(smoothness * cost * _UNITS_PER_LOG_ODDS))
            for a, b, cost in self._ties()
        )
        return min_cut_labels(
            np.rint(log_odds * _UNITS_PER_LOG_ODDS).astype(int).tolist(), edges
        )

    def text(self, labels: list[bool]) -> str:
        """Join the content blocks with spaces, omitting the space where only an inline tag separates them."""
        labelled_blocks = zip(self.blocks, labels, [False, *labels])
        return "".join(
            " " * (not (block.is_glued and prev_label)) + block.text
            for block, label, prev_label in labelled_blocks
            if label
        ).lstrip()

    def _ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges linking each block to the previous block and to its previous sibling with the same tag.

        The cost of the edge to the previous block decays with tree distance.
        """
        last_sibling = {}
        for index, block in enumerate(self.blocks):
            if index:
                distance = _tree_distance(self.blocks[index - 1].element, block.element)
                yield index - 1, index, _ADJACENT / 2 ** max(distance - 2, 0)
            sibling_key = block.element.parent, block.element.tag
            if sibling_key in last_sibling:
                yield last_sibling[sibling_key], index, _SIBLINGS
            last_sibling[sibling_key] = index


def _tree_distance(a: Element, b: Element, max_distance: int = 10) -> int:
    """Return the path length between two elements, capped at ``max_distance``, where edge costs become negligible."""
    distance = 0
    while a is not b and distance < max_distance:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
