"""Tests for the signature-tree Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from shelfcast.llm import signature_tree
from shelfcast.llm.jaccard_join import near_duplicates, similar_pairs
from shelfcast.sources.scratch import Workspace
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def build_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_join(
    shingle_sets: list[frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    }


@pytest.fixture
def texts(monkeypatch, everything_is_hot) -> list[str | None]:
    """Build a corpus for a multi-level tree: a large cluster with outliers, chained overlaps and shared boilerplate."""
    monkeypatch.setattr(signature_tree, "SUBTREE_SETS", 4)
    monkeypatch.setattr(signature_tree, "FAN_BITS", 3)
    words = generate_text(2, 400).split()
    corpus = [
        replace_random_words(generate_text(1, 90), seed, seed % 5) for seed in range(60)
    ]
    corpus += [
        " ".join(words[start : start + 60])
        for start in [*range(0, 160, 8), *range(161, 300, 7)]
    ]
    corpus += [
        f"{generate_text(3, 40)} {generate_text(seed, seed % 14)}"
        for seed in range(10, 40)
    ]
    corpus += [
        generate_text(4, 34),
        generate_text(4, 44),
        generate_text(5, 33),
        generate_text(5, 44),
        generate_text(4, 34).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return random.Random(0).sample(corpus, len(corpus))


def test_connected_components_match_brute_force(spark, texts):
    shingle_sets = [build_shingles(text, 5) for text in texts]
    component_ids = list(range(len(texts)))
    for pair in brute_force_jaccard_join(shingle_sets, 75):
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    actual = collect_by_id(
        near_duplicates(documents(spark, texts)), "n_shingles", "component_id"
    )
    assert actual == dict(enumerate(zip(map(len, shingle_sets), component_ids)))


def test_finds_each_similar_pair_of_distinct_sets_once(spark, texts):
    shingle_sets = [build_shingles(text, 3) for text in texts]
    pairs_df, doc_sets_df = similar_pairs(documents(spark, texts), percent=60, width=3)
    assert collect_by_id(doc_sets_df, "set_id") == {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    }
    canonical_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    assert sorted(pairs_df.collect()) == [
        (*pair, similarity)
        for pair, similarity in brute_force_jaccard_join(shingle_sets, 60).items()
        if canonical_ids >= {*pair}
    ]


def test_upper_levels_prune_by_bitmap_size_block_and_label(spark):
    common_bits = list(range(100))
    other_bits = list(range(60, 160))
    rows = [
        (0, 1, 1, 100, common_bits),
        (1, 1, 1, 100, common_bits),
        (2, 1, 2, 100, other_bits),
        (3, 1, 3, 200, list(range(200))),
        (20, 1, 4, 100, common_bits),
        (21, 2, 5, 100, common_bits),
    ]
    tree_df = create_df(
        spark,
        rows,
        "subtree long, block long, label long, n_shingles long, bits array<long>",
    )
    with Workspace(spark) as workspace:
        pairs_df = signature_tree.candidate_subtree_pairs(
            workspace, tree_df.selectExpr("*", "size(bits) AS n_prefix"), 75
        )
        assert sorted(pairs_df.collect()) == [(0, 20), (1, 20)]


def test_bottom_up_bitmaps_equal_union_of_leaf_tokens(spark):
    rng = random.Random(0)
    rows = [
        (rng.randrange(600), n % 4, sorted(rng.sample(range(300), 20)))
        for n in range(200)
    ]
    with Workspace(spark) as workspace:
        tree_df = create_df(spark, rows, "subtree long, n_prefix int, bits array<long>")
        levels = [
            level_df.collect()
            for level_df in signature_tree._build_bitmap_levels(workspace, tree_df, 3)
        ]
    for level, bitmap_rows in enumerate(levels):
        expected = defaultdict(lambda: [0, 0])
        for subtree, n_prefix, bits in rows:
            for index, bit in enumerate(bits):
                masks = expected[subtree >> level * signature_tree.FAN_BITS, bit // 64]
                masks[0] |= 1 << bit % 64
                masks[1] |= (index < n_prefix) << bit % 64
        assert {
            (row.node, row.word): [row.bits % 2**64, row.prefix % 2**64]
            for row in bitmap_rows
        } == expected


def test_traversal_is_linear_in_near_duplicate_cluster_size(monkeypatch):
    calls = []
    monkeypatch.setattr(
        signature_tree, "can_link", lambda *sizes: calls.append(sizes) or True
    )
    root = signature_tree._build_tree(
        [signature_tree._Node(2**50 - 1, 51, 50, 1, label) for label in range(2000)]
    )
    edges = list(signature_tree._DualTraversal(75, spanning=True).links(root, root))
    assert sorted(edges) == [(0, label, None) for label in range(1, 2000)]
    assert len(calls) < 10 * 2000
