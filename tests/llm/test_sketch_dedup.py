"""Test SetSketch registers and statistical properties, and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.llm import sketch_dedup
from shelfcast.llm.set_sketch import BASE, RATE, JointEstimate, merged, compute_sketches
from shelfcast.llm.sketch_dedup import (
    band_width,
    drop_sketch_near_duplicates,
    sketch_near_duplicates,
)
from shelfcast.llm.support.words import MULTIPLIER, scramble
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)


def elements(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, shape)


def sketched(*sets: np.ndarray, size: int = 128) -> np.ndarray:
    return compute_sketches(
        np.concatenate(sets), np.array([len(hashes) for hashes in sets]), size
    )


def reference_duplicate_groups(
    texts: list[str | None], threshold_pct: int, shingle_size: int
) -> dict[int, tuple[int, int]]:
    tokenized = (words_of((text or "").encode().lower().decode()) for text in texts)
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[a] != labels[b]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    }


@pytest.mark.parametrize("count", [1, 7, 300])
def test_early_stopping_does_not_change_registers(count):
    hashes = elements(count, count)
    minima = [math.inf] * 16
    for seed in hashes.view(np.uint64):
        point = 0.0
        for draw in scramble(
            seed + np.arange(1, 400, dtype=np.uint64) * MULTIPLIER
        ).tolist():
            point -= math.log((draw // 2**32 + 0.5) / 2**32) / (RATE * 16)
            register = draw % 2**32 * 16 >> 32
            minima[register] = min(minima[register], point)
    expected = [math.floor(1 - math.log(minimum, BASE)) for minimum in minima]
    assert sketched(elements(0, 5), hashes, hashes[:0], size=16)[1:].tolist() == [
        expected,
        [0] * 16,
    ]


def test_merged_sketches_equal_sketch_of_union():
    hashes = elements(0, 1000)
    assert (
        merged(
            sketched(hashes[:600], hashes[400:999], hashes[999:], hashes[:0])
        ).tolist()
        == sketched(hashes[::-1])[0].tolist()
    )


@pytest.mark.parametrize(
    "left, right, union", [(90, 90, 100), (80, 100, 100), (60, 70, 100), (4, 5, 5)]
)
def test_register_match_rate_and_joint_estimate_approximate_jaccard(left, right, union):
    union_sets = elements(union, 500, union)
    similarity = (left + right - union) / union
    a = sketched(*union_sets[:, :left])
    b = sketched(*union_sets[:, -right:])
    estimate = JointEstimate(a, b, np.full(500, left), np.full(500, right))
    assert [(a == b).mean(), estimate.jaccard().mean()] == pytest.approx(
        [similarity] * 2, abs=0.006
    )
    assert estimate.jaccard().std() <= 1.01 * (a == b).mean(axis=1).std()
    log_likelihoods = [
        estimate.log_likelihood(fraction * estimate.highest)
        for fraction in np.linspace(0, 0.9999, 300)
    ]
    assert (
        estimate.log_likelihood(estimate.jaccard())
        > np.max(log_likelihoods, axis=0) - 1e-3
    ).all()
    assert (estimate.may_reach(0.8, 1e-7) == (similarity >= 0.8)).all()


def test_band_width_is_maximal_within_false_negative_bound():
    assert [
        band_width(threshold_pct, 128, 1e-7) for threshold_pct in (50, 75, 80, 100)
    ] == [2, 3, 4, 128]
    with pytest.raises(ValueError, match="too few"):
        band_width(5, 128, 1e-7)


@pytest.mark.parametrize("percent, width, cell_sets", [(80, 4, 4), (60, 2, 256)])
def test_duplicate_groups_match_all_pairs_reference(
    spark, monkeypatch, everything_is_hot, percent, width, cell_sets
):
    monkeypatch.setattr(sketch_dedup, "CELL_SETS", cell_sets)
    base_text = generate_text(1, 120)
    shared_passage = generate_text(2, 60)
    edit_chain = [generate_text(3, 80)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    overlapping_texts = [
        f"{shared_passage} {generate_text(100 + seed, 20 + seed % 5)}"
        for seed in range(60)
    ]
    texts = [replace_random_words(base_text, seed, seed % 6) for seed in range(90)] + [
        base_text.upper(),
        base_text.replace(" ", "\n"),
    ]
    texts += [
        *edit_chain,
        *overlapping_texts,
        *(f"{text} and so on" for text in overlapping_texts[::7]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(4, 103),
        generate_text(4, 83),
        generate_text(5, 103),
        generate_text(5, 82),
        "one two",
        "One  two",
        "two one",
    ]
    random.Random(0).shuffle(texts)
    groups_df = sketch_near_duplicates(documents(spark, texts), percent, width)
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == reference_duplicate_groups(texts, percent, width)


def test_executor_loss_after_each_stage_does_not_change_groups(
    spark, lose_executors_after
):
    texts = [
        replace_random_words(generate_text(seed % 3, 99), seed, seed % 4)
        for seed in range(20)
    ]
    stages = lose_executors_after(DataFrameWriter, "parquet")
    assert collect_by_id(
        sketch_near_duplicates(documents(spark, texts)), "n_shingles", "component_id"
    ) == reference_duplicate_groups(texts, 75, 5)
    assert len(stages) > 5


def test_dedup_keeps_lowest_id_per_group_and_preserves_columns(spark):
    base_text = generate_text(1, 99)
    rows = [
        (7, base_text, "b"),
        (3, replace_random_words(base_text, 0, 1), "a"),
        (9, None, "c"),
        (9, None, "c"),
        (None, "", "d"),
    ]
    deduped_df = drop_sketch_near_duplicates(
        create_df(spark, rows, "doc_id long, text string, kept string")
    )
    assert collect_by_id(deduped_df, "kept") == {3: "a", 9: "c"}


def test_shared_passage_shingles_are_not_joined_for_every_document(spark, monkeypatch):
    join_row_counts = []
    original_join_back = sketch_dedup.join_back

    def spy_join_back(df, summary_df, join_keys):
        if join_keys == ["shingle"]:
            join_row_counts.append(df.count())
        return original_join_back(df, summary_df, join_keys)

    monkeypatch.setattr(sketch_dedup, "CELL_SETS", 16)
    monkeypatch.setattr(sketch_dedup, "join_back", spy_join_back)
    texts = [
        f"{generate_text(1, 100)} {generate_text(100 + seed // 2, 20)} {seed}"
        for seed in range(96)
    ]
    expected = reference_duplicate_groups(texts, 80, 4)
    assert (
        collect_by_id(
            sketch_near_duplicates(documents(spark, texts), 80, 4),
            "n_shingles",
            "component_id",
        )
        == expected
    )
    assert 0 < sum(join_row_counts) < sum(size for size, _ in expected.values()) / 4


def test_singleton_shingles_are_excluded_before_join(spark, monkeypatch):
    unmatched_counts = []
    original_join_back = sketch_dedup.join_back

    def spy_join_back(df, summary_df, join_keys):
        if join_keys == ["shingle"]:
            unmatched_counts.append(df.join(summary_df, join_keys, "left_anti").count())
        return original_join_back(df, summary_df, join_keys)

    monkeypatch.setattr(sketch_dedup, "CELL_SETS", 8)
    monkeypatch.setattr(sketch_dedup, "join_back", spy_join_back)
    texts = [
        f"{generate_text(1, 100)} {generate_text(100 + seed // 2, 20)} {seed}"
        for seed in range(64)
    ]
    expected = reference_duplicate_groups(texts, 80, 4)
    assert (
        collect_by_id(
            sketch_near_duplicates(documents(spark, texts), 80, 4),
            "n_shingles",
            "component_id",
        )
        == expected
    )
    assert unmatched_counts == [0]
