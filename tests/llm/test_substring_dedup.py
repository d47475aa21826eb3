"""Test seed-and-extend substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from shelfcast.llm import substring_dedup
from shelfcast.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tests.frames import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)


def reference_substring_dedup(
    texts: list[str | None], window_size: int
) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        expected[doc_id] = (
            [word for index, word in enumerate(words) if index not in removed],
            len(words),
            len(removed),
        )
        seen.update(windows)
    return expected


@pytest.mark.parametrize(
    "min_words, anchor_words, vocabulary", [(13, 6, 2), (5, 2, 6), (4, 4, 9)]
)
def test_removes_exactly_the_duplicate_windows(
    spark, monkeypatch, everything_is_hot, min_words, anchor_words, vocabulary
):
    """The small vocabulary makes every anchor occur in many different contexts."""
    monkeypatch.setattr(substring_dedup, "PAGE_WORDS", 16)
    rng = random.Random(min_words)
    texts = [generate_text(seed, rng.randrange(70), vocabulary) for seed in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "same " * 90,
        "same " * 50,
        *(replace_random_words(generate_text(1, 300), seed, 12) for seed in range(9)),
    ]
    deduplicated = collect_by_id(
        remove_repeated_passages(documents(spark, texts), min_words, anchor_words),
        "text",
        "n_words",
        "n_removed",
    )
    assert {
        doc_id: (words_of(text), *counts)
        for doc_id, (text, *counts) in deduplicated.items()
    } == reference_substring_dedup(texts, min_words)


def test_repeated_passages_returns_maximal_span_and_source(spark):
    passage = generate_text(0, 1000)
    short_passage = generate_text(1, 12)
    texts = {
        -(
            2**63
        ): f"{generate_text(2, 5)} {passage} {generate_text(3, 5)} {short_passage}",
        2**63
        - 1: f"{short_passage} {generate_text(4, 8)} {passage} {generate_text(5, 3)}",
        7: f"{generate_text(6, 40)} {generate_text(6, 40)}",
    }
    assert repeated_passages(documents(spark, texts)).collect() == [
        (2**63 - 1, 20, 1020, -(2**63), 5)
    ]


def test_removal_preserves_whitespace_without_reshuffling_texts(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    passage = generate_text(0, 13)
    deduplicated_df = remove_repeated_passages(
        documents(spark, [f" {passage}\n", f"\tTitle\n\n{passage}\nlast  words\n"])
    )
    assert get_physical_plan(deduplicated_df).count(") Exchange") == 1
    assert collect_by_id(deduplicated_df, "text") == {
        0: f" {passage}\n",
        1: "\tTitle\n\nlast  words\n",
    }
