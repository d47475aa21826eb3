"""Test Lyndon arrays and periodic run detection against brute-force references on synthetic text."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.lyndon import lyndon_array, maximal_runs
from shelfcast.llm.periodic_runs import collapse_runs, periodic_runs
from shelfcast.llm.queries import run_report
from tests.frames import create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)

PERIODIC_TEXTS = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 6)), max_size=5
).map(lambda parts: "".join(root * repeats for root, repeats in parts))
SYMBOLS = st.text("ab", max_size=40) | st.builds(
    lambda text, repeats: text * repeats, PERIODIC_TEXTS, st.integers(1, 4)
)


def brute_force_runs(
    words, min_exponent: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return all maximal runs as (start, length, period), keeping the smallest period for each span."""
    min_periods = {}
    codes = np.unique(np.array(list(words), object), return_inverse=True)[1]
    for period in range(1, len(words) // min_exponent + 1):
        is_repeat = codes[period:] == codes[:-period]
        for start, end in (
            np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            if (length := end + period - start) >= max(
                min_words, min_exponent * period
            ):
                min_periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def reference_run_summary(words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), " ".join(remove_repeated_words(words, runs))
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else [None] * 4
    )
    return (
        len(runs),
        *longest_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


@given(SYMBOLS, st.booleans())
@settings(deadline=None, database=None, max_examples=400)
def test_lyndon_array_gives_distance_to_next_smaller_suffix(text, reverse):
    codes = [-ord(char) if reverse else ord(char) for char in text]
    expected = [
        next(
            end
            for end in range(start + 1, len(text) + 1)
            if codes[end:] < codes[start:]
        )
        - start
        for start in range(len(text))
    ]
    assert lyndon_array(text, reverse) == expected


@given(SYMBOLS, st.integers(2, 5), st.integers(1, 9))
@settings(deadline=None, database=None, max_examples=400)
def test_maximal_runs_match_brute_force(text, min_exponent, min_length):
    assert maximal_runs(text, min_exponent, min_length) == brute_force_runs(
        text, min_exponent, min_length
    )


@pytest.mark.parametrize("min_exponent, min_words", [(4, 6), (2, 2), (3, 3), (5, 12)])
def test_candidate_span_filter_misses_no_runs(spark, min_exponent, min_words):
    rng = random.Random(min_exponent)

    def generate_nested_repeats(depth: int) -> list[str]:
        if not depth:
            return [f"w{rng.randrange(rng.choice([2, 1000]))}"]
        root = [
            word
            for _ in range(rng.randint(1, 3))
            for word in generate_nested_repeats(rng.randrange(depth))
        ]
        return (root * 8)[: rng.randint(1, 7 * len(root))]

    texts = [
        "".join(
            word + rng.choice(" \n\t")
            for _ in range(4)
            for word in generate_nested_repeats(2)
        )
        for _ in range(150)
    ]
    actual = collect_by_id(
        collapse_runs(
            documents(spark, texts + EDGE_CASE_TEXTS), min_exponent, min_words
        ),
        "runs",
        "text",
    )
    for doc_id, words in enumerate(map(words_of, texts + EDGE_CASE_TEXTS)):
        runs = brute_force_runs(words, min_exponent, min_words)
        assert [tuple(run.values()) for run in actual[doc_id][0]] == runs
        assert words_of(actual[doc_id][1]) == remove_repeated_words(words, runs)


def test_collapse_runs_preserves_whitespace_in_retained_text(spark):
    texts = [
        "\n é  no\tno no no\nno no no\n\nend ",
        "No no no no no no",
        "la di " * 4 + "la",
    ]
    assert collect_by_id(collapse_runs(documents(spark, texts)), "text") == {
        0: "\n é  no\n\nend ",
        1: texts[1],
        2: "la di",
    }


def test_detects_long_runs_and_periods_without_shuffle(spark):
    runs_df = periodic_runs(
        documents(
            spark, ["so " * 300_000, "start " + f"{generate_text(0, 30_000)} " * 5]
        )
    )
    assert sorted(runs_df.collect()) == [(0, 0, 300_000, 1), (1, 1, 150_000, 30_000)]
    assert "Exchange" not in get_physical_plan(runs_df)


def test_report_handles_ties_nulls_duplicates_column_conflicts_and_empty_input(spark):
    texts = ["x " * 8 + "a b " * 4 + "y " * 8, ("a " * 6 + "b ") * 4, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs_df = create_df(
        spark,
        [(*row, 1, 2, 3) for row in rows],
        "doc_id long, text string, runs int, start int, longest int",
    )
    expected = [
        (doc_id, *reference_run_summary(words_of(text))) for doc_id, text in rows
    ]
    assert sorted(map(tuple, run_report(docs_df).collect()), key=str) == sorted(
        expected, key=str
    )
    assert run_report(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two whole periods"):
        collapse_runs(docs_df, min_exponent=1)
