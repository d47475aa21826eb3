"""Test suffix array construction and line deduplication against pure Python reference implementations."""

from __future__ import annotations

import random
from itertools import takewhile

import pytest

from shelfcast.llm import queries, suffix_array
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.suffix_array import build_suffix_array
from shelfcast.llm.support.corpus import WHITE_SPACE
from shelfcast.sources.scratch import Workspace
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents


def common_prefix(first, second) -> list:
    return [
        a for a, _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    ]


def reference_line_dedup(
    texts: list[str | None], min_chars: int, min_lines: int
) -> dict[int, tuple[str, int]]:
    seen_suffixes, results = [], {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        line_numbers = [
            line_no for line_no, line in enumerate(lines) if line.strip(WHITE_SPACE)
        ]
        non_blank, removed, longest_run = (
            [lines[line_no].strip(WHITE_SPACE) for line_no in line_numbers],
            set(),
            0,
        )
        for start in range(len(non_blank)):
            run = max(
                (common_prefix(non_blank[start:], suffix) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed.update(line_numbers[start : start + len(run)])
                longest_run = max(longest_run, len(run))
            seen_suffixes.append(non_blank[start:])
        results[doc_id] = (
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            ),
            longest_run,
        )
    return results


def test_suffix_array_order_and_lcp_match_reference(spark, setting, everything_is_hot):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(2)
    sequences = [rng.choices([3, 8], k=rng.randint(1, 12)) for _ in range(25)] + [
        [3] * 13
    ] * 2
    symbols = [
        (doc_id, offset, symbol, len(seq) - offset)
        for doc_id, seq in enumerate(sequences)
        for offset, symbol in enumerate(seq)
    ]
    occurrences = {}
    for doc_id, offset, *_ in symbols:
        occurrences.setdefault(tuple(sequences[doc_id][offset:]), []).append(
            (doc_id, offset)
        )
    sorted_suffixes = sorted(occurrences)
    with Workspace(spark) as workspace:
        entries_df = build_suffix_array(
            workspace,
            create_df(spark, symbols, "doc_id long, place int, name long, room int"),
        ).entries
        assert collect_by_id(entries_df, "doc_id", "place", "size", "lcp") == {
            position: (
                *occurrences[suffix][0],
                len(occurrences[suffix]),
                len(common_prefix(suffix, prev_suffix)),
            )
            for position, (suffix, prev_suffix) in enumerate(
                zip(sorted_suffixes, [(), *sorted_suffixes])
            )
        }


@pytest.mark.parametrize("min_chars, min_lines", [(1, 1), (9, 1), (4, 3)])
def test_line_dedup_matches_reference(
    spark, monkeypatch, everything_is_hot, min_chars, min_lines
):
    monkeypatch.setattr(suffix_array, "FAN", 6 * min_chars + 1)
    rng = random.Random(min_chars)
    lines = ["a", "a", " a\r", "bb", "bb", "ccc", "a long line", "", "  "]
    texts = [
        "\n".join(rng.choices([*lines, f"only {doc_id}"], k=rng.randrange(14)))
        for doc_id in range(70)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[3], "\n".join(["z"] * 14)]
    deduped_df = remove_repeated_lines(documents(spark, texts), min_chars, min_lines)
    assert collect_by_id(deduped_df, "text", "longest_run") == reference_line_dedup(
        texts, min_chars, min_lines
    )


def test_removes_short_line_only_within_longer_duplicate_run(spark):
    notice = "All rights reserved by the made-up company of this test."
    texts = {
        -1: f"one\n{notice}\n}}",
        5: f"two\n{notice}\n\n}}\nend",
        9: "three\n}",
        10: None,
    }
    assert collect_by_id(
        remove_repeated_lines(documents(spark, texts), 40),
        "text",
        "n_lines",
        "n_removed",
        "longest_run",
    ) == {
        -1: (texts[-1], 3, 0, 0),
        5: ("two\n\nend", 5, 2, 2),
        9: (texts[9], 2, 0, 0),
        10: ("", 0, 0, 0),
    }


def test_query_keeps_only_first_occurrence_of_short_footer(spark, tmp_path):
    # The pages and footers are synthetic test data.
    texts = [
        f"page {doc_id}\n{('All rights reserved.', '*')[doc_id % 2]}"
        for doc_id in range(30)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(
        queries.line_dedup(spark, str(tmp_path)), "text", "n_removed"
    ) == {
        doc_id: (text, 0) if doc_id < 2 else (f"page {doc_id}", 1)
        for doc_id, text in enumerate(texts)
    }


def test_heavily_repeated_line_counts_as_single_run(spark):
    deduped_df = remove_repeated_lines(
        documents(spark, ["again\n" * 10_000 + "end", "end\n" + "again\n" * 700])
    )
    assert collect_by_id(deduped_df, "text", "n_removed", "longest_run") == {
        0: ("again\nend", 9999, 9999),
        1: ("", 701, 700),
    }
