"""Test the sharded prefix trie against a dictionary-based reference. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.parentheses import BalancedParentheses
from shelfcast.llm.prefix_trie import prefix_trie
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, words_saved, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = ids_by_prefix[node], [
            (*node, turn) for turn in children[node]
        ]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        words_saved[node] = sum(map(words_saved.get, child_nodes)) + (
            len(conv_ids) - 1
        ) * len(words_of(node[-1][1] if node else ""))
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                words_saved[node],
                digest,
            )
        )
    return sorted(rows)


def build_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


@given(st.integers(0, 10**6), st.integers(0, 700), st.floats(0.1, 0.9))
@settings(deadline=None, database=None, max_examples=60)
def test_balanced_parentheses_queries_match_stack_reference(
    seed, size, close_probability
):
    rng = random.Random(seed)
    bits = [True]
    parents = [0]
    stack = [0]
    for node in range(1, size + 1):
        while len(stack) > 1 and rng.random() < close_probability:
            bits.append(False)
            stack.pop()
        bits.append(True)
        parents.append(stack[-1])
        stack.append(node)
    tree = BalancedParentheses(np.array(bits + [False] * len(stack)))
    subtrees = [[node] for node in range(size + 1)]
    for node in range(size, 0, -1):
        subtrees[parents[node]] += subtrees[node]
    assert tree.parents().tolist() == parents
    assert tree.subtree_ends().tolist() == [max(subtree) + 1 for subtree in subtrees]
    assert tree.leaves().tolist() == [
        len(set(subtree).difference(parents[1:])) for subtree in subtrees
    ]
    assert tree.deepest().tolist() == [
        tree.depths[subtree].max() for subtree in subtrees
    ]


@pytest.mark.parametrize("shard_turns", [1, 23, 10**6])
def test_trie_is_independent_of_shard_boundaries(spark, monkeypatch, shard_turns):
    rng = random.Random(5)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "tell me\nmore"),
        ("", ""),
    ]
    conversations = {
        rng.randrange(-999, 999): rng.choices(messages, k=rng.randrange(6))
        for _ in range(200)
    }
    conversations |= dict.fromkeys(range(5000, 5080), messages[:3]) | {
        2**63 - 1: messages * 20,
        -(2**63): messages * 15,
    }
    turns_df = create_df(spark, build_turn_rows(conversations), TURNS_SCHEMA)
    ids_df = create_df(spark, zip(conversations), "conv_id long")
    monkeypatch.setattr(
        queries, "prefix_trie", partial(prefix_trie, shard_turns=shard_turns)
    )
    assert sorted(
        queries.trie_report(turns_df.repartition(3), ids_df).collect()
    ) == reference_trie_nodes(conversations)


def test_duplicate_conversations_are_split_across_bounded_shards(spark):
    turn_struct = F.struct(
        F.lit(0).alias("turn"),
        F.lit("user").alias("role"),
        F.lit("hello there").alias("text"),
    )
    trie = prefix_trie(
        spark.range(3000).select(
            F.col("id").alias("conv_id"), F.inline(F.array(turn_struct))
        ),
        shard_turns=200,
    )
    assert sorted(trie.nodes.collect()) == [
        (0, 0, None, 3000, 1, 1, 5998, 0, 1),
        (0, 1, 0, 3000, 0, 1, 5998, 2, 1),
    ]
    assert sorted(trie.endings.collect()) == [
        (0, 1, list(range(first_id, first_id + 100)))
        for first_id in range(0, 3000, 100)
    ]


def test_handles_nulls_ties_duplicates_long_texts_column_conflicts_and_empty_input(
    spark,
):
    long_turn = ("user", "word " * 200_000)
    single_turn_convs = {
        100 + index: [("user", text or "")]
        for index, text in enumerate(EDGE_CASE_TEXTS)
    } | {8: [long_turn], 9: [long_turn]}
    rows = [
        (1, 7, "a", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", "b"),
        (2, 1, "a", "b"),
    ]
    rows += [
        (3, 0, "ab", None),
        (None, 0, "user", "nobody's"),
        *build_turn_rows(single_turn_convs),
    ]
    turns_df = create_df(
        spark,
        [(*row, 0, 0, 0) for row in rows],
        f"{TURNS_SCHEMA}, path int, shard int, position int",
    )
    expected = single_turn_convs | {
        1: [("", ""), ("a", "b")],
        2: [("", ""), ("a", "b"), ("a", "b")],
        3: [("ab", "")],
    }
    assert sorted(queries.trie_report(turns_df).collect()) == reference_trie_nodes(
        expected
    )
    assert queries.trie_report(turns_df.limit(0)).collect() == []
    tied_df = create_df(
        spark,
        [(1, 0, "u", "x"), (1, 0, "u", "y"), (2, 4, "u", "y"), (2, 4, "u", "x")],
        TURNS_SCHEMA,
    )
    assert [row.n_convs for row in prefix_trie(tied_df).nodes.collect()] == [2, 2, 2]
