"""Test the shared LLM utilities against plain Python reference results."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.support import corpus
from shelfcast.llm.support.batches import slices
from shelfcast.llm.support.components import connected_components
from shelfcast.llm.support.corpus import bounded_sample, keep_documents, replace_texts
from shelfcast.llm.support.ordering import with_position
from shelfcast.llm.support.skew import HotKeys
from shelfcast.llm.support.words import HashedWords, dictionary_encode_words
from shelfcast.sources.scratch import Workspace
from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.llm.corpora import collect_by_id, words_of

TEXTS = st.lists(
    st.text("ab\x00é \t\n\x0b\x1c ", max_size=60) | st.text("a ", max_size=80),
    min_size=1,
    max_size=6,
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashes_uniquely_identify_words_and_ngrams(texts, ngram_size):
    hashed = HashedWords.of(pa.array(["skipped", *texts])[1:])
    words = [words_of(text) for text in texts]
    assert hashed.counts.tolist() == [len(doc_words) for doc_words in words]
    ngrams = [
        tuple(doc_words[start : start + ngram_size])
        for doc_words in words
        for start in range(len(doc_words))
    ]
    hashes = hashed.grams(ngram_size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_length_and_content_differences_do_not_cancel_in_hash():
    assert len(set(HashedWords.of(pa.array(["y水1ф djf5xWMb"])).hashes)) == 2


@given(TEXTS)
@settings(deadline=None, database=None)
def test_dictionary_encoding_round_trips(texts):
    doc_indices, codes, vocabulary = dictionary_encode_words(pa.array(texts))
    assert list(zip(doc_indices, vocabulary.take(codes).to_pylist())) == [
        (n, w) for n, text in enumerate(texts) for w in words_of(text)
    ]


def test_slices_are_bounded_and_do_not_split_items():
    assert list(slices(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slices(np.array([], int), 10)) == []


def test_salted_join_balances_hot_key_and_matches_plain_join(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    hot_keys = HotKeys.counted(skewed_df, ["key"])
    assert (
        hot_keys.salted(skewed_df)
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1200
    )
    assert_same_rows(
        hot_keys.join(skewed_df, lookup_df, "left"),
        skewed_df.join(lookup_df, "key", "left"),
    )


def test_positions_are_prefix_sums_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    with Workspace(spark) as workspace:
        positions_df = with_position(
            workspace, spark.range(500).repartition(3), ["id"], F.col("id")
        )
        assert collect_by_id(positions_df, "position") == {
            n: n * (n - 1) // 2 for n in range(500)
        }


def test_connected_components_handles_chains_stars_and_self_loops(
    spark, everything_is_hot
):
    shuffled_nodes = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *zip(range(-5, 20), range(-4, 21)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, n) for n in range(200, 299)),
        (7000, 7000),
    ]
    with Workspace(spark) as workspace:
        actual = collect_by_id(
            connected_components(
                workspace, create_df(spark, edges * 2, "a long, b long")
            ),
            "component",
            "size",
        )
    components = range(-5, 21), range(100, 130), range(200, 300)
    assert actual == {
        node: (component[0], len(component))
        for component in components
        for node in component
    }


@pytest.mark.parametrize("apply", [keep_documents, replace_texts])
def test_deduplicates_ids_once_and_keeps_the_evaluated_row(spark, monkeypatch, apply):
    calls, deduplicate = [], corpus.one_row_per_id
    monkeypatch.setattr(
        corpus, "one_row_per_id", lambda docs: calls.append(docs) or deduplicate(docs)
    )
    rows = [
        (1, "a", "lesser"),
        (1, "b", "greater"),
        (2, "a", "unwanted"),
        (3, "c", None),
        (None, "d", "no id"),
    ]
    result_df = apply(
        create_df(spark, rows, "doc_id long, text string, source string"),
        lambda texts: texts.filter("text > 'a'"),
    )
    assert collect_by_id(result_df, "text", "source") == {
        1: ("b", "greater"),
        3: ("c", None),
    }
    assert len(calls) == 1


def test_bounded_sample_is_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(5000, numPartitions=num_partitions), 70, "id")
        for num_partitions in (1, 7)
    )
    assert first_df.count() == 70
    assert_same_rows(first_df, second_df)
