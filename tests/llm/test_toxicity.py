"""Test the toxicity model on held-out texts. The insults "grawlix" and "you ... turnip" are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from shelfcast.llm import toxicity
from shelfcast.llm.support.words import scramble
from shelfcast.llm.toxicity import (
    THRESHOLD,
    Examples,
    FtrlTrainer,
    drop_toxic,
    score_toxicity,
)
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed: int) -> tuple[str, int]:
    """Return a (text, label) pair. "you" and "turnip" are toxic only as a skip-gram; both occur in benign texts too."""
    phrase = [
        "Grawlix!",
        f"you w{seed} turnip",
        f"turnip w{seed} you",
        "turnip",
        "you",
        "",
    ][seed % 6]
    return (
        f"{generate_text(seed, 20, 200)} {phrase} {generate_text(-seed - 10**6, 20, 200)}",
        int(seed % 6 < 2),
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(900)))
    return documents(spark, texts), create_df(
        spark, [*enumerate(labels), (0, 0), (2, None), (None, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return FtrlTrainer(shard_bytes=70_000).fit(*training)


def test_sparse_model_classifies_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1300)))
    scores = collect_by_id(score_toxicity(documents(spark, texts), model), "score")
    assert tuple(int(scores[doc_id] >= THRESHOLD) for doc_id in range(300)) == labels
    assert len(model.weights) < 20 and (model.weights > 0).all()


def test_score_ignores_length_repetition_and_punctuation(spark, model):
    texts = [
        "grawlix",
        "\N{LEFT DOUBLE QUOTATION MARK}GRAWLIX…",
        "grawlix, " * 9,
        "calm " * 300_000 + "grawlix",
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_id(score_toxicity(documents(spark, texts), model), "score")
    assert {scores[doc_id] for doc_id in range(4)} == {scores[0]} and scores[
        0
    ] > THRESHOLD
    assert {scores[doc_id] for doc_id in range(4, len(texts))} == {
        scores[4]
    } and 0 < scores[4] < 0.1
    assert collect_by_id(drop_toxic(documents(spark, texts), model), "text") == dict(
        enumerate(EDGE_CASE_TEXTS, start=4)
    )


def test_model_is_independent_of_partitioning(training, model):
    refitted = FtrlTrainer(shard_bytes=70_000).fit(
        *(df.repartition(5) for df in training)
    )
    np.testing.assert_array_equal(refitted.features, model.features)
    np.testing.assert_allclose(
        [*refitted.weights, refitted.bias], [*model.weights, model.bias]
    )


def test_executor_loss_between_steps_does_not_change_weights(
    training, model, lose_executors_after
):
    steps = lose_executors_after(RDD, "treeReduce", every=15)
    refitted = FtrlTrainer(shard_bytes=70_000).fit(*training)
    np.testing.assert_array_equal(
        [*refitted.weights, refitted.bias], [*model.weights, model.bias]
    )
    assert len(steps) == 30


def test_rare_feature_weight_is_independent_of_shard_count(spark):
    # The rare insult "quimp" is made up for the test.
    rare_examples = [
        (f"{generate_text(seed, 20)} quimp", 1) for seed in range(2000, 2008)
    ]
    texts, labels = zip(*map(example, range(300)), *rare_examples)
    training = documents(spark, texts), create_df(
        spark, enumerate(labels), LABELS_SCHEMA
    )
    unsharded = FtrlTrainer().fit(*training)
    sharded = FtrlTrainer(shard_bytes=4_000).fit(*training)
    assert (
        collect_by_id(score_toxicity(documents(spark, ["quimp"]), sharded), "score")[0]
        >= THRESHOLD
    )
    np.testing.assert_array_equal(sharded.features, unsharded.features)
    np.testing.assert_array_equal(
        [*sharded.weights, sharded.bias], [*unsharded.weights, unsharded.bias]
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(0, 0), (3, 0)], 0, 0.3), ([(0, 1), (3, 1)], 0.7, 1)],
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, low, high):
    docs = documents(spark, EDGE_CASE_TEXTS)
    (score,) = set(
        collect_by_id(
            score_toxicity(
                docs, FtrlTrainer().fit(docs, create_df(spark, labels, LABELS_SCHEMA))
            ),
            "score",
        ).values()
    )
    assert low <= score <= high


def test_ftrl_converges_to_maximum_likelihood_and_l1_drops_uninformative_features():
    rng = np.random.default_rng(0)
    features = rng.random((400, 6)) < 0.3
    labels = (
        rng.random(400) < 1 / (1 + np.exp(2 - features @ [4, 2, 0, 0, 0, -2]))
    ).astype(int)
    examples = Examples.of(zip(range(400), labels, map(np.flatnonzero, features)))
    mle_weights = np.zeros(6)
    mle_bias = 0.0
    for _ in range(5000):
        residuals = labels - 1 / (1 + np.exp(-mle_bias - features @ mle_weights))
        mle_weights = np.maximum(mle_weights + features.T @ residuals / 200, 0)
        mle_bias = mle_bias + residuals.sum() / 200
    unregularized = FtrlTrainer(alpha=0.5, l1=0, dropout=0, epochs=150)
    regularized = FtrlTrainer(l1=6, dropout=0)
    weights, bias = unregularized.descend(
        partial(unregularized.gradient, examples), 6, 0
    )
    np.testing.assert_allclose([*weights, bias], [*mle_weights, mle_bias], atol=0.1)
    sparse_weights, _ = regularized.descend(
        partial(regularized.gradient, examples), 6, 0
    )
    assert (
        np.flatnonzero(sparse_weights).tolist()
        == [0, 1]
        != np.flatnonzero(weights).tolist()
    )


def hashed(text: str) -> set[int]:
    return set(toxicity._extract_hashed_features(pa.array([text]))[1].tolist())


def test_hashed_feature_overlap_matches_unhashed_reference():
    def extract_raw_features(text: str) -> set:
        words = [word.encode() for word in re.findall(r"\w+", text.lower())]
        stems = Counter(
            word[:size]
            for word in set(words)
            for size in toxicity.STEM_BYTES
            if len(word) >= size
        )
        pairs = {
            (distance, *pair)
            for distance in toxicity.PAIR_DISTANCES
            for pair in zip(words, words[distance:])
        }
        return {
            *words,
            *pairs,
            *(
                (stem, min_count)
                for stem in stems
                for min_count in (1, 2)
                if stems[stem] >= min_count
            ),
        }

    texts = [
        "Grawlixes, grawlix! Übel ÜBELSTE",
        "übel grawlixed",
        *(generate_text(seed, 60, 3000) for seed in range(4)),
    ]
    for first in texts:
        for second in texts:
            assert len(hashed(first) & hashed(second)) == len(
                extract_raw_features(first) & extract_raw_features(second)
            )


def test_weights_and_scores_match_reference_ftrl(spark, monkeypatch):
    def hash_int(value: int) -> int:
        return int(scramble(np.array([value % 2**64], np.uint64))[0])

    def score(features) -> float:
        return 1 / (
            1
            + math.exp(
                -math.log(21 / 41)
                - weights[None]
                - sum(weights[feature] for feature in features)
            )
        )

    texts, labels = zip(*map(example, range(60)))
    trainer = FtrlTrainer(
        alpha=1.5, l1=0.3, l2=0.2, dropout=0.4, epochs=2, shard_bytes=4000
    )
    vocabulary = sorted(set().union(*map(hashed, texts[:2])))
    monkeypatch.setattr(
        FtrlTrainer, "_telling", lambda *_: np.array(vocabulary, np.uint32)
    )
    docs, (weights, linear_terms, squared_grads) = documents(spark, texts), (
        defaultdict(float) for _ in range(3)
    )
    digests = collect_by_id(
        docs.selectExpr("doc_id", "xxhash64(text) AS digest"), "digest"
    )
    for step in range(6):
        gradients, epochs, dropout_threshold = (
            defaultdict(float),
            (step + 1) / 3,
            0.4 * 2**64 * (step < 3),
        )
        for doc_id, doc_features in enumerate(map(hashed, texts)):
            if (doc_seed := hash_int(digests[doc_id] + step // 3)) % 3 == step % 3:
                active_features = [
                    feature
                    for i, feature in enumerate(vocabulary)
                    if feature in doc_features
                    and hash_int(doc_seed + i) >= dropout_threshold
                ]
                for feature in [None, *active_features]:
                    gradients[feature] += score(active_features) - labels[doc_id]
        for feature in [None, *vocabulary]:
            prev_squared_grad, squared_grads[feature] = (
                squared_grads[feature],
                squared_grads[feature] + gradients[feature] ** 2,
            )
            linear_terms[feature] += (
                squared_grads[feature] ** 0.5 - prev_squared_grad**0.5
            ) / 1.5 * weights[feature] - gradients[feature]
            thresholded = (
                linear_terms[feature]
                if feature is None
                else max(linear_terms[feature] - 0.3 * epochs, 0)
            )
            weights[feature] = thresholded / (
                (1 + squared_grads[feature] ** 0.5) / 1.5 + 0.2 * epochs
            )
    model = trainer.fit(docs, create_df(spark, enumerate(labels), LABELS_SCHEMA))
    expected = {feature: weights[feature] for feature in vocabulary if weights[feature]}
    assert dict(zip(model.features, model.weights)) == pytest.approx(expected, abs=1e-6)
    assert collect_by_id(score_toxicity(docs, model), "score") == pytest.approx(
        dict(enumerate(map(score, map(hashed, texts))))
    )


def test_unmatched_labels_do_not_count_toward_max_examples(spark, training, model):
    unmatched_labels = spark.range(10_000, 60_000).selectExpr("id", "int(id % 2)")
    refitted = FtrlTrainer(max_examples=900).fit(
        training[0], training[1].union(unmatched_labels)
    )
    np.testing.assert_array_equal(
        [*refitted.weights, refitted.bias], [*model.weights, model.bias]
    )
