"""Test text statistics against a pure Python reference, and learned rules against ground-truth rules."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import decision_list
from shelfcast.llm.decision_list import Condition, Rule, first_match, learn_rules
from shelfcast.llm.quality_rules import (
    fit_quality_rules,
    apply_quality_rules,
    text_statistics,
)
from shelfcast.llm.queries import read_table
from shelfcast.sources.scratch import materialize
from tests.frames import create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)


def counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len(set(words)),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def examples(seed: int, size: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    features = dict(
        zip(("a", "b", "c", "noise"), np.random.default_rng(seed).random((4, size)))
    )
    return features, (features["a"] > 0.9) | (features["b"] <= 0.3) & (
        features["c"] > 0.6
    )


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "x\n \nx\n \nx \ny\r\ny",
        *(generate_text(seed, seed, 4) for seed in range(60)),
        generate_text(0, 200_000, 80),
    ]
    columns = (
        "n_words",
        "n_distinct_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_by_id(text_statistics(documents(spark, texts)), *columns) == dict(
        enumerate(map(counts, texts))
    )


@pytest.mark.parametrize("seed", range(5))
def test_rule_growing_and_pruning_match_exhaustive_search(seed):
    def compute_gain(condition: Condition) -> float:
        matched_labels = labels[covered & condition.holds(features)]
        return (
            matched_labels.sum()
            * np.log(matched_labels.mean() / labels[covered].mean())
            if matched_labels.any()
            else 0
        )

    (features, labels), (prune_features, prune_labels) = examples(seed, 80), examples(
        100 + seed, 40
    )
    labels[::9] ^= True
    conditions, covered = decision_list._grow(features, labels), np.ones(80, bool)
    for selected in conditions:
        splits = [
            (name, (a + b) / 2)
            for name, values in features.items()
            for a, b in pairwise(sorted(values[covered]))
        ]
        candidates = [
            Condition(name, above, threshold)
            for (name, threshold), above in product(splits, (False, True))
        ]
        assert compute_gain(selected) == pytest.approx(
            max(map(compute_gain, candidates))
        )
        covered &= selected.holds(features)
    assert labels[covered].all()
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    margins = {(): 0} | {
        prefix: (2 * prune_labels[Rule(prefix).holds(prune_features)] - 1).sum()
        for prefix in prefixes
    }
    assert decision_list._prune(conditions, prune_features, prune_labels) == max(
        margins, key=margins.get
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    features, labels = examples(0, 6000)
    rules = learn_rules(
        features, labels ^ (np.random.default_rng(1).random(6000) < 0.05)
    )
    test_features, test_labels = examples(2, 6000)
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules) <= 4


def test_random_or_constant_labels_produce_no_rules():
    features, _ = examples(0, 3000)
    for labels in (
        np.random.default_rng(1).random(3000) < 0.1,
        np.zeros(3000, bool),
        np.ones(3000, bool),
    ):
        assert learn_rules(features, labels) == []


def test_selects_first_matching_rule_without_python_udf(spark):
    rules = [
        Rule((Condition("id", True, 1.5), Condition("id", False, 2))),
        Rule((Condition("id", True, 0),)),
    ]
    result_df = spark.range(4).withColumn(
        "rule", first_match(rules, {"id": F.col("id")})
    )
    assert collect_by_id(result_df, "rule") == {
        0: None,
        1: "id > 0",
        2: "id > 1.5 AND id <= 2",
        3: "id > 0",
    }
    assert "CASE WHEN" in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


def test_learned_rules_generalize_to_held_out_documents(spark, medium_tables):
    stats_df = materialize(
        text_statistics(read_table(spark, medium_tables, "documents"))
    )
    labels_df = read_table(spark, medium_tables, "labels")
    is_held_out = F.xxhash64("doc_id") > 0
    predictions_df = apply_quality_rules(
        stats_df, fit_quality_rules(stats_df, labels_df.where(~is_held_out))
    )
    held_out_pdf = (
        predictions_df.where("NOT base_failed")
        .join(labels_df.where(is_held_out), "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.kept == held_out_pdf.quality).mean() > max(
        0.9, held_out_pdf.quality.mean()
    )


def test_applies_base_and_learned_rules_to_unlabelled_documents(spark):
    texts = [
        (
            generate_text(doc_id, 60 + doc_id % 7).upper()
            if doc_id % 4 == 0
            else generate_text(doc_id, 60 + doc_id % 7)
        )
        for doc_id in range(200)
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}",
        f"{generate_text(2, 25)} {generate_text(3, 49)} {generate_text(2, 25)}",
    ]
    labels_df = create_df(
        spark,
        [
            *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)),
            (1, 0),
            (101, None),
        ],
        "doc_id long, quality int",
    )
    stats_df = text_statistics(documents(spark, texts))
    rules = fit_quality_rules(stats_df, labels_df)
    assert [[condition.feature for condition in rule.conditions] for rule in rules] == [
        ["capital_share"]
    ]
    expected = [(False, doc_id % 4 > 0) for doc_id in range(200)] + [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]
    assert collect_by_id(
        apply_quality_rules(stats_df, rules), "base_failed", "kept"
    ) == dict(enumerate(expected))
