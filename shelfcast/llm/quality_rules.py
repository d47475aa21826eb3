"""Filter documents using two fixed base rules and a decision list learned from labelled text statistics."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.decision_list import Rule, first_match, learn_rules
from shelfcast.llm.support.batches import map_slices
from shelfcast.llm.support.corpus import (
    binary_labels,
    bounded_sample,
    doc_id,
    draw,
    sanitize_text,
)
from shelfcast.llm.support.words import WORD_BYTES, byte_class, dictionary_encode_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Byte mask for each character count. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_CHARACTER_COUNTS = {
    "word_chars": WORD_BYTES & (np.arange(256) & 0xC0 != 0x80),
    "n_symbols": byte_class("#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_digits": byte_class(string.digits),
    "n_punctuation": byte_class(string.punctuation),
}
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the exact counts listed in ``STATISTICS``, computed over each row's full text.

    ``n_repeat_words`` counts the words covered by repeated trigrams, including their first occurrence. Blank
    lines are not counted, and ``n_dup_lines`` counts lines that duplicate an earlier one. All counts are 0 for
    null or empty text. Each input row produces one output row, including duplicates and null ids.
    Other columns are ignored, and empty input returns no rows.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    return map_slices(docs.select(doc_id(), sanitize_text()), _count, schema)


def quality_features() -> dict[str, Column]:
    """Return the feature columns available to rules, derived from ``text_statistics``."""

    def safe_divide(part: str, total: str) -> Column:
        return F.col(part) / F.greatest(total, F.lit(1))

    return {
        "n_words": F.col("n_words"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "distinct_word_share": safe_divide("n_distinct_words", "n_words"),
        "repeat_word_share": safe_divide("n_repeat_words", "n_words"),
        "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "punctuation_share": safe_divide("n_punctuation", "word_chars"),
    }


def fit_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 100_000,
) -> list[Rule]:
    """Learn rules that reject the documents whose ``label_col`` in ``labels`` is 0.

    Trains on at most ``max_examples`` labelled documents that pass the base rules. Null labels and ids are
    skipped, and conflicting labels resolve to 1. Examples are deduplicated by features and label so that
    duplicates cannot inflate a rule's support. Returns no rules if there are no low-quality examples.
    """
    features = quality_features()
    passing_df = statistics.where(~_fails_base_rules()).select("doc_id", *STATISTICS)
    labelled_df = passing_df.join(binary_labels(labels, label_col), "doc_id")
    examples_df = labelled_df.select(
        "label", *(feature.alias(name) for name, feature in features.items())
    ).distinct()
    sample_df = bounded_sample(examples_df, max_examples, *examples_df.columns)
    table = (
        sample_df.withColumn("draw", draw(*examples_df.columns))
        .toArrow()
        .sort_by("draw")
    )
    return learn_rules(
        {name: table[name].to_numpy() for name in features},
        table["label"].to_numpy() == 0,
    )


def apply_quality_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (first matching learned rule) and ``kept`` to ``text_statistics`` output.

    A text fails the base rules if it has fewer than 50 words (including null and empty text) or if more than half
    of its words are in repeated trigrams. ``kept`` is true if it passes both and matches no learned rule.
    """
    rule_columns = {
        "base_failed": _fails_base_rules(),
        "rejected_by": first_match(rules, quality_features()),
    }
    return statistics.withColumns(rule_columns).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _count(part: pa.RecordBatch) -> tuple:
    contents = part["text"].cast(pa.binary()).to_pylist()
    lines_by_doc = [
        [line for line in content.split(b"\n") if line and not line.isspace()]
        for content in contents
    ]
    line_counts = [len(lines) for lines in lines_by_doc], [
        len(lines) - len(set(lines)) for lines in lines_by_doc
    ]
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            for content in contents
        ]
    )
    character_counts = (
        byte_counts[:, byte_mask].sum(axis=1)
        for byte_mask in _CHARACTER_COUNTS.values()
    )
    return part["doc_id"], *_word_counts(part["text"]), *line_counts, *character_counts


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    """Count the total words, distinct words and words in repeated trigrams for each text."""
    doc_indices, word_ids, vocab = dictionary_encode_words(texts)
    # Factorize (document, word), then (n-gram, next word) twice, so equal trigrams in a document share an id.
    ngram_ids, distinct_keys = pd.factorize(doc_indices * len(vocab) + word_ids)
    for offset in (1, 2):
        ngram_ids, _ = pd.factorize(ngram_ids[:-1] * len(vocab) + word_ids[offset:])
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    repeat_starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    in_repeat = np.zeros(len(word_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    return [
        np.bincount(indices, minlength=len(texts))
        for indices in (
            doc_indices,
            distinct_keys // len(vocab),
            doc_indices[in_repeat],
        )
    ]
