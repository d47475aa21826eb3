"""Tests for the lattice against brute-force segmentation, and for the model on held-out synthetic-language texts."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_id
from shelfcast.llm.language_id import fit_languages, identify_languages, log_likelihoods
from shelfcast.llm.piece_lattice import WINDOW, PieceTrie, Segmentations
from shelfcast.llm.sentence_pieces import vocabulary
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

PIECES = [b" ", b"a", b"b", b"ab", b"ba", b" a", b"aba", b" abab", b"bbb"]
LOG_PROBABILITIES = np.log(
    np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
)
# The first two languages use the same letters, so only longer pieces distinguish them.
SYLLABLES = {
    "aa": ["ta", "ne", "ri", "so"],
    "bb": ["at", "en", "ir", "os"],
    "cc": ["жа", "ну", "ლა", "語"],
}


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def test_likelihood_sums_over_all_segmentations():
    texts = {
        "abab ABA, bbbb!": b" abab aba bbbb",
        "a a 42 b-a": b" a a b a",
        "": b"",
        "babababab": b" babababab",
    }
    expected = [
        sum(
            np.exp(LOG_PROBABILITIES[path].sum(axis=0))
            for path in enumerate_segmentations(normalized)
        )
        for normalized in texts.values()
    ]
    np.testing.assert_allclose(
        log_likelihoods(pa.array(list(texts)), PieceTrie(PIECES), LOG_PROBABILITIES),
        np.log(expected),
    )


def test_expected_counts_match_weighted_average_over_segmentations():
    words = [b" ababa", b"b", b"bbbab"]
    log_probs = LOG_PROBABILITIES[:, 0]
    lattice = Segmentations(
        PieceTrie(PIECES),
        np.frombuffer(b"".join(words), np.uint8),
        np.cumsum([0, *map(len, words)]),
    )
    ((_, piece_ids, posteriors),) = lattice.edge_posteriors(
        lambda _, piece_ids: log_probs[piece_ids]
    )
    expected = sum(
        np.average(
            [np.bincount(path, minlength=len(PIECES)) for path in paths],
            0,
            [np.exp(log_probs[path].sum()) for path in paths],
        )
        for paths in (list(enumerate_segmentations(word)) for word in words)
    )
    np.testing.assert_allclose(np.bincount(piece_ids, posteriors), expected)


def reference_forward_sums(word: bytes, log_probs: dict[bytes, float]) -> list[float]:
    """Run the forward algorithm byte by byte and return the log probability of each prefix."""
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(end - 5, 0), end)
            if word[start:end] in log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[word[start:end]] for start in starts]
            )
        )
    return forward


def test_likelihood_of_long_text_without_spaces_matches_reference():
    lengths = [3, *range(WINDOW - 3, WINDOW + 7), 2 * WINDOW - 1, 2 * WINDOW, 3000]
    texts = [
        "".join(random.Random(length).choices("ab", k=length)) for length in lengths
    ]
    expected = [
        reference_forward_sums(
            f" {text}".encode(), dict(zip(PIECES, LOG_PROBABILITIES))
        )[-1]
        for text in texts
    ]
    np.testing.assert_allclose(
        log_likelihoods(pa.array(texts), PieceTrie(PIECES), LOG_PROBABILITIES), expected
    )


def test_fit_matches_reference_expectation_maximization(spark):
    texts = {"xx": f"abab ba ba {'abbba' * 130}", "yy": "bbb a aba"}
    docs_df = create_df(spark, texts.items(), "lang string, text string")
    model = fit_languages(docs_df, PIECES, iterations=2)
    expected = np.full(model.log_probabilities.shape, -np.log(len(model.pieces)))
    for _ in range(2):
        counts = np.zeros_like(expected)
        for language_index, text in enumerate(texts.values()):
            log_probs = dict(zip(model.pieces, expected[:, language_index].tolist()))
            for word in (f" {token}".encode() for token in text.split()):
                forward = reference_forward_sums(word, log_probs)
                backward = reference_forward_sums(
                    word[::-1],
                    {piece[::-1]: log_prob for piece, log_prob in log_probs.items()},
                )[::-1]
                for start, piece in product(range(len(word)), PIECES):
                    if word.startswith(piece, start):
                        edge_log_prob = (
                            forward[start]
                            + log_probs[piece]
                            + backward[start + len(piece)]
                        )
                        counts[model.pieces.index(piece), language_index] += np.exp(
                            edge_log_prob - forward[-1]
                        )
        expected = language_id._smoothed_log_probabilities(counts)
    np.testing.assert_allclose(model.log_probabilities, expected, atol=1e-4)


@pytest.fixture(scope="module")
def model(spark, piece_model):
    rows = [
        (generate_language_text(language, seed, 30), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    docs_df = create_df(
        spark, [*rows, (None, "aa"), ("unlabelled", None)], "text string, lang string"
    )
    return fit_languages(
        docs_df, vocabulary(piece_model), docs_per_language=30, iterations=2
    )


def test_identifies_language_of_held_out_texts(spark, model):
    languages = [*SYLLABLES] * 40
    texts = [
        generate_language_text(language, 1000 + seed, 6).title()
        for seed, language in enumerate(languages)
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == languages
    assert all(0.5 < score <= 1 for _, score in predictions.values())
    np.testing.assert_allclose(
        np.exp(model.log_probabilities.astype(float)).sum(axis=0), 1, rtol=1e-4
    )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    texts = [
        f"{generate_language_text('aa', 0, 20_000)} {generate_language_text('cc', 0, 60_000)}",
        "жану" * 50_000,
        "12 + 3 = 15 \N{GRINNING FACE}",
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [predictions[doc_id] for doc_id in range(6)] == [
        ("cc", 1),
        ("cc", 1),
        *[("und", 0)] * 4,
    ]
    assert all(
        predictions[doc_id][0] in SYLLABLES and 1 / 3 <= predictions[doc_id][1] <= 1
        for doc_id in range(6, len(texts))
    )


@pytest.mark.parametrize(
    "languages, expected", [([], ("und", 0)), (["zz", "yy"], ("yy", 0.5))]
)
def test_handles_empty_model_and_tied_languages(spark, languages, expected):
    model = fit_languages(
        create_df(
            spark,
            [("ab", language) for language in languages],
            "text string, lang string",
        ),
        PIECES,
        iterations=1,
    )
    assert collect_by_id(
        identify_languages(documents(spark, ["ba"]), model), "lang_pred", "score"
    ) == {0: expected}
