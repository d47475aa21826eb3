"""Language identification using unigram models marginalised over segmentations.

All languages share a fixed vocabulary of subword pieces, and each has its own piece probabilities. A word's
likelihood is the sum over all its segmentations, computed with the forward algorithm, and a text's likelihood
is the product over its words. The probabilities are fitted by expectation-maximisation: tasks run
forward-backward over the distinct training words, and Spark aggregates the expected counts.

Text is normalised to lowercase letters. The vocabulary includes every byte as a fallback, so any script can be scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.piece_lattice import WINDOW, PieceTrie, Segmentations
from shelfcast.llm.support.batches import map_slices, cache_per_worker, slices
from shelfcast.llm.support.corpus import doc_id, draw, sanitize_text
from shelfcast.llm.support.words import dictionary_encode_words, utf8_bytes
from shelfcast.session import task_count
from shelfcast.sources.scratch import Workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Each distinct word is scored once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 8 * 2**20
_LATTICE_CELLS = 2**19
# Interpolation weight of the cross-language mean, so that an unseen piece cannot rule out a language.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram model. ``log_probabilities`` has shape ``(len(pieces), len(languages))``."""

    pieces: list[bytes]
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    docs: DataFrame,
    vocabulary: Iterable[bytes],
    docs_per_language: int = 5000,
    iterations: int = 4,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows where ``lang`` is null.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by text hash.
    Priors use the row counts before sampling. In ``vocabulary``, a leading space marks the start of a word.
    """
    spark = docs.sparkSession
    pieces = sorted({*vocabulary, *(bytes([byte]) for byte in range(256))} - {b""})
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    log_probabilities = np.full(
        (len(pieces), len(lang_counts)), -np.log(len(pieces)), np.float32
    )
    if not len(lang_counts):
        return LanguageModel(pieces, [], np.empty(0), log_probabilities)
    languages = spark.createDataFrame(
        lang_counts.append_column("language", pa.array(range(len(lang_counts))))
    )
    sample = labelled.join(F.broadcast(languages), "lang").filter(
        draw("text") * F.col("count") < docs_per_language
    )
    get_trie = cache_per_worker(spark, PieceTrie, pieces)
    with Workspace(spark) as workspace:
        schema = "language long, word string, n long"
        partial_counts = map_slices(
            sample.select("language", "text"),
            _word_counts,
            schema,
            slice_bytes=_SLICE_BYTES,
        )
        totals = partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        words = workspace.stage(totals.repartition(task_count(spark)))
        for _ in range(iterations):
            log_probabilities = _smoothed_log_probabilities(
                _expected_counts(words, get_trie, log_probabilities)
            )
    counts = lang_counts["count"].to_numpy()
    return LanguageModel(
        pieces,
        lang_counts["lang"].to_pylist(),
        np.log(counts / counts.sum()),
        log_probabilities,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full text, returning ``doc_id``, ``lang_pred`` and its posterior ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties are broken by language name. Returns one row per input row, including duplicates and null
    ids. Other columns are ignored. Empty input returns no rows.
    """
    get_trie = cache_per_worker(docs.sparkSession, PieceTrie, model.pieces)
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors

    def predict_batch(part: pa.RecordBatch) -> tuple:
        best = np.full(len(part), -1)
        score = np.zeros(len(part))
        has_letters = pc.match_substring_regex(part["text"], r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if len(log_priors) and has_letters.any():
            log_joint = (
                log_likelihoods(
                    part["text"].filter(has_letters), get_trie(), log_probs_bc.value
                )
                + log_priors
            )
            best[has_letters] = log_joint.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return part["doc_id"], labels[best], score

    slice_bytes = _SLICE_BYTES // (1 + len(log_priors) // 32)
    texts = docs.select(doc_id(), sanitize_text())
    return map_slices(
        texts,
        predict_batch,
        "doc_id long, lang_pred string, score double",
        slice_bytes=slice_bytes,
    )


def log_likelihoods(
    texts: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return a text-by-language matrix of log-likelihoods, marginalised over all segmentations."""
    doc_indices, codes, words = _encode_normalized_words(texts)
    word_scores = np.zeros((len(words), log_probabilities.shape[1]))
    for segmentations, word_slice in _iter_segmentation_batches(
        words, trie, log_probabilities.shape[1]
    ):
        word_scores[word_slice] = segmentations.log_likelihoods(log_probabilities)
    return np.stack(
        [
            np.bincount(doc_indices, column[codes], len(texts))
            for column in word_scores.T.copy()
        ],
        axis=1,
    )


def _encode_normalized_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Like ``dictionary_encode_words``, but normalise each word to space-prefixed runs of lowercase letters."""
    doc_indices, codes, words = dictionary_encode_words(texts)
    prefixed = pc.binary_join_element_wise(
        "", pc.utf8_lower(words).cast(pa.string()), " "
    )
    encoded = pc.ascii_rtrim(
        pc.replace_substring_regex(prefixed, r"[^\p{L}\p{M}]+", " "), " "
    ).dictionary_encode()
    return doc_indices, encoded.indices.to_numpy()[codes], encoded.dictionary


def _iter_segmentation_batches(
    words: pa.Array, trie: PieceTrie, n_cols: int
) -> Iterator[tuple[Segmentations, slice]]:
    """Yield the segmentations and slice of each batch of words, keeping the lattice size bounded."""
    data, offsets = utf8_bytes(words)
    for word_slice in slices(
        np.minimum(np.diff(offsets), WINDOW), _LATTICE_CELLS // max(n_cols, 4)
    ):
        yield Segmentations(
            trie, data, offsets[word_slice.start : word_slice.stop + 1]
        ), word_slice


def _word_counts(part: pa.RecordBatch) -> tuple:
    doc_indices, codes, words = _encode_normalized_words(part["text"])
    packed_keys, counts = np.unique(
        part["language"].to_numpy()[doc_indices] << 32 | codes, return_counts=True
    )
    return packed_keys >> 32, words.take(packed_keys & 0xFFFFFFFF), counts


def _expected_counts(
    words: DataFrame, get_trie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected piece counts per language under the current probabilities (the E-step)."""
    log_probs_bc = words.sparkSession.sparkContext.broadcast(log_probabilities)
    shape = log_probabilities.shape

    def compute_partial_counts(part: pa.RecordBatch) -> tuple:
        counts = np.zeros(shape).ravel()
        for segmentations, word_slice in _iter_segmentation_batches(
            part["word"], get_trie(), 1
        ):
            language, n = (
                part[name].to_numpy()[word_slice] for name in ("language", "n")
            )
            for word, piece, posterior in segmentations.edge_posteriors(
                lambda i, piece: log_probs_bc.value[piece, language[i]]
            ):
                np.add.at(
                    counts, piece * shape[1] + language[word], posterior * n[word]
                )
        nonzero = np.flatnonzero(counts)
        return nonzero, counts[nonzero]

    partial_counts = map_slices(
        words, compute_partial_counts, "cell long, n double", "word"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    log_probs_bc.destroy()
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), log_probabilities.size
    ).reshape(shape)


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    counts = counts + 1 / len(counts)
    language_probs = counts / counts.sum(axis=0)
    background_probs = (1 - _SMOOTHING) * language_probs.mean(
        axis=1, keepdims=True
    ) + _SMOOTHING / len(counts)
    return np.log(
        (1 - _SMOOTHING) * language_probs + _SMOOTHING * background_probs
    ).astype(np.float32)
