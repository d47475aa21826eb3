"""Test sequence packing against a sequential best-two-fit reference, and token IDs against the tokenizer."""

from __future__ import annotations

import random
from itertools import accumulate, combinations
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import token_encoder
from shelfcast.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    token_pieces,
)
from shelfcast.llm.queries import WORD_TOKENIZER, tokenizer_file
from shelfcast.llm.support import words
from shelfcast.llm.token_encoder import ID_TYPE, TokenEncoder
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        seq = []
        for length in list(remaining):
            if sum(seq) + length <= capacity:
                seq.append(remaining.pop(remaining.index(length)))
        swap_pairs = [
            pair
            for pair in combinations(remaining, 2)
            if seq[-1] < sum(pair) <= capacity - sum(seq[:-1])
        ]
        if swap_pairs and len(seq) > 1:
            remaining.append(seq.pop())
            seq += [
                remaining.pop(remaining.index(length))
                for length in max(swap_pairs, key=lambda pair: (sum(pair), min(pair)))
            ]
        remaining.sort(reverse=True)
        sequences.append(sorted(seq, reverse=True))
    return sequences


def compute_packing_layouts(lengths: list[int], capacity: int) -> list[list[int]]:
    counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    return [layout for layout, repeats in best_two_fit(counts) for _ in range(repeats)]


@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 12)), max_size=9))
@settings(deadline=None, database=None, max_examples=300)
def test_layouts_match_sequential_reference(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert compute_packing_layouts(lengths, 30) == reference_packing(lengths, 30)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert compute_packing_layouts([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


def test_layout_count_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(0, 10**10, 257) * (np.arange(257) > 0)
    assert len(list(best_two_fit(counts))) < 3 * 256


def test_pack_pieces_matches_sequential_reference(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    lengths = [rng.choice([17, rng.randint(1, 64)]) for _ in range(300)]
    rows = [(doc_id, 0, length, -1) for doc_id, length in enumerate(lengths)]
    packed_pdf = (
        pack_pieces(
            create_df(spark, rows, "doc_id long, piece int, length long, offset int"),
            64,
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(zip(packed_pdf.doc_id, packed_pdf.length)) == list(enumerate(lengths))
    sequences = [
        seq for _, seq in packed_pdf.sort_values("offset").groupby("sequence_id")
    ]
    assert [list(seq.length) for seq in sequences] == reference_packing(lengths, 64)
    assert all(
        list(seq.offset) == [0, *accumulate(seq.length)][:-1] for seq in sequences
    )


@pytest.mark.parametrize("length", [0, 65, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        pack_pieces(
            create_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"),
            64,
        )


@pytest.fixture(scope="module")
def encoder(word_tokenizer) -> TokenEncoder:
    return TokenEncoder(Path(word_tokenizer).read_text(encoding="utf-8"))


FRAGMENTS = [*"aJsÉßİǅªΣ1.,'<=  \n\x1c\xa0\u030c\u0338", "'LL", "the", "<|endoftext|>"]


@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    with patch.object(token_encoder, "REMEMBERED_IDS", 500):
        ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.by_word
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_hash_collisions_do_not_affect_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(words, "scramble", np.zeros_like)
    texts = ["y水1ф", "djf5xWMb", "plain words"]
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts))[0].tolist() == sum(expected, [])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_token_ids(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 3000), "a " * 127]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    packed_df = pack_pieces(
        token_pieces(documents(spark, texts), tokenizer_file(name), capacity=128), 128
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 128
    reconstructed = [[] for _ in texts]
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(reconstructed[piece.doc_id]) == 128 * piece.piece
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
