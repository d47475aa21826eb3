"""Test token IDs, byte offsets and decoding against sentencepiece, with and without a normalization character map."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelfcast.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.frames import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def with_normalizer(model: bytes, rule_name: str, **options) -> bytes:
    """Append a built-in normalizer spec to the serialized model. Later protobuf fields override earlier ones."""
    spec = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **options
    ).serialized_normalizer_spec()
    return (
        model
        + bytes(
            [
                0x1A,
                len(spec) & 0x7F | 0x80,
                len(spec) >> 7 & 0x7F | 0x80,
                len(spec) >> 14,
            ]
        )
        + spec
    )


@pytest.fixture(
    scope="module",
    params=[
        None,
        ("nmt_nfkc", True, True),
        ("nfkc_cf", False, False),
        ("nmt_nfkc", True, False),
    ],
    ids=str,
)
def both(request, piece_model) -> tuple[PieceCodec, SentencePieceProcessor]:
    model = Path(piece_model).read_bytes()
    if request.param:
        rule_name, add_prefix, collapse_whitespace = request.param
        model = with_normalizer(
            model,
            rule_name,
            add_dummy_prefix=add_prefix,
            remove_extra_whitespaces=collapse_whitespace,
        )
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@given(
    text=st.sampled_from(EDGE_CASE_TEXTS[1:])
    | st.text()
    | st.text("  aeẸ́ﬁ¨㍿ｶﾞ▁\t\n\x01​각\U0001fae8", max_size=12)
)
@settings(deadline=None, database=None, max_examples=600)
def test_ids_offsets_and_decoding_match_sentencepiece(both, text):
    codec, processor = both
    ids, offsets = codec.encode(text.encode())
    expected = processor.encode(text.encode(), return_type="offset_mapping")
    assert ids.tolist() == expected["ids"]
    assert list(pairwise(offsets.tolist())) == expected["offsets"]
    assert codec.decode(ids) == processor.decode(expected["ids"])


def test_spans_cover_full_text_and_ids_round_trip(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    processor = SentencePieceProcessor(model_file=piece_model)
    encoded_df = encode_pieces(documents(spark, texts), piece_model, round_trip=True)
    decoded = collect_by_id(decode_pieces(encoded_df, piece_model), "text")
    for doc_id, (ids, offsets, round_trip) in collect_by_id(
        encoded_df, "ids", "bounds", "decoded"
    ).items():
        text = texts[doc_id] or ""
        assert ids == processor.encode(text) and len(offsets) == len(ids) + 1
        assert (
            "".join(
                text.encode()[start:end].decode()
                for start, end in pairwise(offsets[:200] + offsets[-1:])
            )
            == text
        )
        assert decoded[doc_id] == round_trip == text.replace("▁", " ")


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark, piece_model):
    ids_df = create_df(
        spark,
        [(1, None), (2, []), (3, [None]), (4, [10**6]), (5, [0])],
        "doc_id long, ids array<int>",
    )
    assert collect_by_id(decode_pieces(ids_df, piece_model), "text") == {
        1: "",
        2: "",
        3: " ⁇ ",
        4: " ⁇ ",
        5: " ⁇ ",
    }


def test_rejects_model_without_byte_fallback(piece_model):
    with pytest.raises(ValueError, match="fall back to bytes"):
        PieceCodec(Path(piece_model).read_bytes() + bytes([0x12, 3, 0x98, 0x02, 0]))
