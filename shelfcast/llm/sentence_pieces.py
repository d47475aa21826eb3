"""SentencePiece tokenization that tracks each piece's byte offsets in the original text.

``piece_normalizer`` normalizes the text by longest-prefix matching against the model's precompiled character
map and records the source offset of each byte. The model then tokenizes the normalized text, and the piece
boundaries are mapped back to the original text through that alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import piece_normalizer
from shelfcast.llm.piece_normalizer import SPACE_MARK, Normalizer, message_fields
from shelfcast.llm.support.batches import map_rows, map_slices, cache_per_worker
from shelfcast.llm.support.corpus import doc_id, sanitize_text

# Protobuf field numbers for the model, its pieces and its trainer spec, followed by piece type enum values.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _KIND = 1, 3
_WHITESPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_USER_DEFINED, _BYTE = 4, 6
# Serialized normalizer spec that overrides the model's: no character map, dummy prefix or whitespace removal.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def encode_pieces(
    docs: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's text, matching the ``sentencepiece`` library without BOS/EOS tokens or sampling.

    Returns ``doc_id``, ``ids`` and ``bounds``, where piece i covers the UTF-8 byte range
    ``[bounds[i], bounds[i + 1])``. If one character produces several pieces, the last covers its bytes and the
    others have empty ranges. With ``round_trip``, a ``decoded`` column holds the text decoded from the ids.

    Produces one row per input row, including duplicates and rows with a null ``doc_id``. Null or empty text has no
    token ids, and long text is not truncated. Other columns are ignored, and empty input returns no rows.
    """
    get_codec = _broadcast_codec(docs, model_file)

    def encode_row(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        ids, offsets = get_codec().encode(text)
        yield (
            (doc_id, ids, offsets, get_codec().decode(ids))
            if round_trip
            else (doc_id, ids, offsets)
        )

    schema = (
        "doc_id long, ids array<int>, bounds array<int>"
        + ", decoded string" * round_trip
    )
    return map_rows(
        docs.select(doc_id(), sanitize_text().cast("binary").alias("text")),
        encode_row,
        schema,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string. Null or out-of-vocabulary token ids map to the unknown token.
    Produces one row per input row, including duplicates and rows with a null ``doc_id``.
    """
    get_codec = _broadcast_codec(encoded, model_file)

    def decode_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], [
            get_codec().decode(ids.values.fill_null(-1).to_numpy())
            for ids in batch["ids"]
        ]

    token_ids = encoded.select(doc_id(), F.coalesce("ids", F.array()).alias("ids"))
    return map_slices(token_ids, decode_batch, "doc_id long, text string", "ids")


def vocabulary(model_file: str) -> list[bytes]:
    """Return the text of each NORMAL piece in the model, with whitespace markers replaced by spaces."""
    pieces = (
        dict(message_fields(value))
        for field_number, value in message_fields(Path(model_file).read_bytes())
        if field_number == _PIECES
    )
    return [
        piece[_TEXT].replace(SPACE_MARK, b" ")
        for piece in pieces
        if piece.get(_KIND, 1) == 1
    ]


def _broadcast_codec(df: DataFrame, model_file: str):
    model = Path(model_file).read_bytes()
    # Build the codec once on the driver so an unsupported model fails before any task starts.
    PieceCodec(model)
    return cache_per_worker(df.sparkSession, PieceCodec, model)


class PieceCodec:
    """Encoder and decoder for a SentencePiece model.

    The model must enable byte fallback so that every piece has a known byte length. It must also use the
    whitespace marker as a word prefix and have no user-defined pieces.
    """

    def __init__(self, model: bytes):
        fields = {_PIECES: [], _TRAINER: [], _NORMALIZER: []}
        for field_number, value in message_fields(model):
            fields.setdefault(field_number, []).append(value)
        pieces = [dict(message_fields(piece)) for piece in fields[_PIECES]]
        trainer_spec, normalizer_spec = (
            dict(message_fields(b"".join(fields[n]))) for n in (_TRAINER, _NORMALIZER)
        )
        texts = [piece[_TEXT].replace(SPACE_MARK, b" ") for piece in pieces]
        escapes_whitespace = normalizer_spec.get(
            piece_normalizer.ESCAPE_WHITESPACES, True
        )
        if (
            not escapes_whitespace
            or trainer_spec.get(_WHITESPACE_AS_SUFFIX)
            or b" " not in texts
        ):
            raise ValueError("The model must mark the space in front of a word.")
        if not trainer_spec.get(_BYTE_FALLBACK) or any(
            piece.get(_KIND) == _USER_DEFINED for piece in pieces
        ):
            raise ValueError(
                "The model must fall back to bytes and have no user-defined pieces."
            )
        self.widths = np.array(
            [
                1 if piece.get(_KIND) == _BYTE else len(text)
                for piece, text in zip(pieces, texts)
            ]
        )
        self.normalizer = Normalizer(normalizer_spec)
        self.model = SentencePieceProcessor(model_proto=model)
        self.merger = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 text, returning token ids and source byte offsets (each piece's start, then the final end)."""
        normalized, source_offsets = self.normalizer.apply(text)
        ids = (
            self.merger.encode_as_numpy(normalized)
            if normalized
            else np.empty(0, np.int32)
        )
        return ids, source_offsets[np.concatenate([[0], np.cumsum(self.widths[ids])])]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, mapping out-of-vocabulary ids to the unknown token."""
        in_vocab = (ids >= 0) & (ids < len(self.widths))
        return (
            self.model.decode(np.where(in_vocab, ids, self.model.unk_id()).tolist())
            if len(ids)
            else ""
        )
