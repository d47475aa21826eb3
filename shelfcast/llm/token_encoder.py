"""Batch tokenization that produces the same token ids as the ``tokenizers`` library."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfcast.llm.support.batches import counts_to_offsets
from shelfcast.llm.support.corpus import WHITE_SPACE

ID_TYPE = np.dtype("<u4")
# An encoder's cache is cleared once it exceeds this many token ids (about a million words, or 130 MB).
REMEMBERED_IDS = 2**22
# None of these letters combines with an adjacent character during normalization.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class _WordTokenCache(dict):
    """Cache of packed token ids by word, populated on lookup."""

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self.word_ids, self.held = encode_word, 0

    def __missing__(self, word: bytes) -> bytes:
        if self.held > REMEMBERED_IDS:
            self.clear()
            self.held = 0
        ids = self.word_ids(word.decode())
        self.held += len(ids)
        return self.setdefault(word, _pack_ids(ids))


class TokenEncoder:
    """Batch token encoder that caches token ids per word when the tokenizer allows it.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently, so each
    distinct word is encoded once and cached by its bytes. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = getattr(
            self.tokenizer.model, "end_of_word_suffix", None
        ) and not self._ids(WHITE_SPACE)
        self._known = _WordTokenCache(self._word_encoder()) if self.by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and each text's start offset plus the final end."""
        if self.by_word:
            lookup_ids = self._known.__getitem__
            packed = [
                b"".join(map(lookup_ids, text.split()))
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        else:
            packed = [_pack_ids(self._ids(text)) for text in texts.to_pylist()]
        return (
            np.frombuffer(b"".join(packed), ID_TYPE),
            counts_to_offsets(list(map(len, packed))) // ID_TYPE.itemsize,
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_encoder(self):
        """Build a word encoder with a fast path that skips normalization and pre-tokenization for plain words.

        Those steps dominate the library's runtime. The tokenizer is probed once to find how each Latin letter
        is normalized inside a word and which punctuation ends a word. Runs of those letters are then passed
        directly to the tokenizer's model.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if not (normalizer and pre_tokenizer) or any(
            token[0].isalpha() for token in added_tokens
        ):
            return self._ids

        def pre_tokenize(text: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(c): parts[0][1:-1]
            for c in _LATIN_LETTERS
            if len(parts := pre_tokenize(f"a{c}a")) == 1
        }
        delimiters = "|".join(
            re.escape(c)
            for c in string.punctuation
            if pre_tokenize(f"a{c}") == ["a", *pre_tokenize(c)]
        )
        if not char_map or not delimiters:
            return self._ids
        match_plain_word = re.compile(
            f"([{''.join(map(chr, char_map))}]+)((?:{delimiters}).{{0,8}})?"
        ).fullmatch
        tokenize = self.tokenizer.model.tokenize
        encode_suffix = lru_cache(2**14)(self._ids)

        def encode_word(word: str) -> list[int]:
            if not (match := match_plain_word(word)):
                return self._ids(word)
            ids = [token.id for token in tokenize(match[1].translate(char_map))]
            return ids + encode_suffix(match[2]) if match[2] else ids

        return encode_word


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
