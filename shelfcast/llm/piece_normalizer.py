"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = 0x20
# Represents a space in the vocabulary. Also treated as a space when it appears in input text.
SPACE_MARK = "▁".encode()

# Protobuf field numbers of the model file's normalizer settings.
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)

# (source start offset, source end offset, replacement bytes)
Match = tuple[int, int, bytes]


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes whose values point at replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self.labels = units & 0x800000FF
        self.values = units & 0x7FFFFFFF
        self.ends_key = units & 0x100 > 0
        self.children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self.replacements = compiled[4 + trie_size :]

    def matches(self, source: bytes) -> Iterator[Match]:
        """Yield the non-overlapping, leftmost-longest rule matches in ``source``."""
        if not len(self.labels):
            return
        ends, leaves = self._longest_prefixes(np.frombuffer(source, np.uint8))
        starts, cursor = np.flatnonzero(ends), 0
        for start, end, value in zip(
            starts.tolist(), ends[starts].tolist(), self.values[leaves[starts]].tolist()
        ):
            if start >= cursor:
                cursor = end
                yield start, end, self.replacements[
                    value : self.replacements.index(0, value)
                ]

    def _longest_prefixes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset (0 if none) and leaf of the longest match at each character, in one vectorised walk."""
        ends, leaves = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self.children[0])
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            has_transition = self.labels[nodes ^ byte] == byte
            starts = starts[has_transition]
            units = (nodes ^ byte)[has_transition]
            depth = depth + 1
            nodes = self.children[units]
            is_key = self.ends_key[units]
            ends[starts[is_key]], leaves[starts[is_key]] = (
                starts[is_key] + depth,
                nodes[is_key],
            )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return ends, leaves


class Normalizer:
    """Applies a model's normalizer settings, given as a mapping from protobuf field number to value."""

    def __init__(self, settings: dict[int, int | bytes]):
        self.rules = CharacterMap(settings.get(CHARACTER_MAP, b""))
        self.adds_prefix = bool(settings.get(ADD_DUMMY_PREFIX, True))
        self.squeezes = bool(settings.get(REMOVE_EXTRA_WHITESPACES, True))

    def apply(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text, with unescaped spaces, and the source offsets of its bytes and its end."""
        matches = list(self.rules.matches(source))
        text, offsets = _apply_replacements(source, matches)
        if self.squeezes:
            text, offsets = _collapse_spaces(text, offsets)
        if SPACE_MARK in text:
            # 0xFF never occurs in UTF-8, so it can safely pad the space to the marker's length.
            data = np.frombuffer(text.replace(SPACE_MARK, b" \xff\xff"), np.uint8)
            text, offsets = _filter_bytes(data, offsets, data != 0xFF)
        if self.adds_prefix and (text if self.squeezes else source):
            start = _skip_leading_spaces(source, matches) if self.squeezes else 0
            text = b" " + text
            offsets = np.concatenate([np.int32([start]), offsets])
        return text, offsets


def _apply_replacements(
    source: bytes, matches: list[Match]
) -> tuple[bytes, np.ndarray]:
    """Apply the replacements, mapping each output byte to the start of its match or, if unmatched, of its character."""
    char_offsets = np.arange(len(source) + 1, dtype=np.int32)
    if not source.isascii():
        char_offsets[:-1][np.frombuffer(source, np.uint8) & 0xC0 == 0x80] = 0
        char_offsets = np.maximum.accumulate(char_offsets)
    text_chunks, offset_chunks, cursor = [], [], 0
    for start, end, replacement in matches:
        text_chunks += [source[cursor:start], replacement]
        offset_chunks += [
            char_offsets[cursor:start],
            np.full(len(replacement), start, np.int32),
        ]
        cursor = end
    return b"".join([*text_chunks, source[cursor:]]), np.concatenate(
        [*offset_chunks, char_offsets[cursor:]]
    )


def _skip_leading_spaces(source: bytes, matches: list[Match]) -> int:
    """Return the offset of the first character that does not normalise to exactly one space."""
    matches_by_start = {start: rest for start, *rest in matches}
    offset = 0
    while (
        match := matches_by_start.get(offset, (offset + 1, source[offset : offset + 1]))
    )[1] == b" ":
        offset = match[0]
    return offset


def _filter_bytes(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> tuple[bytes, np.ndarray]:
    return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading and trailing spaces and collapse consecutive spaces into one."""
    data = np.frombuffer(text, np.uint8)
    is_space = np.concatenate([[True], data == SPACE])
    text, offsets = _filter_bytes(data, offsets, ~(is_space[1:] & is_space[:-1]))
    text = text.decode().rstrip(" " + SPACE_MARK.decode()).encode()
    return text, offsets[: len(text) + 1]
