"""Pack documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for the two unpacked
pieces that best fit the resulting gap, if that leaves less unused space.

These decisions depend only on lengths, so they are computed on a length histogram, which has at most
``capacity`` rows regardless of corpus size. This produces layouts, each reused for many consecutive sequences.
Spark then ranks the pieces by length and joins each rank to its slot. The result matches a single sequential
pass over the corpus and is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.support.batches import (
    counts_to_offsets,
    enumerate_runs,
    map_slices,
    cache_per_worker,
)
from shelfcast.llm.support.corpus import distinct_texts
from shelfcast.llm.support.ordering import with_position
from shelfcast.llm.token_encoder import TokenEncoder
from shelfcast.sources.scratch import Workspace, materialize

CAPACITY = 2048
PIECE_KEY = ["doc_id", "piece"]
_SLOT_COLUMNS = (
    "length",
    "first_position",
    "end_position",
    "first_sequence",
    "copies",
    "first_offset",
)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length``, and ``ids`` as little-endian 32-bit integers.
    Null or empty text produces one piece containing only ``end_id``. Rows are deduplicated by id, null ids are
    dropped and other columns are ignored. Empty input returns no rows.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        TokenEncoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> tuple:
        ids, offsets = get_encoder().encode(batch["text"])
        ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
        doc_indices, piece_indices = enumerate_runs(-(-doc_lengths // capacity))
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        piece_bytes = [
            ids[start:end].tobytes()
            for start, end in pairwise(counts_to_offsets(lengths))
        ]
        return (
            batch["doc_id"].take(doc_indices),
            piece_indices,
            piece_indices * capacity,
            lengths,
            piece_bytes,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        distinct_texts(docs), tokenize_and_split, schema, slice_bytes=2 * 2**20
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Pieces must be unique on ``(doc_id, piece)``, which also breaks ties in ``length``. Input columns are preserved,
    except that the two output columns are overwritten. Raises ``ValueError`` for lengths outside ``[1, capacity]``.
    """
    spark = pieces.sparkSession
    with Workspace(spark) as workspace:
        pieces = workspace.stage(pieces.drop("sequence_id", "offset"))
        counts = np.zeros(capacity + 1, np.int64)
        length_bucket = F.when(
            F.col("length").between(1, capacity), F.col("length")
        ).otherwise(0)
        for length, count in pieces.groupBy(length_bucket).count().collect():
            counts[length] = count
        if counts[0]:
            raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}.")
        slot_rows = np.array(list(_assign_slots(counts)), np.int64).reshape(
            -1, len(_SLOT_COLUMNS)
        )
        slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slot_rows.T))))
        ranked = with_position(
            workspace, pieces.select("length", *PIECE_KEY), ["length", *PIECE_KEY]
        )
        # Safe to broadcast: each layout nearly exhausts one length, so the capacity bounds the slot table's size.
        in_slot = (F.col("first_position") <= F.col("position")) & (
            F.col("position") < F.col("end_position")
        )
        with_slots = ranked.join(F.broadcast(slots), "length").filter(in_slot)
        assignments = with_slots.select(
            *PIECE_KEY,
            F.expr("first_sequence + (position - first_position) div copies").alias(
                "sequence_id"
            ),
            F.expr(
                "first_offset + (position - first_position) % copies * length"
            ).alias("offset"),
        )
        return materialize(pieces.join(assignments, PIECE_KEY))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``.

    Input rows are not deduplicated; ``pack_pieces`` produces no duplicates. Empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    boundary_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids, *boundary_cols)
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield each layout (piece lengths in descending order) and the number of consecutive sequences that use it.

    ``counts[n]`` is the number of pieces of length n, up to the capacity.
    """
    remaining = counts.copy()
    while remaining.any():
        greedy, gap = _greedy_fill(remaining)
        used, required = greedy.copy(), greedy.copy()
        smallest = np.flatnonzero(greedy)[0]
        # Never swap out a sequence's only piece: it is the longest remaining and would just start another sequence.
        if greedy.sum() > 1 and (
            pair := _find_best_pair(remaining - greedy, smallest, smallest + gap)
        ):
            np.add.at(required, pair, 1)
            np.add.at(used, pair, 1)
            used[smallest] -= 1
        lengths = np.flatnonzero(used)[::-1]
        # The layout repeats as long as every piece involved in choosing it is still available.
        repeats = int(((remaining - required)[lengths] // used[lengths]).min()) + 1
        remaining -= repeats * used
        yield np.repeat(lengths, used[lengths]).tolist(), repeats


def _greedy_fill(remaining: np.ndarray) -> tuple[np.ndarray, int]:
    """Fill one sequence, longest piece first, and return the piece count per length and the unused capacity."""
    used = np.zeros_like(remaining)
    gap = len(remaining) - 1
    length = gap + 1
    while len(candidates := np.flatnonzero(remaining[: min(length, gap + 1)])):
        length = candidates[-1]
        used[length] = min(remaining[length], gap // length)
        gap -= used[length] * length
    return used, gap


def _find_best_pair(remaining: np.ndarray, lower: int, upper: int) -> list[int]:
    """Return the most balanced available pair of lengths with the largest sum in ``(lower, upper]``, or ``[]``."""
    for total in range(upper, lower, -1):
        shorter = np.arange(total // 2, 0, -1)
        is_available = (remaining[shorter] > (2 * shorter == total)) & (
            remaining[total - shorter] > 0
        )
        if is_available.any():
            first = shorter[is_available.argmax()]
            return [first, total - first]
    return []


def _assign_slots(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows that map ranges of length-sorted piece positions to sequences and offsets."""
    position = counts_to_offsets(counts)
    sequence_id = 0
    for layout, repeats in best_two_fit(counts):
        offset = 0
        for length, group in groupby(layout):
            copies = len(list(group))
            yield length, position[length], position[
                length
            ] + repeats * copies, sequence_id, copies, offset
            position[length] += repeats * copies
            offset += copies * length
        sequence_id += repeats
