"""Subword segmentation lattices and the forward-backward algorithm, vectorised over batches of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pandas as pd

from shelfcast.llm.support.batches import counts_to_offsets, enumerate_runs

# Bytes of each word to process at a time. Bounds memory usage without affecting the result.
WINDOW = 256


class PieceTrie:
    """Byte-level trie of vocabulary pieces. Node 0 is the root; the nth transition in ``steps`` leads to node n."""

    def __init__(self, pieces: list[bytes]):
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.steps = pd.Index(list(transitions))
        self.longest = max(map(len, pieces))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = range(len(pieces))

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the given byte, or 0 if there is no such transition."""
        return self.steps.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """Segmentation graph for a batch of words, with a state per byte boundary and an edge per matching piece.

    The words are concatenated in ``data``. Each path from a word's first state to its last is one segmentation.
    Edges are grouped into topologically ordered batches (``waves``): a batch only reads states finalised by
    earlier batches, and no two of its edges share a source or a target. Edges only start within a word's first
    ``WINDOW`` bytes. The remaining states are its ``exits``, which become the entry states of its next window.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, lengths: np.ndarray):
        word_idx, offsets = enumerate_runs(lengths)
        remaining_bytes = lengths[word_idx] - offsets
        starts = np.flatnonzero(offsets < WINDOW)
        nodes, edges = np.zeros(len(starts), np.int64), []
        for width in count(1):
            nodes = trie.follow(nodes, data[starts + width - 1])
            pieces = trie.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            edges.append(
                (starts[matched], np.full(len(matched), width), pieces[matched])
            )
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > width))
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]
        starts, widths, pieces = map(np.concatenate, zip(*edges))
        batch_ids = offsets[starts] * width + widths
        order = np.argsort(
            batch_ids.astype(np.min_scalar_type(batch_ids.max(initial=0))),
            kind="stable",
        )
        starts = starts[order]
        self.words = word_idx[starts]
        self.pieces = pieces[order]
        self.sources = starts + self.words
        self.targets = self.sources + widths[order]
        self.waves = [
            slice(start, stop)
            for start, stop in pairwise(counts_to_offsets(np.bincount(batch_ids)))
            if start < stop
        ]
        state_offsets = counts_to_offsets(lengths + 1)
        self.first_states = state_offsets[:-1]
        self.last_states = state_offsets[1:] - 1
        self.entry_counts = np.minimum(lengths + 1, trie.longest)
        self.exits = (
            self._first(np.where(lengths > WINDOW, lengths + 1 - WINDOW, 0)) + WINDOW
        )

    def _first(self, counts: np.ndarray) -> np.ndarray:
        word_idx, offsets = enumerate_runs(counts)
        return self.first_states[word_idx] + offsets

    def forward(
        self, weight_fn: Callable[[slice], np.ndarray], entry_alpha: np.ndarray | None
    ) -> np.ndarray:
        """Return each state's forward score (alpha): the log of the total probability of paths from its word's start.

        ``entry_alpha`` holds the scores at the previous window's exit states, or is None for the first window.
        """
        alpha = np.full(
            (self.last_states[-1] + 1, *weight_fn(slice(0)).shape[1:]), -np.inf
        )
        if entry_alpha is None:
            alpha[self.first_states] = 0
        else:
            alpha[self._first(self.entry_counts)] = entry_alpha
        return _propagate_sums(alpha, self.sources, self.targets, self.waves, weight_fn)

    def backward(
        self, weight_fn: Callable[[slice], np.ndarray], exit_beta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all backward scores (beta) given those at the exits, plus the subset to pass to the previous window."""
        beta = np.full(self.last_states[-1] + 1, -np.inf)
        beta[self.last_states], beta[self.exits] = 0, exit_beta
        beta = _propagate_sums(
            beta, self.targets, self.sources, self.waves[::-1], weight_fn
        )
        return beta, beta[self._first(self.entry_counts)]


def _propagate_sums(
    log_sums: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    edge_batches: list,
    weight_fn: Callable,
) -> np.ndarray:
    for batch in edge_batches:
        log_sums[targets[batch]] = np.logaddexp(
            log_sums.take(targets[batch], 0),
            log_sums.take(sources[batch], 0) + weight_fn(batch),
        )
    return log_sums


class Segmentations:
    """Marginalises over all segmentations of arbitrarily long words, delimited by ``word_offsets`` in ``data``.

    Lattices are built one window at a time, and the scores at each window's exits are passed to the next.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, word_offsets: np.ndarray):
        lengths = np.diff(word_offsets)

        @lru_cache(1)
        def build_window(start: int) -> tuple[np.ndarray, Lattice]:
            active_words = np.flatnonzero(lengths > start)
            window_lengths = np.minimum(
                lengths[active_words] - start, WINDOW + trie.longest - 1
            )
            word_idx, offsets = enumerate_runs(window_lengths)
            return active_words, Lattice(
                trie,
                data[word_offsets[active_words][word_idx] + start + offsets],
                window_lengths,
            )

        self.count = len(lengths)
        self.starts = range(0, lengths.max(initial=0), WINDOW)
        self.window = build_window

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm. The input has shape (pieces, models) and the result (words, models)."""
        log_totals = np.zeros((self.count, log_probabilities.shape[1]))
        entry_alpha = None
        for active_words, lattice in map(self.window, self.starts):
            alpha = lattice.forward(
                lambda batch: log_probabilities.take(lattice.pieces[batch], 0),
                entry_alpha,
            )
            log_totals[active_words], entry_alpha = (
                alpha[lattice.last_states],
                alpha[lattice.exits],
            )
        return log_totals

    def edge_posteriors(
        self, log_prob_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[tuple]:
        """Run forward-backward and yield the word indices, piece ids and posterior probabilities of each window's
        edges. ``log_prob_fn`` maps word indices and piece ids to log-probabilities.
        """
        log_totals = np.zeros(self.count)
        entry_alphas = [None]
        exit_beta = np.empty(0)
        for active_words, lattice in map(self.window, self.starts):
            alpha = lattice.forward(
                log_prob_fn(active_words[lattice.words], lattice.pieces).__getitem__,
                entry_alphas[-1],
            )
            log_totals[active_words] = alpha[lattice.last_states]
            entry_alphas.append(alpha[lattice.exits])
        for (active_words, lattice), entry_alpha in zip(
            map(self.window, self.starts[::-1]), entry_alphas[-2::-1]
        ):
            weights = log_prob_fn(
                edge_words := active_words[lattice.words], lattice.pieces
            )
            beta, exit_beta = lattice.backward(weights.__getitem__, exit_beta)
            alpha_beta = (
                lattice.forward(weights.__getitem__, entry_alpha)[lattice.sources]
                + beta[lattice.targets]
            )
            yield edge_words, lattice.pieces, np.exp(
                alpha_beta + weights - log_totals[edge_words]
            )
