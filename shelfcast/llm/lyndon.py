"""Lyndon array construction by suffix grouping, and detection of maximal periodic runs from Lyndon roots.

A Lyndon word is lexicographically smaller than all its proper suffixes. Under one of the two alphabet orders,
every run has a period that is the longest Lyndon word starting at its position (Bannai et al., 2017).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field


@dataclass(eq=False, slots=True)
class _SuffixGroup:
    """Positions whose suffixes share a prefix (the context), and the subgroups split off, in descending order."""

    places: list[int] = field(default_factory=list)
    split_off: list[_SuffixGroup] = field(default_factory=list)


def lyndon_array(symbols: Sequence, reverse: bool = False) -> list[int]:
    """Compute the length of the longest Lyndon word at each position, using phase 1 of Baier's suffix sort (2016).

    Positions are grouped by first symbol, and groups are processed in descending order. At that point a group's
    context is a longest Lyndon word. It is appended to the context of the nearest unprocessed position to the left,
    which moves to a new group just above its old one. Suffixes are never compared or fully sorted.
    """
    by_symbol = defaultdict(_SuffixGroup)
    group_of = [by_symbol[symbol] for symbol in symbols]
    for pos, group in enumerate(group_of):
        group.places.append(pos)
    stack = [by_symbol[symbol] for symbol in sorted(by_symbol, reverse=reverse)]
    lengths = [1] * len(symbols)
    previous = list(range(-1, len(symbols)))
    while stack:
        if (group := stack[-1]).split_off:
            stack += reversed(group.split_off)
            group.split_off.clear()
            continue
        repeat_counts = {}
        for pos in stack.pop().places:
            if group_of[pos] is group:
                prev_pos = previous[pos + lengths[pos]] = previous[pos]
                if prev_pos >= 0:
                    lengths[prev_pos] += lengths[pos]
                    repeat_counts[prev_pos] = repeat_counts.get(prev_pos, 0) + 1
        # Within a group, positions extended by more copies of this context sort higher.
        subgroups = {}
        for prev_pos in sorted(repeat_counts, key=repeat_counts.get, reverse=True):
            if (
                group_key := (group_of[prev_pos], repeat_counts[prev_pos])
            ) not in subgroups:
                subgroups[group_key] = _SuffixGroup()
                group_of[prev_pos].split_off.append(subgroups[group_key])
            group_of[prev_pos] = subgroups[group_key]
            subgroups[group_key].places.append(prev_pos)
    return lengths


def longest_common_extension(symbols: Sequence, first: int, second: int) -> int:
    """Return the common prefix length of the suffixes at positions ``first < second``, using galloping search."""
    matched = 0
    step = 1
    max_length = len(symbols) - second
    while step := min(step, max_length - matched):
        if (
            symbols[first + matched : first + matched + step]
            == symbols[second + matched : second + matched + step]
        ):
            matched, step = matched + step, 2 * step
        else:
            max_length = matched + step - 1
            step = (step + 1) // 2
    return matched


def maximal_runs(
    symbols: Sequence, min_exponent: int = 2, min_length: int = 2
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each maximal run meeting both minimums, sorted by start and period."""
    size = len(symbols)
    reversed_symbols = symbols[::-1]
    runs = {}
    for reverse in (False, True):
        lengths = lyndon_array(symbols, reverse)
        end_by_period = {}
        for root, period in enumerate(lengths):
            # A run of k periods contains its root at least k - 1 times; only the first occurrence needs extending.
            last_root = root + (min_exponent - 2) * period
            if (
                last_root < size
                and lengths[last_root] == period
                and root + period > end_by_period.get(period, 0)
            ):
                end = end_by_period[period] = (
                    root
                    + period
                    + longest_common_extension(symbols, root, root + period)
                )
                start = root - longest_common_extension(
                    reversed_symbols, size - root - period, size - root
                )
                if end - start >= max(min_length, min_exponent * period):
                    runs[start, period] = end - start
    return [(start, length, period) for (start, period), length in sorted(runs.items())]
