"""Suffix arrays of one shard, by induced sorting on whole numpy buckets.

Positions are classified as larger or smaller than the suffix after them.  The
leftmost smaller positions are sorted by the substrings between them, named, and
sorted as a shorter text of their own if names repeat; from their order the
larger and then the smaller suffixes follow bucket by bucket in linear time.
Texts with more than ``BUCKETS`` symbols, as the shorter texts of deeper levels
become, are ranked by doubling their sorted prefixes.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 1024


def by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix array of whole numbers, by ranks of prefixes of doubling length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    n, length = len(text), 1
    while True:
        key = rank * (n + 2)
        key[: max(n - length, 0)] += rank[length:]
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        if n == 0 or rank[order[-1]] == n:
            return order
        length *= 2


def _deal(queues: list[list[np.ndarray]], symbols: np.ndarray, places: np.ndarray) -> None:
    """Append places to the queues of their symbols, in order."""
    order = np.argsort(symbols, kind="stable")
    symbols, places = symbols[order], places[order]
    cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
    for part, start in zip(np.split(places, cuts), np.r_[0, cuts] if len(places) else []):
        queues[symbols[start]].append(part)


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, buckets: int) -> np.ndarray:
    """Order of all suffixes from that of the leftmost smaller ones (exact if theirs is)."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    larger_parts: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    smaller_parts: list[list[np.ndarray]] = [[] for _ in range(buckets)]
    _deal(seeds, text[leftmost], leftmost)

    def spread(found: np.ndarray, queues: list[list[np.ndarray]], kind: bool, own: int) -> np.ndarray:
        """Queue the positions before ``found`` that are of this kind; those of the same bucket are returned."""
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        symbols = text[before]
        same = symbols == own
        _deal(queues, symbols[~same], before[~same])
        return before[same]

    for symbol in range(buckets):
        waiting = np.concatenate(larger_parts[symbol]) if larger_parts[symbol] else text[:0].astype(np.int64)
        done = []
        while len(waiting):
            done.append(waiting)
            waiting = spread(waiting, larger_parts, False, symbol)
        larger_parts[symbol] = done
        for part in seeds[symbol]:
            spread(part, larger_parts, False, symbol)
    out = []
    for symbol in range(buckets - 1, -1, -1):
        waiting = np.concatenate(smaller_parts[symbol]) if smaller_parts[symbol] else text[:0].astype(np.int64)
        if symbol == 0:
            waiting = np.array([len(text) - 1])
        while len(waiting):
            out.append(waiting)
            waiting = spread(waiting, smaller_parts, True, symbol)
        for part in reversed(larger_parts[symbol]):
            out.append(part[::-1])
            spread(part[::-1], smaller_parts, True, symbol)
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (whole numbers from 0) in sorted order."""
    if len(text) < 2:
        return np.arange(len(text))
    buckets = int(text.max()) + 2
    if buckets > BUCKETS:
        return by_doubling(text)
    # An end mark smaller than all symbols.
    text = np.r_[text.astype(np.int64) + 1, 0]
    n = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    following = np.repeat(changes + 1, np.diff(changes, prepend=-1))
    smaller = np.r_[text[:-1] < text[following], True]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induced(text, smaller, leftmost, buckets)
    number = np.full(n, -1)
    number[leftmost] = np.arange(len(leftmost))
    ordered = number[order]
    ordered = ordered[ordered >= 0]
    lengths = np.diff(leftmost, append=n - 1) + 1
    a, b = leftmost[ordered[:-1]], leftmost[ordered[1:]]
    size = lengths[ordered]
    same = size[:-1] == size[1:]
    for offset in range(int(size.max())):
        at = np.flatnonzero(same & (offset < size[:-1]))
        if not len(at):
            break
        same[at] = text[a[at] + offset] == text[b[at] + offset]
    names = np.empty(len(leftmost), np.int64)
    names[ordered] = np.cumsum(np.r_[0, ~same])
    in_order = suffix_array(names) if same.any() else ordered
    return _induced(text, smaller, leftmost[in_order], buckets)[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For every position, in text order, the symbols its suffix shares with the one sorted before it, up to ``limit``."""
    shared = np.zeros(len(text), np.int64)
    here, there = order[1:], order[:-1]
    for offset in range(limit):
        inside = np.maximum(here, there) + offset < len(text)
        here, there = here[inside], there[inside]
        equal = text[here + offset] == text[there + offset]
        here, there = here[equal], there[equal]
        if not len(here):
            break
        shared[here] += 1
    return shared
