"""Suffix arrays by induced sorting, and common prefixes in text order, on whole NumPy arrays.

A suffix is smaller or larger than the one that starts a place later. The
substrings between leftmost smaller suffixes are sorted and named, the string of
names is sorted the same way, and its order induces that of all suffixes in two
passes over the buckets of first symbols, each bucket in a few array steps.
"""

from __future__ import annotations

import numpy as np

# Alphabets above this size have too little in a bucket for array steps.
BUCKETS = 4096


def smaller(s: np.ndarray) -> np.ndarray:
    """For each place, whether its suffix is smaller than the next one. ``s`` ends in a unique least symbol."""
    change = np.flatnonzero(s[1:] != s[:-1])
    rises = s[change + 1] > s[change]
    runs = np.diff(np.concatenate([[-1], change]))
    return np.append(np.repeat(rises, runs), True)


def grouped(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order by symbol, the symbols in that order, and each one's place within its group."""
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order, ordered, np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))


def induce(s: np.ndarray, is_smaller: np.ndarray, leftmost: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the ordered ``leftmost`` smaller suffixes give them."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.full(len(s), -1, dtype=np.int64)
    order, symbols, within = grouped(s[leftmost])
    held = np.bincount(symbols, minlength=len(sizes))
    array[ends[symbols] - held[symbols] + within] = leftmost[order]
    filled = starts.copy()

    def put_larger(places):
        places = places[places > 0] - 1
        places = places[~is_smaller[places]]
        if len(places):
            order, symbols, within = grouped(s[places])
            array[filled[symbols] + within] = places[order]
            np.add.at(filled, symbols, 1)
    for c in np.flatnonzero(sizes):
        done = starts[c]
        while done < filled[c]:
            done, now = filled[c], done
            put_larger(array[now:done])
        put_larger(array[ends[c] - held[c]:ends[c]])
    larger_ends, filled = filled, ends.copy()

    def put_smaller(places):
        places = places[places > 0] - 1
        places = places[is_smaller[places]]
        if len(places):
            order, symbols, within = grouped(s[places])
            array[filled[symbols] - 1 - within] = places[order]
            np.subtract.at(filled, symbols, 1)
    for c in np.flatnonzero(sizes)[::-1]:
        done = ends[c]
        while done > filled[c]:
            done, now = filled[c], done
            put_smaller(array[done:now][::-1])
        put_smaller(array[starts[c]:larger_ends[c]][::-1])
    return array


def named(s: np.ndarray, ordered: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Names of the substrings at ``leftmost``, equal for equal substrings and rising in their ``order``."""
    lengths = np.zeros(len(s), dtype=np.int64)
    lengths[leftmost] = np.diff(np.append(leftmost, len(s) - 1)) + 1
    a, b = ordered[:-1], ordered[1:]
    maybe = np.flatnonzero(lengths[a] == lengths[b])
    differs = np.ones(len(ordered), dtype=bool)
    if len(maybe):
        size = lengths[a[maybe]]
        first = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(first, size)
        equal = s[np.repeat(a[maybe], size) + step] == s[np.repeat(b[maybe], size) + step]
        differs[maybe + 1] = ~np.logical_and.reduceat(equal, first)
    names = np.empty(len(s), dtype=np.int64)
    names[ordered] = np.cumsum(differs) - 1
    return names[leftmost]


def by_doubling(s: np.ndarray) -> np.ndarray:
    """The suffix array of a string over a large alphabet, by ranks of prefixes of doubling length."""
    rank, length = s.astype(np.int64), 1
    while True:
        later = np.zeros(len(s), dtype=np.int64)
        later[:-length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + later
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(len(s), dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        length *= 2
        if rank[order[-1]] == len(s) - 1 or length >= len(s):
            return order


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The suffix array of ``s``, small non-negative integers that end in a single 0."""
    if len(s) < 3:
        return np.arange(len(s))[::-1]
    sizes = np.bincount(s)
    if len(sizes) > BUCKETS:
        return by_doubling(s)
    is_smaller = smaller(s)
    leftmost = np.flatnonzero(is_smaller[1:] & ~is_smaller[:-1]) + 1
    marked = np.zeros(len(s), dtype=bool)
    marked[leftmost] = True
    roughly = induce(s, is_smaller, leftmost, sizes)
    names = named(s, roughly[marked[roughly]], leftmost)
    if names.max() + 1 < len(names):
        leftmost = leftmost[suffix_array(names)]
    else:
        leftmost = leftmost[np.argsort(names)]
    return induce(s, is_smaller, leftmost, sizes)


def common_prefixes(s: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the bytes ``s``, the place before it in ``array`` and their common prefix's length.

    The length falls by one from place to place as long as both suffixes go on
    from the places before; only where that ends are bytes compared, eight at a time.
    """
    size = len(s)
    before = np.empty(size, dtype=np.int64)
    before[array[1:]] = array[:-1]
    before[array[0]] = array[0]
    fresh = np.ones(size, dtype=bool)
    fresh[1:] = (before[1:] == 0) | (s[:-1] != s[before[1:] - 1]) | (before[:-1] != before[1:] - 1)
    fresh[array[0]] = True
    if array[0] + 1 < size:
        fresh[array[0] + 1] = True
    padded = np.concatenate([s, np.zeros(8, dtype=np.uint8)])
    words = np.ndarray((size,), dtype="<u8", buffer=padded, strides=(1,))
    places = np.flatnonzero(fresh & (np.arange(size) != array[0]))
    length = np.zeros(size, dtype=np.int64)
    while len(places):
        at = length[places]
        apart = words[places + at] ^ words[before[places] + at]
        length[places] += np.where(apart == 0, 8, np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)) // 8)
        places = places[apart == 0]
    latest = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    return before, length[latest] - (np.arange(size) - latest)
