"""Byte-pair merges of many short words at once, as array steps.

Every step gives each word's best pair its turn: the pair merges, or is skipped
and stays apart. A word takes as many steps as its pairs have turns.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max
PLACE_BITS = 5
# Spreads keys of two symbols over the table; its low bits are mixed best at the top.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Words in one matrix, so that its rows stay in the processor's cache.
WORDS = 1 << 14


class MergeTable:
    """The pairs of symbols that merge, and into what.

    ``ranks`` gives each piece's rank (the lowest merges first), ``ids`` its token
    id; words have up to ``longest`` characters, under 32.
    """

    def __init__(self, ranks: dict[str, int], ids: dict[str, int], longest: int):
        if longest >= 1 << PLACE_BITS:
            raise ValueError("words are too long for their places")
        symbols = {piece: i + 1 for i, piece in enumerate(ranks)}  # 0 merges with nothing
        # Only the order of ranks counts; without gaps they leave room for a place.
        dense = np.unique(np.fromiter(ranks.values(), dtype=np.int64, count=len(ranks)), return_inverse=True)[1]
        self.rank = np.concatenate([[0], dense]).astype(np.int32)
        self.token = np.array([0, *(ids[p] for p in ranks)], dtype=np.int32)
        self.letters = np.zeros(0x110000, dtype=np.int32)
        pairs = {}
        for piece, merged in symbols.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = merged
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left and right:
                    pairs[left << 32 | right] = merged
        bits = max(4, (8 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.merged = np.zeros(1 << bits, dtype=np.int32)
        keys = np.fromiter(pairs, dtype=np.uint64, count=len(pairs))
        merged = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        slots = self.slots(keys)
        while len(keys):  # of the keys that want a free slot one gets it, the others try the next
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], slots[~placed] + 1 & self.last

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * SPREAD >> self.shift).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbols that pairs of symbols merge into, or 0."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = self.slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.merged[slots], 0)
        again = np.flatnonzero((held != keys) & (held != 0))
        while len(again):
            slots[again] = slots[again] + 1 & self.last
            held = self.keys[slots[again]]
            found = held == keys[again]
            out[again[found]] = self.merged[slots[again[found]]]
            again = again[~found & (held != 0)]
        return out

    def segment(self, words: list[str], skipped: np.ndarray) -> list[tuple[bytes, int] | None]:
        """For each word the ids, packed as 32-bit integers, and how many merges had their turn.

        Bit ``i`` of a word's ``skipped`` says whether the merge whose turn comes after ``i``
        others is skipped. Words with a character that is no piece give ``None``.
        """
        out: list[tuple[bytes, int] | None] = [None] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for start in range(0, len(order), WORDS):
            places = order[start:start + WORDS]
            made = self._segment([words[i] for i in places], skipped[places])
            for i, result in zip(places, made):
                out[i] = result
        return out

    def _segment(self, words: list[str], skipped: np.ndarray) -> list[tuple[bytes, int] | None]:
        n, sizes = len(words), np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        width = int(sizes.max())
        letters = self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        # One row for each place in a word and one beyond, one column for each word.
        symbols = np.zeros((width + 1, n), dtype=np.int32)
        inside = np.arange(width) < sizes[:, None]
        symbols[:width].T[inside] = letters
        whole = (symbols[:width].T > 0).sum(axis=1) == sizes
        merged = np.zeros_like(symbols)
        merged[:-1] = self.merge(symbols[:-1].ravel(), symbols[1:].ravel()).reshape(width, n)
        place = np.arange(width + 1, dtype=np.int32)[:, None]
        # The rank of the pair that starts here, then its place, so that the least is the next to merge.
        turn = np.where(merged > 0, self.rank[merged] << PLACE_BITS | place, NONE)
        after = np.repeat(np.minimum(place + 1, width), n, axis=1)
        before = np.repeat(np.where(place > 0, place - 1, width), n, axis=1)
        turns = np.zeros(n, dtype=np.uint64)
        flat_symbols, flat_merged, flat_turn = symbols.reshape(-1), merged.reshape(-1), turn.reshape(-1)
        flat_after, flat_before = after.reshape(-1), before.reshape(-1)
        while True:
            best = turn.min(axis=0)
            column = np.flatnonzero(best != NONE)
            if not len(column):
                break
            at = (best[column] & (1 << PLACE_BITS) - 1) * n + column
            flat_turn[at] = NONE
            joins = (skipped[column] >> turns[column] & np.uint64(1)) == 0
            turns[column] += np.uint64(1)
            column, at = column[joins], at[joins]
            second = flat_after[at] * n + column
            third = flat_after[second] * n + column
            first = flat_before[at] * n + column
            new = flat_merged[at]
            flat_symbols[at], flat_symbols[second] = new, 0
            flat_turn[second] = NONE
            flat_after[at] = flat_after[second]
            flat_before[third] = at // n
            for left, right in ((first, at), (at, third)):
                pair = self.merge(flat_symbols[left], flat_symbols[right])
                flat_merged[left] = pair
                flat_turn[left] = np.where(pair > 0, self.rank[pair] << PLACE_BITS | (left // n).astype(np.int32), NONE)
        kept = symbols[:width].T
        packed = self.token[kept[kept > 0]].tobytes()
        ends = (4 * np.cumsum((kept > 0).sum(axis=1))).tolist()
        return [(packed[a:b], t) if w else None
                for a, b, t, w in zip([0, *ends], ends, turns.tolist(), whole.tolist())]
