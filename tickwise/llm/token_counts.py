"""Token counts by a byte-level BPE tokenizer that is compiled to a finite-state transducer.

The number of tokens of a text grows or shrinks with each further byte. How it
changes depends on the text before only through a finite state, so a deterministic
transducer whose transitions carry the change counts tokens without making any.
Its states are made when a text first reaches them.

Texts are cut into chunks of equal size that all advance together, a byte at a
time. A chunk maps the state at its start to the state at its end. Words are
tokenized apart, so the map of a chunk in which a word starts is constant from
there on; what comes before is run once the state at the chunk's start is known
from the maps before it.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.documents import map_texts

OTHER, LETTER, NUMBER, SPACE = range(4)
CHUNK = 128
# Characters that are held as arrays at a time, unless a longer text has no space to cut at.
PIECE = 1 << 20
# States that a Python worker keeps from one piece to the next.
KEPT_STATES = 400_000
# Slots of the transition table: twice the transitions that it holds, at least.
SLOTS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
# The change of the count is packed above the next state.
STATE_BITS = 32
NEVER = 1 << 62


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """For every code point, whether the tokenizer takes it for a letter, a number, white space or something else.

    Unicode tables of different versions agree on almost all; the tokenizer itself is asked about the rest.
    """
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    every = "".join(map(chr, points.tolist()))
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    known = np.array([kinds.get(unicodedata.category(c)[0], OTHER) for c in every], dtype=np.uint8)
    newer = np.zeros(len(points), dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            newer[found.start():found.end()] = kind
    for i in np.flatnonzero(known != newer).tolist():
        joined = [len(tokenizer.pre_tokenizer.pre_tokenize_str(before + every[i])) == 1 for before in "a1\n"]
        known[i] = (LETTER, NUMBER, SPACE, OTHER)[(joined + [True]).index(True)]
    classes = np.zeros(0x110000, dtype=np.uint8)
    classes[points] = known
    return classes


def word_starts(chars: np.ndarray, firsts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a word that is tokenized apart starts at each of ``chars`` (code points of several texts).

    ``firsts`` marks the texts' first characters. Words are runs of letters, of
    numbers or of other characters, each with one space before it; an English
    contraction's end; and white space, less what is before the next word.
    """
    kind = classes[chars]
    before = np.concatenate([[OTHER], kind[:-1]])
    lasts = np.concatenate([firsts[1:], [True]])
    after_blank = np.concatenate([[False], chars[:-1] == 32]) & ~firsts
    space_before = (before == SPACE) & ~firsts
    text_follows = np.concatenate([kind[1:] != SPACE, [False]]) & ~lasts
    starts = np.where(kind == SPACE, ~space_before | text_follows, ~after_blank & (kind != before) | firsts)
    # Contractions: the apostrophe starts a word, and what follows the letters after it starts the next one.
    marks = np.flatnonzero(starts & (chars == ord("'")))
    room = np.concatenate([chars, [0, 0]])
    breaks = np.concatenate([firsts, [True, True]])
    one, two = np.where(breaks[marks + 1], 0, room[marks + 1]), np.where(breaks[marks + 1] | breaks[marks + 2], 0, room[marks + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    starts[marks[short | long] + 1] = False
    ends = marks + np.where(short, 2, 3)
    ends = ends[(short | long) & (ends < len(chars))]
    starts[ends] = True
    return starts


def token_bytes(vocabulary: dict[str, int]) -> dict[str, bytes]:
    """The bytes of each token. Its characters stand for bytes: printable ones for themselves, the rest from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {token: bytes(map(byte_of.__getitem__, token)) for token in vocabulary}


class Transducer:
    """A byte-level BPE model as a deterministic transducer from bytes to changes of the token count.

    After some bytes of a word, the last token of each prefix is the only one that can stay next to the last
    token before it. A state holds the places from which a token may still run on: the node that its bytes
    reached in the tree of all tokens, the token before it and how many tokens there are up to it.
    """

    def __init__(self, model: dict):
        names = token_bytes(model["vocab"])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(names[a], names[b]): i for i, (a, b) in enumerate(pairs)}
        # How each token was merged: the rank and the two parts.
        self.made = {a + b: (i, a, b) for (a, b), i in self.ranks.items()}
        self.tree: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, bytes] = {}
        self.inner: set[int] = set()
        for token in [bytes([b]) for b in range(256)] + list(self.made):
            if len(token) > 1 and not self.apart(*self.made[token][1:], self.made[token][0]):
                continue  # its own bytes give other tokens
            node = 0
            for byte in token:
                self.inner.add(node)
                node = self.tree.setdefault((node, byte), len(self.tree) + 1)
            self.token_at[node] = token
        self.stay: dict[tuple[bytes, bytes], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start anew with no state but the one before a word."""
        self.states, self.numbers = [((0, b"", 0),)], {((0, b"", 0),): 0}
        self.keys, self.values = np.full(SLOTS, -1, dtype=np.int64), np.zeros(SLOTS, dtype=np.int64)
        self.held = 0

    def apart(self, left: bytes, right: bytes, until: int = NEVER) -> bool:
        """Whether no merge before rank ``until`` joins the end of one token to the start of the next.

        The last symbol of ``left`` and the first of ``right`` grow by their own merges, lowest rank first.
        """
        ends, starts = [left], [right]
        while len(ends[-1]) > 1:
            ends.append(self.made[ends[-1]][2])
        while len(starts[-1]) > 1:
            starts.append(self.made[starts[-1]][1])
        while True:
            across = self.ranks.get((ends[-1], starts[-1]), NEVER)
            end = self.made[ends[-2]][0] if len(ends) > 1 else NEVER
            start = self.made[starts[-2]][0] if len(starts) > 1 else NEVER
            if across < min(end, until) and across <= start:
                return False
            if end == start == NEVER:
                return True
            (ends if end <= start else starts).pop()

    def follow(self, state: int, byte: int) -> int:
        """The state after one more byte of a word, with the change of the count packed above it."""
        going, found = [], None
        for node, before, count in self.states[state]:
            node = self.tree.get((node, byte))
            if node is None:
                continue
            token = self.token_at.get(node)
            if found is None and token is not None:
                if before and (before, token) not in self.stay:
                    self.stay[before, token] = self.apart(before, token)
                if not before or self.stay[before, token]:
                    found = token, count + 1
            if node in self.inner:
                going.append((node, before, count))
        token, total = found
        after = (*((node, before, count - total) for node, before, count in going), (0, token, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return total << STATE_BITS | number

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key (state and byte) is in the transition table, or the free slot where it would be."""
        mask = len(self.keys) - 1
        at = ((keys.astype(np.uint64) * MIX) >> np.uint64(32)).astype(np.int64) & mask
        wrong = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        while len(wrong):
            at[wrong] = at[wrong] + 1 & mask
            wrong = wrong[(self.keys[at[wrong]] != keys[wrong]) & (self.keys[at[wrong]] != -1)]
        return at

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add transitions under distinct new keys."""
        while len(keys):
            at = self.slots(keys)
            _, first = np.unique(at, return_index=True)
            self.keys[at[first]], self.values[at[first]] = keys[first], values[first]
            keys, values = np.delete(keys, first), np.delete(values, first)

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states and the changes of the count, for one byte after each of many states."""
        keys = states << 8 | data
        at = self.slots(keys)
        missing = np.unique(keys[self.keys[at] == -1])
        if len(missing):
            self.held += len(missing)
            if 2 * self.held > len(self.keys):
                old = self.keys != -1
                keys_held, values_held = self.keys[old], self.values[old]
                size = 4 * len(self.keys)
                self.keys, self.values = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int64)
                self.put(keys_held, values_held)
            self.put(missing, np.array([self.follow(k >> 8, k & 255) for k in missing.tolist()], dtype=np.int64))
            at = self.slots(keys)
        found = self.values[at]
        return found & (1 << STATE_BITS) - 1, found >> STATE_BITS

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How the number of tokens changes with each byte; ``starts`` marks the first bytes of words."""
        if len(self.states) > KEPT_STATES:
            self.forget()
        chunks = -(-len(data) // CHUNK)
        size = chunks * CHUNK
        lanes = np.zeros(size, dtype=np.int64)
        lanes[:len(data)] = data
        fresh = np.ones(size, dtype=bool)
        fresh[:len(data)] = starts
        lanes, fresh = lanes.reshape(chunks, CHUNK).T.copy(), fresh.reshape(chunks, CHUNK).T.copy()
        changed = np.zeros((CHUNK, chunks), dtype=np.int64)
        heads = np.where(fresh.any(axis=0), fresh.argmax(axis=0), CHUNK)
        # The constant part of each chunk's map: from its first word on.
        ends = np.zeros(chunks, dtype=np.int64)
        for place in range(CHUNK):
            on = np.flatnonzero(heads <= place)
            states = np.where(fresh[place, on], 0, ends[on])
            ends[on], changed[place, on] = self.step(states, lanes[place, on])
        # Chunks within one word pass on the state before them, in order.
        for chunk in np.flatnonzero(heads == CHUNK).tolist():
            state = int(ends[chunk - 1])
            for place, byte in enumerate(lanes[:, chunk].tolist()):
                packed = self.follow(state, byte)
                state, changed[place, chunk] = packed & (1 << STATE_BITS) - 1, packed >> STATE_BITS
            ends[chunk] = state
        # What comes before the first word of the others, from the states now known.
        on = np.flatnonzero((heads > 0) & (heads < CHUNK))
        states = ends[on - 1]
        for place in range(CHUNK):
            going = heads[on] > place
            on, states = on[going], states[going]
            if not len(on):
                break
            states, changed[place, on] = self.step(states, lanes[place, on])
        return changed.T.reshape(-1)[:len(data)]


def pieces(text: str) -> Iterator[str]:
    """A long text in pieces of about ``PIECE`` characters, cut before a space that follows a letter or digit."""
    at = 0
    while len(text) - at > PIECE:
        cut = regex.compile(r"(?<=[A-Za-z0-9]) ").search(text, at + PIECE)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class Counter:
    """Counts the tokens of texts as one tokenizer file has them."""

    def __init__(self, tokenizer: str, classes: np.ndarray):
        described = json.loads(tokenizer)
        self.machine, self.classes = Transducer(described["model"]), classes
        special = [t["content"] for t in described["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), dtype=np.int64)
        parts = []
        for owner, text in enumerate(texts):
            found = self.special.split(text) if self.special else [text]
            counts[owner] += len(found) - 1
            parts += [(owner, piece) for part in found for piece in pieces(part) if piece]
        sizes = np.cumsum([len(piece) for _, piece in parts]) // PIECE
        for _, group in groupby(zip(sizes.tolist(), parts), key=lambda p: p[0]):
            owners, held = zip(*(part for _, part in group))
            np.add.at(counts, list(owners), self.count_pieces(held))
        return counts

    def count_pieces(self, held: tuple[str, ...]) -> np.ndarray:
        """The number of tokens of each of some texts that are not empty and have no special token."""
        joined = "".join(held)
        chars = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        data = np.frombuffer(joined.encode(), dtype=np.uint8)
        first = np.cumsum([0, *map(len, held[:-1])])
        firsts = np.zeros(len(chars), dtype=bool)
        firsts[first] = True
        places = np.flatnonzero((data & 0xC0) != 0x80)
        starts = np.zeros(len(data), dtype=bool)
        starts[places[word_starts(chars, firsts, self.classes)]] = True
        return np.add.reduceat(self.machine.changes(data, starts), places[first])


@lru_cache(maxsize=2)
def counter(tokenizer: str, classes: bytes) -> Counter:
    return Counter(tokenizer, np.frombuffer(classes, dtype=np.uint8))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    The tokenizer file describes a byte-level BPE model without normalisation; the
    driver reads it, and tasks get its text. Its special tokens count as one where
    a text has them; none are added. Null and empty texts have no tokens. Repeated
    rows are returned each; an empty table gives no rows; other columns of
    ``docs`` are not read.
    """
    described = Path(tokenizer_path).read_text()
    tokenizer = Tokenizer.from_str(described)
    kinds = json.loads(described)
    if kinds["normalizer"] or kinds["pre_tokenizer"] != {**kinds["pre_tokenizer"], "type": "ByteLevel", "use_regex": True,
                                                         "add_prefix_space": False}:
        raise ValueError("not a byte-level tokenizer with the standard word pattern")
    classes = character_classes(tokenizer).tobytes()

    def per_task():
        counts = counter(described, classes)

        def rows(texts):
            return {"n_bytes": pa.array([len(t or b"") for t in texts], pa.int64()),
                    "n_tokens": pa.array(counts.count([(t or b"").decode() for t in texts]), pa.int64())}
        return rows
    return (map_texts(docs.select("doc_id", "text"), per_task, "n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
