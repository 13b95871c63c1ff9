"""SentencePiece encoding with seeded merge-dropout, and its decoding.

Merges are taken from an agenda, best first, and each may be skipped when its turn
comes. Every word of every text draws its skips anew, from the seed, the text and
the word's place in it. Equal seeds give equal ids on every machine and retry; other
seeds give other segmentations of the same text. All of them decode to the text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from tickwise.llm.documents import map_texts
from tickwise.llm.merges import MergeTable

SPACE_MARK = "▁"
DROPOUT = 0.1
# Segmentations that a Python worker keeps for reuse.
KEPT = 800_000
# Longest word whose merges all have a bit in 64: n characters form 3 (n - 1) pairs at most.
SHORT_WORD = 22
# Words whose segmentations are looked up, and the missing ones made, together.
WORDS_AT_ONCE = 500_000


class Segmenter:
    """Encodes and decodes texts with one BPE model, dropout probability and seed."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks: dict[str, int] = {}
        self.ids: dict[str, bytes] = {}
        self.byte_ids: list[bytes] = [b""] * 256
        self.pieces: list[bytes] = []
        for i in range(loaded.get_piece_size()):
            piece = loaded.id_to_piece(i).replace(SPACE_MARK, " ")
            packed = np.int32(i).tobytes()
            if loaded.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = packed
                self.pieces.append(bytes([value]))
            elif loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i):
                self.pieces.append(b"")
            else:
                self.ranks[piece], self.ids[piece] = -int(loaded.get_score(i)), packed
                self.pieces.append(piece.encode())
        # Cuts that no piece spans, so each word can be segmented alone: before the spaces of a
        # word, around control characters outside all longer pieces, and between a letter and a mark.
        if any(" " in p.lstrip(" ") for p in self.ranks):
            raise ValueError("the model has pieces that span words")
        inside = {c for p in self.ranks if len(p) > 1 for c in p}
        joined = {b for p in self.ranks for a, b in zip(p, p[1:]) if a.isalpha()}
        alone = re.escape("".join(chr(c) for c in range(32) if chr(c) not in inside) + SPACE_MARK)
        marks = re.escape("".join(c for c in punctuation if c not in joined)) or alone
        rest = rf"[^ {alone}{marks}]|(?<![^\W\d_])[{marks}]"
        self.word = re.compile(f"[{alone}]| *(?:{rest})+|[{marks}](?:{rest})*| +")
        self.merges = MergeTable(self.ranks, {p: np.frombuffer(i, np.int32)[0] for p, i in self.ids.items()}, SHORT_WORD)
        self.seed, self.limit = seed, round(dropout * (1 << 16))
        self.forget()

    def skips(self, key: int, n: int) -> np.ndarray:
        """``n`` numbers whose 64 bits are each set with the dropout probability."""
        drawn = np.zeros(n, dtype=np.uint64)
        if self.limit >> 16:
            return ~drawn
        digits = f"{self.limit:016b}".rstrip("0")
        # Each binary digit of the probability, the last first, halves it and adds a half if set.
        for digit, half in zip(reversed(digits), np.random.PCG64(key).random_raw((len(digits), n))):
            drawn = drawn | half if digit == "1" else drawn & half
        return drawn

    def segment(self, word: str, skipped: int) -> tuple[bytes, int]:
        """The ids of one word, packed as 32-bit integers, and how many merges had their turn.

        Bit ``i`` of ``skipped`` says whether the merge whose turn comes after ``i`` others is skipped.
        """
        if word == SPACE_MARK:  # as bytes, since the piece stands for a space
            return b"".join(self.byte_ids[b] for b in word.encode()), 0
        rank_of, turns = self.ranks.get, 0
        size = len(word)
        ends = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once merged away
        before = list(range(-1, size))
        agenda = [(rank, i, i + 1, i + 2) for i, rank in enumerate(map(rank_of, map(add, word, word[1:])))
                  if rank is not None]
        heapify(agenda)
        while agenda:
            _, start, middle, end = heappop(agenda)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two symbols has changed since
            turns += 1
            if skipped >> turns - 1 & 1:
                continue
            ends[start], ends[middle] = end, 0
            if start:
                left = before[start]
                rank = rank_of(word[left:end])
                if rank is not None:
                    heappush(agenda, (rank, left, start, end))
            if end < size:
                before[end] = start
                after = ends[end]
                rank = rank_of(word[start:after])
                if rank is not None:
                    heappush(agenda, (rank, start, end, after))
        pieces = [word[start:end] for start, end in enumerate(ends) if end]
        return b"".join([self.ids.get(p) or b"".join([self.byte_ids[b] for b in p.encode()]) for p in pieces]), turns

    def forget(self) -> None:
        """Start without known segmentations. They are numbered, and have an entry in each array."""
        self.plain: dict[str, int] = {}  # of each word, the one without skips
        self.after: dict[int, int] = {}  # what one more skip leads to, by number << 6 | turn
        self.words: list[str] = []
        self.skipped = np.zeros(0, dtype=np.uint64)
        self.turns = np.zeros(0, dtype=np.uint64)  # the bits of the merges that had their turn
        self.ends = np.zeros(1, dtype=np.int64)  # where the ids end in ``tokens``, after a leading 0
        self.tokens = np.zeros(0, dtype=np.int32)

    def add(self, words: list[str], skipped: np.ndarray) -> np.ndarray:
        """Segment words with the given merges skipped; their new numbers."""
        made = self.merges.segment(words, skipped)
        made = [m or self.segment(w, s) for m, w, s in zip(made, words, skipped.tolist())]
        turns = np.array([t for _, t in made], dtype=np.uint64)
        return self.keep(words, skipped, [ids for ids, _ in made], (np.uint64(1) << turns) - np.uint64(1))

    def keep(self, words: list[str], skipped: np.ndarray, packed: list[bytes], turns: np.ndarray) -> np.ndarray:
        first = len(self.words)
        self.words += words
        self.skipped = np.concatenate([self.skipped, skipped])
        self.turns = np.concatenate([self.turns, turns])
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.tokens = np.concatenate([self.tokens, np.frombuffer(b"".join(packed), dtype=np.int32)])
        return np.arange(first, len(self.words))

    def follow_skips(self, numbers: np.ndarray, skips: np.ndarray) -> None:
        """Replace the plain segmentation of each word by the one its skips lead to.

        Each pass takes the first open skip of every word, and makes the segmentations
        that are not known yet together.
        """
        still = np.flatnonzero(skips & self.turns[numbers])
        while len(still):
            due = skips[still] & self.turns[numbers[still]]
            first = due & (~due + np.uint64(1))
            turn = np.frexp(first.astype(np.float64))[1] - 1
            steps, step_of = np.unique(numbers[still] << 6 | turn, return_inverse=True)
            to = np.array([self.after.get(s, -1) for s in steps.tolist()], dtype=np.int64)
            new = steps[to < 0]
            if len(new):
                skipped = self.skipped[new >> 6] | np.uint64(1) << (new & 63).astype(np.uint64)
                made = self.add([self.words[i] for i in (new >> 6).tolist()], skipped)
                self.after.update(zip(new.tolist(), made.tolist()))
                to[to < 0] = made
            numbers[still] = to[step_of]
            skips[still] ^= first
            still = still[(skips[still] & self.turns[numbers[still]]) != 0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of whole texts; the empty text has none, and null stays null."""
        out, group, size = [], [], 0
        for text in texts:
            words = self.word.findall(f" {text}") if text else []
            group.append((text, words))
            size += len(words)
            if size > WORDS_AT_ONCE:
                out += self.encode_group(group)
                group, size = [], 0
        return out + self.encode_group(group)

    def encode_group(self, group: list[tuple[str | None, list[str]]]) -> list[np.ndarray | None]:
        """The ids of texts that are cut into words."""
        if len(self.words) > KEPT or len(self.tokens) > 8 * KEPT:
            self.forget()
        words = [w for _, of_text in group for w in of_text]
        new = [w for w in set(words).difference(self.plain) if len(w) <= SHORT_WORD]
        self.plain.update(zip(new, self.add(new, np.zeros(len(new), dtype=np.uint64)).tolist()))
        numbers = np.array([self.plain.get(w, -1) for w in words], dtype=np.int64)
        keys = [xxhash.xxh64_intdigest(text, self.seed) if text else 0 for text, _ in group]
        drawn = [self.skips(key, len(of_text)) for key, (_, of_text) in zip(keys, group)]
        skips = np.concatenate([np.zeros(0, dtype=np.uint64), *drawn])
        starts = np.cumsum([0, *(len(of_text) for _, of_text in group)])

        # Long words have too many merges for 64 bits, and are hardly ever met twice.
        places = np.flatnonzero(numbers < 0)
        packed = []
        for place, text in zip(places.tolist(), (np.searchsorted(starts, places, "right") - 1).tolist()):
            more = self.skips(keys[text] + place - int(starts[text]) + 1, 3 * len(words[place]) // 64 + 1)
            packed.append(self.segment(words[place], int.from_bytes(more.astype("<u8").tobytes(), "little"))[0])
        none = np.zeros(len(places), dtype=np.uint64)
        numbers[places] = self.keep([""] * len(places), none, packed, none)

        self.follow_skips(numbers, skips)
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.tokens[np.repeat(self.ends[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        return [None if text is None else ids[ends[a]:ends[b]] for (text, _), a, b in zip(group, starts, starts[1:])]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; the empty text has none."""
        return self.encode_all([text])[0]

    def decode(self, ids) -> str:
        """The text that ``ids`` came from."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def segmenter(model: bytes, dropout: float, seed: int) -> Segmenter:
    return Segmenter(model, dropout, seed)


def encode(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Replace ``text`` by ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` says that decoding the ids gave the text back. The empty text has
    no ids; a null text has null ids and counts, and is lossless. ``model_path``
    is a BPE model with byte fallback and without text normalisation; the
    driver reads it, and tasks get its bytes.
    """
    model = Path(model_path).read_bytes()

    def per_task():
        with_model = segmenter(model, dropout, seed)

        def rows(texts):
            plain = [None if t is None else t.decode() for t in texts]
            ids = with_model.encode_all(plain)
            sizes = [None if i is None else len(i) for i in ids]
            flat = np.concatenate([i for i in ids if i is not None] or [np.zeros(0, dtype=np.int32)])
            ends = np.cumsum([0, *(n or 0 for n in sizes)])
            offsets = pa.array(ends, pa.int32(), mask=np.array([n is None for n in sizes] + [False]))
            return {"token_ids": pa.ListArray.from_arrays(offsets, flat), "n_tokens": pa.array(sizes, pa.int64()),
                    "lossless": [t is None or with_model.decode(i.tolist()) == t for t, i in zip(plain, ids)]}
        return rows
    return map_texts(docs, per_task, "token_ids array<int>, n_tokens long, lossless boolean")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace ``token_ids`` by the ``text`` they came from; null ids give null."""
    model = Path(model_path).read_bytes()
    columns = [c for c in encoded.columns if c not in ("token_ids", "text")]

    def run(batches):
        with_model = segmenter(model, 0.0, 0)
        for batch in batches:
            texts = [None if i is None else with_model.decode(i) for i in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())],
                                             names=[*columns, "text"])
    schema = encoded.select(*columns).schema.add("text", "string")
    return encoded.mapInArrow(run, schema)
