"""Passages of benchmark questions and answers found in documents.

An item's windows are its runs of ``window_words`` consecutive words; a shorter
item is one window. All windows form one Aho-Corasick automaton, so a document
is scanned once however many items there are. Words are runs of ASCII digits,
letters and non-ASCII characters, compared with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.documents import map_texts

WINDOW_WORDS = 10
# Question text in one automaton; more items are searched in several scans.
BLOCK_BYTES = 1_000_000

# Lower-cases A-Z and turns every byte outside a word into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
WORD = re.compile(rb"[^ ]+")

PLACE = pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")])
FOUND = "n_words long, spans array<struct<first_word:int,last_word:int,start:int,end:int>>, items array<string>"


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str, bytes], ...], window_words: int) -> ahocorasick.Automaton:
    """Maps each window, spaces around it, to its number of words and the items that hold it."""
    owners: dict[bytes, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = text.translate(WORD_BYTES).split()
        width = min(window_words, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            owners.setdefault(b" ".join(words[i:i + width]), (width, set()))[1].add(item_id)
    found = ahocorasick.Automaton()
    for window, owner in owners.items():
        found.add_word(f" {window.decode('latin-1')} ", owner)
    found.make_automaton()
    return found


def scan(text: bytes | None, windows: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
    """Words in ``text``, the maximal runs of words inside windows, and the items found.

    A run is its first and last word, and its start and end as characters of the
    original text.
    """
    plain = (text or b"").translate(WORD_BYTES)
    words = plain.split()
    if not words or not len(windows):
        return len(words), [], []
    joined = f" {b' '.join(words).decode('latin-1')} "
    hits = list(windows.iter(joined))
    if not hits:
        return len(words), [], []
    gaps = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), dtype=np.uint8) == 32)
    lasts = np.searchsorted(gaps, [end for end, _ in hits]) - 1
    runs: list[list[int]] = []
    for first, last in sorted((last - width + 1, last) for last, (_, (width, _)) in zip(lasts.tolist(), hits)):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    places = [m.span() for m in WORD.finditer(plain)]
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)])
    spans = [(a, b, int(before[places[a][0]]), int(before[places[b][1]])) for a, b in runs]
    return len(words), spans, sorted(set().union(*(items for _, (_, items) in hits)))


def scan_block(docs: DataFrame, items: tuple[tuple[str, bytes], ...], window_words: int,
               keep_text: bool = False) -> DataFrame:
    """Scan every document for the windows of one block of items."""
    def per_task():
        windows = automaton(items, window_words)

        def rows(texts):
            found = [scan(t, windows) for t in texts]
            return {"n_words": [n for n, _, _ in found],
                    "spans": pa.array([[dict(zip(PLACE.names, s)) for s in spans] for _, spans, _ in found],
                                      pa.list_(PLACE)),
                    "items": pa.array([i for _, _, i in found], pa.list_(pa.string()))}
        return rows
    return map_texts(docs, per_task, FOUND, keep_text)


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The items that have an id and a text, in blocks of about ``block_bytes`` of text; one block at least."""
    asked = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield tuple(sorted((r[0], r[1].encode()) for r in held))


def contaminated_spans(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat windows of ``items`` (item_id, text).

    Returns ``doc_id``, ``n_words``, ``spans`` (runs of hit words with their
    characters in the original text) and ``items`` (ids found, as strings).
    Items reach the tasks in blocks of about ``block_bytes`` of text; each block
    scans all documents, and a document's findings are then put together; rows
    that repeat an id, or a whole document, keep a row each.
    Null texts have no words, and items without an id or text are left out.
    """
    texts = docs.select("doc_id", "text", F.sha2("text", 256).alias("text_key"))
    found = [scan_block(texts, block, window_words) for block in item_blocks(items, block_bytes)]
    if len(found) == 1:
        return found[0].drop("text_key")
    whole = (reduce(DataFrame.union, found).groupBy("doc_id", "text_key")
             .agg((F.count(F.lit(1)) / len(found)).cast("int").alias("copies"), F.max("n_words").alias("n_words"),
                  F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
                  F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    return (whole.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "n_words", "spans", "items"))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``spans`` and ``contaminated``.

    A word is hit if it lies in any occurrence of a window. ``items_sha256`` is
    the SHA-256 of the found item ids, sorted as strings and comma-joined.
    """
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first_word"], s["last_word"]))))
    return (contaminated_spans(docs, items, window_words)
            .select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "spans")
            .withColumn("contaminated", F.col("n_hit") > 0))


def clean_documents(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, all columns, whose text repeats no window of ``items``."""
    columns = docs.columns
    for block in item_blocks(items, block_bytes):
        docs = scan_block(docs, block, window_words, keep_text=True).where(F.size("items") == 0).select(*columns)
    return docs
