"""Ranked lexical search over bit-sliced Bloom signatures.

Every document's terms are hashed into a signature, and the signatures of a block
of documents are stored by bit: one slice for each bit, with one place for each
document. The slices of a query's terms, put together, show which documents may
have them, and never miss one. Slices summed by the terms' weights thus bound each
document's score from above. Documents whose bound is under the score of the k-th
best found so far are left out; all others are scored exactly from their texts.

A term that occurs often is hashed once more for each count in ``LEVELS`` that it
reaches, which keeps the bounds close. Documents with similar numbers of such
entries share a block, so that short ones need short signatures only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize

# Letters, digits and all characters beyond ASCII make terms; everything else parts them. A-Z are lower-cased.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

LEVELS = (1, 2, 3, 4, 6, 8, 12, 16, 32, 64)
# Slices that each entry sets, and bits of signature for each entry.
HASHES = 8
BITS = 20
# Entries that the documents of a block may have together.
BLOCK_ENTRIES = 1 << 19
# Queries, and bytes of their texts, that are answered in one pass over the index, and queries bounded together.
PASS_QUERIES, PASS_BYTES = 4096, 4 << 20
TOGETHER = 256

INDEX = "width int, doc_ids array<long>, n_terms array<long>, slices binary, terms array<binary>, held_by array<long>"
STEP = np.uint64(0x9E3779B97F4A7C15)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a whole UTF-8 text in order, with repeats."""
    return (text or b"").translate(TERMS).split()


def slice_numbers(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices that each term sets (one row for each of ``hashes``) when it reaches ``level``."""
    first = (hashes + np.uint64(level)) * STEP
    first = (first ^ first >> np.uint64(32)) * STEP
    second = (first >> np.uint64(29) ^ first) * STEP | np.uint64(1)
    return ((first[:, None] + np.arange(HASHES, dtype=np.uint64) * second[:, None] >> np.uint64(20)) % np.uint64(width)).astype(np.int64)


class Block:
    """Documents whose terms are being gathered for one block of the index."""

    def __init__(self):
        self.ids, self.sizes, self.known, self.most = [], [], [], 0
        self.hashes, self.counts, self.held_by = [], [], Counter()

    def add(self, doc_id: int, counts: Counter, entries: int) -> None:
        self.most = max(self.most, entries)
        self.held_by.update(counts.keys())
        self.sizes.append(counts.total())
        self.ids.append(doc_id)
        self.known.append(len(counts))
        self.hashes += map(xxhash.xxh64_intdigest, counts.keys())
        self.counts += counts.values()

    def packed(self) -> dict:
        """The block as a row of the index."""
        width, row = BITS * self.most, -(-len(self.ids) // 8) * 8
        bits = np.zeros((width, row), dtype=bool)
        hashes, counts = np.array(self.hashes, dtype=np.uint64), np.array(self.counts)
        owners = np.repeat(np.arange(len(self.ids)), self.known)
        for level, least in enumerate(LEVELS):
            reached = counts >= least
            bits[slice_numbers(hashes[reached], level, width), owners[reached, None]] = True
        return {"width": width, "doc_ids": self.ids, "n_terms": self.sizes, "slices": np.packbits(bits, axis=1).tobytes(),
                "terms": list(self.held_by.keys()), "held_by": list(self.held_by.values())}


def build_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), written to the shared folder.

    Each row is a block: its documents with their numbers of terms, the slices, and how many of its
    documents have each term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_terms", pa.list_(pa.int64())),
                            ("slices", pa.binary()), ("terms", pa.list_(pa.binary())),
                            ("held_by", pa.list_(pa.int64()))])
        blocks: dict[int, Block] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                counts = Counter(terms_of(text))
                if not counts:
                    continue
                entries = int(np.searchsorted(LEVELS, list(counts.values()), "right").sum())
                size = entries.bit_length()
                block = blocks.setdefault(size, Block())
                block.add(doc_id, counts, entries)
                if len(block.ids) << size >= BLOCK_ENTRIES:
                    yield pa.RecordBatch.from_pylist([blocks.pop(size).packed()], schema)
        for size in sorted(blocks):
            yield pa.RecordBatch.from_pylist([blocks.pop(size).packed()], schema)
    return materialize(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX), "signatures")


def length_factor(n_terms, documents: int, all_terms: int):
    """How much a document's length holds back its scores: 100 at the average length."""
    return 25 + 75 * n_terms * documents // all_terms


def share(times, length_factor):
    """How much of its weight a term gives that occurs so many times."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_factor)


def bounds(row: dict, hashes: np.ndarray, weights: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """An upper bound of the score of each document of a block (columns) for each query (rows).

    ``weights`` has a row for each query and a column for each of the terms that ``hashes`` stand for.
    """
    sizes = np.array(row["n_terms"])
    slices = np.frombuffer(row["slices"], dtype=np.uint8).reshape(row["width"], -1)
    factor = length_factor(sizes, documents, all_terms)
    total = np.zeros((len(weights), len(sizes)))
    given, here = np.zeros(len(sizes), dtype=np.int64), np.arange(len(hashes))
    present = np.full((len(hashes), slices.shape[1]), 255, dtype=np.uint8)
    for level in range(len(LEVELS)):
        numbers = slice_numbers(hashes[here], level, row["width"])
        for i in range(HASHES):
            present &= slices[numbers[:, i]]
        some = present.any(axis=1)
        here, present = here[some], present[some]
        if not len(here):
            break
        # A term that does not reach the next level occurs once less than that at most.
        most = np.minimum(sizes, LEVELS[level + 1] - 1) if level + 1 < len(LEVELS) else sizes
        more = share(most, factor) - given
        total += (weights[:, here] @ np.unpackbits(present, axis=1, count=len(sizes)).astype(np.float64)) * more
        given += more
    return total


class Asked:
    """The queries of one pass: their terms with repeats, and the weights of these."""

    def __init__(self, texts: list[bytes], held_by: dict[bytes, int], documents: int, all_terms: int):
        self.documents, self.all_terms = documents, all_terms
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held_by.items()}
        self.weights = [{t: n * weight[t] for t, n in Counter(terms_of(text)).items() if t in weight} for text in texts]

    def groups(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """A few queries at a time: the first one's number, their terms' hashes, and the weights of these by query."""
        for start in range(0, len(self.weights), TOGETHER):
            some = self.weights[start:start + TOGETHER]
            terms = {t: i for i, t in enumerate(dict.fromkeys(t for w in some for t in w))}
            table = np.zeros((len(some), len(terms)))
            for row, weights in enumerate(some):
                table[row, [terms[t] for t in weights]] = list(weights.values())
            yield start, np.array([xxhash.xxh64_intdigest(t) for t in terms], dtype=np.uint64), table

    def score(self, counts: Counter, query: int) -> int:
        """The exact score of a document with these terms."""
        factor = length_factor(counts.total(), self.documents, self.all_terms)
        return sum(w * share(counts[t], factor) for t, w in self.weights[query].items() if t in counts)


def bounded(index: DataFrame, asked: Asked, keep, schema: str) -> DataFrame:
    """What ``keep`` makes of the bounds of each block.

    ``keep()`` gives a function from the number of the first query, the document ids and their bounds to rows,
    and one that gives the rows left at the end.
    """
    def run(batches):
        groups, (each, rest) = list(asked.groups()), keep()
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array(row["doc_ids"])
                for start, hashes, weights in groups:
                    found = each(start, ids, bounds(row, hashes, weights, asked.documents, asked.all_terms))
                    if found is not None:
                        yield found
        yield from rest()
    return index.select("width", "doc_ids", "n_terms", "slices").mapInArrow(run, schema)


def best_bounds(index: DataFrame, asked: Asked, k: int) -> DataFrame:
    """``query`` and ``doc_id`` of the ``k`` documents with the greatest bounds for each query."""
    def keep():
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def each(start, ids, upper):
            for i, row in enumerate(upper, start):
                held = best.get(i, (ids[:0], row[:0]))
                every, scores = np.append(held[0], ids), np.append(held[1], row)
                top = np.argsort(-scores, kind="stable")[:k]
                best[i] = every[top], scores[top]

        def rest():
            for i, (ids, scores) in best.items():
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)],
                                                 names=["query", "doc_id", "bound"])
        return each, rest
    found = bounded(index, asked, keep, "query int, doc_id long, bound double").where("bound > 0")
    return top_rows(found, k, "bound").drop("bound", "rank")


def top_rows(found: DataFrame, k: int, by: str) -> DataFrame:
    """The first ``k`` rows of each query, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def not_excluded(index: DataFrame, asked: Asked, last: dict[int, tuple[int, int]]) -> DataFrame:
    """``query`` and ``doc_id`` wherever the bound does not put the document after the ``last`` score and id known."""
    least = np.array([last.get(i, (1, 0))[0] for i in range(len(asked.weights))])
    last_id = np.array([last[i][1] if i in last else np.iinfo(np.int64).max for i in range(len(asked.weights))])

    def keep():
        def each(start, ids, upper):
            score, doc_id = (a[start:start + len(upper), None] for a in (least, last_id))
            query, place = np.nonzero((upper > score) | (upper == score) & (ids <= doc_id))
            return pa.RecordBatch.from_arrays([pa.array(query + start, pa.int32()), pa.array(ids[place])],
                                              names=["query", "doc_id"])
        return each, lambda: iter(())
    return bounded(index, asked, keep, "query int, doc_id long")


def exact_scores(docs: DataFrame, pairs: DataFrame, asked: Asked) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` (above 0) of each of ``pairs``, from the documents' whole texts."""
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, queries in zip(batch.column("doc_id").to_pylist(),
                                             batch.column("text").cast(pa.binary()).to_pylist(),
                                             batch.column("queries").to_pylist()):
                counts = Counter(terms_of(text))
                rows += [(q, doc_id, score) for q in queries if (score := asked.score(counts, q))]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.int64())], names=["query", "doc_id", "score"])
    wanted = pairs.distinct().groupBy("doc_id").agg(F.collect_list("query").alias("queries"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "queries").mapInArrow(run, "query int, doc_id long, score long")


def query_passes(queries: DataFrame) -> Iterator[list]:
    """The distinct queries (item_id, text) that have both, a bounded number at a time."""
    asked = queries.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    passes = 1 + max(size["n"] // PASS_QUERIES, (size["bytes"] or 0) // PASS_BYTES)
    for number in range(passes):
        yield asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each of ``queries`` (item_id, text): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term's weight falls with the number of documents that have it, and its share
    of the weight grows with its occurrences and falls with the document's length.
    Only scores above 0 count; equal ones rank by ``doc_id``. Documents and queries
    without an id are left out, and null or empty texts have no terms. Repeated
    queries count once, repeated documents each; if an id has two texts, each is
    ranked. An empty table gives no rows; other columns are not read.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    index = build_index(spark, docs)
    size = index.agg(F.sum(F.size("n_terms")), F.sum(F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    held = index.select(F.explode(F.arrays_zip("terms", "held_by")).alias("entry")).select("entry.terms", "entry.held_by")
    answers = []
    for block in query_passes(queries):
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)],
                                    f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        texts = [r["text"].encode() for r in block]
        terms = spark.createDataFrame([(t,) for t in {t for text in texts for t in terms_of(text)}], "terms binary")
        held_by = {bytes(r["terms"]): r["n"] for r in
                   held.join(F.broadcast(terms), "terms").groupBy("terms").agg(F.sum("held_by").alias("n")).collect()}
        asked = Asked(texts, held_by, *(size if size[0] else (1, 1)))
        first = top_rows(exact_scores(docs, best_bounds(index, asked, k), asked), k, "score").where(F.col("rank") == k)
        last = {r["query"]: (r["score"], r["doc_id"]) for r in first.collect()}
        candidates = materialize(spark, not_excluded(index, asked, last), "not-excluded")
        best = top_rows(exact_scores(docs, candidates, asked), k, "score")
        answers.append(best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, answers)
