"""Removal of every byte that lies in a string repeated elsewhere in the corpus.

A repeat is a string of ``SPAN`` bytes that starts at two places or more. Each
window of that length is filed under its anchor, the place in it whose short hash
is least; equal windows have equal anchors. Neighbouring windows with one anchor
form a region. Regions whose anchor hash occurs once cannot hold a repeat. The
others are dealt to shards by anchor hash, and each shard's suffix array and
common prefixes show which of their windows occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.llm.suffixes import common_prefixes, suffix_array

SPAN = 200
# Bytes that are hashed to choose anchors.
ANCHOR = 32
# Region text in one suffix array, and the different regions under one anchor
# from which each window is counted by itself instead, on all tasks.
SHARD_BYTES = 4_000_000
CROWD = 10_000

STEP = 1 << 20  # windows hashed at a time
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
PLACE = np.uint64(STEP * 2 - 1)
RUNS = "runs array<struct<first:int,last:int>>"


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``BASE`` modulo 2^64 and of its inverse."""
    size, inverse = STEP + SPAN, pow(BASE, -1, 1 << 64)
    bases = np.array([[BASE], [inverse]], dtype=np.uint64).repeat(size, axis=1)
    bases[:, 0] = 1
    return tuple(np.cumprod(bases, axis=1, dtype=np.uint64))


def regions(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows, anchor hash and content hash of the regions of ``text``."""
    up, down = powers()
    for offset in range(0, len(text) - SPAN + 1, STEP):
        part = np.frombuffer(text, dtype=np.uint8)[offset:offset + STEP + SPAN - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:len(part)], out=sums[1:])
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(part) - ANCHOR + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
        hashes ^= hashes >> np.uint64(29)
        # The least hash in each window, the first of equals: minima up to and from the ends of blocks.
        width = SPAN - ANCHOR + 1
        keyed = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.concatenate([keyed, np.full(-len(keyed) % width, ~np.uint64(0))]).reshape(-1, width)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - SPAN + 1
        anchors = (np.minimum(since[:windows], upto[width - 1:width - 1 + windows]) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        count = np.diff(np.append(first, windows))
        content = (sums[first + count + SPAN - 1] - sums[first]) * down[first]
        content = (content ^ (content >> np.uint64(31)) ^ count.astype(np.uint64)) * MIX
        yield first + offset, count, hashes[anchors[first]].view(np.int64), content.view(np.int64)


def filed(docs: DataFrame) -> DataFrame:
    """The regions of every document: ``doc_id``, ``first``, ``windows``, ``anchor`` and ``content``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            ids, found = [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for part in regions(text or b""):
                    found.append(part)
                    ids.append(np.full(len(part[0]), row))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(np.concatenate(ids))), *columns],
                                                 names=["doc_id", "first", "windows", "anchor", "content"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, first long, windows long, anchor long, content long")


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last place of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def repeated_windows(texts: list[bytes], copies: list[int]) -> list[list[dict[str, int]]]:
    """For each text, the runs of its windows that occur at two places, by a suffix array over all.

    ``copies`` says how many places have the whole text. UTF-8 has no byte above
    0xF4, so two is added to each and 1 parts the texts.
    """
    joined = np.frombuffer(b"\xff".join(texts) + b"\xfe", dtype=np.uint8) + np.uint8(2)
    before, shared = common_prefixes(joined, suffix_array(joined))
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes[:-1] + 1)])
    room = np.repeat(starts + sizes, sizes + 1) - np.arange(len(joined))
    again = np.flatnonzero((shared >= SPAN) & (room >= SPAN))
    twice = np.zeros(len(joined), dtype=bool)
    twice[again] = twice[before[again]] = True
    out = []
    for start, size, n in zip(starts.tolist(), sizes.tolist(), copies):
        windows = size - SPAN + 1
        flags = np.ones(windows, dtype=bool) if n > 1 else twice[start:start + windows]
        out.append([{"first": int(a), "last": int(b)} for a, b in zip(*runs_of(flags))])
    return out


def by_suffix_array(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """``anchor``, ``content`` and the repeated ``runs`` of every region; all of an anchor are in one array."""
    def run(batches):
        held: list[tuple] = []
        size = 0

        def sorted_out():
            runs = repeated_windows([h[3] for h in held], [h[2] for h in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([h[0] for h in held], pa.int64()), pa.array([h[1] for h in held], pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                names=["anchor", "content", "runs"])
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "copies", "region"))):
                if size > shard_bytes and row[0] != held[-1][0]:
                    yield sorted_out()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield sorted_out()
    return (texts.select("anchor", "content", "copies", "region").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, f"anchor long, content long, {RUNS}"))


def window_by_window(texts: DataFrame) -> DataFrame:
    """The same for anchors with very many regions: each window is counted by its own bytes."""
    each = (texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("region") - SPAN)))
            .select("anchor", "content", "copies", "at", F.md5(F.substring("region", F.col("at") + 1, F.lit(SPAN))).alias("window")))
    twice = each.groupBy("window").agg(F.sum("copies").alias("places")).where("places > 1")
    return (each.join(twice, "window").groupBy("anchor", "content")
            .agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("runs")))


def region_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``anchor``, ``content``, ``copies`` and the bytes of each wanted region, cut from its document."""
    lists = wanted.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.first", "at.windows", "anchor", "content", "copies",
                                                                    "crowded")).alias("cuts"))

    def run(batches):
        for batch in batches:
            made = []
            for text, cuts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("cuts").to_pylist()):
                made += [{**c, "region": text[c["first"]:c["first"] + c["windows"] + SPAN - 1]} for c in cuts]
            yield pa.RecordBatch.from_pylist(made, schema=pa.schema(
                [("anchor", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("crowded", pa.bool_()),
                 ("region", pa.binary())]))
    return (docs.join(lists, "doc_id").select("text", "cuts")
            .mapInArrow(run, "anchor long, content long, copies long, crowded boolean, region binary"))


def repeated_runs(spark: SparkSession, docs: DataFrame, shard_bytes: int = SHARD_BYTES, crowd: int = CROWD) -> DataFrame:
    """``doc_id`` and ``runs``: the first bytes of the repeated windows of each document that has any."""
    every = materialize(spark, filed(docs), "regions")
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    # Written first, so that the join deals both sides itself and can split a very common anchor.
    members = materialize(spark, every.join(materialize(spark, shared, "shared-anchors"), "anchor"), "shared-regions")
    distinct = members.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"),
                                                        F.min(F.struct("doc_id", "first", "windows")).alias("at"))
    crowds = distinct.groupBy("anchor").agg((F.count(F.lit(1)) > crowd).alias("crowded"))
    texts = materialize(spark, region_texts(docs, distinct.join(crowds, "anchor")), "region-texts")
    found = (by_suffix_array(texts.where("NOT crowded"), shard_bytes)
             .union(window_by_window(texts.where("crowded"))).where(F.size("runs") > 0))
    return (members.join(found, ["anchor", "content"])
            .select("doc_id", F.transform("runs", lambda r: F.struct((F.col("first") + r["first"]).alias("first"),
                                                                     (F.col("first") + r["last"]).alias("last"))).alias("runs"))
            .groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")))


def without_repeats(spark: SparkSession, docs: DataFrame, shard_bytes: int = SHARD_BYTES, crowd: int = CROWD,
                    keep_bytes: bool = False) -> DataFrame:
    """Each document less the bytes in repeats: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    Repeats are judged on the input, overlap, and may lie in one document; none
    spans two. ``n_spans`` counts the maximal removed runs. ``keep_bytes`` adds
    ``kept``, the remaining bytes. A null text is an empty one. ``doc_id`` must
    be unique; an empty table gives no rows; other columns are not read.
    """
    texts = docs.select("doc_id", "text")
    joined = texts.join(repeated_runs(spark, texts, shard_bytes, crowd), "doc_id", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
                text = text or b""
                kept, end, removed, spans = [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"] + SPAN) for r in runs or ()):
                    if first > end or not spans:
                        kept.append(text[end:first])
                        spans += 1
                        end = first
                    removed += max(0, last - end)
                    end = max(end, last)
                kept.append(text[end:])
                left = b"".join(kept)
                rows.append((len(text), removed, spans, sha256(left).hexdigest(), left)[:4 + keep_bytes])
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            if arrays:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=names[:5 + keep_bytes])
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept binary" * keep_bytes)
