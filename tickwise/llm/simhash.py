"""Near duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints within 2r bits have a common variant within r bits of both.
Every fingerprint is sent to all its variants within r bits, and those that meet
at a variant are linked to its smallest one. Any two that meet are within 2r
bits, so this chain keeps every link without listing all pairs.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.llm.components import connected_components
from tickwise.llm.documents import ASCII_LOWER, map_texts

HASH_SEED = 42
# Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text over its word shingles.

    A bit is set if over half of the shingles' hashes set it. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").translate(ASCII_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        size = min(BLOCK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, size)),
                             dtype=">u8", count=size)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""
    def per_task():
        return lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}
    return map_texts(docs.select("doc_id", "text"), per_task, "fingerprint long")


def ball_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that connect all within ``max_bits`` bits.

    ``max_bits`` must be even. A variant is shared by 65 fingerprints at most
    when ``max_bits`` is 2, so no group grows with the data.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    flips = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.lit([f - (1 << 64) if f >> 63 else f for f in flips])
    spread = (prints.select("fingerprint", F.explode(masks).alias("mask"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")))
    met = spread.selectExpr("fingerprint", "min(fingerprint) OVER (PARTITION BY variant) AS first")
    pairs = met.where("fingerprint <> first").distinct()
    return pairs.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first"))) <= max_bits)


def near_copies(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach, the document itself included. Null,
    empty and blank texts share fingerprint 0 and link like any other. Repeated
    rows are returned each; an empty table gives no rows; other columns of
    ``docs`` are not read.
    """
    prints = materialize(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                           "distinct-fingerprints")
    roots = connected_components(spark, ball_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = classes.join(lowest, "root").select("fingerprint", "component_id")
    return (prints.join(component, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
