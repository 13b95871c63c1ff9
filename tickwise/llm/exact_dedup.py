"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal when identical after every run of ASCII white space is replaced
by one space. The index holds one entry per distinct text: its 64-bit key, its
SHA-256, the smallest document id and the number of copies. A directory over the
leading key bits says which bucket owns a key; an overfull bucket splits in two,
and the directory doubles when the bucket was as deep as the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize

# Entries a bucket holds before it splits, and the leading key bits that can
# tell buckets apart. A bucket at full depth keeps growing instead of splitting.
BUCKET_ENTRIES = 1_000_000
MAX_DEPTH = 12


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, normalised ``body`` and its 64-bit ``key``."""
    bodies = docs.select("doc_id", normalized(F.col("text")).alias("body"))
    return bodies.withColumn("key", F.xxhash64("body"))


def chains(docs: DataFrame) -> DataFrame:
    """One entry per distinct text, in chains of entries that share a key.

    Grouping by key and body compares the bytes of equal keys, so two texts
    with one key become two entries. Copies fold together before the exchange,
    which keeps a text with very many copies from filling one task.
    """
    return (keyed(docs).groupBy("key", "body")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))


def leading_bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key as an int."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


def split_buckets(counts: dict[int, int], bucket_entries: int, max_depth: int) -> list[int]:
    """The directory: for each value of the leading bits, the bucket that owns it.

    ``counts`` has the entries for each value of the first ``max_depth`` bits.
    The directory's length is a power of two; buckets are numbered in key order.
    """
    depth, done, overfull = 0, [], [(0, 0)]
    while overfull:
        bits, prefix = overfull.pop()
        shift = max_depth - bits
        held = sum(counts.get(v, 0) for v in range(prefix << shift, (prefix + 1) << shift))
        if held <= bucket_entries or bits == max_depth:
            done.append((bits, prefix))
            continue
        depth = max(depth, bits + 1)
        overfull += [(bits + 1, 2 * prefix), (bits + 1, 2 * prefix + 1)]
    done.sort(key=lambda b: b[1] << (max_depth - b[0]))
    return [bucket for bucket, (bits, _) in enumerate(done) for _ in range(1 << (depth - bits))]


def build_index(spark: SparkSession, docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES,
                max_depth: int = MAX_DEPTH) -> DataFrame:
    """Write the index of ``docs`` to the shared folder and return it.

    Each bucket is a folder of its own whose files are sorted by key. Only the
    histogram of the leading bits (2 to the power ``max_depth`` rows at most)
    reaches the driver.
    """
    entries = materialize(spark, chains(docs), "text-chains")
    bits = leading_bits(F.col("key"), max_depth).alias("bits")
    counts = {r["bits"]: r["n"] for r in entries.groupBy(bits).agg(F.count(F.lit(1)).alias("n")).collect()}
    directory = split_buckets(counts, bucket_entries, max_depth)
    depth = len(directory).bit_length() - 1
    owner = F.element_at(F.lit(directory), leading_bits(F.col("key"), depth) + 1)
    owned = entries.withColumn("bucket", owner).repartitionByRange("bucket", "key")
    return materialize(spark, owned, "text-index", partition_by=("bucket",), sort_by=("key",))


def exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every document, the copy that stays and the size of its group.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. Null and empty texts
    are equal. Rows that repeat a ``doc_id`` are counted and returned each. An
    empty table gives no rows; other columns of ``docs`` are not read.
    """
    index = build_index(spark, docs).select("key", "text_sha256", "keep_id", "group_size")
    rows = keyed(docs).select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    return (rows.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))
