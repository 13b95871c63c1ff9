"""Shards of near-equal size by best-fit-decreasing bin packing.

Equal texts form a group that stays together. Each task packs its groups, the
largest first, into crates of a fixed capacity; a group enters the crate with
the least room that still holds it. The crates, a bounded number, are then
packed into shards the same way. Only a group larger than a whole shard is cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize

SHARDS = 24
# Crates in a shard. Shard sizes differ by about one crate.
CRATES = 256
# Parts in which the rows of a shard are numbered.
SLOT_PARTS = 256
ROW_BYTES = 8


class Room:
    """The free capacity of bins in a balanced tree (a treap), ordered by free capacity and bin.

    A node is (free, bin), its priority, and the nodes with less and more room.
    """

    def __init__(self) -> None:
        self.root = None

    def _split(self, node, key):
        if node is None:
            return None, None
        item, priority, less, more = node
        if item < key:
            low, high = self._split(more, key)
            return (item, priority, less, low), high
        low, high = self._split(less, key)
        return low, (item, priority, high, more)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] >= high[1]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, free: int, number: int) -> None:
        low, high = self._split(self.root, (free, number))
        node = ((free, number), crc32(b"%d" % number), None, None)
        self.root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of ``size`` or more."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        tightest = high
        while tightest[2] is not None:
            tightest = tightest[2]
        _, more = self._split(high, (tightest[0][0], tightest[0][1] + 1))
        self.root = self._join(low, more)
        return tightest[0]

    def take_emptiest(self) -> tuple[int, int]:
        """Remove and return the bin with the most room."""
        node = self.root
        while node[3] is not None:
            node = node[3]
        self.root, _ = self._split(self.root, node[0])
        return node[0]


def best_fit(sizes: Iterable[int], capacity: int, bins: int | None = None) -> Iterator[int]:
    """The bin of each size, given in decreasing order, opening a bin where none has room.

    With ``bins``, just so many are open from the start, and a size that fits
    nowhere enters the emptiest.
    """
    room, opened = Room(), bins or 0
    for number in range(opened):
        room.add(capacity, number)
    for size in sizes:
        found = room.take_tightest(size)
        if found is None:
            found = room.take_emptiest() if bins else (max(capacity, size), opened)
            opened += not bins
        room.add(found[0] - size, found[1])
        yield found[1]


def crates_of(units: DataFrame, capacity: int) -> DataFrame:
    """Add ``crate`` to ``units`` (group, piece, bytes), packing each task's units by themselves."""
    def run(batches):
        first = TaskContext.get().partitionId() << 32
        pending: list[int] = []

        def sizes():
            while True:
                yield pending.pop()
        packed = best_fit(sizes(), capacity)
        for batch in batches:
            crates = []
            for size in batch.column("bytes").to_pylist():
                pending.append(size)
                crates.append(first + next(packed))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(crates, pa.int64())],
                                             names=[*batch.schema.names, "crate"])
    dealt = units.repartition("group", "piece").sortWithinPartitions(F.desc("bytes"), "group", "piece")
    return dealt.mapInArrow(run, "group string, piece int, bytes long, crate long")


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot`` to ``rows`` (doc_id, shard, ...): 0, 1, 2, ... within each shard.

    Rows are numbered in parts dealt by id and moved up by the parts before,
    whose counts are at most ``SLOT_PARTS`` for each shard.
    """
    parts = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).cast("int"))
    counts = parts.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return (parts.withColumn("place", place).join(F.broadcast(starts), ["shard", "part"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("part", "place", "start"))


def packed_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` (always
    null under this law). A null text is an empty one. Equal texts share a
    shard unless they are more than one holds. Repeated rows are placed each;
    an empty table gives no rows; other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.md5(text).alias("group"))
    rows = materialize(spark, rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard_bytes = -(-total // shards)
    crate_bytes = max(1, shard_bytes // CRATES)
    # Groups that no shard can hold are fewer than the shards.
    cut = (rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > shard_bytes)
           .select("group", F.ceil(F.col("bytes") / crate_bytes).alias("pieces")))
    rows = (rows.join(F.broadcast(cut), "group", "left")
            .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)).cast("int"))
            .drop("pieces"))
    units = rows.groupBy("group", "piece").agg(F.sum("size").alias("bytes"))
    units = materialize(spark, crates_of(units, crate_bytes), "crates")
    # All but one crate of a task are over half full, so these are few whatever the input.
    crates = sorted(((r["bytes"], r["crate"]) for r in units.groupBy("crate").agg(F.sum("bytes").alias("bytes")).collect()),
                    reverse=True)
    shard_of = list(zip((c for _, c in crates), best_fit((b for b, _ in crates), shard_bytes, shards)))
    placed = units.join(F.broadcast(spark.createDataFrame(shard_of, "crate long, shard int")), "crate")
    placed = rows.join(placed.select("group", "piece", "shard"), ["group", "piece"]).drop("group", "piece")
    return numbered(materialize(spark, placed, "placed")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
