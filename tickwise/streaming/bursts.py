"""Bursts of trading: runs of a pair's trades that follow one another without a longer pause.

Trades within one slice of time as long as the pause always belong together. The
stream therefore logs one row per symbol and slice that a micro-batch touched, and
readers join the slices into bursts. A late trade only adds a row to the log, which
may extend a burst or join two, however old they are; the stream keeps no state and
drops nothing. Each micro-batch has a folder of its own, so one that runs again
after a failure replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.sources.wire import decode_trades

PAUSE_S = 60
SLICE_SCHEMA = ("symbol string, slice long, first_time timestamp, last_time timestamp, num_trades long, volume double, "
                "high double, low double, batch_id long")


def slices_of(trades: DataFrame, pause_s: int) -> DataFrame:
    """Trades summed up by symbol and slice of ``pause_s`` seconds."""
    number = F.expr(f"(event_time_ms - pmod(event_time_ms, {1000 * pause_s})) div {1000 * pause_s}")
    return trades.where("event_time IS NOT NULL").groupBy("symbol", number.alias("slice")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("num_trades"),
        F.sum("quantity").alias("volume"), F.max("price").alias("high"), F.min("price").alias("low"))


def write_burst_log(wire: DataFrame, log: str, checkpoint: str, pause_s: int = PAUSE_S, trigger: str = "10 seconds",
                    available_now: bool = False, query_name: str = "burst_writer") -> StreamingQuery:
    """Log the slices that each micro-batch of wire records touches in the folder ``log``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        slices_of(batch, pause_s).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
    writer = (decode_trades(wire, drop_invalid=True).writeStream.queryName(query_name)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_burst_log(spark: SparkSession, log: str) -> DataFrame:
    """The logged slices of all micro-batches."""
    return spark.read.schema(SLICE_SCHEMA).parquet(log)


def bursts(slices: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """Every longest run of two trades or more, none of them over ``pause_s`` seconds after the one before.

    Slices of several micro-batches are put together first, so a busy pair has one row per slice when
    its slices are joined in order.
    """
    whole = slices.groupBy("symbol", "slice").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("num_trades").alias("num_trades"),
        F.sum("volume").alias("volume"), F.max("high").alias("high"), F.min("low").alias("low"))
    # A session ends just after the pause, since a trade exactly that late still belongs to it.
    # The last time stamps there are leave less room than that after them, but no later trade either.
    first = F.unix_micros("first_time")
    lasting = F.least(F.unix_micros("last_time") - first + pause_s * 1_000_000 + 1, F.when(first > 0, F.lit(2**63 - 1) - first))
    session = F.session_window("first_time", F.concat(lasting.cast("string"), F.lit(" microseconds")))
    return whole.groupBy("symbol", session).agg(
        F.min("first_time").alias("burst_start"), F.max("last_time").alias("burst_end"), F.sum("num_trades").alias("num_trades"),
        F.sum("volume").alias("volume"), F.max("high").alias("high"), F.min("low").alias("low"),
    ).where("num_trades > 1").drop("session_window")
