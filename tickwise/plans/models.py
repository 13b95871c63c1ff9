"""Builders for the candle, indicator, daily and mart tables from the candle log.

Every builder takes DataFrames and returns DataFrames; the ``*_table``
functions read inputs from a root folder of Parquet tables and, where the
table is date-partitioned, write it partitioned by ``trade_date`` under the
shared folder and return it read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import bounded_broadcast, materialize
from tickwise.operators import candles as C
from tickwise.operators import minutes as M
from tickwise.sources import tables as S
from tickwise.sources import wire as WR


def minute_frame_from_log(log: DataFrame) -> DataFrame:
    """The dense minute frame (continuous candles, indicators, signal sums) from a candle log.

    The latest revisions feed three parts of the plan (the global last end,
    each symbol's bounds and the candles themselves), so they are written once
    to the shared folder and read back instead of being recomputed.
    """
    latest = materialize(log.sparkSession, C.latest_revision(log), "latest_candles")
    end = latest.agg(F.unix_micros(F.max("window_end"))).first()[0]
    if end is None:
        return M.minute_frame(latest)
    bounds = materialize(log.sparkSession, latest.groupBy("symbol").agg(F.min("window_start").alias("first_seen")), "bounds")
    parts = M.partitions_for(latest, M.grid_rows(bounds, end))
    return M.minute_frame(latest, F.timestamp_micros(F.lit(end)), bounds, partitions=parts,
                          spread=M.spread_for(bounds, end, parts))


def recent_minute_frame(log: DataFrame, start: str | None = None, end: str | None = None, newest: int = 1,
                        symbol: str | None = None) -> DataFrame:
    """The dense minute frame of the last days only, for readers that need no more.

    It reaches from the day of ``start``, or of the ``newest``-th minute from
    the last if that is earlier, to the minute ``end`` (by default the last),
    for one ``symbol`` or all. Older candles enter through one aggregate per
    symbol: its first minute and the close it carries into those days.
    """
    spark = log.sparkSession
    last = log.agg(F.unix_micros(F.max("window_end"))).first()[0]
    if last is None:
        return M.minute_frame(log)
    since = last - newest * M.MICROS_PER_MINUTE
    if start is not None:
        since = min(since, micros(start))
    day = since // (M.MINUTES_PER_DAY * M.MICROS_PER_MINUTE)
    before = M.minute_timestamp(F.lit(day * M.MINUTES_PER_DAY - M.HALO - 1))
    # Revisions are ranked within a candle, so both filters may come first.
    if symbol is not None:
        log = log.where(F.col("symbol") == symbol)
    shown = materialize(spark, C.latest_revision(log.where(F.col("window_start") > before)), "latest_candles")
    older = C.latest_revision(log.where(F.col("window_start") <= before)).groupBy("symbol").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("window_start"))).alias("seed_close"))
    first = log.groupBy("symbol").agg(F.min("window_start").alias("first_seen"))
    per_symbol = materialize(spark, first.join(older, "symbol", "left"), "symbol_history")
    last_end = F.timestamp_micros(F.lit(last if end is None else min(last, micros(end))))
    bounds = per_symbol.drop("seed_close")
    parts = M.partitions_for(log, M.grid_rows(bounds, last, day))
    return M.minute_frame(shown, last_end, bounds, since_day=day, seed=per_symbol.drop("first_seen"), partitions=parts,
                          spread=M.spread_for(bounds, last, parts, day))


def micros(time: str) -> int:
    """A UTC wall-clock time as microseconds since the epoch."""
    return (datetime.fromisoformat(time) - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def live_signals_by_symbol(analysis: DataFrame, pairs: DataFrame, k: int = 10) -> DataFrame:
    """Each listed symbol's ``k`` newest minutes with price and signals."""
    listed = bounded_broadcast(pairs.select(F.col("symbol_code").alias("symbol")).distinct())
    w = Window.partitionBy("symbol").orderBy(F.desc("window_start"))
    top = (analysis.join(listed, "symbol", "left_semi")
           .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k))
    return top.select("symbol", F.col("window_start").alias("time"), F.col("close_price").alias("price"),
                      F.col("signal_rsi").alias("rsi_signal"), F.col("trend_direction").alias("trend"),
                      F.col("trade_recommendation").alias("action"))


def backfill_rows(trades: DataFrame, batch_id: int = 0, now: str = "2026-06-15 00:00:00") -> DataFrame:
    """One-minute candles in the candle log's schema, all tagged with ``batch_id`` and ``updated_at = now``."""
    return C.ohlcv(trades).select(
        F.lit(batch_id).cast("long").alias("batch_id"), *C.CANDLE_COLUMNS,
        F.to_timestamp(F.lit(now)).alias("updated_at"))


def save_dated(spark: SparkSession, df: DataFrame, name: str, sort_by: tuple[str, ...] = ("symbol",),
               laid_out: bool = False) -> DataFrame:
    """Write a table partitioned by ``trade_date`` and read it back.

    Rows of a date are put together first and split again by size, so a date has as
    many files as its size needs, whatever the number of tasks. Rows that are
    ``laid_out`` by date already, as those of a minute frame, are written from where they are.
    """
    return materialize(spark, df if laid_out else df.hint("rebalance", "trade_date"), name, partition_by=("trade_date",), sort_by=sort_by)


def decoded_trades(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades of the stored topic; invalid records are dropped."""
    return WR.decode_trades(S.read_wire_records(spark, root), drop_invalid=True)


def backfilled_log(spark: SparkSession, root: str) -> DataFrame:
    """The whole topic rebuilt into candle-log rows, written once to the shared folder."""
    return materialize(spark, backfill_rows(decoded_trades(spark, root)), "backfill_log")


def log_frame(spark: SparkSession, root: str) -> DataFrame:
    return minute_frame_from_log(S.read_candle_log(spark, root))
