"""Volume bars: a pair's trades cut by equal traded quantity instead of equal time.

A trade's bar follows from the quantity traded before it, a running sum over the
pair's whole history. The sum is taken in parts: the quantity of each minute, what
was traded before each day and before each minute of it, and last a running sum
within the minute. So no task holds more trades than a pair has in a minute, and
the trades are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators.candles import trade_order

MINUTE_MS, DAY_MINUTES = 60_000, 1440
# Quantities are summed exactly, as whole numbers of their eighth decimal place.
UNITS = 100_000_000
QUANTITY, WHOLE = "decimal(28,8)", "decimal(38,0)"
DEFAULT_BARS = 100


def units(quantity: Column) -> Column:
    """A quantity rounded to eight places, in units of the last one; null for NaN and infinite ones."""
    finite = ~F.isnan(quantity) & (F.abs(quantity) != float("inf"))
    return (F.when(finite, quantity).cast(QUANTITY) * UNITS).cast(WHOLE)


def before(total: str, window) -> Column:
    """The sum of ``total`` over the rows before this one."""
    return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(WHOLE)


def traded_before(trades: DataFrame) -> DataFrame:
    """``symbol``, ``minute``, ``sooner`` (units traded before that minute) and ``whole`` (units traded in all)."""
    minutes = trades.groupBy("symbol", "minute").agg(F.sum("units").cast(WHOLE).alias("units"))
    minutes = minutes.withColumn("day", F.floor(F.col("minute") / DAY_MINUTES))
    days = minutes.groupBy("symbol", "day").agg(F.sum("units").cast(WHOLE).alias("units"))
    of_symbol = Window.partitionBy("symbol")
    days = days.select("symbol", "day", before("units", of_symbol.orderBy("day")).alias("days_before"),
                       F.sum("units").over(of_symbol).cast(WHOLE).alias("whole"))
    within = before("units", Window.partitionBy("symbol", "day").orderBy("minute"))
    return (minutes.withColumn("sooner", within).join(days, ["symbol", "day"])
            .select("symbol", "minute", (F.col("sooner") + F.col("days_before")).cast(WHOLE).alias("sooner"), "whole"))


def volume_bars(spark: SparkSession, trades: DataFrame, bar_quantity: DataFrame | None = None) -> DataFrame:
    """One row per ``symbol`` and ``bar_number`` with trades, from decoded ``trades``.

    ``bar_quantity`` (symbol, bar_quantity) gives each symbol's bar size; symbols that it
    lacks, or all without it, get a hundredth of what they traded. A trade belongs to the
    bar in which it starts, so a large one can make the next numbers skip. Trades without
    a finite price and quantity above 0 are left out.
    """
    price = F.col("price")
    kept = trades.select(
        "symbol", "event_time", "event_time_ms", "kafka_partition", "kafka_offset", "price", units(F.col("quantity")).alias("units"),
        F.floor(F.col("event_time_ms") / MINUTE_MS).alias("minute"),
    ).where((price > 0) & ~F.isnan(price) & (price != float("inf")) & (F.col("units") > 0) & F.col("event_time").isNotNull())
    kept = materialize(spark, kept, "valid_trades")
    placed = kept.join(traded_before(kept), ["symbol", "minute"])
    order = Window.partitionBy("symbol", "minute").orderBy("event_time_ms", "kafka_partition", "kafka_offset")
    placed = placed.withColumn("sooner", (F.col("sooner") + before("units", order)).cast(WHOLE))
    number = F.expr(f"(sooner * {DEFAULT_BARS}) div whole")
    if bar_quantity is not None:
        sizes = bar_quantity.select("symbol", units(F.col("bar_quantity").cast("double")).alias("size"))
        placed = placed.join(sizes, "symbol", "left")
        number = F.coalesce(F.expr("sooner div size"), number)
    key = trade_order(F.col("event_time_ms") - F.col("minute") * MINUTE_MS, F.col("kafka_partition"), F.col("kafka_offset"))
    # Within a minute first, where the trades already are together; then each bar over its minutes.
    pieces = placed.withColumn("bar_number", number).withColumn("at", key).groupBy("symbol", "minute", "bar_number").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.min_by("price", "at").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "at").alias("close"), F.sum("units").cast(WHOLE).alias("units"), F.count(F.lit(1)).alias("num_trades"))
    return pieces.groupBy("symbol", "bar_number").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.min_by("open", "minute").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "minute").alias("close"), (F.sum("units").cast("double") / UNITS).alias("volume"),
        F.sum("num_trades").alias("num_trades"))
