"""What trading on each signal would have earned, fees included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEE = 0.001
# The values at which each signal buys and sells.
BUY_SELL = {
    "signal_rsi": ("oversold", "overbought"),
    "trend_direction": ("uptrend", "downtrend"),
    "trade_recommendation": ("strong_buy", "strong_sell"),
}


def signal_backtest(minutes: DataFrame, fee: float = FEE) -> DataFrame:
    """Money made of 1 by trading each symbol on each signal, and by holding it.

    All money goes into the symbol at a buy value and out of it at the next sell
    value; the last minute sells what is held. Only real candles with a finite
    price above 0 are traded on. ``fee`` is the share that every purchase and
    sale costs.

    Whether a value trades depends only on the buy or sell value before it. That
    is found within each day; one row per day carries it to the next, so no
    task sorts a symbol's whole history. ``minutes`` is read several times.
    """
    price = F.col("close_price")
    tradable = minutes.where(~F.col("is_gap_filled") & (price > 0) & (price < float("inf")))
    ends = tradable.groupBy("symbol").agg(
        F.min_by("close_price", "window_start").alias("first_price"),
        F.max_by("close_price", "window_start").alias("last_price"), F.max("window_start").alias("last_at"))
    sides = F.create_map(*[c for signal, (buy, sell) in BUY_SELL.items() for c in (
        F.lit(signal), F.when(F.col("window_start") == F.col("last_at"), -1)
        .when(F.col(signal) == buy, 1).when(F.col(signal) == sell, -1))])
    values = (tradable.join(ends, "symbol")
              .select("symbol", "trade_date", "window_start", "close_price", "first_price", "last_price",
                      F.explode(sides).alias("signal", "side")).where("side IS NOT NULL"))

    day = ["signal", "symbol", "trade_date"]
    last_sides = values.groupBy(*day).agg(F.max_by("side", "window_start").alias("side"))
    earlier = last_sides.select(*day, F.lag("side").over(
        Window.partitionBy("signal", "symbol").orderBy("trade_date")).alias("day_before"))
    before = F.lag("side").over(Window.partitionBy(*day).orderBy("window_start"))
    known = (values.withColumn("before", before).join(earlier, day)
             .withColumn("before", F.coalesce("before", "day_before", F.lit(-1))))
    buys, sells = (F.col("side") > F.col("before")), (F.col("side") < F.col("before"))
    kept = F.log(F.lit(1 - fee))
    growth = F.when(buys, kept - F.log("close_price")).when(sells, kept + F.log("close_price")).otherwise(0.0)
    return known.groupBy("signal", "symbol").agg(
        F.count_if(buys).alias("round_trips"), F.exp(F.sum(growth)).alias("final_money"),
        (F.first("last_price") / F.first("first_price") * (1 - fee) ** 2).alias("holding_money"))
