"""Exponential averages over the minute series: MACD with its signal line, and Wilder's RSI.

Each average moves a fixed share of the way to every new value, so it depends on
the whole history. One day changes it by a linear map: what it held before the day
shrinks by a factor that only the number of minutes sets, and the day adds its own
part. The days are averaged side by side from nothing, their maps are composed day
by day for each symbol, and each day is then run again from what it starts with.
No task holds more than a day of minutes, or one row per day, of a symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators.minutes import minute_timestamp

# The share by which each average moves: 12 and 26 rows, 9 rows for the signal line, Wilder's 14 rows.
FAST, SLOW, SIGNAL, WILDER = 2 / 13, 2 / 27, 2 / 10, 1 / 14
STATE = ["ema_12", "ema_26", "macd_signal", "gain", "loss"]


def moved(before: float, values: np.ndarray, share: float) -> np.ndarray:
    """The average after each of ``values``, from what it was before them."""
    return pd.Series(np.concatenate([[before], values])).ewm(alpha=share, adjust=False).mean().to_numpy()[1:]


def averages(prices: np.ndarray, last: float, state: np.ndarray) -> np.ndarray:
    """The five averages (columns as in ``STATE``) after each price; ``last`` is the price before."""
    fast, slow = moved(state[0], prices, FAST), moved(state[1], prices, SLOW)
    change = np.diff(prices, prepend=last)
    return np.column_stack([fast, slow, moved(state[2], fast - slow, SIGNAL), moved(state[3], np.maximum(change, 0), WILDER),
                            moved(state[4], np.maximum(-change, 0), WILDER)])


def kept_after(minutes: int) -> np.ndarray:
    """What is left of each average (rows) from each one before (columns) after so many minutes."""
    step = np.diag([1 - FAST, 1 - SLOW, 1 - SIGNAL, 1 - WILDER, 1 - WILDER])
    step[2, :2] = SIGNAL * (1 - FAST), -SIGNAL * (1 - SLOW)
    return np.linalg.matrix_power(step, minutes)


def daily_maps(day: pd.DataFrame) -> pd.DataFrame:
    """One day of one symbol as its number of minutes and what it adds to each average."""
    day = day.sort_values("mm")
    added = averages(day["price"].to_numpy(), day["last"].iloc[0], np.zeros(5))[-1]
    return pd.DataFrame([[day["symbol"].iloc[0], day["part_day"].iloc[0], len(day), day["first"].iloc[0], *added]],
                        columns=["symbol", "part_day", "minutes", "first", *STATE])


def carried(days: pd.DataFrame) -> pd.DataFrame:
    """What each day of one symbol starts with. The averages of prices start as the first price, the others at 0."""
    days = days.sort_values("part_day")
    state, starts = np.array([days["first"].iloc[0]] * 2 + [0.0] * 3), []
    for minutes, added in zip(days["minutes"], days[STATE].to_numpy()):
        starts.append(state)
        state = kept_after(minutes) @ state + added
    return pd.concat([days[["symbol", "part_day"]].reset_index(drop=True), pd.DataFrame(starts, columns=STATE)], axis=1)


def indicators(day: pd.DataFrame) -> pd.DataFrame:
    """The averages of one day's minutes from what the day starts with."""
    day = day.sort_values("mm")
    found = averages(day["price"].to_numpy(), day["last"].iloc[0], day[STATE].iloc[0].to_numpy(dtype=float))
    return pd.concat([day[["symbol", "mm"]].reset_index(drop=True), pd.DataFrame(found, columns=STATE)], axis=1)


def with_prices(minutes: DataFrame) -> DataFrame:
    """``minutes`` (symbol, part_day, mm, close_price) with ``price``, the day's ``last`` price before it and ``first``.

    Where the close is missing or not finite, the price before it stays. ``first`` is the symbol's first price.
    """
    close = F.col("close_price")
    priced = minutes.withColumn("price", F.when(~F.isnan(close) & (F.abs(close) != float("inf")), close))
    valid = F.when(F.col("price").isNotNull(), F.col("mm"))
    days = priced.groupBy("symbol", "part_day").agg(F.max_by("price", valid).alias("end"), F.min_by("price", valid).alias("start"))
    order = Window.partitionBy("symbol").orderBy("part_day")
    sofar = order.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("symbol", "part_day", F.last("end", ignorenulls=True).over(sofar).alias("last"),
                       F.first("start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                       .alias("first"))
    within = Window.partitionBy("symbol", "part_day").orderBy("mm").rowsBetween(Window.unboundedPreceding, 0)
    return (priced.join(days, ["symbol", "part_day"])
            .withColumn("price", F.coalesce(F.last("price", ignorenulls=True).over(within), "last"))
            .withColumn("last", F.coalesce("last", "first")))


def exponential_indicators(spark: SparkSession, minutes: DataFrame) -> DataFrame:
    """Exponential averages, MACD and RSI of every row of the minute series (symbol, part_day, mm, close_price).

    Rows before a symbol's first price have null indicators.
    """
    rows = materialize(spark, with_prices(minutes).select("symbol", "part_day", "mm", "price", "last", "first"), "minute_prices")
    priced = rows.where("price IS NOT NULL")
    state = ", ".join(f"{name} double" for name in STATE)
    maps = priced.groupBy("symbol", "part_day").applyInPandas(
        daily_maps, f"symbol string, part_day long, minutes long, first double, {state}")
    starts = maps.groupBy("symbol").applyInPandas(carried, f"symbol string, part_day long, {state}")
    found = (priced.join(starts, ["symbol", "part_day"]).groupBy("symbol", "part_day")
             .applyInPandas(indicators, f"symbol string, mm long, {state}"))
    macd = F.col("ema_12") - F.col("ema_26")
    rsi = F.when(F.col("loss") == 0, 100.0).otherwise(100 - 100 / (1 + F.col("gain") / F.when(F.col("loss") != 0, F.col("loss"))))
    columns = ["ema_12", "ema_26", macd.alias("macd"), "macd_signal", (macd - F.col("macd_signal")).alias("macd_histogram"),
               rsi.alias("rsi_14")]
    unpriced = rows.where("price IS NULL").select("symbol", "mm", *(F.lit(None).cast("double").alias(c) for c in STATE))
    return found.unionByName(unpriced).select("symbol", minute_timestamp(F.col("mm")).alias("window_start"), *columns)
