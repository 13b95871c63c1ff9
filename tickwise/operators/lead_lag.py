"""Which of two symbols moves first: correlation of their minute returns at every shift."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.minutes import MINUTES_PER_DAY

MAX_LAG = 60
# Symbols are dealt to this many blocks; a task holds one day of two of them.
BLOCKS = 8
TIE = 1e-9
SUMS = ("n", "x", "y", "xx", "yy", "xy")
ENDS = ("low_x", "high_x", "low_y", "high_y")


def day_sums(returns: np.ndarray, later: np.ndarray) -> dict[str, np.ndarray]:
    """Sums and ranges over the minutes that both sides have, for every shift of ``later``.

    ``returns`` covers a day and ``later`` the same day with a margin on both
    sides; missing minutes are NaN.
    """
    has_x, has_y = ~np.isnan(returns), ~np.isnan(later)
    x, y = np.where(has_x, returns, 0.0), np.where(has_y, later, 0.0)
    one_x, one_y = has_x.astype(float), has_y.astype(float)
    pairs = {"n": (one_y, one_x), "x": (one_y, x), "y": (y, one_x), "xx": (one_y, x * x), "yy": (y * y, one_x), "xy": (y, x)}
    out = {name: np.correlate(long, short, "valid") for name, (long, short) in pairs.items()}
    shifted = np.lib.stride_tricks.sliding_window_view(later, len(returns))
    both = has_x & ~np.isnan(shifted)
    for name, side in (("x", returns), ("y", shifted)):
        out[f"low_{name}"] = np.where(both, side, np.inf).min(axis=1)
        out[f"high_{name}"] = np.where(both, side, -np.inf).max(axis=1)
    return out


def lead_lag_profile(minutes: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Correlation of each two symbols' minute returns at every shift of up to ``max_lag`` minutes.

    ``minutes`` has ``symbol``, ``mm`` (the minute's number), ``close_price`` and
    ``prev_price``. A positive ``lag_minutes`` means that ``symbol_a`` moves first.
    ``correlation`` is null where a side never varies. Each day is summed up by
    itself, with a margin of ``max_lag`` minutes from the days around it.
    """
    close, prev = F.col("close_price"), F.col("prev_price")
    fine = (close > 0) & (close < float("inf")) & (prev > 0) & (prev < float("inf"))
    returns = minutes.where(fine).select("symbol", "mm", (close / prev - 1).alias("change"))

    def day_of(minute):
        return F.floor(minute / MINUTES_PER_DAY)
    near = F.explode(F.sequence(day_of(F.col("mm") - max_lag), day_of(F.col("mm") + max_lag)))
    placed = returns.withColumn("day", near).withColumn("place", F.col("mm") - F.col("day") * MINUTES_PER_DAY + max_lag)
    days = (placed.groupBy("symbol", "day").agg(F.collect_list(F.struct("place", "change")).alias("changes"))
            .select("symbol", "day", F.col("changes.place").alias("places"), F.col("changes.change").alias("changes"),
                    F.pmod(F.xxhash64("symbol"), F.lit(BLOCKS)).alias("block")))
    other = days.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    blocks = other.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    names = [*SUMS, *ENDS]

    def profiles(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", ignore_index=True)
        series = np.full((len(rows), MINUTES_PER_DAY + 2 * max_lag), np.nan)
        for i, (places, changes) in enumerate(zip(rows["places"], rows["changes"])):
            series[i, places] = changes
        symbols, block = rows["symbol"].tolist(), rows["block"].tolist()
        across = rows["low"].iat[0] != rows["high"].iat[0]
        out = [pd.DataFrame({"symbol_a": [], "symbol_b": [], "lag_minutes": [], **{n: [] for n in names}})]
        for i, j in combinations(range(len(rows)), 2):
            if across and block[i] == block[j]:
                continue  # the group of that block alone has them
            sums = day_sums(series[i, max_lag:max_lag + MINUTES_PER_DAY], series[j])
            made = pd.DataFrame({"symbol_a": symbols[i], "symbol_b": symbols[j],
                                 "lag_minutes": np.arange(-max_lag, max_lag + 1), **sums})
            out.append(made[made["n"] > 0])
        # As objects, since joined string columns come in chunks, which Spark doesn't take.
        return pd.concat(out[1:] or out).astype({"symbol_a": object, "symbol_b": object})

    schema = "symbol_a string, symbol_b string, lag_minutes int, " + ", ".join(f"{n} double" for n in names)
    parts = blocks.groupBy("day", "low", "high").applyInPandas(profiles, schema)
    total = parts.groupBy("symbol_a", "symbol_b", "lag_minutes").agg(
        *[F.sum(n).alias(n) for n in SUMS], *[(F.min if n.startswith("low") else F.max)(n).alias(n) for n in ENDS])
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    spread = F.sqrt(F.col("xx") - x * x / n) * F.sqrt(F.col("yy") - y * y / n)
    exact = F.try_divide(F.col("xy") - x * y / n, spread)
    varies = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y")) & ~F.isnan(exact)
    scored = total.where("n >= 2").withColumn("correlation", F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), exact))))
    two = Window.partitionBy("symbol_a", "symbol_b")
    top = F.coalesce(F.col("correlation") >= F.max("correlation").over(two) - TIE, F.lit(False))
    rank = F.row_number().over(two.orderBy(F.desc("top"), F.abs("lag_minutes"), F.desc("lag_minutes")))
    return scored.withColumn("top", top).withColumn("rank", rank).select(
        "symbol_a", "symbol_b", "lag_minutes", n.cast("long").alias("shared_minutes"), "correlation",
        (F.col("top") & (F.col("rank") == 1)).alias("is_strongest"))
