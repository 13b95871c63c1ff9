"""Earlier days whose price curve has the most similar shape.

Every curve gets a short sketch: its mean in each quarter of an hour. Sketches are
compared in blocks; the best candidates are then compared minute by minute.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators.minutes import MINUTES_PER_DAY

MATCHES = 5
# Candidates compared in full for each match that is wanted.
SPARE = 6
SEGMENT = 15
# Curves in a block; a task holds the sketches of two blocks.
BLOCK_CURVES = 2_000


def day_curves(minutes: DataFrame) -> DataFrame:
    """The shape of each symbol's full days: ``curve`` has mean 0 and length 1, so products are correlations.

    A day that lacks a minute or a finite price, or never changes price, has no curve.
    """
    price = F.col("close_price")
    fine = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    days = (minutes.where(fine).groupBy("symbol", "part_day")
            .agg(F.array_sort(F.collect_list(F.struct("mm", "close_price"))).alias("minutes"),
                 F.min("close_price").alias("low"), F.max("close_price").alias("high"))
            .where((F.size("minutes") == MINUTES_PER_DAY) & (F.col("low") < F.col("high")))
            .select("symbol", F.col("part_day").cast("long").alias("day"), F.col("minutes.close_price").alias("prices")))

    def shapes(batches):
        for rows in batches:
            prices = np.array(rows["prices"].tolist(), dtype=float).reshape(-1, MINUTES_PER_DAY)
            prices /= np.abs(prices).max(axis=1, keepdims=True)
            prices -= prices.mean(axis=1, keepdims=True)
            prices /= np.linalg.norm(prices, axis=1, keepdims=True)
            sketches = prices.reshape(len(rows), -1, SEGMENT).sum(axis=2) / SEGMENT ** 0.5
            yield rows[["symbol", "day"]].assign(curve=list(prices), sketch=list(sketches))
    return days.mapInPandas(shapes, "symbol string, day long, curve array<double>, sketch array<double>")


def candidates(curves: DataFrame, blocks: int, wanted: int) -> DataFrame:
    """For each curve the ``wanted`` earlier ones with the most similar sketches."""
    dealt = curves.select("symbol", "day", "sketch", F.pmod(F.xxhash64("symbol", "day"), F.lit(blocks)).alias("block"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    paired = paired.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        symbols, days = rows["symbol"].to_numpy(dtype=object), rows["day"].to_numpy()
        sketches, block = np.array(rows["sketch"].tolist()), rows["block"].to_numpy()
        low, high = (np.flatnonzero(block == rows[side].iat[0]) for side in ("low", "high"))
        out = []
        for asking, asked in [(low, high)] if rows["low"].iat[0] == rows["high"].iat[0] else [(low, high), (high, low)]:
            if not len(asking) or not len(asked):
                continue
            near = np.where(days[asked] < days[asking][:, None], sketches[asking] @ sketches[asked].T, -np.inf)
            top = np.argpartition(-near, min(wanted, len(asked)) - 1, axis=1)[:, :wanted]
            row, column = np.repeat(np.arange(len(asking)), top.shape[1]), top.ravel()
            earlier = near[row, column] > -np.inf
            a, b = asking[row[earlier]], asked[column[earlier]]
            out.append(pd.DataFrame({"symbol": symbols[a], "day": days[a], "match_symbol": symbols[b],
                                     "match_day": days[b], "near": near[row, column][earlier]}))
        none = pd.DataFrame({"symbol": [], "day": [], "match_symbol": [], "match_day": [], "near": []})
        # As objects, since joined string columns come in chunks, which Spark doesn't take.
        return pd.concat(out or [none]).astype({"symbol": object, "match_symbol": object})

    found = paired.groupBy("low", "high").applyInPandas(
        best, "symbol string, day long, match_symbol string, match_day long, near double")
    rank = F.row_number().over(Window.partitionBy("symbol", "day").orderBy(F.desc("near")))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted).drop("rank", "near")


def similar_days(spark: SparkSession, minutes: DataFrame, k: int = MATCHES) -> DataFrame:
    """For each symbol's day the ``k`` earlier days, of any symbol, with the most similar price curve.

    ``similarity`` is the exact correlation of the two curves. A match may be missed
    if over ``SPARE * k`` other days have a more similar sketch.
    """
    curves = materialize(spark, day_curves(minutes), "day_curves")
    blocks = -(-curves.count() // BLOCK_CURVES) or 1
    pairs = candidates(curves, blocks, SPARE * k)
    own = curves.select("symbol", "day", "curve")
    match = curves.select(F.col("symbol").alias("match_symbol"), F.col("day").alias("match_day"), F.col("curve").alias("match_curve"))
    product = F.aggregate(F.zip_with("curve", "match_curve", lambda a, b: a * b), F.lit(0.0), lambda total, p: total + p)
    scored = (pairs.join(own, ["symbol", "day"]).join(match, ["match_symbol", "match_day"])
              .select("symbol", "day", "match_symbol", "match_day", product.alias("similarity")))
    rank = F.row_number().over(Window.partitionBy("symbol", "day").orderBy(F.desc("similarity"), "match_symbol", "match_day"))

    def date(day: str) -> Column:
        return F.timestamp_seconds(F.col(day) * 86400)
    return scored.withColumn("match_rank", rank).where(F.col("match_rank") <= k).select(
        "symbol", date("day").alias("trade_date"), "match_rank", "match_symbol", date("match_day").alias("match_date"), "similarity")
