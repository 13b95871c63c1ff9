"""Sharp turns of a price: several minutes of fall, any rest, then several minutes of rise.

A small automaton reads the minutes: falls may go on to rests and rises, rests to
rises, and any other step starts anew. What it reads between two starts is a turn if
it has enough falls and rises. Each day is read by itself; only the stretches at its
two ends can go on in the next day, so only those are joined over a symbol's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators.minutes import minute_timestamp

RUN_LENGTH = 3
# Kinds of minutes in the order in which a turn has them.
FALL, REST, RISE = 1, 2, 3
COUNTS = {"fall_minutes": FALL, "rest_minutes": REST, "rise_minutes": RISE}
LATER = ("low_price", "end_price")


def starts_anew(before, kind):
    """Whether the automaton starts anew at a minute of this ``kind``; minutes without one are null."""
    return F.coalesce(~((before < kind) | (before == kind)), F.lit(True))


def stretches(minutes: DataFrame) -> DataFrame:
    """What lies between two starts of the automaton within each day: kinds, minutes and prices."""
    close, prev = F.col("close_price"), F.col("prev_price")
    known = ~F.isnan(close) & ~F.isnan(prev)
    day = Window.partitionBy("symbol", "part_day").orderBy("mm")
    kinds = minutes.withColumn("kind", F.when(known & (close < prev), FALL).when(known & (close == prev), REST)
                               .when(known & (close > prev), RISE))
    anew = F.when(F.row_number().over(day) > 1, starts_anew(F.lag("kind").over(day), F.col("kind"))).otherwise(False)
    numbered = kinds.withColumn("anew", anew.cast("int")).withColumn("stretch", F.sum("anew").over(day))

    def last_close(kind):
        return F.max_by("close_price", F.when(F.col("kind") == kind, F.col("mm")))
    return numbered.groupBy("symbol", "part_day", "stretch").agg(
        F.min("mm").alias("first"), F.max("mm").alias("last"), F.min_by("kind", "mm").alias("first_kind"),
        F.max_by("kind", "mm").alias("last_kind"), *(F.count_if(F.col("kind") == k).alias(n) for n, k in COUNTS.items()),
        F.min_by("prev_price", "mm").alias("start_price"), last_close(FALL).alias("low_price"), last_close(RISE).alias("end_price"))


def price_reversals(spark: SparkSession, minutes: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Every turn in the minute series (symbol, part_day, mm, close_price, prev_price), with its minutes and prices.

    Falls and rises must each last ``run_length`` minutes. Minutes without a price, or after one, end any run.
    """
    pieces = materialize(spark, stretches(minutes).withColumn(
        "at_end", (F.col("stretch") == 0) | (F.col("stretch") == F.max("stretch").over(Window.partitionBy("symbol", "part_day")))),
        "price_stretches")
    order = Window.partitionBy("symbol").orderBy("first")
    follows = F.col("first") == F.lag("last").over(order) + 1
    anew = ~F.coalesce(follows, F.lit(False)) | (F.col("stretch") > 0) | starts_anew(F.lag("last_kind").over(order), F.col("first_kind"))
    joined = (pieces.where("at_end").withColumn("anew", anew.cast("int")).withColumn("turn", F.sum("anew").over(order))
              .groupBy("symbol", "turn").agg(
                  F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(n).alias(n) for n in COUNTS),
                  F.min_by("start_price", "first").alias("start_price"),
                  *(F.max_by(p, F.when(F.col(p).isNotNull(), F.col("first"))).alias(p) for p in LATER)))
    columns = ["symbol", minute_timestamp(F.col("first")).alias("start_time"), minute_timestamp(F.col("last") + 1).alias("end_time"),
               *COUNTS, "start_price", *LATER]
    return (pieces.where("NOT at_end").select(*columns).union(joined.select(*columns))
            .where((F.col("fall_minutes") >= run_length) & (F.col("rise_minutes") >= run_length)))
