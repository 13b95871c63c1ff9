"""How long trades take from the exchange to the broker, by mergeable quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize

PERCENTILES = (50, 95, 99)
# Values that a sketch keeps at its top level; ranks are then off by about 0.15%.
SKETCH_SIZE = 2000
WHOLE = "decimal(24,0)"
PERIODS = ("hour", "day", "month")


def latency_percentiles(spark: SparkSession, trades: DataFrame) -> DataFrame:
    """Latency percentiles in milliseconds per ``symbol``, ``period`` and ``period_start``.

    ``trades`` have ``symbol``, ``event_time_ms`` and ``broker_time``. Trades are read once, into a sketch for each
    symbol and hour; days and months merge the sketches of their hours, so a percentile covers all trades of its period.
    """
    # Exact in microseconds, whatever time a record claims.
    latency = (F.unix_micros("broker_time").cast(WHOLE) - F.col("event_time_ms").cast(WHOLE) * 1000).cast("double") / 1000
    hours = (trades.select("symbol", F.date_trunc("hour", "broker_time").alias("hour"), latency.alias("ms"))
             .groupBy("symbol", "hour").agg(F.kll_sketch_agg_double("ms", SKETCH_SIZE).alias("sketch"),
                                            F.count(F.lit(1)).alias("trades"), F.max("ms").alias("max_ms")))
    hours = materialize(spark, hours, "latency_sketches")
    periods = hours.withColumn("period", F.explode(F.lit(list(PERIODS)))).withColumn(
        "period_start", F.expr("date_trunc(period, hour)"))
    merged = periods.groupBy("symbol", "period", "period_start").agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum("trades").alias("trades"), F.max("max_ms").alias("max_ms"))
    return merged.select("symbol", "period", "period_start", "trades", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}_ms") for p in PERCENTILES), "max_ms")
