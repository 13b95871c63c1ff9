"""Which gaps in the candles the stream-health alerts covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize

RULES = ("job_stopped", "batch_latency", "heap_usage")


def alert_coverage(spark: SparkSession, gaps: DataFrame, states: DataFrame) -> DataFrame:
    """For each of ``gaps`` (symbol, gap_start, gap_end), the minutes at which each alert rule was firing.

    ``states`` has a row for each rule and minute ``t``. Both sides meet in hours: a gap has a row for each monitored
    hour that it overlaps, and an hour holds the states of its 60 minutes. Gaps without a monitored minute are left out.
    """
    flags = [F.bool_or((F.col("rule") == rule) & (F.col("state") == "firing")).cast("int").alias(rule) for rule in RULES]
    minutes = states.groupBy("t").agg(*flags).withColumn("any", F.greatest(*RULES))
    hours = materialize(spark, minutes.groupBy(F.date_trunc("hour", "t").alias("hour"))
                        .agg(F.collect_list(F.struct("t", *RULES, "any")).alias("minutes")), "alert_hours")
    # Only monitored hours are looked at, however long a gap is.
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    spanned = F.sequence(F.greatest(F.date_trunc("hour", "gap_start"), F.lit(first)),
                         F.least(F.date_trunc("hour", F.col("gap_end") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last)),
                         F.expr("INTERVAL 1 HOUR"))
    overlapping = gaps.select("symbol", "gap_start", "gap_end").where(
        (F.col("gap_end") > F.lit(first)) & (F.date_trunc("hour", "gap_start") <= F.lit(last)))
    met = (overlapping.withColumn("hour", F.explode(spanned)).join(hours, "hour")
           .withColumn("covered", F.filter("minutes", lambda m: (m["t"] >= F.col("gap_start")) & (m["t"] < F.col("gap_end")))))

    def firing(rule):
        return F.filter("covered", lambda m: m[rule] == 1)
    return (met.groupBy("symbol", "gap_start", "gap_end").agg(
        F.sum(F.size("covered")).alias("monitored_minutes"),
        *(F.sum(F.size(firing(rule))).alias(f"{rule}_minutes") for rule in RULES),
        F.sum(F.size(firing("any"))).alias("alerted_minutes"),
        F.min(F.array_min(F.transform(firing("any"), lambda m: m["t"]))).alias("first_alert"))
        .where("monitored_minutes > 0"))
