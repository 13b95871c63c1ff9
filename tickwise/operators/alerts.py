"""Alert rules evaluated over metric samples.

A rule reduces the samples to one value per minute tick, tests a threshold,
and turns the breach timeline into alert states: ``pending`` while a breach
has lasted less than the hold time, ``firing`` once it has, ``resolved`` on the
first healthy tick after firing, ``normal`` otherwise. Notifications go out
when firing starts, after each further repeat interval, and on resolve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import metrics as MT

LOOKBACK_S = 300
REPEAT_S = 4 * 3600


def _contributions(samples: DataFrame, metric: str, step_s: int) -> DataFrame:
    series = MT.clean_samples(samples, metric).withColumn("area", MT.label("area"))
    return MT.latest_per_tick(series, LOOKBACK_S, step_s, ("area",))


def _on_ticks(samples: DataFrame, per_tick: DataFrame, step_s: int) -> DataFrame:
    return MT.tick_range(samples, step_s).join(per_tick, "t", "left")


def input_rate_value(samples: DataFrame, step_s: int = 60) -> DataFrame:
    """Summed input rate per tick; 0 where no series contributes."""
    per_tick = _contributions(samples, MT.INPUT_RATE, step_s).groupBy("t").agg(F.sum("value").alias("value"))
    return _on_ticks(samples, per_tick, step_s).select("t", F.coalesce("value", F.lit(0.0)).alias("value"))


def latency_value(samples: DataFrame, step_s: int = 60) -> DataFrame:
    """Mean batch latency per tick; NULL where no series contributes."""
    per_tick = _contributions(samples, MT.LATENCY, step_s).groupBy("t").agg(F.avg("value").alias("value"))
    return _on_ticks(samples, per_tick, step_s).select("t", "value")


def heap_value(samples: DataFrame, step_s: int = 60) -> DataFrame:
    """Heap used over heap maximum in percent per tick, heap area only; NULL without data or maximum."""
    used = (_contributions(samples, MT.HEAP_USED, step_s).where(F.col("area") == "heap")
            .groupBy("t").agg(F.sum("value").alias("used")))
    limit = (_contributions(samples, MT.HEAP_MAX, step_s).where(F.col("area") == "heap")
             .groupBy("t").agg(F.sum("value").alias("limit")))
    joined = _on_ticks(samples, used.join(limit, "t", "full"), step_s)
    value = F.when(F.col("used").isNotNull() & F.col("limit").isNotNull() & (F.col("limit") != 0),
                   F.lit(100.0) * F.col("used") / F.col("limit"))
    return joined.select("t", value.alias("value"))


def alert_states(values: DataFrame, breaching: Column, hold_s: int, repeat_s: int = REPEAT_S,
                 partition: tuple[str, ...] = ()) -> DataFrame:
    """Alert state and notification per tick from a value timeline and its breach test.

    The timeline has one row per tick (minutes over the samples' range), so an
    ordered window over it is small whatever the sample volume.
    """
    w = Window.partitionBy(*partition).orderBy("t")
    b = F.coalesce(breaching, F.lit(False))
    staged = values.withColumn("_b", b).withColumn("_prev_b", F.coalesce(F.lag("_b").over(w), F.lit(False)))
    staged = staged.withColumn("_run_start", F.last(F.when(F.col("_b") & ~F.col("_prev_b"), F.col("t")),
                                                    ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    elapsed = F.unix_seconds("t") - F.unix_seconds("_run_start")
    staged = staged.withColumn("_elapsed", F.when(F.col("_b"), elapsed))
    firing = F.col("_b") & (F.col("_elapsed") >= hold_s)
    staged = staged.withColumn("_firing", F.coalesce(firing, F.lit(False)))
    staged = staged.withColumn("_prev_firing", F.coalesce(F.lag("_firing").over(w), F.lit(False)))
    state = (F.when(F.col("_firing"), F.lit("firing"))
             .when(F.col("_b"), F.lit("pending"))
             .when(F.col("_prev_firing"), F.lit("resolved"))
             .otherwise(F.lit("normal")))
    notify = (F.col("_firing") & (F.pmod(F.col("_elapsed") - hold_s, F.lit(repeat_s)) == 0)) | \
        (~F.col("_firing") & F.col("_prev_firing") & ~F.col("_b"))
    return staged.select(*partition, "t", "value", state.alias("state"), notify.alias("notify"))


def job_stopped_alert(samples: DataFrame, threshold: float = 1.0, hold_s: int = 300, step_s: int = 60) -> DataFrame:
    """Summed input rate below ``threshold`` rows/s for ``hold_s``; missing data counts as 0."""
    values = input_rate_value(samples, step_s)
    return alert_states(values, F.col("value") < threshold, hold_s)


def latency_alert(samples: DataFrame, threshold: float = 10_000.0, hold_s: int = 120, step_s: int = 60) -> DataFrame:
    """Mean batch latency above ``threshold`` ms for ``hold_s``; no data is healthy."""
    values = latency_value(samples, step_s)
    return alert_states(values, F.col("value") > threshold, hold_s)


def heap_alert(samples: DataFrame, threshold: float = 85.0, hold_s: int = 300, step_s: int = 60) -> DataFrame:
    """Heap use above ``threshold`` percent for ``hold_s``; no data is healthy."""
    values = heap_value(samples, step_s)
    return alert_states(values, F.col("value") > threshold, hold_s)


def health_alerts(samples: DataFrame, step_s: int = 60) -> DataFrame:
    """The three stream-health rules over the same samples, one row per rule and tick."""
    rules = [
        ("job_stopped", job_stopped_alert(samples, step_s=step_s)),
        ("batch_latency", latency_alert(samples, step_s=step_s)),
        ("heap_usage", heap_alert(samples, step_s=step_s)),
    ]
    out = None
    for name, df in rules:
        df = df.select(F.lit(name).alias("rule"), "t", "value", "state", "notify")
        out = df if out is None else out.unionByName(df)
    return out
