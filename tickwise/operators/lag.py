"""How far each micro-batch of a streaming job ended behind its topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.metrics import PARTITION_OFFSET, iso_time, label

REACHED_SCHEMA = "runId string, name string, timestamp string, batchId long, sources array<struct<endOffset: string>>"
LAG_COLUMNS = ("run_id", "query_name", "batch_id", "topic", "partition", "ts", "end_offset", "broker_offset", "lag")


def reached_offsets(progress_log: DataFrame, column: str = "progress") -> DataFrame:
    """The offset that each micro-batch reached in every topic partition.

    Records stored twice count once. Texts that are not JSON objects and sources
    without topic offsets give no rows.
    """
    parsed = progress_log.select(F.from_json(column, REACHED_SCHEMA).alias("p"))
    sources = parsed.select("p.*", F.explode("p.sources.endOffset").alias("end"))
    topics = sources.select("*", F.explode(F.from_json("end", "map<string, map<string, bigint>>")).alias("topic", "offsets"))
    return (topics.select("*", F.explode("offsets").alias("partition", "end_offset"))
            .groupBy(F.col("runId").alias("run_id"), F.col("batchId").alias("batch_id"), "topic", "partition")
            .agg(F.max(F.struct("end_offset", "name", "timestamp")).alias("r"))
            .select("run_id", F.col("r.name").alias("query_name"), "batch_id", "topic", "partition",
                    iso_time(F.col("r.timestamp")).alias("ts"), "r.end_offset"))


def batch_lag(progress_log: DataFrame, samples: DataFrame) -> DataFrame:
    """Each batch's reached offsets against the newest broker offset sampled by then.

    The latest sample is looked up within the batch's day, and only where that
    day has none yet in the last sample of the days before. A topic partition's
    history is thus spread over its days.
    """
    reached = reached_offsets(progress_log)
    offered = (samples.where((F.col("metric") == PARTITION_OFFSET) & F.col("value").isNotNull() & ~F.isnan("value"))
               .select(label("topic").alias("topic"), label("partition").alias("partition"), "ts",
                       F.struct("ts", "value").alias("seen")))
    events = offered.unionByName(reached, allowMissingColumns=True).withColumn("day", F.to_date("ts"))
    days = events.groupBy("topic", "partition", "day").agg(F.max("seen").alias("newest"))
    before = Window.partitionBy("topic", "partition").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("topic", "partition", "day", F.max("newest").over(before).alias("earlier"))
    so_far = (Window.partitionBy("topic", "partition", "day").orderBy("ts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    batches = events.withColumn("today", F.max("seen").over(so_far)).where("end_offset IS NOT NULL")
    return (batches.join(earlier, ["topic", "partition", "day"], "left")
            .withColumn("broker_offset", F.coalesce("today", "earlier")["value"])
            .withColumn("lag", F.col("broker_offset") - F.col("end_offset")).select(*LAG_COLUMNS))
