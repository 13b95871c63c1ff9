"""Replays of a stored topic through the candle stream, one micro-batch for each day of arrival.

What the stream emits depends on how its input is cut into micro-batches, since
the watermark only moves between them. A replay therefore lays the topic's records
out by day, runs the candle writer once and lets the days arrive one after another:
the next one is moved into the writer's source while the micro-batch of the day
before is still being written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import scratch_path
from tickwise.sources.wire import decode_trades
from tickwise.streaming.candles import CANDLE_LOG_SCHEMA, WIRE_SCHEMA, read_trade_stream, stream_candles, write_candle_log

FIRST_DAY = "2026-05-04"
TOPIC_SCHEMA = T.StructType([*WIRE_SCHEMA.fields, T.StructField("day", T.IntegerType())])
# Each micro-batch holds new records, and drops those too late for the watermark of all before it.
# Its source has a folder a day, few enough to list without a job of their own.
REPLAY_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false",
               "spark.sql.streaming.statefulOperator.allowMultiple": "false",
               "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}


def replay_session(spark: SparkSession) -> SparkSession:
    """A session for the replay's stream.

    Every micro-batch reads and commits each partition of the state, which holds
    a day's candles at most, so there are no more partitions than cores.
    """
    session = spark.newSession()
    for key, value in REPLAY_CONF.items():
        session.conf.set(key, value)
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def days_to_come(spark: SparkSession, wire: DataFrame, coming: str, arrived: str,
                 first_day: str = FIRST_DAY) -> tuple[list[int], Callable[[int], None]]:
    """Lay wire records out in one folder of ``coming`` for each UTC day of arrival, counted from ``first_day``.

    Returns the days in order, and a function that moves the folder of one of them to ``arrived``.
    """
    day = F.datediff(F.to_date("broker_time"), F.to_date(F.lit(first_day)))
    wire.select(*WIRE_SCHEMA.fieldNames(), day.alias("day")).where("day IS NOT NULL").write.partitionBy("day").parquet(coming)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(coming).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(arrived))
    names = [status.getPath().getName() for status in files.listStatus(path(coming))]

    def arrive(day: int) -> None:
        if not files.rename(path(f"{coming}/day={day}"), path(f"{arrived}/day={day}")):
            raise OSError(f"day {day} could not be moved to {arrived}")
    return sorted(int(name.removeprefix("day=")) for name in names if name.startswith("day=")), arrive


def replay_days(spark: SparkSession, wire: DataFrame, first_day: str = FIRST_DAY) -> tuple[DataFrame, DataFrame]:
    """Run the candle writer over ``wire`` day by day.

    Returns the topic by ``day``, and every candle revision that the stream
    wrote, with the day as its ``batch_id``.
    """
    work = scratch_path(spark, "daily_replay")
    days, arrive = days_to_come(spark, wire, f"{work}/coming", f"{work}/topic", first_day)
    if not days:
        return spark.createDataFrame([], TOPIC_SCHEMA), spark.createDataFrame([], CANDLE_LOG_SCHEMA)
    coming = iter(days)
    arrive(next(coming))

    def append(rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{work}/candle_log")
        if (day := next(coming, None)) is not None:
            arrive(day)

    source = read_trade_stream(replay_session(spark), f"{work}/topic", fmt="parquet", options={"recursiveFileLookup": "true"})
    query = write_candle_log(stream_candles(source), append, f"{work}/checkpoint", trigger="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    log = spark.read.schema(CANDLE_LOG_SCHEMA).parquet(f"{work}/candle_log")
    day_of = F.array(*(F.lit(day).cast("long") for day in days))
    return (spark.read.schema(TOPIC_SCHEMA).parquet(f"{work}/topic"),
            log.withColumn("batch_id", F.get(day_of, F.col("batch_id").cast("int"))))


def drop_counts(topic: DataFrame, log: DataFrame) -> DataFrame:
    """Per day: valid records, and how many of them the watermark kept out of every candle.

    A revision counts all trades of its candle so far, so what a day added is
    the rise since the candle's revision before.
    """
    earlier = F.lag("num_trades", 1, 0).over(Window.partitionBy("symbol", "window_start").orderBy("batch_id"))
    added = (log.select("batch_id", (F.col("num_trades") - earlier).alias("added"))
             .groupBy("batch_id").agg(F.sum("added").alias("added")))
    valid = (decode_trades(topic, drop_invalid=True, keep=("day",))
             .groupBy(F.col("day").cast("long").alias("batch_id")).agg(F.count(F.lit(1)).alias("valid_records")))
    return valid.join(added, "batch_id", "left").select(
        "batch_id", "valid_records",
        (F.col("valid_records") - F.coalesce("added", F.lit(0))).alias("dropped_records"))
