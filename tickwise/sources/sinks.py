"""Writers: table appends, CSV exports and topic publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize

# Producer settings for the trade topic: idempotent delivery, acknowledgement
# from all in-sync replicas, LZ4 compression, 20 ms linger and 16 KB batches.
PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.compression.type": "lz4",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "16384",
}


def append_table(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append ``df`` to a Parquet table and return the rows of this append.

    The rows are written to the shared folder first, so what is appended and
    what is returned are the same.
    """
    rows = materialize(spark, df, "append")
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return rows


def export_table(df: DataFrame, path: str, predicate: Column | None = None) -> int:
    """Write rows (optionally filtered) as header-less CSV, replacing earlier output.

    Nothing is written, and earlier output is left in place, when no row
    qualifies. Returns the number of rows written. The input is scanned again
    for the count rather than cached, so a large export never sits in executor
    memory; on stored, date-partitioned tables both scans are pruned to the day.
    Errors propagate.
    """
    rows = df.where(predicate) if predicate is not None else df
    if not rows.limit(1).count():
        return 0
    rows.write.mode("overwrite").option("header", False).csv(path)
    return rows.count()


def export_snapshot(tables: dict[str, DataFrame], root: str, day: str,
                    date_column: str = "trade_date") -> dict[str, int]:
    """Export each table to ``root/dt=<day>/gold/<name>``: that day's rows where it has the date column."""
    written = {}
    for name, df in tables.items():
        predicate = (F.to_date(F.col(date_column)) == F.to_date(F.lit(day))) if date_column in df.columns else None
        written[name] = export_table(df, f"{root.rstrip('/')}/dt={day}/gold/{name}", predicate)
    return written


def publish_records(records: DataFrame, topic: str, fmt: str = "kafka",
                    options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Publish keyed records (``record_key``, ``record_value``) to the trade topic.

    With ``fmt="kafka"`` the rows go through Spark's Kafka sink with the
    producer settings above; ``options`` must name the brokers
    (``kafka.bootstrap.servers``). Any other format writes the same columns as
    files at ``path``, a stand-in topic for replays and tests.
    """
    out = records.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
    if fmt == "kafka":
        opts = {**PRODUCER_OPTIONS, **(options or {}), "topic": topic}
        out.write.format("kafka").options(**opts).save()
    else:
        out.withColumn("topic", F.lit(topic)).write.mode("append").format(fmt).options(**(options or {})).save(path)
