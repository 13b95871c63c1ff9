"""Readers for the stored input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``; the root folder is
always an argument. Readers select only the columns a job uses so the scan
prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import apply_job_conf

CANDLE_LOG_COLUMNS = ("batch_id", "symbol", "window_start", "window_end", "open", "high", "low",
                      "close", "volume", "num_trades", "updated_at")
PAIR_COLUMNS = ("symbol_code", "base_asset_name", "quote_asset", "exchange", "sector")

PAIR_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PAIR_COLUMNS])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one stored table; the session is switched to the UTC settings the jobs rely on."""
    apply_job_conf(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """The trade topic as stored: key, value, topic, partition, offset and broker time."""
    return read_table(spark, root, "wire_records")


def read_candle_log(spark: SparkSession, root: str) -> DataFrame:
    """The append-only log of candle revisions."""
    return read_table(spark, root, "candle_log", CANDLE_LOG_COLUMNS)


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The trading-pair seed (the symbol dimension's source)."""
    return read_table(spark, root, "trading_pairs", PAIR_COLUMNS)


def load_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """The pair seed from a CSV file with a header row."""
    return spark.read.schema(PAIR_SCHEMA).option("header", True).csv(path)


def read_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw exchange messages as the producer received them."""
    return read_table(spark, root, "feed_messages")


def read_query_progress(spark: SparkSession, root: str) -> DataFrame:
    """Stored streaming progress records, one JSON text per micro-batch."""
    return read_table(spark, root, "query_progress")


def read_metric_samples(spark: SparkSession, root: str) -> DataFrame:
    """Scraped metric samples with the label set as a map and a series key.

    ``series`` identifies one time series: the metric name plus its whole label
    set, rendered in label-name order so equal sets give equal keys.
    """
    df = read_table(spark, root, "metric_samples")
    return with_series(df)


def with_series(df: DataFrame) -> DataFrame:
    """Add ``label_map`` and ``series`` to samples whose ``labels`` is an array of name/value pairs."""
    sorted_labels = F.array_sort("labels")
    return (df.withColumn("label_map", F.map_from_entries(sorted_labels))
              .withColumn("series", F.concat(F.col("metric"), F.lit("|"), F.to_json(sorted_labels))))


def read_candle_log_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                         partition_column: str = "batch_id", partitions: int = 64) -> DataFrame:
    """The candle log from a database table, read in parallel ranges between the ends of ``partition_column``."""
    ends = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table}) ends"
    low, high = spark.read.jdbc(url, ends, properties=properties or {}).first()
    return (spark.read.jdbc(url, table, column=partition_column, lowerBound=int(low or 0), upperBound=int(high or 0) + 1,
                            numPartitions=partitions, properties=properties or {})
            .select(*CANDLE_LOG_COLUMNS))


def write_candle_log_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append candle-log rows to a database table."""
    df.select(*CANDLE_LOG_COLUMNS).write.mode("append").jdbc(url, table, properties=properties or {})
