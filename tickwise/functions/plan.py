"""Plan helpers: size-checked broadcast and lineage cuts to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import scratch_path

# Dimension tables are broadcast only below this many rows; above it the join
# falls back to a shuffle join chosen by the optimizer.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The count runs once on the (small) dimension; a larger input is returned
    unmarked so the join shuffles instead of overflowing executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(spark: SparkSession, df: DataFrame, name: str,
                partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read back.

    Cuts lineage (a lost executor re-reads files instead of recomputing the
    plan) and gives date-partitioned tables their physical layout.
    """
    path = scratch_path(spark, name)
    writer_df = df.sortWithinPartitions(*partition_by, *sort_by) if (partition_by or sort_by) else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("compression", "zstd")
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
