"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each end of a link.

    ``links`` has two columns of one orderable type, in any order and with
    repeats. Each pass takes the smallest root among the neighbours, lowers the
    root that a node had as well, and then takes the root of that root. So the
    number of passes grows with the logarithm of a chain's length. Passes are
    written to the shared folder; only a flag reaches the driver.
    """
    left, right = links.columns
    both = links.select(F.col(left).alias("node"), F.col(right).alias("near"))
    both = materialize(spark, both.union(both.select("near", "node")).distinct(), "links")
    roots = both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("root"))
    roots = materialize(spark, roots, "roots")
    while True:
        seen = roots.select(F.col("node").alias("near"), F.col("root").alias("seen"))
        lowest = both.join(seen, "near").groupBy("node").agg(F.min("seen").alias("seen"))
        hooked = roots.join(lowest, "node").select("node", F.col("root").alias("was"), F.least("root", "seen").alias("up"))
        pulled = hooked.groupBy(F.col("was").alias("node")).agg(F.min("up").alias("pulled"))
        hooked = hooked.join(pulled, "node", "left").select("node", "was", F.least("up", "pulled").alias("up"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        step = hooked.join(above, "up").select("node", "was", F.least("up", "top").alias("root"))
        step = materialize(spark, step, "roots")
        roots = step.select("node", "root")
        if step.where("root <> was").isEmpty():
            return roots
