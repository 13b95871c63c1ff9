"""Incremental maintenance, quality and export jobs over a folder of stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators import candles as C
from tickwise.operators import daily as D
from tickwise.operators import marts as K
from tickwise.operators import minutes as M
from tickwise.plans import refresh as R
from tickwise.plans.models import minute_frame_from_log, recent_minute_frame
from tickwise.session import scratch_path
from tickwise.sources import sinks as SK
from tickwise.sources import tables as S

DEFAULT_CUT = "2026-06-01 00:00:00"


def incremental_slice(source: DataFrame, high_water, lookback: str = "10 minutes",
                      column: str = "start_time") -> DataFrame:
    """Source rows past the target's high-water mark less a lookback; every row when there is none.

    ``high_water`` is a Column (typically a scalar subquery over the target)
    or NULL; the comparison is a literal-style filter that prunes partitions.
    """
    bound = high_water - F.expr(f"INTERVAL {lookback}")
    return source.where(bound.isNull() | (F.col(column) > bound))


def upsert_by_key(spark: SparkSession, target_path: str, delta: DataFrame, key: str,
                  partition: str = "trade_date", laid_out: bool = False) -> DataFrame:
    """Replace target rows whose key is in ``delta`` and insert the rest, rewriting only touched partitions.

    The delta and the rows it leaves are staged under the shared folder before
    the target's partitions are overwritten, so a rerun after an interruption
    gives the same table; applying the same delta twice changes nothing. A
    delta whose plan reads the target (a high-water mark, say) should be
    written out before it is applied a second time, since the target's files
    change underneath it. Rows of a delta that is not ``laid_out`` by ``partition``
    are put together first, so that each partition has few files.
    """
    target = spark.read.parquet(target_path)
    delta = delta.select(*target.columns)
    delta = materialize(spark, delta if laid_out else delta.hint("rebalance", partition), "upsert-delta")
    touched = delta.select(partition).distinct()
    kept = (target.join(touched, partition, "left_semi")
            .join(delta.select(key), key, "left_anti"))
    kept = materialize(spark, kept.hint("rebalance", partition), "upsert-kept")
    (kept.unionByName(delta).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(partition).parquet(target_path))
    return spark.read.parquet(target_path).select(*target.columns)


def _prefix_last_end(log: DataFrame, cut: str):
    prefix = log.where(F.col("updated_at") < F.to_timestamp(F.lit(cut)))
    return C.latest_revision(prefix).select(F.max("window_end")).scalar()


def incremental_slice_job(spark: SparkSession, root: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Latest candles an incremental run must process after a target built from writes before ``cut``.

    The target's greatest ``window_start`` is its trailing minute, which
    starts at the greatest ``window_end`` of its latest candles.
    """
    log = S.read_candle_log(spark, root)
    return incremental_slice(C.latest_candles(log), _prefix_last_end(log, cut))


def upsert_candles_by_key(spark: SparkSession, root: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Merge the continuous candles of the whole log into those built from writes before ``cut``."""
    log = S.read_candle_log(spark, root)
    prefix = log.where(F.col("updated_at") < F.to_timestamp(F.lit(cut)))
    path = scratch_path(spark, "continuous_target")
    target = M.continuous_candles(minute_frame_from_log(prefix))
    target.write.option("compression", "zstd").partitionBy("trade_date").parquet(path)
    high = spark.read.parquet(path).agg(F.unix_micros(F.max("window_start"))).first()[0]
    # Only the days that the delta reaches into are filled in again.
    start = datetime(1970, 1, 1) + timedelta(microseconds=high) - timedelta(minutes=10)
    recent = M.continuous_candles(recent_minute_frame(log, start=str(start)))
    delta = incremental_slice(recent, F.timestamp_micros(F.lit(high)), column="window_start")
    return upsert_by_key(spark, path, delta, "candle_id", laid_out=True).select(*M.CONTINUOUS_COLUMNS)


def build_all(spark: SparkSession, root: str) -> str:
    """Full refresh of every table into a fresh folder; returns the folder."""
    out = scratch_path(spark, "models")
    R.refresh_tables(spark, S.read_candle_log(spark, root), S.read_pairs(spark, root), out, full_refresh=True,
                     run_checks=False)
    return out


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Build the tables and run every quality rule; one failure count per rule."""
    return R.quality_of(spark, build_all(spark, root))


def gold_of_day(spark: SparkSession, root: str, day: str) -> dict[str, DataFrame]:
    """The symbol dimension, and the rows of ``day`` of the dated gold tables.

    Only the minutes of that day are filled in for the minute tables, and those
    of the days that returns and risk look back on for the daily one.
    """
    log, pairs = S.read_candle_log(spark, root), S.read_pairs(spark, root)
    start = datetime.fromisoformat(day)
    end = str(start + timedelta(days=1))
    minutes = recent_minute_frame(log, start=str(start), end=end)
    history = recent_minute_frame(log, start=str(start - timedelta(days=D.HISTORY_DAYS)), end=end)
    dated = {"technical_analysis": K.technical_analysis(minutes, pairs), "market_breadth": K.market_breadth(minutes),
             "periodic_performance": D.periodic_performance(D.daily_candles(history), pairs)}
    of_day = F.to_date("trade_date") == F.to_date(F.lit(day))
    return {"symbol_dimension": K.symbol_dimension(pairs),
            **{name: materialize(spark, df.where(of_day), f"gold-{name}") for name, df in dated.items()}}


def export_gold_snapshot(spark: SparkSession, root: str, day: str = "2026-06-14",
                         target: str | None = None) -> DataFrame:
    """Export each gold table to header-less CSV under ``<target>/dt=<day>/gold/<table>``."""
    written = SK.export_snapshot(gold_of_day(spark, root, day), target or scratch_path(spark, "lake"), day)
    return spark.createDataFrame(list(written.items()), "table_name string, rows_written bigint")


def compact_candle_log(spark: SparkSession, root: str, keep: str = "1 day") -> DataFrame:
    """Rewrite the candle log without superseded revisions, and count its rows before and after.

    The smaller log is a new table in the shared folder; the old one is only read,
    so it stays whole if a run fails.
    """
    log = S.read_candle_log(spark, root)
    rewritten = materialize(spark, C.without_superseded(log, keep), "candle_log")
    day = [F.col("symbol"), F.to_date("window_start").alias("candle_date")]
    before = log.groupBy(*day).agg(F.count(F.lit(1)).alias("rows_before"))
    candles = rewritten.groupBy("symbol", "window_start").agg(F.count(F.lit(1)).alias("n"), F.max("updated_at").alias("last"))
    after = candles.groupBy(*day).agg(F.count(F.lit(1)).alias("candles"), F.sum("n").alias("rows_after"),
                                      F.max("last").alias("last_updated"))
    return before.join(after, ["symbol", "candle_date"]).select(
        "symbol", "candle_date", "candles", "rows_before", "rows_after", "last_updated")
