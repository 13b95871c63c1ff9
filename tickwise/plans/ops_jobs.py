"""Feed, dashboard, quality and monitoring jobs over a folder of stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators import alerts as AL
from tickwise.operators import candles as C
from tickwise.operators import daily as D
from tickwise.operators import marts as K
from tickwise.operators import lag as LG
from tickwise.operators import metrics as MT
from tickwise.operators import quality as Q
from tickwise.operators.minutes import MINUTES_PER_DAY
from tickwise.plans import candle_jobs as J
from tickwise.plans import serving as V
from tickwise.plans.models import recent_minute_frame
from tickwise.sources import feed as FD
from tickwise.sources import sinks as SK
from tickwise.sources import tables as S
from tickwise.sources import wire as WR

DEFAULT_NOW = "2026-06-15 00:00:00"
TRADE_TOPIC = "market.trades"


# Producer side: raw exchange messages.

def parse_trade_messages(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Accepted trade messages as typed trades."""
    trades = FD.parse_trades(S.read_feed_messages(spark, root), now)
    return trades.select("recv_seq", "symbol", "price", "quantity", "event_time", "processing_time")


def tracked_pair_trades(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Parsed trades of the pairs listed in the seed."""
    trades = FD.tracked_trades(FD.parse_trades(S.read_feed_messages(spark, root), now), S.read_pairs(spark, root))
    return trades.select("recv_seq", "symbol", "price", "quantity", "event_time", "processing_time")


def feed_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Message counts per parse outcome."""
    return FD.reject_summary(S.read_feed_messages(spark, root))


def publish_trade_records(spark: SparkSession, root: str, now: str = DEFAULT_NOW, fmt: str = "parquet",
                          options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Parse, keep tracked pairs, encode as keyed wire records and publish them to the trade topic.

    ``fmt="kafka"`` publishes through the Kafka sink (``options`` names the
    brokers); by default the records go to a file-backed stand-in topic under
    the shared folder. Returns the published records keyed by ``recv_seq``.
    """
    trades = FD.tracked_trades(FD.parse_trades(S.read_feed_messages(spark, root), now), S.read_pairs(spark, root))
    records = materialize(spark, WR.encode_trades(trades, keep=("recv_seq",)), "trade_records")
    if fmt == "kafka":
        SK.publish_records(records, TRADE_TOPIC, "kafka", options)
    else:
        from tickwise.session import scratch_path
        SK.publish_records(records, TRADE_TOPIC, fmt, options, path or scratch_path(spark, "topic"))
    return records


# Dashboard panels, computed from the candle log for the days they show.

def recent_analysis(spark: SparkSession, root: str, **days) -> DataFrame:
    """The analysis mart of some days; ``days`` as in ``recent_minute_frame``."""
    return K.technical_analysis(recent_minute_frame(S.read_candle_log(spark, root), **days), S.read_pairs(spark, root))


def recent_breadth(spark: SparkSession, root: str, **days) -> DataFrame:
    """The breadth mart of some days; ``days`` as in ``recent_minute_frame``."""
    return K.market_breadth(recent_minute_frame(S.read_candle_log(spark, root), **days))


def hour_before(now: str) -> str:
    return str(datetime.fromisoformat(now) - timedelta(hours=1))

def latest_market_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return V.latest_sentiment(recent_breadth(spark, root))


def dominance_series(spark: SparkSession, root: str, start: str = V.DEFAULT_START,
                     end: str = V.DEFAULT_END) -> DataFrame:
    return V.dominance_series(recent_breadth(spark, root, start=start, end=end), start, end)


def dominance_gauge(spark: SparkSession, root: str, start: str = V.DEFAULT_START,
                    end: str = V.DEFAULT_END) -> DataFrame:
    return V.dominance_gauge(recent_breadth(spark, root, start=start, end=end), start, end)


def breadth_series(spark: SparkSession, root: str, start: str = V.DEFAULT_START, end: str = V.DEFAULT_END) -> DataFrame:
    return V.breadth_series(recent_breadth(spark, root, start=start, end=end), start, end)


def breadth_gauge(spark: SparkSession, root: str, start: str = V.DEFAULT_START, end: str = V.DEFAULT_END) -> DataFrame:
    return V.breadth_gauge(recent_breadth(spark, root, start=start, end=end), start, end)


def market_volume_series(spark: SparkSession, root: str, start: str = V.DEFAULT_START,
                         end: str = V.DEFAULT_END) -> DataFrame:
    return V.volume_series(recent_breadth(spark, root, start=start, end=end), start, end)


def symbol_data_lag(spark: SparkSession, root: str, symbol: str = V.DEFAULT_SYMBOL, now: str = DEFAULT_NOW) -> DataFrame:
    return V.data_lag(recent_analysis(spark, root, symbol=symbol), symbol, now)


def symbol_data_completeness(spark: SparkSession, root: str, symbol: str = V.DEFAULT_SYMBOL,
                             now: str = DEFAULT_NOW) -> DataFrame:
    return V.data_completeness(recent_analysis(spark, root, start=hour_before(now), symbol=symbol), symbol, now)


def symbol_freshness_report(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return V.freshness_report(recent_analysis(spark, root, start=hour_before(now)), now)


def price_action_series(spark: SparkSession, root: str, symbol: str = V.DEFAULT_SYMBOL, start: str = V.DEFAULT_START,
                        end: str = V.DEFAULT_END) -> DataFrame:
    return V.price_action(recent_analysis(spark, root, start=start, end=end, symbol=symbol), symbol, start, end)


def rsi_series(spark: SparkSession, root: str, symbol: str = V.DEFAULT_SYMBOL, start: str = V.DEFAULT_START,
               end: str = V.DEFAULT_END) -> DataFrame:
    return V.rsi_series(recent_analysis(spark, root, start=start, end=end, symbol=symbol), symbol, start, end)


def symbol_info(spark: SparkSession, root: str, symbol: str = V.DEFAULT_SYMBOL) -> DataFrame:
    return V.symbol_info(S.read_pairs(spark, root), symbol)


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    minutes = recent_minute_frame(S.read_candle_log(spark, root), newest=D.HISTORY_DAYS * MINUTES_PER_DAY)
    performance = D.periodic_performance(D.daily_candles(minutes), S.read_pairs(spark, root))
    return V.top_movers(materialize(spark, performance, "recent_performance"))


def live_signals(spark: SparkSession, root: str, symbol: str = V.DEFAULT_SYMBOL, k: int = 10) -> DataFrame:
    return V.live_signals(recent_analysis(spark, root, newest=k, symbol=symbol), symbol, k)


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    return V.list_symbols(S.read_pairs(spark, root))


# Data-quality checks.

def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per latest candle and required column that is NULL."""
    staged = C.latest_candles(S.read_candle_log(spark, root))
    required = ("candle_id", "symbol", "start_time", "end_time", "close_price", "trade_volume")
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    return staged.select("symbol", "start_time", F.explode(nulls).alias("column_name"))


def duplicate_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Candle-log keys (batch, symbol, window) written more than once."""
    log = S.read_candle_log(spark, root).where(
        F.col("batch_id").isNotNull() & F.col("symbol").isNotNull() & F.col("window_start").isNotNull())
    return (log.groupBy("batch_id", "symbol", "window_start").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Latest candles with a non-positive close or a negative volume, one row per failed rule."""
    staged = C.latest_candles(S.read_candle_log(spark, root))
    rules = F.array(F.when(F.col("close_price") <= 0, F.lit("close_price > 0")),
                    F.when(F.col("trade_volume") < 0, F.lit("trade_volume >= 0")))
    return staged.select("symbol", "start_time", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"))


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Signal values outside their accepted lists in the analysis mart."""
    accepted = {"signal_rsi": Q.SIGNAL_VALUES, "trend_direction": Q.TREND_VALUES,
                "trade_recommendation": Q.RECOMMENDATION_VALUES}
    wrong = F.array(*[F.when(~F.col(c).isin(*values), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                      for c, values in accepted.items()])
    return (J.analysis_frame(spark, root).select(F.explode(F.filter(wrong, lambda v: v.isNotNull())).alias("v"))
            .groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("rows")))


def unlisted_symbol_violations(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-mart symbols missing from the pair seed, with their row counts."""
    analysis = J.analysis_frame(spark, root).select("symbol")
    missing = Q.check_relationship(analysis, "symbol", S.read_pairs(spark, root), "symbol_code")
    return missing.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))


# Monitoring.

def progress_metrics(spark: SparkSession, root: str) -> DataFrame:
    return MT.progress_metrics(S.read_query_progress(spark, root))


def spark_job_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each micro-batch ended behind the newest broker offset of every topic partition."""
    return LG.batch_lag(S.read_query_progress(spark, root), S.read_metric_samples(spark, root))


def topic_message_rate(spark: SparkSession, root: str) -> DataFrame:
    return MT.message_rate(S.read_metric_samples(spark, root))


def produced_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return MT.produced_per_minute(S.read_metric_samples(spark, root))


def consumed_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return MT.consumed_per_minute(S.read_metric_samples(spark, root))


def consumer_group_lag(spark: SparkSession, root: str) -> DataFrame:
    return MT.consumer_lag(S.read_metric_samples(spark, root))


def topic_partition_count(spark: SparkSession, root: str) -> DataFrame:
    return MT.topic_partitions(S.read_metric_samples(spark, root))


def metric_label_values(spark: SparkSession, root: str) -> DataFrame:
    return MT.label_values(S.read_metric_samples(spark, root))


def run_status(spark: SparkSession, root: str, now: str = DEFAULT_NOW, staleness_s: int = 300) -> DataFrame:
    return MT.run_status(S.read_metric_samples(spark, root), now, staleness_s)


def stream_health_flags(spark: SparkSession, root: str) -> DataFrame:
    return MT.stream_health(S.read_metric_samples(spark, root))


def job_stopped_alert(spark: SparkSession, root: str) -> DataFrame:
    return AL.job_stopped_alert(S.read_metric_samples(spark, root))


def batch_latency_alert(spark: SparkSession, root: str) -> DataFrame:
    return AL.latency_alert(S.read_metric_samples(spark, root))


def heap_usage_alert(spark: SparkSession, root: str) -> DataFrame:
    return AL.heap_alert(S.read_metric_samples(spark, root))


def evaluate_health_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All three rules over the same samples (read once and cut from lineage)."""
    samples = materialize(spark, S.read_metric_samples(spark, root), "metric_samples")
    return AL.health_alerts(samples)


# DuckDB statements for the candle-log checks over a ``candle_log`` view.
DUPLICATE_KEY_VIOLATIONS_SQL = """
SELECT batch_id, symbol, window_start AT TIME ZONE 'UTC' AS window_start, count(*) AS occurrences
FROM candle_log
WHERE batch_id IS NOT NULL AND symbol IS NOT NULL AND window_start IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
RANGE_VIOLATIONS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY """ + C.NEWEST_FIRST_SQL + """) AS rn
    FROM candle_log) WHERE rn = 1
)
SELECT symbol, window_start AT TIME ZONE 'UTC' AS start_time, 'close_price > 0' AS rule FROM latest WHERE close <= 0
UNION ALL
SELECT symbol, window_start AT TIME ZONE 'UTC', 'trade_volume >= 0' FROM latest WHERE volume < 0
"""
NULL_VIOLATIONS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY """ + C.NEWEST_FIRST_SQL + """) AS rn
    FROM candle_log) WHERE rn = 1
), s AS (
  SELECT md5(coalesce(symbol, '') || '-' || coalesce(strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), ''))
           AS candle_id,
         symbol, window_start AT TIME ZONE 'UTC' AS start_time, window_end AT TIME ZONE 'UTC' AS end_time,
         close AS close_price, volume AS trade_volume
  FROM latest
)
SELECT symbol, start_time, 'candle_id' AS column_name FROM s WHERE candle_id IS NULL
UNION ALL SELECT symbol, start_time, 'symbol' FROM s WHERE symbol IS NULL
UNION ALL SELECT symbol, start_time, 'start_time' FROM s WHERE start_time IS NULL
UNION ALL SELECT symbol, start_time, 'end_time' FROM s WHERE end_time IS NULL
UNION ALL SELECT symbol, start_time, 'close_price' FROM s WHERE close_price IS NULL
UNION ALL SELECT symbol, start_time, 'trade_volume' FROM s WHERE trade_volume IS NULL
"""
