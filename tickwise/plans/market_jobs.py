"""Market reports over trades and over the gap-filled minute series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators import alerts as AL
from tickwise.operators import averages as AV
from tickwise.operators import backtest as BT
from tickwise.operators import bars as B
from tickwise.operators import candles as C
from tickwise.operators import coverage as CV
from tickwise.operators import latency as L
from tickwise.operators import lead_lag as LL
from tickwise.operators import marts as K
from tickwise.operators import minutes as M
from tickwise.operators import reversals as RV
from tickwise.operators import similar_days as SD
from tickwise.plans.models import decoded_trades, minute_frame_from_log
from tickwise.sources import tables as S
from tickwise.sources import wire as WR

HORIZONS = (5, 15, 60)
SIGNALS = ("signal_rsi", "trend_direction", "trade_recommendation")
SENTIMENTS = ("Extreme Greed", "Greed", "Neutral", "Fear", "Extreme Fear")


def read_busy_log(spark: SparkSession, root: str) -> DataFrame:
    """The revision log of the busy pairs."""
    return S.read_table(spark, root, "busy_candle_log", S.CANDLE_LOG_COLUMNS)


def frame_of(spark: SparkSession, log: DataFrame) -> DataFrame:
    """The minute frame of a candle log, ending with the newest candle's own minute."""
    return M.minute_frame(materialize(spark, C.latest_revision(log), "latest_candles"), trailing=False)


def traded_frame(spark: SparkSession, root: str) -> DataFrame:
    """The minute frame of the busy log."""
    return frame_of(spark, read_busy_log(spark, root))


def candle_grid_trailing_off(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled minutes without the one that starts when the newest candle ends."""
    return M.continuous_candles(traded_frame(spark, root))


def candle_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of minutes without a candle of the busy pairs, and how much of it no symbol traded in."""
    return gaps_of(spark, traded_frame(spark, root))


def gaps_of(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Every stretch of gap-filled minutes of a minute frame, and how much of it no symbol traded in.

    Runs are found within each symbol and day, then joined across midnight, so a
    busy symbol's history is never in one task.
    """
    series = materialize(spark, frame.select("symbol", "part_day", "mm", "is_gap_filled"), "minutes")
    traded = series.where("NOT is_gap_filled").select("mm").distinct().withColumn("traded", F.lit(1))
    gaps = series.where("is_gap_filled").join(traded, "mm", "left")
    day = Window.partitionBy("symbol", "part_day").orderBy("mm")
    pieces = (gaps.withColumn("run", F.col("mm") - F.row_number().over(day)).groupBy("symbol", "part_day", "run")
              .agg(F.min("mm").alias("first"), F.max("mm").alias("last"), F.count_if(F.col("traded").isNull()).alias("silent")))
    # One row per gap and day from here on.
    order = Window.partitionBy("symbol").orderBy("first")
    starts = F.coalesce(F.col("first") != F.lag("last").over(order) + 1, F.lit(True)).cast("int")
    joined = (pieces.withColumn("starts", starts).withColumn("gap", F.sum("starts").over(order)).groupBy("symbol", "gap")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("silent").alias("silent_minutes")))
    return joined.select("symbol", M.minute_timestamp(F.col("first")).alias("gap_start"),
                         M.minute_timestamp(F.col("last") + 1).alias("gap_end"),
                         (F.col("last") - F.col("first") + 1).alias("missing_minutes"), "silent_minutes")


def alert_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every gap in the candle log, whether and when the stream-health alerts were firing."""
    states = AL.health_alerts(materialize(spark, S.read_metric_samples(spark, root), "metric_samples"))
    return CV.alert_coverage(spark, gaps_of(spark, frame_of(spark, S.read_candle_log(spark, root))), states)


def exponential_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Exponential averages, MACD and Wilder's RSI of the busy pairs, carried through their whole history."""
    return AV.exponential_indicators(spark, traded_frame(spark, root).select("symbol", "part_day", "mm", "close_price"))


def price_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Places where a busy pair's price falls for minutes in a row, may rest, and then rises for minutes."""
    return RV.price_reversals(spark, traded_frame(spark, root).select("symbol", "part_day", "mm", "close_price", "prev_price"))


def volume_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every pair's trades in bars of a hundredth of the quantity it traded."""
    return B.volume_bars(spark, decoded_trades(spark, root))


def trade_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How long trades take from the exchange to the broker, per pair and hour, day and month."""
    trades = WR.decode_trades(S.read_wire_records(spark, root), drop_invalid=True, keep=("broker_time",))
    return L.latency_percentiles(spark, trades)


def daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active pairs, quote volume and the share of minutes in each sentiment band."""
    breadth = K.market_breadth(minute_frame_from_log(read_busy_log(spark, root)))
    state = F.col("market_sentiment_state")
    shares = [(F.count_if(state == s) / F.count(F.lit(1))).alias(f"{s.lower().replace(' ', '_')}_share") for s in SENTIMENTS]
    return breadth.groupBy("trade_date").agg(
        F.max("active_coins").alias("active_pairs"), F.sum("total_market_volume").alias("quote_volume"),
        F.count(F.lit(1)).alias("market_minutes"), *shares)


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How the price moved after each signal value, 5, 15 and 60 minutes later."""
    rows = materialize(spark, K.technical_analysis(traded_frame(spark, root), S.read_pairs(spark, root))
                       .select("symbol", "window_start", "close_price", "is_gap_filled", *SIGNALS), "signals")
    made = rows.where("NOT is_gap_filled AND close_price > 0").withColumn("horizon_minutes", F.explode(F.lit(list(HORIZONS))))
    ahead = F.timestamp_seconds(F.unix_seconds("window_start") + F.col("horizon_minutes") * 60)
    later = rows.select("symbol", F.col("window_start").alias("at"), F.col("close_price").alias("later"))
    known = made.withColumn("at", ahead).join(later.where("later IS NOT NULL"), ["symbol", "at"])
    each = known.select("symbol", "horizon_minutes", "close_price", "later", F.explode(F.create_map(
        *[c for s in SIGNALS for c in (F.lit(s), F.col(s))])).alias("signal", "signal_value"))
    return (each.groupBy("signal", "signal_value", "horizon_minutes")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("symbol").alias("symbols"),
                 F.avg((F.col("later") - F.col("close_price")) / F.col("close_price")).alias("mean_return"),
                 F.avg((F.col("later") > F.col("close_price")).cast("double")).alias("up_share")))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What trading each busy pair on each signal would have earned, against holding it."""
    minutes = K.with_signals(traded_frame(spark, root)).select(
        "symbol", "trade_date", "window_start", "close_price", "is_gap_filled", *SIGNALS)
    return BT.signal_backtest(materialize(spark, minutes, "signals"))


def lead_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """How closely each two listed busy pairs move together when one is shifted by up to an hour."""
    listed = S.read_pairs(spark, root).select(F.col("symbol_code").alias("symbol"))
    minutes = traded_frame(spark, root).select("symbol", "mm", "close_price", "prev_price")
    return LL.lead_lag_profile(minutes.join(listed, "symbol", "left_semi"))


def similar_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """For each busy pair's day, the five earlier days of any pair with the most similar price curve."""
    return SD.similar_days(spark, traded_frame(spark, root).select("symbol", "part_day", "mm", "close_price"))
