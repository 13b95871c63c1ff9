"""Dashboard queries over the marts.

Each function takes the mart as a DataFrame (a stored table in production)
and returns the rows one panel shows. Time ranges include both ends; ``now``
is always an argument so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_START = "2026-06-14 23:00:00"
DEFAULT_END = "2026-06-15 00:00:00"
DEFAULT_NOW = "2026-06-15 00:00:00"
DEFAULT_SYMBOL = "BTCUSDT"


def _ts(value: str) -> Column:
    return F.to_timestamp(F.lit(value))


def _in_range(start: str, end: str) -> Column:
    return F.col("window_start").between(_ts(start), _ts(end))


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def latest_sentiment(breadth: DataFrame) -> DataFrame:
    """Sentiment label of the newest minute; no rows when the mart is empty."""
    return breadth.orderBy(F.desc("window_start")).limit(1).select("market_sentiment_state")


def dominance_series(breadth: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Leader volume dominance in percent per minute, in time order."""
    return (breadth.where(_in_range(start, end))
            .select(F.col("window_start").alias("time"), (F.col("btc_volume_dominance_pct") * 100).alias("btc_dom_pct"))
            .orderBy("time"))


def dominance_gauge(breadth: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The last non-null dominance in the range, in percent."""
    return (breadth.where(_in_range(start, end) & F.col("btc_volume_dominance_pct").isNotNull())
            .orderBy(F.desc("window_start")).limit(1)
            .select(F.col("window_start").alias("time"), (F.col("btc_volume_dominance_pct") * 100).alias("btc_dom_pct")))


def breadth_series(breadth: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Market breadth in percent per minute, in time order."""
    return (breadth.where(_in_range(start, end))
            .select(F.col("window_start").alias("time"), (F.col("market_breadth_pct") * 100).alias("breadth"))
            .orderBy("time"))


def breadth_gauge(breadth: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The last non-null breadth in the range, in percent."""
    return (breadth.where(_in_range(start, end) & F.col("market_breadth_pct").isNotNull())
            .orderBy(F.desc("window_start")).limit(1)
            .select(F.col("window_start").alias("time"), (F.col("market_breadth_pct") * 100).alias("breadth")))


def volume_series(breadth: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Total market quote volume per minute, in time order."""
    return (breadth.where(_in_range(start, end))
            .select(F.col("window_start").alias("time"), "total_market_volume").orderBy("time"))


def data_lag(analysis: DataFrame, symbol: str = DEFAULT_SYMBOL, now: str = DEFAULT_NOW) -> DataFrame:
    """Seconds from the symbol's newest minute to ``now``; one row, NULL when the symbol has none."""
    newest = analysis.where(F.col("symbol") == symbol).agg(F.max("window_start").alias("newest"))
    return newest.select(_seconds_between(_ts(now), F.col("newest")).alias("lag_seconds"))


def data_completeness(analysis: DataFrame, symbol: str = DEFAULT_SYMBOL, now: str = DEFAULT_NOW) -> DataFrame:
    """Rows of the symbol in the hour before ``now`` (exclusive start) and how many are real candles."""
    recent = analysis.where((F.col("symbol") == symbol)
                            & (F.col("window_start") > _ts(now) - F.expr("INTERVAL 1 HOUR")))
    return recent.agg(F.count(F.lit(1)).alias("candle_count"),
                      F.count_if(~F.col("is_gap_filled")).alias("real_candles"))


def freshness_report(analysis: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Newest minute, lag and last-hour counts for every symbol in one aggregate."""
    recent = F.col("window_start") > _ts(now) - F.expr("INTERVAL 1 HOUR")
    per_symbol = analysis.groupBy("symbol").agg(
        F.max("window_start").alias("last_window_start"),
        F.count_if(recent).alias("candle_count"),
        F.count_if(recent & ~F.col("is_gap_filled")).alias("real_candles"),
    )
    return per_symbol.select("symbol", "last_window_start",
                             _seconds_between(_ts(now), F.col("last_window_start")).alias("lag_seconds"),
                             "candle_count", "real_candles")


def price_action(analysis: DataFrame, symbol: str = DEFAULT_SYMBOL, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """OHLCV and both moving averages of one symbol, in time order."""
    return (analysis.where((F.col("symbol") == symbol) & _in_range(start, end))
            .select(F.col("window_start").alias("time"), F.col("open_price").alias("open"),
                    F.col("highest_price").alias("high"), F.col("lowest_price").alias("low"),
                    F.col("close_price").alias("close"), F.col("trade_volume").alias("volume"), "sma_5", "sma_20")
            .orderBy("time"))


def rsi_series(analysis: DataFrame, symbol: str = DEFAULT_SYMBOL, start: str = DEFAULT_START,
               end: str = DEFAULT_END) -> DataFrame:
    """The 14-minute RSI of one symbol, in time order."""
    return (analysis.where((F.col("symbol") == symbol) & _in_range(start, end))
            .select(F.col("window_start").alias("time"), "rsi_14").orderBy("time"))


def symbol_info(pairs: DataFrame, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The seed row(s) of one symbol."""
    return pairs.where(F.col("symbol_code") == symbol)


def top_movers(performance: DataFrame) -> DataFrame:
    """On the newest date: weekly and monthly return and daily volatility in percent, best week first."""
    newest = performance.select(F.max("trade_date")).scalar()
    return (performance.where(F.col("trade_date") == newest)
            .select("symbol", (F.col("return_7d") * 100).alias("weekly_return_pct"),
                    (F.col("return_30d") * 100).alias("monthly_return_pct"),
                    (F.col("risk_intraday_volatility") * 100).alias("daily_volatility_pct"),
                    F.col("return_7d").alias("_r7"))
            .orderBy(F.desc_nulls_first("_r7"), F.asc("symbol"))
            .drop("_r7"))


def live_signals(analysis: DataFrame, symbol: str = DEFAULT_SYMBOL, k: int = 10) -> DataFrame:
    """The symbol's ``k`` newest minutes with price and signals, newest first."""
    return (analysis.where(F.col("symbol") == symbol).orderBy(F.desc("window_start")).limit(k)
            .select(F.col("window_start").alias("time"), F.col("close_price").alias("price"),
                    F.col("signal_rsi").alias("rsi_signal"), F.col("trend_direction").alias("trend"),
                    F.col("trade_recommendation").alias("action")))


def list_symbols(pairs: DataFrame) -> DataFrame:
    """Distinct listed symbol codes in ascending code-point order."""
    return pairs.select("symbol_code").where(F.col("symbol_code").isNotNull()).distinct().orderBy("symbol_code")


# DuckDB statements for the seed lookups over a ``trading_pairs`` view.
LIST_SYMBOLS_SQL = "SELECT DISTINCT symbol_code FROM trading_pairs WHERE symbol_code IS NOT NULL ORDER BY symbol_code"
SYMBOL_INFO_SQL = "SELECT * FROM trading_pairs WHERE symbol_code = 'BTCUSDT'"
