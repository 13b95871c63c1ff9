"""Published marts: symbol dimension, technical analysis and market breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.keys import surrogate_key
from tickwise.functions.plan import bounded_broadcast
from tickwise.functions.signals import market_sentiment, rsi_signal, trade_recommendation, trend_direction

DIMENSION_COLUMNS = ("symbol_id", "symbol_code", "base_asset_name", "quote_asset", "exchange", "sector")
ANALYSIS_COLUMNS = ("candle_id", "symbol", "base_asset_name", "quote_asset", "exchange", "sector", "trade_date",
                    "window_start", "window_end", "open_price", "highest_price", "lowest_price", "close_price",
                    "trade_volume", "total_trades", "is_gap_filled", "sma_5", "sma_20", "rsi_14", "signal_rsi",
                    "trend_direction", "trade_recommendation")
BREADTH_COLUMNS = ("trade_date", "window_start", "window_end", "active_coins", "total_market_volume",
                   "total_market_trades", "avg_market_rsi", "btc_volume_dominance_pct", "market_breadth_pct",
                   "market_sentiment_state")
DOMINANCE_LEADER = "BTCUSDT"


def symbol_dimension(pairs: DataFrame) -> DataFrame:
    """The pair seed with a hashed ``symbol_id``; values copied unchanged."""
    return pairs.select(surrogate_key("symbol_code").alias("symbol_id"),
                        "symbol_code", "base_asset_name", "quote_asset", "exchange", "sector")


def with_signals(frame: DataFrame) -> DataFrame:
    """A minute frame with the RSI signal, the trend and the recommendation of each minute."""
    return (frame
            .withColumn("signal_rsi", rsi_signal(F.col("g14"), F.col("l14")))
            .withColumn("trend_direction", trend_direction(F.col("s5"), F.col("n5"), F.col("s20"), F.col("n20")))
            .withColumn("trade_recommendation", trade_recommendation(F.col("trend_direction"), F.col("signal_rsi"))))


def technical_analysis(frame: DataFrame, pairs: DataFrame) -> DataFrame:
    """Indicators with pair attributes (left join keeps unlisted symbols) and the three signals."""
    dims = bounded_broadcast(pairs.select(F.col("symbol_code").alias("symbol"), "base_asset_name",
                                          "quote_asset", "exchange", "sector")
                             .where(F.col("symbol").isNotNull()).dropDuplicates(["symbol"]))
    return with_signals(frame.join(dims, "symbol", "left")).select(*ANALYSIS_COLUMNS)


def market_breadth(frame: DataFrame, leader: str = DOMINANCE_LEADER) -> DataFrame:
    """Per-minute market totals, leader dominance, breadth and sentiment.

    The minute series has one row per symbol and minute, so counting rows
    counts distinct symbols. ``close > sma_20`` is tested exactly as
    ``close * n20 > S20`` on exact decimal closes.
    """
    quote = F.col("trade_volume") * F.col("close_price")
    above = F.col("exact_close") * F.col("n20").cast("decimal(3,0)") > F.col("s20")
    per_minute = frame.groupBy("trade_date", "window_start", "window_end").agg(
        F.count("symbol").alias("active_coins"),
        F.sum(quote).alias("total_market_volume"),
        F.sum("total_trades").alias("total_market_trades"),
        F.avg("rsi_14").alias("avg_market_rsi"),
        F.sum(F.when(F.col("symbol") == leader, quote).otherwise(F.lit(0.0))).alias("_leader_volume"),
        F.count_if(above).alias("_above"),
    )
    total = F.col("total_market_volume")
    return (per_minute
            .withColumn("btc_volume_dominance_pct",
                        F.when(total > 0, F.col("_leader_volume") / total).otherwise(F.lit(0.0)))
            .withColumn("market_breadth_pct",
                        F.when(F.col("active_coins") > 0, F.col("_above").cast("double") / F.col("active_coins")))
            .withColumn("market_sentiment_state", market_sentiment(F.col("avg_market_rsi")))
            .select(*BREADTH_COLUMNS))


# DuckDB statement for the symbol dimension over a ``trading_pairs`` view.
SYMBOL_DIMENSION_SQL = """
SELECT md5(coalesce(symbol_code, '')) AS symbol_id, symbol_code, base_asset_name, quote_asset, exchange, sector
FROM trading_pairs
"""


def analysis_sql(indicators_sql: str) -> str:
    """DuckDB statement for the analysis mart on top of the plain indicator series.

    Signals use exact decimal sums of closes rounded to 8 places.
    """
    return """
WITH i AS (""" + indicators_sql + """), d AS (
  SELECT *, TRY_CAST(close_price AS DECIMAL(24,8)) AS cd FROM i
), e AS (
  SELECT *, cd - lag(cd) OVER (PARTITION BY symbol ORDER BY window_start) AS dd FROM d
), s AS (
  SELECT *,
    sum(cd) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
    count(cd) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5,
    sum(cd) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(cd) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
    sum(CASE WHEN dd > 0 THEN dd ELSE 0 END)
      OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
    sum(CASE WHEN dd < 0 THEN -dd ELSE 0 END)
      OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14
  FROM e
), t AS (
  SELECT *,
    CASE WHEN s5 * n20 > s20 * n5 THEN 'uptrend' WHEN s5 * n20 < s20 * n5 THEN 'downtrend' ELSE 'neutral' END AS trend,
    CASE WHEN l14 = 0 OR 3 * g14 > 7 * l14 THEN 'overbought' WHEN 7 * g14 < 3 * l14 THEN 'oversold'
         ELSE 'neutral' END AS sig
  FROM s
)
SELECT t.candle_id, t.symbol, p.base_asset_name, p.quote_asset, p.exchange, p.sector, t.trade_date, t.window_start,
       t.window_end, t.open_price, t.highest_price, t.lowest_price, t.close_price, t.trade_volume, t.total_trades,
       t.is_gap_filled, t.sma_5, t.sma_20, t.rsi_14, t.sig AS signal_rsi, t.trend AS trend_direction,
       CASE WHEN t.trend = 'uptrend' AND t.sig = 'oversold' THEN 'strong_buy'
            WHEN t.trend = 'downtrend' AND t.sig = 'overbought' THEN 'strong_sell' ELSE 'hold' END
         AS trade_recommendation
FROM t LEFT JOIN trading_pairs p ON p.symbol_code = t.symbol
"""


def breadth_sql(indicators_sql: str) -> str:
    """DuckDB statement for the market-breadth mart on top of the plain indicator series."""
    return """
WITH i AS (""" + indicators_sql + """), d AS (
  SELECT *, TRY_CAST(close_price AS DECIMAL(24,8)) AS cd FROM i
), s AS (
  SELECT *,
    sum(cd) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(cd) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20
  FROM d
), m AS (
  SELECT trade_date, window_start, window_end, count(symbol) AS active_coins,
         sum(trade_volume * close_price) AS total_market_volume,
         CAST(sum(total_trades) AS BIGINT) AS total_market_trades, avg(rsi_14) AS avg_market_rsi,
         sum(CASE WHEN symbol = 'BTCUSDT' THEN trade_volume * close_price ELSE 0 END) AS lead_volume,
         count(*) FILTER (WHERE cd * n20 > s20) AS above
  FROM s GROUP BY trade_date, window_start, window_end
)
SELECT trade_date, window_start, window_end, active_coins, total_market_volume, total_market_trades, avg_market_rsi,
       CASE WHEN total_market_volume > 0 THEN lead_volume / total_market_volume ELSE 0.0 END
         AS btc_volume_dominance_pct,
       CASE WHEN active_coins > 0 THEN above / active_coins END AS market_breadth_pct,
       CASE WHEN round(avg_market_rsi, 9) > 70 THEN 'Extreme Greed' WHEN round(avg_market_rsi, 9) > 60 THEN 'Greed'
            WHEN round(avg_market_rsi, 9) < 30 THEN 'Extreme Fear' WHEN round(avg_market_rsi, 9) < 40 THEN 'Fear'
            ELSE 'Neutral' END AS market_sentiment_state
FROM m
"""
