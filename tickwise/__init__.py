"""tickwise: market trade analytics on Spark.

Turns exchange trade messages into one-minute OHLCV candles, fills gaps in the
series, derives indicators, signals, market breadth, daily returns and risk,
and serves dashboard and pipeline-health queries. Every job is a Spark
DataFrame plan; batch and streaming share the same column functions.
"""

__all__ = ["session"]
