"""The hand-worked pipeline case: two symbols over five minutes of one day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.operators import marts as K
from tickwise.operators import minutes as M

TRADES = [
    ("BTCUSDT", "00:00:05", 100, 1), ("BTCUSDT", "00:00:20", 104, 2), ("BTCUSDT", "00:00:40", 99, 1),
    ("BTCUSDT", "00:00:59.999", 102, 1), ("BTCUSDT", "00:01:00", 105, 2), ("BTCUSDT", "00:03:30", 101, 3),
    ("ETHUSDT", "00:01:10", 10, 5), ("ETHUSDT", "00:03:10", 12, 5),
]


@pytest.fixture(scope="module")
def frame(spark):
    df = spark.createDataFrame([(s, f"2024-01-01 {t}", float(p), float(q), i) for i, (s, t, p, q) in enumerate(TRADES)],
                               "symbol string, ts string, price double, quantity double, off long")
    trades = df.select("symbol", F.to_timestamp("ts").alias("event_time"), "price", "quantity",
                       F.lit(0).alias("kafka_partition"), F.col("off").alias("kafka_offset"))
    trades = trades.withColumn("event_time_ms", F.unix_millis("event_time"))
    return M.minute_frame(C.ohlcv(trades)).cache()


def test_continuous_and_indicators(frame):
    got = [(r.symbol, r.window_start.minute, r.is_gap_filled, r.open_price, r.highest_price, r.lowest_price,
            r.close_price, r.trade_volume, r.total_trades, round(r.sma_5, 6), round(r.rsi_14, 6))
           for r in frame.orderBy("symbol", "window_start").collect()]
    assert got == [
        ("BTCUSDT", 0, False, 100, 104, 99, 102, 5, 4, 102, 100),
        ("BTCUSDT", 1, False, 105, 105, 105, 105, 2, 1, 103.5, 100),
        ("BTCUSDT", 2, True, 105, 105, 105, 105, 0, 0, 104, 100),
        ("BTCUSDT", 3, False, 101, 101, 101, 101, 3, 1, 103.25, 42.857143),
        ("BTCUSDT", 4, True, 101, 101, 101, 101, 0, 0, 102.8, 42.857143),
        ("ETHUSDT", 1, False, 10, 10, 10, 10, 5, 1, 10, 100),
        ("ETHUSDT", 2, True, 10, 10, 10, 10, 0, 0, 10, 100),
        ("ETHUSDT", 3, False, 12, 12, 12, 12, 5, 1, 10.666667, 100),
        ("ETHUSDT", 4, True, 12, 12, 12, 12, 0, 0, 11, 100),
    ]


def test_market_breadth(frame):
    got = [(r.window_start.minute, r.active_coins, round(r.total_market_volume, 6), r.total_market_trades,
            round(r.avg_market_rsi, 6), round(r.btc_volume_dominance_pct, 6), r.market_breadth_pct,
            r.market_sentiment_state)
           for r in K.market_breadth(frame).orderBy("window_start").collect()]
    assert got == [
        (0, 1, 510, 4, 100, 1, 0, "Extreme Greed"),
        (1, 2, 260, 2, 100, 0.807692, 0.5, "Extreme Greed"),
        (2, 2, 0, 0, 100, 0, 0.5, "Extreme Greed"),
        (3, 2, 363, 2, 71.428571, 0.834711, 0.5, "Extreme Greed"),
        (4, 2, 0, 0, 71.428571, 0, 0.5, "Extreme Greed"),
    ]


def test_signals_on_golden_case(frame, spark):
    pairs = spark.createDataFrame([], "symbol_code string, base_asset_name string, quote_asset string, "
                                      "exchange string, sector string")
    rows = K.technical_analysis(frame, pairs).collect()
    assert {r.trend_direction for r in rows} == {"neutral"}
    assert {r.trade_recommendation for r in rows} == {"hold"}
    assert all(r.sector is None for r in rows)
