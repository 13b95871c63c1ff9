import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.signals import market_sentiment
from tickwise.operators import marts as K
from tickwise.operators import minutes as M

NO_PAIRS = ("symbol_code string, base_asset_name string, quote_asset string, exchange string, sector string")


def _analysis(spark, closes):
    t0 = dt.datetime(2024, 3, 1)
    rows = [("S", t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i + 1), *([float(c)] * 4), 1.0, 1)
            for i, c in enumerate(closes)]
    latest = spark.createDataFrame(rows, "symbol string, window_start timestamp, window_end timestamp, open double, "
                                         "high double, low double, close double, volume double, num_trades long")
    frame = M.minute_frame(latest, trailing=False)
    return K.technical_analysis(frame, spark.createDataFrame([], NO_PAIRS)).orderBy("window_start").collect(), frame


def test_flat_series_is_neutral_with_rsi_100(spark):
    rows, frame = _analysis(spark, [0.1] * 25)
    assert {r.trend_direction for r in rows} == {"neutral"}
    assert {r.rsi_14 for r in rows} == {100.0}
    assert {r.signal_rsi for r in rows} == {"overbought"}
    assert {r.market_breadth_pct for r in K.market_breadth(frame).collect()} == {0.0}


def test_falling_after_spike_is_strong_buy(spark):
    rows, _ = _analysis(spark, [1.0] * 5 + [100.0] + [float(x) for x in range(99, 85, -1)])
    assert rows[-1].trade_recommendation == "strong_buy"


def test_rising_after_drop_is_strong_sell(spark):
    rows, _ = _analysis(spark, [200.0] * 5 + [100.0] + [float(x) for x in range(101, 115)])
    assert rows[-1].trade_recommendation == "strong_sell"


def test_rsi_exactly_30_and_70_is_neutral(spark):
    down = [100.0, 101, 102, 103, 102, 101, 100, 99, 98, 97, 96, 96, 96, 96, 96]
    rows, _ = _analysis(spark, down)
    assert abs(rows[-1].rsi_14 - 30) < 1e-9 and rows[-1].signal_rsi == "neutral"
    up = [100.0, 99, 98, 97, 98, 99, 100, 101, 102, 103, 104, 104, 104, 104, 104]
    rows, _ = _analysis(spark, up)
    assert abs(rows[-1].rsi_14 - 70) < 1e-9 and rows[-1].signal_rsi == "neutral"


def test_sentiment_bands(spark):
    df = spark.createDataFrame([(v,) for v in (30.0, 40.0, 60.0, 70.0, 70.0000000001, 29.9, 65.0)], "v double")
    labels = [r[0] for r in df.select(market_sentiment(F.col("v"))).collect()]
    assert labels == ["Fear", "Neutral", "Neutral", "Greed", "Greed", "Extreme Fear", "Greed"]
