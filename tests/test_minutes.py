"""The partitioned minute series against a plain whole-symbol formulation."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.operators import marts as K
from tickwise.operators import minutes as M

T0 = dt.datetime(2024, 1, 1)
LOG_SCHEMA = ("symbol string, window_start timestamp, window_end timestamp, open double, high double, "
              "low double, close double, volume double, num_trades long")


def _candle(symbol, minute, close, volume=1.0, trades=1, open_=None):
    start = T0 + dt.timedelta(minutes=minute)
    o = close if open_ is None else open_
    hi = None if close is None else max(close, o or close)
    lo = None if close is None else min(close, o or close)
    return (symbol, start, start + dt.timedelta(minutes=1), o, hi, lo, close, volume, trades)


def _random_latest(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    # A busy symbol over three days, a sparse one with a gap longer than a day,
    # one that starts inside the last minutes of a day, and null closes.
    for m in range(0, 3 * 1440, 1):
        if rng.random() < 0.35:
            close = None if rng.random() < 0.03 else round(100 + rng.gauss(0, 2), 2)
            rows.append(_candle("AAA", m, close, rng.random() * 3, rng.randint(1, 5)))
    for m in (5, 7, 400, 2900, 2901, 3000):
        rows.append(_candle("BBB", m, round(rng.uniform(1, 2), 4)))
    for m in (1430, 1431, 1439, 1441, 1500):
        rows.append(_candle("CCC", m, 0.1))
    rows.append(_candle("DDD", 1435, None, 0.0, None))
    rows.append(_candle("DDD", 1450, 3.0))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def plain_series(latest):
    """Grid join plus forward fill and trailing frames over each whole symbol."""
    last_end = latest.agg(F.max("window_end")).collect()[0][0]
    first = latest.groupBy("symbol").agg(F.min("window_start").alias("first"))
    grid = first.select("symbol", F.explode(F.sequence("first", F.lit(last_end), F.expr("INTERVAL 1 MINUTE")))
                        .alias("window_start"))
    joined = grid.join(latest.drop("window_end"), ["symbol", "window_start"], "left")
    w = Window.partitionBy("symbol").orderBy("window_start")
    ffill = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    real = F.col("volume").isNotNull()
    s = (joined.withColumn("ffill", ffill)
         .select("symbol", "window_start", (~real).alias("is_gap_filled"),
                 F.coalesce("open", "ffill").alias("open_price"), F.coalesce("high", "ffill").alias("highest_price"),
                 F.coalesce("low", "ffill").alias("lowest_price"), F.col("ffill").alias("close_price"),
                 F.coalesce("volume", F.lit(0.0)).alias("trade_volume"),
                 F.coalesce("num_trades", F.lit(0).cast("long")).alias("total_trades")))
    prev = F.lag("close_price").over(w)
    s = s.withColumn("prev_price", prev).withColumn("diff", F.col("close_price") - F.col("prev_price"))
    s = (s.withColumn("gain", F.when(F.col("diff") > 0, F.col("diff")).otherwise(0.0))
         .withColumn("loss", F.when(F.col("diff") < 0, -F.col("diff")).otherwise(0.0)))
    dec = F.col("close_price").try_cast("decimal(17,8)")
    pdec = F.lag(dec).over(w)

    def frame(n):
        return w.rowsBetween(1 - n, 0)

    s = (s.withColumn("sma_5", F.avg("close_price").over(frame(5)))
         .withColumn("sma_20", F.avg("close_price").over(frame(20)))
         .withColumn("avg_gain_14", F.avg("gain").over(frame(14)))
         .withColumn("avg_loss_14", F.avg("loss").over(frame(14)))
         .withColumn("_d", dec).withColumn("_dd", dec - pdec)
         .withColumn("_s5", F.sum("_d").over(frame(5))).withColumn("_n5", F.count("_d").over(frame(5)))
         .withColumn("_s20", F.sum("_d").over(frame(20))).withColumn("_n20", F.count("_d").over(frame(20)))
         .withColumn("_g", F.sum(F.when(F.col("_dd") > 0, F.col("_dd")).otherwise(0)).over(frame(14)))
         .withColumn("_l", F.sum(F.when(F.col("_dd") < 0, -F.col("_dd")).otherwise(0)).over(frame(14))))
    s = s.withColumn("rsi_14", F.when(F.col("avg_loss_14") == 0, 100.0)
                     .otherwise(100 - 100 / (1 + F.col("avg_gain_14") / F.col("avg_loss_14"))))
    left, right = F.col("_s5") * F.col("_n20"), F.col("_s20") * F.col("_n5")
    s = s.withColumn("trend_direction", F.when(left > right, "uptrend").when(left < right, "downtrend")
                     .otherwise("neutral"))
    s = s.withColumn("signal_rsi", F.when((F.col("_l") == 0) | (F.col("_g") * 3 > F.col("_l") * 7), "overbought")
                     .when(F.col("_g") * 7 < F.col("_l") * 3, "oversold").otherwise("neutral"))
    return s


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == pytest.approx(b, rel=1e-12, abs=1e-12)


def test_partitioned_series_equals_plain_form(spark):
    latest = _random_latest(spark)
    fast = K.technical_analysis(M.minute_frame(latest), spark.createDataFrame(
        [("AAA", "a", "USDT", "X", None)], "symbol_code string, base_asset_name string, quote_asset string, "
                                            "exchange string, sector string"))
    fast_ind = M.technical_indicators(M.minute_frame(latest))
    plain = plain_series(latest)
    got = {(r.symbol, r.window_start): r for r in fast_ind.collect()}
    want = {(r.symbol, r.window_start): r for r in plain.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for col in ("is_gap_filled", "total_trades"):
            assert g[col] == w[col], (k, col)
        for col in ("open_price", "highest_price", "lowest_price", "close_price", "trade_volume", "prev_price",
                    "diff", "gain", "loss", "sma_5", "sma_20", "avg_gain_14", "avg_loss_14", "rsi_14"):
            assert _close(g[col], w[col]), (k, col, g[col], w[col])
    labels = {(r.symbol, r.window_start): (r.trend_direction, r.signal_rsi) for r in fast.collect()}
    for k, w in want.items():
        assert labels[k] == (w.trend_direction, w.signal_rsi), k
    assert fast.where(F.col("symbol") == "BBB").select("base_asset_name").distinct().collect()[0][0] is None


def test_incremental_days_match_full_series(spark):
    latest = _random_latest(spark, seed=11)
    full = {(r.symbol, r.window_start): r for r in M.technical_indicators(M.minute_frame(latest)).collect()}
    since_day = (T0.date() - dt.date(1970, 1, 1)).days + 2
    halo_start = T0 + dt.timedelta(days=2) - dt.timedelta(minutes=M.HALO)
    seed_at = halo_start - dt.timedelta(minutes=1)
    seed = spark.createDataFrame([(s, full[(s, seed_at)].close_price) for s in ("AAA", "BBB", "CCC", "DDD")
                                  if (s, seed_at) in full], "symbol string, seed_close double")
    bounds = latest.groupBy("symbol").agg(F.min("window_start").alias("first_seen"))
    last_end = latest.agg(F.max("window_end")).collect()[0][0]
    tail = latest.where(F.col("window_start") >= F.lit(halo_start))
    part = M.technical_indicators(M.minute_frame(tail, last_end=F.lit(last_end), bounds=bounds,
                                                 since_day=since_day, seed=seed)).collect()
    assert part and all(r.window_start >= T0 + dt.timedelta(days=2) for r in part)
    assert len(part) == sum(1 for k in full if k[1] >= T0 + dt.timedelta(days=2))
    for r in part:
        f = full[(r.symbol, r.window_start)]
        for col in ("close_price", "open_price", "sma_20", "rsi_14", "is_gap_filled"):
            assert _close(r[col], f[col]), (r.symbol, r.window_start, col)


def test_candle_grid_matches_series_keys(spark):
    latest = _random_latest(spark, seed=5)
    grid = {(r.symbol, r.window_start) for r in M.candle_grid(latest).collect()}
    series = {(r.symbol, r.window_start) for r in M.continuous_candles(M.minute_frame(latest)).collect()}
    assert grid == series


def test_latest_revision_rules(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (5, "X", base, base + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, 1.0, 1, base + dt.timedelta(seconds=10)),
        (6, "X", base, base + dt.timedelta(minutes=1), 2.0, 2.0, 2.0, 2.0, 2.0, 2, base + dt.timedelta(seconds=10)),
        (9, "Y", base, base + dt.timedelta(minutes=1), 3.0, 3.0, 3.0, 3.0, 3.0, 3, base + dt.timedelta(seconds=5)),
        (1, "Y", base, base + dt.timedelta(minutes=1), 4.0, 4.0, 4.0, 4.0, 4.0, 4, base + dt.timedelta(seconds=50)),
        (1, "Y", base, base + dt.timedelta(minutes=1), 4.0, 4.0, 4.0, 4.0, 4.0, 4, base + dt.timedelta(seconds=50)),
    ]
    log = spark.createDataFrame(rows, "batch_id long, symbol string, window_start timestamp, window_end timestamp, "
                                      "open double, high double, low double, close double, volume double, "
                                      "num_trades long, updated_at timestamp")
    latest = {r.symbol: r for r in C.latest_candles(log).collect()}
    assert latest["X"].batch_number == 6 and latest["X"].close_price == 2.0
    assert latest["Y"].batch_number == 1 and latest["Y"].close_price == 4.0
    assert latest["X"].candle_id == latest["X"].candle_id.lower() and len(latest["X"].candle_id) == 32
    revisions = C.candle_revisions(log).collect()
    assert sorted((r.symbol, r.batch_id) for r in revisions) == [("X", 5), ("X", 6), ("Y", 1), ("Y", 9)]


def test_surrogate_key_golden(spark):
    from tickwise.functions.keys import timestamp_key
    df = spark.createDataFrame([("BTCUSDT", dt.datetime(2023, 1, 1))], "s string, t timestamp")
    assert df.select(timestamp_key("s", "t")).collect()[0][0] == "7e4e5a386696aadb6aa293ebacd5708e"


def test_plain_gap_operators_match_partitioned_series(spark):
    latest = _random_latest(spark, seed=13)
    plain = M.forward_fill(M.mark_gaps(M.candle_grid(latest), latest))
    fast = M.continuous_candles(M.minute_frame(latest)).drop("candle_id", "trade_date")
    cols = plain.columns
    assert plain.exceptAll(fast.select(*cols)).count() == 0
    assert fast.select(*cols).exceptAll(plain).count() == 0


def test_signals_count_closes_of_any_size(spark):
    def rising(base):
        return [_candle("AAA", m, base * (1 + 0.001 * m)) for m in range(40)]
    pairs = spark.createDataFrame([], "symbol_code string, base_asset_name string, quote_asset string, exchange string, sector string")

    def signals(rows):
        frame = M.minute_frame(spark.createDataFrame(rows, LOG_SCHEMA))
        analysis = K.technical_analysis(frame, pairs).orderBy("window_start")
        return [tuple(r) for r in analysis.select("signal_rsi", "trend_direction", "trade_recommendation").collect()], \
            [r[0] for r in K.market_breadth(frame).orderBy("window_start").select("market_breadth_pct").collect()]
    small, large = signals(rising(2.0)), signals(rising(2e9))
    assert small == large
    assert small[0][30][1] == "uptrend" and small[1][30] == 1.0


def test_close_of_a_candle_within_a_minute_is_carried(spark):
    start = T0 + dt.timedelta(minutes=1, seconds=30)
    within = ("AAA", start, start + dt.timedelta(minutes=1), 7.0, 7.0, 7.0, 7.0, 5.0, 2)
    rows = [_candle("AAA", 0, 1.0), within, _candle("AAA", 3, 3.0)]
    got = M.continuous_candles(M.minute_frame(spark.createDataFrame(rows, LOG_SCHEMA))).orderBy("window_start").collect()
    assert [(r.close_price, r.is_gap_filled, r.trade_volume) for r in got] == [
        (1.0, False, 1.0), (1.0, True, 0.0), (7.0, True, 0.0), (3.0, False, 1.0), (3.0, True, 0.0)]


def test_minutes_of_a_day_stay_in_few_tasks(spark):
    """So that a table by date can be written without moving its minutes again."""
    latest = spark.createDataFrame([_candle(s, m, 1.0) for s in "ABCDEFGH" for m in (0, 4000)], LOG_SCHEMA)
    bounds = latest.groupBy("symbol").agg(F.min("window_start").alias("first_seen"))
    end = latest.agg(F.unix_micros(F.max("window_end"))).first()[0]
    assert M.spread_for(bounds, end, 4) == 4 and M.spread_for(bounds, end, 1) == 1
    frame = M.minute_frame(latest, F.timestamp_micros(F.lit(end)), bounds, partitions=4, spread=1)
    placed = frame.select("trade_date", F.spark_partition_id().alias("at"))
    tasks = placed.groupBy("trade_date").agg(F.countDistinct("at").alias("n"), F.count("*").alias("rows")).collect()
    assert [r.n for r in tasks] == [1, 1, 1] and sum(r.rows for r in tasks) == 8 * 4002
