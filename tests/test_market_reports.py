"""Gap, sentiment and signal reports on hand-worked logs."""

import datetime as dt

import pytest

from tickwise.plans import market_jobs
from tickwise.session import scratch_path

T0 = dt.datetime(2024, 1, 1, 23, 55)
LOG = ("batch_id long, symbol string, window_start timestamp, window_end timestamp, open double, high double, low double, "
       "close double, volume double, num_trades long, updated_at timestamp")


def _tables(spark, candles):
    root = scratch_path(spark, "reports")
    rows = []
    for symbol, minute, close in candles:
        start = T0 + dt.timedelta(minutes=minute)
        end = start + dt.timedelta(minutes=1)
        rows.append((0, symbol, start, end, close, close, close, close, 2.0, 1, end))
    spark.createDataFrame(rows, LOG).write.parquet(f"{root}/busy_candle_log.parquet")
    pairs = "symbol_code string, base_asset_name string, quote_asset string, exchange string, sector string"
    spark.createDataFrame([], pairs).write.parquet(f"{root}/trading_pairs.parquet")
    return root


def test_gap_runs_on_across_midnight(spark):
    root = _tables(spark, [("AAA", 0, 1.0), ("AAA", 8, 1.0), ("BBB", 0, 1.0), ("BBB", 4, 1.0), ("BBB", 9, 1.0)])
    got = {(r.symbol, (r.gap_start - T0).seconds // 60): r for r in market_jobs.candle_gap_report(spark, root).collect()}
    assert {k: (r.missing_minutes, r.silent_minutes) for k, r in got.items()} == {
        ("AAA", 1): (7, 6), ("AAA", 9): (1, 0), ("BBB", 1): (3, 3), ("BBB", 5): (4, 3)}
    assert got["AAA", 1].gap_end == T0 + dt.timedelta(minutes=8)


def test_outcomes_follow_the_price(spark):
    root = _tables(spark, [("AAA", m, 100.0 + m) for m in range(20)])
    rows = market_jobs.signal_outcomes(spark, root).collect()
    totals = {}
    for r in rows:
        totals[r.signal, r.horizon_minutes] = totals.get((r.signal, r.horizon_minutes), 0) + r.occurrences
        assert r.up_share == 1.0 and r.symbols == 1
    assert totals == {(s, h): n for s in market_jobs.SIGNALS for h, n in ((5, 15), (15, 5))}
    rsi = next(r for r in rows if r.signal == "signal_rsi" and r.horizon_minutes == 15)
    assert rsi.mean_return == pytest.approx(sum(15 / (100 + m) for m in range(5)) / 5)


def test_shares_of_a_day_add_up(spark):
    root = _tables(spark, [("AAA", m, 100.0 + m) for m in range(10)])
    days = market_jobs.daily_market_summary(spark, root).orderBy("trade_date").collect()
    assert [d.market_minutes for d in days] == [5, 6]
    for d in days:
        assert d.active_pairs == 1
        assert sum(d[c] for c in d.asDict() if c.endswith("_share")) == pytest.approx(1.0)
