"""Backtests, lead-lag profiles and log compaction against plain loops."""

import datetime as dt
import random

import numpy as np
import pytest

from tickwise.operators import backtest, candles, lead_lag

T0 = dt.datetime(2024, 1, 1, 22, 0)


def test_backtest_equals_a_walk_through_the_minutes(spark):
    draw, rows = random.Random(1), []
    for symbol in ("AAA", "BBB"):
        for m in range(0, 4000, 7):
            at = T0 + dt.timedelta(minutes=m)
            price = draw.choice([draw.uniform(1, 2)] * 12 + [0.0, float("nan"), None, float("inf")])
            rows.append((symbol, dt.datetime(at.year, at.month, at.day), at, price, draw.random() < 0.2,
                         *(draw.choice([*sides, "neutral", None]) for sides in backtest.BUY_SELL.values())))
    # One minute only: nothing is bought.
    rows.append(("ONE", dt.datetime(2024, 1, 1), T0, 5.0, False, "oversold", "uptrend", "strong_buy"))
    schema = ("symbol string, trade_date timestamp, window_start timestamp, close_price double, is_gap_filled boolean, "
              + ", ".join(f"{s} string" for s in backtest.BUY_SELL))
    got = {(r.signal, r.symbol): r for r in backtest.signal_backtest(spark.createDataFrame(rows, schema), 0.01).collect()}
    assert len(got) == 9
    for (signal, symbol), r in got.items():
        place = 5 + list(backtest.BUY_SELL).index(signal)
        buy, sell = backtest.BUY_SELL[signal]
        walk = [(w[3], w[place]) for w in rows if w[0] == symbol and not w[4] and w[3] and 0 < w[3] < float("inf")]
        money, held, trips = 1.0, 0.0, 0
        for i, (price, value) in enumerate(walk):
            last = i == len(walk) - 1
            if not held and value == buy and not last:
                money, held, trips = 0.0, money * 0.99 / price, trips + 1
            elif held and (value == sell or last):
                money, held = held * price * 0.99, 0.0
        assert (r.round_trips, r.final_money) == (trips, pytest.approx(money))
        assert r.holding_money == pytest.approx(walk[-1][0] / walk[0][0] * 0.99 ** 2)


def test_profile_equals_correlation_of_matched_minutes(spark):
    rng = np.random.default_rng(2)
    start, n, lag = 3 * 1440 - 700, 1500, 5
    lead = rng.normal(0, 0.01, n + 3)
    changes = {"AAA": lead[3:], "BBB": lead[:n] + rng.normal(0, 0.002, n), "CCC": rng.normal(0, 0.01, n), "FLAT": np.zeros(n)}
    rows, known = [], {}
    for symbol, series in changes.items():
        for i, change in enumerate(series):
            if rng.random() < 0.9:
                rows.append((symbol, start + i, float(1 + change), 1.0))
                known[symbol, i] = 1 + change - 1
    rows += [("AAA", start + n, float("nan"), 1.0), ("BBB", start + n, 1.0, 0.0), ("CCC", start + n, 1.0, None)]
    minutes = spark.createDataFrame(rows, "symbol string, mm long, close_price double, prev_price double")
    got = lead_lag.lead_lag_profile(minutes, lag).collect()
    assert len(got) == 6 * (2 * lag + 1)
    for r in got:
        pairs = [(known[r.symbol_a, i], known[r.symbol_b, i + r.lag_minutes]) for i in range(n)
                 if (r.symbol_a, i) in known and (r.symbol_b, i + r.lag_minutes) in known]
        assert r.shared_minutes == len(pairs)
        if r.symbol_b == "FLAT":
            assert r.correlation is None and not r.is_strongest
        else:
            assert r.correlation == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], abs=1e-9)
    strongest = {(r.symbol_a, r.symbol_b): r.lag_minutes for r in got if r.is_strongest}
    assert strongest["AAA", "BBB"] == 3 and len(strongest) == 3


def test_compaction_keeps_newest_candles_and_recent_rows(spark):
    def row(batch, minute, written, close):
        start = T0 + dt.timedelta(minutes=minute)
        return (batch, "AAA", start, start + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, close, 1.0, 1, T0 + dt.timedelta(hours=written))
    settled = [row(0, 0, 0, 1.0), row(1, 0, 0, 2.0), row(1, 0, 0, None), row(0, 0, -1, 3.0)]
    recent = [row(0, 1, 0, 1.0), row(5, 1, 2, 2.0), row(5, 1, 2, 2.0), row(9, 2, 26, 1.0)]
    log = spark.createDataFrame(settled + recent, "batch_id long, symbol string, window_start timestamp, window_end timestamp, "
                                "open double, high double, low double, close double, volume double, num_trades long, updated_at timestamp")
    once = candles.without_superseded(log)
    assert sorted(map(str, once.collect())) == sorted(map(str, log.where("close = 2.0 OR window_start > '2024-01-01 22:00:00'").collect()))
    assert candles.without_superseded(once).count() == once.count() == 5
    assert candles.latest_candles(log).exceptAll(candles.latest_candles(once)).isEmpty()
