"""Comparison of the candle log with rebuilt candles, and of returns, on hand-worked rows."""

import datetime as dt
import math

import pytest

from tickwise.operators import candles as C
from tickwise.plans.models import backfill_rows, decoded_trades

T0 = dt.datetime(2024, 1, 1)
CANDLE = ("symbol string, window_start timestamp, window_end timestamp, open double, high double, low double, close double, "
          "volume double, num_trades long")
NAN, INF = float("nan"), float("inf")


def _candles(spark, rows):
    return spark.createDataFrame([(s, T0 + dt.timedelta(minutes=m), None, 1.0, 1.0, 1.0, close, volume, n)
                                  for s, m, close, volume, n in rows], CANDLE)


def test_only_disagreeing_minutes_are_listed(spark):
    rebuilt = _candles(spark, [("A", 0, 1.0, 3.0, 1), ("A", 1, NAN, 0.0, 1), ("A", 2, 1.0, 3.0, 1), ("A", 3, 2.0, 3.0, 1),
                               ("A", 4, 1.0, INF, 1), ("a", 5, 1.0, 3.0, 1), ("A", 6, None, NAN, 1), ("A", 7, 1.0, 1.0, 2)])
    logged = _candles(spark, [("A", 0, 1.0, 3.0 + 1e-12, 1), ("A", 1, NAN, 0.0, 1), ("A", 2, 1.0, 3.1, 1), ("A", 3, None, 3.0, 1),
                              ("A", 4, 1.0, 5.0, 1), ("A", 5, 1.0, 3.0, 1), ("A", 6, None, NAN, 1), ("A", 7, 1.0, 1.0, 3),
                              (None, 8, 1.0, 1.0, 1)])
    found = C.differing_candles(rebuilt, logged).collect()
    got = {(r.symbol, r.window_start.minute): r.status for r in found}
    assert got == {("A", 2): "different", ("A", 3): "different", ("A", 4): "different", ("A", 7): "different",
                   ("a", 5): "missing_in_log", ("A", 5): "missing_in_trades", (None, 8): "missing_in_trades"}
    third = next(r for r in found if r.window_start.minute == 3)
    assert (third.rebuilt_close, third.logged_close, third.rebuilt_trades, third.logged_trades) == (2.0, None, 1, 1)


def test_a_backfilled_log_agrees_with_its_topic(spark, data_root):
    trades = decoded_trades(spark, f"{data_root}/sf0.001")
    log = backfill_rows(trades)
    assert log.count() > 0
    assert C.differing_candles(C.ohlcv(trades), C.latest_revision(log)).isEmpty()


def test_of_tied_revisions_the_most_complete_stays(spark):
    rows = [(0, "A", T0, T0, None, None, 1.0, 9.0, 1.0, 1, T0), (0, "A", T0, T0, 1.0, 1.0, 1.0, None, 1.0, 1, T0)]
    log = spark.createDataFrame(rows, "batch_id long, symbol string, window_start timestamp, window_end timestamp, open double, "
                                "high double, low double, close double, volume double, num_trades long, updated_at timestamp")
    assert [(r.open, r.close) for r in C.latest_revision(log).collect()] == [(1.0, None)]
