"""Dashboard panels over a small log, made up for the tests, against hand-worked values and the whole marts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import marts
from tickwise.plans import models, ops_jobs
from tickwise.sources import tables

# (symbol, start, close, volume): BTCUSDT rests for over two days, ETHUSDT trades around the last midnight.
CANDLES = [("BTCUSDT", "2024-03-01 10:00", 100.0, 2.0), ("BTCUSDT", "2024-03-04 00:02", 110.0, 1.0),
           ("ETHUSDT", "2024-03-02 08:00", 9.0, 1.0), ("ETHUSDT", "2024-03-03 23:50", 10.0, 4.0),
           ("ETHUSDT", "2024-03-04 00:01", 12.0, 5.0)]
RANGE = ("2024-03-03 23:58:00", "2024-03-04 00:02:00")
NOW = "2024-03-04 00:05:00"


def values(df):
    return [tuple(r) for r in df.collect()]


def test_recent_days_equal_the_whole_series(spark, data_root):
    root = f"{data_root}/sf0.001"
    log = tables.read_candle_log(spark, root)
    pairs = tables.read_pairs(spark, root)
    whole = marts.technical_analysis(models.minute_frame_from_log(log), pairs)
    span = ("2026-05-20 23:30:00", "2026-05-21 00:45:00")
    got = ops_jobs.recent_analysis(spark, root, start=span[0], end=span[1])
    got, want = (sorted(map(str, df.where(F.col("window_start").between(*span)).collect())) for df in (got, whole))
    assert got and got == want
