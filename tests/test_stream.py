"""Streaming jobs over small topics, made up for the tests, with hand-worked candles."""

import datetime as dt
import json
import uuid

import pyarrow as pa
from pyspark.sql import functions as F
from tickwise.sources import wire
from tickwise.streaming import bursts as BU

T0 = dt.datetime(2024, 1, 1)
# One symbol, one day of arrival each: (day, [(seconds after T0, price)]). The last day's first trade is too late.
BATCHES = [(0, [(10, 1.0)]), (1, [(150, 2.0)]), (2, [(151, 3.0)]), (3, [(20, 4.0), (65, 5.0)])]


def _wire_rows(offset_base, trades, day):
    ms = [int((T0 + dt.timedelta(seconds=s)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for s, _ in trades]
    values = wire.encode_values(pa.array(["BTCUSDT"] * len(trades)), pa.array([p for _, p in trades]),
                                pa.array([1.0] * len(trades)), pa.array(ms, pa.int64()), pa.array(ms, pa.int64()))
    return [(b"BTCUSDT", v, "market.trades", 0, offset_base + i, T0 + dt.timedelta(days=day)) for i, v in enumerate(values.to_pylist())]


def test_bursts_at_the_ends_of_time(spark):
    """Trades at the first and last milliseconds that a time stamp can hold, made up for the test."""
    last = 9_223_372_036_854_775
    times = [last, last - 60_000, last - 60_001 - 60_000, -last, 60_000 - last]
    trades = spark.createDataFrame([("BTCUSDT", 1.0, 1.0, t) for t in times], "symbol string, price double, quantity double, event_time_ms long")
    found = BU.bursts(BU.slices_of(trades.withColumn("event_time", F.timestamp_millis("event_time_ms")), 60))
    ends = found.select(F.unix_millis("burst_start"), F.unix_millis("burst_end"), "num_trades").collect()
    assert sorted(map(tuple, ends)) == [(-last, 60_000 - last, 2), (last - 60_000, last, 2)]
