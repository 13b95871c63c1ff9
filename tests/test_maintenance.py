import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.operators import minutes as M
from tickwise.plans import candle_jobs as J
from tickwise.plans import maintenance_jobs as MJ
from tickwise.session import scratch_path
from tickwise.sources import sinks

SCHEMA = ("symbol string, window_start timestamp, window_end timestamp, open double, high double, low double, "
          "close double, volume double, num_trades long")


def _latest(spark, minutes):
    t0 = dt.datetime(2024, 2, 1, 23, 50)
    rows = [("S", t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(minutes=m + 1), p, p, p, p, 1.0, 1)
            for m, p in minutes]
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    path = scratch_path(spark, f"upsert-test-{uuid.uuid4().hex[:6]}")
    old = M.continuous_candles(M.minute_frame(_latest(spark, [(0, 1.0), (5, 2.0)])))
    old.write.partitionBy("trade_date").parquet(path)
    new = M.continuous_candles(M.minute_frame(_latest(spark, [(0, 1.0), (5, 2.0), (12, 3.0)])))
    high = spark.read.parquet(path).select(F.max("window_start")).scalar()
    # The delta is data: written once, so applying it again reads the same rows
    # even though the target it was sliced against has been rewritten.
    delta = materialize(spark, MJ.incremental_slice(new, high, column="window_start"), "delta")
    once = MJ.upsert_by_key(spark, path, delta, "candle_id").select(*M.CONTINUOUS_COLUMNS)
    first = sorted(tuple(r) for r in once.collect())
    twice = MJ.upsert_by_key(spark, path, delta, "candle_id").select(*M.CONTINUOUS_COLUMNS)
    assert sorted(tuple(r) for r in twice.collect()) == first
    assert sorted(tuple(r) for r in new.collect()) == first
    assert twice.select("candle_id").distinct().count() == twice.count()


def test_export_writes_the_day_and_keeps_earlier_output_when_empty(spark):
    root = scratch_path(spark, f"export-test-{uuid.uuid4().hex[:6]}")
    df = spark.createDataFrame([("a", dt.datetime(2026, 6, 14)), ("b", dt.datetime(2026, 6, 13))],
                               "symbol string, trade_date timestamp")
    plain = spark.createDataFrame([("x",)], "code string")
    written = sinks.export_snapshot({"t": df, "d": plain}, root, "2026-06-14")
    assert written == {"t": 1, "d": 1}
    again = sinks.export_snapshot({"t": df}, root, "2026-06-12")
    assert again == {"t": 0}
    back = spark.read.csv(f"{root}/dt=2026-06-14/gold/t").collect()
    assert [r[0] for r in back] == ["a"]


@pytest.mark.parametrize("day", ["2026-06-14", "2026-06-09", "2020-01-01"])
def test_gold_of_a_day_equals_the_full_tables(spark, data_root, day):
    root = f"{data_root}/sf0.001"
    found = MJ.gold_of_day(spark, root, day)
    full = {"technical_analysis": J.analysis_frame, "market_breadth": J.breadth_frame, "periodic_performance": J.performance_frame}
    for name, build in full.items():
        want = build(spark, root).where(F.to_date("trade_date") == F.to_date(F.lit(day)))
        rows, others = ([tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                         for r in df.select(*sorted(df.columns)).collect()] for df in (found[name], want))
        assert sorted(rows, key=repr) == sorted(others, key=repr)
        assert bool(rows) == (day > "2020-01-01")


def test_upsert_writes_a_delta_that_is_laid_out_by_date_from_where_it_is(spark):
    path = scratch_path(spark, f"upsert-test-{uuid.uuid4().hex[:6]}")
    M.continuous_candles(M.minute_frame(_latest(spark, [(0, 1.0), (5, 2.0)]))).write.partitionBy("trade_date").parquet(path)
    new = M.continuous_candles(M.minute_frame(_latest(spark, [(0, 1.0), (5, 2.0), (12, 3.0)])))
    got = MJ.upsert_by_key(spark, path, new.where("minute(window_start) >= 55 OR hour(window_start) = 0"), "candle_id", laid_out=True)
    assert sorted(map(tuple, got.select(*new.columns).collect())) == sorted(map(tuple, new.collect()))
