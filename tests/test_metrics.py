import datetime as dt

from tickwise.operators import alerts as AL
from tickwise.sources.tables import with_series

T0 = dt.datetime(2026, 6, 14, 10, 0)
SCHEMA = "ts timestamp, metric string, labels array<struct<name:string,value:string>>, value double"


def _samples(spark, rows):
    return with_series(spark.createDataFrame(rows, SCHEMA))


def _at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_latency_alert_timeline(spark):
    run = [("run_id", "r1")]
    rows = [(_at(k), "spark_streaming_latency", run, 12000.0) for k in range(1, 5)]
    rows.append((_at(5), "spark_streaming_latency", run, 500.0))
    states = [(r.t.minute, r.state, r.notify) for r in AL.latency_alert(_samples(spark, rows)).orderBy("t").collect()]
    assert states == [(1, "pending", False), (2, "pending", False), (3, "firing", True), (4, "firing", False),
                      (5, "resolved", True)]


def test_no_input_samples_fire_job_stopped_on_sixth_tick(spark):
    heap = [("area", "heap"), ("instance", "d"), ("job", "spark-driver")]
    rows = [(_at(k), "jvm_memory_bytes_used", heap, 10.0) for k in range(6)]
    samples = _samples(spark, rows)
    stopped = [r.state for r in AL.job_stopped_alert(samples).orderBy("t").collect()]
    assert stopped == ["pending"] * 5 + ["firing"]
    assert {r.state for r in AL.latency_alert(samples).collect()} == {"normal"}
    assert {r.state for r in AL.heap_alert(samples).collect()} == {"normal"}


def test_repeat_notification_every_four_hours(spark):
    run = [("run_id", "r1")]
    rows = [(_at(k), "spark_streaming_latency", run, 20000.0) for k in range(0, 4 * 60 + 10, 4)]
    out = AL.latency_alert(_samples(spark, rows)).where("notify").orderBy("t").collect()
    assert [(r.t - T0) for r in out] == [dt.timedelta(minutes=2), dt.timedelta(minutes=242)]


def test_heap_alert_fires_after_five_minutes(spark):
    heap, other = ([("area", a), ("instance", "d"), ("job", "spark-driver")] for a in ("heap", "nonheap"))
    rows = [(_at(k), "jvm_memory_bytes_used", heap, 90.0 if k < 7 else 80.0) for k in range(9)]
    rows += [(_at(k), "jvm_memory_bytes_max", labels, v) for k in range(9) for labels, v in ((heap, 100.0), (other, -1.0))]
    states = [(r.value, r.state) for r in AL.heap_alert(_samples(spark, rows)).orderBy("t").collect()]
    assert states == [(90.0, "pending")] * 5 + [(90.0, "firing")] * 2 + [(80.0, "resolved"), (80.0, "normal")]
