"""Volume bars, exponential averages, latency percentiles and alert coverage against plain versions."""

import datetime as dt
import math
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tickwise.operators import averages, bars, coverage, latency, reversals

T0 = dt.datetime(2024, 1, 1, 22)
T0_MS = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
TRADES = ("symbol string, price double, quantity double, event_time timestamp, event_time_ms long, kafka_partition int, "
          "kafka_offset long, broker_time timestamp")


def trades_of(rng, n):
    """Trades made up for the tests over four hours around midnight, some with odd prices and quantities."""
    rows = []
    for i in range(n):
        ms = rng.randrange(4 * 3600) * 1000
        price = rng.choice([1.5, 2.0, 2.5, 3.25, math.nan, 0.0, -1.0, math.inf] if i % 9 == 0 else [1.5, 2.0, 2.5])
        quantity = rng.choice([math.nan, 0.0, 1e-9, math.inf] if i % 11 == 0 else [0.1, 0.2, 0.30000001, 7.0])
        at = T0 + dt.timedelta(milliseconds=ms)
        rows.append((rng.choice("AAB"), price, quantity, at, T0_MS + ms, i % 3, i, at + dt.timedelta(microseconds=rng.randrange(-50, 9_000_000))))
    return rows


def plain_bars(rows, size_of):
    kept = defaultdict(list)
    for symbol, price, quantity, at, ms, part, offset, _ in rows:
        if 0 < price < math.inf and quantity < math.inf and round(Decimal(str(quantity)), 8) > 0:
            kept[symbol].append((ms, part, offset, at, price, round(Decimal(str(quantity)), 8)))
    found = {}
    for symbol, trades in kept.items():
        size = size_of(symbol, sum(t[-1] for t in trades))
        traded = Decimal(0)
        for *_, at, price, quantity in sorted(trades):
            bar = found.setdefault((symbol, int(traded // size)), [])
            bar.append((at, price, quantity))
            traded += quantity
    return {k: (b[0][0], b[-1][0], b[0][1], max(p for _, p, _ in b), min(p for _, p, _ in b), b[-1][1],
                float(sum(q for *_, q in b)), len(b)) for k, b in found.items()}


def test_volume_bars_equal_a_running_sum(spark):
    rows = trades_of(random.Random(1), 3000)
    trades = spark.createDataFrame(rows, TRADES)
    sizes = spark.createDataFrame([("B", 2.5)], "symbol string, bar_quantity double")
    for given, size_of in ((None, lambda s, total: total / 100), (sizes, lambda s, total: Decimal("2.5") if s == "B" else total / 100)):
        got = {(r.symbol, r.bar_number): tuple(r)[2:] for r in bars.volume_bars(spark, trades, given).collect()}
        assert got == plain_bars(rows, size_of)
    assert bars.volume_bars(spark, trades.limit(0)).count() == 0


def plain_indicators(closes):
    out, state, last = [], None, None
    for close in closes:
        price = close if close is not None and math.isfinite(close) else last
        if price is None:
            out.append((None,) * 6)
            continue
        if state is None:
            state, last = [price, price, 0.0, 0.0, 0.0], price
        else:
            state[0] += 2 / 13 * (price - state[0])
            state[1] += 2 / 27 * (price - state[1])
            state[2] += 0.2 * (state[0] - state[1] - state[2])
            state[3] += (max(price - last, 0) - state[3]) / 14
            state[4] += (max(last - price, 0) - state[4]) / 14
            last = price
        macd = state[0] - state[1]
        rsi = 100 - 100 / (1 + state[3] / state[4]) if state[4] else 100.0
        out.append((state[0], state[1], macd, state[2], macd - state[2], rsi))
    return out


def test_exponential_indicators_equal_one_pass(spark):
    rng = random.Random(2)
    series = {}
    for symbol, odd in (("A", 0.0), ("B", 0.2)):
        price, closes = 100.0, [None, math.nan] if odd else []
        for _ in range(400):
            price *= 1 + rng.uniform(-0.01, 0.01)
            closes.append(rng.choice([None, math.nan, math.inf]) if rng.random() < odd else price)
        series[symbol] = closes
    # Days of 37 minutes, so that what one day hands to the next matters.
    rows = [(s, m // 37, m, c) for s, closes in series.items() for m, c in enumerate(closes)]
    got = defaultdict(list)
    frame = spark.createDataFrame(rows, "symbol string, part_day long, mm long, close_price double")
    for r in averages.exponential_indicators(spark, frame).orderBy("symbol", "window_start").collect():
        got[r.symbol].append(tuple(r)[2:])
    for symbol, closes in series.items():
        for mine, want in zip(got[symbol], plain_indicators(closes), strict=True):
            assert mine == (pytest.approx(want, abs=1e-9) if want[0] is not None else want)


def test_latency_percentiles_are_close_in_rank(spark):
    rows = trades_of(random.Random(3), 20_000)
    held = defaultdict(list)
    for symbol, *_, ms, _, _, broker in rows:
        late = ((broker - T0) // dt.timedelta(microseconds=1)) / 1000 - (ms - T0_MS)
        for period, start in (("hour", broker.replace(minute=0, second=0, microsecond=0)),
                              ("day", broker.replace(hour=0, minute=0, second=0, microsecond=0)), ("month", dt.datetime(2024, 1, 1))):
            held[symbol, period, start].append(late)
    got = latency.latency_percentiles(spark, spark.createDataFrame(rows, TRADES)).collect()
    assert len(got) == len(held)
    for r in got:
        values = sorted(held[r.symbol, r.period, r.period_start])
        n = len(values)
        assert r.trades == n and r.max_ms == pytest.approx(values[-1], abs=1e-3)
        for p, value in ((50, r.p50_ms), (95, r.p95_ms), (99, r.p99_ms)):
            places = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-3]
            assert min(abs(i - n * p / 100) for i in places) <= 1 + n / 200


def test_alert_coverage_counts_each_minute_once(spark):
    start = dt.datetime(2024, 1, 1, 9, 50)
    at = lambda m: start + dt.timedelta(minutes=m)
    firing = {"job_stopped": {12, 13}, "batch_latency": {13, 14, 29}, "heap_usage": set()}
    states = spark.createDataFrame([(rule, at(m), "firing" if m in on else "pending") for rule, on in firing.items() for m in range(30)],
                                   "rule string, t timestamp, state string")
    gaps = [("A", at(-500), at(13)), ("A", at(13), at(900)), ("B", at(0), at(10)), ("B", at(-9), at(0)), ("B", at(30), at(40)), ("C", at(200), at(300))]
    got = {(r.symbol, r.gap_start): tuple(r)[3:] for r in
           coverage.alert_coverage(spark, spark.createDataFrame(gaps, "symbol string, gap_start timestamp, gap_end timestamp"), states).collect()}
    assert got == {("A", at(-500)): (13, 1, 0, 0, 1, at(12)), ("A", at(13)): (17, 1, 3, 0, 3, at(13)), ("B", at(0)): (10, 0, 0, 0, 0, None)}


def plain_reversals(closes, least):
    """Turns by a pattern over one letter for each minute."""
    kinds = "-" + "".join("-" if None in (a, b) or math.isnan(a) or math.isnan(b) else "f" if b < a else "r" if b > a else "."
                          for a, b in zip(closes, closes[1:]))
    found = re.finditer(rf"(?<!f)(f{{{least},}})(\.*)(r{{{least},}})", kinds)
    return [(m.start(), m.end(), *map(len, m.groups()), closes[m.start() - 1], closes[m.end(1) - 1], closes[m.end() - 1]) for m in found]


def test_reversals_equal_a_pattern_over_the_whole_series(spark):
    rng = random.Random(5)
    series = {}
    for symbol in "AB":
        price, closes, step = 50, [None, None], 0
        for _ in range(900):
            step = step if rng.random() < 0.7 else rng.choice([-1, 0, 1])
            price += step
            closes.append(math.nan if rng.random() < 0.01 else float(price))
        series[symbol] = closes
    # Days of 11 minutes, so that turns run over one or more of their ends.
    rows = [(s, m // 11, m, c, closes[m - 1] if m else None) for s, closes in series.items() for m, c in enumerate(closes)]
    frame = spark.createDataFrame(rows, "symbol string, part_day long, mm long, close_price double, prev_price double")
    minute = lambda t: (t - dt.datetime(1970, 1, 1)) // dt.timedelta(minutes=1)
    for least in (3, 2):
        got = defaultdict(list)
        for r in reversals.price_reversals(spark, frame, least).orderBy("symbol", "start_time").collect():
            got[r.symbol].append((minute(r.start_time), minute(r.end_time), *tuple(r)[3:]))
        assert got == {s: plain_reversals(closes, least) for s, closes in series.items()}
