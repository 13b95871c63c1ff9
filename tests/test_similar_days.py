"""Similar trading days against the correlation of all curves."""

import datetime as dt

import numpy as np
import pytest

from tickwise.operators import similar_days


@pytest.mark.parametrize("block_curves", [2_000, 20])
def test_matches_are_the_most_correlated_earlier_days(spark, monkeypatch, block_curves):
    monkeypatch.setattr(similar_days, "BLOCK_CURVES", block_curves)
    rng, rows, known = np.random.default_rng(4), [], {}
    for symbol in ("AAA", "BBB", "CCC"):
        for day in range(20):
            prices = 100 + np.cumsum(rng.normal(0, 0.1, 1440))
            known[symbol, day] = prices
            rows += [(symbol, day, day * 1440 + m, float(p)) for m, p in enumerate(prices)]
    rows += [("FLAT", 3, 3 * 1440 + m, 1.0) for m in range(1440)]
    rows += [("GAP", 3, 3 * 1440 + m, float("nan") if m == 7 else float(m + 1)) for m in range(1440)]
    minutes = spark.createDataFrame(rows, "symbol string, part_day int, mm long, close_price double")
    got = {}
    for r in similar_days.similar_days(spark, minutes, 3).collect():
        day, match_day = ((t - dt.datetime(1970, 1, 1)).days for t in (r.trade_date, r.match_date))
        assert match_day < day
        assert r.similarity == pytest.approx(np.corrcoef(known[r.symbol, day], known[r.match_symbol, match_day])[0, 1], abs=1e-9)
        got.setdefault((r.symbol, day), {})[r.match_rank] = r.similarity
    good = total = 0
    for (symbol, day), prices in known.items():
        true = sorted((np.corrcoef(prices, p)[0, 1] for (_, d), p in known.items() if d < day), reverse=True)[:3]
        found = got.get((symbol, day), {})
        assert sorted(found) == list(range(1, len(true) + 1))
        good += sum(s >= true[-1] - 1e-9 for s in found.values())
        total += len(true)
    assert set(got) <= set(known) and good / total >= 0.9
