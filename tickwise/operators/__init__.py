"""DataFrame-to-DataFrame operators: candles, minute series, daily rollups, marts, checks, metrics."""
