"""Candle aggregation and candle-log staging.

``ohlcv`` turns trades into windowed OHLCV candles; the remaining functions
read the append-only candle log, in which a candle appears once per micro-batch
that touched it (plus replays), and pick revisions out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.keys import timestamp_key

CANDLE_COLUMNS = ("symbol", "window_start", "window_end", "open", "high", "low", "close", "volume", "num_trades")
# Last-resort ordering among revisions with equal write time and batch id.
TIE_BREAK_COLUMNS = ("close", "open", "high", "low", "num_trades", "volume", "window_end")
NEWEST_FIRST_SQL = ("updated_at DESC, batch_id DESC, (close IS NULL)::INT + (open IS NULL)::INT + (high IS NULL)::INT "
                    "+ (low IS NULL)::INT + (num_trades IS NULL)::INT + (volume IS NULL)::INT "
                    "+ (window_end IS NULL)::INT, close DESC NULLS LAST, open DESC NULLS LAST, "
                    "high DESC NULLS LAST, low DESC NULLS LAST, num_trades DESC NULLS LAST, "
                    "volume DESC NULLS LAST, window_end DESC NULLS LAST")

# Bit layout of the packed trade-order key (see ``trade_order``).
_OFFSET_BITS = 64
_PARTITION_BITS = 32
_REL_MS_LIMIT = 1 << 30  # windows up to ~12.4 days keep the packed key exact


def _dec(text: str) -> Column:
    return F.expr(f"CAST('{text}' AS DECIMAL(38,0))")


def trade_order(rel_ms: Column, partition: Column, offset: Column) -> Column:
    """Pack (milliseconds into the window, partition, offset) into one DECIMAL(38,0).

    Ordering trades by the packed number equals ordering by the tuple, and a
    numeric key keeps ``min_by``/``max_by`` in hash aggregation (a struct key
    would force a sort-based aggregate). Partition and offset are shifted to be
    non-negative: 30 + 32 + 64 = 126 bits fit in 38 decimal digits.
    """
    d = T.DecimalType(38, 0)
    shifted_partition = partition.cast(d) + _dec(str(1 << 31))
    shifted_offset = offset.cast(d) + _dec(str(1 << 63))
    return (rel_ms.cast(d) * _dec(str(1 << (_OFFSET_BITS + _PARTITION_BITS)))
            + shifted_partition * _dec(str(1 << _OFFSET_BITS)) + shifted_offset)


def _interval_ms(interval: str) -> int:
    amount, unit = interval.split()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(amount) * scale[unit.rstrip("s")]


def ohlcv(trades: DataFrame, interval: str = "1 minute",
          order: tuple[str, str, str] | None = ("event_time_ms", "kafka_partition", "kafka_offset"),
          time_column: str = "event_time") -> DataFrame:
    """OHLCV candles per symbol and tumbling event-time window.

    Open and close are the prices of the first and last trade by ``order``
    (epoch ms, partition, offset), so trades in the same millisecond resolve
    deterministically; ``order=None`` orders by event time alone. High and low
    treat NaN as above every number. Works on batch and streaming frames.
    """
    window = F.window(time_column, interval)
    staged = trades.withColumn("_w", window)
    if order is not None:
        ms, part, off = order
        rel = F.col(ms) - F.unix_millis(F.col("_w.start"))
        if _interval_ms(interval) <= _REL_MS_LIMIT:
            key = trade_order(rel, F.col(part), F.col(off))
        else:
            key = F.struct(F.col(ms), F.col(part), F.col(off))
    else:
        key = F.col(time_column)
    staged = staged.withColumn("_k", key)
    aggs = [
        F.min_by("price", "_k").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_k").alias("close"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("num_trades"),
    ]
    candles = staged.groupBy("_w", "symbol").agg(*aggs)
    return candles.select("symbol", F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), "open", "high", "low", "close", "volume",
                          "num_trades")


def most_complete_first() -> list[Column]:
    """The order of copies of one revision: fewest nulls first, then by value."""
    nulls = sum((F.col(c).isNull().cast("int") for c in TIE_BREAK_COLUMNS), F.lit(0))
    return [nulls, *(F.desc_nulls_last(c) for c in TIE_BREAK_COLUMNS)]


def latest_revision(log: DataFrame) -> DataFrame:
    """Newest revision of each candle: greatest ``updated_at``, then greatest ``batch_id``.

    Rows still tied should be repeats; when copies differ (a copy with a field
    missing), the most complete one wins, so the choice is deterministic.
    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so only one row per key and map task crosses the network.
    """
    w = Window.partitionBy("symbol", "window_start").orderBy(
        F.desc("updated_at"), F.desc("batch_id"), *most_complete_first())
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def without_superseded(log: DataFrame, keep: str = "1 day") -> DataFrame:
    """The log with only the newest revision of each settled candle, as ``latest_revision`` picks it.

    A candle is settled if its last write is more than ``keep`` before the last
    write of the whole log. Others keep every row, repeats included.
    """
    candle = Window.partitionBy("symbol", "window_start")
    newest = candle.orderBy(F.desc("updated_at"), F.desc("batch_id"), *most_complete_first())
    settled_before = log.select(F.max("updated_at") - F.expr(f"INTERVAL {keep}")).scalar()
    ranked = log.withColumn("_rn", F.row_number().over(newest)).withColumn("_last", F.first("updated_at").over(newest))
    return ranked.where((F.col("_rn") == 1) | (F.col("_last") >= settled_before)).drop("_rn", "_last")


def differing_candles(rebuilt: DataFrame, logged: DataFrame) -> DataFrame:
    """Minutes in which candles rebuilt from trades and the logged ones disagree.

    Each side has one candle per symbol and minute. Null equals only null and
    NaN only NaN; volumes may differ by a billionth, since their sums depend on
    the order of the trades.
    """
    t, g = (side.select(*CANDLE_COLUMNS, F.lit(True).alias("there")).alias(name)
            for side, name in ((rebuilt, "t"), (logged, "g")))
    both = t.join(g, F.col("t.symbol").eqNullSafe(F.col("g.symbol"))
                  & F.col("t.window_start").eqNullSafe(F.col("g.window_start")), "full")
    larger = F.greatest(F.abs("t.volume"), F.abs("g.volume"))
    near = F.try_divide(F.abs(F.col("t.volume") - F.col("g.volume")), larger) <= 1e-9
    equal = F.col("t.volume").eqNullSafe(F.col("g.volume")) | F.coalesce(near, F.lit(False))
    for name in ("open", "high", "low", "close", "num_trades"):
        equal &= F.col(f"t.{name}").eqNullSafe(F.col(f"g.{name}"))
    status = (F.when(F.col("g.there").isNull(), "missing_in_log").when(F.col("t.there").isNull(), "missing_in_trades")
              .when(~equal, "different"))
    return both.select(
        F.coalesce("t.symbol", "g.symbol").alias("symbol"),
        F.coalesce("t.window_start", "g.window_start").alias("window_start"), status.alias("status"),
        F.col("t.close").alias("rebuilt_close"), F.col("g.close").alias("logged_close"),
        F.col("t.num_trades").alias("rebuilt_trades"), F.col("g.num_trades").alias("logged_trades"),
    ).where("status IS NOT NULL")


def stage_candles(latest: DataFrame) -> DataFrame:
    """Rename log columns to the staging names and add the hashed ``candle_id``."""
    return latest.select(
        timestamp_key("symbol", "window_start").alias("candle_id"),
        F.col("batch_id").alias("batch_number"),
        "symbol",
        F.col("window_start").alias("start_time"),
        F.col("window_end").alias("end_time"),
        F.col("open").alias("open_price"),
        F.col("high").alias("highest_price"),
        F.col("low").alias("lowest_price"),
        F.col("close").alias("close_price"),
        F.col("volume").alias("trade_volume"),
        F.col("num_trades").alias("total_trades"),
        F.col("updated_at").alias("last_updated"),
        F.lit(1).alias("row_num"),
    )


def latest_candles(log: DataFrame) -> DataFrame:
    """Staging table: the newest revision per symbol and minute, renamed and keyed."""
    return stage_candles(latest_revision(log))


def candle_revisions(log: DataFrame) -> DataFrame:
    """One row per (batch, symbol, window): the newest write of that key; replays collapse."""
    w = Window.partitionBy("batch_id", "symbol", "window_start").orderBy(
        F.desc("updated_at"), *most_complete_first())
    return (log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
               .select("batch_id", "symbol", "window_start", "window_end", "open", "high", "low", "close",
                       "volume", "num_trades", "updated_at"))


def series_bounds(latest: DataFrame) -> DataFrame:
    """Each symbol's first minute, with the global first start and last end on every row."""
    per_symbol = latest.groupBy("symbol").agg(F.min("window_start").alias("first_seen_at"))
    lo = latest.select(F.min("window_start")).scalar()
    hi = latest.select(F.max("window_end")).scalar()
    return per_symbol.select("symbol", "first_seen_at", lo.alias("min_timestamp"), hi.alias("max_timestamp"))


# DuckDB statement stating the newest revision per candle over a ``candle_log`` view.
LATEST_CANDLES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY """ + NEWEST_FIRST_SQL + """) AS rn
  FROM candle_log
)
SELECT md5(coalesce(symbol, '') || '-' || coalesce(strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), ''))
         AS candle_id,
       batch_id AS batch_number, symbol,
       window_start AT TIME ZONE 'UTC' AS start_time, window_end AT TIME ZONE 'UTC' AS end_time,
       open AS open_price, high AS highest_price, low AS lowest_price, close AS close_price,
       volume AS trade_volume, num_trades AS total_trades, updated_at AT TIME ZONE 'UTC' AS last_updated,
       1 AS row_num
FROM ranked WHERE rn = 1
"""

# DuckDB statement for the series bounds over a ``candle_log`` view.
SERIES_BOUNDS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY """ + NEWEST_FIRST_SQL + """) AS rn
    FROM candle_log) WHERE rn = 1
)
SELECT symbol, min(window_start AT TIME ZONE 'UTC') AS first_seen_at,
       (SELECT min(window_start AT TIME ZONE 'UTC') FROM latest) AS min_timestamp,
       (SELECT max(window_end AT TIME ZONE 'UTC') FROM latest) AS max_timestamp
FROM latest GROUP BY symbol
"""

# DuckDB statement for the per-batch revisions over a ``candle_log`` view.
CANDLE_REVISIONS_SQL = """
SELECT batch_id, symbol, window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       open, high, low, close, volume, num_trades, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, symbol, window_start ORDER BY """ + NEWEST_FIRST_SQL + """) AS rn
  FROM candle_log)
WHERE rn = 1
"""
