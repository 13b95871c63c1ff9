"""Dense one-minute series: gap filling and indicators in one partitioned pass.

The continuous series has one row per symbol and minute, from the symbol's
first candle to the global last candle end. Building it as "grid cross join,
left join, forward fill over the whole symbol" puts every minute of a symbol
into one task, and a hot symbol can hold a third of all rows. Instead the work
is partitioned by **(symbol, day)**:

* Each latest candle goes to its own day. Candles in the last ``HALO`` minutes
  of a day are also copied into the next day's partition, so that trailing
  windows (up to 20 rows) at the start of a day see the rows they need.
* One marker row per (symbol, day) carries the last known close from before
  the partition, found from a small per-(symbol, day) aggregate.
* Inside a partition, ``lead`` finds the next candle and each row expands to
  the minutes it covers (its own minute plus the gap after it), forward
  filling from ``last(ignorenulls)``. A second window over the same
  partitioning computes changes, moving averages and RSI; halo rows are then
  dropped.

The only shuffle is the one of candles and markers to (day, symbol), before they
expand to minutes. Each task gets whole days of some symbols (see ``spread_for``), so
minute rows can be written by date from where they are. The per-(symbol, day) carry
table is bounded by symbols times calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.keys import timestamp_key
from tickwise.operators.candles import NEWEST_FIRST_SQL
from tickwise.functions.signals import rsi_value

MINUTES_PER_DAY = 1440
MICROS_PER_MINUTE = 60_000_000
# Longest trailing frame (20 rows for the 20-minute mean) minus the current row.
HALO = 19
# Closes rounded to 8 decimal places, so that trailing sums are exact. Twenty of
# them still multiply exactly; a close too large for the type fails the job. NaN
# and infinite closes have no exact value and count as missing.
PRICE_DECIMAL = "decimal(24,8)"

CONTINUOUS_COLUMNS = ("candle_id", "symbol", "trade_date", "window_start", "window_end", "is_gap_filled",
                      "open_price", "highest_price", "lowest_price", "close_price", "trade_volume", "total_trades")
INDICATOR_COLUMNS = CONTINUOUS_COLUMNS + ("prev_price", "diff", "gain", "loss", "sma_5", "sma_20",
                                          "avg_gain_14", "avg_loss_14", "rsi_14")
# Exact sums behind the signals: closes, non-null counts, gains and losses.
SIGNAL_COLUMNS = ("exact_close", "s5", "n5", "s20", "n20", "g14", "l14")

# What a day of a symbol is found by once it is in its task; in this order, a task's rows are sorted by date.
SERIES = ("task", "part_day", "symbol")


def _minute_floor(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)).cast("long")


def _minute_ceil(ts: Column) -> Column:
    floor = _minute_floor(ts)
    return F.when(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_MINUTE)) == 0, floor).otherwise(floor + 1)


def _day_of(minute: Column) -> Column:
    return ((minute - F.pmod(minute, F.lit(MINUTES_PER_DAY))) / F.lit(MINUTES_PER_DAY)).cast("long")


def expansion_partitions(df: DataFrame) -> int:
    """Partition count for exchanges whose rows multiply afterwards: the session's shuffle parallelism."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def minute_timestamp(minute: Column) -> Column:
    return F.timestamp_seconds(minute * 60)


def grid_rows(bounds: DataFrame, last_end_us: int, since_day: int | None = None) -> int:
    """Number of minute rows the series will have, from the per-symbol bounds (a small table)."""
    last_m = last_end_us // MICROS_PER_MINUTE
    lo = _minute_ceil(F.col("first_seen"))
    if since_day is not None:
        lo = F.greatest(lo, F.lit(since_day * MINUTES_PER_DAY - HALO))
    total = bounds.select(F.sum(F.greatest(F.lit(last_m) - lo + 1, F.lit(0)))).collect()[0][0]
    return int(total or 0)


def partitions_for(df: DataFrame, rows: int, rows_per_partition: int = 1_000_000) -> int:
    """Enough partitions to keep about ``rows_per_partition`` expanded rows per task."""
    return max(expansion_partitions(df), -(-rows // rows_per_partition))


def spread_for(bounds: DataFrame, last_end_us: int, partitions: int, since_day: int | None = None) -> int:
    """Over how many tasks to spread a day's symbols, so that ``partitions`` tasks get about three such shares each.

    Few, so that a table written by date has few files for each.
    """
    last_day = last_end_us // MICROS_PER_MINUTE // MINUTES_PER_DAY
    first_day = bounds.select(F.min(_day_of(_minute_ceil(F.col("first_seen"))))).first()[0]
    first_day = max(last_day if first_day is None else first_day, since_day or 0)
    return min(partitions, -(-3 * partitions // max(1, last_day - first_day + 1)))


def minute_frame(latest: DataFrame, last_end: Column | None = None, bounds: DataFrame | None = None,
                 since_day: int | None = None, seed: DataFrame | None = None,
                 trailing: bool = True, partitions: int | None = None, spread: int | None = None) -> DataFrame:
    """The dense minute series with indicator and signal columns.

    ``latest`` holds the newest revision per symbol and minute in log naming
    (``symbol, window_start, window_end, open, high, low, close, volume,
    num_trades``). ``last_end`` is the greatest ``window_end`` (computed as a
    scalar subquery when omitted). ``bounds`` gives each symbol's
    ``first_seen`` when ``latest`` is only the tail of the history.

    ``since_day`` (days since the epoch) limits output to that day onwards for
    incremental refreshes; ``latest`` must then contain every candle from
    ``HALO`` minutes before that day, and ``seed`` (``symbol, seed_close``) the
    forward-filled close at the minute before. ``trailing=False`` ends the grid
    at the last candle start instead of the last candle end. ``partitions``
    sets the parallelism of the (symbol, day) exchange (see ``partitions_for``);
    by default it is the session's shuffle parallelism. ``spread`` is the number of
    tasks that share a day (see ``spread_for``), by default all.
    """
    if last_end is None:
        last_end = latest.select(F.max("window_end")).scalar()
    if bounds is None:
        bounds = latest.groupBy("symbol").agg(F.min("window_start").alias("first_seen"))
    g_m = _minute_floor(last_end) if trailing else _minute_ceil(last_end) - 1
    g_day = _day_of(g_m)

    # A candle that starts within a minute has no row of its own; it enters at the
    # next whole minute as a marker that carries its close, before that minute's candle.
    cand = latest.select(
        "symbol", _minute_ceil(F.col("window_start")).alias("m"), F.unix_micros("window_start").alias("at"),
        (F.pmod(F.unix_micros("window_start"), F.lit(MICROS_PER_MINUTE)) != 0).alias("is_marker"),
        "open", "high", "low", "close", "volume", "num_trades",
    ).where(F.col("m") <= g_m)

    # One row per (symbol, day) in the series' range.
    first = bounds.select("symbol", _minute_ceil(F.col("first_seen")).alias("first_m"))
    first = first.where(F.col("first_m") <= g_m)
    # With ``since_day``, the day before it joins the carry computation (its
    # halo candles can set the carry into later days) but gets no rows.
    start_day = _day_of(F.col("first_m"))
    if since_day is not None:
        start_day = F.greatest(start_day, F.lit(since_day - 1))
    days = first.select("symbol", "first_m", start_day.alias("sd"),
                        F.explode(F.sequence(start_day, g_day)).alias("d"))
    days = days.where((F.col("d") >= F.col("sd")) & (F.col("d") <= g_day)).drop("sd")

    # Last non-null close per (symbol, day), overall and before that day's halo section.
    closes = cand.where(F.col("close").isNotNull()).withColumn("d", _day_of(F.col("m")))
    day_close = closes.groupBy("symbol", "d").agg(
        F.max_by("close", "at").alias("last_close"),
        F.max_by("close", F.when(F.pmod("m", F.lit(MINUTES_PER_DAY)) < MINUTES_PER_DAY - HALO, F.col("at")))
        .alias("pre_halo_close"),
    )
    wd = Window.partitionBy("symbol").orderBy("d")
    carry = (days.join(day_close, ["symbol", "d"], "left")
             .withColumn("carry", F.coalesce(
                 F.lag("pre_halo_close", 1).over(wd),
                 F.last("last_close", ignorenulls=True).over(wd.rowsBetween(Window.unboundedPreceding, -2)))))
    if seed is not None:
        carry = carry.join(seed, "symbol", "left").withColumn("carry", F.coalesce("carry", "seed_close"))
    if since_day is not None:
        carry = carry.where(F.col("d") >= since_day)

    markers = carry.select(
        "symbol", F.col("d").alias("part_day"),
        F.greatest(F.col("first_m"), F.col("d") * MINUTES_PER_DAY - HALO).alias("m"),
        F.lit(None).cast("long").alias("at"), F.lit(True).alias("is_marker"), F.col("carry").alias("src"),
        F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("volume"),
        F.lit(None).cast("long").alias("num_trades"),
    )
    own_day = _day_of(F.col("m"))
    in_halo = F.pmod("m", F.lit(MINUTES_PER_DAY)) >= MINUTES_PER_DAY - HALO
    candles = cand.select(
        "symbol",
        F.explode(F.when(in_halo & (own_day + 1 <= g_day), F.array(own_day, own_day + 1))
                  .otherwise(F.array(own_day))).alias("part_day"),
        "m", "at", "is_marker", F.col("close").alias("src"),
        "open", "high", "low", "volume", "num_trades",
    )
    if since_day is not None:
        candles = candles.where(F.col("part_day") >= since_day)

    # The rows expand about fifty-fold after this exchange (one row per minute),
    # so its size says little about the work behind it: a fixed partition count
    # keeps adaptive execution from coalescing it into a handful of tasks.
    partitions = partitions or expansion_partitions(latest)
    share = F.pmod(F.xxhash64("symbol"), F.lit(spread or partitions))
    task = F.pmod(F.col("part_day") * (spread or partitions) + share, F.lit(partitions)).cast("int")
    rows = markers.unionByName(candles).withColumn("task", task).repartitionById(partitions, "task")
    w1 = Window.partitionBy(*SERIES).orderBy("m", F.col("at").asc_nulls_first())
    part_end = F.least(g_m, F.col("part_day") * MINUTES_PER_DAY + (MINUTES_PER_DAY - 1))
    spans = (rows
             .withColumn("next_m", F.coalesce(F.lead("m").over(w1), part_end + 1))
             .withColumn("ffill", F.last("src", ignorenulls=True).over(
                 w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .where(F.col("next_m") > F.col("m"))
             .withColumn("exact_close", exact_price(F.col("ffill"))))

    expanded = spans.select(
        *SERIES, "m", "is_marker", "ffill", "exact_close", "open", "high", "low", "volume", "num_trades",
        F.explode(F.sequence(F.col("m"), F.col("next_m") - 1)).alias("mm"))
    real = ~F.col("is_marker") & (F.col("mm") == F.col("m"))
    ffill = F.col("ffill")
    minutes = expanded.select(
        *SERIES, "mm",
        (~real).alias("is_gap_filled"),
        F.when(real, F.coalesce("open", ffill)).otherwise(ffill).alias("open_price"),
        F.when(real, F.coalesce("high", ffill)).otherwise(ffill).alias("highest_price"),
        F.when(real, F.coalesce("low", ffill)).otherwise(ffill).alias("lowest_price"),
        ffill.alias("close_price"), "exact_close",
        F.when(real, F.coalesce(F.col("volume"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("trade_volume"),
        F.when(real, F.coalesce(F.col("num_trades"), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))
        .alias("total_trades"),
    )

    out = trailing_statistics(minutes).where(F.col("mm") >= F.col("part_day") * MINUTES_PER_DAY)
    window_start = minute_timestamp(F.col("mm"))
    return out.select(
        timestamp_key(F.col("symbol"), window_start).alias("candle_id"),
        "symbol",
        F.timestamp_seconds(F.col("part_day") * 86400).alias("trade_date"),
        window_start.alias("window_start"),
        minute_timestamp(F.col("mm") + 1).alias("window_end"),
        "is_gap_filled", "open_price", "highest_price", "lowest_price", "close_price",
        "trade_volume", "total_trades",
        "prev_price", "diff", "gain", "loss", "sma_5", "sma_20", "avg_gain_14", "avg_loss_14",
        rsi_value(F.col("avg_gain_14"), F.col("avg_loss_14")).alias("rsi_14"),
        *SIGNAL_COLUMNS,
        "part_day", "mm",
    )


def exact_price(price: Column) -> Column:
    finite = ~F.isnan(price) & (F.abs(price) != float("inf"))
    return F.when(finite, price).cast(PRICE_DECIMAL)


def trailing_statistics(minutes: DataFrame) -> DataFrame:
    """Add change, gain, loss, moving means, RSI inputs and exact signal sums per (symbol, day) partition.

    Frames are trailing ``ROWS`` frames; at a symbol's start they hold the rows
    available, so there are no warm-up NULLs. Halo rows supply the rows before
    a day's first minute.
    """
    w2 = Window.partitionBy(*SERIES).orderBy("mm")
    prev = (minutes.withColumn("prev_price", F.lag("close_price", 1).over(w2))
            .withColumn("_prev_exact", F.lag("exact_close", 1).over(w2)))
    diff = F.col("close_price") - F.col("prev_price")
    exact_diff = (F.col("exact_close") - F.col("_prev_exact")).cast(PRICE_DECIMAL)
    zero = F.lit(0).cast(PRICE_DECIMAL)
    changes = (prev
               .withColumn("diff", diff)
               .withColumn("gain", F.when(diff > 0, diff).otherwise(F.lit(0.0)))
               .withColumn("loss", F.when(diff < 0, -diff).otherwise(F.lit(0.0)))
               .withColumn("_exact_gain", F.when(exact_diff > 0, exact_diff).otherwise(zero))
               .withColumn("_exact_loss", F.when(exact_diff < 0, -exact_diff).otherwise(zero)))

    def frame(n: int):
        return w2.rowsBetween(1 - n, Window.currentRow)

    totals = {"close": F.sum("exact_close"), "n": F.count("exact_close"), "gain": F.sum("_exact_gain"), "loss": F.sum("_exact_loss")}
    running = w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = changes.withColumns({
        "sma_5": F.avg("close_price").over(frame(5)),
        "sma_20": F.avg("close_price").over(frame(20)),
        "avg_gain_14": F.avg("gain").over(frame(14)),
        "avg_loss_14": F.avg("loss").over(frame(14)),
        **{f"_{name}": total.over(running) for name, total in totals.items()},
    })

    def trailing(name: str, n: int, kind: str = "decimal(34,8)") -> Column:
        """The exact sum over a frame, as the difference of two running totals."""
        zero = F.lit(0).cast(kind)
        return (F.coalesce(f"_{name}", zero) - F.coalesce(F.lag(f"_{name}", n).over(w2), zero)).cast(kind)

    return (means
            .withColumns({"n5": trailing("n", 5, "long"), "n20": trailing("n", 20, "long"),
                          "s5": trailing("close", 5), "s20": trailing("close", 20),
                          "g14": trailing("gain", 14), "l14": trailing("loss", 14)})
            .withColumns({"s5": F.when(F.col("n5") > 0, F.col("s5")), "s20": F.when(F.col("n20") > 0, F.col("s20"))})
            .drop("_prev_exact", "_exact_gain", "_exact_loss", *(f"_{name}" for name in totals)))


def continuous_candles(frame: DataFrame) -> DataFrame:
    """Gap-filled candles (columns of the continuous-candle table)."""
    return frame.select(*CONTINUOUS_COLUMNS)


def technical_indicators(frame: DataFrame) -> DataFrame:
    """Continuous candles with change, gain, loss, moving averages and RSI."""
    return frame.select(*INDICATOR_COLUMNS)


def candle_grid(latest: DataFrame, last_end: Column | None = None) -> DataFrame:
    """Every minute from each symbol's first candle to the global last end, inclusive.

    Generated per (symbol, day) so no task expands more than one day of minutes.
    """
    if last_end is None:
        last_end = latest.select(F.max("window_end")).scalar()
    g_m = _minute_floor(last_end)
    first = latest.groupBy("symbol").agg(_minute_ceil(F.min("window_start")).alias("first_m"))
    days = first.select("symbol", "first_m",
                        F.explode(F.sequence(_day_of(F.col("first_m")), _day_of(g_m))).alias("d"))
    days = days.where(F.col("first_m") <= g_m).repartition(expansion_partitions(latest), "symbol", "d")
    lo = F.greatest(F.col("first_m"), F.col("d") * MINUTES_PER_DAY)
    hi = F.least(g_m, F.col("d") * MINUTES_PER_DAY + (MINUTES_PER_DAY - 1))
    grid = days.select("symbol", F.explode(F.sequence(lo, hi)).alias("mm"))
    return grid.select("symbol", minute_timestamp(F.col("mm")).alias("window_start"),
                       minute_timestamp(F.col("mm") + 1).alias("window_end"))


# DuckDB statement for the gap-filled series in its plain form (grid, left join,
# forward fill over each whole symbol) over a ``candle_log`` view.
CONTINUOUS_CANDLES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY """ + NEWEST_FIRST_SQL + """) AS rn
  FROM candle_log
), latest AS (
  SELECT symbol, window_start AT TIME ZONE 'UTC' AS ws, window_end AT TIME ZONE 'UTC' AS we,
         open, high, low, close, volume, num_trades
  FROM ranked WHERE rn = 1
), bounds AS (
  SELECT symbol, min(ws) AS first_ws, (SELECT max(we) FROM latest) AS last_end FROM latest GROUP BY symbol
), grid AS (
  SELECT symbol, unnest(generate_series(first_ws, last_end, INTERVAL 1 MINUTE)) AS ws FROM bounds
), joined AS (
  SELECT g.symbol, g.ws, l.open, l.high, l.low, l.close, l.volume, l.num_trades, l.symbol IS NULL AS gap
  FROM grid g LEFT JOIN latest l ON l.symbol = g.symbol AND l.ws = g.ws
), filled AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ws
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
  FROM joined
)
SELECT md5(symbol || '-' || strftime(ws, '%Y-%m-%d %H:%M:%S')) AS candle_id, symbol,
       date_trunc('day', ws) AS trade_date, ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end,
       gap AS is_gap_filled,
       CASE WHEN gap THEN ff ELSE coalesce(open, ff) END AS open_price,
       CASE WHEN gap THEN ff ELSE coalesce(high, ff) END AS highest_price,
       CASE WHEN gap THEN ff ELSE coalesce(low, ff) END AS lowest_price,
       ff AS close_price,
       CASE WHEN gap THEN 0.0 ELSE coalesce(volume, 0.0) END AS trade_volume,
       CAST(CASE WHEN gap THEN 0 ELSE coalesce(num_trades, 0) END AS BIGINT) AS total_trades
FROM filled
"""

# DuckDB statement for the indicators on top of the plain series.
TECHNICAL_INDICATORS_SQL = """
WITH c AS (""" + CONTINUOUS_CANDLES_SQL + """), d AS (
  SELECT *, lag(close_price) OVER w AS prev_price FROM c WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
), g AS (
  SELECT *, close_price - prev_price AS diff,
         CASE WHEN close_price - prev_price > 0 THEN close_price - prev_price ELSE 0 END AS gain,
         CASE WHEN close_price - prev_price < 0 THEN prev_price - close_price ELSE 0 END AS loss
  FROM d
), s AS (
  SELECT *,
    avg(close_price) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_5,
    avg(close_price) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
    avg(gain) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain_14,
    avg(loss) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss_14
  FROM g
)
SELECT candle_id, symbol, trade_date, window_start, window_end, is_gap_filled, open_price, highest_price,
       lowest_price, close_price, trade_volume, total_trades, prev_price, diff, gain, loss, sma_5, sma_20,
       avg_gain_14, avg_loss_14,
       CASE WHEN avg_loss_14 = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + avg_gain_14 / avg_loss_14) END AS rsi_14
FROM s
"""


def mark_gaps(grid: DataFrame, latest: DataFrame) -> DataFrame:
    """Plain form: left-join the grid to the latest candles; a miss is a gap with zero volume and trades.

    For small inputs and checks; ``minute_frame`` does the same work
    partitioned by (symbol, day).
    """
    joined = grid.join(latest.drop("window_end"), ["symbol", "window_start"], "left")
    return joined.select(
        "symbol", "window_start", "window_end", F.col("volume").isNull().alias("is_gap_filled"),
        "open", "high", "low", "close",
        F.coalesce("volume", F.lit(0.0)).alias("trade_volume"),
        F.coalesce("num_trades", F.lit(0).cast("long")).alias("total_trades"))


def forward_fill(marked: DataFrame) -> DataFrame:
    """Plain form: each missing price takes the last non-null close of its symbol (one window per symbol)."""
    w = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    ffill = F.last("close", ignorenulls=True).over(w)
    gap = F.col("is_gap_filled")
    return marked.withColumn("_ff", ffill).select(
        "symbol", "window_start", "window_end", "is_gap_filled",
        F.when(gap, F.col("_ff")).otherwise(F.coalesce("open", "_ff")).alias("open_price"),
        F.when(gap, F.col("_ff")).otherwise(F.coalesce("high", "_ff")).alias("highest_price"),
        F.when(gap, F.col("_ff")).otherwise(F.coalesce("low", "_ff")).alias("lowest_price"),
        F.col("_ff").alias("close_price"), "trade_volume", "total_trades")
