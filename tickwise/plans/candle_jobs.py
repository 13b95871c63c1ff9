"""Candle and model jobs over a folder of stored tables.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.functions.plan import materialize
from tickwise.operators import candles as C
from tickwise.operators import daily as D
from tickwise.operators import marts as K
from tickwise.operators import minutes as M
from tickwise.plans.models import (backfill_rows, backfilled_log, decoded_trades, live_signals_by_symbol, log_frame,
                                   recent_minute_frame, save_dated)
from tickwise.session import scratch_path
from tickwise.sources import tables as S
from tickwise.sources import wire as WR
from tickwise.sources.sinks import append_table

DEFAULT_NOW = "2026-06-15 00:00:00"


def trade_candles(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV candles per symbol from the decoded trade topic."""
    return C.ohlcv(decoded_trades(spark, root), "1 minute")


def hourly_trade_candles(spark: SparkSession, root: str) -> DataFrame:
    """One-hour OHLCV candles per symbol from the decoded trade topic."""
    return C.ohlcv(decoded_trades(spark, root), "1 hour")


def valid_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades keyed by partition and offset, less the records that cannot be decoded."""
    return decode_wire_records(spark, root, drop_invalid=True)


def decode_wire_records(spark: SparkSession, root: str, drop_invalid: bool = False) -> DataFrame:
    """Decoded trades keyed by partition and offset; a bad record fails the job unless it may be dropped."""
    trades = WR.decode_trades(S.read_wire_records(spark, root), drop_invalid=drop_invalid)
    return trades.select("kafka_partition", "kafka_offset", "symbol", "price", "quantity", "event_time",
                         "processing_time")


def decode_with_given_schemas(spark: SparkSession, root: str, schemas: dict[int, str] | None = None) -> DataFrame:
    """Records decoded with Avro schemas by id; by default two versions that both are the trade record."""
    return WR.decode_with_schemas(S.read_wire_records(spark, root), schemas or {1: WR.TRADE_SCHEMA, 2: WR.TRADE_SCHEMA})


def quarantine_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be decoded, with the first rule each breaks."""
    return WR.quarantine_records(S.read_wire_records(spark, root))


def encode_trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades encoded back to keyed wire records (equal to the originals byte for byte)."""
    trades = WR.decode_trades(S.read_wire_records(spark, root), drop_invalid=True)
    return WR.encode_trades(trades)


def backfill_candle_log(spark: SparkSession, root: str, batch_id: int = 0, now: str = DEFAULT_NOW,
                        log_path: str | None = None) -> DataFrame:
    """Rebuild candle-log rows from the whole topic and append them to a candle log.

    Appends to ``log_path``, or to a new log under the shared root, and returns
    the rows this run appended.
    """
    rows = backfill_rows(decoded_trades(spark, root), batch_id=batch_id, now=now)
    return append_table(spark, rows, log_path or scratch_path(spark, "candle_log"))


def latest_candles(spark: SparkSession, root: str) -> DataFrame:
    """Staging table: newest revision per candle, renamed, with ``candle_id``."""
    return C.latest_candles(S.read_candle_log(spark, root))


def reconcile_candle_log(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which the candle log differs from the trades of the topic and needs a backfill."""
    return C.differing_candles(trade_candles(spark, root), C.latest_revision(S.read_candle_log(spark, root)))


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each candle evolved: one row per batch, symbol and window."""
    return C.candle_revisions(S.read_candle_log(spark, root))


def series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's first minute and the global first start and last end."""
    return C.series_bounds(C.latest_revision(S.read_candle_log(spark, root)))


def candle_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense minute grid per symbol up to the global last candle end."""
    return M.candle_grid(C.latest_revision(S.read_candle_log(spark, root)))


def continuous_candles(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled one-minute candles, written partitioned by ``trade_date``."""
    return save_dated(spark, M.continuous_candles(log_frame(spark, root)), "continuous_candles", laid_out=True)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators per symbol and minute, written partitioned by ``trade_date``."""
    return save_dated(spark, M.technical_indicators(log_frame(spark, root)), "technical_indicators", laid_out=True)


def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV per symbol with intraday volatility."""
    return D.daily_candles(log_frame(spark, root))


def symbol_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The pair seed with a hashed id."""
    return K.symbol_dimension(S.read_pairs(spark, root))


def analysis_frame(spark: SparkSession, root: str) -> DataFrame:
    return K.technical_analysis(log_frame(spark, root), S.read_pairs(spark, root))


def technical_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Indicators with pair attributes and signals, written partitioned by ``trade_date``."""
    return save_dated(spark, analysis_frame(spark, root), "technical_analysis", laid_out=True)


def breadth_frame(spark: SparkSession, root: str) -> DataFrame:
    return K.market_breadth(log_frame(spark, root))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute market totals and sentiment, written partitioned by ``trade_date``."""
    return save_dated(spark, breadth_frame(spark, root), "market_breadth", sort_by=("window_start",))


def performance_frame(spark: SparkSession, root: str) -> DataFrame:
    return D.periodic_performance(D.daily_candles(log_frame(spark, root)), S.read_pairs(spark, root))


def periodic_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns, risk and liquidity for listed symbols, written partitioned by ``trade_date``."""
    return save_dated(spark, performance_frame(spark, root), "periodic_performance")


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily returns of each two listed symbols move together."""
    returns = performance_frame(spark, root).select("symbol", "trade_date", "return_1d")
    return D.return_correlations(materialize(spark, returns, "daily_returns"))


def topic_live_signals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """From the raw topic to each listed symbol's ten newest signals.

    Candles are rebuilt from the topic as a backfill does, treated as the whole
    candle log, and run through gap filling, indicators and the analysis mart.
    """
    log = backfilled_log(spark, root)
    pairs = S.read_pairs(spark, root)
    analysis = K.technical_analysis(recent_minute_frame(log, newest=k), pairs)
    return live_signals_by_symbol(analysis, pairs, k)
