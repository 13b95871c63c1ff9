"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps enter a key as their UTC wall-clock text in this pattern.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _key_text(column: Column, data_type: T.DataType | None) -> Column:
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(column, KEY_TIMESTAMP_FORMAT)
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(""))


def surrogate_key(*columns: Column | str, types: list[T.DataType] | None = None) -> Column:
    """Lower-case hex MD5 of the values' text joined by ``-``; NULL counts as the empty string.

    ``types`` gives each column's data type so timestamps are formatted as
    ``yyyy-MM-dd HH:mm:ss``; without it every value is cast to string.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    kinds = types or [None] * len(cols)
    return F.md5(F.concat_ws("-", *[_key_text(c, k) for c, k in zip(cols, kinds)]))


def timestamp_key(symbol: Column | str, ts: Column | str) -> Column:
    """Key of a symbol and a timestamp, such as a candle or a daily candle."""
    return surrogate_key(symbol, ts, types=[T.StringType(), T.TimestampType()])
