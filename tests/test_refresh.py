"""Refresh after failures and without input, and appends to a log that a stream wrote."""

import datetime as dt

import pytest

from tickwise.plans import candle_jobs

T0 = dt.datetime(2024, 2, 1, 23, 50)
PAIRS = "symbol_code string, base_asset_name string, quote_asset string, exchange string, sector string"


def test_invalid_record_fails_the_decoding_job(spark, data_root):
    with pytest.raises(Exception, match="invalid wire record"):
        candle_jobs.decode_wire_records(spark, f"{data_root}/sf0.001").collect()
