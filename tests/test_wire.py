import pyarrow as pa
import pytest

from tickwise.sources import wire

# A trade made up for the tests (ZEPHUSDT 0.0318 x 7.25 at 1751871661004, processed 500 ms later), schema id 1.
GOLDEN = bytes.fromhex("00" "00000001" "105a45504855534454" "b98d06f01648a03f" "0000000000001d40"
                       "988f81bbfc65" "809781bbfc65")


def test_golden_record_decodes():
    out = wire.decode_values(pa.array([GOLDEN], pa.binary()))
    assert out["reason"].to_pylist() == [None]
    assert out["symbol"].to_pylist() == ["ZEPHUSDT"]
    assert out["price"].to_pylist() == [0.0318]
    assert out["quantity"].to_pylist() == [7.25]
    assert out["event_time_ms"].to_pylist() == [1751871661004]
    assert out["processing_time_ms"].to_pylist() == [1751871661504]


def test_encode_round_trip_is_byte_exact():
    values = [GOLDEN, GOLDEN.replace(b"\x10ZEPHUSDT", b"\x06ETH")]
    decoded = wire.decode_values(pa.array(values, pa.binary()))
    again = wire.encode_values(decoded["symbol"], decoded["price"], decoded["quantity"],
                               decoded["event_time_ms"], decoded["processing_time_ms"])
    assert again.to_pylist() == values


def test_negative_and_large_longs_round_trip():
    symbol = pa.array(["X" * 70, ""])
    price = pa.array([float("nan"), -0.0])
    qty = pa.array([0.0, 1e300])
    et = pa.array([-1, 2 ** 62], pa.int64())
    pt = pa.array([0, -(2 ** 63)], pa.int64())
    encoded = wire.encode_values(symbol, price, qty, et, pt)
    back = wire.decode_values(encoded)
    assert back["reason"].to_pylist() == [None, None]
    assert back["symbol"].to_pylist() == ["X" * 70, ""]
    assert back["event_time_ms"].to_pylist() == [-1, 2 ** 62]
    assert back["processing_time_ms"].to_pylist() == [0, -(2 ** 63)]


@pytest.mark.parametrize("value, reason", [
    (None, "null_value"),
    (b"", "short_value"),
    (b"\x00\x00\x00", "short_value"),
    (b"\x01" + GOLDEN[1:], "bad_magic"),
    (b"\x00\x00\x00\x00\x02" + GOLDEN[5:], "unknown_schema"),
    (GOLDEN[:-1], "bad_body"),
    (GOLDEN + b"\x00", "bad_body"),
    (GOLDEN[:5] + b"\x11" + GOLDEN[6:], "bad_body"),
    (GOLDEN[:5] + b"\x10ZEPH\xffSDT" + GOLDEN[14:], "bad_body"),
])
def test_reject_reasons(value, reason):
    # Deliberately corrupted wire values, made up for the test.
    out = wire.decode_values(pa.array([value], pa.binary()))
    assert out["reason"].to_pylist() == [reason]
    assert out["symbol"].to_pylist() == [None]


def test_spark_decode_fails_by_default_and_drops_on_request(spark):
    df = spark.createDataFrame([(0, 1, GOLDEN), (0, 2, b"\x01bad-value")],
                               "kafka_partition int, kafka_offset long, record_value binary")
    kept = wire.decode_trades(df, drop_invalid=True).collect()
    assert [(r.kafka_offset, r.symbol) for r in kept] == [(1, "ZEPHUSDT")]
    with pytest.raises(Exception):
        wire.decode_trades(df).collect()
    rejects = wire.quarantine_records(df).collect()
    assert [(r.kafka_offset, r.reason) for r in rejects] == [(2, "bad_magic")]


def _python_decode(value):
    """Straightforward per-record decoder used as the independent check."""
    import struct
    if value is None:
        return "null_value", None
    if len(value) < 5:
        return "short_value", None
    if value[0] != 0:
        return "bad_magic", None
    if struct.unpack(">I", value[1:5])[0] != 1:
        return "unknown_schema", None
    pos = 5

    def varint(pos):
        shift = acc = 0
        for _ in range(10):
            if pos >= len(value):
                raise ValueError
            b = value[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            shift += 7
            if b < 0x80:
                return (acc >> 1) ^ -(acc & 1), pos
        raise ValueError
    try:
        n, pos = varint(pos)
        if n < 0 or pos + n > len(value):
            raise ValueError
        symbol = value[pos:pos + n].decode("utf-8")
        pos += n
        if pos + 16 > len(value):
            raise ValueError
        price, qty = struct.unpack("<dd", value[pos:pos + 16])
        pos += 16
        et, pos = varint(pos)
        pt, pos = varint(pos)
        if pos != len(value):
            raise ValueError
    except (ValueError, UnicodeDecodeError):
        return "bad_body", None
    return None, (symbol, price, qty, et, pt)


def test_decoder_matches_per_record_decoding(data_root):
    import math

    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_root}/sf0.001/wire_records.parquet", columns=["record_value"])
    column = table.column("record_value")
    out = wire.decode_values(column)
    fields = ("symbol", "price", "quantity", "event_time_ms", "processing_time_ms")
    for i, value in enumerate(column.to_pylist()):
        reason, decoded = _python_decode(value)
        assert out["reason"][i].as_py() == reason
        if decoded is not None:
            got = tuple(out[f][i].as_py() for f in fields)
            for g, w in zip(got, decoded):
                assert g == w or (isinstance(w, float) and math.isnan(w) and math.isnan(g))


NEWER_SCHEMA = """{"type": "record", "name": "Trade", "fields": [
  {"name": "symbol", "type": "string"}, {"name": "price", "type": ["null", "double"]},
  {"name": "maker", "type": "boolean"}, {"name": "event_time", "type": {"type": "long", "logicalType": "timestamp-millis"}}]}"""


def test_records_decode_with_the_schema_of_their_id(spark):
    # The second schema drops, adds and loosens fields; the last records are deliberately corrupted.
    newer = bytes.fromhex("00" "00000007" "04" "5858")
    values = [GOLDEN, newer + b"\x00" + b"\x01" + b"\x02", newer + b"\x02" + GOLDEN[14:22] + b"\x00" + b"\x02",
              newer + b"\x04" + b"\x01" + b"\x02", newer + b"\x00" + b"\x02" + b"\x02", newer + b"\x00\x01\x02\x00",
              b"\x00\x00\x00\x00\x09" + GOLDEN[5:], b"\x00", b"", None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset long, record_value binary")
    out = wire.decode_with_schemas(df, {1: wire.TRADE_SCHEMA, 7: NEWER_SCHEMA})
    assert out.columns == ["kafka_partition", "kafka_offset", "schema_id", "symbol", "price", "quantity", "event_time",
                           "processing_time", "maker"]
    got = [(r.kafka_offset, r.schema_id, r.symbol, r.price, r.quantity, r.maker, r.event_time.microsecond)
           for r in out.orderBy("kafka_offset").collect()]
    assert got == [(0, 1, "ZEPHUSDT", 0.0318, 7.25, None, 4000), (1, 7, "XX", None, None, True, 1000),
                   (2, 7, "XX", 0.0318, None, False, 1000)]


def test_given_trade_schema_equals_the_trade_decoder(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/wire_records.parquet")
    one = wire.decode_with_schemas(records, {1: wire.TRADE_SCHEMA}).drop("schema_id")
    trades = wire.decode_trades(records, drop_invalid=True).select(*one.columns)
    assert one.count() == trades.count() > 0
    assert one.exceptAll(trades).isEmpty()


def test_unreadable_schemas_are_refused(spark):
    df = spark.createDataFrame([], "kafka_partition int, kafka_offset long, record_value binary")
    with pytest.raises(ValueError):
        wire.decode_with_schemas(df, {1: '{"type": "record", "name": "T", "fields": [{"name": "a", "type": "bytes"}]}'})
    with pytest.raises(ValueError):
        wire.decode_with_schemas(df, {1: wire.TRADE_SCHEMA, 2: NEWER_SCHEMA.replace('["null", "double"]', '"string"')})
