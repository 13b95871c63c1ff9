"""The trade topic's wire format: a 5-byte header and an Avro trade body.

A wire value is byte 0x00, a 4-byte big-endian schema id, then the Avro binary
encoding of one trade record::

    symbol string          zig-zag varint length, then UTF-8 bytes
    price double           8 bytes, little-endian IEEE 754
    quantity double        8 bytes, little-endian IEEE 754
    event_time long        zig-zag varint, epoch milliseconds
    processing_time long   zig-zag varint, epoch milliseconds

Spark ships no Avro codec without the external spark-avro package, and its
built-in functions cannot reinterpret eight bytes as a double (or back) without
losing NaN payloads. Decoding and encoding therefore run as ``mapInArrow``
tasks: each Arrow batch is parsed with vectorised NumPy over the raw value
buffer, so there is no per-row Python and no data is collected to the Spark driver.
Everything around the codec (filters, timestamps, aggregation) stays in Spark.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC_BYTE = 0
TRADE_SCHEMA_ID = 1
HEADER_BYTES = 5
MAX_VARINT_BYTES = 10

# Reasons a wire value is rejected, in the order the rules are tested.
NULL_VALUE = "null_value"
SHORT_VALUE = "short_value"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
REASONS = (NULL_VALUE, SHORT_VALUE, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY)

DECODED_FIELDS = [
    T.StructField("reason", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("event_time_ms", T.LongType()),
    T.StructField("processing_time_ms", T.LongType()),
]
# A field of an Avro record: its name, its type, and which branch of its union
# is null (None where it is always there).
Field = tuple[str, str, int | None]
TRADE_FIELDS: list[Field] = [("symbol", "string", None), ("price", "double", None), ("quantity", "double", None),
                             ("event_time_ms", "long", None), ("processing_time_ms", "long", None)]
TRADE_SCHEMA = """{"type": "record", "name": "Trade", "fields": [
  {"name": "symbol", "type": "string"}, {"name": "price", "type": "double"}, {"name": "quantity", "type": "double"},
  {"name": "event_time", "type": {"type": "long", "logicalType": "timestamp-millis"}},
  {"name": "processing_time", "type": {"type": "long", "logicalType": "timestamp-millis"}}]}"""
FIXED_WIDTH = {"double": "<f8", "float": "<f4", "boolean": "u1"}
# Avro field types that can be read, and the Spark types they arrive in.
COLUMN_TYPES = {"string": "string", "double": "double", "float": "float", "boolean": "boolean", "int": "bigint",
                "long": "bigint", "timestamp-millis": "bigint"}
ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_(),
               "bigint": pa.int64()}


def _binary_parts(arr: pa.Array):
    """Offsets (int64, one per row plus one), data bytes and validity of a binary array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_binary(arr.type):
        off_type = np.int64
    else:
        arr = arr.cast(pa.binary()) if not pa.types.is_binary(arr.type) else arr
        off_type = np.int32
    n = len(arr)
    bufs = arr.buffers()
    if n == 0 or bufs[1] is None:
        return np.zeros(n + 1, np.int64), np.zeros(0, np.uint8), np.zeros(n, bool)
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset: arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    return offsets, data, valid


def _read_varint(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Decode one zig-zag varint per row at ``pos``; returns (value, new_pos, ok)."""
    n = len(pos)
    acc = np.zeros(n, np.uint64)
    done = ~ok
    new_pos = pos.copy()
    last = max(len(data) - 1, 0)
    for k in range(MAX_VARINT_BYTES):
        at = pos + k
        active = ~done
        inside = at < end
        ok &= ~(active & ~inside)
        active &= inside
        byte = data[np.minimum(at, last)].astype(np.uint64) if len(data) else np.zeros(n, np.uint64)
        acc = np.where(active, acc | ((byte & np.uint64(0x7F)) << np.uint64(7 * k)), acc)
        stop = active & (byte < 0x80)
        new_pos = np.where(stop, at + 1, new_pos)
        done |= stop
    ok &= done
    value = (acc >> np.uint64(1)).astype(np.int64) ^ -(acc & np.uint64(1)).astype(np.int64)
    return value, new_pos, ok


def _gather(data: np.ndarray, pos: np.ndarray, width: int) -> np.ndarray:
    idx = pos[:, None] + np.arange(width)
    idx = np.minimum(idx, max(len(data) - 1, 0))
    return data[idx] if len(data) else np.zeros((len(pos), width), np.uint8)


def _valid_utf8(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, mask: np.ndarray):
    """Decode symbol bytes to strings; rows whose bytes are not UTF-8 fail ``mask``."""
    lengths = np.where(mask, lengths, 0)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        src = np.repeat(starts - offsets[:-1], lengths) + np.arange(total)
        body = data[src]
    else:
        body = np.zeros(0, np.uint8)
    raw = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                [None, pa.py_buffer(offsets), pa.py_buffer(body.tobytes())])
    try:
        text = raw.cast(pa.large_string())
        return text, mask
    except pa.ArrowInvalid:
        good = mask.copy()
        values = raw.to_pylist()
        for i, value in enumerate(values):
            if good[i]:
                try:
                    value.decode("utf-8")
                except UnicodeDecodeError:
                    good[i] = False
        safe = [v.decode("utf-8") if g else "" for v, g in zip(values, good)]
        return pa.array(safe, pa.large_string()), good


def _read_field(kind: str, data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Decode one value of an Avro type per row at ``pos``; returns (values, new_pos, ok)."""
    if kind in FIXED_WIDTH:
        width = np.dtype(FIXED_WIDTH[kind]).itemsize
        ok = ok & (pos + width <= end)
        value = np.ascontiguousarray(_gather(data, pos, width)).view(FIXED_WIDTH[kind]).reshape(-1)
        if kind == "boolean":
            value, ok = value == 1, ok & (value <= 1)
        return pa.array(value), pos + width, ok
    value, pos, ok = _read_varint(data, pos, end, ok.copy())
    if kind != "string":
        return pa.array(value), pos, ok
    ok &= (value >= 0) & (value <= end - pos)
    text, ok = _valid_utf8(data, pos, value, ok)
    return text.cast(pa.string()), pos + np.where(ok, value, 0), ok


def _read_record(fields: list[Field], data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Decode one record per row that fills ``pos`` to ``end``; returns (arrays by field name, ok)."""
    found = {}
    for name, kind, null_branch in fields:
        present = ok
        if null_branch is not None:
            branch, pos, ok = _read_varint(data, pos, end, ok.copy())
            ok &= (branch == 0) | (branch == 1)
            present = ok & (branch != null_branch)
        value, after, good = _read_field(kind, data, pos, end, present)
        pos, ok = np.where(present, after, pos), np.where(present, good, ok)
        found[name] = value, present
    ok &= pos == end
    return {name: pc.if_else(pa.array(ok & present), value, pa.scalar(None, value.type))
            for name, (value, present) in found.items()}, ok


def _read_headers(arr: pa.Array):
    """Data bytes, the start and end of each value in them, whether it is there, its first byte and its schema id.

    The last two are -1 for values shorter than a header.
    """
    offsets, data, present = _binary_parts(arr)
    start, end = offsets[:-1], offsets[1:]
    head = _gather(data, start, HEADER_BYTES).astype(np.int64)
    whole = end - start >= HEADER_BYTES
    schema_id = (head[:, 1] << 24) | (head[:, 2] << 16) | (head[:, 3] << 8) | head[:, 4]
    return data, start, end, present, np.where(whole, head[:, 0], -1), np.where(whole, schema_id, -1)


def decode_values(arr: pa.Array) -> dict[str, pa.Array]:
    """Decode an Arrow binary array of wire values into trade columns and a reject reason."""
    data, start, end, present, magic, schema_id = _read_headers(arr)
    known = present & (magic == MAGIC_BYTE) & (schema_id == TRADE_SCHEMA_ID)
    columns, ok = _read_record(TRADE_FIELDS, data, start + HEADER_BYTES, end, known)
    reason = np.full(len(start), None, dtype=object)
    reason[~ok] = BAD_BODY
    reason[schema_id != TRADE_SCHEMA_ID] = UNKNOWN_SCHEMA
    reason[magic != MAGIC_BYTE] = BAD_MAGIC
    reason[magic < 0] = SHORT_VALUE
    reason[~present] = NULL_VALUE
    return {"reason": pa.array(reason, pa.string()), **columns}


def _decode_batches(value_column: str):
    def run(batches):
        for batch in batches:
            decoded = decode_values(batch.column(value_column))
            names = list(batch.schema.names) + [f.name for f in DECODED_FIELDS]
            columns = list(batch.columns) + [decoded[f.name] for f in DECODED_FIELDS]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def _ms_to_timestamp(column: str) -> Column:
    # Epoch milliseconds beyond Spark's timestamp range (about +-290,000 years)
    # cannot be represented; such values become NULL instead of failing the job.
    limit = 9_223_372_036_854_775
    ms = F.col(column)
    return F.when(ms.between(-limit, limit), F.timestamp_millis(ms))


def classify_wire(df: DataFrame, value_column: str = "record_value") -> DataFrame:
    """Append ``reason`` (NULL when valid) and the decoded trade fields to each wire record."""
    schema = T.StructType(list(df.schema.fields) + DECODED_FIELDS)
    return df.mapInArrow(_decode_batches(value_column), schema)


def decode_trades(df: DataFrame, value_column: str = "record_value",
                  drop_invalid: bool = False, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Decode wire records into typed trades.

    By default the job fails on the first invalid record; ``drop_invalid=True``
    drops them instead (see :func:`quarantine_records` for the rejects).
    ``keep`` names input columns carried next to the trade fields.
    """
    classified = classify_wire(df, value_column)
    if not drop_invalid:
        classified = classified.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("invalid wire record: "), F.col("reason"))))
            .otherwise(F.col("reason")))
    trades = classified.where(F.col("reason").isNull())
    return trades.select(
        *keep,
        "symbol", "price", "quantity",
        _ms_to_timestamp("event_time_ms").alias("event_time"),
        _ms_to_timestamp("processing_time_ms").alias("processing_time"),
        "event_time_ms",
    )


def record_fields(schema: str) -> list[Field]:
    """The fields of an Avro record schema (JSON text): primitive ones, time stamps, and either of them or null."""
    fields = []
    for field in json.loads(schema)["fields"]:
        kind, null_branch = field["type"], None
        if isinstance(kind, list) and len(kind) == 2 and "null" in kind:
            null_branch = kind.index("null")
            kind = kind[1 - null_branch]
        if isinstance(kind, dict):
            kind = kind.get("logicalType", kind["type"])
        if not isinstance(kind, str) or kind not in COLUMN_TYPES:
            raise ValueError(f"field {field['name']} has a type that cannot be read: {kind}")
        fields.append((field["name"], kind, null_branch))
    return fields


def decode_with_schemas(df: DataFrame, schemas: dict[int, str], value_column: str = "record_value",
                        keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Decode wire records with the Avro schema that each one's id names in ``schemas``.

    Returns ``keep``, ``schema_id`` and a column for each field name of the
    schemas, null where a record's own schema lacks it. Records of other ids and
    those that do not hold exactly one record of their schema give no row.
    """
    fields = {schema_id: record_fields(schema) for schema_id, schema in schemas.items()}
    kinds: dict[str, str] = {}
    for name, kind, _ in (f for found in fields.values() for f in found):
        if kinds.setdefault(name, kind) != kind:
            raise ValueError(f"field {name} has two types: {kinds[name]} and {kind}")
    out = T.StructType([df.schema[k] for k in keep] + list(T.StructType.fromDDL(
        ", ".join(["schema_id int", *(f"`{name}` {COLUMN_TYPES[kind]}" for name, kind in kinds.items())]))))

    def run(batches):
        for batch in batches:
            data, start, end, present, magic, schema_id = _read_headers(batch.column(value_column))
            for known, record in fields.items():
                rows = np.flatnonzero(present & (magic == MAGIC_BYTE) & (schema_id == known))
                found, ok = _read_record(record, data, start[rows] + HEADER_BYTES, end[rows], np.ones(len(rows), bool))
                empty = {n: pa.nulls(len(rows), ARROW_TYPES[COLUMN_TYPES[k]]) for n, k in kinds.items() if n not in found}
                columns = [batch.column(k).take(pa.array(rows)) for k in keep]
                columns += [pa.array(np.full(len(rows), known, np.int32)), *((found | empty)[n] for n in kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=out.names).filter(pa.array(ok))
    decoded = df.select(*keep, value_column).mapInArrow(run, out)
    return decoded.select(*keep, "schema_id", *((_ms_to_timestamp(n).alias(n) if k == "timestamp-millis" else F.col(n))
                                                for n, k in kinds.items()))


def quarantine_records(df: DataFrame, value_column: str = "record_value",
                       keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Wire records that are not valid trades, with the first rule each breaks."""
    return classify_wire(df, value_column).where(F.col("reason").isNotNull()).select(*keep, "reason")


def _write_varint(out: np.ndarray, pos: np.ndarray, value: np.ndarray, width: np.ndarray) -> None:
    zz = ((value.astype(np.int64) << np.int64(1)) ^ (value.astype(np.int64) >> np.int64(63))).astype(np.uint64)
    for k in range(MAX_VARINT_BYTES):
        rows = width > k
        if not rows.any():
            break
        byte = (zz[rows] >> np.uint64(7 * k)) & np.uint64(0x7F)
        more = (width[rows] > k + 1).astype(np.uint64) << np.uint64(7)
        out[pos[rows] + k] = (byte | more).astype(np.uint8)


def _varint_width(value: np.ndarray) -> np.ndarray:
    zz = ((value.astype(np.int64) << np.int64(1)) ^ (value.astype(np.int64) >> np.int64(63))).astype(np.uint64)
    width = np.ones(len(value), np.int64)
    for k in range(1, MAX_VARINT_BYTES):
        width += (zz >= (np.uint64(1) << np.uint64(7 * k))).astype(np.int64)
    return width


def encode_values(symbol: pa.Array, price: pa.Array, quantity: pa.Array,
                  event_ms: pa.Array, proc_ms: pa.Array, schema_id: int = TRADE_SCHEMA_ID) -> pa.Array:
    """Encode trade columns as wire values (header plus Avro body), vectorised."""
    sym_bytes = symbol.cast(pa.large_binary())
    s_off, s_data, _ = _binary_parts(sym_bytes)
    s_len = s_off[1:] - s_off[:-1]
    n = len(s_len)
    p = np.asarray(price.to_numpy(zero_copy_only=False), dtype="<f8")
    q = np.asarray(quantity.to_numpy(zero_copy_only=False), dtype="<f8")
    et = np.asarray(event_ms.to_numpy(zero_copy_only=False), dtype=np.int64)
    pt = np.asarray(proc_ms.to_numpy(zero_copy_only=False), dtype=np.int64)
    w_len, w_et, w_pt = _varint_width(s_len), _varint_width(et), _varint_width(pt)
    size = HEADER_BYTES + w_len + s_len + 16 + w_et + w_pt
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(size, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), np.uint8)
    base = offsets[:-1]
    header = np.array([MAGIC_BYTE, (schema_id >> 24) & 0xFF, (schema_id >> 16) & 0xFF,
                       (schema_id >> 8) & 0xFF, schema_id & 0xFF], np.uint8)
    out[(base[:, None] + np.arange(HEADER_BYTES)).reshape(-1)] = np.tile(header, n)
    pos = base + HEADER_BYTES
    _write_varint(out, pos, s_len, w_len)
    pos = pos + w_len
    total = int(s_len.sum())
    if total:
        dst = np.repeat(pos - np.concatenate([[0], np.cumsum(s_len)[:-1]]), s_len) + np.arange(total)
        src = np.repeat(s_off[:-1] - np.concatenate([[0], np.cumsum(s_len)[:-1]]), s_len) + np.arange(total)
        out[dst] = s_data[src]
    pos = pos + s_len
    floats = np.concatenate([p.view(np.uint8).reshape(n, 8), q.view(np.uint8).reshape(n, 8)], axis=1)
    out[(pos[:, None] + np.arange(16)).reshape(-1)] = floats.reshape(-1)
    pos = pos + 16
    _write_varint(out, pos, et, w_et)
    pos = pos + w_et
    _write_varint(out, pos, pt, w_pt)
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out.tobytes())]).cast(pa.binary())


def encode_trades(df: DataFrame, schema_id: int = TRADE_SCHEMA_ID,
                  keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Trades to keyed wire records: ``record_key`` = UTF-8 symbol, ``record_value`` = header + Avro body.

    ``df`` needs non-null ``symbol, price, quantity, event_time, processing_time``
    (timestamps, or ``*_ms`` epoch-millisecond longs when present).
    """
    cols = set(df.columns)
    et = F.col("event_time_ms") if "event_time_ms" in cols else F.unix_millis("event_time")
    pt = F.col("processing_time_ms") if "processing_time_ms" in cols else F.unix_millis("processing_time")
    staged = df.select(*keep, "symbol", "price", "quantity",
                       et.alias("_et"), pt.alias("_pt"))
    out_schema = T.StructType([f for f in staged.schema.fields if f.name in keep] + [
        T.StructField("record_key", T.BinaryType()), T.StructField("record_value", T.BinaryType())])

    def run(batches):
        for batch in batches:
            value = encode_values(batch.column("symbol"), batch.column("price"), batch.column("quantity"),
                                  batch.column("_et"), batch.column("_pt"), schema_id)
            key = batch.column("symbol").cast(pa.binary())
            cols_out = [batch.column(k) for k in keep] + [key, value]
            yield pa.RecordBatch.from_arrays(cols_out, names=list(keep) + ["record_key", "record_value"])

    return staged.mapInArrow(run, out_schema)
