"""Raw exchange messages to trades.

A message is one JSON text. Parsing uses Spark's VARIANT type
(``try_parse_json``) so the JSON type of each field can be tested, not only
its text: ``s`` must be a string, ``T`` an integer, and ``p``/``q`` a JSON
number or numeric text. Every message gets exactly one outcome, so rejects can
be counted next to accepted trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.plan import bounded_broadcast

ACCEPTED = "accepted"
BAD_JSON = "bad_json"
NOT_TRADE = "not_trade"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"

# Numeric text: optional sign, digits with single underscores between them, an
# optional fraction and exponent; or nan / inf / infinity in any case.
DECIMAL_TEXT = r"^[+-]?(([0-9](_?[0-9])*)?\.[0-9](_?[0-9])*|[0-9](_?[0-9])*\.?)([eE][+-]?[0-9](_?[0-9])*)?$"
SPECIAL_TEXT = r"^[+-]?(nan|inf|infinity)$"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_json(text: Column) -> Column:
    """The one JSON value that ``text`` holds, or null if it holds anything else.

    Spark's parser stops after a complete value. Inside an array, followed by the
    text's hash, any rest of the text would move or break the hash.
    """
    mark = F.md5(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(framed, "$[1]", "string") == mark
    return F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))


def _field_columns(v: Column, name: str) -> list[Column]:
    raw = F.try_variant_get(v, f"$.{name}", "variant")
    return [raw.isNotNull().alias(f"{name}_present"), F.schema_of_variant(raw).alias(f"{name}_kind"),
            F.try_variant_get(v, f"$.{name}", "string").alias(f"{name}_text")]


def _numeric(name: str) -> tuple[Column, Column]:
    """(is valid, value as double) for a price or quantity field from its kind and text."""
    kind = F.col(f"{name}_kind")
    is_number = kind.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    text = F.regexp_replace(F.col(f"{name}_text"), r"^\s+|\s+$", "")
    is_text = kind == "STRING"
    decimal_ok = is_text & text.rlike(DECIMAL_TEXT)
    lowered = F.lower(text)
    special_ok = is_text & lowered.rlike(SPECIAL_TEXT)
    special = (F.when(lowered.rlike(r"^[+]?nan$|^-nan$"), F.lit(float("nan")))
               .when(lowered.startswith("-"), F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    value = (F.when(is_number, F.col(f"{name}_text").try_cast("double"))
             .when(decimal_ok, F.regexp_replace(text, "_", "").try_cast("double"))
             .when(special_ok, special))
    return F.coalesce(is_number | decimal_ok | special_ok, F.lit(False)), value


def classify_messages(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``outcome`` and the parsed trade fields (``symbol, price, quantity, event_time_ms``).

    The JSON text is parsed once; each field's presence, JSON type and text
    are read from the variant in one projection, and the rules run on those
    plain columns.
    """
    parsed = df.withColumn("_v", parse_json(F.col(column)))
    v = F.col("_v")
    fields = parsed.select(
        "*", v.isNull().alias("_bad_json"), F.schema_of_variant(v).alias("_root_kind"),
        *_field_columns(v, "e"), *_field_columns(v, "s"), *_field_columns(v, "p"), *_field_columns(v, "q"),
        *_field_columns(v, "T"), F.try_variant_get(v, "$.T", "bigint").alias("T_value"))
    e_ok = F.coalesce((F.col("e_kind") == "STRING") & (F.col("e_text") == "trade"), F.lit(False))
    t_kind = F.col("T_kind")
    t_ok = F.coalesce(t_kind.isin(*INTEGER_TYPES) & F.col("T_value").isNotNull(), F.lit(False))
    p_ok, price = _numeric("p")
    q_ok, quantity = _numeric("q")
    s_ok = F.coalesce(F.col("s_kind") == "STRING", F.lit(False))
    outcome = (F.when(F.col("_bad_json"), F.lit(BAD_JSON))
               .when(~F.coalesce(F.col("_root_kind").startswith("OBJECT"), F.lit(False)) | ~e_ok, F.lit(NOT_TRADE))
               .when(~(F.col("s_present") & F.col("p_present") & F.col("q_present") & F.col("T_present")),
                     F.lit(MISSING_KEY))
               .when(~(s_ok & t_ok & p_ok & q_ok), F.lit(BAD_VALUE))
               .otherwise(F.lit(ACCEPTED)))
    classified = fields.select("*", outcome.alias("outcome"), price.alias("_price"), quantity.alias("_quantity"))
    accepted = F.col("outcome") == ACCEPTED
    return classified.select(
        *df.columns, "outcome",
        F.when(accepted, F.col("s_text")).alias("symbol"),
        F.when(accepted, F.col("_price")).alias("price"),
        F.when(accepted, F.col("_quantity")).alias("quantity"),
        F.when(accepted, F.col("T_value")).alias("event_time_ms"))


def parse_trades(df: DataFrame, now: str, column: str = "payload", key: str = "recv_seq") -> DataFrame:
    """Accepted trade messages as trades, stamped with ``processing_time = now``.

    Each message yields zero or one trade through a generator, so the
    acceptance rules run once per message rather than being copied into a
    pushed-down filter.
    """
    classified = classify_messages(df, column)
    trade = F.struct("symbol", "price", "quantity", "event_time_ms")
    one = F.when(F.col("outcome") == ACCEPTED, F.array(trade)).otherwise(F.array().cast("array<" + _TRADE_TYPE + ">"))
    trades = classified.select(key, F.inline(one))
    ms = F.col("event_time_ms")
    limit = 9_223_372_036_854_775
    now_ts = F.to_timestamp(F.lit(now))
    return trades.select(key, "symbol", "price", "quantity",
                         F.when(ms.between(-limit, limit), F.timestamp_millis(ms)).alias("event_time"),
                         now_ts.alias("processing_time"), "event_time_ms",
                         F.unix_millis(now_ts).alias("processing_time_ms"))


_TRADE_TYPE = "struct<symbol:string,price:double,quantity:double,event_time_ms:bigint>"


def tracked_trades(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Trades of pairs listed in the seed, matched exactly (case and spaces count)."""
    listed = bounded_broadcast(pairs.select(F.col("symbol_code").alias("symbol"))
                               .where(F.col("symbol").isNotNull()).distinct())
    return trades.join(listed, "symbol", "left_semi")


def reject_summary(df: DataFrame, column: str = "payload") -> DataFrame:
    """Messages per parse outcome; the counts add up to the input's row count."""
    return classify_messages(df, column).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
