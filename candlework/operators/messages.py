"""Encoding and decoding of trade and candle messages.

A message is `(key, value, topic, partition, offset, timestamp)` with the
symbol as key and a JSON object as value. Decoding never fails a job: bad
trade fields become null, and bad candle messages become rejects with a
reason instead of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlework.functions.times import parse_trade_time
from candlework.schemas import CANDLE_COLUMNS, MAX_STORED_COUNT, RAW_TRADE_COLUMNS, RAW_TRADE_SCHEMA

# ISO-8601 date-time with seconds optional and a zone: Z or an offset.
ISO_WITH_ZONE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
# Timestamp format of candle messages, e.g. 2024-03-18T11:00:00.000Z.
CANDLE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Types of the candle payload fields as they travel in JSON.
CANDLE_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("turnover", T.DoubleType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("sector", T.StringType()),
    ]
)
# The same fields read as raw text, to tell a JSON null from a wrong type.
CANDLE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CANDLE_COLUMNS])

# "NaN" and "Infinity" are text, not numbers.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}

REJECT_REASONS = ["malformed", "missing_field", "null_field", "bad_type"]


def _utf8_key(symbol: Column) -> Column:
    return F.when(symbol.isNotNull(), symbol.cast("binary"))


def encode_trades(raw_trades: DataFrame) -> DataFrame:
    """One message per trade: key = symbol bytes (null for a null symbol),
    value = JSON object of the nine fields, trade_time as its original text.
    Null fields are left out of the JSON."""
    payload = F.to_json(F.struct(*[F.col(c) for c in RAW_TRADE_COLUMNS]))
    return raw_trades.select(_utf8_key(F.col("symbol")).alias("key"), payload.alias("value"))


def message_text(value: Column) -> Column:
    """A message value as UTF-8 text with invalid bytes replaced."""
    return F.make_valid_utf8(value.cast("string"))


# No message holds this key, which is new in every process.
_AFTER = uuid.uuid4().hex


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else (null or false otherwise).

    Spark's parsers stop after the first value, so the text is read as the
    first of two fields: only if it is a single value is the second one found.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit(f',"{_AFTER}":0}}')))
    return (keys == F.array(F.lit(""), F.lit(_AFTER))) & text.rlike(r"^[ \t\r\n]*\{")


def decode_trade_payloads(messages: DataFrame) -> DataFrame:
    """Every message whose value is a JSON object, as nine raw trade fields.

    Missing, null or wrongly typed fields (text for a number, a fraction for
    an integer) become null; unknown keys are ignored; the key is ignored.
    """
    text = message_text(F.col("value"))
    objects = messages.select(text.alias("_text")).where(is_json_object(F.col("_text")))
    parsed = objects.select(F.from_json("_text", RAW_TRADE_SCHEMA, STRICT_NUMBERS).alias("_t"))
    return parsed.select(*[F.col("_t").getField(c).alias(c) for c in RAW_TRADE_COLUMNS])


def decode_trades(messages: DataFrame) -> DataFrame:
    """Typed trades from trade messages; those without a parsable time are
    dropped, nothing else is."""
    raw = decode_trade_payloads(messages)
    return raw.withColumn("trade_time", parse_trade_time(F.col("trade_time"))).where(
        F.col("trade_time").isNotNull()
    )


def with_trades(messages: DataFrame) -> DataFrame:
    """All messages with `trade`, the typed trade that decode_trades makes of
    each, or null where it makes none."""
    text = message_text(F.col("value"))
    raw = messages.withColumn("_t", F.when(is_json_object(text), F.from_json(text, RAW_TRADE_SCHEMA, STRICT_NUMBERS)))
    timed = raw.withColumn("_time", parse_trade_time(F.col("_t.trade_time")))
    trade = F.struct(*[(F.col("_time") if c == "trade_time" else F.col("_t")[c]).alias(c) for c in RAW_TRADE_COLUMNS])
    return timed.withColumn("trade", F.when(F.col("_time").isNotNull(), trade)).drop("_t", "_time")


def trade_ingest_metrics(messages: DataFrame) -> DataFrame:
    """One row: messages received, decoded as JSON objects, and kept with a
    parsable trade time, plus the malformed and untimed differences."""
    text = message_text(F.col("value"))
    obj = is_json_object(text)
    typed_time = F.from_json(text, "trade_time string").getField("trade_time")
    kept = obj & parse_trade_time(typed_time).isNotNull()
    counts = messages.select(obj.alias("_obj"), kept.alias("_kept")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce(F.col("_obj"), F.lit(False))).alias("decoded"),
        F.count_if(F.coalesce(F.col("_kept"), F.lit(False))).alias("kept"),
    )
    return counts.select(
        "messages",
        "decoded",
        "kept",
        (F.col("messages") - F.col("decoded")).alias("malformed"),
        (F.col("decoded") - F.col("kept")).alias("untimed"),
    )


def encode_candles(candles: DataFrame) -> DataFrame:
    """One message per candle: key = symbol bytes, value = JSON object of the
    twelve fields with UTC ISO-8601 window times; null fields are left out."""
    payload = F.to_json(
        F.struct(*[F.col(c) for c in CANDLE_COLUMNS]),
        {"timestampFormat": CANDLE_TIME_FORMAT, "timeZone": "UTC"},
    )
    return candles.select(_utf8_key(F.col("symbol")).alias("key"), payload.alias("value"))


def _parse_window(text: Column) -> Column:
    return F.when(text.rlike(ISO_WITH_ZONE_PATTERN), F.try_to_timestamp(text))


def decode_candles(messages: DataFrame) -> DataFrame:
    """Split candle messages into typed candles and rejects.

    reject_reason is the first that applies: 'malformed' (null value, not
    UTF-8, not JSON or not an object), 'missing_field' (a key of the twelve
    is absent), 'null_field' (one of them is null) or 'bad_type' (a number
    that is not numeric, a volume or trade_count that is not an integer, a
    window that is not ISO-8601 text with a zone). Rejected rows keep their
    partition and offset and have null candle fields.
    """
    raw = F.col("value").cast("string")
    keys = F.when(is_json_object(raw), F.json_object_keys(raw))
    required = F.array(*[F.lit(c) for c in CANDLE_COLUMNS])
    staged = messages.select(
        "partition",
        "offset",
        raw.alias("_text"),
        (F.col("value").isNull() | ~F.is_valid_utf8(raw) | keys.isNull()).alias("_malformed"),
        F.size(F.array_except(required, F.coalesce(keys, F.array().cast("array<string>")))).alias("_missing"),
    )
    typed = F.from_json("_text", CANDLE_WIRE_SCHEMA, STRICT_NUMBERS)
    text = F.from_json("_text", CANDLE_TEXT_SCHEMA)
    parsed = staged.select(
        "partition", "offset", "_malformed", "_missing", typed.alias("_v"), text.alias("_s")
    )
    any_null = F.lit(False)
    bad_type = F.lit(False)
    values = {}
    for f in CANDLE_WIRE_SCHEMA.fields:
        as_text = F.col("_s").getField(f.name)
        any_null = any_null | as_text.isNull()
        value = F.col("_v").getField(f.name)
        if f.name in ("window_start", "window_end"):
            value = _parse_window(value)
        bad_type = bad_type | value.isNull()
        values[f.name] = value
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("_missing") > 0, F.lit("missing_field"))
        .when(any_null, F.lit("null_field"))
        .when(bad_type, F.lit("bad_type"))
    )
    with_reason = parsed.withColumn("reject_reason", reason)
    return with_reason.select(
        "partition",
        "offset",
        *[F.when(F.col("reject_reason").isNull(), values[c]).alias(c) for c in CANDLE_COLUMNS],
        "reject_reason",
    )


def refuse_unstorable(decoded: DataFrame) -> DataFrame:
    """Decoded candle messages with the reason 'out_of_range' for accepted ones
    whose trade_count exceeds the candle table's integer column."""
    too_large = F.when(F.col("trade_count") > MAX_STORED_COUNT, "out_of_range")
    return decoded.withColumn("reject_reason", F.coalesce("reject_reason", too_large))


def accepted_candles(decoded: DataFrame) -> DataFrame:
    """Decoded candle messages without a reject reason.

    Spark pushes this filter into the decoding projection and evaluates the
    JSON checks once per referenced field there; persist `decoded` first when
    it feeds several outputs, or collapse with latest_candles(valid=...).
    """
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_candles(decoded: DataFrame) -> DataFrame:
    """Decoded candle messages with a reject reason (the quarantine)."""
    return decoded.where(F.col("reject_reason").isNotNull()).select("partition", "offset", "reject_reason")


def ingest_metrics(checked: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """Rows per outcome of a checked DataFrame: 'accepted' or its reason."""
    outcome = F.coalesce(F.col(reason), F.lit("accepted"))
    return checked.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


def candle_ingest_metrics(decoded: DataFrame) -> DataFrame:
    """Candle messages per outcome: 'accepted' or the reject reason."""
    return ingest_metrics(decoded)
