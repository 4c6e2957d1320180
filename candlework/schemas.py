"""Fixed schemas of trades, messages and candles.

Schemas are declared once here and never inferred.
"""

from pyspark.sql import types as T

# Raw trade as exported or published: nine columns, trade_time as text.
RAW_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("contract_no", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("buyer", T.IntegerType()),
        T.StructField("seller", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("trade_time", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)
RAW_TRADE_COLUMNS = [f.name for f in RAW_TRADE_SCHEMA.fields]

# Trade after its time is parsed.
TRADE_SCHEMA = T.StructType(
    [
        f if f.name != "trade_time" else T.StructField("trade_time", T.TimestampType())
        for f in RAW_TRADE_SCHEMA.fields
    ]
)

# The twelve fields of a candle, in output order.
CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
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
CANDLE_COLUMNS = [f.name for f in CANDLE_SCHEMA.fields]

# A stored candle: no nulls, trade_count narrowed to int, plus write time and
# the partition column.
STORED_CANDLE_SCHEMA = T.StructType(
    [
        f if f.name != "trade_count" else T.StructField("trade_count", T.IntegerType())
        for f in CANDLE_SCHEMA.fields
    ]
    + [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("trade_date", T.DateType()),
    ]
)
# Largest trade_count a stored candle can hold.
MAX_STORED_COUNT = 2**31 - 1
STORED_CANDLE_COLUMNS = [f.name for f in STORED_CANDLE_SCHEMA.fields]

# Rollup candles carry no window_end and an unrounded vwap.
ROLLUP_COLUMNS = [c for c in CANDLE_COLUMNS if c != "window_end"]
# A stored rollup row, with its partition column.
ROLLUP_TABLE_SCHEMA = T.StructType(
    [f for f in CANDLE_SCHEMA.fields if f.name != "window_end"] + [T.StructField("trade_date", T.DateType())]
)

CANDLE_KEY = ["symbol", "window_start"]

# Candles built from trades, as written by the batch job: the twelve fields
# plus the partition column.
CANDLE_TABLE_SCHEMA = T.StructType(CANDLE_SCHEMA.fields + [T.StructField("trade_date", T.DateType())])

# A message as a topic consumer receives it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The file form of a candle topic: messages tagged with the micro-batch
# that emitted them.
TOPIC_FILE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

INSTRUMENT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("avg_volume", T.LongType()),
        T.StructField("sector", T.StringType()),
    ]
)

SECTOR_WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# The stored version of each candle in the changelog upsert's versions table.
CANDLE_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("trade_date", T.DateType()),
    ]
)
