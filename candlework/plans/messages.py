"""Jobs over the two topics read as tables: trade messages and the candle
changelog. Each reads `trade_messages` or `candle_changes` from the tables
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.operators import merge as G
from candlework.operators import messages as X
from candlework.plans.sql import utc_ts
from candlework.sources.tables import read_table

# Messages of a topic table decoded as text (invalid UTF-8 gives NULL), with
# whether the text is one JSON object.
TRADE_TEXT_CTE = """
msg AS (
  SELECT TRY(decode(value)) AS s FROM trade_messages
),
obj AS (SELECT s FROM msg WHERE TRY(json_valid(s)) AND json_type(s) = 'OBJECT')"""


def _typed(path: str, kind: str) -> str:
    t = f"json_type(s, '{path}')"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '{path}') AS INTEGER) END"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '{path}') AS BIGINT) END"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(s, '{path}') AS DOUBLE) END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(s, '{path}') WHEN {t} <> 'NULL' THEN json_extract(s, '{path}')::VARCHAR END"


def _trade_time_us(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{1,3}}') "
        rf"THEN epoch_us(try_strptime(substr({text}, 1, 19), '%Y-%m-%d %H:%M:%S')) "
        rf"+ CAST(rpad(substr({text}, 21), 3, '0') AS BIGINT) * 1000 END"
    )


TRADE_FIELDS_SQL = ",\n    ".join(
    f"{_typed('$.' + c, k)} AS {c}"
    for c, k in [
        ("contract_no", "str"),
        ("symbol", "str"),
        ("buyer", "int"),
        ("seller", "int"),
        ("quantity", "int"),
        ("rate", "double"),
        ("amount", "double"),
        ("trade_time", "str"),
        ("sector", "str"),
    ]
)

# Typed trades of trade_messages with the parsed time in `us`.
DECODED_TRADES_CTE = f"""{TRADE_TEXT_CTE},
fields AS (SELECT {TRADE_FIELDS_SQL} FROM obj),
decoded AS (SELECT *, {_trade_time_us('trade_time')} AS us FROM fields)"""


def _messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def decode_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades of the trade topic; untimed ones dropped."""
    return X.decode_trades(_messages(spark, tables_dir, "trade_messages"))


DECODE_TRADE_MESSAGES_SQL = f"""
WITH {DECODED_TRADES_CTE}
SELECT contract_no, symbol, buyer, seller, quantity, rate, amount, make_timestamp(us) AS trade_time, sector
FROM decoded WHERE us IS NOT NULL"""


def trade_ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade messages received, decoded and kept."""
    return X.trade_ingest_metrics(_messages(spark, tables_dir, "trade_messages"))


TRADE_INGEST_METRICS_SQL = f"""
WITH {DECODED_TRADES_CTE},
n AS (
  SELECT (SELECT count(*) FROM trade_messages) AS messages,
         (SELECT count(*) FROM decoded) AS decoded,
         (SELECT count(*) FROM decoded WHERE us IS NOT NULL) AS kept
)
SELECT messages, decoded, kept, messages - decoded AS malformed, decoded - kept AS untimed FROM n"""


def decode_candle_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle messages split into typed candles and rejects with a reason."""
    return X.decode_candles(_messages(spark, tables_dir, "candle_changes"))


_CANDLE_KEYS = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "volume",
                "turnover", "trade_count", "vwap", "sector"]
_CANDLE_KINDS = {"volume": "bigint", "trade_count": "bigint", "open": "double", "high": "double",
                 "low": "double", "close": "double", "turnover": "double", "vwap": "double"}
_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$'"


def _window_sql(c: str) -> str:
    return (
        f"CASE WHEN json_type(s, '$.{c}') = 'VARCHAR' AND regexp_matches(json_extract_string(s, '$.{c}'), {_ISO}) "
        f"THEN TRY_CAST(json_extract_string(s, '$.{c}') AS TIMESTAMPTZ) END"
    )


_CANDLE_VALUES = ",\n    ".join(
    (_window_sql(c) if c in ("window_start", "window_end") else _typed("$." + c, _CANDLE_KINDS.get(c, "str")))
    + f" AS v_{c}"
    for c in _CANDLE_KEYS
)
_MISSING = " OR ".join(f"NOT list_contains(keys, '{c}')" for c in _CANDLE_KEYS)
_NULLS = " OR ".join(f"json_type(s, '$.{c}') = 'NULL'" for c in _CANDLE_KEYS)
_BAD = " OR ".join(f"v_{c} IS NULL" for c in _CANDLE_KEYS)

# Candle messages with their reject reason and typed values.
DECODED_CANDLES_CTE = f"""
m AS (
  SELECT partition, "offset", TRY(decode(value)) AS s FROM candle_changes
),
o AS (
  SELECT partition, "offset", s,
    CASE WHEN s IS NOT NULL AND TRY(json_valid(s)) AND json_type(s) = 'OBJECT' THEN json_keys(s) END AS keys
  FROM m
),
v AS (SELECT *, {_CANDLE_VALUES} FROM o WHERE keys IS NOT NULL),
r AS (
  SELECT o.partition, o."offset", v.* EXCLUDE (partition, "offset", s, keys),
    CASE WHEN o.keys IS NULL THEN 'malformed'
         WHEN {_MISSING.replace('keys', 'o.keys')} THEN 'missing_field'
         WHEN {_NULLS.replace('json_type(s', 'json_type(o.s')} THEN 'null_field'
         WHEN {_BAD} THEN 'bad_type' END AS reject_reason
  FROM o LEFT JOIN v ON o.partition = v.partition AND o."offset" = v."offset"
)"""

DECODE_CANDLE_MESSAGES_SQL = f"""
WITH {DECODED_CANDLES_CTE}
SELECT partition, "offset",
  {", ".join(f"CASE WHEN reject_reason IS NULL THEN {utc_ts('v_' + c) if c in ('window_start', 'window_end') else 'v_' + c} END AS {c}" for c in _CANDLE_KEYS)},
  reject_reason
FROM r"""


def candle_ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle messages counted by outcome."""
    return X.candle_ingest_metrics(X.decode_candles(_messages(spark, tables_dir, "candle_changes")))


CANDLE_INGEST_METRICS_SQL = f"""
WITH {DECODED_CANDLES_CTE}
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages FROM r GROUP BY 1"""


def latest_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest accepted snapshot of each candle in the changelog."""
    decoded = X.decode_candles(_messages(spark, tables_dir, "candle_changes"))
    return G.latest_candles(decoded, valid=F.col("reject_reason").isNull())


LATEST_CANDLES_SQL = f"""
WITH {DECODED_CANDLES_CTE},
a AS (SELECT * FROM r WHERE reject_reason IS NULL),
w AS (
  SELECT *, row_number() OVER (PARTITION BY v_symbol, v_window_start ORDER BY partition DESC, "offset" DESC) AS rn
  FROM a
)
SELECT v_symbol AS symbol, {utc_ts('v_window_start')} AS window_start, {utc_ts('v_window_end')} AS window_end,
  v_open AS open, v_high AS high, v_low AS low, v_close AS close, v_volume AS volume, v_turnover AS turnover,
  v_trade_count AS trade_count, v_vwap AS vwap, v_sector AS sector, partition, "offset"
FROM w WHERE rn = 1"""
