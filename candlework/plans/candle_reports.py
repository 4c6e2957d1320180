"""Reports over the stored candle table: audits of what the sink wrote, and regular series for charts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import audit as A
from candlework.operators import session_series as S
from candlework.plans.messages import LATEST_CANDLES_SQL, latest_candles
from candlework.plans.sql import utc_ts
from candlework.sources.tables import read_table


def stored_candle_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each candle's latest accepted snapshot is what the table holds."""
    return A.audit_candles(latest_candles(spark, tables_dir), read_table(spark, tables_dir, "candle_store"))


_UNEQUAL = ", ".join(
    f"CASE WHEN l.{c} IS DISTINCT FROM {utc_ts('c.' + c) if c == 'window_end' else 'c.' + c} THEN '{c}' END" for c in A.COMPARED
)

STORED_CANDLE_AUDIT_SQL = f"""
WITH d AS (
  SELECT l.symbol, l.window_start, c.symbol IS NULL AS missing, list_filter([{_UNEQUAL}], lambda x: x IS NOT NULL) AS differing
  FROM ({LATEST_CANDLES_SQL}) l LEFT JOIN candle_store c ON l.symbol = c.symbol AND l.window_start = {utc_ts('c.window_start')}
)
SELECT symbol, window_start, CASE WHEN missing THEN 'missing' WHEN len(differing) = 0 THEN 'current' ELSE 'stale' END AS status,
       CASE WHEN NOT missing THEN differing END AS differing
FROM d"""


def candle_write_lag(spark: SparkSession, tables_dir: str, alert_s: float = 300) -> DataFrame:
    """How late candles were written, per day."""
    return A.write_lag(read_table(spark, tables_dir, "candle_store"), alert_s)


CANDLE_WRITE_LAG_SQL = """
WITH l AS (SELECT trade_date, (epoch_us(ingested_at) - epoch_us(window_end)) / 1000000.0::DOUBLE AS lag FROM candle_store),
c AS (SELECT *, 100 * count(*) OVER (PARTITION BY trade_date ORDER BY lag) AS reached, count(*) OVER (PARTITION BY trade_date) AS n FROM l)
SELECT trade_date, count(*) AS candles, min(lag) FILTER (reached >= 50 * n) AS median_s, min(lag) FILTER (reached >= 95 * n) AS p95_s,
       max(lag) AS max_s, count(*) FILTER (lag > 300) AS late
FROM c GROUP BY trade_date"""


def filled_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A candle for every symbol and session minute."""
    return S.fill_candles(read_table(spark, tables_dir, "candle_store"))


_STORE_CTE = f"c AS (SELECT * REPLACE ({utc_ts('window_start')} AS window_start, {utc_ts('window_end')} AS window_end) FROM candle_store)"
_IN_SESSION = "isodow(window_start) <= 5 AND hour(window_start) BETWEEN 11 AND 14"

FILLED_CANDLES_SQL = f"""
WITH {_STORE_CTE},
days AS (SELECT DISTINCT CAST(window_start AS DATE) AS d FROM c WHERE {_IN_SESSION}),
minutes AS (SELECT d + to_minutes(CAST(660 + i AS BIGINT)) AS t FROM days, range(240) r(i)),
grid AS (SELECT s.symbol, t FROM (SELECT DISTINCT symbol FROM c) s, minutes WHERE t <= (SELECT max(window_start) FROM c)),
f AS (SELECT g.symbol, g.t, c.close, c.sector, c.window_start FROM grid g ASOF JOIN c ON g.symbol = c.symbol AND g.t >= c.window_start)
SELECT symbol, window_start, window_end, open, high, low, close, volume, turnover, trade_count, vwap, sector, false AS filled FROM c
UNION ALL
SELECT symbol, t, t + INTERVAL 1 MINUTE, close, close, close, close, 0, 0, 0, NULL, sector, true FROM f WHERE t > window_start"""


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's average share of volume per 5 minutes of the session."""
    return S.volume_profile(read_table(spark, tables_dir, "candle_store"))


INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH {_STORE_CTE},
v AS (
  SELECT symbol, CAST(window_start AS DATE) AS d, CAST((hour(window_start) * 60 + minute(window_start) - 660) // 5 AS INTEGER) AS bucket, sum(volume) AS v
  FROM c WHERE {_IN_SESSION} GROUP BY ALL
),
days AS (SELECT symbol, d, sum(v) AS v FROM v GROUP BY ALL HAVING sum(v) <> 0),
s AS (
  SELECT days.symbol, CAST(i AS INTEGER) AS bucket, count(*) AS days, avg(coalesce(v.v, 0)::DOUBLE / days.v) AS share
  FROM days CROSS JOIN range(48) r(i) LEFT JOIN v ON v.symbol = days.symbol AND v.d = days.d AND v.bucket = i GROUP BY ALL
)
SELECT *, sum(share) OVER (PARTITION BY symbol ORDER BY bucket) AS cumulative_share FROM s"""


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market's level at every minute."""
    return S.market_index(*(read_table(spark, tables_dir, t) for t in ("candle_store", "instruments", "sector_weights")))


MARKET_INDEX_SQL = f"""
WITH {_STORE_CTE},
members AS (
  SELECT i.symbol, i.base_price, coalesce(w.weight, 0.02) * i.avg_volume AS weight
  FROM instruments i LEFT JOIN sector_weights w ON i.sector = w.sector WHERE i.base_price > 0 AND i.avg_volume IS NOT NULL
),
m AS (SELECT c.symbol, c.window_start, c.close FROM c SEMI JOIN members ON c.symbol = members.symbol),
minutes AS (SELECT window_start AS t, count(*) AS traded FROM m GROUP BY ALL),
grid AS (SELECT t, traded, symbol, base_price, weight FROM minutes, members),
r AS (
  SELECT g.t, g.traded, g.weight, coalesce(m.close / g.base_price, 1) AS ratio
  FROM grid g ASOF LEFT JOIN m ON g.symbol = m.symbol AND g.t >= m.window_start
),
x AS (SELECT t, traded, 100 * sum(weight * ratio) / NULLIF(sum(weight), 0) AS index_value FROM r GROUP BY ALL),
days AS (SELECT CAST(t AS DATE) AS d, arg_max(index_value, t) AS final FROM x GROUP BY ALL),
before AS (SELECT d, lag(final) OVER (ORDER BY d) AS previous FROM days)
SELECT t AS window_start, index_value, traded, 100 * (index_value / previous - 1) AS change_pct FROM x JOIN before ON CAST(t AS DATE) = d"""
