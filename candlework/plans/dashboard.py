"""Dashboard and candle-table queries over the stored candle table.

Each job reads `candle_store` from the tables folder. The SQL constants state
the same results over the same tables and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import candles as C
from candlework.operators import market as M
from candlework.plans.sql import TRAILING_HOUR_CTE, half_up_cents, money_cents, utc_ts
from candlework.sources.tables import read_table

DEFAULT_SYMBOL = "IZXNR"
DEFAULT_SECTOR = "Energy"
DEFAULT_RANGE = ("2024-03-11 00:00:00", "2024-03-13 00:00:00")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candle_store")


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles, distinct symbols and the latest candle time."""
    return M.pipeline_health(_store(spark, tables_dir))


FEED_HEALTH_SQL = f"""
SELECT count(*) AS total_records, count(DISTINCT symbol) AS active_symbols,
       {utc_ts('max(window_start)')} AS last_update
FROM candle_store"""


def health_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The health panel with the alert level of each count."""
    return M.health_bands(_store(spark, tables_dir))


HEALTH_BANDS_SQL = f"""
SELECT count(*) AS total_records,
       CAST((count(*) >= 100)::INT + (count(*) >= 1000)::INT AS INT) AS records_level,
       count(DISTINCT symbol) AS active_symbols,
       CAST((count(DISTINCT symbol) >= 1)::INT AS INT) AS symbols_level,
       {utc_ts('max(window_start)')} AS last_update
FROM candle_store"""


def trailing_hour_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles of the trailing hour, all columns."""
    return M.trailing_window(_store(spark, tables_dir), "1 hour")


TRAILING_HOUR_CANDLES_SQL = f"""
WITH {TRAILING_HOUR_CTE}
SELECT symbol, {utc_ts('window_start')} AS window_start, {utc_ts('window_end')} AS window_end,
       open, high, low, close, volume, turnover, trade_count, vwap, sector,
       {utc_ts('ingested_at')} AS ingested_at, trade_date
FROM recent"""


def sector_avg_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean candle VWAP per sector over the trailing hour, highest first."""
    return M.sector_vwap(_store(spark, tables_dir), "1 hour")


MEAN_VWAP_SQL = half_up_cents(money_cents("vwap"), "count(vwap)")

SECTOR_AVG_VWAP_SQL = f"""
WITH {TRAILING_HOUR_CTE}
SELECT sector, {MEAN_VWAP_SQL} AS avg_vwap
FROM recent GROUP BY sector
ORDER BY avg_vwap DESC NULLS LAST, sector ASC NULLS FIRST"""


def sector_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's mean VWAP as a percentage of the total over sectors."""
    return M.sector_share(_store(spark, tables_dir), "1 hour")


SECTOR_SHARE_SQL = f"""
WITH {TRAILING_HOUR_CTE},
per_sector AS (SELECT sector, {MEAN_VWAP_SQL} AS avg_vwap FROM recent GROUP BY sector),
total AS (SELECT CAST(sum(CAST(avg_vwap AS DECIMAL(18,2))) AS DOUBLE) AS t FROM per_sector)
SELECT sector, avg_vwap, 100.0::DOUBLE * avg_vwap / total.t AS share_pct
FROM per_sector, total"""


def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and sector over the trailing hour: turnover, volume, mean
    VWAP and trades."""
    return M.symbol_activity(_store(spark, tables_dir), "1 hour")


SYMBOL_ACTIVITY_SQL = f"""
WITH {TRAILING_HOUR_CTE}
SELECT symbol, sector,
       CAST({money_cents('turnover')} AS DOUBLE) / CAST(100 AS DOUBLE) AS total_turnover,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       {MEAN_VWAP_SQL} AS avg_vwap,
       CAST(sum(trade_count) AS BIGINT) AS trades
FROM recent GROUP BY symbol, sector"""


def top_turnover_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten symbols with the highest trailing-hour turnover."""
    return M.top_by_turnover(_store(spark, tables_dir), 10, "1 hour")


TOP_TURNOVER_SYMBOLS_SQL = f"""
SELECT * FROM ({SYMBOL_ACTIVITY_SQL}) a
ORDER BY total_turnover DESC NULLS LAST, symbol ASC NULLS FIRST, sector ASC NULLS FIRST
LIMIT 10"""


def turnover_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's trailing-hour turnover and its alert level."""
    return M.turnover_bands(_store(spark, tables_dir), "1 hour")


TURNOVER_BANDS_SQL = f"""
WITH {TRAILING_HOUR_CTE},
t AS (SELECT symbol, sector, CAST({money_cents('turnover')} AS DOUBLE) / CAST(100 AS DOUBLE) AS total_turnover
      FROM recent GROUP BY symbol, sector)
SELECT symbol, sector, total_turnover,
       CAST((total_turnover >= 1000000)::INT + (total_turnover >= 10000000)::INT AS INT) AS turnover_level
FROM t"""


def candle_price_series(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One symbol's trailing-hour candles, oldest first."""
    return M.candle_series(_store(spark, tables_dir), symbol, "1 hour")


CANDLE_PRICE_SERIES_SQL = f"""
WITH {TRAILING_HOUR_CTE}
SELECT {utc_ts('window_start')} AS time, open, high, low, close
FROM recent WHERE symbol = '{DEFAULT_SYMBOL}' ORDER BY time"""


def volume_series(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One symbol's trailing-hour per-minute volume, oldest first."""
    return M.volume_series(_store(spark, tables_dir), symbol, "1 hour")


VOLUME_SERIES_SQL = f"""
WITH {TRAILING_HOUR_CTE}
SELECT {utc_ts('window_start')} AS time, volume
FROM recent WHERE symbol = '{DEFAULT_SYMBOL}' ORDER BY time"""


def live_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest stored candles over all symbols."""
    return M.live_ticker(_store(spark, tables_dir), 50)


LIVE_TICKER_SQL = f"""
SELECT symbol, {utc_ts('window_start')} AS window_start, open, high, low, close, volume, vwap, sector
FROM candle_store ORDER BY candle_store.window_start DESC, symbol ASC LIMIT 50"""


def symbol_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored symbols, ascending."""
    return M.list_symbols(_store(spark, tables_dir))


SYMBOL_LIST_SQL = """
SELECT DISTINCT symbol FROM candle_store ORDER BY symbol"""


def candle_scan(
    spark: SparkSession,
    tables_dir: str,
    sector: str | None = DEFAULT_SECTOR,
    symbol: str | None = None,
    start: str = DEFAULT_RANGE[0],
    end: str = DEFAULT_RANGE[1],
) -> DataFrame:
    """Stored candles of one sector (or one symbol) in [start, end)."""
    return M.candle_range(_store(spark, tables_dir), start, end, sector=sector, symbol=symbol)


CANDLE_SCAN_SQL = f"""
SELECT symbol, {utc_ts('window_start')} AS window_start, {utc_ts('window_end')} AS window_end,
       open, high, low, close, volume, turnover, trade_count, vwap, sector,
       {utc_ts('ingested_at')} AS ingested_at, trade_date
FROM candle_store
WHERE sector = '{DEFAULT_SECTOR}'
  AND epoch_us(window_start) >= epoch_us(TIMESTAMP '{DEFAULT_RANGE[0]}')
  AND epoch_us(window_start) < epoch_us(TIMESTAMP '{DEFAULT_RANGE[1]}')"""


def candle_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored candle labelled up, down or flat."""
    return C.candle_direction(_store(spark, tables_dir))


CANDLE_DIRECTION_SQL = f"""
SELECT symbol, {utc_ts('window_start')} AS window_start, open, close,
       CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down' ELSE 'flat' END AS direction
FROM candle_store"""


def rollup_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the 5-minute rollup of the stored candles."""
    return C.rollup_candles(_store(spark, tables_dir), "5 minutes")


def rollup_sql(width_us: int, source: str = "candle_store") -> str:
    """SQL of a rollup of 1-minute candles into epoch-aligned buckets."""
    return f"""
WITH b AS (SELECT *, epoch_us(window_start) - (epoch_us(window_start) % {width_us}) AS bus FROM {source}),
g AS (
  SELECT symbol, bus,
    arg_min(open, window_start) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, window_start) AS close,
    CAST(sum(volume) AS BIGINT) AS volume,
    CAST({money_cents('turnover')} AS DOUBLE) / CAST(100 AS DOUBLE) AS turnover,
    CAST(sum(trade_count) AS BIGINT) AS trade_count,
    arg_min(sector, window_start) AS sector
  FROM b GROUP BY symbol, bus
)
SELECT symbol, make_timestamp(bus) AS window_start, open, high, low, close, volume, turnover, trade_count,
       turnover / NULLIF(volume, 0) AS vwap, sector
FROM g"""


ROLLUP_5MIN_SQL = rollup_sql(300_000_000)


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candle per symbol and UTC date of the stored candles."""
    return C.daily_candles(_store(spark, tables_dir))


DAILY_CANDLES_SQL = rollup_sql(86_400_000_000)
