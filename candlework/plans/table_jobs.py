"""Jobs that maintain the stored candle table and its 5-minute rollup.

The jobs never write into the tables folder: each starts from a copy of
`candle_store` laid out as a date-partitioned table in the work area (the
cluster's checkpoint folder), applies its change there and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.operators import candles as C
from candlework.operators import merge as G
from candlework.operators import messages as X
from candlework.plans.dashboard import rollup_sql
from candlework.plans.sql import utc_ts
from candlework.schemas import STORED_CANDLE_SCHEMA
from candlework.plans.trade_log import trade_candles
from candlework.sources.candle_table import (
    read_candle_table,
    refresh_rollup_table,
    refresh_rollup_table_runs,
    upsert_candles,
    working_candle_table,
)
from candlework.sources.tables import new_work_dir, read_table


def candle_table_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored candles partitioned by trade_date, each date's files
    sorted by symbol and window_start; returns the new table.

    The new layout is written to a fresh folder, so the old one stays whole
    until the caller switches to the returned table.
    """
    path = working_candle_table(spark, tables_dir, "candle-layout")
    return read_candle_table(spark, path, STORED_CANDLE_SCHEMA)


CANDLE_TABLE_LAYOUT_SQL = """
SELECT symbol, make_timestamp(epoch_us(window_start)) AS window_start, make_timestamp(epoch_us(window_end)) AS window_end,
       open, high, low, close, volume, turnover, trade_count, vwap, sector,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at, trade_date
FROM candle_store"""


def candle_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge candles rebuilt from the trade log into the candle table."""
    table = working_candle_table(spark, tables_dir, "candle-batch-upsert")
    fresh = C.storable_candles(trade_candles(spark, tables_dir))
    return upsert_candles(spark, table, fresh)


def _candle_batch_upsert_rows_sql() -> str:
    from candlework.plans.sql import TIMED_TRADES_CTE, candles_from_timed, merged_store_rows

    return merged_store_rows(f"{TIMED_TRADES_CTE}, {candles_from_timed(60_000_000)}, fresh AS (SELECT * FROM candles)")


# The table after candle_batch_upsert, without the write time.
CANDLE_BATCH_UPSERT_ROWS_SQL = _candle_batch_upsert_rows_sql()


def trade_topic_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild candles from the trade topic read as a table and merge them
    into the candle table."""
    table = working_candle_table(spark, tables_dir, "topic-backfill")
    trades = X.decode_trades(read_table(spark, tables_dir, "trade_messages"))
    fresh = C.storable_candles(C.ohlcv(trades))
    return upsert_candles(spark, table, fresh)


def _trade_topic_backfill_rows_sql() -> str:
    from candlework.plans.sql import candles_from_timed, merged_store_rows
    from candlework.plans.streams import decoded_timed_cte

    return merged_store_rows(f"{decoded_timed_cte()}, {candles_from_timed(60_000_000)}, fresh AS (SELECT * FROM candles)")


def rollup_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh the rollup buckets inside [as_of - 1 hour, as_of - 5 minutes),
    as_of being UTC text such as '2024-03-20 15:00:00' or by default the
    latest window_end; writes them into a rollup table and returns the
    refreshed rows."""
    candles = read_table(spark, tables_dir, "candle_store")
    anchor = None if as_of is None else _utc_instant(as_of)
    table = new_work_dir(spark, "rollup")
    return refresh_rollup_table(spark, table, candles, anchor)


def _utc_instant(text: str):
    import datetime as dt

    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


ROLLUP_REFRESH_SQL = f"""
WITH a AS (SELECT epoch_us(max(window_end)) AS asof FROM candle_store),
src AS (
  SELECT c.* FROM candle_store c, a
  WHERE epoch_us(c.window_start) - (epoch_us(c.window_start) % 300000000) >= a.asof - 3600000000
    AND epoch_us(c.window_start) - (epoch_us(c.window_start) % 300000000) + 300000000 <= a.asof - 300000000
)
SELECT * FROM ({rollup_sql(300_000_000, 'src')})"""


def rollup_refresh_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup refresh of every scheduled run in `refresh_runs`, each at its
    own time; the rows each run wrote."""
    runs = read_table(spark, tables_dir, "refresh_runs")
    return refresh_rollup_table_runs(spark, new_work_dir(spark, "rollup-runs"), read_table(spark, tables_dir, "candle_store"), runs)


ROLLUP_REFRESH_AS_OF_SQL = f"""
SELECT r.run_id, {utc_ts('r.as_of')} AS as_of, b.*
FROM refresh_runs r JOIN ({rollup_sql(300_000_000)}) b
  ON epoch_us(b.window_start) >= epoch_us(r.as_of) - 3600000000
  AND epoch_us(b.window_start) + 300000000 <= epoch_us(r.as_of) - 300000000"""


# The table after trade_topic_backfill, without the write time.
TRADE_TOPIC_BACKFILL_ROWS_SQL = _trade_topic_backfill_rows_sql()
