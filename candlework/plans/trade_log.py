"""Jobs over the raw trade log: candles, the trade-based dashboard panels and
the trade-table transforms.

Each job reads `trade_log` (and `instruments` or `sector_weights` where
named) from the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import candles as C
from candlework.operators import market as M
from candlework.operators import trades as T
from candlework.plans.sql import TIMED_TRADES_CTE, candles_from_timed, half_up_cents, money_cents
from candlework.schemas import CANDLE_TABLE_SCHEMA
from candlework.sources.candle_table import copy_table, read_candle_table
from candlework.sources.files import write_trades_csv
from candlework.sources.tables import new_work_dir, read_table, read_trade_log as scan_trade_log, table_path

MINUTE_US = 60_000_000


def raw_trades(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The trade log with the fixed nine-column schema: `trade_log` of the
    folder as Parquet, or with fmt="csv" the headed CSV files (for example
    one per day) in the folder `trade_log`, where a non-numeric value in a
    numeric column fails the job."""
    if fmt == "csv":
        return scan_trade_log(spark, f"{tables_dir.rstrip('/')}/trade_log", fmt="csv")
    return scan_trade_log(spark, table_path(tables_dir, "trade_log"))


def timed_trades(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Trades whose time parses; the only filter applied to trades."""
    return T.parse_trade_times(raw_trades(spark, tables_dir, fmt))


def trade_candles(spark: SparkSession, tables_dir: str, width: str = "1 minute", fmt: str = "parquet") -> DataFrame:
    """OHLCV candles of the trade log."""
    return C.ohlcv(timed_trades(spark, tables_dir, fmt), width)


def read_trade_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scan of the trade log: all rows, repeats kept, nothing parsed."""
    return raw_trades(spark, tables_dir)


READ_TRADE_LOG_SQL = """
SELECT contract_no, symbol, buyer, seller, quantity, rate, amount, trade_time, sector FROM trade_log"""


def parse_trade_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with trade_time parsed; unparsable times dropped."""
    return timed_trades(spark, tables_dir)


PARSE_TRADE_TIMES_SQL = f"""
WITH {TIMED_TRADES_CTE}
SELECT contract_no, symbol, buyer, seller, quantity, rate, amount, ts AS trade_time, sector FROM timed"""


def trade_log_to_candles(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Batch job: trade log -> 1-minute candles -> date-partitioned table.

    Returns the candle table as written.
    """
    path = copy_table(spark, trade_candles(spark, tables_dir, fmt=fmt), "trade-candles")
    return read_candle_table(spark, path, CANDLE_TABLE_SCHEMA)


TRADE_LOG_TO_CANDLES_SQL = f"""
WITH {TIMED_TRADES_CTE}, {candles_from_timed(MINUTE_US)}
SELECT *, CAST(window_start AS DATE) AS trade_date FROM candles"""


def ohlcv_5min_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute candles straight from the trade log."""
    return trade_candles(spark, tables_dir, "5 minutes")


OHLCV_5MIN_FROM_TRADES_SQL = f"""
WITH {TIMED_TRADES_CTE}, {candles_from_timed(5 * MINUTE_US)}
SELECT * FROM candles"""


def trades_to_top_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 panel computed from raw trades via 1-minute candles."""
    return M.top_by_turnover(trade_candles(spark, tables_dir), 10, "1 hour")


TRADE_CANDLES_TRAILING_HOUR_CTE = f"""{TIMED_TRADES_CTE}, {candles_from_timed(MINUTE_US)},
anchor AS (SELECT max(window_start) AS m FROM candles),
recent AS (SELECT c.* FROM candles c, anchor WHERE c.window_start BETWEEN anchor.m - INTERVAL 1 HOUR AND anchor.m)"""

TRADES_TO_TOP_TURNOVER_SQL = f"""
WITH {TRADE_CANDLES_TRAILING_HOUR_CTE}
SELECT symbol, sector,
       CAST({money_cents('turnover')} AS DOUBLE) / CAST(100 AS DOUBLE) AS total_turnover,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       {half_up_cents(money_cents('vwap'), 'count(vwap)')} AS avg_vwap,
       CAST(sum(trade_count) AS BIGINT) AS trades
FROM recent GROUP BY symbol, sector
ORDER BY total_turnover DESC NULLS LAST, symbol ASC NULLS FIRST, sector ASC NULLS FIRST
LIMIT 10"""


def trades_to_sector_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector panel computed from raw trades via 1-minute candles."""
    return M.sector_vwap(trade_candles(spark, tables_dir), "1 hour")


TRADES_TO_SECTOR_VWAP_SQL = f"""
WITH {TRADE_CANDLES_TRAILING_HOUR_CTE}
SELECT sector, {half_up_cents(money_cents('vwap'), 'count(vwap)')} AS avg_vwap
FROM recent GROUP BY sector
ORDER BY avg_vwap DESC NULLS LAST, sector ASC NULLS FIRST"""


def check_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each freshly built candle with the reason the table would refuse it."""
    return C.check_candles(trade_candles(spark, tables_dir))


CHECK_CANDLES_SQL = f"""
WITH {TIMED_TRADES_CTE}, {candles_from_timed(MINUTE_US)}
SELECT symbol, window_start,
  CASE WHEN symbol IS NULL OR window_start IS NULL OR window_end IS NULL OR open IS NULL OR high IS NULL
         OR low IS NULL OR close IS NULL OR volume IS NULL OR turnover IS NULL OR trade_count IS NULL
         OR vwap IS NULL OR sector IS NULL THEN 'null_field' END AS reject_reason
FROM candles"""


def derive_amount(spark: SparkSession, tables_dir: str, min_lot: int = 10) -> DataFrame:
    """Quantity raised to the minimum lot and amount recomputed in cents."""
    return T.derive_amount(raw_trades(spark, tables_dir), min_lot)


DERIVE_AMOUNT_SQL = """
WITH q AS (SELECT contract_no, rate, CASE WHEN quantity IS NOT NULL THEN greatest(quantity, 10) END AS quantity
           FROM trade_log)
SELECT contract_no, rate, quantity,
  CAST(round(CAST(rate AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(10,0)), 2) AS DOUBLE) AS amount
FROM q"""


def tag_session(
    spark: SparkSession,
    tables_dir: str,
    open_time: str = "11:00",
    hours: float = 4,
    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4),
) -> DataFrame:
    """Timed trades tagged with trade date, trading day and session position;
    the session opens at `open_time` UTC for `hours` on `weekdays` (0 is
    Monday)."""
    return T.tag_session(timed_trades(spark, tables_dir), open_time, hours, weekdays)


TAG_SESSION_SQL = f"""
WITH {TIMED_TRADES_CTE},
x AS (
  SELECT contract_no, ts, CAST(ts AS DATE) AS d,
         isodow(CAST(ts AS DATE)) <= 5 AS td,
         (us % 86400000000) - 39600000000 AS since_open
  FROM timed
)
SELECT contract_no, ts AS trade_time, d AS trade_date, td AS is_trading_day,
       (td AND since_open >= 0 AND since_open < 14400000000) AS in_session,
       CASE WHEN td AND since_open >= 0 AND since_open < 14400000000
            THEN CAST(since_open AS DOUBLE) / CAST(14400000000 AS DOUBLE) END AS session_fraction
FROM x"""


def enrich_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed trades with their instrument's base price and listed sector."""
    return T.enrich_trades(timed_trades(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


ENRICH_TRADES_SQL = f"""
WITH {TIMED_TRADES_CTE}
SELECT t.contract_no, t.symbol, t.ts AS trade_time, t.rate, t.quantity, i.base_price, i.sector AS instrument_sector
FROM timed t LEFT JOIN instruments i ON t.symbol = i.symbol"""


def instrument_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument weights from sector weight x average volume, summing to 1."""
    return T.instrument_weights(
        read_table(spark, tables_dir, "instruments"), read_table(spark, tables_dir, "sector_weights")
    )


INSTRUMENT_WEIGHTS_SQL = """
WITH x AS (
  SELECT i.symbol, i.sector, coalesce(w.weight, 0.02) AS sector_weight, i.avg_volume,
         coalesce(w.weight, 0.02) * i.avg_volume AS raw
  FROM instruments i LEFT JOIN sector_weights w ON i.sector = w.sector
)
SELECT symbol, sector, sector_weight, raw / (SELECT sum(raw) FROM x) AS weight FROM x"""


def daily_trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per UTC date and symbol."""
    return T.daily_trade_counts(timed_trades(spark, tables_dir))


DAILY_TRADE_COUNTS_SQL = f"""
WITH {TIMED_TRADES_CTE}
SELECT CAST(ts AS DATE) AS trade_date, symbol, count(*) AS trades FROM timed GROUP BY 1, 2"""


def trade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, timed row count and first and last trade date."""
    return T.trade_summary(raw_trades(spark, tables_dir))


TRADE_SUMMARY_SQL = f"""
WITH {TIMED_TRADES_CTE}
SELECT (SELECT count(*) FROM trade_log) AS rows, count(*) AS timed_rows,
       min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date
FROM timed"""


def trade_gaps(spark: SparkSession, tables_dir: str, speed: float = 100.0) -> DataFrame:
    """Replay delays between consecutive trades of the whole log."""
    return T.trade_gaps(timed_trades(spark, tables_dir), speed)


TRADE_GAPS_SQL = f"""
WITH {TIMED_TRADES_CTE}
SELECT contract_no, ts AS trade_time,
  coalesce(CAST(us - lag(us) OVER (ORDER BY us, contract_no NULLS FIRST) AS DOUBLE)
           / CAST(1000000 AS DOUBLE) / CAST(100 AS DOUBLE), 0.0) AS delay_s
FROM timed"""


def number_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's trades renumbered from 1 in time order."""
    return T.number_contracts(timed_trades(spark, tables_dir))


NUMBER_CONTRACTS_SQL = f"""
WITH {TIMED_TRADES_CTE}
SELECT contract_no, ts AS trade_time,
  strftime(CAST(ts AS DATE), '%Y%m%d') || '-' ||
    printf('%06d', row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY us, contract_no NULLS FIRST))
    AS new_contract_no
FROM timed"""


def log_returns_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol log returns against the previous trade."""
    return T.log_returns(timed_trades(spark, tables_dir))


LOG_RETURNS_CTE = f"""{TIMED_TRADES_CTE},
ranked AS (
  SELECT symbol, ts, us, contract_no, rate,
    row_number() OVER (PARTITION BY symbol ORDER BY us, contract_no NULLS FIRST, rate NULLS FIRST) AS rn
  FROM timed WHERE symbol IS NOT NULL
),
lr AS (SELECT *, lag(rate) OVER (PARTITION BY symbol ORDER BY rn) AS prev FROM ranked),
returns AS (
  SELECT symbol, ts, us, contract_no, rate, rn,
         CASE WHEN rate > 0 AND prev > 0 THEN ln(rate / prev) END AS log_return FROM lr
)"""

LOG_RETURNS_FROM_TRADES_SQL = f"""
WITH {LOG_RETURNS_CTE}
SELECT symbol, ts AS trade_time, contract_no, log_return FROM returns"""


def instruments_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An instrument table derived from the trades."""
    return T.instruments_from_trades(timed_trades(spark, tables_dir))


INSTRUMENTS_FROM_TRADES_SQL = f"""
WITH {TIMED_TRADES_CTE},
s AS (SELECT * FROM timed WHERE symbol IS NOT NULL),
daily AS (SELECT symbol, CAST(ts AS DATE) AS d, sum(quantity) AS q FROM s GROUP BY 1, 2),
vol AS (SELECT symbol, CAST(sum(q) AS BIGINT) AS sq, count(q) AS n FROM daily GROUP BY 1),
firsts AS (
  SELECT symbol,
    first(rate ORDER BY us, contract_no NULLS FIRST, rate NULLS FIRST, sector NULLS FIRST)
      FILTER (WHERE rate IS NOT NULL) AS base_price,
    first(sector ORDER BY us, contract_no NULLS FIRST, rate NULLS FIRST, sector NULLS FIRST)
      FILTER (WHERE sector IS NOT NULL) AS sector
  FROM s GROUP BY 1
)
SELECT f.symbol, f.base_price,
  CAST(sign(v.sq) * ((2 * abs(v.sq) + v.n) // (2 * NULLIF(v.n, 0))) AS BIGINT) AS avg_volume,
  f.sector
FROM firsts f JOIN vol v USING (symbol)"""


def compound_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-day compounded prices from log returns, from base_price."""
    return T.compound_returns(timed_trades(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


COMPOUND_RETURNS_SQL = f"""
WITH {LOG_RETURNS_CTE}
SELECT r.symbol, r.ts AS trade_time, r.contract_no,
  i.base_price * exp(sum(coalesce(r.log_return, 0.0)) OVER (
    PARTITION BY r.symbol, CAST(r.ts AS DATE) ORDER BY r.rn
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price
FROM returns r JOIN instruments i ON r.symbol = i.symbol"""


def band_prices(spark: SparkSession, tables_dir: str, lo: float = 0.5, hi: float = 2.0) -> DataFrame:
    """Banded compounded prices carried across days."""
    return T.band_prices(timed_trades(spark, tables_dir), read_table(spark, tables_dir, "instruments"), lo, hi)


def trade_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the trade log as ordered, headed CSV files; returns the files
    read back with the nine-column schema."""
    path = new_work_dir(spark, "trade-export")
    write_trades_csv(raw_trades(spark, tables_dir), path)
    return scan_trade_log(spark, path, fmt="csv", multiline=True)


TRADE_LOG_EXPORT_SQL = READ_TRADE_LOG_SQL
