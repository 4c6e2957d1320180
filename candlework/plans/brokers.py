"""Jobs over the raw trade log about brokers and daily prices: positions, profit, surveillance, movers and the price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import brokers as B
from candlework.operators import daily_prices as D
from candlework.plans.sql import TIMED_TRADES_CTE
from candlework.plans.trade_log import timed_trades


def broker_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker's purchases and sales per symbol and day."""
    return B.broker_positions(timed_trades(spark, tables_dir))


_MONEY = "CAST({} AS DECIMAL(18,2))"

BROKER_POSITIONS_SQL = f"""
WITH {TIMED_TRADES_CTE},
sides AS (
  SELECT CAST(ts AS DATE) AS trade_date, buyer AS broker, symbol, quantity AS bq, 0 AS sq, {_MONEY.format('amount')} AS ba, 0 AS sa FROM timed
  UNION ALL
  SELECT CAST(ts AS DATE), seller, symbol, 0, quantity, 0, {_MONEY.format('amount')} FROM timed
),
s AS (
  SELECT trade_date, broker, symbol, CAST(coalesce(sum(bq), 0) AS BIGINT) AS bq, CAST(coalesce(sum(sq), 0) AS BIGINT) AS sq,
         coalesce(sum(ba), 0) AS ba, coalesce(sum(sa), 0) AS sa
  FROM sides WHERE broker IS NOT NULL GROUP BY ALL
)
SELECT trade_date, broker, symbol, bq AS bought_quantity, sq AS sold_quantity, bq - sq AS net_quantity,
       CAST(ba AS DOUBLE) AS bought_amount, CAST(sa AS DOUBLE) AS sold_amount, CAST(ba - sa AS DOUBLE) AS net_amount
FROM s"""


def broker_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker's worth and profit per day."""
    return B.broker_daily_profit(timed_trades(spark, tables_dir))


BROKER_DAILY_PROFIT_SQL = f"""
WITH {TIMED_TRADES_CTE},
t AS (
  SELECT *, CAST(ts AS DATE) AS d FROM timed
  WHERE symbol IS NOT NULL AND quantity IS NOT NULL AND rate IS NOT NULL AND amount IS NOT NULL
),
days AS (SELECT DISTINCT d FROM t),
entries AS (
  SELECT d, buyer AS broker, symbol, quantity AS shares, -{_MONEY.format('amount')} AS cash FROM t
  UNION ALL SELECT d, seller, symbol, -quantity, {_MONEY.format('amount')} FROM t
),
held AS (
  SELECT days.d, broker, symbol, sum(shares) AS shares, sum(cash) AS cash
  FROM days JOIN entries e ON e.d <= days.d WHERE broker IS NOT NULL GROUP BY ALL
),
closing AS (SELECT symbol, d, first(rate ORDER BY ts DESC, contract_no DESC NULLS LAST, rate DESC) AS rate FROM t GROUP BY ALL),
worth AS (
  SELECT h.d, h.broker, sum(h.cash + h.shares * {_MONEY.format('c.rate')}) AS value
  FROM held h ASOF JOIN closing c ON h.symbol = c.symbol AND h.d >= c.d GROUP BY ALL
)
SELECT d AS trade_date, broker, CAST(value AS DOUBLE) AS value,
       CAST(value - coalesce(lag(value) OVER (PARTITION BY broker ORDER BY d), 0) AS DOUBLE) AS profit
FROM worth"""


def reciprocal_broker_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of brokers that sold the same symbol to each other on a day."""
    return B.reciprocal_trades(timed_trades(spark, tables_dir))


RECIPROCAL_BROKER_TRADES_SQL = f"""
WITH {TIMED_TRADES_CTE},
t AS (
  SELECT CAST(ts AS DATE) AS d, symbol, seller, buyer, sum(quantity) AS q FROM timed
  WHERE symbol IS NOT NULL AND buyer IS NOT NULL AND seller IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
),
total AS (SELECT d, symbol, sum(q) AS q FROM t GROUP BY ALL)
SELECT a.d AS trade_date, a.symbol, a.seller AS broker_a, a.buyer AS broker_b, CAST(a.q AS BIGINT) AS a_to_b, CAST(b.q AS BIGINT) AS b_to_a,
       CAST(least(a.q, b.q) AS BIGINT) AS returned, 200.0::DOUBLE * least(a.q, b.q) / total.q AS returned_pct
FROM t a JOIN t b ON a.d = b.d AND a.symbol = b.symbol AND a.seller = b.buyer AND a.buyer = b.seller AND a.seller < a.buyer
JOIN total ON a.d = total.d AND a.symbol = total.symbol
WHERE a.q > 0 AND b.q > 0"""


def trades_to_daily_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's close per day and its change against the day before."""
    return D.daily_movers(timed_trades(spark, tables_dir))


TRADES_TO_DAILY_MOVERS_SQL = f"""
WITH {TIMED_TRADES_CTE},
c AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, first(rate ORDER BY ts DESC, contract_no DESC NULLS LAST, rate DESC NULLS LAST) AS close
  FROM timed WHERE symbol IS NOT NULL GROUP BY ALL
),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close FROM c)
SELECT *, 100 * (close - previous_close) / NULLIF(previous_close, 0) AS change_pct FROM p"""


def price_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drift and volatility of each symbol."""
    return D.fit_price_model(timed_trades(spark, tables_dir))


PRICE_MODEL_FIT_SQL = f"""
WITH {TIMED_TRADES_CTE},
r AS (
  SELECT symbol, CAST(ts AS DATE) AS d, ln(rate / lag(rate) OVER (PARTITION BY symbol ORDER BY ts, contract_no NULLS FIRST, rate)) AS r
  FROM timed WHERE symbol IS NOT NULL AND rate > 0
),
days AS (SELECT symbol, d, sum(r) AS s, sum(r * r) AS q, row_number() OVER (PARTITION BY symbol ORDER BY d) AS n FROM r GROUP BY symbol, d)
SELECT symbol, count(*) FILTER (n > 1) AS days, avg(s) FILTER (n > 1) + avg(q) FILTER (n > 1) / 2 AS mu, sqrt(avg(q) FILTER (n > 1)) AS sigma
FROM days GROUP BY symbol"""
