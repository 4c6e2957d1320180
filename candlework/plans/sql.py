"""SQL fragments shared by the checking queries (DuckDB dialect)."""


def half_up_cents(num_cents: str, den: str) -> str:
    """SQL for round(num_cents / den) half away from zero, as a double amount."""
    return (
        f"(CAST(sign({num_cents}) * sign({den}) * ((2 * abs({num_cents}) + abs({den})) "
        f"// (2 * abs(NULLIF({den}, 0)))) AS DOUBLE) / CAST(100 AS DOUBLE))"
    )


def money_cents(expr: str) -> str:
    """SQL: exact sum of a money column in whole cents."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) * 100 AS BIGINT)"


def utc_ts(expr: str) -> str:
    """SQL: an instant as a zone-free UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


# Candles of the trailing hour of candle_store, anchored on the latest
# window_start over all symbols, both ends inclusive.
TRAILING_HOUR_CTE = """
anchor AS (SELECT max(window_start) AS m FROM candle_store),
recent AS (
  SELECT c.* FROM candle_store c, anchor
  WHERE c.window_start BETWEEN anchor.m - INTERVAL 1 HOUR AND anchor.m
)"""

# Timed trades of trade_log: trade_time parsed as UTC text with 1-3 fraction
# digits, as epoch microseconds `us`.
TIMED_TRADES_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trade_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')
      THEN epoch_us(try_strptime(substr(trade_time, 1, 19), '%Y-%m-%d %H:%M:%S'))
           + CAST(rpad(substr(trade_time, 21), 3, '0') AS BIGINT) * 1000
    END AS us
  FROM trade_log
),
timed AS (
  SELECT contract_no, symbol, buyer, seller, quantity, rate, amount, make_timestamp(us) AS ts, us, sector
  FROM parsed WHERE us IS NOT NULL
)"""


def candles_from_timed(width_us: int) -> str:
    """SQL CTE `candles` of OHLCV candles over `timed`, epoch-aligned."""
    order = "ts, contract_no NULLS FIRST, rate NULLS FIRST, sector NULLS FIRST"
    rev = "ts DESC, contract_no DESC NULLS LAST, rate DESC NULLS LAST, sector DESC NULLS LAST"
    return f"""
bucketed AS (SELECT *, us - (us % {width_us}) AS wus FROM timed),
agg AS (
  SELECT symbol, wus,
    first(rate ORDER BY {order}) AS open,
    max(rate) AS high, min(rate) AS low,
    first(rate ORDER BY {rev}) AS close,
    CAST(sum(quantity) AS BIGINT) AS volume,
    {money_cents('amount')} AS tcents,
    count(*) AS trade_count,
    first(sector ORDER BY {order}) AS sector
  FROM bucketed GROUP BY symbol, wus
),
candles AS (
  SELECT symbol, make_timestamp(wus) AS window_start, make_timestamp(wus + {width_us}) AS window_end,
    open, high, low, close, volume, CAST(tcents AS DOUBLE) / CAST(100 AS DOUBLE) AS turnover,
    trade_count, {half_up_cents('tcents', 'volume')} AS vwap, sector
  FROM agg
)"""


CANDLE_FIELDS = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "volume", "turnover",
                 "trade_count", "vwap", "sector"]


def merged_store_rows(fresh_cte: str) -> str:
    """SQL of candle_store after a merge with the candles of CTE `fresh`
    (naive UTC timestamps), leaving out ingested_at: stored rows whose key no
    storable fresh candle has, plus every storable fresh candle."""
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in CANDLE_FIELDS)
    cols = "open, high, low, close, volume, turnover"
    return f"""
WITH {fresh_cte},
ok AS (SELECT * FROM fresh WHERE {not_null})
SELECT symbol, window_start, window_end, {cols}, CAST(trade_count AS INTEGER) AS trade_count, vwap, sector,
       CAST(window_start AS DATE) AS trade_date
FROM ok
UNION ALL
SELECT symbol, {utc_ts('window_start')}, {utc_ts('window_end')}, {cols}, trade_count, vwap, sector, trade_date
FROM candle_store c
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.symbol = c.symbol AND ok.window_start = {utc_ts('c.window_start')})"""
