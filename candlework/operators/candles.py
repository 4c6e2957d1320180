"""Building and rolling up OHLCV candles.

`ohlcv` is one function for batch and streaming trades. Open, close and the
candle's sector follow event time: rows are ordered by (trade_time,
contract_no, rate, sector) with nulls first, so the result does not depend on
arrival order, partitioning or late rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.functions.money import large_money_sum, money_sum, money_total, ratio_to_cents, with_large_money
from candlework.schemas import CANDLE_COLUMNS, MAX_STORED_COUNT, ROLLUP_COLUMNS


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(text: str) -> int | None:
    """'5 minutes' -> 300000000; None for text this parser does not know."""
    parts = text.strip().lower().split()
    if len(parts) != 2 or not parts[0].isdigit():
        return None
    unit = parts[1].rstrip("s")
    return int(parts[0]) * _UNIT_MICROS[unit] if unit in _UNIT_MICROS else None


def _time_buckets(df: DataFrame, time_col: str, width: str, start_time: str | None):
    """Grouping column plus start and end columns of tumbling windows.

    Streams group by Spark's window struct, which the watermark needs to
    drop late rows and evict state. Batches group by the bucket start in
    epoch microseconds instead: the same windows, but a flat long key sorts
    and hashes faster than a struct.
    """
    width_us = duration_micros(width)
    offset_us = duration_micros(start_time) if start_time else 0
    if df.isStreaming or width_us is None or offset_us is None:
        window = F.window(time_col, width, startTime=start_time) if start_time else F.window(time_col, width)
        return window.alias("_w"), F.col("_w.start"), F.col("_w.end")
    t = F.unix_micros(F.col(time_col))
    start = t - F.pmod(t - F.lit(offset_us), F.lit(width_us))
    begin = F.timestamp_micros(F.col("_w"))
    return start.alias("_w"), begin, F.timestamp_micros(F.col("_w") + F.lit(width_us))


def trade_order() -> Column:
    """Total event-time order of trades inside a candle (nulls sort first)."""
    return F.struct("trade_time", "contract_no", "rate", "sector")


def ohlcv(trades: DataFrame, width: str = "1 minute", start_time: str | None = None) -> DataFrame:
    """One candle per symbol and tumbling window of trade_time.

    `trades` needs trade_time (timestamp), symbol, contract_no, rate,
    quantity, amount and sector. A null symbol forms its own group. Windows
    are aligned to the UTC epoch unless `start_time` offsets them.

    volume sums quantity, turnover sums amount exactly in cents, trade_count
    counts rows (repeats included) and vwap is turnover / volume rounded
    half-up to cents, null at zero or null volume.
    """
    key, window_start, window_end = _time_buckets(trades, "trade_time", width, start_time)
    order = trade_order()
    timed = trades.where(F.col("trade_time").isNotNull())
    # The bucket leads the grouping key: the sort aggregate then sorts on a
    # long prefix rather than on symbol text.
    grouped = timed.groupBy(key, "symbol").agg(
        F.min_by("rate", order).alias("open"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.max_by("rate", order).alias("close"),
        F.sum("quantity").cast("bigint").alias("volume"),
        money_sum("amount").alias("turnover_exact"),
        large_money_sum("amount").alias("turnover_large"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min_by("sector", order).alias("sector"),
    )
    turnover = with_large_money(F.col("turnover_exact"), F.col("turnover_large"))
    return grouped.select(
        "symbol",
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        turnover.alias("turnover"),
        "trade_count",
        F.when(F.col("turnover_large").isNull(), ratio_to_cents(F.col("turnover_exact"), F.col("volume")))
        .otherwise(F.try_divide(turnover, F.col("volume")))
        .alias("vwap"),
        "sector",
    )


def rollup_candles(candles: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Merge candles into wider epoch-aligned ones per symbol.

    open and sector come from the earliest candle, close from the latest;
    high and low are the extremes; volume, turnover (exact in cents) and
    trade_count are sums; vwap is turnover / volume, unrounded, null at zero
    volume. window_start is the bucket start; there is no window_end.
    """
    key, bucket_start, _ = _time_buckets(candles, "window_start", width, None)
    grouped = candles.where(F.col("window_start").isNotNull()).groupBy(key, "symbol").agg(
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        money_total("turnover").alias("turnover"),
        F.sum("trade_count").cast("bigint").alias("trade_count"),
        F.min_by("sector", "window_start").alias("sector"),
    )
    return grouped.select(
        "symbol",
        bucket_start.alias("window_start"),
        *[c for c in ROLLUP_COLUMNS if c not in ("symbol", "window_start", "vwap", "sector")],
        F.try_divide(F.col("turnover"), F.col("volume")).alias("vwap"),
        "sector",
    )


def daily_candles(candles: DataFrame) -> DataFrame:
    """One candle per symbol and UTC date, starting at that date's midnight."""
    return rollup_candles(candles, "1 day")


def candle_direction(candles: DataFrame) -> DataFrame:
    """Label each candle up, down or flat by its close against its own open."""
    direction = (
        F.when(F.col("close") > F.col("open"), "up")
        .when(F.col("close") < F.col("open"), "down")
        .otherwise("flat")
    )
    return candles.select("symbol", "window_start", "open", "close", direction.alias("direction"))


def null_field_reason(columns: list[str] = CANDLE_COLUMNS) -> Column:
    """'null_field' when any of the columns is null, else null."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return F.when(any_null, F.lit("null_field"))


def check_candles(candles: DataFrame) -> DataFrame:
    """Give each candle the reason the candle table would refuse it, or null.

    The table forbids nulls in all twelve candle fields.
    """
    return candles.select("symbol", "window_start", null_field_reason().alias("reject_reason"))


def storable_candles(candles: DataFrame) -> DataFrame:
    """Keep the candles the table can hold: those without a null field whose
    trade_count fits its integer column."""
    return candles.where(null_field_reason().isNull() & (F.col("trade_count") <= MAX_STORED_COUNT))
