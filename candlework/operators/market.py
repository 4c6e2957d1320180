"""Market queries over a candle table: the trailing-hour panels, health,
ticker, symbol list and alert bands.

The trailing window is anchored on the data, not the clock: M is the latest
window_start over the whole table, every symbol included, and both ends of
[M - span, M] are inclusive, so one hour spans 61 minute buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.functions.money import cents, cents_to_double, half_up_div, money_sum, money_total
from candlework.functions.times import utc_date


def latest_window_start(candles: DataFrame, dated: bool = True) -> Column:
    """Scalar subquery: the latest window_start over all candles.

    If the table has a trade_date, it must be the UTC date of window_start, as
    in every table written by this library, unless `dated` is off. The latest
    window_start is then looked up in the latest date only, which on a
    date-partitioned table reads one partition instead of the whole table.
    """
    if dated and "trade_date" in candles.columns:
        last_date = candles.agg(F.max("trade_date")).scalar()
        return candles.where(F.col("trade_date") >= last_date).agg(F.max("window_start")).scalar()
    return candles.agg(F.max("window_start")).scalar()


def trailing_window(candles: DataFrame, span: str = "1 hour", dated: bool = True) -> DataFrame:
    """Keep candles with M - span <= window_start <= M.

    The anchor is a scalar subquery whose value Spark pushes into the Parquet
    scan, so only row groups near the latest candle are read. With a trade_date
    (see latest_window_start) the anchor comes from the latest date and the
    same bounds prune trade_date partitions.
    """
    dated = dated and "trade_date" in candles.columns
    anchor = latest_window_start(candles, dated)
    lower = anchor - F.expr(f"INTERVAL {span}")
    kept = candles.where(F.col("window_start").between(lower, anchor))
    if dated:
        kept = kept.where(F.col("trade_date") >= utc_date(lower))
    return kept


def mean_vwap(vwap: Column | str = "vwap") -> Column:
    """Plain mean of candle VWAPs (not turnover over volume), half-up to
    cents; nulls are skipped and all-null gives null."""
    vwap = F.col(vwap) if isinstance(vwap, str) else vwap
    return cents_to_double(half_up_div(cents(money_sum(vwap)), F.count(vwap)))


def threshold_level(value: Column, steps: Sequence[float]) -> Column:
    """How many of the ascending alert steps a value reaches (>=)."""
    level = F.lit(0)
    for step in steps:
        level = level + F.when(value >= F.lit(step), 1).otherwise(0)
    return level.cast("int")


def threshold_band(df: DataFrame, col: str, steps: Sequence[float], name: str | None = None) -> DataFrame:
    """Add `<col>_level`: how many of the alert steps the column reaches."""
    return df.withColumn(name or f"{col}_level", threshold_level(F.col(col), steps))


def pipeline_health(candles: DataFrame) -> DataFrame:
    """One row over the whole table: candles, distinct symbols and the latest
    window_start (not ingested_at). An empty table gives 0, 0 and null."""
    return candles.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("symbol").alias("active_symbols"),
        F.max("window_start").alias("last_update"),
    )


def health_bands(
    candles: DataFrame, record_steps: Sequence[float] = (100, 1000), symbol_steps: Sequence[float] = (1,)
) -> DataFrame:
    """pipeline_health with the alert level each count reaches."""
    health = pipeline_health(candles)
    return health.select(
        "total_records",
        threshold_level(F.col("total_records"), record_steps).alias("records_level"),
        "active_symbols",
        threshold_level(F.col("active_symbols"), symbol_steps).alias("symbols_level"),
        "last_update",
    )


def sector_vwap(candles: DataFrame, span: str = "1 hour") -> DataFrame:
    """Mean candle VWAP per sector over the trailing window, highest first,
    then by sector."""
    recent = trailing_window(candles, span)
    return (
        recent.groupBy("sector")
        .agg(mean_vwap().alias("avg_vwap"))
        .orderBy(F.col("avg_vwap").desc_nulls_last(), F.col("sector").asc_nulls_first())
    )


def sector_share(candles: DataFrame, span: str = "1 hour") -> DataFrame:
    """Each sector's avg_vwap as a percentage of the total over sectors."""
    per_sector = trailing_window(candles, span).groupBy("sector").agg(mean_vwap().alias("avg_vwap"))
    total = per_sector.agg(money_sum("avg_vwap").cast("double")).scalar()
    return per_sector.select(
        "sector", "avg_vwap", (F.lit(100.0) * F.col("avg_vwap") / total).alias("share_pct")
    )


def symbol_activity(candles: DataFrame, span: str = "1 hour") -> DataFrame:
    """Per (symbol, sector) over the trailing window: turnover (exact),
    volume, mean VWAP and trades."""
    recent = trailing_window(candles, span)
    return recent.groupBy("symbol", "sector").agg(
        money_total("turnover").alias("total_turnover"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        mean_vwap().alias("avg_vwap"),
        F.sum("trade_count").cast("bigint").alias("trades"),
    )


def top_by_turnover(candles: DataFrame, k: int = 10, span: str = "1 hour") -> DataFrame:
    """The k symbol_activity rows with the highest turnover; ties by symbol,
    then sector, ascending with nulls first."""
    return (
        symbol_activity(candles, span)
        .orderBy(
            F.col("total_turnover").desc_nulls_last(),
            F.col("symbol").asc_nulls_first(),
            F.col("sector").asc_nulls_first(),
        )
        .limit(k)
    )


def turnover_bands(
    candles: DataFrame, span: str = "1 hour", steps: Sequence[float] = (1_000_000, 10_000_000)
) -> DataFrame:
    """Each (symbol, sector)'s trailing-window turnover and the alert level it
    reaches."""
    recent = trailing_window(candles, span)
    totals = recent.groupBy("symbol", "sector").agg(money_total("turnover").alias("total_turnover"))
    return totals.select(
        "symbol", "sector", "total_turnover", threshold_level(F.col("total_turnover"), steps).alias("turnover_level")
    )


def candle_series(candles: DataFrame, symbol: str, span: str = "1 hour") -> DataFrame:
    """One symbol's candles in the trailing window, oldest first.

    The window is anchored over all symbols before the symbol filter, so an
    idle symbol returns no rows.
    """
    recent = trailing_window(candles, span).where(F.col("symbol") == F.lit(symbol))
    return recent.select(F.col("window_start").alias("time"), "open", "high", "low", "close").orderBy("time")


def volume_series(candles: DataFrame, symbol: str, span: str = "1 hour") -> DataFrame:
    """One symbol's per-minute volume in the trailing window, oldest first."""
    recent = trailing_window(candles, span).where(F.col("symbol") == F.lit(symbol))
    return recent.select(F.col("window_start").alias("time"), "volume").orderBy("time")


def live_ticker(candles: DataFrame, n: int = 50) -> DataFrame:
    """The n newest candles over all symbols, with no time filter."""
    return (
        candles.orderBy(F.col("window_start").desc(), F.col("symbol").asc())
        .limit(n)
        .select("symbol", "window_start", "open", "high", "low", "close", "volume", "vwap", "sector")
    )


def list_symbols(candles: DataFrame) -> DataFrame:
    """Distinct symbols over all time, ascending by code point."""
    return candles.select("symbol").distinct().orderBy("symbol")


def candle_range(
    candles: DataFrame,
    start: str,
    end: str,
    sector: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Candles of one sector (or one symbol) with start <= window_start < end.

    start and end are UTC timestamps as text. The bounds also restrict
    trade_date so that a date-partitioned table reads only matching dates.
    """
    lo = F.to_timestamp(F.lit(start.replace(" ", "T") + ("" if start.endswith("Z") else "Z")))
    hi = F.to_timestamp(F.lit(end.replace(" ", "T") + ("" if end.endswith("Z") else "Z")))
    if symbol is not None:
        cond = F.col("symbol") == F.lit(symbol)
    else:
        cond = F.col("sector") == F.lit(sector)
    kept = candles.where(cond & (F.col("window_start") >= lo) & (F.col("window_start") < hi))
    if "trade_date" in candles.columns:
        kept = kept.where(F.col("trade_date").between(utc_date(lo), utc_date(hi)))
    return kept
