"""Changelog collapse, keyed merge and rollup refresh of the candle table.

Every candle message is a whole snapshot of its candle, so a changelog is
never summed: it is collapsed to the newest snapshot per key, and that
snapshot replaces the stored row whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.functions.times import floor_micros, utc_date
from candlework.operators.candles import rollup_candles
from candlework.schemas import CANDLE_COLUMNS, CANDLE_KEY, STORED_CANDLE_COLUMNS

ROLLUP_WIDTH_MICROS = 5 * 60 * 1_000_000


def latest_candles(
    candles: DataFrame, version: list[str] = ["partition", "offset"], valid: Column | None = None
) -> DataFrame:
    """Collapse a candle changelog to the newest snapshot of each
    (symbol, window_start), newest meaning the highest `version` tuple.

    An aggregate rather than a window, so repeated snapshots of a hot key
    are combined before the shuffle. With `valid`, only rows where it holds
    take part; they are chosen inside the aggregate rather than by a filter
    in front of it, so an expensive validity test is evaluated once per row.
    """
    payload = F.struct(*[F.col(c) for c in CANDLE_COLUMNS + version])
    order = F.struct(*version) if valid is None else F.when(valid, F.struct(*version))
    # window_start leads the grouping key so the sort aggregate sorts on a
    # long prefix rather than on symbol text.
    newest = candles.groupBy("window_start", "symbol").agg(F.max_by(payload, order).alias("_newest"))
    if valid is not None:
        newest = newest.where(F.col("_newest").isNotNull())
    return newest.select(*[F.col("_newest").getField(c).alias(c) for c in CANDLE_COLUMNS + version])


def stored_form(candles: DataFrame, now: Column | None = None) -> DataFrame:
    """Candles as table rows: trade_count as int, ingested_at the write time
    and trade_date the UTC date of window_start."""
    now = F.current_timestamp() if now is None else now
    cols = [F.col(c).cast("int").alias(c) if c == "trade_count" else F.col(c) for c in CANDLE_COLUMNS]
    return candles.select(*cols, now.alias("ingested_at"), utc_date("window_start").alias("trade_date"))


def merge_candles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose key no fresh row carries, plus every fresh row."""
    keys = fresh.select(*CANDLE_KEY)
    kept = stored.join(keys, CANDLE_KEY, "left_anti")
    return kept.select(*STORED_CANDLE_COLUMNS).unionByName(fresh.select(*STORED_CANDLE_COLUMNS))


def bucket_start(col: str = "window_start", width_micros: int = ROLLUP_WIDTH_MICROS) -> Column:
    """Start of the epoch-aligned bucket holding an instant."""
    return F.timestamp_micros(floor_micros(col, width_micros))


def refresh_rollup(
    candles: DataFrame,
    as_of: Column | None = None,
    start_offset: str = "1 hour",
    end_offset: str = "5 minutes",
    width: str = "5 minutes",
    width_micros: int = ROLLUP_WIDTH_MICROS,
) -> DataFrame:
    """Rollup rows of the buckets inside [as_of - start_offset, as_of - end_offset).

    A bucket is refreshed when it starts at or after the lower bound and ends
    at or before the upper bound. as_of defaults to the latest window_end.
    Candles are filtered before they are aggregated.
    """
    as_of = candles.agg(F.max("window_end")).scalar() if as_of is None else as_of
    lo = as_of - F.expr(f"INTERVAL {start_offset}")
    hi = as_of - F.expr(f"INTERVAL {end_offset}")
    b = bucket_start("window_start", width_micros)
    inside = (b >= lo) & (b + F.expr(f"INTERVAL {width}") <= hi)
    near = (F.col("window_start") >= lo - F.expr(f"INTERVAL {width}")) & (F.col("window_start") < hi)
    return rollup_candles(candles.where(near & inside), width)


def run_buckets(
    runs: DataFrame, start_offset: str = "1 hour", end_offset: str = "5 minutes", width_micros: int = ROLLUP_WIDTH_MICROS
) -> DataFrame:
    """The start (`_bucket`, epoch micros) of every bucket inside [as_of - start_offset, as_of - end_offset) for each
    row (run_id, as_of) of `runs`; a range without a whole bucket gives none."""
    width = F.lit(width_micros)
    lower, upper = (F.unix_micros(F.col("as_of") - F.expr(f"INTERVAL {offset}")) for offset in (start_offset, end_offset))
    first, last = lower + F.pmod(-lower, width), upper - F.pmod(upper, width) - width
    return runs.select("run_id", "as_of", F.explode(F.when(first <= last, F.sequence(first, last, width))).alias("_bucket"))


def refresh_rollup_runs(candles: DataFrame, buckets: DataFrame) -> DataFrame:
    """Rollup rows of each run's buckets (see run_buckets), computed once for all runs that share a bucket.

    An interval join of candles with runs would compare every candle with every run. Runs are turned into their buckets
    instead, so both joins are on equality.
    """
    of_candle = floor_micros("window_start", ROLLUP_WIDTH_MICROS)
    wanted = candles.withColumn("_bucket", of_candle).join(buckets.select("_bucket").distinct(), "_bucket", "left_semi")
    rows = rollup_candles(wanted.drop("_bucket")).withColumn("_bucket", F.unix_micros("window_start"))
    return buckets.join(rows, "_bucket").drop("_bucket")


def touched_buckets(candles: DataFrame, width_micros: int = ROLLUP_WIDTH_MICROS) -> DataFrame:
    """Distinct (symbol, bucket start) pairs of a set of candles."""
    return candles.select("symbol", bucket_start("window_start", width_micros).alias("_bucket")).distinct()


def rollup_touched(
    table: DataFrame, touched: DataFrame, width: str = "5 minutes", width_micros: int = ROLLUP_WIDTH_MICROS
) -> DataFrame:
    """Recompute the rollup rows of the touched (symbol, bucket) pairs only."""
    tagged = table.withColumn("_bucket", bucket_start("window_start", width_micros))
    hit = tagged.join(touched, ["symbol", "_bucket"], "left_semi").drop("_bucket")
    return rollup_candles(hit, width)
