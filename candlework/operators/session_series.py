"""Regular series over the minutes of trading sessions, from stored candles.

A session runs for some hours of each Monday to Friday on which any symbol has a candle in those hours. What is ordered in one
task here is one symbol's candles or one row a day; both grow with the calendar, not with the trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_micros, utc_date, utc_micros_of_day
from candlework.operators.joins import lookup_join
from candlework.operators.ordered import with_running_total
from candlework.operators.trades import instrument_weights
from candlework.schemas import CANDLE_COLUMNS

#: Session hours: 11:00 to 15:00 UTC.
OPEN, CLOSE = 11 * 60 * MICROS_PER_MINUTE, 15 * 60 * MICROS_PER_MINUTE


def in_session(start: Column | str = "window_start") -> Column:
    """Whether an instant lies within the session hours of a Monday to Friday."""
    time = utc_micros_of_day(start)
    return (F.weekday(utc_date(start)) < 5) & (time >= OPEN) & (time < CLOSE)


def fill_candles(candles: DataFrame) -> DataFrame:
    """The stored candles, plus one with `filled` true for each symbol and session minute without a stored one.

    Filled minutes lie after the symbol's first candle and not after the latest one of the table. Their prices are the
    last close before, from an earlier day if need be, and so is the sector; volume, turnover and trades are 0 and vwap is null.
    """
    # One entry a trading day.
    days = candles.where(in_session()).agg(F.array_sort(F.collect_set(F.floor(epoch_micros("window_start") / MICROS_PER_DAY)))).scalar()
    last = candles.agg(F.max(epoch_micros("window_start"))).scalar()
    start = epoch_micros("window_start")
    following = F.lead(start).over(Window.partitionBy("symbol").orderBy("window_start"))
    gaps = candles.select(
        "symbol", "sector", "close", (start + MICROS_PER_MINUTE).alias("_from"), F.coalesce(following - MICROS_PER_MINUTE, last).alias("_to")
    ).where(F.col("_from") <= F.col("_to")).withColumn("_days", days)
    within = F.filter("_days", lambda d: ((d + 1) * MICROS_PER_DAY > F.col("_from")) & (d * MICROS_PER_DAY <= F.col("_to")))
    dated = gaps.withColumn("_day", F.explode(within)).withColumn("_day", F.col("_day") * MICROS_PER_DAY)
    first = F.greatest("_from", F.col("_day") + OPEN)
    final = F.least("_to", F.col("_day") + (CLOSE - MICROS_PER_MINUTE))
    minutes = dated.withColumn("_minute", F.explode(F.when(first <= final, F.sequence(first, final, F.lit(MICROS_PER_MINUTE)))))
    close = F.col("close")
    filled = minutes.select(
        "symbol", F.timestamp_micros("_minute").alias("window_start"), F.timestamp_micros(F.col("_minute") + MICROS_PER_MINUTE).alias("window_end"),
        close.alias("open"), close.alias("high"), close.alias("low"), "close", F.lit(0).cast("bigint").alias("volume"), F.lit(0.0).alias("turnover"),
        F.lit(0).alias("trade_count"), F.lit(None).cast("double").alias("vwap"), "sector", F.lit(True).alias("filled"),
    )
    return candles.select(*CANDLE_COLUMNS, F.lit(False).alias("filled")).unionByName(filled)


def volume_profile(candles: DataFrame, width: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """How each symbol's volume spreads over the session, on average over its days.

    The session is cut into buckets of `width`, numbered from 0. `share` is the mean of a bucket's share of the day's session volume over
    the `days` on which the symbol traded any, each weighing the same; `cumulative_share` adds up the buckets so far.
    """
    traded = candles.where(in_session()).groupBy(
        "symbol", utc_date("window_start").alias("_date"), F.floor((utc_micros_of_day("window_start") - OPEN) / width).cast("int").alias("bucket")
    ).agg(F.sum("volume").alias("_volume"))
    of_day = F.sum("_volume").over(Window.partitionBy("symbol", "_date"))
    shares = traded.withColumn("_day", of_day).where(F.col("_day") != 0).select("symbol", "_date", "bucket", (F.col("_volume") / F.col("_day")).alias("_share"))
    days = shares.groupBy("symbol", "_date").agg(F.lit(1)).groupBy("symbol").agg(F.count(F.lit(1)).alias("days"))
    buckets = days.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit((CLOSE - OPEN) // width - 1))))
    sums = shares.groupBy("symbol", "bucket").agg(F.sum("_share").alias("_share"))
    share = F.coalesce(F.col("_share"), F.lit(0.0)) / F.col("days")
    so_far = Window.partitionBy("symbol").orderBy("bucket")
    return buckets.join(sums, ["symbol", "bucket"], "left").withColumn("share", share).select(
        "symbol", "bucket", "days", "share", F.sum("share").over(so_far).alias("cumulative_share")
    )


def market_index(candles: DataFrame, instruments: DataFrame, sector_weights: DataFrame) -> DataFrame:
    """The market's level at every minute with a candle of a member, 100 being every member at its base price.

    Members are instruments with a positive base price and a weight (sector weight times typical volume). Each counts with its
    latest close over its base price, 1 before its first candle. `traded` counts the members with a candle at that minute, and
    `change_pct` compares with the last level of the previous date with one. The level is null if the weights sum to 0.
    """
    weights = instrument_weights(instruments, sector_weights).select(F.col("symbol").alias("_member"), "weight")
    members = instruments.where(F.col("base_price") > 0).join(weights, F.col("symbol") == F.col("_member")).where(F.col("weight").isNotNull())
    members = members.select("_member", "weight", "base_price")
    total = members.agg(F.sum("weight")).scalar()
    joined = lookup_join(candles.select("symbol", "window_start", "close"), members, F.col("symbol") == F.col("_member"), "inner")
    ratio = F.col("close") / F.col("base_price")
    before = F.coalesce(F.lag("_ratio").over(Window.partitionBy("symbol").orderBy("window_start")), F.lit(1.0))
    # A member moves the level only at its own candles, so running sums of these moves replace its last close at every minute.
    moves = joined.withColumn("_ratio", ratio).withColumn("_move", F.col("weight") * (F.col("_ratio") - before))
    minutes = moves.groupBy("window_start").agg(F.sum("_move").alias("_move"), F.count(F.lit(1)).alias("traded"))
    summed = with_running_total(minutes, [], ["window_start"], F.col("_move"), "_moved", MICROS_PER_DAY)
    level = summed.select("window_start", "traded", (F.lit(100.0) * (F.lit(1.0) + F.try_divide(F.col("_moved"), total))).alias("index_value")).withColumn(
        "_date", utc_date("window_start")
    )
    closing = level.groupBy("_date").agg(F.max_by("index_value", "window_start").alias("_last"))
    previous = closing.select("_date", F.lag("_last").over(Window.orderBy("_date")).alias("_previous"))
    return level.join(previous, "_date").select(
        "window_start", "index_value", "traded", (F.lit(100.0) * (F.try_divide(F.col("index_value"), F.col("_previous")) - 1)).alias("change_pct")
    )
