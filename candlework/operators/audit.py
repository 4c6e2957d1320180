"""Checks of a stored candle table: lost or stale candles, and how late candles were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.functions.times import MICROS_PER_SECOND, epoch_micros
from candlework.operators.quantiles import exact_quantiles
from candlework.schemas import CANDLE_COLUMNS, CANDLE_KEY

#: The fields that make two candles of one key equal, in the order they are reported.
COMPARED = [c for c in CANDLE_COLUMNS if c not in CANDLE_KEY]


def audit_candles(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the latest snapshot of each candle with the stored table, one row a snapshot.

    status: 'missing' without a stored row of its (symbol, window_start), 'current' if all ten other fields are equal, else
    'stale'. differing: the names of the unequal fields, null when missing. Values compare exactly, a null equal to a null.
    """
    theirs = stored.select(*CANDLE_KEY, F.struct(*COMPARED).alias("_stored"))
    unequal = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_stored")[c]), F.lit(c)) for c in COMPARED]))
    return snapshots.join(theirs, CANDLE_KEY, "left").select(
        *CANDLE_KEY,
        F.when(F.col("_stored").isNull(), "missing").when(F.size(unequal) == 0, "current").otherwise("stale").alias("status"),
        F.when(F.col("_stored").isNotNull(), unequal).alias("differing"),
    )


def write_lag(stored: DataFrame, alert_s: float = 300) -> DataFrame:
    """Per trade_date how long candles took to reach the table after their minute ended.

    A lag is ingested_at - window_end in seconds, negative for candles written before their minute ended. median_s and
    p95_s are lags of candles, neither interpolated nor approximated; `late` counts lags above `alert_s`.
    """
    lags = stored.select("trade_date", (epoch_micros("ingested_at") - epoch_micros("window_end")).alias("_lag"))
    # Counted by second first: a day's lags then make as many steps as its latest candle is late in seconds.
    found = exact_quantiles(lags, ["trade_date"], "_lag", [50, 95], MICROS_PER_SECOND)
    quantiles = found.groupBy("trade_date").agg(*[F.max(F.when(F.col("percent") == p, F.col("quantile"))).alias(f"_p{p}") for p in (50, 95)])
    days = lags.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("candles"), F.max("_lag").alias("_max"), F.count_if(F.col("_lag") > F.lit(alert_s * MICROS_PER_SECOND)).alias("late")
    )

    def seconds(column: str):
        return F.col(column) / F.lit(float(MICROS_PER_SECOND))

    return days.join(quantiles, "trade_date", "left").select(
        "trade_date", "candles", seconds("_p50").alias("median_s"), seconds("_p95").alias("p95_s"), seconds("_max").alias("max_s"), "late"
    )
