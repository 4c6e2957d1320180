"""What trades say about a symbol's prices from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlework.functions.times import utc_date
from candlework.operators.trades import SYMBOL_TRADE_ORDER, log_returns, symbol_trades


def daily_movers(trades: DataFrame) -> DataFrame:
    """Each symbol's closing price per UTC date with a trade, and its change against the symbol's previous such date.

    The close is the rate of the day's last trade by time, contract_no and rate, null if that is null. The change is null
    when either close is null or the previous one is 0.
    """
    closes = symbol_trades(trades).groupBy("symbol", utc_date("trade_time").alias("trade_date")).agg(
        F.max_by("rate", F.struct(*SYMBOL_TRADE_ORDER)).alias("close")
    )
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    compared = closes.withColumn("previous_close", previous)
    change = F.try_divide(F.lit(100.0) * (F.col("close") - F.col("previous_close")), F.col("previous_close"))
    return compared.withColumn("change_pct", change)


def fit_price_model(trades: DataFrame) -> DataFrame:
    """Drift and volatility of each symbol's prices, taken as a random walk in their logarithm.

    A day's log returns are taken to sum to a normal variable with mean mu - sigma^2 / 2 and variance sigma^2. `days` are
    the symbol's UTC dates with a trade at a positive rate, without the first; without any, mu and sigma are null.
    """
    returns = log_returns(trades.where(F.col("rate") > 0)).withColumn("_date", utc_date("trade_time"))
    daily = returns.groupBy("symbol", "_date").agg(F.sum("log_return").alias("_sum"), F.sum(F.col("log_return") ** 2).alias("_squares"))
    later = F.row_number().over(Window.partitionBy("symbol").orderBy("_date")) > 1
    means = daily.withColumn("_later", later).groupBy("symbol").agg(
        F.count_if("_later").alias("days"), F.avg(F.when(F.col("_later"), F.col("_sum"))).alias("_sum"), F.avg(F.when(F.col("_later"), F.col("_squares"))).alias("_squares")
    )
    return means.select("symbol", "days", (F.col("_sum") + F.col("_squares") / 2).alias("mu"), F.sqrt("_squares").alias("sigma"))
