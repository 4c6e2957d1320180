"""What brokers bought, sold and earned, from timed trades.

A trade has two sides. Each becomes an entry of its broker, and entries are added up per broker before they are shuffled,
so neither a busy symbol nor a busy broker gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.functions.money import MONEY, as_money, money_sum
from candlework.functions.times import utc_date
from candlework.operators.trades import SYMBOL_TRADE_ORDER


def trade_sides(trades: DataFrame) -> DataFrame:
    """Two rows a trade: its buyer's with `bought` true, its seller's with false; a null broker gives none.
    Keeps trade_date (the UTC date), symbol, quantity and amount."""

    def side(broker: str, bought: bool) -> Column:
        return F.struct(F.col(broker).alias("broker"), F.lit(bought).alias("bought"))

    sides = F.inline(F.array(side("buyer", True), side("seller", False)))
    dated = trades.select(utc_date("trade_time").alias("trade_date"), "symbol", "quantity", "amount", sides)
    return dated.where(F.col("broker").isNotNull())


def broker_positions(trades: DataFrame) -> DataFrame:
    """Shares and money each broker bought, sold and netted per symbol and UTC date.

    Sums skip nulls and are 0 when there is nothing to add; money is exact in cents. A null symbol is its own group.
    """
    bought = F.col("bought")
    sums = trade_sides(trades).groupBy("trade_date", "broker", "symbol").agg(
        *[F.coalesce(F.sum(F.when(side, F.col("quantity"))), F.lit(0)).alias(f"{name}_quantity") for name, side in (("bought", bought), ("sold", ~bought))],
        *[F.coalesce(F.sum(F.when(side, as_money("amount"))), F.lit(0)).alias(f"{name}_amount") for name, side in (("bought", bought), ("sold", ~bought))],
    )
    return sums.select(
        "trade_date",
        "broker",
        "symbol",
        "bought_quantity",
        "sold_quantity",
        (F.col("bought_quantity") - F.col("sold_quantity")).alias("net_quantity"),
        F.col("bought_amount").cast("double").alias("bought_amount"),
        F.col("sold_amount").cast("double").alias("sold_amount"),
        (F.col("bought_amount") - F.col("sold_amount")).cast("double").alias("net_amount"),
    )


def reciprocal_trades(trades: DataFrame) -> DataFrame:
    """Pairs of brokers that sold the same symbol to each other on the same UTC date, and how much came back.

    Only trades with a symbol, both brokers and a quantity count. `returned` is the smaller of the two directions and
    `returned_pct` both ways of it as a percentage of all shares of the symbol traded that day.
    """
    usable = trades.dropna(subset=["symbol", "buyer", "seller", "quantity"])
    upwards = F.when(F.col("seller") < F.col("buyer"), F.col("quantity"))
    downwards = F.when(F.col("seller") > F.col("buyer"), F.col("quantity"))
    pairs = usable.groupBy(
        utc_date("trade_time").alias("trade_date"),
        "symbol",
        F.least("buyer", "seller").alias("broker_a"),
        F.greatest("buyer", "seller").alias("broker_b"),
    ).agg(F.sum(upwards).alias("a_to_b"), F.sum(downwards).alias("b_to_a"), F.sum("quantity").alias("_shares"))
    # A day of one symbol has at most one row for each pair of brokers here.
    traded = F.sum("_shares").over(Window.partitionBy("trade_date", "symbol"))
    returned = F.least("a_to_b", "b_to_a")
    return (
        pairs.withColumn("_traded", traded)
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
        .select(
            "trade_date", "symbol", "broker_a", "broker_b", "a_to_b", "b_to_a", returned.alias("returned"),
            (F.lit(200.0) * returned / F.col("_traded")).alias("returned_pct"),
        )
    )


def _until_next(changes: DataFrame, keys: list[str], days: Column) -> DataFrame:
    """Each row once for every date of `days` from its trade_date until the next row of its keys."""
    following = F.lead("trade_date").over(Window.partitionBy(*keys).orderBy("trade_date"))
    held = changes.withColumn("_next", following).withColumn("_days", days)
    current = F.filter("_days", lambda d: (d >= F.col("trade_date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return held.withColumn("trade_date", F.explode(current)).drop("_next", "_days")


def broker_daily_profit(trades: DataFrame) -> DataFrame:
    """Each broker's worth and its change on every UTC date with a trade, from the broker's first one on.

    A purchase gives shares for cash and a sale the reverse; both start at 0 and carry over. `value` is the cash plus all
    shares at the symbol's last price up to that date, exact in cents. Only trades with a symbol, quantity, rate and amount count.
    """
    usable = trades.dropna(subset=["symbol", "quantity", "rate", "amount"])
    dated = usable.withColumn("trade_date", utc_date("trade_time"))
    # One entry a trading day.
    days = dated.agg(F.array_sort(F.collect_set("trade_date"))).scalar()
    closing = dated.groupBy("symbol", "trade_date").agg(F.max_by("rate", F.struct(*SYMBOL_TRADE_ORDER)).cast(MONEY).alias("_price"))
    prices = _until_next(closing, ["symbol"], days)

    sign = F.when(F.col("bought"), 1).otherwise(-1)
    changes = trade_sides(usable).groupBy("broker", "symbol", "trade_date").agg(
        F.sum(sign * F.col("quantity")).alias("_shares"), F.sum(F.when(F.col("bought"), -as_money("amount")).otherwise(as_money("amount"))).alias("_cash")
    )
    so_far = Window.partitionBy("broker", "symbol").orderBy("trade_date")
    held = changes.select(
        "broker", "symbol", "trade_date", F.sum("_shares").over(so_far).alias("_shares"), F.sum("_cash").over(so_far).alias("_cash")
    )
    worth = F.col("_cash") + F.col("_shares").cast("decimal(20,0)") * F.col("_price")
    values = (
        _until_next(held, ["broker", "symbol"], days)
        .join(prices, ["symbol", "trade_date"])
        .groupBy("trade_date", "broker")
        .agg(F.sum(worth.cast("decimal(36,2)")).alias("_value"))
    )
    before = F.lag("_value", 1).over(Window.partitionBy("broker").orderBy("trade_date"))
    return values.select(
        "trade_date",
        "broker",
        F.col("_value").cast("double").alias("value"),
        (F.col("_value") - F.coalesce(before, F.lit(0))).cast("double").alias("profit"),
    )
