"""Transforms of the trade log: parsing, cleaning, calendars, lookups,
per-day numbering, replay gaps and price paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.functions.money import half_up_div
from candlework.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    parse_trade_time,
    utc_date,
    utc_micros_of_day,
)
from candlework.operators.joins import lookup_join
from candlework.operators.ordered import with_previous, with_running_total

# Order of trades within one symbol for price paths and returns.
SYMBOL_TRADE_ORDER = ["trade_time", "contract_no", "rate"]
# The same order with repeated rows after the copy that carries the return,
# so running sums agree with the returns whatever order ties take.
RETURN_ORDER = SYMBOL_TRADE_ORDER + ["_repeat"]
# Order of trades over the whole log.
LOG_ORDER = ["trade_time", "contract_no"]


def parse_trade_times(raw_trades: DataFrame) -> DataFrame:
    """Parse trade_time and drop the rows where that fails.

    This is the only filter applied to trades: a row with a good time and a
    null symbol, rate or quantity is kept, and repeats stay repeated.
    """
    parsed = parse_trade_time(F.col("trade_time"))
    return raw_trades.withColumn("trade_time", parsed).where(F.col("trade_time").isNotNull())


drop_untimed_trades = parse_trade_times


def concat_trades(*logs: DataFrame) -> DataFrame:
    """UNION ALL of trade logs by column name; duplicates stay."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def sort_trades(raw_trades: DataFrame) -> DataFrame:
    """Global order by parsed trade time, then contract_no; rows whose time
    does not parse come last. The parsed time is not kept."""
    return raw_trades.orderBy(
        parse_trade_time(F.col("trade_time")).asc_nulls_last(), F.col("contract_no").asc_nulls_first()
    )


def derive_amount(raw_trades: DataFrame, min_lot: int = 10) -> DataFrame:
    """Raise quantity to the minimum lot and recompute amount in cents.

    amount = rate x quantity computed exactly from the rate's decimal text and
    rounded half-up to cents; null when either is null.
    """
    quantity = F.when(F.col("quantity").isNotNull(), F.greatest(F.col("quantity"), F.lit(min_lot)))
    rate, lots = F.col("rate"), quantity.cast("decimal(10,0)")

    def product(decimals: int) -> Column:
        return F.round(rate.try_cast(f"decimal(27,{decimals})") * lots, 2).cast("double")

    # A double has 17 digits, so the larger the rate the fewer decimals hold it whole.
    amount = F.when(F.abs(rate) < 1e7, product(20)).when(F.abs(rate) < 1e15, product(12)).otherwise(F.coalesce(product(2), rate * quantity))
    return raw_trades.select(
        "contract_no",
        "rate",
        quantity.cast("int").alias("quantity"),
        amount.alias("amount"),
    )


def tag_session(
    trades: DataFrame,
    open_time: str = "11:00",
    hours: float = 4,
    weekdays: Sequence[int] = (0, 1, 2, 3, 4),
) -> DataFrame:
    """Tag timed trades with their UTC trade date and session position.

    is_trading_day: the date's weekday (0 = Monday) is in `weekdays`.
    in_session: a trading day and open <= time of day < open + hours.
    session_fraction: (time - open) / hours for in-session rows, else null.
    """
    h, m = (int(p) for p in open_time.split(":"))
    open_micros = (h * 3600 + m * 60) * MICROS_PER_SECOND
    length_micros = int(round(hours * 3600 * MICROS_PER_SECOND))
    trade_date = utc_date("trade_time")
    is_trading_day = F.weekday(trade_date).isin(list(weekdays))
    since_open = utc_micros_of_day("trade_time") - F.lit(open_micros)
    in_session = is_trading_day & (since_open >= 0) & (since_open < F.lit(length_micros))
    return trades.select(
        "contract_no",
        "trade_time",
        trade_date.alias("trade_date"),
        is_trading_day.alias("is_trading_day"),
        in_session.alias("in_session"),
        F.when(in_session, since_open.cast("double") / F.lit(float(length_micros))).alias("session_fraction"),
    )


def enrich_trades(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach each trade's instrument base price and listed sector.

    Symbols match exactly; a trade with no instrument keeps its row with
    nulls. The instrument table is broadcast only when it is proven small.
    """
    dims = instruments.select(
        F.col("symbol").alias("_isym"), "base_price", F.col("sector").alias("instrument_sector")
    )
    joined = lookup_join(trades, dims, trades["symbol"] == dims["_isym"])
    return joined.select(
        "contract_no", "symbol", "trade_time", "rate", "quantity", "base_price", "instrument_sector"
    )


def instrument_weights(instruments: DataFrame, sector_weights: DataFrame, default_weight: float = 0.02) -> DataFrame:
    """Weight instruments by sector weight x average volume, normalized to 1.

    An instrument whose sector has no weight gets `default_weight`; weight is
    null when avg_volume is null.
    """
    sw = sector_weights.select(F.col("sector").alias("_wsector"), F.col("weight").alias("_w"))
    joined = lookup_join(instruments, sw, instruments["sector"] == sw["_wsector"])
    with_raw = joined.select(
        "symbol",
        "sector",
        F.coalesce(F.col("_w"), F.lit(default_weight)).alias("sector_weight"),
        "avg_volume",
    ).withColumn("raw", F.col("sector_weight") * F.col("avg_volume"))
    total = with_raw.agg(F.sum("raw")).scalar()
    return with_raw.select("symbol", "sector", "sector_weight", (F.col("raw") / total).alias("weight"))


def daily_trade_counts(trades: DataFrame) -> DataFrame:
    """Trades per UTC date and symbol; a null symbol is its own group."""
    return trades.groupBy(utc_date("trade_time").alias("trade_date"), "symbol").agg(
        F.count(F.lit(1)).alias("trades")
    )


def trade_summary(raw_trades: DataFrame) -> DataFrame:
    """Row count, timed row count and first and last UTC trade date."""
    date = utc_date(parse_trade_time(F.col("trade_time")))
    return raw_trades.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(date).alias("timed_rows"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def trade_gaps(trades: DataFrame, speed: float = 100.0) -> DataFrame:
    """Replay delay: seconds since the previous trade of any symbol / speed.

    Trades are ordered over the whole log by time, then contract_no; the
    delay is 0 for the first trade and between tied rows, and gaps over nights
    and weekends are kept.
    """
    prev = with_previous(trades.select("contract_no", "trade_time"), [], LOG_ORDER, ["trade_time"])
    gap = epoch_micros("trade_time") - epoch_micros("prev_trade_time")
    delay = F.coalesce(gap.cast("double") / F.lit(float(MICROS_PER_SECOND)) / F.lit(float(speed)), F.lit(0.0))
    return prev.select("contract_no", "trade_time", F.greatest(delay, F.lit(0.0)).alias("delay_s"))


def number_contracts(trades: DataFrame) -> DataFrame:
    """Renumber each UTC day's trades from 1 in time order as YYYYMMDD-NNNNNN.

    Within a date rows are ordered by time, then the old contract_no; the
    number is zero-padded to at least six digits.
    """
    dated = trades.select("contract_no", "trade_time").withColumn("_date", utc_date("trade_time"))
    numbered = with_running_total(dated, ["_date"], LOG_ORDER, F.lit(1).cast("bigint"), "_n")
    return numbered.select(
        "contract_no",
        "trade_time",
        F.format_string("%s-%06d", F.date_format("_date", "yyyyMMdd"), F.col("_n")).alias("new_contract_no"),
    )


def symbol_trades(trades: DataFrame) -> DataFrame:
    """Timed trades with a symbol, the input of per-symbol price paths."""
    return trades.where(F.col("symbol").isNotNull())


def _returns_with_rate(trades: DataFrame) -> DataFrame:
    """Log returns plus rate and `_repeat`: 1 on a row tied in order with its
    previous row (a repeated trade, whose return is 0 or null), else 0."""
    base = symbol_trades(trades).select("symbol", "trade_time", "contract_no", "rate")
    prev = with_previous(base, ["symbol"], SYMBOL_TRADE_ORDER, SYMBOL_TRADE_ORDER)
    valid = (F.col("rate") > 0) & (F.col("prev_rate") > 0)
    tied = F.lit(True)
    for c in SYMBOL_TRADE_ORDER:
        tied = tied & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return prev.select(
        "symbol",
        "trade_time",
        "contract_no",
        "rate",
        F.when(valid, F.ln(F.col("rate") / F.col("prev_rate"))).alias("log_return"),
        F.when(tied, 1).otherwise(0).alias("_repeat"),
    )


def log_returns(trades: DataFrame) -> DataFrame:
    """ln(rate / previous rate) per symbol, ordered by time, contract_no, rate.

    Null for a symbol's first trade and when either rate is null or not
    positive; the previous trade may lie on an earlier day.
    """
    return _returns_with_rate(trades).drop("rate", "_repeat")


def instruments_from_trades(trades: DataFrame) -> DataFrame:
    """Derive an instrument table from trades, one row per symbol.

    base_price: rate of the first trade with a rate; sector: sector of the
    first trade with a sector (trades ordered by time, contract_no, rate);
    avg_volume: mean over the UTC dates with a trade of that date's summed
    quantity, rounded half-up to an integer.
    """
    base = symbol_trades(trades)
    order = F.struct("trade_time", "contract_no", "rate", "sector")
    per_day = base.groupBy("symbol", utc_date("trade_time").alias("_d")).agg(
        F.sum("quantity").alias("_qty"),
        F.min_by("rate", F.when(F.col("rate").isNotNull(), order)).alias("_first_rate"),
        F.min(F.when(F.col("rate").isNotNull(), order)).alias("_rate_order"),
        F.min_by("sector", F.when(F.col("sector").isNotNull(), order)).alias("_first_sector"),
        F.min(F.when(F.col("sector").isNotNull(), order)).alias("_sector_order"),
    )
    return per_day.groupBy("symbol").agg(
        F.min_by("_first_rate", "_rate_order").alias("base_price"),
        half_up_div(F.sum("_qty"), F.count("_qty")).alias("avg_volume"),
        F.min_by("_first_sector", "_sector_order").alias("sector"),
    )


def _instrument_returns(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    returns = _returns_with_rate(trades)
    dims = instruments.select(F.col("symbol").alias("_isym"), "base_price")
    joined = lookup_join(returns, dims, returns["symbol"] == dims["_isym"], how="inner")
    return joined.select(
        "symbol",
        "trade_time",
        "contract_no",
        "rate",
        "_repeat",
        "base_price",
        F.coalesce(F.col("log_return"), F.lit(0.0)).alias("r"),
        utc_date("trade_time").alias("_date"),
    )


def compound_returns(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Prices within each (symbol, UTC day): base_price x exp(running sum of
    that day's log returns, inclusive). Every day restarts from base_price;
    a null return counts as 0 and only listed symbols give rows."""
    rows = _instrument_returns(trades, instruments)
    summed = with_running_total(rows, ["symbol", "_date"], RETURN_ORDER, F.col("r"), "_cum")
    return summed.select(
        "symbol", "trade_time", "contract_no", (F.col("base_price") * F.exp("_cum")).alias("price")
    )


def band_prices(trades: DataFrame, instruments: DataFrame, lo: float = 0.5, hi: float = 2.0) -> DataFrame:
    """Compound log returns into prices clipped to [lo, hi] x base_price.

    Within a day the unclipped path keeps compounding; each output price is
    the path clipped and rounded half-even to cents. The next trading day of
    the symbol starts from the day's last path value clipped, unrounded; the
    first day starts at base_price.
    """
    rows = _instrument_returns(trades, instruments)
    summed = with_running_total(rows, ["symbol", "_date"], RETURN_ORDER, F.col("r"), "_cum")
    day_totals = rows.groupBy("symbol", "_date").agg(F.sum("r").alias("_day_total"), F.first("base_price").alias("base_price"))
    # One entry per day a symbol trades: the carried start is a fold over a
    # calendar-bounded array, not over trades.
    starts = (
        day_totals.groupBy("symbol")
        .agg(
            F.first("base_price").alias("base_price"),
            F.array_sort(F.collect_list(F.struct("_date", "_day_total"))).alias("_days"),
        )
        .select(
            "symbol",
            F.expr(
                f"""aggregate(_days,
                    named_struct('next', base_price,
                                 'out', cast(array() as array<struct<d: date, start: double>>)),
                    (acc, x) -> named_struct(
                        'next', least(greatest(acc.next * exp(x._day_total), {lo} * base_price), {hi} * base_price),
                        'out', concat(acc.out, array(named_struct('d', x._date, 'start', acc.next)))),
                    acc -> acc.out)"""
            ).alias("_starts"),
        )
        .select("symbol", F.inline("_starts"))
        .withColumnRenamed("d", "_date")
    )
    priced = summed.join(starts, ["symbol", "_date"])
    raw = F.col("start") * F.exp("_cum")
    clipped = F.least(F.greatest(raw, F.lit(lo) * F.col("base_price")), F.lit(hi) * F.col("base_price"))
    return priced.select("symbol", "trade_time", "contract_no", F.bround(clipped, 2).alias("price"))

