"""Properties of candles checked on generated trades: bounds, conservation,
independence from row order, the rollup law and message round trips."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlework.operators import candles as C
from candlework.operators import messages as X
from candlework.operators import trades as T
from candlework.schemas import CANDLE_COLUMNS, RAW_TRADE_SCHEMA

BASE = dt.datetime(2024, 1, 1, 11, 0)

trade_rows = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", "aaa ", None]),
        st.integers(min_value=0, max_value=3_600_000),
        st.integers(min_value=0, max_value=500),
        st.integers(min_value=1, max_value=100_000),
        st.sampled_from(["Bank", "Power", None]),
        st.integers(min_value=0, max_value=5),
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(
    max_examples=12,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def bag(rows):
    """Rows as a multiset, comparable whatever nulls they hold."""
    return Counter(tuple(r) for r in rows)


def _frame(spark, rows):
    data = []
    for i, (sym, ms, qty, cents, sector, c) in enumerate(rows):
        t = BASE + dt.timedelta(milliseconds=ms)
        text = t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"
        rate = cents / 100
        data.append((f"c{c}", sym, 1, 2, qty, rate, round(rate * qty, 2), text, sector))
    return T.parse_trade_times(spark.createDataFrame(data, RAW_TRADE_SCHEMA))


@SETTINGS
@given(rows=trade_rows)
def test_candle_bounds_and_conservation(spark, rows):
    trades = _frame(spark, rows)
    candles = C.ohlcv(trades).collect()
    for c in candles:
        assert c.low <= c.open <= c.high and c.low <= c.close <= c.high
    assert sum(c.trade_count for c in candles) == len(rows)
    assert sum(c.volume for c in candles) == sum(r[2] for r in rows)


@SETTINGS
@given(rows=trade_rows, seed=st.integers(min_value=0, max_value=1000))
def test_order_and_partitioning_do_not_matter(spark, rows, seed):
    trades = _frame(spark, rows)
    shuffled = trades.repartition(5, F.rand(seed=seed)).orderBy(F.rand(seed=seed + 1))
    assert bag(C.ohlcv(trades).collect()) == bag(C.ohlcv(shuffled).collect())


@SETTINGS
@given(rows=trade_rows)
def test_rollup_of_minutes_equals_five_minute_candles(spark, rows):
    trades = _frame(spark, rows).where(F.col("symbol").isNotNull() & F.col("sector").isNotNull())
    direct = {(r.symbol, r.window_start): r for r in C.ohlcv(trades, "5 minutes").collect()}
    rolled = {(r.symbol, r.window_start): r for r in C.rollup_candles(C.ohlcv(trades)).collect()}
    assert direct.keys() == rolled.keys()
    for k, d in direct.items():
        r = rolled[k]
        assert (d.open, d.high, d.low, d.close, d.volume, d.turnover, d.trade_count, d.sector) == (
            r.open, r.high, r.low, r.close, r.volume, r.turnover, r.trade_count, r.sector)


@SETTINGS
@given(rows=trade_rows)
def test_trade_messages_round_trip(spark, rows):
    trades = _frame(spark, rows)
    raw = trades.withColumn("trade_time", F.date_format("trade_time", "yyyy-MM-dd HH:mm:ss.SSS"))
    encoded = X.encode_trades(raw).select(
        "key", F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    assert bag(X.decode_trades(encoded).collect()) == bag(trades.collect())


@SETTINGS
@given(rows=trade_rows)
def test_candle_messages_round_trip(spark, rows):
    candles = C.storable_candles(C.ohlcv(_frame(spark, rows)))
    encoded = X.encode_candles(candles).select(
        "key", F.col("value").cast("binary").alias("value"), F.lit("c").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    decoded = X.decode_candles(encoded)
    assert decoded.where("reject_reason is not null").count() == 0
    assert bag(decoded.select(*CANDLE_COLUMNS).collect()) == bag(candles.collect())


ordered_rows = st.lists(
    st.tuples(
        st.sampled_from(["HOT", "HOT", "HOT", "B", None]),
        # Up to three days, so buckets, empty minutes and day boundaries occur.
        st.integers(min_value=0, max_value=3 * 86_400_000),
        st.integers(min_value=0, max_value=3),
        st.floats(min_value=1, max_value=100, allow_nan=False),
    ),
    min_size=1,
    max_size=80,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(min_value=-10**12, max_value=10**12),
                                st.integers(min_value=-10**6, max_value=10**6)), min_size=1, max_size=50))
def test_half_up_division_matches_decimal(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from candlework.functions.money import half_up_div

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_div(F.col("n"), F.col("d"))).collect()]
    want = [None if d == 0 else int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            for n, d in pairs]
    assert got == want
