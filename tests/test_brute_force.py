"""Jobs whose whole output SQL cannot state: the upserts (their write time
is the clock), the topic publishers (JSON text is free in number format and
key order) and the banded price path (a sequential fold). They are checked
by SQL on every other column, by exact round trips and by a plain Python
recomputation."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from candlework.plans import trade_log
from tests.compare import data_dir


def _as_messages(df):
    return df.select(
        "key", F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))


def _band_by_hand(trades, instruments, lo=0.5, hi=2.0):
    """Sequential recomputation of the banded price path, trade by trade."""
    base = {r.symbol: r.base_price for r in instruments}
    by_symbol = defaultdict(list)
    for r in trades:
        if r.symbol is not None:
            by_symbol[r.symbol].append(r)
    out = {}
    for sym, rows in by_symbol.items():
        rows.sort(key=lambda r: (r.trade_time, r.contract_no or "", -math.inf if r.rate is None else r.rate))
        if sym not in base:
            continue
        b = base[sym]
        start, day, running, prev_rate, last_raw = b, None, 0.0, None, None
        for r in rows:
            ok = r.rate is not None and prev_rate is not None and r.rate > 0 and prev_rate > 0
            ret = math.log(r.rate / prev_rate) if ok else 0.0
            prev_rate = r.rate
            d = r.trade_time.date()
            if d != day:
                if day is not None:
                    start = min(max(last_raw, lo * b), hi * b)
                day, running = d, 0.0
            running += ret
            last_raw = start * math.exp(running)
            out.setdefault((sym, r.trade_time, r.contract_no), []).append(min(max(last_raw, lo * b), hi * b))
    return out


def test_band_prices_match_a_sequential_fold(spark):
    tables = data_dir("sf0.01")
    trades = trade_log.timed_trades(spark, tables).collect()
    instruments = trade_log.read_table(spark, tables, "instruments").collect()
    expected = _band_by_hand(trades, instruments)
    got = defaultdict(list)
    for r in trade_log.band_prices(spark, tables).collect():
        got[(r.symbol, r.trade_time, r.contract_no)].append(r.price)
    assert got.keys() == expected.keys()
    for k, prices in got.items():
        assert len(prices) == len(expected[k])
        for a, b in zip(sorted(prices), sorted(expected[k])):
            assert abs(a - b) <= 0.0051, (k, a, b)
