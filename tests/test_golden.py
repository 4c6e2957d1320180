"""Small hand-made cases with known answers: window edges, timestamp ties, a
rounding tie, bad messages, upserts and the price band."""

import datetime as dt
import json
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlework.operators import candles as C
from candlework.operators import market as M
from candlework.operators import merge as G
from candlework.operators import messages as X
from candlework.operators import trades as T
from candlework.schemas import MESSAGE_SCHEMA, RAW_TRADE_SCHEMA
from candlework.sources.candle_table import upsert_candles, write_candle_table
from candlework.sources.tables import new_work_dir

# Trades of two symbols: a timestamp tie at 11:00, both edges of the 11:00
# minute, a VWAP of exactly 10.075 and empty minutes between candles.
TRADES = [
    ("20240101-000001", "AAA", 1, 2, 100, 10.00, 1000.00, "2024-01-01 11:00:00.000", "Bank"),
    ("20240101-000002", "AAA", 3, 4, 50, 10.50, 525.00, "2024-01-01 11:00:00.000", "Bank"),
    ("20240101-000003", "BBB", 5, 6, 10, 200.00, 2000.00, "2024-01-01 11:00:30.000", "Power"),
    ("20240101-000004", "AAA", 2, 1, 50, 9.80, 490.00, "2024-01-01 11:00:59.999", "Bank"),
    ("20240101-000005", "AAA", 7, 8, 10, 10.20, 102.00, "2024-01-01 11:01:00.000", "Bank"),
    ("20240101-000006", "AAA", 8, 9, 30, 10.40, 312.00, "2024-01-01 11:01:30.000", "Bank"),
    ("20240101-000007", "AAA", 1, 3, 20, 11.00, 220.00, "2024-01-01 11:05:00.000", "Bank"),
    ("20240101-000008", "BBB", 6, 5, 30, 210.00, 6300.00, "2024-01-01 12:01:00.000", "Power"),
]


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def trades(spark):
    return T.parse_trade_times(spark.createDataFrame(TRADES, RAW_TRADE_SCHEMA))


@pytest.fixture()
def candles(trades):
    return C.ohlcv(trades)


def test_candles_from_trades(candles):
    rows = {
        (r.symbol, r.window_start.strftime("%H:%M")): (r.open, r.high, r.low, r.close, r.volume, r.turnover, r.trade_count, r.vwap)
        for r in candles.collect()
    }
    assert rows == {
        ("AAA", "11:00"): (10.00, 10.50, 9.80, 9.80, 200, 2015.00, 3, 10.08),
        ("AAA", "11:01"): (10.20, 10.40, 10.20, 10.40, 40, 414.00, 2, 10.35),
        ("AAA", "11:05"): (11.00, 11.00, 11.00, 11.00, 20, 220.00, 1, 11.00),
        ("BBB", "11:00"): (200.00, 200.00, 200.00, 200.00, 10, 2000.00, 1, 200.00),
        ("BBB", "12:01"): (210.00, 210.00, 210.00, 210.00, 30, 6300.00, 1, 210.00),
    }


def test_candles_ignore_row_order_and_partitioning(spark, trades, candles):
    shuffled = trades.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert Counter(map(tuple, C.ohlcv(shuffled).collect())) == Counter(map(tuple, candles.collect()))


def test_dashboard_queries_on_candles(candles):
    rollup = {r.window_start.strftime("%H:%M") + r.symbol: r for r in C.rollup_candles(candles).collect()}
    aaa = rollup["11:00AAA"]
    assert (aaa.open, aaa.high, aaa.low, aaa.close, aaa.volume, aaa.turnover, aaa.trade_count) == (
        10.00, 10.50, 9.80, 10.40, 240, 2429.00, 5)
    assert aaa.vwap == pytest.approx(10.1208333333)
    assert len(rollup) == 4

    assert [r.time.strftime("%H:%M") for r in M.candle_series(candles, "AAA").collect()] == ["11:01", "11:05"]
    assert [r.volume for r in M.volume_series(candles, "AAA").collect()] == [40, 20]
    health = M.pipeline_health(candles).first()
    assert (health.total_records, health.active_symbols, health.last_update) == (5, 2, ts("2024-01-01 12:01:00"))
    assert [tuple(r) for r in M.sector_vwap(candles).collect()] == [("Power", 210.00), ("Bank", 10.68)]
    assert [tuple(r) for r in M.top_by_turnover(candles).collect()] == [
        ("BBB", "Power", 6300.00, 30, 210.00, 1),
        ("AAA", "Bank", 634.00, 60, 10.68, 3),
    ]
    assert [(r.symbol, r.window_start.strftime("%H:%M")) for r in M.live_ticker(candles).collect()] == [
        ("BBB", "12:01"), ("AAA", "11:05"), ("AAA", "11:01"), ("AAA", "11:00"), ("BBB", "11:00")]
    assert [r.symbol for r in M.list_symbols(candles).collect()] == ["AAA", "BBB"]
    shares = {r.sector: r.share_pct for r in M.sector_share(candles).collect()}
    assert sum(shares.values()) == pytest.approx(100.0)


def test_empty_table_health(spark, candles):
    row = M.pipeline_health(candles.limit(0)).first()
    assert (row.total_records, row.active_symbols, row.last_update) == (0, 0, None)


def _trade_message(value):
    return (b"AAA", value, "floor.trades", 0, 0, dt.datetime(2024, 1, 1))


GOOD = {"contract_no": "c1", "symbol": "AAA", "buyer": 1, "seller": 2, "quantity": 10, "rate": 10.0,
        "amount": 100.0, "trade_time": "2024-01-01 11:00:00.000", "sector": "Bank"}


def test_bad_trade_messages(spark):
    # Payloads made up for the test: broken, non-object and mistyped JSON.
    values = [b"{", b"5", b"", None, b"[1]"]
    for t in ["x", "2024-01-01 11:00:00", "2024-01-01 11:00:00.123456", "2024-01-01T11:00:00.000"]:
        values.append(json.dumps({**GOOD, "trade_time": t}).encode())
    values.append(json.dumps({**GOOD, "trade_time": "2024-01-01 11:00:00.5", "contract_no": "half"}).encode())
    values.append(json.dumps({**GOOD, "quantity": "z", "contract_no": "qz"}).encode())
    values.append(json.dumps({**GOOD, "quantity": 1.5, "contract_no": "q15"}).encode())
    values.append(json.dumps({**GOOD, "extra": "ignored", "contract_no": "extra"}).encode())
    messages = spark.createDataFrame([_trade_message(v) for v in values], MESSAGE_SCHEMA)
    rows = {r.contract_no: r for r in X.decode_trades(messages).collect()}
    assert set(rows) == {"half", "qz", "q15", "extra"}
    assert rows["half"].trade_time == ts("2024-01-01 11:00:00.500")
    assert rows["qz"].quantity is None and rows["q15"].quantity is None
    metrics = X.trade_ingest_metrics(messages).first()
    assert (metrics.messages, metrics.decoded, metrics.kept) == (len(values), len(values) - 5, 4)


CANDLE = {"symbol": "AAA", "window_start": "2024-01-01T11:00:00.000Z", "window_end": "2024-01-01T11:01:00.000Z",
          "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10, "turnover": 15.0,
          "trade_count": 2, "vwap": 1.5, "sector": "Bank"}


def test_bad_candle_messages(spark):
    # Payloads made up for the test, one per reject reason.
    cases = [
        (b"\xff\xfe{}", "malformed"),
        (b'{"symbol": "AAA"', "malformed"),
        (b"[1, 2]", "malformed"),
        (None, "malformed"),
        (json.dumps({k: v for k, v in CANDLE.items() if k != "vwap"}).encode(), "missing_field"),
        (json.dumps({**CANDLE, "vwap": None}).encode(), "null_field"),
        (json.dumps({**CANDLE, "volume": "10"}).encode(), "bad_type"),
        (json.dumps({**CANDLE, "trade_count": 2.5}).encode(), "bad_type"),
        (json.dumps({**CANDLE, "window_start": "2024-01-01 11:00:00"}).encode(), "bad_type"),
        (json.dumps({**CANDLE, "extra": "x" * 5000}).encode(), None),
        (json.dumps({**CANDLE, "window_start": "2024-01-01T16:45:00.000+05:45"}).encode(), None),
    ]
    messages = spark.createDataFrame(
        [(b"AAA", v, "floor.ohlcv_1min", 0, i, dt.datetime(2024, 1, 1)) for i, (v, _) in enumerate(cases)],
        MESSAGE_SCHEMA,
    )
    got = {r.offset: r for r in X.decode_candles(messages).collect()}
    assert [got[i].reject_reason for i in range(len(cases))] == [reason for _, reason in cases]
    assert got[10].window_start == ts("2024-01-01 11:00:00")
    assert got[0].symbol is None


def _candle_row(symbol, minute, volume):
    start = dt.datetime(2024, 1, 1, 11, minute)
    return (symbol, start, start + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, volume, float(volume), 1, 1.0, "S")


def test_upsert_replaces_and_is_idempotent(spark):
    cols = "symbol string, window_start timestamp, window_end timestamp, open double, high double, low double, close double, volume bigint, turnover double, trade_count bigint, vwap double, sector string"
    stored = spark.createDataFrame([_candle_row("AAA", 0, 100), _candle_row("BBB", 0, 10)], cols)
    other_day = spark.createDataFrame(
        [("CCC", dt.datetime(2024, 1, 2, 11), dt.datetime(2024, 1, 2, 11, 1), 1.0, 1.0, 1.0, 1.0, 5, 5.0, 1, 1.0, "S")], cols)
    table = new_work_dir(spark, "upsert-test")
    write_candle_table(G.stored_form(stored.unionByName(other_day)), table)
    changelog = spark.createDataFrame(
        [r + (0, off) for r, off in [(_candle_row("AAA", 0, 150), 1), (_candle_row("AAA", 0, 200), 2), (_candle_row("AAA", 1, 40), 3)]],
        cols + ", partition int, offset bigint",
    )
    latest = G.latest_candles(changelog).drop("partition", "offset")
    other_files = sorted(p.name for p in pathlib.Path(table, "trade_date=2024-01-02").iterdir())
    after = upsert_candles(spark, table, latest).collect()
    volumes = {(r.symbol, r.window_start.minute, r.trade_date.day): r.volume for r in after}
    assert volumes == {("AAA", 0, 1): 200, ("AAA", 1, 1): 40, ("BBB", 0, 1): 10, ("CCC", 0, 2): 5}
    again = upsert_candles(spark, table, latest)
    assert sorted(tuple(r)[:12] for r in again.collect()) == sorted(tuple(r)[:12] for r in after)
    assert sorted(p.name for p in pathlib.Path(table, "trade_date=2024-01-02").iterdir()) == other_files


def test_band_prices_carry_the_clipped_close(spark):
    # Base price 100: day 1 returns ln 3, ln 0.8 give 300 -> 200 and 240 -> 200;
    # day 2 starts from the clipped 200, so ln 0.75 gives 150.
    trades = spark.createDataFrame(
        [
            ("c0", "AAA", 1, 2, 10, 100.0, 1000.0, "2024-01-01 11:00:00.000", "S"),
            ("c1", "AAA", 1, 2, 10, 300.0, 3000.0, "2024-01-01 11:01:00.000", "S"),
            ("c2", "AAA", 1, 2, 10, 240.0, 2400.0, "2024-01-01 11:02:00.000", "S"),
            ("c3", "AAA", 1, 2, 10, 180.0, 1800.0, "2024-01-02 11:00:00.000", "S"),
        ],
        RAW_TRADE_SCHEMA,
    )
    instruments = spark.createDataFrame([("AAA", 100.0, 1000, "S")], "symbol string, base_price double, avg_volume bigint, sector string")
    timed = T.parse_trade_times(trades)
    banded = {r.contract_no: r.price for r in T.band_prices(timed, instruments).collect()}
    # c3's return against c2 is ln(180/240) = ln 0.75.
    assert banded == {"c0": 100.0, "c1": 200.0, "c2": 200.0, "c3": 150.0}
    compounded = {r.contract_no: r.price for r in T.compound_returns(timed, instruments).collect()}
    assert compounded["c2"] == pytest.approx(240.0) and compounded["c3"] == pytest.approx(75.0)


def test_session_tags_follow_their_parameters(spark):
    # A Sunday-Thursday calendar with a 10:00-14:00 session.
    rows = [
        ("s1", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-07 10:00:00.000", "S"),  # Sunday, at the open
        ("s2", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-07 13:59:59.999", "S"),  # Sunday, just before the close
        ("s3", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-05 11:00:00.000", "S"),  # Friday, no session
        ("s4", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-08 14:00:00.000", "S"),  # Monday, at the close
    ]
    trades = T.parse_trade_times(spark.createDataFrame(rows, RAW_TRADE_SCHEMA))
    tags = {r.contract_no: r for r in T.tag_session(trades, "10:00", 4, (6, 0, 1, 2, 3)).collect()}
    assert (tags["s1"].is_trading_day, tags["s1"].in_session, tags["s1"].session_fraction) == (True, True, 0.0)
    assert tags["s2"].in_session and tags["s2"].session_fraction == pytest.approx(1 - 0.001 / 14400)
    assert (tags["s3"].is_trading_day, tags["s3"].in_session, tags["s3"].session_fraction) == (False, False, None)
    assert (tags["s4"].is_trading_day, tags["s4"].in_session) == (True, False)


def test_instrument_weights_default_and_missing_volume(spark):
    instruments = spark.createDataFrame(
        [("AAA", 10.0, 100, "Bank"), ("BBB", 10.0, 300, "Unknown"), ("CCC", 10.0, None, "Bank")],
        "symbol string, base_price double, avg_volume bigint, sector string",
    )
    weights = spark.createDataFrame([("Bank", 0.5)], "sector string, weight double")
    rows = {r.symbol: r for r in T.instrument_weights(instruments, weights).collect()}
    # Raw weights: AAA 0.5 x 100 = 50, BBB 0.02 x 300 = 6; CCC has no volume.
    assert rows["BBB"].sector_weight == 0.02
    assert rows["AAA"].weight == pytest.approx(50 / 56) and rows["BBB"].weight == pytest.approx(6 / 56)
    assert rows["CCC"].weight is None


def test_enrich_matches_symbols_exactly(spark):
    rows = [
        ("e1", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-01 11:00:00.000", "S"),
        ("e2", "AAA ", 1, 2, 10, 1.0, 10.0, "2024-01-01 11:00:00.000", "S"),  # space-padded symbol
        ("e3", None, 1, 2, 10, 1.0, 10.0, "2024-01-01 11:00:00.000", "S"),
        ("e4", "aaa", 1, 2, 10, 1.0, 10.0, "2024-01-01 11:00:00.000", "S"),  # lower-case symbol
    ]
    trades = T.parse_trade_times(spark.createDataFrame(rows, RAW_TRADE_SCHEMA))
    instruments = spark.createDataFrame([("AAA", 12.5, 1000, "Bank")],
                                        "symbol string, base_price double, avg_volume bigint, sector string")
    got = {r.contract_no: (r.base_price, r.instrument_sector) for r in T.enrich_trades(trades, instruments).collect()}
    assert got == {"e1": (12.5, "Bank"), "e2": (None, None), "e3": (None, None), "e4": (None, None)}


def test_derive_amount_lifts_small_lots_exactly(spark):
    rows = [
        ("d1", "AAA", 1, 2, 3, 10.05, 0.0, "2024-01-01 11:00:00.000", "S"),   # lifted to 10 shares
        ("d2", "AAA", 1, 2, 33, 466.08, 0.0, "2024-01-01 11:00:00.000", "S"),  # 15380.64 exactly
        ("d3", "AAA", 1, 2, None, 1.0, 0.0, "2024-01-01 11:00:00.000", "S"),
        ("d4", "AAA", 1, 2, 20, None, 0.0, "2024-01-01 11:00:00.000", "S"),
    ]
    got = {r.contract_no: (r.quantity, r.amount)
           for r in T.derive_amount(spark.createDataFrame(rows, RAW_TRADE_SCHEMA)).collect()}
    assert got == {"d1": (10, 100.5), "d2": (33, 15380.64), "d3": (None, None), "d4": (20, None)}


def test_replay_gaps_keep_weekends_and_ties(spark):
    rows = [
        ("g1", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-05 15:00:00.000", "S"),  # Friday
        ("g2", "BBB", 1, 2, 10, 1.0, 10.0, "2024-01-08 11:00:00.000", "S"),  # Monday
        ("g3", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-08 11:00:00.000", "S"),  # tied with g2
        ("g4", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-08 11:00:01.500", "S"),
    ]
    trades = T.parse_trade_times(spark.createDataFrame(rows, RAW_TRADE_SCHEMA))
    got = {r.contract_no: r.delay_s for r in T.trade_gaps(trades, 100).collect()}
    assert got == {"g1": 0.0, "g2": 68 * 3600 / 100, "g3": 0.0, "g4": 1.5 / 100}


def test_contracts_renumbered_per_day_in_time_order(spark):
    rows = [
        ("z9", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-01 11:00:00.000", "S"),
        ("a1", "BBB", 1, 2, 10, 1.0, 10.0, "2024-01-01 11:00:00.000", "S"),  # same time: old number decides
        ("m5", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-01 10:59:59.999", "S"),
        ("k2", "AAA", 1, 2, 10, 1.0, 10.0, "2024-01-02 09:00:00.000", "S"),  # next day starts again
    ]
    trades = T.parse_trade_times(spark.createDataFrame(rows, RAW_TRADE_SCHEMA))
    got = {r.contract_no: r.new_contract_no for r in T.number_contracts(trades).collect()}
    assert got == {"m5": "20240101-000001", "a1": "20240101-000002", "z9": "20240101-000003",
                   "k2": "20240102-000001"}


def test_summary_and_derived_instruments(spark):
    rows = [
        ("c1", "AAA", 1, 2, 10, None, 10.0, "2024-01-01 11:00:00.000", None),
        ("c2", "AAA", 1, 2, 30, 2.5, 75.0, "2024-01-01 11:00:01.000", "Bank"),
        ("c3", "AAA", 1, 2, 15, 2.6, 39.0, "2024-01-02 11:00:00.000", "Other"),
        ("c4", "AAA", 1, 2, 99, 9.9, 99.0, "2024-01-02T11:00:00.000", "Bank"),  # untimed
    ]
    raw = spark.createDataFrame(rows, RAW_TRADE_SCHEMA)
    summary = T.trade_summary(raw).first()
    assert (summary.rows, summary.timed_rows, str(summary.first_date), str(summary.last_date)) == (
        4, 3, "2024-01-01", "2024-01-02")
    empty = T.trade_summary(raw.where("contract_no = 'c4'")).first()
    assert (empty.rows, empty.timed_rows, empty.first_date, empty.last_date) == (1, 0, None, None)
    inst = T.instruments_from_trades(T.parse_trade_times(raw)).first()
    # First rate and sector skip nulls; daily volumes 40 and 15 average to 27.5, half-up 28.
    assert (inst.symbol, inst.base_price, inst.avg_volume, inst.sector) == ("AAA", 2.5, 28, "Bank")
