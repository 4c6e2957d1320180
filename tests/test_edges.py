"""Edge cases of messages, amounts, files and interrupted writes. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlework.functions.money import as_money, half_up_div, money_sum
from candlework.operators import messages as X
from candlework.operators.candles import ohlcv
from candlework.operators.trades import concat_trades, derive_amount
from candlework.schemas import RAW_TRADE_COLUMNS, RAW_TRADE_SCHEMA, STORED_CANDLE_SCHEMA, TRADE_SCHEMA
from candlework.sources import candle_table as T
from candlework.sources.files import read_trades_csv, write_trades_csv
from candlework.sources.tables import new_work_dir
from candlework.streaming.changelog import ChangelogUpsert

TRADE = '{"contract_no":"c","rate":1.5,"trade_time":"2024-01-01 11:00:00.000"}'
CANDLE = (
    '{"symbol":"A","window_start":"2024-01-01T11:00:00Z","window_end":"2024-01-01T11:01:00Z","open":1,"high":1,"low":1,'
    '"close":1,"volume":1,"turnover":1,"trade_count":%s,"vwap":%s,"sector":"S"}'
)


def _messages(spark, values):
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


@pytest.mark.parametrize("tail", [" xyz", "{}", ",", "]", "] {}", "}", ',"b":1}', "},{"])
def test_text_after_the_object_is_refused(spark, tail):
    messages = _messages(spark, [TRADE + tail, f" {TRADE}\n"])
    assert X.decode_trades(messages).count() == 1
    good = CANDLE % (1, 1)
    reasons = [r.reject_reason for r in X.decode_candles(_messages(spark, [good + tail, good])).orderBy("offset").collect()]
    assert reasons == ["malformed", None]


def test_text_is_no_number(spark):
    odd = [TRADE.replace("1.5", v) for v in ('"NaN"', '"Infinity"')]
    assert [r.rate for r in X.decode_trades(_messages(spark, odd)).collect()] == [None, None]
    values = [CANDLE % (1, '"NaN"'), CANDLE % (3_000_000_000, 1), CANDLE % (1, 1)]
    reasons = [r.reject_reason for r in X.decode_candles(_messages(spark, values)).orderBy("offset").collect()]
    assert reasons == ["bad_type", None, None]


def test_amounts_use_the_whole_rate(spark):
    rates = [1.0004995, 1e15, 1e30, None, 0.125]
    raw = spark.createDataFrame([(str(i), None, None, None, 10, r, None, None, None) for i, r in enumerate(rates)], RAW_TRADE_SCHEMA)
    got = [r.amount for r in derive_amount(raw).orderBy("contract_no").collect()]
    assert got == [10.0, 1e16, 1e31, None, 1.25]


def test_large_money_sums_exactly(spark):
    rows = spark.createDataFrame([(1e17,), (0.01,), (1e40,)], "a double")
    total = rows.agg(money_sum("a").alias("s")).first().s
    assert str(total) == "100000000000000000.01"
    ratio = rows.select(half_up_div(F.lit("100000000000000000003").cast("decimal(38,0)"), F.lit(2)).cast("string").alias("q")).first().q
    assert ratio == str((10**20 + 4) // 2)
    assert rows.where(as_money("a").isNull()).count() == 1


def test_turnover_keeps_amounts_beyond_exact_money(spark):
    rows = [("c1", "A", 1, 2, 10, 1.0, 1e30, dt.datetime(2024, 1, 1, 11), "S"), ("c2", "A", 1, 2, 10, 1.0, 5.0, dt.datetime(2024, 1, 1, 11), "S")]
    candle = ohlcv(spark.createDataFrame(rows, TRADE_SCHEMA)).first()
    assert (candle.turnover, candle.vwap) == pytest.approx((1e30, 5e28))


def test_upsert_refuses_a_count_beyond_its_column(spark):
    values = [CANDLE % (3_000_000_000, 1), (CANDLE % (1, 1)).replace('"A"', '"B"')]
    work = new_work_dir(spark, "large-count")
    ChangelogUpsert(f"{work}/table", f"{work}/quarantine")(_messages(spark, values), 0)
    assert [r.symbol for r in T.read_candle_table(spark, f"{work}/table").collect()] == ["B"]
    assert [r.reject_reason for r in spark.read.parquet(f"{work}/quarantine").collect()] == ["out_of_range"]


def test_csv_keeps_any_text(spark):
    texts = ["a\nb", "a\r\nb", "\r", 'q"uote', "back\\slash", '\\"', "", None, " pad ", "\u0001", "a,b"]
    raw = spark.createDataFrame([(f"c{i}", t, 1, 2, 10, 1.5, 15.0, "2024-01-01 11:00:00.000", None) for i, t in enumerate(texts)], RAW_TRADE_SCHEMA)
    path = write_trades_csv(raw, new_work_dir(spark, "csv"))
    got = {r.contract_no: r.symbol for r in read_trades_csv(spark, path, multiline=True).collect()}
    assert got == {f"c{i}": t for i, t in enumerate(texts)}


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_with_windows_line_ends(spark, multiline):
    lines = [",".join(RAW_TRADE_COLUMNS), 'c1,AAA,1,2,10,1.5,15.0,2024-01-01 11:00:00.000,"Hotels, Tourism"', "c2,BBB,1,2,10,1.5,15.0,2024-01-01 11:00:00.000,Bank", "c3,,,,,,,,"]
    folder = new_work_dir(spark, "windows-csv")
    spark.createDataFrame([("\r\n".join(lines) + "\r",)], "value string").coalesce(1).write.text(folder)
    got = read_trades_csv(spark, f"{folder}/*.txt", multiline=multiline).orderBy("contract_no").collect()
    assert [(r.contract_no, r.sector) for r in got] == [("c1", "Hotels, Tourism"), ("c2", "Bank"), ("c3", None)]


def test_concat_keeps_repeats(spark):
    raw = spark.createDataFrame([("c", "A", 1, 2, 10, 1.5, 15.0, None, None)], RAW_TRADE_SCHEMA)
    assert concat_trades(raw, raw).count() == 2


def _candle(day, hour, minute, volume=1):
    start = dt.datetime(2024, 1, day, hour, minute)
    return ("A", start, start + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, volume, float(volume), 1, 1.0, "S", start, start.date())


def _buckets(df):
    return sorted(r.window_start.strftime("%d %H:%M") for r in df.collect())


def test_refresh_between_marks_keeps_the_open_bucket(spark):
    table = new_work_dir(spark, "rollup")
    candles = spark.createDataFrame([_candle(1, 14, 50), _candle(1, 14, 56), _candle(1, 14, 59)], STORED_CANDLE_SCHEMA)
    T.refresh_rollup_table(spark, table, candles, dt.datetime(2024, 1, 1, 15, 5))
    fresh = T.refresh_rollup_table(spark, table, candles, dt.datetime(2024, 1, 1, 15, 3))
    assert _buckets(fresh) == ["01 14:50"]
    assert _buckets(T.read_candle_table(spark, table)) == ["01 14:50", "01 14:55"]


def test_refresh_without_candles_empties_the_range(spark):
    table = new_work_dir(spark, "rollup")
    candles = spark.createDataFrame([_candle(1, 14, 50), _candle(2, 11, 0)], STORED_CANDLE_SCHEMA)
    for as_of in dt.datetime(2024, 1, 1, 15, 0), dt.datetime(2024, 1, 2, 11, 30), dt.datetime(2024, 1, 7, 12, 0):
        T.refresh_rollup_table(spark, table, candles, as_of)
    assert _buckets(T.read_candle_table(spark, table)) == ["01 14:50", "02 11:00"]
    T.refresh_rollup_table(spark, table, candles.where("day(trade_date) = 2"), dt.datetime(2024, 1, 1, 15, 0))
    assert _buckets(T.read_candle_table(spark, table)) == ["02 11:00"]


def test_restart_after_a_killed_write(spark, monkeypatch):
    table = new_work_dir(spark, "killed")
    T.upsert_candles(spark, table, spark.createDataFrame([_candle(1, 11, 0), _candle(2, 11, 0)], STORED_CANDLE_SCHEMA))
    update = spark.createDataFrame([_candle(1, 11, 0, 5), _candle(1, 11, 1, 6)], STORED_CANDLE_SCHEMA)

    class Killed(BaseException):
        pass

    def die_in_swap(session, name, note):
        fs, path = T._fs(session, T._swap_note(name))
        T._write_text(fs, path, T.json.dumps(note), True)
        raise Killed

    with monkeypatch.context() as m:
        m.setattr(T, "_swap_in", die_in_swap)
        with pytest.raises(Killed):
            T.upsert_candles(spark, table, update, owner="job")
    fs, lock = T._fs(spark, table + "._writer.lock")
    T._write_text(fs, lock, "job", True)  # a killed process leaves its lock
    with pytest.raises(RuntimeError, match="another writer"):
        T.upsert_candles(spark, table, update, owner="other")
    later = spark.createDataFrame([_candle(2, 11, 0, 7)], STORED_CANDLE_SCHEMA)
    got = T.upsert_candles(spark, table, later, owner="job")
    assert sorted(r.volume for r in got.collect()) == [5, 6, 7]
