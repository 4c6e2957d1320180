"""Files, topics and plans: CSV export order and round trip, strict CSV
reads, publish order within a key, partition pruning and JVM-only plans."""

import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from candlework.functions.times import parse_trade_time
from candlework.plans import dashboard, trade_log
from candlework.sources.candle_table import scan_candles, write_candle_table
from candlework.sources.files import write_trades_csv
from candlework.sources.tables import new_work_dir, read_table, read_trade_log
from tests.compare import data_dir


def test_csv_export_is_ordered_and_round_trips(spark):
    tables = data_dir("odd")
    raw = read_table(spark, tables, "trade_log")
    path = new_work_dir(spark, "csv-test")
    # Keep several output files so that their name order is exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_trades_csv(raw, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert len(parts) > 1
    with open(parts[0]) as f:
        assert f.readline().strip() == "contract_no,symbol,buyer,seller,quantity,rate,amount,trade_time,sector"
    back = read_trade_log(spark, path, fmt="csv")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, raw.collect()))
    # Reading each part file in name order gives time order, untimed rows last.
    keys = []
    for p in parts:
        rows = read_trade_log(spark, p, fmt="csv").select(
            parse_trade_time(F.col("trade_time")).alias("t"), "contract_no").collect()
        keys.extend(rows)
    timed = [(r.t, r.contract_no or "") for r in keys if r.t is not None]
    assert timed == sorted(timed)
    first_untimed = next(i for i, r in enumerate(keys) if r.t is None)
    assert all(r.t is None for r in keys[first_untimed:])


def test_csv_read_fails_on_bad_numbers_and_missing_paths(spark):
    path = new_work_dir(spark, "bad-csv")
    os.makedirs(path)
    with open(os.path.join(path, "day.csv"), "w") as f:
        f.write("contract_no,symbol,buyer,seller,quantity,rate,amount,trade_time,sector\n")
        f.write("c1,AAA,1,2,ten,1.0,10.0,2024-01-01 11:00:00.000,Bank\n")
    with pytest.raises(Exception):
        read_trade_log(spark, path, fmt="csv").collect()
    with pytest.raises(Exception):
        read_trade_log(spark, path + "-missing", fmt="csv").collect()


def test_range_scan_prunes_dates(spark):
    tables = data_dir("sf0.01")
    path = new_work_dir(spark, "pruning-test")
    write_candle_table(read_table(spark, tables, "candle_store"), path)
    scan = scan_candles(spark, path, "2024-03-11 00:00:00", "2024-03-13 00:00:00", sector="Energy")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    expected = dashboard.candle_scan(spark, tables)
    assert sorted(map(repr, scan.collect())) == sorted(map(repr, expected.collect()))


def test_plans_stay_in_the_jvm(spark):
    tables = data_dir("sf0.001")
    for job in [trade_log.trade_candles, trade_log.log_returns_from_trades, trade_log.band_prices,
                dashboard.top_turnover_symbols, trade_log.number_contracts]:
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trailing_window_from_the_latest_partition(spark):
    from candlework.operators.market import trailing_window

    tables = data_dir("sf0.01")
    path = new_work_dir(spark, "anchor-test")
    write_candle_table(read_table(spark, tables, "candle_store"), path)
    table = spark.read.parquet(path)
    dated = trailing_window(table, dated=True)
    plain = trailing_window(read_table(spark, tables, "candle_store"))
    assert sorted(map(repr, dated.collect())) == sorted(map(repr, plain.collect()))


def test_jdbc_merge_statement_replaces_every_field():
    from candlework.sources.jdbc import merge_statement

    sql = merge_statement("candles", "stage")
    assert sql.startswith("MERGE INTO candles t USING stage s ON t.symbol = s.symbol AND t.window_start = s.window_start")
    assert "ingested_at = s.ingested_at" in sql and "trade_date" not in sql
    assert "ON CONFLICT (symbol, window_start) DO UPDATE" in merge_statement("candles", "stage", "postgres")


def test_rollup_refresh_replaces_its_range_only(spark):
    import datetime as dt

    from candlework.sources.candle_table import read_candle_table, refresh_rollup_table

    cols = ("symbol string, window_start timestamp, window_end timestamp, open double, high double, low double, "
            "close double, volume bigint, turnover double, trade_count int, vwap double, sector string")

    def candle(sym, h, m, vol):
        start = dt.datetime(2024, 1, 1, h, m)
        return (sym, start, start + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, vol, float(vol), 1, 1.0, "S")

    table = new_work_dir(spark, "rollup-range")
    first = spark.createDataFrame([candle("AAA", 11, 0, 1), candle("BBB", 11, 30, 2), candle("AAA", 12, 0, 3)], cols)
    refresh_rollup_table(spark, table, first, as_of=dt.datetime(2024, 1, 1, 12, 0))
    # BBB's 11:30 candle disappears and AAA's 11:35 one appears.
    second = spark.createDataFrame([candle("AAA", 11, 0, 1), candle("AAA", 11, 35, 4), candle("AAA", 12, 0, 3)], cols)
    refresh_rollup_table(spark, table, second, as_of=dt.datetime(2024, 1, 1, 12, 0))
    rows = sorted((r.symbol, r.window_start.strftime("%H:%M"), r.volume) for r in read_candle_table(spark, table).collect())
    assert rows == [("AAA", "11:00", 1), ("AAA", "11:35", 4)]


def _unpartitioned_windows(df):
    """Window operators of the executed plan that have no partitioning."""
    import re

    partitioned = re.compile(r"\], \[[^\[\]]*\], \[[^\[\]]*\]$")
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Window [" in line and not partitioned.search(line.strip())]


def test_no_window_spans_the_whole_trade_log(spark):
    tables = data_dir("sf0.001")
    for job in [trade_log.log_returns_from_trades, trade_log.number_contracts, trade_log.compound_returns,
                trade_log.band_prices]:
        assert _unpartitioned_windows(job(spark, tables)) == [], job.__name__
    # The replay gaps order the whole log: only the one-row-per-day summary
    # is ordered in a single partition.
    single = _unpartitioned_windows(trade_log.trade_gaps(spark, tables))
    assert len(single) == 1 and "_day_last" in single[0]


def test_relayout_swaps_in_a_complete_table(spark):
    import shutil

    from candlework.sources.candle_table import relayout_candle_table

    tables = data_dir("sf0.001")
    work = new_work_dir(spark, "relayout-test")
    os.makedirs(work)
    shutil.copy(os.path.join(tables, "candle_store.parquet"), os.path.join(work, "candles.parquet"))
    before = sorted(map(repr, spark.read.parquet(os.path.join(work, "candles.parquet")).collect()))
    previous = relayout_candle_table(spark, os.path.join(work, "candles.parquet"))
    table = spark.read.parquet(os.path.join(work, "candles.parquet"))
    assert sorted(map(repr, table.select(*spark.read.parquet(previous).columns).collect())) == before
    assert any(name.startswith("trade_date=") for name in os.listdir(os.path.join(work, "candles.parquet")))


def test_candle_job_reads_daily_csv_files(spark):
    tables = data_dir("sf0.001")
    work = new_work_dir(spark, "csv-days")
    raw = read_table(spark, tables, "trade_log")
    # One CSV folder per trading day, read back as one table.
    day = F.substring("trade_time", 1, 10)
    days = [r[0] for r in raw.select(day).distinct().collect()]
    for i, d in enumerate(days):
        write_trades_csv(raw.where(day.eqNullSafe(d)), f"{work}/trade_log/d{i:03d}")
    from_csv = trade_log.trade_log_to_candles(spark, work, fmt="csv")
    from_parquet = trade_log.trade_log_to_candles(spark, tables)
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, from_parquet.collect()))


def test_upserted_files_stay_sorted(spark):
    import glob as g

    from candlework.operators.candles import storable_candles
    from candlework.sources.candle_table import upsert_candles, working_candle_table

    tables = data_dir("sf0.01")
    table = working_candle_table(spark, tables, "sorted-test")
    upsert_candles(spark, table, storable_candles(trade_log.trade_candles(spark, tables)))
    for f in g.glob(os.path.join(table, "trade_date=*", "*.parquet")):
        rows = [(r.symbol, r.window_start) for r in spark.read.parquet(f).select("symbol", "window_start").collect()]
        assert rows == sorted(rows), f


def test_rollup_refresh_at_a_given_time(spark):
    from candlework.plans import table_jobs

    tables = data_dir("sf0.01")
    rows = table_jobs.rollup_refresh(spark, tables, as_of="2024-03-20 12:00:00").collect()
    assert rows
    lo, hi = "2024-03-20 11:00:00", "2024-03-20 11:55:00"
    assert all(lo <= r.window_start.strftime("%Y-%m-%d %H:%M:%S") < hi for r in rows)
    default = table_jobs.rollup_refresh(spark, tables).collect()
    assert default and {r.window_start for r in default}.isdisjoint({r.window_start for r in rows})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panels_read_only_the_latest_dates(spark):
    from candlework.operators import market as M

    path = new_work_dir(spark, "panel-pruning")
    write_candle_table(read_table(spark, data_dir("sf0.001"), "candle_store"), path)
    table = spark.read.parquet(path)
    for panel in (M.trailing_window(table), M.sector_vwap(table), M.sector_share(table), M.symbol_activity(table), M.top_by_turnover(table),
                  M.turnover_bands(table), M.candle_series(table, "A"), M.volume_series(table, "A")):
        assert "PartitionFilters: [isnotnull(trade_date" in _plan(panel)


def test_log_returns_shuffle_the_trades_once(spark):
    plan = _plan(trade_log.log_returns_from_trades(spark, data_dir("sf0.001")))
    # The shuffle of the trades carries their contract numbers; that of the summaries does not.
    initial = plan.split("Initial Plan")[0]
    assert initial.count("Exchange hashpartitioning(_bucket") <= 3
    scans = [line for line in initial.splitlines() if "Exchange" in line]
    assert len({line.strip(" +-:") for line in scans}) <= 4


PREVIEW = """
import sys
from pyspark.sql import SparkSession
from candlework.sources.topics import read_message_stream
from candlework.streaming.candles import preview_stream, trade_message_candles

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
messages = read_message_stream(spark, sys.argv[1])
preview_stream(trade_message_candles(messages), rows=3, trigger={"availableNow": True}).awaitTermination()
"""
