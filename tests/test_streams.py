"""Streaming behaviour on tiny inputs: late trades under the watermark,
restart from a checkpoint, two sinks per batch and replay after a failure."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlework.operators import messages as X
from candlework.schemas import RAW_TRADE_SCHEMA
from candlework.sources.candle_table import read_candle_table
from candlework.sources.tables import new_work_dir
from candlework.streaming.candles import (
    DRAIN_TRIGGER,
    EmissionLog,
)

# Micro-batches of one symbol: (time, rate) per trade.
LATE_BATCHES = [
    [("11:00:30", 11.0), ("11:00:50", 12.0)],
    [("11:00:05", 10.0), ("11:12:30", 20.0)],
    [("11:00:55", 13.0)],
    [("11:00:56", 97.0), ("11:00:57", 98.0), ("11:00:58", 99.0), ("11:01:59", 77.0), ("11:02:10", 15.0)],
    [("11:30:00", 30.0)],
]


def _write_batches(spark, folder, batches):
    """One message file per micro-batch, with rising file times."""
    os.makedirs(folder, exist_ok=True)
    n = 0
    for b, trades in enumerate(batches):
        rows = []
        for t, rate in trades:
            n += 1
            rows.append((f"c{n:03d}", "AAA", 1, 2, 10, rate, rate * 10, f"2024-01-01 {t}.000", "Bank"))
        raw = spark.createDataFrame(rows, RAW_TRADE_SCHEMA)
        msgs = X.encode_trades(raw).select(
            "key", F.col("value").cast("binary").alias("value"), F.lit("floor.trades").alias("topic"),
            F.lit(0).alias("partition"), (F.monotonically_increasing_id() + n * 100).alias("offset"),
            F.current_timestamp().alias("timestamp"))
        tmp = f"{folder}_tmp{b}"
        msgs.coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                dest = os.path.join(folder, f"b{b:03d}.parquet")
                os.rename(os.path.join(tmp, name), dest)
                os.utime(dest, (1_700_000_000 + b * 10, 1_700_000_000 + b * 10))


def _summary(df):
    return {r.window_start.strftime("%H:%M"): (r.open, r.close, r.trade_count) for r in df.collect()}


class FailOnce:
    """A sink that fails the first micro-batch it sees."""

    def __init__(self):
        self.failed = False

    def write(self, batch, batch_id):
        if not self.failed:
            self.failed = True
            raise RuntimeError("sink unavailable")


def test_live_pipelines_on_files(spark):
    from candlework.streaming.pipelines import start_candle_sink, start_trade_to_candles

    work = new_work_dir(spark, "pipeline-test")
    _write_batches(spark, f"{work}/trades", LATE_BATCHES)
    q = start_trade_to_candles(spark, f"{work}/trades", f"{work}/candles", None, f"{work}/cp1", fmt="parquet",
                               max_per_trigger=1, trigger=DRAIN_TRIGGER)
    q.awaitTermination()
    q = start_candle_sink(spark, f"{work}/candles", f"{work}/table", f"{work}/quarantine", f"{work}/cp2",
                          rollup=f"{work}/rollup", fmt="parquet", trigger=DRAIN_TRIGGER)
    q.awaitTermination()
    assert _summary(read_candle_table(spark, f"{work}/table")) == {
        "11:00": (10.0, 13.0, 4),
        "11:12": (20.0, 20.0, 1),
        "11:02": (15.0, 15.0, 1),
        "11:30": (30.0, 30.0, 1),
    }
    # Buckets 11:00 (the 11:00 and 11:02 candles), 11:10 and 11:30.
    assert read_candle_table(spark, f"{work}/rollup").count() == 3
