"""Paced streams, the sink's clock, and recovery between the two writes of a micro-batch. All rows are made up for the tests
unless they come from the tables."""

import datetime as dt
import os
from unittest import mock

import pytest
from candlework.schemas import MESSAGE_SCHEMA, STORED_CANDLE_SCHEMA
from candlework.sources import candle_table as T
from candlework.sources.tables import new_work_dir, read_table
from candlework.streaming import candles as S
from candlework.streaming.changelog import CLOCK_SCHEMA, ChangelogUpsert


def _trade_topic(spark, folder, minutes):
    values = [
        f'{{"contract_no":"c{i}","symbol":"A","buyer":1,"seller":2,"quantity":10,"rate":{i + 1},"amount":{10 * (i + 1)},'
        f'"trade_time":"2024-01-01 11:{m:02}:00.000","sector":"S"}}' for i, m in enumerate(minutes)
    ]
    rows = [(b"A", v.encode(), "floor.trades", 0, i, dt.datetime(2024, 1, 1, 11)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)


def test_a_log_alone_takes_each_micro_batch_without_a_copy():
    log, batch = mock.create_autospec(S.EmissionLog, instance=True), mock.Mock()
    S.write_each_batch([log])(batch, 3)
    log.write.assert_called_once_with(batch, 3)
    batch.persist.assert_not_called()


@pytest.mark.parametrize("moved", range(1, 4))
def test_a_kill_between_two_moves_is_made_good(spark, monkeypatch, moved):
    def candle(day, volume):
        start = dt.datetime(2024, 1, day, 11)
        return ("A", start, start + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, volume, 1.0, 1, 1.0, "S", start, start.date())

    table = new_work_dir(spark, "kill-move")
    T.upsert_candles(spark, table, spark.createDataFrame([candle(1, 1), candle(2, 1), candle(3, 1)], STORED_CANDLE_SCHEMA))
    left, move = [moved], T._move

    def die_later(*args):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        move(*args)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(T, "_move", die_later)
        T.upsert_candles(spark, table, spark.createDataFrame([candle(1, 2), candle(2, 2)], STORED_CANDLE_SCHEMA))
    T.upsert_candles(spark, table, spark.createDataFrame([candle(3, 3)], STORED_CANDLE_SCHEMA))
    assert sorted(r.volume for r in T.read_candle_table(spark, table).collect()) == [2, 2, 3]


def test_a_replayed_batch_is_clocked_once(spark):
    work = new_work_dir(spark, "clock")
    rows = [(0, i, b"{") for i in range(3)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    sink = ChangelogUpsert(f"{work}/table", f"{work}/quarantine", clock=f"{work}/clock")
    for batch_id in (0, 0, 1):
        sink(messages, batch_id)
    clocks = spark.read.schema(CLOCK_SCHEMA).parquet(f"{work}/clock").orderBy("batch_id").collect()
    assert [(r.batch_id, r.messages, r.upserted, r.rejected) for r in clocks] == [(0, 3, 0, 3), (1, 3, 0, 3)]
    assert all(r.finished_at > r.started_at for r in clocks)
