"""Results are instants and UTC dates whatever the session time zone."""

import pytest

from candlework.plans import dashboard, messages, table_jobs, trade_log
from tests.compare import data_dir

JOBS = [
    trade_log.trade_candles,
    trade_log.tag_session,
    trade_log.number_contracts,
    trade_log.daily_trade_counts,
    trade_log.trade_summary,
    trade_log.trade_log_to_candles,
    dashboard.candle_scan,
    dashboard.daily_candles,
    dashboard.trailing_hour_candles,
    messages.decode_candle_messages,
    table_jobs.rollup_refresh,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_zone(spark, job):
    tables = data_dir("sf0.001")
    utc = sorted(map(repr, job(spark, tables).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        shifted = job(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Collected timestamps are rendered in the Python process's zone, so equal
    # reprs mean equal instants and equal UTC dates.
    assert sorted(map(repr, shifted)) == utc
