"""The two long-running jobs of a live deployment.

`start_trade_to_candles`: trade topic -> decoded, watermarked 1-minute candles
-> candle topic and candle table, each micro-batch computed once.
`start_candle_sink`: candle topic -> validation, quarantine, versioned upsert
into the candle table and refresh of the touched 5-minute rollup buckets.

Both pace themselves (a micro-batch every 10 seconds; at most 10,000 trade
messages per micro-batch) and resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlework.sources.topics import read_candle_stream, read_trade_stream
from candlework.streaming.candles import (
    LIVE_TRIGGER,
    CandleTableSink,
    CandleTopicSink,
    start_candle_stream,
    trade_message_candles,
)
from candlework.streaming.changelog import start_changelog_upsert


def start_trade_to_candles(
    spark: SparkSession,
    trade_topic: str,
    candle_topic: str,
    table: str | None,
    checkpoint: str,
    fmt: str = "kafka",
    lateness: str = "10 minutes",
    max_per_trigger: int = 10_000,
    trigger: dict = LIVE_TRIGGER,
    kafka_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the candle stream writing the candle topic and, when `table` is
    given, upserting the candle table from the same micro-batch.
    `kafka_options` (such as kafka.bootstrap.servers) go to the Kafka reader
    and writer."""
    kafka_options = kafka_options or {}
    messages = read_trade_stream(spark, trade_topic, fmt, max_per_trigger, **kafka_options)
    sinks = [CandleTopicSink(candle_topic, fmt, topic=candle_topic, **kafka_options)]
    if table:
        sinks.append(CandleTableSink(table, owner=checkpoint))
    return start_candle_stream(trade_message_candles(messages, lateness=lateness), sinks, checkpoint, trigger)


def start_candle_sink(
    spark: SparkSession,
    candle_topic: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    rollup: str | None = None,
    metrics: str | None = None,
    fmt: str = "kafka",
    trigger: dict = LIVE_TRIGGER,
    kafka_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start applying the candle topic to the candle table."""
    messages = read_candle_stream(spark, candle_topic, fmt, **(kafka_options or {}))
    return start_changelog_upsert(messages, table, quarantine, checkpoint, rollup, trigger, metrics)
