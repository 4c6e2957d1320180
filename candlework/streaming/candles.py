"""Trades to candles as a stateful stream, with sinks fed once per batch.

The stream is the batch `ohlcv` on a watermarked streaming DataFrame, in
update mode: every micro-batch emits each candle it changed, in full. A trade
is dropped as late only when its window ended at or before the watermark the
previous micro-batch set, and state of closed windows is evicted.

All sinks of one query are written from one `foreachBatch`: the micro-batch
is computed once, persisted, and handed to each sink; an error in any sink
fails the micro-batch, which is replayed from the checkpoint on restart.
The table sink is idempotent for a replayed batch; the emission log and the
topic are at least once, and their readers keep the last row per candle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlework.operators.candles import ohlcv, storable_candles
from candlework.operators.merge import latest_candles
from candlework.operators.messages import decode_trades, encode_candles
from candlework.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA, TOPIC_FILE_SCHEMA
from candlework.sources.candle_table import refresh_touched, upsert_candles
from candlework.sources.topics import KAFKA_PRODUCER_OPTIONS, as_topic_rows

# Offsets reserved per micro-batch in a file topic: batch b's messages get
# offsets from b * 2**32, so a later snapshot of a candle has a higher one.
OFFSETS_PER_BATCH = 1 << 32
# Live pacing: one micro-batch every 10 seconds.
LIVE_TRIGGER = {"processingTime": "10 seconds"}
# Drain what is available, in as many micro-batches as the source limits ask.
DRAIN_TRIGGER = {"availableNow": True}


def stream_ohlcv(trades: DataFrame, width: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Candles of a trade stream under an event-time watermark."""
    return ohlcv(trades.withWatermark("trade_time", lateness), width)


stream_late_data = stream_ohlcv


def trade_message_candles(messages: DataFrame, width: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Decode a trade-message stream and keep candles under the watermark."""
    return stream_ohlcv(decode_trades(messages), width, lateness)


EMISSION_SCHEMA = T.StructType(CANDLE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


class EmissionLog:
    """Every emitted candle version, appended under `path` by batch id.

    The last emission of each key is the current candle. A replayed batch
    appends the same rows again, which the collapse by key absorbs, so
    nothing is ever deleted.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select(*CANDLE_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(self.path)

    def current(self, spark: SparkSession) -> DataFrame:
        emitted = spark.read.schema(EMISSION_SCHEMA).parquet(self.path)
        return latest_candles(emitted, version=["batch_id"]).select(*CANDLE_COLUMNS)


class CandleTopicSink:
    """Changed candles as keyed JSON snapshots, to Kafka or a Parquet folder."""

    def __init__(self, target: str, fmt: str = "parquet", topic: str = "floor.ohlcv_1min", **options: str):
        self.target, self.fmt, self.topic, self.options = target.rstrip("/"), fmt, topic, options

    def write(self, batch: DataFrame, batch_id: int) -> None:
        messages = encode_candles(batch)
        if self.fmt == "kafka":
            writer = messages.write.format("kafka").option("topic", self.topic)
            for k, v in {**KAFKA_PRODUCER_OPTIONS, **self.options}.items():
                writer = writer.option(k, v)
            writer.save()
        else:
            # At least once, as on a topic: a replayed batch appends its
            # messages again, with the same offsets.
            first = F.lit(batch_id).cast("bigint") * F.lit(OFFSETS_PER_BATCH)
            rows = as_topic_rows(messages, self.topic, 1, first)
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
                "batch_id"
            ).parquet(self.target)

    def messages(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_FILE_SCHEMA).parquet(self.target).drop("batch_id")


class CandleTableSink:
    """Changed candles upserted into the candle table; candles with a null
    field are left out, as the table forbids nulls. With `rollup`, the 5-minute
    rows of every bucket that holds one of them are then recomputed from the
    table and replaced in that rollup table.

    Both writes replace whole rows by what the table and the batch say, so a
    batch that is replayed after the first one gives the same two tables. A
    query that can be killed names its checkpoint as `owner`: its next run then
    takes over the locks left behind (see writer_lock).
    """

    def __init__(self, table: str, rollup: str | None = None, owner: str | None = None):
        self.table, self.rollup, self.owner = table, rollup, owner

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark, fresh = batch.sparkSession, storable_candles(batch)
        table = upsert_candles(spark, self.table, fresh, owner=self.owner)
        if self.rollup:
            refresh_touched(spark, table, self.rollup, fresh, self.owner)


def write_each_batch(sinks: Sequence) -> callable:
    """A foreachBatch function that computes the batch once for all sinks."""

    def each(batch: DataFrame, batch_id: int) -> None:
        if len(sinks) == 1 and isinstance(sinks[0], EmissionLog):  # reads the batch once
            sinks[0].write(batch, batch_id)
            return
        batch.persist()
        try:
            for sink in sinks:
                sink.write(batch, batch_id)
        finally:
            batch.unpersist()

    return each


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
# Keeps window state off the JVM heap, in local RocksDB files checkpointed
# with the query; the provider is fixed by a query's first start.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_candle_stream(
    candles: DataFrame,
    sinks: Sequence,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    name: str | None = None,
    no_data_batches: bool = False,
    state_store: str | None = ROCKSDB_STATE_STORE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an update-mode query writing changed candles to every sink.

    The checkpoint holds source offsets and window state, so a stopped query
    restarts where it left off. Without no-data micro-batches the watermark
    moves only with data batches, so which trades are late depends on the
    data batches alone, and a restart behaves like one uninterrupted run.

    Every micro-batch opens and commits each partition of the state, however
    little it holds. `state_partitions`, fixed by a query's first start, keeps
    them few where micro-batches are small; else the session's setting holds.
    """
    writer = (
        candles.writeStream.outputMode("update")
        .foreachBatch(write_each_batch(sinks))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    settings = {NO_DATA_BATCHES: str(no_data_batches).lower()}
    if state_store:
        settings[STATE_STORE] = state_store
    if state_partitions:
        settings[STATE_PARTITIONS] = str(state_partitions)
    return _start_with(candles.sparkSession, writer, settings)


def _start_with(spark: SparkSession, writer, settings: dict[str, str]) -> StreamingQuery:
    """Start a query with session settings that the query keeps (it clones
    the session on start) while the caller's session is restored."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def publish_candles(
    candles: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", trigger: dict = LIVE_TRIGGER
) -> StreamingQuery:
    """Stream every changed candle to the candle topic as a keyed snapshot."""
    return start_candle_stream(candles, [CandleTopicSink(target, fmt)], checkpoint, trigger)


def stream_fanout(candles: DataFrame, sinks: Sequence, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Send the same changed candles to several sinks from one query, each
    micro-batch computed once."""
    return start_candle_stream(candles, sinks, checkpoint, trigger)


def preview_stream(candles: DataFrame, rows: int = 20, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Print up to `rows` changed candles per micro-batch, untruncated."""
    return (
        candles.writeStream.outputMode("update")
        .format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .trigger(**trigger)
        .start()
    )


def late_trades(trades: DataFrame, candles: DataFrame) -> int:
    """Trades dropped as late over a whole run: the timed trades of the topic
    that no candle's latest emission counts."""
    counted = candles.agg(F.sum("trade_count")).first()[0] or 0
    return trades.where(F.col("trade_time").isNotNull()).count() - counted
