"""Applying the candle changelog to the candle table as a stream.

Each micro-batch of raw candle messages is decoded once; rejects go to the
quarantine with their reason, the accepted snapshots are collapsed to the
newest per (symbol, window_start) and upserted, and optionally the 5-minute
rollup of every touched bucket is recomputed from the table. Offsets are
committed only after the batch function returns, and a failed write fails
the batch, so it is replayed rather than lost.

The (partition, offset) of the snapshot stored for each candle is kept in a
small versions table beside the candle table, so a snapshot from a later
micro-batch replaces a stored candle only when its version is higher, and the
result does not depend on where micro-batch boundaries fall.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlework.operators.merge import latest_candles
from candlework.operators.messages import accepted_candles, decode_candles, ingest_metrics, refuse_unstorable, rejected_candles
from candlework.functions.times import utc_date
from candlework.schemas import CANDLE_KEY, CANDLE_VERSION_SCHEMA
from candlework.sources.candle_table import (
    read_candle_table,
    refresh_touched,
    replace_dates,
    table_exists,
    upsert_candles,
    write_candle_table,
    writer_lock,
)
from candlework.streaming.candles import LIVE_TRIGGER

VERSION_COLUMNS = ["symbol", "window_start", "partition", "offset", "trade_date"]


def newer_snapshots(spark, versions: str, latest: DataFrame) -> DataFrame:
    """The snapshots of `latest` whose (partition, offset) is above the one
    stored for their candle, or that have none stored."""
    if not table_exists(spark, versions):
        return latest
    dates = [r[0] for r in latest.select(utc_date("window_start")).distinct().collect()]
    stored = read_candle_table(spark, versions, CANDLE_VERSION_SCHEMA).where(F.col("trade_date").isin(dates)).select(
        *CANDLE_KEY, F.col("partition").alias("_sp"), F.col("offset").alias("_so")
    )
    joined = latest.join(stored, CANDLE_KEY, "left")
    higher = F.col("_sp").isNull() | (F.col("partition") > F.col("_sp")) | (
        (F.col("partition") == F.col("_sp")) & (F.col("offset") > F.col("_so"))
    )
    return joined.where(higher).drop("_sp", "_so")


def record_versions(spark, versions: str, applied: DataFrame, owner: str | None = None) -> None:
    """Store the versions of the applied snapshots, replacing older ones."""
    rows = applied.select(*CANDLE_KEY, "partition", "offset", utc_date("window_start").alias("trade_date"))
    with writer_lock(spark, versions, owner):
        if not table_exists(spark, versions):
            write_candle_table(rows, versions)
            return
        dates = [r[0] for r in rows.select("trade_date").distinct().collect()]
        if not dates:
            return
        stored = read_candle_table(spark, versions, CANDLE_VERSION_SCHEMA).where(F.col("trade_date").isin(dates))
        kept = stored.join(rows.select(*CANDLE_KEY), CANDLE_KEY, "left_anti")
        merged = kept.select(*VERSION_COLUMNS).unionByName(rows.select(*VERSION_COLUMNS))
        replace_dates(spark, versions, merged, VERSION_COLUMNS)


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append rows tagged with their batch id; a replayed batch appends the
    same rows again, so readers keep distinct rows."""
    tagged = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    tagged.write.mode("append").partitionBy("batch_id").parquet(folder)


class ChangelogUpsert:
    """foreachBatch sink applying candle messages to the candle table."""

    def __init__(self, table: str, quarantine: str, rollup: str | None = None, metrics: str | None = None,
                 versions: str | None = None, owner: str | None = None, clock: str | None = None):
        self.clock = clock.rstrip("/") if clock else None
        self.table = table
        self.owner = owner
        self.versions = versions or table.rstrip("/") + "_versions"
        self.quarantine = quarantine.rstrip("/")
        self.rollup = rollup
        self.metrics = metrics.rstrip("/") if metrics else None

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark, started = messages.sparkSession, time.time()
        decoded = refuse_unstorable(decode_candles(messages)).persist()
        try:
            append_batch(rejected_candles(decoded), self.quarantine, batch_id)
            if self.metrics:
                append_batch(ingest_metrics(decoded), self.metrics, batch_id)
            accepted = accepted_candles(decoded)
            latest = newer_snapshots(spark, self.versions, latest_candles(accepted)).persist()
            try:
                table = upsert_candles(spark, self.table, latest.drop("partition", "offset"), owner=self.owner)
                record_versions(spark, self.versions, latest, self.owner)
            finally:
                latest.unpersist()
            if self.rollup:
                refresh_touched(spark, table, self.rollup, accepted, self.owner)
            if self.clock:
                self._record_time(decoded, batch_id, started)
        finally:
            decoded.unpersist()

    def _record_time(self, decoded: DataFrame, batch_id: int, started: float) -> None:
        """A micro-batch has one row under its id, which a replay replaces, so it counts once."""
        finished = time.time()
        upserted = F.count_if(F.col("reject_reason").isNull())
        row = decoded.agg(
            F.count(F.lit(1)).alias("messages"), upserted.alias("upserted"), F.count("reject_reason").alias("rejected"),
            F.lit(started).alias("started_at"), F.lit(finished).alias("finished_at"), (upserted / F.lit(finished - started)).alias("rows_per_s"),
        )
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.clock}/batch_id={batch_id}")


# One row a micro-batch: its messages, how many were upserted or rejected, and when its work began and ended, in seconds.
CLOCK_SCHEMA = "messages bigint, upserted bigint, rejected bigint, started_at double, finished_at double, rows_per_s double, batch_id bigint"


def start_changelog_upsert(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    rollup: str | None = None,
    trigger: dict = LIVE_TRIGGER,
    metrics: str | None = None,
    clock: str | None = None,
) -> StreamingQuery:
    """Start the changelog upsert on a stream of raw candle messages.

    With `metrics`, each micro-batch also records its message count per
    outcome (accepted or reject reason) under that folder. With `clock`, it
    records its counts, duration and rows per second there (CLOCK_SCHEMA).
    """
    return (
        messages.writeStream.foreachBatch(ChangelogUpsert(table, quarantine, rollup, metrics, owner=checkpoint, clock=clock))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class ChangelogJdbcUpsert:
    """foreachBatch sink applying candle messages to a relational table: one
    staging table and one merge transaction per micro-batch."""

    def __init__(self, url: str, table: str, quarantine: str, properties: dict[str, str] | None = None,
                 dialect: str = "merge"):
        self.url, self.table, self.properties, self.dialect = url, table, properties or {}, dialect
        self.quarantine = quarantine.rstrip("/")

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        from candlework.sources.jdbc import upsert_candles_jdbc

        decoded = refuse_unstorable(decode_candles(messages)).persist()
        try:
            append_batch(rejected_candles(decoded), self.quarantine, batch_id)
            latest = latest_candles(accepted_candles(decoded)).drop("partition", "offset")
            upsert_candles_jdbc(messages.sparkSession, latest, self.url, self.table, self.properties, self.dialect)
        finally:
            decoded.unpersist()


stream_upsert = start_changelog_upsert
