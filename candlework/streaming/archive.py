"""Archiving the trade topic as a trade table that holds each trade once.

Producers that retry send a message again, byte for byte. The archive keeps a digest of each trade's message, so a micro-batch adds
only messages whose digest its trade dates do not hold yet. This needs no state in the stream, finds a retry however late
it comes, and makes a replayed batch or a whole second run add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlework.functions.times import utc_date
from candlework.operators.messages import with_trades
from candlework.schemas import TRADE_SCHEMA
from candlework.sources.candle_table import table_exists
from candlework.streaming.candles import LIVE_TRIGGER
from candlework.streaming.changelog import append_batch

ARCHIVE_SCHEMA = T.StructType([*TRADE_SCHEMA.fields, T.StructField("digest", T.BinaryType()), T.StructField("trade_date", T.DateType())])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived trades with their trade_date, the UTC date of trade_time."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).drop("digest")


class TradeArchive:
    """foreachBatch sink that adds new trades to the archive by trade_date and sets all other messages aside.

    The quarantine holds partition, offset and value of each message that gives no trade, at least once.
    """

    def __init__(self, archive: str, quarantine: str):
        self.archive, self.quarantine = archive.rstrip("/"), quarantine.rstrip("/")

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        decoded = with_trades(messages.select("partition", "offset", "value")).persist()
        try:
            append_batch(decoded.where(F.col("trade").isNull()).drop("trade"), self.quarantine, batch_id)
            digest = F.unhex(F.sha2("value", 256)).alias("digest")
            trades = decoded.where(F.col("trade").isNotNull()).select("trade.*", digest).dropDuplicates(["digest"])
            trades = trades.withColumn("trade_date", utc_date("trade_time"))
            if table_exists(spark, self.archive):
                days = [r[0] for r in decoded.select(utc_date("trade.trade_time")).distinct().collect()]
                held = spark.read.schema(ARCHIVE_SCHEMA).parquet(self.archive).where(F.col("trade_date").isin(days))
                trades = trades.join(held.select("digest"), "digest", "left_anti")
            trades.select(*ARCHIVE_SCHEMA.names).write.mode("append").partitionBy("trade_date").parquet(self.archive)
        finally:
            decoded.unpersist()


def start_trade_archive(
    messages: DataFrame, archive: str, quarantine: str, checkpoint: str, trigger: dict = LIVE_TRIGGER
) -> StreamingQuery:
    """Start archiving a stream of raw trade messages."""
    return (
        messages.writeStream.foreachBatch(TradeArchive(archive, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
