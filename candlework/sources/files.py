"""Trade-log files: ordered CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlework.operators.trades import sort_trades
from candlework.schemas import RAW_TRADE_COLUMNS
from candlework.sources.tables import read_trade_log


# A file with line breaks inside fields is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def write_trades_csv(raw_trades: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Export trades as headed CSV part files in trade-time order.

    A global sort range-partitions the rows, so concatenating the part files
    in name order gives time order (unparsable times last) with no single
    writer task. trade_time is written as its original text, spaces are kept
    and there is no index column.
    """
    (
        sort_trades(raw_trades.select(*RAW_TRADE_COLUMNS))
        .write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
    return path


def read_trades_csv(spark: SparkSession, *paths: str, multiline: bool = False) -> DataFrame:
    """Typed scan of headed nine-column trade CSV files (a folder of daily
    files reads as one table); a bad number or a missing path fails. With
    `multiline`, fields may hold line breaks, as those of write_trades_csv can;
    each file is then read by one task."""
    return read_trade_log(spark, *paths, fmt="csv", multiline=multiline)
