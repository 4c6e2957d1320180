"""Cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlework.sources.tables import new_work_dir


#: Rows that go to a Python worker at once while a step is written: whole texts and sets are large.
ROWS_AT_ONCE = 1000
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whether Spark removes a query's shuffle files when it ends; otherwise they stay until the driver collects garbage.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def send_few_rows(spark: SparkSession) -> None:
    """From now on, send few rows at once to the session's Python workers, as whole texts need."""
    spark.conf.set(ROWS_SETTING, str(ROWS_AT_ONCE))


def write_step(df: DataFrame, path: str) -> None:
    """Write the rows as Parquet, sending few of them to a Python worker at once, and keep no shuffle files of it."""
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in (ROWS_SETTING, CLEANUP_SETTING)}
    conf.set(ROWS_SETTING, str(ROWS_AT_ONCE))
    conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared work folder and read from there; lost executors do not lose them."""
    path = new_work_dir(df.sparkSession, "step")
    write_step(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
