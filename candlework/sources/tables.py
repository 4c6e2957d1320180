"""Reading the named tables of a folder and the work area for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from candlework.schemas import RAW_TRADE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table in a folder: `<name>.parquet` if present, else `<name>`."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_trade_log(spark: SparkSession, *paths: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Typed scan of one or many trade-log files with the fixed schema.

    Parquet files are read with their column names and checked against the
    nine-column schema. CSV files need a header; a value that is not a number
    in a numeric column fails the job (FAILFAST) instead of becoming null.
    A missing path fails the job. With `multiline`, quoted CSV fields may hold
    line breaks; each file is then read by one task. All files of one read end
    their lines alike, as the first line shows: with a line feed, or as on
    Windows with a carriage return before it, where line breaks inside fields
    are then read as line feeds.
    """
    if fmt == "csv":
        # Stands in for a quoted empty field while reading; no file can hold it.
        empty = uuid.uuid4().hex
        first = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(list(paths)).first()
        line_end = {} if first and first.value.endswith("\r") else {"lineSep": "\n"}
        rows = (
            spark.read.schema(RAW_TRADE_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", empty)
            .option("escape", '"')
            .option("multiLine", multiline)
            .options(**line_end)
            .option("enforceSchema", False)
            .option("recursiveFileLookup", True)
            .csv(list(paths))
        )
        # A quoted empty field is an empty string and an unquoted one a null;
        # the marker keeps the two apart through the CSV reader.
        return rows.select(
            *[
                F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, StringType)
                else F.col(f.name)
                for f in RAW_TRADE_SCHEMA.fields
            ]
        )
    return spark.read.schema(RAW_TRADE_SCHEMA).parquet(*paths)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is the cluster's `spark.checkpoint.dir`. Only a local-mode session
    without one gets a fresh temporary folder, since there every task runs on
    this machine; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlework-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
