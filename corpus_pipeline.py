"""Prepares a table of documents for training, in stages that are each written and read again.

    run(spark, tables_dir)

`STAGES` lists the stages in order. Each is a function of (spark, docs, tables_dir) that works on all documents the one
before kept and returns the columns of documents; the last adds the piece ids. Results go to the checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm.decontamination import remove_contaminated
from candlework.llm.language_id import drop_unknown_languages
from candlework.llm.near_duplicates import drop_near_duplicates
from candlework.llm.piece_lattice import encode_pieces, read_model
from candlework.llm.saving import send_few_rows
from candlework.llm.secrets import redact
from candlework.sources.tables import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a known language, that is, all whose text has letters."""
    send_few_rows(spark)
    return drop_unknown_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    send_few_rows(spark)
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    send_few_rows(spark)
    return remove_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in place of each secret and n_chars to match."""
    send_few_rows(spark)
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their piece ids."""
    send_few_rows(spark)
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.withColumn("piece_ids", encode_pieces(F.col("text"), model))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table in the folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
