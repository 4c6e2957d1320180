"""Ready jobs of the corpus operators: f(spark, tables_dir) -> DataFrame over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm.decontamination import contamination_report
from candlework.llm.language_id import learn_profiles, predict_language
from candlework.llm.filter_audit import audit_filters
from candlework.llm.main_text import extract_main_text
from candlework.llm.near_duplicates import duplicate_report
from candlework.llm.piece_lattice import decode_pieces, encode_pieces, read_model
from candlework.llm.quality_rules import judge_quality
from candlework.llm.repeated_passages import remove_repeats
from candlework.llm.saving import saved
from candlework.llm.secrets import secret_report
from candlework.llm.token_counts import count_tokens
from candlework.llm.token_files import read_token_files, write_token_files
from candlework.llm.url_filter import judge_urls
from candlework.llm.whitening import whiten
from candlework.sources.tables import new_work_dir

#: Tokens that fit a training sequence.
MAX_TOKENS = 512

#: Sites whose pages are taken or left out; the longest rule that fits a URL holds.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, rule string")
    return judge_urls(_table(spark, tables, "pages"), rules)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    docs = _table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts, perplexity and whether to keep it."""
    return judge_quality(_table(spark, tables, "documents"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they spell the text again."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = _table(spark, tables, "documents").select("doc_id", "text", encode_pieces(F.col("text"), model).alias("piece_ids"))
    restored = decode_pieces(F.col("piece_ids"), model).eqNullSafe(F.col("text"))
    return encoded.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), restored.alias("restored"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies."""
    return duplicate_report(_table(spark, tables, "documents"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a training sequence."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, tables, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count_tokens(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(_table(spark, tables, "pages"))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's bytes that earlier documents have, and a digest of the others."""
    docs = _table(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    return remove_repeats(docs).drop("kept").withColumnRenamed("id", "doc_id")


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's overlap with the benchmark."""
    return contamination_report(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's credentials."""
    return secret_report(_table(spark, tables, "documents"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the 32 directions in which embeddings vary most, one row for each."""
    found = whiten(_table(spark, tables, "embeddings"), components=32)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus as compressed token files, read back: where each document starts, its size and a checksum of its ids."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, tables, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return saved(read_token_files(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source in every order."""
    return audit_filters(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
