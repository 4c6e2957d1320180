"""Upserting candles into a relational table over JDBC.

Each batch is written in parallel to a fresh staging table with Spark's JDBC
writer, then merged into the candle table by one MERGE (or INSERT ... ON
CONFLICT) statement in one transaction, sent from the driver. A database
error rolls the transaction back and is raised, so the batch fails and is
replayed instead of being lost. The staging table, made by this call, is
dropped afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.operators.merge import stored_form
from candlework.schemas import CANDLE_KEY, STORED_CANDLE_COLUMNS


def staging_types(rows: DataFrame) -> str:
    """Column types of the staging table: text keys need a bounded type, which fits the longest text of the batch."""
    longest = rows.agg(*[F.coalesce(F.max(F.length(c)), F.lit(0)).alias(c) for c in ("symbol", "sector")]).first()
    return f"symbol VARCHAR({max(longest.symbol, 64)}), sector VARCHAR({max(longest.sector, 128)})"


def merge_statement(table: str, staging: str, dialect: str = "merge") -> str:
    """SQL that applies the staged rows: a match replaces every other field."""
    cols = [c for c in STORED_CANDLE_COLUMNS if c != "trade_date"]
    others = [c for c in cols if c not in CANDLE_KEY]
    if dialect == "postgres":
        return (
            f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} "
            f"ON CONFLICT ({', '.join(CANDLE_KEY)}) DO UPDATE SET "
            + ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in CANDLE_KEY)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in others)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def upsert_candles_jdbc(
    spark: SparkSession,
    updates: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    dialect: str = "merge",
    batch_size: int = 100,
) -> int:
    """Merge candle updates (at most one per key, no null field) into `table`.

    Returns the number of staged rows. The whole batch is applied in one
    transaction or not at all.
    """
    properties = dict(properties or {})
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    rows = stored_form(updates).select(*[c for c in STORED_CANDLE_COLUMNS if c != "trade_date"])
    (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", staging_types(rows))
        .options(**properties)
        .mode("errorifexists")
        .save()
    )
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            staged = stmt.executeUpdate(merge_statement(table, staging, dialect))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
        drop = conn.createStatement()
        drop.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        drop.close()
    finally:
        conn.close()
    return staged
