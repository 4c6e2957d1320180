"""The stored candle table as Parquet files partitioned by trade_date.

Layout: one folder per UTC trade date; inside a date, files hold disjoint
symbol ranges and are sorted by symbol and window_start, so a time range
prunes dates and a symbol filter skips files by their min/max statistics.

Upserts rewrite only the dates an update touches, and write them once: the
merged rows are staged in the table's layout and the finished date folders are
then moved into place, which leaves every other date's files alone. A move is
atomic for one date but not across dates, so a note beside the table says what
is still to be moved, the next writer finishes what a killed one began, and one
writer at a time is enforced with a lock file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.functions.times import utc_date
from candlework.operators.market import candle_range
from candlework.operators.merge import merge_candles, refresh_rollup_runs, rollup_touched, run_buckets, stored_form, touched_buckets
from candlework.schemas import ROLLUP_TABLE_SCHEMA, STORED_CANDLE_COLUMNS, STORED_CANDLE_SCHEMA
from candlework.sources.tables import file_system, new_work_dir, read_table


def with_trade_date(candles: DataFrame) -> DataFrame:
    """Add trade_date, the UTC date of window_start, when it is missing."""
    if "trade_date" in candles.columns:
        return candles
    return candles.withColumn("trade_date", utc_date("window_start"))


def layout(candles: DataFrame) -> DataFrame:
    """Range-partition by (trade_date, symbol) and sort each partition by
    symbol and window_start, ready to be written by date."""
    dated = with_trade_date(candles)
    return dated.repartitionByRange("trade_date", "symbol").sortWithinPartitions(
        "trade_date", "symbol", "window_start"
    )


def write_candle_table(candles: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write candles as a date-partitioned, symbol-sorted Parquet table."""
    layout(candles).write.mode(mode).partitionBy("trade_date").parquet(path)
    return path


def read_candle_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a candle table written by write_candle_table; with `schema`, an
    empty table (no data files yet) reads as no rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def scan_candles(
    spark: SparkSession,
    path: str,
    start: str,
    end: str,
    sector: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Stored candles of one sector or symbol with start <= window_start < end;
    the date bounds prune partitions and the symbol filter skips files."""
    return candle_range(read_candle_table(spark, path), start, end, sector=sector, symbol=symbol)


_fs = file_system


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _write_text(fs, path, text: str, overwrite: bool) -> None:
    out = fs.create(path, overwrite)
    try:
        out.write(text.encode())
    finally:
        out.close()


def _read_text(fs, path) -> str:
    size = fs.getFileStatus(path).getLen()
    source = fs.open(path)
    try:
        return bytes(source.readNBytes(int(size))).decode()
    finally:
        source.close()


@contextmanager
def writer_lock(spark: SparkSession, table: str, owner: str | None = None):
    """Hold `<table>._writer.lock` while writing; fail if another writer does.

    A job that names itself as `owner` takes over the lock that its own killed
    run left behind. A swap that a killed run left unfinished is finished first.
    """
    fs, lock = _fs(spark, table.rstrip("/") + "._writer.lock")
    owner = owner or uuid.uuid4().hex
    if fs.exists(lock):
        if _read_text(fs, lock) != owner:
            raise RuntimeError(f"another writer holds {lock}")
        _write_text(fs, lock, owner, overwrite=True)
    else:
        _write_text(fs, lock, owner, overwrite=False)
    try:
        _, swap = _fs(spark, _swap_note(table))
        if fs.exists(swap) and (note := _read_text(fs, swap)):
            _swap_in(spark, table, json.loads(note))
        yield
    finally:
        fs.delete(lock, False)


def _swap_note(table: str) -> str:
    return table.rstrip("/") + "._swap"


#: Date folders that this process moved into its tables. When they are replaced in turn they are its own to remove.
_moved_here: set[str] = set()


def _date_folders(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() and "=" in s.getPath().getName())


def _swap_in(spark: SparkSession, table: str, note: dict) -> None:
    """Move the staged date folders into the table and those they replace out of it; `emptied` dates only move out.

    The note beside the table says what is to be done until all is; a second run goes on where a killed one stopped. A
    replaced folder is removed if this process wrote it; others stay under `replaced` in the staging folder.
    """
    fs, path = _fs(spark, _swap_note(table))
    _write_text(fs, path, json.dumps(note), overwrite=True)
    base, staging = table.rstrip("/"), note["staging"]
    staged = _date_folders(spark, staging)
    for name in staged + note["emptied"]:
        current, replaced = f"{base}/{name}", f"{staging}/replaced/{name}"
        if table_exists(spark, current):
            _move(spark, current, replaced)
            if current in _moved_here:
                _moved_here.discard(current)
                fs.delete(_fs(spark, replaced)[1], True)
        if name in staged:
            _move(spark, f"{staging}/{name}", current)
            _moved_here.add(current)
    _write_text(fs, path, "", overwrite=True)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, start = _fs(spark, source)
    _, end = _fs(spark, target)
    fs.mkdirs(end.getParent())
    if not fs.rename(start, end):
        raise RuntimeError(f"could not move {source} to {target}")


def replace_dates(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    columns: list[str] = STORED_CANDLE_COLUMNS,
    dates: Sequence = (),
) -> None:
    """Replace the date partitions present in `rows` with `rows`; those in
    `dates` that have no rows become empty.

    The rows are staged beside the table first, so a failure before the swap
    leaves the table as it was, and one during the swap is mended by the next
    writer.
    """
    staging = f"{table.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    write_candle_table(rows.select(*columns), staging)
    staged = _date_folders(spark, staging)
    _swap_in(spark, table, {"staging": staging, "emptied": [d for d in (f"trade_date={d}" for d in dates) if d not in staged]})
    if not table_exists(spark, f"{staging}/replaced") or not _date_folders(spark, f"{staging}/replaced"):
        fs, path = _fs(spark, staging)
        fs.delete(path, True)


def upsert_candles(
    spark: SparkSession, table: str, updates: DataFrame, now: Column | None = None, owner: str | None = None
) -> DataFrame:
    """Apply candle updates to the table by (symbol, window_start).

    `updates` holds at most one candle per key with all twelve fields set
    (collapse a changelog with latest_candles first). A match replaces the
    stored row whole and sets ingested_at; new keys are inserted; dates
    without updates are not touched. Applying the same updates twice changes
    only ingested_at. A job that can be killed and restarted names itself as
    `owner` (see writer_lock). Returns the table as read afterwards.
    """
    # The updates feed the date list, the merge and the staged write; keep
    # them so their plan runs once.
    fresh = stored_form(updates, now).persist()
    try:
        with writer_lock(spark, table, owner):
            if not table_exists(spark, table):
                write_candle_table(fresh.select(*STORED_CANDLE_COLUMNS), table)
            else:
                dates = [r[0] for r in fresh.select("trade_date").distinct().collect()]
                if dates:
                    stored = read_candle_table(spark, table, STORED_CANDLE_SCHEMA).where(
                        F.col("trade_date").isin(dates)
                    )
                    replace_dates(spark, table, merge_candles(stored, fresh))
    finally:
        fresh.unpersist()
    return read_candle_table(spark, table, STORED_CANDLE_SCHEMA)


def relayout_candle_table(spark: SparkSession, path: str) -> str:
    """Rewrite an existing candle table in place with the date-partitioned,
    symbol-sorted layout.

    The new layout is written beside the table and swapped in only once it is
    complete; the old files are kept under the returned path for the caller
    to remove when no reader needs them.
    """
    base = path.rstrip("/")
    suffix = uuid.uuid4().hex[:12]
    fresh, previous = f"{base}.relayout-{suffix}", f"{base}.previous-{suffix}"
    with writer_lock(spark, base):
        write_candle_table(with_trade_date(spark.read.parquet(base)), fresh)
        fs, old = _fs(spark, base)
        _, new = _fs(spark, fresh)
        _, kept = _fs(spark, previous)
        if not fs.rename(old, kept) or not fs.rename(new, old):
            raise RuntimeError(f"could not swap {fresh} in for {base}")
    return previous


def copy_table(spark: SparkSession, candles: DataFrame, purpose: str) -> str:
    """Write candles as a new candle table in the work area; returns its path."""
    path = new_work_dir(spark, purpose)
    write_candle_table(with_trade_date(candles), path)
    return path


def replace_rollup_rows(spark: SparkSession, table: str, fresh: DataFrame, scope: DataFrame,
                        owner: str | None = None) -> DataFrame:
    """Replace rollup rows: every stored row whose (symbol, window_start) is in
    `scope` is dropped and the `fresh` rows are written in their place; other
    dates are untouched. Returns the rollup table as read afterwards."""
    from candlework.schemas import ROLLUP_COLUMNS

    columns = ROLLUP_COLUMNS + ["trade_date"]
    fresh = with_trade_date(fresh.select(*ROLLUP_COLUMNS))
    with writer_lock(spark, table, owner):
        if not table_exists(spark, table):
            write_candle_table(fresh, table)
        else:
            scoped = with_trade_date(scope.select("symbol", "window_start"))
            dates = [r[0] for r in scoped.select("trade_date").distinct().collect()]
            if dates:
                stored = read_candle_table(spark, table, ROLLUP_TABLE_SCHEMA).where(F.col("trade_date").isin(dates))
                kept = stored.join(scoped.drop("trade_date"), ["symbol", "window_start"], "left_anti")
                replace_dates(spark, table, kept.select(*columns).unionByName(fresh.select(*columns)), columns, dates)
    return read_candle_table(spark, table, ROLLUP_TABLE_SCHEMA)


def refresh_touched(spark: SparkSession, table: DataFrame, rollup: str, changed: DataFrame, owner: str | None = None) -> DataFrame:
    """Recompute the 5-minute rows of every bucket that holds one of the changed
    candles from the candle table, and replace them in the rollup table; only
    the dates of these buckets are read. Returns the rollup table."""
    touched = touched_buckets(changed)
    days = [r.day for r in touched.select(utc_date("_bucket").alias("day")).distinct().collect()]
    fresh = rollup_touched(table.where(F.col("trade_date").isin(days)), touched)
    return replace_rollup_rows(spark, rollup, fresh, touched.withColumnRenamed("_bucket", "window_start"), owner)


def refresh_rollup_table(
    spark: SparkSession,
    table: str,
    candles: DataFrame,
    as_of=None,
    start_offset: str = "1 hour",
    end_offset: str = "5 minutes",
) -> DataFrame:
    """Refresh the 5-minute rollup table for the buckets inside
    [as_of - start_offset, as_of - end_offset).

    Every stored rollup row of a bucket in that range is replaced, including
    buckets that no longer have candles; rows outside it are kept and dates
    outside it are not rewritten. as_of defaults to the latest window_end.
    Returns the refreshed rows.
    """
    from candlework.operators.merge import refresh_rollup
    from candlework.schemas import ROLLUP_COLUMNS

    if as_of is None:
        as_of = candles.agg(F.max("window_end")).first()[0]
    if as_of is None:
        return refresh_rollup(candles.limit(0))
    anchor = F.lit(as_of).cast("timestamp")
    lo = anchor - F.expr(f"INTERVAL {start_offset}")
    hi = anchor - F.expr(f"INTERVAL {end_offset}")
    fresh = refresh_rollup(candles, anchor, start_offset, end_offset)
    in_range = (F.col("window_start") >= lo) & (F.col("window_start") + F.expr("INTERVAL 5 minutes") <= hi)
    columns = ROLLUP_COLUMNS + ["trade_date"]
    dated = with_trade_date(fresh.select(*ROLLUP_COLUMNS))
    with writer_lock(spark, table):
        if not table_exists(spark, table):
            write_candle_table(dated, table)
        else:
            # A bucket is in range when it starts and ends inside, as in refresh_rollup.
            bounds = spark.range(1).select(utc_date(lo).alias("a"), utc_date(hi).alias("b")).first()
            stored = read_candle_table(spark, table, ROLLUP_TABLE_SCHEMA).where(
                F.col("trade_date").between(bounds.a, bounds.b)
            )
            kept = stored.where(~in_range)
            dates = [r[0] for r in stored.select("trade_date").distinct().collect()]
            replace_dates(spark, table, kept.select(*columns).unionByName(dated.select(*columns)), columns, dates)
    return read_candle_table(spark, table, ROLLUP_TABLE_SCHEMA).where(in_range).select(*ROLLUP_COLUMNS)


def refresh_rollup_table_runs(spark: SparkSession, table: str, candles: DataFrame, runs: DataFrame) -> DataFrame:
    """Refresh the 5-minute rollup table for every run (run_id, as_of) at once.

    Each bucket in the range of a run is replaced whole, so symbols without candles there lose their row; other buckets stay.
    Returns the rows of each run.
    """
    buckets = run_buckets(runs)
    rows = refresh_rollup_runs(candles, buckets)
    fresh = rows.dropDuplicates(["symbol", "window_start"])
    scope = fresh.select("symbol", "window_start")
    if table_exists(spark, table):
        stored = read_candle_table(spark, table, ROLLUP_TABLE_SCHEMA).withColumn("_bucket", F.unix_micros("window_start"))
        scope = scope.unionByName(stored.join(buckets, "_bucket", "left_semi").select("symbol", "window_start")).distinct()
    replace_rollup_rows(spark, table, fresh, scope)
    return rows


def working_candle_table(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """A copy of the folder's `candle_store`, laid out as a candle table in
    the work area, for jobs that change the table without touching the
    original; returns its path."""
    return copy_table(spark, read_table(spark, tables_dir, "candle_store"), purpose)
