"""Whitening of embeddings: vectors turned and scaled so that their dimensions have variance 1 and do not correlate.

Entries are first put on a grid of whole numbers, so equal vectors are found exactly and sums have no rounding. Equal vectors are
grouped; each distinct one enters the covariance once, weighted by its number of copies, is whitened once, and is joined
back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.saving import saved

#: Steps of the grid in 1, and the number that 0 becomes.
GRID, ZERO = 64, 1_000_000
#: Entries must be smaller, so that sums over four billion vectors still fit 64 bits.
LARGEST = 2.0**24
#: Directions with less than this share of the variance count as flat: what varies there is rounding.
FLAT = 1e-13

WHITENED = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def on_grid(vector: Column) -> Column:
    """The vector's entries as whole numbers; null if it is null or empty or has an entry that is null, not finite or too large."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(GRID * c.cast("double")) + F.lit(ZERO)))


def _vectors(batch: pa.RecordBatch | pa.Table, column: str = "x") -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(batch.num_rows, -1)


def _added(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a matrix over all batches. Each task adds up its own; then each row of the matrix is added up by one
    task, from as many rows as there were tasks, so only one matrix reaches the driver."""

    def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(b) for b in batches if b.num_rows)
        if not isinstance(total, int):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "numbers"])

    def add_rows(parts: pa.Table) -> pa.Table:
        total = parts["numbers"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(0)
        return pa.table({"row": parts["row"][:1], "numbers": pa.array([total])})

    schema = f"row int, numbers array<{kind}>"
    found = rows.mapInArrow(add_batches, schema).groupBy("row").applyInArrow(add_rows, schema).toArrow().sort_by("row")
    return found["numbers"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> DataFrame:
    """Each vector along the directions in which the vectors vary most.

    vectors: vec_id and embedding, an array of numbers; other columns are left aside. Rows whose embedding is null,
    empty, or holds an entry that is null, not finite or at least LARGEST are dropped, and so are those of another
    length than most vectors have. The fit counts every row, or each distinct vector once without `count_copies`.

    One row for each row that is left: the number n of vectors in the fit; `deviation`, the exact sum of (n * x - sum of x)^2
    over the dimensions x on the grid, or null if that exceeds 64 bits; the whitened vector, at most `components` long, by
    falling variance; each component's share of the variance; and how far the whitened vectors' covariance is from the
    identity. Where the vectors do not vary, a component is 0. An empty table gives no rows.
    """
    rows = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).where(F.col("x").isNotNull())
    distinct = saved(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("length"))
    usual = lengths.first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    distinct = distinct.where(F.size("x") == usual.length).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))

    def weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch["weight"].to_numpy()
        return np.append(weight @ _vectors(batch), weight.sum())[None]

    *sums, n = _added(distinct, weighted_sums, "long")[0]
    sums = np.array(sums)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (n * _vectors(batch) - sums) / n

    def products(batch: pa.RecordBatch) -> np.ndarray:
        from_mean = centred(batch)
        return (from_mean * batch["weight"].to_numpy()[:, None]).T @ from_mean

    covariance = _added(distinct, products, "double") / n
    variance, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, directions = variance[::-1][:components], directions[:, ::-1][:, :components]
    total = np.trace(covariance)
    flat = variance <= FLAT * total
    scaled = np.where(flat, 0, directions / np.sqrt(np.where(flat, 1, variance)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spread = n * _vectors(batch) - sums
                fits = (spread.astype(float) ** 2).sum(1) < 2.0**63
                deviation = pa.array((spread * spread).sum(1), mask=~fits)
                yield pa.record_batch([batch["x"], batch["weight"], deviation, pa.array(list(spread / n @ scaled))], ["x", "weight", "deviation", "whitened"])

    done = saved(distinct.select("x", "weight").mapInArrow(project, "x array<long>, weight long, deviation long, whitened array<double>"))

    def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
        found = _vectors(batch, "whitened")
        return (found * batch["weight"].to_numpy()[:, None]).T @ found

    error = np.abs(_added(done, whitened_products, "double") / n - np.eye(len(variance))).max()
    explained = np.where(flat, 0, variance) / (total or 1)
    return rows.join(done, "x").select(
        "vec_id",
        F.lit(int(n)).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*(F.lit(float(e)) for e in explained)).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
