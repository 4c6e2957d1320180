"""A filter of fixed size that keeps most rows without a partner out of a shuffle.

It lets every wanted key through and some others. With more keys it lets more others through, which costs time but
changes no result, as what follows tests the keys exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB
BITS = 1 << 27
#: 64 MB, for many keys that are hashes
MOST_BITS = 1 << 29


def place(key: Column) -> Column:
    """Where a bigint key stands in the filter."""
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def send_filter(keys: DataFrame) -> Broadcast:
    """A filter of the keys, a table with one bigint column, sent to every task."""
    return _send(keys.select(place(F.col(keys.columns[0])).alias("place")), BITS)


def send_hash_filter(keys: DataFrame) -> Broadcast:
    """As send_filter, for keys that are themselves 64-bit hashes; it grows with their number, up to MOST_BITS.

    A key stands where its first bits say.
    """
    n, bits = keys.count(), BITS
    while bits < min(8 * n, MOST_BITS):
        bits *= 2
    return _send(keys.select(F.shiftrightunsigned(keys.columns[0], 65 - bits.bit_length()).alias("place")), bits)


def hash_places(keys: np.ndarray, sent: Broadcast) -> np.ndarray:
    """Where hashes stand in a filter of send_hash_filter."""
    return keys >> np.uint64(65 - (64 * len(sent.value)).bit_length())


def _send(places: DataFrame, bits: int) -> Broadcast:
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    table = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return places.sparkSession.sparkContext.broadcast(words)


def in_filter(places: pa.Array | np.ndarray, sent: Broadcast) -> np.ndarray:
    """Whether the keys at these places may be in the filter."""
    at = np.asarray(places).astype(np.uint64)
    return (sent.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def passes(key: Column, sent: Broadcast) -> Column:
    """Whether a bigint key may be in the filter."""

    def test(places: pa.Array) -> pa.Array:
        return pa.array(in_filter(places, sent))

    return F.arrow_udf(test, "boolean")(place(key))
