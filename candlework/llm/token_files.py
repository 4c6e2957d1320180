"""Token ids of a corpus in compressed files, ready for training.

`write_token_files` encodes whole texts and writes their ids in ascending doc_id order, each in a canonical Huffman code
of at most LONGEST bits that fits the counts of all ids of the corpus; `read_token_files` gives them back. A folder holds three
Parquet tables:

- `code`: the bits of each id that occurs. Codes are given out by length, then id, so the lengths say all.
- `blocks`: blocks of whole documents that are read independently of each other: the documents' ids and sizes, the file
  a block belongs to and the token ids before it there, the bits, and where in them every EVERY-th id begins. From these
  places all stretches of a block are decoded side by side.
- `files`: the token ids before each file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm.saving import saved, write_step
from candlework.llm.texts import text_blocks
from candlework.llm.token_ids import TextEncoder

LONGEST = 20
#: Token ids of a block, if its last document does not exceed them, and between two places to decode from.
BLOCK, EVERY = 1 << 14, 128
#: Blocks that are decoded together.
TOGETHER = 64
#: Bytes of text that are encoded together; the more, the more of their words are the same.
TEXT_BYTES = 2 << 20

CODE = "id int, bits int"
FILES = "file int, start long"
PLACE = "file int, first long, doc_ids array<long>, sizes array<long>"
RAW_BLOCKS = PLACE + ", ids binary"
BLOCKS = PLACE + ", bits binary, places array<long>"
DOCUMENTS = "file int, doc_id long, start long, ids binary"


@cache
def _encoder(model: str) -> TextEncoder:
    # Tasks run side by side on all cores already; threads of the library would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(model)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The bits of each symbol in the shortest code without longer ones (package-merge); counts must be positive."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes of more than {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    by_count = np.argsort(counts, kind="stable")
    single = counts[by_count].astype(float)
    packages, levels = single[:0], []
    for _ in range(longest):
        items = np.concatenate([single, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < n)
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(levels):
        # Of the cheapest items taken here, the single ones get a bit more and the packages are opened one level down.
        singles = int(is_single[:taken].sum())
        lengths[by_count[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Code:
    """The canonical code with these lengths, to write and to read ids with."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        room = 1 << (LONGEST - lengths)  # entries of the table that begin with the code
        self.lengths = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.lengths[ids] = lengths
        self.codes[ids] = (np.cumsum(room) - room) >> (LONGEST - lengths)
        self.table = np.zeros(1 << LONGEST, np.int64)
        self.table[: room.sum()] = np.repeat(ids.astype(np.int64) << 5 | lengths, room)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, in big-endian words of 32, and the place where each begins."""
        lengths = self.lengths[ids]
        starts = np.cumsum(lengths) - lengths
        # Each code stands in a window of 64 bits that begins with the word it begins in. No code is longer than a
        # word, so every word has one, and the windows of a word do not overlap.
        windows = self.codes[ids] << (64 - lengths - (starts & 31)).astype(np.uint64)
        firsts = np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        words = np.zeros(len(firsts) + 1, np.uint64)
        words[:-1] = np.add.reduceat(windows >> np.uint64(32), firsts)
        words[1:] += np.add.reduceat(windows & np.uint64(0xFFFFFFFF), firsts)
        return words.astype(">u4").tobytes(), starts

    def unpack(self, bits: bytes, places: np.ndarray) -> np.ndarray:
        """EVERY ids from each place on; what follows a stretch's last id means nothing."""
        words = np.frombuffer(bits + bytes(4 * (EVERY * LONGEST // 32 + 2)), ">u4").astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        found = np.empty((EVERY, len(places)), np.uint32)
        at = places.copy()
        for row in found:
            entry = self.table[windows[at >> 5] << (at & 31).astype(np.uint64) >> np.uint64(64 - LONGEST)]
            row[:] = entry >> 5
            at += entry & 31
        return found.T


def _raw_blocks(docs: DataFrame, model: str, end: int) -> DataFrame:
    """The token ids of whole documents in doc_id order, in blocks."""
    last = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before = TaskContext.get().partitionId(), 0
        doc_ids, texts = [], []

        def block() -> pa.RecordBatch:
            sizes = [len(t) // 4 for t in texts]
            values = [[file], [before], [doc_ids], [sizes], [b"".join(texts)]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["file", "first", "doc_ids", "sizes", "ids"])

        size = 0
        for batch in batches:
            names = iter(batch["doc_id"].to_pylist())
            for part in text_blocks(batch["text"], TEXT_BYTES):
                for ids in _encoder(model).encode_column(part):
                    doc_ids.append(next(names))
                    texts.append(ids + last)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK:
                        yield block()
                        before += size
                        doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    # Equal doc_ids meet in one file, where their texts decide the order.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, RAW_BLOCKS)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    there = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(there, pa.int32()), pa.array(counts[there])], ["id", "n"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end: int = 0) -> None:
    """Encode the texts of docs (doc_id, text; other columns are left aside) and write their token ids to a new folder.

    Each document's ids are followed by `end`; a null or empty text has only that. Documents without a doc_id come first,
    and those with equal ones are ordered by text. The tokenizer file is read here and travels with the job. No documents give
    empty tables.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    spark = docs.sparkSession
    blocks = saved(_raw_blocks(docs, model, end))
    # One row for each entry of the vocabulary at most.
    counted = blocks.select("ids").mapInArrow(_count_ids, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = counted["id"].to_numpy()
    lengths = code_lengths(counted["n"].to_numpy())
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)), CODE).coalesce(1).write.parquet(f"{folder}/code")
    sent = spark.sparkContext.broadcast((ids, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*sent.value)
        for batch in batches:
            packed = [code.pack(np.frombuffer(i.as_buffer(), "<u4")) for i in batch["ids"]]
            bits, places = pa.array([b for b, _ in packed], pa.binary()), pa.array([p[::EVERY] for _, p in packed], pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns[:-1], bits, places], [*batch.schema.names[:-1], "bits", "places"])

    write_step(blocks.mapInArrow(pack, BLOCKS), f"{folder}/blocks")
    # One row for each file, that is, for each task that wrote one.
    sizes = blocks.groupBy("file").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("file").collect()
    starts = accumulate((r.n for r in sizes), initial=0)
    spark.createDataFrame([(r.file, start) for r, start in zip(sizes, starts)], FILES).coalesce(1).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder: doc_id, start (the token ids of all documents before it) and its own ids as
    little-endian 32-bit numbers, the end id included."""
    code = spark.read.schema(CODE).parquet(f"{folder}/code").toArrow()
    sent = spark.sparkContext.broadcast((code["id"].to_numpy(), code["bits"].to_numpy()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*sent.value)
        for whole in batches:
            for batch in (whole.slice(i, TOGETHER) for i in range(0, whole.num_rows, TOGETHER)):
                yield _documents(code, batch)

    files = spark.read.schema(FILES).parquet(f"{folder}/files").withColumnRenamed("start", "before")
    found = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").mapInArrow(unpack, DOCUMENTS)
    return found.join(files, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")


def _documents(code: Code, batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes = batch["sizes"].flatten().to_numpy()
    of_block = np.repeat(np.arange(batch.num_rows), batch["sizes"].value_lengths())
    block_sizes = np.bincount(of_block, sizes, batch.num_rows).astype(np.int64)
    stretches = batch["places"].value_lengths().to_numpy()
    bits = batch["bits"].to_pylist()
    bit_starts = 8 * np.cumsum([0, *map(len, bits[:-1])])
    ids = code.unpack(b"".join(bits), batch["places"].flatten().to_numpy() + np.repeat(bit_starts, stretches))
    # Every stretch is full but the last of its block.
    full = np.full(len(ids), EVERY)
    full[np.cumsum(stretches) - 1] = block_sizes - (stretches - 1) * EVERY
    flat = ids[np.arange(EVERY) < full[:, None]].astype("<u4").tobytes()
    ends = np.cumsum(sizes)
    own = [flat[4 * (e - s) : 4 * e] for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
    block_starts = np.cumsum(block_sizes) - block_sizes
    starts = ends - sizes - block_starts[of_block] + batch["first"].to_numpy()[of_block]
    files = batch["file"].to_numpy()[of_block]
    return pa.record_batch([pa.array(files), batch["doc_ids"].flatten(), pa.array(starts), pa.array(own, pa.binary())], ["file", "doc_id", "start", "ids"])
