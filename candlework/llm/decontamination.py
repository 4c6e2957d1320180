"""Find and remove training documents that quote benchmark items, with suffix arrays over the training text.

Each block of documents is a shard with a suffix array over its words. Every suffix of the benchmark is looked up in it
by binary search, and neighbouring finds join to the longest verbatim matches. A suffix can only match if its next
words all stand in the benchmark, so the arrays leave out all others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm.texts import LOWER, random_codes, span_hashes, text_blocks, utf8_bytes, word_spans

#: Words in a row that make a match; a benchmark item with fewer must match as a whole.
WINDOW = 10
#: Benchmark texts are sent to every task, so their size is checked.
MAX_BENCHMARK_BYTES = 256 << 20

#: Digits, lower-case and upper-case letters, and all of UTF-8 beyond ASCII.
WORD_BYTES = np.array([i >= 0x80 or bytes([i]).isalnum() for i in range(256)])

MATCHES = "struct<n_words:long,n_hit:long,matches:array<struct<item_id:string,start:int,n_words:int>>>"
_MATCH_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())])))])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in lower case, and the text it stands in."""
    flat, at = utf8_bytes(texts)
    starts, ends, owner = word_spans(flat, at, WORD_BYTES)
    return span_hashes(LOWER[flat], starts, ends, random_codes(256, 9)), owner


@dataclass
class Benchmark:
    """Benchmark words as ranks in a sorted vocabulary, with the first and last key of each suffix's matches."""

    vocabulary: np.ndarray
    first: np.ndarray
    last: np.ndarray
    item: np.ndarray
    place: np.ndarray
    length: np.ndarray
    item_ids: list[str | None]
    window: int


def _keys(ranks: np.ndarray, places: np.ndarray, lengths: np.ndarray, window: int, fill: int) -> np.ndarray:
    """The words from each place on, as strings that sort like the words' ranks; beyond the length stands `fill`."""
    steps = np.arange(window)
    within = steps < lengths[:, None]
    words = np.where(within, ranks[np.minimum(places[:, None] + steps, max(0, len(ranks) - 1))], fill)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * window}").ravel()


def read_benchmark(items: DataFrame, window: int = WINDOW) -> Benchmark:
    """Prepares the rows (item_id, text) for look-ups. Items without words match nothing."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes, more than {MAX_BENCHMARK_BYTES}: look it up in several parts")
    rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null").collect()
    hashes, item = _words(pa.array([r[1] for r in rows], pa.string()))
    vocabulary, ranks = np.unique(hashes, return_inverse=True)
    sizes = np.bincount(item, minlength=len(rows))
    place = np.arange(len(item))
    left = np.cumsum(sizes)[item] - place if len(item) else place
    length = np.minimum(window, sizes[item])
    whole = left >= length
    place, length, item = place[whole], length[whole], item[whole]
    return Benchmark(vocabulary, _keys(ranks + 1, place, length, window, 0), _keys(ranks + 1, place, length, window, 0xFFFFFFFF), item, place, length, [r[0] for r in rows], window)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from starts to ends, and which range each is of."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which], which


def _block_matches(texts: pa.Array, known: Benchmark) -> pa.Array:
    hashes, owner = _words(texts)
    n = len(texts)
    n_words = np.bincount(owner, minlength=n)
    first_word = np.cumsum(n_words) - n_words
    hits, found = np.zeros(n, np.int64), [[] for _ in range(n)]
    if len(hashes) and len(known.first):
        near = np.minimum(np.searchsorted(known.vocabulary, hashes), len(known.vocabulary) - 1)
        ranks = np.where(known.vocabulary[near] == hashes, near + 1, 0)
        breaks = np.flatnonzero(np.append((ranks == 0) | (np.append(owner[1:], -1) != owner), True))
        ends = breaks[np.searchsorted(breaks, np.arange(len(ranks)))]
        left = ends - np.arange(len(ranks)) + (ranks[np.minimum(ends, len(ranks) - 1)] != 0)
        suffixes = np.flatnonzero((ranks != 0) & (left >= known.length.min()))
        keys = _keys(ranks, suffixes, left[suffixes], known.window, 0)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        rows, test = _ranges(np.searchsorted(keys, known.first), np.searchsorted(keys, known.last, side="right"))
        at = suffixes[rows]
        if len(at):
            order = np.lexsort((at, known.place[test] - at, known.item[test], owner[at]))
            at, test = at[order], test[order]
            shift, item, doc = known.place[test] - at, known.item[test], owner[at]
            new = np.append(True, (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(doc) != 0) | (np.diff(at) > 1))
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(at)) - 1
            covered = np.zeros(len(ranks) + 1, np.int64)
            np.add.at(covered, at[begin], 1)
            np.add.at(covered, at[end] + known.length[test[end]], -1)
            hits = np.bincount(owner[np.cumsum(covered[:-1]) > 0], minlength=n)
            for b, e in zip(begin.tolist(), end.tolist(), strict=True):
                found[doc[b]].append({"item_id": known.item_ids[item[b]], "start": int(at[b] - first_word[doc[b]]), "n_words": int(at[e] + known.length[test[e]] - at[b])})
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(hits, pa.int64()), pa.array(found, _MATCH_TYPE[2].type)], fields=list(_MATCH_TYPE))


def benchmark_matches(text: Column, known: Benchmark) -> Column:
    """A struct for each text: its words, the words inside any match, and the longest matches.

    A match is an item, the number of the text's word it starts at, and its length in words. Null and empty texts have
    no words.
    """
    sent = SparkSession.active().sparkContext.broadcast(known)

    def look_up(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_block_matches(block, sent.value) for block in text_blocks(texts)] or [pa.array([], _MATCH_TYPE)])

    return F.arrow_udf(look_up, MATCHES)(text)


def remove_contaminated(docs: DataFrame, items: DataFrame, column: str = "text") -> DataFrame:
    """The same columns, without the documents that hold a benchmark window."""
    return docs.where(benchmark_matches(F.col(column), read_benchmark(items))["n_hit"] == 0)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document its words, the words that benchmark items cover, and the items found, with a digest of their ids."""
    found = docs.select("doc_id", benchmark_matches(F.col("text"), read_benchmark(items)).alias("found"))
    ids = F.array_sort(F.array_distinct(F.filter("found.matches.item_id", lambda i: i.isNotNull())))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"), "found.matches",
    )
