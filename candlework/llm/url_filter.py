"""URL rules by Bloom filter cascade.

The first filter of a cascade holds the listed keys. The next holds the keys of the corpus that the first lets through
by mistake, the third the listed keys that the second lets through, and so on until no mistake is left. Over the keys
it was built for, a cascade therefore answers exactly, in a few bits for each listed key and without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.saving import saved

#: The filters are sent to every task, so their size is checked: about 500 million listed keys.
MAX_FILTER_BYTES = 512 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for texts without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(F.substr(rest, F.length(host) + F.lit(1)), r"^[^?#]*", 0)


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rules that could fit, longest first, of equally long ones the longer host: each ending of the host at a
    label with each beginning of the path that is as long as some rule's path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.struct((-F.length(h) - n).alias("order"), (-F.length(h)).alias("host"), F.concat(h, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def key_hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(1), key), F.xxhash64(F.lit(2), key)


def _bits(first: np.ndarray, second: np.ndarray, level: int, size: int, n: int) -> np.ndarray:
    """n places in a filter of that many bits for each key; every level has places of its own."""
    h = first.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ second.astype(np.uint64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    step = (h >> np.uint64(17)) | np.uint64(1)
    return (h + np.arange(n, dtype=np.uint64)[:, None] * step) % np.uint64(size)


@dataclass
class Cascade:
    """Filters as (words of 64 bits, number of places for each key)."""

    levels: list[tuple[np.ndarray, int]]

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first filter without it tells."""
        member = np.full(len(first), len(self.levels) % 2 == 1)
        open_ = np.arange(len(first))
        for level in range(len(self.levels)):
            inside = self.passes(first[open_], second[open_], level)
            member[open_[~inside]] = level % 2 == 1
            open_ = open_[inside]
        return member

    def passes(self, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
        words, n = self.levels[level]
        at = _bits(first, second, level, 64 * len(words), n)
        return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(0)


def _filter(keys: DataFrame, count: int, level: int, rate: float) -> tuple[np.ndarray, int]:
    """A Bloom filter over the hashes of keys, with that rate of mistakes; tasks and Spark combine its words."""
    words = max(1, int(np.ceil(-count * np.log(rate) / np.log(2) ** 2 / 64)))
    if words * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter for {count} keys takes {words * 8} bytes, more than {MAX_FILTER_BYTES}")
    n = max(1, round(-np.log2(rate)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _bits(batch["first"].to_numpy(), batch["second"].to_numpy(), level, 64 * words, n).ravel()
            yield pa.record_batch({"word": (at >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    out = np.zeros(words, np.uint64)
    for row in keys.mapInArrow(place, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
        out[row["word"]] = np.uint64(row["bits"] & (1 << 64) - 1)
    return out, n


def _let_through(cascade: Cascade, level: int) -> Column:
    def passes(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(cascade.passes(first.to_numpy(), second.to_numpy(), level))

    return F.arrow_udf(passes, "boolean")("first", "second")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells exactly which keys of the universe are listed. Both tables have one string column, key.

    Nulls and repeated keys change nothing; an empty list gives a cascade that contains no key. Mistakes are kept in
    the work folder between levels; each level leaves at most about half of them.
    """
    hashed = [F.col("key"), *(h.alias(n) for h, n in zip(key_hashes(F.col("key")), ("first", "second"), strict=True))]
    inside = saved(listed.where("key is not null").distinct().select(hashed))
    outside = universe.where("key is not null").distinct().join(inside, "key", "left_anti").select(hashed)
    n_inside = inside.count()
    cascade = Cascade([])
    rate = min(0.5, max(1e-6, n_inside / max(1, outside.count())))
    sides, count = [inside, outside], n_inside
    while count:
        level = len(cascade.levels)
        cascade.levels.append(_filter(sides[0].select("first", "second"), count, level, rate))
        wrong = saved(sides[1].where(_let_through(cascade, level)))
        sides, count, rate = [wrong, sides[0]], wrong.count(), 0.5
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Every row of pages (page_id, url) with its host, path, the longest rule that fits, and the verdict.

    rules has rows (verdict, rule), such as ("block", "example.com/en/"): a rule fits its host and all subdomains where
    the path starts with the rule's. URLs that no rule fits get a null rule and the verdict `otherwise`. If a rule is
    listed with both verdicts, it blocks.
    """
    host, path = url_parts(F.col("url"))
    parts = F.regexp_extract("rule", r"^([^/]*)(.*)$", 1)
    listed = rules.select("verdict", F.concat(F.translate(parts, UPPER, LOWER), F.regexp_extract("rule", r"^([^/]*)(.*)$", 2)).alias("key"), F.length(F.regexp_extract("rule", r"^([^/]*)(.*)$", 2)).alias("n"))
    lengths = sorted(r["n"] for r in listed.where("n is not null").select("n").distinct().collect())
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = split.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths)) if lengths else split.withColumn("keys", F.array().cast("array<string>"))
    universe = saved(keyed.select(F.explode("keys").alias("key")).distinct())
    cascades = [build_cascade(listed.where(F.col("verdict") == v).select("key"), universe) for v in ("block", "allow")]

    def decide(first: pa.Array, second: pa.Array) -> pa.Array:
        at = first.offsets.to_numpy()
        one, two = (x.values.to_numpy(zero_copy_only=False)[at[0] : at[-1]] for x in (first, second))
        blocked, allowed = (c.contains(one, two) for c in cascades)
        hits = np.flatnonzero(blocked | allowed)
        row = np.searchsorted(at - at[0], hits, side="right") - 1
        row, best = np.unique(row, return_index=True)
        place, verdict = np.zeros(len(first), np.int32), np.full(len(first), otherwise, object)
        place[row] = hits[best] - (at - at[0])[row] + 1
        verdict[row] = np.where(blocked[hits[best]], "block", "allow")
        return pa.StructArray.from_arrays([pa.array(place), pa.array(verdict, pa.string())], ["place", "verdict"])

    hashes = F.transform("keys", lambda k: key_hashes(k)[0]), F.transform("keys", lambda k: key_hashes(k)[1])
    judged = keyed.withColumn("found", F.arrow_udf(decide, "place int, verdict string")(*hashes))
    return judged.select("page_id", "host", "path", F.when(F.col("found.place") > 0, F.get("keys", F.col("found.place") - 1)).alias("rule"), "found.verdict")
