"""How filters of a corpus interact: what each removes, alone and after the others, in every order.

Each document gets a truth table in one 32-bit word: bit S says whether the document survives the set S of filters. Adding
up the bits of all words gives the survivors of all 32 sets at once, and every figure of the audit is a difference
between two of these numbers. The words are added with carry-save adders, which turn three words into two without
looking at single bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.llm.saving import saved

#: A filter's letter is its bit: A is 1, B is 2, C is 4, D is 8 and E is 16.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SURVIVORS = "part string, passed int, documents long, good long, toxic long"


def failed_text_filters(text: Column) -> Column:
    """The bits of the filters A to D that a text fails.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the characters are A-Z. D: a sign of
    `#$%&*|`. Words are what stands between spaces and the control characters that count as white space.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    n_capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = (n_words < 50, 100 * n_distinct < 65 * n_words, 100 * n_capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]"))
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source) and the bits of the filters that each document fails.

    Filter E removes copies: texts that a document with a smaller doc_id has too. A null text is an empty one and a null
    source the part ''. A document without a doc_id comes after none, so it never counts as a copy.
    """
    text = F.coalesce("text", F.lit(""))
    facts = saved(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            failed_text_filters(text).alias("failed"),
        )
    )
    # Joined by doc_id and not by text, so that copies of one text stay spread over all tasks.
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.col("digest").alias("first_of"))
    found = facts.join(firsts, (facts.doc_id == firsts.doc_id) & (facts.digest == firsts.first_of), "left")
    copy = facts.doc_id.isNotNull() & F.col("first_of").isNull()
    return found.select(facts.doc_id, "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third : 2 * third], words[2 * third : 3 * third], words[3 * third :]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, rest])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words = np.concatenate(carries)
        weight *= 2
    return counts


def survival_words() -> np.ndarray:
    """For each set of failed filters a word whose bit S is set if a document survives the filters of S."""
    failed, passed = np.meshgrid(np.arange(SETS), np.arange(SETS), indexing="ij")
    return ((failed & passed == 0) << np.arange(SETS)).sum(1).astype(np.uint32)


def survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part and each set of filters (`passed`, by bits) the documents that survive it: all, good and toxic ones.

    A document is good or toxic if a row of labels (doc_id, quality, toxic) says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = failed.join(marks, "doc_id", "left").select(
        "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = survival_words()
        for batch in batches:
            if not batch.num_rows:
                continue
            words = table[batch["failed"].to_numpy()]
            parts = batch["part"].dictionary_encode()
            of = parts.indices.to_numpy()
            masks = [np.ones(len(of), bool), *(batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
            by_part = np.argsort(of, kind="stable")
            for part, rows in zip(parts.dictionary, np.split(by_part, np.flatnonzero(np.diff(of[by_part])) + 1), strict=True):
                counts = [bit_counts(words[rows[mask[rows]]]) for mask in masks]
                yield pa.record_batch([pa.array([part.as_py()] * SETS), pa.array(range(SETS), pa.int32()), *map(pa.array, counts)], ["part", "passed", "documents", "good", "toxic"])

    sums = [F.sum(c).alias(c) for c in ("documents", "good", "toxic")]
    return known.mapInArrow(count, SURVIVORS).groupBy("part", "passed").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters remove in every order, for each part of the corpus.

    docs: doc_id, text, source; labels: doc_id, quality, toxic; other columns are left aside. One row for each part, each
    of the 120 orders and each of its steps: documents kept after the step and removed by it, those that fail the step's
    filter but were removed before (`redundant`) or fail no other filter (`unique_fails`), the good and toxic ones
    removed, and what the filter removes over all orders together (`shapley`). No documents give no rows.
    """
    steps = []
    for order in itertools.permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate(order, 1):
            steps.append(("".join(FILTERS[b] for b in order), step, 1 << bit, before, before | 1 << bit))
            before |= 1 << bit
    names = ("filter_order", "step", "filter", "before", "after")
    found = survivors(failed_filters(docs), labels)
    # One row a part with its 32 sets in order; the steps then look their sets up.
    sets = found.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("passed", "documents", "good", "toxic"))).alias("sets"))
    steps_of_all = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(names, s, strict=True))) for s in steps))
    rows = sets.select("part", "sets", F.inline(steps_of_all))

    def left(which: Column | int, column: str = "documents") -> Column:
        return F.col("sets")[which][column]

    def removed(column: str = "documents") -> Column:
        return left(F.col("before"), column) - left(F.col("after"), column)

    fails = left(0) - left(F.col("filter"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        left(F.col("after")).alias("kept"),
        removed().alias("removed"),
        (fails - removed()).alias("redundant"),
        (left(F.lit(SETS - 1) - F.col("filter")) - left(SETS - 1)).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.sum(removed()).over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
