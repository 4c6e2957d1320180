"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence binds its letters' vectors, each rotated by its
place, by multiplication. A text, and likewise a language, is the sum of its sequences' vectors; the language whose
sum points most nearly the way of the text's is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.texts import code_points, text_blocks

DIMENSIONS = 1024
UNKNOWN = "und"
#: Bytes of text at once: their letter sequences are bound once for all of them.
BLOCK_BYTES = 1 << 20
#: Three-letter sequences whose vectors are held at once.
SLICE = 1 << 12


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter; the last entry stands for word edges."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


@cache
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng([code, DIMENSIONS]).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def profile_sums(texts: list[str | None], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The summed vectors of all letter sequences of each group's texts."""
    letters, starts = code_points(texts)
    letters = _folded()[letters]
    group = np.repeat(groups, np.diff(np.append(starts, len(letters))))
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0  # one mark after each word
    letters, group = letters[keep], group[keep]
    sums = np.zeros((n_groups, DIMENSIONS), np.float32)
    if not letters.any():
        return sums
    alphabet, rank = np.unique(letters, return_inverse=True)
    rank = np.concatenate([[0], rank, [0]]).astype(np.int64)  # ranks begin with the mark, as every text ends with one
    k = len(alphabet)
    inside = letters != 0
    codes = ((rank[:-2] * k + rank[1:-1]) * k + rank[2:])[inside]
    group = group[inside]
    if k**3 <= 1 << 22:
        seen = np.flatnonzero(np.bincount(codes, minlength=k**3))
        place = np.zeros(k**3, np.int64)
        place[seen] = np.arange(len(seen))
        column = place[codes]
    else:
        seen, column = np.unique(codes, return_inverse=True)
    vectors = np.stack([_letter(int(c)) for c in alphabet])
    first, second = np.roll(vectors, 2, 1), np.roll(vectors, 1, 1)
    for at in range(0, len(seen), SLICE):
        part = seen[at : at + SLICE]
        bound = (first[part // (k * k)] * second[part // k % k] * vectors[part % k]).astype(np.float32)
        within = slice(None) if len(seen) <= SLICE else (column >= at) & (column < at + SLICE)
        g, c = group[within], column[within] - at
        low = g.min(initial=n_groups)
        while low < n_groups:  # groups ascend; as many at once as fit a table of bounded size
            high = min(n_groups, low + max(1, (1 << 20) // len(part)))
            here = slice(*np.searchsorted(g, [low, high]))
            counts = np.bincount((g[here] - low) * len(part) + c[here], minlength=(high - low) * len(part))
            sums[low:high] += counts.reshape(high - low, -1).astype(np.float32) @ bound
            low = high
    return sums


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector for each language of the rows (lang, text); rows with a null in either column teach nothing.

    Each task sums its own rows, so Spark shuffles one vector for each language and task. The result has a row of
    fixed size for each language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            order = batch.sort_by("lang")
            langs = order["lang"].combine_chunks() if isinstance(order["lang"], pa.ChunkedArray) else order["lang"]
            texts = order["text"].combine_chunks() if isinstance(order["text"], pa.ChunkedArray) else order["text"]
            at = 0
            for block in text_blocks(texts, BLOCK_BYTES):
                names, group = np.unique(np.array(langs.slice(at, len(block)).to_pylist(), object), return_inverse=True)
                at += len(block)
                for name, vector in zip(names, profile_sums(block.to_pylist(), group, len(names)), strict=True):
                    total[name] = total.get(name, 0.0) + vector.astype(np.float64)
        if total:
            yield pa.record_batch({"lang": list(total), "profile": [v.tolist() for v in total.values()]})

    parts = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(bundle, "lang string, profile array<double>")
    summed = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = summed.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda x: x["value"]).alias("profile")).collect()
    vectors = {r["lang"]: np.array(r["profile"]) for r in sorted(rows, key=lambda r: r["lang"])}
    return {name: (v / norm).astype(np.float32) for name, v in vectors.items() if (norm := np.linalg.norm(v))}


def predict_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of the language whose profile is nearest and the cosine to it, from 0 to 1.

    Null texts and texts without letters are `und` with 0, as is every text if no language was learned. Of equally
    near languages the first in the alphabet is taken.
    """
    names = np.array([*profiles, UNKNOWN], object)
    table = np.stack(list(profiles.values())) if profiles else np.zeros((0, DIMENSIONS), np.float32)

    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in text_blocks(texts, BLOCK_BYTES):
            sums = profile_sums(block.to_pylist(), np.arange(len(block)), len(block))
            norms = np.linalg.norm(sums, axis=1)
            known = (norms > 0) & bool(profiles)
            cosines = sums @ table.T / np.maximum(norms, 1e-9)[:, None] if profiles else np.zeros((len(block), 1))
            langs += names[np.where(known, cosines.argmax(1), len(profiles))].tolist()
            scores.append(np.where(known, cosines.max(1), 0).clip(0, 1))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    return F.arrow_udf(nearest, "lang string, score double")(text)


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The same columns, without the documents whose text has no letters; the labelled documents teach the languages."""
    return docs.where(predict_language(F.col("text"), learn_profiles(docs))["lang"] != UNKNOWN)
