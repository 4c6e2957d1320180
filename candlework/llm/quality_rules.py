"""Quality rules for documents: counts of words, symbols and repetitions, and perplexity under a model of the corpus.

The model is a modified Kneser-Ney model of sequences of UTF-8 bytes, one for each language, counted by Spark over all
documents. Bytes tell every two characters of any script apart; only case, digits and kinds of ASCII blanks count as equal. It is kept as sorted arrays of packed sequences, so a look-up is a binary search. Each language's own spread
of perplexities gives the band outside which a document is rejected: above it stands text unlike the language, below it
text that repeats what is too common.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm.saving import saved
from candlework.llm.texts import BLANKS, byte_table, code_points, random_codes, span_hashes, text_blocks, utf8_bytes, word_spans
from candlework.operators.joins import lookup_join

#: Bytes in a sequence, and bits for each.
ORDER, BITS = 4, 8
SYMBOLS = byte_table(b"#*$%&|<>")
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of words
#: A band reaches this many interquartile ranges beyond the quartiles of a language's log-perplexities.
REACH = 5.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[at[1:]] - sums[at[:-1]]


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return hashes ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each text of a block."""
    flat, at = utf8_bytes(texts)
    n = len(texts)
    codes = random_codes(256, 3)
    starts, ends, owner = word_spans(flat, at, ~BLANKS)
    out = {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": _per_text(~BLANKS[flat] & (flat & 0xC0 != 0x80), at),
        "n_symbols": _per_text(SYMBOLS[flat], at),
    }
    line, line_end, of = word_spans(flat, at, ~byte_table(b"\n"))
    words_before = np.concatenate([[0], np.cumsum(~BLANKS[flat])])
    full = words_before[line_end] > words_before[line]
    lines = _within(span_hashes(flat, line[full], line_end[full], codes), of[full])
    first = np.unique(lines, return_index=True)[1]
    out["n_dup_lines"] = np.bincount(of[full], minlength=n) - np.bincount(of[full][first], minlength=n)
    words = span_hashes(flat, starts, ends, codes)
    count = max(0, len(words) - WINDOW + 1)
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9FB21C651E98DF25) + words[i : count + i]
    whole = np.flatnonzero(owner[:count] == owner[WINDOW - 1 :]) if count else np.empty(0, np.int64)
    _, which, times = np.unique(_within(windows[whole], owner[whole]), return_inverse=True, return_counts=True)
    again = whole[times[which] > 1]
    cover = np.zeros(len(words) + WINDOW + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(cover)[: len(words)] > 0], minlength=n)
    return out


#: Each byte as the model reads it: digits are one, and so are ASCII blanks and control characters.
READ = np.arange(256, dtype=np.uint32)
READ[ord("0") : ord("9") + 1] = ord("0")
READ[: ord(" ")] = ord(" ")


@cache
def _is_letter() -> np.ndarray:
    """For each code point whether it is a letter, a mark on one, or a digit."""
    return np.array([unicodedata.category(chr(i))[0] in "LMN" for i in range(0x110000)])


def _letters(texts: pa.Array) -> np.ndarray:
    """Letters and digits of each text."""
    points, starts = code_points(texts.to_pylist())
    return _per_text(_is_letter()[points], np.append(starts, len(points)))


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed sequence that ends at each byte of the texts in lower case, and the text it is of."""
    flat, at = utf8_bytes(pc.utf8_lower(texts))
    symbols, sizes = READ[flat], np.diff(at)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(flat)) - np.repeat(at[:-1], sizes)
    codes = symbols.copy()
    for i in range(1, ORDER):
        codes[i:] |= np.where(place[i:] >= i, symbols[:-i] << np.uint32(BITS * i), 0).astype(np.uint32)
    return codes, owner


def _language_codes(langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.array([x or "" for x in langs.to_pylist()], object), return_inverse=True)


@dataclass
class LanguageModel:
    """For each length up to ORDER the seen sequences in order, with their discounted shares and their back-off weights."""

    keys: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, codes: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """From all sequences of full length. A shorter one counts how many symbols it is seen to follow."""
        model = cls([], [], [], [])
        levels = [(codes, counts.astype(np.float64))]
        for n in range(ORDER - 1, 0, -1):
            shorter, times = np.unique(levels[0][0] & ((1 << BITS * n) - 1), return_counts=True)
            levels.insert(0, (shorter, times.astype(np.float64)))
        for keys, times in levels if len(codes) else []:
            ones = [max(1, np.count_nonzero(times == k)) for k in (1, 2, 3, 4)]
            y = ones[0] / (ones[0] + 2 * ones[1])
            off = np.clip([k - (k + 1) * y * ones[k] / ones[k - 1] for k in (1, 2, 3)], 0.05, [0.95, 1.9, 2.8])
            less = off[np.minimum(times, 3).astype(int) - 1]
            contexts, which = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(which, times)
            model.keys.append(keys)
            model.shares.append((times - less) / total[which])
            model.contexts.append(contexts)
            model.weights.append(np.bincount(which, less) / total)
        return model

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each sequence's last symbol given the ones before."""
        p = np.full(len(codes), 0.5**BITS)
        for n, (keys, shares, contexts, weights) in enumerate(zip(self.keys, self.shares, self.contexts, self.weights, strict=True), 1):
            part = codes & ((1 << BITS * n) - 1)
            p *= _found(contexts, weights, part >> BITS, 1.0)
            p += _found(keys, shares, part, 0.0)
        return np.log(p)


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def learn_models(docs: DataFrame) -> dict[str, LanguageModel]:
    """A model for each language of the rows (lang, text), counted over all texts; a null language is one of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            at = 0
            for block in text_blocks(batch["text"]):
                names, of = _language_codes(batch["lang"].slice(at, len(block)))
                at += len(block)
                codes, owner = _sequences(block)
                for i, name in enumerate(names):
                    parts = seen.setdefault(name, [])
                    parts.append(np.unique(codes[of[owner] == i], return_counts=True))
                    if len(parts) > 16:
                        seen[name] = [_merged(parts)]
        for name, parts in seen.items():
            codes, times = _merged(parts)
            yield pa.record_batch({"lang": [name] * len(codes), "code": codes.astype(np.int64), "n": times})

    rows = docs.select("lang", "text").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    models = {}
    langs = rows["lang"].combine_chunks().dictionary_encode()
    codes, counts = rows["code"].to_numpy().astype(np.uint32), rows["n"].to_numpy()
    which = langs.indices.to_numpy() if len(rows) else np.empty(0, np.int64)
    for i, name in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(which == i)
        own = own[np.argsort(codes[own])]
        models[name] = LanguageModel.fit(codes[own], counts[own])
    return models


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(which, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)


def quality_features(text: Column, lang: Column, models: dict[str, LanguageModel]) -> Column:
    """A struct of the counts named in COUNTS and the text's log-perplexity for each letter or digit under its language's model.

    Signs and spaces add to it without counting as letters: a sign that is repeated is easy to foresee, and would make
    noise between words look like prose.
    Null and empty texts have counts of 0 and no perplexity.
    """
    sent = SparkSession.active().sparkContext.broadcast(models)
    names = [*COUNTS, "log_perplexity"]

    def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts, at = [], 0
        for block in text_blocks(texts):
            found = text_counts(block)
            known, of = _language_codes(langs.slice(at, len(block)))
            at += len(block)
            codes, owner = _sequences(block)
            logs = np.zeros(len(codes), np.float32)
            for i, name in enumerate(known):
                own = of[owner] == i
                if own.any():
                    distinct, which = np.unique(codes[own], return_inverse=True)
                    logs[own] = sent.value[name].log_probability(distinct)[which]
            sizes = np.bincount(owner, minlength=len(block))
            mean = -np.bincount(owner, logs, len(block)) / np.maximum(_letters(block), 1)
            parts.append(pa.StructArray.from_arrays([*(pa.array(found[c], pa.int64()) for c in COUNTS), pa.array(mean, pa.float64(), mask=sizes == 0)], names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(c, pa.int64()) for c in COUNTS] + [("log_perplexity", pa.float64())]))

    return F.arrow_udf(measure, ", ".join(f"{c} long" for c in COUNTS) + ", log_perplexity double")(text, lang)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every row of docs (doc_id, text, lang) with its counts, whether they fail it, its perplexity and whether to keep it.

    The counts fail a document with fewer than 20 words or with over 30 % of its words in repeated windows of 8. The
    band of a language comes from its documents that pass; a language without any keeps none.
    """
    features = quality_features(F.col("text"), F.col("lang"), learn_models(docs))
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("model"), features.alias("found")).select("doc_id", "model", "found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = saved(measured.withColumn("base_failed", failed))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = measured.where(~F.col("base_failed")).groupBy("model").agg(quartiles.alias("q"))
    spread = REACH * (F.col("q")[1] - F.col("q")[0])
    bands = bands.select("model", (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return lookup_join(measured, bands, "model").select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), F.exp("log_perplexity").alias("perplexity"))
