"""The audit of filter orders against removing documents one filter after the other. All texts are made up for the test."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from candlework.llm.filter_audit import audit_filters, bit_counts

COLUMNS = "doc_id long, text string, source string, kept string, failed int"


def _fails(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((t or "") == text and i is not None and doc_id is not None and i < doc_id for i, t, *_ in rows),
    }


def _one_by_one(rows, quality, toxic):
    fails = [_fails(t or "", i, rows) for i, t, *_ in rows]
    out, shapley = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        left = list(range(len(rows)))
        for step, letter in enumerate(order, 1):
            gone = [r for r in left if fails[r][letter]]
            left = [r for r in left if not fails[r][letter]]
            for part in {r[2] or "" for r in rows}:
                here = [r for r in gone if (rows[r][2] or "") == part]
                mine = [r for r in range(len(rows)) if (rows[r][2] or "") == part]
                failing = [r for r in mine if fails[r][letter]]
                shapley[part, letter] += len(here)
                out[part, order, step] = [
                    sum((rows[r][2] or "") == part for r in left), len(here), len(failing) - len(here),
                    sum(sum(fails[r].values()) == 1 for r in failing),
                    sum(rows[r][0] in quality for r in here), sum(rows[r][0] in toxic for r in here),
                ]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_every_order_matches_removing_documents_one_by_one(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "Ab", "é漢😀 #", "x" * 5000, "AB " * 30 + "c d " * 40]
    for _ in range(25):
        words = [rng.choice(["one", "two", "TWO", "$", "three\n"] + [f"w{i}" for i in range(200)]) for _ in range(rng.choice([10, 49, 50, 90]))]
        texts.append(" ".join(words))
    rows = [(i, t, rng.choice(["a", "b", None, ""]), "clash", 7) for i, t in enumerate(texts + rng.choices(texts, k=30))]
    rows += [rows[5], (None, texts[9], "a", None, None), (None, "only here", "c", None, None)]
    labels = [(i, rng.randrange(2), rng.choice([0, 1, None]), "x") for i in range(0, 60, 2)] + [(None, 1, 1, "x")]
    found = audit_filters(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string"))
    good, bad = {i for i, q, *_ in labels if q and i is not None}, {i for i, _, t, _ in labels if t and i is not None}
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == _one_by_one(rows, good, bad)


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], COLUMNS), labels).count() == 0


def test_carry_save_adders_count_bits():
    for n in (0, 1, 2, 3, 4, 7, 1000):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert bit_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]
