"""Token files against the tokenizer's own library. All texts are made up for the test."""

import heapq
import os
import random
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlework.llm import token_files, token_ids
from candlework.llm.token_files import EVERY, LONGEST, Code, code_lengths, read_token_files, write_token_files
from candlework.llm.token_ids import TextEncoder
from candlework.sources.tables import new_work_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a b\n", "\n a", "a \n b c", "it's we'll don't 'tis o'ne", "x. y, z.. w.) 3.5 v2.", "_a_. b_",
    "<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|>b c", "é漢字 ЖЗ, ñandú. 😀 \x00 \x1c a", "a b   c　 d", "a\x1c b", "ǅ ª² ٣٤ xª. x². ",
    "word " * 3000, "y" * 20000, "!!!! !", "a\r\n\r\nb c\td", "a b<|endoftext|>c d<|endoftext|> <|endoftext|>\ne",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_are_the_librarys(library):
    with open(FILE, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    rng = random.Random(2)
    mixed = ["".join(rng.choice(["a", "the", " ", " ", "\n", "'s", ".", "É", "9", " ", "_", "…"]) for _ in range(30)) for _ in range(3000)]
    for texts in (ODD, mixed, ODD):
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [_ids(library, t) for t in texts]


@pytest.mark.parametrize("kept", [0, token_ids.KEPT_BYTES])
def test_texts_may_be_cut_at_any_blank_and_sign(library, monkeypatch, kept):
    monkeypatch.setattr(token_ids, "KEPT_BYTES", kept)
    with open(FILE, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    rng = random.Random(3)
    pieces = [*"aZé9漢'.,<|>_“²\x00\x1c\x1f\x85\xa0\u1680\u2003\u2028\u3000\t\n\r\v", "\r\n", "\n\n", " ", " ", "  ", "re", "'s", "'ll", "<|endoftext|>", "endoftext|>"]
    for _ in range(10):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) or None for _ in range(2000)]
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [_ids(library, t) for t in texts]


def test_known_words_are_not_encoded_again():
    with open(FILE, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    first, second = encoder.encode(["One two, three.\n  four five\tsix", "Six. two\n  four three, five."])
    encoded = []
    encoder.merges = lambda word: encoded.append(word) or []
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, **_: encoded.extend(texts) or [SimpleNamespace(ids=[]) for _ in texts])
    assert encoder.encode(["One two, three.\n  four five\tsix", None, "Six. two\n  four three, five."]) == [first, b"", second]
    encoder.encode(["One three, two. five\n  four"])
    assert encoded == []


def test_files_give_back_all_ids_in_order(spark, library, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 300)
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["one", "two", "three", "four,"], k=rng.choice([1, 127, 128, 500]))) for _ in range(60)]
    rows = [(3 * i - 50, t, "clash", 1) for i, t in enumerate(texts)]
    rows += [(rows[30][0], "same id", "clash", 1), rows[31], (None, "no id", None, None)]
    rng.shuffle(rows)
    folder = new_work_dir(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string, file int").repartition(5), folder, FILE)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())), strict=True):
        ids = [*_ids(library, text), 0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_no_documents(spark):
    folder = new_work_dir(spark, "token-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, FILE)
    assert read_token_files(spark, folder).count() == 0


def test_codes_are_as_short_as_huffmans_and_never_too_long():
    rng = np.random.default_rng(4)
    for n in (2, 3, 50, 1000):
        counts = rng.integers(1, 1000, n)
        heap, cost = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (code_lengths(counts) * counts).sum() == cost
    steep = 2 ** np.arange(60)  # without a limit its codes have up to 59 bits
    lengths = code_lengths(steep)
    assert lengths.max() == LONGEST
    assert (2.0**-lengths).sum() == 1
    assert code_lengths(steep[:1]).tolist() == [1]


@pytest.mark.parametrize("n", [1, 60])
def test_packed_ids_are_read_from_every_place(n):
    code = Code(np.arange(n) * 7, code_lengths(2 ** np.arange(n)))
    ids = np.random.default_rng(5).integers(0, n, 1000) * 7
    bits, starts = code.pack(ids)
    found = code.unpack(bits, starts[::EVERY]).ravel()
    assert found[:1000].tolist() == ids.tolist()
