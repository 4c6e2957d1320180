"""Token counts of a byte-level BPE vocabulary by a finite-state transducer.

The vocabulary's split pattern is compiled into a transducer over character classes. A text is cut into chunks of
equal length. For each chunk the transducer runs from every state at once, which gives the chunk's state map; a
parallel prefix scan composes the maps, so each chunk learns the state it really starts in, and a last run marks where
words begin. Each word then emits the number of tokens that the vocabulary merges it into, learned once for each
distinct word.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlework.llm.texts import code_points, random_codes, span_hashes, text_blocks

#: White space of the split pattern (Unicode's White_Space).
SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

#: Classes of characters: what they are, and for spaces and apostrophes also what follows.
END, LETTER, NUMBER, OTHER, SHORT, LONG, JOINED, LAST, SPACE = range(9)
#: States: free (the next character begins a word), within a word of a class, white space, after a space that joins
#: the next word, and one or two letters before the end of a contraction.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, JOINING, ONE_MORE, TWO_MORE = range(8)

CHUNK = 64
#: Distinct words whose counts a task keeps; more only cost a new look-up.
KEPT_WORDS = 250_000


@cache
def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state: the next state, and whether a word begins."""
    after = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SHORT: ONE_MORE, LONG: TWO_MORE, JOINED: JOINING, LAST: FREE, SPACE: IN_SPACE, END: FREE}
    follow = np.array([[after[c]] * 8 for c in range(9)], np.uint8)
    begins = np.ones((9, 8), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (SPACE, IN_SPACE)):
        begins[kind, state] = False
        begins[kind, JOINING] = kind == SPACE
    for state in (IN_OTHER, JOINING):  # an apostrophe within a word of signs begins no contraction
        follow[[SHORT, LONG], state] = IN_OTHER
        begins[[SHORT, LONG], state] = False
    follow[LETTER, TWO_MORE], follow[LETTER, ONE_MORE] = ONE_MORE, FREE
    begins[LETTER, [ONE_MORE, TWO_MORE]] = False
    begins[END] = False
    return follow, begins


@cache
def _plain_classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for i in range(0x110000):
        major = unicodedata.category(chr(i))[0]
        if major in "LN":
            kinds[i] = LETTER if major == "L" else NUMBER
    kinds[list(SPACES)] = SPACE
    return kinds


def _classes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each character; ends: the places of the separators between texts."""
    kinds = _plain_classes()[text]
    kinds[ends] = END
    follower = np.append(kinds[1:], END)
    spaces = (kinds == SPACE) & (follower != SPACE) & (follower != END)
    kinds[spaces] = np.where(text[spaces] == 0x20, JOINED, LAST)
    marks = np.flatnonzero((text == 0x27) & (kinds == OTHER))
    one, two = text[np.minimum(marks + 1, len(text) - 1)], text[np.minimum(marks + 2, len(text) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[marks[short]] = SHORT
    kinds[marks[long]] = LONG
    return kinds


def word_starts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places where the split pattern begins a word."""
    follow, begins = _transducer()
    kinds = np.full(-(-len(text) // CHUNK) * CHUNK, END, np.uint8)
    kinds[: len(text)] = _classes(text, ends)
    columns = np.ascontiguousarray(kinds.reshape(-1, CHUNK).T).astype(np.uint8) * np.uint8(8)
    flat = follow.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = flat[column[:, None] + maps]
    reach = 1
    while reach < len(maps):  # maps[i] then spans twice as many chunks that end with chunk i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    state = np.concatenate([[FREE], maps[:-1, FREE]]).astype(np.uint8)
    starts = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        at = column + state
        starts[i] = begins.ravel()[at]
        state = flat[at]
    return np.flatnonzero(starts.T.ravel()[: len(text)])


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer file's own library gives them, without added tokens.

    For byte-level BPE files that split by the pattern of 50k-entry English vocabularies. Special tokens that stand in
    a text count as one token each, as is the library's default.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[int, int] = {}

    def count(self, texts: list[str | None]) -> np.ndarray:
        parts, owner = [], []
        extra = np.zeros(len(texts), np.int64)
        for i, t in enumerate(texts):
            pieces = self.special.split(t) if self.special and t and self.special.search(t) else [t]
            extra[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        text, firsts = code_points(parts)
        separators = np.append(firsts[1:], len(text)) - 1
        starts = word_starts(text, separators)
        ends = np.minimum(np.append(starts[1:], len(text)), separators[np.searchsorted(separators, starts)])
        words, first, inverse = np.unique(span_hashes(text, starts, ends, random_codes(0x110000, 5)), return_index=True, return_inverse=True)
        keys = words.tolist()
        new = [i for i, w in enumerate(keys) if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = range(len(keys))
        spelled = [text[starts[first[i]] : ends[first[i]]].tobytes().decode("utf-32-le", "surrogatepass") for i in new]
        self.known.update(zip([keys[i] for i in new], [len(e.ids) for e in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)], strict=True))
        emitted = np.fromiter((self.known[w] for w in keys), np.int64, len(keys))[inverse]
        part = np.searchsorted(firsts, starts, side="right") - 1
        return extra + np.bincount(np.array(owner, np.int64)[part], emitted, len(texts)).astype(np.int64)


@cache
def _counter(model: str) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text; null and empty texts have none.

    The file is read where the job is planned and travels with the job, so executors need not reach it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()

    def count(texts: pa.Array) -> pa.Array:
        found = [_counter(model).count(block.to_pylist()) for block in text_blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.int64())

    return F.arrow_udf(count, "long")(text)
