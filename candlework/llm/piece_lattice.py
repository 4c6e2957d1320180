"""SentencePiece encoding and decoding over a lattice of pieces.

Each distinct word of a batch is cut into all substrings no longer than the longest piece, these are joined to the piece
table, and the matches are the edges of the word's lattice. A fold over the edges then gives the encoding. BPE models rank
their pieces by order of merging, so the fold merges by rank, which a path of the highest total score would not follow.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from candlework.llm.texts import hashes_from, random_codes, running_sums, span_hashes, text_blocks

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words cut into letters, digits and signs, for models whose pieces never join these.
PART = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|\d+|(?:[_¹²³]|[^{SPACE}\w])+)|{SPACE}+")
#: Encoded words that a task keeps; more only cost a new look-up.
KEPT_WORDS = 150_000
#: Characters of new words whose lattices are held at once, but for a longer single word.
LATTICE = 1 << 16
#: Texts that are spelled at once.
DECODED = 100
NO_PIECE = np.int32(1 << 30)


class PieceTable:
    """The pieces of a BPE model file with byte fallback, whose pieces have spaces only at their start."""

    def __init__(self, model: bytes):
        table = SentencePieceProcessor(model_proto=model)
        ids = range(table.get_piece_size())
        self.pieces = [table.id_to_piece(i) for i in ids]
        self.bytes = np.array([table.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in ids if not (table.is_control(i) or table.is_unknown(i) or table.is_byte(i))]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in plain) or not table.is_byte(int(self.bytes[0])):
            raise ValueError("only models with byte fallback and without spaces inside pieces can be used")
        self.word = PART if all(PART.fullmatch(self.pieces[i]) for i in plain) else WORD
        self.longest = max(len(self.pieces[i]) for i in plain)
        ranks = np.unique([-table.get_score(i) for i in plain], return_inverse=True)[1]
        hashes = self._hashes([self.pieces[i] for i in plain])
        order = np.argsort(hashes)
        self.hashes, self.ids, self.ranks = hashes[order], np.array(plain, np.int32)[order], ranks.astype(np.int32)[order]
        self.begins_piece = np.zeros(1 << 22, bool)  # by hash: substrings that begin no piece need not grow
        self.begins_piece[self._hashes(list({self.pieces[i][:n] for i in plain for n in range(1, self.longest + 1)})) >> np.uint64(42)] = True
        output = [b""] * len(self.pieces)
        for i in plain:
            output[i] = self.pieces[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            output[i] = bytes([b])
        self.output = pa.array(output, pa.large_binary())
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _hashes(words: list[str]) -> np.ndarray:
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(w) for w in words])
        return span_hashes(text, np.append(0, ends[:-1]), ends, random_codes(0x110000, 4))

    def _lattice(self, text: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece and rank of each substring, in a row for each start and a column for each length."""
        ids = np.full((len(text), self.longest + 1), -1, np.int32)
        ranks = np.full(ids.shape, NO_PIECE, np.int32)
        sums, starts = running_sums(text, random_codes(0x110000, 4)), np.arange(len(text))
        for length in range(1, self.longest + 1):
            starts = starts[starts + length <= word_end[starts]]
            found = hashes_from(sums, starts, starts + length)
            near = self.begins_piece[found >> np.uint64(42)]
            starts, found = starts[near], found[near]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            same = self.hashes[at] == found
            ids[starts[same], length] = self.ids[at[same]]
            ranks[starts[same], length] = self.ranks[at[same]]
        return ids, ranks

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as packed 32-bit numbers. Each step merges the first-ranked pairs of every word."""
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(w) for w in words])
        word_end = np.repeat(ends, [len(w) for w in words])
        ids, ranks = self._lattice(text, word_end)
        begins = np.ones(len(text), bool)
        starts = np.arange(len(text))  # of the pieces so far, in words that still merge
        while len(starts):
            stops = np.append(starts[1:], len(text))
            last = np.append(word_end[starts[1:]] != word_end[starts[:-1]], True)
            length = np.where(last, 0, np.append(stops[1:], len(text)) - starts)
            length = np.where(np.append(last[1:], True), word_end[starts] - starts, length)
            rank = np.where(last | (length > self.longest), NO_PIECE, ranks[starts, np.minimum(length, self.longest)])
            firsts = np.flatnonzero(np.append(True, last[:-1]))
            sizes = np.diff(np.append(firsts, len(starts)))
            best = np.repeat(np.minimum.reduceat(rank, firsts), sizes)
            merge = (rank == best) & (best < NO_PIECE)
            chosen = np.flatnonzero(merge)
            run = np.append(True, np.diff(chosen) > 1)[: len(chosen)]  # of equal pairs in a row, as in `aaaa`, every other one
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            begins[starts[chosen + 1]] = False
            starts = starts[(best < NO_PIECE) & begins[starts]]
        starts = np.flatnonzero(begins)
        length = np.append(starts[1:], len(text)) - starts
        found = ids[starts, np.minimum(length, self.longest)]
        spelled = found.astype("<i4").tobytes()
        bounds = np.searchsorted(starts, np.append(0, ends))
        out = [spelled[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        for i in np.unique(np.searchsorted(ends, starts[found < 0], side="right")):
            own = slice(bounds[i], bounds[i + 1])
            out[i] = b"".join(self.bytes[list(chr(text[s]).encode("utf-8", "replace"))].tobytes() if k < 0 else k.tobytes() for s, k in zip(starts[own], found[own], strict=True))
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed 32-bit numbers; a null text has none."""
        words = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: set[str]) -> None:
        """Encodes the words that are not known yet."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = words
        part, size = [], 0
        for word in [*new, None]:
            if part and (word is None or size + len(word) > LATTICE):
                self.known.update(zip(part, self.encode_words(part), strict=True))
                part, size = [], 0
            if word is not None:
                part.append(word)
                size += len(word)


@cache
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def read_model(path: str) -> bytes:
    """The model file's content; it travels with the job, so executors need not reach the file."""
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(text: Column, model: bytes) -> Column:
    """The piece ids of each whole text, without begin and end marks. Null gives null, an empty text no ids."""

    def encode(texts: pa.Array) -> pa.Array:
        table, parts = _table(model), []
        for block in text_blocks(texts):
            values = block.to_pylist()
            packed = table.encode(values)
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            parts.append(pa.ListArray.from_arrays(pa.array(offsets), ids, mask=pa.array([t is None for t in values])))
        table.known.clear()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Without the mark Spark would encode the text again for every column that is made from the ids.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that the ids spell. Null gives null; unknown and control ids give nothing; broken UTF-8 is replaced."""

    def decode(lists: pa.Array) -> pa.Array:
        output, out = _table(model).output, []
        for few in (lists.slice(i, DECODED) for i in range(0, len(lists), DECODED)):
            offsets = few.offsets.to_numpy()
            spelled = output.take(few.values[offsets[0] : offsets[-1]])
            ends = np.frombuffer(spelled.buffers()[1], np.int64, len(spelled) + 1)[offsets - offsets[0]].tolist()
            whole = (spelled.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            for a, b, ok in zip(ends[:-1], ends[1:], few.is_valid().to_pylist(), strict=True):
                out.append(whole[a:b].removeprefix(b" ").decode("utf-8", "replace") if ok else None)
        return pa.array(out, pa.string())

    return F.arrow_udf(decode, "string")(ids)
