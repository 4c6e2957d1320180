"""Token ids of whole texts by byte-level BPE files, as their own library gives them.

The vocabulary's split pattern begins a new word wherever white space follows something else, a sign follows a Latin
letter or a digit, or something follows a lone tab or line end. What stands between two such places has the same ids in
every text. Each such part is given to the library once and then looked up.
"""

from __future__ import annotations

import re
from array import array
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from candlework.llm.texts import random_codes, span_hashes, utf8_bytes
from candlework.llm.token_counts import SPACES

#: Bytes of ids that a task keeps for parts it has met; more only cost a new look-up.
KEPT_BYTES = 32 << 20

#: Kinds of bytes: a space, other white space, a sign, and a Latin letter or digit.
SPACE, BLANK, SIGN, PLAIN = 1, 2, 4, 8
KINDS = bytes(SPACE if c == " " else BLANK * (c in whitespace) | SIGN * (c in punctuation) | PLAIN * (c in ascii_letters + digits) for c in map(chr, range(256)))
WIDE_SPACES = re.compile(b"|".join(chr(c).encode() for c in SPACES if c > 0x7F))


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else the next one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit numbers, without added tokens.

    model: the text of a tokenizer file with byte-level BPE and the split pattern of 50k-entry English vocabularies. Special
    tokens that stand in a text become their ids, as is the library's default; they must hold more than letters.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.merges = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Hashes of the parts met in ascending order, with a last one that ends every search, and the place of their ids.
        self.hashes, self.places = np.array([-1]).astype(np.uint64), np.zeros(1, np.int64)
        self.ids = pa.array([b""], pa.large_binary())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        return self.encode_column(pa.array(texts, pa.string()))

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """The same for a column of texts."""
        flat, at = utf8_bytes(texts)
        if not len(flat):
            return [b""] * len(texts)
        starts = self._part_starts(flat, at)
        bounds = pa.py_buffer(np.append(starts, len(flat)))
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(flat)]).dictionary_encode()
        ids = self._part_ids(parts.dictionary).take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[np.searchsorted(starts, at)].tolist()
        data = ids.buffers()[2].to_pybytes()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _part_starts(self, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where parts begin in the bytes of texts; at: where each text starts and the last one ends."""
        data = flat.tobytes()
        kinds = np.frombuffer(bytearray(data.translate(KINDS)), np.uint8)
        for found in WIDE_SPACES.finditer(data):
            kinds[found.start() : found.end()] = BLANK
        blank = kinds & (SPACE | BLANK) > 0
        begins = np.zeros(len(flat) + 1, bool)
        begins[1:-1] = blank[1:] & ~blank[:-1] | (kinds[1:] & SIGN > 0) & (kinds[:-1] & PLAIN > 0)
        # The last of several blanks may join what follows, so only one that stands alone is cut off.
        begins[2:-1] |= ~blank[2:] & (kinds[1:-1] == BLANK) & ~blank[:-2]
        for token in self.special:
            place = data.find(token)
            while place >= 0:
                begins[place + 1 : place + len(token)] = False
                place = data.find(token, place + 1)
        begins[at] = True
        return np.flatnonzero(begins[:-1])

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        """The ids of distinct parts."""
        if self.ids.nbytes > KEPT_BYTES:
            self._forget()
        flat, at = utf8_bytes(parts)
        hashes = span_hashes(flat, at[:-1], at[1:], random_codes(256, 6))
        near = np.searchsorted(self.hashes, hashes)
        places = self.places[near]
        new = np.flatnonzero(self.hashes[near] != hashes)
        new = new[np.argsort(hashes[new])]
        places[new] = len(self.ids) + np.arange(len(new))
        self.ids = pa.concat_arrays([self.ids, pa.array(self._by_library(parts.take(pa.array(new))), pa.large_binary())])
        self.hashes = np.insert(self.hashes, near[new], hashes[new])
        self.places = np.insert(self.places, near[new], places[new])
        return self.ids.take(pa.array(places))

    def _by_library(self, parts: pa.Array) -> list[bytes]:
        found, others = {}, []
        texts = parts.to_numpy(zero_copy_only=False).tolist()
        for i, part in enumerate(texts):
            # The split pattern keeps a run of letters whole, so the library's merges alone give its ids.
            if part.removeprefix(" ").isalpha():
                spelled = part.replace(" ", self.letters[0x20]) if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
                found[i] = array("I", [t.id for t in self.merges(spelled)]).tobytes()
            else:
                others.append(i)
        encoded = self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)
        found.update((i, array("I", e.ids).tobytes()) for i, e in zip(others, encoded, strict=True))
        return [found[i] for i in range(len(texts))]
