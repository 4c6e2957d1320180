"""Text columns as flat numpy arrays, cut into blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text that one step works on; a longer single text makes a block of its own.
BLOCK_BYTES = 1 << 18


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string array, each of about max_bytes and in order."""
    if not len(texts):
        return
    ends = _offsets(texts)[1:]
    start, n = 0, len(texts)
    while start < n:
        before = ends[start - 1] if start else _offsets(texts)[0]
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last one ends. Nulls are empty."""
    at = _offsets(texts)
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    if texts.null_count:  # a null may cover bytes of its own
        valid = np.asarray(texts.is_valid())
        sizes = np.where(valid, np.diff(at), 0)
        flat = np.concatenate([flat[a:b] for a, b, ok in zip(at[:-1], at[1:], valid, strict=True) if ok] or [flat[:0]])
        return flat, np.concatenate([[0], np.cumsum(sizes)])
    return flat[at[0] : at[-1]], at - at[0]


def code_points(texts: list[str | None], separator: str = "\0") -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts with the separator after each, and where each text starts."""
    flat = np.frombuffer((separator.join(t or "" for t in texts) + separator).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t or "") + len(separator) for t in texts), np.int64, len(texts))
    return flat, np.cumsum(sizes) - sizes


@cache
def random_codes(n: int, seed: int) -> np.ndarray:
    """n random odd 64-bit numbers, the same in every process."""
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def running_sums(symbols: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """What hashes_from needs to hash any span of the symbols; codes has a random number for each symbol."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(codes[symbols] * _powers(_room(len(symbols)))[0][: len(symbols)], out=sums[1:])
    return sums


def _room(size: int) -> int:
    return 1 << max(10, size.bit_length())


def hashes_from(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of each span of symbols."""
    mixed = (sums[ends] - sums[starts]) * _powers(_room(len(sums) - 1))[1][starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of symbols; codes has a random number for each symbol."""
    return hashes_from(running_sums(symbols, codes), starts, ends)


def byte_table(inside: bytes) -> np.ndarray:
    """For each byte whether it stands in `inside`."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    return table


#: Bytes that end a word: space and the ASCII control characters that count as white space.
BLANKS = byte_table(b" \t\n\v\f\r")
#: Each byte with A-Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_spans(flat: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all runs of word bytes; at: where each text starts and the last one ends."""
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = word_bytes[flat]
    edges = np.zeros(len(flat) + 1, bool)
    edges[at] = True  # a text's end also ends its last word
    starts = np.flatnonzero(inside[1:] & (edges | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edges | ~inside[1:]))
    return starts, ends, np.searchsorted(at, starts, side="right") - 1
