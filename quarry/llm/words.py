"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow string array.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z counts as a-z. Words are compared by
64-bit hashes that depend on all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[0x30:0x3A] = _WORD_BYTE[0x61:0x7B] = _WORD_BYTE[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 to the 64


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.full((2, n), 1, np.uint64)
    both[0, 1:], both[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(both, axis=1, dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """``start``, ``end`` (byte positions), ``hash`` and ``text`` (number of the text) of every word, in order;
    ``first`` holds the number of the first word of each text, with the total at the end."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        self.edges, self.bytes = edges - edges[0], data
        low = _LOWER[data]
        inside = _WORD_BYTE[low]
        begins = np.empty(len(data) + 1, bool)
        begins[0] = begins[-1] = True
        np.not_equal(inside[1:], inside[:-1], out=begins[1:-1]) if len(data) else None
        begins[self.edges] = True  # a word never runs on into the next text
        cuts = np.flatnonzero(begins)
        runs = inside[cuts[:-1]] if len(data) else np.zeros(0, bool)
        self.start, self.end = cuts[:-1][runs], cuts[1:][runs]
        self.first = np.searchsorted(self.start, self.edges)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        size = 1 << max(16, int(len(data)).bit_length())
        up, down = _powers(size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((low + np.uint64(1)) * up[: len(low)], dtype=np.uint64)])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start] + (self.end - self.start).astype(np.uint64))

    def word(self, i: int) -> bytes:
        return _LOWER[self.bytes[self.start[i] : self.end[i]]].tobytes()


def pieces(texts: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of at most ``most_bytes`` (or one text) with their positions, to bound working memory."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def spare_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until the table has no such column, for a column that is dropped again."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
