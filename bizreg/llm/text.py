"""Words of whole texts as 64-bit codes, computed a block of texts at a time.

Two word rules are used throughout the corpus operators:

* ``SPACE_WORDS``: runs of anything but ASCII white space;
* ``ALNUM_WORDS``: runs of digits, ASCII letters and non-ASCII characters.

Words are never turned into Python strings here: the UTF-8 bytes of a block of
texts are hashed with a few numpy passes, so long and many short texts cost the
same per byte.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a single longer text makes a longer block.
BLOCK_BYTES = 512 << 10

SPACE_WORDS = np.ones(256, dtype=bool)
SPACE_WORDS[[0x20, *range(0x09, 0x0E)]] = False

ALNUM_WORDS = np.zeros(256, dtype=bool)
ALNUM_WORDS[0x30:0x3A] = ALNUM_WORDS[0x61:0x7B] = ALNUM_WORDS[0x80:] = True

#: Lower-cases A-Z and nothing else.
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(codes: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit codes, so that any of their bits may be used."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    return codes


class _Powers:
    """Powers of the hash base and its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


@dataclass
class Words:
    """The words of consecutive texts ``first .. first + len(counts)`` of a column.

    ``codes`` holds one code per word, text after text; text ``i`` of the block
    has the words ``starts[i] : starts[i + 1]``.
    """

    first: int
    codes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def _utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string column, nulls as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return ends, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def byte_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks: index of the first text, their bytes, and where
    each text begins in them (and the last one ends)."""
    if not len(column):
        return
    ends, data = _utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_blocks(column: pa.Array, word_bytes: np.ndarray = SPACE_WORDS, lower: bool = False) -> Iterator[Words]:
    """Hash the words of every text of an Arrow string column, in blocks of texts."""
    for first, data, ends in byte_blocks(column):
        yield hash_words(first, data, ends, word_bytes, lower)


def hash_words(first: int, data: np.ndarray, ends: np.ndarray, word_bytes: np.ndarray, lower: bool) -> Words:
    """Words of one block of ``byte_blocks``."""
    if lower:
        data = LOWER_BYTES[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = ends[:-1]
    begins[edge] = inside[edge]  # a word never runs on into the next text
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[ends] = True
    stop = np.flatnonzero(stops)
    stop = stop[np.searchsorted(stop, start, side="right")] if len(start) else start
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:], dtype=np.uint64)
    codes = mix((sums[stop] - sums[start]) * down[start])
    return Words(first, codes, np.searchsorted(start, ends))


def runs_of_words(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` consecutive words within one text.

    Returns the code and the index of the first word of each run; texts with
    fewer words have none.
    """
    total = len(words.codes) - size + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    codes = _rolling(words.codes, size)
    last = np.repeat(words.starts[1:], words.counts)[:total] - size
    at = np.flatnonzero(np.arange(total) <= last)
    return mix(codes[at]), at


def _rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent codes of each ``size`` consecutive codes, by doubling."""
    total = len(codes) - size + 1
    out, done, part, width = np.zeros(total, dtype=np.uint64), 0, codes, 1
    while True:
        if size & width:
            out = mix(out * np.uint64(3) + part[done : done + total])
            done += width
        if done == size:
            return out
        part = mix(part[:-width] * np.uint64(5) + part[width:] * np.uint64(7))
        width *= 2


def minimum_of_runs(words: Words, size: int, count: int) -> np.ndarray:
    """The smallest code among ``count`` consecutive runs of ``size`` words,
    for every first word that has so many runs behind it."""
    least, width = _rolling(words.codes, size), 1
    while 2 * width <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = count - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
