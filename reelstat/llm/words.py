"""Word and shingle hashes of whole Arrow text columns, without a Python loop over rows or words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Its hash is a polynomial over a random value per
byte, read off one running sum, so a batch costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (9, 10, 11, 12, 13, 32)
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, offsets


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole rows of about ``SLICE_BYTES``: the first row, the bytes, and where each row starts and the last one ends."""
    data, offsets = _bytes_and_offsets(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def _word_bounds(part: np.ndarray, at: np.ndarray, spaces: Sequence[int] = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a slice start and end; no word crosses a row bound."""
    inside = np.ones(len(part) + 1, bool)
    inside[-1] = False
    for space in spaces:
        inside[:-1] &= part != space
    edge = np.zeros(len(part) + 1, bool)
    edge[at] = True
    before = np.zeros(len(part) + 1, bool)
    before[1:] = inside[:-1]
    return np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))


def _running_hash(part: np.ndarray, lower: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hash of every stretch of a slice from ``starts`` to ``ends``."""
    # A few sizes only, so that the cached powers serve every slice.
    powers, inverse = _powers(1 << max(SLICE_BYTES.bit_length() - 1, (len(part) + 1).bit_length()))
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[part] * powers[: len(part)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, hashes, bounds)`` for slices of about ``SLICE_BYTES``.

    Row ``first + r`` of the column holds the words ``bounds[r]`` to
    ``bounds[r + 1]`` of the slice. Null and empty texts have no words.
    ``lower`` reads A-Z as a-z.
    """
    for row, part, at in _slices(texts):
        starts, ends = _word_bounds(part, at)
        yield row, _running_hash(part, lower)(starts, ends), np.searchsorted(starts, at)


@dataclass
class PieceWords:
    """The words of a slice of texts: row, piece and hash of each, and the bytes it was read from."""

    row: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray
    part: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text(self, at: int) -> str:
        """One word, with A-Z as a-z."""
        return self.part[self.starts[at] : self.ends[at]].tobytes().lower().decode()


def piece_words(texts: pa.Array, spaces: bytes, breaks: bytes) -> Iterator[PieceWords]:
    """Words between ``spaces``, in pieces between ``breaks``, slice by slice; A-Z count as a-z.

    Consecutive words lie in one piece if their ``piece`` is the same number.
    """
    for first, part, at in _slices(texts):
        starts, ends = _word_bounds(part, at, spaces + breaks)
        row = np.searchsorted(at, starts, "right") - 1
        broken = np.flatnonzero(np.isin(part, np.frombuffer(breaks, np.uint8)))
        yield PieceWords(first + row, row + np.searchsorted(broken, starts), _running_hash(part, lower=True)(starts, ends), part, starts, ends)


def _lines(part: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, number, start and end without outer spaces of every line of a slice that has a word."""
    starts, ends = _word_bounds(part, at)
    feeds = np.flatnonzero(part == 10)
    row, feed = np.searchsorted(at, starts, "right") - 1, np.searchsorted(feeds, starts)
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (feed[1:] != feed[:-1]))[: len(starts)])
    last = np.append(new[1:], len(starts))[: len(new)] - 1
    return row[new], feed[new] - np.searchsorted(feeds, at[row[new]]), starts[new], ends[last]


def line_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(row, line_no, line hash)`` of the lines of :func:`line_shingles`."""
    for first, part, at in _slices(texts):
        row, line_no, start, end = _lines(part, at)
        yield first + row, line_no, _running_hash(part)(start, end)


def _characters(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of a slice start, and the bytes of each as one number."""
    at = np.flatnonzero((part & 0xC0) != 0x80)
    size, codes = np.diff(np.append(at, len(part))), part[at].astype(np.uint32)
    for k in range(1, 4):
        long = np.flatnonzero(size > k)
        codes[long] = codes[long] << np.uint32(8) | part[at[long] + k]
    return at, codes


def line_shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(row, line_no, line hash, shingle hashes, first shingle)`` for every line with a word, slice by slice.

    Lines end at line feeds, count from 0 in each row and are hashed without
    outer spaces. Every run of ``width`` characters of a line is a shingle,
    hashed to 32 bits; a shorter line is one shingle.
    """
    for first, part, at in _slices(texts):
        row, line_no, start, end = _lines(part, at)
        if not len(row):
            continue
        chars, codes = _characters(part)
        codes = np.append(codes, np.zeros(width - 1, np.uint32))
        runs = np.zeros(len(chars), np.uint32)
        for k in range(width):
            runs += codes[k : k + len(chars)]
            runs *= np.uint32(0x9E3779B1)
        for shift, factor in ((15, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            runs ^= runs >> np.uint32(shift)
            runs *= np.uint32(factor)
        a, b = np.searchsorted(chars, start), np.searchsorted(chars, end)
        ids, sizes = _running_hash(part)(start, end), np.maximum(1, b - a - width + 1)
        short = b - a < width
        runs[a[short]] = (ids[short] >> np.uint64(32)).astype(np.uint32)
        begins = np.cumsum(sizes) - sizes
        yield first + row, line_no, ids, runs[np.repeat(a - begins, sizes) + np.arange(sizes.sum())], begins


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; windows may cross row bounds."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out += words[k : k + n]
    return mix(out)
