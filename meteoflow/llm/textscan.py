"""Words, lines and 64-bit fingerprints of UTF-8 text, found on whole Arrow buffers.

A batch of texts is one byte array, so numpy finds the words and fingerprints
of thousands of documents in a few passes, with no Python object per word.
Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.

Fingerprints are polynomial hashes over random byte values, finished with a
bit mixer. Two different words share one with a chance of about 2 ** -58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[data]


def value_of(data: np.ndarray) -> np.ndarray:
    """The 64-bit value that each byte has in fingerprints."""
    return _VALUE[data]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2 ** 64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit values, one longer than the input."""
    up, _ = powers(len(values))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=out[1:], dtype=np.uint64)
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprint of each span [start, end); equal content gives an equal value anywhere."""
    _, down = powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    start = np.arange(n)
    return span_hashes(prefix_sums(values), start, start + size)


@dataclass
class Texts:
    """Rows [row, row + len) of a batch: their bytes, and where each text begins."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, data: np.ndarray | None = None) -> Words:
        data = self.data if data is None else data
        space = _SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        opens, closes = ~space, ~space
        opens[1:] &= space[:-1] | edge[1:-1]
        closes[:-1] &= space[1:] | edge[1:-1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = prefix_sums(value_of(data))
        return Words(start, end, span_hashes(sums, start, end), np.searchsorted(start, self.offsets), sums)


@dataclass
class Words:
    """Byte spans and fingerprints of all words; ``first`` is each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def texts(self) -> np.ndarray:
        """Number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``limit`` bytes; NULL counts as empty.

    A longer text is a slice of its own, so memory follows the longest text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, places, body = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
