"""Texts as byte arrays: splitting, hashing and windowing words without a loop per word.

Functions given to ``map_texts`` see a few megabytes of UTF-8 text at a time,
so a task's memory follows the longest single document, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES, CHUNK_ROWS = 1 << 20, 1 << 15
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Texts:
    """Texts of some rows: ``data`` holds their bytes, row i at bounds[i]:bounds[i + 1]; NULL is empty."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch):
        self.data, self.bounds, self.rows = data, bounds, rows

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_row(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions lie in each row."""
        return np.diff(np.searchsorted(positions, self.bounds))


def split_batch(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The batch in runs of rows with about ``size`` bytes of text; a longer text comes alone."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = min(at + CHUNK_ROWS, max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1))
        yield Texts(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], batch.slice(at, to - at))
        at = to


def map_texts(docs: DataFrame, fn: Callable[[Texts], list[pa.Array]], fields: list[T.StructField],
              keep: list[str] | None = None, text: str = "text", also: tuple | list = ()) -> DataFrame:
    """The kept columns of ``docs`` and those that ``fn`` makes, which replace columns of the same name.

    ``fn`` also sees the columns in ``also``, whether they are kept or not.
    """
    made = {f.name for f in fields}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made]
    schema = T.StructType([docs.schema[c] for c in keep] + fields)

    def run(batches):
        for batch in batches:
            for texts in split_batch(batch, text):
                yield pa.RecordBatch.from_arrays([texts.rows.column(c) for c in keep] + fn(texts), names=schema.names)

    return docs.select(*dict.fromkeys([*keep, text, *also])).mapInArrow(run, schema)


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in any of the (first, last) spans."""
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


#: Bytes of words that white space separates, and of words made of digits, letters and all beyond ASCII.
SPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mixed(h: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each input value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class Powers:
    """The first powers of a number, modulo 2**64; travels to tasks as the number alone."""

    def __init__(self, base: int):
        self.base, self.values = base, np.zeros(0, np.uint64)

    def __reduce__(self):
        return Powers, (self.base,)

    def first(self, n: int) -> np.ndarray:
        if n > len(self.values):
            self.values = np.full(1 << max(n, CHUNK_BYTES + 1).bit_length(), self.base, np.uint64)
            self.values[0] = 1
            np.multiply.accumulate(self.values, out=self.values)
        return self.values[:n]


EXACT_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
BYTE_VALUES = EXACT_VALUES.copy()
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
UP, DOWN = Powers(_BASE), Powers(_INVERSE)


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums from which ``hash_spans`` gets the hash of any stretch of bytes; by default, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * UP.first(len(data)), out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * DOWN.first(len(sums))[starts])


class Words:
    """Words of some texts, in order: byte spans, row numbers and 64-bit hashes of the lower-cased bytes."""

    def __init__(self, texts: Texts, kind: np.ndarray = SPACED):
        inside = kind[texts.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        lengths = np.diff(texts.bounds)
        begins, finals = texts.bounds[:-1][lengths > 0], texts.bounds[1:][lengths > 0] - 1
        first[begins], last[finals] = inside[begins], inside[finals]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.counts = texts.per_row(self.starts)
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_spans(prefix_sums(texts.data), self.starts, self.ends)


def window_hashes(hashes: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of k words that lies in one row."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, k):
        total *= np.uint64(_BASE)
        total += hashes[i:i + n]
    at = np.flatnonzero(row[:n] == row[k - 1:])
    return at, mixed(total[at])


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 48-bit hash of every distinct k-word shingle of each row, by row and hash.

    A row with fewer than k words has its whole sequence as its one shingle.
    """
    at, h = window_hashes(words.hashes, words.row, k)
    rows, hashes = [words.row[at]], [h]
    before = np.concatenate([[0], np.cumsum(words.counts)])
    for n in range(1, k):
        short = np.flatnonzero(words.counts == n)
        total = np.full(len(short), n, np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + words.hashes[before[short] + i]
        rows.append(short)
        hashes.append(mixed(total))
    joined = np.concatenate(rows).astype(np.uint64) << np.uint64(48) | np.concatenate(hashes) >> np.uint64(16)
    joined = np.unique(joined)
    return (joined >> np.uint64(48)).astype(np.int64), joined & np.uint64((1 << 48) - 1)
