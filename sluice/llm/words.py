"""Arrow text columns as byte arrays, with their words found and hashed by numpy.

Tasks receive Arrow batches. `text_slices` cuts them into pieces of a few megabytes, so that memory is bounded
by the piece (or by the longest single text), `text_bytes` gives a text column as one byte array with row
offsets, and `find_words` locates and hashes all words of the array at once. Nothing here makes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_table(inside) -> np.ndarray:
    """A truth value for each byte, from a function of the byte."""
    return np.array([bool(inside(b)) for b in range(256)])


# Words are separated by white space alone.
SPACED = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words are ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    width = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, in slices of at most `size` bytes of text or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64; the longest table so far is kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < count:
        table = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[int(base)] = table = np.multiply.accumulate(table)
    return table[:count]


def prefix_sums(data: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """Sums of byte * BASE ** position before each position, modulo 2 ** 64."""
    values = (np.arange(256, dtype=np.uint64) if fold is None else fold.astype(np.uint64)) + np.uint64(1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """The hash of every word from start to end; both must rise."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # block by block, so that the sums stay in the processor's cache
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        sums = prefix_sums(data[begin:ends[to - 1]], fold)
        s, e = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = (sums[e] - sums[s]) * powers(BASE_INVERSE, len(sums))[s]
        at = to
    return mix(hashes + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray,
               fold: np.ndarray | None = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, with A-Z hashed as a-z by default, and no word reaching over a row's end.

    Equal words have equal hashes wherever they stand.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    word = inside[data]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[edges] = word[edges]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, hash_words(data, starts, ends, fold)


def words_before(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row offset, the number of words that start before it."""
    return np.searchsorted(starts, offsets)
