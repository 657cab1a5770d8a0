"""Words and word hashes of whole Arrow string columns, computed with numpy.

A column is cut into chunks of rows whose texts hold about ``CHUNK_BYTES``
bytes together, so the working memory of a task does not depend on the size
of its partition.  Texts are handled as UTF-8 bytes and A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4_000_000

#: An odd multiplier whose powers stay distinct modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]


def byte_table(separators: bytes) -> np.ndarray:
    """A code per byte, 0 for the separators; upper-case A-Z share the codes of a-z."""
    table = _BYTE_CODES.copy()
    table[list(separators)] = 0
    return table


#: Separates words at every ASCII character that is neither a letter nor a digit.
ALNUM_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Separates words at ASCII white space only.
SPACED_WORDS = byte_table(b" \t\n\x0b\x0c\r")


@dataclass
class Words:
    """Word ``i`` covers bytes ``start[i]:end[i]`` of ``data`` and has hash ``code[i]``; the words
    of row ``r`` are ``first[r]:first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def row_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about ``size`` bytes; nulls are empty texts."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = ALNUM_WORDS) -> Words:
    """Words of consecutive texts; a word never crosses the border of a text."""
    codes = table[data]
    inside = codes != 0
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[:-1] < offsets[1:]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    if len(start):
        length = np.diff(np.append(start, len(data)))
        place = np.arange(start[0], len(data)) - np.repeat(start, length)
        powers = np.multiply.accumulate(np.full(int((end - start).max()) + 1, _BASE))
        codes = codes[start[0] :] * powers[np.minimum(place, len(powers) - 1)]
        code = mix(np.add.reduceat(codes, start - start[0]))
    else:
        code = np.zeros(0, np.uint64)
    return Words(data, start, end, code, np.searchsorted(start, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words and the row borders between them.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    count = np.diff(words.first)
    total = np.zeros(len(words.code), np.uint64)
    for k in range(size):
        moved = words.code[k:] * _power(k + 1)
        total[: len(moved)] += moved
    number = np.where(count >= size, count - size + 1, (count > 0).astype(np.int64))
    keep = np.ones(len(total), bool)
    rows = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(total)) - words.first[:-1][rows] if len(total) else np.zeros(0, np.int64)
    keep = place < number[rows] if len(total) else keep
    for row in np.flatnonzero((count > 0) & (count < size)):
        part = words.code[words.first[row] : words.first[row + 1]]
        total[words.first[row]] = sum((int(c) * int(_power(k + 1)) for k, c in enumerate(part)), len(part)) % 2**64
    return mix(total[keep]), np.concatenate([[0], np.cumsum(number)])


def _power(k: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), k, 2**64))
