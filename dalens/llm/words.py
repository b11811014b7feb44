"""Words of Arrow text columns as 64-bit keys, found for whole blocks of text at once.

A word is a maximal run of bytes that are not separators; A-Z count as a-z unless asked
otherwise.  Its key is a polynomial hash modulo 2**64 over random byte values, taken as a
difference of running sums, so no Python object is made for a word.  Two different
words share a key with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dalens.llm.memory import emptied_after_tasks

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_fold = np.arange(256, dtype=np.uint8)
_fold[65:91] += 32
_EXACT_VALUES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES = _EXACT_VALUES[_fold]

#: Bytes that end a word: ASCII white space only.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True
#: Bytes that end a word: all ASCII but letters and digits.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:128] = [not chr(i).isalnum() for i in range(128)]

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


class Words(NamedTuple):
    """Words of consecutive texts ``first .. first + texts - 1`` of a column, in order."""

    first: int
    texts: int
    bounds: np.ndarray  # bounds[i]..bounds[i+1]: the words of text first + i
    keys: np.ndarray  # uint64
    start: np.ndarray  # byte offset of each word in ``data``
    stop: np.ndarray
    data: np.ndarray  # bytes of the texts
    offsets: np.ndarray  # offsets[i]..offsets[i+1]: bytes of text first + i in ``data``
    sums: np.ndarray  # running sums behind the keys

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of more than ``size`` bytes, and a key of their first ``size`` bytes."""
        some = np.flatnonzero(self.stop - self.start > size)
        start = self.start[some]
        return some, mixed((self.sums[start + size] - self.sums[start]) * _powers[1][start] + np.uint64(size))


@emptied_after_tasks
def _shrink() -> None:
    _powers[:] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _grown(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of each key over the whole key."""
    keys = keys ^ (keys >> np.uint64(31))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(29)
    return keys


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def words_of(column: pa.Array | pa.ChunkedArray, separators: np.ndarray, block_bytes: int = BLOCK_BYTES, exact_case: bool = False) -> Iterator[Words]:
    """Words of a text column, in blocks of whole texts of about ``block_bytes``; one longer text is a block of its own."""
    offsets, data = text_buffers(column)
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, texts)
        at = offsets[first : last + 1] - offsets[first]
        yield _words(data[offsets[first] : offsets[last]], at, separators, first, _EXACT_VALUES if exact_case else _BYTE_VALUES)
        first = last


def keyed(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Key of each ``data[start[i]:stop[i]]``; A-Z count as a-z."""
    power, inverse = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mixed((sums[stop] - sums[start]) * inverse[start])


def _words(data: np.ndarray, at: np.ndarray, separators: np.ndarray, first: int, values: np.ndarray) -> Words:
    size = len(data)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:size])
    edge = np.zeros(size + 1, dtype=bool)
    edge[at] = True
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:size]
    start = np.flatnonzero(inside & (~before | edge))
    stop = np.flatnonzero(before & (~inside | edge))
    power, inverse = _grown(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[:size], out=sums[1:])
    keys = mixed((sums[stop] - sums[start]) * inverse[start])
    return Words(first, len(at) - 1, np.searchsorted(start, at), keys, start, stop, data, at, sums)
