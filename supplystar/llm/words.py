"""Words of whole texts as arrays: where each one lies, and a 64-bit hash of it.

The text operators work on the UTF-8 bytes that Arrow hands over, so no Python string is made for
a word. Word breaks are bytes below 0x80, which never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_TABLE = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values, one to one (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = np.asarray(x, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _breaks(keep) -> np.ndarray:
    return np.array([not keep(b) for b in range(256)])


#: True for the bytes that separate words: white space; or all ASCII but letters and digits.
SPACES = _breaks(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
PUNCTUATION = _breaks(lambda b: b >= 0x80 or chr(b).isalnum())

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BYTE = mix(np.arange(256))[_LOWER]
_PLACE = mix(np.arange(256, 256 + _TABLE)) | np.uint64(1)


@dataclass
class Words:
    """Words in reading order: first byte, byte after the last, row of the slice, hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    #: For each row the index of its first word, and one more entry for the end.
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them. A null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that working arrays stay small however long texts are."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum()), dtype=np.int64) - np.repeat(first, size)
    letters = _BYTE[data[place + np.repeat(start, size)]]
    by = _PLACE[place & (_TABLE - 1)]
    if int(size.max()) > _TABLE:
        by = np.where(place < _TABLE, by, by * (mix(place // _TABLE) | np.uint64(1)))
    return mix(np.add.reduceat(letters * by, first) + size.astype(np.uint64))


def words_of(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> Words:
    """The words of every row, A-Z counted as a-z in the hash."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    bounds = np.searchsorted(start, offsets)
    hashes = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):  # as many words at a time as a slice has bytes
        last = max(int(np.searchsorted(end, start[first] + SLICE_BYTES)), first + 1)
        hashes[first:last] = _hashes(data, start[first:last], end[first:last])
        first = last
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)), hashes, bounds)
