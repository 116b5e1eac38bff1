"""Words, windows and hashes of whole Arrow text columns, as NumPy arrays.

Texts stay in Arrow's byte buffer: a word is a pair of byte positions and a
64-bit hash, so no Python string is made per word.  Words are runs of bytes
other than ASCII white space, which UTF-8 never uses inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MORE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MORE
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the position where each text starts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and bounds[-1] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(at, end - at)
            at = end


def words(data: np.ndarray, bounds: np.ndarray, white: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text.

    ``white`` marks the bytes that separate words.
    """
    solid = ~white[data]
    begin, last = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edge = bounds[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begin[edge] |= solid[edge]
    last[edge - 1] |= solid[edge - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) * _ODD + (eights[starts] & _MASKS[np.minimum(left, 8)]))
    rest, at = np.flatnonzero(left > 8), 8
    while len(rest):
        h[rest] = mix(h[rest] * _ODD + (eights[starts[rest] + at] & _MASKS[np.minimum(left[rest] - at, 8)]))
        at += 8
        rest = rest[left[rest] > at]
    return h


def joined(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values, by doubling."""
    if len(h) < width:
        return np.zeros(0, np.uint64)
    have, run, out, done = 1, h, None, 0
    n = len(h) - width + 1
    while have <= width:
        if width & have:
            part = run[done : done + n]
            out = part.copy() if out is None else mix(out * _ODD + part)
            done += have
        have *= 2
        if have <= width:
            run = mix(run[: -(have // 2)] * _ODD + run[have // 2 :])
    return mix(out)


def complete(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``width`` words that lie in one text: their first word and the number of the text."""
    count = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    return ragged(first[:-1], count), text


def ragged(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions ``begin[i] .. begin[i] + size[i]`` of all i, one after another."""
    size = np.asarray(size, np.int64)
    ends = np.cumsum(size)
    return np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
