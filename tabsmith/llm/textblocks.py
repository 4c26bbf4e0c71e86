"""Vectorised tokenising and hashing of Arrow text columns, used inside Spark tasks.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so the memory a task needs
follows the longest single text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Letters, digits and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    ALNUM[_low:_high] = True


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets of the rows in them); nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    if n == 0:
        return
    offs = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offs, offs[at] + BLOCK_BYTES, side="right")) - 1
        end = min(n, max(end, at + 1))
        yield at, end, raw[offs[at]:offs[end]], offs[at:end + 1] - offs[at]
        at = end


def find_words(data: np.ndarray, offs: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, which never span two rows, and for
    each row the index of its first word (with one more entry for the end)."""
    inside = is_word[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offs), np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    edges = offs[(offs > 0) & (offs < len(data))]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offs)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.multiply.accumulate(np.full(n, _BASE, np.uint64))
        down = np.multiply.accumulate(np.full(n, _INVERSE, np.uint64))
    return up, down


_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums ``total`` and factors ``scale`` that give the polynomial hash of any
    values[start:end] as (total[end] - total[start]) * scale[start]."""
    up, down = _powers(max(BLOCK_BYTES * 2, 1 << int(np.ceil(np.log2(max(len(values) + 1, 2))))))
    total = np.empty(len(values) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values * up[:len(values)], out=total[1:])
    return total, down


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total, scale = prefix_sums(values)
    return (total[ends] - total[starts]) * scale[starts]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each span's bytes after the mapping ``fold``: without regard to the
    case of A-Z by default."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # a very long text goes piece by piece
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, side="right")))
        low = starts[at]
        part = _BYTE_VALUES[fold[data[low:ends[end - 1]]]]
        out[at:end] = _span_sums(part, starts[at:end] - low, ends[at:end] - low)
        at = end
    return mix(out)


def hash_sequences(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of word hashes, in their order."""
    return mix(_span_sums(hashes, starts, ends) + (ends - starts).astype(np.uint64))


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHash of each group hashes[first[i]:first[i + 1]]: a bit is 1 if more than half of
    the group's hashes have it set. An empty group gives 0."""
    size = np.diff(first)
    out = np.zeros(len(size), np.uint64)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    # Eight counters share a 64-bit word, so each partial sum covers at most 255 hashes.
    parts = -(-size[full] // 255)
    head = np.concatenate([[0], np.cumsum(parts)[:-1]])
    cuts = np.repeat(first[full], parts) + 255 * (np.arange(parts.sum()) - np.repeat(head, parts))
    counts = np.empty((len(cuts), 64), np.int64)
    lane = np.uint64(0x0101010101010101)
    body = hashes[:first[-1]]
    for shift in range(8):
        sums = np.add.reduceat((body >> np.uint64(shift)) & lane, cuts)
        counts[:, shift::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    total = np.add.reduceat(counts, head, axis=0)
    bits = (2 * total > size[full][:, None]).astype(np.uint64)
    out[full] = (bits << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out
