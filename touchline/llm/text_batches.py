"""Vectorised word splitting and hashing over Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased on request. Every text is processed whole; memory is
bounded by handing texts out in slices of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASH_BLOCK = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C1B
SEPARATORS = (9, 10, 11, 12, 13, 32)


class Words(NamedTuple):
    """Words of one slice: for each word its row in the slice, hash and byte span."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    raw: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; nulls count as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
    return raw, bounds.astype(np.int64) - int(bounds[0])


def split_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Find and hash all words of an Arrow string array."""
    raw, bounds = text_bytes(texts)
    empty = np.zeros(0, np.int64)
    if not len(raw):
        return Words(empty, np.zeros(0, np.uint64), empty, empty, raw)
    inside = np.ones(256, bool)
    inside[list(SEPARATORS)] = False
    word = inside[raw]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[cuts] = word[cuts]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[cuts - 1] = word[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(row, _span_hashes(raw, start, end, fold_case), start, end, raw)


def _span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """Polynomial hash of each span, from running sums over blocks of bytes."""
    code = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        code[65:91] = code[97:123]
    out = np.empty(len(start), np.uint64)
    if not len(start):
        return out
    longest = int((end - start).max())
    size = min(len(raw), max(HASH_BLOCK, longest))
    power = np.full(size, MULTIPLIER, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    inverse = np.full(size, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    done = 0
    while done < len(start):
        base = int(start[done])
        upto = max(done + 1, int(np.searchsorted(end, base + size, side="right")))
        block = code[raw[base:end[upto - 1]]]
        block *= power[:len(block)]
        np.cumsum(block, out=block)
        a, b = start[done:upto] - base, end[done:upto] - base
        total = block[b - 1]
        total -= np.where(a > 0, block[a - 1], np.uint64(0))
        out[done:upto] = total * inverse[a]
        done = upto
    return mixed(out + (end - start).astype(np.uint64))


def shingles(words: Words, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``size`` words per row, sorted by row and hash.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    count = np.bincount(words.row, minlength=rows) if len(words.row) else np.zeros(rows, np.int64)
    begin = np.concatenate(([0], np.cumsum(count)))[:-1]
    made, at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(words.hash) >= size:
        run = np.zeros(len(words.hash) - size + 1, np.uint64)
        for k in range(size):
            run = mixed(run + words.hash[k:k + len(run)])
        whole = words.row[:len(run)] == words.row[size - 1:]
        made, at = run[whole], words.row[:len(run)][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        value = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            value[has] = mixed(value[has] + words.hash[begin[short[has]] + k])
        made, at = np.concatenate((made, value)), np.concatenate((at, short))
        order = np.argsort(at, kind="stable")
        made, at = made[order], at[order]
    edges = np.flatnonzero(np.diff(at, prepend=-1, append=rows))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        made[a:b].sort()
    new = np.ones(len(made), bool)
    new[1:] = (made[1:] != made[:-1]) | (at[1:] != at[:-1])
    return made[new], at[new]
