"""Vectorised scanning of Arrow text columns, shared by the operators of this package.

A word is a run of characters other than ASCII white space. Words are found and hashed
for many texts at once with array operations; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a run of texts: 64-bit hashes, byte bounds, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i holds words first[i] to first[i + 1] - 1

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    name = "inverse" if inverse else "base"
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(2 * SLICE_BYTES, n), pow(_BASE, -1, 2**64) if inverse else _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about SLICE_BYTES of text; one text is never cut."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in one array, and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words of texts given as bytes and bounds."""
    filled = ~_BLANK[data]
    opens, closes = filled.copy(), filled.copy()
    opens[1:] &= ~filled[:-1]
    closes[:-1] &= ~filled[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    opens[edges] = filled[edges]
    closes[edges[1:] - 1] = filled[edges[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def run_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of word hashes, from which ``run_hashes`` takes the hash of any run."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(len(hashes)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of the words from start to stop, wherever they stand."""
    return (sums[stop] - sums[start]) * powers(len(sums), inverse=True)[start]


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text each belongs to.

    A text with fewer words, but at least one, has one run: all of its words.
    """
    counts = np.diff(found.first)
    full = len(found.hashes) - size + 1
    owner = found.owner()
    if full > 0:
        total = found.hashes[:full].copy()
        for k in range(1, size):
            total = total * np.uint64(_BASE) + found.hashes[k : full + k]
        inside = owner[:full] == owner[size - 1 :]
        total, owners = total[inside], owner[:full][inside]
    else:
        total, owners = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        rest = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            rest[has] = rest[has] * np.uint64(_BASE) + found.hashes[found.first[short[has]] + k]
        total, owners = np.concatenate([total, rest]), np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        total, owners = total[order], owners[order]
    return mix(total), owners


def distinct(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and their owners."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds values[bounds[i]:bounds[i + 1]]."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _run(work: Callable, column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, column):
            out = work(part)
            if out.num_rows:
                yield out


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text") -> DataFrame:
    """Apply ``work`` to runs of rows of bounded text size, in Arrow batches."""
    return df.mapInArrow(partial(_run, work, column), schema)
