"""Vectorised text work on Arrow batches: words, lines, 64-bit hashes of spans and of word n-grams.

Every function works on the UTF-8 bytes of many documents at once, so no Python code runs per word. Batches are cut
into slices of bounded size first (``slices``); a single very long document is the largest unit held in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; the arrays derived from them take about 40 times as much.
SLICE_BYTES = 1 << 20

#: The bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Texts(NamedTuple):
    """UTF-8 bytes of several documents, one after the other; document i is data[starts[i]:starts[i + 1]]."""

    data: np.ndarray
    starts: np.ndarray


class Spans(NamedTuple):
    """Pieces of documents (words or lines): byte range, and the position of their document in the batch."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes, or one document if that is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def read_texts(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(held[starts[0]:starts[-1]], starts - starts[0])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def runs(inside: np.ndarray, starts: np.ndarray) -> Spans:
    """Maximal runs of bytes marked ``inside`` that don't cross the end of a document."""
    if not inside.size:
        return Spans(*[np.zeros(0, np.int64)] * 3)
    fresh = np.ones(inside.size + 1, bool)
    fresh[1:] = ~inside
    fresh[starts] = True
    opens = np.flatnonzero(inside & fresh[:-1])
    closed = np.ones(inside.size, bool)
    closed[:-1] = ~inside[1:]
    edges = starts[1:-1]
    closed[edges[edges > 0] - 1] = True
    ends = np.flatnonzero(inside & closed) + 1
    return Spans(opens, ends, np.searchsorted(starts, opens, "right") - 1)


def words(texts: Texts) -> Spans:
    """Words: maximal runs of bytes other than the separators."""
    return runs(~SPACE[texts.data], texts.starts)


def lines(texts: Texts) -> Spans:
    """Lines between line feeds that aren't empty."""
    return runs(texts.data != 10, texts.starts)


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """64-bit hashes of the spans' bytes: polynomial hashes from one running sum over all bytes."""
    n = data.size + 1
    if _powers[0].size < n:
        size = max(n, 2 * SLICE_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][:n - 1], out=sums[1:])
    return mix((sums[spans.end] - sums[spans.start]) * _powers[1][spans.start] + (spans.end - spans.start).astype(np.uint64))


def ngrams(hashes: np.ndarray, docs: np.ndarray, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words, and the position of each one's first word; none crosses documents."""
    count = hashes.size - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factor = np.uint64((_BASE + 2 * seed) % (1 << 64))
    total = hashes[:count].copy()
    for k in range(1, n):
        total *= factor
        total += hashes[k:k + count]
    first = np.flatnonzero(docs[:count] == docs[n - 1:])
    return mix(total[first]), first


def per_doc(values: np.ndarray, spans_doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Sum of integer or float ``values`` for each document."""
    return np.bincount(spans_doc, values, n_docs)


def count_per_doc(spans_doc: np.ndarray, n_docs: int) -> np.ndarray:
    return np.bincount(spans_doc, minlength=n_docs)


def distinct_in_doc(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashes, ascending, with the documents in order."""
    if not hashes.size:
        return hashes, docs
    order = np.lexsort((hashes, docs))
    h, d = hashes[order], docs[order]
    keep = np.ones(h.size, bool)
    keep[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    return h[keep], d[keep]
