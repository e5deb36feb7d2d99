"""Removing passages that an earlier document already has.

A passage repeats if ``window`` consecutive words of it occur in a document with a smaller id. Comparing all windows of
a corpus would move several times its size, so documents are joined on seeds first: of the short word sequences in
each window, the one with the smallest hash is its seed, and equal windows have equal seeds. Only windows whose seed
occurs in another document are compared. Overlapping repeated windows make up maximal repeats, which are cut out whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.groups import with_first
from tessera.llm.text import Spans, Texts, slices
from tessera.sources.tables import read_table

WINDOW = 13
SEED_WORDS = 5


def seeded_windows(texts: Texts, words: Spans, window: int, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and seed of every window of words within a document."""
    hashes = tx.hash_spans(texts.data, words)
    windows, first = tx.ngrams(hashes, words.doc, window)
    seeds, _ = tx.ngrams(hashes, np.zeros_like(words.doc), seed_words)
    span, held = window - seed_words + 1, 1
    while held < span:  # the smallest of 1, 2, 4 ... neighbours
        step = min(held, span - held)
        seeds = np.minimum(seeds[:seeds.size - step], seeds[step:])
        held += step
    return windows, first, seeds[first]


def keep_words(texts: Texts, words: Spans, kept: np.ndarray, n: int) -> pa.Array:
    """Each document's kept words, joined by one blank."""
    start, end, doc = (x[kept] for x in words)
    joined = np.append(False, doc[1:] == doc[:-1])[:doc.size].astype(np.int64)  # a blank before all but a document's first
    sizes = end - start + joined
    ends = np.cumsum(sizes)
    at = np.arange(int(ends[-1]) if ends.size else 0) + np.repeat(start - joined - (ends - sizes), sizes)
    data = texts.data[at]
    data[(ends - sizes)[joined > 0]] = 32
    offsets = np.append(0, np.cumsum(np.bincount(doc, sizes, n))).astype(np.int32)
    return pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data))


def _members(values: np.ndarray, docs: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its document."""
    own = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    held = np.sort(lists.flatten().to_numpy().view(np.uint64) + tx.mix(own + 1))
    if not held.size:
        return np.zeros(values.size, bool)
    asked = values + tx.mix(docs + 1)
    return held[np.minimum(np.searchsorted(held, asked), held.size - 1)] == asked


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the remaining words, joined by blanks) of every row.

    Words are runs of characters other than ASCII white space. Windows are judged on the input, not on what is left. A
    null text has no words. Rows without an id keep all words; rows that repeat an id count as one document.
    """
    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = tx.read_texts(batch["text"])
            words = tx.words(texts)
            _, first, seeds = seeded_windows(texts, words, window, seed_words)
            seeds, of = tx.distinct_in_doc(seeds, words.doc[first])
            yield pa.record_batch({"seed": seeds.view(np.int64), "doc_id": batch["doc_id"].take(pa.array(of))})

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = tx.read_texts(batch["text"])
            words = tx.words(texts)
            windows, first, seeds = seeded_windows(texts, words, window, seed_words)
            of = words.doc[first]
            shared = _members(seeds, of, batch["seeds"])
            windows, of = tx.distinct_in_doc(windows[shared], of[shared])
            yield pa.record_batch({"window": windows.view(np.int64), "doc_id": batch["doc_id"].take(pa.array(of))})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n = tx.read_texts(batch["text"]), batch.num_rows
            words = tx.words(texts)
            windows, first = tx.ngrams(tx.hash_spans(texts.data, words), words.doc, window)
            begins = first[_members(windows, words.doc[first], batch["repeats"])]
            change = np.zeros(words.doc.size + 1, np.int64)
            change[begins] += 1
            change[begins + window] -= 1
            removed = np.cumsum(change[:-1]) > 0
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": tx.count_per_doc(words.doc, n),
                                   "n_removed": tx.count_per_doc(words.doc[removed], n), "kept": keep_words(texts, words, ~removed, n)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seeds = rows.filter("doc_id is not null").mapInArrow(find_seeds, "seed long, doc_id long")
    # A seed's later documents, and the first of them, which each of these rows names.
    later = with_first(seeds, "seed", "doc_id")
    shared = later.select("doc_id", "seed").union(later.select("first", "seed")).groupBy("doc_id").agg(F.collect_set("seed").alias("seeds"))
    # Both joins need the texts dealt by doc_id; Spark deals them once.
    windows = rows.join(shared, "doc_id", "left").mapInArrow(find_windows, "window long, doc_id long")
    repeats = with_first(windows, "window", "doc_id").groupBy("doc_id").agg(F.collect_set("window").alias("repeats"))
    return rows.join(repeats, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has: word counts and a digest of what is left."""
    return remove_repeats(read_table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
