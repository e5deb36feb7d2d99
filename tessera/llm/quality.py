"""Quality rules for documents: measured base rules, then a likelihood ratio of trusted text against the raw corpus.

Two multinomials over hashed four-byte sequences are counted, one over all documents and one over trusted ones. A
document's score is the mean log ratio of the two over its sequences. Clean prose scores about 0; text made of signs,
markup or shouting, which trusted documents lack, scores far below. The mean keeps long and short texts comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.text import Texts, slices
from tessera.sources.tables import read_table

#: Hashed sequences are counted in this many buckets.
BUCKETS = 1 << 16
#: Trusted documents that the target multinomial is fitted on, at most; the raw multinomial covers all documents.
TRUSTED_DOCUMENTS = 20_000
#: Mean log ratio below which a document is rejected: its text is a quarter less likely per sequence among trusted ones.
LEAST_SCORE = -0.3

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Measures(NamedTuple):
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    def failed(self) -> np.ndarray:
        """Base rules: fewer than 50 words, or over half of them in three-word windows that repeat."""
        return (self.n_words < 50) | (100 * self.n_repeat_words > 50 * self.n_words)


def _summed(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[starts])


def _repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a hash occurs more than once in its document."""
    keys = hashes + tx.mix(docs + 1)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not twice.size:
        return np.zeros(keys.size, bool)
    return twice[np.minimum(np.searchsorted(twice, keys), twice.size - 1)] == keys


def measure(texts: Texts) -> Measures:
    n, words = texts.starts.size - 1, tx.words(texts)
    inside = ~tx.SPACE[texts.data]
    lines, seen = tx.lines(texts), np.append(0, np.cumsum(inside))
    worded = seen[lines.end] > seen[lines.start]
    lines = tx.Spans(*[x[worded] for x in lines])
    _, of = tx.distinct_in_doc(tx.hash_spans(texts.data, lines), lines.doc)
    windows, first = tx.ngrams(tx.hash_spans(texts.data, words), words.doc, 3)
    twice, covered = first[_repeated(windows, words.doc[first])], np.zeros(words.doc.size, bool)
    for k in range(3):
        covered[twice + k] = True
    return Measures(
        tx.count_per_doc(words.doc, n), _summed(inside & ((texts.data & 0xC0) != 0x80), texts.starts),
        _summed(_SYMBOL[texts.data], texts.starts), tx.count_per_doc(lines.doc, n) - tx.count_per_doc(of, n),
        tx.count_per_doc(words.doc[covered], n))


def _sequences(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all four-byte sequences, and the range of each document's own."""
    n = max(texts.data.size - 3, 0)
    packed = np.zeros(n, np.uint32)
    for k in range(4):
        packed |= texts.data[k:k + n].astype(np.uint32) << np.uint32(8 * k)
    packed = (packed * np.uint32(0x9E3779B1) ^ packed >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    starts = np.minimum(texts.starts[:-1], n)
    return packed >> np.uint32(16), starts, np.maximum(np.minimum(texts.starts[1:] - 3, n), starts)


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw text for every bucket.

    Trusted are documents labelled quality 1 and not toxic: all of them, or a fixed pseudo-random choice of
    ``TRUSTED_DOCUMENTS``. Without any, all ratios are 0 and the score rejects nothing.
    """
    chosen = (labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS))
    trusted = np.array(sorted(r[0] for r in chosen.collect()), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            buckets, starts, ends = _sequences(tx.read_texts(batch["text"]))
            known = np.isin(batch["doc_id"].fill_null(-1).to_numpy(), trusted)
            for take, total in ((np.ones(known.size, bool), raw), (known, target)):
                change = np.zeros(buckets.size + 1, np.int8)
                np.add.at(change, starts[take], 1)
                np.add.at(change, ends[take], -1)
                total += np.bincount(buckets[np.cumsum(change[:-1], dtype=np.int8) > 0], minlength=BUCKETS)
        held = np.flatnonzero(raw)
        yield pa.record_batch({"bucket": held, "raw": raw[held], "target": target[held]})

    sums = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("target")))
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in sums.collect():  # a row for each bucket at most
        raw[bucket] += r
        target[bucket] += t
    raw /= raw.sum()
    target += raw * BUCKETS  # smoothed towards the raw corpus
    return np.log(target / target.sum() / raw)


def scores(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of each text; 0 for texts of under four bytes."""
    buckets, starts, ends = _sequences(texts)
    sums = np.append(0, np.cumsum(ratios[buckets]))
    return (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)


def assess(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Measures, score and verdict of every row, by doc_id. A null text counts as empty and fails the base rules."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = tx.read_texts(batch["text"])
            m, s = measure(texts), scores(texts, ratios)
            yield pa.record_batch({"doc_id": batch["doc_id"], **m._asdict(), "base_failed": m.failed(),
                                   "kept": ~m.failed() & (s >= LEAST_SCORE), "score": s})

    fields = ", ".join(f"{c} long" for c in Measures._fields)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, f"doc_id long, {fields}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The rows that ``assess`` keeps, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = tx.read_texts(batch["text"])
            yield batch.filter(pa.array(~measure(texts).failed() & (scores(texts, ratios) >= LEAST_SCORE)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, root, "documents")
    return assess(docs, fit(docs, read_table(spark, root, "labels")))
