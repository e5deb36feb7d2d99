"""Language identification: multinomial naive Bayes over hashed character trigrams.

Counting runs on the executors; the driver gets one number per language and bucket. Texts are scored in batches by
looking their trigrams up in the matrix of log-probabilities.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import slices
from tessera.sources.tables import read_table

BUCKETS = 1 << 16


class Model(NamedTuple):
    """``logs[i]``: log-probabilities of the buckets in languages[i]; ``priors``: log share of its documents."""

    languages: list[str]
    logs: np.ndarray
    priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of trigrams around each letter, lower-cased, with other characters as blanks; and their document."""
    low = [(t or "").lower() for t in texts]
    ends = np.cumsum([len(t) + 1 for t in low])
    codes = np.frombuffer((" " + " ".join(low) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + codes[at + 1] * np.uint32(0xC2B2AE3D)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16), np.searchsorted(ends, at - 1, "right")


def train(docs: DataFrame) -> Model:
    """Learn from the columns text and lang; rows without either are left out. Memory: 8 bytes x languages x BUCKETS."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))  # the last: documents
        for batch in slices(batches):
            names, number = np.unique(batch["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            buckets, of = trigrams(batch["text"].to_pylist())
            for k, name in enumerate(names):
                seen[name][:BUCKETS] += np.bincount(buckets[number[of] == k], minlength=BUCKETS)
                seen[name][BUCKETS] += np.count_nonzero(number == k)
        for name, counts in seen.items():
            held = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([name] * held.size, pa.string()), "bucket": held, "n": counts[held]})

    labelled = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    sums = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(languages, sums["lang"].to_numpy(str)) if languages else [], sums["bucket"].astype(int)] = sums["n"]
    smooth = counts[:, :BUCKETS] + 0.5
    return Model(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32),
                 np.log(counts[:, BUCKETS] / max(counts[:, BUCKETS].sum(), 1)))


def classify(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """Most probable language and its probability; ``und`` and 0 for texts without letters or without a model."""
    buckets, of = trigrams(texts)
    found = np.bincount(of, minlength=len(texts)) > 0
    if not model.languages:
        return ["und"] * len(texts), np.zeros(len(texts))
    total = np.stack([p + np.bincount(of, logs[buckets], len(texts)) for p, logs in zip(model.priors, model.logs)])
    best = total.argmax(axis=0)
    share = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
    return [model.languages[k] if f else "und" for k, f in zip(best, found)], np.where(found, share, 0)


def identify(docs: DataFrame, model: Model, also: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, the columns ``also`` (booleans), lang_pred and score of every row, from its text alone."""
    also = also or {}
    names = list(also)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, score = classify(batch["text"].to_pylist(), model)
            yield pa.record_batch({"doc_id": batch["doc_id"], **{c: batch[c] for c in names},
                                   "lang_pred": pa.array(found, pa.string()), "score": score})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[c.alias(n) for n, c in also.items()],
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(label, f"doc_id long, {''.join(f'{c} boolean, ' for c in names)}lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the four fifths of documents that aren't held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return identify(docs, train(docs.filter(~held_out)), {"held_out": held_out})
