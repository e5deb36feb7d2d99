"""Finding benchmark items that leaked into training documents, also when copied with edits.

Words are compared in lower case without punctuation. All sequences of ``SEED_WORDS`` words of an item are looked up in
all documents, so a copy is found if any such sequence of it is unchanged. Around each hit, a Smith-Waterman alignment
scores how much of the item the passage holds. Common sequences start no vain alignments: where the text has too few of
the item's words in any order, no alignment can score enough.

Items are sent to the executors in blocks of bounded size; each block is compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.text import Texts, slices
from tessera.sources.tables import read_table

SEED_WORDS = 5
#: Text of the items in one block.
BLOCK_BYTES = 16 << 20
#: An item leaked if the alignment's matches, less one for each word changed, added or left out, make up this share of
#: its words, or this many words of a long item.
LEAST_SHARE = 0.5
LEAST_WORDS = 25

# ASCII letters in lower case, digits and all bytes of other characters; everything else separates words.
_PLAIN = np.where([chr(b).isalnum() or b > 127 for b in range(256)], tx.LOWER, np.uint8(32)).astype(np.uint8)


class Items(NamedTuple):
    """Benchmark items: ids, the hashes of their words, where each item starts, and seeds in ascending order."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = tx.read_texts(column)
    plain = Texts(_PLAIN[texts.data], texts.starts)
    words = tx.words(plain)
    return tx.hash_spans(plain.data, words), words.doc


def read_items(ids: list[int], texts: list[str | None]) -> Items:
    hashes, of = _hashed_words(pa.array(texts, pa.string()))
    seeds, at = tx.ngrams(hashes, of, SEED_WORDS)
    order = np.argsort(seeds, kind="stable")
    return Items(np.array(ids, np.int64), hashes, np.searchsorted(of, np.arange(len(ids) + 1)), seeds[order], at[order])


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """Best local alignment: 1 for a word that matches, -1 for one changed, added or left out."""
    steps, row, best = np.arange(passage.size + 1), np.zeros(passage.size + 1, np.int64), 0
    for word in item:
        now = np.maximum(row - 1, 0)
        now[1:] = np.maximum(now[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(now + steps) - steps  # words added in the passage
        best = max(best, int(row.max()))
    return best


def _hits(batch: pa.RecordBatch, items: Items, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the documents, their document, and each hit: first word in the documents, number of the seed."""
    hashes, of = _hashed_words(batch["text"])
    grams, at = tx.ngrams(hashes, of, SEED_WORDS)
    maybe = np.flatnonzero(sieve[grams >> np.uint64(44)])
    first, last = (np.searchsorted(items.seeds, grams[maybe], side) for side in ("left", "right"))
    n = last - first
    seed = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return hashes, of, np.repeat(at[maybe], n), seed


def _sieve(items: Items) -> np.ndarray:
    table = np.zeros(1 << 20, bool)
    table[items.seeds >> np.uint64(44)] = True
    return table


def least_score(sizes: np.ndarray) -> np.ndarray:
    """Matches less edits from which items of these sizes count as leaked."""
    return np.minimum(LEAST_SHARE * sizes, LEAST_WORDS)


def within_reach(asked: np.ndarray, items: Items, words: np.ndarray) -> np.ndarray:
    """Whether ``words`` hold so many words of each item asked for, in any order, that an alignment could score enough."""
    sizes = np.diff(items.starts)[asked]
    own = np.repeat(np.arange(asked.size), sizes)
    at = np.arange(own.size) + (items.starts[asked] - (np.cumsum(sizes) - sizes))[own]
    return np.bincount(own, np.isin(items.words[at], words), asked.size) >= least_score(sizes)


def find_leaks(batch: pa.RecordBatch, items: Items, sieve: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Row, item, matched words less edits, and their share of the item, for each item that a text holds."""
    hashes, of, at, seed = _hits(batch, items, sieve)
    item = np.searchsorted(items.starts, items.seed_at[seed], "right") - 1
    lengths = np.diff(items.starts)
    doc_starts = np.searchsorted(of, np.arange(batch.num_rows + 1))
    useful = np.zeros(at.size, bool)
    order = np.argsort(of[at], kind="stable")
    for hits in np.split(order, np.flatnonzero(np.diff(of[at[order]])) + 1) if at.size else []:
        d = of[at[hits[0]]]
        asked, which = np.unique(item[hits], return_inverse=True)
        useful[hits] = within_reach(asked, items, hashes[doc_starts[d]:doc_starts[d + 1]])[which]
    at, seed, item = at[useful], seed[useful], item[useful]
    size = lengths[item]
    begin = at - (items.seed_at[seed] - items.starts[item]) - size // 4 - 1  # where the item would begin, with some room
    low, high = np.maximum(begin, doc_starts[of[at]]), np.minimum(begin + size + size // 2 + 2, doc_starts[of[at] + 1])
    order = np.lexsort((low, item, of[at]))
    best: dict[tuple[int, int], int] = {}
    passage = None  # document, item, first and last word of the passage that the hits so far point to
    for d, t, a, b in [*zip(*(x[order].tolist() for x in (of[at], item, low, high))), (-1, -1, 0, 0)]:
        # Hits of one copy point to about the same place; a text with many copies is aligned part by part.
        if passage and passage[:2] == (d, t) and a <= passage[2] + lengths[t] // 2:
            passage = (d, t, passage[2], max(b, passage[3]))
            continue
        if passage and best.get(passage[:2], 0) < lengths[passage[1]]:
            copied, words = passage[1], hashes[passage[2]:passage[3]]
            if within_reach(np.array([copied]), items, words)[0]:
                score = align(items.words[items.starts[copied]:items.starts[copied + 1]], words)
                best[passage[:2]] = max(best.get(passage[:2], 0), score)
        passage = (d, t, a, b)
    return [(d, t, n, n / int(lengths[t])) for (d, t), n in best.items() if n >= least_score(lengths[t])]


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items with an id and a text, in blocks of about BLOCK_BYTES."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().orderBy("item_id", "text")
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield read_items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield read_items(ids, texts)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, n_words (matches less edits) and share of the item, for each item that a document holds.

    Null texts hold nothing; items of fewer than SEED_WORDS words can't be told from chance and aren't searched.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, n_words long, share double"

    def search(items: Items) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sieve = _sieve(items)
            for batch in slices(batches):
                found = find_leaks(batch, items, sieve)
                of = pa.array([x[0] for x in found], pa.int64())
                yield pa.record_batch({"doc_id": batch["doc_id"].take(of), "item_id": pa.array([int(items.ids[x[1]]) for x in found], pa.int64()),
                                       "n_words": pa.array([x[2] for x in found], pa.int64()), "share": pa.array([x[3] for x in found], pa.float64())})
        return rows.mapInArrow(find, schema)

    found = [search(items) for items in item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text holds no item, with all their columns."""
    def search(docs: DataFrame, items: Items) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sieve = _sieve(items)
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[x[0] for x in find_leaks(batch, items, sieve)]] = False
                yield batch.filter(pa.array(clean))
        return docs.mapInArrow(keep, docs.schema)

    return reduce(search, item_blocks(benchmark), docs)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
