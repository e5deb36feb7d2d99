"""Near-duplicate documents: all pairs whose sets of word sequences are alike enough, as connected classes.

1. Each set is summarised by SetSketch registers: minima of hashed members, kept as powers of ``BASE``. Documents with
   the same set are one from here on.
2. Bands of registers bring like sets together. In each band, sets are linked to the first one there, unless the
   likelihood of all their registers puts their similarity far below the one asked for. Sets that aren't linked to the
   first one are compared with each other by their registers, so an unlike set in front doesn't part them. Linked sets
   form candidate classes; two sets that are alike fall into different ones less than once in 100,000 times, however
   large the class and however many unlike sets share a passage with them.
3. Within each class, full sets are compared exactly. Large classes are cut into blocks and compared block by block.
   Only links that join parts of a class leave a task, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.groups import with_first
from tessera.llm.text import Texts, slices
from tessera.operators.components import components
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

REGISTERS = 240
BAND = 6
BASE = 1.1
#: Estimated similarity below which two sets of a band aren't linked. Far below any threshold asked for.
LEAST_ESTIMATE = 0.4
#: Sets and set members of a block at most; a task compares two blocks.
BLOCK_SETS = 1000
BLOCK_MEMBERS = 1_000_000

_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of ``n`` words of each text, with A-Z in lower case; a shorter text is one sequence."""
    texts = tx.read_texts(column)
    low = Texts(tx.LOWER[texts.data], texts.starts)
    words = tx.words(low)
    hashes = tx.hash_spans(low.data, words)
    held, first = tx.ngrams(hashes, words.doc, n)
    parts, sizes = [(held, words.doc[first])], tx.count_per_doc(words.doc, len(column))
    for k in range(1, n):
        short = sizes[words.doc] == k
        held, first = tx.ngrams(hashes[short], words.doc[short], k, seed=k)
        parts.append((held, words.doc[short][first]))
    return tx.distinct_in_doc(*map(np.concatenate, zip(*parts)))


def registers(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    low, least = (members >> np.uint64(32)).astype(np.uint32), np.empty((REGISTERS, starts.size), np.uint32)
    for k in range(REGISTERS):
        np.minimum.reduceat((low ^ _FLIPS[k]) * _FACTORS[k], starts, out=least[k])
    return np.floor((32 * math.log(2) - np.log(least.T + 1.0)) / math.log(BASE)).astype(np.uint8)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each pair of sets, from how many registers are higher, lower and equal."""
    higher, lower = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    j = np.linspace(0, 1, 65)[None, :-1] * np.minimum(u / (1 - u), (1 - u) / u)

    def ahead(x: np.ndarray) -> np.ndarray:  # probability that a set's register is the higher one
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1)

    more, less = ahead(u - (1 - u) * j), ahead(1 - u - u * j)
    likely = higher * np.log(more) + lower * np.log(less) + (REGISTERS - higher - lower) * np.log(np.clip(1 - more - less, 1e-9, 1))
    return np.take_along_axis(j, likely.argmax(axis=1)[:, None], 1)[:, 0]


def link(members: np.ndarray, of: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component under exact similarity of at least ``percent``."""
    n = sizes.size
    _, column, uses = np.unique(members, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    common, row = np.zeros((n, n), np.float32), of[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for at in range(0, int(column[-1]) + 1 if column.size else 0, 2048):
        a, b = np.searchsorted(column, (at, at + 2048))
        held = np.zeros((n, min(2048, int(column[-1]) + 1 - at)), np.float32)
        held[row[a:b], column[a:b] - at] = 1
        common += held @ held.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(alike, True)
    return first_linked(alike)


def first_linked(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    n = len(alike)
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            new = alike[i] & (first < 0)
            while new.any():
                first[new] = i
                new = alike[new].any(axis=0) & (first < 0)
    return first


def sketch(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the set, and its registers (null for an empty set)."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members, of = shingles(batch["text"], n)
            sizes = tx.count_per_doc(of, batch.num_rows)
            full = np.flatnonzero(sizes)
            starts = np.searchsorted(of, full)
            sums, rows = np.zeros((2, batch.num_rows), np.uint64), [None] * batch.num_rows
            if full.size:
                sums[0, full] = np.add.reduceat(members, starts)
                sums[1, full] = np.add.reduceat(tx.mix(~members), starts)
                for d, r in zip(full.tolist(), registers(members, starts)):
                    rows[d] = r.tobytes()
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_a": sums[0].view(np.int64),
                                   "set_b": sums[1].view(np.int64), "registers": pa.array(rows, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        summarise, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = REGISTERS // BAND
    for batch in batches:
        if batch.num_rows:
            values = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint8).reshape(-1, count, BAND)
            keys = np.zeros(values.shape[:2], np.uint64)
            for k in range(BAND):
                keys = keys << np.uint64(8) | values[:, :, k].astype(np.uint64)
            keys = tx.mix(keys + (np.arange(count, dtype=np.uint64) << np.uint64(8 * BAND)))
            yield pa.record_batch({"band": keys.ravel().view(np.int64), "doc_id": np.repeat(batch["doc_id"].to_numpy(), count)})


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            a, b = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            near = estimate(a, b, part["size_a"].to_numpy().astype(float), part["size_b"].to_numpy().astype(float))
            yield pa.record_batch({"a": part["a"], "b": part["b"], "near": near})


def candidate_links(sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """Links (a, b) that join all sets of a similarity of at least ``percent`` / 100, and some less alike."""
    near = write_table(with_first(sets.select("doc_id", "registers").mapInArrow(_bands, "band long, doc_id long"), "band", "doc_id"), f"{folder}/bands")
    pairs = near.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("registers").alias(f"registers_{side}")), side)
    judged = write_table(pairs.mapInArrow(_estimates, "a long, b long, near double"), f"{folder}/pairs")

    # Sets not linked to the first one of a band, and those there that may be like them: their similarities to the first
    # one differ by 1 - share at most, and by 0.1 for the error of the estimates.
    share = percent / 100
    unsure = judged.filter(F.col("near") < LEAST_ESTIMATE + 1 - share + 0.1).select(F.col("a").alias("first"), F.col("b").alias("doc_id"), "near")
    rest = near.join(unsure, ["first", "doc_id"])
    blocks = (rest.groupBy("band").agg(F.count("*").alias("n"), F.min("near").alias("least")).filter((F.col("n") > 1) & (F.col("least") < LEAST_ESTIMATE))
              .select("band", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Small bands are put together, as each group of a task takes time to start.
    group = F.when(F.col("blocks") == 1, F.col("band").bitwiseAND(4095)).otherwise(F.col("band"))
    placed = (rest.join(blocks, "band").select("band", "doc_id", group.alias("group"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("band", "doc_id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    # Registers that sets of the least similarity have in common, less six standard deviations.
    least = REGISTERS * share - 6 * math.sqrt(REGISTERS * share * (1 - share))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        bands, ids = table["band"].to_numpy(), table["doc_id"].to_numpy()
        columns = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS).T
        first = np.arange(ids.size)
        edges = [0, *(np.flatnonzero(bands[1:] != bands[:-1]) + 1).tolist(), ids.size]
        for i, j in zip(edges[:-1], edges[1:]):
            part = np.ascontiguousarray(columns[:, i:j])
            first[i:j] = i + first_linked(np.stack([(part == part[:, k:k + 1]).sum(axis=0, dtype=np.uint8) for k in range(j - i)]) >= least)
        linked = first != np.arange(ids.size)
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    found = placed.join(sets.select("doc_id", "registers"), "doc_id").groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")
    return judged.filter(F.col("near") >= LEAST_ESTIMATE).select("a", "b").unionByName(found)


def duplicate_classes(docs: DataFrame, folder: str, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row.

    Documents are linked if their sets of ``n``-word sequences have a Jaccard similarity of at least ``percent`` / 100;
    component_id is the smallest id that links lead to, and only the document with that id is kept. Texts without words
    are linked with nothing. Rows without an id are kept, without a component. Steps are stored in ``folder``, a new
    folder that all executors reach.
    """
    sketches = write_table(sketch(docs, n), f"{folder}/sketches")
    sets = write_table(sketches.filter("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers")), f"{folder}/sets")

    candidates = components(candidate_links(sets, folder, percent), f"{folder}/candidates")

    # Candidate classes with their first sets, and the number of blocks that each is cut into.
    classes = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    members = classes.join(sets.select(F.col("doc_id").alias("node"), "size"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_MEMBERS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (members.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids)
        found, of = shingles(table["text"].combine_chunks().take(pa.array(order)), n)
        first = link(found, of, tx.count_per_doc(of, ids.size).astype(np.float32), percent)
        ids = ids[order]
        linked = first != np.arange(ids.size)
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    one_each = placed.join(texts, "doc_id").groupBy("component", "low", "high")
    final = components(one_each.applyInArrow(compare, "a long, b long"), f"{folder}/links")

    same = sets.select("set_a", "set_b", F.col("doc_id").alias("node")).join(final, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("class"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    return (sketches.join(same, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_duplicates(docs: DataFrame, folder: str, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows that ``duplicate_classes`` keeps, with all their columns."""
    dropped = duplicate_classes(docs, folder, n, percent).filter("not kept").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document, by two-word sequences."""
    return duplicate_classes(read_table(spark, root, "documents"), work_path(spark, "near_dedup"), n=2)
