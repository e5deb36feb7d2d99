"""Phrases: word sequences that occur far more often than their parts would by chance.

1. Each task cuts its texts into shards of bounded size and finds all phrases that are frequent there, at a support
   lowered in proportion to the shard's share of the text. A phrase that is frequent overall is so in at least one
   shard. Shards report only hashes, with how far each count exceeds the most that a shard can hide.
2. The union, less phrases that these numbers rule out, becomes a filter of fixed size. Every task counts all phrases
   that pass it, and the sums are exact.
3. Phrases are scored by joins with the counts of their parts.

The support is a number of occurrences. Where a corpus has more shards than that, no shard can hide anything: the
first step then sums the counts of all phrases. Raise the support with the size of the corpus to avoid that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.text import Texts, slices
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

#: Words of a shard, which take about 15 bytes each, and the bytes of text that they usually are.
SHARD_WORDS = 4_000_000
SHARD_BYTES = 25_000_000
#: Words counted at once when the candidates are known.
COUNT_WORDS = 250_000
#: Bits of the candidate filter: 16 MB, however many candidates there are.
FILTER_BITS = 27
#: First bits of a phrase's key, which name the range that its counts are added up in.
RANGE_BITS = 9
#: Groups that a language's phrases are ranked in first.
PARTS = 64

_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _STOPS.copy()
_BETWEEN[[0x20, 0x09]] = True
_STOP = re.compile(rb"[.,;:!?\n-\r]")
_BLANKS = re.compile(rb"[ \t]+")


#: Makes the hash of a phrase from those of its words, and the second of the filter's two bits from the first.
_STEP, _SECOND = 0x9E3779B97F4A7C15, 0x2C1B3C6D


class Shard(NamedTuple):
    """Words one after the other: hash (by language), and whether a piece of text begins with them.

    ``first`` has the position of each text's first word, ``langs`` its language. The byte ranges of the words in ``data``
    are only there where phrases are to be read; elsewhere hashes have 32 bits.
    """

    hashes: np.ndarray
    fresh: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    langs: list[str]
    n_bytes: int


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Texts]]:
    """Languages and texts in portions of about a megabyte; a longer text is cut after a stop."""
    for batch in slices(batches):
        texts, langs = tx.read_texts(batch["text"]), batch["lang"].to_pylist()
        if texts.data.size <= 2 * tx.SLICE_BYTES:
            yield langs, texts
            continue
        at, held = 0, texts.data.tobytes()  # a single text
        while at < len(held):
            stop = _STOP.search(held, at + tx.SLICE_BYTES)
            to = stop.end() if stop else len(held)
            yield langs[-1:], Texts(texts.data[at:to], np.array([0, to - at]))
            at = to


def shards(batches: Iterator[pa.RecordBatch], size: int, readable: bool = False) -> Iterator[Shard]:
    """All words of the texts, lower-cased, in shards of about ``size`` words."""
    held: list[Shard] = []
    words = n_bytes = 0
    for langs, texts in _texts(batches):
        data = tx.LOWER[texts.data]
        spans = tx.runs(~_BETWEEN[data], texts.starts)
        stops = np.cumsum(_STOPS[data])[spans.start] if spans.start.size else spans.start
        fresh = np.ones(spans.start.size, bool)
        fresh[1:] = (stops[1:] != stops[:-1]) | (spans.doc[1:] != spans.doc[:-1])
        hashes = tx.mix(tx.hash_spans(data, spans) ^ np.array([hash_text(x) for x in langs], np.uint64)[spans.doc])
        first = np.searchsorted(spans.doc, np.arange(len(langs))) + words
        text = (spans.start + n_bytes, spans.end + n_bytes, data) if readable else [data[:0]] * 3
        held.append(Shard(hashes if readable else hashes.astype(np.uint32), fresh, first, *text, langs, data.size))
        words, n_bytes = words + spans.start.size, n_bytes + data.size
        if words >= size:
            yield _join(held)
            words = n_bytes = 0
    if held:
        yield _join(held)


def _join(held: list[Shard]) -> Shard:
    *arrays, langs, sizes = zip(*held)
    held.clear()
    return Shard(*map(np.concatenate, arrays), [x for part in langs for x in part], sum(sizes))


def hash_text(value: str) -> int:
    data = np.frombuffer(value.encode(), np.uint8)
    return int(tx.hash_spans(data, tx.Spans(*[np.array([n]) for n in (0, data.size, 0)]))[0])


def sequences(shard: Shard, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words: the hashes of all phrases, and a mask of the words that they start at.

    Send back which of them to go on with (booleans). A longer phrase is left out unless both its parts that are one word
    shorter were. The lower 32 bits of a hash depend only on those of the words.
    """
    size, number = shard.hashes.size, shard.hashes.dtype.type
    total, held = shard.hashes.copy(), np.ones(size, bool)
    for n in range(1, min(longest, size) + 1):
        if n > 1:
            last = size - n + 1
            held[:last] &= held[1:last + 1] & ~shard.fresh[1:last + 1]
            held[last:] = False
            total[:last] *= number(_STEP & np.iinfo(number).max)
            total[:last] += shard.hashes[n - 1:]
        held[held] = yield n, total[held], held


def keys_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """32-bit keys of phrases of ``n`` words, all bits of which depend on all lower 32 bits of the hashes."""
    x = hashes.astype(np.uint32)
    x += np.uint32(n)
    for shift, factor in ((15, 0x2C1B3C6D), (12, 0x297A2D39), (15, 1)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    return x


def frequent_here(shard: Shard, least: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of all phrases with at least ``least`` occurrences in the shard.

    Phrases with the same key count as one, so none is missed, and what is found too much is counted later.
    """
    steps, go_on = sequences(shard, longest), None
    while True:
        try:
            n, hashes, _ = steps.send(go_on)
        except StopIteration:
            return
        keys = keys_of(hashes, n)
        marks = np.zeros(1 << 24, bool)  # some rare phrases pass as well, which costs time only
        for part in range(8):
            some = keys[keys >> np.uint32(29) == part]
            some.sort()
            edges = np.flatnonzero(np.append(True, some[1:] != some[:-1])) if some.size else np.zeros(0, int)
            counts = np.diff(np.append(edges, some.size))
            found = some[edges[counts >= least]]
            marks[found >> np.uint32(8)] = True
            yield found, counts[counts >= least]
        go_on = marks[keys >> np.uint32(8)]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with the bytes of each place side by side: small where the numbers are."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, size).T.copy().view(np.uint32).ravel()


def _reports(keys: np.ndarray, above: np.ndarray) -> pa.RecordBatch:
    """A row for each range with keys: the gaps between its sorted keys, and by how much each count exceeds what can be hidden."""
    ranges, first = np.unique(keys >> np.uint32(32 - RANGE_BITS), return_index=True)
    gaps = np.diff(keys, prepend=np.uint32(0))
    gaps[first] = keys[first]
    bounds = list(zip(first.tolist(), [*first[1:].tolist(), keys.size]))
    return pa.record_batch({"range": ranges.astype(np.int32), "hidden": np.zeros(ranges.size, np.int64), "size": pa.array([b - a for a, b in bounds], pa.int32()),
                            "gaps": pa.array([_packed(gaps[a:b]) for a, b in bounds], pa.binary()),
                            "above": pa.array([_packed(above[a:b].astype(np.uint32)) for a, b in bounds], pa.binary())})


def _bits(keys: np.ndarray) -> list[np.ndarray]:
    """The two bits of each key in the filter, in which every range of keys has a part of its own."""
    width = FILTER_BITS - RANGE_BITS
    part = keys >> np.uint32(32 - RANGE_BITS) << np.uint32(width)
    return [part | x << np.uint32(RANGE_BITS) >> np.uint32(32 - width) for x in (keys, keys * np.uint32(_SECOND))]


def _candidates(docs: DataFrame, support: int, longest: int, n_bytes: int, shard_words: int) -> Broadcast:
    """A filter that all phrases with ``support`` occurrences pass, and some others.

    Shards send sorted keys and counts by range, packed to two or three bytes a phrase. However many shards there are,
    a range is added up in an array of fixed size and leaves only its part of the filter.
    """
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            hidden = max(-(-support * shard.n_bytes // n_bytes) - 1, 0)  # the most that a phrase not reported can have here
            if hidden:
                zeros, none = np.zeros(1 << RANGE_BITS, np.int32), pa.array([b""] * (1 << RANGE_BITS), pa.binary())
                yield pa.record_batch({"range": np.arange(zeros.size, dtype=np.int32), "hidden": zeros + np.int64(hidden), "size": zeros, "gaps": none, "above": none})
            for keys, counts in frequent_here(shard, hidden + 1, longest):
                if keys.size:
                    yield _reports(keys, counts - hidden)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, hidden, number = np.zeros(1 << 32 - RANGE_BITS, np.uint32), 0, 0
        for batch in batches:
            for number, more, size, gaps, above in zip(*(batch[c].to_pylist() for c in ("range", "hidden", "size", "gaps", "above"))):
                hidden += more
                if size:
                    at = np.cumsum(_unpacked(gaps, size), dtype=np.uint32) & np.uint32(sums.size - 1)
                    sums[at] = np.minimum(sums[at] + _unpacked(above, size).astype(np.int64), support)
        keys = np.flatnonzero((sums > 0) & (sums >= support - hidden)).astype(np.uint32) | np.uint32(number << 32 - RANGE_BITS)
        marks = np.zeros(1 << FILTER_BITS - RANGE_BITS, bool)
        for bits in _bits(keys):
            marks[bits & np.uint32(marks.size - 1)] = True
        yield pa.record_batch({"range": pa.array([number], pa.int32()), "marks": [np.packbits(marks).tobytes()]})

    made = np.zeros((1 << RANGE_BITS, 1 << FILTER_BITS - RANGE_BITS - 3), np.uint8)
    reports = docs.mapInArrow(mine, "range int, hidden long, size int, gaps binary, above binary")
    for number, marks in reports.groupBy("range").applyInArrow(add_up, "range int, marks binary").collect():  # one row a range, 16 MB together
        made[number] = np.frombuffer(marks, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(made.ravel())


def _passing(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    passing = np.ones(keys.size, bool)
    for bit in _bits(keys):
        passing &= marks[bit >> np.uint32(3)] >> (7 - (bit & np.uint32(7))).astype(np.uint8) & 1 == 1
    return passing


def _count(shard: Shard, marks: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Language, phrase and occurrences of all phrases that pass the filter; the phrase "" stands for all words."""
    names, of = np.unique(np.array(shard.langs, object).astype(str), return_inverse=True)
    sizes = np.bincount(of, np.diff(np.append(shard.first, shard.hashes.size)), names.size).astype(np.int64)
    yield pa.record_batch({"lang": pa.array(names.tolist(), pa.string()), "phrase": [""] * names.size, "n": sizes})
    held = shard.data.tobytes()
    steps, go_on = sequences(shard, longest), None
    while True:
        try:
            n, hashes, starts = steps.send(go_on)
        except StopIteration:
            return
        go_on = _passing(marks, keys_of(hashes, n))
        at = np.flatnonzero(starts)[go_on]
        _, first, counts = np.unique(hashes[go_on], return_index=True, return_counts=True)
        for k in range(0, first.size, 1 << 17):
            some = at[first[k:k + (1 << 17)]]
            phrases = [_BLANKS.sub(b" ", held[a:b]) for a, b in zip(shard.start[some].tolist(), shard.end[some + n - 1].tolist())]
            lang = of[np.searchsorted(shard.first, some, "right") - 1]
            yield pa.record_batch({"lang": pa.array(names.tolist(), pa.string()).take(pa.array(lang)), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                                   "n": counts[k:k + (1 << 17)]})


def frequent_phrases(docs: DataFrame, folder: str, support: int = 100, longest: int = 5, shard_words: int = SHARD_WORDS) -> DataFrame:
    """lang, phrase, n_words and n (occurrences) of every phrase of up to ``longest`` words that occurs ``support`` times.

    Words are separated by blanks and tabs, A-Z is lower-cased, and phrases don't reach over a stop (.,;:!?) or a line's
    end. Overlapping occurrences count. A null language is ``und``, a null text has no words. A row with the phrase ""
    holds the number of all words of a language. The longest stretch of text without a stop is the largest unit held
    in memory. The result is stored in ``folder``, a new folder that all executors reach.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).filter("text is not null")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    # Many small partitions would make many small shards, which rule out little.
    docs = docs.coalesce(max(-(-n_bytes // SHARD_BYTES), min(docs.sparkSession.sparkContext.defaultParallelism, support // 4), 1))
    marks = _candidates(docs, support, longest, n_bytes, shard_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, COUNT_WORDS, readable=True):
            yield from _count(shard, marks.value, longest)

    counts = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return write_table(counts.filter((F.col("n") >= support) | (F.col("phrase") == "")).select("lang", "phrase", n_words.alias("n_words"), "n"), f"{folder}/frequent")


def collocations(docs: DataFrame, folder: str, support: int = 100, longest: int = 5, within_percent: int = 100, shard_words: int = SHARD_WORDS) -> DataFrame:
    """lang, phrase, a, l, r, n and score of all phrases of two or more words that stand for themselves.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts do at the cut where they explain it best,
    ``n`` the number of words of the language. The score is 1000 * a * n / (l * r), rounded down. A phrase is left out
    if at least ``within_percent`` of its occurrences lie in one longer phrase. Otherwise as ``frequent_phrases``.
    """
    counts = frequent_phrases(docs, folder, support, longest, shard_words)
    phrases = counts.filter("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right")))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.filter("n_words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    cuts = cuts.join(counts.filter("n_words = 0").select("lang", "n"), "lang")
    a, n, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r"))
    scored = cuts.select("lang", "phrase", "a", "n", "k", "l", "r", (F.lit(1000).cast("decimal(4,0)") * a * n).alias("over"), (left * right).alias("under"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    # A longer phrase with as many occurrences has parts one word shorter with as many, so these are enough to look at.
    longer = (phrases.filter(F.size("words") > 2).select("lang", "a", F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    return (best.join(longer, ["lang", "phrase"], "left").filter(F.col("within").isNull() | (100 * F.col("within") < within_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best_of_language(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` phrases of each language by score, with their rank; a language's phrases are first ranked in groups."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).filter(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= k)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    found = collocations(read_table(spark, root, "documents"), work_path(spark, "phrases"))
    return best_of_language(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
