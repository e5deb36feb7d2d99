"""Token-id files with constant-time access by document key.

``write_store`` encodes documents in key order into shard files that hold nothing but ids, and builds an index over
the keys. The index is a minimal perfect hash: each key gets a slot of its own without the keys being stored; the slot
holds a fingerprint of the key, the shard and the place of the ids in it. Keys are dealt by hash to index files of
bounded size, so building and reading it needs no task that sees all keys.

A task writes files under names of its own and reports them in the rows it returns. Files of failed or repeated
attempts are never referred to.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import mix, slices
from tessera.llm.tokens import encoder
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

#: Keys in one index file at most, about 20 bytes each.
KEYS_PER_INDEX = 1 << 20

ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")])


class TokenStore(NamedTuple):
    """``shards``: shard, file, dtype, start (ids in the shards before it). ``index``: bucket, index_file."""

    shards: DataFrame
    index: DataFrame
    buckets: int


# ---- the perfect hash ------------------------------------------------------------------------------------------

def build_slots(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A slot from 0 to n - 1 for each of n different 64-bit keys, and the bit tables that give it.

    On every level, keys that are alone at their position keep it; the others go on to the next level.
    """
    levels, slots, rest, used = [], np.zeros(keys.size, np.int64), np.arange(keys.size), 0
    while rest.size:
        at = _position(keys[rest], len(levels), size := rest.size * 3 // 2 + 8)
        taken = np.bincount(at, minlength=size)
        alone = taken[at] == 1
        levels.append(bits := taken == 1)
        slots[rest[alone]] = used + np.cumsum(bits)[at[alone]] - 1
        used += int(bits.sum())
        rest = rest[~alone]
    return levels, slots


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The keys' slots; -1, or the slot of another key, for a key that wasn't there when the slots were built."""
    slots, rest, used = np.full(keys.size, -1, np.int64), np.arange(keys.size), 0
    for level, bits in enumerate(levels):
        at = _position(keys[rest], level, bits.size)
        hit = bits[at]
        slots[rest[hit]] = used + np.cumsum(bits)[at[hit]] - 1
        used += int(bits.sum())
        rest = rest[~hit]
    return slots


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


# ---- files -----------------------------------------------------------------------------------------------------

def _create(folder: str, name: str) -> tuple[str, pa.NativeFile]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}")


def _open(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def _write_index(folder: str, entries: pa.Table) -> pa.Table:
    keys = entries["key"].to_numpy().astype(np.int64).view(np.uint64)
    levels, slots = build_slots(keys)
    table = np.zeros(keys.size, ENTRY)
    table["fingerprint"][slots] = _fingerprint(keys)
    for name in ("shard", "offset", "length"):
        table[name][slots] = entries[name].to_numpy()
    name, out = _create(folder, "index")
    with out:
        out.write(np.array([keys.size, len(levels), *[x.size for x in levels]], "<i8").tobytes())
        for bits in levels:
            out.write(np.packbits(bits).tobytes())
        out.write(table.tobytes())
    return pa.table({"bucket": entries["bucket"][:1], "index_file": [name]})


def read_index(uri: str) -> tuple[list[np.ndarray], np.ndarray]:
    """The bit tables and the entries of an index file."""
    with _open(uri) as f:
        n, depth = np.frombuffer(f.read(16), "<i8")
        sizes = np.frombuffer(f.read(8 * int(depth)), "<i8")
        levels = [np.unpackbits(np.frombuffer(f.read((int(m) + 7) // 8), np.uint8), count=int(m)).astype(bool) for m in sizes]
        return levels, np.frombuffer(f.read(int(n) * ENTRY.itemsize), ENTRY)


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id") -> TokenStore:
    """Encode the texts in ascending order of ``key`` (a long), each followed by ``end_id``, and index them.

    A null or empty text gives the end id alone. Rows without a key are encoded first but can't be looked up; of rows
    with the same key the index finds one. No rows give an empty store.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, shard = encoder(tokenizer), TaskContext.get().partitionId()
        file, out, at = None, None, 0
        for batch in slices(batches):
            if out is None:
                file, out = _create(f"{folder}/shards", f"shard-{shard:06d}")
            lengths = []
            for text in batch["text"].to_pylist():
                ids = encode_text.encode(text or "")
                out.write(ids.tobytes() + np.array([end_id], ids.dtype).tobytes())
                lengths.append(ids.size + 1)
            n = np.array(lengths, np.int64)
            yield pa.record_batch({
                "key": batch["key"], "shard": np.full(n.size, shard, np.int64), "file": [file] * n.size,
                "width": np.full(n.size, encode_text.dtype.itemsize, np.int64), "offset": at + np.cumsum(n) - n, "length": n})
            at += int(n.sum())
        if out is not None:
            out.close()

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    rows = ordered.mapInArrow(encode, "key long, shard long, file string, width long, offset long, length long")
    entries = write_table(rows, f"{folder}/entries")

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard file
    shards = (entries.groupBy("shard", "file", "width").agg(F.sum("length").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    buckets = entries.count() // KEYS_PER_INDEX + 1
    keyed = (entries.filter("key is not null").groupBy("key").agg(F.min(F.struct("shard", "offset", "length")).alias("e"))
             .select("key", "e.*", _bucket(F.col("key"), buckets)))
    index = (keyed.groupBy("bucket").applyInArrow(lambda t: _write_index(f"{folder}/index", t), "bucket long, index_file string"))
    return TokenStore(write_table(shards, f"{folder}/shard_list"), write_table(index, f"{folder}/index_list"), buckets)


def _bucket(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")


def look_up(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each key in the store: key, start (ids of all documents before it), file, width, offset, length.

    Unknown keys and nulls give no row (an unknown key passes as a known one once in four billion times).
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, levels, table = None, [], np.zeros(0, ENTRY)
        for batch in batches:
            files = batch["index_file"].to_numpy(zero_copy_only=False)
            asked = batch["key"].to_numpy().view(np.uint64)
            edges = np.flatnonzero(np.append(True, files[1:] != files[:-1])) if files.size else []
            for a, b in zip(edges, [*edges[1:], files.size]):
                if files[a] != name:
                    name = files[a]
                    levels, table = read_index(name)
                slots = find_slots(levels, asked[a:b])
                found = slots >= 0
                found[found] = table["fingerprint"][slots[found]] == _fingerprint(asked[a:b][found])
                e = table[slots[found]]
                yield pa.record_batch({"key": asked[a:b][found].view(np.int64), "shard": e["shard"].astype(np.int64),
                                       "offset": e["offset"].astype(np.int64), "length": e["length"].astype(np.int64)})

    asked = keys.select(F.col(key).cast("long").alias("key")).filter("key is not null")
    dealt = (asked.withColumn("bucket", _bucket(F.col("key"), store.buckets)).join(store.index, "bucket")
             .repartition("bucket", F.pmod("key", F.lit(64))).sortWithinPartitions("index_file"))
    found = dealt.select("key", "index_file").mapInArrow(find, "key long, shard long, offset long, length long")
    return (found.join(store.shards, "shard")
            .select(F.col("key").alias(key), (F.col("start") + F.col("offset")).alias("start"), "file", "width", "offset", "length"))


def read_ids(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The stored ids of each known key: key, start, ids (little-endian unsigned 32-bit, with the end id)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for row in slices_of_rows(batch):
                held = []
                for uri, width, at, n in zip(*[row[c].to_pylist() for c in ("file", "width", "offset", "length")]):
                    if uri != name:
                        if file:
                            file.close()
                        name, file = uri, _open(uri)
                    file.seek(at * width)
                    held.append(np.frombuffer(file.read(n * width), f"<u{width}").astype("<u4").tobytes())
                yield pa.record_batch({"key": row["key"], "start": row["start"], "ids": pa.array(held, pa.binary())})
        if file:
            file.close()

    def slices_of_rows(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
        return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))

    spans = look_up(store, keys, key).withColumnRenamed(key, "key")
    by_place = spans.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return by_place.mapInArrow(read, "key long, start long, ids binary").withColumnRenamed("key", key)


def stored_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store and read each one back through the index: place, length and checksum."""
    docs = read_table(spark, root, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = write_store(docs, work_path(spark, "token_store"), tokenizer, end_id=0)
    return read_ids(store, docs.select("doc_id")).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
