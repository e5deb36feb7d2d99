"""Packing documents into training sequences of a fixed length with little padding.

Best-fit decreasing: documents longer than a sequence are first cut into full sequences; what is left of each goes,
longest first, into the open sequence with the least room that still holds it. A segment tree over the room left finds
that sequence. Pieces are dealt by hash to groups of bounded size that are packed independently, so each costs at most
a few part-filled sequences and no task sees all pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import slices
from tessera.llm.tokens import encoder
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

#: Pieces packed together; a group of this size wastes well under 1 % of its sequences.
PIECES_PER_GROUP = 50_000


class RoomTree:
    """Open sequences by the room left in them, with the tightest fit found in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if node < 2:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces no longer than ``capacity``, by best fit, longest first."""
    tree, sequence, offset, used = RoomTree(capacity), np.zeros(lengths.size, np.int64), np.zeros(lengths.size, np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        room, s = tree.take(n) or (capacity, used)
        used += s == used
        sequence[i], offset[i] = s, capacity - room
        if room > n:
            tree.add(room - n, s)
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode each text, append ``end_id`` and cut it into full sequences and a rest.

    A null or empty text is the end id alone. Returns doc_id, start, length, ids_crc32, doc_tokens and, if asked for,
    ids (little-endian, of 16 bits if the vocabulary allows it, else 32).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(tokenizer)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode_text.encode(text or ""), end_id).astype("<u4")
                for at in range(0, ids.size, capacity):
                    piece = ids[at:at + capacity]
                    rows.append((doc, at, piece.size, zlib.crc32(piece.tobytes()), ids.size)
                                + (piece.astype(encode_text.dtype).tobytes(),) * with_ids)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, folder: str, capacity: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens; one row per piece.

    Adds sequence_id and offset to the columns of ``cut_documents``; the pieces of a sequence lie one after the other
    from offset 0. Rows without an id and rows with the same id are packed like any other. Pieces are stored in
    ``folder``, a new folder that all executors reach, so that a lost executor doesn't encode texts again.
    """
    pieces = write_table(cut_documents(docs, tokenizer, end_id, capacity, with_ids), f"{folder}/pieces")
    full, rest = pieces.filter(F.col("length") == capacity), pieces.filter(F.col("length") < capacity)
    groups = rest.count() // PIECES_PER_GROUP + 1

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), capacity)
        # Odd ids for packed sequences, even ones for documents' full ones.
        number = (sequence * groups + table["group"][0].as_py()) * 2 + 1
        return table.drop(["group"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    # The row's place in the stored table spreads repeated rows over the groups too.
    dealt = rest.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return (dealt.groupBy("group").applyInArrow(place, schema)
            .unionByName(full.withColumns({"sequence_id": F.monotonically_increasing_id() * 2, "offset": F.lit(0).cast("long")})))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer, 1, work_path(spark, "packing"))
