"""Token counts of whole texts, without keeping any token id.

Counting for a budget or a length limit needs only lengths. Texts are cut where no token can reach across: before a
blank that follows another character. Parts of all texts of a batch are put together by size, so one very long text is
worked on in pieces; words seen before aren't encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tessera.llm.text import slices
from tessera.llm.tokens import encoder
from tessera.sources.tables import read_table

#: Characters of text encoded at once.
PART = 1 << 20
#: Words whose token counts a worker remembers.
WORDS_KEPT = 1_000_000

_SAFE = re.compile(r"(?<=[^ ]) ")
_WORD = re.compile(r" +[^ ]*")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each but the first from a blank that follows another character."""
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class PieceCounter:
    """Counts the tokens of a sentencepiece model."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        described = sentencepiece_model_pb2.ModelProto()
        described.ParseFromString(self.model.serialized_model_proto())
        rules = described.normalizer_spec
        # Words can be counted apart if texts stay as they are, and no token reaches over the start of a word.
        self.by_word = (rules.add_dummy_prefix and not rules.remove_extra_whitespaces and rules.escape_whitespaces
                        and not rules.precompiled_charsmap and not described.trainer_spec.treat_whitespace_as_suffix
                        and not any("▁" in p.piece.lstrip("▁") for p in described.pieces))
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if not self.by_word:
            return [len(self.model.encode(t)) for t in texts]
        counts, held, size = np.zeros(len(texts), np.int64), [], 0
        for k, text in enumerate(texts):
            # The model reads a text as if it began with a blank, and the sign for a blank as one.
            for part in parts(" " + text.replace("▁", " ")) if text else ():
                held.append((k, part))
                size += len(part)
                if size >= PART:
                    self._add(counts, held)
                    held, size = [], 0
        self._add(counts, held)
        return counts.tolist()

    def _add(self, counts: np.ndarray, held: list[tuple[int, str]]) -> None:
        words = [_WORD.findall(part) for _, part in held]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list({w for ws in words for w in ws if w not in self.known})
        # Without its first blank, which the model adds again; a blank alone is a token.
        self.known.update(zip(new, [len(ids) or 1 for ids in self.model.encode([w[1:] for w in new], num_threads=1)]))
        for (k, _), ws in zip(held, words):
            counts[k] += sum(map(self.known.__getitem__, ws))


class IdCounter:
    """Counts the tokens of a file of the tokenizers library."""

    def __init__(self, path: str):
        self.encoder = encoder(path)

    def count(self, texts: list[str]) -> list[int]:
        return [self.encoder.encode(t).size for t in texts]


@cache
def counter(path: str) -> PieceCounter | IdCounter:
    """The worker's counter for a tokenizer file, by its ending: .model or .json."""
    return PieceCounter(path) if path.endswith(".model") else IdCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs``; a null text counts as an empty one, with no token.

    ``tokenizer`` is a file that exists on every executor. No tokens are added at the beginning or end.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch["text"], "")
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                                   "n_tokens": pa.array(counter(tokenizer).count(texts.to_pylist()), pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it is beyond a context of 4096 tokens."""
    counts = count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
