"""Grouped work on streams of sorted rows.

Rows dealt by key and sorted pass through a task batch by batch. However many rows a key has, only the state of the
current key is held, so a key with a large share of all rows costs time in proportion but no memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def with_first(df: DataFrame, key: str, value: str) -> DataFrame:
    """Every row whose key also has a smaller ``value`` (a long): its columns and ``first``, the smallest one."""
    columns = df.columns

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, values = batch[key].to_numpy(), batch[value].to_numpy()
            start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            firsts = values[start]
            if last_key is not None and keys[0] == last_key:
                firsts[0] = last_first
            first = np.repeat(firsts, np.diff(np.append(start, keys.size)))
            last_key, last_first = keys[-1], first[-1]
            later = values > first
            yield pa.record_batch([*[batch[c].filter(pa.array(later)) for c in columns], pa.array(first[later])], [*columns, "first"])

    schema = ", ".join(f"`{n}` {t}" for n, t in df.dtypes) + ", first long"
    return df.repartition(key).sortWithinPartitions(key, value).mapInArrow(attach, schema)
