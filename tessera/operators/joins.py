"""Equi-joins with a chosen physical strategy, and bucketed tables that join without a shuffle.

Catalyst and AQE pick a join strategy from table statistics, which is right most of the time. These helpers
are for the cases where the caller knows better:

- ``merge`` (sort-merge): both sides shuffle and sort on the key; spills gracefully, the safe choice for
  large-to-large joins.
- ``shuffle_hash``: both sides shuffle, the smaller side of each partition is hashed in memory; skips the sort
  when partitions of the build side fit in memory.
- ``broadcast``: the small side is copied to every executor and the big side does not move. Only taken after a
  bounded count proves the small side holds at most ``max_broadcast_rows`` rows; otherwise sort-merge is used.
- bucketed: both sides are written once, hashed on the key into the same number of sorted buckets; every later
  join of the two reads matching buckets together with no exchange. Worth it when the same pair is joined
  repeatedly. A key holding a large share of rows lands in one bucket, so hot keys should be split off first
  (see ``join_hot_keys``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tessera.session import work_path

JOIN_STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash")
# Largest side, in rows, that ``broadcast`` copies to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; the count stops reading after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_with_strategy(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
                       strategy: str = "auto",
                       max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``left`` to ``right`` with the physical strategy named by ``strategy`` (see ``JOIN_STRATEGIES``).

    The hint goes on ``right``, the side that is built (hashed or broadcast); the rows equal the plain join's.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {JOIN_STRATEGIES}")
    if strategy == "auto":
        return left.join(right, on, how)
    if strategy == "broadcast":
        strategy = "broadcast" if fits_broadcast(right, max_broadcast_rows) else "merge"
    return left.join(right.hint(strategy), on, how)


def write_bucketed(df: DataFrame, key: str | Sequence[str], buckets: int, name: str | None = None) -> DataFrame:
    """Write ``df`` hashed into ``buckets`` sorted buckets on ``key`` below the shared work folder.

    The result is read back as a session catalog table whose scan reports the bucketing, so joins and
    aggregations on ``key`` with another table of the same bucket count need no exchange.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    table = name or f"tessera_bucketed_{uuid.uuid4().hex}"
    (df.write.bucketBy(buckets, *keys).sortBy(*keys)
       .option("path", work_path(spark, f"bucketed/{table}"))
       .mode("errorifexists").format("parquet").saveAsTable(table))
    return spark.table(table)


def join_bucketed(left: DataFrame, right: DataFrame, key: str | Sequence[str], buckets: int,
                  how: str = "inner") -> DataFrame:
    """Write both sides bucketed on ``key`` with the same bucket count, then join them without a shuffle.

    The join is a sort-merge over matching buckets: both sides are large by assumption (a small side would be
    broadcast instead), and the buckets are already hashed and sorted on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return write_bucketed(left, keys, buckets).join(write_bucketed(right, keys, buckets).hint("merge"), keys, how)

