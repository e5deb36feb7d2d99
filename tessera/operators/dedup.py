"""One row per key.

``latest_per_key`` is written as a grouped ``max`` over a struct whose leading fields are the ordering
columns. Unlike ``row_number()`` over a window, this is a partial (map-side) aggregation: every map task
reduces its copies of a key to one row before the shuffle, so a key repeated across a third of the input
still sends only one row per task to its reducer, and nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   order_names: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` values (compared left to right).

    Remaining ties are broken by the other columns, so the result is deterministic. ``order`` may hold
    expressions; give ``order_names`` for them (they are dropped from the result).
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = list(order_names) if order_names else [f"__o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     order_names: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` values (ties broken by the other columns)."""
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = list(order_names) if order_names else [f"__o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])
