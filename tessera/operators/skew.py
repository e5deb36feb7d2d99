"""Skew-aware aggregation and joins for keys that hold a large share of rows.

- ``key_skew`` finds keys above a share of all rows; the share bound caps how many keys it can return
  (at most ``100 / min_pct``), so that list is safe to bring to the driver.
- ``aggregate_salted`` spreads each key over ``n`` salt values before the first aggregation; useful for
  aggregates whose partial form does not shrink a hot key (distinct counts, collections).
- ``join_hot_keys`` broadcasts only the dimension rows of the hot keys (their number is bounded by the
  share rule) and shuffle-joins every other key, so no reducer receives a third of the fact table.
- ``join_salted`` salts the big side and replicates the small side ``n`` times.
NULL keys are routed explicitly: they never match, and they are never lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_skew(df: DataFrame, key: Column | str, min_pct: float = 5.0, name: str = "key") -> DataFrame:
    """Keys whose row count is above ``min_pct`` percent of all rows: ``name, row_count, pct``."""
    k = F.col(key) if isinstance(key, str) else key
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.filter(F.col("row_count") * 100 > total * F.lit(min_pct))
            .select(name, "row_count", F.round(F.col("row_count") * 100.0 / total, 2).alias("pct")))


def hot_keys(df: DataFrame, key: str, min_pct: float = 5.0) -> list:
    """Non-NULL keys above ``min_pct`` percent of rows; at most ``100 / min_pct`` values."""
    rows = key_skew(df.filter(F.col(key).isNotNull()), key, min_pct, name=key).select(key).collect()
    return [r[0] for r in rows]


def salt_column(n: int, *cols: str) -> Column:
    """Deterministic salt in ``[0, n)`` from row values, kept in its own column (never spliced into keys)."""
    return F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")


def aggregate_salted(df: DataFrame, keys: Sequence[str], measures: dict[str, tuple[str, str]],
                     n: int = 16, salt_by: Sequence[str] | None = None) -> DataFrame:
    """Two-stage sum/count/min/max: by (keys, salt), then by keys. Equals the one-stage aggregate.

    ``measures`` maps an output name to ``(function, column)`` with function in sum, count, min, max.
    """
    keys = list(keys)
    salt_cols = list(salt_by) if salt_by else [c for c in df.columns if c not in keys]
    salted = df.withColumn("__salt", salt_column(n, *salt_cols))
    first = []
    for out, (fn, col) in measures.items():
        src = F.lit(1) if col == "*" else F.col(col)
        first.append((F.count(src) if fn == "count" else getattr(F, fn)(src)).alias(out))
    stage1 = salted.groupBy(*keys, "__salt").agg(*first)
    second = []
    for out, (fn, _) in measures.items():
        combine = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[fn]
        second.append(combine(out).alias(out))
    return stage1.groupBy(*keys).agg(*second)


def join_hot_keys(big: DataFrame, dim: DataFrame, key: str, how: str = "left",
                  min_pct: float = 5.0, hot: Sequence | None = None) -> DataFrame:
    """Equi-join ``big`` to a dimension that is unique on ``key``, isolating hot keys.

    Hot keys join a broadcast slice of the dimension holding only their rows (bounded by the number of
    hot keys because the dimension is unique on ``key``); the rest take the ordinary shuffle join. Rows with a
    NULL key match nothing and stay where they are. The result equals ``big.join(dim, key, how)`` for ``how`` in
    inner and left.
    """
    hot = list(hot) if hot is not None else hot_keys(big, key, min_pct)
    is_hot = F.col(key).isin(hot)
    joined = big.filter(F.col(key).isNotNull() & ~is_hot).join(dim.filter(~is_hot), key, how)
    if hot:
        joined = joined.unionByName(big.filter(is_hot).join(F.broadcast(dim.filter(is_hot)), key, how))
    if how == "inner":
        return joined
    unmatched = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema if f.name != key]
    return joined.unionByName(big.filter(F.col(key).isNull()).select("*", *unmatched))


def join_salted(big: DataFrame, small: DataFrame, key: str, n: int = 10, how: str = "inner") -> DataFrame:
    """Salt the big side over ``n`` values and replicate the small side ``n`` times, then join on both."""
    salted = big.withColumn("__salt", salt_column(n, *big.columns))
    replicated = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted.join(replicated, [key, "__salt"], how).drop("__salt")


def aggregate_null_split(df: DataFrame, key: str, measures: Sequence[Column], unknown: str = "UNKNOWN",
                         name: str = "key") -> DataFrame:
    """Aggregate non-NULL keys as their text and NULL keys apart, reported under ``unknown``."""
    known = (df.filter(F.col(key).isNotNull())
             .groupBy(F.col(key).cast("string").alias(name)).agg(*measures))
    nulls = df.filter(F.col(key).isNull()).groupBy(F.lit(unknown).alias(name)).agg(*measures)
    return known.unionByName(nulls)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition: ``partition_id, rows``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
