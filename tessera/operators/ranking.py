"""Top-k, ranks, buckets and pages that stay distributed.

``rank() <= k`` filters are planned by Spark with a partial ``WindowGroupLimit`` before the shuffle, so
each task forwards at most k rows (plus ties) per group and a hot group never reaches one task whole.
Global pages sort with ``orderBy().limit()`` (a per-partition top-n, then a merge) and number only the
rows of the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rnk", dense: bool = False) -> DataFrame:
    """Rows ranked within ``by`` by ``order``; keeps ranks up to ``k``, ties kept."""
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """Global top k by ``order_col`` descending, keeping every row tied with the k-th.

    The k-th value comes from a sorted ``limit`` (a bounded top-n); rows at or above it are then kept
    by a plain filter, so no global window is needed.
    """
    kth = df.orderBy(F.col(order_col).desc()).limit(k).select(F.min(order_col)).scalar()
    return df.filter(F.col(order_col) >= kth)


def sort_page(df: DataFrame, order: Sequence[Column], offset: int, limit: int,
              position: str = "position") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of the sorted relation with their 1-based position."""
    head = df.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    return (head.withColumn(position, F.row_number().over(w))
            .filter(F.col(position) > offset))


def ntile_buckets(df: DataFrame, order: Sequence[Column], n: int, name: str = "bucket") -> DataFrame:
    """``n`` near-equal buckets over the whole relation, larger buckets first (like ``ntile``).

    The global row number is computed as a per-partition number plus the row count of the partitions
    before it, after a range partitioning on the order, so no single task sorts everything.
    """
    numbered = global_row_number(df, order, "__rn")
    total = df.select(F.count(F.lit(1))).first()[0]
    q, r = divmod(total, n) if total else (0, 0)
    # Rows 1..r*(q+1) fill the first r buckets of size q+1, the rest buckets of size q.
    big = F.lit(r * (q + 1))
    rn = F.col("__rn")
    bucket = F.when(rn <= big, F.floor((rn - 1) / F.lit(q + 1)) + 1).otherwise(
        F.floor((rn - 1 - big) / F.lit(max(q, 1))) + 1 + F.lit(r))
    return numbered.withColumn(name, bucket.cast("int")).drop("__rn")


def _range_partitions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows range-partitioned on the order, stored once with their partition number ``__pid``.

    Range bounds come from a sample, so planning the partitioning twice can deal rows differently. Numbers and
    partition sizes must come from the same stored copy, or rows are lost and numbers repeat.
    """
    return cut_lineage(df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """1-based row number over a total order, computed without a single-partition window.

    Rows are range-partitioned on the order and sorted within partitions; each partition's offset is
    the sum of the counts of the partitions before it (a tiny table, one row per partition).
    """
    parts = _range_partitions(df, order)
    local = parts.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    sizes = parts.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    return (local.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__local") + F.col("__off")).cast("long"))
            .drop("__pid", "__local", "__off"))


def global_running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, Column | str]) -> DataFrame:
    """Running sums (inclusive) of several values over one total order, in a single distributed pass.

    Same plan as ``global_row_number``: range partitions, running sums inside each, and each partition's
    offsets from the per-partition totals (one row per partition).
    """
    names = list(sums)
    vals = {n: (F.col(v) if isinstance(v, str) else v) for n, v in sums.items()}
    parts = _range_partitions(df.withColumns({f"__v_{n}": vals[n] for n in names}), order)
    w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parts.withColumns(
        {f"__l_{n}": F.sum(f"__v_{n}").over(w) for n in names})
    sizes = parts.groupBy("__pid").agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in names])
    before = Window.orderBy("__pid")
    offsets = sizes.select("__pid", *[(F.sum(f"__t_{n}").over(before) - F.col(f"__t_{n}")).alias(f"__o_{n}")
                                      for n in names])
    out = local.join(F.broadcast(offsets), "__pid")
    out = out.withColumns({n: (F.col(f"__l_{n}") + F.col(f"__o_{n}")).cast("long") for n in names})
    return out.drop("__pid", *[f"__{k}_{n}" for n in names for k in ("v", "l", "o")])


def global_cumulative_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Running sum of ``value`` over a total order, inclusive, without a single-partition window."""
    return global_running_sums(df, order, {name: value})


def global_ranks(df: DataFrame, by: str, descending: bool = True, rank_col: str = "rank",
                 dense_col: str = "dense_rank") -> DataFrame:
    """``rank`` and ``dense_rank`` of every row by column ``by`` over the whole relation.

    Ranks are computed on the distinct values of ``by`` with their multiplicities: the dense rank is a
    value's position, the rank one plus the rows holding better values. Both come from distributed
    running counts, then join back on the value.
    """
    order = [F.col(by).desc()] if descending else [F.col(by).asc()]
    values = df.groupBy(by).agg(F.count(F.lit(1)).alias("__m"))
    values = global_running_sums(values, order, {"__dense": F.lit(1), "__upto": "__m"})
    values = values.select(by, (F.col("__upto") - F.col("__m") + 1).cast("int").alias(rank_col),
                           F.col("__dense").cast("int").alias(dense_col))
    return df.join(values, by, "left")
