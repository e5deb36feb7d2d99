"""Neighbours in a per-key sequence (``lag``/``lead``) that stay bounded under a hot key.

A plain ``lag().over(Window.partitionBy(key).orderBy(t))`` sends every row of a key to one task, so a key
holding a third of the input sorts a third of the input in one task. Here each key's sequence is cut into
buckets (for example days of its timestamp): the window runs per (key, bucket), and the first row of a
bucket takes its predecessor from a small per-bucket summary (the last row of each bucket, found with a
partial ``max``), looked up in the nearest earlier bucket of the same key. The summary has one row per
(key, bucket), so its own per-key window is bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               cols: Sequence[str], prefix: str, forward: bool) -> DataFrame:
    keys, order, cols = list(keys), list(order), list(cols)
    b = "__bucket"
    framed = df.withColumn(b, bucket)
    sort = [F.col(c).desc() for c in order] if forward else [F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    pick = F.lag
    out = framed
    for c in cols:
        out = out.withColumn(prefix + c, pick(F.col(c)).over(w))
    out = out.withColumn("__has", pick(F.lit(True)).over(w))
    # The edge row of each bucket: the last one going forward in time, the first one going backward.
    edge_struct = F.struct(*[F.col(c) for c in order], *[F.col(c).alias("__v_" + c) for c in cols])
    edge = F.min(edge_struct) if forward else F.max(edge_struct)
    summary = framed.groupBy(*keys, b).agg(edge.alias("__edge"))
    bw = Window.partitionBy(*keys).orderBy(F.col(b).desc() if forward else F.col(b).asc())
    summary = summary.select(*keys, b, F.lag("__edge").over(bw).alias("__nb"))
    out = out.join(summary, [*keys, b], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("__has").isNotNull(), F.col(prefix + c))
                             .otherwise(F.col("__nb")["__v_" + c]))
    exists = F.col("__has").isNotNull() | F.col("__nb").isNotNull()
    return out.withColumn(prefix + "exists", exists).drop(b, "__has", "__nb")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` in the key's previous row by ``order`` (ascending, total per key).

    ``prefix + 'exists'`` tells whether a previous row exists. ``bucket`` must not decrease along
    ``order`` within a key (a day or hour of the ordering timestamp).
    """
    return _neighbour(df, keys, order, bucket, cols, prefix, forward=False)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` in the key's next row by ``order``; see ``with_previous``."""
    return _neighbour(df, keys, order, bucket, cols, prefix, forward=True)


def with_session_start(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                       gap_seconds: int, name: str = "session_start") -> DataFrame:
    """Add ``name`` = the first timestamp of the inactivity session each row belongs to.

    ``order[0]`` is the timestamp; later entries break ties. A session of a key starts at its first row and
    at every row more than ``gap_seconds`` after the key's previous row (a gap of exactly ``gap_seconds``
    continues the session). The previous row comes from ``with_previous``; the running "latest start so far"
    is a window per (key, bucket) plus a carry from earlier buckets, found on the one-row-per-bucket summary,
    so no task ever sorts a whole hot key.
    """
    keys, order = list(keys), list(order)
    ts = order[0]
    b = "__sbucket"
    prev = with_previous(df.withColumn(b, bucket), keys, order, F.col(b), [ts], prefix="__sp_")
    is_new = (~F.col("__sp_exists")) | (
        F.unix_micros(F.col(ts)) - F.unix_micros(F.col("__sp_" + ts)) > F.lit(gap_seconds * 1_000_000))
    marked = prev.withColumn("__start", F.when(is_new, F.col(ts))).drop("__sp_" + ts, "__sp_exists")
    running = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("__run", F.max("__start").over(running))
    carry = (marked.groupBy(*keys, b).agg(F.max("__start").alias("__last"))
             .withColumn("__carry", F.max("__last").over(
                 Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)))
             .drop("__last"))
    return (marked.join(carry, [*keys, b], "left")
            .withColumn(name, F.coalesce("__run", "__carry"))
            .drop(b, "__start", "__run", "__carry"))


def with_trailing_window(df: DataFrame, keys: Sequence[str], ts: str, seconds: int,
                         aggs: dict[str, Column]) -> DataFrame:
    """Add per-row aggregates over the same key's rows with ``ts`` in ``[ts - seconds, ts]`` (inclusive).

    Rows are bucketed into periods of ``seconds``; a row's frame lies in its own period and the one before,
    so every row is also copied, as context only, into the next period. The range window then runs per
    (key, period): a task holds at most two periods of one key, however many rows the key has overall.
    """
    keys = list(keys)
    micros = F.unix_micros(F.col(ts))
    span = seconds * 1_000_000
    base = df.withColumn("__t", micros).withColumn("__p", F.floor(F.col("__t") / F.lit(span)))
    own = base.withColumn("__target", F.lit(True))
    context = base.withColumn("__p", F.col("__p") + 1).withColumn("__target", F.lit(False))
    w = Window.partitionBy(*keys, "__p").orderBy("__t").rangeBetween(-span, 0)
    out = own.unionByName(context)
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(w))
    return out.filter(F.col("__target")).drop("__t", "__p", "__target")


def with_last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, col: str,
                       name: str) -> DataFrame:
    """Add ``name`` = the last non-NULL ``col`` of the key up to and including each row, by ``order``.

    Forward fill that stays bounded under a hot key: ``last(ignorenulls)`` runs per (key, bucket) and rows
    without a value in their bucket so far take the last value of the nearest earlier bucket, found on a
    one-row-per-bucket summary.
    """
    keys, order = list(keys), list(order)
    b = "__fbucket"
    framed = df.withColumn(b, bucket)
    running = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    framed = framed.withColumn("__fill", F.last(F.col(col), ignorenulls=True).over(running))
    # One row per bucket, also for buckets without any value: these pass on what came before them.
    when = F.when(F.col(col).isNotNull(), F.struct(*order))
    carry = (framed.filter(F.col(b).isNotNull()).groupBy(*keys, b).agg(F.max_by(F.col(col), when).alias("__blast"))
             .select(*keys, b, F.last("__blast", ignorenulls=True).over(
                 Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)).alias("__carry")))
    return (framed.join(carry, [*keys, b], "left")
            .withColumn(name, F.coalesce("__fill", "__carry")).drop(b, "__fill", "__carry"))


def with_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, sums: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``sums``, the running sum of its value up to and including each row of the key, and as
    ``total_`` + name the sum over all rows of the key.

    Sums run per (key, bucket); what came in earlier buckets is added from a summary with one row per bucket.
    """
    keys, b = list(keys), "__rbucket"
    framed = df.withColumns({b: bucket, **{f"__v_{n}": v for n, v in sums.items()}})
    totals = framed.groupBy(*keys, b).agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums])
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, b, *[F.coalesce(F.sum(f"__t_{n}").over(earlier), F.lit(0)).alias(f"__e_{n}") for n in sums],
                           *[F.sum(f"__t_{n}").over(whole).alias(f"total_{n}") for n in sums])
    running = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = framed.withColumns({n: F.sum(f"__v_{n}").over(running) for n in sums})
    out = local.join(totals, [*keys, b]).withColumns({n: F.col(n) + F.col(f"__e_{n}") for n in sums})
    return out.drop(b, *[f"__{k}_{n}" for n in sums for k in "ve"])
