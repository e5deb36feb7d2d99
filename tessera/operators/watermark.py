"""Watermark semantics evaluated exactly on a batch, row by row in ingest order.

A streaming source advances its watermark to the greatest event time seen so far, minus a delay; rows behind
it are late. These operators give that result for a whole table at once: the running maximum is a
distributed cumulative maximum over ingest times, and the per-key dedup state is a small fold per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_watermark_before(df: DataFrame, event_ts: str = "event_timestamp", ingest_ts: str = "_ingested_at",
                          name: str = "__wm") -> DataFrame:
    """Add ``name`` = greatest ``event_ts`` among rows ingested strictly before each row (NULL for the first).

    A running maximum over the global ingest order, computed without a global window. Rows are first reduced to the greatest
    event time of each ingest time, so that a large load that arrives at once becomes few rows. A cumulative maximum
    over minutes (one row per minute of the ingest span) then adds to that over the ingest times within each minute.
    Rows without an ingest time have none before them.
    """
    t = F.unix_micros(F.col(ingest_ts))
    times = df.groupBy(t.alias("__it")).agg(F.max(event_ts).alias("__tmax")).filter("__it IS NOT NULL")
    times = times.withColumn("__im", F.floor(F.col("__it") / F.lit(60_000_000)))
    carry = times.groupBy("__im").agg(F.max("__tmax").alias("__mmax")).select("__im", F.max("__mmax").over(
        Window.orderBy("__im").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    within = F.max("__tmax").over(Window.partitionBy("__im").orderBy("__it").rowsBetween(Window.unboundedPreceding, -1))
    before = times.withColumn("__within", within).join(carry, "__im").select("__it", F.greatest("__within", "__carry").alias(name))
    return df.withColumn("__it", t).join(before, "__it", "left").drop("__it")


def drop_late(df: DataFrame, delay_seconds: int, event_ts: str = "event_timestamp", ingest_ts: str = "_ingested_at",
              marks: DataFrame | None = None) -> DataFrame:
    """Rows that aren't more than the delay behind the greatest event time ingested before them, which ``__wm`` holds.

    ``marks`` (both time columns) stands for rows that were ingested earlier and are no longer at hand.
    """
    rows = df.withColumn("__new", F.lit(True))
    if marks is not None:
        rows = rows.unionByName(marks, allowMissingColumns=True)
    marked = with_watermark_before(rows, event_ts, ingest_ts, "__wm").filter("__new").drop("__new")
    return marked.filter(F.col("__wm").isNull() | (F.col(event_ts) >= F.col("__wm") - F.make_dt_interval(secs=F.lit(delay_seconds))))


def keep_first(on_time: DataFrame, keys: list[str], delay_seconds: int, event_ts: str = "event_timestamp",
               ingest_ts: str = "_ingested_at", seen: DataFrame | None = None) -> DataFrame:
    """The first arrival of each key among the rows of ``drop_late``, and again once the kept copy is behind the delay.

    ``seen`` (the keys and ``last``) holds event times of copies that were kept before these rows. The per-key pass folds the
    key's on-time copies in ingest order inside the JVM; copies of one key are few, so each fold is small.
    """
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    rest = [c for c in on_time.columns if c not in (*keys, ingest_ts, "__wm")]
    copy = F.struct(F.col(ingest_ts).alias("__ing"), *[F.col(c) for c in rest], F.col("__wm"),
                    F.col(event_ts).alias("__e"))
    copies = on_time.groupBy(*keys).agg(F.array_sort(F.collect_list(copy)).alias("__copies"))
    copies = copies.withColumn("last", F.lit(None).cast("timestamp")) if seen is None else copies.join(seen, keys, "left")
    kept_type = T.ArrayType(copies.schema["__copies"].dataType.elementType)
    start = F.struct(F.col("last"), F.array().cast(kept_type).alias("kept"))

    def step(acc, x):
        expired = acc["last"].isNull() | (acc["last"] < x["__wm"] - delay)
        return F.when(expired, F.struct(x["__e"].alias("last"), F.concat(acc["kept"], F.array(x)).alias("kept"))
                      ).otherwise(acc)

    kept = copies.select(*keys, F.explode(F.aggregate("__copies", start, step)["kept"]).alias("__c"))
    return kept.select(*keys, *[F.col("__c")[c].alias(c) for c in rest], F.col("__c.__ing").alias(ingest_ts))


def watermark_dedup(df: DataFrame, key: str | list[str], delay_seconds: int, event_ts: str = "event_timestamp",
                    ingest_ts: str = "_ingested_at") -> DataFrame:
    """Drop late rows and repeated keys the way a watermarked streaming dedup does, row by row."""
    keys = [key] if isinstance(key, str) else list(key)
    return keep_first(drop_late(df, delay_seconds, event_ts, ingest_ts), keys, delay_seconds, event_ts, ingest_ts)
