"""Streams that drop late rows and forget old state: silver rides, unique readings and the minute rollup.

Files must arrive in ingest order. Between micro-batches only three things are carried on: the greatest event times so far,
keys that a repeat could still have, and windows that can still grow. Each micro-batch writes them, and its results, to parts
named by its number. A repeated micro-batch replaces its parts, so a stream that stopped goes on with the same folder, and
results don't depend on how the files fall into micro-batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.watermark import drop_late, keep_first
from tessera.plans import rides, sensors
from tessera.session import work_path
from tessera.sources.tables import read_if_present, write_table
from tessera.streaming.jobs import for_each_batch, stream_table


def _part(folder: str, table: str, batch: int) -> str:
    return f"{folder}/{table}/batch={batch}"


def _carried(spark: SparkSession, folder: str, table: str, batch: int) -> DataFrame | None:
    """What the micro-batch before ``batch`` carried on."""
    return spark.read.parquet(_part(folder, table, batch - 1)) if batch else None


def _marks(rows: DataFrame, earlier: DataFrame | None, event_ts: str, ingest_ts: str) -> DataFrame:
    """Two rows that stand for all so far: the greatest event time at the last ingest time, and the greatest before it.

    Rows of the last ingest time may still follow in the next micro-batch, and they aren't late by each other.
    """
    times = rows.select(ingest_ts, event_ts)
    times = times if earlier is None else times.unionByName(earlier)
    last = times.agg(F.max(F.unix_micros(ingest_ts))).first()[0] or 0
    at = F.when(F.unix_micros(ingest_ts) < last, F.timestamp_micros(F.lit(last - 1))).otherwise(F.col(ingest_ts))
    return times.groupBy(at.alias(ingest_ts)).agg(F.max(event_ts).alias(event_ts))


def _settled(marks: DataFrame, event_ts: str, ingest_ts: str, delay_seconds: int) -> int | None:
    """Microseconds before which no event time of a row still to come counts; None at the start."""
    count, least = marks.agg(F.count("*"), F.min_by(F.unix_micros(event_ts), ingest_ts)).first()
    return least - delay_seconds * 1_000_000 if count > 1 and least is not None else None


def follow_unique(stream: DataFrame, folder: str, keys: list[str], delay_seconds: int, event_ts: str, ingest_ts: str,
                  finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append the first arrival of each key to a table, after ``finish``; late rows and repeats are dropped."""
    spark = stream.sparkSession

    def follow(rows: DataFrame, batch: int) -> None:
        marks, seen = (_carried(spark, folder, table, batch) for table in ("marks", "seen"))
        on_time = drop_late(rows, delay_seconds, event_ts, ingest_ts, marks)
        kept = keep_first(on_time, keys, delay_seconds, event_ts, ingest_ts, None if seen is None else seen.select(*keys, "last"))
        kept = write_table(kept, _part(folder, "kept", batch))
        write_table(finish(kept), _part(folder, "table", batch))
        marks = write_table(_marks(rows, marks, event_ts, ingest_ts), _part(folder, "marks", batch))
        now = kept.select(*keys, F.col(event_ts).alias("last"), F.col(ingest_ts).alias("at"))
        newest = (now if seen is None else now.unionByName(seen)).groupBy(*keys).agg(F.max_by("last", "at").alias("last"), F.max("at").alias("at"))
        settled = _settled(marks, event_ts, ingest_ts, delay_seconds)
        write_table(newest if settled is None else newest.filter(F.unix_micros("last") >= settled), _part(folder, "seen", batch))

    for_each_batch(stream, follow, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table").drop("batch")


def silver_rides(spark: SparkSession, root: str) -> DataFrame:
    """Follow ride events into the silver table: each ride once, within a watermark of two hours."""
    return follow_unique(stream_table(spark, root, "rides"), work_path(spark, "silver_rides"), ["ride_id"], rides.WATERMARK_SECONDS,
                         "event_timestamp", "_ingested_at", rides.clean_rides)


def unique_readings(spark: SparkSession, root: str) -> DataFrame:
    """Follow sensor readings into a table that has each reading once, within a watermark of ten minutes."""
    stream = stream_table(spark, root, "sensor_readings")
    return follow_unique(stream, work_path(spark, "unique_readings"), ["sensor_id", "event_time"], sensors.WATERMARK_SECONDS,
                         "event_time", "ingest_time", lambda kept: kept.select(*stream.columns))


def open_minutes(spark: SparkSession, folder: str) -> DataFrame | None:
    """Minutes in the folder of ``follow_minutes`` that readings can still reach."""
    final = spark.read.parquet(f"{folder}/marks").agg(F.max("batch")).first()[0]
    return None if final is None else spark.read.parquet(_part(folder, "open", final))


def follow_minutes(stream: DataFrame, folder: str, delay_seconds: int = sensors.WATERMARK_SECONDS) -> DataFrame:
    """Mean, maximum and count of valid temperatures per sensor and minute, from readings that aren't late.

    A minute is appended to the stored table ``closed`` once no reading can reach it; the result also has those still open.
    """
    spark, keys = stream.sparkSession, ["sensor_id", "window_start"]

    def follow(rows: DataFrame, batch: int) -> None:
        marks, last, still_open = (_carried(spark, folder, table, batch) for table in ("marks", "last", "open"))
        new = rows.distinct() if last is None else rows.subtract(last)  # exact repeats share their ingest time
        valid = drop_late(new, delay_seconds, "event_time", "ingest_time", marks).filter(sensors.valid_temperature())
        parts = valid.select("sensor_id", F.date_trunc("minute", "event_time").alias("window_start"), F.col("temperature").alias("total"),
                             F.col("temperature").alias("max_temp"), F.lit(1).cast("long").alias("reading_count"))
        minutes = (parts if still_open is None else parts.unionByName(still_open)).groupBy(*keys).agg(
            F.sum("total").alias("total"), F.max("max_temp").alias("max_temp"), F.sum("reading_count").alias("reading_count"))
        new_marks = write_table(_marks(rows, marks, "event_time", "ingest_time"), _part(folder, "marks", batch))
        settled = _settled(new_marks, "event_time", "ingest_time", delay_seconds)
        done = F.lit(False) if settled is None else F.unix_micros("window_start") + 60_000_000 <= settled
        minutes = write_table(minutes.withColumn("done", done), _part(folder, "minutes", batch))
        write_table(minutes.filter("done").drop("done"), _part(folder, "closed", batch))
        write_table(minutes.filter("not done").drop("done"), _part(folder, "open", batch))
        newest = F.broadcast(new_marks.agg(F.max("ingest_time").alias("ingest_time")))
        seen = rows if last is None else rows.unionByName(last)
        write_table(seen.join(newest, "ingest_time", "left_semi").select(*rows.columns).distinct(), _part(folder, "last", batch))

    for_each_batch(stream, follow, f"{folder}/checkpoint")
    minutes, still_open = spark.read.parquet(f"{folder}/closed").drop("batch"), open_minutes(spark, folder)
    if still_open is not None:
        minutes = minutes.unionByName(still_open)
    return minutes.select(*keys, (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                          (F.col("total") / F.col("reading_count")).alias("avg_temp"), "max_temp", "reading_count")


def minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Follow sensor readings into one row per sensor and minute."""
    return follow_minutes(stream_table(spark, root, "sensor_readings"), work_path(spark, "minute_rollup"))


def replay_minutes(spark: SparkSession, root: str, folder: str) -> None:
    """Follow all retained readings from the first one on, with a new checkpoint, and publish the result when it is complete.

    Publishing adds one row that names the new version; readers take the newest one, and there is always one to read.
    """
    version = f"{folder}/{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    write_table(follow_minutes(stream_table(spark, root, "sensor_readings"), f"{version}/stream"), f"{version}/table")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{folder}/published")


def published_minutes(spark: SparkSession, folder: str) -> DataFrame | None:
    versions = read_if_present(spark, f"{folder}/published", schema="version string")
    return None if versions is None else spark.read.parquet(f"{versions.agg(F.max('version')).first()[0]}/table")


def rollup_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the minute rollup from the retained readings."""
    folder = work_path(spark, "minute_rollup_versions")
    replay_minutes(spark, root, folder)
    return published_minutes(spark, folder)
