"""A star schema of rides, loaded month by month, whose drivers and riders have lasting integer keys.

Facts with integer keys are smaller and join faster than with text ids, and a report that stored a key finds the same driver
under it after any later load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.operators.key_registry import assigned_keys, extend_keys
from tessera.session import work_path
from tessera.sources.tables import read_if_present, read_table, write_table

PEOPLE = ("driver", "rider")


def load_month(rides: DataFrame, folder: str, month: dt.date) -> None:
    """Add the rides that landed in ``month``: new keys to both dimensions, and one fact row per ride not loaded before."""
    spark = rides.sparkSession
    facts = latest_per_key(rides, ["ride_id"], ["_ingested_at", "event_timestamp", "driver_id", "rider_id"])
    loaded = read_if_present(spark, f"{folder}/rides", schema="ride_id string, run date")
    if loaded is not None:
        facts = facts.join(loaded.filter(F.col("run") < F.lit(month)), "ride_id", "left_anti")
    for who in PEOPLE:
        keys = extend_keys(rides.select(f"{who}_id"), f"{folder}/{who}s", month, f"{who}_key").drop("run")
        facts = facts.join(keys, f"{who}_id").drop(f"{who}_id")
    write_table(facts, f"{folder}/rides/run={month}")


def load_by_month(rides: DataFrame, folder: str) -> None:
    """Load every month of ``rides`` by landing time, in order. Months that were loaded before give the same tables again."""
    month = F.trunc("_ingested_at", "month")
    for (first,) in rides.select(month.alias("m")).distinct().orderBy("m").collect():  # one row a month
        load_month(rides.filter(month == F.lit(first)), folder, first)


def drivers_of(rides: DataFrame, folder: str) -> DataFrame:
    """The driver dimension: key, id, month of the first load with the driver, and number of rides."""
    keys = assigned_keys(rides.sparkSession, f"{folder}/drivers", rides.select("driver_id").schema, "driver_key")
    counts = rides.groupBy("driver_id").agg(F.count_distinct("ride_id").alias("rides"))
    return keys.join(counts, "driver_id").select("driver_key", "driver_id", F.col("run").alias("first_month"), "rides")


def ride_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all rides into the star schema and return its driver dimension."""
    rides, folder = read_table(spark, root, "rides"), work_path(spark, "ride_star")
    load_by_month(rides, folder)
    return drivers_of(rides, folder)


RIDE_STAR_LOAD_SQL = """
WITH d AS (SELECT driver_id, min(date_trunc('month', _ingested_at))::DATE AS first_month, count(DISTINCT ride_id) AS rides FROM rides GROUP BY 1)
SELECT row_number() OVER (ORDER BY first_month, driver_id) AS driver_key, * FROM d
"""
