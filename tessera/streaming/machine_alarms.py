"""Overheat alarms from the sensor stream, as a chain of two streams.

The first stream turns readings into minute windows and appends each window to a table once no reading can reach it. The
second follows that table, carries each sensor's streak and last alarm from one micro-batch to the next, and appends alarms
with the site and machine that the sensor table names at that time. Each has its own checkpoint and can go on alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import sensors
from tessera.session import work_path
from tessera.sources.tables import read_if_present, read_table, write_table
from tessera.streaming.jobs import for_each_batch, stream_table
from tessera.streaming.watermarks import _part, follow_minutes, open_minutes

WINDOWS = "sensor_id string, window_start timestamp, max_temp double"
STATE = "sensor_id string, at long, streak long, alarm long, found array<struct<at: long, max_temp: double>>"
ALARMS = "sensor_id string, alert_time timestamp, max_temp double, site string, machine string"


def go_on(windows: DataFrame, state: DataFrame, limit: float = sensors.OVERHEAT_C, streak: int = sensors.STREAK_MINUTES,
          silence_minutes: int = sensors.SILENCE_MINUTES) -> DataFrame:
    """The state of every sensor after new minute windows, with the alarms found in them.

    ``at`` is the last hot minute, ``streak`` how many in a row there are up to it, ``alarm`` the minute of the last alarm. A
    minute that was seen before is passed over, so windows that are delivered again change nothing.
    """
    minute = F.struct((F.unix_seconds("window_start") / 60).cast("long").alias("at"), "max_temp")
    hot = windows.filter(F.col("max_temp") > limit).groupBy("sensor_id").agg(F.array_sort(F.collect_set(minute)).alias("minutes"))
    both = state.drop("found").join(hot, "sensor_id", "full")
    none = F.array().cast("array<struct<at: bigint, max_temp: double>>")
    start = F.struct("at", F.coalesce("streak", F.lit(0).cast("long")).alias("streak"), "alarm", none.alias("found"))

    def step(s, m):
        length = F.when(s["at"] == m["at"] - 1, s["streak"] + 1).otherwise(F.lit(1).cast("long"))
        fires = (length >= streak) & (s["alarm"].isNull() | (m["at"] - s["alarm"] >= silence_minutes))
        after = F.struct(m["at"].alias("at"), F.when(fires, F.lit(0).cast("long")).otherwise(length).alias("streak"),
                         F.when(fires, m["at"]).otherwise(s["alarm"]).alias("alarm"),
                         F.when(fires, F.concat(s["found"], F.array(m))).otherwise(s["found"]).alias("found"))
        return F.when(s["at"].isNull() | (m["at"] > s["at"]), after).otherwise(s)

    return both.select("sensor_id", F.aggregate(F.coalesce("minutes", none), start, step).alias("s")).select("sensor_id", "s.*")


def name_machines(state: DataFrame, machines: DataFrame) -> DataFrame:
    """One row per alarm in ``state``, with the sensor's site and machine; NULL for sensors that aren't listed."""
    alarms = state.select("sensor_id", F.explode("found").alias("a")).select(
        "sensor_id", F.timestamp_seconds(F.col("a.at") * 60).alias("alert_time"), "a.max_temp")
    return alarms.join(machines.select("sensor_id", "site", "machine"), "sensor_id", "left")


def follow_alarms(windows: DataFrame, machines: Callable[[], DataFrame], folder: str) -> DataFrame:
    """Append the alarms of a stream of closed minute windows to a table, each once, and return the sensors' state.

    Windows must arrive in order of time. ``machines`` is called for every micro-batch, so a sensor that moves to another
    machine is reported there from then on.
    """
    spark = windows.sparkSession

    def follow(rows: DataFrame, batch: int) -> None:
        before = spark.read.parquet(_part(folder, "state", batch - 1)) if batch else spark.createDataFrame([], STATE)
        state = write_table(go_on(rows, before), _part(folder, "state", batch))
        write_table(name_machines(state, machines()), _part(folder, "alarms", batch))

    for_each_batch(windows, follow, f"{folder}/checkpoint")
    states = read_if_present(spark, f"{folder}/state", schema=f"{STATE}, batch int")
    last = None if states is None else states.agg(F.max("batch")).first()[0]
    return spark.createDataFrame([], STATE) if last is None else spark.read.parquet(_part(folder, "state", last))


def follow_machines(readings: DataFrame, machines: Callable[[], DataFrame], folder: str) -> DataFrame:
    """Alarms of all readings so far. Those that rest on minutes still open are found anew in every call, not stored."""
    spark = readings.sparkSession
    follow_minutes(readings, f"{folder}/minutes")
    state = follow_alarms(spark.readStream.schema(WINDOWS).parquet(f"{folder}/minutes/closed"), machines, f"{folder}/alarms")
    stored = read_if_present(spark, f"{folder}/alarms/alarms", schema=ALARMS)
    still_open = open_minutes(spark, f"{folder}/minutes")
    found = spark.createDataFrame([], ALARMS) if still_open is None else name_machines(go_on(still_open, state), machines())
    return found if stored is None else stored.drop("batch").unionByName(found)


def live_machine_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Which machine at which site has been overheating for three minutes."""
    return follow_machines(stream_table(spark, root, "sensor_readings"), lambda: read_table(spark, root, "sensors"), work_path(spark, "machine_alarms"))
