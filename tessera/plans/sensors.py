"""Sensor telemetry: minute and sliding-window rollups, overheat alerts, breach enrichment, episodes, imputation.

Readings carry exact repeats, late rows and the fault value 999.9. One sensor can hold a large share of all
readings; every aggregation here is by (sensor, time window), so partial aggregation splits such a sensor
over all map tasks, and the per-sensor sequential logic runs on one row per sensor-minute at most.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sequence import with_last_non_null, with_session_start
from tessera.operators.skew import join_hot_keys
from tessera.operators.watermark import watermark_dedup, with_watermark_before
from tessera.session import work_path
from tessera.sources.tables import read_table

# The value a faulty sensor reports instead of a temperature.
FAULT_TEMP = 999.9
WATERMARK_SECONDS = 10 * 60
OVERHEAT_C = 85.0
STREAK_MINUTES = 3
SILENCE_MINUTES = 30


def valid_temperature() -> F.Column:
    return F.col("temperature").isNotNull() & (F.col("temperature") != F.lit(FAULT_TEMP))


def unique_readings(spark: SparkSession, root: str) -> DataFrame:
    """Sensor readings with exact repeated rows counted once."""
    return read_table(spark, root, "sensor_readings").distinct()


def minute_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and minute of event time: mean, maximum and count of valid temperatures."""
    return (readings.filter(valid_temperature())
            .groupBy("sensor_id", F.window("event_time", "1 minute").alias("w"))
            .agg(F.avg("temperature").alias("avg_temp"), F.max("temperature").alias("max_temp"),
                 F.count(F.lit(1)).alias("reading_count"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_temp", "max_temp", "reading_count"))


def sensor_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One-minute tumbling rollup of readings that arrive within the 10-minute watermark."""
    readings = unique_readings(spark, root)
    marked = with_watermark_before(readings, "event_time", "ingest_time", "__wm")
    on_time = marked.filter(F.col("__wm").isNull() | (
        F.col("event_time") >= F.col("__wm") - F.make_dt_interval(secs=F.lit(WATERMARK_SECONDS))))
    return minute_stats(on_time.drop("__wm"))


_VALID_SQL = "temperature IS NOT NULL AND temperature <> 999.9"

SENSOR_MINUTE_ROLLUP_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, max(event_time) OVER (ORDER BY ingest_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                     EXCLUDE GROUP) AS wm FROM d),
o AS (SELECT * FROM w WHERE (wm IS NULL OR event_time >= wm - INTERVAL 10 MINUTE) AND {_VALID_SQL})
SELECT sensor_id, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       avg(temperature) AS avg_temp, max(temperature) AS max_temp, count(*) AS reading_count
FROM o GROUP BY 1, 2
"""


def sensor_hopping_windows(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows sliding every minute over all valid readings (each reading is in five windows)."""
    return (unique_readings(spark, root).filter(valid_temperature())
            .groupBy("sensor_id", F.window("event_time", "5 minutes", "1 minute").alias("w"))
            .agg(F.avg("temperature").alias("avg_temp"), F.max("temperature").alias("max_temp"),
                 F.count(F.lit(1)).alias("reading_count"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_temp", "max_temp", "reading_count"))


SENSOR_HOPPING_WINDOWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL}),
x AS (SELECT d.*, date_trunc('minute', event_time) - to_minutes(k) AS window_start
      FROM d, range(0, 5) t(k))
SELECT sensor_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(temperature) AS avg_temp,
       max(temperature) AS max_temp, count(*) AS reading_count
FROM x GROUP BY 1, 2
"""


# ---------------------------------------------------------------- overheat alerts

def overheat_alerts(minutes: DataFrame, limit: float = OVERHEAT_C, streak: int = STREAK_MINUTES,
                    silence_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Alerts from minute windows (``sensor_id, window_start, max_temp``).

    Only hot minutes reach the per-sensor pass, and a sensor has at most one row per minute, so a group
    is bounded by the minutes of the time span, not by the number of readings. The per-sensor walk is a
    closure, so it ships to executors by value and needs nothing of this package installed there.
    """

    def per_sensor(pdf: pd.DataFrame) -> pd.DataFrame:
        # Walk one sensor's hot minutes in time order: count consecutive minutes, fire on the streak-th,
        # then stay silent for the silence period; firing restarts the count.
        pdf = pdf.sort_values("window_start")
        out, count, prev, last_alert = [], 0, None, None
        minute, silence = pd.Timedelta(minutes=1), pd.Timedelta(minutes=silence_minutes)
        for t, temp in zip(pdf["window_start"], pdf["max_temp"]):
            count = count + 1 if prev is not None and t - prev == minute else 1
            prev = t
            if count >= streak and (last_alert is None or t - last_alert >= silence):
                out.append((t, temp))
                last_alert, count = t, 0
        sensor = pdf["sensor_id"].iloc[0]
        return pd.DataFrame({"sensor_id": pd.Series([sensor] * len(out), dtype="object"),
                             "alert_time": pd.to_datetime(pd.Series([a for a, _ in out], dtype="object")),
                             "max_temp": pd.Series([m for _, m in out], dtype="float64")})

    hot = minutes.filter(F.col("max_temp") > limit).select("sensor_id", "window_start", "max_temp")
    return hot.groupBy("sensor_id").applyInPandas(
        per_sensor, "sensor_id string, alert_time timestamp, max_temp double")


def sensor_overheat_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert when a sensor's minute maximum exceeds 85 for 3 consecutive minutes; silent 30 minutes after."""
    return overheat_alerts(minute_stats(unique_readings(spark, root)))


def overheat_episodes(readings: DataFrame, limit: float = OVERHEAT_C) -> DataFrame:
    """Longest runs of consecutive minutes with a valid temperature above ``limit``: sensor, start, end, peak and minutes.

    A minute is hot if any reading in it is, so all other readings are left out first.
    """
    hot = (readings.filter(valid_temperature() & (F.col("temperature") > limit))
           .groupBy("sensor_id", F.date_trunc("minute", "event_time").alias("minute")).agg(F.max("temperature").alias("peak")))
    runs = with_session_start(hot, ["sensor_id"], ["minute"], F.to_date("minute"), 60, "episode_start")
    return runs.groupBy("sensor_id", "episode_start").agg(
        (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("episode_end"), F.max("peak").alias("peak_temp"), F.count("*").alias("hot_minutes"))


def sensor_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Overheat episodes of all sensors, also those too short for an alert."""
    return overheat_episodes(read_table(spark, root, "sensor_readings"))


SENSOR_ALERT_EPISODES_SQL = f"""
WITH m AS (SELECT sensor_id, date_trunc('minute', event_time) AS t, max(temperature) AS peak FROM sensor_readings WHERE {_VALID_SQL}
           GROUP BY 1, 2 HAVING max(temperature) > 85),
g AS (SELECT *, t - to_minutes(row_number() OVER (PARTITION BY sensor_id ORDER BY t)) AS run FROM m)
SELECT sensor_id, min(t) AS episode_start, max(t) + INTERVAL 1 MINUTE AS episode_end, max(peak) AS peak_temp, count(*) AS hot_minutes
FROM g GROUP BY sensor_id, run
"""


def sensor_breach_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Readings above their sensor's limit, with the sensor's site, machine, limit and the excess.

    The hot sensor joins a broadcast slice of the sensor table; the others take the shuffle join.
    """
    readings = unique_readings(spark, root).filter(valid_temperature()).select("sensor_id", "event_time",
                                                                                "temperature")
    sensors = read_table(spark, root, "sensors").select("sensor_id", "site", "machine", "max_temp_c")
    joined = join_hot_keys(readings, sensors, "sensor_id", how="inner")
    return (joined.filter(F.col("temperature") > F.col("max_temp_c"))
            .select("sensor_id", "event_time", "temperature", "site", "machine", "max_temp_c",
                    (F.col("temperature") - F.col("max_temp_c")).alias("excess")))


SENSOR_BREACH_ENRICH_SQL = f"""
SELECT r.sensor_id, r.event_time, r.temperature, s.site, s.machine, s.max_temp_c, r.temperature - s.max_temp_c AS excess
FROM (SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL}) r JOIN sensors s USING (sensor_id)
WHERE r.temperature > s.max_temp_c
"""


def readings_in_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Readings inside [alert - 2 min, alert + 1 min] of their sensor's overheat alerts (a range join).

    Each interval is expanded to the four minutes it touches, so the join is an equi-join on (sensor,
    minute) followed by the exact bound check; a busy sensor's readings spread over all its minutes.
    """
    readings = unique_readings(spark, root).select("sensor_id", "event_time", "temperature")
    alerts = sensor_overheat_alerts(spark, root).select("sensor_id", "alert_time")
    intervals = alerts.select(
        "sensor_id", "alert_time",
        (F.col("alert_time") - F.expr("INTERVAL 2 MINUTES")).alias("lo"),
        (F.col("alert_time") + F.expr("INTERVAL 1 MINUTE")).alias("hi"))
    minutes = intervals.withColumn("minute", F.explode(F.sequence(
        F.date_trunc("minute", "lo"), F.date_trunc("minute", "hi"), F.expr("INTERVAL 1 MINUTE"))))
    probe = readings.withColumn("minute", F.date_trunc("minute", "event_time"))
    return (probe.join(minutes, ["sensor_id", "minute"])
            .filter(F.col("event_time").between(F.col("lo"), F.col("hi")))
            .select("sensor_id", "alert_time", "event_time", "temperature"))


def mean_impute_readings(spark: SparkSession, root: str) -> DataFrame:
    """Fill NULL temperatures with the table mean (fault values excluded) and NULL humidity with the
    sensor's last known humidity; ``imputed`` marks rows where either was filled."""
    readings = read_table(spark, root, "sensor_readings")
    mean_temp = readings.filter(valid_temperature()).select(F.avg("temperature")).first()[0]
    filled = with_last_non_null(readings, ["sensor_id"], ["event_time", "ingest_time"], F.to_date("event_time"),
                                "humidity", "__hum")
    temp = F.coalesce(F.col("temperature"), F.lit(mean_temp).cast("double"))
    hum = F.coalesce(F.col("humidity"), F.col("__hum"))
    imputed = ((F.col("temperature").isNull() & F.lit(mean_temp).isNotNull())
               | (F.col("humidity").isNull() & F.col("__hum").isNotNull()))
    return filled.select("sensor_id", "event_time", "ingest_time", temp.alias("temperature"),
                         hum.alias("humidity"), imputed.alias("imputed"))


MEAN_IMPUTE_READINGS_SQL = f"""
WITH m AS (SELECT avg(temperature) AS mt FROM sensor_readings WHERE {_VALID_SQL}),
f AS (SELECT *, last_value(humidity IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY event_time, ingest_time
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lh FROM sensor_readings)
SELECT sensor_id, event_time, ingest_time, coalesce(temperature, mt) AS temperature, coalesce(humidity, lh) AS humidity,
       (temperature IS NULL AND mt IS NOT NULL) OR (humidity IS NULL AND lh IS NOT NULL) AS imputed
FROM f, m
"""


def stream_dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings deduplicated on (sensor_id, event_time) within a 10-minute watermark, late rows dropped."""
    readings = read_table(spark, root, "sensor_readings")
    return watermark_dedup(readings, ["sensor_id", "event_time"], WATERMARK_SECONDS, "event_time",
                           "ingest_time").select("sensor_id", "temperature", "humidity", "event_time",
                                                 "ingest_time")


STREAM_DEDUP_READINGS_SQL = """
WITH w AS (SELECT *, max(event_time) OVER (ORDER BY ingest_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                          EXCLUDE GROUP) AS wm FROM sensor_readings),
o AS (SELECT * FROM w WHERE wm IS NULL OR event_time >= wm - INTERVAL 10 MINUTE)
SELECT sensor_id, temperature, humidity, event_time, ingest_time FROM o
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY ingest_time, temperature, humidity) = 1
"""


# ---------------------------------------------------------------- layout

def cluster_by_keys_layout(spark: SparkSession, root: str, rows_per_file: int = 50_000) -> DataFrame:
    """Rewrite readings range-partitioned and sorted on (sensor_id, event_time), then report each written
    file's row count and key ranges: a filter on a sensor and time span touches only files whose ranges
    cover it, which Parquet min/max statistics let the scan skip."""
    readings = read_table(spark, root, "sensor_readings")
    n = max(1, readings.count() // rows_per_file)
    path = work_path(spark, "sensor_readings_clustered")
    (readings.repartitionByRange(n, "sensor_id", "event_time").sortWithinPartitions("sensor_id", "event_time")
     .write.option("maxRecordsPerFile", rows_per_file).parquet(path))
    files = spark.read.parquet(path).withColumn("file", F.input_file_name())
    return (files.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.min("sensor_id").alias("min_sensor"),
                                      F.max("sensor_id").alias("max_sensor"),
                                      F.min("event_time").alias("min_event_time"),
                                      F.max("event_time").alias("max_event_time")))
