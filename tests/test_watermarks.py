import pytest
from pyspark.sql import functions as F

from tessera.plans import rides, sensors
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming import watermarks as w
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [(w.silver_rides, rides.RIDES_SILVER_STREAM_SQL), (w.unique_readings, sensors.STREAM_DEDUP_READINGS_SQL),
                                      (w.rollup_replay, sensors.SENSOR_MINUTE_ROLLUP_SQL)])
def test_matches_sql(spark, root, job, sql):
    assert assert_matches_sql(job(spark, root), sql, root) > 0


@pytest.mark.parametrize("table, ingest, follow, sql", [
    ("sensor_readings", "ingest_time", w.follow_minutes, sensors.SENSOR_MINUTE_ROLLUP_SQL),
    ("rides", "_ingested_at", lambda stream, folder: w.follow_unique(
        stream, folder, ["ride_id"], rides.WATERMARK_SECONDS, "event_timestamp", "_ingested_at", rides.clean_rides), rides.RIDES_SILVER_STREAM_SQL),
])
def test_stopping_and_going_on_changes_nothing(spark, data_root, scratch, table, ingest, follow, sql):
    root = data_root("sf0.001")
    rows = read_table(spark, root, table)
    at = F.unix_micros(ingest)
    low, middle, high = rows.select(F.percentile(at, F.array(F.lit(0.3), F.lit(0.6), F.lit(1.0))).alias("p")).first()[0]
    for after, upto in ((-1, low), (low, middle), (middle, high)):  # one more file lands before each restart
        rows.filter((at > after) & (at <= upto)).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        result = follow(spark.readStream.schema(SCHEMAS[table]).parquet(f"{scratch}/landed"), f"{scratch}/state")
    assert assert_matches_sql(result, sql, root) > 0
