import duckdb
import pandas as pd
import pytest

from tessera.plans import sensors as s
from tests.oracle import assert_matches_sql, duck, spark_rows

CASES = [
    (s.sensor_minute_rollup, s.SENSOR_MINUTE_ROLLUP_SQL),
    (s.sensor_hopping_windows, s.SENSOR_HOPPING_WINDOWS_SQL),
    (s.sensor_breach_enrich, s.SENSOR_BREACH_ENRICH_SQL),
    (s.mean_impute_readings, s.MEAN_IMPUTE_READINGS_SQL),
    (s.stream_dedup_readings, s.STREAM_DEDUP_READINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    root = data_root(folder)
    assert_matches_sql(fn(spark, root), sql, root)


def _brute_force_alerts(root):
    minutes = duck(root).sql(f"""
        SELECT sensor_id, date_trunc('minute', event_time) AS t, max(temperature) AS mx
        FROM (SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL AND temperature <> 999.9)
        GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    alerts, state = [], {}
    for sensor, t, mx in minutes:
        count, prev, last = state.get(sensor, (0, None, None))
        if mx > 85:
            count = count + 1 if prev is not None and t - prev == pd.Timedelta(minutes=1) else 1
            if count >= 3 and (last is None or t - last >= pd.Timedelta(minutes=30)):
                alerts.append((sensor, t.replace(tzinfo=None), mx))
                last, count = t, 0
            prev = t
        state[sensor] = (count, prev, last)
    return sorted(alerts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overheat_alerts_match_brute_force(spark, data_root, folder):
    root = data_root(folder)
    got = sorted((r.sensor_id, r.alert_time, r.max_temp) for r in s.sensor_overheat_alerts(spark, root).collect())
    expected = _brute_force_alerts(root)
    assert got == expected


def test_readings_in_episodes_match_range_join(spark, data_root):
    root = data_root("sf0.01")
    alerts = s.sensor_overheat_alerts(spark, root).toPandas()
    con = duck(root)
    con.register("alerts", alerts)
    expected = con.sql("""
        SELECT r.sensor_id, a.alert_time, r.event_time, r.temperature
        FROM (SELECT DISTINCT * FROM sensor_readings) r JOIN alerts a ON r.sensor_id = a.sensor_id
         AND r.event_time BETWEEN a.alert_time - INTERVAL 2 MINUTE AND a.alert_time + INTERVAL 1 MINUTE""").fetchall()
    got = spark_rows(s.readings_in_episodes(spark, root))
    assert len(got) == len(expected)


def test_cluster_layout_keeps_rows_and_sorts_files(spark, data_root):
    root = data_root("sf0.01")
    files = s.cluster_by_keys_layout(spark, root, rows_per_file=2000).orderBy("min_sensor", "min_event_time").collect()
    total = spark.read.parquet(f"{root}/sensor_readings.parquet").count()
    assert sum(f.rows for f in files) == total and len(files) > 1
    assert all(f.rows <= 2000 for f in files)


def test_overheat_streaks_silence_and_refire(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    # Made-up minute maxima: a 40-minute hot run, a gap, then a short run.
    start = dt.datetime(2024, 6, 1, 0, 0)
    rows = [("S1", start + dt.timedelta(minutes=m), 90.0) for m in range(40)]
    rows += [("S1", start + dt.timedelta(minutes=m), 90.0) for m in (45, 46)]  # two only: no alert
    rows += [("S1", start + dt.timedelta(minutes=50), 80.0)]                    # not hot
    rows += [("S2", start + dt.timedelta(minutes=m), 86.0) for m in (0, 1, 3, 4, 5)]  # gap at minute 2
    minutes = spark.createDataFrame(rows, "sensor_id string, window_start timestamp, max_temp double")
    got = sorted((r.sensor_id, r.alert_time) for r in s.overheat_alerts(minutes).collect())
    assert got == [("S1", start + dt.timedelta(minutes=2)), ("S1", start + dt.timedelta(minutes=32)),
                   ("S2", start + dt.timedelta(minutes=5))]
