"""Streams that carry state: their results equal those of batch queries for any split into files, also after stops."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import sensors
from tessera.plans.customers import customer_cdc_scd2
from tessera.sources.tables import read_table
from tessera.streaming import carts, customer_history, machine_alarms
from tests.oracle import assert_matches_sql, spark_rows


def landed_in_parts(spark, rows, order, folder, parts=3):
    """Yield the stream anew after each of several files has landed."""
    order = F.expr(order)
    bounds = rows.select(F.percentile(order, F.array(*[F.lit(k / parts) for k in range(1, parts)]))).first()[0]
    for low, high in zip([float("-inf"), *bounds], [*bounds, float("inf")]):
        rows.filter((order > low) & (order <= high)).coalesce(1).write.mode("append").parquet(f"{folder}/landed")
        yield spark.readStream.schema(rows.schema).parquet(f"{folder}/landed")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_abandoned_carts_match_sql(spark, data_root, name):
    assert assert_matches_sql(carts.abandoned_carts(spark, data_root(name)), carts.ABANDONED_CARTS_SQL, data_root(name)) > 0


@pytest.mark.parametrize("order", ["unix_micros(request_ts)", "pmod(xxhash64(request_id), 1000)"], ids=["in order", "late"])
def test_carts_do_not_depend_on_batches(spark, root, scratch, order):
    for stream in landed_in_parts(spark, read_table(spark, root, "web_requests"), order, scratch):
        found = carts.follow_carts(stream, f"{scratch}/state")
    assert assert_matches_sql(found, carts.ABANDONED_CARTS_SQL, root) > 0


@pytest.mark.parametrize("name", ["sf0.1"])
def test_machine_alarms_follow_from_the_minutes_on_time(spark, data_root, scratch, name):
    root = data_root(name)
    machines = read_table(spark, root, "sensors")
    expected = sensors.overheat_alerts(sensors.sensor_minute_rollup(spark, root)).join(machines.select("sensor_id", "site", "machine"), "sensor_id", "left")
    expected = spark_rows(expected)
    assert expected and spark_rows(machine_alarms.live_machine_alarms(spark, root)) == expected
    for stream in landed_in_parts(spark, read_table(spark, root, "sensor_readings"), "unix_micros(ingest_time)", scratch):
        found = machine_alarms.follow_machines(stream, lambda: machines, f"{scratch}/state")
    assert spark_rows(found) == expected


def test_alarms_keep_silent_and_pass_over_repeats(spark):
    def windows(minutes):
        return spark.createDataFrame([("a", m * 60, 90.0) for m in minutes], "sensor_id string, t long, max_temp double").select(
            "sensor_id", F.timestamp_seconds("t").alias("window_start"), "max_temp")

    state, found = spark.createDataFrame([], machine_alarms.STATE), []
    for minutes in ([1, 2], [2, 3, 4], [5, 6, 7, 8], [40, 41], [43, 44, 45]):
        state = machine_alarms.go_on(windows(minutes), state)
        found += [a.at for r in state.collect() for a in r.found]
    assert found == [3, 45]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_history_equals_the_whole_one_after_every_stop(spark, data_root, scratch, name):
    root = data_root(name)
    counts = ["run_date", "messages", "customers_touched", "late_changes"]
    seen: dict = {}
    for stream in landed_in_parts(spark, read_table(spark, root, "customer_cdc"), "unix_date(to_date(kafka_timestamp))", scratch, parts=2):
        log = customer_history.follow_history(stream, f"{scratch}/history")
        last = log.orderBy(F.desc("run_date")).first()
        landed = f"{scratch}/until-{last.run_date}"
        read_table(spark, root, "customer_cdc").filter(F.to_date("kafka_timestamp") <= F.lit(last.run_date)).write.parquet(f"{landed}/customer_cdc.parquet")
        history = customer_history.stored_history(spark, f"{scratch}/history", last.run_date)
        whole = customer_cdc_scd2(spark, landed)
        assert spark_rows(history.drop("customer_key")) == spark_rows(whole.drop("customer_key"))
        assert (last.versions, last.current_customers) == (whole.count(), whole.filter("is_current").count())
        now = {tuple(r)[1:]: r.customer_key for r in history.select("customer_key", *[c for c in history.columns if c != "customer_key"]).collect()}
        assert len(set(now.values())) == len(now) and all(now[v] == k for v, k in seen.items() if v in now)
        seen = now
    assert assert_matches_sql(log.select(*counts), customer_history.CUSTOMER_HISTORY_COUNTS_SQL, root) > 0
