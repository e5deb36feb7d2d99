from pyspark.sql import functions as F

from tessera.plans import landing as la
from tessera.session import work_path
from tests.oracle import assert_matches_sql


def test_landing_counts(spark, data_root):
    root = data_root("sf0.01")
    assert_matches_sql(la.landing_tables_ingest(spark, root), la.LANDING_TABLES_INGEST_SQL, root)


def test_failed_spec_does_not_stop_others(spark, data_root):
    import datetime as dt
    root = data_root("sf0.01")
    out = work_path(spark, "landing_test")
    specs = [la.LandingSpec("missing", f"{root}/no_such_table.parquet", f"{out}/missing"),
             la.LandingSpec("sensors", f"{root}/sensors.parquet", f"{out}/sensors")]
    rows = {r.table_name: r for r in la.land_tables(spark, specs, dt.datetime(2024, 7, 1)).collect()}
    assert rows["missing"].status == "failed" and rows["sensors"].status == "ok"
    landed = spark.read.parquet(f"{out}/sensors")
    assert landed.filter(F.col("_ingested_at") != F.lit(dt.datetime(2024, 7, 1))).count() == 0


def test_salting_evens_partitions(spark, data_root):
    root = data_root("sf0.01")
    rep = la.partition_skew_report(spark, root).collect()
    worst = {s: max(r.ratio_to_mean for r in rep if r.strategy == s) for s in ("hash", "salted")}
    assert sum(r.rows for r in rep if r.strategy == "hash") == sum(r.rows for r in rep if r.strategy == "salted")
    assert worst["salted"] < worst["hash"]
