import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import order_tables as o
from tessera.plans.orders import load_silver
from tessera.session import work_path
from tests.oracle import assert_matches_sql, spark_rows

CASES = [
    (o.orders_table_ddl, o.ORDERS_TABLE_DDL_SQL),
    (o.orders_merge_upsert, o.ORDERS_MERGE_UPSERT_SQL),
    (o.orders_merge_sync, o.ORDERS_MERGE_SYNC_SQL),
    (o.orders_backfill_range, o.ORDERS_BACKFILL_RANGE_SQL),
    (o.append_with_schema_evolution, o.APPEND_WITH_SCHEMA_EVOLUTION_SQL),
    (o.partitioned_orders_write, o.PARTITIONED_ORDERS_WRITE_SQL),
    (o.orders_incremental_extract, o.ORDERS_INCREMENTAL_EXTRACT_SQL),
    (o.orders_copy_tolerant, o.ORDERS_COPY_TOLERANT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    root = data_root(folder)
    assert_matches_sql(fn(spark, root), sql, root)


def test_duplicate_source_keys_rejected(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "order_id long, v string")
    with pytest.raises(o.DuplicateKeyError):
        o.reject_duplicate_keys(df, "order_id")


def test_schema_modes(spark, data_root):
    root = data_root("sf0.01")
    with pytest.raises(o.SchemaMismatchError):
        o.append_with_schema_evolution(spark, root, mode="strict")
    only_new = o.append_with_schema_evolution(spark, root, mode="overwrite")
    late = load_silver(spark, root).filter(F.col("_ingested_at") >= F.lit(dt.datetime(2024, 6, 1)))
    assert only_new.count() == late.count()


def test_range_rerun_rejects_outside_rows(spark, data_root):
    root = data_root("sf0.01")
    silver = load_silver(spark, root).select(*o.PARTITIONED_SCHEMA.fieldNames())
    with pytest.raises(ValueError):
        o.write_date_partitions(silver, work_path(spark, "t"), date_range=("2024-06-01", "2024-06-30"))


def test_compaction_keeps_rows(spark, data_root):
    root = data_root("sf0.01")
    src = spark.read.parquet(f"{root}/sensor_readings.parquet")
    out = o.compact_small_files(spark, root, target_mb=1)
    assert spark_rows(out) == spark_rows(src)


def test_consecutive_extracts_partition_rows(spark, data_root):
    root = data_root("sf0.01")
    raw = spark.read.parquet(f"{root}/raw_orders.parquet")
    base = work_path(spark, "extracts")
    marks = [dt.datetime(2023, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1), dt.datetime(2030, 1, 1)]
    mark, total = marks[0], 0
    for i, now in enumerate(marks[1:]):
        stored = o.read_mark(spark, f"{base}/mark", marks[0])
        assert stored == mark
        rows, mark = o.extract_since(spark, raw, f"{base}/part{i}", f"{base}/mark", stored, now)
        total += rows.count()
    assert total == raw.filter(F.col("_ingested_at") > F.lit(marks[0])).count()


def test_layout_stats_cover_all_rows(spark, data_root):
    root = data_root("sf0.01")
    files = o.file_layout_stats(spark, root, rows_per_file=500).collect()
    assert sum(f.rows for f in files) == load_silver(spark, root).count() and len(files) > 1


def test_declared_tables_and_view(spark, data_root):
    silver = load_silver(spark, data_root("odd"))
    names = o.declare_order_tables(spark, silver, work_path(spark, "declared_tables_test"))
    assert spark.table(names["orders"]).exceptAll(silver).count() == 0
    assert spark.table(names["orders"]).count() == silver.count()
    expected = (silver.filter(F.col("status") == "completed").groupBy("order_date", "region")
                .agg(F.sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders")))
    daily = spark.table(names["daily"])
    assert daily.count() == expected.count() and daily.exceptAll(expected).count() == 0
    assert spark.table(names["big_orders"]).count() == silver.filter(F.col("amount") > 50_000).count()
