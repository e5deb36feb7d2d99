import pytest
from pyspark.sql import functions as F

from tessera.plans.customers import customer_cdc_scd1
from tessera.session import work_path
from tessera.streaming import jobs as j
from tests.oracle import assert_matches_sql, spark_rows

CASES = [
    (j.orders_bronze_ingest, j.ORDERS_BRONZE_INGEST_SQL),
    (j.cdc_message_decode, j.CDC_MESSAGE_DECODE_SQL),
    (j.stream_fan_out_archive, j.STREAM_FAN_OUT_ARCHIVE_SQL),
    (j.big_order_alerts, j.BIG_ORDER_ALERTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    root = data_root(folder)
    assert_matches_sql(fn(spark, root), sql, root)


def test_rides_bronze_keeps_every_row(spark, data_root):
    root = data_root("sf0.01")
    out = j.rides_bronze_stream(spark, root)
    src = spark.read.parquet(f"{root}/rides.parquet")
    assert out.filter(F.col("_source_file").isNull()).count() == 0
    assert spark_rows(out.drop("_source_file")) == spark_rows(src)


def _split_copy(spark, root, table, order, parts):
    copy_root = work_path(spark, "split_source")
    (spark.read.parquet(f"{root}/{table}.parquet").repartitionByRange(parts, order)
     .write.parquet(f"{copy_root}/{table}.parquet"))
    return copy_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_stream_equals_batch_type1_in_any_split(spark, data_root, folder):
    root = data_root(folder)
    expected = spark_rows(customer_cdc_scd1(spark, root))
    split = _split_copy(spark, root, "customer_cdc", "kafka_timestamp", 5)
    assert spark_rows(j.stream_apply_customer_changes(spark, split, files_per_batch=1)) == expected
    # Reversed delivery: later-sequenced changes arrive first.
    backwards = work_path(spark, "split_source")
    (spark.read.parquet(f"{root}/customer_cdc.parquet").repartitionByRange(4, F.col("kafka_timestamp").desc())
     .write.parquet(f"{backwards}/customer_cdc.parquet"))
    assert spark_rows(j.stream_apply_customer_changes(spark, backwards, files_per_batch=1)) == expected


def test_alerts_once_across_batches(spark, data_root):
    root = data_root("sf0.01")
    split = _split_copy(spark, root, "raw_orders", "_ingested_at", 4)
    many = spark_rows(j.big_order_alerts(spark, split, files_per_batch=1))
    assert many == spark_rows(j.big_order_alerts(spark, root))
