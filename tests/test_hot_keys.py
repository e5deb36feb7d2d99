"""One key, or none at all, on most rows must not gather these rows in one task. Rows are made up for the tests."""

from pyspark.sql import functions as F

from tessera.operators.skew import join_hot_keys
from tessera.plans.order_tables import write_date_partitions


def test_null_keys_stay_where_they_are(spark):
    facts = spark.range(10_000, numPartitions=8).select("id", F.when(F.col("id") % 2 == 1, F.col("id") % 50).alias("k"))
    dim = spark.range(0, 40).select(F.col("id").alias("k"), F.concat(F.lit("n"), "id").alias("name"))
    joined = join_hot_keys(facts, dim, "k")
    assert sorted(joined.collect(), key=lambda r: r.id) == sorted(facts.join(dim, "k", "left").collect(), key=lambda r: r.id)
    nulls = joined.filter("k is null").groupBy(F.spark_partition_id()).count().collect()
    assert len(nulls) == 8 and sum(r[1] for r in nulls) == 5000


def test_a_large_date_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(400_000, numPartitions=8).select(
        F.when(F.col("id") % 10 > 0, F.lit("2024-06-01")).otherwise(F.lit("2024-06-02")).cast("date").alias("order_date"), F.uuid().alias("note"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        write_date_partitions(rows, f"{scratch}/dates", max_rows_per_file=10_000_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = spark.read.parquet(f"{scratch}/dates")
    assert stored.count() == 400_000 and len(stored.filter("order_date = '2024-06-01'").inputFiles()) > 4
