from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number, global_running_sums


def test_numbers_over_many_partitions_are_exact(spark):
    """Wide rows over 16 partitions: range bounds are sampled, and adaptive execution merges partitions."""
    n = 2_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("k"), "id", F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        order = [F.col("k"), F.col("id")]
        got = global_row_number(rows, order, "n").agg(F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")).first()
        assert tuple(got) == (n, n, 1, n)
        sums = global_running_sums(rows, order, {"upto": F.lit(1)}).agg(F.count_distinct("upto"), F.max("upto")).first()
        assert tuple(sums) == (n, n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
