import pytest
from pyspark.sql import functions as F

from tessera.operators.scd import history_from_changes, type2_merge
from tessera.plans import customers as cu
from tests.oracle import assert_matches_sql

CASES = [
    (cu.customer_cdc_scd1, cu.CUSTOMER_CDC_SCD1_SQL, None),
    (cu.customer_cdc_scd2, cu.CUSTOMER_CDC_SCD2_SQL, ["customer_key"]),
    (cu.dim_customer_scd2_batch, cu.DIM_CUSTOMER_SCD2_BATCH_SQL, ["customer_key"]),
    (cu.dim_customer_scd1_upsert, cu.DIM_CUSTOMER_SCD1_UPSERT_SQL, None),
    (cu.dim_customer_scd0_insert, cu.DIM_CUSTOMER_SCD0_INSERT_SQL, None),
    (cu.dim_customer_scd3_city, cu.DIM_CUSTOMER_SCD3_CITY_SQL, None),
    (cu.dim_customer_scd4_history, cu.DIM_CUSTOMER_SCD4_HISTORY_SQL, None),
    (cu.dim_customer_scd6, cu.DIM_CUSTOMER_SCD6_SQL, None),
    (cu.customer_hub_satellite, cu.CUSTOMER_HUB_SATELLITE_SQL, None),
    (cu.surrogate_keys_products, cu.SURROGATE_KEYS_PRODUCTS_SQL, None),
    (cu.customer_change_feed, cu.CUSTOMER_CHANGE_FEED_SQL, None),
    (cu.customer_snapshot_as_of, cu.CUSTOMER_SNAPSHOT_AS_OF_SQL, None),
    (cu.customer_restore, cu.CUSTOMER_RESTORE_SQL, None),
    (cu.change_history_summary, cu.CHANGE_HISTORY_SUMMARY_SQL, None),
    (cu.expire_history, cu.EXPIRE_HISTORY_SQL, None),
]


@pytest.mark.parametrize("fn,sql,open_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, open_cols, data):
    root = data_root(data)
    df = fn(spark, root)
    if open_cols:
        keys = df.select(*open_cols)
        assert keys.distinct().count() == keys.count()
        df = df.drop(*open_cols)
    assert_matches_sql(df, sql, root)


def test_history_laws(spark, root):
    h = cu.customer_cdc_scd2(spark, root)
    assert h.filter("is_current").groupBy("customer_id").count().filter("count > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.coalesce(F.col("a.valid_to"), F.lit("9999-01-01").cast("timestamp"))
                         > F.col("b.valid_from")))
    assert overlaps.count() == 0


def test_redelivery_and_arrival_order_do_not_matter(spark, root):
    cdc = spark.read.parquet(f"{root}/customer_cdc.parquet")
    shuffled = cdc.unionByName(cdc.sample(0.3, seed=7)).repartition(5, F.rand(3))
    base = cu.build_current_state(cu.build_changes(cdc))
    again = cu.build_current_state(cu.build_changes(shuffled))
    assert sorted(base.collect()) == sorted(again.collect())


def test_snapshot_after_last_change_equals_current(spark, root):
    late = cu.customer_snapshot_as_of(spark, root, as_of="2030-01-01 00:00:00")
    assert sorted(late.collect()) == sorted(cu.build_current_state(cu.load_changes(spark, root)).collect())


def test_type2_batch_is_idempotent(spark, root):
    once = cu.dim_customer_scd2_batch(spark, root)
    updates = cu.build_latest_images(cu.load_changes(spark, root))
    twice = type2_merge(once, updates, "customer_id", list(cu.IMAGE), F.lit(cu.AS_OF).cast("date"),
                        sk="customer_key")
    assert sorted(once.collect()) == sorted(twice.collect())
    seeded = once.filter(F.col("valid_from") < F.lit(cu.AS_OF).cast("date"))
    assert seeded.filter(F.col("customer_key") != F.col("customer_id")).count() == 0


def test_restore_brings_back_earlier_state(spark, root):
    changes = cu.load_changes(spark, root)
    current = cu.build_current_state(changes).drop("last_ts_ms")
    earlier = cu.customer_snapshot_as_of(spark, root).drop("last_ts_ms")
    feed = cu.customer_restore(spark, root)
    gone = feed.filter(F.col("_change_type").isin("delete", "update_preimage")).select("customer_id")
    added = feed.filter(F.col("_change_type").isin("insert", "update_postimage")).drop("_change_type")
    applied = current.join(gone, "customer_id", "left_anti").unionByName(added)
    assert sorted(applied.collect()) == sorted(earlier.collect())


def test_product_keys_stay_stable_when_products_are_added(spark, root):
    products = spark.read.parquet(f"{root}/products.parquet")
    first = cu.build_product_dimension(products.filter(F.col("product_id") % 2 == 0))
    both = cu.build_product_dimension(products)
    moved = first.alias("a").join(both.alias("b"), "product_id").filter(F.col("a.product_key") != F.col("b.product_key"))
    assert moved.count() == 0
    assert both.select("product_key").distinct().count() == both.count() == products.count()
    assert both.filter(F.col("product_key") <= 0).count() == 0


def test_delete_closes_and_reopen_starts_new_version(spark):
    # Made-up change rows for one key: create, same image again, update, delete, re-create.
    rows = [("c", 1, 1000, "A"), ("u", 1, 2000, "A"), ("u", 1, 3000, "B"), ("d", 1, 4000, None),
            ("c", 1, 5000, "C")]
    df = spark.createDataFrame(rows, "op string, customer_id long, ts_ms long, city string").withColumn(
        "change_ts", F.timestamp_millis("ts_ms"))
    h = history_from_changes(df, "customer_id", ["ts_ms"], ["city"], "change_ts",
                             F.floor(F.col("ts_ms") / 2500), op="op", delete="d")
    got = sorted((r.city, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.is_current)
                 for r in h.collect())
    assert got == [("A", 1.0, 3.0, False), ("B", 3.0, 4.0, False), ("C", 5.0, None, True)]
