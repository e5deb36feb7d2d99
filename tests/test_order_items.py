import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import order_items as oi
from tests.oracle import assert_matches_sql

CASES = [
    (oi.order_items_flatten, oi.ORDER_ITEMS_FLATTEN_SQL),
    (oi.order_payload_totals, oi.ORDER_PAYLOAD_TOTALS_SQL),
    (oi.order_payload_validate, oi.ORDER_PAYLOAD_VALIDATE_SQL),
    (oi.email_match_join, oi.EMAIL_MATCH_JOIN_SQL),
    (oi.order_junk_dimension, oi.ORDER_JUNK_DIMENSION_SQL),
    (oi.order_product_bridge, oi.ORDER_PRODUCT_BRIDGE_SQL),
    (oi.order_reference_check, oi.ORDER_REFERENCE_CHECK_SQL),
    (oi.top_products_qualified, oi.TOP_PRODUCTS_QUALIFIED_SQL),
    (oi.unsold_active_products, oi.UNSOLD_ACTIVE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, fn, sql):
    assert_matches_sql(fn(spark, root), sql, root)


def test_truncated_payload_gives_no_items(spark):
    # Made-up payloads for the test: one whole, one cut off mid-array, one not an object.
    df = spark.createDataFrame(
        [(1, '{"customer_email":" A@B.COM ","items":[{"product_id":7,"quantity":2,"unit_price":1.50}]}'),
         (2, '{"customer_email":"x@y.z","items":[{"product_id":8,"quantity":1'),
         (3, '[1, 2, 3]'),
         (4, None)], "order_id long, payload string")
    rows = oi.build_items(df.withColumn("p", oi.parse_payload(F.col("payload")))).collect()
    assert [(r.order_id, r.item_pos, r.product_id, r.customer_email) for r in rows] == [(1, 0, 7, "a@b.com")]


def test_normalize_writes_entities(spark, root, scratch):
    orders = oi.normalize_order_entities(spark, root, out_dir=scratch)
    emails = spark.read.parquet(os.path.join(scratch, "email"))
    assert emails.count() == emails.select("email_id").distinct().count()
    assert orders.count() == orders.select("order_id").distinct().count()
    linked = orders.filter(F.col("email_id").isNotNull()).join(emails, "email_id", "left_anti").count()
    assert linked == 0
    assert spark.read.parquet(os.path.join(scratch, "order_item")).count() == oi.order_items_flatten(spark, root).count()
