"""Rows with one wrong value lose that value, not the row or the job. All rows here are made up for the tests."""

import pytest

from tessera.functions.web import log_timestamp
from tessera.plans.order_items import PAYLOAD_SCHEMA, parse_payload
from tessera.plans.orders import orders_silver_clean, write_silver_orders
from tessera.operators.quality import RuleViolation
from tessera.sources.tables import RAW_ORDERS_SCHEMA, read_if_present
from tessera.streaming.jobs import big_order_alerts


def test_mistyped_payload_field_is_null_alone(spark):
    payloads = ['{"items":[{"product_id":7,"quantity":"two","unit_price":1.5}],"discount_pct":"abc"}', '{"items":"none"}', '{"items":[']
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string").select(parse_payload("payload", PAYLOAD_SCHEMA).alias("p")).collect()
    item = rows[0].p["items"][0]
    assert (item.product_id, item.quantity, float(item.unit_price), rows[0].p.discount_pct) == (7, None, 1.5, None)
    assert rows[1].p is not None and rows[1].p["items"] is None
    assert rows[2].p is None


def test_impossible_log_date_is_null(spark):
    lines = spark.createDataFrame([("2024-13-45 00:00:00,000 ERROR [a] b",)], "line string")
    assert lines.select(log_timestamp("line")).first()[0] is None


def test_no_alerts_give_an_empty_table(spark, data_root):
    assert big_order_alerts(spark, data_root("sf0.001")).count() == 0


def test_only_a_missing_path_counts_as_nothing_yet(spark, scratch):
    assert read_if_present(spark, f"{scratch}/none") is None
    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/text")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        read_if_present(spark, f"{scratch}/text").count()


def test_silver_stops_before_any_write(spark, scratch):
    rows = spark.createDataFrame([(None,) * 9], RAW_ORDERS_SCHEMA)
    rows.write.parquet(f"{scratch}/raw_orders.parquet")
    with pytest.raises(RuleViolation):
        write_silver_orders(spark, scratch, f"{scratch}/out")
    assert read_if_present(spark, f"{scratch}/out/silver_orders") is None


def test_silver_rerun_gives_the_same_rows(spark, root):
    first, second = orders_silver_clean(spark, root), orders_silver_clean(spark, root)
    assert first.exceptAll(second).isEmpty() and first.count() == second.count()
