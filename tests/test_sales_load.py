import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.plans import sales_load
from tessera.plans.orders import build_gold_daily_revenue
from tessera.sources.tables import read_table
from tests.oracle import assert_matches_sql


def _same(left, right):
    left = left.select(*right.columns)
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_stopped_load_goes_on_and_equals_a_load_of_all_rows(spark, data_root, scratch, monkeypatch):
    root = data_root("sf0.001")
    raw = read_table(spark, root, "raw_orders")
    build = sales_load.build_gold_daily_revenue
    runs = []

    def stop_in_third_run(orders):
        runs.append(1)
        if len(runs) == 3:
            raise RuntimeError("stopped")
        return build(orders)

    monkeypatch.setattr(sales_load, "build_gold_daily_revenue", stop_in_third_run)
    with pytest.raises(RuntimeError, match="stopped"):
        sales_load.load_by_month(raw, scratch)
    log = sales_load.load_by_month(raw, scratch)
    assert assert_matches_sql(log, sales_load.INCREMENTAL_SALES_REFRESH_SQL, root) == len(runs) - 1

    last = log.agg(F.max("run_month")).first()[0]
    _same(sales_load.silver_after(spark, scratch, last), sales_load.merged_orders(spark, root))
    _same(sales_load.gold_after(spark, scratch, last), build_gold_daily_revenue(sales_load.merged_orders(spark, root)))


def test_a_run_writes_only_months_in_which_orders_changed(spark, scratch):
    def order(order_id, day, landed, amount="10.00"):  # made up for the test
        return (str(order_id), "7", amount, "NORTH", "completed", f"{day} 10:00:00", None, "file", landed)

    columns = "order_id string, customer_id string, amount string, region string, status string, order_timestamp string, payload string, _source_file string, _ingested_at timestamp"
    raw = spark.createDataFrame([
        order(1, "2024-01-05", dt.datetime(2024, 1, 31)), order(2, "2024-01-06", dt.datetime(2024, 1, 31)), order(3, "2023-12-30", dt.datetime(2024, 1, 31)),
        order(4, "2024-02-01", dt.datetime(2024, 2, 3)), order(3, "2024-02-02", dt.datetime(2024, 2, 4)), order(5, "no date", dt.datetime(2024, 2, 5))], columns)
    sales_load.load_by_month(raw, scratch)
    written = {p.name for p in Path(f"{scratch}/silver/run_month=2024-02-01").glob("order_month=*")}
    assert written == {"order_month=2024-02", "order_month=none"}  # order 3 left December, which is now empty; January stays as it was
    rows = sales_load.silver_after(spark, scratch, dt.date(2024, 2, 1)).collect()
    assert sorted((r.order_id, str(r.order_date)) for r in rows) == [
        (1, "2024-01-05"), (2, "2024-01-06"), (3, "2024-02-02"), (4, "2024-02-01"), (5, "None")]
