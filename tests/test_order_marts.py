from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import udfs
from tessera.plans import order_marts as m
from tessera.plans.orders import load_silver
from tests.oracle import assert_matches_sql

CASES = [
    (m.high_value_customers, m.HIGH_VALUE_CUSTOMERS_SQL),
    (m.above_average_customers, m.ABOVE_AVERAGE_CUSTOMERS_SQL),
    (m.order_value_tiers, m.ORDER_VALUE_TIERS_SQL),
    (m.customer_key_skew, m.CUSTOMER_KEY_SKEW_SQL),
    (m.customer_revenue_skew_safe, m.CUSTOMER_REVENUE_SKEW_SAFE_SQL),
    (m.orders_customers_skew_join, m.ORDERS_CUSTOMERS_SKEW_JOIN_SQL),
    (m.revenue_rollup, m.REVENUE_ROLLUP_SQL),
    (m.revenue_cube, m.REVENUE_CUBE_SQL),
    (m.status_pivot, m.STATUS_PIVOT_SQL),
    (m.revenue_ytd, m.REVENUE_YTD_SQL),
    (m.revenue_prior_period, m.REVENUE_PRIOR_PERIOD_SQL),
    (m.monthly_revenue_growth, m.MONTHLY_REVENUE_GROWTH_SQL),
    (m.region_share_of_total, m.REGION_SHARE_OF_TOTAL_SQL),
    (m.revenue_change_check, m.REVENUE_CHANGE_CHECK_SQL),
    (m.sales_returns_drill_across, m.SALES_RETURNS_DRILL_ACROSS_SQL),
    (m.top_customers_per_region, m.TOP_CUSTOMERS_PER_REGION_SQL),
    (m.top_n_customer_revenue, m.TOP_N_CUSTOMER_REVENUE_SQL),
    (m.what_if_discount, m.WHAT_IF_DISCOUNT_SQL),
    (m.customer_order_sequence, m.CUSTOMER_ORDER_SEQUENCE_SQL),
    (m.page_through_orders, m.PAGE_THROUGH_ORDERS_SQL),
    (m.orders_delete_where, m.ORDERS_DELETE_WHERE_SQL),
    (m.orders_update_where, m.ORDERS_UPDATE_WHERE_SQL),
    (m.lambda_revenue_view, m.LAMBDA_REVENUE_VIEW_SQL),
    (m.refresh_recent_revenue, m.REFRESH_RECENT_REVENUE_SQL),
    (m.orders_local_business_day, m.ORDERS_LOCAL_BUSINESS_DAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, fn, sql):
    assert_matches_sql(fn(spark, root), sql, root)


@pytest.mark.parametrize("method", [m for m in m.TIER_METHODS if m != "builtin"])
def test_value_tier_forms_match_sql(spark, root, method):
    assert_matches_sql(m.order_value_tiers(spark, root, method), m.ORDER_VALUE_TIERS_SQL, root)


def test_value_tier_forms_on_odd_amounts(spark):
    # Made-up amounts on and around the tier bounds, plus a null and a negative.
    amounts = [None, "0.00", "999.99", "1000.00", "1000.01", "10000.00", "10000.01", "-5.00", "123456789.99"]
    expected = ["Low", "Low", "Low", "Low", "Medium", "Medium", "High", "Low", "High"]
    df = spark.createDataFrame([(i, None if a is None else Decimal(a)) for i, a in enumerate(amounts)],
                               "id INT, amount DECIMAL(12,2)")
    name = udfs.register_value_tier_function(spark)
    got = df.select("id", udfs.value_tier(F.col("amount")).alias("b"), udfs.value_tier_udf("amount").alias("u"),
                    udfs.value_tier_vectorized("amount").alias("v"),
                    F.call_function(name, F.col("amount")).alias("s"))
    batches = {r["id"]: r["tier"] for r in udfs.with_value_tier_batches(df).collect()}
    rows = got.collect()
    assert len(rows) == len(amounts)
    for r in rows:
        assert r["b"] == r["u"] == r["v"] == r["s"] == batches[r["id"]] == expected[r["id"]]


def test_run_sql_binds_values_not_text(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b'; DROP")], "id INT, name STRING")
    out = udfs.run_sql(spark, "SELECT id FROM {t} WHERE name = :name", {"t": df}, {"name": "b'; DROP"})
    assert [r["id"] for r in out.collect()] == [2]


def test_approx_buyers_close_to_exact(spark, root):
    approx = m.daily_unique_buyers_approx(spark, root)
    done = load_silver(spark, root).filter((F.col("status") == "completed") & F.col("order_date").isNotNull())
    exact = done.groupBy(F.col("order_date").alias("report_date"), "region").agg(
        F.count_distinct("customer_id").alias("exact_buyers"), F.count("*").alias("n"))
    rows = approx.join(exact, ["report_date", "region"], "full").collect()
    assert rows and all(r["approx_buyers"] is not None and r["n"] == r["exact_orders"] for r in rows)
    errs = [abs(r["approx_buyers"] - r["exact_buyers"]) / max(r["exact_buyers"], 1) for r in rows]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("fn, sql", [(m.customer_revenue_skew_safe, m.CUSTOMER_REVENUE_SKEW_SAFE_SQL),
                                     (m.orders_customers_skew_join, m.ORDERS_CUSTOMERS_SKEW_JOIN_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salted_forms_match_sql(spark, data_root, fn, sql, folder):
    assert assert_matches_sql(fn(spark, data_root(folder), salts=7), sql, data_root(folder)) > 0
