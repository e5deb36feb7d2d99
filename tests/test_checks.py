import pytest

from tessera.plans import checks as c
from tests.oracle import assert_matches_sql, duck

CASES = [
    (c.customer_column_checks, c.CUSTOMER_COLUMN_CHECKS_SQL),
    (c.uniqueness_checks, c.UNIQUENESS_CHECKS_SQL),
    (c.functional_dependency_check, c.FUNCTIONAL_DEPENDENCY_CHECK_SQL),
    (c.null_profile, c.NULL_PROFILE_SQL),
    (c.order_volume_check, c.ORDER_VOLUME_CHECK_SQL),
    (c.freshness_check, c.FRESHNESS_CHECK_SQL),
    (c.bronze_silver_reconcile, c.BRONZE_SILVER_RECONCILE_SQL),
    (c.flow_quality_metrics, c.FLOW_QUALITY_METRICS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    root = data_root(folder)
    assert_matches_sql(fn(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_gate(spark, data_root, folder):
    root = data_root(folder)
    rows = {r.check_name: r for r in c.quality_gate_publish(spark, root).collect()}
    assert set(rows) == {"order_id_unique", "amount_positive", "region_accepted", "customer_not_null", "volume",
                         "freshness"}
    # Silver keeps one row per order with a positive amount and a known region.
    assert rows["order_id_unique"].passed and rows["amount_positive"].passed and rows["region_accepted"].passed
    from tessera.plans.orders import SILVER_ORDERS_SQL
    nulls = duck(root).sql(f"WITH {SILVER_ORDERS_SQL} SELECT count(*) FROM silver WHERE customer_id IS NULL").fetchall()[0][0]
    assert rows["customer_not_null"].detail == str(nulls) and rows["customer_not_null"].passed == (nulls == 0)
    published = all(r.passed for r in rows.values())
    assert all(r.published == published for r in rows.values())
