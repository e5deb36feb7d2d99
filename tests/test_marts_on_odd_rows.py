import pytest

from tessera.plans import identity, ml, products, sales_load, sensors, shipping, web_logs
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (sales_load.incremental_sales_refresh, sales_load.INCREMENTAL_SALES_REFRESH_SQL),
    (products.frequently_bought_together, products.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (identity.customer_identity_groups, identity.CUSTOMER_IDENTITY_GROUPS_SQL),
    (shipping.shipping_latency_fact, shipping.SHIPPING_LATENCY_FACT_SQL),
    (web_logs.checkout_funnel, web_logs.CHECKOUT_FUNNEL_SQL),
    (sensors.sensor_alert_episodes, sensors.SENSOR_ALERT_EPISODES_SQL),
    (ml.return_risk_training_set, ml.RETURN_RISK_TRAINING_SET_SQL),
])
def test_matches_sql(spark, data_root, job, sql, name):
    assert assert_matches_sql(job(spark, data_root(name)), sql, data_root(name)) > 0
