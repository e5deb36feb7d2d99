import pytest
from pyspark.sql import functions as F

from tessera.plans import governance as g
from tessera.plans.orders import load_silver


def test_masking_by_group(spark):
    # Made-up customer rows, not real people.
    rows = [(1, "4111 1111-1111 1234", " Ann@Mail.example", "(555) 123-9876", 50000.0),
            (2, None, "no-at-sign", None, None)]
    df = spark.createDataFrame(rows, "customer_id long, card_number string, email string, phone string, annual_income double")
    pay = {r.customer_id: r for r in g.mask_customers(df, "payment").collect()}
    fraud = {r.customer_id: r for r in g.mask_customers(df, "fraud").collect()}
    ana = {r.customer_id: r for r in g.mask_customers(df, "analyst").collect()}
    assert pay[1].card == "4111111111111234" and pay[1].annual_income == 50000.0 and pay[1].phone == "(555) 123-9876"
    assert fraud[1].card == "************1234" and fraud[1].phone == "XXX-XXX-9876" and fraud[1].annual_income is None
    assert ana[1].card is None and ana[1].email == " ***@Mail.example" and ana[2].email is None
    assert fraud[2].card is None and fraud[2].phone is None


def test_row_policy_rules(spark, data_root):
    root = data_root("sf0.01")
    silver = load_silver(spark, root)
    admins = g.row_policy_orders(spark, root, g.Principal(groups=("admins", "region_EAST")))
    assert admins.count() == silver.count()
    recent = g.row_policy_orders(spark, root, g.Principal(groups=("sales", "recent")))
    assert recent.count() == silver.filter(F.col("order_date") >= "2024-06-01").count()
    own = g.row_policy_orders(spark, root, g.Principal(groups=("sales",), customer_id=7))
    assert own.count() == silver.filter(F.col("customer_id") == 7).count()
    assert g.row_policy_orders(spark, root, g.Principal(groups=("sales",))).count() == 0
    assert g.row_entitlements_orders(spark, root, "nobody@corp.example").count() == 0
    assert (g.row_entitlements_orders(spark, root, "m@corp.example").count()
            == silver.filter(F.col("region").isNotNull()).count())
