import pytest

from tessera.operators.quality import FAIL, Rule, RuleViolation, enforce_fail_rules, rule_report
from tessera.plans import orders
from tessera.sources.tables import read_if_present, read_table
from tests.oracle import assert_matches_sql


def test_silver_matches_sql(spark, root):
    n = assert_matches_sql(orders.orders_silver_clean(spark, root), orders.ORDERS_SILVER_CLEAN_SQL, root)
    assert n > 0


def test_gold_matches_sql(spark, root):
    assert assert_matches_sql(orders.gold_daily_revenue(spark, root), orders.GOLD_DAILY_REVENUE_SQL, root) > 0


def test_expectations_report(spark, root):
    assert_matches_sql(orders.order_expectations_report(spark, root), orders.ORDER_EXPECTATIONS_REPORT_SQL, root)


def test_quarantine(spark, root):
    assert_matches_sql(orders.order_quarantine(spark, root), orders.ORDER_QUARANTINE_SQL, root)


def test_rules_are_counted_while_rows_are_written(spark, data_root, scratch):
    raw = read_table(spark, data_root("odd"), "raw_orders")
    tables = orders.write_checked_orders(raw, f"{scratch}/orders")
    expected = rule_report(orders.typed_orders(raw), orders.expectation_rules())
    assert sorted(tables["rule_metrics"].collect()) == sorted(expected.collect())
    good, bad = orders.split_quarantine(orders.typed_orders(raw), orders.drop_rules())
    assert bad.exceptAll(tables["quarantine"].select(*bad.columns)).isEmpty() and bad.count() == tables["quarantine"].count() > 0
    assert tables["silver_orders"].count() == good.select("order_id").distinct().count()


def test_no_rows_and_no_dropped_rows(spark, data_root, scratch):
    raw = read_table(spark, data_root("odd"), "raw_orders").limit(0)
    tables = orders.write_checked_orders(raw, f"{scratch}/orders")
    assert {(r.total, r.failed) for r in tables["rule_metrics"].collect()} == {(0, 0)}
    assert tables["quarantine"].isEmpty() and tables["silver_orders"].isEmpty()


@pytest.mark.parametrize("breach", [False, True])
def test_broken_fail_rule_writes_nothing_but_reports(spark, data_root, scratch, monkeypatch, breach):
    raw = read_table(spark, data_root("sf0.001"), "raw_orders").dropna(subset=["order_id"])
    if breach:  # one made-up row without an order id
        raw = raw.unionByName(spark.createDataFrame([(None,) * len(raw.columns)], raw.schema))
    raw.write.parquet(f"{scratch}/raw_orders.parquet")
    monkeypatch.setattr(orders, "work_path", lambda spark, name: f"{scratch}/{name}")
    report = {r.rule: r for r in orders.order_expectations_report(spark, scratch).collect()}
    assert report["no_schema_breach"].failed == breach and report["no_schema_breach"].total == raw.count()
    assert (read_if_present(spark, f"{scratch}/order_expectations/silver_orders") is None) == breach


def test_fail_rules_name_what_broke(spark):
    rows = spark.range(3)
    enforce_fail_rules(rows, [Rule("small", rows["id"] < 3, FAIL), Rule("never", rows["id"] < 0)])
    with pytest.raises(RuleViolation, match="tiny"):
        enforce_fail_rules(rows, [Rule("tiny", rows["id"] < 2, FAIL)])
