import pytest

from tessera.operators.key_registry import assigned_keys
from tessera.plans import ride_star
from tessera.plans.refresh_order import TABLE_REFRESH_ORDER_SQL, refresh_waves, table_refresh_order
from tessera.sources.tables import read_table
from tests.oracle import assert_matches_sql, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_driver_dimension_matches_sql(spark, data_root, name):
    assert assert_matches_sql(ride_star.ride_star_load(spark, data_root(name)), ride_star.RIDE_STAR_LOAD_SQL, data_root(name)) > 0


def test_facts_name_the_right_people_and_repeated_loads_change_nothing(spark, data_root, scratch):
    rides = read_table(spark, data_root("sf0.001"), "rides")
    states = []
    for _ in range(2):
        ride_star.load_by_month(rides, scratch)
        facts = spark.read.parquet(f"{scratch}/rides")
        states.append(spark_rows(facts.select("ride_id", "driver_key", "rider_key", "fare_amount")))
    assert states[0] == states[1]
    for who in ride_star.PEOPLE:
        facts = facts.join(assigned_keys(spark, f"{scratch}/{who}s", rides.select(f"{who}_id").schema, f"{who}_key").drop("run"), f"{who}_key")
    assert facts.count() == rides.select("ride_id").distinct().count()
    assert facts.select("ride_id", "driver_id", "rider_id").exceptAll(rides.select("ride_id", "driver_id", "rider_id")).isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refresh_order_matches_sql(spark, data_root, name):
    assert assert_matches_sql(table_refresh_order(spark, data_root(name)), TABLE_REFRESH_ORDER_SQL, data_root(name)) > 0


def test_circles_of_tables_are_refreshed_together(spark, scratch):
    links = [("b", "a"), ("a", "B"), ("b", "c"), ("c", "d"), ("d", "c"), (None, "e"), ("e", None), ("d", "z"), ("z", "z"), ("a", "z")]
    got = refresh_waves(spark.createDataFrame(links, "source_table string, target_table string"), scratch)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "a", 2), ("b", 1, "a", 2), ("c", 2, "c", 2), ("d", 2, "c", 2), ("e", 1, "e", 1), ("z", 3, "z", 1)]
