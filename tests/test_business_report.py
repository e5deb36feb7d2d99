import pytest
from pyspark.sql import functions as F

from tessera.operators.layout import interleaved_key, share_read, write_interleaved
from tessera.operators.measures import Model, Relation
from tessera.plans import business_report as b
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name):
    assert assert_matches_sql(b.monthly_business_report(spark, data_root(name)), b.MONTHLY_BUSINESS_REPORT_SQL, data_root(name)) > 0


def test_months_and_regions_of_lines_need_no_join(spark, root):
    model = b.sales_model(spark, root)
    regions = model.evaluate({"month": F.trunc("order_date", "month"), "region": b.SECTIONS["region"]}, list(model.measures))
    assert "Join" not in regions._jdf.queryExecution().optimizedPlan().toString()
    same = model.evaluate({"month": F.trunc("order_date", "month"), "region": "orders.region"}, list(model.measures))
    assert regions.exceptAll(same).isEmpty() and regions.count() == same.count() > 0


def test_only_tables_on_the_way_to_the_attributes_are_joined(spark):
    fact = spark.createDataFrame([(1, 10), (1, 20), (2, 5), (9, 1)], "product long, amount long")
    products = spark.createDataFrame([(1, 7), (2, 8)], "id long, brand long")
    brands = spark.createDataFrame([(7, "x"), (8, None)], "id long, name string")
    model = Model(fact, {"product": Relation(products, "id", "product"), "brand": Relation(brands, "id", "brand", "product")}, {"total": F.sum("amount")})
    assert sorted(map(tuple, model.evaluate({"b": "brand.name"}, ["total"]).collect()), key=str) == [("x", 30), (None, 6)]
    whole = model.evaluate({}, ["total"])
    assert whole.first().total == 36 and "Join" not in whole._jdf.queryExecution().optimizedPlan().toString()


def test_filters_on_either_column_skip_most_files(spark, root, scratch):
    report = {r.column_name: r for r in b.sales_fact_two_way_layout(spark, root).collect()}
    assert all(16 <= r.files <= 100 and r.mean_share_read <= 0.5 for r in report.values()) and len(report) == 2
    rows = spark.range(5000).select((F.col("id") % 71).alias("a"), F.pmod(F.xxhash64("id"), F.lit(90)).alias("b"))
    rows = rows.unionByName(rows.limit(3).select(F.lit(None).cast("long").alias("a"), "b"))
    table = write_interleaved(rows, ["a", "b"], f"{scratch}/table", 25)
    assert table.exceptAll(rows).isEmpty() and table.count() == rows.count()
    sizes = [r["count"] for r in table.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) == 25 and max(sizes) <= min(sizes) + 1
    assert all(r.mean_share_read < 0.5 for r in share_read(table, ["a", "b"]).collect())


def counted(df, column):
    """``df`` with a count of how many times a row's ``column`` was computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def see(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(see, df.schema[column].dataType).asNondeterministic()(column)), seen


def test_rows_to_lay_out_are_computed_once(spark, scratch):
    rows, seen = counted(spark.range(3000).select((F.col("id") % 71).alias("a"), F.pmod(F.xxhash64("id"), F.lit(90)).alias("b")), "a")
    assert write_interleaved(rows, ["a", "b"], f"{scratch}/table", 20).count() == seen.value == 3000


def test_interleaved_key_takes_the_bits_of_the_range_numbers_in_turn(spark):
    rows = spark.createDataFrame([(v, 10.0 * v) for v in range(8)] + [(None, 75.0), (-5, None)], "a long, b double")
    bounds = rows.select(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000) for c in rows.columns]).first()
    for r in rows.withColumn("key", interleaved_key(rows, ["a", "b"], bits=2)).collect():
        a, b_ = (sum(x <= v for x in inner) if v is not None else 0 for v, inner in zip((r.a, r.b), bounds))
        assert r.key == (a & 1) + 2 * (b_ & 1) + 4 * (a >> 1) + 8 * (b_ >> 1)
