"""The monthly management report, and the model of order lines that it asks for its figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import share_read, write_interleaved
from tessera.operators.measures import Model, Relation
from tessera.plans.customers import build_history, build_product_dimension, load_changes
from tessera.plans.sales_load import merged_orders
from tessera.plans.star import build_order_lines, lines_sql, order_lines_fact_load
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

#: Sections of the report and the attribute that their members are.
SECTIONS = {"region": "region", "category": "products.category", "tier": "customers.loyalty_tier"}


def sales_model(spark: SparkSession, root: str) -> Model:
    """Lines of completed orders with a date, the tables around them, and measures for any grain."""
    folder = work_path(spark, "sales_model")
    orders = write_table(merged_orders(spark, root, payload=True).filter("status = 'completed' and order_date is not null"), f"{folder}/orders")
    customers = write_table(build_history(load_changes(spark, root)), f"{folder}/customers")
    # Lines carry what the measures and months need of their order, so that no question has to join the orders for it.
    lines = write_table(build_order_lines(spark, root, orders, customers, keep=("customer_id", "order_date")), f"{folder}/lines")
    return Model(
        fact=lines,
        relations={"orders": Relation(orders, "order_id", "order_id"),
                   "products": Relation(build_product_dimension(read_table(spark, root, "products")), "product_key", "product_key"),
                   "customers": Relation(customers, "customer_key", "customer_key")},
        measures={"revenue": F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(22,2)"), "orders": F.count_distinct("order_id"),
                  "buyers": F.count_distinct("customer_id")})


def with_growth(months: DataFrame, by: list[str]) -> DataFrame:
    """Add the average order value, the month before, the growth since then in percent, and the year to date.

    ``months`` has a row per member and month with revenue, so a member's window holds one row a month.
    """
    in_order = Window.partitionBy(*by).orderBy("month_start")
    before = F.when(F.lag("month_start").over(in_order) == F.add_months("month_start", -1), F.lag("revenue").over(in_order))
    year = Window.partitionBy(*by, F.year("month_start")).orderBy("month_start")
    revenue, prior = F.col("revenue").cast("double"), F.col("prior_revenue").cast("double")
    return months.withColumn("prior_revenue", before).select(
        *months.columns, (revenue / F.col("orders")).alias("avg_order_value"), "prior_revenue",
        F.when(prior != 0, 100 * (revenue - prior) / prior).alias("growth_pct"), F.sum("revenue").over(year).cast("decimal(22,2)").alias("revenue_ytd"))


def monthly_business_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, buyers and growth per month, in total and by region, product category and customer tier."""
    model, month = sales_model(spark, root), F.trunc("order_date", "month")
    sections = [model.evaluate({"month_start": month}, list(model.measures)).withColumn("member", F.lit("All")).withColumn("section", F.lit("total"))]
    for section, attribute in SECTIONS.items():
        member = F.coalesce(F.col(f"`{attribute}`"), F.lit("Unknown"))
        sections.append(model.evaluate({"month_start": month, "member": member}, list(model.measures), uses=(attribute,)).withColumn("section", F.lit(section)))
    months = reduce(DataFrame.unionByName, sections).select("section", "member", "month_start", *model.measures)
    return with_growth(months, ["section", "member"])


MONTHLY_BUSINESS_REPORT_SQL = f"""{lines_sql()},
f AS (SELECT l.*, s.customer_id, date_trunc('month', s.order_date)::DATE AS month_start, coalesce(l.region, 'Unknown') AS reg,
             coalesce(pd.category, 'Unknown') AS cat, coalesce(h.loyalty_tier, 'Unknown') AS tier
      FROM lines l JOIN silver s USING (order_id) LEFT JOIN pd USING (product_key) LEFT JOIN hk h USING (customer_key)
      WHERE s.status = 'completed' AND s.order_date IS NOT NULL),
u AS (SELECT 'total' AS section, 'All' AS member, * FROM f UNION ALL SELECT 'region', reg, * FROM f
      UNION ALL SELECT 'category', cat, * FROM f UNION ALL SELECT 'tier', tier, * FROM f),
m AS (SELECT section, member, month_start, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(22,2)) AS revenue, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS buyers FROM u GROUP BY 1, 2, 3)
SELECT m.*, CAST(m.revenue AS DOUBLE) / m.orders AS avg_order_value, p.revenue AS prior_revenue,
       100 * (CAST(m.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) / nullif(CAST(p.revenue AS DOUBLE), 0) AS growth_pct,
       CAST(sum(m.revenue) OVER (PARTITION BY m.section, m.member, year(m.month_start) ORDER BY m.month_start) AS DECIMAL(22,2)) AS revenue_ytd
FROM m LEFT JOIN m p ON p.section = m.section AND p.member = m.member AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""


def sales_fact_two_way_layout(spark: SparkSession, root: str, files: int = 64) -> DataFrame:
    """Rewrite the order-line fact so that filters on the date or on the product skip most files, and report how many."""
    columns = ["date_key", "product_key"]
    return share_read(write_interleaved(order_lines_fact_load(spark, root), columns, work_path(spark, "order_lines_interleaved"), files), columns)
