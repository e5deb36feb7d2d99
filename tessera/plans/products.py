"""What products sell together, and what they earn beside the stock that they tie up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import initcap_trimmed
from tessera.plans.order_items import ITEMS_SQL, build_items
from tessera.plans.sales_load import MERGED_ORDERS_SQL, merged_orders
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table


def frequently_bought_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each product the ``k`` products that share the most completed orders with it.

    Pairs are formed inside each order's own item list and counted before they are shuffled, once for both directions.
    """
    done = merged_orders(spark, root, payload=True).filter("status = 'completed'")
    bought = F.filter("p.items", lambda item: (item["quantity"] > 0) & item["product_id"].isNotNull())
    basket = F.array_sort(F.array_distinct(F.transform(bought, lambda item: item["product_id"])))
    baskets = write_table(done.select(basket.alias("basket")).filter(F.size("basket") > 0), work_path(spark, "baskets"))
    total = baskets.count()
    single = baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("baskets"))

    first = baskets.select("basket", F.posexplode("basket").alias("at", "a"))
    pairs = (first.select("a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("baskets_together")))
    both = pairs.toDF("product_id", "other_product_id", "baskets_together").unionByName(
        pairs.toDF("other_product_id", "product_id", "baskets_together"))
    best = Window.partitionBy("product_id").orderBy(F.col("baskets_together").desc(), "other_product_id")
    top = both.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
    other = single.toDF("other_product_id", "other_baskets")
    together = F.col("baskets_together").cast("double")
    return top.join(single, "product_id").join(other, "other_product_id").select(
        "product_id", "other_product_id", "position", "baskets_together", (together / F.col("baskets")).alias("confidence"),
        (together * F.lit(total) / (F.col("baskets").cast("double") * F.col("other_baskets"))).alias("lift"))


_MERGED_ITEMS_SQL = f"{MERGED_ORDERS_SQL}, {ITEMS_SQL.replace('silver_full', 'merged')}"

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""WITH {_MERGED_ITEMS_SQL},
b AS (SELECT DISTINCT order_id, product_id FROM items JOIN merged USING (order_id)
      WHERE status = 'completed' AND quantity > 0 AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS baskets_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets_together DESC, other_product_id)::INT AS position FROM t)
SELECT r.*, baskets_together / n.n AS confidence, baskets_together / n.n / (o.n / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN n USING (product_id) JOIN n o ON o.product_id = other_product_id WHERE position <= 5
"""


def profit_beside_stock(spark: SparkSession, root: str, stock: DataFrame) -> DataFrame:
    """Units sold, profit and closing stock per quarter and product category.

    ``stock`` has the columns product_id, month_end (a date) and stock_on_hand. Sales and stock are summed apart and meet
    only as totals, so neither multiplies the other. Quarters without a sale are left out.
    """
    products = read_table(spark, root, "products").select(
        "product_id", "unit_cost", F.coalesce(initcap_trimmed("category"), F.lit("Unknown")).alias("category"))
    done = merged_orders(spark, root, payload=True).filter("status = 'completed' and order_date is not null")
    lines = build_items(done, keep=("order_date",)).filter("quantity > 0 and unit_price is not null").join(products, "product_id")
    price = F.col("unit_price").cast("double") * (1 - F.coalesce("discount_pct", F.lit(0.0)))
    sales = lines.groupBy(F.trunc("order_date", "quarter").alias("quarter_start"), "category").agg(
        F.sum("quantity").alias("units_sold"), F.sum(F.col("quantity") * (price - F.col("unit_cost").cast("double"))).alias("profit"))
    sales = write_table(sales, work_path(spark, "quarter_sales"))

    closing = stock.filter(F.month("month_end") % 3 == 0).join(products, "product_id")
    held = closing.groupBy(F.trunc("month_end", "quarter").alias("quarter_start"), "category").agg(
        F.sum("stock_on_hand").cast("long").alias("closing_stock"),
        F.sum(F.col("stock_on_hand") * F.col("unit_cost")).cast("decimal(22,2)").alias("closing_stock_value"))
    return (held.join(sales.select("quarter_start").distinct(), "quarter_start", "left_semi")
            .join(sales, ["quarter_start", "category"], "left")
            .select("quarter_start", "category", F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
                    F.coalesce("profit", F.lit(0.0)).alias("profit"), "closing_stock", "closing_stock_value"))


#: Expects a view ``stock`` with the columns of the argument of the same name.
PROFIT_BESIDE_STOCK_SQL = f"""WITH {_MERGED_ITEMS_SQL},
c AS (SELECT product_id, unit_cost, CASE WHEN category IS NULL THEN 'Unknown' ELSE list_aggregate(list_transform(
        string_split(lower(trim(category)), ' '), lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ') END AS category FROM products),
s AS (SELECT date_trunc('quarter', m.order_date)::DATE AS quarter_start, category, sum(quantity)::BIGINT AS units_sold,
             sum(quantity * (unit_price::DOUBLE * (1 - coalesce(discount_pct, 0)) - unit_cost::DOUBLE)) AS profit
      FROM items JOIN merged m USING (order_id) JOIN c USING (product_id)
      WHERE status = 'completed' AND m.order_date IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL GROUP BY 1, 2),
h AS (SELECT date_trunc('quarter', month_end)::DATE AS quarter_start, category, sum(stock_on_hand)::BIGINT AS closing_stock,
             sum(stock_on_hand * unit_cost)::DECIMAL(22,2) AS closing_stock_value
      FROM stock JOIN c USING (product_id) WHERE month(month_end) IN (3, 6, 9, 12) GROUP BY 1, 2)
SELECT quarter_start, category, coalesce(units_sold, 0) AS units_sold, coalesce(profit, 0) AS profit, closing_stock, closing_stock_value
FROM h LEFT JOIN s USING (quarter_start, category) WHERE quarter_start IN (SELECT quarter_start FROM s)
"""
