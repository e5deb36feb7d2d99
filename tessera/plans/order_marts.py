"""Order marts and BI measures built on silver orders and the gold daily revenue table.

Every query here is a function of ``(spark, root)``; the ``build_*`` functions hold the transforms so that
other jobs and streams can reuse them on their own inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.udfs import (TIER_BOUNDS, TIER_DEFAULT, register_value_tier_function, run_sql, value_tier,
                                   value_tier_udf, value_tier_vectorized, with_value_tier_batches)
from tessera.operators.ranking import sort_page, top_k_per_group
from tessera.operators.sequence import with_previous, with_running_sums
from tessera.operators.skew import aggregate_null_split, aggregate_salted, join_hot_keys, join_salted, key_skew
from tessera.plans.orders import (GOLD_DAILY_REVENUE_CTE, SILVER_ORDERS_SQL, build_gold_daily_revenue,
                                  load_silver, silver_orders)
from tessera.sources.tables import read_table

# Statuses reported as columns by the status pivot, in report order.
STATUSES = ("completed", "pending", "cancelled", "returned", "failed")
# Local business time zone of each sales region.
REGION_ZONES = {"NORTH": "Asia/Kolkata", "CENTRAL": "Asia/Kolkata", "SOUTH": "Asia/Singapore",
                "EAST": "Asia/Tokyo", "WEST": "Europe/London"}
# Discount scenarios of the what-if report.
DISCOUNT_RATES = ("0.00", "0.05", "0.10", "0.15", "0.20")


def _completed(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("status") == "completed")


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return build_gold_daily_revenue(load_silver(spark, root))


def _with_prefix(body: str) -> str:
    return f"WITH {SILVER_ORDERS_SQL}, {GOLD_DAILY_REVENUE_CTE}, {body}"


# ---------------------------------------------------------------- customers and spend

def high_value_customers(spark: SparkSession, root: str, min_spend: float = 1000) -> DataFrame:
    """Customers whose completed spend exceeds ``min_spend``, joined back to their details."""
    spend = (_completed(load_silver(spark, root)).filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("amount").alias("total_spend"),
                                         F.count(F.lit(1)).alias("order_count"))
             .filter(F.col("total_spend") > F.lit(min_spend)))
    customers = read_table(spark, root, "customers").select("customer_id", "full_name", "city", "loyalty_tier")
    return spend.join(customers, "customer_id").select(
        "customer_id", "full_name", "city", "loyalty_tier", "total_spend", "order_count")


HIGH_VALUE_CUSTOMERS_SQL = _with_prefix("""
s AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend, count(*) AS order_count
      FROM silver WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY customer_id
      HAVING sum(amount) > 1000)
SELECT s.customer_id, c.full_name, c.city, c.loyalty_tier, s.total_spend, s.order_count
FROM s JOIN customers c USING (customer_id)
""")


def above_average_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose total spend exceeds the mean single-order amount (a total against a mean order)."""
    silver = load_silver(spark, root).filter(F.col("customer_id").isNotNull())
    mean_order = silver.select(F.avg("amount")).scalar()
    totals = silver.groupBy("customer_id").agg(F.sum("amount").alias("total_spend"))
    customers = read_table(spark, root, "customers").select("customer_id", "full_name")
    return (totals.filter(F.col("total_spend") > mean_order).join(customers, "customer_id")
            .select("customer_id", "full_name", "total_spend"))


ABOVE_AVERAGE_CUSTOMERS_SQL = _with_prefix("""
s AS (SELECT * FROM silver WHERE customer_id IS NOT NULL)
SELECT c.customer_id, c.full_name, CAST(sum(s.amount) AS DECIMAL(22,2)) AS total_spend
FROM s JOIN customers c USING (customer_id)
GROUP BY c.customer_id, c.full_name
HAVING sum(s.amount) > (SELECT avg(amount) FROM s)
""")


# Ways to compute the value tier; all give the same rows, the built-in is the fast default.
TIER_METHODS = ("builtin", "python_udf", "pandas_udf", "sql_function", "sql", "batches")


def order_value_tiers(spark: SparkSession, root: str, method: str = "builtin") -> DataFrame:
    """Orders per region and first-match value tier (High above 10000, Medium above 1000, else Low).

    ``method`` picks how the tier is computed (see ``TIER_METHODS``); the UDF forms are there to show, and
    test, that each equals the built-in expression.
    """
    silver = load_silver(spark, root).select("region", "amount")
    if method == "sql":
        cases = " ".join(f"WHEN amount > :bound_{i} THEN '{name}'" for i, (_, name) in enumerate(TIER_BOUNDS))
        return run_sql(spark, f"""
            SELECT region, CASE {cases} ELSE :default END AS tier,
                   count(*) AS order_count, sum(amount) AS revenue
            FROM {{silver}} GROUP BY ALL""", {"silver": silver},
                       {**{f"bound_{i}": b for i, (b, _) in enumerate(TIER_BOUNDS)}, "default": TIER_DEFAULT})
    if method == "batches":
        tiered = with_value_tier_batches(silver)
    else:
        forms = {"builtin": value_tier, "python_udf": value_tier_udf, "pandas_udf": value_tier_vectorized,
                 "sql_function": lambda c: F.call_function(register_value_tier_function(spark), c)}
        if method not in forms:
            raise ValueError(f"unknown tier method {method!r}; expected one of {TIER_METHODS}")
        tiered = silver.withColumn("tier", forms[method](F.col("amount")))
    return tiered.groupBy("region", "tier").agg(F.count(F.lit(1)).alias("order_count"),
                                                F.sum("amount").alias("revenue"))


ORDER_VALUE_TIERS_SQL = _with_prefix("""
t AS (SELECT region, CASE WHEN amount > 10000 THEN 'High' WHEN amount > 1000 THEN 'Medium' ELSE 'Low' END AS tier,
             amount FROM silver)
SELECT region, tier, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM t GROUP BY ALL
""")


def customer_key_skew(spark: SparkSession, root: str, min_pct: float = 5) -> DataFrame:
    """Customer keys of landed orders that hold more than ``min_pct`` percent of rows."""
    raw = read_table(spark, root, "raw_orders")
    return key_skew(raw, F.trim("customer_id"), min_pct, name="customer_id")


CUSTOMER_KEY_SKEW_SQL = """
WITH k AS (SELECT trim(customer_id) AS customer_id, count(*) AS row_count FROM raw_orders GROUP BY 1)
SELECT customer_id, row_count, round(100.0 * row_count / (SELECT count(*) FROM raw_orders), 2) AS pct
FROM k WHERE row_count * 100 > 5 * (SELECT count(*) FROM raw_orders)
"""


def customer_revenue_skew_safe(spark: SparkSession, root: str, salts: int | None = None) -> DataFrame:
    """Revenue and orders per customer, NULL customers reported as 'UNKNOWN'.

    Sums and counts are combined map-side before the shuffle, so a hot customer sends one partial row
    per task; NULL keys are aggregated on their own branch. With ``salts``, each customer is first summed in that many parts.
    """
    silver = load_silver(spark, root)
    if salts:
        keyed = silver.withColumn("customer_key", F.coalesce(F.col("customer_id").cast("string"), F.lit("UNKNOWN")))
        sums = aggregate_salted(keyed, ["customer_key"], {"revenue": ("sum", "amount"), "orders": ("count", "*")}, salts, ["order_id"])
        return sums.withColumn("revenue", F.col("revenue").cast("decimal(22,2)"))
    return aggregate_null_split(silver, "customer_id",
                                [F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders")],
                                name="customer_key")


CUSTOMER_REVENUE_SKEW_SAFE_SQL = _with_prefix("""
x AS (SELECT 1)
SELECT coalesce(CAST(customer_id AS VARCHAR), 'UNKNOWN') AS customer_key,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM silver GROUP BY 1
""")


def orders_customers_skew_join(spark: SparkSession, root: str, min_pct: float = 5, salts: int | None = None) -> DataFrame:
    """Every silver order with its customer's city and tier; the hot customer joins a broadcast slice.

    With ``salts``, every customer's orders are dealt over that many parts instead, which needs no count of keys first but
    copies the customers once per part.
    """
    silver = load_silver(spark, root).select("order_id", "customer_id", "amount")
    customers = read_table(spark, root, "customers").select("customer_id", "city", "loyalty_tier")
    joined = (join_salted(silver, customers, "customer_id", salts, "left") if salts
              else join_hot_keys(silver, customers, "customer_id", "left", min_pct))
    return joined.select("order_id", "customer_id", "amount", "city", "loyalty_tier")


ORDERS_CUSTOMERS_SKEW_JOIN_SQL = _with_prefix("""
x AS (SELECT 1)
SELECT s.order_id, s.customer_id, s.amount, c.city, c.loyalty_tier
FROM silver s LEFT JOIN customers c ON s.customer_id = c.customer_id
""")


# ---------------------------------------------------------------- subtotals and reshaping

def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue by region and month with region subtotals and a grand total."""
    done = _completed(load_silver(spark, root)).withColumn("order_month", F.trunc("order_date", "month"))
    return (done.rollup("region", "order_month")
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
                 (F.grouping("region") + F.grouping("order_month")).cast("int").alias("grouping_level"))
            .select("region", "order_month", "grouping_level", "revenue", "orders"))


REVENUE_ROLLUP_SQL = _with_prefix("""
d AS (SELECT region, date_trunc('month', order_date)::DATE AS order_month, amount FROM silver WHERE status = 'completed')
SELECT region, order_month, CAST(grouping(region) + grouping(order_month) AS INTEGER) AS grouping_level,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM d GROUP BY ROLLUP (region, order_month)
""")


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Every subtotal combination of region and status over silver orders."""
    return (load_silver(spark, root).cube("region", "status")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.sum("amount").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"))
            .select("region", "status", "grouping_id", "revenue", "orders"))


REVENUE_CUBE_SQL = _with_prefix("""
x AS (SELECT 1)
SELECT region, status, CAST(2 * grouping(region) + grouping(status) AS INTEGER) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM silver GROUP BY CUBE (region, status)
""")


def status_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Order counts per region with one column per status (0 when none)."""
    counts = load_silver(spark, root).groupBy("region").pivot("status", list(STATUSES)).count()
    return counts.select("region", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in STATUSES])


STATUS_PIVOT_SQL = _with_prefix("""
x AS (SELECT 1)
SELECT region, count_if(status = 'completed') AS completed, count_if(status = 'pending') AS pending,
       count_if(status = 'cancelled') AS cancelled, count_if(status = 'returned') AS returned,
       count_if(status = 'failed') AS failed
FROM silver GROUP BY region
""")


# ---------------------------------------------------------------- time intelligence

def _daily_revenue(gold: DataFrame) -> DataFrame:
    return gold.groupBy("report_date").agg(F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"))


def revenue_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Daily completed revenue and its year-to-date running sum."""
    daily = _daily_revenue(_gold(spark, root))
    w = (Window.partitionBy(F.year("report_date")).orderBy("report_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("report_date", "revenue", F.sum("revenue").over(w).cast("decimal(22,2)").alias("ytd_revenue"))


REVENUE_YTD_SQL = _with_prefix("""
d AS (SELECT report_date, sum(total_revenue) AS revenue FROM gold GROUP BY report_date)
SELECT report_date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(report_date) ORDER BY report_date) AS DECIMAL(22,2)) AS ytd_revenue
FROM d
""")


def _monthly(gold: DataFrame, by: list[str]) -> DataFrame:
    return (gold.groupBy(*by, F.trunc("report_date", "month").alias("month_start"))
            .agg(F.sum("total_revenue").cast("decimal(22,2)").alias("revenue")))


def _growth(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNull() | (prev == 0), F.lit(None)).otherwise(
        F.round((cur - prev) * 100 / prev, 2).cast("double"))


def revenue_prior_period(spark: SparkSession, root: str) -> DataFrame:
    """Region-month revenue beside the same region's previous calendar month (never the previous row)."""
    monthly = _monthly(_gold(spark, root), ["region"])
    prev = monthly.select("region", F.add_months("month_start", 1).alias("month_start"),
                          F.col("revenue").alias("prev_revenue"))
    return (monthly.join(prev, ["region", "month_start"], "left")
            .select("region", "month_start", "revenue", "prev_revenue",
                    _growth(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct")))


REVENUE_PRIOR_PERIOD_SQL = _with_prefix("""
m AS (SELECT region, date_trunc('month', report_date)::DATE AS month_start, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue
      FROM gold GROUP BY ALL)
SELECT m.region, m.month_start, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE round(CAST((m.revenue - p.revenue) * 100 AS DOUBLE) / CAST(p.revenue AS DOUBLE), 2) END AS growth_pct
FROM m LEFT JOIN m p ON p.region = m.region AND (p.month_start + INTERVAL 1 MONTH)::DATE = m.month_start
""")


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month completed revenue change over all regions."""
    monthly = _monthly(_gold(spark, root), [])
    prev = monthly.select(F.add_months("month_start", 1).alias("month_start"), F.col("revenue").alias("prev_revenue"))
    return (monthly.join(prev, "month_start", "left")
            .select("month_start", "revenue", "prev_revenue",
                    (F.col("revenue") - F.col("prev_revenue")).cast("decimal(22,2)").alias("change"),
                    _growth(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct")))


MONTHLY_REVENUE_GROWTH_SQL = _with_prefix("""
m AS (SELECT date_trunc('month', report_date)::DATE AS month_start, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue
      FROM gold GROUP BY ALL)
SELECT m.month_start, m.revenue, p.revenue AS prev_revenue, CAST(m.revenue - p.revenue AS DECIMAL(22,2)) AS change,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE round(CAST((m.revenue - p.revenue) * 100 AS DOUBLE) / CAST(p.revenue AS DOUBLE), 2) END AS growth_pct
FROM m LEFT JOIN m p ON (p.month_start + INTERVAL 1 MONTH)::DATE = m.month_start
""")


def region_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each region-month's revenue as a share of all regions that month (the region filter removed)."""
    monthly = _monthly(_gold(spark, root), ["region"])
    totals = monthly.groupBy("month_start").agg(F.sum("revenue").cast("decimal(22,2)").alias("all_regions_revenue"))
    return (monthly.join(totals, "month_start")
            .select("region", "month_start", "revenue", "all_regions_revenue",
                    F.round(F.col("revenue") * 100 / F.col("all_regions_revenue"), 2).cast("double").alias("share_pct")))


REGION_SHARE_OF_TOTAL_SQL = _with_prefix("""
m AS (SELECT region, date_trunc('month', report_date)::DATE AS month_start, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue
      FROM gold GROUP BY ALL),
t AS (SELECT month_start, CAST(sum(revenue) AS DECIMAL(22,2)) AS all_regions_revenue FROM m GROUP BY ALL)
SELECT region, month_start, revenue, all_regions_revenue,
       round(CAST(revenue * 100 AS DOUBLE) / CAST(all_regions_revenue AS DOUBLE), 2) AS share_pct
FROM m JOIN t USING (month_start)
""")


def revenue_change_check(spark: SparkSession, root: str) -> DataFrame:
    """Days whose revenue dropped over 20% from the previous day or sits over 20% off its 7-day mean.

    Days without revenue between the first and last day count as 0. The daily series has one row per
    calendar day, so the trailing windows run over a table bounded by the number of days.
    """
    daily = _daily_revenue(_gold(spark, root))
    span = daily.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("report_date"))
    full = spine.join(daily, "report_date", "left").select(
        "report_date", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"))
    w = Window.orderBy("report_date")
    prev = F.lag("revenue").over(w)
    mean7 = F.avg(F.col("revenue").cast("double")).over(w.rowsBetween(-7, -1))
    out = full.select("report_date", "revenue", prev.alias("prev_revenue"), mean7.alias("mean_7d"))
    return out.select(
        "report_date", "revenue", "prev_revenue", "mean_7d",
        (F.col("revenue") < F.col("prev_revenue") * F.lit(0.8)).alias("drop_flag"),
        (F.abs(F.col("revenue").cast("double") - F.col("mean_7d")) > F.col("mean_7d") * 0.2).alias("deviation_flag"))


REVENUE_CHANGE_CHECK_SQL = _with_prefix("""
d AS (SELECT report_date, sum(total_revenue) AS revenue FROM gold GROUP BY report_date),
s AS (SELECT CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS report_date FROM d),
f AS (SELECT s.report_date, CAST(coalesce(d.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM s LEFT JOIN d USING (report_date)),
w AS (SELECT report_date, revenue, lag(revenue) OVER (ORDER BY report_date) AS prev_revenue,
             avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7d
      FROM f)
SELECT report_date, revenue, prev_revenue, mean_7d, revenue < prev_revenue * 0.8 AS drop_flag,
       abs(CAST(revenue AS DOUBLE) - mean_7d) > mean_7d * 0.2 AS deviation_flag
FROM w
""")


def sales_returns_drill_across(spark: SparkSession, root: str) -> DataFrame:
    """Sales and returns aggregated separately per day and region, aligned by a full join."""
    silver = load_silver(spark, root).filter(F.col("order_date").isNotNull())
    sales = (silver.filter(F.col("status") == "completed").groupBy("order_date", "region")
             .agg(F.sum("amount").alias("sales")))
    returns = (silver.filter(F.col("status") == "returned").groupBy("order_date", "region")
               .agg(F.sum("amount").alias("returns")))
    zero = F.lit(0).cast("decimal(22,2)")
    both = sales.join(returns, ["order_date", "region"], "full")
    return both.select("order_date", "region", F.coalesce("sales", zero).alias("sales"),
                       F.coalesce("returns", zero).alias("returns"),
                       (F.coalesce("sales", zero) - F.coalesce("returns", zero)).cast("decimal(22,2)").alias("net"))


SALES_RETURNS_DRILL_ACROSS_SQL = _with_prefix("""
s AS (SELECT order_date, region, sum(amount) AS sales FROM silver WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY ALL),
r AS (SELECT order_date, region, sum(amount) AS returns FROM silver WHERE status = 'returned' AND order_date IS NOT NULL GROUP BY ALL)
SELECT order_date, region, CAST(coalesce(sales, 0) AS DECIMAL(22,2)) AS sales, CAST(coalesce(returns, 0) AS DECIMAL(22,2)) AS returns,
       CAST(coalesce(sales, 0) - coalesce(returns, 0) AS DECIMAL(22,2)) AS net
FROM s FULL JOIN r USING (order_date, region)
""")


# ---------------------------------------------------------------- ranking measures

def _customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return (_completed(load_silver(spark, root)).filter(F.col("customer_id").isNotNull())
            .groupBy("region", "customer_id").agg(F.sum("amount").alias("revenue")))


def top_customers_per_region(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top ``k`` customers by completed revenue within each region, ties kept (rank 1,1,3)."""
    return top_k_per_group(_customer_revenue(spark, root), ["region"], [F.col("revenue").desc()], k)


TOP_CUSTOMERS_PER_REGION_SQL = _with_prefix("""
r AS (SELECT region, customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM silver
      WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS rnk FROM r)
WHERE rnk <= 3
""")


def top_n_customer_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Revenue of the top ``n`` customers per region (ties kept) beside the region total."""
    per = _customer_revenue(spark, root)
    top = (top_k_per_group(per, ["region"], [F.col("revenue").desc()], n)
           .groupBy("region").agg(F.sum("revenue").alias("top_n_revenue"),
                                  F.count(F.lit(1)).alias("top_customers")))
    total = per.groupBy("region").agg(F.sum("revenue").alias("region_revenue"))
    return top.join(total, "region").select(
        "region", F.col("top_n_revenue").cast("decimal(22,2)").alias("top_n_revenue"),
        F.col("region_revenue").cast("decimal(22,2)").alias("region_revenue"), "top_customers")


TOP_N_CUSTOMER_REVENUE_SQL = _with_prefix("""
r AS (SELECT region, customer_id, sum(amount) AS revenue FROM silver
      WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS rnk FROM r)
SELECT region, CAST(sum(revenue) FILTER (WHERE rnk <= 10) AS DECIMAL(22,2)) AS top_n_revenue,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS region_revenue, count(*) FILTER (WHERE rnk <= 10) AS top_customers
FROM k GROUP BY region
""")


def what_if_discount(spark: SparkSession, root: str, rates: tuple[str, ...] = DISCOUNT_RATES) -> DataFrame:
    """Completed revenue per region under each discount rate, rounded half-up to cents."""
    revenue = _completed(load_silver(spark, root)).groupBy("region").agg(F.sum("amount").alias("revenue"))
    scenarios = F.explode(F.array(*[F.lit(r).cast("decimal(4,2)") for r in rates]))
    return (revenue.select("region", "revenue", scenarios.alias("rate"))
            .select("region", "rate",
                    F.round(F.col("revenue") * (F.lit(1) - F.col("rate")), 2).cast("decimal(22,2)")
                    .alias("scenario_revenue")))


WHAT_IF_DISCOUNT_SQL = _with_prefix("""
r AS (SELECT region, sum(amount) AS revenue FROM silver WHERE status = 'completed' GROUP BY region),
s AS (SELECT CAST(unnest([0.00, 0.05, 0.10, 0.15, 0.20]) AS DECIMAL(4,2)) AS rate)
SELECT region, rate, CAST(round(revenue * (1 - rate), 2) AS DECIMAL(22,2)) AS scenario_revenue FROM r, s
""")


def customer_order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: order number, previous amount, days since previous order, running total, latest flag."""
    s = load_silver(spark, root).filter(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    # Day by day, so that the busiest customer's orders spread over many tasks.
    keys, order, day = ["customer_id"], ["order_timestamp", "order_id"], F.to_date("order_timestamp")
    rows = with_previous(s, keys, order, day, ["amount", "order_date"])
    rows = with_running_sums(rows, keys, order, day, {"order_seq": F.lit(1), "running_total": F.col("amount")})
    return rows.select(
        "order_id", "customer_id", F.col("order_seq").cast("int").alias("order_seq"), "prev_amount",
        F.date_diff("order_date", "prev_order_date").cast("int").alias("days_since_prev"),
        F.col("running_total").cast("decimal(22,2)").alias("running_total"),
        (F.col("order_seq") == F.col("total_order_seq")).alias("is_latest"))


CUSTOMER_ORDER_SEQUENCE_SQL = _with_prefix("""
s AS (SELECT * FROM silver WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL)
SELECT order_id, customer_id,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       lag(amount) OVER w AS prev_amount,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_prev,
       CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total,
       lead(order_id) OVER w IS NULL AS is_latest
FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
""")


def page_through_orders(spark: SparkSession, root: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of silver orders by amount descending, then order id."""
    s = load_silver(spark, root).select("order_id", "amount", "region")
    page = sort_page(s, [F.col("amount").desc(), F.col("order_id").asc()], offset, limit)
    return page.select(F.col("position").cast("int").alias("position"), "order_id", "amount", "region")


PAGE_THROUGH_ORDERS_SQL = _with_prefix("""
p AS (SELECT CAST(row_number() OVER (ORDER BY amount DESC, order_id ASC) AS INTEGER) AS position, order_id, amount, region
      FROM silver)
SELECT * FROM p WHERE position BETWEEN 101 AND 150
""")


# ---------------------------------------------------------------- row changes on silver

def build_delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """DELETE: rows where the predicate is TRUE go; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def build_update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE in one projection: every right-hand side reads the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
         if c in assignments else F.col(c)) for c in df.columns])


_CHANGE_COLUMNS = ("order_id", "customer_id", "amount", "region", "status", "order_date")


def orders_delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Delete cancelled orders of customers other than 1; NULL customers stay."""
    s = load_silver(spark, root).select(*_CHANGE_COLUMNS)
    return build_delete_where(s, (F.col("status") == "cancelled") & (F.col("customer_id") != 1))


ORDERS_DELETE_WHERE_SQL = _with_prefix("""
x AS (SELECT 1)
SELECT order_id, customer_id, amount, region, status, order_date FROM silver
WHERE NOT coalesce(status = 'cancelled' AND customer_id <> 1, false)
""")


def orders_update_where(spark: SparkSession, root: str) -> DataFrame:
    """Expire pending orders dated before June 2024: status 'expired' and amount 0.00."""
    s = load_silver(spark, root).select(*_CHANGE_COLUMNS)
    pred = (F.col("status") == "pending") & (F.col("order_date") < F.lit("2024-06-01").cast("date"))
    return build_update_where(s, pred, {"status": F.lit("expired"), "amount": F.lit(0).cast("decimal(12,2)")})


ORDERS_UPDATE_WHERE_SQL = _with_prefix("""
x AS (SELECT 1)
SELECT order_id, customer_id,
       CASE WHEN coalesce(status = 'pending' AND order_date < DATE '2024-06-01', false) THEN CAST(0 AS DECIMAL(12,2)) ELSE amount END AS amount,
       region,
       CASE WHEN coalesce(status = 'pending' AND order_date < DATE '2024-06-01', false) THEN 'expired' ELSE status END AS status,
       order_date
FROM silver
""")


# ---------------------------------------------------------------- serving layers and refresh

def lambda_revenue_view(spark: SparkSession, root: str, today: str = "2024-06-30") -> DataFrame:
    """Daily revenue served from the batch layer before ``today`` and from the speed layer for ``today``."""
    raw = read_table(spark, root, "raw_orders")
    day = F.lit(today).cast("date")
    batch = build_gold_daily_revenue(silver_orders(raw)).filter(F.col("report_date") < day)
    recent = raw.filter(F.col("_ingested_at") >= F.lit(today).cast("timestamp"))
    speed = build_gold_daily_revenue(silver_orders(recent)).filter(F.col("report_date") == day)
    return (batch.withColumn("layer", F.lit("batch"))
            .unionByName(speed.withColumn("layer", F.lit("speed"))))


def _gold_over(raw_filter: str) -> str:
    return SILVER_ORDERS_SQL.replace("FROM raw_orders)", f"FROM raw_orders WHERE {raw_filter})")


LAMBDA_REVENUE_VIEW_SQL = f"""
WITH {SILVER_ORDERS_SQL}, {GOLD_DAILY_REVENUE_CTE}
SELECT *, 'batch' AS layer FROM gold WHERE report_date < DATE '2024-06-30'
UNION ALL
SELECT * FROM (
  WITH {_gold_over("_ingested_at >= TIMESTAMPTZ '2024-06-30 00:00:00+00'")}, {GOLD_DAILY_REVENUE_CTE}
  SELECT *, 'speed' AS layer FROM gold WHERE report_date = DATE '2024-06-30')
"""


def build_refresh_recent(old_gold: DataFrame, new_gold: DataFrame, as_of: str, days: int) -> DataFrame:
    """Keep old gold dates before ``as_of - days``; take the recomputed rows from that date on."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return (old_gold.filter(F.col("report_date") < cutoff)
            .unionByName(new_gold.filter(F.col("report_date") >= cutoff)))


def refresh_recent_revenue(spark: SparkSession, root: str, as_of: str = "2024-07-01", days: int = 3) -> DataFrame:
    """Recompute only the last ``days`` dates of gold daily revenue and replace those dates."""
    raw = read_table(spark, root, "raw_orders")
    old = build_gold_daily_revenue(silver_orders(raw.filter(F.col("_ingested_at") < F.lit("2024-06-29").cast("timestamp"))))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    fresh = build_gold_daily_revenue(silver_orders(raw)).filter(F.col("report_date") >= cutoff)
    return build_refresh_recent(old, fresh, as_of, days)


REFRESH_RECENT_REVENUE_SQL = f"""
SELECT * FROM (
  WITH {_gold_over("_ingested_at < TIMESTAMPTZ '2024-06-29 00:00:00+00'")}, {GOLD_DAILY_REVENUE_CTE}
  SELECT * FROM gold WHERE report_date < DATE '2024-06-28')
UNION ALL
SELECT * FROM (
  WITH {SILVER_ORDERS_SQL}, {GOLD_DAILY_REVENUE_CTE}
  SELECT * FROM gold WHERE report_date >= DATE '2024-06-28')
"""


def daily_unique_buyers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per day and region (HyperLogLog++), exact order counts."""
    done = _completed(load_silver(spark, root)).filter(F.col("order_date").isNotNull())
    return (done.groupBy(F.col("order_date").alias("report_date"), "region")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"),
                 F.count(F.lit(1)).alias("exact_orders")))


def orders_local_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Business day, hour and weekend flag of each order in its region's local time zone."""
    s = load_silver(spark, root).filter(F.col("order_timestamp").isNotNull())
    zone = F.lit(None).cast("string")
    for region, tz in REGION_ZONES.items():
        zone = F.when(F.col("region") == region, F.lit(tz)).otherwise(zone)
    local = F.from_utc_timestamp("order_timestamp", zone)
    return s.select("order_id", "region", F.to_date(local).alias("local_date"),
                    F.hour(local).cast("int").alias("local_hour"),
                    F.dayofweek(local).isin(1, 7).alias("is_weekend_local"))


ORDERS_LOCAL_BUSINESS_DAY_SQL = _with_prefix("""
z AS (SELECT order_id, region, timezone(CASE region WHEN 'NORTH' THEN 'Asia/Kolkata' WHEN 'CENTRAL' THEN 'Asia/Kolkata'
              WHEN 'SOUTH' THEN 'Asia/Singapore' WHEN 'EAST' THEN 'Asia/Tokyo' WHEN 'WEST' THEN 'Europe/London' END,
              order_timestamp) AS local_ts
      FROM silver WHERE order_timestamp IS NOT NULL)
SELECT order_id, region, CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour,
       dayofweek(local_ts) IN (0, 6) AS is_weekend_local
FROM z
""")
