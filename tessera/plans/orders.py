"""Orders: bronze text to typed silver orders, and the gold daily revenue table built on them.

Silver rules (shared by every order job):

- ``order_id`` and ``customer_id`` are trimmed text that become bigint only when all digits;
- ``amount`` becomes decimal(12,2) only when a plain signed decimal number;
- ``region`` is upper-cased and ``status`` lower-cased, both trimmed;
- ``order_timestamp`` accepts ISO with offset, a plain UTC date-time, ``M/d/yyyy`` and ``dd-MMM-yyyy``;
- rows must pass ``valid_order_id``, ``positive_amount`` and ``valid_region`` (a NULL test is a failure);
- survivors keep one row per order: the latest ``_ingested_at``, then the greatest ``_source_file``;
  copies tied on both are resolved by the greatest remaining values, so reruns pick the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import clean_lower, clean_upper, digits_id, parse_timestamp, plain_decimal
from tessera.operators.dedup import latest_per_key
from tessera.operators.quality import (DROP, FAIL, WARN, Rule, RuleViolation, enforce_fail_rules, rule_report, split_quarantine,
                                       write_by_rules)
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

# The five sales regions an order may belong to.
REGIONS = ("NORTH", "SOUTH", "EAST", "WEST", "CENTRAL")
SILVER_COLUMNS = ("order_id", "customer_id", "amount", "region", "status", "order_timestamp", "order_date",
                  "_ingested_at")
REASONABLE_FROM, REASONABLE_TO = "2020-01-01", "2024-07-02"


def typed_orders(raw: DataFrame) -> DataFrame:
    """Bronze rows with typed values; keeps the raw ``order_id`` text and the payload alongside."""
    ts = parse_timestamp("order_timestamp")
    return raw.select(
        digits_id("order_id").alias("order_id"),
        digits_id("customer_id").alias("customer_id"),
        plain_decimal("amount").alias("amount"),
        clean_upper("region").alias("region"),
        clean_lower("status").alias("status"),
        ts.alias("order_timestamp"),
        F.to_date(ts).alias("order_date"),
        "_ingested_at",
        "_source_file",
        "payload",
        F.col("order_id").alias("raw_order_id"),
    )


def drop_rules() -> list[Rule]:
    """Rules that remove a typed order row from silver."""
    return [
        Rule("valid_order_id", F.col("order_id") > 0, DROP),
        Rule("positive_amount", F.col("amount") > 0, DROP),
        Rule("valid_region", F.col("region").isin(*REGIONS), DROP),
    ]


def expectation_rules() -> list[Rule]:
    """The full rule set of the order flow: one fail rule, the drop rules and a warn rule."""
    return ([Rule("no_schema_breach", F.col("raw_order_id").isNotNull(), FAIL)]
            + drop_rules()
            + [Rule("reasonable_date", F.col("order_date").between(F.lit(REASONABLE_FROM).cast("date"),
                                                                     F.lit(REASONABLE_TO).cast("date")), WARN)])


def silver_orders_full(raw: DataFrame) -> DataFrame:
    """Silver orders with the surviving bronze row's payload and source file kept."""
    typed = typed_orders(raw).drop("raw_order_id")
    good, _ = split_quarantine(typed, drop_rules())
    return latest_per_key(good, ["order_id"], ["_ingested_at", "_source_file"])


def silver_orders(raw: DataFrame) -> DataFrame:
    """Silver orders without the payload, which is therefore never read or shuffled."""
    good, _ = split_quarantine(typed_orders(raw).drop("raw_order_id", "payload"), drop_rules())
    return latest_per_key(good, ["order_id"], ["_ingested_at", "_source_file"]).select(*SILVER_COLUMNS)


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_orders(read_table(spark, root, "raw_orders"))


def orders_silver_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated, deduplicated silver orders, written with the quarantine and the rule counts."""
    return write_silver_orders(spark, root, work_path(spark, "orders_silver_clean"))["silver_orders"]


def build_gold_daily_revenue(silver: DataFrame) -> DataFrame:
    """Completed revenue per (report_date, region): sum, count, distinct buyers, mean and max order."""
    done = silver.filter((F.col("status") == "completed") & F.col("order_date").isNotNull())
    return (done.groupBy(F.col("order_date").alias("report_date"), "region")
            .agg(F.sum("amount").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.count_distinct("customer_id").alias("unique_buyers"),
                 F.max("amount").alias("max_order_value"))
            .select("report_date", "region", "total_revenue", "total_orders", "unique_buyers",
                    (F.col("total_revenue") / F.col("total_orders")).cast("double").alias("avg_order_value"),
                    "max_order_value"))


def gold_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: completed order revenue per day and region from silver orders, written by report month."""
    path = work_path(spark, "gold_daily_revenue")
    gold = build_gold_daily_revenue(load_silver(spark, root))
    publish_gold_daily_revenue(gold, path)
    return spark.read.parquet(path).select(*gold.columns)


def order_expectations_report(spark: SparkSession, root: str) -> DataFrame:
    """Write silver orders unless a fail rule breaks, and return the counts per rule either way (before dedup, repeats counted)."""
    raw = read_table(spark, root, "raw_orders")
    try:
        enforce_fail_rules(typed_orders(raw), expectation_rules())
    except RuleViolation:
        return rule_report(typed_orders(raw), expectation_rules())
    return write_checked_orders(raw, work_path(spark, "order_expectations"))["rule_metrics"]


def order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the good rows and the dead letters; return the latter: raw order columns and the broken rules."""
    raw = read_table(spark, root, "raw_orders")
    rules = [
        Rule("valid_order_id", digits_id("order_id") > 0),
        Rule("positive_amount", plain_decimal("amount") > 0),
        Rule("valid_region", clean_upper("region").isin(*REGIONS)),
    ]
    _, dead_letters, _ = write_by_rules(raw, rules, work_path(spark, "order_quarantine"))
    return dead_letters.select("order_id", "customer_id", "amount", "region", "status", "order_timestamp", "_ingested_at", "broken_rules")


def write_checked_orders(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write silver orders, dropped rows and counts per rule below the new folder ``folder``, in one pass over the raw rows."""
    good, quarantine, metrics = write_by_rules(typed_orders(raw), expectation_rules(), folder, only_dropped=("payload", "raw_order_id"))
    silver = latest_per_key(good, ["order_id"], ["_ingested_at", "_source_file"]).select(*SILVER_COLUMNS)
    return {"rule_metrics": metrics, "quarantine": quarantine, "silver_orders": write_table(silver, f"{folder}/silver_orders")}


def write_silver_orders(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """The silver job: ``write_checked_orders``, unless ``order_id`` is NULL in every row (a schema breach of the landed files).

    Single rows without one are dropped and counted, as they don't keep the others from being right.
    """
    raw = read_table(spark, root, "raw_orders")
    if raw.select("order_id").filter(F.col("order_id").isNotNull()).isEmpty():
        raise RuleViolation("order_id is NULL in every landed row; nothing written")
    return write_checked_orders(raw, folder)


def publish_gold_daily_revenue(gold: DataFrame, path: str) -> None:
    """Write the gold table partitioned by report month; a rerun replaces it with the same rows."""
    (gold.withColumn("report_month", F.trunc("report_date", "month"))
     .repartition("report_month")
     .write.mode("overwrite").partitionBy("report_month").parquet(path))


# DuckDB statement of the silver rules, used as the reference result in tests.
SILVER_ORDERS_SQL = r"""
typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(order_id), '[0-9]+') THEN try_cast(trim(order_id) AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN try_cast(trim(customer_id) AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(12,2)) END AS amount,
    upper(trim(region)) AS region,
    lower(trim(status)) AS status,
    coalesce(
      try_strptime(regexp_replace(trim(order_timestamp), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'),
      CAST(try_strptime(trim(order_timestamp), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ),
      CAST(try_strptime(trim(order_timestamp), '%-m/%-d/%Y') AS TIMESTAMPTZ),
      CAST(try_strptime(trim(order_timestamp), '%d-%b-%Y') AS TIMESTAMPTZ)) AS order_timestamp,
    _ingested_at, _source_file, payload, order_id AS raw_order_id
  FROM raw_orders),
typed_d AS (SELECT *, CAST(order_timestamp AS DATE) AS order_date FROM typed),
silver_full AS (
  SELECT * FROM typed_d
  WHERE coalesce(order_id > 0, false) AND coalesce(amount > 0, false)
    AND coalesce(region IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'CENTRAL'), false)
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, customer_id DESC NULLS LAST,
             amount DESC NULLS LAST, region DESC NULLS LAST, status DESC NULLS LAST,
             order_timestamp DESC NULLS LAST, order_date DESC NULLS LAST, payload DESC NULLS LAST) = 1),
silver AS (
  SELECT order_id, customer_id, amount, region, status, order_timestamp, order_date, _ingested_at
  FROM silver_full)
"""

GOLD_DAILY_REVENUE_CTE = """
gold AS (
  SELECT order_date AS report_date, region,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue,
         count(*) AS total_orders,
         count(DISTINCT customer_id) AS unique_buyers,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value,
         max(amount) AS max_order_value
  FROM silver WHERE status = 'completed' AND order_date IS NOT NULL
  GROUP BY order_date, region)
"""

ORDERS_SILVER_CLEAN_SQL = f"WITH {SILVER_ORDERS_SQL} SELECT * FROM silver"

GOLD_DAILY_REVENUE_SQL = f"WITH {SILVER_ORDERS_SQL}, {GOLD_DAILY_REVENUE_CTE} SELECT * FROM gold"

ORDER_EXPECTATIONS_REPORT_SQL = f"""
WITH {SILVER_ORDERS_SQL},
c AS (
  SELECT count(*) AS total,
         count_if(raw_order_id IS NULL) AS f0,
         count_if(NOT coalesce(order_id > 0, false)) AS f1,
         count_if(NOT coalesce(amount > 0, false)) AS f2,
         count_if(NOT coalesce(region IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'CENTRAL'), false)) AS f3,
         count_if(NOT coalesce(order_date BETWEEN DATE '2020-01-01' AND DATE '2024-07-02', false)) AS f4
  FROM typed_d)
SELECT 'no_schema_breach' AS rule, 'fail' AS action, total, f0 AS failed, total - f0 AS passed FROM c
UNION ALL SELECT 'valid_order_id', 'drop', total, f1, total - f1 FROM c
UNION ALL SELECT 'positive_amount', 'drop', total, f2, total - f2 FROM c
UNION ALL SELECT 'valid_region', 'drop', total, f3, total - f3 FROM c
UNION ALL SELECT 'reasonable_date', 'warn', total, f4, total - f4 FROM c
"""

ORDER_QUARANTINE_SQL = r"""
SELECT order_id, customer_id, amount, region, status, order_timestamp, _ingested_at, broken_rules FROM (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(CASE WHEN regexp_full_match(trim(order_id), '[0-9]+')
                                  THEN try_cast(trim(order_id) AS BIGINT) END > 0, false) THEN 'valid_order_id' END,
      CASE WHEN NOT coalesce(CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?')
                                  THEN try_cast(trim(amount) AS DECIMAL(12,2)) END > 0, false) THEN 'positive_amount' END,
      CASE WHEN NOT coalesce(upper(trim(region)) IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'CENTRAL'), false)
           THEN 'valid_region' END
    ], lambda x: x IS NOT NULL) AS broken_rules
  FROM raw_orders)
WHERE len(broken_rules) > 0
"""
