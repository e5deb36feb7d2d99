"""Data-quality checks over the source tables and the order flow, and the gate that publishes gold.

Each check is one aggregation per table (all rules or columns of a table are counted in the same scan); only
the small per-check results reach the driver, and only where a decision (publish or not) needs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.operators.quality import Rule, passes_all, rule_report
from tessera.plans.orders import (REGIONS, SILVER_ORDERS_SQL, build_gold_daily_revenue, drop_rules, load_silver,
                                  publish_gold_daily_revenue, typed_orders)
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import read_table

LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")


# ---------------------------------------------------------------- column tests

def customer_rules() -> list[Rule]:
    return [
        Rule("customer_id_not_null", F.col("customer_id").isNotNull()),
        Rule("email_not_null", F.col("email").isNotNull()),
        Rule("tier_accepted", F.col("loyalty_tier").isin(*LOYALTY_TIERS)),
        Rule("created_in_range", F.col("created_date").between(F.lit("2019-01-01").cast("date"),
                                                               F.lit("2024-07-01").cast("date"))),
        Rule("income_range", F.col("annual_income").between(0, 10_000_000)),
        Rule("tier_city_pair", (F.col("loyalty_tier") != "Platinum") | F.col("city").isNotNull()),
    ]


def customer_column_checks(spark: SparkSession, root: str) -> DataFrame:
    """Not-null, range, accepted-value and accepted-pair tests on customers; a NULL test result fails."""
    return rule_report(read_table(spark, root, "customers"), customer_rules()).select(
        "rule", "total", "failed", "passed")


CUSTOMER_COLUMN_CHECKS_SQL = """
WITH c AS (SELECT
  coalesce(customer_id IS NOT NULL, false) AS customer_id_not_null,
  coalesce(email IS NOT NULL, false) AS email_not_null,
  coalesce(loyalty_tier IN ('Bronze', 'Silver', 'Gold', 'Platinum'), false) AS tier_accepted,
  coalesce(created_date BETWEEN DATE '2019-01-01' AND DATE '2024-07-01', false) AS created_in_range,
  coalesce(annual_income BETWEEN 0 AND 10000000, false) AS income_range,
  coalesce(loyalty_tier <> 'Platinum' OR city IS NOT NULL, false) AS tier_city_pair FROM customers)
SELECT rule, count(*) AS total, count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE ok) AS passed
FROM (UNPIVOT c ON customer_id_not_null, email_not_null, tier_accepted, created_in_range, income_range,
      tier_city_pair INTO NAME rule VALUE ok)
GROUP BY rule
"""


# ---------------------------------------------------------------- keys and dependencies

def _grain_duplicates(df: DataFrame, name: str, parts: list[Column]) -> DataFrame:
    key = F.concat_ws("|", *[p.cast("string") for p in parts])
    present = F.lit(True)
    for p in parts:
        present = present & p.isNotNull()
    return (df.filter(present).groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1).select(F.lit(name).alias("check_name"), "key_value", "occurrences"))


def uniqueness_checks(spark: SparkSession, root: str) -> DataFrame:
    """Key values that occur more than once, for each declared primary key or grain."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    checks = [
        _grain_duplicates(t("raw_orders"), "raw_orders.order_id", [F.col("order_id")]),
        _grain_duplicates(t("rides"), "rides.ride_id", [F.col("ride_id")]),
        _grain_duplicates(t("customers"), "customers.customer_id", [F.col("customer_id")]),
        _grain_duplicates(t("customers"), "customers.email", [F.lower(F.trim("email"))]),
        _grain_duplicates(t("web_requests"), "web_requests.request_id", [F.col("request_id")]),
        _grain_duplicates(t("billing_usage"), "billing_usage.record_id,record_type",
                          [F.col("record_id"), F.col("record_type")]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


UNIQUENESS_CHECKS_SQL = """
SELECT 'raw_orders.order_id' AS check_name, order_id AS key_value, count(*) AS occurrences FROM raw_orders
WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'rides.ride_id', ride_id, count(*) FROM rides WHERE ride_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers.customer_id', CAST(customer_id AS VARCHAR), count(*) FROM customers
WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers.email', lower(trim(email)), count(*) FROM customers WHERE email IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'web_requests.request_id', request_id, count(*) FROM web_requests WHERE request_id IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'billing_usage.record_id,record_type', record_id || '|' || record_type, count(*) FROM billing_usage
WHERE record_id IS NOT NULL AND record_type IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

# Functional dependencies checked: (table, left-hand column, right-hand column).
DEPENDENCIES = (("products", "sku", "product_name"), ("products", "product_id", "category"),
                ("rides", "ride_id", "driver_id"))


def functional_dependency_check(spark: SparkSession, root: str) -> DataFrame:
    """Left-hand values mapped to more than one right-hand value (NULL counts as a value).

    Distinct (lhs, rhs) pairs first, then a count per lhs: both are partial aggregations.
    """
    out = None
    for table, lhs, rhs in DEPENDENCIES:
        pairs = read_table(spark, root, table).filter(F.col(lhs).isNotNull()).select(lhs, rhs).distinct()
        bad = (pairs.groupBy(lhs).agg(F.count(F.lit(1)).alias("n_values")).filter(F.col("n_values") > 1)
               .select(F.lit(f"{table}:{lhs}->{rhs}").alias("dependency"),
                       F.col(lhs).cast("string").alias("lhs_value"), "n_values"))
        out = bad if out is None else out.unionByName(bad)
    return out


FUNCTIONAL_DEPENDENCY_CHECK_SQL = """
SELECT 'products:sku->product_name' AS dependency, sku AS lhs_value, count(DISTINCT coalesce(product_name, chr(0) || 'null')) AS n_values
FROM products WHERE sku IS NOT NULL GROUP BY 2 HAVING n_values > 1
UNION ALL
SELECT 'products:product_id->category', CAST(product_id AS VARCHAR), count(DISTINCT coalesce(category, chr(0) || 'null'))
FROM products WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT coalesce(category, chr(0) || 'null')) > 1
UNION ALL
SELECT 'rides:ride_id->driver_id', ride_id, count(DISTINCT coalesce(driver_id, chr(0) || 'null'))
FROM rides WHERE ride_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT coalesce(driver_id, chr(0) || 'null')) > 1
"""


# ---------------------------------------------------------------- profiles, volume and freshness

PROFILED_TABLES = ("raw_orders", "customers", "rides", "sensor_readings", "web_requests")


def null_profile(spark: SparkSession, root: str, max_pct: float = 5.0) -> DataFrame:
    """Null share of every top-level column of the source tables, one scan per table."""
    out = None
    for table in PROFILED_TABLES:
        df = read_table(spark, root, table)
        counts = df.agg(F.count(F.lit(1)).alias("__total"),
                        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
        rows = counts.select("__total", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)])).alias("r"))
        prof = rows.select(F.lit(table).alias("table_name"), "r.column_name", F.col("__total").alias("total"),
                           "r.null_count",
                           F.round(F.try_divide(F.lit(100.0) * F.col("r.null_count"), F.col("__total")), 2).alias("null_pct"))
        out = prof if out is None else out.unionByName(prof)
    return out.withColumn("status", F.when(F.col("null_pct") > max_pct, "FAIL").otherwise("PASS"))


def _null_profile_sql() -> str:
    cols = {
        "raw_orders": ["order_id", "customer_id", "amount", "region", "status", "order_timestamp", "payload",
                       "_source_file", "_ingested_at"],
        "customers": ["customer_id", "full_name", "email", "phone", "city", "created_date", "loyalty_tier",
                      "card_number", "annual_income"],
        "rides": ["ride_id", "driver_id", "rider_id", "event_timestamp", "pickup_timestamp", "dropoff_timestamp",
                  "fare_amount", "distance_km", "region_code", "driver_rating", "rider_rating", "_ingested_at"],
        "sensor_readings": ["sensor_id", "temperature", "humidity", "event_time", "ingest_time"],
        "web_requests": ["request_id", "request_ts", "user_id", "page", "status_code", "response_ms", "country",
                         "user_agent"],
    }
    parts = []
    for t, cs in cols.items():
        for c in cs:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total, "
                         f"count(*) - count({c}) AS null_count, "
                         f"round(100.0 * (count(*) - count({c})) / count(*), 2) AS null_pct FROM {t}")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT *, CASE WHEN null_pct > 5 THEN 'FAIL' ELSE 'PASS' END AS status FROM ({body})"


NULL_PROFILE_SQL = _null_profile_sql()


def build_order_volume_check(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Yesterday's landed rows against the mean of the 30 days before it (empty days count as 0)."""
    check = as_of - dt.timedelta(days=1)
    first = check - dt.timedelta(days=30)
    day = F.to_date("_ingested_at")
    agg = raw.filter((day >= F.lit(first)) & (day <= F.lit(check))).agg(
        F.count_if(day == F.lit(check)).alias("row_count"),
        (F.count_if(day < F.lit(check)) / F.lit(30.0)).alias("avg_30d"))
    ratio = F.when(F.col("avg_30d") != 0, F.col("row_count") / F.col("avg_30d"))
    status = (F.when((F.col("row_count") == 0) | (ratio < 0.95), "FAIL")
              .when(F.col("row_count") < 1000, "WARN").otherwise("PASS"))
    return agg.select(F.lit(check).alias("check_date"), "row_count", "avg_30d", ratio.alias("ratio"),
                      status.alias("status"))


def order_volume_check(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    return build_order_volume_check(read_table(spark, root, "raw_orders"), as_of)


ORDER_VOLUME_CHECK_SQL = """
WITH a AS (SELECT count(*) FILTER (WHERE CAST(_ingested_at AS DATE) = DATE '2024-06-30') AS row_count,
                  count(*) FILTER (WHERE CAST(_ingested_at AS DATE) BETWEEN DATE '2024-05-31' AND DATE '2024-06-29') / 30.0 AS avg_30d
           FROM raw_orders)
SELECT DATE '2024-06-30' AS check_date, row_count, avg_30d,
       CASE WHEN avg_30d <> 0 THEN row_count / avg_30d END AS ratio,
       CASE WHEN row_count = 0 OR row_count / nullif(avg_30d, 0) < 0.95 THEN 'FAIL'
            WHEN row_count < 1000 THEN 'WARN' ELSE 'PASS' END AS status
FROM a
"""

# The column that tells when a row of each source table arrived.
ARRIVAL_COLUMNS = {"raw_orders": "_ingested_at", "rides": "_ingested_at", "sensor_readings": "ingest_time",
                   "web_requests": "request_ts"}


def freshness_check(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 7, 1),
                    max_hours: float = 2.0) -> DataFrame:
    """Hours between ``as_of`` and each table's newest arrival, STALE above ``max_hours``."""
    out = None
    for table, col in ARRIVAL_COLUMNS.items():
        newest = read_table(spark, root, table).agg(F.max(col).alias("newest_ts")).select(
            F.lit(table).alias("table_name"), "newest_ts")
        out = newest if out is None else out.unionByName(newest)
    hours = (F.unix_micros(F.lit(as_of)) - F.unix_micros("newest_ts")) / F.lit(3_600_000_000.0)
    return out.select("table_name", "newest_ts", hours.alias("hours_stale"),
                      F.when(hours > max_hours, "STALE").otherwise("FRESH").alias("status"))


FRESHNESS_CHECK_SQL = """
WITH n AS (SELECT 'raw_orders' AS table_name, max(_ingested_at) AS newest_ts FROM raw_orders
           UNION ALL SELECT 'rides', max(_ingested_at) FROM rides
           UNION ALL SELECT 'sensor_readings', max(ingest_time) FROM sensor_readings
           UNION ALL SELECT 'web_requests', max(request_ts) FROM web_requests)
SELECT table_name, newest_ts,
       (epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(newest_ts)) / 3600000000.0 AS hours_stale,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(newest_ts)) / 3600000000.0 > 2
            THEN 'STALE' ELSE 'FRESH' END AS status
FROM n
"""


# ---------------------------------------------------------------- reconciliation

def _content_hash() -> Column:
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                              for c in ("order_id", "amount", "region", "status")])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")


def _side(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("order_date").agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                                        F.sum("amount").alias(f"{prefix}_amount"),
                                        F.sum(_content_hash()).cast("decimal(38,0)").alias(f"{prefix}_hash"))


def bronze_silver_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: rows, amount totals and content-hash sums of deduplicated bronze against silver."""
    raw = read_table(spark, root, "raw_orders")
    typed = typed_orders(raw).drop("raw_order_id")
    source = latest_per_key(typed, ["order_id"], ["_ingested_at", "_source_file"])
    src, tgt = _side(source, "source"), _side(load_silver(spark, root), "target")
    joined = src.join(tgt, src["order_date"].eqNullSafe(tgt["order_date"]), "full")
    out = joined.select(
        F.coalesce(src["order_date"], tgt["order_date"]).alias("order_date"),
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"), F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        "source_amount", "target_amount", "source_hash", "target_hash")
    matched = ((F.col("source_rows") == F.col("target_rows"))
               & F.col("source_amount").eqNullSafe(F.col("target_amount"))
               & F.col("source_hash").eqNullSafe(F.col("target_hash")))
    return out.withColumn("matched", matched)


_HASH_SQL = ("CAST(('0x' || substr(md5(concat_ws('|', coalesce(CAST(order_id AS VARCHAR), ''), "
             "coalesce(CAST(amount AS VARCHAR), ''), coalesce(region, ''), coalesce(status, ''))), 1, 15)) AS BIGINT)")

BRONZE_SILVER_RECONCILE_SQL = f"""WITH {SILVER_ORDERS_SQL},
src_rows AS (SELECT * FROM typed_d QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, customer_id DESC NULLS LAST,
             amount DESC NULLS LAST, region DESC NULLS LAST, status DESC NULLS LAST,
             order_timestamp DESC NULLS LAST, order_date DESC NULLS LAST, payload DESC NULLS LAST) = 1),
s AS (SELECT order_date, count(*) AS source_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS source_amount,
             CAST(sum(CAST({_HASH_SQL} AS HUGEINT)) AS DECIMAL(38,0)) AS source_hash FROM src_rows GROUP BY 1),
t AS (SELECT order_date, count(*) AS target_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS target_amount,
             CAST(sum(CAST({_HASH_SQL} AS HUGEINT)) AS DECIMAL(38,0)) AS target_hash FROM silver GROUP BY 1)
SELECT coalesce(s.order_date, t.order_date) AS order_date, coalesce(source_rows, 0) AS source_rows,
       coalesce(target_rows, 0) AS target_rows, source_amount, target_amount, source_hash, target_hash,
       coalesce(source_rows, 0) = coalesce(target_rows, 0) AND source_amount IS NOT DISTINCT FROM target_amount
         AND source_hash IS NOT DISTINCT FROM target_hash AS matched
FROM s FULL JOIN t ON s.order_date IS NOT DISTINCT FROM t.order_date
"""


# ---------------------------------------------------------------- gate and flow metrics

def silver_order_checks(silver: DataFrame, raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All gate checks in one small frame: row-rule failures from one aggregation over silver, plus the
    volume and freshness statuses."""
    counts = silver.agg(
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("order_id_unique"),
        F.count_if(~F.coalesce(F.col("amount") > 0, F.lit(False))).alias("amount_positive"),
        F.count_if(~F.coalesce(F.col("region").isin(*REGIONS), F.lit(False))).alias("region_accepted"),
        F.count_if(F.col("customer_id").isNull()).alias("customer_not_null"))
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), (F.col(n) == 0).alias("passed"), F.col(n).cast("string").alias("detail"))
        for n in ("order_id_unique", "amount_positive", "region_accepted", "customer_not_null")])).alias("c")
    ).select("c.*")
    volume = build_order_volume_check(raw, as_of.date()).select(
        F.lit("volume").alias("check_name"), (F.col("status") != "FAIL").alias("passed"), F.col("status").alias("detail"))
    fresh = (raw.agg(F.max("_ingested_at").alias("t"))
             .select(F.lit("freshness").alias("check_name"),
                     ((F.unix_micros(F.lit(as_of)) - F.unix_micros("t")) / F.lit(3_600_000_000.0) <= 2.0).alias("passed"))
             .withColumn("passed", F.coalesce("passed", F.lit(False)))
             .withColumn("detail", F.when(F.col("passed"), "FRESH").otherwise("STALE")))
    return rows.unionByName(volume).unionByName(fresh)


def quality_gate_publish(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Run every check on silver orders, then publish gold daily revenue only if all of them passed.

    The checks are computed in full before the decision; the decision reads only the six check rows.
    """
    raw = read_table(spark, root, "raw_orders")
    silver = cut_lineage(load_silver(spark, root))
    checks = silver_order_checks(silver, raw, as_of).collect()
    published = all(r["passed"] for r in checks)
    if published:
        publish_gold_daily_revenue(build_gold_daily_revenue(silver), work_path(spark, "gold_daily_revenue"))
    rows = [(r["check_name"], bool(r["passed"]), r["detail"], published) for r in checks]
    return spark.createDataFrame(rows, "check_name string, passed boolean, detail string, published boolean")


def flow_quality_metrics(spark: SparkSession, root: str, alert_pct: float = 5.0) -> DataFrame:
    """Rows dropped and passed by each flow's expectations, with drop rate, survival and an alert flag."""
    orders = typed_orders(read_table(spark, root, "raw_orders")).agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(~passes_all(drop_rules())).alias("dropped_rows")
    ).select(F.lit("silver_orders").alias("flow_name"), "*")
    ride_ok = F.coalesce((F.col("fare_amount") > 0) & (F.col("distance_km") > 0.1), F.lit(False))
    rides = read_table(spark, root, "rides").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(~ride_ok).alias("dropped_rows")
    ).select(F.lit("silver_rides").alias("flow_name"), "*")
    flows = orders.unionByName(rides).withColumn("passed_rows", F.col("input_rows") - F.col("dropped_rows"))
    drop_rate = F.when(F.col("passed_rows") != 0,
                       F.round(F.lit(100.0) * F.col("dropped_rows") / F.col("passed_rows"), 2))
    return flows.select("flow_name", "input_rows", "dropped_rows", "passed_rows", drop_rate.alias("drop_rate_pct"),
                        F.round(F.try_divide(F.lit(100.0) * F.col("passed_rows"), F.col("input_rows")), 2).alias("survival_pct"),
                        (drop_rate > alert_pct).alias("alert"))


FLOW_QUALITY_METRICS_SQL = f"""WITH {SILVER_ORDERS_SQL},
f AS (SELECT 'silver_orders' AS flow_name, count(*) AS input_rows,
             count(*) FILTER (WHERE NOT (coalesce(order_id > 0, false) AND coalesce(amount > 0, false)
               AND coalesce(region IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'CENTRAL'), false))) AS dropped_rows FROM typed_d
      UNION ALL
      SELECT 'silver_rides', count(*), count(*) FILTER (WHERE NOT coalesce(fare_amount > 0 AND distance_km > 0.1, false))
      FROM rides)
SELECT flow_name, input_rows, dropped_rows, input_rows - dropped_rows AS passed_rows,
       CASE WHEN input_rows - dropped_rows <> 0 THEN round(100.0 * dropped_rows / (input_rows - dropped_rows), 2) END AS drop_rate_pct,
       round(100.0 * (input_rows - dropped_rows) / input_rows, 2) AS survival_pct,
       CASE WHEN input_rows - dropped_rows <> 0 THEN round(100.0 * dropped_rows / (input_rows - dropped_rows), 2) END > 5 AS alert
FROM f
"""
