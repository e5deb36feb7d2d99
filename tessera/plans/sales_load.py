"""The monthly sales load: bronze, silver and gold orders kept up to date run by run, with a log of all runs.

Stored tables never change in place. Each run writes its own folder in every table and its log entry last, so a run
that was stopped adds nothing to the tables of the last logged run, and the next call starts with it again. Silver orders
lie apart by month of order, and a run writes only the months in which an order changed: its cost follows what landed,
not all that was ever loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.quality import split_quarantine
from tessera.plans.order_items import parse_payload
from tessera.plans.orders import SILVER_ORDERS_SQL, build_gold_daily_revenue, drop_rules, typed_orders
from tessera.session import work_path
from tessera.sources.tables import read_if_present, read_table, write_table

#: Which copy of an order wins: the one with the greatest values, compared from left to right.
COPY_ORDER = ("_ingested_at", "_source_file", "amount", "status", "order_timestamp", "customer_id", "region", "payload")
LOG_SCHEMA = ("run_month date, rows_landed bigint, rows_quarantined bigint, orders_inserted bigint, orders_updated bigint, "
              "silver_orders bigint, gold_revenue decimal(22,2)")


def winning_copies(orders: DataFrame) -> DataFrame:
    """One row per order_id of typed orders, by ``COPY_ORDER``; the payload takes part only if ``orders`` has it."""
    columns = [c for c in COPY_ORDER if c in orders.columns]
    return (orders.groupBy("order_id").agg(F.max(F.struct(*columns)).alias("o"))
            .select("order_id", "o.*", F.to_date("o.order_timestamp").alias("order_date")))


def merged_orders(spark: SparkSession, root: str, payload: bool = False) -> DataFrame:
    """Silver orders as the monthly load leaves them; with ``payload``, also its parsed form as column ``p``."""
    typed = typed_orders(read_table(spark, root, "raw_orders"))
    good, _ = split_quarantine(typed if payload else typed.drop("payload"), drop_rules())
    silver = winning_copies(good)
    return silver.withColumn("p", parse_payload(F.col("payload"))).drop("payload") if payload else silver


def _run_folder(folder: str, table: str, month: dt.date) -> str:
    return f"{folder}/{table}/run_month={month}"


def _order_month() -> Column:
    return F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none"))


def silver_after(spark: SparkSession, folder: str, month: dt.date) -> DataFrame:
    """Silver orders after the run of ``month``: each month of orders as the last run that touched it left it.

    Replaced states aren't read, nor, under a filter by ``order_month``, files of other months.
    """
    states = spark.read.parquet(f"{folder}/silver_months").filter(F.col("run_month") <= F.lit(month)).groupBy("order_month").agg(F.max("run_month").alias("run"))
    current = [f"{s.run}/{s.order_month}" for s in states.collect()]
    columns = spark.read.parquet(_run_folder(folder, "updates", month)).schema
    stored = spark.read.schema(T.StructType([*columns, T.StructField("order_month", T.StringType()), T.StructField("run_month", T.DateType())]))
    rows = stored.parquet(f"{folder}/silver").filter(F.concat_ws("/", F.col("run_month").cast("string"), "order_month").isin(current))
    return rows.drop("run_month")


def gold_after(spark: SparkSession, folder: str, month: dt.date) -> DataFrame:
    """The gold table after the run of ``month``: each date as the last run that touched it left it."""
    latest = spark.read.parquet(f"{folder}/gold_dates").filter(F.col("run_month") <= F.lit(month)).groupBy("report_date").agg(F.max("run_month").alias("run_month"))
    return spark.read.parquet(f"{folder}/gold").join(latest, ["report_date", "run_month"]).drop("run_month")


def load_month(landed: DataFrame, folder: str, month: dt.date, previous: dt.date | None) -> None:
    """Run the load for the rows that landed in ``month``, on top of the run of month ``previous``."""
    spark = landed.sparkSession
    bronze = write_table(landed, _run_folder(folder, "bronze", month))
    good, bad = split_quarantine(typed_orders(bronze), drop_rules())
    quarantine = write_table(bad, _run_folder(folder, "quarantine", month))
    new = write_table(winning_copies(good.drop("payload")), _run_folder(folder, "updates", month))

    new = new.withColumn("order_month", _order_month())
    old = new.limit(0) if previous is None else silver_after(spark, folder, previous)
    replaced = write_table(old.join(new.select("order_id"), "order_id", "left_semi").select("order_date", "order_month"), _run_folder(folder, "replaced", month))
    changed = new.select("order_date", "order_month").unionByName(replaced).distinct()
    months = write_table(changed.select("order_month").distinct(), _run_folder(folder, "silver_months", month))
    touched = F.col("order_month").isin([m.order_month for m in months.collect()])
    merged = winning_copies(old.filter(touched).unionByName(new)).withColumn("order_month", _order_month()).hint("rebalance", "order_month")
    merged.write.mode("overwrite").partitionBy("order_month").parquet(_run_folder(folder, "silver", month))
    silver = silver_after(spark, folder, month)

    dates = write_table(changed.select(F.col("order_date").alias("report_date")).dropna(), _run_folder(folder, "gold_dates", month))
    current = silver.filter(touched).join(dates, silver["order_date"] == dates["report_date"], "left_semi")
    write_table(build_gold_daily_revenue(current), _run_folder(folder, "gold", month))

    updated = replaced.count()
    revenue = gold_after(spark, folder, month).agg(F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(22,2)")).first()[0]
    entry = (month, bronze.count(), quarantine.count(), new.count() - updated, updated, silver.count(), revenue)
    write_table(spark.createDataFrame([entry], LOG_SCHEMA), f"{folder}/log/run={month}")


def load_by_month(raw: DataFrame, folder: str) -> DataFrame:
    """Run every month of ``raw`` that ``folder`` has no log entry for, in order, and return the log."""
    spark = raw.sparkSession
    log = read_if_present(spark, f"{folder}/log", schema=LOG_SCHEMA)
    done = set() if log is None else {r.run_month for r in log.select("run_month").collect()}
    month = F.trunc("_ingested_at", "month")
    previous = None
    for run in sorted(r[0] for r in raw.select(month).distinct().collect()):
        if run not in done:
            end = (run + dt.timedelta(days=32)).replace(day=1)
            landed = raw.filter((F.col("_ingested_at") >= F.lit(run).cast("timestamp")) & (F.col("_ingested_at") < F.lit(end).cast("timestamp")))
            load_month(landed, folder, run, previous)
        previous = run
    log = read_if_present(spark, f"{folder}/log", schema=LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log.select(*spark.createDataFrame([], LOG_SCHEMA).columns)


def incremental_sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed orders month by month into new tables; one row per run."""
    return load_by_month(read_table(spark, root, "raw_orders"), work_path(spark, "sales_load"))


MERGED_ORDERS_SQL = f"""{SILVER_ORDERS_SQL},
good AS (SELECT *, date_trunc('month', _ingested_at)::DATE AS run_month FROM typed_d
         WHERE order_id > 0 AND amount > 0 AND region IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'CENTRAL')),
merged AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
             _ingested_at DESC, _source_file DESC, amount DESC NULLS LAST, status DESC NULLS LAST, order_timestamp DESC NULLS LAST,
             customer_id DESC NULLS LAST, region DESC NULLS LAST, payload DESC NULLS LAST) = 1)
"""

INCREMENTAL_SALES_REFRESH_SQL = f"""WITH {MERGED_ORDERS_SQL},
runs AS (SELECT date_trunc('month', _ingested_at)::DATE AS run_month, count(*) AS rows_landed FROM raw_orders GROUP BY 1),
upto AS (SELECT r.run_month AS run, g.* FROM runs r JOIN good g ON g.run_month <= r.run_month
         QUALIFY row_number() OVER (PARTITION BY r.run_month, order_id ORDER BY
             _ingested_at DESC, _source_file DESC, amount DESC NULLS LAST, status DESC NULLS LAST, order_timestamp DESC NULLS LAST,
             customer_id DESC NULLS LAST, region DESC NULLS LAST, payload DESC NULLS LAST) = 1),
firsts AS (SELECT order_id, min(run_month) AS first_run FROM good GROUP BY 1)
SELECT r.run_month, rows_landed, rows_landed - (SELECT count(*) FROM good g WHERE g.run_month = r.run_month) AS rows_quarantined,
       (SELECT count(*) FROM firsts WHERE first_run = r.run_month) AS orders_inserted,
       (SELECT count(DISTINCT order_id) FROM good JOIN firsts USING (order_id) WHERE run_month = r.run_month AND first_run < r.run_month) AS orders_updated,
       (SELECT count(*) FROM upto WHERE run = r.run_month) AS silver_orders,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(22,2) FROM upto WHERE run = r.run_month AND status = 'completed' AND order_date IS NOT NULL) AS gold_revenue
FROM runs r
"""
