"""The Type 2 customer history as a stored table that follows the change stream day by day.

Messages land in a table. A day's run rebuilds the versions of the customers that its messages touch
from all their messages so far, so a change that comes late lands in its place. Every run adds the versions of these
customers; those of its newest run count for a customer, and all others stay as they are. Days that wait together are run
as one load: each customer is rebuilt once for every day that touches it, in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.key_registry import extend_keys
from tessera.plans.customers import CHANGES_SQL, IMAGE, ORDER, build_changes, build_versions
from tessera.session import work_path
from tessera.sources.tables import CUSTOMER_CDC_SCHEMA, read_if_present, write_table
from tessera.streaming.jobs import append_files, stream_table

LOG = "messages long, customers_touched long, late_changes long, versions long, current_customers long, run_date date"
LANDED = T.StructType([*CUSTOMER_CDC_SCHEMA, T.StructField("run", T.DateType())])
STATES = "customer_id long, versions long, current long, run date"
HISTORY = ("customer_key long, customer_id long, full_name string, email string, city string, loyalty_tier string, "
           "valid_from timestamp, valid_to timestamp, is_current boolean, run date")


def _loads(spark: SparkSession, folder: str) -> list[dt.date]:
    """Last day of every load that is in the log."""
    log = read_if_present(spark, f"{folder}/log", schema="load date")
    return [] if log is None else [r[0] for r in log.distinct().collect()]  # one row a load


def _stored(spark: SparkSession, folder: str, table: str, schema: str, loads: list[dt.date]) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{folder}/{table}/load={day}" for day in loads])


def stored_history(spark: SparkSession, folder: str, run: dt.date) -> DataFrame:
    """The history after the run of a date."""
    states, history = (_stored(spark, folder, t, schema, _loads(spark, folder)) for t, schema in (("states", STATES), ("history", HISTORY)))
    latest = states.filter(F.col("run") <= F.lit(run)).groupBy("customer_id").agg(F.max("run").alias("run"))
    return history.join(latest, ["customer_id", "run"]).drop("run")


def run_days(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> None:
    """Bring the history up to the messages of these days. The log comes last; until then the run can be repeated."""
    landed, load = spark.read.schema(LANDED).parquet(f"{folder}/landed").filter(F.col("run") <= F.lit(last)), f"load={last}"
    waiting = F.col("run") >= F.lit(first)
    customer = F.coalesce("after.customer_id", "before.customer_id").alias("customer_id")
    arrivals = landed.select("run", customer, *ORDER).filter("customer_id is not null").distinct()
    touched = arrivals.filter(waiting).select("customer_id", "run").distinct()

    since = arrivals.groupBy("topic_partition", "topic_offset").agg(F.min("run").alias("since"))
    changes = build_changes(landed).join(since, ["topic_partition", "topic_offset"]).join(touched, "customer_id").filter("since <= run").drop("since")
    versions = build_versions(changes.withColumn("customer_id", F.struct("customer_id", "run")).drop("run")).filter("valid_to is null or valid_to > valid_from")
    versions = write_table(versions.select("customer_id.*", *IMAGE, "valid_from", "valid_to", "is_current"), f"{folder}/versions/{load}")
    keys = extend_keys(versions.select("customer_id", "valid_from"), f"{folder}/keys", last, "customer_key").drop("run")
    write_table(versions.join(keys, ["customer_id", "valid_from"]), f"{folder}/history/{load}")
    counts = versions.groupBy("customer_id", "run").agg(F.count("*").alias("versions"), F.count_if("is_current").alias("current"))
    write_table(touched.join(counts, ["customer_id", "run"], "left").na.fill(0), f"{folder}/states/{load}")

    # What each run changed in the number of versions, summed up over the runs: one row a day.
    in_order = Window.partitionBy("customer_id").orderBy("run")
    steps = [(F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in ("versions", "current")]
    changed = _stored(spark, folder, "states", STATES, [*_loads(spark, folder), last]).select("run", *steps)
    newest = arrivals.groupBy("customer_id", "run").agg(F.max(F.struct(*ORDER)).alias("newest"))
    newest = newest.select("customer_id", "run", F.max("newest").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("newest"))
    late = arrivals.join(newest, ["customer_id", "run"]).filter(F.struct(*ORDER) < F.col("newest")).groupBy("run").agg(F.count("*").alias("late_changes"))
    per_day = (landed.groupBy("run").agg(F.count("*").alias("messages"), F.count_distinct(customer).alias("customers_touched"))
               .join(late, "run", "left").join(changed.groupBy("run").agg(F.sum("versions").alias("versions"), F.sum("current").alias("current")), "run", "left").na.fill(0))
    up_to = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    log = per_day.select("messages", "customers_touched", "late_changes", F.sum("versions").over(up_to).alias("versions"),
                         F.sum("current").over(up_to).alias("current_customers"), F.col("run").alias("run_date"))
    write_table(log.filter(F.col("run_date") >= F.lit(first)).coalesce(1), f"{folder}/log/{load}")


def follow_history(stream: DataFrame, folder: str) -> DataFrame:
    """Land new messages, run the days that aren't logged yet, and return the log. A day must have landed whole."""
    spark = stream.sparkSession
    append_files(stream.withColumn("run", F.to_date("kafka_timestamp")), f"{folder}/landed", f"{folder}/checkpoint")
    days = spark.read.schema(LANDED).parquet(f"{folder}/landed").select("run")
    log = read_if_present(spark, f"{folder}/log", schema=LOG)
    if log is not None:
        days = days.filter(F.col("run") > F.lit(log.agg(F.max("run_date")).first()[0]))
    first, last = days.agg(F.min("run"), F.max("run")).first()
    if first is not None:
        run_days(spark, folder, first, last)
    log = read_if_present(spark, f"{folder}/log", schema=LOG)
    return (spark.createDataFrame([], LOG) if log is None else log).select("run_date", *[c.split()[0] for c in LOG.split(", ")[:-1]])


def customer_history_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Follow the change stream into the stored history and return the log of its daily runs."""
    return follow_history(stream_table(spark, root, "customer_cdc"), work_path(spark, "customer_history"))


CUSTOMER_HISTORY_COUNTS_SQL = f"""
WITH {CHANGES_SQL.strip().rstrip(',')},
m AS (SELECT kafka_timestamp::DATE AS d, topic_partition AS tp, topic_offset AS o, ts_ms, coalesce(after.customer_id, before.customer_id) AS c FROM customer_cdc),
k AS (SELECT DISTINCT * FROM m WHERE c IS NOT NULL),
late AS (SELECT d, count(*) AS n FROM k WHERE EXISTS (SELECT 1 FROM k e WHERE e.c = k.c AND e.d < k.d AND (e.ts_ms, e.o, e.tp) > (k.ts_ms, k.o, k.tp)) GROUP BY d)
SELECT d AS run_date, count(*) AS messages, count(DISTINCT c) AS customers_touched, coalesce(any_value(late.n), 0) AS late_changes
FROM m LEFT JOIN late USING (d) GROUP BY d
"""
