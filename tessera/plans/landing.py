"""Landing many source tables in bronze in one run, and a report of physical partition skew after a key shuffle."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.skew import partition_sizes, salt_column
from tessera.plans.orders import load_silver
from tessera.session import work_path
from tessera.sources.tables import table_path

DEFAULT_LANDING = ("raw_orders", "rides", "web_requests", "sensor_readings")


@dataclass(frozen=True)
class LandingSpec:
    name: str
    source: str
    target: str


def land_tables(spark: SparkSession, specs: list[LandingSpec], run_ts: dt.datetime) -> DataFrame:
    """Copy each source unchanged into its bronze target, adding ``_ingested_at`` = ``run_ts`` where the source
    has none. A failing spec is reported as failed and the others still land."""
    report = []
    for spec in specs:
        try:
            src = spark.read.parquet(spec.source)
            if "_ingested_at" not in src.columns:
                src = src.withColumn("_ingested_at", F.lit(run_ts))
            src.write.mode("errorifexists").parquet(spec.target)
            report.append((spec.name, spark.read.parquet(spec.target).count(), "ok"))
        except Exception:  # one bad source must not stop the run; it is reported as failed
            report.append((spec.name, 0, "failed"))
    return spark.createDataFrame(report, "table_name string, rows_landed bigint, status string")


def landing_tables_ingest(spark: SparkSession, root: str, tables: tuple[str, ...] = DEFAULT_LANDING) -> DataFrame:
    """Land the listed source tables in bronze and report rows landed per table."""
    out = work_path(spark, "bronze_landing")
    specs = [LandingSpec(t, table_path(root, t), f"{out}/{t}") for t in tables]
    return land_tables(spark, specs, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


LANDING_TABLES_INGEST_SQL = """
SELECT 'raw_orders' AS table_name, count(*) AS rows_landed, 'ok' AS status FROM raw_orders
UNION ALL SELECT 'rides', count(*), 'ok' FROM rides
UNION ALL SELECT 'web_requests', count(*), 'ok' FROM web_requests
UNION ALL SELECT 'sensor_readings', count(*), 'ok' FROM sensor_readings
"""


def partition_skew_report(spark: SparkSession, root: str, partitions: int = 16, salts: int = 16) -> DataFrame:
    """Rows per physical partition after shuffling silver orders by customer, plain and salted.

    The plain hash shuffle sends every order of the hot customer to one partition; spreading the key over
    ``salts`` sub-keys first (as a two-stage aggregation does) evens the partitions out.
    """
    silver = load_silver(spark, root).select("order_id", "customer_id", "amount")
    plain = partition_sizes(silver.repartition(partitions, "customer_id")).withColumn("strategy", F.lit("hash"))
    salted = partition_sizes(silver.withColumn("salt", salt_column(salts, "order_id"))
                             .repartition(partitions, "customer_id", "salt")).withColumn("strategy", F.lit("salted"))
    both = plain.unionByName(salted)
    totals = both.groupBy("strategy").agg(F.sum("rows").alias("total"), F.avg("rows").alias("mean_rows"))
    return (both.join(totals, "strategy")
            .select("strategy", "partition_id", "rows",
                    F.round(F.lit(100.0) * F.col("rows") / F.col("total"), 2).alias("pct_rows"),
                    F.round(F.col("rows") / F.col("mean_rows"), 2).alias("ratio_to_mean")))
