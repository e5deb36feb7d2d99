"""Shipping facts from the order and order-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import write_bucketed
from tessera.sources.tables import read_table


def shipping_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, charge and shipping dates of each order; lines without an order are left out."""
    charge = F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    shipped = lines.groupBy("order_key").agg(F.count("*").alias("lines"), F.sum(charge).alias("charge"),
                                             F.to_date(F.min("l_shipdate")).alias("first_ship_date"), F.to_date(F.max("l_shipdate")).alias("last_ship_date"))
    return orders.join(shipped.hint("merge"), "order_key", "left").select(
        "order_key", "order_date", F.coalesce("lines", F.lit(0)).alias("lines"), "charge", "first_ship_date", "last_ship_date",
        F.date_diff("last_ship_date", "order_date").alias("days_to_ship"))


def shipping_latency_fact(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Store both tables in ``buckets`` files by order key, then join them; no join on that key moves rows again.

    Choose ``buckets`` so that one file of order lines fits a task: a few hundred MB each.
    """
    orders = read_table(spark, root, "orders").select(F.col("o_orderkey").alias("order_key"), F.to_date("o_orderdate").alias("order_date"))
    lines = read_table(spark, root, "lineitem").filter("l_orderkey is not null").select(
        F.col("l_orderkey").alias("order_key"), "l_extendedprice", "l_discount", "l_tax", "l_shipdate")
    stored = [write_bucketed(table.repartition(buckets, "order_key"), "order_key", buckets) for table in (orders, lines)]
    return shipping_facts(*stored)


SHIPPING_LATENCY_FACT_SQL = """
WITH l AS (SELECT l_orderkey, count(*) AS n, sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS charge,
                  min(l_shipdate)::DATE AS first_ship_date, max(l_shipdate)::DATE AS last_ship_date FROM lineitem GROUP BY 1)
SELECT o_orderkey AS order_key, o_orderdate::DATE AS order_date, coalesce(n, 0) AS lines, charge, first_ship_date, last_ship_date,
       last_ship_date - o_orderdate::DATE AS days_to_ship
FROM orders LEFT JOIN l ON o_orderkey = l_orderkey
"""
