"""Live stock levels: products are reported the moment that orders have used up their opening stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import digits_id
from tessera.plans.order_items import parse_payload
from tessera.sources.tables import read_if_present
from tessera.streaming.jobs import for_each_batch

ALERT_SCHEMA = "product_id bigint, sold_out_at timestamp, order_id bigint, opening_stock bigint, units_short bigint, batch bigint"
LEVEL_SCHEMA = "product_id bigint, units bigint, batch bigint"


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The first copy of each order with a valid id; of copies that arrive together, the one with the greatest file, then payload."""
    valid = rows.select(digits_id("order_id").alias("order_id"), "_ingested_at", "_source_file", "payload").filter("order_id > 0")
    copies = valid.groupBy("order_id", "_ingested_at").agg(F.max(F.struct("_source_file", "payload")).alias("copy"))
    return copies.groupBy("order_id").agg(F.min_by(F.struct("_ingested_at", "copy.payload"), "_ingested_at").alias("o")).select("order_id", "o.*")


def units_taken(orders: DataFrame) -> DataFrame:
    """Units of each product that each order takes, with the time it arrived."""
    items = orders.select("order_id", "_ingested_at", F.explode(parse_payload(F.col("payload"))["items"]).alias("item"))
    return (items.filter("item.quantity > 0 and item.product_id is not null")
            .groupBy(F.col("item.product_id").alias("product_id"), "_ingested_at", "order_id").agg(F.sum("item.quantity").alias("units")))


def sold_out(taken: DataFrame, stock: DataFrame) -> DataFrame:
    """The order that uses up each product of ``stock`` (product_id, opening_stock and the ``units`` taken before).

    Whole hours are summed first. Only the hour in which a product sells out is looked at order by order, so no task sorts
    all orders of a product.
    """
    hours = taken.groupBy("product_id", F.date_trunc("hour", "_ingested_at").alias("hour")).agg(F.sum("units").alias("in_hour"))
    through = F.sum("in_hour").over(Window.partitionBy("product_id").orderBy("hour"))
    last = (hours.withColumn("through", through).join(stock, "product_id")
            .filter((F.col("units") + F.col("through") >= F.col("opening_stock"))
                    & (F.col("units") + F.col("through") - F.col("in_hour") < F.col("opening_stock")))
            .select("product_id", "hour", "opening_stock", (F.col("units") + F.col("through") - F.col("in_hour")).alias("before")))
    orders = taken.withColumn("hour", F.date_trunc("hour", "_ingested_at")).join(last, ["product_id", "hour"])
    short = F.col("before") + F.sum("units").over(Window.partitionBy("product_id").orderBy("_ingested_at", "order_id")) - F.col("opening_stock")
    return (orders.withColumn("units_short", short).filter("units_short >= 0 and units_short < units")
            .select("product_id", F.col("_ingested_at").alias("sold_out_at"), "order_id", "opening_stock", "units_short"))


def alert_stock_outs(orders: DataFrame, stock: DataFrame, folder: str) -> DataFrame:
    """Follow the stream of landed orders and report every product of ``stock`` (product_id, opening_stock) that sells out, once.

    Files must arrive in the order of ``_ingested_at``. Each micro-batch writes the ids of its orders, the units it took of each
    product and its alerts to parts named by its number in ``folder``. A repeated micro-batch replaces its parts and reads only
    earlier ones, so a call with the same ``folder`` goes on after a stop and reports nothing twice.
    """
    spark = stock.sparkSession

    def stored(table: str, schema: str, before: int | None = None) -> DataFrame:
        rows = read_if_present(spark, f"{folder}/{table}", schema=schema)
        rows = spark.createDataFrame([], schema) if rows is None else rows
        return (rows if before is None else rows.filter(F.col("batch") < before)).drop("batch")

    def write(df: DataFrame, table: str, batch: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{table}/batch={batch}")
        return spark.read.parquet(f"{folder}/{table}/batch={batch}")

    def follow(rows: DataFrame, batch: int) -> None:
        seen = stored("orders", "order_id bigint, batch bigint", batch)
        new = first_arrivals(rows).join(seen, "order_id", "left_anti")
        taken = write(units_taken(new), "taken", batch)
        before = stored("levels", LEVEL_SCHEMA, batch).groupBy("product_id").agg(F.sum("units").alias("units"))
        levels = stock.join(before, "product_id", "left").select("product_id", F.col("opening_stock").cast("long"), F.coalesce("units", F.lit(0)).alias("units"))
        write(sold_out(taken, levels.filter("units < opening_stock")), "alerts", batch)
        write(taken.groupBy("product_id").agg(F.sum("units").alias("units")), "levels", batch)
        write(new.select("order_id"), "orders", batch)

    for_each_batch(orders, follow, f"{folder}/checkpoint")
    return stored("alerts", ALERT_SCHEMA)
