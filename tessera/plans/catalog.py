"""Reports on the lakehouse's own tables, from its catalog and its lineage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table


def storage_report(spark: SparkSession, root: str, as_of: str = "2024-07-01", idle_days: int = 30, largest: int = 20) -> DataFrame:
    """The largest tables, and all tables neither read nor changed for ``idle_days``: where storage can be saved.

    Views and the catalog's own schema hold no data and are left out.
    """
    tables = (read_table(spark, root, "catalog_tables")
              .filter("table_type <> 'VIEW' and table_full_name not like '%.information_schema.%'")
              .select(F.lower("table_full_name").alias("table_name"), "table_owner", F.coalesce("data_size", F.lit(0)).alias("data_size"),
                      F.greatest("created_at", "last_altered_at", "last_read_at").alias("last_used_at")))
    top = tables.orderBy(F.col("data_size").desc(), "table_name").limit(largest)
    idle = tables.filter(F.col("last_used_at") < F.date_sub(F.lit(as_of).cast("date"), idle_days))
    return top.select(F.lit("largest").alias("report"), "*").unionByName(idle.select(F.lit("idle").alias("report"), "*"))


def lineage_impact(spark: SparkSession, root: str, table: str = "prod.sales.customers") -> DataFrame:
    """Tables that ``table`` is built from directly, and all that depend on it: table_name, relation, distance.

    The walk goes one step further in each round and never enters a table twice, so circles end it.
    """
    edges = cut_lineage(read_table(spark, root, "table_lineage").select(F.lower("source_table").alias("source"), F.lower("target_table").alias("target"))
                        .dropna().filter("source <> target").distinct())
    sources = edges.filter(F.col("target") == table).select(F.col("source").alias("table_name"), F.lit("source").alias("relation"), F.lit(1).alias("distance"))
    reached = front = spark.createDataFrame([(table, 0)], "table_name string, distance int")
    while not front.isEmpty():
        front = cut_lineage(edges.join(front, edges["source"] == front["table_name"]).select(F.col("target").alias("table_name"), F.col("distance") + 1)
                            .toDF("table_name", "distance").distinct().join(reached.select("table_name"), "table_name", "left_anti"))
        reached = cut_lineage(reached.unionByName(front))
    return sources.unionByName(reached.filter("distance > 0").select("table_name", F.lit("dependant").alias("relation"), "distance"))
