"""In which order the tables of a lakehouse can be rebuilt, from the log of which table was read to write which."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.tables import read_table, write_table


def circles(tables: DataFrame, edges: DataFrame, folder: str) -> DataFrame:
    """table_name and group_name: tables that are built from each other share the group of the first one's name.

    Every round gives each open table the smallest name that leads to it. A table whose own name comes back stands for a
    group: all open tables with that name from which it can be reached again. Groups that are found are closed, and so
    the number of rounds is at most the longest chain of groups whose names fall along it.
    """
    step, found = 0, None

    def spread(start: DataFrame, links: DataFrame, least: bool) -> DataFrame:
        """Carry labels along the links until none changes: the smallest one, or any within tables of one label."""
        nonlocal step
        while True:
            moved = links.join(start.withColumnRenamed("table_name", "source"), "source").select(F.col("target").alias("table_name"), "label")
            if not least:
                moved = moved.join(colours.select("table_name", F.col("label").alias("own")), "table_name").filter("label = own").drop("own")
            step += 1
            now = write_table(start.unionByName(moved).groupBy("table_name").agg(F.min("label").alias("label")), f"{folder}/labels-{step}")
            if now.exceptAll(start.select(*now.columns)).isEmpty():
                return now
            start = now

    left = tables
    while not left.isEmpty():
        colours = spread(left.select("table_name", F.col("table_name").alias("label")), edges, True)
        roots = colours.filter("table_name = label")
        back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"))
        group = spread(roots, back, False).select("table_name", F.col("label").alias("group_name"))
        found = group if found is None else found.unionByName(group)
        step += 1
        left = write_table(left.join(group, "table_name", "left_anti"), f"{folder}/left-{step}")
        edges = write_table(edges.join(left.withColumnRenamed("table_name", "source"), "source").join(left.withColumnRenamed("table_name", "target"), "target")
                            .select("source", "target"), f"{folder}/edges-{step}")
    return tables.withColumn("group_name", F.col("table_name")).limit(0) if found is None else found


def refresh_waves(links: DataFrame, folder: str) -> DataFrame:
    """table_name, wave, group_name and group_size of every table named in ``links`` (source_table, target_table).

    Names are compared in lower case. Tables built from each other, also through others, form a group; a group's wave comes
    after the waves of all groups that it is built from. Steps are stored in ``folder``, a new folder.
    """
    source, target = F.lower("source_table"), F.lower("target_table")
    pairs = write_table(links.select(source.alias("source"), target.alias("target")).distinct(), f"{folder}/pairs")
    tables = write_table(pairs.select(F.explode(F.array("source", "target")).alias("table_name")).filter("table_name is not null").distinct(), f"{folder}/tables")
    edges = pairs.filter("source is not null and target is not null and source <> target")
    groups = write_table(circles(tables, edges, folder), f"{folder}/groups")

    between = write_table(edges.join(groups.select(F.col("table_name").alias("source"), F.col("group_name").alias("before")), "source")
                          .join(groups.select(F.col("table_name").alias("target"), F.col("group_name").alias("group_name")), "target")
                          .filter("before <> group_name").select("before", "group_name").distinct(), f"{folder}/between")
    waves, step = groups.select("group_name").distinct().withColumn("wave", F.lit(1)), 0
    front = waves
    while not front.isEmpty():  # one round for each wave
        step += 1
        front = write_table(between.join(front.select(F.col("group_name").alias("before"), "wave"), "before")
                            .groupBy("group_name").agg((F.max("wave") + 1).alias("wave")), f"{folder}/wave-{step}")
        waves = waves.unionByName(front)
    waves = waves.groupBy("group_name").agg(F.max("wave").alias("wave"))
    sizes = groups.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return groups.join(waves, "group_name").join(sizes, "group_name").select("table_name", "wave", "group_name", "group_size")


def table_refresh_order(spark: SparkSession, root: str) -> DataFrame:
    """Waves in which a full rebuild can refresh all tables of the lineage log."""
    return refresh_waves(read_table(spark, root, "table_lineage"), work_path(spark, "refresh_order"))


TABLE_REFRESH_ORDER_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT lower(source_table) AS s, lower(target_table) AS t FROM table_lineage),
n AS (SELECT s AS name FROM e WHERE s IS NOT NULL UNION SELECT t FROM e WHERE t IS NOT NULL),
reach(a, b) AS (SELECT name, name FROM n UNION SELECT r.a, e.t FROM reach r JOIN e ON e.s = r.b WHERE e.t IS NOT NULL),
g AS (SELECT x.a AS name, min(x.b) AS grp, count(*) AS size FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY 1),
ge AS (SELECT DISTINCT a.grp AS s, b.grp AS t FROM e JOIN g a ON a.name = e.s JOIN g b ON b.name = e.t WHERE a.grp <> b.grp),
w(grp, wave) AS (SELECT DISTINCT grp, 1 FROM g UNION SELECT ge.t, w.wave + 1 FROM w JOIN ge ON ge.s = w.grp)
SELECT g.name AS table_name, CAST(max(w.wave) AS INT) AS wave, g.grp AS group_name, g.size AS group_size
FROM g JOIN w USING (grp) GROUP BY g.name, g.grp, g.size
"""
