"""Removing boilerplate lines: those on a large share of their site's pages.

Each line is counted once for every different page text of its site, so copies of one page don't make its lines
boilerplate. What remains to be dropped is short, as each dropped line takes up at least ``RATIO`` of a site's pages:
a site has at most (mean lines per page) / RATIO of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Share of its site's pages from which a line is boilerplate, and the least number of pages it is on.
RATIO = 0.1
LEAST_PAGES = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """A line's hash without the blanks around it. Two lines of a site are mixed up once in 2**64."""
    return F.xxhash64(F.trim(line))


def boilerplate(docs: DataFrame, site: str, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """For each site with boilerplate: site and dropped, the hashes of its lines to drop."""
    worded = F.filter(_lines(F.col("text")), lambda s: s.rlike(r"[^ \t\r\x0B\f]"))
    pages = docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.array_distinct(F.transform(worded, _key)).alias("lines"))
    totals = pages.groupBy("site", "page").agg(F.lit(1)).groupBy("site").agg(F.count("*").alias("total"))
    counts = (pages.select("site", "page", F.explode("lines").alias("line")).distinct()
              .groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= least_pages))
    frequent = counts.join(totals, counts["site"].eqNullSafe(totals["site"])).filter(F.col("n") >= ratio * F.col("total"))
    return frequent.groupBy(counts["site"]).agg(F.collect_list("line").alias("dropped"))


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """All rows and columns of ``docs``, with boilerplate lines taken out of ``text``.

    Rows without a site count as one site. A null text stays null. A page that is boilerplate altogether stays whole:
    it is a copy of other pages, and which copy to keep is for the removal of near duplicates to decide.
    """
    found = boilerplate(docs, site, ratio, least_pages).select(F.col("site").alias("__site"), F.col("dropped").alias("__dropped"))
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda s: ~F.array_contains(found["__dropped"], _key(s))), "\n")
    clean = F.when(found["__dropped"].isNotNull() & (F.trim(kept) != ""), kept).otherwise(F.col("text"))
    joined = docs.join(found, docs[site].eqNullSafe(found["__site"]), "left")
    return joined.select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, and the number of lines taken out; none of a null text."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text").withColumn("before", F.size(_lines(F.col("text"))))
    clean = drop_boilerplate(docs)
    return clean.select("doc_id", "source", F.when(F.col("text").isNull(), 0).otherwise(F.col("before") - F.size(_lines(F.col("text")))).alias("n_removed"), "text")
