"""Shoppers who left their cart, from the stream of web requests.

A session is an interval that two requests at most half an hour apart share, and intervals can be merged in any order. The
stored sessions of the users in a micro-batch are merged with its requests, so a request that comes late can lengthen a
session or join two, and one that is delivered again changes nothing. What changed is appended; the newest entry counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.web_logs import SESSION_GAP_SECONDS
from tessera.session import work_path
from tessera.sources.tables import read_if_present, write_table
from tessera.streaming.jobs import for_each_batch, stream_table

PARTS = ("last_at timestamp", "last_cart_at timestamp", "last_checkout_at timestamp", "products array<string>")
SESSIONS = f"user_id string, session_start timestamp, {', '.join(PARTS)}, gone boolean, batch int"
REMINDERS = ("user_id string, session_start timestamp, session_end timestamp, last_cart_at timestamp, products_viewed array<string>, "
             "gone boolean, batch int")


def short_visits(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Requests as intervals: all of a user within half a gap are one, however many they are."""
    path = F.filter(F.split(F.split(F.lower("page"), r"\?")[0], "/"), lambda x: x != "")
    rows = requests.filter("user_id is not null").select("user_id", "request_ts", F.get(path, F.lit(0)).alias("first"), F.get(path, F.lit(1)).alias("second"))

    def at(page: str):
        return F.max(F.when(F.col("first") == page, F.col("request_ts")))

    return rows.groupBy("user_id", F.floor(F.unix_seconds("request_ts") / (gap_seconds // 2)).alias("block")).agg(
        F.min("request_ts").alias("session_start"), F.max("request_ts").alias("last_at"), at("cart").alias("last_cart_at"),
        at("checkout").alias("last_checkout_at"), F.collect_set(F.when(F.col("first") == "products", F.col("second"))).alias("products")).drop("block")


def merge_sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join intervals of a user that are at most a gap apart. A user has few for each day, whatever the number of requests."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "last_at")
    so_far = F.max("last_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = so_far.isNull() | (F.unix_micros("session_start") - F.unix_micros(so_far) > gap_seconds * 1_000_000)
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("session_start"), *[F.max(c).alias(c) for c in ("last_at", "last_cart_at", "last_checkout_at")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("products")))).alias("products")).drop("number")


def newest(entries: DataFrame) -> DataFrame:
    """The newest entry of every session that still exists."""
    rest = [c for c in entries.columns if c not in ("user_id", "session_start", "batch")]
    last = entries.groupBy("user_id", "session_start").agg(F.max_by(F.struct(*rest), "batch").alias("e"))
    return last.select("user_id", "session_start", "e.*").filter("not gone").drop("gone")


def follow_carts(requests: DataFrame, folder: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Closed sessions that reached the cart and didn't check out afterwards, for all requests so far.

    A session is written when the newest request shows that it has ended, and again if a late request changes it.
    """
    spark = requests.sparkSession
    end = F.timestamp_micros(F.unix_micros("last_at") + gap_seconds * 1_000_000)

    def entries(table: str, schema: str, batch: int) -> DataFrame:
        found = read_if_present(spark, f"{folder}/{table}", schema=schema)
        return spark.createDataFrame([], schema) if found is None else found.filter(F.col("batch") < batch)

    def follow(rows: DataFrame, batch: int) -> None:
        clock = entries("clock", "now timestamp, batch int", batch).agg(F.max("now")).first()[0]
        now = write_table(rows.agg(F.greatest(F.max("request_ts"), F.lit(clock).cast("timestamp")).alias("now")), f"{folder}/clock/batch={batch}").first()[0]
        visits = short_visits(rows, gap_seconds)
        stored = newest(entries("sessions", SESSIONS, batch))
        known = stored.join(visits.select("user_id").distinct(), "user_id", "left_semi")
        merged = merge_sessions(visits.unionByName(known), gap_seconds)
        changed = merged.join(known, [merged[c].eqNullSafe(known[c]) for c in merged.columns], "left_anti").withColumn("gone", F.lit(False))
        lost = known.join(merged, ["user_id", "session_start"], "left_anti").withColumn("gone", F.lit(True))
        changed = write_table(changed.unionByName(lost), f"{folder}/sessions/batch={batch}")

        ended = stored.filter((end >= F.lit(clock)) & (end < F.lit(now))).withColumn("gone", F.lit(False))  # since the last micro-batch
        ended = ended.join(changed, ["user_id", "session_start"], "left_anti")
        left = F.coalesce((end < F.lit(now)) & F.col("last_cart_at").isNotNull() & (F.col("last_checkout_at").isNull() | (F.col("last_checkout_at") < F.col("last_cart_at"))), F.lit(False))
        write_table(changed.unionByName(ended).select("user_id", "session_start", end.alias("session_end"), "last_cart_at", F.col("products").alias("products_viewed"),
                                                      (F.col("gone") | ~left).alias("gone")), f"{folder}/reminders/batch={batch}")

    for_each_batch(requests, follow, f"{folder}/checkpoint")
    written = read_if_present(spark, f"{folder}/reminders", schema=REMINDERS)
    return newest(spark.createDataFrame([], REMINDERS) if written is None else written)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers to remind of their cart, with the products they looked at."""
    return follow_carts(stream_table(spark, root, "web_requests"), work_path(spark, "abandoned_carts"))


ABANDONED_CARTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) user_id, request_id, request_ts, list_filter(string_split(split_part(lower(page), '?', 1), '/'), lambda x: x <> '') AS p
           FROM web_requests WHERE user_id IS NOT NULL),
g AS (SELECT *, lag(request_ts) OVER (PARTITION BY user_id ORDER BY request_ts, request_id) AS prev_ts FROM r),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR request_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY request_ts, request_id) AS sid FROM g),
a AS (SELECT user_id, min(request_ts) AS session_start, max(request_ts) + INTERVAL 30 MINUTE AS session_end,
             max(request_ts) FILTER (WHERE p[1] = 'cart') AS last_cart_at, max(request_ts) FILTER (WHERE p[1] = 'checkout') AS checkout_at,
             coalesce(list_sort(list(DISTINCT p[2]) FILTER (WHERE p[1] = 'products' AND p[2] IS NOT NULL)), []) AS products_viewed
      FROM s GROUP BY user_id, sid)
SELECT user_id, session_start, session_end, last_cart_at, products_viewed FROM a
WHERE last_cart_at IS NOT NULL AND (checkout_at IS NULL OR checkout_at < last_cart_at) AND session_end < (SELECT max(request_ts) FROM web_requests)
"""
