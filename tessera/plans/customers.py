"""Customers: the change feed applied as Type 1 and Type 2 tables, and the nightly dimension merges.

The change feed (``customer_cdc``) carries create/read/update/delete envelopes with ``before`` and
``after`` images. Shared rules of every job here:

- messages with the same ``(topic_partition, topic_offset)`` are redeliveries and count once;
- a change belongs to ``after.customer_id``, else ``before.customer_id``; keyless changes address no row
  and are left out;
- a key's changes are ordered by ``ts_ms``, then ``topic_offset``, then ``topic_partition``, so neither
  arrival order nor redelivery changes any result;
- attribute comparisons are NULL-safe.

The nightly merges (Types 0, 1, 2, 3, 4 and 6) take the customer snapshot as the dimension and, as the
batch of updates, each key's last non-delete after image. ``AS_OF`` is the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.operators.ranking import global_row_number
from tessera.operators.scd import (change_set, displaced_rows, history_from_changes,
                                   insert_new, type2_merge, upsert)
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

IMAGE = ("full_name", "email", "city", "loyalty_tier")
ORDER = ("ts_ms", "topic_offset", "topic_partition")
AS_OF = "2024-07-01"
SNAPSHOT_AS_OF = "2024-04-01 00:00:00"
RETAIN_DAYS = 30
CHANGE_FEED_VERSION = 2


# ---------------------------------------------------------------- the change feed

def build_changes(cdc: DataFrame) -> DataFrame:
    """Flat, deduplicated changes: ``op, customer_id, ts_ms, topic_offset, topic_partition, change_ts`` and
    the after-image fields. Redeliveries collapse in a partial aggregation before the shuffle."""
    msgs = cdc.dropDuplicates(["topic_partition", "topic_offset"])
    flat = msgs.select(
        "op",
        F.coalesce(F.col("after.customer_id"), F.col("before.customer_id")).alias("customer_id"),
        *ORDER,
        F.timestamp_millis("ts_ms").alias("change_ts"),
        *[F.col(f"after.{c}").alias(c) for c in IMAGE],
    )
    return flat.filter(F.col("customer_id").isNotNull())


def load_changes(spark: SparkSession, root: str) -> DataFrame:
    return build_changes(read_table(spark, root, "customer_cdc"))


def build_current_state(changes: DataFrame) -> DataFrame:
    """Type 1 state: per key the last change wins; a final delete removes the key."""
    last = latest_per_key(changes.select("customer_id", *ORDER, "op", *IMAGE), ["customer_id"], list(ORDER))
    return last.filter(F.col("op") != "d").select("customer_id", *IMAGE, F.col("ts_ms").alias("last_ts_ms"))


def customer_cdc_scd1(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current customer table from the change feed.

    The deduplicated per-key change log is stored first, so late changes can be re-sequenced by rerunning
    over the log; the current table is then written from it and returned as stored.
    """
    out = out_dir or work_path(spark, "customer_cdc_scd1")
    log = write_table(load_changes(spark, root), f"{out}/change_log")
    return write_table(build_current_state(log), f"{out}/current")


def _day_bucket() -> F.Column:
    # Buckets that never decrease along a key's order: the UTC day of the change.
    return F.floor(F.col("ts_ms") / F.lit(86_400_000))


def build_versions(changes: DataFrame) -> DataFrame:
    """Type 2 versions (``valid_from``, ``valid_to``, image) without surrogate keys, for point-in-time joins."""
    return history_from_changes(changes, "customer_id", list(ORDER), list(IMAGE), "change_ts",
                                _day_bucket(), op="op", delete="d")


def build_history(changes: DataFrame) -> DataFrame:
    """Type 2 versions with unique ``customer_key`` numbers in (customer_id, valid_from) order."""
    versions = build_versions(changes)
    keyed = global_row_number(versions, [F.col("customer_id"), F.col("valid_from")], "customer_key")
    return keyed.select("customer_key", "customer_id", *IMAGE, "valid_from", "valid_to", "is_current")


def customer_cdc_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full Type 2 history of every customer from the change feed."""
    return build_history(load_changes(spark, root))


def build_latest_images(changes: DataFrame) -> DataFrame:
    """The batch of updates: per key the last non-delete change's after image."""
    upserts = changes.filter(F.col("op") != "d").select("customer_id", *ORDER, *IMAGE)
    return latest_per_key(upserts, ["customer_id"], list(ORDER)).select("customer_id", *IMAGE)


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customers").select("customer_id", *IMAGE)


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return build_latest_images(load_changes(spark, root))


def seed_dimension(customers: DataFrame) -> DataFrame:
    """One open version per snapshot row from its creation date; the business key seeds the surrogate key."""
    return customers.select(
        F.col("customer_id").cast("long").alias("customer_key"), "customer_id", *IMAGE,
        F.col("created_date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))


def dim_customer_scd2_batch(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Nightly Type 2 merge of the latest images into the dimension seeded from the snapshot."""
    dim = seed_dimension(read_table(spark, root, "customers"))
    return type2_merge(dim, _updates(spark, root), "customer_id", list(IMAGE), F.lit(as_of).cast("date"),
                       sk="customer_key")


def dim_customer_scd1_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Type 1: overwrite the four attributes of known keys, insert new keys."""
    return upsert(_snapshot(spark, root), _updates(spark, root), "customer_id", list(IMAGE))


def dim_customer_scd0_insert(spark: SparkSession, root: str) -> DataFrame:
    """Type 0: keep existing rows untouched and insert only unknown keys."""
    return insert_new(_snapshot(spark, root), _updates(spark, root), "customer_id", list(IMAGE))


def build_scd3(dim: DataFrame, updates: DataFrame, col: str, as_of: F.Column) -> DataFrame:
    """Type 3 on ``col``: ``current_<col>``, ``previous_<col>`` and ``<col>_changed_on``; other attributes
    follow Type 1. ``dim`` already holds the three Type 3 columns."""
    cur, prev, when_ = f"current_{col}", f"previous_{col}", f"{col}_changed_on"
    d, u = dim.alias("d"), updates.alias("u")
    j = d.join(u, F.col("d.customer_id") == F.col("u.customer_id"), "full")
    has_d, has_u = F.col("d.customer_id").isNotNull(), F.col("u.customer_id").isNotNull()
    moved = has_d & has_u & ~F.col(f"d.{cur}").eqNullSafe(F.col(f"u.{col}"))
    others = [c for c in dim.columns if c not in ("customer_id", cur, prev, when_)]
    return j.select(
        F.coalesce(F.col("u.customer_id"), F.col("d.customer_id")).alias("customer_id"),
        *[F.when(has_u, F.col(f"u.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in others],
        F.when(has_u, F.col(f"u.{col}")).otherwise(F.col(f"d.{cur}")).alias(cur),
        F.when(moved, F.col(f"d.{cur}")).when(has_d, F.col(f"d.{prev}")).alias(prev),
        F.when(moved, as_of).when(has_d, F.col(f"d.{when_}")).alias(when_),
    )


def dim_customer_scd3_city(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Type 3 on city: current and previous city with the date of the change."""
    dim = _snapshot(spark, root).select(
        "customer_id", "full_name", "loyalty_tier", F.col("city").alias("current_city"),
        F.lit(None).cast("string").alias("previous_city"), F.lit(None).cast("date").alias("city_changed_on"))
    updates = _updates(spark, root).select("customer_id", "full_name", "loyalty_tier", "city")
    return build_scd3(dim, updates, "city", F.lit(as_of).cast("date")).select(
        "customer_id", "full_name", "loyalty_tier", "current_city", "previous_city", "city_changed_on")


def dim_customer_scd4_history(spark: SparkSession, root: str, as_of: str = AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Type 4: write the Type 1 current table and append the displaced rows to the history table.

    Returns the rows appended to history in this run.
    """
    out = out_dir or work_path(spark, "dim_customer_scd4")
    snapshot, updates = _snapshot(spark, root), _updates(spark, root)
    displaced = displaced_rows(snapshot, updates, "customer_id", list(IMAGE)).withColumn(
        "replaced_on", F.lit(as_of).cast("date"))
    write_table(upsert(snapshot, updates, "customer_id", list(IMAGE)), f"{out}/current")
    history_path = f"{out}/history"
    write_table(displaced, history_path, mode="append")
    return spark.read.parquet(history_path).filter(F.col("replaced_on") == F.lit(as_of).cast("date"))


def build_scd6(history: DataFrame, col: str = "loyalty_tier") -> DataFrame:
    """Type 6: every version carries the key's current ``col`` (NULL when the key has no open version)."""
    current = history.filter("is_current").select("customer_id", F.col(col).alias(f"current_{col}"))
    return history.join(current, "customer_id", "left")


def dim_customer_scd6(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 customer history with the current loyalty tier copied onto every version."""
    return build_scd6(build_history(load_changes(spark, root))).select(
        "customer_id", "valid_from", "valid_to", "is_current", "city", "loyalty_tier", "current_loyalty_tier")


def customer_hub_satellite(spark: SparkSession, root: str, load_date: str = AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Hub of hashed business keys (written) and the satellite of hashed, dated attributes (returned)."""
    out = out_dir or work_path(spark, "customer_hub_satellite")
    c = read_table(spark, root, "customers")
    sat = c.select(
        F.sha2(F.col("customer_id").cast("string"), 256).alias("hub_hash"),
        "customer_id",
        F.sha2(F.concat_ws("|", *[F.coalesce(F.col(x), F.lit("")) for x in IMAGE]), 256).alias("attr_hash"),
        *IMAGE,
        F.lit(load_date).cast("date").alias("load_date"))
    sat = write_table(sat, f"{out}/satellite")
    write_table(sat.select("customer_id", "hub_hash", "load_date"), f"{out}/hub")
    return sat


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Products with surrogate keys that follow from the product id alone, so no load ever changes them.

    Keys are positive for any id, which leaves -1 to the unknown member.
    """
    key = F.when(F.col("product_id") > 0, 2 * F.col("product_id")).otherwise(1 - 2 * F.col("product_id"))
    return products.select(
        key.cast("long").alias("product_key"), "product_id", "sku", "product_name",
        F.initcap(F.trim("category")).alias("category"), "brand", "unit_cost", "list_price", "is_active")


def surrogate_keys_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with stable surrogate keys."""
    return build_product_dimension(read_table(spark, root, "products"))


# ---------------------------------------------------------------- table versions and time travel

def customer_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Row-level changes from the customer snapshot to its Type 1 upsert, as commit version 2."""
    old = _snapshot(spark, root)
    new = upsert(old, _updates(spark, root), "customer_id", list(IMAGE))
    return change_set(old, new, "customer_id", list(IMAGE)).select(
        "customer_id", *IMAGE, "_change_type",
        F.lit(CHANGE_FEED_VERSION).cast("long").alias("_commit_version"),
        F.lit(f"{AS_OF} 00:00:00").cast("timestamp").alias("_commit_timestamp"))


def _millis(ts: str) -> int:
    import datetime as dt
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def customer_snapshot_as_of(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The current-state table as it stood at ``as_of`` (UTC): only changes at or before it count."""
    changes = load_changes(spark, root).filter(F.col("ts_ms") <= F.lit(_millis(as_of)))
    return build_current_state(changes)


def customer_restore(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Change rows that turn the current state back into the state at ``as_of``."""
    changes = load_changes(spark, root)
    current = build_current_state(changes).drop("last_ts_ms")
    earlier = build_current_state(changes.filter(F.col("ts_ms") <= F.lit(_millis(as_of)))).drop("last_ts_ms")
    return change_set(current, earlier, "customer_id", list(IMAGE))


def change_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per commit (distinct ``ts_ms``): version number, time and counts of creates, updates and deletes."""
    msgs = read_table(spark, root, "customer_cdc").dropDuplicates(["topic_partition", "topic_offset"])
    per_commit = msgs.groupBy("ts_ms").agg(
        F.count_if(F.col("op").isin("c", "r")).alias("creates"),
        F.count_if(F.col("op") == "u").alias("updates"),
        F.count_if(F.col("op") == "d").alias("deletes"))
    numbered = global_row_number(per_commit, [F.col("ts_ms")], "_commit_version")
    return numbered.select("_commit_version", F.timestamp_millis("ts_ms").alias("commit_ts"),
                           "creates", "updates", "deletes")


def build_expiry(history: DataFrame, cutoff: F.Column) -> DataFrame:
    """Mark closed versions that ended at or before ``cutoff``; versions valid at the cutoff stay."""
    return history.withColumn("expired", F.coalesce(F.col("valid_to") <= cutoff, F.lit(False)))


def expire_history(spark: SparkSession, root: str, as_of: str = f"{AS_OF} 00:00:00",
                   retain_days: int = RETAIN_DAYS) -> DataFrame:
    """Type 2 versions split into kept and expired by a retention period before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(retain_days)} DAYS")
    versions = history_from_changes(load_changes(spark, root), "customer_id", list(ORDER), list(IMAGE),
                                    "change_ts", _day_bucket(), op="op", delete="d")
    return build_expiry(versions, cutoff).select("customer_id", "valid_from", "valid_to", "expired")


def expired_count(expiry: DataFrame) -> int:
    """Dry run: how many versions an expiry would remove."""
    return expiry.filter("expired").count()


# ---------------------------------------------------------------- DuckDB statements used as test references

CHANGES_SQL = """
msgs AS (SELECT * FROM customer_cdc QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset) = 1),
chg AS (
  SELECT op, coalesce(after.customer_id, before.customer_id) AS customer_id, ts_ms, topic_offset, topic_partition,
         make_timestamp(ts_ms * 1000) AS change_ts,
         after.full_name AS full_name, after.email AS email, after.city AS city, after.loyalty_tier AS loyalty_tier
  FROM msgs WHERE coalesce(after.customer_id, before.customer_id) IS NOT NULL),
last_chg AS (
  SELECT * FROM chg QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY ts_ms DESC, topic_offset DESC, topic_partition DESC) = 1),
state AS (SELECT customer_id, full_name, email, city, loyalty_tier, ts_ms AS last_ts_ms FROM last_chg WHERE op <> 'd'),
upd AS (
  SELECT customer_id, full_name, email, city, loyalty_tier FROM chg WHERE op <> 'd'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC, topic_offset DESC, topic_partition DESC) = 1),
seq AS (
  SELECT *, row_number() OVER w AS rn, lag(op) OVER w AS p_op,
         lag(full_name) OVER w AS p_full_name, lag(email) OVER w AS p_email,
         lag(city) OVER w AS p_city, lag(loyalty_tier) OVER w AS p_loyalty_tier
  FROM chg WINDOW w AS (PARTITION BY customer_id ORDER BY ts_ms, topic_offset, topic_partition)),
bounds AS (
  SELECT *, op <> 'd' AND (rn = 1 OR p_op = 'd' OR full_name IS DISTINCT FROM p_full_name
            OR email IS DISTINCT FROM p_email OR city IS DISTINCT FROM p_city
            OR loyalty_tier IS DISTINCT FROM p_loyalty_tier) AS opens
  FROM seq),
edges AS (
  SELECT *, lead(change_ts) OVER (PARTITION BY customer_id ORDER BY ts_ms, topic_offset, topic_partition) AS next_ts
  FROM bounds WHERE opens OR op = 'd'),
hist AS (
  SELECT customer_id, full_name, email, city, loyalty_tier, change_ts AS valid_from, next_ts AS valid_to,
         next_ts IS NULL AS is_current
  FROM edges WHERE opens AND (next_ts IS NULL OR next_ts > change_ts)),
snap AS (SELECT customer_id, full_name, email, city, loyalty_tier FROM customers)
"""

CUSTOMER_CDC_SCD1_SQL = f"WITH {CHANGES_SQL} SELECT * FROM state"

CUSTOMER_CDC_SCD2_SQL = f"WITH {CHANGES_SQL} SELECT * FROM hist"

DIM_CUSTOMER_SCD2_BATCH_SQL = f"""
WITH {CHANGES_SQL},
d AS (SELECT customer_id, full_name, email, city, loyalty_tier, created_date AS valid_from FROM customers),
j AS (
  SELECT d.customer_id AS d_id, d.full_name AS d_fn, d.email AS d_em, d.city AS d_ci, d.loyalty_tier AS d_lt,
         d.valid_from AS d_vf, u.customer_id AS u_id, u.full_name AS u_fn, u.email AS u_em, u.city AS u_ci,
         u.loyalty_tier AS u_lt,
         d.customer_id IS NOT NULL AND u.customer_id IS NOT NULL AND (
           d.full_name IS DISTINCT FROM u.full_name OR d.email IS DISTINCT FROM u.email
           OR d.city IS DISTINCT FROM u.city OR d.loyalty_tier IS DISTINCT FROM u.loyalty_tier) AS changed
  FROM d FULL JOIN upd u ON d.customer_id = u.customer_id)
SELECT d_id AS customer_id, d_fn AS full_name, d_em AS email, d_ci AS city, d_lt AS loyalty_tier,
       d_vf AS valid_from, CASE WHEN changed THEN DATE '{AS_OF}' END AS valid_to, NOT changed AS is_current
FROM j WHERE d_id IS NOT NULL
UNION ALL
SELECT u_id, u_fn, u_em, u_ci, u_lt, DATE '{AS_OF}', NULL::DATE, true FROM j WHERE changed OR d_id IS NULL
"""

DIM_CUSTOMER_SCD1_UPSERT_SQL = f"""
WITH {CHANGES_SQL}
SELECT coalesce(u.customer_id, s.customer_id) AS customer_id,
       CASE WHEN u.customer_id IS NOT NULL THEN u.full_name ELSE s.full_name END AS full_name,
       CASE WHEN u.customer_id IS NOT NULL THEN u.email ELSE s.email END AS email,
       CASE WHEN u.customer_id IS NOT NULL THEN u.city ELSE s.city END AS city,
       CASE WHEN u.customer_id IS NOT NULL THEN u.loyalty_tier ELSE s.loyalty_tier END AS loyalty_tier
FROM snap s FULL JOIN upd u ON s.customer_id = u.customer_id
"""

DIM_CUSTOMER_SCD0_INSERT_SQL = f"""
WITH {CHANGES_SQL}
SELECT * FROM snap
UNION ALL
SELECT * FROM upd WHERE customer_id NOT IN (SELECT customer_id FROM snap)
"""

DIM_CUSTOMER_SCD3_CITY_SQL = f"""
WITH {CHANGES_SQL}
SELECT coalesce(u.customer_id, s.customer_id) AS customer_id,
       CASE WHEN u.customer_id IS NOT NULL THEN u.full_name ELSE s.full_name END AS full_name,
       CASE WHEN u.customer_id IS NOT NULL THEN u.loyalty_tier ELSE s.loyalty_tier END AS loyalty_tier,
       CASE WHEN u.customer_id IS NOT NULL THEN u.city ELSE s.city END AS current_city,
       CASE WHEN s.customer_id IS NOT NULL AND u.customer_id IS NOT NULL AND s.city IS DISTINCT FROM u.city
            THEN s.city END AS previous_city,
       CASE WHEN s.customer_id IS NOT NULL AND u.customer_id IS NOT NULL AND s.city IS DISTINCT FROM u.city
            THEN DATE '{AS_OF}' END AS city_changed_on
FROM snap s FULL JOIN upd u ON s.customer_id = u.customer_id
"""

DIM_CUSTOMER_SCD4_HISTORY_SQL = f"""
WITH {CHANGES_SQL}
SELECT s.*, DATE '{AS_OF}' AS replaced_on
FROM snap s JOIN upd u ON s.customer_id = u.customer_id
WHERE s.full_name IS DISTINCT FROM u.full_name OR s.email IS DISTINCT FROM u.email
   OR s.city IS DISTINCT FROM u.city OR s.loyalty_tier IS DISTINCT FROM u.loyalty_tier
"""

DIM_CUSTOMER_SCD6_SQL = f"""
WITH {CHANGES_SQL}
SELECT h.customer_id, h.valid_from, h.valid_to, h.is_current, h.city, h.loyalty_tier,
       c.loyalty_tier AS current_loyalty_tier
FROM hist h LEFT JOIN (SELECT customer_id, loyalty_tier FROM hist WHERE is_current) c USING (customer_id)
"""

CUSTOMER_HUB_SATELLITE_SQL = f"""
SELECT sha256(CAST(customer_id AS VARCHAR)) AS hub_hash, customer_id,
       sha256(concat_ws('|', coalesce(full_name, ''), coalesce(email, ''), coalesce(city, ''),
                        coalesce(loyalty_tier, ''))) AS attr_hash,
       full_name, email, city, loyalty_tier, DATE '{AS_OF}' AS load_date
FROM customers
"""

SURROGATE_KEYS_PRODUCTS_SQL = """
SELECT CASE WHEN product_id > 0 THEN 2 * product_id ELSE 1 - 2 * product_id END AS product_key, product_id, sku, product_name,
       array_to_string(list_transform(string_split(lower(trim(category)), ' '),
                                      lambda x: upper(x[1]) || x[2:]), ' ') AS category,
       brand, unit_cost, list_price, is_active
FROM products
"""

CHANGE_FEED_CTE = f"""
new_v AS (
  SELECT coalesce(u.customer_id, s.customer_id) AS customer_id,
         CASE WHEN u.customer_id IS NOT NULL THEN u.full_name ELSE s.full_name END AS full_name,
         CASE WHEN u.customer_id IS NOT NULL THEN u.email ELSE s.email END AS email,
         CASE WHEN u.customer_id IS NOT NULL THEN u.city ELSE s.city END AS city,
         CASE WHEN u.customer_id IS NOT NULL THEN u.loyalty_tier ELSE s.loyalty_tier END AS loyalty_tier
  FROM snap s FULL JOIN upd u ON s.customer_id = u.customer_id)
"""


def _diff_sql(old: str, new: str) -> str:
    return f"""
SELECT n.customer_id, n.full_name, n.email, n.city, n.loyalty_tier, 'insert' AS _change_type
FROM {new} n WHERE n.customer_id NOT IN (SELECT customer_id FROM {old})
UNION ALL
SELECT o.customer_id, o.full_name, o.email, o.city, o.loyalty_tier, 'delete'
FROM {old} o WHERE o.customer_id NOT IN (SELECT customer_id FROM {new})
UNION ALL
SELECT o.customer_id, o.full_name, o.email, o.city, o.loyalty_tier, 'update_preimage'
FROM {old} o JOIN {new} n USING (customer_id)
WHERE o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email
   OR o.city IS DISTINCT FROM n.city OR o.loyalty_tier IS DISTINCT FROM n.loyalty_tier
UNION ALL
SELECT n.customer_id, n.full_name, n.email, n.city, n.loyalty_tier, 'update_postimage'
FROM {old} o JOIN {new} n USING (customer_id)
WHERE o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email
   OR o.city IS DISTINCT FROM n.city OR o.loyalty_tier IS DISTINCT FROM n.loyalty_tier
"""


CUSTOMER_CHANGE_FEED_SQL = f"""
WITH {CHANGES_SQL}, {CHANGE_FEED_CTE}
SELECT *, CAST({CHANGE_FEED_VERSION} AS BIGINT) AS _commit_version,
       TIMESTAMP '{AS_OF} 00:00:00' AS _commit_timestamp
FROM ({_diff_sql("snap", "new_v")})
"""

EARLIER_CTE = f"""
early_last AS (
  SELECT * FROM chg WHERE ts_ms <= epoch_ms(TIMESTAMP '{SNAPSHOT_AS_OF}')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC, topic_offset DESC, topic_partition DESC) = 1),
earlier AS (SELECT customer_id, full_name, email, city, loyalty_tier, ts_ms AS last_ts_ms FROM early_last WHERE op <> 'd')
"""

CUSTOMER_SNAPSHOT_AS_OF_SQL = f"WITH {CHANGES_SQL}, {EARLIER_CTE} SELECT * FROM earlier"

CUSTOMER_RESTORE_SQL = f"""
WITH {CHANGES_SQL}, {EARLIER_CTE},
cur AS (SELECT customer_id, full_name, email, city, loyalty_tier FROM state),
ear AS (SELECT customer_id, full_name, email, city, loyalty_tier FROM earlier)
{_diff_sql("cur", "ear")}
"""

CHANGE_HISTORY_SUMMARY_SQL = """
WITH msgs AS (SELECT * FROM customer_cdc QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset) = 1)
SELECT dense_rank() OVER (ORDER BY ts_ms) AS _commit_version, make_timestamp(ts_ms * 1000) AS commit_ts,
       count_if(op IN ('c', 'r')) AS creates, count_if(op = 'u') AS updates, count_if(op = 'd') AS deletes
FROM msgs GROUP BY ts_ms
"""

EXPIRE_HISTORY_SQL = f"""
WITH {CHANGES_SQL}
SELECT customer_id, valid_from, valid_to,
       coalesce(valid_to <= TIMESTAMP '{AS_OF} 00:00:00' - INTERVAL {RETAIN_DAYS} DAYS, false) AS expired
FROM hist
"""
