"""Maintaining the orders table: keyed merges, sync deletes, range backfills, schema evolution, partitioned
writes, compaction, file layout, incremental extracts and tolerant typed copies.

Tables are Parquet folders. Every change writes a new version folder (or replaces whole date partitions with
dynamic partition overwrite), so a failed job never leaves a half-written table behind and a rerun gives the
same result.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.udfs import run_sql
from tessera.functions.parsing import clean_lower, clean_upper, digits_id, parse_timestamp, plain_decimal
from tessera.plans.order_items import parse_payload
from tessera.plans.orders import SILVER_ORDERS_SQL, load_silver, silver_orders, silver_orders_full
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import read_if_present, read_table

SPLIT_AT = dt.datetime(2024, 6, 1)
ORDER_KEY = "order_id"
MERGED_COLUMNS = ("order_id", "customer_id", "amount", "region", "status", "order_timestamp", "order_date",
                  "_ingested_at")


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once, so the merge result would be ambiguous."""


class SchemaMismatchError(ValueError):
    """Rows to append do not have the target's columns and the mode does not allow evolving it."""


def _raw_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, root, "raw_orders")
    before = F.col("_ingested_at") < F.lit(SPLIT_AT)
    return raw.filter(before), raw.filter(~before)


def _write_version(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- merges

def reject_duplicate_keys(source: DataFrame, key: str) -> None:
    """Raise when any key occurs twice; only a one-row probe reaches the driver."""
    dup = source.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source holds {key}={dup[0][key]} {dup[0]['n']} times")


def merge_newer(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert: a matched row takes the source values only when the source ``version`` column is later;
    unmatched source rows are inserted and unmatched target rows kept. One full outer join on the key."""
    cols = target.columns
    t, s = target.alias("t"), source.alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    take_source = F.col(f"t.{key}").isNull() | (
        F.col(f"s.{key}").isNotNull() & (F.col(f"s.{version}") > F.col(f"t.{version}")))
    return joined.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])


def orders_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert June's silver orders into the table built from earlier arrivals; merged twice to show that a
    rerun changes nothing. Each merge writes a new table version."""
    early, late = _raw_split(spark, root)
    target, source = silver_orders(early), silver_orders(late)
    reject_duplicate_keys(source, ORDER_KEY)
    out = work_path(spark, "orders_table")
    v1 = _write_version(merge_newer(target, source, ORDER_KEY, "_ingested_at"), f"{out}/v1")
    return _write_version(merge_newer(v1, source, ORDER_KEY, "_ingested_at"), f"{out}/v2")


def _in_june(c: Column) -> Column:
    return c.between(F.lit("2024-06-01").cast("date"), F.lit("2024-06-30").cast("date"))


def orders_merge_sync(spark: SparkSession, root: str) -> DataFrame:
    """Upsert June orders, and delete June target orders missing from the source unless completed."""
    early, late = _raw_split(spark, root)
    target = silver_orders(early)
    source = silver_orders(late).filter(_in_june(F.col("order_date")))
    reject_duplicate_keys(source, ORDER_KEY)
    merged = merge_newer(target, source, ORDER_KEY, "_ingested_at")
    absent = target.join(source.select(ORDER_KEY), ORDER_KEY, "left_anti")
    doomed = absent.filter(F.coalesce(_in_june(F.col("order_date")) & (F.col("status") != "completed"),
                                      F.lit(False))).select(ORDER_KEY)
    return _write_version(merged.join(doomed, ORDER_KEY, "left_anti"), work_path(spark, "orders_table"))


def orders_backfill_range(spark: SparkSession, root: str, start: str = "2024-03-01",
                          end: str = "2024-03-31") -> DataFrame:
    """Rebuild one order-date range from all bronze rows and merge it into the orders table (source wins);
    other dates stay as they were. Run twice to show the rerun gives the same table."""
    table = orders_merge_upsert(spark, root)
    source = silver_orders(read_table(spark, root, "raw_orders")).filter(
        F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    reject_duplicate_keys(source, ORDER_KEY)
    out = work_path(spark, "orders_backfill")
    for i in (1, 2):
        table = _write_version(table.join(source.select(ORDER_KEY), ORDER_KEY, "left_anti")
                               .unionByName(source.select(*table.columns)), f"{out}/v{i}")
    return table.select("order_id", "customer_id", "amount", "region", "status", "order_date")


# ---------------------------------------------------------------- schema evolution

def append_evolving(target_path: str, rows: DataFrame, mode: str) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``target_path`` by column name.

    ``strict`` raises when the columns or their types differ and writes nothing; ``merge`` appends and reads back with the
    union of both schemas (missing values NULL); ``overwrite`` replaces the table with ``rows``.
    """
    spark = rows.sparkSession
    current = spark.read.parquet(target_path)
    if mode == "strict":
        if set(current.columns) != set(rows.columns):
            raise SchemaMismatchError(f"columns differ: {sorted(set(current.columns) ^ set(rows.columns))}")
        if changed := sorted(set(rows.dtypes) - set(current.dtypes)):
            raise SchemaMismatchError(f"types differ: {changed}")
        rows.select(*current.columns).write.mode("append").parquet(target_path)
    elif mode == "merge":
        rows.write.mode("append").parquet(target_path)
    elif mode == "overwrite":
        rows.write.mode("overwrite").parquet(target_path)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return spark.read.option("mergeSchema", "true").parquet(target_path)


EVOLVED_COLUMNS = ("order_id", "customer_id", "amount", "region", "status", "order_date", "_ingested_at", "channel")


def append_with_schema_evolution(spark: SparkSession, root: str, mode: str = "merge") -> DataFrame:
    """Append June orders, which carry a new ``channel`` column, to the earlier orders under ``mode``."""
    early, late = _raw_split(spark, root)
    target = silver_orders(early).select(*EVOLVED_COLUMNS[:-1])
    new = silver_orders_full(late).select(*EVOLVED_COLUMNS[:-1], parse_payload(F.col("payload"))["channel"]
                                          .alias("channel"))
    path = work_path(spark, "orders_evolving")
    target.write.parquet(path)
    return append_evolving(path, new, mode).select(*EVOLVED_COLUMNS)


# ---------------------------------------------------------------- physical layout

PARTITIONED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)), T.StructField("region", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("order_timestamp", T.TimestampType()),
    T.StructField("order_date", T.DateType()),
])


def write_date_partitions(df: DataFrame, path: str, max_rows_per_file: int = 100_000,
                          date_range: tuple[str, str] | None = None) -> None:
    """Write partitioned by ``order_date`` (NULL dates in the null partition), at most ``max_rows_per_file``
    rows per file, replacing only the partitions present in ``df``. With ``date_range`` the write is a
    range rerun: rows outside the range are rejected before anything is written."""
    if date_range is not None:
        lo, hi = (F.lit(d).cast("date") for d in date_range)
        outside = df.filter(~F.coalesce(F.col("order_date").between(lo, hi), F.lit(False))).limit(1).count()
        if outside:
            raise ValueError(f"rows outside {date_range[0]}..{date_range[1]} in a range rerun")
    # Rebalancing brings a date's rows together but splits a date that is too large for one task.
    (df.hint("rebalance", F.col("order_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows_per_file).partitionBy("order_date").parquet(path))


def partitioned_orders_write(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders written by order date, then one month rewritten as a range rerun; read back whole."""
    silver = silver_orders(read_table(spark, root, "raw_orders")).select(*PARTITIONED_SCHEMA.fieldNames())
    path = work_path(spark, "orders_by_date")
    write_date_partitions(silver, path)
    june = silver.filter(_in_june(F.col("order_date")))
    write_date_partitions(june, path, date_range=("2024-06-01", "2024-06-30"))
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path).select(*PARTITIONED_SCHEMA.fieldNames())


def _file_sizes(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()


def compact_small_files(spark: SparkSession, root: str, target_mb: int = 128, table: str = "sensor_readings"
                        ) -> DataFrame:
    """Rewrite a table into files near ``target_mb`` each, at a new path; the rows are unchanged.

    The input size is the sum of the input files' sizes (from the scan's file metadata); the file count is
    that size over the target, and a round-robin repartition makes files of even size.
    """
    src = read_table(spark, root, table)
    total = _file_sizes(src).agg(F.sum("bytes")).first()[0] or 0
    n = max(1, math.ceil(total / (target_mb * 1024 * 1024)))
    out = work_path(spark, f"{table}_compacted")
    src.repartition(n).write.parquet(out)
    return spark.read.parquet(out)


def file_layout_stats(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write silver orders range-partitioned and sorted by order date, then report each file's rows, bytes
    and order-date range: a date filter reads only the files whose range overlaps it."""
    silver = silver_orders(read_table(spark, root, "raw_orders"))
    n = max(1, silver.count() // rows_per_file)
    path = work_path(spark, "orders_layout")
    (silver.repartitionByRange(n, "order_date", "order_id").sortWithinPartitions("order_date")
     .write.option("maxRecordsPerFile", rows_per_file).parquet(path))
    files = spark.read.parquet(path).select("order_date", F.col("_metadata.file_path").alias("file"),
                                            F.col("_metadata.file_size").alias("bytes"))
    return files.groupBy("file", "bytes").agg(F.count(F.lit(1)).alias("rows"),
                                              F.min("order_date").alias("min_order_date"),
                                              F.max("order_date").alias("max_order_date"))


# ---------------------------------------------------------------- incremental and tolerant copies

def read_mark(spark: SparkSession, mark_path: str, default: dt.datetime) -> dt.datetime:
    """The stored high-water mark, or ``default`` when none was stored yet."""
    stored = read_if_present(spark, mark_path, "text")
    text = stored.first() if stored is not None else None
    return dt.datetime.fromisoformat(json.loads(text[0])["mark"]) if text else default


def extract_since(spark: SparkSession, raw: DataFrame, out_path: str, mark_path: str, last_mark: dt.datetime,
                  now: dt.datetime) -> tuple[DataFrame, dt.datetime]:
    """Write bronze rows with ``last_mark < _ingested_at <= now`` to ``out_path``; store ``now`` as the new
    mark only after that write succeeded. Returns the extract and the new mark."""
    rows = raw.filter((F.col("_ingested_at") > F.lit(last_mark)) & (F.col("_ingested_at") <= F.lit(now)))
    # A failed write raises here, before the mark is touched, so the next run retries the same window.
    rows.write.mode("errorifexists").parquet(out_path)
    spark.createDataFrame([(json.dumps({"mark": now.isoformat()}),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(mark_path)
    return spark.read.schema(raw.schema).parquet(out_path), now


def orders_incremental_extract(spark: SparkSession, root: str,
                               last_mark: dt.datetime = dt.datetime(2024, 3, 1),
                               now: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """Bronze order rows that arrived after the last mark and up to ``now``."""
    base = work_path(spark, "orders_extract")
    rows, _ = extract_since(spark, read_table(spark, root, "raw_orders"), f"{base}/data", f"{base}/mark",
                            last_mark, now)
    return rows


# Source column, its typed expression, and the typed column name, under the silver conversion rules.
def _conversions() -> list[tuple[str, Column, str]]:
    return [
        ("order_id", digits_id("order_id"), "order_id"),
        ("customer_id", digits_id("customer_id"), "customer_id"),
        ("amount", plain_decimal("amount"), "amount"),
        ("region", clean_upper("region"), "region"),
        ("status", clean_lower("status"), "status"),
        ("order_timestamp", parse_timestamp("order_timestamp"), "order_ts"),
    ]


def tolerant_copy(raw: DataFrame) -> DataFrame:
    """Typed rows; a row whose non-NULL value fails to convert keeps NULL typed values, ``fits`` false and
    the sorted names of the failed columns."""
    conv = _conversions()
    failed = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(src).isNotNull() & expr.isNull(), F.lit(src)) for src, expr, _ in conv])))
    typed = raw.select("*", *[expr.alias(f"__{name}") for _, expr, name in conv], failed.alias("bad_columns"))
    fits = F.size("bad_columns") == 0
    return typed.select(*[F.when(fits, F.col(f"__{name}")).alias(name) for _, _, name in conv],
                        fits.alias("fits"), "bad_columns", *[F.col(c).alias(f"raw_{c}") for c in raw.columns])


def orders_copy_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Copy bronze orders into the typed table, logging rows that do not fit with their raw text."""
    copied = cut_lineage(tolerant_copy(read_table(spark, root, "raw_orders")))
    base = work_path(spark, "orders_typed_copy")
    typed_cols = [name for _, _, name in _conversions()]
    copied.filter("fits").select(*typed_cols).write.parquet(f"{base}/target")
    copied.filter("NOT fits").select("bad_columns", *[c for c in copied.columns if c.startswith("raw_")]) \
        .write.parquet(f"{base}/skipped")
    return copied.select(*typed_cols, "fits", "bad_columns")


# ---------------------------------------------------------------- tables declared in SQL

# Orders above this amount make up the big-orders view.
BIG_ORDER_VIEW_AMOUNT = 50_000


def declare_order_tables(spark: SparkSession, silver: DataFrame, base: str) -> dict[str, str]:
    """Declare silver orders as catalog tables in SQL, each stored as Parquet below ``base``.

    Creates the orders table with an explicit column list and fills it with ``INSERT ... SELECT``, builds a
    daily completed-revenue table with ``CREATE TABLE ... AS SELECT``, and a temporary view of big orders.
    Returns the names, which carry a fresh suffix so that concurrent runs never share a table.
    """
    tag = uuid.uuid4().hex
    names = {"orders": f"orders_{tag}", "daily": f"daily_revenue_{tag}", "big_orders": f"big_orders_{tag}"}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in silver.schema.fields)
    spark.sql(f"CREATE TABLE {names['orders']} ({columns}) USING parquet LOCATION '{base}/orders'")
    run_sql(spark, f"INSERT INTO {names['orders']} SELECT * FROM {{silver}}", {"silver": silver})
    spark.sql(f"""CREATE TABLE {names['daily']} USING parquet LOCATION '{base}/daily_revenue' AS
                  SELECT order_date, region, sum(amount) AS total_revenue, count(*) AS total_orders
                  FROM {names['orders']} WHERE status = 'completed' GROUP BY order_date, region""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {names['big_orders']} AS
                  SELECT * FROM {names['orders']} WHERE amount > {BIG_ORDER_VIEW_AMOUNT}""")
    return names


def orders_table_ddl(spark: SparkSession, root: str, channel_default: str = "web") -> DataFrame:
    """The silver orders table after a column is added in SQL with a default that older rows also read.

    Declares the tables (see ``declare_order_tables``), runs ``ALTER TABLE ... ADD COLUMNS`` with a ``DEFAULT``,
    drops the summary table and the view again (their catalog entries only; the files stay in the run's own
    folder), and returns the orders table as the catalog now describes it.
    """
    names = declare_order_tables(spark, load_silver(spark, root), work_path(spark, "orders_table_ddl"))
    spark.sql(f"ALTER TABLE {names['orders']} ADD COLUMNS (channel STRING DEFAULT :channel)",
              args={"channel": channel_default})
    spark.sql(f"DROP TABLE {names['daily']}")
    spark.sql(f"DROP VIEW {names['big_orders']}")
    return spark.table(names["orders"])


ORDERS_TABLE_DDL_SQL = f"""WITH {SILVER_ORDERS_SQL}
SELECT *, 'web' AS channel FROM silver
"""


_TYPED_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(trim(order_id), '[0-9]+') THEN try_cast(trim(order_id) AS BIGINT) END AS t_order_id,
  CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN try_cast(trim(customer_id) AS BIGINT) END AS t_customer_id,
  CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(12,2)) END AS t_amount,
  upper(trim(region)) AS t_region, lower(trim(status)) AS t_status,
  coalesce(
    try_strptime(regexp_replace(trim(order_timestamp), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'),
    CAST(try_strptime(trim(order_timestamp), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ),
    CAST(try_strptime(trim(order_timestamp), '%-m/%-d/%Y') AS TIMESTAMPTZ),
    CAST(try_strptime(trim(order_timestamp), '%d-%b-%Y') AS TIMESTAMPTZ)) AS t_ts,
  *
FROM raw_orders
"""

ORDERS_COPY_TOLERANT_SQL = f"""
WITH t AS ({_TYPED_SQL}),
b AS (SELECT *, list_sort(list_filter([
        CASE WHEN order_id IS NOT NULL AND t_order_id IS NULL THEN 'order_id' END,
        CASE WHEN customer_id IS NOT NULL AND t_customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN amount IS NOT NULL AND t_amount IS NULL THEN 'amount' END,
        CASE WHEN order_timestamp IS NOT NULL AND t_ts IS NULL THEN 'order_timestamp' END], lambda x: x IS NOT NULL)) AS bad_columns
      FROM t)
SELECT CASE WHEN len(bad_columns) = 0 THEN t_order_id END AS order_id,
       CASE WHEN len(bad_columns) = 0 THEN t_customer_id END AS customer_id,
       CASE WHEN len(bad_columns) = 0 THEN t_amount END AS amount,
       CASE WHEN len(bad_columns) = 0 THEN t_region END AS region,
       CASE WHEN len(bad_columns) = 0 THEN t_status END AS status,
       CASE WHEN len(bad_columns) = 0 THEN t_ts END AS order_ts,
       len(bad_columns) = 0 AS fits, bad_columns
FROM b
"""

ORDERS_INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM raw_orders WHERE _ingested_at > TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND _ingested_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""


def _silver_sql(where: str, prefix: str) -> str:
    """The silver statement over the bronze rows matching ``where``, with its CTE names prefixed."""
    sql = SILVER_ORDERS_SQL.replace("FROM raw_orders)", f"FROM raw_orders WHERE {where})")
    return re.sub(r"\b(typed_d|typed|silver_full|silver)\b", lambda m: prefix + m.group(1), sql)


_EARLY = _silver_sql("_ingested_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'", "e_")
_LATE = _silver_sql("_ingested_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'", "l_")
_ALL = _silver_sql("TRUE", "a_")
_MERGE_COLS = ", ".join(f"CASE WHEN t.order_id IS NULL OR (s.order_id IS NOT NULL AND s._ingested_at > t._ingested_at) "
                        f"THEN s.{c} ELSE t.{c} END AS {c}" for c in MERGED_COLUMNS)

ORDERS_MERGE_UPSERT_SQL = f"""WITH {_EARLY}, {_LATE}
SELECT {_MERGE_COLS} FROM e_silver t FULL JOIN l_silver s ON t.order_id = s.order_id
"""

ORDERS_MERGE_SYNC_SQL = f"""WITH {_EARLY}, {_LATE},
src AS (SELECT * FROM l_silver WHERE order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
m AS (SELECT {_MERGE_COLS} FROM e_silver t FULL JOIN src s ON t.order_id = s.order_id)
SELECT * FROM m WHERE order_id NOT IN (
  SELECT order_id FROM e_silver WHERE order_id NOT IN (SELECT order_id FROM src)
    AND coalesce(order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND status <> 'completed', false))
"""

ORDERS_BACKFILL_RANGE_SQL = f"""WITH {_EARLY}, {_LATE}, {_ALL},
m AS (SELECT {_MERGE_COLS} FROM e_silver t FULL JOIN l_silver s ON t.order_id = s.order_id),
src AS (SELECT * FROM a_silver WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
SELECT order_id, customer_id, amount, region, status, order_date FROM m WHERE order_id NOT IN (SELECT order_id FROM src)
UNION ALL SELECT order_id, customer_id, amount, region, status, order_date FROM src
"""

APPEND_WITH_SCHEMA_EVOLUTION_SQL = f"""WITH {_EARLY}, {_LATE}
SELECT order_id, customer_id, amount, region, status, order_date, _ingested_at, CAST(NULL AS VARCHAR) AS channel FROM e_silver
UNION ALL
SELECT s.order_id, s.customer_id, s.amount, s.region, s.status, s.order_date, s._ingested_at,
       CASE WHEN json_valid(f.payload) THEN json_extract_string(f.payload, '$.channel') END
FROM l_silver s JOIN l_silver_full f USING (order_id)
"""

PARTITIONED_ORDERS_WRITE_SQL = f"""WITH {_ALL}
SELECT order_id, customer_id, amount, region, status, order_timestamp, order_date FROM a_silver
"""
