"""Structured Streaming jobs over landed files: bronze ingest, big-order alerts, the customer change stream, and
a fan-out to live and archive tables.

Sources are file streams with fixed schemas (no inference). Sinks are exactly-once: the Parquet file sink
commits through its own metadata log, and ``foreachBatch`` sinks write to locations named by the batch id with
overwrite, so a replayed micro-batch replaces what it wrote before instead of adding it twice. Every job runs
with ``availableNow`` (all data present, then stop) from a checkpoint below the shared work folder, so a second
run after a stop resumes where the first ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.dedup import latest_per_key
from tessera.plans.customers import IMAGE, ORDER, build_changes
from tessera.plans.orders import SILVER_ORDERS_SQL, typed_orders
from tessera.session import work_path
from tessera.sources.tables import SCHEMAS, read_if_present, read_table, table_path

BIG_ORDER_AMOUNT = 50_000


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a stored table with its declared schema (or the batch schema, read once)."""
    batch = read_table(spark, root, name)
    schema = SCHEMAS.get(name) or batch.schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        # A table stored as a single file: stream its folder, keeping only that file name.
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(root)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising a failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append_files(df: DataFrame, out: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_to_end(writer.start())


def for_each_batch(df: DataFrame, fn, checkpoint: str) -> None:
    run_to_end(df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


# ---------------------------------------------------------------- bronze ingest

def ingest_bronze(stream: DataFrame, out: str, checkpoint: str, audit: dict) -> None:
    """Append every landed row unchanged plus the ``audit`` columns; the checkpoint makes each file count once."""
    append_files(stream.select("*", *[c.alias(n) for n, c in audit.items()]), out, checkpoint)


def orders_bronze_ingest(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Land raw order files in bronze with the processing date; run twice to show a restart adds nothing."""
    base = work_path(spark, "orders_bronze")
    for _ in range(2):
        ingest_bronze(stream_table(spark, root, "raw_orders"), f"{base}/table", f"{base}/checkpoint",
                      {"_processing_date": F.lit(as_of)})
    return spark.read.parquet(f"{base}/table")


ORDERS_BRONZE_INGEST_SQL = "SELECT *, DATE '2024-07-01' AS _processing_date FROM raw_orders"


def rides_bronze_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land ride event files in bronze with the name of the file each row came from."""
    base = work_path(spark, "rides_bronze")
    for _ in range(2):
        ingest_bronze(stream_table(spark, root, "rides"), f"{base}/table", f"{base}/checkpoint",
                      {"_source_file": F.col("_metadata.file_path")})
    return spark.read.parquet(f"{base}/table")


# ---------------------------------------------------------------- alerts

def big_orders(rows: DataFrame) -> DataFrame:
    """Typed orders above the alert amount with a valid id, one per (order_id, amount), earliest copy."""
    typed = typed_orders(rows).filter((F.col("amount") > BIG_ORDER_AMOUNT) & (F.col("order_id") > 0))
    first = typed.groupBy("order_id", "amount").agg(F.min(F.struct("_ingested_at", "customer_id")).alias("f"))
    return first.select("order_id", F.col("f.customer_id").alias("customer_id"), "amount",
                        F.col("f._ingested_at").alias("alert_time"))


ALERT_SCHEMA = "order_id bigint, customer_id bigint, amount decimal(12,2), alert_time timestamp, batch_id bigint"


def big_order_alerts(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Alert on every order above 50,000 as it lands, each (order_id, amount) once across micro-batches.

    Each micro-batch keeps alerts whose key no earlier batch raised (earlier batches are the folders with a
    smaller batch id), and overwrites its own folder, so a replay is harmless.
    """
    base = work_path(spark, "big_order_alerts")
    out = f"{base}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = big_orders(batch)
        earlier = read_if_present(spark, out, schema=ALERT_SCHEMA)
        if earlier is not None:
            new = new.join(earlier.filter(F.col("batch_id") < batch_id), ["order_id", "amount"], "left_anti")
        (new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    for_each_batch(stream_table(spark, root, "raw_orders", files_per_batch), write, f"{base}/checkpoint")
    alerts = read_if_present(spark, out, schema=ALERT_SCHEMA)
    return (spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts).drop("batch_id")


BIG_ORDER_ALERTS_SQL = f"""WITH {SILVER_ORDERS_SQL}
SELECT order_id, arg_min(customer_id, _ingested_at) AS customer_id, amount, min(_ingested_at) AS alert_time
FROM typed WHERE amount > 50000 AND order_id > 0 GROUP BY order_id, amount
"""


# ---------------------------------------------------------------- change stream

def cdc_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Change messages decoded to flat rows, redeliveries once, unknown operations and keyless events dropped."""
    msgs = read_table(spark, root, "customer_cdc").dropDuplicates(["topic_partition", "topic_offset"])
    flat = msgs.select(
        "topic_partition", "topic_offset", F.col("op").alias("operation"),
        F.coalesce(F.col("after.customer_id"), F.col("before.customer_id")).alias("customer_id"),
        *[F.col(f"after.{c}").alias(c) for c in IMAGE],
        F.timestamp_millis("ts_ms").alias("source_ts"), "kafka_timestamp")
    return flat.filter(F.col("operation").isin("c", "r", "u", "d") & F.col("customer_id").isNotNull())


CDC_MESSAGE_DECODE_SQL = """
WITH m AS (SELECT * FROM customer_cdc QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset) = 1)
SELECT topic_partition, topic_offset, op AS operation, coalesce("after".customer_id, "before".customer_id) AS customer_id,
       "after".full_name AS full_name, "after".email AS email, "after".city AS city, "after".loyalty_tier AS loyalty_tier,
       make_timestamp(ts_ms * 1000) AS source_ts, kafka_timestamp
FROM m WHERE op IN ('c', 'r', 'u', 'd') AND coalesce("after".customer_id, "before".customer_id) IS NOT NULL
"""


def apply_customer_changes(spark: SparkSession, source: DataFrame, base: str) -> DataFrame:
    """Maintain the Type 1 customer table from a change stream.

    State is the last change per customer, deletes kept as tombstones so that a late, older change cannot
    resurrect a deleted row. Each micro-batch folds its changes into the previous state (last change wins by
    commit order), writes the new state to a folder named by its batch id, and the published table is the
    newest state without tombstones. Folding is associative, so any split of the stream gives the same table.
    """
    cols = ["customer_id", *ORDER, "op", *IMAGE]

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = build_changes(batch).select(*cols)
        earlier = _latest_state_before(spark, base, batch_id)
        if earlier is not None:
            changes = changes.unionByName(earlier.select(*cols))
        latest_per_key(changes, ["customer_id"], list(ORDER)).write.mode("overwrite").parquet(
            f"{base}/state/batch={batch_id:012d}")

    for_each_batch(source, write, f"{base}/checkpoint")
    state = _latest_state_before(spark, base, None)
    if state is None:
        return spark.createDataFrame([], "customer_id bigint, full_name string, email string, city string, "
                                         "loyalty_tier string, last_ts_ms bigint")
    return state.filter(F.col("op") != "d").select("customer_id", *IMAGE, F.col("ts_ms").alias("last_ts_ms"))


def _latest_state_before(spark: SparkSession, base: str, batch_id: int | None) -> DataFrame | None:
    """The state written by the newest batch before ``batch_id`` (any batch when None)."""
    state = read_if_present(spark, f"{base}/state")
    if state is None:
        return None
    folders = state.select("batch").distinct()
    if batch_id is not None:
        folders = folders.filter(F.col("batch") < batch_id)
    newest = folders.agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    return spark.read.parquet(f"{base}/state/batch={newest:012d}")


def stream_apply_customer_changes(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The Type 1 customer table after consuming the whole change stream."""
    cdc = stream_table(spark, root, "customer_cdc", files_per_batch)
    return apply_customer_changes(spark, cdc, work_path(spark, "customer_changes"))


# ---------------------------------------------------------------- fan-out

def stream_fan_out_archive(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Write the sensor stream to a live table and to an archive partitioned by event date, each batch once.

    Both writes of a micro-batch replace only partitions carrying its batch id, so a replay rewrites the same
    rows instead of adding them again.
    """
    base = work_path(spark, "sensor_fan_out")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tagged = batch.withColumn("batch_id", F.lit(batch_id))
        (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{base}/live"))
        (tagged.withColumn("archive_date", F.to_date("event_time")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("archive_date", "batch_id")
         .parquet(f"{base}/archive"))
        batch.unpersist()

    for_each_batch(stream_table(spark, root, "sensor_readings", files_per_batch), write, f"{base}/checkpoint")
    archive = spark.read.parquet(f"{base}/archive")
    return archive.select("sensor_id", "temperature", "humidity", "event_time", "ingest_time",
                          F.col("archive_date").cast(T.DateType()).alias("archive_date"))


STREAM_FAN_OUT_ARCHIVE_SQL = "SELECT *, CAST(event_time AS DATE) AS archive_date FROM sensor_readings"
