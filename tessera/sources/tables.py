"""Reading the lakehouse's stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers only declare the scan; Spark pushes the
jobs' filters and column selections into it, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed bronze orders are kept exactly as text; typing happens in silver.
RAW_ORDERS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("order_id", "customer_id", "amount", "region", "status", "order_timestamp", "payload", "_source_file")]
    + [T.StructField("_ingested_at", T.TimestampType())]
)

RIDES_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("rider_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("pickup_timestamp", T.TimestampType()),
    T.StructField("dropoff_timestamp", T.TimestampType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("driver_rating", T.IntegerType()),
    T.StructField("rider_rating", T.IntegerType()),
    T.StructField("_ingested_at", T.TimestampType()),
])

SENSOR_READINGS_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

_CDC_IMAGE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
])

CUSTOMER_CDC_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("before", _CDC_IMAGE),
    T.StructField("after", _CDC_IMAGE),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

# Explicit schemas for the tables that streams and production jobs read without inference.
SCHEMAS = {
    "raw_orders": RAW_ORDERS_SCHEMA,
    "rides": RIDES_SCHEMA,
    "sensor_readings": SENSOR_READINGS_SCHEMA,
    "customer_cdc": CUSTOMER_CDC_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; tables with a declared schema are read with it (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: T.StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet. Any other failure is raised."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a fresh scan of what was written.

    Reading the written files back cuts the lineage: later steps, and a retry after a lost executor, start
    from the stored table instead of recomputing the plan that produced it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             all_strings: bool = False) -> DataFrame:
    """Header CSV with an explicit schema, every column as text (``all_strings``), or an inferred schema.

    Inference costs an extra pass over the files; production jobs pass a schema.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif not all_strings:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON (one object per line), ORC or Parquet files, with an explicit schema when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
