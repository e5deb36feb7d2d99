"""Supplier price lists whose files may hold broken records.

Files have one record per line, as JSON or XML. Each line is parsed by itself, so a record that was cut off can't take the
ones next to it along. What doesn't parse, or doesn't fit the declared types, goes to a log with its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.tables import write_table

PRICES = "product_id bigint, unit_cost decimal(10,2), list_price decimal(10,2)"
_BROKEN = "broken_record"


def read_records(spark: SparkSession, folders: dict[str, str], schema: str = PRICES) -> DataFrame:
    """One row per line of the files in ``folders`` (json or xml to path): file_format, raw_record and the parsed ``record``.

    ``record`` is NULL if any part of the line can't be read. Empty lines are no records.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN}
    parse = {"json": F.from_json, "xml": F.from_xml}
    parts = []
    for name, path in folders.items():
        lines = spark.read.text(path).filter(F.trim("value") != "").withColumn("parsed", parse[name]("value", f"{schema}, {_BROKEN} string", options))
        whole = F.col("parsed").isNotNull() & F.col(f"parsed.{_BROKEN}").isNull()
        parts.append(lines.select(F.lit(name).alias("file_format"), F.col("value").alias("raw_record"),
                                  F.when(whole, F.col("parsed").dropFields(_BROKEN)).alias("record")))
    return reduce(DataFrame.unionByName, parts)


def load_price_list(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Write whole records to the price table and broken ones to a log, and return what became of each record."""
    folder = work_path(spark, "price_list")
    records = write_table(read_records(spark, folders), f"{folder}/records")
    loaded = F.col("record").isNotNull()
    prices = write_table(records.filter(loaded).select("file_format", "record.*"), f"{folder}/prices")
    broken = write_table(records.filter(~loaded).select("file_format", "raw_record"), f"{folder}/broken")
    return (prices.withColumn("loaded", F.lit(True)).unionByName(broken.withColumn("loaded", F.lit(False)), allowMissingColumns=True)
            .select("file_format", "loaded", *records.schema["record"].dataType.names, "raw_record"))
