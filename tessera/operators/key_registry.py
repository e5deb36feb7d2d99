"""Lasting integer keys for values of any type.

Assigned keys are stored run by run in folders named by the run's date. A run numbers only values that no earlier run has
seen, from the greatest earlier key on, so a key never changes; a repeated run replaces its own entries by the same ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import global_row_number
from tessera.sources.tables import read_if_present, write_table


def assigned_keys(spark: SparkSession, folder: str, columns: T.StructType, key: str) -> DataFrame:
    """All entries so far: the values' columns, ``key`` and ``run``, the date of the run that assigned it."""
    schema = T.StructType([*columns, T.StructField(key, T.LongType()), T.StructField("run", T.DateType())])
    found = read_if_present(spark, folder, schema=schema)
    return spark.createDataFrame([], schema) if found is None else found


def extend_keys(values: DataFrame, folder: str, run: dt.date, key: str) -> DataFrame:
    """Give every distinct row of ``values`` a key, and return the entries of this and all earlier runs.

    New keys follow on without gaps, in order of the values. Values must not be NULL.
    """
    spark, columns = values.sparkSession, values.columns
    earlier = assigned_keys(spark, folder, values.schema, key).filter(F.col("run") < F.lit(run))
    last = earlier.agg(F.max(key)).first()[0] or 0
    new = values.distinct().join(earlier.select(*columns), columns, "left_anti")
    numbered = global_row_number(new, [F.col(c) for c in columns], key).withColumn(key, F.col(key) + last)
    new = write_table(numbered, f"{folder}/run={run}")
    return earlier.unionByName(new.withColumn("run", F.lit(run)))
