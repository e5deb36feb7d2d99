"""File layouts that let filters on any of several columns skip most files.

A table sorted on one column serves filters on that column alone. Here each column is cut into ranges with about as many
rows each, and the bits of the range numbers are taken in turn to make the sort key. Rows next to each other are then close
in all columns, so each file covers a small range of every one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number
from tessera.session import work_path
from tessera.sources.tables import write_table


def interleaved_key(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """A sort key from the numbers of the ranges that a row's numeric values lie in; 2 to the power of ``bits`` ranges each."""
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    bounds = df.select(*[F.percentile_approx(c, steps, 10_000).alias(c) for c in columns]).first()  # fixed number of values

    def place(i: int, inner: list, number: int = 0) -> Column:
        """The range's number as its bits of the key. The range is found by halving, as this runs for every row; ``number`` ranges lie below."""
        if not inner:
            return F.lit(sum((number >> k & 1) << (k * len(columns) + i) for k in range(bits))).cast("long")
        half = len(inner) // 2
        return F.when(F.col(columns[i]) < inner[half], place(i, inner[:half], number)).otherwise(place(i, inner[half + 1:], number + half + 1))

    places = [F.when(F.col(c).isNotNull(), place(i, sorted(set(bounds[c] or [])))).otherwise(0) for i, c in enumerate(columns)]
    return reduce(lambda a, b: a.bitwiseOR(b), places)


def write_interleaved(df: DataFrame, columns: list[str], path: str, files: int) -> DataFrame:
    """Write ``df`` as ``files`` Parquet files of equal size in the order of the interleaved key, and return the table.

    Empty files aren't written, so a table with fewer rows has one file for each. The rows are stored before they are counted,
    cut into ranges and sorted, so ``df`` is computed once however many passes that takes.
    """
    df = write_table(df, work_path(df.sparkSession, "rows_to_interleave"))
    total = max(df.count(), 1)
    numbered = global_row_number(df.withColumn("__key", interleaved_key(df, columns)), [F.col("__key"), *map(F.col, columns)], "__row")
    part = F.floor((F.col("__row") - 1) * files / total).cast("int")
    dealt = numbered.withColumn("part", part).drop("__key", "__row").repartition(files, "part")
    dealt.sortWithinPartitions("part", *columns).write.partitionBy("part").parquet(path)
    return df.sparkSession.read.parquet(path).drop("part")


def share_read(table: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, files, and the mean share of files that a filter on one value of the column has to read.

    A file is read if the value lies between its least and greatest one.
    """
    held = table.withColumn("file", F.col("_metadata.file_path")).groupBy("file").agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in columns]).drop("file")
    ranges = held.collect()  # one row a file
    shares = []
    for c in columns:
        spans = F.array(*[F.struct(F.lit(r[c][0]).alias("low"), F.lit(r[c][1]).alias("high")) for r in ranges if r[c][0] is not None])
        hits = F.size(F.filter(spans, lambda s: (s.low <= F.col(c)) & (F.col(c) <= s.high)))
        shares.append(table.select(c).filter(F.col(c).isNotNull()).distinct().agg(F.avg(hits / max(len(ranges), 1)).alias("mean_share_read"))
                      .select(F.lit(c).alias("column_name"), F.lit(len(ranges)).cast("long").alias("files"), "mean_share_read"))
    return reduce(DataFrame.unionByName, shares)
