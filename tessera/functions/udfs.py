"""User-defined function forms, and parameterised SQL over DataFrames.

Built-in column expressions are the default everywhere in the library: they run inside whole-stage codegen and
never leave the JVM. The forms here exist for logic that built-ins cannot state, and each one must give exactly
what its built-in twin gives, which the value tier below demonstrates in every form:

- a row-at-a-time Python UDF (the slow path: one Python call per row, rows pickled across the boundary),
- an Arrow-batched pandas UDF (one call per batch of rows, columnar transfer),
- a SQL scalar function (declared in SQL; Catalyst inlines its body, so it costs what the built-in costs),
- a batch transform through ``mapInPandas`` (bounded memory: one Arrow batch at a time per task).
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# First-match order value tiers: an amount above the bound gets the name, checked from the top; else the default.
TIER_BOUNDS = ((10000, "High"), (1000, "Medium"))
TIER_DEFAULT = "Low"


def value_tier(amount: Column) -> Column:
    """Built-in form of the value tier. A null amount matches no bound and gets the default."""
    expr = None
    for bound, name in TIER_BOUNDS:
        expr = F.when(amount > bound, name) if expr is None else expr.when(amount > bound, name)
    return expr.otherwise(TIER_DEFAULT)


def _tier_of(amount):
    """Value tier of one amount (a Decimal, a float or None)."""
    if amount is not None:
        for bound, name in TIER_BOUNDS:
            if amount > bound:
                return name
    return TIER_DEFAULT


def _tiers_of(amounts: pd.Series) -> pd.Series:
    values = pd.to_numeric(amounts, errors="coerce").astype("float64")
    # Comparisons with NaN are false, so a null amount falls through to the default like the SQL CASE.
    chosen = np.select([values > bound for bound, _ in TIER_BOUNDS], [name for _, name in TIER_BOUNDS],
                       default=TIER_DEFAULT)
    return pd.Series(chosen, index=amounts.index, dtype=object)


# Row-at-a-time Python UDF: one interpreter call per row.
value_tier_udf = F.udf(_tier_of, StringType())


@F.pandas_udf(StringType())
def value_tier_vectorized(amounts: pd.Series) -> pd.Series:
    """Arrow-batched form of the value tier."""
    return _tiers_of(amounts)


def value_tier_sql_body(arg: str = "amount") -> str:
    """The value tier as a SQL CASE expression over the column or parameter ``arg``."""
    cases = " ".join(f"WHEN {arg} > {bound} THEN '{name}'" for bound, name in TIER_BOUNDS)
    return f"CASE {cases} ELSE '{TIER_DEFAULT}' END"


def register_value_tier_function(spark: SparkSession, name: str = "value_tier") -> str:
    """Declare the value tier as a session-scoped SQL scalar function and return its name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(amount DECIMAL(38, 2)) RETURNS STRING "
              f"RETURN {value_tier_sql_body('amount')}")
    return name


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of every partition; ``schema`` describes what ``fn`` returns.

    Memory per task is bounded by ``spark.sql.execution.arrow.maxRecordsPerBatch``, whatever the partition size.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def with_value_tier_batches(df: DataFrame, amount: str = "amount", out: str = "tier") -> DataFrame:
    """Add the value tier of ``amount`` as ``out`` with a batch transform."""
    schema = StructType([*df.schema.fields, StructField(out, StringType())])

    def add_tier(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(**{out: _tiers_of(batch[amount])})
    return map_batches(df, add_tier, schema)


def run_sql(spark: SparkSession, text: str, frames: Mapping[str, DataFrame] | None = None,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``text`` with ``{name}`` placeholders bound to DataFrames and ``:name`` markers bound to values.

    Values travel as typed literals, never spliced into the text, so they cannot change the statement.
    """
    return spark.sql(text, args=dict(args or {}), **dict(frames or {}))
