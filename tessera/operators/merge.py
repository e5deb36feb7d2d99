"""Keyed merges (upserts) into Parquet tables kept as immutable versions.

A merge never rewrites its input in place: it writes the merged table as a new version folder, so a failed
run leaves the previous version intact and a rerun of the same merge produces the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_on_keys(current: DataFrame | None, updates: DataFrame, keys: list[str], out_path: str) -> DataFrame:
    """Merge ``updates`` into the ``current`` table version and write the result as a new version at
    ``out_path``: rows with matching keys (NULL equals NULL) are replaced, new keys inserted. Merging the same
    updates again yields the same content, so a rerun of a night is harmless."""
    merged = updates
    if current is not None:
        cond = F.lit(True)
        for k in keys:
            cond = cond & current[k].eqNullSafe(updates[k])
        merged = current.join(updates, cond, "left_anti").unionByName(updates)
    merged.write.mode("errorifexists").parquet(out_path)
    return updates.sparkSession.read.parquet(out_path)
