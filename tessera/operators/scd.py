"""Slowly changing dimensions and row-level change sets, as joins and per-key sequences.

All merges are one full outer (or left) join of the dimension's current rows with the latest update per
key, so a merge costs one shuffle on the business key whatever the dimension's size. Attribute
comparisons are NULL-safe (``<=>``): a change to or from NULL is a change.

History built from a change stream uses :mod:`tessera.operators.sequence` for the "previous change" and
"next boundary" of each change, which stays bounded when one key holds a large share of the changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number
from tessera.operators.sequence import with_next, with_previous


def any_changed(cols: Sequence[str], left: str, right: str) -> Column:
    """TRUE when any of ``cols`` differs NULL-safely between the ``left`` and ``right`` aliases."""
    return F.lit(False) if not cols else _or(
        [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def _or(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def upsert(target: DataFrame, source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Type 1: a source key overwrites ``cols`` (NULLs included); new keys are inserted; others stay."""
    t, s = target.alias("t"), source.alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    hit = F.col(f"s.{key}").isNotNull()
    return joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key),
        *[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])


def insert_new(target: DataFrame, source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Type 0: target rows unchanged plus source rows whose key the target lacks."""
    fresh = source.select(key, *cols).join(target.select(key), key, "left_anti")
    return target.select(key, *cols).unionByName(fresh)


def displaced_rows(target: DataFrame, source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Target rows that an upsert of ``source`` would change (their old values)."""
    t, s = target.alias("t"), source.alias("s")
    return (t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "inner")
            .filter(any_changed(cols, "t", "s"))
            .select(F.col(f"t.{key}").alias(key), *[F.col(f"t.{c}").alias(c) for c in cols]))


def change_set(old: DataFrame, new: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Rows that turn ``old`` into ``new``: insert, delete, update_preimage and update_postimage."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    in_old, in_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    changed = in_old & in_new & any_changed(cols, "o", "n")
    side_old = F.struct(F.col(f"o.{key}").alias(key), *[F.col(f"o.{c}").alias(c) for c in cols])
    side_new = F.struct(F.col(f"n.{key}").alias(key), *[F.col(f"n.{c}").alias(c) for c in cols])

    def tagged(side: Column, kind: str) -> Column:
        return F.struct(side.alias("row"), F.lit(kind).alias("kind"))

    rows = F.when(in_new & ~in_old, F.array(tagged(side_new, "insert"))) \
        .when(in_old & ~in_new, F.array(tagged(side_old, "delete"))) \
        .when(changed, F.array(tagged(side_old, "update_preimage"), tagged(side_new, "update_postimage")))
    out = joined.select(F.explode(rows).alias("c"))
    return out.select(*[F.col(f"c.row.{c}").alias(c) for c in (key, *cols)], F.col("c.kind").alias("_change_type"))


def type2_merge(dim: DataFrame, updates: DataFrame, key: str, tracked: Sequence[str], as_of: Column,
                sk: str = "surrogate_key") -> DataFrame:
    """Type 2 merge of one batch of latest images into a dimension with ``valid_from/valid_to/is_current``.

    A changed key closes its current row at ``as_of`` and opens a new one; a new key opens at ``as_of``;
    unchanged keys keep their rows. New versions get surrogate keys after the dimension's largest one,
    numbered in business-key order; existing versions keep theirs. Re-running the same batch adds nothing.
    """
    tracked = list(tracked)
    history = dim.filter(~F.col("is_current"))
    current = dim.filter(F.col("is_current")).alias("d")
    u = updates.select(key, *tracked).alias("u")
    j = current.join(u, F.col(f"d.{key}") == F.col(f"u.{key}"), "full")
    has_d, has_u = F.col(f"d.{key}").isNotNull(), F.col(f"u.{key}").isNotNull()
    changed = has_d & has_u & any_changed(tracked, "d", "u")
    cols = dim.columns
    kept = j.filter(has_d & ~changed).select(*[F.col(f"d.{c}").alias(c) for c in cols])
    closed = j.filter(changed).select(*[
        (as_of.cast(dim.schema["valid_to"].dataType) if c == "valid_to" else
         F.lit(False) if c == "is_current" else F.col(f"d.{c}")).alias(c) for c in cols])
    opened = (j.filter(changed | ~has_d)
              .select(*[F.col(f"u.{c}").alias(c) for c in (key, *tracked)])
              .withColumn("valid_from", as_of.cast(dim.schema["valid_from"].dataType))
              .withColumn("valid_to", F.lit(None).cast(dim.schema["valid_to"].dataType))
              .withColumn("is_current", F.lit(True)))
    start = dim.select(F.coalesce(F.max(sk), F.lit(0))).scalar()
    opened = global_row_number(opened, [F.col(key)], "__n")
    opened = opened.withColumn(sk, (F.col("__n") + F.lit(start)).cast(dim.schema[sk].dataType)).select(*cols)
    return history.unionByName(kept).unionByName(closed).unionByName(opened)


def history_from_changes(changes: DataFrame, key: str, order: Sequence[str], image: Sequence[str],
                         time_col: str, bucket: Column, op: str = "operation", delete: str = "d") -> DataFrame:
    """Type 2 versions from a per-key change stream.

    Walking a key's changes in ``order``: a non-delete whose ``image`` differs NULL-safely from the open
    version (or with none open) closes it and opens a new one; an equal image does nothing; a delete
    closes the open version. Versions that open and close at the same instant are empty and dropped.
    Returns ``key, *image, valid_from, valid_to, is_current`` with a half-open ``[valid_from, valid_to)``.
    """
    image, order = list(image), list(order)
    base = changes.select(key, *order, *([time_col] if time_col not in order else []), op, *image)
    prev = with_previous(base, [key], order, bucket, [op, *image], prefix="p_")
    differs = _or([~F.col(c).eqNullSafe(F.col("p_" + c)) for c in image])
    opens = (F.col(op) != delete) & (~F.col("p_exists") | (F.col("p_" + op) == delete) | differs)
    bounds = prev.filter(opens | (F.col(op) == delete)).withColumn("__opens", opens).select(
        key, *order, *([time_col] if time_col not in order else []), op, "__opens", *image)
    nxt = with_next(bounds, [key], order, bucket, [time_col], prefix="n_")
    versions = nxt.filter("__opens").select(
        key, *image, F.col(time_col).alias("valid_from"),
        F.when(F.col("n_exists"), F.col("n_" + time_col)).alias("valid_to"))
    versions = versions.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    return versions.withColumn("is_current", F.col("valid_to").isNull())
