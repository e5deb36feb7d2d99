"""Data-quality rules: named predicates that warn, drop a row, or fail the run.

A rule holds when its predicate is TRUE; a NULL predicate counts as broken. All rules of a table are
counted in one aggregation over one scan, and the per-rule rows are produced from that single result
row, so checking many rules costs no more scans than checking one. ``write_by_rules`` needs no scan for them at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.sources.tables import write_table

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = DROP

    def holds(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


class RuleViolation(RuntimeError):
    """Raised when a ``fail`` rule breaks; nothing is written after it."""


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in rules]))


def passes_all(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.holds()
    return cond


def _rule_counts(rules: Sequence[Rule]) -> list[Column]:
    """Aggregates of one row: all rows, and those that break each rule."""
    return [F.count(F.lit(1)).alias("total"), *[F.count_if(~r.holds()).alias(f"failed_{i}") for i, r in enumerate(rules)]]


def _report(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule from the single row of ``_rule_counts``."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"), F.col(f"failed_{i}").alias("failed"))
        for i, r in enumerate(rules)
    ])).alias("r")
    return (counts.select("total", rows)
            .select("r.rule", "r.action", "total", "r.failed", (F.col("total") - F.col("r.failed")).alias("passed")))


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule, action, total, failed, passed`` from a single aggregation."""
    return _report(df.agg(*_rule_counts(rules)), rules)


def split_quarantine(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad rows carry ``broken_rules``. Good plus bad equals the input."""
    tagged = df.withColumn("broken_rules", broken_rules(rules))
    good = tagged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    bad = tagged.filter(F.size("broken_rules") > 0)
    return good, bad


def enforce_fail_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``RuleViolation`` if a row breaks a ``fail`` rule. Call it before any write; it scans only the columns those rules need."""
    fail = [r for r in rules if r.action == FAIL]
    broken = [r["rule"] for r in rule_report(df, fail).filter("failed > 0").select("rule").collect()] if fail else []
    if broken:
        raise RuleViolation(f"fail rules broken: {', '.join(broken)}")


def write_by_rules(df: DataFrame, rules: Sequence[Rule], folder: str,
                   only_dropped: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the rows of ``df`` in one pass, apart by whether a ``drop`` rule removes them: (good, dropped, report).

    The counts of ``rule_report`` are taken while the rows are written. No shuffle lies in between, so each row counts once
    even if its task is repeated. Dropped rows carry ``broken_rules``; the columns ``only_dropped`` are stored for them alone.
    ``folder`` is a new folder. Whether a broken ``fail`` rule stops the run is for ``enforce_fail_rules`` to say, before this.
    """
    spark = df.sparkSession
    counts = Observation()
    tagged = df.observe(counts, *_rule_counts(rules)).withColumn("broken_rules", broken_rules([r for r in rules if r.action == DROP]))
    dropped = F.size("broken_rules") > 0
    tagged = tagged.withColumns({c: F.when(dropped, F.col(c)) for c in only_dropped}).withColumn("is_dropped", dropped.cast("int"))
    tagged.write.partitionBy("is_dropped").parquet(f"{folder}/rows")
    stored = spark.read.schema(tagged.schema).parquet(f"{folder}/rows")
    good = stored.filter("is_dropped = 0").drop("is_dropped", "broken_rules", *only_dropped)
    row = spark.createDataFrame([counts.get], ", ".join(f"{name} long" for name in ["total", *[f"failed_{i}" for i in range(len(rules))]]))
    report = write_table(_report(row, rules).coalesce(1), f"{folder}/rule_metrics")
    return good, stored.filter("is_dropped = 1").drop("is_dropped"), report
