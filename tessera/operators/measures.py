"""Business measures declared once over a star or snowflake of tables, and evaluated at any grain.

A model names its fact table, the tables around it with the keys that lead to them, and measures as aggregates of fact
columns. A question lists the attributes to group by; only the tables on the way to these are joined.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Relation(NamedTuple):
    """A table that is unique on ``key``, reached by the column ``by`` of the fact table or of the table ``of``."""

    table: DataFrame
    key: str
    by: str
    of: str | None = None


class Model(NamedTuple):
    """``measures`` are aggregates; attributes are named ``column`` (of the fact table) or ``relation.column``."""

    fact: DataFrame
    relations: dict[str, Relation]
    measures: dict[str, Column]

    def _needed(self, attributes: list[str]) -> list[str]:
        """Relations on the way to the attributes, nearest to the fact table first."""
        found: list[str] = []

        def reach(name: str) -> None:
            if name not in found:
                if self.relations[name].of:
                    reach(self.relations[name].of)
                found.append(name)

        for a in attributes:
            if "." in a:
                reach(a.split(".")[0])
        return found

    def evaluate(self, by: dict[str, str | Column], measures: list[str], where: Column | None = None, uses: tuple[str, ...] = ()) -> DataFrame:
        """The measures for every combination of the attributes ``by`` (name in the result to attribute).

        A grouping or a condition may also be an expression; the attributes in it are then listed in ``uses``. Facts
        without a partner in a relation stay, with NULL for its attributes.
        """
        asked = [*uses, *(a for a in by.values() if isinstance(a, str))]
        joined = self.fact
        for name in self._needed(asked):
            relation = self.relations[name]
            columns = {a.split(".")[1] for a in asked if a.startswith(f"{name}.")}
            columns |= {r.by for r in self.relations.values() if r.of == name and any(r is self.relations[n] for n in self._needed(asked))}
            side = relation.table.select(F.col(relation.key).alias(f"{name}.key"), *[F.col(c).alias(f"{name}.{c}") for c in sorted(columns)])
            left = f"{relation.of}.{relation.by}" if relation.of else relation.by
            joined = joined.join(side, joined[f"`{left}`"] == side[f"`{name}.key`"], "left")
        if where is not None:
            joined = joined.filter(where)
        groups = [(F.col(f"`{a}`") if isinstance(a, str) else a).alias(n) for n, a in by.items()]
        return joined.groupBy(*groups).agg(*[self.measures[m].alias(m) for m in measures])
