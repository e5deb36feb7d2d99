"""Which customers are one person, and where personal data lies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import digits_only
from tessera.operators.components import components
from tessera.session import work_path
from tessera.sources.tables import read_table


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """customer_id, person_id and ids_of_person: customers that share an e-mail or a card number, directly or through
    others, are one person, named by the smallest id.

    A shared value links each of its customers to the smallest one only, so a value of many customers gives few links.
    """
    customers = read_table(spark, root, "customers")
    email, card = F.lower(F.trim("email")), digits_only("card_number")
    marks = F.array(F.when(email != "", F.concat(F.lit("e"), email)), F.when(F.length(card) == 16, F.concat(F.lit("c"), card)))
    owned = customers.select("customer_id", F.explode(marks).alias("mark")).dropna()
    first = owned.groupBy("mark").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    links = owned.join(first, "mark").select(F.col("customer_id").alias("a"), "b")
    person = components(links, work_path(spark, "identity_links")).toDF("customer_id", "person")
    people = customers.select("customer_id").join(person, "customer_id", "left").select(
        "customer_id", F.coalesce("person", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count_distinct("customer_id").alias("ids_of_person"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "ids_of_person")


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE v AS (
  SELECT customer_id, 'e' || lower(trim(email)) AS mark FROM customers WHERE trim(email) <> ''
  UNION SELECT customer_id, 'c' || regexp_replace(card_number, '[^0-9]', '', 'g') FROM customers
        WHERE length(regexp_replace(card_number, '[^0-9]', '', 'g')) = 16),
l AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM v x JOIN v y USING (mark)),
w AS (SELECT customer_id AS id, customer_id AS reached FROM customers UNION SELECT w.id, l.b FROM w JOIN l ON w.reached = l.a)
SELECT id AS customer_id, min(reached) AS person_id, count(*) AS ids_of_person FROM w GROUP BY id
"""

#: Tables that may hold copies of what customers told the company.
SCANNED_TABLES = ("customers", "customer_cdc", "raw_orders", "products", "rides", "sensors", "sensor_readings", "web_requests", "app_log",
                  "job_runs", "billing_usage", "access_audit", "table_lineage", "catalog_tables")

#: What a text must hold somewhere. Only the ends of an address that decide whether there is one are matched, so that long
#: texts are read once.
PERSONAL_DATA = {
    "email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "card": r"(?<![\p{L}\p{N}])(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\p{L}\p{N}])",
}


def text_fields(schema: T.StructType, parent: str = "") -> list[tuple[str, bool]]:
    """Paths of all texts in ``schema``, also within structs, and whether each is a map whose values are the texts."""
    found = []
    for field in schema:
        path, kind = f"{parent}{field.name}", field.dataType
        if isinstance(kind, T.StructType):
            found += text_fields(kind, f"{path}.")
        elif isinstance(kind, T.StringType):
            found.append((path, False))
        elif isinstance(kind, T.MapType) and isinstance(kind.valueType, T.StringType):
            found.append((path, True))
    return found


def find_personal_data(table: DataFrame, name: str) -> DataFrame:
    """Rows of ``table`` with an e-mail address or a card number, per text column and kind, in one pass over the table."""
    def holds(path: str, is_map: bool, pattern: str) -> Column:
        column = F.col(".".join(f"`{part}`" for part in path.split(".")))
        return F.exists(F.map_values(column), lambda v: v.rlike(pattern)) if is_map else column.rlike(pattern)

    searches = [(path, kind, holds(path, is_map, pattern)) for path, is_map in text_fields(table.schema) for kind, pattern in PERSONAL_DATA.items()]
    counts = table.agg(F.count("*").alias("total"), *[F.count_if(found).alias(f"n{i}") for i, (_, _, found) in enumerate(searches)])
    rows = F.array(*[F.struct(F.lit(path).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"n{i}").alias("rows_matched"))
                     for i, (path, kind, _) in enumerate(searches)])
    return (counts.select("total", F.inline(rows)).filter("rows_matched > 0")
            .select(F.lit(name).alias("table_name"), "column_name", "kind", "rows_matched",
                    F.round(100 * F.col("rows_matched") / F.col("total"), 2).alias("matched_pct")))


def personal_data_scan(spark: SparkSession, root: str, tables: tuple[str, ...] = SCANNED_TABLES) -> DataFrame:
    """Every text column of ``tables`` in which e-mail addresses or card numbers occur, and in how many rows."""
    return reduce(DataFrame.unionByName, [find_personal_data(read_table(spark, root, name), name) for name in tables])
