"""Access control and privacy: column masking, row policies, entitlements, hidden columns and erasure.

Policies are plain column expressions and filters, so Spark pushes row filters into the scans and evaluates
masks inside generated code; mapping tables are tiny and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.orders import SILVER_ORDERS_SQL, load_silver
from tessera.session import work_path
from tessera.sources.tables import read_table

VIEWER_GROUPS = ("payment", "fraud", "analyst")
# Columns each role may not see.
HIDDEN_COLUMNS = {"analyst": ("card_number", "phone", "email", "annual_income")}
# Viewer email to the regions whose orders it may read.
REGION_ENTITLEMENTS = (
    ("a@corp.example", "NORTH"),
    ("b@corp.example", "SOUTH"),
    ("c@corp.example", "EAST"),
    ("m@corp.example", "NORTH"), ("m@corp.example", "SOUTH"), ("m@corp.example", "EAST"),
    ("m@corp.example", "WEST"), ("m@corp.example", "CENTRAL"),
)
RECENT_FROM = "2024-06-01"


# ---------------------------------------------------------------- masking

def _last4(c: Column) -> Column:
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.substring(digits, -4, 4)


def mask_customers(customers: DataFrame, viewer_group: str) -> DataFrame:
    """Card, email, phone and income as the viewer group may see them: full, partial or not at all."""
    if viewer_group not in VIEWER_GROUPS:
        raise ValueError(f"unknown viewer group {viewer_group!r}")
    digits = F.regexp_replace("card_number", "[^0-9]", "")
    card = {"payment": digits, "fraud": F.concat(F.lit("************"), F.substring(digits, -4, 4)),
            "analyst": F.lit(None).cast("string")}[viewer_group]
    email = F.col("email")
    if viewer_group == "analyst":
        email = F.when(email.contains("@"), F.concat(F.substring(email, 1, 1), F.lit("***@"),
                                                     F.substring_index(email, "@", -1)))
    phone = F.col("phone") if viewer_group == "payment" else F.concat(F.lit("XXX-XXX-"), _last4(F.col("phone")))
    income = F.col("annual_income") if viewer_group == "payment" else F.lit(None).cast("double")
    return customers.select("customer_id", card.alias("card"), email.alias("email"), phone.alias("phone"),
                            income.alias("annual_income"))


def mask_customer_pii(spark: SparkSession, root: str, viewer_group: str = "fraud") -> DataFrame:
    """Customers' sensitive columns masked for ``viewer_group``."""
    return mask_customers(read_table(spark, root, "customers"), viewer_group)


MASK_CUSTOMER_PII_SQL = r"""
SELECT customer_id, '************' || right(regexp_replace(card_number, '[^0-9]', '', 'g'), 4) AS card, email,
       'XXX-XXX-' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) AS phone, CAST(NULL AS DOUBLE) AS annual_income
FROM customers
"""


# ---------------------------------------------------------------- row policies

@dataclass(frozen=True)
class Principal:
    """Who is reading: ordered group memberships and, for a customer, its id."""
    groups: tuple[str, ...] = ()
    customer_id: int | None = None


DEFAULT_PRINCIPAL = Principal(groups=("region_EAST", "recent"))


def order_row_filter(principal: Principal) -> Column:
    """The row filter of the principal's first group with a rule; a customer sees its own orders; else none."""
    for group in principal.groups:
        if group == "admins":
            return F.lit(True)
        if group.startswith("region_"):
            return F.col("region") == F.lit(group[len("region_"):])
        if group == "recent":
            return F.col("order_date") >= F.lit(RECENT_FROM).cast("date")
    if principal.customer_id is not None:
        return F.col("customer_id") == F.lit(principal.customer_id)
    return F.lit(False)


def row_policy_orders(spark: SparkSession, root: str, principal: Principal = DEFAULT_PRINCIPAL) -> DataFrame:
    """Silver orders visible to ``principal``."""
    return (load_silver(spark, root).filter(F.coalesce(order_row_filter(principal), F.lit(False)))
            .select("order_id", "customer_id", "amount", "region", "order_date"))


def entitled_orders(orders: DataFrame, entitlements: DataFrame, viewer: str) -> DataFrame:
    """Orders whose region the viewer is entitled to, via a semi-join with the viewer's (small) region list."""
    who = viewer.strip().lower()
    regions = entitlements.filter(F.lower(F.trim("email")) == F.lit(who)).select("region").distinct()
    return orders.join(F.broadcast(regions), "region", "left_semi")


ROW_POLICY_ORDERS_SQL = f"""WITH {SILVER_ORDERS_SQL}
SELECT order_id, customer_id, amount, region, order_date FROM silver WHERE region = 'EAST'
"""


def row_entitlements_orders(spark: SparkSession, root: str, viewer: str = "A@corp.example ") -> DataFrame:
    """Silver orders of the regions mapped to ``viewer``; an unmapped viewer sees none."""
    mapping = spark.createDataFrame(list(REGION_ENTITLEMENTS), "email string, region string")
    return entitled_orders(load_silver(spark, root), mapping, viewer).select(
        "order_id", "customer_id", "amount", "region")


ROW_ENTITLEMENTS_ORDERS_SQL = f"""WITH {SILVER_ORDERS_SQL}
SELECT order_id, customer_id, amount, region FROM silver WHERE region = 'NORTH'
"""


def hide_columns_for_role(spark: SparkSession, root: str, role: str = "analyst") -> DataFrame:
    """Customers without the columns ``role`` may not see; all rows kept."""
    return read_table(spark, root, "customers").drop(*HIDDEN_COLUMNS.get(role, ()))


HIDE_COLUMNS_FOR_ROLE_SQL = "SELECT customer_id, full_name, city, created_date, loyalty_tier FROM customers"


# ---------------------------------------------------------------- erasure

def _subject_filters(subjects: list[int]) -> dict[str, Column]:
    ids = [F.lit(s) for s in subjects]
    texts = [str(s) for s in subjects]
    return {
        "customers": F.col("customer_id").isin(*ids),
        "customer_cdc": F.col("after.customer_id").isin(*ids) | F.col("before.customer_id").isin(*ids),
        "raw_orders": F.trim(F.col("customer_id")).isin(*texts),
    }


def erase_subjects(spark: SparkSession, root: str, subjects: tuple[int, ...] = (2, 3, 5)) -> DataFrame:
    """Rewrite every table that holds the given people without them, and report rows removed and left.

    Each table is rewritten to a new folder below the shared work folder; the counts come from re-reading
    the rewritten tables, so the report checks what was written.
    """
    out = work_path(spark, "erase_subjects")
    report = []
    for table, mentions in _subject_filters(list(subjects)).items():
        src = read_table(spark, root, table)
        kept = src.filter(~F.coalesce(mentions, F.lit(False)))
        kept.write.parquet(f"{out}/{table}")
        before = src.count()
        left = spark.read.parquet(f"{out}/{table}").count()
        report.append((table, before - left, left))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")


ERASE_SUBJECTS_SQL = """
SELECT 'customers' AS table_name, count(*) FILTER (WHERE customer_id IN (2, 3, 5)) AS rows_removed,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (2, 3, 5)) AS rows_left FROM customers
UNION ALL
SELECT 'customer_cdc', count(*) FILTER (WHERE coalesce("after".customer_id IN (2, 3, 5) OR "before".customer_id IN (2, 3, 5), false)),
       count(*) FILTER (WHERE NOT coalesce("after".customer_id IN (2, 3, 5) OR "before".customer_id IN (2, 3, 5), false))
FROM customer_cdc
UNION ALL
SELECT 'raw_orders', count(*) FILTER (WHERE coalesce(trim(customer_id) IN ('2', '3', '5'), false)),
       count(*) FILTER (WHERE NOT coalesce(trim(customer_id) IN ('2', '3', '5'), false)) FROM raw_orders
"""
