"""Order payloads: the nested JSON of each order, flattened to items and checked against a contract.

The payload is parsed once per row with an explicit schema. A ``_corrupt_record`` field marks text that
is not a complete JSON object, so truncated payloads give no partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import initcap_trimmed
from tessera.operators.ranking import global_row_number, top_k_per_group
from tessera.plans.orders import SILVER_ORDERS_SQL, load_silver, silver_orders_full
from tessera.session import work_path
from tessera.sources.tables import read_table

PAYLOAD_SCHEMA = ("struct<customer_email:string,"
                  "items:array<struct<product_id:bigint,quantity:int,unit_price:decimal(12,2)>>,"
                  "discount_pct:double,channel:string,"
                  "shipping:struct<address:struct<city:string>,express:string>>")
# The same payload with every leaf kept as its JSON text, for type validation.
PAYLOAD_TEXT_SCHEMA = ("struct<customer_email:string,"
                       "items:array<struct<product_id:string,quantity:string,unit_price:string>>,"
                       "discount_pct:string>")
_TOP_SCHEMA = "customer_email string, items string, discount_pct string, channel string, shipping string, _corrupt_record string"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record"}

# An e-mail address: one '@', no blanks, and a dotted domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
MAX_EMAIL_LENGTH = 254


def parse_payload(payload: Column, schema: str = PAYLOAD_SCHEMA) -> Column:
    """Parsed payload struct, or NULL when the text is not a complete JSON object.

    A field of the wrong type becomes NULL alone: values are read as text first and then cast one by one.
    """
    top = F.from_json(payload, _TOP_SCHEMA, _JSON_OPTIONS)
    items = F.from_json(top["items"], "array<struct<product_id:string,quantity:string,unit_price:string>>")
    kinds = {f.name: f.dataType for f in T.DataType.fromDDL(schema)}
    fields = {f.name: f.dataType for f in kinds["items"].elementType}
    values = {
        "customer_email": top["customer_email"],
        "items": F.when(top["items"].startswith("["), F.transform(items, lambda it: F.struct(
            *[it[n].try_cast(t).alias(n) for n, t in fields.items()]))),
        "discount_pct": top["discount_pct"].try_cast(kinds["discount_pct"]),
        "channel": top["channel"],
        "shipping": F.from_json(top["shipping"], "struct<address:struct<city:string>,express:string>"),
    }
    return F.when(top.isNotNull() & top["_corrupt_record"].isNull(), F.struct(*[values[n].alias(n) for n in kinds]))


def silver_with_payload(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders with the parsed payload of their surviving bronze row (``p``; NULL when malformed)."""
    full = silver_orders_full(read_table(spark, root, "raw_orders"))
    return full.withColumn("p", parse_payload(F.col("payload"))).drop("payload")


def build_items(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per payload item, 0-based position; orders without items give none. ``keep`` names order
    columns carried onto every item."""
    item = F.posexplode(F.col("p.items")).alias("item_pos", "it")
    return orders.filter(F.col("p").isNotNull()).select(
        "order_id", item, F.col("p.discount_pct").alias("discount_pct"), F.col("p.channel").alias("channel"),
        F.lower(F.trim(F.col("p.customer_email"))).alias("customer_email"),
        F.col("p.shipping.address.city").alias("ship_city"), *keep,
    ).select("order_id", F.col("item_pos").cast("int").alias("item_pos"),
             F.col("it.product_id").alias("product_id"), F.col("it.quantity").alias("quantity"),
             F.col("it.unit_price").alias("unit_price"), "discount_pct", "channel", "customer_email", "ship_city",
             *keep)


def order_items_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every silver order's payload."""
    return build_items(silver_with_payload(spark, root))


def _net(amount: Column, discount: Column) -> Column:
    """amount * (1 - discount) in decimal arithmetic, rounded half-up to cents."""
    factor = F.lit(1) - discount.try_cast("decimal(12,10)")
    return F.round(amount * factor, 2).cast("decimal(22,2)")


def order_payload_totals(spark: SparkSession, root: str) -> DataFrame:
    """Item total less discount per order, computed inside each row's array, against the stated amount."""
    orders = silver_with_payload(spark, root).filter(F.col("p").isNotNull())
    items = F.coalesce(F.col("p.items"), F.array())
    total = F.aggregate(items, F.lit(0).cast("decimal(22,2)"), lambda acc, it: (
        acc + F.coalesce(it["quantity"] * it["unit_price"], F.lit(0))).cast("decimal(22,2)"))
    out = orders.select("order_id", F.size(items).cast("int").alias("n_items"), total.alias("items_total"),
                        F.col("p.discount_pct").alias("d"), F.col("amount").alias("stated_amount"))
    return out.select("order_id", "n_items", "items_total", _net(F.col("items_total"), F.col("d")).alias("net_total"),
                      "stated_amount", (_net(F.col("items_total"), F.col("d")) == F.col("stated_amount")).alias("matches"))


def order_payload_validate(spark: SparkSession, root: str) -> DataFrame:
    """Contract check of every landed payload: the names of the failed checks, in contract order."""
    raw = read_table(spark, root, "raw_orders")
    p = parse_payload(F.col("payload"), PAYLOAD_TEXT_SCHEMA)
    t = raw.select(F.col("order_id"), "_ingested_at", p.alias("p"))
    email = F.trim(F.col("p.customer_email"))
    items = F.col("p.items")

    def qty_ok(it: Column) -> Column:
        return F.coalesce(it["quantity"].rlike(r"^-?[0-9]+$") & (it["quantity"].try_cast("bigint") >= 1), F.lit(False))

    def price_ok(it: Column) -> Column:
        return F.coalesce(it["unit_price"].try_cast("double") >= 0, F.lit(False))

    disc = F.col("p.discount_pct").try_cast("double")
    checks = [
        ("email_format", F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))),
        ("email_length", F.coalesce(F.length(F.col("p.customer_email")) <= MAX_EMAIL_LENGTH, F.lit(True))),
        ("items_nonempty", F.coalesce(F.size(items) > 0, F.lit(False))),
        ("item_quantity", F.coalesce(F.forall(items, qty_ok), F.lit(True))),
        ("item_price", F.coalesce(F.forall(items, price_ok), F.lit(True))),
        ("discount_range", F.coalesce(disc.between(0, 1), F.lit(False))),
    ]
    errors = F.when(F.col("p").isNull(), F.array(F.lit("payload_json"))).otherwise(
        F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks])))
    return t.select("order_id", "_ingested_at", errors.alias("errors")).select(
        "order_id", "_ingested_at", (F.size("errors") == 0).alias("valid"), "errors")


def email_match_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders matched to customers on the normalised e-mail (case and surrounding blanks ignored)."""
    order_emails = (order_items_flatten(spark, root).filter(F.col("customer_email").isNotNull())
                    .select("order_id", F.col("customer_email").alias("email_norm")).distinct())
    customers = (read_table(spark, root, "customers")
                 .select("customer_id", F.lower(F.trim("email")).alias("email_norm"))
                 .filter(F.col("email_norm").isNotNull()))
    return order_emails.join(customers, "email_norm").select("order_id", "customer_id", "email_norm")


def order_junk_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of channel, status, discount and express flags, with a surrogate ``junk_key``.

    The dimension is the product of the distinct values of four low-cardinality flags; each flag's value
    set is one small array, and the combinations come from exploding them.
    """
    channels = order_items_flatten(spark, root).select("channel").filter(F.col("channel").isNotNull()).distinct()
    statuses = load_silver(spark, root).select("status").filter(F.col("status").isNotNull()).distinct()
    sets = (channels.agg(F.sort_array(F.collect_list("channel")).alias("c"))
            .join(statuses.agg(F.sort_array(F.collect_list("status")).alias("s"))))
    combos = sets.select(F.explode("c").alias("channel"), "s").select(
        "channel", F.explode("s").alias("status")).select(
        "channel", "status", F.explode(F.array(F.lit(True), F.lit(False))).alias("has_discount")).select(
        "channel", "status", "has_discount", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_express"))
    key = F.row_number().over(Window.orderBy("channel", "status", "has_discount", "is_express")).cast("int")
    return combos.select(key.alias("junk_key"), "channel", "status", "has_discount", "is_express")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def _completed_lines(spark: SparkSession, root: str) -> DataFrame:
    orders = silver_with_payload(spark, root)
    done = orders.filter(F.col("status") == "completed")
    return build_items(done).filter(F.col("quantity") > 0).join(
        done.select("order_id", "amount", "order_date"), "order_id")


def order_product_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product category through an order-product bridge weighted 1 / products per order."""
    pairs = _completed_lines(spark, root).select("order_id", "product_id", "amount").distinct()
    w = Window.partitionBy("order_id")
    bridge = pairs.withColumn("weight", F.lit(1.0) / F.count(F.lit(1)).over(w))
    cats = _products(spark, root).select("product_id", initcap_trimmed("category").alias("category"))
    return (bridge.join(cats, "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("Unknown")))
            .groupBy("category")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum(F.col("amount").cast("double") * F.col("weight")).alias("weighted_revenue")))


def normalize_order_entities(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Third normal form of flat orders: e-mail and item entities, and orders pointing at their e-mail.

    Returns the order entity. The e-mail and item entities are written to ``out_dir``, a new work folder if not given.
    """
    out_dir = out_dir or work_path(spark, "order_entities")
    orders = silver_with_payload(spark, root)
    items = build_items(orders)
    emails = items.select(F.col("customer_email").alias("email")).filter(F.col("email").isNotNull()).distinct()
    email_dim = global_row_number(emails, [F.col("email")], "email_id")
    order_email = items.select("order_id", F.col("customer_email").alias("email")).distinct()
    result = (orders.select("order_id", "customer_id", "order_date", "amount")
              .join(order_email, "order_id", "left")
              .join(email_dim, "email", "left")
              .select("order_id", "customer_id", "email_id", "order_date", "amount"))
    email_dim.write.mode("overwrite").parquet(f"{out_dir}/email")
    items.select("order_id", "item_pos", "product_id", "quantity", "unit_price").write.mode("overwrite").parquet(f"{out_dir}/order_item")
    return result


def order_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer, and items whose product, are missing from the master tables."""
    silver = load_silver(spark, root).filter(F.col("customer_id").isNotNull())
    customers = read_table(spark, root, "customers").select("customer_id")
    missing_c = silver.join(customers, "customer_id", "left_anti").select(
        "order_id", F.lit("customer").alias("ref"), F.col("customer_id").alias("missing_id"))
    items = order_items_flatten(spark, root).filter(F.col("product_id").isNotNull())
    missing_p = items.join(_products(spark, root).select("product_id"), "product_id", "left_anti").select(
        "order_id", F.lit("product").alias("ref"), F.col("product_id").alias("missing_id"))
    return missing_c.unionByName(missing_p).distinct()


def top_products_qualified(spark: SparkSession, root: str, gate_day: str = "2024-06-15",
                           gate: float = 1000, k: int = 3) -> DataFrame:
    """Dense top ``k`` products by revenue within categories whose revenue on ``gate_day`` passed ``gate``."""
    lines = _completed_lines(spark, root).join(
        _products(spark, root).select("product_id", initcap_trimmed("category").alias("category")), "product_id")
    lines = lines.filter(F.col("category").isNotNull()).withColumn(
        "line_revenue", F.col("quantity") * F.col("unit_price"))
    passing = (lines.filter(F.col("order_date") == F.lit(gate_day).cast("date"))
               .groupBy("category").agg(F.sum("line_revenue").alias("day_revenue"))
               .filter(F.col("day_revenue") > gate).select("category"))
    revenue = (lines.join(passing, "category", "left_semi")
               .groupBy("category", "product_id").agg(F.sum("line_revenue").cast("decimal(22,2)").alias("revenue")))
    return top_k_per_group(revenue, ["category"], [F.col("revenue").desc()], k, dense=True).select(
        "category", "product_id", "revenue", F.col("rnk").cast("int").alias("rnk"))


def unsold_active_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products never sold in a completed order (a factless coverage gap)."""
    sold = _completed_lines(spark, root).select("product_id")
    return (_products(spark, root).filter(F.col("is_active"))
            .join(sold, "product_id", "left_anti").select("product_id", "sku", "category"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAYLOAD_JSON = ('{"customer_email":"VARCHAR","items":[{"product_id":"BIGINT","quantity":"INTEGER",'
                 '"unit_price":"DECIMAL(12,2)"}],"discount_pct":"DOUBLE","channel":"VARCHAR",'
                 '"shipping":{"address":{"city":"VARCHAR"},"express":"BOOLEAN"}}')

ITEMS_SQL = f"""
pj AS (SELECT order_id, customer_id, amount, status, order_date, json_transform(payload, '{_PAYLOAD_JSON}') AS j
       FROM silver_full WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
items AS (
  SELECT order_id, CAST(i - 1 AS INTEGER) AS item_pos, j.items[i].product_id AS product_id,
         j.items[i].quantity AS quantity, j.items[i].unit_price AS unit_price, j.discount_pct AS discount_pct,
         j.channel AS channel, lower(trim(j.customer_email)) AS customer_email, j.shipping.address.city AS ship_city
  FROM pj, LATERAL (SELECT unnest(range(1, len(j.items) + 1)) AS i))
"""

_ITEMS_PREFIX = f"WITH {SILVER_ORDERS_SQL}, {ITEMS_SQL}"

ORDER_ITEMS_FLATTEN_SQL = f"{_ITEMS_PREFIX} SELECT * FROM items"

ORDER_PAYLOAD_TOTALS_SQL = f"""{_ITEMS_PREFIX},
t AS (SELECT order_id, CAST(len(coalesce(j.items, [])) AS INTEGER) AS n_items,
             CAST(coalesce(list_sum([coalesce(x.quantity * x.unit_price, 0) FOR x IN coalesce(j.items, [])]), 0)
                  AS DECIMAL(22,2)) AS items_total,
             j.discount_pct AS d, amount AS stated_amount
      FROM pj)
SELECT order_id, n_items, items_total,
       CAST(round(items_total * (1 - CAST(d AS DECIMAL(12,10))), 2) AS DECIMAL(22,2)) AS net_total,
       stated_amount,
       CAST(round(items_total * (1 - CAST(d AS DECIMAL(12,10))), 2) AS DECIMAL(22,2)) = stated_amount AS matches
FROM t
"""

EMAIL_MATCH_JOIN_SQL = f"""{_ITEMS_PREFIX}
SELECT DISTINCT i.order_id, c.customer_id, i.customer_email AS email_norm
FROM items i JOIN customers c ON lower(trim(c.email)) = i.customer_email
"""

ORDER_JUNK_DIMENSION_SQL = f"""{_ITEMS_PREFIX},
c AS (SELECT DISTINCT channel FROM items WHERE channel IS NOT NULL),
s AS (SELECT DISTINCT status FROM silver WHERE status IS NOT NULL),
combos AS (SELECT channel, status, d AS has_discount, e AS is_express
           FROM c, s, (VALUES (true), (false)) dv(d), (VALUES (true), (false)) ev(e))
SELECT CAST(row_number() OVER (ORDER BY channel, status, has_discount, is_express) AS INTEGER) AS junk_key, *
FROM combos
"""

_COMPLETED_LINES_SQL = """
lines AS (SELECT i.*, s.amount, s.order_date FROM items i JOIN silver s USING (order_id)
          WHERE s.status = 'completed' AND i.quantity > 0),
cats AS (SELECT product_id, CASE WHEN category IS NULL THEN NULL ELSE
           list_aggr([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(category), ' ')], 'string_agg', ' ') END AS category
         FROM products)
"""

ORDER_PRODUCT_BRIDGE_SQL = f"""{_ITEMS_PREFIX}, {_COMPLETED_LINES_SQL},
pairs AS (SELECT DISTINCT order_id, product_id, amount FROM lines),
bridge AS (SELECT *, 1.0 / count(*) OVER (PARTITION BY order_id) AS weight FROM pairs)
SELECT coalesce(c.category, 'Unknown') AS category, count(DISTINCT b.order_id) AS orders,
       sum(CAST(b.amount AS DOUBLE) * b.weight) AS weighted_revenue
FROM bridge b LEFT JOIN cats c USING (product_id) GROUP BY 1
"""

ORDER_REFERENCE_CHECK_SQL = f"""{_ITEMS_PREFIX}
SELECT DISTINCT order_id, 'customer' AS ref, customer_id AS missing_id FROM silver
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION
SELECT DISTINCT order_id, 'product', product_id FROM items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
"""

TOP_PRODUCTS_QUALIFIED_SQL = f"""{_ITEMS_PREFIX}, {_COMPLETED_LINES_SQL},
l AS (SELECT l.*, c.category, l.quantity * l.unit_price AS line_revenue FROM lines l JOIN cats c USING (product_id)
      WHERE c.category IS NOT NULL),
g AS (SELECT category FROM l WHERE order_date = DATE '2024-06-15' GROUP BY category HAVING sum(line_revenue) > 1000),
r AS (SELECT category, product_id, CAST(sum(line_revenue) AS DECIMAL(22,2)) AS revenue FROM l
      WHERE category IN (SELECT category FROM g) GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rnk FROM r)
WHERE rnk <= 3
"""

UNSOLD_ACTIVE_PRODUCTS_SQL = f"""{_ITEMS_PREFIX}, {_COMPLETED_LINES_SQL}
SELECT product_id, sku, category FROM products
WHERE is_active AND product_id NOT IN (SELECT product_id FROM lines WHERE product_id IS NOT NULL)
"""

ORDER_PAYLOAD_VALIDATE_SQL = r"""
WITH j AS (SELECT order_id, _ingested_at, CASE WHEN json_valid(payload) THEN payload END AS jp FROM raw_orders),
v AS (
  SELECT order_id, _ingested_at, coalesce(json_type(jp) = 'OBJECT', false) AS ok,
         json_extract_string(jp, '$.customer_email') AS email,
         json_extract(jp, '$.items') AS items,
         json_extract_string(jp, '$.discount_pct') AS disc
  FROM j),
c AS (
  SELECT *, CASE WHEN ok THEN list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(trim(email), '[^@\s]+@[^@\s]+\.[^@\s]+'), false) THEN 'email_format' END,
      CASE WHEN coalesce(length(email) > 254, false) THEN 'email_length' END,
      CASE WHEN NOT coalesce(json_array_length(items) > 0, false) THEN 'items_nonempty' END,
      CASE WHEN coalesce(len(list_filter(CAST(json_extract(items, '$[*]') AS JSON[]), lambda it:
             NOT coalesce(regexp_full_match(json_extract_string(it, '$.quantity'), '-?[0-9]+')
                          AND try_cast(json_extract_string(it, '$.quantity') AS BIGINT) >= 1, false))) > 0, false)
           THEN 'item_quantity' END,
      CASE WHEN coalesce(len(list_filter(CAST(json_extract(items, '$[*]') AS JSON[]), lambda it:
             NOT coalesce(try_cast(json_extract_string(it, '$.unit_price') AS DOUBLE) >= 0, false))) > 0, false)
           THEN 'item_price' END,
      CASE WHEN NOT coalesce(try_cast(disc AS DOUBLE) BETWEEN 0 AND 1, false) THEN 'discount_range' END
    ], lambda x: x IS NOT NULL) ELSE ['payload_json'] END AS errors
  FROM v)
SELECT order_id, _ingested_at, len(errors) = 0 AS valid, errors FROM c
"""
