"""Machine-learning features and models: point-in-time customer features, churn training rows, a seeded split,
a boosted-tree churn classifier with batch scoring, a daily revenue regressor and distributed evaluation.

Features are computed as of each label date from orders strictly before it, so no row sees its own future.
Training and scoring use Spark ML estimators; metrics are aggregations over the scored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import merge_on_keys
from tessera.operators.ranking import global_cumulative_sum
from tessera.operators.relational import join_asof
from tessera.operators.skew import join_hot_keys
from tessera.plans.orders import SILVER_ORDERS_SQL, build_gold_daily_revenue, load_silver
from tessera.plans.sales_load import MERGED_ORDERS_SQL, merged_orders
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import read_table, write_table

LABEL_DATES = (dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1))
FEATURE_DAYS, CHURN_DAYS = 90, 30
SPLIT_SEED, TEST_PCT = 42, 20
CHURN_FEATURES = ("orders_90d", "spend_90d", "days_since_last", "tier_index")
DAY_MICROS = 86_400_000_000


def _whole_days(later: F.Column, earlier: F.Column) -> F.Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(DAY_MICROS)).cast("int")


# ---------------------------------------------------------------- features

def build_customer_features(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per customer: mean spend and orders over the 30 days up to the last order, and days since it.

    The last order per customer is a partial aggregate; joining it back uses the hot-key join, so the
    busiest customer is joined map-side.
    """
    orders = silver.filter(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()).select(
        "customer_id", "order_timestamp", "amount")
    last = orders.groupBy("customer_id").agg(F.max("order_timestamp").alias("feature_ts"))
    window = join_hot_keys(orders, last, "customer_id", how="inner").filter(
        F.col("order_timestamp") >= F.col("feature_ts") - F.expr("INTERVAL 30 DAYS"))
    return window.groupBy("customer_id", "feature_ts").agg(
        F.avg(F.col("amount").cast("double")).alias("avg_spend_30d"), F.count(F.lit(1)).alias("orders_30d")
    ).select("customer_id", "avg_spend_30d", "orders_30d",
             _whole_days(F.lit(as_of), F.col("feature_ts")).alias("days_since_last"), "feature_ts")


def customer_features(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Customer features upserted into the feature table on customer_id; the table is returned."""
    features = build_customer_features(load_silver(spark, root), as_of)
    table = work_path(spark, "customer_features")
    first = merge_on_keys(None, features, ["customer_id"], f"{table}/v1")
    return merge_on_keys(first, features, ["customer_id"], f"{table}/v2")


CUSTOMER_FEATURES_SQL = f"""WITH {SILVER_ORDERS_SQL},
o AS (SELECT customer_id, order_timestamp, amount FROM silver WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
l AS (SELECT customer_id, max(order_timestamp) AS feature_ts FROM o GROUP BY 1)
SELECT customer_id, avg(CAST(amount AS DOUBLE)) AS avg_spend_30d, count(*) AS orders_30d,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(feature_ts)) / 86400000000) AS INT) AS days_since_last,
       feature_ts
FROM o JOIN l USING (customer_id) WHERE order_timestamp >= feature_ts - INTERVAL 30 DAY
GROUP BY customer_id, feature_ts
"""


def build_churn_training_set(silver: DataFrame, customers: DataFrame,
                             label_dates: tuple[dt.date, ...] = LABEL_DATES) -> DataFrame:
    """One row per (customer, label date): 90-day features from orders before the date, and the churn label
    (no order in the 30 days from it). Orders are paired with the few label dates by an ``explode`` of a
    literal array, and every feature is a conditional partial aggregate."""
    dates = F.array(*[F.lit(d) for d in label_dates])
    orders = (silver.filter(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
              .select("customer_id", "order_timestamp", "amount", F.explode(dates).alias("label_date")))
    t = F.col("order_timestamp")
    start = F.col("label_date").cast("timestamp")
    in_feature = (t >= start - F.expr(f"INTERVAL {FEATURE_DAYS} DAYS")) & (t < start)
    in_label = (t >= start) & (t < start + F.expr(f"INTERVAL {CHURN_DAYS} DAYS"))
    per = orders.groupBy("customer_id", "label_date").agg(
        F.count_if(in_feature).alias("orders_90d"),
        F.sum(F.when(in_feature, F.col("amount"))).alias("spend_90d"),
        F.max(F.when(t < start, t)).alias("last_before"),
        F.count_if(in_label).alias("future_orders"))
    people = customers.select("customer_id", "loyalty_tier", F.explode(dates).alias("label_date"))
    rows = people.join(per, ["customer_id", "label_date"], "left")
    return rows.select(
        "customer_id", "label_date", F.coalesce("orders_90d", F.lit(0)).cast("long").alias("orders_90d"),
        F.coalesce("spend_90d", F.lit(0)).cast("decimal(22,2)").alias("spend_90d"),
        _whole_days(F.col("label_date").cast("timestamp"), F.col("last_before")).alias("days_since_last"),
        "loyalty_tier", (F.coalesce("future_orders", F.lit(0)) == 0).alias("churned"))


def churn_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time churn training rows for every customer and label date."""
    return build_churn_training_set(load_silver(spark, root), read_table(spark, root, "customers"))


_CHURN_CTES = """
o AS (SELECT customer_id, order_timestamp, amount FROM silver WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
d AS (SELECT unnest([DATE '2024-03-01', DATE '2024-04-01', DATE '2024-05-01']) AS label_date),
cd AS (SELECT c.customer_id, c.loyalty_tier, d.label_date FROM customers c, d)"""

_CHURN_SELECT = """
SELECT cd.customer_id, cd.label_date,
  (SELECT count(*) FROM o WHERE o.customer_id = cd.customer_id AND o.order_timestamp >= CAST(cd.label_date AS TIMESTAMPTZ) - INTERVAL 90 DAY
     AND o.order_timestamp < CAST(cd.label_date AS TIMESTAMPTZ)) AS orders_90d,
  CAST(coalesce((SELECT sum(amount) FROM o WHERE o.customer_id = cd.customer_id
     AND o.order_timestamp >= CAST(cd.label_date AS TIMESTAMPTZ) - INTERVAL 90 DAY AND o.order_timestamp < CAST(cd.label_date AS TIMESTAMPTZ)), 0) AS DECIMAL(22,2)) AS spend_90d,
  CAST(floor((epoch_us(CAST(cd.label_date AS TIMESTAMPTZ)) - epoch_us((SELECT max(order_timestamp) FROM o
     WHERE o.customer_id = cd.customer_id AND o.order_timestamp < CAST(cd.label_date AS TIMESTAMPTZ)))) / 86400000000) AS INT) AS days_since_last,
  cd.loyalty_tier,
  NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = cd.customer_id AND o.order_timestamp >= CAST(cd.label_date AS TIMESTAMPTZ)
     AND o.order_timestamp < CAST(cd.label_date AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS churned
FROM cd
"""

CHURN_TRAINING_SET_SQL = f"WITH {SILVER_ORDERS_SQL}, {_CHURN_CTES} {_CHURN_SELECT}"


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, test_pct: int = TEST_PCT) -> DataFrame:
    """Add ``split``: 'test' when the first 8 hex digits of md5('<customer_id>:<seed>') mod 100 < test_pct."""
    h = F.conv(F.substring(F.md5(F.concat(F.col("customer_id").cast("string"), F.lit(f":{seed}"))), 1, 8), 16, 10)
    return rows.withColumn("split", F.when(h.cast("long") % 100 < test_pct, "test").otherwise("train"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, reproducible 80/20 split of the churn training rows by customer."""
    return with_split(churn_training_set(spark, root)).select("customer_id", "label_date", "split")


TRAIN_TEST_SPLIT_SQL = f"""WITH {SILVER_ORDERS_SQL}, {_CHURN_CTES}, t AS ({_CHURN_SELECT})
SELECT customer_id, label_date,
       CASE WHEN CAST(('0x' || substr(md5(CAST(customer_id AS VARCHAR) || ':42'), 1, 8)) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM t
"""


# ---------------------------------------------------------------- churn model

def churn_pipeline() -> Pipeline:
    """Tier index, feature vector and a boosted-tree classifier (200 trees, depth 5, rate 0.05, subsample 0.8)."""
    tier = StringIndexer(inputCol="loyalty_tier", outputCol="tier_index", handleInvalid="keep")
    vec = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=200, maxDepth=5, stepSize=0.05,
                        subsamplingRate=0.8, seed=SPLIT_SEED)
    return Pipeline(stages=[tier, vec, gbt])


def model_input(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("spend_90d", F.col("spend_90d").cast("double"))
            .withColumn("orders_90d", F.col("orders_90d").cast("double"))
            .withColumn("days_since_last", F.coalesce(F.col("days_since_last"), F.lit(-1)).cast("double"))
            .withColumn("label", F.col("churned").cast("double")))


def fit_churn_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame, str]:
    """Fit on the training split and save the model; returns the model, the split rows and the model path."""
    rows = cut_lineage(with_split(churn_training_set(spark, root)))
    model = churn_pipeline().fit(model_input(rows.filter(F.col("split") == "train")))
    path = work_path(spark, "churn_model")
    model.save(path)
    return model, rows, path


def score_churn(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(model_input(rows))
    return scored.select("customer_id", "label_date", "split", "churned",
                         vector_to_array("probability")[1].alias("churn_probability"))


def churn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Test-split AUC, precision and recall of the fitted classifier, and its normalised feature importances."""
    model, rows, _ = fit_churn_model(spark, root)
    scored = score_churn(model, rows.filter(F.col("split") == "test"))
    metrics = evaluate_scores(scored.select(F.col("churned").cast("int").alias("label"),
                                            F.col("churn_probability").alias("score")))
    wanted = metrics.filter(F.col("metric").isin("auc", "precision", "recall"))
    importances = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(importances) or 1.0
    imp = spark.createDataFrame([(f"importance:{f}", float(v / total)) for f, v in zip(CHURN_FEATURES, importances)],
                                "metric string, value double")
    return wanted.unionByName(imp)


def churn_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every training row with its split and churn probability from the saved classifier."""
    _, rows, path = fit_churn_model(spark, root)
    return score_churn(PipelineModel.load(path), rows)


# ---------------------------------------------------------------- evaluation

def evaluate_scores(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """auc, precision, recall (at ``threshold``), rmse and mae of ``score`` against a 0/1 ``label``.

    AUC is the rank statistic: scores are grouped into distinct values with their positive and negative
    counts, and a distributed running count of negatives below each value gives every positive's wins (ties
    count one half). Nothing but the final sums reaches the driver.
    """
    per_value = scored.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                            F.count_if(F.col("label") == 0).alias("neg"))
    below = global_cumulative_sum(per_value, [F.col("score").asc()], "neg", "__neg_upto")
    wins = below.select(F.sum(F.col("pos") * (F.col("__neg_upto") - F.col("neg") + F.col("neg") * 0.5)).alias("w"))
    pred = F.col("score") >= threshold
    totals = scored.agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"),
        F.count_if(pred & (F.col("label") == 1)).alias("tp"), F.count_if(pred).alias("pp"),
        F.sqrt(F.avg((F.col("score") - F.col("label")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("score") - F.col("label"))).alias("mae"))
    t = totals.first()
    w = wins.first()["w"]
    auc = float(w) / (t["p"] * t["n"]) if t["p"] and t["n"] and w is not None else None
    precision = t["tp"] / t["pp"] if t["pp"] else None
    recall = t["tp"] / t["p"] if t["p"] else None
    rows = [("auc", auc), ("precision", precision), ("recall", recall), ("rmse", t["rmse"]), ("mae", t["mae"])]
    return scored.sparkSession.createDataFrame([(m, None if v is None else float(v)) for m, v in rows],
                                               "metric string, value double")


def model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation metrics of the churn scores on the test split."""
    scored = churn_batch_scoring(spark, root).filter(F.col("split") == "test")
    return evaluate_scores(scored.select(F.col("churned").cast("int").alias("label"),
                                         F.col("churn_probability").alias("score")))


# ---------------------------------------------------------------- revenue forecast

def revenue_training_rows(gold: DataFrame) -> DataFrame:
    """Gold daily revenue with weekday and the same region's revenue 7 days earlier (a keyed self-join)."""
    base = gold.select("report_date", "region", F.col("total_revenue").cast("double").alias("revenue"))
    lag = base.select(F.date_add("report_date", 7).alias("report_date"), "region", F.col("revenue").alias("lag_7"))
    return base.join(lag, ["report_date", "region"]).withColumn("weekday", F.dayofweek("report_date").cast("double"))


def revenue_regressor(spark: SparkSession, root: str, test_from: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Train a boosted-tree regressor on days before ``test_from``; report test rmse, mae and the rmse of
    simply repeating last week's value."""
    rows = cut_lineage(revenue_training_rows(build_gold_daily_revenue(load_silver(spark, root))))
    region = StringIndexer(inputCol="region", outputCol="region_index", handleInvalid="keep")
    vec = VectorAssembler(inputCols=["weekday", "region_index", "lag_7"], outputCol="features")
    gbt = GBTRegressor(labelCol="revenue", featuresCol="features", maxIter=100, maxDepth=3, stepSize=0.05,
                       subsamplingRate=0.8, seed=SPLIT_SEED)
    model = Pipeline(stages=[region, vec, gbt]).fit(rows.filter(F.col("report_date") < F.lit(test_from)))
    test = model.transform(rows.filter(F.col("report_date") >= F.lit(test_from)))
    m = test.agg(F.sqrt(F.avg((F.col("prediction") - F.col("revenue")) ** 2)).alias("rmse"),
                 F.avg(F.abs(F.col("prediction") - F.col("revenue"))).alias("mae"),
                 F.sqrt(F.avg((F.col("lag_7") - F.col("revenue")) ** 2)).alias("baseline_rmse"))
    return m.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value"))
                                        for c in ("rmse", "mae", "baseline_rmse")])).alias("m")).select("m.*")


# ---------------------------------------------------------------- returns

def weekly_customer_features(orders: DataFrame) -> DataFrame:
    """Customer features at each Monday that follows a week with an order, from the 30 days before that Monday.

    An order is counted at the Mondays that its 30 days reach, so no order is joined with others of its customer.
    """
    weeks = F.array(*[F.date_trunc("week", "order_timestamp") + F.expr(f"INTERVAL {7 * k} DAYS") for k in range(1, 6)])
    counted = orders.select("customer_id", "order_timestamp", "amount", "status", F.explode(weeks).alias("feature_ts")).filter(
        F.col("order_timestamp") >= F.col("feature_ts") - F.expr("INTERVAL 30 DAYS"))
    recent = F.col("order_timestamp") >= F.col("feature_ts") - F.expr("INTERVAL 7 DAYS")
    return counted.groupBy("customer_id", "feature_ts").agg(
        F.count("*").alias("orders_30d"), F.avg("amount").cast("double").alias("avg_spend_30d"),
        F.count_if(F.col("status") == "returned").alias("returns_30d"), F.count_if(recent).alias("recent")).filter("recent > 0").drop("recent")


def return_risk_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Completed and returned orders with the newest weekly features that were known when they were placed."""
    orders = write_table(merged_orders(spark, root).filter("customer_id is not null and order_timestamp is not null")
                         .select("order_id", "customer_id", "order_timestamp", "amount", "status"), work_path(spark, "return_risk_orders"))
    features = write_table(weekly_customer_features(orders), work_path(spark, "weekly_customer_features"))
    rows = orders.filter(F.col("status").isin("completed", "returned")).select(
        "order_id", "customer_id", "order_timestamp", (F.col("status") == "returned").alias("returned"))
    known = features.withColumn("known_from", F.col("feature_ts"))
    names = ["feature_ts", "orders_30d", "avg_spend_30d", "returns_30d"]
    return join_asof(rows, known, ["customer_id"], "order_timestamp", "known_from", names).select(
        "order_id", "customer_id", "order_timestamp", *names, "returned")


RETURN_RISK_TRAINING_SET_SQL = f"""WITH {MERGED_ORDERS_SQL},
o AS (SELECT order_id, customer_id, order_timestamp, amount, status FROM merged WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
k AS (SELECT DISTINCT customer_id, date_trunc('week', order_timestamp) + INTERVAL 7 DAY AS feature_ts FROM o),
f AS (SELECT k.customer_id, k.feature_ts, count(*) AS orders_30d, avg(amount)::DOUBLE AS avg_spend_30d,
             count(*) FILTER (WHERE status = 'returned') AS returns_30d
      FROM k JOIN o ON o.customer_id = k.customer_id AND order_timestamp < feature_ts AND order_timestamp >= feature_ts - INTERVAL 30 DAY
      GROUP BY 1, 2)
SELECT order_id, o.customer_id, order_timestamp, feature_ts, orders_30d, avg_spend_30d, returns_30d, status = 'returned' AS returned
FROM o ASOF LEFT JOIN f ON o.customer_id = f.customer_id AND o.order_timestamp >= f.feature_ts WHERE status IN ('completed', 'returned')
"""
