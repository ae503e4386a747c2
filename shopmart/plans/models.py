"""Predictive jobs: return risk of orders and purchase propensity of visits.

Both are Spark ML pipelines trained on the past part of the data (everything
before a cut-off instant) and applied to every row, so the later part serves
as a held-out set.  Features are built with grouped aggregations only; the
learner is a distributed logistic regression.

* Return risk: one row per order with features known when the order is placed
  (lines, declared count, value, discount depth, department mix, time of day,
  weekend, and the return rate of the lines' categories in earlier months); the
  label is a status of Returned (case and outer spaces ignored).  Orders still in
  progress have no label yet: they are scored but train nothing.
* Purchase propensity: one row per visit with features of the events seen
  before its first purchase (events, product and department views, cart
  events, duration, signed-in, landing source and browser);
  the label is whether the visit bought.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.scalars import is_weekend, month_start
from shopmart.plans.reports import distinct_orders, staged_events, trim_space
from shopmart.session import configure, new_work_dir
from shopmart.sources.tables import read_source

# Orders and visits before this instant train the models; later ones are held out.
TRAIN_BEFORE = "2026-04-01 00:00:00"


# Statuses after which an order is either returned or never will be.
SETTLED = ("complete", "returned", "cancelled")

# Strengths of the penalty on return risk's weights, strongest first.  The first leaves no
# weight, so orders without signal all get the overall return rate.
RISK_PENALTIES = (1.0, 0.03, 0.01, 0.003)

# Lines at the overall return rate that are added to each category's own.
PRIOR_LINES = 20.0


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write features once; every pass of the learner then reads the files."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _cut(col: str, before: str):
    return F.col(col) < F.lit(before).cast("timestamp_ntz")


def fit(
    rows: DataFrame, numeric: list[str], categorical: list[str], label: str, train: str,
    penalties: tuple[float, ...] = (),
):
    """Fit the feature pipeline and a logistic regression on rows where
    ``train`` is true.

    With ``penalties``, weights that do not help are set to zero, by the strength that
    gives the lowest log loss in cross-validation on the training rows.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    stages = indexers + ([encoder] if categorical else [])
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features",
        handleInvalid="keep",
    )
    lr = LogisticRegression(
        featuresCol="features", labelCol="_label", maxIter=50, regParam=0.01, elasticNetParam=0.0
    )
    learner = lr
    if penalties:
        learner = CrossValidator(
            estimator=lr.copy({lr.elasticNetParam: 1.0}),
            estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, penalties).build(),
            evaluator=MulticlassClassificationEvaluator(metricName="logLoss", labelCol="_label"),
            numFolds=5, seed=1,
        )
    data = rows.withColumn("_label", F.col(label).cast("double")).fillna(0.0, numeric)
    return Pipeline(stages=stages + [assembler, learner]).fit(data.where(F.col(train)))


def apply_model(model, rows: DataFrame, numeric: list[str], categorical: list[str], score_name: str) -> DataFrame:
    """Score rows (a table or a stream) with a fitted pipeline."""
    scored = model.transform(rows.fillna(0.0, numeric))
    return scored.withColumn(score_name, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[f"{c}_idx" for c in categorical], *[f"{c}_vec" for c in categorical],
    )


def fit_and_score(
    rows: DataFrame, numeric: list[str], categorical: list[str], label: str, train: str,
    score_name: str, penalties: tuple[float, ...] = (),
) -> DataFrame:
    """Fit on rows where ``train`` is true; score all rows."""
    model = fit(rows, numeric, categorical, label, train, penalties)
    return apply_model(model, rows, numeric, categorical, score_name)


def held_out_auc(scored: DataFrame, label: str, score: str, train: str) -> float:
    """Area under the ROC curve of the scores on the held-out rows."""
    held = scored.where(~F.col(train)).select(
        F.col(label).cast("double").alias("label"), F.col(score).alias("score")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)


# ---- return risk -------------------------------------------------------------

def past_category_rates(lines: DataFrame, prior: float) -> DataFrame:
    """Return rate of each category over the training lines of earlier months.

    One row per category and month in ``lines``.  The month itself is left out, so
    no order's own outcome enters its features; few lines pull toward ``prior``.
    """
    known = F.col("in_training").cast("double")
    monthly = lines.groupBy("category", "_month").agg(
        F.sum(known).alias("_n"),
        F.sum(F.when(F.col("returned"), known).otherwise(0.0)).alias("_r"),
    )
    earlier = Window.partitionBy("category").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)

    def before(col: str):
        return F.coalesce(F.sum(col).over(earlier), F.lit(0.0))

    rate = (before("_r") + PRIOR_LINES * prior) / (before("_n") + PRIOR_LINES)
    return monthly.select("category", "_month", rate.alias("_cat_rate"))


def order_features(spark: SparkSession, source_root: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """One row per order; ``returned`` is NULL while an order is in progress."""
    configure(spark)
    orders = distinct_orders(spark, source_root)
    items = read_source(spark, source_root, "order_items")
    products = read_source(spark, source_root, "products").select(
        F.col("id").alias("product_id"), "category", "department", "retail_price"
    )
    status = F.lower(trim_space("status"))
    settled = F.coalesce(status.isin(*SETTLED), F.lit(False))
    labelled = orders.select(
        "order_id", "created_at", "num_of_item",
        F.when(settled, status == "returned").alias("returned"),
        (settled & F.coalesce(_cut("created_at", train_before), F.lit(False))).alias("in_training"),
    )
    lines = items.select("order_id", "product_id", "sale_price").join(products, "product_id", "left")
    lines = lines.join(
        labelled.select("order_id", "returned", "in_training", month_start("created_at").alias("_month")),
        "order_id",
    )
    prior = labelled.where("in_training").agg(F.avg(F.col("returned").cast("double"))).first()[0] or 0.0
    lines = lines.join(past_category_rates(lines, prior), ["category", "_month"], "left")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.log1p(F.coalesce(F.sum("sale_price"), F.lit(0.0))).alias("log_value"),
        F.avg(F.when(F.col("retail_price") > 0, 1 - F.col("sale_price") / F.col("retail_price"))).alias("discount_depth"),
        F.avg((F.col("department") == "Women").cast("double")).alias("women_share"),
        F.avg(F.col("product_id").isNull().cast("double") + F.col("category").isNull().cast("double")).alias("unknown_share"),
        F.avg(F.coalesce("_cat_rate", F.lit(prior))).alias("category_return_rate"),
    )
    hour = F.hour("created_at") + F.minute("created_at") / 60.0
    return labelled.join(per_order, "order_id", "left").select(
        "*",
        is_weekend("created_at").cast("double").alias("weekend"),
        F.sin(hour * (2 * 3.141592653589793 / 24)).alias("hour_sin"),
        F.cos(hour * (2 * 3.141592653589793 / 24)).alias("hour_cos"),
        F.coalesce(F.col("num_of_item").cast("double"), F.lit(0.0)).alias("declared_lines"),
    )


ORDER_NUMERIC = [
    "lines", "declared_lines", "log_value", "discount_depth", "women_share", "unknown_share",
    "category_return_rate", "weekend", "hour_sin", "hour_cos",
]


def return_risk_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Every order with its estimated probability of being returned."""
    feats = order_features(spark, source_root).withColumn("lines", F.col("lines").cast("double"))
    feats = _stored(feats, "order-features")
    scored = fit_and_score(
        feats, ORDER_NUMERIC, [], "returned", "in_training", "return_probability", RISK_PENALTIES
    )
    return scored.select("order_id", "created_at", "in_training", "returned", "return_probability")


# ---- purchase propensity -----------------------------------------------------

def visit_features(spark: SparkSession, source_root: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """``features_of_visits`` of the staged events, with the visits that train the model marked."""
    visits = features_of_visits(staged_events(spark, source_root))
    return visits.withColumn("in_training", _cut("started_at", train_before))


def features_of_visits(ev: DataFrame) -> DataFrame:
    """One row per visit: what was seen before its first purchase, and the label.

    The first purchase of each visit is one small aggregate; a single pass over
    the events with that attached computes every feature with conditional
    aggregates.
    """
    first_buy = ev.where(F.col("event_type") == "purchase").groupBy("session_id").agg(
        F.min(F.struct("created_at", "event_id")).alias("_buy")
    )
    joined = ev.join(first_buy, "session_id", "left")
    before = F.col("_buy").isNull() | (F.struct("created_at", "event_id") < F.col("_buy"))
    seen_ts = F.when(before, F.col("created_at").cast("timestamp"))

    def seen(kind: str):
        return F.count_if(before & (F.col("event_type") == kind)).cast("double")

    visits = joined.groupBy("session_id").agg(
        F.min("created_at").alias("started_at"),
        F.max(F.col("_buy").isNotNull()).alias("purchased"),
        F.min_by("traffic_source", F.struct("sequence_number", "event_id")).alias("landing_source"),
        F.min_by("browser", F.struct("sequence_number", "event_id")).alias("browser"),
        F.max(F.col("user_id").isNotNull().cast("double")).alias("signed_in"),
        F.count_if(before).cast("double").alias("events_seen"),
        seen("product").alias("product_views"),
        seen("department").alias("department_views"),
        seen("cart").alias("cart_events"),
        ((F.unix_micros(F.max(seen_ts)) - F.unix_micros(F.min(seen_ts))) / 6e7).alias("minutes_seen"),
    )
    return visits.withColumn(
        "has_cart", (F.coalesce(F.col("cart_events"), F.lit(0.0)) > 0).cast("double")
    )


VISIT_NUMERIC = [
    "events_seen", "product_views", "department_views", "cart_events",
    "minutes_seen", "signed_in", "has_cart",
]
VISIT_CATEGORICAL = ["landing_source", "browser"]


def purchase_propensity_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Every visit with its estimated probability of ending in a purchase,
    from what the visit showed before any purchase."""
    feats = _stored(visit_features(spark, source_root), "visit-features")
    scored = fit_and_score(
        feats, VISIT_NUMERIC, VISIT_CATEGORICAL, "purchased", "in_training", "purchase_probability"
    )
    return scored.select(
        "session_id", "started_at", "in_training", "events_seen", "purchased", "purchase_probability"
    )


def fit_propensity(spark: SparkSession, source_root: str, train_before: str = TRAIN_BEFORE):
    """The purchase-propensity pipeline fitted on visits started before the cut-off."""
    feats = _stored(visit_features(spark, source_root, train_before), "visit-features")
    return fit(feats, VISIT_NUMERIC, VISIT_CATEGORICAL, "purchased", "in_training")
