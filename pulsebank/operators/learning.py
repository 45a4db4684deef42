"""Training an intent scorer on labelled behaviour.

Customers carry a ground-truth ``pattern_type`` (the behaviour they are living through).
The scorer learns it from the feature row with Spark ML (multinomial logistic regression),
so training and scoring run distributed and JVM-side; the fitted model can score events
as a DataFrame transform in place of an outside service.  Customers are split into
training and held-out sets by a hash of their id, so no customer is on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "mortgage_views",
    "investment_views",
    "w7_sum",
    "w7_count",
    "w7_max",
    "distinct_counterparts_7d",
    "wire_count",
    "screens_avg",
    "essential",
    "exploratory",
    "commercial",
    "w90_avg_amt",
    "estimated_monthly_income",
    "spending_delta",
]


def labelled_rows(profile: DataFrame, customers: DataFrame) -> DataFrame:
    """Feature rows with the customer's latest known pattern_type as the label."""
    labels = (
        customers.where(F.col("pattern_type").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by("pattern_type", F.struct("record_ts", "record_partition", "record_offset")).alias("label_text"))
    )
    feats = profile.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    return feats.join(labels, "customer_id")


def split(rows: DataFrame, holdout_pct: int = 30) -> tuple[DataFrame, DataFrame]:
    bucket = F.abs(F.xxhash64("customer_id")) % 100
    return rows.where(bucket >= holdout_pct), rows.where(bucket < holdout_pct)


def fit_intent_model(train: DataFrame, max_iter: int = 50):
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=0.01, family="multinomial"),
        ]
    )
    return pipeline.fit(train)


def majority_label(train: DataFrame) -> str | None:
    """Most frequent training label (ties: smallest text), the baseline to beat."""
    top = train.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").first()
    return None if top is None else top["label_text"]


def evaluate_with_baseline(model, rows: DataFrame, split_name: str, majority: str | None) -> DataFrame:
    pred = model.transform(rows)
    return pred.groupBy(F.lit(split_name).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label_text") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )
