"""Predict order cancellations. Reported revenue includes orders that will later be cancelled."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from starloom.model import TERMINAL_STATUSES
from starloom.operators.joins import union_by_name
from starloom.sources.scratch import materialize

# Model features. Log amounts are binned in steps of 0.25 so that many orders share the same
# features and can be aggregated into one weighted training row.
FEATURE_EXPRS = {
    "category": "category",
    "location": "string(location_sk)",
    "has_amount": "(total_amount > 0) IS TRUE",
    "log_amount": "if(total_amount > 0, rint(ln(total_amount) * 4) / 4, 0)",
}
HASH_BUCKETS = 2**12
REG_PARAM = 0.003
SCORE_BINS = 10_000


def train_model(orders: DataFrame, model_folder: str) -> None:
    """Fit and save a logistic regression on ``orders`` in a terminal status.

    ``orders`` holds facts joined with ``category`` and is scanned once. Training iterates over
    aggregated counts, whose size does not grow with the number of orders.
    """
    closed_orders = _with_features(
        orders.filter(col("status").isin(*TERMINAL_STATUSES))
    )
    counts = closed_orders.groupBy(
        *FEATURE_EXPRS, F.expr("double(status = 'cancelled') AS label")
    ).agg(F.expr("double(count(*)) AS weight"))
    # A pseudocount of 0.5 per class avoids probabilities of 0 or 1 on single-class training data.
    prior = orders.sparkSession.sql(
        "VALUES (0D, 0.5D), (1D, 0.5D) AS prior(label, weight)"
    )
    estimator = LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=1e-4)
    estimator.fit(_hash_features(union_by_name([materialize(counts), prior]))).save(
        model_folder
    )


def score(orders: DataFrame, model_folder: str) -> DataFrame:
    """Add ``cancel_probability`` using the saved model. Order status is not a feature."""
    scored_df = LogisticRegressionModel.load(model_folder).transform(
        _hash_features(_with_features(orders))
    )
    probability = vector_to_array(col("probability"))[1]
    return scored_df.select(*orders.columns, probability.alias("cancel_probability"))


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC for cancelled vs. completed orders, or None if either class is missing."""
    score_bins = scored_df.groupBy(
        floor(col("cancel_probability") * SCORE_BINS).alias("band")
    ).agg(
        *(
            F.expr(f"double(count_if(status = '{status}')) AS {status}")
            for status in TERMINAL_STATUSES
        )
    )
    negatives_below = (
        F.sum("completed").over(Window.orderBy("band")) - col("completed") / 2
    )
    auc = F.expr("try_divide(sum(cancelled * beaten), sum(cancelled) * sum(completed))")
    return score_bins.withColumn("beaten", negatives_below).agg(auc).first()[0]


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {name: F.expr(expr) for name, expr in FEATURE_EXPRS.items()}
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(FEATURE_EXPRS), outputCol="features", numFeatures=HASH_BUCKETS
    )
    return hasher.transform(df)
