"""Predict a product's category from its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    split,
    struct,
)

from starloom.functions.text import normalize_text, is_non_empty
from starloom.operators.joins import skew_safe_join

NUM_FOLDS = 10
# A token's confidence is hits / (occurrences + SMOOTHING), which down-weights rare tokens.
SMOOTHING = 3


def predict_categories(dim_product: DataFrame) -> DataFrame:
    """Predict each product's category from the highest-confidence token in its name.

    Products are split into folds by id, and predictions are made out of fold. They are independent
    of a product's own label, so they can both impute missing categories and flag mislabelled ones.
    """
    # Add an empty token to every name as a fallback that predicts the most common category.
    name = coalesce(normalize_text("product_name"), lit(""))
    tokens = array_union(split(name, r"[^\p{L}\p{M}]+"), lit([""]))
    product_tokens = dim_product.select(
        "*",
        pmod(F.hash("product_id"), NUM_FOLDS).alias("fold"),
        explode(tokens).alias("word"),
    )
    is_labelled = is_non_empty("category")

    other_folds = array_remove(lit(list(range(NUM_FOLDS))), col("fold"))
    out_of_fold_counts = (
        product_tokens.filter(is_labelled)
        .groupBy("word", "category", "fold")
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("word", "category", "fold")
        .agg(F.sum("count").alias("hits"))
    )
    rules = out_of_fold_counts.groupBy("word", "fold").agg(
        struct(
            (F.max("hits") / (F.sum("hits") + SMOOTHING)).alias("confidence"),
            F.max(struct("hits", "category"))["category"].alias("category"),
        ).alias("rule")
    )
    best_rules = (
        skew_safe_join(product_tokens, rules, ["word", "fold"], "left")
        .groupBy("product_sk", "product_id", "category")
        .agg(F.max("rule").alias("rule"))
    )

    # In a tiny catalogue, one fold may hold all labels. Fall back to another product's label.
    product_label = struct("product_id", "category")
    fallback_labels = (
        dim_product.filter(is_labelled)
        .agg(array(F.min(product_label), F.max(product_label)))
        .scalar()
    )
    other_labels = F.filter("ends", lambda x: x["product_id"] != col("product_id"))
    return best_rules.withColumn("ends", fallback_labels).select(
        "product_sk",
        "category",
        coalesce("rule.category", get(other_labels, 0)["category"]).alias(
            "predicted_category"
        ),
    )
