"""Recommend products that a customer has not purchased yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from starloom.operators.dedup import greatest_per_key
from starloom.operators.joins import skew_safe_join, union_by_name
from starloom.operators.ranking import with_global_row_number
from starloom.sources.scratch import materialize

# Weight, in purchases, of the global prior used to smooth each customer's category preferences.
CATEGORY_PRIOR_WEIGHT = 3.0
# Pseudocount added to every product's buyer count.
PRIOR_BUYERS = 0.5
# Id (the ``shelf`` column) of the ranking of all products. Category rankings have higher ids.
GLOBAL_RANKING_ID = 1
# Purchases are aggregated per customer and ranking. A single bitmask records which of the
# ranking's top products the customer has purchased.
CUSTOMER_RANKING_KEYS = ["customer_id", "shelf"]
BITMASK_RANKS = 62


def build_catalogue(dim_product: DataFrame) -> DataFrame:
    """Return one row per ``product_id``, with the ``category`` of its highest surrogate key."""
    products = dim_product.select("product_id", "product_sk", "category")
    return (
        greatest_per_key(products, ["product_id"])
        .drop("product_sk")
        .fillna("", "category")
    )


def get_distinct_purchases(
    facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return the distinct ``(customer_id, product_id)`` pairs across all orders."""
    return (
        facts.join(dim_product, "product_sk")
        .join(dim_customer, "customer_sk")
        .select("customer_id", "product_id")
        .distinct()
    )


def recommend(
    purchases: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    top_n: int = 5,
    front_places: int = BITMASK_RANKS,
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, ranked by purchase probability.

    ``products`` is the output of :func:`build_catalogue`. The model assumes a customer picks a
    category by preference, then a product within it in proportion to its buyer count.

    The top N is exact without scoring every customer-product pair. Products are ranked globally and
    per category, and the only candidates are the first few unpurchased products in the global
    ranking and in each category the customer has purchased from. Cold-start customers get the best
    sellers, and products with no sales keep a small nonzero probability.
    """
    purchases = materialize(purchases)
    rankings = _rank_products(purchases, products)
    purchased_ranks = purchases.join(rankings, "product_id").select(
        *CUSTOMER_RANKING_KEYS, "place"
    )
    bitmask = expr(
        f"bit_or(if(place <= {front_places}, shiftleft(1L, int(place)), 0)) AS front"
    )
    global_ranking_keys = customers.select(
        "customer_id", lit(GLOBAL_RANKING_ID).alias("shelf")
    )
    purchase_stats = materialize(
        union_by_name([purchased_ranks, global_ranking_keys])
        .groupBy(*CUSTOMER_RANKING_KEYS)
        .agg(count("place").alias("purchases"), bitmask)
    )

    fits_in_bitmask = bit_count("front") + top_n <= front_places
    candidate_ranks = _unbought_ranks_from_bitmask(
        purchase_stats.filter(fits_in_bitmask), top_n
    ).unionByName(
        _unbought_ranks_from_gaps(
            purchase_stats.filter(~fits_in_bitmask), purchased_ranks, top_n
        )
    )

    # A candidate found only in the global ranking is scored as if the customer had no purchases in
    # its category. If they do, that category's ranking already supplies enough better candidates.
    is_global = col("shelf") == GLOBAL_RANKING_ID
    affinity = when(~is_global, col("purchases") * col("category_share")).otherwise(0.0)
    scored_df = candidate_ranks.join(rankings, ["shelf", "place"]).withColumn(
        "weight", affinity + CATEGORY_PRIOR_WEIGHT * col("shop_share")
    )
    # Each product appears in two rankings, so 2 * top_n rows contain enough distinct products.
    grouped_candidates = _top_n_per_customer(scored_df, 2 * top_n).groupBy(
        "customer_id", "product_id"
    )
    probability = col("weight") / (col("purchases") + CATEGORY_PRIOR_WEIGHT)
    return (
        _top_n_per_customer(
            grouped_candidates.agg(F.max("weight").alias("weight")), top_n
        )
        .join(purchase_stats.filter(is_global), "customer_id")
        .select("customer_id", "position", "product_id", probability.alias("score"))
    )


def _unbought_ranks_from_bitmask(purchase_stats: DataFrame, top_n: int) -> DataFrame:
    """Return at least the first ``top_n`` unpurchased ranks from each row's ``front`` bitmask."""
    ranks = explode(sequence(lit(1), bit_count("front") + top_n))
    unpurchased_ranks = purchase_stats.withColumn("place", ranks).filter(
        "bit_get(front, place) = 0"
    )
    return unpurchased_ranks.select(*CUSTOMER_RANKING_KEYS, "purchases", "place")


def _unbought_ranks_from_gaps(
    purchase_stats: DataFrame, purchased_ranks: DataFrame, top_n: int
) -> DataFrame:
    """Find unpurchased ranks for the rare customers with fewer than ``top_n`` left in the bitmask.

    Each of the first ``top_n`` unpurchased ranks is at most ``top_n`` positions after either the
    start of the ranking or a purchased rank.
    """
    top_purchased_ranks = purchased_ranks.join(
        purchase_stats, CUSTOMER_RANKING_KEYS
    ).filter(f"place <= purchases + {top_n}")
    offset_ranks = posexplode(sequence("place", col("place") + top_n)).alias(
        "step", "place"
    )
    return (
        union_by_name([purchase_stats.withColumn("place", lit(0)), top_purchased_ranks])
        .select(*CUSTOMER_RANKING_KEYS, "purchases", offset_ranks)
        .groupBy(*CUSTOMER_RANKING_KEYS, "purchases", "place")
        .agg(F.min("step").alias("step"))
        .filter("step > 0")
        .drop("step")
    )


def _top_n_per_customer(scored_df: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's top N rows by weight. Spark also applies the limit pre-shuffle."""
    window = Window.partitionBy("customer_id").orderBy(desc("weight"), "product_id")
    ranked_df = scored_df.withColumn("position", row_number().over(window))
    return ranked_df.filter(col("position") <= top_n)


def _rank_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and sales share, globally and within its category."""
    products = products.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    products = products.withColumn("buyers", coalesce("count", lit(0)) + PRIOR_BUYERS)
    products = products.withColumn(
        "shelf", expr("explode(array(array(category), array()))")
    )
    ranked_df = with_global_row_number(
        products, ["shelf", desc("buyers"), "product_id"]
    )
    ranking_stats = ranked_df.groupBy("shelf").agg(
        F.min("position").alias("start"), F.sum("buyers").alias("sales")
    )
    ranked_df = ranked_df.withColumn(
        "shop_sales", ranking_stats.agg(F.max("sales")).scalar()
    )
    return materialize(
        skew_safe_join(ranked_df, ranking_stats, "shelf").selectExpr(
            "start AS shelf",
            "position - start + 1 AS place",
            "product_id",
            "buyers / sales AS category_share",
            "buyers / shop_sales AS shop_share",
        )
    )
