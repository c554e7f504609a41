"""Customer identity resolution. The source system assigns new ids to returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.functions.text import normalize_text, is_non_empty
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_safe_join
from starloom.operators.similarity import find_similar_pairs


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Find pairs of customer ids in the same city whose names are within edit distance 1.

    Case and surrounding whitespace are ignored.
    """
    normalized = customers.select(
        col("customer_id").alias("id"),
        normalize_text("city").alias("scope"),
        normalize_text("name").alias("text"),
    )
    pairs = find_similar_pairs(
        normalized.filter(
            is_non_empty("id") & is_non_empty("scope") & is_non_empty("text")
        )
    )
    return pairs.toDF("customer_a", "customer_b", "edits")


def resolve_identities(dim_customer: DataFrame) -> DataFrame:
    """Group customer ids that ever shared an email address, directly or transitively."""
    emails = dim_customer.select(
        "customer_id", normalize_text("email").alias("address")
    )
    emails = emails.filter(is_non_empty("address"))
    # Linking each customer to the lowest id with that address connects them with one edge each.
    shared_emails = (
        emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter("first_user <> last_user")
    )
    edges = skew_safe_join(emails, shared_emails, "address").selectExpr(
        "customer_id AS a", "first_user AS b"
    )

    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    group_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    customer_ids = dim_customer.select("customer_id").distinct()
    return customer_ids.join(
        skew_safe_join(members, group_sizes, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
