"""Clusters of customers linked by a shared email address or phone number.

Every customer of a contact key is linked to the smallest customer_id that has the
key, and clusters are the connected components of those links.  A key shared by a
huge number of customers is reduced by a partial aggregate and never gathered in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_components

# Fewest digits a phone number needs before it links customers.
MIN_PHONE_DIGITS = 7


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key): normalised email and phone keys; blanks link nothing."""
    email = F.lower(F.trim(F.col("email")))
    digits = F.regexp_replace(F.coalesce(F.col("phone"), F.lit("")), r"[^0-9]", "")
    keys = F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits)),
    )
    return (customers.select("customer_id", F.explode(keys).alias("key"))
            .filter(F.col("key").isNotNull()).distinct())


def shared_contact_clusters(customers: DataFrame) -> DataFrame:
    """(customer_id, cluster_id, cluster_size) for every cluster of two or more customers.

    The cluster_id is the smallest customer_id reachable through shared keys.
    """
    keys = contact_keys(customers)
    least = keys.groupBy("key").agg(F.min("customer_id").alias("least_id"))
    parts = connected_components(keys.join(least, "key"), "customer_id", "least_id")
    sizes = parts.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("cluster_size"))
    members = parts.select("component", F.col("node").alias("customer_id")).unionByName(
        sizes.select("component", F.col("component").alias("customer_id")))
    return members.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size")
