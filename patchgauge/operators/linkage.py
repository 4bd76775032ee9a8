"""Group accounts that are linked, directly or transitively, by having listed the same server in any snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.operators.components import reduce_to_stars
from patchgauge.operators.joins import join_lookup

# Placeholders such as "unknown" or the empty id would link unrelated accounts.
INSTANCE_ID_PREFIX = "i-"


def group_linked_accounts(inventory: DataFrame) -> DataFrame:
    """Return one row per account, with the smallest account id in its group and the group's size."""
    rows = inventory.filter("account_id IS NOT NULL")
    server_accounts = (
        rows.filter(F.col("resource_id").startswith(INSTANCE_ID_PREFIX))
        .select("resource_id", "account_id")
        .distinct()
    )
    # Linking a server's accounts to the smallest account id connects them all without generating every pair.
    server_stats = server_accounts.groupBy("resource_id").agg(
        F.min("account_id").alias("low"), F.count("*").alias("accounts")
    )
    edges = join_lookup(
        server_accounts, server_stats.filter("accounts > 1"), "resource_id"
    ).filter("account_id > low")
    star_edges = reduce_to_stars(
        edges.selectExpr("account_id AS high", "low").distinct()
    )

    group_sizes = star_edges.groupBy(F.col("low").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        rows.select("account_id")
        .distinct()
        .join(star_edges.withColumnRenamed("high", "account_id"), "account_id", "left")
        .selectExpr("account_id", "coalesce(low, account_id) AS group_id")
    )
    members_with_size = join_lookup(members, group_sizes, "group_id", "left")
    return members_with_size.selectExpr(
        "account_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
