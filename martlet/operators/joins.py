"""Left outer joins of facts with the article and customer dimensions and with stored streaks.

No join is forced to broadcast: Catalyst broadcasts a dimension only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
plans a sort-merge join, which AQE can split for skewed article keys.  The
customer join runs after aggregation, so the shared store account arrives as
one row per month rather than a tenth of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_articles(typed: DataFrame, articles_dim: DataFrame) -> DataFrame:
    """Add ``product_group_name`` by numeric article key; unknown or junk ids get NULL."""
    groups = articles_dim.select(
        F.col("article_id").alias("article_key"), F.col("product_group_name")
    )
    return typed.join(groups, "article_key", "left")


def join_customers(per_customer: DataFrame, members_dim: DataFrame) -> DataFrame:
    """Add the member columns by exact id; an unknown customer keeps NULLs (no ``S`` band)."""
    return per_customer.join(members_dim, "customer_id", "left")


def join_previous_month(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``prev_loyal_months_nr`` from last month's stored rows; stored-only customers add no row.

    ``previous`` holds ``customer_id, loyal_months_nr``; repeated stored copies
    are collapsed first so they cannot multiply rows.
    """
    prev = previous.select(
        "customer_id", F.col("loyal_months_nr").alias("prev_loyal_months_nr")
    ).dropDuplicates(["customer_id"])
    return current.join(prev, "customer_id", "left")
