"""How many customers of a cohort come back in later months, and what they spend.

Purchases are reduced to one row per customer and month first, so the window
that finds a customer's first month sees a few rows even for the busiest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.operators import aggregate as A
from martlet.sources import tables as T


def customer_retention(purchases: DataFrame, currency: str, first_month=FIRST_MONTH) -> DataFrame:
    """Per cohort (month of the first purchase) and later month: customers who bought, and their spending in ``currency``."""
    typed = A.label_month(T.typed_purchases(T.since_filter(purchases, first_month)))
    per_customer = A.with_dm_price(typed, currency).groupBy(*A.KEYS).agg(A.transaction_amount())
    cohort = F.min("part_date").over(Window.partitionBy("customer_id")).alias("cohort_date")
    months = per_customer.select(cohort, "part_date", "transaction_amount").groupBy("cohort_date", "part_date")
    months = months.agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("transaction_amount").cast(C.AMOUNT_TYPE).alias("transaction_amount")
    )
    # Everybody in a cohort buys in its own month.
    in_cohort = F.max(F.when(F.col("part_date") == F.col("cohort_date"), F.col("active_customers")))
    size = in_cohort.over(Window.partitionBy("cohort_date")).alias("cohort_customers")
    return months.select("cohort_date", "part_date", size, "active_customers", "transaction_amount")


def customer_retention_from_tables(spark: SparkSession, root: str, currency="BYN") -> DataFrame:
    return customer_retention(T.Tables(spark, root).purchases, currency)
