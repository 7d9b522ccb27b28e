"""Consecutive-month purchase streaks.

``streak_window`` is the gaps-and-islands form: over each customer's months in
order, a run starts where the previous month with purchases is not the month
before, and the streak is the distance to the latest run start plus one.  The
window is partitioned by customer over one row per customer-month, so its
partitions stay small even for the busiest account (one row per month).

``streak_step`` is the month-to-month form that extends a stored streak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.months import month_index_col


def streak_window(customer_months: DataFrame, *, seed: DataFrame | None = None, seed_month=None) -> DataFrame:
    """Add ``loyal_months_nr`` to distinct ``(customer_id, part_date)`` rows.

    With ``seed`` (``customer_id, loyal_months_nr`` stored for ``seed_month``),
    a run that starts in the month right after the seed continues the stored
    streak; a NULL stored streak counts as none.
    """
    idx = month_index_col(F.col("part_date"))
    by_customer = Window.partitionBy("customer_id").orderBy("_idx")
    running = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        customer_months.withColumn("_idx", idx)
        .withColumn(
            "_start",
            F.when(F.lag("_idx").over(by_customer) == F.col("_idx") - 1, None).otherwise(F.col("_idx")),
        )
        .withColumn("_run_start", F.max("_start").over(running))
        .withColumn("loyal_months_nr", (F.col("_idx") - F.col("_run_start") + 1).cast("int"))
    )
    if seed is not None:
        seed_idx = month_index_col(F.lit(seed_month).cast("date"))
        stored = seed.select("customer_id", F.col("loyal_months_nr").alias("_seed")).dropDuplicates(["customer_id"])
        runs = runs.join(stored, "customer_id", "left").withColumn(
            "loyal_months_nr",
            F.when(
                F.col("_run_start") == seed_idx + 1,
                F.col("loyal_months_nr") + F.coalesce(F.col("_seed"), F.lit(0)),
            )
            .otherwise(F.col("loyal_months_nr"))
            .cast("int"),
        )
        runs = runs.drop("_seed")
    return runs.drop("_idx", "_start", "_run_start")


def streak_step(current_customers: DataFrame, previous: DataFrame | None, level: int) -> DataFrame:
    """``loyal_months_nr`` for this month's buyers: last month's stored streak plus one, else 1.

    Level 1 gives 1 to everybody whatever is stored.  Not capped by the level.
    """
    if level == 1 or previous is None:
        return current_customers.select("customer_id", F.lit(1).alias("loyal_months_nr"))
    prev = previous.select(
        "customer_id", F.col("loyal_months_nr").alias("_prev")
    ).dropDuplicates(["customer_id"])
    return current_customers.join(prev, "customer_id", "left").select(
        "customer_id", (F.coalesce(F.col("_prev"), F.lit(0)) + 1).cast("int").alias("loyal_months_nr")
    )
