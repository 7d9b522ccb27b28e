"""The per-customer, per-month aggregate every mart is built from.

One ``groupBy(part_date, customer_id)`` computes all mart measures at once.
Each measure has bounded state per group (a count, a sum, one arg-min struct,
a set of product groups, a small group-to-count map), so Spark's map-side
partial aggregation collapses even a shopper holding a tenth of all rows to one
record per task before the shuffle.  For a single month ``part_date`` is a
constant: the rows are grouped by ``customer_id`` alone and the label is
added afterwards, so the shuffle is ``hashpartitioning(customer_id)`` and a
later join on ``customer_id`` (members, streaks) can reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import columns as C
from martlet.functions.months import month_end_col

KEYS = ["part_date", "customer_id"]


def label_month(typed: DataFrame, part_date=None) -> DataFrame:
    """Add ``part_date``: the given month label as a literal, else each row's month."""
    label = F.lit(part_date).cast("date") if part_date is not None else month_end_col(F.col("t_dat"))
    return typed.withColumn("part_date", label)


def with_dm_price(typed: DataFrame, target: str | Column | None) -> DataFrame:
    """Add ``dm_price``: the price converted into ``target``, or as written when ``target`` is None."""
    if target is None:
        price = F.col("price")
    else:
        price = C.convert_price(F.col("price"), F.col("currency"), F.col("current_exchange_rate"), target)
    return typed.withColumn("dm_price", price)


def number_of_articles() -> Column:
    """Purchase rows, repeats included (there is no quantity column)."""
    return F.count(F.lit(1)).alias("number_of_articles")


def transaction_amount() -> Column:
    return F.sum("dm_price").cast(C.AMOUNT_TYPE).alias("transaction_amount")


def number_of_product_groups() -> Column:
    """Distinct non-NULL group texts; case and spaces count."""
    return F.size(F.collect_set("product_group_name")).cast("bigint").alias("number_of_product_groups")


def most_exp_article_id() -> Column:
    """Id text of the dearest row; ties go to the earliest day, then the lowest id text."""
    order = F.struct(-F.col("dm_price"), F.col("t_dat"), F.col("article_id"))
    return F.min_by("article_id", order).alias("most_exp_article_id")


def most_freq_product_group_name() -> Column:
    """Most frequent non-NULL group; ties go to the lowest text; NULL when none."""
    return F.mode("product_group_name", deterministic=True).alias("most_freq_product_group_name")


def customer_month_aggregate(rows: DataFrame, *, favourite_group: bool = False, part_date=None) -> DataFrame:
    """All mart measures per ``(part_date, customer_id)``.

    ``rows`` needs ``customer_id, article_id, t_dat, dm_price`` and
    ``product_group_name``, and ``part_date`` unless one month's label is
    given as ``part_date``.
    """
    measures = [
        transaction_amount(),
        most_exp_article_id(),
        number_of_articles(),
        number_of_product_groups(),
    ]
    if favourite_group:
        measures.append(most_freq_product_group_name())
    if part_date is not None:
        per_customer = rows.groupBy("customer_id").agg(*measures)
        return per_customer.select(F.lit(part_date).cast("date").alias("part_date"), "*")
    return rows.groupBy(*KEYS).agg(*measures)
