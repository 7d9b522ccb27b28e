"""Sales by month, age group and product group, with all subtotals.

Purchases are summed per customer, month and product group before members are
joined, so the eight ways of totalling multiply those few rows and not the
purchases.  All rows of a customer are then in one place: they are totalled
there, and a customer counts once in each total without being sent again.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.operators import aggregate as A
from martlet.operators.joins import join_customers
from martlet.plans.marts import priced_rows, with_short_ids
from martlet.sources import tables as T

TOTALLED = {"part_date": "all_months", "customer_group_by_age": "all_age_groups", "product_group_name": "all_product_groups"}


def every_total() -> Column:
    """The eight totals that a row belongs to, as structs of the totalled columns and their flags."""
    values = [(F.lit(None), F.col(column)) for column in TOTALLED]
    totals = []
    for kept in product((0, 1), repeat=len(TOTALLED)):
        columns = [own[k].alias(column) for own, k, column in zip(values, kept, TOTALLED)]
        totals.append(F.struct(*columns, *(F.lit(not k).alias(flag) for k, flag in zip(kept, TOTALLED.values()))))
    return F.array(*totals)


def sales_report(purchases: DataFrame, articles: DataFrame, members: DataFrame, currency: str, first_month=FIRST_MONTH) -> DataFrame:
    """Amount in ``currency``, articles and different customers for every combination and subtotal.

    A flag tells a total over all values from the rows whose value is missing.
    """
    rows = priced_rows(with_short_ids(T.since_filter(purchases, first_month)), articles, currency.upper())
    per_customer = rows.groupBy("part_date", "customer_id", "product_group_name").agg(A.transaction_amount(), A.number_of_articles())
    known = join_customers(per_customer.repartition("customer_id"), T.member_dimension(with_short_ids(members)))
    totals = [*TOTALLED, *TOTALLED.values()]
    own = known.select("customer_id", "transaction_amount", "number_of_articles", F.inline(every_total())).groupBy("customer_id", *totals)
    sums = F.sum("transaction_amount").cast(C.AMOUNT_TYPE).alias("transaction_amount"), F.sum("number_of_articles").alias("number_of_articles")
    return own.agg(*sums).groupBy(*totals).agg(*sums, F.count("customer_id").alias("number_of_customers"))


def sales_report_from_tables(spark: SparkSession, root: str, currency="BYN") -> DataFrame:
    t = T.Tables(spark, root)
    return sales_report(t.purchases, t.articles, t.members, currency)
