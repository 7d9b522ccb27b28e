"""The three monthly customer marts, for one month or for the whole history.

* customer mart: per customer and month, age band, summed price as written,
  most expensive article, purchase count and distinct product groups;
* currency mart: the same with every price converted into one currency;
* loyalty mart: the currency mart plus favourite product group, consecutive-
  month streak, loyalty flag and offer flag.

Each plan scans purchases once with the month bounds pushed into the Parquet
scan, joins articles before and members after the aggregate, and never
collects data to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.functions.months import add_months, month_end, month_end_col, month_index_col, previous_month_end_col
from martlet.operators import aggregate as A
from martlet.operators.joins import join_articles, join_customers
from martlet.operators.streaks import streak_window
from martlet.sources import tables as T

CUSTOMER_MART_COLUMNS = [
    "part_date",
    "customer_id",
    "customer_group_by_age",
    "transaction_amount",
    "most_exp_article_id",
    "number_of_articles",
    "number_of_product_groups",
]
CURRENCY_MART_COLUMNS = CUSTOMER_MART_COLUMNS + ["dm_currency"]
LOYALTY_MART_COLUMNS = [
    "part_date",
    "customer_id",
    "customer_group_by_age",
    "transaction_amount",
    "dm_currency",
    "most_exp_article_id",
    "number_of_articles",
    "number_of_product_groups",
    "most_freq_product_group_name",
    "loyal_months_nr",
    "customer_loyality",
    "offer",
]
CURRENCY_MART_SCHEMA = (
    "part_date date, customer_id string, customer_group_by_age string, transaction_amount decimal(38,17), "
    "most_exp_article_id string, number_of_articles bigint, number_of_product_groups bigint, dm_currency string"
)
CURRENCIES = ("USD", "EUR", "BYN")


def check_level(level: int) -> int:
    if int(level) != level or level < 1:
        raise ValueError(f"loyalty level must be an integer of at least 1, got {level!r}")
    return int(level)


def priced_rows(
    purchases: DataFrame,
    articles: DataFrame,
    target: str | None,
    *,
    part_date: dt.date | None = None,
    groups: bool = True,
) -> DataFrame:
    """Typed, month-labelled purchase rows with ``dm_price`` and (optionally) product group.

    ``purchases`` should already carry its month filter so the bounds reach the scan.
    """
    typed = T.typed_purchases(purchases)
    rows = A.with_dm_price(A.label_month(typed, part_date), target)
    if groups:
        rows = join_articles(rows, T.article_dimension(articles))
    else:
        rows = rows.withColumn("product_group_name", F.lit(None).cast("string"))
    return rows


def _with_members(per_customer: DataFrame, members: DataFrame) -> DataFrame:
    return join_customers(per_customer, T.member_dimension(members))


def with_short_ids(table: DataFrame) -> DataFrame:
    """``customer_id`` as ``short_id``, for queries that send the whole history over the network."""
    return table.withColumn("customer_id", C.short_id(F.col("customer_id")))


def with_long_ids(table: DataFrame) -> DataFrame:
    return table.withColumn("customer_id", C.long_id(F.col("customer_id")))


def customer_mart(purchases: DataFrame, articles: DataFrame, members: DataFrame, month) -> DataFrame:
    """Customer mart of one month (any day names it), prices as written."""
    m = month_end(month)
    rows = priced_rows(T.month_filter(purchases, m), articles, None, part_date=m)
    return _with_members(A.customer_month_aggregate(rows, part_date=m), members).select(*CUSTOMER_MART_COLUMNS)


def customer_mart_history(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, first_month=FIRST_MONTH
) -> DataFrame:
    """Customer mart of every month from ``first_month`` on, in one pass."""
    rows = priced_rows(with_short_ids(T.since_filter(purchases, first_month)), articles, None)
    return with_long_ids(_with_members(A.customer_month_aggregate(rows), with_short_ids(members)).select(*CUSTOMER_MART_COLUMNS))


def currency_mart(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, month, currency: str
) -> DataFrame:
    """Currency mart of one month: every price converted into ``currency`` first."""
    m, cur = month_end(month), currency.upper()
    rows = priced_rows(T.month_filter(purchases, m), articles, cur, part_date=m)
    return (
        _with_members(A.customer_month_aggregate(rows, part_date=m), members)
        .withColumn("dm_currency", F.lit(cur))
        .select(*CURRENCY_MART_COLUMNS)
    )


def currency_mart_history(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, currency: str, first_month=FIRST_MONTH
) -> DataFrame:
    """Currency mart of every month from ``first_month`` on, in one pass."""
    cur = currency.upper()
    rows = priced_rows(with_short_ids(T.since_filter(purchases, first_month)), articles, cur)
    mart = _with_members(A.customer_month_aggregate(rows), with_short_ids(members)).withColumn("dm_currency", F.lit(cur))
    return with_long_ids(mart.select(*CURRENCY_MART_COLUMNS))


def currency_mart_all_targets(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, month, currencies=CURRENCIES
) -> DataFrame:
    """One month's currency mart in each target currency from a single scan.

    Each purchase row gets its price in every target (a fixed, short list)
    before the article join and is multiplied after it, for one aggregate keyed
    by ``(dm_currency, customer_id)``.
    """
    m = month_end(month)
    typed = T.typed_purchases(T.month_filter(purchases, m))
    typed = typed.withColumn("prices", C.priced_in(list(currencies))).drop("price", "currency", "current_exchange_rate")
    typed = join_articles(typed, T.article_dimension(articles))
    rows = typed.select("*", F.inline("prices")).drop("prices")
    per_customer = rows.groupBy("dm_currency", "customer_id").agg(
        A.transaction_amount(), A.most_exp_article_id(), A.number_of_articles(), A.number_of_product_groups()
    )
    per_customer = per_customer.withColumn("part_date", F.lit(m))
    return _with_members(per_customer, members).select(*CURRENCY_MART_COLUMNS)


def loyalty_columns(rows: DataFrame, members: DataFrame, level, currency: str | Column) -> DataFrame:
    """Flags and final column order; ``level`` and ``currency`` may be per-row columns."""
    level_col = F.lit(level) if isinstance(level, int) else level
    joined = _with_members(rows, members)
    return (
        joined.withColumn("dm_currency", F.lit(currency))
        .withColumn("customer_loyality", C.loyalty_flag(F.col("loyal_months_nr"), level_col))
        .withColumn(
            "offer",
            C.offer_flag(F.col("customer_loyality"), F.col("club_member_status"), F.col("fashion_news_frequency")),
        )
        .select(*LOYALTY_MART_COLUMNS)
    )


def customer_months(purchases: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, part_date)`` pairs with purchases; reads two columns only."""
    return purchases.select(
        "customer_id", month_end_col(C.parse_day(F.col("t_dat"))).alias("part_date")
    ).distinct()


def loyalty_mart(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    month,
    currency: str,
    level: int,
    first_month=FIRST_MONTH,
) -> DataFrame:
    """Loyalty mart of one month from scratch (no stored history).

    The streak counts consecutive months with purchases ending at the month,
    from ``first_month`` on and at most ``level``: only the last ``level``
    months are scanned for it, and only their two key columns are read.
    """
    level = check_level(level)
    m, cur = month_end(month), currency.upper()
    rows = priced_rows(T.month_filter(purchases, m), articles, cur, part_date=m)
    per_customer = A.customer_month_aggregate(rows, favourite_group=True, part_date=m)
    start = max(add_months(m, -(level - 1)), month_end(first_month))
    if start <= m:
        streaks = (
            streak_window(customer_months(T.months_filter(purchases, start, m)))
            .where(F.col("part_date") == F.lit(m))
            .select("customer_id", "loyal_months_nr")
        )
        per_customer = per_customer.join(streaks, "customer_id", "left")
    else:
        per_customer = per_customer.withColumn("loyal_months_nr", F.lit(None).cast("int"))
    per_customer = per_customer.withColumn("loyal_months_nr", F.coalesce("loyal_months_nr", F.lit(0)).cast("int"))
    return loyalty_columns(per_customer, members, level, cur)


def loyalty_mart_history(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    currency: str,
    level: int,
    first_month=FIRST_MONTH,
) -> DataFrame:
    """Loyalty mart of every month from ``first_month`` on with true, uncapped streaks.

    One aggregate over the whole history, then one window over its
    customer-month rows gives every streak at once.
    """
    level = check_level(level)
    cur = currency.upper()
    rows = priced_rows(with_short_ids(T.since_filter(purchases, first_month)), articles, cur)
    per_month = streak_window(A.customer_month_aggregate(rows, favourite_group=True))
    return with_long_ids(loyalty_columns(per_month, with_short_ids(members), level, cur))


def loyalty_months(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    first,
    last,
    currency: str,
    level: int,
    *,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Loyalty mart rows of the consecutive months ``first`` .. ``last``.

    Month ``last - k`` is flagged against level ``level - k``.  Streaks start
    at ``first``; with ``seed`` (streaks stored for the month before
    ``first``), runs that start at ``first`` continue the stored streak.
    """
    lo, hi, cur = month_end(first), month_end(last), currency.upper()
    rows = priced_rows(T.months_filter(purchases, lo, hi), articles, cur)
    per_month = A.customer_month_aggregate(rows, favourite_group=True)
    if level == 1:
        per_month = per_month.withColumn("loyal_months_nr", F.lit(1))
    else:
        per_month = streak_window(per_month, seed=seed, seed_month=add_months(lo, -1) if seed is not None else None)
    month_level = F.lit(level) - (month_index_col(F.lit(hi)) - month_index_col(F.col("part_date")))
    return loyalty_columns(per_month, members, month_level, cur)


def offer_list(
    purchases: DataFrame, articles: DataFrame, members: DataFrame, month, currency: str, level: int
) -> DataFrame:
    """Customers of a month's cold-start loyalty mart who receive the offer."""
    mart = loyalty_mart(purchases, articles, members, month, currency, level)
    return mart.where(F.col("offer") == 1).select(
        "customer_id", "customer_group_by_age", "loyal_months_nr", "transaction_amount"
    )


def month_labels(purchases: DataFrame) -> DataFrame:
    """Every month with purchases, labelled by its last day, with the label of the month before."""
    months = purchases.select(month_end_col(C.parse_day(F.col("t_dat"))).alias("part_date")).distinct()
    return months.select("part_date", previous_month_end_col(F.col("part_date")).alias("previous_part_date"))


def unmatched_keys(purchases: DataFrame, articles: DataFrame, members: DataFrame) -> DataFrame:
    """Per month: purchase rows, rows of customers missing from members, rows of uncatalogued articles.

    Purchases are first counted per ``(month, customer)`` and per
    ``(month, article key)``, so the dimension joins see pre-aggregated rows and
    a hot customer or article cannot skew them.
    """
    labelled = purchases.select(
        month_end_col(C.parse_day(F.col("t_dat"))).alias("part_date"),
        "customer_id",
        C.article_key(F.col("article_id")).alias("article_key"),
    )
    known_customers = members.select("customer_id", F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    by_customer = (
        labelled.groupBy("part_date", "customer_id")
        .count()
        .join(known_customers, "customer_id", "left")
        .groupBy("part_date")
        .agg(
            F.sum("count").cast("bigint").alias("purchase_rows"),
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("count"))), F.lit(0))
            .cast("bigint")
            .alias("unknown_customer_rows"),
        )
    )
    known_articles = (
        articles.select(F.col("article_id").alias("article_key"), F.lit(True).alias("_known"))
        .dropDuplicates(["article_key"])
    )
    by_article = (
        labelled.groupBy("part_date", "article_key")
        .count()
        .join(known_articles, "article_key", "left")
        .groupBy("part_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("count"))), F.lit(0))
            .cast("bigint")
            .alias("unknown_article_rows")
        )
    )
    return by_customer.join(by_article, "part_date", "left").select(
        "part_date",
        "purchase_rows",
        "unknown_customer_rows",
        F.coalesce("unknown_article_rows", F.lit(0)).cast("bigint").alias("unknown_article_rows"),
    )


# --- the marts over one data folder ------------------------------------------------------------


def customer_mart_from_tables(spark: SparkSession, root: str, month="2019-07-31") -> DataFrame:
    t = T.Tables(spark, root)
    return customer_mart(t.purchases, t.articles, t.members, month)


def currency_mart_from_tables(spark: SparkSession, root: str, month="2019-08-31", currency="BYN") -> DataFrame:
    t = T.Tables(spark, root)
    return currency_mart(t.purchases, t.articles, t.members, month, currency)


def loyalty_mart_from_tables(
    spark: SparkSession, root: str, month="2019-08-31", currency="BYN", level=4
) -> DataFrame:
    t = T.Tables(spark, root)
    return loyalty_mart(t.purchases, t.articles, t.members, month, currency, level)


def customer_mart_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = T.Tables(spark, root)
    return customer_mart_history(t.purchases, t.articles, t.members)


def currency_mart_history_from_tables(spark: SparkSession, root: str, currency="EUR") -> DataFrame:
    t = T.Tables(spark, root)
    return currency_mart_history(t.purchases, t.articles, t.members, currency)


def loyalty_mart_history_from_tables(spark: SparkSession, root: str, currency="BYN", level=3) -> DataFrame:
    t = T.Tables(spark, root)
    return loyalty_mart_history(t.purchases, t.articles, t.members, currency, level)


def currency_mart_all_targets_from_tables(spark: SparkSession, root: str, month="2019-08-31") -> DataFrame:
    t = T.Tables(spark, root)
    return currency_mart_all_targets(t.purchases, t.articles, t.members, month)


def offer_list_from_tables(spark: SparkSession, root: str, month="2019-08-31", currency="BYN", level=4) -> DataFrame:
    t = T.Tables(spark, root)
    return offer_list(t.purchases, t.articles, t.members, month, currency, level)


def month_labels_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return month_labels(T.Tables(spark, root).purchases)


def unmatched_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = T.Tables(spark, root)
    return unmatched_keys(t.purchases, t.articles, t.members)
