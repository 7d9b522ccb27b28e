"""Single measures and building blocks of the marts, over the whole purchase history.

Each function here exposes one step of the marts on its own: a measure per
customer and month, a dimension as the marts see it, a typed scan, a join or a
conversion.  They share the code of the marts, so a measure computed alone
equals the same column of a mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import columns as C
from martlet.operators import aggregate as A
from martlet.operators.joins import join_articles, join_customers
from martlet.operators.streaks import streak_window
from martlet.plans import marts as M
from martlet.sources import tables as T
from martlet import FIRST_MONTH


def _monthly(purchases: DataFrame) -> DataFrame:
    """Typed purchases of the whole table, labelled by month."""
    return A.label_month(T.typed_purchases(purchases))


def purchase_count(purchases: DataFrame) -> DataFrame:
    return _monthly(purchases).groupBy(*A.KEYS).agg(A.number_of_articles())


def purchase_amount(purchases: DataFrame) -> DataFrame:
    rows = A.with_dm_price(_monthly(purchases), None)
    return rows.groupBy(*A.KEYS).agg(A.transaction_amount())


def distinct_product_groups(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    rows = join_articles(_monthly(purchases), T.article_dimension(articles))
    return rows.groupBy(*A.KEYS).agg(A.number_of_product_groups())


def most_expensive_article(purchases: DataFrame, currency: str) -> DataFrame:
    rows = A.with_dm_price(_monthly(purchases), currency.upper())
    return rows.groupBy(*A.KEYS).agg(A.most_exp_article_id())


def most_frequent_product_group(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    rows = join_articles(_monthly(purchases), T.article_dimension(articles))
    return rows.groupBy(*A.KEYS).agg(A.most_freq_product_group_name())


def loyalty_streak_window(purchases: DataFrame, first_month=FIRST_MONTH) -> DataFrame:
    """True, uncapped streak of every customer and month with purchases from ``first_month`` on."""
    return streak_window(M.customer_months(T.since_filter(purchases, first_month))).select(
        "part_date", "customer_id", "loyal_months_nr"
    )


def month_articles(purchases: DataFrame, articles: DataFrame, month) -> DataFrame:
    """Purchases of a month with their product group; uncatalogued articles keep a NULL group."""
    raw = T.month_filter(purchases, month).withColumn("article_key", C.article_key(F.col("article_id")))
    return join_articles(raw, T.article_dimension(articles)).select(
        "t_dat", "customer_id", "article_id", "price", "product_group_name"
    )


def month_customers(purchases: DataFrame, members: DataFrame, month) -> DataFrame:
    """Member attributes of each customer who bought in a month; unknown customers keep NULLs."""
    buyers = T.month_filter(purchases, month).select("customer_id").distinct()
    return join_customers(buyers, T.member_dimension(members)).select(
        "customer_id", "customer_group_by_age", "club_member_status", "fashion_news_frequency"
    )


def mart_inputs(purchases: DataFrame, month) -> DataFrame:
    """The purchase columns the marts use, typed, for one month: day, customer, article, price, currency, rates."""
    return T.typed_purchases(T.month_filter(purchases, month)).select(
        "t_dat", "customer_id", "article_id", "article_key", "price", "currency", "current_exchange_rate"
    )


def exchange_rates(purchases: DataFrame, currency: str) -> DataFrame:
    return purchases.select(
        "t_dat",
        "customer_id",
        "article_id",
        "currency",
        "current_exchange_rate",
        C.exchange_rate(F.col("current_exchange_rate"), currency.upper()).alias("rate"),
    )


def converted_prices(purchases: DataFrame, currency: str) -> DataFrame:
    return purchases.select(
        "t_dat",
        "customer_id",
        "article_id",
        "currency",
        "price",
        C.convert_price(
            C.parse_price(F.col("price")), F.col("currency"), F.col("current_exchange_rate"), currency.upper()
        ).alias("dm_price"),
    )


def age_groups(members: DataFrame) -> DataFrame:
    return members.select("customer_id", "age", C.age_group(F.col("age")).alias("customer_group_by_age"))


def stored_loyalty_flags(mart_store: DataFrame, level: int) -> DataFrame:
    rows = mart_store.where(F.col("mart") == "loyalty")
    return rows.select(
        "dm_currency",
        "part_date",
        "customer_id",
        "loyal_months_nr",
        C.loyalty_flag(F.col("loyal_months_nr"), level).alias("customer_loyality"),
    )


def stored_offer_flags(mart_store: DataFrame, members: DataFrame, level: int) -> DataFrame:
    rows = stored_loyalty_flags(mart_store, level)
    joined = join_customers(rows, T.member_dimension(members))
    return joined.select(
        "dm_currency",
        "part_date",
        "customer_id",
        C.offer_flag(F.col("customer_loyality"), F.col("club_member_status"), F.col("fashion_news_frequency")).alias(
            "offer"
        ),
    )


# --- over one data folder ------------------------------------------------------------------------


def purchase_count_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return purchase_count(T.Tables(spark, root).purchases)


def purchase_amount_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return purchase_amount(T.Tables(spark, root).purchases)


def distinct_product_groups_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = T.Tables(spark, root)
    return distinct_product_groups(t.purchases, t.articles)


def most_expensive_article_from_tables(spark: SparkSession, root: str, currency="USD") -> DataFrame:
    return most_expensive_article(T.Tables(spark, root).purchases, currency)


def most_frequent_product_group_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t = T.Tables(spark, root)
    return most_frequent_product_group(t.purchases, t.articles)


def loyalty_streak_window_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_streak_window(T.Tables(spark, root).purchases)


def month_filter_from_tables(spark: SparkSession, root: str, day="2019-08-31") -> DataFrame:
    return T.month_filter(T.Tables(spark, root).purchases, day)


def join_articles_from_tables(spark: SparkSession, root: str, month="2019-08-31") -> DataFrame:
    t = T.Tables(spark, root)
    return month_articles(t.purchases, t.articles, month)


def join_customers_from_tables(spark: SparkSession, root: str, month="2019-08-31") -> DataFrame:
    t = T.Tables(spark, root)
    return month_customers(t.purchases, t.members, month)


def exchange_rate_lookup_from_tables(spark: SparkSession, root: str, currency="BYN") -> DataFrame:
    return exchange_rates(T.Tables(spark, root).purchases, currency)


def convert_currency_from_tables(spark: SparkSession, root: str, currency="BYN") -> DataFrame:
    return converted_prices(T.Tables(spark, root).purchases, currency)


def age_group_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return age_groups(T.Tables(spark, root).members)


def member_dimension_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.member_dimension(T.Tables(spark, root).members)


def article_dimension_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.article_dimension(T.Tables(spark, root).articles)


def purchase_scan_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.purchase_scan(T.Tables(spark, root).purchases)


def positional_purchase_scan_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.positional_purchases(T.Tables(spark, root).purchases)


def project_inputs_from_tables(spark: SparkSession, root: str, month="2019-08-31") -> DataFrame:
    return mart_inputs(T.Tables(spark, root).purchases, month)


def loyalty_flag_from_tables(spark: SparkSession, root: str, level=3) -> DataFrame:
    return stored_loyalty_flags(T.Tables(spark, root).mart_store, level)


def offer_flag_from_tables(spark: SparkSession, root: str, level=3) -> DataFrame:
    t = T.Tables(spark, root)
    return stored_offer_flags(t.mart_store, t.members, level)
