"""Articles to fill the loyalty offer with: what each customer on the list is most likely to buy next.

A next purchase either repeats an article that the customer has had before, or
is one of the month's articles from a product group that the customer likes:

    repeats * days_with_article / days
    + (1 - repeats) * (days_in_group + PRIOR * group_share) / (days + PRIOR) * article_share_in_group

``repeats`` is how much more often the month's purchases repeated an earlier article
than the best-seller shares of those articles explain.  Shares count the month's
different buyers, so a shared store account weighs no more than anybody else.  Customers with a short history lean towards what everybody buys.

Only articles that can be among the best are scored for a customer: their own,
the best sellers of their own groups and the best sellers of all.  Any other
article has enough better ones before it, so the result is that of a full search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.functions.months import month_start
from martlet.operators.joins import join_articles
from martlet.plans.marts import offer_list
from martlet.sources import tables as T
from martlet.sources.paths import shared_folder

PRIOR = 100.0
ARTICLE = ["article_key", "product_group_name"]


def best_sellers(bought: DataFrame) -> DataFrame:
    """Per article its share of its group's buyers and its group's share of all, as ``in_group`` and ``group_share``."""
    sold = bought.select("customer_id", *ARTICLE).distinct().groupBy(*ARTICLE).agg(F.count(F.lit(1)).alias("buyers"))
    groups = sold.groupBy("product_group_name").agg(F.sum("buyers").alias("group_buyers"))
    everything = groups.agg(F.sum("group_buyers").alias("all_buyers"))
    groups = groups.crossJoin(F.broadcast(everything))
    return sold.join(groups, "product_group_name").select(
        *ARTICLE, "buyers", (F.col("buyers") / F.col("group_buyers")).alias("in_group"), (F.col("group_buyers") / F.col("all_buyers")).alias("group_share")
    )


def repeat_share(own: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row, ``repeats``: the share of purchases drawn from earlier articles rather than from the best sellers.

    If it is r, a purchase repeats an article with chance r + (1 - r) * e, where
    e is the share that the customer's earlier articles have among all buyers.
    """
    known = F.col("article_days") > F.col("month_days")
    rows = own.join(sellers.select("article_key", (F.col("in_group") * F.col("group_share")).alias("share")), "article_key", "left")
    each = rows.groupBy("customer_id").agg(
        F.sum("month_days").alias("bought"), F.sum(F.when(known, F.col("month_days"))).alias("repeated"), F.sum(F.when(known, F.col("share"))).alias("share")
    )
    seen, expected = (F.sum(x) / F.sum("bought") for x in ("repeated", F.col("bought") * F.col("share")))
    return each.where("repeated is not null and bought > 0").agg(F.coalesce(F.greatest((seen - expected) / (1 - expected), F.lit(0.0)), F.lit(0.0)).alias("repeats"))


def likely_articles(customers: DataFrame, bought: DataFrame, month, n: int) -> DataFrame:
    """The ``n`` likeliest next articles of every row of ``customers``.

    ``bought`` has ``customer_id, day, article_key, product_group_name`` up to the
    end of ``month``.  Articles that are equally likely are ordered by their number.
    """
    shared_folder(bought.sparkSession)
    in_month = F.col("day") >= F.lit(month_start(month))
    sellers = best_sellers(bought.where(in_month)).checkpoint()
    own = bought.join(customers, "customer_id", "left_semi").distinct().groupBy("customer_id", *ARTICLE)
    own = own.agg(F.count(F.lit(1)).alias("article_days"), F.count_if(in_month).alias("month_days")).checkpoint()
    own_groups = own.groupBy("customer_id", "product_group_name").agg(F.sum("article_days").alias("group_days"))
    totals = own.groupBy("customer_id").agg(F.sum("article_days").alias("days"))
    repeats = repeat_share(own, sellers)

    best = [F.desc("buyers"), F.asc("article_key")]
    of_group = sellers.withColumn("place", F.row_number().over(Window.partitionBy("product_group_name").orderBy(*best))).where(F.col("place") <= n)
    # One row with n articles.
    of_all = sellers.orderBy(*best).limit(n).agg(F.collect_list(F.struct(*ARTICLE)).alias("articles"))
    candidates = (
        own.select("customer_id", *ARTICLE)
        .union(own_groups.join(of_group, "product_group_name").select("customer_id", *ARTICLE))
        .union(customers.crossJoin(F.broadcast(of_all)).select("customer_id", F.inline("articles")))
        .distinct()
    )
    shares = sellers.select("article_key", "in_group", "group_share")
    rows = candidates.join(shares, "article_key", "left").join(own.drop("product_group_name"), ["customer_id", "article_key"], "left")
    rows = rows.join(own_groups, ["customer_id", "product_group_name"], "left").join(totals, "customer_id", "left")
    rows = rows.crossJoin(F.broadcast(repeats)).fillna(0)
    again = F.when(F.col("days") > 0, F.col("article_days") / F.col("days")).otherwise(0.0)
    new = (F.col("group_days") + PRIOR * F.col("group_share")) / (F.col("days") + PRIOR) * F.col("in_group")
    rows = rows.withColumn("likelihood", F.col("repeats") * again + (1 - F.col("repeats")) * new)
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("likelihood"), "article_key"))
    return rows.withColumn("place", place).where(F.col("place") <= n).select(
        "customer_id", "place", F.col("article_key").alias("article_id"), "product_group_name", (F.col("article_days") > 0).alias("bought_before"), "likelihood"
    )


def catalogued_purchases(purchases: DataFrame, articles: DataFrame, month) -> DataFrame:
    """Purchases up to the end of ``month`` of articles that are still in the catalogue and have a product group."""
    rows = T.months_filter(purchases, FIRST_MONTH, month).select(
        "customer_id", C.parse_day(F.col("t_dat")).alias("day"), C.article_key(F.col("article_id")).alias("article_key")
    )
    return join_articles(rows, T.article_dimension(articles)).where("product_group_name is not null")


def offer_recommendations(purchases: DataFrame, articles: DataFrame, members: DataFrame, month, currency: str, level: int, n: int = 12) -> DataFrame:
    """``n`` articles for every customer who receives the loyalty offer of ``month``, likeliest first."""
    customers = offer_list(purchases, articles, members, month, currency, level).select("customer_id")
    shared_folder(purchases.sparkSession)
    return likely_articles(customers.checkpoint(), catalogued_purchases(purchases, articles, month), month, n)


def offer_recommendations_from_tables(spark: SparkSession, root: str, month="2019-08-31", currency="BYN", level=4, n=12) -> DataFrame:
    t = T.Tables(spark, root)
    return offer_recommendations(t.purchases, t.articles, t.members, month, currency, level, n)
