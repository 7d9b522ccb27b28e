"""Product groups that customers buy together, and the order in which they come to buy from them.

Both jobs reduce purchases to a few product groups per customer first and hand
these to Spark's own pattern miners, which deal the search over tasks by group or
by the beginning of a path.  The least share is turned into a whole number of
baskets or customers, so that rounding decides about no pattern.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.functions.months import month_end_col
from martlet.operators.joins import join_articles
from martlet.sources import tables as T
from martlet.sources.paths import shared_folder

BASKET_SCHEMA = "product_groups array<string>, baskets bigint, share double, lift double"
PATH_SCHEMA = "path array<string>, customers bigint, share double, next_share double"


def group_days(purchases: DataFrame, articles: DataFrame, first_month=FIRST_MONTH) -> DataFrame:
    """``customer_id, day, product_group_name`` of all purchases from ``first_month`` on that have a product group."""
    rows = T.since_filter(purchases, first_month).select(
        "customer_id", C.parse_day(F.col("t_dat")).alias("day"), C.article_key(F.col("article_id")).alias("article_key")
    )
    return join_articles(rows, T.article_dimension(articles)).where("product_group_name is not null").drop("article_key")


def support(least_share: float, n: int) -> float:
    """A share just below the least whole number of rows that makes up ``least_share`` of ``n``."""
    least = max(ceil(Fraction(str(least_share)) * n), 1)
    return (least - 0.5) / n


def groups_bought_together(purchases: DataFrame, articles: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more product groups that at least ``least_share`` of the monthly baskets hold.

    A basket is what one customer buys from in one calendar month.  ``lift``
    compares a set's share with that expected if its groups were bought apart
    from each other.
    """
    spark = purchases.sparkSession
    shared_folder(spark)
    rows = group_days(purchases, articles).groupBy("customer_id", month_end_col(F.col("day")).alias("part_date"))
    baskets = rows.agg(F.collect_set("product_group_name").alias("items")).select("items").checkpoint()
    n = baskets.count()
    if not n:
        return spark.createDataFrame([], BASKET_SCHEMA)
    found = FPGrowth(itemsCol="items", minSupport=support(least_share, n)).fit(baskets).freqItemsets.checkpoint()
    # One entry per product group.
    single = found.where("size(items) = 1").agg(F.map_from_entries(F.collect_list(F.struct(F.expr("items[0]"), F.col("freq") / F.lit(n)))).alias("single"))
    expected = F.aggregate("product_groups", F.lit(1.0), lambda share, group: share * F.element_at("single", group))
    sets = found.where("size(items) > 1").select(F.array_sort("items").alias("product_groups"), F.col("freq").alias("baskets"))
    sets = sets.withColumn("share", F.col("baskets") / F.lit(n)).crossJoin(F.broadcast(single))
    return sets.select("product_groups", "baskets", "share", (F.col("share") / expected).alias("lift"))


def group_entry_paths(purchases: DataFrame, articles: DataFrame, least_share: float = 0.02) -> DataFrame:
    """Product groups in the order in which at least ``least_share`` of the customers first bought from them.

    Groups entered on one day have no order among them, and others may be entered
    in between.  ``next_share`` is the share of customers who go on to the last
    group among those who followed the path so far.
    """
    spark = purchases.sparkSession
    shared_folder(spark)
    entries = group_days(purchases, articles).groupBy("customer_id", "product_group_name").agg(F.min("day").alias("day"))
    days = entries.groupBy("customer_id", "day").agg(F.collect_list("product_group_name").alias("groups"))
    orders = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("day", "groups"))).alias("days"))
    orders = orders.select(F.col("days.groups").alias("sequence")).checkpoint()
    n = orders.count()
    if not n:
        return spark.createDataFrame([], PATH_SCHEMA)
    longest = entries.select("product_group_name").distinct().count()
    miner = PrefixSpan(minSupport=support(least_share, n), maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(orders)
    # Patterns with several groups at one place are of no use here.
    paths = found.where("forall(sequence, groups -> size(groups) = 1)").select(F.flatten("sequence").alias("path"), F.col("freq").alias("customers"))
    paths = paths.checkpoint()
    before = paths.select(F.col("path").alias("before"), F.col("customers").alias("followed"))
    longer = paths.where("size(path) > 1").withColumn("before", F.expr("slice(path, 1, size(path) - 1)"))
    return longer.join(before, "before").select(
        "path", "customers", (F.col("customers") / F.lit(n)).alias("share"), (F.col("customers") / F.col("followed")).alias("next_share")
    )


def groups_bought_together_from_tables(spark: SparkSession, root: str, least_share=0.01) -> DataFrame:
    t = T.Tables(spark, root)
    return groups_bought_together(t.purchases, t.articles, least_share)


def group_entry_paths_from_tables(spark: SparkSession, root: str, least_share=0.02) -> DataFrame:
    t = T.Tables(spark, root)
    return group_entry_paths(t.purchases, t.articles, least_share)
