"""Questions answered from small stored summaries: price bands and shared customers.

Purchases are read once.  Each summary is a sketch whose size does not grow with
the purchases behind it, and sketches combine: those of several months into one
price distribution, those of two audiences into the customers they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions.months import month_end_col
from martlet.plans.baskets import group_days
from martlet.plans.marts import priced_rows
from martlet.sources import tables as T
from martlet.sources.paths import fresh_folder

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
PRICE_SKETCH_SIZE = 1000
"""Keeps ranks within about 0.3 % of the true ones."""
CUSTOMER_SKETCH_BITS = 16
"""Audiences of up to 2^16 customers are exact, larger ones within about 0.4 % (one standard error)."""


def write_price_summaries(purchases: DataFrame, articles: DataFrame, currency: str, path: str, first_month=FIRST_MONTH) -> None:
    """Store the number and distribution of prices in ``currency`` per month and product group."""
    rows = priced_rows(T.since_filter(purchases, first_month), articles, currency.upper()).where("product_group_name is not null")
    summary = rows.groupBy("part_date", "product_group_name").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(F.col("dm_price").cast("double"), PRICE_SKETCH_SIZE).alias("prices")
    )
    summary.write.mode("overwrite").parquet(path)


def price_quantiles(spark: SparkSession, path: str, first_month=FIRST_MONTH) -> DataFrame:
    """Price quantiles of every product group and range of successive months, from the stored summaries."""
    summaries = spark.read.parquet(path)
    first = F.last_day(F.lit(first_month).cast("date"))
    months = F.sequence(F.trunc(first, "month"), F.trunc(F.max("part_date"), "month"), F.expr("interval 1 month"))
    months = summaries.agg(F.transform(months, F.last_day).alias("months")).where("months is not null")
    # One row per range; their number depends on the calendar alone.
    ranges = months.select("months", F.explode("months").alias("from_date")).select("from_date", F.explode("months").alias("to_date"))
    ranges = F.broadcast(ranges.where("from_date <= to_date"))
    merged = summaries.join(ranges, F.col("part_date").between(F.col("from_date"), F.col("to_date")))
    merged = merged.groupBy("product_group_name", "from_date", "to_date").agg(
        F.sum("n").alias("number_of_articles"), F.kll_merge_agg_double("prices", PRICE_SKETCH_SIZE).alias("prices")
    )
    values = (F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items())
    return merged.select("product_group_name", "from_date", "to_date", "number_of_articles", *values)


def write_audiences(purchases: DataFrame, articles: DataFrame, path: str, first_month=FIRST_MONTH) -> None:
    """Store a summary of the customers of every month and of every product group."""

    def summary(rows: DataFrame, kind: str, name: Column) -> DataFrame:
        keys = [F.lit(kind).alias("kind"), name.alias("name")]
        return rows.groupBy(*keys).agg(F.theta_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"))

    since = T.since_filter(purchases, first_month)
    months = summary(since, "month", month_end_col(F.col("t_dat")).cast("string"))
    groups = summary(group_days(purchases, articles, first_month), "group", F.col("product_group_name"))
    months.union(groups).write.mode("overwrite").parquet(path)


def audience_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Size of any two stored audiences and the number of customers they share."""
    audiences = spark.read.parquet(path).withColumn("place", F.struct(F.col("kind") == "group", "name"))
    first, second = (audiences.select(*(F.col(c).alias(f"{side}_{c}") for c in audiences.columns)) for side in ("first", "second"))
    pairs = first.join(second, F.col("first_place") < F.col("second_place"))
    sizes = [F.theta_sketch_estimate(f"{side}_customers") for side in ("first", "second")]
    shared = F.theta_sketch_estimate(F.theta_intersection("first_customers", "second_customers"))
    return pairs.select(
        "first_kind",
        "first_name",
        "second_kind",
        "second_name",
        *(size.alias(f"{side}_customers") for side, size in zip(("first", "second"), sizes)),
        shared.alias("shared_customers"),
    )


def group_price_quantiles_from_tables(spark: SparkSession, root: str, currency="BYN") -> DataFrame:
    """Store the summaries of the whole history, then answer every range from them."""
    t, path = T.Tables(spark, root), fresh_folder(spark, "price-summaries")
    write_price_summaries(t.purchases, t.articles, currency, path)
    return price_quantiles(spark, path)


def audience_overlap_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary per audience, then compare all of them."""
    t, path = T.Tables(spark, root), fresh_folder(spark, "audiences")
    write_audiences(t.purchases, t.articles, path)
    return audience_overlap(spark, path)
