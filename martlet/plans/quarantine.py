"""Check of the sales export before a mart run.

A mart run fails on a purchase whose day, price or needed exchange rate does
not parse.  Here such rows are set aside with their reason, and the others are
written as they are, ready for the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import columns as C
from martlet.sources import tables as T
from martlet.sources.paths import fresh_folder

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
IN_BRACES = r"(?s)^\s*\{.*\}\s*\z"


def rejection_reason(currency: str) -> Column:
    """``date``, ``price`` or ``rate``, the first that keeps a purchase out of a mart in ``currency``; else NULL."""
    day, price, rates = F.col("t_dat"), F.col("price"), F.col("current_exchange_rate")
    good_day = day.rlike(ISO_DAY) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    good_price = price.rlike(NUMBER) & price.try_cast(C.PRICE_TYPE).isNotNull()
    has_rate = rates.rlike(IN_BRACES) & C.exchange_rate(rates, currency).isNotNull()
    good_rate = F.col("currency").eqNullSafe(currency.upper()) | has_rate

    def fails(passed: Column) -> Column:
        return ~F.coalesce(passed, F.lit(False))

    return F.when(fails(good_day), "date").when(fails(good_price), "price").when(fails(good_rate), "rate")


def quarantine_purchases(purchases: DataFrame, currency: str, accepted: str, rejected: str) -> DataFrame:
    """Write good rows to ``accepted`` and the others, with ``reason``, to ``rejected``; return the latter."""
    spark = purchases.sparkSession
    checked = purchases.withColumn("reason", rejection_reason(currency))
    checked.where("reason is null").drop("reason").write.parquet(accepted)
    checked.where("reason is not null").write.parquet(rejected)
    return spark.read.schema(checked.schema).parquet(rejected)


def purchase_quarantine_from_tables(spark: SparkSession, root: str, currency="BYN") -> DataFrame:
    """Checks the purchases into two fresh folders under the shared checkpoint folder."""
    paths = (fresh_folder(spark, name) for name in ("accepted-purchases", "rejected-purchases"))
    return quarantine_purchases(T.Tables(spark, root).purchases, currency, *paths)
