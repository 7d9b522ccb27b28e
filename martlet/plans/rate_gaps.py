"""Conversion of purchases that come without a usable exchange rate.

Every day and currency gets one rate, the one most of its purchases carry.  A
purchase without a rate takes that of the latest day so far.  The table of daily
rates has one row per day and currency, so carrying rates forward costs a small
window and purchases are joined by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import columns as C


def last_known_rates(rates: DataFrame) -> DataFrame:
    """``t_dat, currency, day_rate, day``: the latest daily rate up to each day, from ``t_dat, currency, rate`` per purchase."""
    counts = rates.groupBy("t_dat", "currency", "rate").agg(F.count("*").alias("n"))
    known = F.when(F.col("rate").isNotNull(), F.struct("n", "rate"))
    days = counts.groupBy("t_dat", "currency").agg(F.max(known)["rate"].alias("rate"))
    so_far = Window.partitionBy("currency").orderBy("t_dat")
    last = F.last(F.when(F.col("rate").isNotNull(), F.struct("rate", "t_dat")), ignorenulls=True).over(so_far)
    return days.select("t_dat", "currency", last["rate"].alias("day_rate"), last["t_dat"].alias("day"))


def convert_with_last_rate(purchases: DataFrame, currency: str) -> DataFrame:
    """Each purchase's price in ``currency`` and the day of the rate it was converted with.

    A purchase in that currency keeps its price and has no rate day; one for which
    no rate is known yet has neither price nor day.
    """
    target = F.lit(currency.upper())
    rated = purchases.withColumn("rate", C.exchange_rate(F.col("current_exchange_rate"), currency))
    rows = rated.join(last_known_rates(rated.where(F.col("currency") != target)), ["t_dat", "currency"], "left")
    price, own = C.parse_price(F.col("price")), F.col("currency") == target
    converted = F.when(own, price).otherwise(price * F.coalesce("rate", "day_rate")).cast(C.CONVERTED_PRICE_TYPE)
    day = F.when(own, None).when(F.col("rate").isNotNull(), F.col("t_dat")).otherwise(F.col("day"))
    return rows.select(
        "t_dat", "customer_id", "article_id", "currency", "price", converted.alias("dm_price"), C.parse_day(day).alias("rate_date")
    )
