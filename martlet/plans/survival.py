"""How long purchase streaks last, with those still running taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet import FIRST_MONTH
from martlet.functions.months import month_index_col
from martlet.operators.streaks import streak_window
from martlet.plans.marts import customer_months
from martlet.sources import tables as T


def whole_streaks(months: DataFrame) -> DataFrame:
    """``customer_id, last_month, length`` of every unbroken run among distinct ``customer_id, part_date`` rows."""
    runs = streak_window(months).withColumn("run", month_index_col(F.col("part_date")) - F.col("loyal_months_nr"))
    return runs.groupBy("customer_id", "run").agg(F.max("part_date").alias("last_month"), F.max("loyal_months_nr").alias("length")).drop("run")


def streak_survival(purchases: DataFrame, first_month=FIRST_MONTH) -> DataFrame:
    """Per length in months: streaks that reached it, ended there or still run, and the chance to last longer.

    A streak that lasts into the last month of all may go on; it counts among the
    streaks at risk up to its length and never as ended.
    """
    streaks = whole_streaks(customer_months(T.since_filter(purchases, first_month)))
    lengths = streaks.groupBy("last_month", "length").agg(F.count("*").alias("n"))
    # From here on there is one row per month and length at most.
    running = F.col("last_month") == F.max("last_month").over(Window.partitionBy())
    lengths = lengths.select("length", "n", running.alias("running")).groupBy("length").agg(
        *(F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name) for name, which in (("ended", ~F.col("running")), ("running", F.col("running"))))
    )
    every = lengths.agg(F.max("length").alias("longest")).where("longest > 0").select(F.explode(F.sequence(F.lit(1), "longest")).alias("length"))
    counts = every.join(lengths, "length", "left").na.fill(0)
    at_risk = F.sum(F.col("ended") + F.col("running")).over(Window.orderBy(F.desc("length")))
    counts = counts.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("length"))
    return counts.select(F.col("length").alias("months"), "at_risk", "ended", "running", survival.alias("survival"))


def streak_survival_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return streak_survival(T.Tables(spark, root).purchases)
