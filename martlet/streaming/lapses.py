"""Win-back alerts kept current while purchases arrive.

The stream keeps, per customer, the set of months with purchases.  That state is
bounded by the calendar, and a customer with very many purchases sends one set
per task.  Each batch writes the sets that it changed under its batch id, so a
batch repeated after a stop replaces its own rows and counts nothing twice.

Alerts are derived from the latest sets.  A late purchase can lengthen a streak or
join two, and a new month makes older streaks lapse without any purchase of their
customers; nothing that was derived before has to be taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.functions.months import month_end_col
from martlet.plans.survival import whole_streaks
from martlet.sources import tables as T
from martlet.streaming.words import batch_writer

MONTHS_SCHEMA = "customer_id string, months array<date>, batch_id bigint"


def start_purchase_month_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = 4, available_now: bool = True
) -> StreamingQuery:
    """Keep the months with purchases of every customer in ``sink`` while files land in ``landing``."""
    rows = spark.readStream.schema(T.PURCHASES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    month = month_end_col(C.parse_day(F.col("t_dat")))
    months = T.since_filter(rows, FIRST_MONTH).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    writer = months.writeStream.outputMode("update").foreachBatch(batch_writer(sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_lapse_alerts(spark: SparkSession, sink: str, shortest: int = 3) -> DataFrame:
    """Streaks of ``shortest`` months or more that have broken off, and the month in which the customer came back."""
    latest = spark.read.schema(MONTHS_SCHEMA).parquet(sink).groupBy("customer_id").agg(F.max_by("months", "batch_id").alias("months"))
    streaks = whole_streaks(latest.select("customer_id", F.explode("months").alias("part_date")))
    following = F.lead(F.struct("last_month", "length")).over(Window.partitionBy("customer_id").orderBy("last_month"))
    returned = F.last_day(F.add_months(following["last_month"], 1 - following["length"]))
    newest = latest.agg(F.max(F.array_max("months")).alias("newest"))
    alerts = streaks.withColumn("returned_date", returned).crossJoin(F.broadcast(newest))
    return alerts.where((F.col("length") >= shortest) & (F.col("last_month") < F.col("newest"))).select(
        "customer_id", F.col("last_month").alias("last_part_date"), F.col("length").alias("loyal_months_nr"), "returned_date"
    )
