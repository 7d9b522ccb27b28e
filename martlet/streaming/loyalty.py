"""The loyalty mart kept current while purchases arrive as a stream.

Each micro-batch of purchases (in arrival order) is reduced to partial
measures per ``(part_date, customer_id, product_group_name)``: a row count, a
price sum and the best ``(-price, day, article id)`` struct.  Partials merge by
addition and minimum, so they are appended under the batch id (a retried batch
replaces its own folder and is never counted twice).  The batch then rebuilds
every month of the customers it touched from all their partials: measures,
true streaks from the first month, flags and member columns, written under the
same batch id.  A late row therefore revises its own month and the streaks and
flags of the customer's later months.  The current mart takes, per customer
and month, the row of the latest batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet import FIRST_MONTH
from martlet.functions import columns as C
from martlet.operators import aggregate as A
from martlet.operators.streaks import streak_window
from martlet.plans import marts as M
from martlet.sources import tables as T

PARTIALS_SCHEMA = (
    "part_date date, customer_id string, product_group_name string, n bigint, amount decimal(38,17), "
    "best struct<neg_price:decimal(28,17),t_dat:date,article_id:string>, bucket int, batch_id bigint"
)
BUCKETS = 64
"""Partials are stored in this many customer-hash buckets; a batch reads only the buckets it touched."""


def partial_measures(purchases: DataFrame, articles: DataFrame, currency: str, first_month=FIRST_MONTH) -> DataFrame:
    """Mergeable partial measures of a set of purchase rows."""
    rows = M.priced_rows(T.since_filter(purchases, first_month), articles, currency.upper())
    return rows.groupBy("part_date", "customer_id", "product_group_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("dm_price").cast(C.AMOUNT_TYPE).alias("amount"),
        F.min(
            F.struct(
                (-F.col("dm_price")).alias("neg_price"), F.col("t_dat").alias("t_dat"), F.col("article_id").alias("article_id")
            )
        ).alias("best"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Customer-month measures from partials of any number of batches."""
    per_group = partials.groupBy("part_date", "customer_id", "product_group_name").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.min("best").alias("best")
    )
    favourite = F.when(F.col("product_group_name").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("product_group_name").alias("g")))
    return per_group.groupBy(*A.KEYS).agg(
        F.sum("amount").cast(C.AMOUNT_TYPE).alias("transaction_amount"),
        F.min("best").getField("article_id").alias("most_exp_article_id"),
        F.sum("n").cast("bigint").alias("number_of_articles"),
        F.count("product_group_name").cast("bigint").alias("number_of_product_groups"),
        F.min(favourite).getField("g").alias("most_freq_product_group_name"),
    )


def loyalty_from_partials(partials: DataFrame, members: DataFrame, currency: str, level: int) -> DataFrame:
    per_month = streak_window(merge_partials(partials))
    return M.loyalty_columns(per_month, members, level, currency.upper())


def batch_writer(partials_path: str, marts_path: str, articles: DataFrame, members: DataFrame, currency: str, level: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (
            partial_measures(batch, articles, currency)
            .withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        # One file per bucket: otherwise every task writes a small one into each.
        fresh.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "batch_id"
        ).parquet(partials_path)
        stored = spark.read.schema(PARTIALS_SCHEMA).parquet(partials_path)
        touched = stored.where(F.col("batch_id") == batch_id)
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        customers = touched.select("customer_id").distinct()
        history = stored.where(F.col("bucket").isin(*buckets)).join(customers, "customer_id", "left_semi")
        revised = loyalty_from_partials(history, members, currency, level).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        revised.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            marts_path
        )

    return write


def start_loyalty_stream(
    spark: SparkSession,
    landing: str,
    partials_path: str,
    marts_path: str,
    checkpoint: str,
    articles: DataFrame,
    members: DataFrame,
    currency: str = "BYN",
    level: int = 3,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the loyalty mart of purchases landing in ``landing`` current."""
    level = M.check_level(level)
    stream = spark.readStream.schema(T.PURCHASES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(
        batch_writer(partials_path, marts_path, articles, members, currency, level)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_loyalty_mart(spark: SparkSession, marts_path: str) -> DataFrame:
    """Per customer and month, the row of the latest batch that wrote it."""
    rows = spark.read.parquet(marts_path)
    latest = Window.partitionBy(*A.KEYS).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).select(
        *M.LOYALTY_MART_COLUMNS
    )

