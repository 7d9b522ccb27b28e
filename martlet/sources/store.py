"""The mart store: one Parquet table per mart, partitioned by ``dm_currency`` and ``part_date``.

Each stored month of one currency is its own partition folder, so

* asking which months are stored lists partition folders (partition pruning
  keeps it to the months asked about), and
* a write replaces exactly the partitions it produces and leaves every other
  month untouched (dynamic partition overwrite).

A store folder that does not exist yet is an empty history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.months import month_end

CURRENCY_STORE_SCHEMA = (
    "customer_id string, customer_group_by_age string, transaction_amount decimal(38,17), "
    "most_exp_article_id string, number_of_articles bigint, number_of_product_groups bigint, "
    "dm_currency string, part_date date"
)
LOYALTY_STORE_SCHEMA = (
    "customer_id string, customer_group_by_age string, transaction_amount decimal(38,17), "
    "most_exp_article_id string, number_of_articles bigint, number_of_product_groups bigint, "
    "most_freq_product_group_name string, loyal_months_nr int, customer_loyality int, offer int, "
    "dm_currency string, part_date date"
)
PARTITION_COLUMNS = ["dm_currency", "part_date"]


class MartStore:
    """A partitioned Parquet store of monthly mart snapshots at ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    @classmethod
    def currency(cls, spark: SparkSession, root: str) -> "MartStore":
        return cls(spark, root, CURRENCY_STORE_SCHEMA)

    @classmethod
    def loyalty(cls, spark: SparkSession, root: str) -> "MartStore":
        return cls(spark, root, LOYALTY_STORE_SCHEMA)

    def read(self) -> DataFrame:
        """All stored rows; an empty DataFrame when nothing was ever written."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.root)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], self.schema)

    def month(self, currency: str, part_date) -> DataFrame:
        """Rows of one stored month of one currency (no rows when it is not stored)."""
        return self.read().where(
            (F.col("dm_currency") == currency.upper()) & (F.col("part_date") == F.lit(month_end(part_date)))
        )

    def stored_months(self, currency: str, first, last) -> set[dt.date]:
        """Stored month labels of ``currency`` between ``first`` and ``last``.

        Partition pruning limits the listing to those months; the answer has at
        most one entry per month asked about.
        """
        lo, hi = month_end(first), month_end(last)
        if lo > hi:
            return set()
        rows = (
            self.read()
            .where((F.col("dm_currency") == currency.upper()) & F.col("part_date").between(F.lit(lo), F.lit(hi)))
            .select("part_date")
            .distinct()
            .collect()
        )
        return {r.part_date for r in rows}

    def month_index(self) -> DataFrame:
        """Per stored ``(dm_currency, part_date)``: number of rows and when its files were written.

        The write time is the newest modification time of the partition's
        files (Spark's ``_metadata`` column), read as a wall-clock time in the
        session time zone.
        """
        rows = self.read().select("dm_currency", "part_date", F.col("_metadata.file_modification_time").alias("_mtime"))
        return rows.groupBy("dm_currency", "part_date").agg(
            F.count(F.lit(1)).alias("customers"),
            F.max("_mtime").cast("timestamp_ntz").alias("written_at"),
        )

    def write_month(self, rows: DataFrame, currency: str, part_date) -> None:
        """Replace one month of one currency by ``rows``, of which there may be none.

        The month's old rows stay readable until all new ones are written.
        """
        cur, month = currency.upper(), month_end(part_date)
        if not rows.isEmpty():
            self.write(rows.withColumns({"dm_currency": F.lit(cur), "part_date": F.lit(month)}))
            return
        # Without rows there is no partition that would replace the old one.
        folder = f"{self.root}/dm_currency={cur}/part_date={month.isoformat()}"
        columns = [f.split(" ")[0] for f in self.schema.split(", ")]
        rows.select(*(c for c in columns if c not in PARTITION_COLUMNS)).write.mode("overwrite").parquet(folder)

    def write(self, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows``; leave every other partition as it is."""
        columns = [f.split(" ")[0] for f in self.schema.split(", ")]
        (
            rows.select(*columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.root)
        )
