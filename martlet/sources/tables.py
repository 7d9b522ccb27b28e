"""Typed scans of the retailer's exports and the dimensions the marts use.

Every reader passes a fixed schema, so no pass is spent on type inference and a
column that changes type fails at read time instead of producing wrong results.
Raw readers keep the export's text columns; the month filter runs on the raw
``t_dat`` text so that it reaches the Parquet scan as a pushed filter (the
export is ordered by day, so row groups outside the month are skipped).
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import columns as C
from martlet.functions.months import month_end, month_start

PURCHASES_SCHEMA = (
    "t_dat string, customer_id string, article_id string, price string, sales_channel_id int, "
    "currency string, current_exchange_rate string, loaded_at timestamp_ntz"
)
MEMBERS_SCHEMA = (
    "customer_id string, fn double, active double, club_member_status string, "
    "fashion_news_frequency string, age int, postal_code string"
)
ARTICLES_SCHEMA = (
    "article_id bigint, product_code bigint, prod_name string, product_type_no int, "
    "product_type_name string, product_group_name string, colour_group_name string, detail_desc string"
)
TEXT_FILES_SCHEMA = "path string, content string, modified_at timestamp_ntz"
MART_STORE_SCHEMA = (
    "mart string, dm_currency string, part_date date, customer_id string, loyal_months_nr int, "
    "written_at timestamp_ntz"
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
    "mart_store": MART_STORE_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


@dataclass(frozen=True)
class Tables:
    """The raw tables of one data folder, read lazily with fixed schemas."""

    spark: SparkSession
    root: str

    @property
    def purchases(self) -> DataFrame:
        return read_table(self.spark, self.root, "purchases")

    @property
    def members(self) -> DataFrame:
        return read_table(self.spark, self.root, "members")

    @property
    def articles(self) -> DataFrame:
        return read_table(self.spark, self.root, "articles")

    @property
    def text_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "text_files")

    @property
    def mart_store(self) -> DataFrame:
        return read_table(self.spark, self.root, "mart_store")


CSV_SCHEMAS = {
    "purchases": "t_dat string, customer_id string, article_id string, price string, sales_channel_id int, "
    "currency string, current_exchange_rate string",
    "members": MEMBERS_SCHEMA,
    "articles": ARTICLES_SCHEMA,
}


def read_csv_export(spark: SparkSession, path: str, name: str, schema: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read one CSV export with a header and a fixed schema, its header checked against the schema.

    Purchases keep every text column as text, so price digits and leading
    zeros survive; their columns are never null, so an empty field is empty
    text (junk such as an empty article id stays visible as such).  Quotes
    inside fields are escaped by doubling, as spreadsheet exports write them.
    Quoted fields may hold line ends; an export without any can be read with
    ``multi_line`` off, which splits large files between tasks.
    """
    reader = spark.read.schema(schema or CSV_SCHEMAS[name])
    if name == "purchases":
        reader = reader.option("nullValue", "\u0000").option("emptyValue", "")
    return (
        reader.option("header", "true")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_positional(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a plain sales export by position: date, customer, article and price are its first four columns.

    ``multi_line`` is as in ``read_csv_export``.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return positional_purchases(raw)


def month_filter(purchases: DataFrame, day: str | dt.date) -> DataFrame:
    """Purchases of the calendar month holding ``day``, all columns unchanged."""
    return months_filter(purchases, day, day)


def months_filter(purchases: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Purchases from the first day of ``first``'s month to the last day of ``last``'s month.

    ISO day text orders like the days themselves, so the bounds compare as
    text and Parquet statistics prune row groups.
    """
    lo, hi = month_start(first).isoformat(), month_end(last).isoformat()
    return purchases.where((F.col("t_dat") >= lo) & (F.col("t_dat") <= hi))


def months_in(purchases: DataFrame, months) -> DataFrame:
    """Purchases of the given calendar months (any day names a month), as pushed range filters."""
    labels = sorted({month_end(m) for m in months})
    if not labels:
        return purchases.where(F.lit(False))
    cond = None
    for m in labels:
        one = (F.col("t_dat") >= month_start(m).isoformat()) & (F.col("t_dat") <= m.isoformat())
        cond = one if cond is None else cond | one
    return purchases.where(cond)


def since_filter(purchases: DataFrame, first: str | dt.date) -> DataFrame:
    """Purchases from the first day of ``first``'s month on."""
    return purchases.where(F.col("t_dat") >= month_start(first).isoformat())


def typed_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with a date, an exact decimal price and a numeric article key.

    Keeps the original id text and the raw rate text, which is parsed only for
    the rows that need a conversion.  Currency, rates and load time are passed on
    where the input has them; a plain sales export has none.
    """
    optional = [c for c in ("currency", "current_exchange_rate", "loaded_at") if c in purchases.columns]
    return purchases.select(
        C.parse_day(F.col("t_dat")).alias("t_dat"),
        "customer_id",
        "article_id",
        C.article_key(F.col("article_id")).alias("article_key"),
        C.parse_price(F.col("price"), required=True).alias("price"),
        *optional,
    )


def purchase_scan(purchases: DataFrame) -> DataFrame:
    """Typed purchases with the rate dictionary parsed into a map.

    A price or rate text that does not parse fails the query.
    """
    typed = typed_purchases(purchases)
    return typed.select(
        "t_dat",
        "customer_id",
        "article_id",
        # A typed scan takes ids of the export's own length only.
        F.when(F.length("article_id") <= 10, F.col("article_key")).alias("article_key"),
        "price",
        "currency",
        C.checked_rate_map(F.col("current_exchange_rate")).alias("rates"),
        "loaded_at",
    )


def positional_purchases(export: DataFrame) -> DataFrame:
    """Date, customer, article and price taken from the first four columns by position.

    Header names play no part, so a renamed export reads the same.
    """
    names = export.columns
    if len(names) < 4:
        raise ValueError(f"a sales export needs at least four columns, got {names}")
    return export.select(
        C.parse_day(F.col(f"`{names[0]}`").cast("string")).alias("t_dat"),
        F.col(f"`{names[1]}`").cast("string").alias("customer_id"),
        F.col(f"`{names[2]}`").cast("string").alias("article_id"),
        C.parse_price(F.col(f"`{names[3]}`").cast("string")).alias("price"),
    )


def member_dimension(members: DataFrame) -> DataFrame:
    """Customer id, age band, club status and news frequency, values kept as written."""
    return members.select(
        "customer_id",
        C.age_group(F.col("age")).alias("customer_group_by_age"),
        "club_member_status",
        "fashion_news_frequency",
    )


def article_dimension(articles: DataFrame) -> DataFrame:
    """Numeric article id and product group, values kept as written."""
    return articles.select(F.col("article_id").cast("bigint").alias("article_id"), "product_group_name")
