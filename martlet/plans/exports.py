"""CSV exports of marts, and marts built from the shop's own CSV exports.

The mart is written by the executors straight to the caller's path, in part
files with a header each; nothing passes through the driver.  A NULL
is an empty field, and an existing path is refused and left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from martlet import FIRST_MONTH
from martlet.functions.months import add_months, month_end
from martlet.plans import backfill as B
from martlet.plans import marts as M
from martlet.sources import tables as T
from martlet.sources.paths import fresh_folder
from martlet.sources.store import MartStore

CUSTOMER_MART_SCHEMA = (
    "part_date date, customer_id string, customer_group_by_age string, transaction_amount decimal(38,17), "
    "most_exp_article_id string, number_of_articles bigint, number_of_product_groups bigint"
)


SALES_COLUMNS = "t_dat string, customer_id string, article_id string, price string, currency string, current_exchange_rate string"
ARTICLE_COLUMNS = "article_id bigint, product_group_name string"
MEMBER_COLUMNS = "customer_id string, club_member_status string, fashion_news_frequency string, age int"

FAITHFUL = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
"""Options under which text with white space, quotes and line ends reads back as it was."""


ROWS_PER_FILE = 250_000
"""Fields may hold line ends, so a file is read by one task; this bounds what that task reads."""


def write_mart_csv(mart: DataFrame, path: str) -> None:
    """Write with a header, in files of bounded size; fail without writing when ``path`` exists."""
    mart.write.mode("errorifexists").options(header=True, maxRecordsPerFile=ROWS_PER_FILE, **FAITHFUL).csv(path)


EMPTY_MARK = "\u0001"
"""Stands in for a quoted empty field while reading, so empty text and NULL stay apart."""


def read_mart_csv(spark: SparkSession, path: str, schema: str = CUSTOMER_MART_SCHEMA) -> DataFrame:
    """Read an exported mart back with its header and the mart's column types.

    The writer puts NULL as an empty field and empty text as a quoted ``""``;
    the reader keeps them apart, so an empty article id (junk in the export)
    comes back as empty text, not NULL.
    """
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .options(emptyValue=EMPTY_MARK, multiLine=True, **FAITHFUL)
        .csv(path)
    )
    return raw.select(*(unmarked(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in raw.schema.fields))


def unmarked(name: str) -> Column:
    return F.when(F.col(name) == EMPTY_MARK, F.lit("")).otherwise(F.col(name)).alias(name)


def export_customer_mart(mart: DataFrame, path: str) -> DataFrame:
    """Write a customer mart as CSV and return the rows read back from the file."""
    write_mart_csv(mart, path)
    return read_mart_csv(mart.sparkSession, path)


def read_by_position(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV export with a header line, its columns typed by position; header names play no part."""
    reader = spark.read.schema(schema).options(header=True, enforceSchema=True, multiLine=True, mode="FAILFAST", **FAITHFUL)
    return reader.csv(path)


def customer_mart_from_exports(spark: SparkSession, purchases: str, articles: str, members: str, month) -> DataFrame:
    """One month's customer mart from the shop's CSV exports, which carry neither currencies nor rates."""
    sales = spark.read.options(header=True, multiLine=True, nullValue="\u0000", emptyValue="", **FAITHFUL).csv(purchases)
    return M.customer_mart(
        T.positional_purchases(sales),
        read_by_position(spark, articles, T.ARTICLES_SCHEMA),
        read_by_position(spark, members, T.MEMBERS_SCHEMA),
        month,
    )


def read_by_name(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from a CSV export, found by their header names in whatever order they stand."""
    raw = spark.read.options(header=True, multiLine=True, emptyValue=EMPTY_MARK, mode="FAILFAST", **FAITHFUL).csv(path)
    return raw.select(*(unmarked(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)))


def loyalty_mart_from_exports(
    spark: SparkSession, purchases: str, articles: str, members: str, store: MartStore, month, currency: str, level: int
) -> DataFrame:
    """The monthly loyalty run on the shop's CSV exports: backfill, store every built month, return its rows."""
    return B.run_loyalty_mart_job(
        read_by_name(spark, purchases, SALES_COLUMNS),
        read_by_name(spark, articles, ARTICLE_COLUMNS),
        read_by_name(spark, members, MEMBER_COLUMNS),
        store,
        month,
        currency,
        level,
    )


def currency_mart_csv_job(
    purchases: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    store: MartStore,
    month,
    currency: str,
    output: str,
    first_month=FIRST_MONTH,
) -> DataFrame:
    """Monthly currency run that also exports the built months as CSV to ``output``; returns the exported rows.

    The export comes first: an existing ``output`` stops the run before the store changes.
    """
    m, cur = month_end(month), currency.upper()
    stored = store.stored_months(cur, add_months(m, -2), add_months(m, -1))
    months = B.currency_build_months(stored, m, first_month)
    built = B.built_once(B.currency_mart_for_months(purchases, articles, members, months, cur))
    write_mart_csv(built, output)
    B.replace_months(store, built, [(cur, d) for d in months])
    return read_mart_csv(store.spark, output, M.CURRENCY_MART_SCHEMA)


def basic_mart_job(purchases: DataFrame, articles: DataFrame, members: DataFrame, month, output: str) -> DataFrame:
    """Monthly plain mart run: one month's customer mart exported as CSV to ``output``."""
    return export_customer_mart(M.customer_mart(purchases, articles, members, month), output)


def basic_mart_job_from_tables(spark: SparkSession, root: str, month="2019-07-31") -> DataFrame:
    """Runs the plain mart job into a fresh folder under the shared checkpoint folder."""
    t = T.Tables(spark, root)
    return basic_mart_job(t.purchases, t.articles, t.members, month, fresh_folder(spark, "customer-mart-csv"))


def mart_csv_export_from_tables(spark: SparkSession, root: str, month="2019-07-31") -> DataFrame:
    t = T.Tables(spark, root)
    mart = M.customer_mart(t.purchases, t.articles, t.members, month)
    return export_customer_mart(mart, fresh_folder(spark, "customer-mart-export"))
