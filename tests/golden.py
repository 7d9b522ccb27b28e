"""A small hand-made retailer: five members, three articles, sixteen purchases.

All ids, ages and prices are made up for the tests.  The rows exercise age
boundaries, a price tie after conversion, full ties, an unknown article and
customer, a gap month, a repeated row and the last day of a month.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martlet.sources.tables import ARTICLES_SCHEMA, MEMBERS_SCHEMA, PURCHASES_SCHEMA

MEMBERS = [
    ("c1", None, None, "ACTIVE", "Regularly", 22, "p"),
    ("c2", None, None, "ACTIVE", "NONE", 23, "p"),
    ("c3", None, None, "ACTIVE", "Regularly", 59, "p"),
    ("c4", None, None, None, "Regularly", 60, "p"),
    ("c5", None, None, "ACTIVE", "Regularly", None, "p"),
]
ARTICLES = [
    (101, 1, "a", 1, "t", "Accessories", "Black", None),
    (102, 1, "b", 1, "t", "Socks & Tights", "Black", None),
    (103, 1, "c", 1, "t", "Accessories", "Black", None),
]
PURCHASES = [
    ("2019-06-10", "c1", "101", "0.10", "USD", None),
    ("2019-06-11", "c3", "101", "0.10", "USD", None),
    ("2019-06-30", "c2", "102", "0.20", "USD", None),
    ("2019-07-01", "c1", "102", "0.20", "USD", None),
    ("2019-07-31", "c2", "102", "0.20", "USD", None),
    ("2019-08-01", "c1", "103", "0.50", "USD", None),
    ("2019-08-02", "c1", "101", "1.25", "BYN", "{'usd': 0.4}"),
    ("2019-08-03", "c1", "102", "0.25", "USD", None),
    ("2019-08-05", "c2", "102", "0.30", "USD", None),
    ("2019-08-05", "c2", "101", "0.30", "USD", None),
    ("2019-08-09", "c3", "999", "0.10", "EUR", "{'USD': 1.1}"),
    ("2019-08-10", "c4", "101", "0.20", "USD", None),
    ("2019-08-10", "c4", "101", "0.20", "USD", None),
    ("2019-08-20", "c5", "102", "0.05", "USD", None),
    ("2019-08-31", "c9", "103", "0.40", "USD", None),
    ("2019-09-01", "c1", "101", "0.90", "USD", None),
]


def golden_tables(spark: SparkSession):
    purchases = spark.createDataFrame(
        [(d, c, a, p, 1, cur, r, None) for d, c, a, p, cur, r in PURCHASES], PURCHASES_SCHEMA
    )
    return (
        purchases,
        spark.createDataFrame(ARTICLES, ARTICLES_SCHEMA),
        spark.createDataFrame(MEMBERS, MEMBERS_SCHEMA),
    )
