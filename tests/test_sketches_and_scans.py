"""Approximate term statistics against exact counts; typed and positional scans; incremental merge."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions import columns as C
from martlet.operators import terms as TM
from martlet.plans import text_jobs
from martlet.sources import tables as T
from martlet.sources.text import folder_files
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_within_two_percent(spark, scale):
    exact = text_jobs.word_count_from_tables(spark, data_dir(scale)).count()
    est = text_jobs.approx_distinct_words_from_tables(spark, data_dir(scale)).first().distinct_words
    assert abs(est - exact) <= 0.02 * exact
    assert est == text_jobs.approx_distinct_words_from_tables(spark, data_dir(scale)).first().distinct_words


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_heavy_hitters_are_exact(spark, scale):
    words = text_jobs.file_words(folder_files(T.Tables(spark, data_dir(scale)).text_files))
    exact = {r.word: r["count"] for r in TM.term_frequency(words).collect()}
    n = sum(exact.values())
    got = {r.word: r["count"] for r in TM.heavy_hitters(words.repartition(5), 0.001).collect()}
    assert got == {w: c for w, c in exact.items() if 1000 * c >= n}


def test_heavy_hitters_of_skewed_made_up_words(spark):
    # Made-up stream: one word is a third of all tokens, another exactly at the share.
    rows = [("hot",)] * 3000 + [("edge",)] * 9 + [(f"w{i}",) for i in range(5991)]
    df = TM.heavy_hitters(spark.createDataFrame(rows, "word string").repartition(7), 0.001)
    assert {r.word: r["count"] for r in df.collect()} == {"hot": 3000, "edge": 9}
    assert "Python" not in df._jdf.queryExecution().toString()


def test_incremental_merge_equals_recount(spark):
    root = data_dir("sf0.01")
    merged = sorted(tuple(r) for r in text_jobs.incremental_word_count_from_tables(spark, root).collect())
    full = sorted(tuple(r) for r in text_jobs.word_count_from_tables(spark, root).collect())
    assert merged == full


def test_purchase_scan_types_and_rates(spark):
    rows = [
        ("2019-08-01", "c", "0100001001", "0.12345678901234567", 1, "USD", "{'usd': 1.0, 'Eur':0.9, 'EUR': 5}", None),
        ("2019-08-02", "c", "n/a", "0.5", 1, "EUR", '{"USD": 1.123456, "BYN": 2.5}', None),
        ("2019-08-03", "c", "", "0.5", 1, "EUR", "{'usd':1.1}", None),
    ]
    df = T.purchase_scan(spark.createDataFrame(rows, T.PURCHASES_SCHEMA)).collect()
    assert df[0].article_key == 100001001 and df[0].price == Decimal("0.12345678901234567")
    assert df[0].rates["EUR"] == Decimal("0.9")
    assert df[1].article_key is None and df[2].article_key is None
    assert df[1].rates == {"USD": Decimal("1.123456"), "BYN": Decimal("2.5")}


@pytest.mark.parametrize("bad", [("2019-08-01", "abc", "{}"), ("2019-08-01", "0.5", "not a dict")])
def test_purchase_scan_fails_on_unparsable_text(spark, bad):
    d, price, rates = bad
    df = spark.createDataFrame([(d, "c", "1", price, 1, "USD", rates, None)], T.PURCHASES_SCHEMA)
    with pytest.raises(Exception):
        T.purchase_scan(df).collect()


def test_positional_scan_ignores_header_names(spark):
    purchases = T.Tables(spark, data_dir("sf0.001")).purchases
    renamed = purchases.toDF(*[f"col{i}" for i in range(len(purchases.columns))])
    assert sorted(T.positional_purchases(renamed).collect()) == sorted(T.positional_purchases(purchases).collect())


def test_conversion_rounds_half_up_to_17_places(spark):
    df = spark.createDataFrame([("0.00000000000000005", "EUR", "{'usd': 0.5}")], "p string, c string, r string")
    got = df.select(C.convert_price(C.parse_price(F.col("p")), F.col("c"), F.col("r"), "USD").alias("x")).first().x
    assert got == Decimal("0.00000000000000003")


def test_incremental_cutoff_splits_by_wall_clock(spark):
    # Made-up files landing on either side of the cutoff.
    import datetime as dt

    files = spark.createDataFrame(
        [("corpus/a.txt", "old old", dt.datetime(2019, 12, 31, 23, 59)), ("corpus/b.txt", "new old", dt.datetime(2020, 1, 1))],
        "path string, content string, modified_at timestamp_ntz",
    )
    merged = dict(tuple(r) for r in text_jobs.incremental_word_count(files, "2020-01-01 00:00:00").collect())
    assert merged == {"old": 3, "new": 1}
    stored = TM.term_frequency(text_jobs.file_words(files.where("modified_at < timestamp_ntz'2020-01-01 00:00:00'")))
    assert dict(tuple(r) for r in stored.collect()) == {"old": 2}
