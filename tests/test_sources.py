"""Readers: CSV exports by header and by position, folders of text files, the mart store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martlet.sources import tables as T
from martlet.sources.store import MartStore
from martlet.sources.text import read_text_folder, text_lines
from martlet.plans import marts, text_jobs
from tests.conftest import data_dir
from tests.golden import golden_tables


def test_purchases_csv_round_trip_keeps_text(spark, scratch):
    purchases = T.Tables(spark, data_dir("sf0.001")).purchases.drop("loaded_at")
    path = os.path.join(scratch, "tx.csv")
    purchases.write.option("header", "true").option("escape", '"').csv(path)
    back = T.read_csv_export(spark, path, "purchases")
    assert sorted(back.collect()) == sorted(purchases.collect())
    positional = T.read_csv_positional(spark, path)
    assert sorted(positional.collect()) == sorted(T.positional_purchases(purchases).collect())


def test_dimension_csv_round_trip(spark, scratch):
    for name in ("members", "articles"):
        df = getattr(T.Tables(spark, data_dir("odd")), name)
        path = os.path.join(scratch, f"{name}.csv")
        df.write.option("header", "true").option("escape", '"').csv(path)
        assert sorted(T.read_csv_export(spark, path, name).collect(), key=repr) == sorted(df.collect(), key=repr)


def test_quoted_fields_keep_their_line_ends(spark, scratch):
    # Made-up exports with line ends, quotes and commas inside fields.
    path = os.path.join(scratch, "articles.csv")
    rows = [(1, 1, 'A "soft"\nshirt, long', 1, "t", "Tops", "Black", "first\r\nsecond\n\nlast")]
    spark.createDataFrame(rows, T.ARTICLES_SCHEMA).write.option("header", "true").option("escape", '"').csv(path)
    assert [tuple(r) for r in T.read_csv_export(spark, path, "articles").collect()] == rows
    path = os.path.join(scratch, "sales.csv")
    sales = spark.createDataFrame([("2019-08-01", "c\n1", "101", "0.5", "left\nover")], "d string, c string, a string, p string, x string")
    sales.write.option("header", "true").option("escape", '"').csv(path)
    assert [r.customer_id for r in T.read_csv_positional(spark, path).collect()] == ["c\n1"]


def test_a_failed_write_leaves_the_stored_month(spark, scratch):
    store = MartStore.currency(spark, os.path.join(scratch, "store"))
    rows = marts.currency_mart(*golden_tables(spark), "2019-08-31", "USD").cache()
    store.write_month(rows, "usd", "2019-08-31")
    before = sorted(store.read().collect())
    broken = F.when(F.col("customer_id") == "c5", F.raise_error(F.lit("stopped midway"))).otherwise(F.col("most_exp_article_id"))
    with pytest.raises(Exception, match="stopped midway"):
        store.write_month(rows.repartition(4).withColumn("most_exp_article_id", broken), "USD", "2019-08-31")
    assert len(before) == rows.count() and sorted(store.read().collect()) == before
    store.write_month(rows.limit(0), "USD", "2019-08-31")
    assert store.read().count() == 0


def test_text_folder_reads_only_visible_top_level_files(spark, scratch):
    # Made-up review files; one hidden, one in a subfolder.
    folder = os.path.join(scratch, "corpus")
    os.makedirs(os.path.join(folder, "archive"))
    for name, body in [("a.txt", "Good shirt\nGood fit\n"), ("_skip.txt", "no"), (".hidden", "no"), ("archive/old.txt", "no")]:
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(body)
    files = read_text_folder(spark, folder)
    assert [os.path.basename(r.path) for r in files.collect()] == ["a.txt"]
    lines = text_lines(files.withColumn("path", F.lit("corpus/a.txt")), "corpus/")
    assert [r.value for r in lines.orderBy("line_no").collect()] == ["Good shirt", "Good fit"]
    assert [tuple(r) for r in text_jobs.word_count(files).collect()] == [("good", 2), ("fit", 1), ("shirt", 1)]


def test_store_reads_missing_root_as_empty(spark, scratch):
    store = MartStore.loyalty(spark, os.path.join(scratch, "none"))
    assert store.read().count() == 0
    assert store.stored_months("USD", "2019-01-31", "2019-12-31") == set()
