"""Inputs as they go wrong in practice: malformed rates, long ids, awkward text, emptied and unfinished months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.functions import columns as C
from martlet.plans import backfill, exports, marts
from martlet.sources import tables as T
from martlet.sources.store import MartStore
from martlet.sources.text import read_text_lines
from tests.conftest import data_dir


@pytest.mark.parametrize(
    ("value", "rate"),
    [("'1,1'", None), ("1.2.3", None), ("2 / 4", None), ("'n/a'", None), ("1.25", 1.25), ("'0.5'", 0.5), (" 2 ", 2.0)],
)
def test_a_rate_is_a_whole_number_text(spark, value, rate):
    df = spark.createDataFrame([("{'USD': %s, 'EUR': 'n/a'}" % value,)], "r string")
    got = df.select(C.exchange_rate(F.col("r"), "USD").alias("x")).first().x
    assert (None if got is None else float(got)) == rate


def test_article_ids_of_any_length(spark):
    df = spark.createDataFrame([("00100001001",), ("0100001001",), ("9" * 30,), ("n/a",), ("",), ("1\n",)], "a string")
    assert [r.k for r in df.select(C.article_key(F.col("a")).alias("k")).collect()] == [100001001, 100001001, None, None, None, None]


def test_exported_text_reads_back_as_it_was(spark, scratch):
    # Invented ids with everything a CSV file can trip over.
    ids = [" 0101 ", 'a"b', "a\\b", "a,b", "two\nlines", "", None, "\ttab", '"']
    rows = [(dt.date(2019, 7, 31), f"c{i}", "A", None, a, i, 1) for i, a in enumerate(ids)]
    mart = spark.createDataFrame(rows, exports.CUSTOMER_MART_SCHEMA)
    back = exports.export_customer_mart(mart, f"{scratch}/mart")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_text_lines_of_a_folder(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\r\ntwo")
    (tmp_path / "b.txt").write_bytes(b"three\rfour\n")
    (tmp_path / "_hidden").write_bytes(b"no")
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path)).collect()) == ["", "four", "one", "three", "two"]


def test_an_emptied_month_loses_its_rows(spark, scratch):
    t = T.Tables(spark, data_dir("sf0.001"))
    store = MartStore.loyalty(spark, f"{scratch}/store")
    fresh = marts.loyalty_mart(t.purchases, t.articles, t.members, "2019-08-31", "USD", 2)
    backfill.replace_month(store, fresh, "USD", "2019-08-31")
    assert store.read().count() > 0
    backfill.replace_month(store, fresh.limit(0), "USD", "2019-08-31")
    assert store.read().count() == 0 and store.stored_months("USD", "2019-08-31", "2019-08-31") == set()


@pytest.mark.parametrize("written", [1, 2])
def test_a_run_that_stops_between_months_is_completed(spark, scratch, monkeypatch, written):
    t = T.Tables(spark, data_dir("sf0.001"))
    whole, broken = (MartStore.loyalty(spark, f"{scratch}/{name}") for name in ("whole", "broken"))
    run = lambda store: backfill.run_loyalty_mart_job(t.purchases, t.articles, t.members, store, "2019-08-31", "USD", 3)
    run(whole)
    write_month, calls = MartStore.write_month, []

    def stopping(self, *args):
        if len(calls) == written:
            raise KeyboardInterrupt
        calls.append(args)
        write_month(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(MartStore, "write_month", stopping)
        with pytest.raises(KeyboardInterrupt):
            run(broken)
    run(broken)
    months = lambda store: sorted((str(r.part_date), r.customer_id, r.loyal_months_nr) for r in store.read().collect())
    assert months(broken) == months(whole)


def test_a_month_before_the_first_builds_nothing():
    assert backfill.loyalty_build_plan(set(), "2018-08-31", 3).months == []
