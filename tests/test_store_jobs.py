"""Jobs that write the mart store or CSV files, on the hand-made retailer and the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet.plans import backfill, exports, marts
from martlet.sources.store import MartStore
from tests.conftest import data_dir
from tests.golden import golden_tables

JUN, JUL, AUG = dt.date(2019, 6, 30), dt.date(2019, 7, 31), dt.date(2019, 8, 31)


def test_currency_job_builds_unstored_months_and_keeps_others(spark, scratch):
    p, a, m = golden_tables(spark)
    store = MartStore.currency(spark, os.path.join(scratch, "currency"))
    july = marts.currency_mart(p, a, m, "2019-07-31", "USD").withColumn("number_of_articles", F.lit(99).cast("bigint"))
    store.write(july)
    other = marts.currency_mart(p, a, m, "2019-06-30", "USD").withColumn("dm_currency", F.lit("EUR"))
    store.write(other)
    written = backfill.run_currency_mart_job(p, a, m, store, "2019-08-17", "usd")
    assert {r.part_date for r in written.collect()} == {JUN, AUG}
    after = store.read()
    assert {r.number_of_articles for r in after.where("part_date = date'2019-07-31'").collect()} == {99}
    assert after.where("dm_currency = 'EUR'").count() == other.count()


def test_currency_job_on_empty_store(spark, scratch):
    p, a, m = golden_tables(spark)
    store = MartStore.currency(spark, os.path.join(scratch, "missing"))
    written = backfill.run_currency_mart_job(p, a, m, store, "2019-08-31", "USD")
    assert {r.part_date for r in written.collect()} == {JUN, JUL, AUG}


def test_loyalty_job_cold_start_equals_cold_mart_for_target(spark, scratch):
    p, a, m = golden_tables(spark)
    store = MartStore.loyalty(spark, os.path.join(scratch, "loyalty"))
    written = backfill.run_loyalty_mart_job(p, a, m, store, "2019-08-31", "USD", 3)
    target = sorted(r for r in written.collect() if r.part_date == AUG)
    cold = sorted(marts.loyalty_mart(p, a, m, "2019-08-31", "USD", 3).collect())
    assert target == cold


def test_loyalty_job_seeds_from_newest_stored_month(spark, scratch):
    p, a, m = golden_tables(spark)
    store = MartStore.loyalty(spark, os.path.join(scratch, "loyalty"))
    backfill.run_loyalty_mart_job(p, a, m, store, "2019-07-31", "USD", 2)
    first = {r.customer_id: r.loyal_months_nr for r in store.month("USD", JUL).collect()}
    assert first == {"c1": 2, "c2": 2}
    written = backfill.run_loyalty_mart_job(p, a, m, store, "2019-08-31", "USD", 4)
    assert {r.part_date for r in written.collect()} == {AUG}
    aug = {r.customer_id: r.loyal_months_nr for r in store.month("USD", AUG).collect()}
    assert aug["c1"] == 3 and aug["c2"] == 3 and aug["c3"] == 1


def test_rerun_after_interruption_equals_single_run(spark, scratch):
    p, a, m = golden_tables(spark)
    whole = MartStore.loyalty(spark, os.path.join(scratch, "whole"))
    expected = sorted(backfill.run_loyalty_mart_job(p, a, m, whole, "2019-08-31", "USD", 3).collect())
    plan = backfill.loyalty_build_plan(set(), "2019-08-31", 3)
    for written in range(len(plan.months)):
        store = MartStore.loyalty(spark, os.path.join(scratch, f"stopped-{written}"))
        if written:
            rows = backfill.backfill_loyalty_mart(p, a, m, plan, None, "USD")
            store.write(rows.where(F.col("part_date").isin(*[F.lit(d) for d in plan.months[:written]])))
        backfill.run_loyalty_mart_job(p, a, m, store, "2019-08-31", "USD", 3)
        got = sorted(backfill.read_months(store, "USD", plan.months, marts.LOYALTY_MART_COLUMNS).collect())
        assert got == expected, written


def test_month_overwrite_removes_customers_absent_from_fresh_rows(spark, scratch):
    p, a, m = golden_tables(spark)
    store = MartStore.loyalty(spark, os.path.join(scratch, "loyalty"))
    fake = marts.loyalty_mart(p, a, m, "2019-08-31", "USD", 3).withColumn("customer_id", F.concat(F.lit("old-"), "customer_id"))
    store.write(fake)
    store.write(marts.loyalty_mart(p, a, m, "2019-06-30", "USD", 3))
    backfill.replace_month(store, marts.loyalty_mart(p, a, m, "2019-08-31", "USD", 3), "USD", "2019-08-31")
    aug = {r.customer_id for r in store.month("USD", AUG).collect()}
    assert aug == {"c1", "c2", "c3", "c4", "c5", "c9"}
    assert store.month("USD", JUN).count() == 3


def test_csv_export_round_trips_and_refuses_existing_path(spark, scratch):
    p, a, m = golden_tables(spark)
    mart = marts.customer_mart(p, a, m, "2019-08-31")
    path = os.path.join(scratch, "mart.csv")
    back = exports.export_customer_mart(mart, path)
    assert sorted(back.collect()) == sorted(mart.collect())
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        exports.export_customer_mart(mart, path)
    assert sorted(os.listdir(path)) == before
    with open([os.path.join(path, f) for f in before if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == ",".join(marts.CUSTOMER_MART_COLUMNS)


def test_word_count_job_writes_sorted_parts(spark, scratch):
    from martlet.plans import text_jobs
    from martlet.sources import tables as T

    t = T.Tables(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "wc")
    back = text_jobs.word_count_job(t.text_files, out)
    want = [tuple(r) for r in text_jobs.word_count_from_tables(spark, data_dir("sf0.001")).collect()]
    assert [tuple(r) for r in back.collect()] == want
    import csv

    rows = []
    for name in sorted(f for f in os.listdir(out) if f.endswith(".csv")):
        with open(os.path.join(out, name), newline="") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["word", "count"]
            rows += [(w, int(c)) for w, c in reader]
    assert rows == want
    text_jobs.word_count_job(t.text_files, out)
    assert [tuple(r) for r in text_jobs.read_counts_csv(spark, out).collect()] == want


def test_refresh_rebuilds_only_months_with_late_rows(spark, scratch):
    p, a, m = golden_tables(spark)
    store = MartStore.currency(spark, os.path.join(scratch, "currency"))
    store.write(marts.currency_mart(p, a, m, "2019-07-31", "USD").withColumn("number_of_articles", F.lit(99).cast("bigint")))
    store.write(marts.currency_mart(p, a, m, "2019-08-31", "USD").withColumn("number_of_articles", F.lit(99).cast("bigint")))
    assert backfill.refresh_currency_store(p, a, m, store) == []
    # A made-up purchase that reaches the warehouse long after August was stored.
    late = spark.createDataFrame(
        [("2019-08-20", "c5", "101", "0.70", 1, "USD", None, dt.datetime(2100, 1, 1))], p.schema
    )
    p2 = p.unionByName(late)
    assert backfill.refresh_currency_store(p2, a, m, store) == [("USD", AUG)]
    assert {r.number_of_articles for r in store.month("USD", JUL).collect()} == {99}
    fresh = sorted(store.month("USD", AUG).select(*marts.CURRENCY_MART_COLUMNS).collect())
    assert fresh == sorted(marts.currency_mart(p2, a, m, "2019-08-31", "USD").collect())


def test_word_count_job_single_file_keeps_order(spark, scratch):
    import csv

    from martlet.plans import text_jobs
    from martlet.sources import tables as T

    t = T.Tables(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "one")
    text_jobs.bigram_count_job(t.text_files, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), newline="") as fh:
        rows = [(w, int(c)) for w, c in list(csv.reader(fh))[1:]]
    assert rows == [tuple(r) for r in text_jobs.bigram_count_from_tables(spark, data_dir("sf0.001")).collect()]


def test_csv_export_keeps_empty_text_apart_from_null(spark, scratch):
    p, a, m = golden_tables(spark)
    # Made-up junk row: an empty article id, the only purchase of a new customer.
    junk = spark.createDataFrame([("2019-08-07", "c8", "", "0.3", 1, "USD", None, None)], p.schema)
    mart = marts.customer_mart(p.unionByName(junk), a, m, "2019-08-31")
    back = exports.export_customer_mart(mart, os.path.join(scratch, "m.csv"))
    rows = {r.customer_id: r for r in back.collect()}
    assert rows["c8"].most_exp_article_id == "" and rows["c8"].customer_group_by_age is None
    assert sorted(back.collect()) == sorted(mart.collect())
