"""Laws between queries that hold on any input: sums, bounds and equal ways to the same result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.functions import columns as C
from martlet.functions.months import month_range
from martlet.operators.streaks import streak_step
from martlet.plans import backfill, marts, measures, text_jobs
from martlet.sources import tables as T
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_purchase_counts_sum_to_rows(spark, scale):
    root = data_dir(scale)
    counts = measures.purchase_count_from_tables(spark, root).groupBy("part_date").agg(F.sum("number_of_articles").alias("n"))
    rows = T.Tables(spark, root).purchases.groupBy(F.last_day(F.to_date("t_dat")).alias("part_date")).count()
    assert sorted(counts.collect()) == sorted(rows.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_offer_never_exceeds_loyalty(spark, scale):
    hist = marts.loyalty_mart_history_from_tables(spark, data_dir(scale))
    assert hist.where("offer > customer_loyality").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_history_equals_single_months(spark, scale):
    root = data_dir(scale)
    hist = marts.currency_mart_history_from_tables(spark, root, "USD")
    for month in ("2019-01-31", "2020-02-29"):
        one = marts.currency_mart_from_tables(spark, root, month, "USD").collect()
        assert sorted(hist.where(F.col("part_date") == F.lit(dt.date.fromisoformat(month))).collect()) == sorted(one)


def test_streak_window_equals_repeated_steps(spark):
    root = data_dir("sf0.01")
    purchases = T.Tables(spark, root).purchases
    window = {(r.part_date, r.customer_id): r.loyal_months_nr for r in measures.loyalty_streak_window(purchases).collect()}
    previous = None
    for month in month_range("2018-09-30", "2019-12-31"):
        buyers = T.month_filter(purchases, month).select("customer_id").distinct()
        step = streak_step(buyers, previous, 99).collect()
        for r in step:
            assert window[(month, r.customer_id)] == r.loyal_months_nr
        previous = spark.createDataFrame(step, "customer_id string, loyal_months_nr int")


@pytest.mark.parametrize("scale", SCALES)
def test_bigram_total_is_words_minus_lines_with_a_token(spark, scale):
    root = data_dir(scale)
    words = text_jobs.word_count_from_tables(spark, root).agg(F.sum("count")).first()[0] or 0
    pairs = text_jobs.bigram_count_from_tables(spark, root).agg(F.sum("count")).first()[0] or 0
    lines = text_jobs.tokenize_words_from_tables(spark, root).where(F.size("tokens") > 0).count()
    assert pairs == words - lines
    assert text_jobs.explode_terms_from_tables(spark, root).count() == words


@pytest.mark.parametrize("scale", SCALES)
def test_results_do_not_depend_on_partitioning(spark, scale):
    t = T.Tables(spark, data_dir(scale))
    a = marts.loyalty_mart_history(t.purchases, t.articles, t.members, "BYN", 3)
    b = marts.loyalty_mart_history(t.purchases.repartition(13).orderBy(F.rand(7)), t.articles.repartition(3), t.members, "BYN", 3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_all_targets_counts_do_not_depend_on_currency(spark):
    rows = marts.currency_mart_all_targets_from_tables(spark, data_dir("sf0.01"))
    per = rows.groupBy("customer_id").agg(
        F.countDistinct("number_of_articles", "number_of_product_groups", "customer_group_by_age").alias("n"),
        F.count("*").alias("c"),
    )
    assert per.where("n > 1 or c <> 3").count() == 0


def test_stale_months_rebuild_only_stale(spark):
    root = data_dir("sf0.01")
    refreshed = backfill.currency_store_refresh_from_tables(spark, root)
    stale = backfill.stale_stored_months_from_tables(spark, root).where("mart = 'currency' and late_rows > 0").collect()
    stale_keys = {(r.dm_currency, r.part_date) for r in stale}
    got = {(r.dm_currency, r.part_date, r.refreshed) for r in refreshed.select("dm_currency", "part_date", "refreshed").distinct().collect()}
    assert {(c, d) for c, d, f in got if f} == stale_keys
    assert all(not f for c, d, f in got if (c, d) not in stale_keys)


def test_short_ids_differ_and_read_back(spark):
    ids = ["00ab", "00AB", "0ab", "ab", "", "\x00", "\x01ab", "\u00e9", "n/a", "f" * 64, None]
    short = C.short_id(F.col("id"))
    got = spark.createDataFrame([(i,) for i in ids], "id string").select("id", short.alias("short"), C.long_id(short).alias("long")).collect()
    assert all(r.id == r.long for r in got)
    assert len({r.short and bytes(r.short) for r in got}) == len(ids)
    assert max(len(r.short) for r in got if r.short) == 33
