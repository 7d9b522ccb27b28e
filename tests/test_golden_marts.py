"""The marts on the hand-made retailer, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from martlet.plans import backfill, marts
from tests.golden import golden_tables

AUG = dt.date(2019, 8, 31)


def by_customer(df):
    return {r.customer_id: r for r in df.collect()}


def test_loyalty_mart_cold_start(spark):
    p, a, m = golden_tables(spark)
    rows = by_customer(marts.loyalty_mart(p, a, m, "2019-08-31", "usd", 3))
    want = {
        "c1": ("S", "1.25", "103", 3, 2, "Accessories", 3, 1, 1),
        "c2": ("A", "0.60", "101", 2, 2, "Accessories", 3, 1, 0),
        "c3": ("A", "0.11", "999", 1, 0, None, 1, 0, 0),
        "c4": ("R", "0.40", "101", 2, 1, "Accessories", 1, 0, 0),
        "c5": ("S", "0.05", "102", 1, 1, "Socks & Tights", 1, 0, 0),
        "c9": (None, "0.40", "103", 1, 1, "Accessories", 1, 0, 0),
    }
    assert set(rows) == set(want)
    for cid, (age, amount, top, n, groups, fav, streak, loyal, offer) in want.items():
        r = rows[cid]
        got = (
            r.customer_group_by_age,
            r.transaction_amount,
            r.most_exp_article_id,
            r.number_of_articles,
            r.number_of_product_groups,
            r.most_freq_product_group_name,
            r.loyal_months_nr,
            r.customer_loyality,
            r.offer,
        )
        assert got == (age, Decimal(amount), top, n, groups, fav, streak, loyal, offer), cid
        assert r.part_date == AUG and r.dm_currency == "USD"


def test_customer_mart_does_not_convert(spark):
    p, a, m = golden_tables(spark)
    rows = by_customer(marts.customer_mart(p, a, m, "2019-08-15"))
    assert rows["c1"].transaction_amount == Decimal("2.00")
    assert rows["c1"].most_exp_article_id == "101"
    assert rows["c3"].transaction_amount == Decimal("0.10")
    assert rows["c9"].customer_group_by_age is None
    assert all(r.part_date == AUG for r in rows.values())


def test_currency_mart_matches_loyalty_columns(spark):
    p, a, m = golden_tables(spark)
    cur = by_customer(marts.currency_mart(p, a, m, "2019-08-31", "USD"))
    loy = by_customer(marts.loyalty_mart(p, a, m, "2019-08-31", "USD", 3))
    for cid in cur:
        for col in marts.CURRENCY_MART_COLUMNS:
            assert cur[cid][col] == loy[cid][col], (cid, col)


def test_cold_backfill_flags_each_month_against_its_level(spark):
    p, a, m = golden_tables(spark)
    plan = backfill.loyalty_build_plan(set(), "2019-08-31", 3)
    assert plan.months == [dt.date(2019, 6, 30), dt.date(2019, 7, 31), AUG] and plan.levels == [1, 2, 3]
    rows = backfill.backfill_loyalty_mart(p, a, m, plan, None, "USD").collect()
    june = {r.customer_id: r for r in rows if r.part_date == dt.date(2019, 6, 30)}
    july = {r.customer_id: r for r in rows if r.part_date == dt.date(2019, 7, 31)}
    assert {c for c, r in june.items() if r.customer_loyality} == {"c1", "c2", "c3"}
    assert {c for c, r in june.items() if r.offer} == {"c1", "c3"}
    assert {c for c, r in july.items() if r.customer_loyality} == {"c1", "c2"}
    assert {c for c, r in july.items() if r.offer} == {"c1"}


def test_seeded_backfill_continues_stored_streaks(spark):
    p, a, m = golden_tables(spark)
    plan = backfill.loyalty_build_plan({dt.date(2019, 6, 30)}, "2019-08-31", 4)
    assert plan.seed == dt.date(2019, 6, 30) and plan.levels == [3, 4]
    seed = spark.createDataFrame([("c1", 7), ("c2", None)], "customer_id string, loyal_months_nr int")
    rows = backfill.backfill_loyalty_mart(p, a, m, plan, seed, "USD").collect()
    streak = {(r.part_date, r.customer_id): r.loyal_months_nr for r in rows}
    assert streak[(dt.date(2019, 7, 31), "c1")] == 8
    assert streak[(AUG, "c1")] == 9
    assert streak[(dt.date(2019, 7, 31), "c2")] == 1
    assert streak[(AUG, "c3")] == 1


def test_level_one_gives_streak_one(spark):
    p, a, m = golden_tables(spark)
    plan = backfill.loyalty_build_plan({dt.date(2019, 7, 31)}, "2019-08-31", 1)
    assert plan.seed is None and plan.months == [AUG]
    rows = backfill.backfill_loyalty_mart(p, a, m, plan, None, "USD").collect()
    assert {r.loyal_months_nr for r in rows} == {1}
    assert {r.customer_loyality for r in rows} == {1}


def test_all_targets_share_counts(spark):
    p, a, m = golden_tables(spark)
    p = p.where("currency = 'USD' or current_exchange_rate is not null")
    rows = marts.currency_mart_all_targets(p, a, m, "2019-08-31", ("USD",)).collect()
    single = marts.currency_mart(p, a, m, "2019-08-31", "USD").collect()
    assert sorted(rows) == sorted(single)


def test_missing_rate_fails(spark):
    p, a, m = golden_tables(spark)
    with pytest.raises(Exception, match="no exchange rate"):
        marts.currency_mart(p, a, m, "2019-08-31", "EUR").collect()


def test_level_below_one_is_rejected(spark):
    p, a, m = golden_tables(spark)
    with pytest.raises(ValueError):
        marts.loyalty_mart(p, a, m, "2019-08-31", "USD", 0)
    with pytest.raises(ValueError):
        backfill.loyalty_build_plan(set(), "2019-08-31", 0)


def test_missing_price_fails(spark):
    p, a, m = golden_tables(spark)
    broken = p.withColumn("price", F.when(F.col("customer_id") == "c2", None).otherwise(F.col("price")))
    with pytest.raises(Exception, match="no price"):
        marts.customer_mart(broken, a, m, "2019-08-31").collect()
