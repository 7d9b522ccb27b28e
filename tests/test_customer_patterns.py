"""Baskets, entry paths, price bands, shared customers, streak lengths and lapses against plain versions over whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from martlet.plans import baskets, rate_gaps, summaries, survival
from martlet.sources import tables as T
from martlet.streaming import lapses
from tests.conftest import data_dir
from tests.golden import golden_tables
from tests.oracle import duckdb_rows, duckdb_sql, same_rows

GROUP_DAYS = """SELECT DISTINCT customer_id, CAST(t_dat AS DATE), product_group_name FROM purchases p JOIN articles a
ON TRY_CAST(p.article_id AS BIGINT) = a.article_id WHERE t_dat >= '2018-09-01' AND product_group_name IS NOT NULL"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_baskets_hold_every_frequent_set(spark, scale):
    own = defaultdict(set)
    for customer, day, group in duckdb_rows(data_dir(scale), GROUP_DAYS):
        own[customer, day.year, day.month].add(group)
    n, counts = len(own), defaultdict(int)
    for basket in own.values():
        for size in range(1, len(basket) + 1):
            for groups in combinations(sorted(basket), size):
                counts[groups] += 1
    want = {g: c for g, c in counts.items() if len(g) > 1 and 100 * c >= 2 * n}
    got = {tuple(r.product_groups): r for r in baskets.groups_bought_together_from_tables(spark, data_dir(scale), 0.02).collect()}
    assert {g: r.baskets for g, r in got.items()} == want and want
    for groups, row in got.items():
        chance = 1.0
        for group in groups:
            chance *= counts[group,] / n
        assert row.share == row.baskets / n and row.lift == pytest.approx(row.share / chance)


def test_paths_follow_the_order_of_first_purchases(spark):
    entered = defaultdict(dict)
    for customer, day, group in duckdb_rows(data_dir("sf0.001"), GROUP_DAYS):
        entered[customer][group] = min(day, entered[customer].get(group, day))
    groups = sorted({g for days in entered.values() for g in days})

    def followers(path: tuple) -> int:
        return sum(all(a in d and b in d and d[a] < d[b] for a, b in zip(path, path[1:])) and path[0] in d for d in entered.values())

    least, want, frontier = 0.05 * len(entered), {}, [(g,) for g in groups]
    while frontier:
        kept = {path: n for path in frontier if (n := followers(path)) >= least}
        want |= kept
        frontier = [(*path, g) for path in kept for g in groups if g not in path]
    got = {tuple(r.path): r for r in baskets.group_entry_paths_from_tables(spark, data_dir("sf0.001"), 0.05).collect()}
    assert {p: r.customers for p, r in got.items()} == {p: n for p, n in want.items() if len(p) > 1}
    assert all(r.next_share == pytest.approx(r.customers / want[p[:-1]]) for p, r in got.items())


def test_one_basket_and_no_purchases(spark):
    purchases, articles, _ = golden_tables(spark)
    one = purchases.where("customer_id = 'c1' and t_dat like '2019-08%'")
    (row,) = baskets.groups_bought_together(one, articles).collect()
    assert tuple(row) == (["Accessories", "Socks & Tights"], 1, 1.0, 1.0)
    assert [r.path for r in baskets.group_entry_paths(one, articles).collect()] == [["Accessories", "Socks & Tights"]]
    for job in (baskets.groups_bought_together, baskets.group_entry_paths):
        assert job(purchases.limit(0), articles).count() == 0


def test_price_bands_of_any_range_keep_their_ranks(spark, scratch):
    prices = defaultdict(list)
    t = T.Tables(spark, data_dir("sf0.001"))
    for part_date, group, price in summaries.priced_rows(T.since_filter(t.purchases, "2018-09-01"), t.articles, "BYN").select(
        "part_date", "product_group_name", F.col("dm_price").cast("double")
    ).collect():
        prices[group, part_date].append(price)
    got = summaries.group_price_quantiles_from_tables(spark, data_dir("sf0.001")).collect()
    months = sorted({m for _, m in prices})
    ranges = [(g, a, b) for g in {g for g, _ in prices if g} for a, b in [*combinations(months, 2), *((m, m) for m in months)]]
    own = {key: [p for m in months if key[1] <= m <= key[2] for p in prices.get((key[0], m), ())] for key in ranges}
    assert {tuple(r)[:4] for r in got} >= {(*key, len(p)) for key, p in own.items() if p}
    for row in got:
        some = own.get((row.product_group_name, row.from_date, row.to_date))
        for name, q in summaries.QUANTILES.items() if some else ():
            below, up_to = sum(p < row[name] for p in some), sum(p <= row[name] for p in some)
            assert below <= (q + 0.01) * len(some) and up_to >= (q - 0.01) * len(some)


def test_small_audiences_overlap_exactly(spark):
    audiences = defaultdict(set)
    for customer, day, group in duckdb_rows(data_dir("sf0.001"), GROUP_DAYS):
        audiences["group", group].add(customer)
    for customer, month in duckdb_rows(data_dir("sf0.001"), "SELECT customer_id, last_day(CAST(t_dat AS DATE)) FROM purchases WHERE t_dat >= '2018-09-01'"):
        audiences["month", month.isoformat()].add(customer)
    order = sorted(audiences, key=lambda a: (a[0] == "group", a[1]))
    want = [(*a, *b, len(audiences[a]), len(audiences[b]), len(audiences[a] & audiences[b])) for a, b in combinations(order, 2)]
    assert same_rows(summaries.audience_overlap_from_tables(spark, data_dir("sf0.001")).collect(), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streak_lengths(spark, scale):
    got = survival.streak_survival_from_tables(spark, data_dir(scale)).collect()
    want = sorted(duckdb_rows(data_dir(scale), duckdb_sql("streak_survival")))
    assert [tuple(r)[:4] for r in sorted(got)] == [r[:4] for r in want]
    assert [r.survival for r in sorted(got)] == pytest.approx([r[4] for r in want])
    for row, following in zip(sorted(got), sorted(got)[1:]):
        assert following.at_risk == row.at_risk - row.ended - row.running


def test_missing_rates_are_bridged(spark):
    # Made-up purchases: a majority rate, a tie, a day without rates and one before any rate.
    rates = lambda r: f"{{'BYN': {r}}}" if r else None
    rows = [("2019-01-01", "USD", None), ("2019-01-02", "USD", 2.0), ("2019-01-02", "USD", 3.0), ("2019-01-02", "USD", None)]
    rows += [("2019-01-04", "USD", None), ("2019-01-04", "BYN", None), ("2019-01-04", "EUR", None), ("2019-01-05", "USD", 4.0)]
    purchases = spark.createDataFrame([(d, "c", "1", "0.5", 1, cur, rates(r), None) for d, cur, r in rows], T.PURCHASES_SCHEMA)
    got = rate_gaps.convert_with_last_rate(purchases, "byn").collect()
    second = dt.date(2019, 1, 2)
    want = [("2019-01-01", "USD", None, None), ("2019-01-02", "USD", 1.0, second), ("2019-01-02", "USD", 1.5, second)]
    want += [("2019-01-02", "USD", 1.5, second), ("2019-01-04", "USD", 1.5, second), ("2019-01-04", "BYN", 0.5, None)]
    want += [("2019-01-04", "EUR", None, None), ("2019-01-05", "USD", 2.0, dt.date(2019, 1, 5))]
    assert same_rows([(r.t_dat, r.currency, r.dm_price and float(r.dm_price), r.rate_date) for r in got], want)


def test_late_purchases_withdraw_alerts(spark, scratch):
    paths = [os.path.join(scratch, name) for name in ("landing", "months", "checkpoint")]

    def arrive(*days: str) -> list[tuple]:
        rows = [(*d.split(" ")[::-1], "1", "0.1", 1, "USD", None, None) for d in days]
        spark.createDataFrame(rows, T.PURCHASES_SCHEMA).write.mode("append").parquet(paths[0])
        lapses.start_purchase_month_stream(spark, *paths).awaitTermination()
        return sorted(tuple(r)[:3] + (r.returned_date,) for r in lapses.current_lapse_alerts(spark, paths[1], 2).collect())

    january, february, april = dt.date(2019, 1, 31), dt.date(2019, 2, 28), dt.date(2019, 4, 30)
    assert arrive("a 2019-01-05", "a 2019-02-01", "a 2019-02-01") == []
    assert arrive("b 2019-04-05") == [("a", february, 2, None)]
    assert arrive("a 2019-04-30") == [("a", february, 2, april)]
    assert arrive("a 2019-03-07", "b 2018-12-01", "b 2019-01-01") == [("b", january, 2, april)]
