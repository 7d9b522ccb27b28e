"""Refresh of the loyalty store, marts from and to CSV files, and the check of the sales export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet.plans import backfill, exports, marts, quarantine
from martlet.sources import tables as T
from martlet.sources.store import MartStore
from tests.conftest import data_dir
from tests.golden import golden_tables

JUN, JUL, AUG = dt.date(2019, 6, 30), dt.date(2019, 7, 31), dt.date(2019, 8, 31)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_loyalty_months_equal_the_history(spark, scale):
    t = T.Tables(spark, data_dir(scale))
    after = backfill.loyalty_store_refresh(t.mart_store, t.purchases, t.articles, t.members, 3)
    fresh = after.where("refreshed").drop("refreshed")
    pairs = backfill.outdated_loyalty_pairs(t.mart_store, t.purchases)
    assert pairs
    want = []
    for currency in {c for c, _ in pairs}:
        months = [F.lit(m) for c, m in pairs if c == currency]
        history = marts.loyalty_mart_history(t.purchases, t.articles, t.members, currency, 3)
        want += history.where(F.col("part_date").isin(*months)).collect()
    assert sorted(map(repr, fresh.collect())) == sorted(map(repr, want))
    index = {(r.dm_currency, r.part_date): r.customers for r in backfill.stored_month_index(t.mart_store.where("mart = 'loyalty'")).collect()}
    kept = {(r.dm_currency, r.part_date): r["count"] for r in after.where("not refreshed").groupBy("dm_currency", "part_date").count().collect()}
    assert kept == {key: n for key, n in index.items() if key not in pairs}


def test_late_rows_revise_the_stored_months_after_them(spark, scratch):
    p, a, m = golden_tables(spark)
    store = MartStore.loyalty(spark, os.path.join(scratch, "loyalty"))
    backfill.run_loyalty_mart_job(p, a, m, store, "2019-08-31", "USD", 3)
    assert backfill.refresh_loyalty_store(p, a, m, store, 3) == []
    # A made-up purchase that reaches the warehouse long after July was stored.
    late = spark.createDataFrame([("2019-07-20", "c3", "101", "0.70", 1, "USD", None, dt.datetime(2100, 1, 1))], p.schema)
    p = p.unionByName(late)
    assert backfill.refresh_loyalty_store(p, a, m, store, 3) == [("USD", JUL), ("USD", AUG)]
    got = store.read().where("part_date > date'2019-06-30'").select(*marts.LOYALTY_MART_COLUMNS).collect()
    want = marts.loyalty_mart_history(p, a, m, "USD", 3).where(F.col("part_date").isin(F.lit(JUL), F.lit(AUG))).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert {r.loyal_months_nr for r in got if r.customer_id == "c3" and r.part_date == AUG} == {3}
    assert store.month("USD", JUN).count() == 3


def test_loyalty_run_from_exports_equals_the_run_on_tables(spark, scratch):
    p, a, m = golden_tables(spark)
    # Made-up group name and customer id with characters that a CSV file must quote.
    a = a.withColumn("product_group_name", F.concat("product_group_name", F.lit(' "x",\n')))
    p, m = (df.withColumn("customer_id", F.regexp_replace("customer_id", "c1", ' "c,\n1 ')) for df in (p, m))
    paths = []
    for name, df in (("purchases", p.drop("loaded_at")), ("articles", a), ("members", m)):
        paths.append(os.path.join(scratch, name))
        shuffled = df.select(F.lit("more").alias("extra"), *reversed(df.columns))
        shuffled.write.options(header=True, **exports.FAITHFUL).csv(paths[-1])
    stores = [MartStore.loyalty(spark, os.path.join(scratch, f"store-{i}")) for i in range(2)]
    got = exports.loyalty_mart_from_exports(spark, *paths, stores[0], "2019-08-31", "USD", 3).collect()
    want = backfill.run_loyalty_mart_job(p, a, m, stores[1], "2019-08-31", "USD", 3).collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, want))
    with pytest.raises(ValueError):
        exports.loyalty_mart_from_exports(spark, *paths, stores[0], "2019-08-31", "USD", 0)


def test_currency_run_with_export_stores_what_it_writes(spark, scratch):
    p, a, m = golden_tables(spark)
    store, output = MartStore.currency(spark, os.path.join(scratch, "store")), os.path.join(scratch, "csv")
    got = exports.currency_mart_csv_job(p, a, m, store, "2019-08-17", "usd", output).collect()
    assert {r.part_date for r in got} == {JUN, JUL, AUG}
    stored = store.read().select(*marts.CURRENCY_MART_COLUMNS).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, stored))
    with pytest.raises(Exception, match="(?i)exist"):
        exports.currency_mart_csv_job(p.limit(0), a, m, store, "2019-08-17", "USD", output)
    assert store.read().count() == len(stored)


def test_rows_that_stop_a_run_are_set_aside(spark, scratch):
    good = {"t_dat": "2019-08-01", "price": "0.5", "currency": "USD", "current_exchange_rate": "{'byn': '2.5', 'EUR': 'x'}"}
    # Made-up malformed values.
    cases = [
        ({}, None),
        ({"price": "8.4e-05"}, None),
        ({"price": "-1"}, None),
        ({"currency": "BYN", "current_exchange_rate": "none"}, None),
        ({"t_dat": "2019-02-30", "price": "x"}, "date"),
        ({"t_dat": "2019-8-01"}, "date"),
        ({"t_dat": "2019-08-01 "}, "date"),
        ({"price": " 0.5"}, "price"),
        ({"price": "10000000000"}, "price"),
        ({"price": "NaN"}, "price"),
        ({"price": ""}, "price"),
        ({"currency": "byn", "current_exchange_rate": "{}"}, "rate"),
        ({"current_exchange_rate": "'BYN': 2.5"}, "rate"),
        ({"current_exchange_rate": "{'BYN': '1,1'}"}, "rate"),
        ({"current_exchange_rate": "{'BYN': 1.2.3}"}, "rate"),
        ({"current_exchange_rate": "{'BYN': 2 / 4}"}, "rate"),
        ({"current_exchange_rate": "{'BYN': 'n/a', 'BYN': 2}"}, "rate"),
        ({"current_exchange_rate": "{'BYN': 2, 'BYN': 'n/a'}"}, None),
    ]
    rows = []
    for i, (change, _) in enumerate(cases):
        r = good | change
        rows.append((r["t_dat"], str(i), "101", r["price"], 1, r["currency"], r["current_exchange_rate"], None))
    purchases = spark.createDataFrame(rows, T.PURCHASES_SCHEMA)
    accepted, rejected = (os.path.join(scratch, n) for n in ("accepted", "rejected"))
    got = quarantine.quarantine_purchases(purchases, "byn", accepted, rejected).collect()
    assert {int(r.customer_id): r.reason for r in got} == {i: why for i, (_, why) in enumerate(cases) if why}
    passed = spark.read.parquet(accepted)
    assert passed.columns == purchases.columns and passed.count() == len(cases) - len(got)
    _, articles, members = golden_tables(spark)
    assert marts.currency_mart(passed, articles, members, "2019-08-31", "BYN").count() == passed.count()


def test_large_exports_are_written_as_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 3)
    purchases = golden_tables(spark)[0].drop("loaded_at").coalesce(1)
    path = os.path.join(scratch, "purchases")
    exports.write_mart_csv(purchases, path)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == -(-purchases.count() // 3)
    assert sorted(T.read_csv_export(spark, path, "purchases").collect()) == sorted(purchases.collect())
