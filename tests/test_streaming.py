"""Streaming jobs on the hand-made retailer: late rows revise later months; restarts count once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from martlet.plans import marts, text_jobs
from martlet.streaming import loyalty as L
from martlet.streaming import words as W
from tests.golden import golden_tables

AUG = dt.date(2019, 8, 31)


def test_late_row_revises_later_streaks(spark, scratch):
    purchases, articles, members = golden_tables(spark)
    landing = os.path.join(scratch, "landing")
    late = (F.col("t_dat") == "2019-07-01") & (F.col("customer_id") == "c1")
    paths = {name: os.path.join(scratch, name) for name in ("partials", "marts", "ck")}

    def run():
        L.start_loyalty_stream(
            spark, landing, paths["partials"], paths["marts"], paths["ck"], articles, members, "USD", 3
        ).awaitTermination()

    purchases.where(~late).write.mode("append").parquet(landing)
    run()
    before = {r.customer_id: r for r in L.current_loyalty_mart(spark, paths["marts"]).where(F.col("part_date") == AUG).collect()}
    assert before["c1"].loyal_months_nr == 1 and before["c1"].offer == 0

    purchases.where(late).write.mode("append").parquet(landing)
    run()
    run()
    now = L.current_loyalty_mart(spark, paths["marts"])
    after = {r.customer_id: r for r in now.where(F.col("part_date") == AUG).collect()}
    assert after["c1"].loyal_months_nr == 3 and after["c1"].customer_loyality == 1 and after["c1"].offer == 1
    expected = marts.loyalty_mart_history(purchases, articles, members, "USD", 3)
    assert sorted(now.collect()) == sorted(expected.collect())


def test_files_landed_together_are_one_batch_with_one_file_per_bucket(spark, scratch):
    purchases, articles, members = golden_tables(spark)
    landing, partials, mart, checkpoint = (os.path.join(scratch, name) for name in ("landing", "partials", "marts", "ck"))
    purchases.repartition(5).write.parquet(landing)
    L.start_loyalty_stream(spark, landing, partials, mart, checkpoint, articles, members, "USD", 3).awaitTermination()
    folders = [files for _, _, files in os.walk(partials) if any(f.endswith(".parquet") for f in files)]
    assert all(sum(f.endswith(".parquet") for f in files) == 1 for files in folders)
    assert {r.batch_id for r in spark.read.parquet(mart).select("batch_id").distinct().collect()} == {0}
    expected = marts.loyalty_mart_history(purchases, articles, members, "USD", 3)
    assert sorted(L.current_loyalty_mart(spark, mart).collect()) == sorted(expected.collect())


def test_word_stream_counts_each_file_once(spark, scratch):
    # Made-up review files landing in two drops; one hidden file never counts.
    rows = [
        ("corpus/a.txt", "good shirt good", dt.datetime(2019, 1, 1)),
        ("corpus/_tmp.txt", "ignored words", dt.datetime(2019, 1, 2)),
        ("corpus/b.txt", "shirt fits", dt.datetime(2019, 2, 1)),
    ]
    files = spark.createDataFrame(rows, "path string, content string, modified_at timestamp_ntz")
    landing, sink, ck = (os.path.join(scratch, n) for n in ("landing", "sink", "ck"))
    files.where("path <> 'corpus/b.txt'").write.mode("append").parquet(landing)
    W.start_word_count_stream(spark, landing, sink, ck).awaitTermination()
    files.where("path = 'corpus/b.txt'").write.mode("append").parquet(landing)
    W.start_word_count_stream(spark, landing, sink, ck).awaitTermination()
    W.start_word_count_stream(spark, landing, sink, ck).awaitTermination()
    got = sorted(tuple(r) for r in W.current_word_counts(spark, sink).collect())
    assert got == sorted(tuple(r) for r in text_jobs.word_count(files.where("path not like 'corpus/\\\\_%'")).collect())
    assert dict(got) == {"good": 2, "shirt": 2, "fits": 1}
