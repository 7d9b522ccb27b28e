"""Physical plans: month bounds reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import pytest

from martlet.plans import backfill, marts, measures, sales_report, text_jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize(
    "query",
    [
        marts.customer_mart_from_tables,
        marts.currency_mart_from_tables,
        marts.loyalty_mart_from_tables,
        marts.loyalty_mart_history_from_tables,
        marts.currency_mart_all_targets_from_tables,
        backfill.backfill_loyalty_mart_from_tables,
        backfill.backfill_currency_mart_from_tables,
        measures.loyalty_streak_window_from_tables,
        text_jobs.word_count_from_tables,
        text_jobs.bigram_count_from_tables,
        text_jobs.approx_distinct_words_from_tables,
    ],
)
def test_no_python_per_row(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_month_bounds_are_pushed_and_columns_pruned(spark):
    text = plan_text(marts.currency_mart_from_tables(spark, data_dir("sf0.001"), "2019-08-31", "BYN"))
    assert "GreaterThanOrEqual(t_dat,2019-08-01)" in text
    assert "LessThanOrEqual(t_dat,2019-08-31)" in text
    assert "sales_channel_id" not in text and "loaded_at" not in text


def test_backfill_scans_only_built_months(spark):
    text = plan_text(backfill.backfill_currency_mart_from_tables(spark, data_dir("sf0.001"), "2019-08-31", "USD"))
    assert "GreaterThanOrEqual(t_dat,2019-06-01)" in text and "LessThanOrEqual(t_dat,2019-06-30)" in text
    assert "GreaterThanOrEqual(t_dat,2019-08-01)" in text
    assert "GreaterThanOrEqual(t_dat,2019-07-01)" not in text


def test_single_month_aggregate_shuffles_on_customer_only(spark):
    text = plan_text(marts.customer_mart_from_tables(spark, data_dir("sf0.001")))
    assert "hashpartitioning(customer_id#" in text
    assert "hashpartitioning(2019" not in text


def test_purchase_scan_parses_each_rate_text_once(spark):
    assert plan_text(measures.purchase_scan_from_tables(spark, data_dir("sf0.001"))).count("from_json") == 1


@pytest.mark.parametrize(
    "query",
    [
        marts.currency_mart_history_from_tables,
        marts.loyalty_mart_history_from_tables,
        marts.customer_mart_history_from_tables,
        backfill.loyalty_store_refresh_from_tables,
    ],
)
def test_whole_histories_send_short_customer_ids(spark, query):
    assert "unhex(customer_id" in plan_text(query(spark, data_dir("sf0.001")))


def test_sales_report_counts_customers_without_sending_them_for_every_total(spark):
    assert "Expand" not in plan_text(sales_report.sales_report_from_tables(spark, data_dir("sf0.001")))
