"""Month labels and arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.functions.months import (
    add_months,
    month_end,
    month_index_col,
    month_range,
    months_between,
    previous_month_end_col,
)

D = dt.date


@pytest.mark.parametrize(
    "day, label",
    [("2019-08-01", D(2019, 8, 31)), ("2020-02-10", D(2020, 2, 29)), ("2019-02-28", D(2019, 2, 28)), (D(2019, 12, 5), D(2019, 12, 31))],
)
def test_month_end(day, label):
    assert month_end(day) == label


def test_add_months_crosses_years_and_leap_days():
    assert add_months("2019-01-31", -1) == D(2018, 12, 31)
    assert add_months("2020-03-31", -1) == D(2020, 2, 29)
    assert add_months("2019-11-30", 3) == D(2020, 2, 29)
    assert months_between("2019-09-30", "2018-09-30") == 12
    assert month_range("2019-11-30", "2020-02-29") == [D(2019, 11, 30), D(2019, 12, 31), D(2020, 1, 31), D(2020, 2, 29)]


def test_column_helpers_agree_with_python(spark):
    days = [D(2019, 4, 30), D(2020, 3, 31), D(2019, 1, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(previous_month_end_col(F.col("d")).alias("p"), month_index_col(F.col("d")).alias("i")).collect()
    assert [r.p for r in got] == [D(2019, 3, 31), D(2020, 2, 29), D(2018, 12, 31)]
    assert [r.i for r in got] == [d.year * 12 + d.month for d in days]
