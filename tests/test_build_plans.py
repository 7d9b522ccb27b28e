"""Which months a run builds, for each starting state of the store."""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.plans.backfill import currency_build_months, loyalty_build_plan

D = dt.date
APR, MAY, JUN, JUL, AUG = D(2019, 4, 30), D(2019, 5, 31), D(2019, 6, 30), D(2019, 7, 31), D(2019, 8, 31)


@pytest.mark.parametrize(
    "stored, built",
    [
        (set(), [JUN, JUL, AUG]),
        ({JUL}, [JUN, AUG]),
        ({JUN}, [JUL, AUG]),
        ({JUN, JUL}, [AUG]),
    ],
)
def test_currency_months(stored, built):
    assert currency_build_months(stored, "2019-08-31") == built


def test_currency_months_stop_at_first_month():
    assert currency_build_months(set(), "2018-10-31") == [D(2018, 9, 30), D(2018, 10, 31)]


@pytest.mark.parametrize(
    "stored, months, levels, seed",
    [
        (set(), [MAY, JUN, JUL, AUG], [1, 2, 3, 4], None),
        ({JUN}, [JUL, AUG], [3, 4], JUN),
        ({JUL}, [AUG], [4], JUL),
        ({APR}, [MAY, JUN, JUL, AUG], [1, 2, 3, 4], None),
        ({JUN, JUL}, [AUG], [4], JUL),
    ],
)
def test_loyalty_plan(stored, months, levels, seed):
    plan = loyalty_build_plan(stored, "2019-08-31", 4)
    assert (plan.months, plan.levels, plan.seed) == (months, levels, seed)


def test_loyalty_plan_near_first_month():
    plan = loyalty_build_plan(set(), "2018-10-31", 4)
    assert (plan.months, plan.levels, plan.seed) == ([D(2018, 9, 30), D(2018, 10, 31)], [3, 4], None)


def test_loyalty_plan_level_one_ignores_history():
    plan = loyalty_build_plan({JUL}, "2019-08-15", 1)
    assert (plan.months, plan.levels, plan.seed) == ([AUG], [1], None)
