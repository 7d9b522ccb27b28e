"""Recommended articles against a search over every article."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from martlet.plans import offer_articles
from martlet.sources import tables as T
from tests.conftest import data_dir

MONTH = "2019-08-31"


def full_search(bought: list[tuple], customer: str, repeats: float, n: int) -> list[float]:
    """Likelihoods of the best ``n`` of all articles."""
    group = {a: g for _, _, a, g in bought}
    buyers = Counter(a for _, a in {(c, a) for c, day, a, _ in bought if str(day) >= "2019-08-01"})
    in_group = Counter()
    for article, count in buyers.items():
        in_group[group[article]] += count
    own = Counter(a for c, _, a, _ in set(bought) if c == customer)
    own_group = Counter()
    for article, count in own.items():
        own_group[group[article]] += count
    days, everybody = sum(own.values()), sum(buyers.values())
    found = []
    for article, g in group.items():
        new = 0.0
        if buyers[article]:
            new = (own_group[g] + 100 * in_group[g] / everybody) / (days + 100) * buyers[article] / in_group[g]
        found.append(repeats * (own[article] / days if days else 0) + (1 - repeats) * new)
    return sorted((x for x in found if x), reverse=True)[:n]


def plain_repeats(bought: list[tuple], customers: list[str]) -> float:
    """Share of the month's purchases that repeat earlier articles beyond chance."""
    sold = Counter(a for _, a in {(c, a) for c, day, a, _ in bought if str(day) >= "2019-08-01"})
    purchases = repeated = expected = 0
    for customer in customers:
        own = {(day, a) for c, day, a, _ in bought if c == customer}
        earlier = {a for day, a in own if str(day) < "2019-08-01"}
        now = [a for day, a in own if str(day) >= "2019-08-01"]
        if earlier and now:
            purchases += len(now)
            repeated += sum(a in earlier for a in now)
            expected += len(now) * sum(sold[a] for a in earlier) / sold.total()
    return max(0.0, (repeated - expected) / (purchases - expected)) if purchases else 0.0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_article_is_likelier_than_those_recommended(spark, scale):
    t = T.Tables(spark, data_dir(scale))
    bought = offer_articles.catalogued_purchases(t.purchases, t.articles, MONTH).select("customer_id", "day", *offer_articles.ARTICLE)
    rows = [tuple(r) for r in bought.collect()]
    customers = [*sorted({r[0] for r in rows if r[0]})[:25], "nobody"]
    got = defaultdict(list)
    listed = spark.createDataFrame([(c,) for c in customers], "customer_id string")
    for r in offer_articles.likely_articles(listed, bought, MONTH, 5).orderBy("customer_id", "place").collect():
        got[r.customer_id].append(r.likelihood)
    repeats = plain_repeats(rows, customers)
    for customer in customers:
        assert got[customer] == pytest.approx(full_search(rows, customer, repeats, 5)), customer


def test_everybody_on_the_offer_list_gets_their_articles(spark):
    root = data_dir("sf0.01")
    rows = offer_articles.offer_recommendations_from_tables(spark, root).collect()
    listed = {r.customer_id for r in offer_articles.offer_list(*(getattr(T.Tables(spark, root), n) for n in ("purchases", "articles", "members")), MONTH, "BYN", 4).collect()}
    assert {r.customer_id for r in rows} == listed and len(rows) == 12 * len(listed) > 0


def test_no_purchases_give_no_recommendations(spark):
    empty = spark.createDataFrame([], "customer_id string, day date, article_key long, product_group_name string")
    assert offer_articles.likely_articles(empty.select("customer_id"), empty, MONTH, 5).collect() == []
