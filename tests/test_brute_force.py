"""The currency mart against a plain-Python computation on random inputs with hot keys and ties."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from martlet.plans import marts
from martlet.sources.tables import ARTICLES_SCHEMA, MEMBERS_SCHEMA, PURCHASES_SCHEMA

Q17 = Decimal("1e-17")
Q8 = Decimal("1e-8")


def made_up_tables(seed: int):
    # Made-up retailer: one customer and one article hold about a third of all rows.
    rnd = random.Random(seed)
    customers = [f"c{i}" for i in range(12)]
    members = [(c, None, None, rnd.choice(["ACTIVE", "LEFT CLUB", None]), "NONE", rnd.choice([None, 18, 23, 59, 60, 99]), "p")
               for c in customers[:10]]
    groups = ["Tops", "Bottoms", "tops", "Tops ", None]
    articles = [(100000000 + i, 1, "n", 1, "t", rnd.choice(groups), "c", None) for i in range(8)]
    purchases = []
    for _ in range(300):
        cust = "c0" if rnd.random() < 0.33 else rnd.choice(customers)
        if rnd.random() < 0.33:
            art = "0100000000"
        else:
            art = rnd.choice(["0100000001", "100000002", "0100000005", "0100000007", "0199999999", "n/a", ""])
        day = f"2019-08-{rnd.randint(1, 31):02d}"
        price = rnd.choice(["0.1", "0.25", "0.5", "0.33333333333333333"])
        cur = rnd.choice(["USD", "EUR", "BYN"])
        usd = rnd.choice(["1.1", "0.4", "1.123456"])
        rates = rnd.choice([f"{{'usd': {usd}, 'byn': 2.5}}", f'{{"USD": {usd}, "Byn": 2.5}}', f"{{'Usd':{usd},'usd':9, 'BYN': 2.5, 'byn': 7}}"])
        purchases.append((day, cust, art, price, 1, cur, rates, None))
    return purchases, articles, members


def brute_force(purchases, articles, members, target):
    groups = {a[0]: a[5] for a in articles}
    ages = {m[0]: m[5] for m in members}
    out = {}
    for day, cust, art, price, _, cur, rates, _ in purchases:
        p = Decimal(price)
        if cur != target:
            text = rates.upper()
            key = f"'{target}'" if f"'{target}'" in text else f'"{target}"'
            rate = Decimal(text.split(key, 1)[1].split(":", 1)[1].split(",")[0].strip(" }'\"")).quantize(Q8, ROUND_HALF_UP)
            p = (p * rate).quantize(Q17, ROUND_HALF_UP)
        key_art = int(art) if art.isdigit() and 1 <= len(art) <= 10 else None
        g = groups.get(key_art)
        o = out.setdefault(cust, {"amount": Decimal(0), "n": 0, "groups": set(), "best": None})
        o["amount"] += p
        o["n"] += 1
        if g is not None:
            o["groups"].add(g)
        cand = (-p, day, art)
        o["best"] = cand if o["best"] is None or cand < o["best"] else o["best"]
    rows = []
    for cust, o in out.items():
        if cust in ages:
            age = ages[cust]
            band = "S" if age is None or age < 23 else "R" if age > 59 else "A"
        else:
            band = None
        rows.append((cust, band, o["amount"], o["best"][2], o["n"], len(o["groups"])))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("target", ["USD", "BYN"])
def test_currency_mart_equals_brute_force(spark, seed, target):
    purchases, articles, members = made_up_tables(seed)
    got = marts.currency_mart(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA).repartition(5),
        spark.createDataFrame(articles, ARTICLES_SCHEMA),
        spark.createDataFrame(members, MEMBERS_SCHEMA),
        "2019-08-31",
        target,
    ).collect()
    got = sorted(
        ((r.customer_id, r.customer_group_by_age, r.transaction_amount, r.most_exp_article_id, r.number_of_articles,
          r.number_of_product_groups) for r in got),
        key=repr,
    )
    want = brute_force(purchases, articles, members, target)
    assert [(c, b, a.normalize(), t, n, g) for c, b, a, t, n, g in got] == [
        (c, b, a.normalize(), t, n, g) for c, b, a, t, n, g in want
    ]
