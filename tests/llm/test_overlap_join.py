"""The join of overlapping run sets against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from martlet.llm import overlap_join

# "node", "size" and "key" clash with names that the operator uses itself.
SCHEMA = "doc_id long, text string, node string, size string, key string"


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1))))


def plain_components(rows: list[tuple]) -> list[tuple]:
    sets = [plain_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 90 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    out = []
    for i, (name, _) in enumerate(rows):
        names = [other for (other, _), g in zip(rows, group) if g == group[i] and other is not None]
        out.append((name, len(sets[i]), min(names, default=None)))
    return sorted(out, key=str)


def edited(words: list[str], share: float, pick: random.Random) -> str:
    """The words with some of them replaced by others."""
    return " ".join(pick.choice("kvwz") * 3 if pick.random() < share else w for w in words)


def texts() -> list[tuple]:
    """Made-up texts: chains and stars of edited copies, exact copies, short texts, nulls, repeated rows and ids."""
    pick = random.Random(11)
    rows: list[tuple] = []
    for family in range(12):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(pick.choice([12, 40, 150, 600]))]
        rows += [(len(rows) + i, edited(words, pick.choice([0, 0.005, 0.01, 0.03]), pick)) for i in range(10)]
        chain = words
        for _ in range(4):
            chain = [*chain[len(chain) // 25 :], *("".join(pick.choices("abcdefgh", k=5)) for _ in range(len(chain) // 50))]
            rows.append((len(rows), " ".join(chain)))
    short = [None, "", " \n", "One", "one", "one two", "ONE two", "É a", "é a", "one two three", "one two  three", "x" * 100_000]
    rows += [(1_000 + i, text) for i, text in enumerate(short)]
    return rows + [rows[3], (3, "another text"), (None, rows[0][1]), (None, "no id here"), (None, None), (2_000, "a b " * 20_000)]


@pytest.mark.parametrize("block_runs", [overlap_join.BLOCK_RUNS, 500])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block_runs):
    monkeypatch.setattr(overlap_join, "BLOCK_RUNS", block_runs)
    rows = texts()
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    want = plain_components(rows)
    assert max(Counter(c for *_, c in want).values()) > 3
    assert sorted(map(tuple, overlap_join.linked(docs).collect()), key=str) == want


def test_an_empty_table_gives_an_empty_result(spark):
    assert overlap_join.linked(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lists_are_merged_up_to_the_needed_number():
    pick = random.Random(1)
    for _ in range(200):
        lists = [sorted(pick.sample(range(30), pick.randint(1, 20))) for _ in range(pick.randint(1, 9))]
        needed = pick.randint(1, len(lists))
        counts = Counter(x for own in lists for x in own)
        assert dict(overlap_join.often_listed(lists, needed)) == {x: n for x, n in counts.items() if n >= needed}


def test_partners_are_found_whatever_share_of_lists_is_long(monkeypatch):
    rng = np.random.default_rng(4)
    sets = [np.unique(np.r_[np.arange(90), rng.integers(0, 130, 12)]) for _ in range(60)]
    want = [[j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))] for a in sets]
    for weight in (0.0, 0.001, 0.1, 10.0):
        monkeypatch.setattr(overlap_join, "LONG_LISTS", weight)
        lists = overlap_join.InvertedLists(sets)
        assert [sorted(lists.partners(a)) for a in sets] == want


def test_near_copies_stand_in_few_lists():
    """Many copies edited in different places: their lists hold the edits, not the text that all share."""
    rng = np.random.default_rng(8)
    sets = []
    for _ in range(200):
        runs = np.arange(300)
        runs[rng.integers(0, 300, rng.integers(5, 25))] += 1000 * (1 + rng.integers(0, 50))
        sets.append(np.unique(runs))
    lists = overlap_join.InvertedLists(sets)
    assert len(lists.entries) < sum(map(len, sets)) / 5
    for a in sets[:40]:
        want = [j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))]
        assert sorted(lists.partners(a)) == want
