"""Phrase search and spelling variants on made-up reviews and on the whole review folder."""

from __future__ import annotations

from math import log

import pytest

from martlet.plans import phrase_index, spelling, text_jobs
from tests.conftest import data_dir

# Made-up review files.
FILES = [
    ("corpus/a.txt", "Very very soft.\nIt is soft, very soft\n"),
    ("corpus/b.txt", "\nvery\nsoft and it is"),
    ("corpus/c.txt", ""),
    ("corpus/d.txt", "it is it is it is very, soft! " + "word " * 40),
]


def test_phrases_stand_in_one_line(spark, scratch):
    phrase_index.write_phrase_index(spark.createDataFrame(FILES, "path string, content string"), scratch)
    asked = ["very soft", "it is it", "very very soft", "very soft", "--", "", "missing word"]
    got = phrase_index.search_phrases(spark, scratch, asked).collect()
    assert {tuple(r)[:4] for r in got} == {
        ("very soft", "corpus/a.txt", 2, 1),
        ("very soft", "corpus/d.txt", 1, 1),
        ("it is it", "corpus/d.txt", 2, 1),
        ("very very soft", "corpus/a.txt", 1, 1),
    }
    sizes = {"corpus/a.txt": 8, "corpus/d.txt": 48}
    for row in got:
        n = sum(r.phrase == row.phrase for r in got)
        weight = row.occurrences + 0.3 + 0.9 * sizes[row.path] / ((8 + 5 + 0 + 48) / 4)
        assert row.score == pytest.approx(log(1 + (4 - n + 0.5) / (n + 0.5)) * 2.2 * row.occurrences / weight)
    assert phrase_index.search_phrases(spark, scratch, ["--"]).count() == 0


def test_two_word_phrases_occur_as_often_as_their_bigram(spark):
    counts = {r["word"]: r["count"] for r in text_jobs.bigram_count_from_tables(spark, data_dir("sf0.01")).collect()}
    found = dict.fromkeys(phrase_index.PHRASES, 0)
    for row in phrase_index.phrase_search_from_tables(spark, data_dir("sf0.01")).collect():
        found[row.phrase] += row.occurrences
    assert found == {phrase: counts.get(phrase.lower(), 0) for phrase in phrase_index.PHRASES}


def test_slips_of_one_character(spark):
    counts = [("shirt", 100), ("skirt", 100), ("shrit", 3), ("shirts", 10), ("hirt", 2), ("sxirt", 1), ("shirtys", 1), ("cat", 90), ("cats", 1)]
    got = spelling.spelling_variants(spark.createDataFrame(counts, "word string, count bigint")).collect()
    want = [("hirt", 2, "shirt", 100), ("shirts", 10, "shirt", 100), ("shrit", 3, "shirt", 100), ("sxirt", 1, "shirt", 100), ("shirtys", 1, "shirts", 10)]
    assert sorted(map(tuple, got)) == sorted(want)
