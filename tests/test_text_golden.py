"""Tokens, bigrams and lines on hand-written lines and files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet.functions.text import bigrams, split_lines, tokenize
from martlet.plans import text_jobs
from martlet.sources.text import folder_files, text_lines

CASES = [
    ("Hello, hello WORLD!", ["hello", "hello", "world"], ["hello hello", "hello world"]),
    ("2019 100 0", ["219", "1"], ["219 1"]),
    ("well-known don't 'tis", ["wellknown", "don't", "'tis"], ["wellknown don't", "don't 'tis"]),
    ("été über", ["t", "ber"], ["t ber"]),
    ("a --- b. C", ["a", "b", "c"], ["a b", "b c"]),
    ("a b\u001cc", ["a", "b", "c"], ["a b", "b c"]),
    ("x　y z\tw", ["x", "y", "z", "w"], ["x y", "y z", "z w"]),
    ("solo", ["solo"], []),
    ("", [], []),
    ("   ", [], []),
]


@pytest.mark.parametrize("line, words, pairs", CASES)
def test_tokens_and_bigrams(spark, line, words, pairs):
    df = spark.createDataFrame([(line,)], "value string").select(tokenize(F.col("value")).alias("t"))
    row = df.select("t", bigrams(F.col("t")).alias("b")).first()
    assert row.t == words
    assert row.b == pairs


@pytest.mark.parametrize(
    "content, lines",
    [
        ("a\nb\n", ["a", "b"]),
        ("a\r\nb", ["a", "b"]),
        ("a\rb\r", ["a", "b"]),
        ("", []),
        ("\n", [""]),
        ("a\n\n b", ["a", "", " b"]),
        ("a\n\x85", ["a", "\x85"]),
        ("a\n\u2028", ["a", "\u2028"]),
        ("a\r\n\u2029", ["a", "\u2029"]),
    ],
)
def test_split_lines(spark, content, lines):
    df = spark.createDataFrame([(content,)], "c string")
    assert df.select(split_lines(F.col("c")).alias("l")).first().l == lines


def files(spark):
    # Made-up files: two visible, one hidden, one archived.
    rows = [
        ("corpus/a.txt", "Hello world\nhello\r\n", None),
        ("corpus/b.txt", "World  peace\rhello world", None),
        ("corpus/_hidden.txt", "secret words", None),
        ("corpus/.dot.txt", "dot words", None),
        ("corpus/archive/c.txt", "old words", None),
    ]
    return spark.createDataFrame(rows, "path string, content string, modified_at timestamp_ntz")


def test_folder_selection_skips_hidden_and_nested(spark):
    paths = {r.path for r in folder_files(files(spark), "corpus").collect()}
    assert paths == {"corpus/a.txt", "corpus/b.txt"}


def test_word_and_bigram_counts_with_order(spark):
    f = folder_files(files(spark), "corpus/")
    words = [tuple(r) for r in text_jobs.word_count(f).collect()]
    assert words == [("hello", 3), ("world", 3), ("peace", 1)]
    pairs = [tuple(r) for r in text_jobs.bigram_count(f).collect()]
    assert pairs == [("hello world", 2), ("world peace", 1)]


def test_line_numbers_and_explode_positions(spark):
    lines = text_lines(files(spark))
    got = sorted((r.path, r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("corpus/a.txt", 1, "Hello world"),
        ("corpus/a.txt", 2, "hello"),
        ("corpus/b.txt", 1, "World  peace"),
        ("corpus/b.txt", 2, "hello world"),
    ]
    terms = sorted(tuple(r) for r in text_jobs.explode_terms(lines).collect())
    assert terms[:2] == [("corpus/a.txt", 1, 1, "hello"), ("corpus/a.txt", 1, 2, "world")]
    assert len(terms) == 7


def python_tokens(line: str) -> list[str]:
    import re

    return [t for t in (re.sub(r"[^a-z1-9']", "", w) for w in line.lower().split()) if t]


def test_tokens_equal_python_split_on_random_text(spark):
    import random

    # Made-up text mixing letters, digits, punctuation, accents and every kind of white space.
    rnd = random.Random(7)
    alphabet = list("abcXYZ019'-.,!\u00e9 \u00fc") + [
        "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", "\u1680",
        "\u2000", "\u2005", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
        "\u200b", "\u180e", "\u212a", "\u0130",
    ]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", tokenize(F.col("value")).alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_tokens(line), repr(line)
