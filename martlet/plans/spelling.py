"""Likely misspellings: rare words one typing slip away from a much more frequent word.

Two words one slip apart share a form: one of them as it is or with one
character deleted.  Words are joined on hashes of these forms, so no word is
compared with the whole vocabulary, and the few pairs found are checked letter by
letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.terms import term_frequency
from martlet.plans.text_jobs import file_words
from martlet.sources import tables as T
from martlet.sources.paths import shared_folder
from martlet.sources.text import folder_files


def shortened_forms(word: str) -> Column:
    """Hashes of a word column and of every form of it that lacks one character."""
    without = f"transform(sequence(1, length({word})), i -> xxhash64(concat(left({word}, i - 1), substring({word}, i + 1))))"
    return F.array_distinct(F.expr(f"concat(array(xxhash64({word})), {without})"))


def one_slip_apart(a: str, b: str) -> Column:
    """Whether one inserted, deleted or replaced character or two swapped neighbours turn one word column into the other."""
    swapped = f"concat(left({a}, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2))"
    swap = F.expr(f"length({a}) = length({b}) and exists(sequence(1, greatest(length({a}) - 1, 1)), i -> {swapped} = {b})")
    return (F.col(a) != F.col(b)) & ((F.levenshtein(F.col(a), F.col(b), 1) >= 0) | swap)


def spelling_variants(counts: DataFrame, ratio: int = 10, shortest: int = 4) -> DataFrame:
    """Each word of ``word, count`` with its most frequent neighbour that occurs at least ``ratio`` times as often.

    Words of fewer than ``shortest`` characters take no part.  The counts are
    written once to the shared checkpoint folder, as both sides of the join read
    them.
    """
    shared_folder(counts.sparkSession)
    words = counts.checkpoint().where(F.length("word") >= shortest)
    forms = words.select("word", "count", F.explode(shortened_forms("word")).alias("form"))
    # A suggestion occurs ``ratio`` times at least.
    others = forms.where(F.col("count") >= ratio).select(F.col("word").alias("other"), F.col("count").alias("other_count"), "form")
    pairs = forms.join(others, "form").where(F.col("other_count") >= F.col("count") * ratio).where(one_slip_apart("word", "other"))
    best = F.min(F.struct((-F.col("other_count")).alias("order"), "other", "other_count")).alias("best")
    return pairs.groupBy("word", "count").agg(best).select(
        "word", "count", F.col("best.other").alias("suggestion"), F.col("best.other_count").alias("suggestion_count")
    )


def spelling_variants_from_tables(spark: SparkSession, root: str, folder="corpus/", ratio=10, shortest=4) -> DataFrame:
    files = folder_files(T.Tables(spark, root).text_files, folder)
    return spelling_variants(term_frequency(file_words(files)), ratio, shortest)
