"""Term statistics over token streams: exact counts, order, top-k and sketches.

Exact counts are one ``groupBy(word)`` with map-side partial aggregation.  The
sketch for distinct words bounds what leaves each task to its registers.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.sources.paths import shared_folder


def term_frequency(terms: DataFrame, column: str = "word") -> DataFrame:
    """``word, count``: occurrences of every distinct term."""
    return terms.groupBy(F.col(column).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Count descending, then word ascending by code point; no limit."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of ``sort_by_frequency`` with ``word_rank`` 1..k.

    ``limit`` after the sort plans as a per-task top-k, so no task ever holds
    more than ``k`` rows.
    """
    top = sort_by_frequency(counts).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("word_rank"), "word", "count")


def approx_distinct_terms(
    terms: DataFrame, column: str = "word", rsd: float = 0.02, buckets: int = 64
) -> DataFrame:
    """``distinct_words``: HyperLogLog++ estimate of the number of distinct terms.

    Terms are split by hash into ``buckets`` disjoint sets and each set gets
    its own sketch of 2^12 registers (``rsd`` 0.02); the estimates add up to
    the total.  Bucket errors are independent, so on a large vocabulary the
    total's relative error is about ``rsd / sqrt(buckets)`` (0.25 %), as with
    one sketch of ``buckets`` times the registers, while small buckets are
    counted almost exactly.  The state per task is a fixed ``buckets``
    sketches (about 200 KiB) whatever the vocabulary, and the same input
    always gives the same estimate.
    """
    bucket = F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).alias("_bucket")
    per_bucket = terms.groupBy(bucket).agg(F.approx_count_distinct(column, rsd=rsd).alias("_n"))
    return per_bucket.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("double").alias("distinct_words"))


def heavy_hitters(terms: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, with their exact counts.

    Counts are written once to the shared checkpoint folder, so the terms are
    read once for both the counts and their total.
    """
    shared_folder(terms.sparkSession)
    counts = term_frequency(terms).checkpoint()
    exact = Fraction(str(share))
    total = F.broadcast(counts.agg(F.sum("count").cast("decimal(38,0)").alias("_total")))
    # Whole numbers on both sides: no rounding decides about a word.
    enough = F.col("count").cast("decimal(20,0)") * exact.denominator >= F.col("_total") * exact.numerator
    return counts.crossJoin(total).where(enough).select("word", "count")


def merge_counts(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored ``word, count`` updated with new counts: matching words add, new words are inserted."""
    s = stored.select("word", F.col("count").alias("_old"))
    d = delta.select("word", F.col("count").alias("_new"))
    return s.join(d, "word", "full_outer").select(
        "word", (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("bigint").alias("count")
    )
