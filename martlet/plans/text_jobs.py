"""Word and bigram frequency tables over a corpus of text files.

Tokens never cross a line: line breaks are white space, so for word counts the
whole file is tokenized at once (the same tokens as line by line, without
building line rows); bigrams are built per line.  Counting is one
``groupBy(word)`` with map-side partial aggregation; sorting is Spark's range-
partitioned sort, and the CSV jobs write the sorted ranges in parallel, one part
file per range in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.text import adjacent_pairs, bigrams, pair_text, tokenize
from martlet.operators import terms as TM
from martlet.sources import tables as T
from martlet.sources.paths import fresh_folder, shared_folder
from martlet.sources.text import file_lines, folder_files, nonempty_lines, text_lines

COUNT_SCHEMA = "word string, count bigint"


def file_words(files: DataFrame) -> DataFrame:
    """One ``word`` row per token occurrence of every file."""
    return files.select(F.explode(tokenize(F.col("content"))).alias("word"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """``path, line_no, tokens`` for every line."""
    return lines.select("path", "line_no", tokenize(F.col("value")).alias("tokens"))


def line_bigrams(lines: DataFrame) -> DataFrame:
    """``path, line_no, bigrams`` for every line."""
    return line_tokens(lines).select("path", "line_no", bigrams(F.col("tokens")).alias("bigrams"))


def explode_terms(lines: DataFrame) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return line_tokens(nonempty_lines(lines)).select(
        "path", "line_no", F.posexplode("tokens").alias("pos", "word")
    ).select("path", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def word_count(files: DataFrame) -> DataFrame:
    """Frequency of every word of ``files``, sorted by count descending, then word."""
    return TM.sort_by_frequency(TM.term_frequency(file_words(files)))


def word_pairs(files: DataFrame) -> DataFrame:
    """One ``pair`` (``first, second``) per two adjacent words within a line."""
    tokens = line_tokens(nonempty_lines(file_lines(files)))
    return tokens.select(F.explode(adjacent_pairs(F.col("tokens"))).alias("pair"))


def bigram_count(files: DataFrame) -> DataFrame:
    """Frequency of every pair of adjacent words within a line, sorted like ``word_count``.

    Pairs are exploded as structs and joined into text afterwards, which keeps
    the whole step in generated code (no per-element lambda).
    """
    return TM.sort_by_frequency(TM.term_frequency(word_pairs(files).select(pair_text(F.col("pair")).alias("word"))))


def word_collocations(files: DataFrame) -> DataFrame:
    """Adjacent word pairs ranked by how far their count exceeds what chance would give.

    ``expected`` is the count if first and second words were drawn apart from
    each other; the score is the excess over the root of the count.  Pair counts
    are written once to the shared checkpoint folder and summed per word before
    they are joined.
    """
    shared_folder(files.sparkSession)
    words = word_pairs(files).select(F.col("pair.first").alias("first_word"), F.col("pair.second").alias("second_word"))
    counts = words.groupBy("first_word", "second_word").count().checkpoint()
    total = float(counts.agg(F.sum("count")).first()[0] or 0)
    scored = counts
    for word in ("first_word", "second_word"):
        scored = scored.join(counts.groupBy(word).agg(F.sum("count").cast("double").alias(f"n_{word}")), word)
    expected = F.col("n_first_word") * F.col("n_second_word") / F.lit(total)
    scored = scored.select("first_word", "second_word", "count", expected.alias("expected"))
    scored = scored.withColumn("score", (F.col("count") - F.col("expected")) / F.sqrt("count"))
    return scored.orderBy(F.desc("score"), "first_word", "second_word")


def write_counts_csv(counts: DataFrame, output: str, *, single_file: bool = False) -> DataFrame:
    """Write sorted counts as CSV with a header, replacing earlier output; return the rows read back.

    Part files hold consecutive ranges of the order, named in that order, and
    are written in parallel.  ``single_file`` funnels the sorted rows through
    one writer into one file instead; use it only for outputs one task can
    hold.
    """
    rows = counts.coalesce(1) if single_file else counts
    rows.write.mode("overwrite").option("header", "true").csv(output)
    return read_counts_csv(counts.sparkSession, output)


def read_counts_csv(spark: SparkSession, output: str) -> DataFrame:
    back = spark.read.schema(COUNT_SCHEMA).option("header", "true").option("enforceSchema", "false").csv(output)
    return TM.sort_by_frequency(back)


def word_count_job(text_files: DataFrame, output: str, folder: str = "corpus/", *, single_file: bool = False) -> DataFrame:
    """Word counts of the files directly inside ``folder`` written as CSV to ``output``."""
    return write_counts_csv(word_count(folder_files(text_files, folder)), output, single_file=single_file)


def bigram_count_job(
    text_files: DataFrame, output: str, folder: str = "corpus/", *, single_file: bool = False
) -> DataFrame:
    """Bigram counts of the files directly inside ``folder`` written as CSV to ``output``."""
    return write_counts_csv(bigram_count(folder_files(text_files, folder)), output, single_file=single_file)


def incremental_word_count(text_files: DataFrame, cutoff, folder: str = "corpus/") -> DataFrame:
    """Counts of files landed before ``cutoff`` merged with the counts of files landed since.

    ``cutoff`` is a wall-clock time (a naive datetime or ISO text), compared
    with ``modified_at`` as written, whatever the session time zone.  Equal to
    ``word_count`` over all files of the folder.
    """
    files = folder_files(text_files, folder)
    text = cutoff.isoformat(sep=" ") if isinstance(cutoff, dt.datetime) else str(cutoff)
    t = F.lit(text).cast("timestamp_ntz")
    stored = TM.term_frequency(file_words(files.where(F.col("modified_at") < t)))
    fresh = TM.term_frequency(file_words(files.where(F.col("modified_at") >= t)))
    return TM.merge_counts(stored, fresh)


# --- the text jobs over one data folder ----------------------------------------------------------


def text_lines_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return text_lines(T.Tables(spark, root).text_files, folder)


def nonempty_lines_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return nonempty_lines(text_lines(T.Tables(spark, root).text_files, folder))


def tokenize_words_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return line_tokens(text_lines(T.Tables(spark, root).text_files, folder))


def line_bigrams_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return line_bigrams(text_lines(T.Tables(spark, root).text_files, folder))


def explode_terms_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return explode_terms(text_lines(T.Tables(spark, root).text_files, folder))


def word_count_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return word_count(folder_files(T.Tables(spark, root).text_files, folder))


def bigram_count_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return bigram_count(folder_files(T.Tables(spark, root).text_files, folder))


def word_collocations_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return word_collocations(folder_files(T.Tables(spark, root).text_files, folder))


def term_frequency_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Counts over every file of the corpus, hidden and archived ones included."""
    return TM.term_frequency(file_words(T.Tables(spark, root).text_files))


def top_words_from_tables(spark: SparkSession, root: str, folder="corpus/", k=100) -> DataFrame:
    counts = TM.term_frequency(file_words(folder_files(T.Tables(spark, root).text_files, folder)))
    return TM.top_terms(counts, k)


def approx_distinct_words_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    return TM.approx_distinct_terms(file_words(folder_files(T.Tables(spark, root).text_files, folder)))


def heavy_hitter_words_from_tables(spark: SparkSession, root: str, folder="corpus/", share=0.001) -> DataFrame:
    words = file_words(folder_files(T.Tables(spark, root).text_files, folder))
    return TM.heavy_hitters(words, share)


def incremental_word_count_from_tables(
    spark: SparkSession, root: str, cutoff=dt.datetime(2020, 1, 1), folder="corpus/"
) -> DataFrame:
    return incremental_word_count(T.Tables(spark, root).text_files, cutoff, folder)


def word_count_job_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    """Runs the word count job into a fresh folder under the shared checkpoint folder."""
    return word_count_job(T.Tables(spark, root).text_files, fresh_folder(spark, "word-count"), folder)


def bigram_count_job_from_tables(spark: SparkSession, root: str, folder="corpus/") -> DataFrame:
    """Runs the bigram count job into a fresh folder under the shared checkpoint folder."""
    return bigram_count_job(T.Tables(spark, root).text_files, fresh_folder(spark, "bigram-count"), folder)
