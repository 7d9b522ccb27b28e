"""Phrase search over a folder of texts from a stored index.

The index has one row per word and file with the places of all its occurrences
in ascending order, written so that Parquet stores the differences of
neighbouring numbers.  Rows are sorted by word, so a search reads only the row
groups that can hold its words.  A place is the line number in the high half and
the position in the line in the low one: a phrase stands where the places of its
words, each less its position in the phrase, meet.  Lists are intersected per
phrase and file and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.text import tokenize
from martlet.plans.text_jobs import explode_terms
from martlet.sources import tables as T
from martlet.sources.paths import fresh_folder
from martlet.sources.text import file_lines, folder_files

RESULT_SCHEMA = "phrase string, path string, occurrences bigint, first_line_no bigint, score double"
PHRASES = ("it is", "The size", "not for", "very soft")


def write_phrase_index(files: DataFrame, root: str) -> None:
    """Index ``files`` (``path, content``) into the folder ``root``, replacing an earlier index."""
    words = explode_terms(file_lines(files)).select("path", "word", F.expr("shiftleft(line_no, 32) + pos").alias("place"))
    postings = words.groupBy("word", "path").agg(F.sort_array(F.collect_list("place")).alias("places"))
    # A word found in most files is spread over several tasks by its paths.
    postings = postings.repartitionByRange("word", "path").sortWithinPartitions("word", "path")
    postings.write.mode("overwrite").option("parquet.writer.version", "v2").parquet(f"{root}/postings")
    sizes = files.select("path", F.size(tokenize(F.col("content"))).cast("bigint").alias("tokens"))
    sizes.write.mode("overwrite").parquet(f"{root}/files")


def search_phrases(spark: SparkSession, root: str, phrases: Sequence[str]) -> DataFrame:
    """Files of the index that hold each phrase, best matches first.

    The score grows with the phrase's occurrences in a file and falls with the
    file's length and with the number of files that hold the phrase.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.withColumn("words", tokenize(F.col("phrase")))
    wanted = sorted({word for row in asked.collect() for word in row["words"]})
    if not wanted:
        return spark.createDataFrame([], RESULT_SCHEMA)
    terms = asked.select("phrase", F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "word"))
    postings = spark.read.parquet(f"{root}/postings").where(F.col("word").isin(wanted))
    starts = F.transform("places", lambda place: place - F.col("offset")).alias("starts")
    lists = postings.join(terms, "word").select("phrase", "path", "n_words", starts).groupBy("phrase", "path", "n_words")
    lists = lists.agg(F.collect_list("starts").alias("lists")).where(F.size("lists") == F.col("n_words"))
    common = F.aggregate("lists", F.element_at("lists", 1), F.array_intersect).alias("starts")
    found = lists.select("phrase", "path", common).where(F.size("starts") > 0).select(
        "phrase", "path", F.size("starts").cast("bigint").alias("occurrences"), F.shiftright(F.array_min("starts"), 32).alias("first_line_no")
    )
    sizes = spark.read.parquet(f"{root}/files")
    n_files, mean = sizes.agg(F.count("*"), F.avg("tokens")).first()
    holders = found.groupBy("phrase").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(n_files) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = F.col("occurrences") + 0.3 + 0.9 * F.col("tokens") / F.lit(mean)
    scored = found.join(holders, "phrase").join(sizes, "path").withColumn("score", rarity * 2.2 * F.col("occurrences") / weight)
    return scored.select("phrase", "path", "occurrences", "first_line_no", "score").orderBy("phrase", F.desc("score"), "path")


def phrase_search_from_tables(spark: SparkSession, root: str, folder="corpus/", phrases=PHRASES) -> DataFrame:
    """Index the folder's files, then answer the phrases from the index alone."""
    index = fresh_folder(spark, "phrase-index")
    write_phrase_index(folder_files(T.Tables(spark, root).text_files, folder), index)
    return search_phrases(spark, index, phrases)
