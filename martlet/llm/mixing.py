"""Mix documents of many sources towards target weights by repeating or thinning them.

Words are summed per source, each source gets a target share of all words, and
its repetition rate is target over size.  A document is then emitted
``floor(rate)`` times, plus once more when a hash of the document falls below
the rate's fraction.  The draw depends on the row and the seed alone, so reruns
and retried tasks agree.

Sources are ranked by name in code point order, the null source last, and weigh
1, 2, 3, 1, 2, 3 and so on.  No target exceeds ``max_repeat`` times its source;
what a full source cannot take goes to the others by weight.

Defined results: a null text has no words; a source without words gets target 0
and its documents are not taken; repeated rows share one draw; an empty table
gives an empty result.  Other columns are carried along whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.staging import staged, table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEAT = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources fill up in order of room per weight: those whose room is at most
    their share of what is left are full, and the rest divide the remainder.
    The windows without a partition hold one small row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select(
        "source",
        "source_size",
        (F.col("source_size") * max_repeat).cast("double").alias("room"),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(3)) + 1).cast("double").alias("weight"),
        F.sum("source_size").over(everything).cast("double").alias("total"),
    )
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = weighed.withColumn("level", level)
    shared = F.when(F.col("room") / F.col("weight") > F.col("level"), F.col("level"))
    return levels.withColumn("shared", F.max(shared).over(everything)).select(
        "source",
        "source_size",
        F.when(F.col("shared").isNull(), F.col("room"))
        .otherwise(F.least("room", F.col("shared") * F.col("weight")))
        .alias("target"),
    )


def with_copies(docs: DataFrame, seed: int = 0, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Every document as ``row`` with its ``size, source_size, target`` and number of ``copies``."""
    sized = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"))
    totals = docs.select("source", word_count(F.col("text")).alias("size"))
    totals = totals.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(staged(totals, "source-sizes"), max_repeat), "source-targets")
    rate = F.col("target") / F.nullif(F.col("source_size"), F.lit(0))
    draw = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.source"), F.col("size"))
    draw = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return sized.join(targets, sized["row.source"].eqNullSafe(targets["source"])).select(
        "row", "size", "source_size", "target", F.coalesce(copies, F.lit(0)).alias("copies")
    )


def mix(docs: DataFrame, seed: int = 0, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """The mixed collection: each document as often as the mix takes it, columns unchanged."""
    taken = with_copies(docs, seed, max_repeat).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document of ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
