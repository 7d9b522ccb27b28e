"""Winnowed fingerprints of whole texts, built from DataFrame functions only.

A text is cut into pieces of up to ``PIECE`` characters without white space.
In runs longer than a usual word, such as those of scripts without spaces, a
piece starts at every character that has ``LONG`` - 1 more behind it in the run,
so a shared passage gives the same pieces wherever it stands in a run.
Every run of ``GRAM`` pieces is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost among equals, with its position.  Two
texts that share a run of ``GRAM + WINDOW - 1`` pieces therefore share a kept
hash; only pieces within ``LONG`` characters of a passage's ends may differ.
Texts shorter than a gram or a window are hashed or searched whole.

Defined results: null and empty texts have an empty fingerprint, and two empty
fingerprints are alike (1.0).  Rows that repeat a document id stay apart and
are ordered by the hash of their text; null ids come last.  An empty table gives
an empty result, and other columns do not matter.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.staging import table

PIECE = 4
LONG = 16
GRAM = 5
WINDOW = 8
ROWS_PER_RANGE = 2_000
MOST_RANGES = 10_000


def selected(text: str) -> Column:
    """Kept hashes of the text column of that name, with positions, as long integers.

    The hash is in the high half; the low half falls as the position rises, so
    that the minimum of a window prefers the rightmost of equal hashes.  Each
    one-element array binds a step's result, so that it is computed once.
    """
    # The group looks ahead for the piece; what follows it is how far the next one lies.
    piece = rf"(?=(\\S{{1,{PIECE}}}))(?:\\S(?=\\S{{{LONG - 1}}})|\\S{{1,{PIECE}}})"
    pieces = f"regexp_extract_all(coalesce({text}, ''), '{piece}', 1)"
    starts = "if(size({0}) = 0, array(), sequence(1, greatest(size({0}) - {1}, 1)))"
    gram = f"shiftleft(cast(hash(slice(pieces, i, {GRAM})) & 2147483647 as bigint), 32) + 2147483647 - i"
    grams = f"transform({starts.format('pieces', GRAM - 1)}, i -> {gram})"
    least = f"transform({starts.format('grams', WINDOW - 1)}, i -> array_min(slice(grams, i, {WINDOW})))"
    inner = f"transform(array({grams}), grams -> array_distinct({least}))[0]"
    return F.expr(f"transform(array({pieces}), pieces -> {inner})[0]")


def hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, 32).cast("int")))


def positions(kept: Column) -> Column:
    """Position of every kept hash, counted in grams from 0."""
    return F.transform(kept, lambda v: (F.lit(2147483646) - v.bitwiseAND(F.lit(2147483647))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two sets of hashes; 1.0 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(shared / F.nullif(F.size(a) + F.size(b) - shared, F.lit(0)), F.lit(1.0))


def as_text(a: Column) -> Column:
    """Hashes as lower-case hexadecimal numbers, joined by commas."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.hex(h)), ","))


def with_next(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``docs`` with ``next``: the carried columns of the next row by falling ``doc_id``, the first after the last.

    Ids are cut into ranges of about ``ROWS_PER_RANGE`` rows, each ordered by
    one window.  The first row of a range is also sent to the range before it.
    The driver sees one id per range, ``MOST_RANGES`` at most.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id").count()
    ranges = max(1, min(MOST_RANGES, rows // ROWS_PER_RANGE))
    cuts = docs.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    # Ranges are numbered by rising id; rows without an id come first there, as they are last in falling order.
    number = Bucketizer(splits=splits, inputCol="id_value", outputCol="id_range", handleInvalid="keep")

    def ranged(df: DataFrame) -> DataFrame:
        df = number.transform(df.withColumn("id_value", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))))
        return df.withColumn("id_range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("id_range")).cast("int"))

    heads = [tuple(r) for r in ranged(docs.select("doc_id")).groupBy("id_range").agg(F.max("doc_id")).collect()]
    order = sorted(heads, reverse=True)
    before = [(head, previous) for (previous, _), (_, head) in pairwise([*order[-1:], *order])]
    sent = F.broadcast(spark.createDataFrame(before, "head_id long, sent_to int"))
    own = ranged(docs)
    placed = own.join(sent, own["doc_id"].eqNullSafe(sent["head_id"]), "left")
    own_place = F.struct(F.col("id_range").alias("place"), F.lit(False).alias("guest"))
    guest_place = F.struct(F.col("sent_to").alias("place"), F.lit(True).alias("guest"))
    both = F.when(F.col("sent_to").isNull(), F.array(own_place)).otherwise(F.array(own_place, guest_place))
    placed = placed.select(*docs.columns, F.inline(both)).withColumn("tie", F.xxhash64("text"))
    falling = Window.partitionBy("place").orderBy("guest", F.col("doc_id").desc_nulls_last(), "tie")
    return placed.withColumn("next", F.lead(F.struct(*carried)).over(falling)).where("not guest").select(*docs.columns, "next")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of ``documents`` beside those of an edited copy and of the next document.

    The edited copy ends in the beginning of the next document: its last third
    is replaced by as many characters from there.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.withColumn("kept", hashes(selected("text")))
    n_chars = F.char_length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next.text", F.lit(1), third))
    pairs = with_next(own, ["text", "kept"]).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "kept", F.col("next.kept").alias("next_kept")
    )
    pairs = pairs.withColumn("edited_kept", hashes(selected("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )
