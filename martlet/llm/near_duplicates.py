"""Near-duplicate documents by DartMinHash signatures, banded joins and an exact check.

Each text is a set of runs of ``SHINGLE`` words.  Every element throws darts: a
hashed random process gives their times and the signature coordinates they hit,
and an element that weighs more throws from more regions.  Only darts up to a
time that fills all coordinates are thrown, so a large set needs little more
than one per element.  The earliest dart at each coordinate is kept; two sets
agree at a coordinate with a probability equal to their weighted Jaccard
similarity.

Signatures are cut into bands.  Within a band's bucket every text is paired with
one leader, not with all others, and the pair is checked on the whole texts.  A
bucket where some text differs from the leader is searched whole: two texts can
only be near duplicates if they share one of their rarest runs, so all members
are joined by these, and every pair not ruled out that way is checked.  Pairs
that are near duplicates of the same leader are in one class already.  Exact
copies are one node from the start.

Defined results: texts shorter than a run are one run; null and empty texts are
copies of each other; rows that repeat an id and a text are the same document;
an empty table gives an empty result.  Other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from martlet.llm.byte_hashes import GOLDEN, ODD, PartHashes, mixed, slices
from martlet.llm.components import components
from martlet.llm.staging import arrow_parts, staged, table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
PERIOD = 4.0
TEXT_AT_ONCE = 1 << 18
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
PLACES = GOLDEN ** np.arange(1, SHINGLE + 1, dtype=np.uint64)


def in_utf8(texts: Iterable[str | None]) -> Iterator[bytes]:
    return ((text or "").encode("utf-8", "replace") for text in texts)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` words of all texts, repeats included, and the number of runs of each text."""
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    space = IS_SPACE[data]
    inside = np.r_[False, ~space]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & space)
    words = PartHashes(data)(starts, ends)
    limits = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    counts = np.diff(limits, prepend=0)
    place, end = np.arange(len(words)), np.repeat(limits, counts)
    padded = np.r_[words, np.zeros(SHINGLE, np.uint64)]
    runs = sum((padded[i : i + len(words)] * PLACES[i] * (place + i < end) for i in range(SHINGLE)), np.zeros(len(words), np.uint64))
    whole = (place + SHINGLE <= end) | (place == end - np.repeat(counts, counts))
    return mixed(runs[whole]), np.maximum(counts - SHINGLE + 1, np.minimum(counts, 1))


def dart_signatures(elements: np.ndarray, counts: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart per coordinate for sets of elements with whole-number weights, 1 by default.

    ``counts`` tells how many elements belong to each set, in order.  An element
    named twice throws the same darts twice.  Empty sets get zeros.
    """
    if weights is not None:
        # A weight of n covers the first n regions of an element.
        region = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        owner = np.repeat(np.arange(len(counts)), counts)
        counts = np.bincount(owner, weights, len(counts)).astype(np.int64)
        elements = mixed(np.repeat(elements, weights) + region.astype(np.uint64) * GOLDEN)
    signatures = np.zeros((len(counts), size), np.uint64)
    until = size * (np.log(size) + 2) / np.maximum(counts, 1)
    owner = np.repeat(np.arange(len(counts)), counts)
    while len(elements):
        earliest = np.full(len(counts) * size, np.iinfo(np.uint64).max)
        # Time is cut into periods with darts of their own, so that small sets throw those of many periods at once.
        periods = np.ceil(until[owner] / PERIOD).astype(np.int64)
        period = np.arange(periods.sum()) - np.repeat(np.cumsum(periods) - periods, periods)
        state, own = mixed(np.repeat(elements, periods) + period.astype(np.uint64) * ODD), np.repeat(owner, periods)
        time, limit = period * PERIOD, np.minimum(until[own], (period + 1) * PERIOD)
        while len(state):
            state = mixed(state + GOLDEN)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            early = time <= limit
            state, time, own, limit = state[early], time[early], own[early], limit[early]
            dart = mixed(state ^ GOLDEN)
            # Positive numbers keep their order when their bits are read as integers.
            moment = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            hit = own * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, hit, moment | (dart >> np.uint64(32)))
        earliest = earliest.reshape(len(counts), size)
        full = (earliest != np.iinfo(np.uint64).max).all(1)
        signatures[full] = earliest[full]
        # Sets with a coordinate that was not hit throw for longer.
        open_sets = ~full[owner]
        elements, owner, until = elements[open_sets], owner[open_sets], until * 4
    return signatures


@F.arrow_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One hash per band of the signature; none for texts without words."""
    for texts in arrow_parts(batches):
        out = []
        for own in slices(in_utf8(texts.to_pylist()), TEXT_AT_ONCE):
            runs, counts = shingles(own)
            rows = dart_signatures(runs, counts).reshape(len(own), BANDS, ROWS)
            keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(own), 1), np.uint64)
            for i in range(ROWS):
                keys = mixed(keys * GOLDEN + rows[:, :, i])
            out += [k if n else k[:0] for k, n in zip(keys.view(np.int64), counts)]
        yield pa.array(out, pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Exact Jaccard similarity of two texts' runs of words."""
    for pairs in arrow_parts(pa.RecordBatch.from_arrays(list(pair), names=["a", "b"]) for pair in batches):
        sets = []
        for own in slices(in_utf8(text for pair in zip(*(side.to_pylist() for side in pairs.columns)) for text in pair), TEXT_AT_ONCE):
            runs, counts = shingles(own)
            sets += map(np.unique, np.split(runs, np.cumsum(counts)[:-1]))
        sizes = ((len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))) for x, y in zip(sets[::2], sets[1::2]))
        yield pa.array([shared / max(x + y - shared, 1) for x, y, shared in sizes], pa.float64())


@F.arrow_udf(ArrayType(LongType()))
def distinct_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hashes of the different runs of words of each text."""
    for texts in arrow_parts(batches):
        out = []
        for own in slices(in_utf8(texts.to_pylist()), TEXT_AT_ONCE):
            runs, counts = shingles(own)
            out += [np.unique(r).view(np.int64) for r in np.split(runs, np.cumsum(counts)[:-1])]
        yield pa.array(out, pa.list_(pa.int64()))


def rare_run_pairs(texts: DataFrame, least: float) -> DataFrame:
    """``a, b``: all pairs of texts that can be alike to ``least`` and have different labels; ``texts`` has ``b, label, text``.

    Runs are ordered from rare to frequent.  Texts that are alike share one of the first ``size - least * size + 1``
    runs of both, and from the first shared one on, both must have enough runs left.
    """
    sets = staged(texts.select("b", "label", distinct_runs("text").alias("runs")), "runs-of-words")
    runs = sets.select("b", F.explode("runs").alias("run"))
    # Runs of one text only come first in the order and pair with nothing.
    often = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    shared = runs.join(often, "run").groupBy("b").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("shared"))
    size, alone = F.size("runs"), F.size("runs") - F.size("shared")
    first = size - F.ceil(size * least - 1e-9) + 1 - alone
    rare = sets.join(shared, "b").withColumn("rare", F.slice("shared", F.lit(1), F.greatest(first, F.lit(0)).cast("int")))
    rare = rare.select("b", "label", size.alias("size"), alone.alias("alone"), F.posexplode("rare.run").alias("place", "run"))
    rare = staged(rare.select("b", "label", "size", "run", (F.col("size") - F.col("alone") - F.col("place")).alias("left")), "rare-runs")
    other = rare.select("run", *(F.col(c).alias(f"other_{c}") for c in ("b", "label", "size", "left")))
    needed = (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-9
    enough = F.least("left", "other_left") >= needed
    pairs = rare.join(other, "run").where((F.col("b") < F.col("other_b")) & (F.col("label") != F.col("other_label")) & enough)
    return pairs.select(F.col("b").alias("a"), F.col("other_b").alias("b")).distinct()


def _text_key() -> Column:
    return F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def links(docs: DataFrame, nodes: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Checked links ``a, b`` between different texts; ``nodes`` has one row per text.

    Edited versions resemble their original more than each other, so the text with the most copies, and
    then the smallest id, leads its bucket.
    """
    texts = docs.select(_text_key().alias("node"), "doc_id", "text")

    def with_text(pairs: DataFrame, side: str) -> DataFrame:
        own = texts.select(*(F.col(c).alias(f"{side}_{c}") for c in texts.columns))
        same = (pairs[side]["node"] == own[f"{side}_node"]) & pairs[side]["doc_id"].eqNullSafe(own[f"{side}_doc_id"])
        return pairs.join(own, same).drop(f"{side}_node", f"{side}_doc_id")

    def checked(pairs: DataFrame) -> DataFrame:
        pairs = staged(pairs.select("a", "b").distinct(), "pairs")
        rated = with_text(with_text(pairs, "a"), "b").select("a", "b", similarity("a_text", "b_text").alias("similarity"))
        return staged(rated.distinct(), "checked-pairs")

    members = staged(nodes.select(F.explode("bands").alias("band"), F.struct("copies", "doc_id", "node").alias("b")), "band-members")
    leaders = members.groupBy("band").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    led = staged(members.join(leaders, "band").where("a.node != b.node"), "led-members")
    first = checked(led)
    apart = led.join(first.where(F.col("similarity") < least).select("a", "b"), ["a", "b"], "left_semi").select("band").distinct()
    searched = members.join(apart, "band", "left_semi").select("b").distinct()
    labels = first.where(F.col("similarity") >= least).groupBy("b").agg(F.min("a").alias("label"))
    searched = staged(searched.join(labels, "b", "left").select("b", F.coalesce("label", "b").alias("label")), "searched-members")
    second = rare_run_pairs(with_text(searched, "b").select("b", "label", F.col("b_text").alias("text")).dropDuplicates(["b"]), least)
    second = checked(second.join(first.select("a", "b"), ["a", "b"], "left_anti"))
    close = first.union(second).where(F.col("similarity") >= least)
    return close.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b"))


def classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``node, doc_id, class_id, class_size, links`` per document; ``node`` identifies its text.

    The class id is the smallest document id of the class, and ``links`` the number of checked links of the text.
    """
    marked = staged(docs.select("doc_id", _text_key().alias("node"), band_keys("text").alias("bands")), "signatures")
    # Equal texts have equal bands; one row stands for them.
    nodes = marked.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), (-F.count("*")).alias("copies"))
    found = staged(links(docs, nodes, least).distinct(), "links")
    ends = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    own = marked.select("node", "doc_id").join(components(found), "node", "left").join(ends, "node", "left")
    own = own.select("node", "doc_id", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    sizes = own.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.min("node").alias("first"), F.count("*").alias("class_size"))
    return own.join(sizes, "root").select("node", "doc_id", "class_id", "class_size", "links")


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the smallest id; columns unchanged."""
    grouped = staged(classes(docs, least), "classes")
    best = grouped.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = best.groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("node")).alias("apart")).agg(F.min("node").alias("kept_node"))
    kept = kept.select(F.col("class_id").alias("kept_id"), "kept_node")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_key().alias("node"))
    rows = rows.join(kept, (rows["node"] == kept["kept_node"]) & rows["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "node"]).select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every row of ``documents``."""
    return classes(table(spark, folder, "documents").select("doc_id", "text")).drop("node")
