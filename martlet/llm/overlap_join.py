"""Join documents whose sets of word runs overlap almost wholly, by searching inverted lists for enough occurrences.

Two sets link if their Jaccard similarity is ``LEAST`` percent or more.  Such a
partner holds all but a tenth of a set's runs, so the search asks which sets
occur in at least that many of its inverted lists.  It merges the shorter lists
on a heap, skipping ahead where too few lists are left to reach the number, and
looks the sets found there up in the few long lists by binary search.
What most sets of a block hold is listed by those that lack it, so that near copies
meet in the lists of what sets them apart and not in hundreds of lists of all.

The lists are dealt over tasks so that possible partners meet:

* equal sets are one node from the start;
* a node of whose runs more than a tenth occur nowhere else has no partner and
  drops out; this is told from a quarter of all runs, chosen by hash;
* two partners share one of the rarest runs of both.  The rarest shared run of a
  node names its cell, and a node also visits every cell in which one of its rare
  runs occurs;
* large cells are cut into blocks, each with lists of its own.

In each cell one node, the one with most copies, asks first.  What is linked to it
is in one component already, so only the others ask again.  A group of thousands
of near copies thus costs one question for most of its members, not one for
every two.

Defined results: null texts and texts without words are linked with nothing; rows
that repeat an id and a text are copies; rows without an id take part and are
never the name of a component unless it has no other; an empty table gives an
empty result.  Other columns do not matter.
"""

from __future__ import annotations

import hashlib
import heapq
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from martlet.llm.byte_hashes import GOLDEN, PartHashes, mixed, slices
from martlet.llm.components import components
from martlet.llm.staging import in_parts, staged, table

WORDS = 3
LEAST = 90
COUNTED_SHARE = 4
FILTER_BITS = 1 << 26
BLOCK_RUNS = 1 << 18
LONG_LISTS = 0.001
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
PLACES = GOLDEN ** np.arange(1, WORDS + 1, dtype=np.uint64)


def run_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """Sorted hashes of the different runs of ``WORDS`` words of every text; a shorter text is one run."""
    for own in slices((text or "").encode("utf-8", "replace").lower() for text in texts):
        data = np.frombuffer(b"".join(text + b"\n" for text in own), np.uint8)
        space = IS_SPACE[data]
        starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
        words = PartHashes(data)(starts, np.flatnonzero(space & np.r_[False, ~space[:-1]]))
        ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in own]))
        for first, last in zip(np.r_[0, ends[:-1]], ends):
            n = last - first
            width = min(WORDS, n)
            runs = sum((words[first + i : last - width + 1 + i] * PLACES[i] for i in range(width)), np.zeros(0 if not n else 1, np.uint64))
            yield np.unique(mixed(runs)).view(np.int64)


def digest(runs: np.ndarray) -> bytes:
    return hashlib.md5(np.sort(runs).tobytes(), usedforsecurity=False).digest()


@F.pandas_udf(StructType().add("key", "binary").add("size", "integer").add("counted", ArrayType(LongType())))
def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """A digest of each text's set, its size, and the quarter of its runs that is counted over all texts."""
    for texts in in_parts(batches):
        rows = [(digest(runs), len(runs), runs[runs % COUNTED_SHARE == 0]) for runs in run_sets(texts)]
        yield pd.DataFrame(rows, columns=["key", "size", "counted"])


def whole_sets(chosen: np.ndarray) -> Callable[[Column], Column]:
    """A function for all runs of each text; ``text, bit`` whose bit is not set in ``chosen`` give null."""

    @F.pandas_udf(ArrayType(LongType()))
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for rows in in_parts(batches):
            bits = rows["bit"].to_numpy()
            wanted = np.flatnonzero(chosen[bits >> 6] >> (bits & 63) & 1)
            out: list[np.ndarray | None] = [None] * len(rows)
            for i, runs in zip(wanted, run_sets(rows["text"].iloc[wanted])):
                out[i] = np.sort(runs)
            yield pd.Series(out, dtype=object)

    return collect


def bit_of(name: Column) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))


def bits_of(names: DataFrame) -> np.ndarray:
    """A bitmap of hashed names, of the same size however many there are."""
    words = names.select(bit_of(F.col(names.columns[0])).alias("bit")).groupBy(F.expr("cast(shiftright(bit, 6) as int)").alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS >> 6, np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def spare(size: Column) -> Column:
    """How many of its runs a set can have that a partner lacks."""
    return F.floor(size * (100 - LEAST) / 100).cast("int")


def with_possible_partners(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, copies, runs`` of the nodes that have enough runs in common with others."""
    # A run of one node names that node, so nothing has to be joined to count these.
    holders = nodes.select("node", F.explode("counted").alias("run")).repartition("run").groupBy("run")
    alone = holders.agg(F.min("node").alias("node"), F.max("node").alias("most")).where("node = most").groupBy("node").agg(F.count("*").alias("alone"))
    enough = F.coalesce("alone", F.lit(0)) <= spare(F.col("size"))
    left = staged(nodes.join(alone, "node", "left").where(enough).select("node", "copies", "holder"), "possible-nodes")
    # The bitmap keeps most other texts from being split and sent; the join is exact.
    sets = whole_sets(bits_of(left.select("holder.doc_id")))(F.struct("text", bit_of(F.col("doc_id")).alias("bit")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sets.alias("runs"))
    same = texts["doc_id"].eqNullSafe(left["holder.doc_id"]) & (texts["text_hash"] == left["holder.text_hash"])
    return staged(texts.join(left, same).select("node", "copies", "runs"), "possible-sets")


def with_other_holders(runs: DataFrame) -> DataFrame:
    """The rows ``node, run`` whose run has other nodes as well, with their number ``n``; rows are dealt by run once."""
    runs = runs.repartition("run")
    often = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("node").alias("least"), F.max("node").alias("most"))
    return runs.join(often.where("least != most").select("run", "n"), "run")


def cell_members(sets: DataFrame) -> DataFrame:
    """``cell, node, copies, size, blocks``: every cell that a node belongs to or visits."""
    runs = with_other_holders(sets.select("node", F.explode("runs").alias("run")))
    shared = runs.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("shared"))
    size = F.size("runs")
    # Runs found nowhere else are the rarest, and no partner shares them.
    rare = F.greatest(spare(size) + 1 - (size - F.size("shared")), F.lit(0))
    # Hashes are even, so that the least run of near copies is nearly always the same one.
    own = F.array_min("shared.run").alias("cell")
    rare = sets.join(shared, "node").select("node", "copies", size.alias("size"), own, F.slice("shared.run", F.lit(1), rare).alias("runs"))
    rare = staged(rare.select("node", "copies", "size", "cell", F.explode("runs").alias("run")), "rare-runs")
    cells = rare.select("run", "cell").distinct()
    members = staged(rare.drop("cell").join(cells, "run").select("cell", "node", "copies", "size").distinct(), "visits")
    sizes = members.groupBy("cell").agg(F.count("*").alias("n"), F.ceil(F.sum("size") / BLOCK_RUNS).cast("int").alias("blocks"))
    return members.join(sizes.where("n > 1").drop("n"), "cell")


class InvertedLists:
    """For every run of some sets, the sets that differ from most others in it.

    That is those that hold the run or, if more than half of all hold it, those that
    lack it.  Near copies then stand in few lists, and in short ones.
    """

    def __init__(self, sets: list[np.ndarray]):
        n = len(sets)
        self.sizes = np.array([len(runs) for runs in sets])
        self.runs, numbers, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(n), self.sizes)
        self.usual = 2 * lengths > n
        self.most_hold = np.flatnonzero(self.usual)
        lacking = np.ones((len(self.most_hold), n), bool)
        held = self.usual[numbers]
        lacking[np.searchsorted(self.most_hold, numbers[held]), owners[held]] = False
        runs, without = np.nonzero(lacking)
        # One sorted array holds all lists: the number of the run above that of the set.
        self.entries = np.sort(np.r_[numbers[~held] << 32 | owners[~held], self.most_hold[runs] << 32 | without])
        self.lengths = np.bincount(self.entries >> 32, minlength=len(self.runs))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.unusual = np.bincount(self.entries & 0xFFFFFFFF, minlength=n)

    def partners(self, runs: np.ndarray) -> list[int]:
        """Numbers of the sets that are similar enough to ``runs``."""
        size = len(runs)
        numbers = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        numbers = numbers[self.runs[numbers] == runs]
        usual = self.usual[numbers]
        lacking = np.setdiff1d(self.most_hold, numbers[usual], assume_unique=True)
        unusual = size - int(usual.sum()) + len(lacking)
        numbers = np.r_[numbers[~usual], lacking]
        # A partner differs in a ninth of the runs at most, so it shares all other peculiarities.
        needed = unusual - size * (100 - LEAST) // LEAST
        if len(numbers) < needed:
            return []
        if needed > 0:
            sets, counts, long = self.candidates(numbers[np.argsort(self.lengths[numbers], kind="stable")], needed)
        else:
            sets, counts, long = np.arange(len(self.sizes)), np.zeros(len(self.sizes), np.int64), numbers
        wanted = long[:, None] << 32 | sets
        if wanted.size and len(self.entries):
            places = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            counts = counts + (self.entries[places] == wanted).sum(0)
        different = unusual + self.unusual[sets] - 2 * counts
        return sets[(100 + LEAST) * different <= (100 - LEAST) * (size + self.sizes[sets])].tolist()

    def candidates(self, numbers: np.ndarray, needed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sets that can stand in ``needed`` of the lists, in how many short ones they do, and the long lists left to look up."""
        # More long lists leave less to merge and more to look up; the longest list tells what pays off.
        longest = int(self.lengths[numbers[-1]])
        n_long = min(needed - 1, int(needed / (LONG_LISTS * np.log2(longest + 1) + 1)))
        short, long = np.split(numbers, [len(numbers) - n_long])
        lists = [self.entries[a : a + n] & 0xFFFFFFFF for a, n in zip(self.starts[short], self.lengths[short]) if n]
        if needed - n_long == 1 and lists:
            # Where one list is enough, nothing can be skipped.
            return *np.unique(np.concatenate(lists), return_counts=True), long
        found = dict(often_listed([own.tolist() for own in lists], needed - n_long))
        return np.array(list(found), np.int64), np.array(list(found.values()), np.int64), long


def often_listed(lists: list[list[int]], needed: int) -> Iterator[tuple[int, int]]:
    """The numbers that occur in at least ``needed`` of the sorted lists, and in how many."""
    heap = [(own[0], i, 0) for i, own in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= needed:
        least, taken = heap[0][0], []
        while heap and heap[0][0] == least:
            taken.append(heapq.heappop(heap))
        if len(taken) >= needed:
            yield least, len(taken)
            following = least + 1
        else:
            # Whatever these lists hold before the next list's number occurs too seldom.
            while heap and len(taken) < needed - 1:
                taken.append(heapq.heappop(heap))
            if not heap:
                return
            following = heap[0][0]
        for _, i, place in taken:
            place = bisect_left(lists[i], following, place)
            if place < len(lists[i]):
                heapq.heappush(heap, (lists[i][place], i, place))


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``cell, a, b`` for every asking set ``a`` and its partners ``b`` in the same block.

    The sets of a block come first and are held, those that ask follow one by one.
    """
    block, nodes, sets, lists = None, [], [], None
    for batch in batches:
        found = []
        runs = batch.column("runs")
        values, ends = runs.flatten().to_numpy(), np.cumsum(runs.value_lengths().to_numpy())
        columns = (batch.column(c).to_pylist() for c in ("cell", "block", "asks", "node"))
        for cell, number, asks, node, first, last in zip(*columns, np.r_[0, ends[:-1]], ends):
            if (cell, number) != block:
                block, nodes, sets, lists = (cell, number), [], [], None
            if not asks:
                nodes.append(node)
                sets.append(values[first:last])
            elif sets:
                lists = lists or InvertedLists(sets)
                found += [(cell, node, nodes[i]) for i in lists.partners(values[first:last]) if nodes[i] != node]
        columns = zip(*found) if found else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cell", "a", "b"])


def answers(members: DataFrame, asking: DataFrame, sets: DataFrame) -> DataFrame:
    """Partners of the ``asking`` nodes among the ``members`` of their cells."""
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    held = members.select("cell", "node", block.alias("block"), F.lit(False).alias("asks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = held.union(asking.select("cell", "node", every.alias("block"), F.lit(True).alias("asks")))
    rows = rows.join(sets.select("node", "runs"), "node").repartition("cell", "block").sortWithinPartitions("cell", "block", "asks")
    return staged(rows.mapInArrow(search, "cell long, a long, b long"), "partners")


def links(sets: DataFrame) -> DataFrame:
    """Enough links ``a, b`` between nodes to connect all that are connected by similar sets."""
    members = staged(cell_members(sets), "cell-members")
    first = members.groupBy("cell").agg(F.min(F.struct(-F.col("copies"), "node", "blocks")).alias("asks"), F.count("*").alias("n"))
    first = first.select("cell", "asks.node", "asks.blocks", "n")
    found = answers(members, first, sets)
    # Two nodes linked to the first one need no link of their own.
    settled = found.select("cell", F.col("b").alias("node")).union(first.select("cell", "node"))
    others = members.join(settled, ["cell", "node"], "left_anti").join(first.where("n > 2").select("cell"), "cell", "left_semi")
    others = staged(others, "unsettled-members")
    again = answers(members.join(others.select("cell"), "cell", "left_semi"), others, sets)
    return found.union(again).select("a", "b")


def linked(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; a component is named by its smallest id."""
    docs = docs.select("doc_id", "text")
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), described("text").alias("set"))
    marked = staged(marked.select("doc_id", "text_hash", "set.*"), "described-sets")
    nodes = marked.where("size > 0").groupBy("key", "size").agg(
        F.min("doc_id").alias("first"),
        F.min(F.struct("doc_id", "text_hash")).alias("holder"),
        F.count("*").alias("copies"),
        F.any_value("counted").alias("counted"),
    )
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    found = components(links(with_possible_partners(docs, nodes)))
    roots = found.union(found.select("root", "root").distinct())
    own = nodes.select("node", "key", "first", "copies").join(roots, "node", "left")
    own = staged(own.where("copies > 1 or root is not null").select("key", "first", F.coalesce("root", "node").alias("root")), "grouped-nodes")
    names = own.groupBy("root").agg(F.min("first").alias("component_id"))
    named = own.join(names, "root").select("key", "component_id")
    return marked.join(named, "key", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def link_report(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every row of ``documents``."""
    return linked(table(spark, folder, "documents"))
