"""Exact removal of long passages that an earlier document already holds.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in
a document with a smaller id.  To bring equal strings together without sending
every string, each one is represented by an anchor that its own bytes choose;
neighbouring strings mostly share theirs, so a text has about one anchor per 13
bytes.  Strings with a common anchor form a segment.

* Equal segments need no search: all but those of the smallest document go.
  They are reduced within each task first, so that a passage found in a third of
  all documents arrives once per task.
* Segments that share an anchor but differ around it are cut from the texts and
  dealt to shards by anchor.  Each shard builds its suffix array by induced
  sorting and the common prefixes in text order; neighbours that share
  ``LENGTH`` bytes are the remaining repeats.

Defined results: null and empty texts lose nothing; a null id counts as larger
than any other; rows with the same id never remove each other's text, as
neither id is smaller; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.byte_hashes import PartHashes, slices
from martlet.llm.staging import staged, table
from martlet.llm.suffix_arrays import common_prefixes, suffix_array

LENGTH = 50
ANCHOR = 31
PROBE = 11
STEP = LENGTH - ANCHOR + 1
BUCKET_BYTES = 8 << 20
SHARD_BYTES = 1 << 20
NO_ID = int(np.iinfo(np.int64).max)
SPAN = "doc_id long, tag long, start int, length int, anchor long"


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, start, length, anchor hash and content hash of every segment.

    The anchor of a string is found from its ``PROBE``-byte part with the
    smallest hash: the part's offset modulo ``STEP`` is the anchor's.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = PartHashes(data)
    probes = np.arange(len(data) - PROBE + 1)
    least = (hashes(probes, probes + PROBE) >> np.uint64(32) << np.uint64(32)) | probes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-shift], least[shift:])
        if shift == 4:
            eight = least
    least = np.minimum(least[: len(data) - LENGTH + 1], eight[32 : 32 + len(data) - LENGTH + 1])
    places = np.arange(len(least))
    anchors = places + ((least & np.uint64(0xFFFFFFFF)).astype(np.int64) - places) % STEP
    limits = np.cumsum([len(t) for t in texts])
    owner = np.searchsorted(limits, places, side="right")
    whole = places + LENGTH <= limits[owner]
    places, anchors, owner = places[whole], anchors[whole], owner[whole]
    if not len(places):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])])
    last = np.r_[first[1:], len(places)] - 1
    starts, ends, anchors, owner = places[first], places[last] + LENGTH, anchors[first], owner[first]
    base = np.r_[0, limits][owner]
    return owner, starts - base, ends - starts, hashes(anchors, anchors + ANCHOR), hashes(starts, ends)


def packed_segments(docs: DataFrame, buckets: int) -> DataFrame:
    """Segments of all texts, packed as arrays per bucket of anchors; spans settled within the task have no anchors."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            tags, done = batch["tag"].to_numpy(np.int64), 0
            for texts in slices(map(bytes, batch["data"])):
                own = slice(done, done + len(texts))
                done += len(texts)
                text, start, length, anchor, content = segments(texts)
                order = np.lexsort((ids[own][text], content))
                ordered, numbers = content[order], ids[own][text[order]]
                head = np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)]
                least = numbers[head][np.cumsum(head) - 1]
                settled = np.zeros(len(text), bool)
                settled[order] = numbers > least
                bucket = np.where(settled, turn % buckets, (anchor % np.uint64(buckets)).astype(np.int64) if len(anchor) else 0)
                turn += 1
                rows = []
                order = np.lexsort((settled, bucket))
                cuts = np.flatnonzero((np.diff(bucket[order]) != 0) | (np.diff(settled[order]) != 0)) + 1
                for part in np.split(order, cuts) if len(order) else []:
                    numbers, where = np.unique(text[part], return_inverse=True)
                    arrays = [ids[own][numbers], tags[own][numbers], where.astype(np.int32), start[part].astype(np.int32), length[part].astype(np.int16)]
                    hashes = [np.zeros(0, np.uint32)] * 2
                    if not settled[part[0]]:
                        hashes = [(anchor[part] >> np.uint64(32)).astype(np.uint32), (content[part] >> np.uint64(32)).astype(np.uint32)]
                    rows.append((int(bucket[part[0]]), *(a.tobytes() for a in arrays + hashes)))
                yield pd.DataFrame(rows, columns=["bucket", "ids", "tags", "text", "start", "length", "anchors", "contents"])

    schema = "bucket int, ids binary, tags binary, text binary, start binary, length binary, anchors binary, contents binary"
    return docs.mapInPandas(pack, schema)


def compare_segments(packed: pd.DataFrame) -> pd.DataFrame:
    """Settle equal segments of one bucket; those that only share their anchor are returned with it."""
    columns = {"start": np.int32, "length": np.int16, "anchors": np.uint32, "contents": np.uint32}
    settled, parts = packed["anchors"].map(len) == 0, []
    for rows in (packed[settled], packed[~settled]):
        ids, tags = ([np.frombuffer(v, np.int64)[np.frombuffer(t, np.int32)] for v, t in zip(rows[c], rows["text"])] for c in ("ids", "tags"))
        arrays = [np.concatenate([np.zeros(0, np.int64), *a]) for a in (ids, tags)]
        arrays += [np.concatenate([np.zeros(0, kind), *(np.frombuffer(v, kind) for v in rows[c])]) for c, kind in columns.items()]
        parts.append(arrays)
    (done_ids, done_tags, done_start, done_length, _, _), (ids, tags, start, length, anchors, contents) = parts
    key = anchors.astype(np.uint64) << np.uint64(32) | contents
    order = np.lexsort((ids, key))
    ids, tags, start, length, key = (a[order] for a in (ids, tags, start, length, key))
    head = np.r_[True, key[1:] != key[:-1]][: len(key)]
    covered = ids > ids[head][np.cumsum(head) - 1]
    anchor = (key >> np.uint64(32)).astype(np.int64)
    _, group = np.unique(anchor, return_inverse=True)
    # An anchor needs a search if it has several segments in several documents.
    several = (np.bincount(group, head) > 1)[group]
    least = np.full(group.max(initial=-1) + 1, NO_ID)
    np.minimum.at(least, group, ids)
    several &= np.bincount(group, ids > least[group], len(least)).astype(bool)[group]
    searched = several & ~covered
    chosen = np.flatnonzero(covered | searched)
    return pd.DataFrame(
        {
            "doc_id": np.r_[done_ids, ids[chosen]],
            "tag": np.r_[done_tags, tags[chosen]],
            "start": np.r_[done_start, start[chosen]],
            "length": np.r_[done_length, length[chosen]].astype(np.int32),
            "anchor": pd.array(np.r_[np.full(len(done_ids), -1), np.where(covered, -1, anchor)[chosen]], "Int64"),
        }
    )


def search_shard(cut: pd.DataFrame) -> pd.DataFrame:
    """Repeats among the segments of one shard, from its suffix array and common prefixes."""
    lengths = cut["data"].map(len).to_numpy()
    ends = np.cumsum(lengths + 1)
    text = np.frombuffer(b"".join(bytes(d) + b"\0" for d in cut["data"]), np.uint8).astype(np.int64) + 1
    text[ends - 1] = 0
    owner = np.repeat(np.arange(len(cut)), lengths + 1)
    order = suffix_array(text)
    shared = common_prefixes(text, order, LENGTH)
    # Suffixes next to each other that share enough bytes start with the same string.
    group = np.cumsum(shared[order] < LENGTH) - 1
    ids = cut["doc_id"].to_numpy(np.int64)[owner[order]]
    enough = ends[owner[order]] - 1 - order >= LENGTH
    least = np.full(group[-1] + 1, NO_ID)
    np.minimum.at(least, group[enough], ids[enough])
    found = np.sort(order[enough & (ids > least[group])])
    first = np.flatnonzero(np.r_[True, np.diff(found) != 1][: len(found)])
    last = np.r_[first[1:], len(found)][: len(first)] - 1
    where = owner[found[first]]
    begin = found[first] - (ends - lengths - 1)[where]
    return pd.DataFrame(
        {
            "doc_id": cut["doc_id"].to_numpy()[where],
            "tag": cut["tag"].to_numpy()[where],
            "start": (cut["start"].to_numpy()[where] + begin).astype(np.int32),
            "length": (found[last] - found[first] + LENGTH).astype(np.int32),
            "anchor": pd.array(np.full(len(where), -1), "Int64"),
        }
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, spans``: the parts of each text to remove; ``docs`` has ``doc_id, tag, data``."""
    total = docs.agg(F.sum(F.length("data"))).first()[0] or 0
    # A segment takes about as many packed bytes as a text has bytes from one anchor to the next.
    buckets = max(1, round(total / BUCKET_BYTES))
    packed = packed_segments(docs, buckets).groupBy("bucket").applyInPandas(compare_segments, SPAN)
    found = staged(packed, "segments")
    listed = F.collect_list(F.struct("start", "length", "anchor")).alias("segments")
    searched = found.where("anchor >= 0")
    shards = max(1, round(searched.count() * 1.5 * LENGTH / SHARD_BYTES))
    wanted = staged(searched.groupBy("doc_id", "tag").agg(listed), "searched-segments")
    cut = docs.join(wanted, ["doc_id", "tag"]).select("doc_id", "tag", "data", F.explode("segments").alias("s"))
    piece = F.substring("data", F.col("s.start") + 1, F.col("s.length")).alias("data")
    cut = cut.select(F.pmod(F.xxhash64("s.anchor"), F.lit(shards)).alias("shard"), "doc_id", "tag", "s.start", piece)
    more = cut.groupBy("shard").applyInPandas(search_shard, SPAN)
    spans = found.where("anchor < 0").union(more).groupBy("doc_id", "tag")
    return staged(spans.agg(F.collect_list(F.struct("start", "length")).alias("spans")), "repeated-spans")


def merged(spans: list) -> list[tuple[int, int]]:
    """Maximal runs of overlapping or touching spans, as start and end."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["start"] + s["length"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``data`` (UTF-8 of the text), ``removed`` (start and end in bytes) and ``kept`` bytes of every document."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("tag"), data.alias("data"))

    @F.pandas_udf("removed array<struct<start:int,end:int>>, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            out = []
            for text, spans in zip(texts, found):
                runs, kept, end = merged(spans) if spans is not None else [], [], 0
                for start, stop in runs:
                    kept.append(text[end:start])
                    end = stop
                out.append(([{"start": a, "end": b} for a, b in runs], b"".join([*kept, text[end:]])))
            yield pd.DataFrame(out, columns=["removed", "kept"])

    joined = rows.join(repeated_spans(rows), ["doc_id", "tag"], "left").withColumn("cut", cut("data", "spans"))
    return joined.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "data", "cut.removed", "cut.kept")


def removed_bytes(removed: Column) -> Column:
    return F.aggregate(removed, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every row of ``documents``, and a digest of what is left."""
    done = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        removed_bytes(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
