"""Repair the turns of conversations: cheapest edits to an optional system turn and then pairs of user and assistant.

Turns are dealt by conversation and sorted, and two streams pass over them.  The
first runs from the last turn to the first.  It carries, from batch to batch, the
least cost of repairing the rest after each of four states, and writes the best
edit per state beside each turn: two bits per state, one byte in all.  The
second runs forwards, follows those edits from the start state and changes the
turns.  Neither holds more than a batch, and Spark's sort spills what lies
between them, so a conversation may be of any length.  It stays in one task, as
its digest has to be taken in order.

A turn has one fault at most: it is ``blank``, a ``duplicate`` of an earlier turn
of equal role and text, or ``truncated``, if its last character that is not white
space ends no sentence.  A turn can be kept, given the other role (``REROLE``) or
deleted (``DELETE``, the only way for blank ones and duplicates), and turns
without text can be inserted (``INSERT``).  Truncated turns left in cost
``TRUNCATED`` each.  Of equally cheap repairs, the one whose edits come first in
the alphabet is taken.

Defined results: a null role or text counts as one space; turns without a number
come first; turns of equal number are ordered by role and text; turns without a
conversation are one conversation; an empty table gives an empty result.  Other
columns do not matter.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REROLE = 3
DELETE = 4
INSERT = 3
TRUNCATED = 3
EDITS = "DIKR"
SPACE = " \t\n\x0b\x0c\r"
# States: nothing yet, after the system's turn, after the user's, after the assistant's.
NEXT_STATE = (2, 2, 3, 2)
ROLE_OF_STATE = ("", "system", "user", "assistant")
KEPT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COSTS_AT_END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}


def fault_of(text: str, copy: int) -> str:
    """The first fault of a turn, or an empty string; ``copy`` numbers turns of equal role and text from 1."""
    ending = text.rstrip(SPACE)[-1:]
    return "blank" if not ending else "duplicate" if copy > 1 else "truncated" if ending not in ".!?" else ""


@cache
def costs_before(after: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """Least cost per state from before a turn on, given those after it, and the best edit per state in two bits each."""
    options = []
    for state, ahead in enumerate(NEXT_STATE):
        own = {"D": DELETE + after[state]}
        if fault in ("", "truncated"):
            extra = TRUNCATED if fault else 0
            own["R"] = REROLE + extra + after[ahead]
            if (state, initial) in KEPT_STATE:
                own["K"] = extra + after[KEPT_STATE[state, initial]]
        options.append(own)
    # An inserted turn leads to another state before the same turn; two in a row reach every state.
    for _ in range(2):
        costs = [min(own.values()) for own in options]
        for own, ahead in zip(options, NEXT_STATE):
            own["I"] = INSERT + costs[ahead]
    best = [min((cost, edit) for edit, cost in own.items()) for own in options]
    edits = sum(EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best))
    return tuple(cost for cost, _ in best), edits


def with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from last to first with their ``fault`` and ``edits``."""
    current, after = object(), COSTS_AT_END
    for batch in batches:
        faults, edits = [], []
        for conversation, role, text, copy in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "copy"))):
            if conversation != current:
                current, after = conversation, COSTS_AT_END
            fault = fault_of(text, copy)
            costs, best = costs_before(after, role[:1], fault)
            # Only differences matter further on; with small numbers, few different steps occur.
            after = tuple(cost - min(costs) for cost in costs)
            faults.append(fault)
            edits.append(best)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(faults, pa.string()), pa.array(edits, pa.int32())], names=[*batch.schema.names, "fault", "edits"]
        )


class Repair:
    """The state of one conversation while its edits are followed."""

    def __init__(self) -> None:
        self.state = 0

    def inserted(self) -> tuple[str, str, str]:
        self.state = NEXT_STATE[self.state]
        return "I", ROLE_OF_STATE[self.state], ""

    def turn(self, role: str, text: str, edits: int) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of every turn up to the given one, which comes last."""
        while (edit := EDITS[edits >> 2 * self.state & 3]) == "I":
            yield self.inserted()
        if edit == "K":
            self.state = KEPT_STATE[self.state, role[:1]]
        elif edit == "R":
            self.state = NEXT_STATE[self.state]
            role = ROLE_OF_STATE[self.state]
        yield edit, role, text

    def end(self) -> Iterator[tuple[str, str, str]]:
        while self.state in (1, 2):
            yield self.inserted()


class Audit:
    """Counts of one conversation, the string of its edits and the digest of its repaired turns."""

    def __init__(self) -> None:
        self.faults, self.illegal, self.initial = Counter(), 0, None
        self.first = self.last = None
        self.turns = self.cost = 0
        self.edits, self.digest, self.between = bytearray(), hashlib.sha256(), b""

    def read(self, turn: int | None, role: str, fault: str) -> None:
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in LEGAL
        self.initial = role[:1]
        self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def edited(self, edit: str, role: str, text: str, fault: str = "") -> None:
        self.edits += edit.encode()
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
        if edit != "D":
            self.cost += TRUNCATED * (fault == "truncated")
            self.digest.update(self.between + f"{role}:{text}".encode("utf-8", "replace"))
            self.between = b"\n"

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (self.faults[fault] for fault in ("blank", "duplicate", "truncated"))
        return gaps, *counts, self.illegal, self.cost, self.edits.decode(), self.digest.hexdigest()


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
AUDIT_NAMES = [column.split()[0] for column in AUDIT.split(", ")]
READ = ("conv_id", "turn", "role", "text", "fault", "edits")


def followed(turns: DataFrame) -> DataFrame:
    """``turns`` in order within their conversation, each conversation in one task, with ``fault`` and ``edits``."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    own = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).repartition("conv_id")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    own = own.withColumn("copy", F.row_number().over(alike))
    order = [F.col(c) for c in ("turn", "role", "text", "copy")]
    backwards = own.sortWithinPartitions("conv_id", *(c.desc_nulls_last() for c in order))
    added = StructType([*own.schema]).add("fault", "string").add("edits", "integer")
    return backwards.mapInArrow(with_edits, added).sortWithinPartitions("conv_id", *(c.asc_nulls_first() for c in order))


def repaired(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit``: the repaired turns of every conversation, numbered from 1."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, place, kind = object(), Repair(), 0, None
        for batch in batches:
            rows, kind = [], batch.schema.field("conv_id").type

            def add(edits: Iterator[tuple[str, str, str]]) -> None:
                nonlocal place
                for edit, role, text in edits:
                    if edit != "D":
                        place += 1
                        rows.append((current, place, role, text, edit))

            for conversation, _, role, text, _, edits in zip(*(batch.column(c).to_pylist() for c in READ)):
                if conversation != current:
                    add(repair.end())
                    current, repair, place = conversation, Repair(), 0
                add(repair.turn(role, text, edits))
            yield as_batch(rows, kind)
        rows = [(current, place + i, role, text, edit) for i, (edit, role, text) in enumerate(repair.end(), 1)]
        if rows:
            yield as_batch(rows, kind)

    names = ["conv_id", "place", "role", "text", "edit"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string()]

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *kinds])], names=names)

    schema = StructType([turns.schema["conv_id"]]).add("place", "long").add("role", "string").add("text", "string").add("edit", "string")
    return followed(turns).mapInArrow(follow, schema)


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, gaps, the cost and edits of its repair and the digest of the result."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, audit, kind = object(), None, None, None
        done: list[tuple] = []

        def close() -> None:
            if audit is not None:
                for edit in repair.end():
                    audit.edited(*edit)
                done.append((current, *audit.result()))

        def told() -> pa.RecordBatch:
            columns = [pa.array(column) for column in list(zip(*done))[1:]]
            ids = pa.array([row[0] for row in done], kind)
            done.clear()
            return pa.RecordBatch.from_arrays([ids, *columns], names=["conv_id", *AUDIT_NAMES])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conversation, turn, role, text, fault, edits in zip(*(batch.column(c).to_pylist() for c in READ)):
                if audit is None or conversation != current:
                    close()
                    current, repair, audit = conversation, Repair(), Audit()
                audit.read(turn, role, fault)
                *inserted, own = repair.turn(role, text, edits)
                for edit in inserted:
                    audit.edited(*edit)
                audit.edited(*own, fault)
            if done:
                yield told()
        close()
        if done:
            yield told()

    columns = ", ".join(["conv_id " + turns.schema["conv_id"].dataType.simpleString(), AUDIT])
    return followed(turns).mapInArrow(follow, columns)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``audits`` for every different ``conv_id`` of ``conversations``, also where none of its turns are left."""
    names = conversations.select(F.col("conv_id").alias("name")).distinct()
    found = audits(turns)
    nothing = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    filled = [F.coalesce(c, nothing.get(c, F.lit(0))).alias(c) for c in AUDIT_NAMES]
    return names.join(found, F.col("name").eqNullSafe(F.col("conv_id")), "left").select(F.col("name").alias("conv_id"), *filled)
