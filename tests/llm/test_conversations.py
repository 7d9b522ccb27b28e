"""Repairs of conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

from martlet.llm import conversations

# "copy", "edits" and "fault" clash with names that the operator uses itself.
SCHEMA = "conv_id long, turn long, role string, text string, copy string, edits string, fault string"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Uniform-cost search for the cheapest edits, first in the alphabet among equals."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, roles, out = heapq.heappop(heap)
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(out)
        wanted = "assistant" if roles[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 3, edits + "I", i, roles + wanted[0], (*out, (wanted, ""))))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles, out))
        if fault in ("", "truncated"):
            extra = 3 * bool(fault)
            heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, roles + wanted[0], (*out, (wanted, text))))
            if role[:1] == wanted[0] or (role[:1] == "s" and not roles):
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, roles + role[0], (*out, (role, text))))


def plain_audit(turns: list[tuple]) -> tuple:
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    rows, seen = [], set()
    for _, role, text in turns:
        ending = text.rstrip(SPACE)[-1:]
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, out = cheapest(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return gaps, *(sum(f == kind for *_, f in rows) for kind in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest, out


def invented_turns() -> list[tuple]:
    """Made-up conversations with every kind of fault, missing numbers, nulls and ties."""
    pick = random.Random(3)
    texts = ["Is it open?", "It is.", "until", "", " \n", None, "Thanks!", "so we"]
    rows = []
    for conversation in [*range(300), None]:
        for turn in range(pick.randint(0, 9)):
            role = pick.choice(["system", "user", "assistant", "user", "assistant", None, "tool"])
            rows.append((conversation, pick.choice([turn, turn, turn + 2, None]), role, pick.choice(texts)))
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = invented_turns()
    turns = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    names = spark.range(300).select(conversations.F.col("id").alias("conv_id")).union(turns.select("conv_id"))
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, names).collect()}
    whole = {r.conv_id: [] for r in names.collect()}
    for r in sorted(conversations.repaired(turns).collect(), key=lambda r: r.place):
        whole[r.conv_id].append((r.role, r.text))
    assert len(got) == 301
    own = {name: [r[1:] for r in some] for name, some in groupby(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), lambda r: r[0])}
    for name, found in got.items():
        *want, out = plain_audit(own.get(name, []))
        assert found == tuple(want), name
        assert whole[name] == out


def test_a_long_conversation_streams_through_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = [(1, t, "user" if t % 2 or t % 7 == 0 else "assistant", f"Turn {t}." if t % 5 else "cut") for t in range(2_000)]
        turns = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
        (found,) = conversations.audits(turns).collect()
        assert tuple(found)[1:] == plain_audit([r[1:] for r in rows])[:-1]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_an_empty_table_gives_an_empty_result(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(turns, turns).count() == conversations.repaired(turns).count() == 0
