"""Find and remove personal data: fixed formats, and terms that give a protected value away.

Every text is searched for e-mail addresses, IP addresses, card numbers and
phone numbers.  These values are the protected entities.  The words around each
value are then weighed over the whole corpus: a term that occurs in at least
``LEAST_CONTEXTS`` different contexts of one value, and in few places elsewhere,
lets a reader infer the value even where it is cut out.  Its disclosure is the
share of the value's own information that the term reveals,
``log(p(value | term) / p(value)) / -log p(value)``; terms at or above
``DISCLOSURE`` are removed as well, wherever they occur.

Contexts are compared by content, so copies of a passage count once, both beside
a value and where a term stands elsewhere.

Defined results: null and empty texts hold nothing; spans of different kinds may
overlap; rows are judged one by one, repeated or not; other columns are left as
they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.staging import arrow_parts, staged, table

KINDS = ("email", "ip", "card", "phone", "term")
GENERAL = {"email": "<email>", "ip": "<ip>", "card": "<card>", "phone": "<phone>", "term": "<term>"}
LEAST_CONTEXTS = 3
DISCLOSURE = 0.9
NEAR = 5
TERM = re.compile(r"[^\W\d_]{3,}")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a number: the digits before it would have matched, too.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
FOUND = "array<struct<kind:string,start:int,end:int>>"
FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all values of fixed format."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def in_order(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def contexts(docs: DataFrame) -> DataFrame:
    """``holder, entity, term, context``: the terms up to ``NEAR`` words beside each protected value, and a hash of those words.

    ``holder`` is a hash of the whole text.
    """

    kinds = {"holder": pa.int64(), "entity": pa.string(), "term": pa.string(), "context": pa.string()}

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_parts(batches):
            rows = []
            for holder, text in zip(batch["holder"].to_pylist(), batch["text"].to_pylist()):
                for _, start, end in fixed_spans(text or ""):
                    before = text[max(0, start - 40 * NEAR) : start].split()[-NEAR:]
                    words = " ".join([*before, "", *text[end : end + 40 * NEAR].split()[:NEAR]]).lower()
                    rows += [(holder, text[start:end], term, words) for term in set(TERM.findall(words))]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    texts = docs.select(F.xxhash64("text").alias("holder"), "text")
    found = texts.mapInArrow(near, "holder long, entity string, term string, context string")
    return found.select("holder", "entity", "term", F.xxhash64("context").alias("context"))


def disclosing_terms(docs: DataFrame, least: int = LEAST_CONTEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """``doc_id, terms``: the words of each text that give a protected value away, judged over all documents."""
    seen = staged(contexts(docs).distinct(), "value-contexts")
    total = seen.select(F.countDistinct("entity", "context")).first()[0]

    def share(of_term: str) -> Column:
        given, plain = F.least(F.col("together") / F.col(of_term), F.lit(1.0)), F.col("of_value") / F.lit(total)
        return F.log(given / plain) / F.nullif(-F.log(plain), F.lit(0.0))

    pairs = seen.groupBy("entity", "term").agg(F.countDistinct("context").alias("together")).where(F.col("together") >= least)
    values = seen.groupBy("entity").agg(F.countDistinct("context").alias("of_value"))
    # A term has at least the contexts that it has beside values.  Where even these are too many for it to tell a
    # value, the corpus need not be searched for it.
    beside_values = seen.groupBy("term").agg(F.countDistinct("context").alias("least_of_term"))
    pairs = pairs.join(values, "entity").join(beside_values, "term").where(share("least_of_term") >= disclosure)
    pairs = staged(pairs.select("entity", "term", "together", "of_value"), "value-terms")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{3,}"), F.lit(0))
    around = f"transform(words, (term, i) -> struct(term, xxhash64(slice(words, greatest(i + 1 - {NEAR}, 1), {2 * NEAR + 1})) as place))"
    found = docs.select("doc_id", F.xxhash64("text").alias("holder"), words.alias("words")).select("doc_id", "holder", F.expr(f"inline({around})"))
    found = found.join(pairs.select("term").distinct(), "term", "left_semi")
    # One place stands for all of a text.
    holders = found.groupBy("doc_id", "holder", "term").agg(F.min("place").alias("place"))
    if pairs.isEmpty():
        holders = holders.limit(0)
    holders = staged(holders, "value-term-holders")
    # Texts that hold a term beside a value count by the value's contexts, as in ``together``.
    elsewhere = holders.join(seen.select("holder", "term").distinct(), ["holder", "term"], "left_anti").select("term", "place")
    beside = seen.join(pairs.select("term").distinct(), "term", "left_semi").select("term", F.col("context").alias("place"))
    often = beside.union(elsewhere).groupBy("term").agg(F.countDistinct("place").alias("of_term"))
    chosen = pairs.join(often, "term").where(share("of_term") >= disclosure).select("term").distinct()
    return holders.join(chosen, "term", "left_semi").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))


def text_spans(text: str, terms: list[str] | None) -> list[tuple[str, int, int]]:
    """All spans of a text, fixed formats and disclosing terms, ordered by start and kind."""
    found = fixed_spans(text)
    if terms:
        wanted = set(terms)
        found += [("term", *m.span()) for m in TERM.finditer(text) if m[0].lower() in wanted]
    return in_order(found)


def general_text(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by the name of its kind; overlapping spans become the first one's."""
    parts, end = [], 0
    for kind, start, own_end in found:
        if start >= end:
            parts += text[end:start], GENERAL[kind]
        end = max(end, own_end)
    return "".join([*parts, text[end:]])


def texts_and_terms(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[list[tuple[str | None, list[str] | None]]]:
    """Texts with their disclosing terms, a few hundred at a time."""
    for part in arrow_parts(pa.RecordBatch.from_arrays(list(columns), names=["text", "terms"]) for columns in batches):
        yield list(zip(part["text"].to_pylist(), part["terms"].to_pylist()))


def spans(text: Column, terms: Column) -> Column:
    """The ``text_spans`` of every text."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for rows in texts_and_terms(batches):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in text_spans(text or "", own)] for text, own in rows]
            yield pa.array(found, FOUND_ARROW)

    return find(text, terms)


def with_terms(docs: DataFrame) -> DataFrame:
    """Every document as ``row`` with the disclosing ``terms`` that it holds."""
    terms = staged(disclosing_terms(docs), "disclosing-terms").withColumnRenamed("doc_id", "holder")
    return docs.select(F.struct("*").alias("row")).join(terms, F.col("row.doc_id").eqNullSafe(F.col("holder")), "left").drop("holder")


def with_spans(docs: DataFrame) -> DataFrame:
    """Every document as ``row`` with its ``spans``."""
    return with_terms(docs).select("row", spans(F.col("row.text"), F.col("terms")).alias("spans"))


def generalised(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of a text replaced by the name of its kind.

    Spans are found and replaced in one step, so that texts go to Python once.
    """

    @F.arrow_udf("string")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for rows in texts_and_terms(batches):
            yield pa.array([text and general_text(text, text_spans(text, own)) for text, own in rows], pa.string())

    columns = [replace("row.text", "terms").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return with_terms(docs).select(*columns)


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of all personal data in ``documents``."""
    found = with_spans(table(spark, folder, "documents").select("doc_id", "text"))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = F.expr(written.format("filter(spans, s -> s.kind != 'term')"))
    return found.select(
        "row.doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )
