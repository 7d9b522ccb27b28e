"""Quality rules for documents: counts of simple faults and the perplexity of a character n-gram model.

Spark counts the words of every document per language, and from the distinct
words their runs of ``ORDER`` characters.  A modified Kneser-Ney model per
language is kept as sorted arrays of n-gram codes with their probabilities.
Characters fall into 64 classes, so a language has at most 64^4 codes whatever
the size of the corpus; that bounds what is broadcast.

A document is rejected if it has fewer than ``LEAST_WORDS`` words, if more than
half of its words lie in repeated three-word runs, or if its perplexity lies
outside the band of its language: ``BAND`` times the usual spread of log
perplexity around the median over all documents.

Defined results: null and empty texts have no words and are rejected; a null
language is a language of its own; every row is judged on its own, repeated or
not; an empty table gives an empty result.  Other columns do not matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.staging import arrow_parts, staged, table

ORDER = 4
BITS = 6
LEAST_WORDS = 50
BAND = 5.0
WORDS_AT_ONCE = 150_000
SCORED_WORDS = 100_000
NEW_WORDS = 10_000
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"
NAMES = [measure.split()[0] for measure in MEASURES.split(", ")]
KINDS = [pa.int64()] * (len(NAMES) - 1) + [pa.float64()]


def character_classes() -> np.ndarray:
    """Class 0-63 of the code points below 128: word end, letters by case, digits, common marks, other symbols."""
    classes = np.full(128, 55, np.int64)
    for first, start, n in (("a", 1, 26), ("A", 27, 26)):
        classes[ord(first) : ord(first) + n] = np.arange(start, start + n)
    classes[ord("0") : ord("9") + 1] = 53
    classes[[ord(c) for c in ".,;:!?'\"()-"]] = 54
    classes[ord("\n")] = 0
    return classes


CLASSES = character_classes()


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the character runs of all words, each ending at a character or the word's end, and their word's number."""
    points = np.frombuffer(
        ("\n" * (ORDER - 1)).join(["", *(w.decode("utf-8", "replace") for w in words), ""]).encode("utf-32-le", "replace"), "<u4"
    ).astype(np.int64)
    kinds = np.where(points < 128, CLASSES[np.minimum(points, 127)], 56 + points % 8)
    codes = np.zeros(max(len(kinds) - ORDER + 1, 0), np.int64)
    for i in range(ORDER):
        codes = (codes << BITS) | kinds[i : len(kinds) - ORDER + 1 + i]
    last, previous = kinds[ORDER - 1 :], kinds[ORDER - 2 : -1]
    real = (last != 0) | (previous != 0)
    ends = (last == 0) & (previous != 0)
    owner = np.cumsum(ends) - ends
    return codes[real], owner[real]


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each word occurs in each language, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            while counts:
                lang, own = counts.popitem()
                columns = [pa.repeat(lang, len(own)), pa.array(own.keys(), pa.binary()), pa.array(own.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

        for batch in arrow_parts(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                own = counts.setdefault(lang or "", Counter())
                own.update((text or "").encode("utf-8", "replace").split())
                if sum(map(len, counts.values())) >= WORDS_AT_ONCE:
                    yield from flush()
        yield from flush()

    return docs.select("lang", "text").mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> DataFrame:
    """``lang, code, n``: occurrences of every character run."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                codes, owner = word_grams([bytes(w) for w in own["word"]])
                distinct, where = np.unique(codes, return_inverse=True)
                n = np.bincount(where, own["n"].to_numpy()[owner], len(distinct)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "code": distinct, "n": n})

    return words.mapInPandas(expand, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Per order, from one character up: sorted codes with discounted probabilities, sorted contexts with back-off weights."""
    levels = []
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    for length in range(ORDER, 0, -1):
        n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.9, 1.8, 2.7])
        cut = discounts[np.minimum(counts, 3)]
        contexts, where = np.unique(codes >> BITS, return_inverse=True)
        totals = np.bincount(where, counts, len(contexts))
        levels.append((codes, (counts - cut) / totals[where], contexts, np.bincount(where, cut, len(contexts)) / totals))
        # A shorter run counts once for every different character before it.
        codes, counts = np.unique(codes & ((1 << BITS * (length - 1)) - 1), return_counts=True)
    return levels[::-1]


def log_probabilities(levels: list[tuple[np.ndarray, ...]], codes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the interpolated probability of each run's last character."""

    def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    p = np.full(len(codes), 1 / (1 << BITS))
    for length, (keys, values, contexts, weights) in enumerate(levels, 1):
        own = codes & ((1 << BITS * length) - 1)
        p = find(keys, values, own, 0.0) + find(contexts, weights, own >> BITS, 1.0) * p
    return np.log(p)


def train(docs: DataFrame) -> dict[str, list[tuple[np.ndarray, ...]]]:
    """A model per language; each is built in a task of its own from at most 64^4 counted runs."""

    def build(key: tuple, grams: pd.DataFrame) -> pd.DataFrame:
        levels = kneser_ney(grams["code"].to_numpy(), grams["n"].to_numpy())
        return pd.DataFrame(
            [(key[0], i, *(a.astype(t).tobytes() for a, t in zip(level, ("i4", "f4", "i4", "f4")))) for i, level in enumerate(levels)],
            columns=["lang", "length", "codes", "values", "contexts", "weights"],
        )

    schema = "lang string, length int, codes binary, values binary, contexts binary, weights binary"
    models: dict[str, list] = {}
    for row in gram_counts(word_counts(docs)).groupBy("lang").applyInPandas(build, schema).orderBy("lang", "length").collect():
        arrays = tuple(np.frombuffer(part, t) for part, t in zip(row[2:], ("i4", "f4", "i4", "f4")))
        models.setdefault(row["lang"], []).append(arrays)
    return models


def repeated_words(words: np.ndarray) -> int:
    """Words, given by number, that lie in a three-word run found at least twice."""
    if len(words) < 4:
        return 0
    if words.max() >> 21:
        words = np.unique(words, return_inverse=True)[1]
    runs = (words[:-2] << 42) | (words[1:-1] << 21) | words[2:]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(runs, twice)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : len(runs) + i] |= found
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def scored_batches(batches: Iterator[pa.Array], models: dict) -> Iterator[tuple]:
    """Per batch the texts, their words' numbers per text, and the log probability of each number.

    Numbers are kept between batches up to ``SCORED_WORDS`` distinct words.
    """
    numbers, scores = Numbers(), np.zeros(0)
    for batch in batches:
        if len(numbers) > SCORED_WORDS:
            numbers, scores = Numbers(), np.zeros(0)
        texts = [text or "" for text in batch.to_pylist()]
        split = (text.encode("utf-8", "replace").split() for text in texts)
        words = [np.array([numbers[w] for w in own], np.int64) for own in split]
        rest = islice(numbers, len(scores), None)
        while new := list(islice(rest, NEW_WORDS)):
            codes, owner = word_grams(new)
            distinct, where = np.unique(codes.astype(np.int32), return_inverse=True)
            fits = [np.bincount(owner, log_probabilities(m, distinct)[where], len(new)) for m in models.values()]
            scores = np.concatenate([scores, np.max(fits, axis=0)])
        yield texts, words, scores


def measures(docs: DataFrame, models: dict[str, list[tuple[np.ndarray, ...]]]) -> Column:
    """A struct of ``MEASURES`` for the whole text; the log perplexity is per character.

    A word counts as in the language it fits best, so that quotations and texts
    in two languages are not taken for noise.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf(MEASURES)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, words, scores in scored_batches(arrow_parts(batches), shipped.value):
            rows = []
            for text, own in zip(texts, words):
                chars = len(text) - sum(map(text.count, SPACES))
                logs = -scores[own].sum() / (chars + len(own)) if len(own) else None
                rows.append((len(own), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(own), logs))
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), KINDS)], names=NAMES)

    return measure("text")


def judged(docs: DataFrame, columns: list[str] | None = None, band: float = BAND) -> DataFrame:
    """Every document as ``row``, its ``columns`` or all, with its ``measures``, ``base_failed`` and ``kept``.

    Texts are measured once; the bands are taken from the stored measures.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in columns or docs.columns))
    language = F.coalesce("lang", F.lit("")).alias("language")
    rows = staged(docs.select(row.alias("row"), language, measures(docs, train(docs)).alias("measures")), "measured")
    x = F.col("measures.log_perplexity")
    quarter, middle, three_quarters = (F.percentile_approx(x, q, 1000) for q in (0.25, 0.5, 0.75))
    bands = rows.groupBy("language").agg(middle.alias("middle"), ((three_quarters - quarter) / 1.349).alias("spread"))
    rows = rows.join(staged(bands, "perplexity-bands"), "language")
    n, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    base_failed = (n < LEAST_WORDS) | (100 * repeated > 50 * n)
    # Short texts scatter more around the median than long ones.
    room = band * F.greatest("spread", F.lit(0.01)) * F.sqrt(1 + F.lit(LEAST_WORDS) / n)
    usual = F.abs(F.col("measures.log_perplexity") - F.col("middle")) <= room
    return rows.select("row", "measures", base_failed.alias("base_failed"), (~base_failed & F.coalesce(usual, F.lit(False))).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, columns unchanged."""
    return judged(docs).where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    return judged(docs, ["doc_id"]).select("row.doc_id", "measures.*", "base_failed", "kept")
