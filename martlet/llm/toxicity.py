"""Toxicity of whole texts: a support vector machine over a gapped subsequence kernel.

Two words are alike if they share triples of letters in order; each letter
skipped between them weighs ``DECAY``.  Insults with inserted, dropped or
decorated letters therefore stay close to the plain form.  Landmark words span
a Nystroem feature space in which a linear machine is trained.  Since the kernel
is a scalar product over triples, the trained machine folds into one weight per
triple, and a word's margin is the weighted sum of its triples over its norm.  A
text scores by the largest margin of its words.

Only texts of labelled rows are learnt from, at most ``SAMPLE`` of them, chosen
by a hash of the id.  Which words of a toxic text make it toxic is not labelled:
the fewest words that are absent from clean texts and together explain all toxic
ones are taken.  Everything the driver handles comes from that bounded sample.

Defined results: null, empty and wordless texts get the lowest score; without
toxic examples every text does; repeated rows score alike; ids and other columns
are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.staging import staged, table

SAMPLE = 20_000
LANDMARKS = 400
CLEAN_WORDS = 40_000
DECAY = 0.6
SPAN = 5
WIDTH = 24
CACHED_WORDS = 300_000
LOWEST = -3.0
STEEPNESS = 4.0


def letters(word: str) -> str:
    """The letters of a lower-case word; marks and digits between them are dropped."""
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (15 bits) and weights of all letter triples within ``SPAN``, one row per word of up to ``WIDTH`` letters."""
    points = np.frombuffer("".join(w.ljust(WIDTH, "\0") for w in words).encode("utf-32-le", "replace"), "<u4")
    points = points.reshape(len(words), WIDTH)
    # a-z are 1 to 26; other letters share 27 to 31.
    kinds = np.where(points == 0, 0, np.where(points - 97 < 26, points - 96, 27 + points % 5)).astype(np.int32)
    kinds = np.pad(kinds, ((0, 0), (1, SPAN)))
    kinds[:, 0] = 31
    codes, weights = [], []
    for second, third in combinations(range(1, SPAN), 2):
        a, b, c = kinds[:, : WIDTH + 1], kinds[:, second : second + WIDTH + 1], kinds[:, third : third + WIDTH + 1]
        codes.append((a << 10) | (b << 5) | c)
        weights.append(np.where((a > 0) & (b > 0) & (c > 0), DECAY ** (third - 2), 0).astype(np.float32))
    codes, weights = np.concatenate(codes, 1), np.concatenate(weights, 1)
    norms = np.sqrt((weights**2).sum(1, keepdims=True))
    return codes, weights / np.maximum(norms, 1e-6)


def margins(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """The machine's margin for each word; words past ``WIDTH`` letters take the largest margin of their overlapping parts."""
    parts, owner = [], []
    for i, word in enumerate(words):
        for start in range(0, max(len(word) - WIDTH // 2, 1), WIDTH // 2):
            parts.append(word[start : start + WIDTH])
            owner.append(i)
    out = np.full(len(words), LOWEST)
    for start in range(0, len(parts), 20_000):
        codes, shares = triples(parts[start : start + 20_000])
        values = np.einsum("ij,ij->i", weights[codes], shares) + bias
        np.maximum.at(out, owner[start : start + 20_000], np.where(shares.any(1), values, LOWEST))
    return out


def fit(insults: list[str], clean: list[str]) -> tuple[np.ndarray, float]:
    """Weights per triple and bias of a squared-hinge machine on Nystroem features of the words."""
    if not insults:
        return np.zeros(1 << 15, np.float32), LOWEST
    words = [w[:WIDTH] for w in insults + clean]
    y = np.r_[np.ones(len(insults)), -np.ones(len(clean))]
    half = LANDMARKS // 2
    landmarks = list(dict.fromkeys(w[:WIDTH] for w in insults[:half] + clean[:half]))
    codes, shares = triples(landmarks)
    dense = np.zeros((len(landmarks), 1 << 15), np.float32)
    np.add.at(dense, (np.arange(len(landmarks))[:, None], codes), shares)

    def kernel(batch: list[str]) -> np.ndarray:
        codes, shares = triples(batch)
        return np.stack([np.einsum("ij,ij->i", row[codes], shares) for row in dense], 1)

    values, vectors = np.linalg.eigh(kernel(landmarks).astype(np.float64))
    good = values > 1e-4 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.concatenate([kernel(words[i : i + 5_000]) @ root for i in range(0, len(words), 5_000)])
    x = np.c_[x, np.ones(len(x))]
    cost = np.where(y > 0, len(clean) / len(insults), 1.0) ** 0.5
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(xa.T @ x[active] + 0.1 * np.eye(len(w)), xa.T @ y[active])
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    weights, bias = ((root @ w[:-1]) @ dense).astype(np.float32), float(w[-1])
    # A text counts by its most suspicious word, so the cut lies clear of all clean words seen.
    known = margins(insults, weights, bias)
    return weights, bias - max(0.0, (margins(clean, weights, bias).max(initial=LOWEST) + np.quantile(known, 0.2)) / 2)


def sample_words(labelled: DataFrame) -> DataFrame:
    """``doc_id, toxic, word``: the distinct words of every labelled text."""
    chunks = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    word = F.regexp_replace("word", r"[^\p{L}]", "")
    return labelled.select("doc_id", "toxic", F.explode(chunks).alias("word")).select("doc_id", "toxic", word.alias("word")).where("word != ''")


def explaining_words(incidence: pd.DataFrame) -> list[str]:
    """Greedy choice of few words such that every toxic text holds one; most texts first, then by spelling.

    Words at least half as common as the commonest are taken in any case, also
    where others already explain their texts.
    """
    holders = {w: set(ids) for w, ids in incidence.groupby("word")["doc_id"]}
    by_size, open_texts = sorted(holders, key=lambda w: (-len(holders[w]), w)), set(incidence["doc_id"])
    chosen = [w for w in by_size if 2 * len(holders[w]) >= len(holders[by_size[0]])]
    open_texts.difference_update(*(holders[w] for w in chosen))
    by_size = by_size[len(chosen) :]
    while open_texts and by_size:
        best = max(by_size, key=lambda w: len(holders[w] & open_texts))
        if len(holders[best] & open_texts) < 2:
            break
        open_texts -= holders[best]
        chosen.append(best)
        by_size.remove(best)
    return chosen


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Learn from the texts of ``labels`` (``doc_id, toxic``), at most about ``sample`` of them."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = staged(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), "labelled-ids")
    words = staged(sample_words(docs.select("doc_id", "text").join(chosen, "doc_id")), "labelled-words")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    suspects = counts.where("toxic >= 3 and toxic >= 0.95 * n").orderBy(F.desc("toxic"), "word").limit(5_000).select("word")
    incidence = words.where("toxic = 1").join(F.broadcast(suspects), "word").select("doc_id", "word").toPandas()
    insults = explaining_words(incidence)
    clean = counts.where("toxic = 0").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS)
    common = counts.where("toxic < 0.5 * n").orderBy(F.desc("n"), "word").limit(CLEAN_WORDS // 10)
    clean = [r[0] for r in common.select("word").union(clean.select("word")).distinct().orderBy(F.xxhash64("word"), "word").collect()]
    return fit(insults, [w for w in clean if w not in set(insults)])


def toxicity(docs: DataFrame, machine: tuple[np.ndarray, float]) -> Column:
    """Score from 0 to 1 of the whole ``text``; 0.5 and more means toxic."""
    shipped = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            split = [set((text or "").lower().split()) for text in batch]
            if len(known) > CACHED_WORDS:
                known.clear()
            if new := list(set().union(*split).difference(known)):
                known.update(zip(new, margins([letters(w) for w in new], *shipped.value).tolist()))
            best = np.array([max(map(known.__getitem__, words), default=LOWEST) for words in split], np.float64)
            yield pd.Series(1 / (1 + np.exp(-STEEPNESS * np.clip(best, LOWEST, -LOWEST))))

    return score("text")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents``; a fifth of the ids, by checksum, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text")
    machine = train(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(docs, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
