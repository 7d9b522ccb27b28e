"""Clustering against a plain version that measures every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from martlet.llm import centroids

# "cluster" and "distance" clash with names that the operator uses itself.
SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain_clusters(rows: list[tuple], clusters: int = 16, rounds: int = 3) -> tuple[list[tuple], list[list[int]]]:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in by_hash[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        numbers = [nearest(v)[1] for _, v in kept]
        for k in range(len(middle)):
            if own := [v for n, (_, v) in zip(numbers, kept) if n == k]:
                middle[k] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, *nearest(v)[::-1]) for i, v in kept], middle


def vectors(n: int) -> list[tuple]:
    """Made-up vectors around few places, with ties, repeats and rows that are left out."""
    pick = random.Random(5)
    places = [[float(np.float32(pick.gauss(0, 1))) for _ in range(64)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + pick.gauss(0, 0.3))) for x in places[i % 6]]) for i in range(n)]
    rows += [(n, places[0]), (n + 1, places[0]), (n, places[0]), (None, places[1])]
    return rows + [(-1, None), (-2, []), (-3, [0.5] * 63), (-4, [None, *[0.5] * 63]), (-5, [math.nan] * 64), (-6, [math.inf] * 64)]


def written(spark, folder: str, rows: list[tuple]) -> str:
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_clusters_equal_those_of_all_distances(spark, scratch):
    rows = vectors(300)
    want, middle = plain_clusters(rows)
    got = centroids.cluster_report(spark, written(spark, scratch, rows)).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in got) == sorted((i or 0, k, d) for i, k, d in want)
    assert {r.inertia for r in got} == {sum(d for *_, d in want)}
    for row in got:
        assert row.cluster_inertia == sum(d for _, k, d in want if k == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[row.cluster])).encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1])
def test_few_vectors(spark, scratch, n):
    got = centroids.cluster_report(spark, written(spark, scratch, [(7, [0.25] * 64)] * n)).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in got] == [(7, 0, 0, 0)] * n


def test_ties_go_to_the_smaller_number():
    middle = np.array([[4] * 64, [0] * 64, [4] * 64])
    numbers, distances = centroids.nearest(np.array([[4] * 64, [2] * 64, [0] * 64]), middle)
    assert numbers.tolist() == [0, 0, 1] and distances.tolist() == [0, 256, 0]


def test_the_transform_keeps_distances():
    a, b = np.random.default_rng(2).integers(-(1 << 20), 1 << 20, (2, 1, 64))
    apart = centroids.transform(a, centroids.ORDER) - centroids.transform(b, centroids.ORDER)
    assert (apart**2).sum() == 64 * ((a - b) ** 2).sum()


def test_components_beyond_whole_number_range_fail(spark):
    with pytest.raises(Exception, match="beyond"):
        rows = spark.createDataFrame([(1, [1e30] * 64, "", "")], SCHEMA)
        centroids.clustered(rows)[0].collect()
