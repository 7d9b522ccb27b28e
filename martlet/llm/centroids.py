"""Cluster vectors around centroids with an exact nearest-centroid search on Walsh-Hadamard coefficients.

Vectors are scaled to whole numbers.  Their Walsh-Hadamard transform keeps
squared distances up to the factor ``SIZE`` and gathers what a vector has in
common over many components in its first, coarse coefficients.  The search adds
up squared coefficient differences from coarse to fine.  After the first block
the nearest-looking centroid is finished; from then on every centroid whose sum
is already larger than that distance is out, and the others are carried through
all ``SIZE`` coefficients.  Sums are whole numbers, so ties are real ones and go
to the smaller number.

Tasks send one sum and count per cluster and component; only the centroids
themselves, a fixed number, pass through the driver.

Defined results: vectors of another length, or with a null, infinite or
not-a-number component, are left out; repeated rows count each; rows without an
id are clustered but start no centroid unless too few others exist; with fewer
vectors than centroids every vector starts one; an empty table gives an empty
result.  Other columns do not matter.  Scaled components must lie within
``MOST``, beyond which squared distances would not fit 64 bits; larger ones
fail the query.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.staging import staged, table

SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
BLOCK = 8
MOST = 1 << 20


def sequency_order(size: int = SIZE) -> np.ndarray:
    """Positions of the transform's coefficients by the number of sign changes of their pattern."""
    patterns = transform(np.eye(size, dtype=np.int64), np.arange(size))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(1), kind="stable")


def transform(vectors: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of every row, in whole numbers, in the given order."""
    n, size = vectors.shape
    half = 1
    while half < size:
        pairs = vectors.reshape(n, size // (2 * half), 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        vectors = np.stack([first + second, first - second], axis=2).reshape(n, size)
        half *= 2
    return vectors[:, order]


ORDER = sequency_order()


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every vector."""
    own, middle = transform(vectors, ORDER), transform(centroids, ORDER)

    def part(rows: np.ndarray, numbers: np.ndarray, first: int, last: int) -> np.ndarray:
        gap = own[rows, first:last] - middle[numbers, first:last]
        return np.einsum("ij,ij->i", gap, gap)

    rows = np.repeat(np.arange(len(own)), len(middle))
    numbers = np.tile(np.arange(len(middle)), len(own))
    sums = part(rows, numbers, 0, BLOCK)
    leading = sums.reshape(len(own), len(middle)).argmin(1)
    limit = part(np.arange(len(own)), leading, 0, SIZE)
    for first in range(BLOCK, SIZE, BLOCK):
        still = sums <= limit[rows]
        rows, numbers, sums = rows[still], numbers[still], sums[still]
        sums = sums + part(rows, numbers, first, first + BLOCK)
    # Rows are in order, and within a row so are the centroids left.
    starts = np.searchsorted(rows, np.arange(len(own)))
    least = np.minimum.reduceat(sums, starts) if len(own) else sums
    best = np.flatnonzero(sums == least[rows])
    best = best[np.searchsorted(rows[best], np.arange(len(own)))]
    return numbers[best], sums[best] // SIZE


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and those vectors scaled to whole numbers."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(lengths == SIZE)
    flat = column.take(pa.array(fits)).flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, SIZE)
    usable = np.isfinite(values).all(1)
    scaled = np.floor(values[usable] * SCALE)
    if len(scaled) and np.abs(scaled).max() > MOST:
        raise ValueError(f"a scaled vector component lies beyond {MOST}")
    return fits[usable], scaled.astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """The vectors with the smallest hashes of their id, in that order."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = whole_vectors(batch.column("embedding"))
            yield batch.take(pa.array(rows))

    rank = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(usable, "vec_id long, embedding array<double>")
    chosen = chosen.orderBy(rank.asc_nulls_last(), "embedding").limit(clusters)
    found = [r["embedding"] for r in chosen.collect()]
    return np.floor(np.array(found, np.float64).reshape(-1, SIZE) * SCALE).astype(np.int64)


def cluster_means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the rounded-down mean of their vectors; those without vectors stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            _, own = whole_vectors(batch.column("embedding"))
            numbers, _ = nearest(own, centroids)
            np.add.at(sums, numbers, own)
            counts += np.bincount(numbers, minlength=len(centroids))
        filled = np.flatnonzero(counts)
        columns = [pa.array(filled.astype(np.int32)), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    parts = vectors.select("embedding").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    # A mean over all rows may sum to more than a long holds.
    totals = parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every usable vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own = whole_vectors(batch.column("embedding"))
            numbers, distances = nearest(own, centroids)
            ids = batch.column("vec_id").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(numbers.astype(np.int32)), pa.array(distances)], names=["vec_id", "cluster", "distance"]
            )

    return vectors.select("vec_id", "embedding").mapInArrow(assign, "vec_id long, cluster int, distance long")


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector after ``rounds`` moves of the centroids, and the final centroids."""
    centroids = first_centroids(vectors, clusters)
    for _ in range(rounds if len(centroids) else 0):
        centroids = cluster_means(vectors, centroids)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    return assigned(vectors, centroids), centroids


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and the spread of the clusters for every vector of ``embeddings``."""
    rows, centroids = clustered(table(spark, folder, "embeddings"))
    rows = staged(rows, "clustered-vectors")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(r["cluster_inertia"] for r in sums)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    told = [(r["cluster"], r["cluster_inertia"], inertia, names[r["cluster"]]) for r in sums]
    told = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return rows.join(F.broadcast(told), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
