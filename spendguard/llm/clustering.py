"""Clustering vectors around centroids, exactly, with a bisector tournament.

Vectors and centroids are integers. The plane halfway between two centroids has an integer normal
and an integer threshold, worked out once per pair and round. The sign of (vector . normal -
threshold) tells which of the two is nearer, and zero, a tie, favours the smaller number. A vector
meets one opponent after another: with k centroids, k - 1 such tests leave the nearest one. Only
its distance is then computed.

Tasks return one sum per cluster and component; the new centroids are their exact quotients,
rounded down. A round starts from the stored vectors and those few numbers, so nothing
else is lost with an executor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.storage import stored

SCALE = 1024
CENTROIDS = 8
ROUNDS = 10
LONGEST = (1 << 63) - 1


@dataclass(frozen=True)
class Bisectors:
    """Centroids with the planes between them: [a, b] separates centroid a from a later one, b."""

    centroids: np.ndarray  # k x d
    normals: np.ndarray  # k x k x d
    thresholds: np.ndarray  # k x k

    @staticmethod
    def between(centroids: list[list[int]]) -> Bisectors:
        c = np.array(centroids, object).reshape(len(centroids), -1)
        squares = (c * c).sum(axis=1)
        return Bisectors(c, 2 * (c[None] - c[:, None]), squares[None] - squares[:, None])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of ``x`` and its squared distance.

        Doubles hold all numbers exactly while they stay below 2**53; larger vectors are
        compared with Python's unbounded integers.
        """
        largest = max(int(np.abs(self.centroids).max()), int(np.abs(x).max(initial=0)), 1)
        kind = np.float64 if 4 * x.shape[1] * largest**2 < 1 << 53 else object
        x, c, normals, thresholds = (v.astype(kind) for v in (x, self.centroids, self.normals, self.thresholds))
        best = np.zeros(len(x), np.int64)
        for rival in range(1, len(c)):
            side = (x * normals[best, rival]).sum(axis=1) - thresholds[best, rival]
            best[side > 0] = rival
        away = x - c[best]
        return best, (away * away).sum(axis=1)


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    return x.astype(object) if x.size and (x.max() >= 1 << 62 or x.min() <= -(1 << 62)) else x


def integer_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and the vector with each component x as floor(1024 * x).

    Vectors that are null, of another length, or hold a null or non-finite component are left out.
    """
    whole = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select("vec_id", whole.alias("x")).where((F.size("x") == dimensions) & F.forall("x", finite))
    return usable.select("vec_id", F.transform("x", lambda x: F.floor(x * SCALE).cast("long")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes: a random choice that every run repeats."""
    mark = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [row["vector"] for row in vectors.orderBy(mark, "vector").limit(k).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid moved to the mean of the vectors nearest to it; those without any stay."""
    k, dimensions, planes = len(centroids), len(centroids[0]), Bisectors.between(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((k, dimensions), object), np.zeros(k, np.int64)
        for batch in batches:
            x = _matrix(batch, dimensions)
            best, _ = planes.nearest(x)
            small = np.abs(x).max(initial=0) < 1 << 31
            for c in np.unique(best):
                total[c] += x[best == c].sum(axis=0) if small else x[best == c].astype(object).sum(axis=0)
            members += np.bincount(best, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k)), pa.array(members), pa.array([[Decimal(int(v)) for v in row] for row in total], pa.list_(pa.decimal128(38, 0)))],
            names=["cluster", "members", "total"],
        )

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, members long, total array<decimal(38,0)>")
    added = [F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(dimensions)]
    new = [list(c) for c in centroids]
    for row in parts.where("members > 0").groupBy("cluster").agg(F.sum("members").alias("n"), *added).collect():  # one row per cluster
        new[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(dimensions)]
    return new


def clustered(vectors: DataFrame, dimensions: int = 64, k: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """Assigns vectors to ``k`` clusters. ``vectors`` has vec_id and embedding.

    Returns one row per usable vector (vec_id, cluster, distance: squared, in units of 1/1024, at most
    the largest long) and the final centroids. Fewer usable vectors than ``k`` give as many clusters.
    Repeated rows count repeatedly. Of equally near centroids the smaller number wins.
    """
    whole = stored(integer_vectors(vectors, dimensions), "cluster-vectors")
    centroids = first_centroids(whole, k)
    if not centroids:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        new = moved_centroids(whole, centroids)
        if new == centroids:  # further rounds would change nothing
            break
        centroids = new
    planes = Bisectors.between(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = planes.nearest(_matrix(batch, dimensions))
            exact = distance.astype(np.int64) if distance.dtype != object else np.array([min(int(d), LONGEST) for d in distance], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(exact)], names=["vec_id", "cluster", "distance"])

    return whole.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of ``embeddings``, with the total squared distance per cluster and overall."""
    assigned, centroids = clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    assigned = stored(assigned, "cluster-members")
    within = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()  # one row per cluster
    inertia = {row["cluster"]: int(row["inertia"]) for row in within}
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(c, min(inertia.get(c, 0), LONGEST), min(sum(inertia.values()), LONGEST), mark) for c, mark in enumerate(marks)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
