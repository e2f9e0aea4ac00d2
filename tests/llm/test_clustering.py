"""Clusters against plain integer arithmetic over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from spendguard.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string"


def rows_of(vectors):
    return [(i, v, "x", "x") for i, v in enumerate(vectors)]


def plain_clusters(rows, k, rounds, dimensions):
    kept = {}
    for i, v, *_ in rows:
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = [math.floor(1024 * x) for x in v]
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (away(v, centroids[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[nearest(v)].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, members)]
    return {i: (nearest(v), away(v, centroids[nearest(v)])) for i, v in kept.items()}, centroids


@pytest.mark.parametrize("scale", [1.0, 1e6])  # the larger one leaves the range that doubles hold exactly
def test_clusters_match_comparing_every_centroid(spark, scale):
    chance = random.Random(1)
    vectors = [[scale * chance.choice((-1.5, -0.5, 0.25, 1.0, 2.0)) for _ in range(4)] for _ in range(300)]  # few values: many ties
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0], [float("nan")] * 4, [1.0, 1.0, 1.0, float("-inf")], [0.0] * 4, [0.0] * 4]
    rows = rows_of(vectors + odd)
    found, centroids = clustering.clustered(spark.createDataFrame(rows, SCHEMA).repartition(3), dimensions=4, k=8, rounds=4)
    expected, last = plain_clusters(rows, 8, 4, 4)
    assert centroids == last
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected


def test_registered_columns_and_few_vectors(spark, tmp_path):
    vectors = [[i / 7 + j / 64 for j in range(64)] for i in range(3)]
    spark.createDataFrame(rows_of(vectors), SCHEMA).write.parquet(f"{tmp_path}/few/embeddings.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    rows = clustering.vector_clusters(spark, f"{tmp_path}/few")
    assert rows.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    expected, centroids = plain_clusters(rows_of(vectors), 8, 10, 64)
    for r in rows.collect():
        assert (r["cluster"], r["distance"]) == expected[r["vec_id"]]
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
    assert clustering.vector_clusters(spark, f"{tmp_path}/none").count() == 0


def test_components_beyond_every_long_still_get_a_cluster(spark):
    rows = rows_of([[3e38, -3e38], [0.0, 0.0], [3e38, -3e38], [1.0, 0.0]])
    found, _ = clustering.clustered(spark.createDataFrame(rows, SCHEMA), dimensions=2, k=2, rounds=3)
    cluster = {r["vec_id"]: r["cluster"] for r in found.collect()}
    assert cluster[0] == cluster[2] != cluster[1] == cluster[3]
