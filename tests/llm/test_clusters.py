"""Clusters against plain loops over exact integers."""

import hashlib
import math
import random

import numpy as np

from seasonvault.llm.clusters import clustered, embedding_clusters, nearest


def plain(rows, clusters, rounds, dimensions, seed=3):
    """(id, cluster, distance) of each whole vector, and the centroids."""
    whole = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in whole]
    first = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = [assign(v)[1] for _, v in whole]
        for n in range(len(centroids)):
            own = [v for (_, v), f in zip(whole, found) if f == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, *assign(v)[::-1]) for i, v in whole], centroids


def compare(spark, rows, clusters, rounds, dimensions):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS cluster", "'x' AS id")
    found, centroids = clustered(vectors, clusters, rounds, dimensions)
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    want, kept = plain(rows, clusters, rounds, dimensions)
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(want, key=order)
    assert centroids.tolist() == kept


def test_search_finds_the_nearest_and_of_equals_the_first():
    draw = np.random.default_rng(1)
    for clusters in (1, 2, 9, 60):
        centroids = draw.integers(-3, 4, (clusters, 3))
        vectors = draw.integers(-4, 5, (500, 3))
        every = ((vectors[:, None] - centroids) ** 2).sum(2)
        found, distance = nearest(vectors, centroids)
        assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_same_clusters_as_plain_loops(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(i % 3, 0.4) for _ in range(5)]) for i in range(120)]
    rows += [(None, rows[0][1]), (3, rows[3][1]), (3, rows[3][1]), (200, None), (201, []), (202, [1.0] * 4), (203, [None] * 5)]
    rows += [(204, [float("nan")] * 5), (205, [1.0, 1.0, 1.0, 1.0, float("inf")])]
    compare(spark, rows, 4, 6, 5)


def test_fewer_vectors_than_clusters_equal_vectors_and_none(spark):
    compare(spark, [(1, [0.5, -0.5]), (2, [0.5, 0.25])], 8, 3, 2)
    compare(spark, [(i, [0.1, -0.7]) for i in range(30)], 4, 3, 2)
    found, centroids = clustered(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and len(centroids) == 0


def test_embeddings_of_a_corpus_folder(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, centroids = plain(rows, 8, 10, 64)
    inertia = [sum(d for _, c, d in want if c == n) for n in range(8)]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, c, d, inertia[c], sum(inertia), hashes[c]) for i, c, d in want]
    assert sorted(map(tuple, embedding_clusters(spark, folder).collect())) == sorted(want)
