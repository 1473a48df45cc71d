"""Clusters of vectors around centroids, with nearest centroids found by Orchard's search.

Every centroid keeps the others in a list by distance. A vector walks the list of the nearest centroid it knows and
jumps to the list of a nearer one as soon as it meets it. The search ends at the first entry that lies strictly beyond
twice the vector's own distance, since no centroid from there on can be as near, not even equally near.

Components are integers, so distances, sums and centroids are exact and do not depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.tables import corpus_table, settled

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Steps between two neighbouring values of a component; the components are floors of so many times the input.
STEPS = 1024
# Integer components stay below this, so that squared distances of up to 2,000 components fit into 64 bits.
MOST = 1 << 25


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector, the smaller one of equals, and its squared distance."""

    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a - b, a - b)

    between = np.array([apart(centroids, c) for c in centroids])
    lists = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = apart(vectors, centroids[:1])
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        met = lists[best[walking], place[walking]]
        # Twice the distance is four times its square.
        within = between[best[walking], met] <= 4 * distance[walking]
        walking, met = walking[within], met[within]
        place[walking] += 1
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        to = apart(vectors[rows], centroids[met])
        nearer = (to < distance[rows]) | ((to == distance[rows]) & (met < best[rows]))
        rows, met = rows[nearer], met[nearer]
        best[rows], distance[rows], place[rows] = met, to[nearer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def components(batch: pa.RecordBatch) -> np.ndarray:
    """The integer components in the last column, a row per vector."""
    values = batch.column(batch.num_columns - 1)
    return values.flatten().to_numpy().reshape(batch.num_rows, -1)


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int) -> DataFrame:
    """id and integer components of the vectors that are whole."""
    values = F.col(vector_column).cast("array<double>")
    scaled = F.transform(values, lambda x: F.floor(x * STEPS))
    whole = (F.size(values) == dimensions) & F.forall(values, lambda x: F.coalesce(F.abs(x) < MOST / STEPS, F.lit(False)))
    return vectors.select(F.col(id_column).alias("id"), F.when(whole, scaled).alias("vector")).where("vector IS NOT NULL")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = components(batch)
                cluster, _ = nearest(rows, centroids)
                order = np.argsort(cluster, kind="stable")
                first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                sums[cluster[order[first]]] += np.add.reduceat(rows[order], first)
                counts += np.bincount(cluster, minlength=len(centroids))
        filled = np.flatnonzero(counts)
        texts = [[str(x) for x in sums[c]] for c in filled]
        sums = pa.array(texts, pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled]), sums], ["cluster", "count", "sums"])

    parts = vectors.select("vector").mapInArrow(add, "cluster long, count long, sums array<string>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    totals = parts.groupBy("cluster").agg(F.sum("count").alias("count"), F.array(*totals).alias("sums"))
    centroids = centroids.copy()
    for row in totals.collect():  # one row per centroid
        centroids[row["cluster"]] = [int(s) // row["count"] for s in row["sums"]]
    return centroids


def clustered(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of each vector, and the centroids.

    The first centroids are the vectors whose ids come first by a hash with ``seed``. In each of ``rounds`` rounds all
    vectors go to their nearest centroid, which then moves to their mean. Components are taken in steps of 1/1024.
    Left out are vectors that are null, of another length than ``dimensions``, or with a component that is null, not
    finite, or beyond 32,768, too far for exact distances. With fewer vectors than ``clusters`` each is a centroid;
    without any, the result is empty. Repeated rows count as often as they occur; other columns are ignored. The
    neighbour lists take memory with the square of ``clusters``.
    """
    rows = settled(integer_vectors(vectors, id_column, vector_column, dimensions), "vectors")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(first, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    kind = rows.schema["id"].dataType.simpleString()
    if first:
        for _ in range(rounds):
            centroids = moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [pa.array(c) for c in nearest(components(batch), centroids)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["id", "cluster", "distance"])

    found = rows.mapInArrow(assign, f"id {kind}, cluster long, distance long")
    return found.withColumnRenamed("id", id_column), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of a corpus folder's embeddings, with their inertia and a hash of each final centroid."""
    found, centroids = clustered(corpus_table(spark, folder, "embeddings"))
    found = settled(found, "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()  # one row per centroid
    total = sum(r["inertia"] for r in sums)
    about = [(r["cluster"], r["inertia"], total, ",".join(map(str, centroids[r["cluster"]].tolist()))) for r in sums]
    about = spark.createDataFrame(about, "cluster long, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id",
        F.col("cluster").cast("int").alias("cluster"),
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2("components", 256).alias("centroid_sha256"),
    )
