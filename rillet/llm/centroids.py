"""Centroid clustering in whole numbers, with n-simplex bounds that spare most distances.

A vector's distances to several pivots place it as the apex of a simplex over them. The
apexes of two vectors bound their distance from both sides: from below by their own distance,
from above by that to the apex mirrored in the simplex. So the cached apexes rule out most
centroids, and only the rest are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text import read_table

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 8, 10, 64, 1024, 3

#: Vectors that serve as pivots: the first in the order of the starting ones. One more than there
#: are dimensions makes the bounds meet. Far fewer tell centroids apart only in data with marked
#: clusters: of eight centroids, 40 pivots left 7.7 to compare in vectors that are mostly noise.
PIVOTS = DIMENSIONS + 1

#: Share of the largest squared length by which rounding may change a squared bound.
SLACK = 1e-6


class Simplex:
    """The simplex over some pivots, and the apexes of vectors over it."""

    def __init__(self, pivots: np.ndarray):
        """Pivots that lie within the simplex of earlier ones add nothing and are left out."""
        kept, self.base = [pivots[0]], np.zeros((0, 0))
        for pivot in pivots[1:]:
            self.pivots = np.array(kept)
            apex = self.apexes(pivot[None])[0]
            if apex[-1] ** 2 > SLACK * max(1.0, float((apex ** 2).sum())):
                size = len(self.base)
                self.base = np.block([[self.base, np.zeros((size, 1))], [apex[None, :]]])
                kept.append(pivot)
        self.pivots = np.array(kept)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates from the distances to the pivots; the last one is the height."""
        squares = squared_distances(vectors, self.pivots).astype(float)
        flat = np.zeros((len(vectors), len(self.base)))
        for i, corner in enumerate(self.base):
            known = squares[:, 0] + (corner ** 2).sum() - squares[:, i + 1]
            flat[:, i] = (known / 2 - flat[:, :i] @ corner[:i]) / corner[i]
        height = np.sqrt(np.maximum(0, squares[:, 0] - (flat ** 2).sum(axis=1)))
        return np.column_stack([flat, height])


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to a few others."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in others], axis=1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smallest of equals), and how many
    centroids the bounds left to compare. ``tops`` are the centroids' apexes."""
    flat = ((apexes[:, :-1] ** 2).sum(axis=1)[:, None] + (tops[:, :-1] ** 2).sum(axis=1)
            - 2 * apexes[:, :-1] @ tops[:, :-1].T)
    below = flat + (apexes[:, None, -1] - tops[None, :, -1]) ** 2
    above = flat + (apexes[:, None, -1] + tops[None, :, -1]) ** 2
    room = SLACK * (1 + (apexes ** 2).sum(axis=1) + (tops ** 2).sum(axis=1).max())
    possible = below <= (above.min(axis=1) + room)[:, None]
    best, chosen = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, number])
        distance = ((vectors[at] - centroid) ** 2).sum(axis=1)
        closer = distance < best[at]
        best[at[closer]], chosen[at[closer]] = distance[closer], number
    return chosen, possible.sum(axis=1)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(scale * x) of each component of the complete vectors.

    Components so large that squared distances may not fit a long fail the job.
    """
    limit = math.isqrt((1 << 62) // dimensions) // 2
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where((F.size(vector_col) == dimensions) & finite).select(F.col(id_col).alias("id"), whole.alias("vector"))
    fits = F.forall("vector", lambda x: F.abs(x) <= limit)
    checked = F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit("a component is too large")))
    return rows.select("id", checked.alias("vector"))


def _assigned(clustered: DataFrame, dimensions: int, simplex: Simplex, centroids: np.ndarray,
              result: Callable, schema: str) -> DataFrame:
    """``result(ids, vectors, clusters)`` of every batch of vectors."""
    tops = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"], dimensions)
                apexes = _matrix(batch["apex"], tops.shape[1])
                yield result(batch["id"], vectors, nearest(vectors, apexes, centroids, tops)[0])
    return clustered.mapInArrow(assign, schema)


def _sums(ids: pa.Array, vectors: np.ndarray, clusters: np.ndarray) -> pa.RecordBatch:
    found = np.unique(clusters)
    totals = np.stack([vectors[clusters == c].sum(axis=0) for c in found])
    return pa.RecordBatch.from_pydict({
        "cluster": pa.array(found, pa.int32()), "n": pa.array(np.bincount(clusters)[found], pa.int64()),
        "total": _lists(totals)})


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED
                    ) -> DataFrame:
    """One row per complete vector: id, ``cluster``, squared ``distance``, and the centroid.

    Vectors that are null, of another length, or hold a null, NaN or infinity are left out.
    Components count as floor(scale * x). The starting centroids are the vectors whose
    ``seed:id`` has the smallest SHA-256; a null id comes last. Equally near centroids: the
    smaller number. Repeated rows count as often as they occur. With fewer vectors than
    clusters, each vector starts one; an empty table has no rows. Other columns are ignored.

    Each round sums up the clusters where the vectors lie, so it moves one row per cluster and
    task. Vectors and apexes are checkpointed once and not shuffled.
    """
    whole = whole_vectors(vectors, id_col, vector_col, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r.vector for r in whole.orderBy(order.asc_nulls_last(), "vector").limit(max(clusters, PIVOTS)).collect()]
    result = f"id {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", id_col)
    simplex, centroids = Simplex(np.array(first[:PIVOTS], np.int64)), np.array(first[:clusters], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch["vector"], dimensions)) if batch.num_rows else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], _lists(apexes)],
                                             ["id", "vector", "apex"])

    placed = whole.mapInArrow(place, f"id {vectors.schema[id_col].dataType.simpleString()}, vector array<long>, "
                                     "apex array<double>").checkpoint()
    for _ in range(rounds):
        sums = (_assigned(placed, dimensions, simplex, centroids, _sums, "cluster int, n long, total array<long>")
                .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(dimensions)])
                                        .alias("total")).collect())
        centroids = centroids.copy()
        for row in sums:
            centroids[row.cluster] = [t // row.n for t in row.total]

    def last(ids: pa.Array, found: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "id": ids, "cluster": pa.array(chosen, pa.int32()),
            "distance": pa.array(((found - centroids[chosen]) ** 2).sum(axis=1), pa.int64()),
            "centroid": _lists(centroids[chosen])})
    return _assigned(placed, dimensions, simplex, centroids, last, result).withColumnRenamed("id", id_col)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    totals = found.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(r.cluster_inertia for r in totals)
    centres = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, inertia, hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest())
         for r in totals], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.drop("centroid").join(F.broadcast(centres), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
