"""Exact k-means over whole-number vectors, skipping most distances by Shallot's bounds.

Every vector remembers its centroid, the second-nearest one, an upper bound of
its distance to the first and a lower bound of its distance to all others.  While
the upper bound stays below the lower one, the vector keeps its centroid unseen.
Otherwise the scan starts from the closer of the two remembered centroids, whose
neighbours are sorted by distance: none outside the ball of its own and the
second-nearest distance can matter, and the ball shrinks as nearer ones turn up.
Distances that decide are compared as integers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.texts import read_table
from lakecurate.llm.vectors import finite, matrix, whole_numbers
from lakecurate.session import work_folder

#: Bounds must differ by this share before a vector is skipped, since they are kept in floating point.
SLACK = 1e-6

STATE = "vec_id long, vector array<int>, cluster int, second int, upper double, lower double, distance long"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors - centroids) ** 2).sum(axis=1)


def _before(distance: np.ndarray, number: np.ndarray, other: np.ndarray, other_number: np.ndarray) -> np.ndarray:
    """True where the first centroid is nearer, or as near with the smaller number."""
    return (distance < other) | ((distance == other) & (number < other_number))


def nearest_two(vectors: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray,
                near: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest and second-nearest centroid of each vector with squared distances, from two guesses.

    ``near`` lists the centroids around each one by distance, ``gaps`` those distances.
    """
    d1, d2 = _squared(vectors, centroids[first]), _squared(vectors, centroids[second])
    swap = _before(d2, second, d1, first)
    first, second = np.where(swap, second, first), np.where(swap, first, second)
    d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
    start, reach, guess = first.copy(), np.sqrt(d1), second.copy()
    at = np.arange(len(vectors))  # vectors whose ball still holds unseen centroids
    for rank in range(1, len(centroids)):
        at = at[gaps[start[at], rank] <= (reach[at] + np.sqrt(d2[at])) * (1 + SLACK)]
        if not len(at):
            break
        seen = near[start[at], rank]
        on, seen = at[seen != guess[at]], seen[seen != guess[at]]
        d = _squared(vectors[on], centroids[seen])
        best = _before(d, seen, d1[on], first[on])
        runner = ~best & _before(d, seen, d2[on], second[on])
        second[on[best]], d2[on[best]] = first[on[best]], d1[on[best]]
        first[on[best]], d1[on[best]] = seen[best], d[best]
        second[on[runner]], d2[on[runner]] = seen[runner], d[runner]
    return first, second, d1, d2


def _assigning(centroids: np.ndarray, moved: np.ndarray, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work: move each vector to its nearest centroid, after these moved by ``moved``."""
    between = np.sqrt(((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(between, -1)  # each centroid comes first in its own list, even before an equal one
    near = np.argsort(between, axis=1, kind="stable")
    gaps = np.take_along_axis(between, near, axis=1)
    # how far the others can have come nearer: the largest move of any centroid but the vector's own
    others = np.array([np.delete(moved, c).max(initial=0) for c in range(len(moved))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["vector"])
            first, second, upper, lower = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "second", "upper", "lower"))
            upper += moved[first]
            lower -= others[first]
            distance = np.zeros(len(vectors), np.int64)
            at = np.arange(len(vectors)) if last else np.flatnonzero(upper + SLACK * (1 + upper) >= lower)
            distance[at] = _squared(vectors[at], centroids[first[at]])
            upper[at] = np.sqrt(distance[at])
            at = at[upper[at] + SLACK * (1 + upper[at]) >= lower[at]]
            if len(at) and len(centroids) > 1:
                first[at], second[at], distance[at], runner = nearest_two(vectors[at], centroids, first[at], second[at], near, gaps)
                upper[at], lower[at] = np.sqrt(distance[at]), np.sqrt(runner)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(upper), pa.array(lower),
                 pa.array(distance)], ["vec_id", "vector", "cluster", "second", "upper", "lower", "distance"])

    return work


def cluster(vectors: DataFrame, size: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector (vec_id, embedding) to one of ``clusters`` centroids, after ``rounds`` updates of these.

    Gives vec_id, cluster, squared distance, its sum over the cluster and over
    all, and a digest of the centroid.  Vectors of another length than ``size``,
    null ones and those with null or non-finite components are left out.  The
    first centroids are the vectors whose seeded id hashes are smallest; with
    fewer vectors, each starts a cluster, and rows without an id start none.  Rows
    that share an id are separate vectors, so two may start a cluster.  Equal
    distances go to the smaller number; a cluster that loses all stays in place.
    """
    spark = vectors.sparkSession
    kept = vectors.filter((F.size("embedding") == size) & finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding").alias("vector"))
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.filter("vec_id IS NOT NULL").orderBy(named, "vector").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.vector for r in starts], np.int64)
    moved = np.zeros(len(centroids))
    folder = work_folder(spark, "centroids")
    # nothing is known yet: the scan starts from the first two centroids
    state = kept.select("*", F.lit(0).alias("cluster"), F.lit(min(1, len(starts) - 1)).alias("second"),
                        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    for n in range(rounds + 1):
        state.mapInArrow(_assigning(centroids, moved, last=n == rounds), STATE).write.parquet(f"{folder}/{n}")
        state = spark.read.parquet(f"{folder}/{n}")
        if n < rounds:
            sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("vector")[i]) for i in range(size)]).alias("sums"))
            before = centroids.copy()
            for row in sums.collect():  # one row per cluster
                centroids[row.cluster] = [total // row.n for total in row.sums]
            moved = np.sqrt(((centroids - before) ** 2).sum(axis=1))
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(about), "cluster").select(*[field.split()[0] for field in RESULT.split(", ")])


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return cluster(read_table(spark, root, "embeddings"))
