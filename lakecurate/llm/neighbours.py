"""Nearest neighbours by largest inner product, through stable projections in a kd-tree.

Vectors get one more coordinate so that the largest inner product is the
smallest distance, and are projected to a few Gaussian coordinates.  A kd-tree
over these deals the rows out to leaves.  The ratio of projected to true squared
distance is chi-square distributed, so a query first searches its own leaf, and
then only leaves that are close enough in projection to hold, by a chi-square
test, something nearer than its worst neighbour so far.  All rows of a visited
leaf are verified on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.texts import read_table
from lakecurate.session import work_folder

PROJECTED = 8
#: Rows per leaf that the tree aims at; leaves that hold more than twice as many are searched in blocks.
LEAF_ROWS = 4_096
#: Vectors whose projections fit the tree, at most, and its largest depth.
SAMPLE_ROWS, MAX_DEPTH = 50_000, 12
QUERY_BLOCK = 20_000
#: The chance that a neighbour stays within the projected radius that is searched.
CONFIDENCE = 0.95


def chi_square_quantile(chance: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with ``chance``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < chance else (low, x)
    return low


@dataclass(frozen=True)
class Projection:
    """Maps vectors to Gaussian coordinates of their distance form; queries are scaled to the largest norm.

    The last row of the matrix is for the added coordinate; shorter vectors use fewer of the others.
    """

    matrix: np.ndarray
    largest: float

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.largest**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.matrix[: vectors.shape[1]] + np.outer(rest, self.matrix[-1])

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors * (self.largest / np.sqrt((vectors**2).sum(axis=1)))[:, None]
        return scaled @ self.matrix[: vectors.shape[1]]


@dataclass(frozen=True)
class KdTree:
    """A full binary tree: node i has children 2i+1 and 2i+2; leaves are numbered from the left."""

    axis: np.ndarray
    cut: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        axis, cut, parts = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1), [points]
        for node in range(2**depth - 1):
            own = parts[node]
            if len(own):
                axis[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
                cut[node] = np.median(own[:, axis[node]])
            right = own[:, axis[node]] > cut[node]
            parts += [own[~right], own[right]]
            parts[node] = own[:0]
        return cls(axis, cut, depth)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - (2**self.depth - 1)


def usable(vector: Column | str) -> Column:
    """True for vectors without null, infinite or undefined components that are not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()).astype(float)


def _by_length(column: pa.Array, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``work`` makes of each vector, given those of one length at a time."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
    done = np.concatenate([work(_matrix(column.take(pa.array(at)))) for at in parts])
    return done[np.argsort(order)]


def _nearest(k: int):
    """A task's work: verify every row of a block for the queries that came to it."""
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            vectors, ids = _matrix(rows.vector), rows.vec_id.to_numpy()
            copies = int(rows.vec_id.value_counts().iloc[0])
            most = k * copies  # so many rows hold k different ids
            for first in range(0, len(queries), 256):
                part = queries.iloc[first : first + 256]
                asked = _matrix(part.vector)
                products = asked @ vectors.T
                for q, query, floor, near in zip(part.query_id, asked, part.floor, products, strict=True):
                    near[ids == q] = -np.inf
                    least = np.partition(near, -most)[-most] if len(near) > most else -np.inf
                    slack = 1e-9 * (1 + abs(floor) if np.isfinite(floor) else 1)
                    at = np.flatnonzero((near >= max(least, floor) - slack) & (near > -np.inf))
                    scores = (vectors[at] * query).sum(axis=1)  # the same order of summing for every row
                    best = np.lexsort((ids[at], -scores))
                    if copies > 1:
                        best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])]
                    best = best[:k]
                    found.append(pd.DataFrame({"query_id": q, "vec_id": ids[at][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding.  Ties go to the smaller id; a query is
    no neighbour of itself.  Unusable vectors take no part, and a query is
    compared with the vectors of its own length only.  Rows that share an id are
    one neighbour, with its best score, and one query, with the smallest vector.
    """
    spark = vectors.sparkSession
    given = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows, asked, size, largest = given.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector")), F.max(norm)).first()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projection = Projection(np.random.default_rng(7).standard_normal((size + 1, PROJECTED)), largest)

    @F.arrow_udf("array<double>")
    def projected(column: pa.Array) -> pa.Array:
        return pa.array(list(_by_length(column, projection.rows)), pa.list_(pa.float64()))

    sample = given.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select(projected("vector").alias("p")).toPandas()
    tree = KdTree.fit(_matrix(sample.p), min(MAX_DEPTH, max(0, math.ceil(math.log2(rows / LEAF_ROWS)))))

    @F.arrow_udf("int")
    def leaf_of(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaf(_matrix(column)), pa.int32())

    folder = work_folder(spark, "neighbours")
    given.withColumn("p", projected("vector")).withColumn("leaf", leaf_of("p")).write.parquet(f"{folder}/rows")
    placed = spark.read.parquet(f"{folder}/rows")
    sides = [f(F.col("p")[i]).alias(f"{n}{i}") for i in range(PROJECTED) for n, f in (("low", F.min), ("high", F.max))]
    leaves = placed.groupBy("leaf").agg(F.count("*").alias("n"), *sides).toPandas().sort_values("leaf")  # at most 2 ** MAX_DEPTH rows
    low, high = (leaves[[f"{n}{i}" for i in range(PROJECTED)]].to_numpy() for n in ("low", "high"))
    blocks = {int(leaf): max(1, -(-int(n) // (2 * LEAF_ROWS))) for leaf, n in zip(leaves.leaf, leaves.n, strict=True)}
    query_blocks = -(-asked // QUERY_BLOCK)
    radius = chi_square_quantile(CONFIDENCE, PROJECTED)

    # a query's places to search: (leaf, block) pairs, nearest leaf first, or all others that pass the test
    @F.arrow_udf("array<struct<leaf: int, block: int>>")
    def places(column: pa.Array, worst: pa.Array) -> pa.Array:
        points, found = _by_length(column, projection.queries), []
        norms = _by_length(column, lambda vectors: np.sqrt((vectors**2).sum(axis=1)))
        for point, norm, product in zip(points, norms, worst.to_pylist(), strict=True):
            away = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)
            home = int(np.argmin(away))
            if product is None:
                chosen = [home]
            else:
                distance = 2 * largest**2 - 2 * product * largest / norm
                chosen = [i for i in np.flatnonzero(away <= radius * max(distance, 0)) if i != home]
            found.append([{"leaf": int(leaves.leaf.iloc[i]), "block": b} for i in chosen for b in range(blocks[int(leaves.leaf.iloc[i])])])
        return pa.array(found, pa.list_(pa.struct([("leaf", pa.int32()), ("block", pa.int32())])))

    salt = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("leaf")] if max(blocks.values()) > 1 else F.lit(1)
    dealt = placed.select("vec_id", "vector", "leaf", F.pmod(F.xxhash64("vec_id"), salt).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))
    queries = spark.read.parquet(f"{folder}/rows").filter("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")).withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))

    def searched(askers: DataFrame) -> DataFrame:
        """Search the places of each query for rows no worse than its ``floor``."""
        sent = askers.withColumn("at", F.explode(places("vector", "worst"))).select(
            "query_id", "vector", F.coalesce("worst", F.lit(float("-inf"))).alias("floor"), "part", "at.leaf", "at.block")
        key = ["leaf", "block", "part", F.size("vector")]
        return dealt.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(_nearest(k), "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        """The ``k`` best ids of each query."""
        once = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return once.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    searched(queries.withColumn("worst", F.lit(None).cast("double"))).write.parquet(f"{folder}/home")
    home = spark.read.parquet(f"{folder}/home")
    # a query with fewer than k neighbours so far searches everything
    worst = ranked(home).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(-largest * 1e6).alias("worst"))
    rest = searched(queries.join(worst, "query_id", "left").withColumn("worst", F.coalesce("worst", F.lit(-largest * 1e6))))
    return ranked(home.unionByName(rest)).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one by largest inner product."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
