"""Hard negatives: rows of another label that score nearly as high against an anchor as its positives do.

Rows are dealt out to cells and stay there; anchors visit every cell.  In a cell
the components are taken in slabs, those with the largest values first.  A row is
left out of the index from the slab on where the norms of what remains of it and
of any anchor can't reach the lowest score that matters.  Partial products plus
the remaining norms bound each score from above.  Rows are verified by falling
bound, in whole numbers, until no unseen one can enter a window any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.texts import read_table
from lakecurate.llm.vectors import finite, matrix, whole_numbers
from lakecurate.session import stored

#: Rows that a cell aims at, components in a slab, and products that a step holds at once.
CELL_ROWS, SLAB, PRODUCTS = 1 << 18, 16, 1 << 24
#: What single-precision sums of products may be off, as a share of the norms' product.
ROUNDING = 1e-5
#: Every score is above this.
LOWEST = -(2**62)

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class Cell:
    """The rows of a cell (by rising id, each id once), indexed by slabs of components."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")
        self.slabs = [order[i : i + SLAB] for i in range(0, len(order), SLAB)]
        self.parts = [vectors[:, slab].astype(np.float32) for slab in self.slabs]
        self.rest = self.remaining(vectors)

    def remaining(self, vectors: np.ndarray) -> np.ndarray:
        """The norm of each vector's components from each slab on, and zero after the last."""
        squares = [(vectors[:, slab].astype(float) ** 2).sum(axis=1) for slab in self.slabs]
        return np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares[::-1]], axis=0)[::-1])

    def bounds(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """For each query and row a score that the true one doesn't exceed; minus infinity where it misses the query's floor."""
        norms = self.remaining(queries)
        slack = ROUNDING * norms[0][:, None]
        found = np.full((len(queries), len(self.ids)), -np.inf, np.float32)
        on, sums = np.arange(len(self.ids)), np.zeros((len(queries), len(self.ids)), np.float32)
        for n in range(len(self.slabs) + 1):
            # the rest of these rows can't lift a score to any floor, so their later slabs aren't indexed
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.where(floors > 0, floors / norms[n], 0).min()
            ends = (self.rest[n][on] < needed) if n < len(self.slabs) else np.ones(len(on), bool)
            if ends.any():
                rows = on[ends]
                upper = sums[:, ends] + np.outer(norms[n], self.rest[n][rows]) + slack * self.rest[0][rows]
                found[:, rows] = np.where(upper >= floors[:, None], upper, -np.inf)
                on, sums = on[~ends], sums[:, ~ends]
            if not len(on):
                break
            sums += queries[:, self.slabs[n]].astype(np.float32) @ self.parts[n][on].T
        return found

    def floor(self, query: np.ndarray, others: np.ndarray, most: int) -> int:
        """A score that at least ``most`` of the rows ``others`` reach, from a look at a few of them."""
        some = others[:: max(1, len(others) // 256)]
        return int(np.partition(self.vectors[some] @ query, -most)[-most]) if len(some) >= most else LOWEST


def best_in_windows(bounds: np.ndarray, rows: np.ndarray, score: Callable[[np.ndarray], np.ndarray], windows: list[tuple[int, int]],
                    most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (low, high) the first ``most`` of ``rows`` whose score lies in it, and their scores.

    Rows with the highest bounds are scored first; the threshold falls until every window is full or out of reach.
    """
    order = rows[np.argsort(-bounds[rows], kind="stable")]
    scores, done, step = np.zeros(0, np.int64), 0, 64
    while done < len(order):
        scores = np.concatenate([scores, score(order[done : done + step])])
        done, step = min(len(order), done + step), 2 * step
        threshold = bounds[order[done]] if done < len(order) else -np.inf
        if all(threshold < low or np.count_nonzero((scores <= high) & (scores >= low) & (scores > threshold)) >= most for low, high in windows):
            break
    seen, best = order[:done], []
    for low, high in windows:
        at = np.flatnonzero((scores >= low) & (scores <= high))
        at = at[np.lexsort((seen[at], -scores[at]))][:most]
        best.append((seen[at], scores[at]))
    return best


def _visiting(most: int, low: int, high: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work: index the rows of a cell as they come in, then answer the anchors that follow them."""

    def answers(cell: Cell, batch: pa.RecordBatch) -> Iterator[dict]:
        queries, asked = matrix(batch["vector"]), batch["positives"].to_pylist()
        label, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("label", "vec_id"))
        # without positives, these are what is looked for: any score of the same label
        windows = [[(-(-p["score"] * low // 100), p["score"] * high // 100) for p in ps] if ps else [(LOWEST, -LOWEST)] for ps in asked]
        own = [np.flatnonzero((cell.labels == own_label) & (cell.ids != i)) if ps is None else None for own_label, i, ps in zip(label, ids, asked)]
        floors = np.array([min(w[0] for w in ws) if same is None else cell.floor(q, same, most)
                           for q, ws, same in zip(queries, windows, own)], float)
        for bounds, query, i, own_label, ps, ws, same in zip(cell.bounds(queries, floors), queries, ids, label, asked, windows, own):
            rows = np.flatnonzero((bounds > -np.inf) & (cell.labels != own_label)) if same is None else same[bounds[same] > -np.inf]
            best = best_in_windows(bounds, rows, lambda at, query=query: cell.vectors[at] @ query, ws, most)
            for positive, (at, scores) in zip(ps or [{"id": None, "score": None}], best):
                for row, s in zip(cell.ids[at].tolist(), scores.tolist()):
                    yield {"anchor_id": i, "positive_id": positive["id"], "positive_score": positive["score"], "vec_id": row, "score": s}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, cell = [], None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(asks)) + 1).tolist(), len(asks)]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                if not part["asks"][0].as_py():
                    rows, cell = ([part], None) if cell else ([*rows, part], None)
                    continue
                if cell is None and rows:
                    ids = np.concatenate([r["vec_id"].to_numpy(zero_copy_only=False) for r in rows])
                    once = np.append(True, ids[1:] != ids[:-1])
                    cell = Cell(ids[once], np.concatenate([r["label"].to_numpy(zero_copy_only=False) for r in rows])[once],
                                np.concatenate([matrix(r["vector"]) for r in rows])[once])
                step = max(1, PRODUCTS // len(cell.ids)) if cell else part.num_rows
                for at in range(0, part.num_rows, step):
                    found = list(answers(cell, part.slice(at, step))) if cell else []
                    yield pa.RecordBatch.from_pylist(found, pa.schema([(field.split()[0], pa.int64()) for field in FOUND.split(", ")]))

    return work


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """The best-scoring rows of another label for each anchor and positive: anchor_id, positive_id, rank, negative_id, both scores.

    ``rows`` has vec_id, embedding and an integer label.  The score is the inner
    product of the vectors as whole numbers; ties go to the smaller id.  The
    positives are the ``positives`` best other rows of the anchor's label; a
    negative scores from ``low`` to ``high`` per cent of the positive.  Rows without
    id or label, or with a null vector or component or one that is not finite, take
    no part.  Shorter vectors go on with zeros.  Of rows that share an id, the one
    with the smallest label and vector counts.  An anchor without positives, or a
    positive without negatives, gives no rows.
    """
    spark = rows.sparkSession
    given = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole_numbers("embedding").alias("vector"),
        is_anchor.alias("asks"))
    count, longest = given.agg(F.count("*"), F.max(F.size("vector"))).first()
    cells = max(1, -(-count // CELL_ROWS), min(spark.sparkContext.defaultParallelism, count // 1024))
    zeros = F.array_repeat(F.lit(0), F.lit(longest or 0) - F.size("vector"))
    given = given.withColumn("vector", F.when(F.size("vector") == (longest or 0), F.col("vector")).otherwise(F.concat("vector", zeros)))
    cell = F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("cell")
    kept = given.select("vec_id", "label", "vector", F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives"), F.lit(False).alias("asks"), cell)
    anchors = given.filter("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.label", "a.vector")

    def best(askers: DataFrame, most: int) -> DataFrame:
        """Let ``askers`` visit every cell, and keep the best that each found for each of its positives."""
        everywhere = askers.select("vec_id", "label", "vector", "positives", F.lit(True).alias("asks"),
                                   F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
        met = kept.unionByName(everywhere).repartitionById(cells, "cell").sortWithinPartitions("cell", "asks", "vec_id", "label", "vector")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        found = met.mapInArrow(_visiting(most, low, high), FOUND)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    own = best(anchors.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>")), positives)
    own = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    askers = stored(anchors.join(own, "vec_id"), "anchors")
    return best(askers, negatives).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                                          "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where every seventh one has the next label."""
    next_label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, root, "embeddings").withColumn("label", next_label), F.col("vec_id") % 100 == 0)
