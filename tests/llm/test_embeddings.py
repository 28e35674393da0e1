"""Clusters and hard negatives against plain versions that compare every pair."""

import hashlib
import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from lakecurate.llm import hard_negatives as negatives_module
from lakecurate.llm.centroids import cluster
from lakecurate.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, embedding array<double>, label int, cluster string"


def vectors(n, size, seed=5, kinds=6):
    """Made-up vectors around a few centres, with repeated ones, an outlier, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(kinds, size))
    rows = [(i, (centres[i % kinds] + rng.normal(size=size) / 3).tolist(), int(rng.integers(4)), "x") for i in range(n)]
    rows += [(n + i, rows[3][1], i % 3, None) for i in range(40)]  # a third of a small table is one vector
    rows += [(n + 40, [1e300] + [0.0] * (size - 1), 1, "x"), (n + 41, [0.0] * size, 2, "x")]
    return rows + [(n + 50, None, 1, "x"), (n + 51, [None] + [1.0] * (size - 1), 1, "x"), (n + 52, [math.nan] * size, 1, "x"),
                   (n + 53, [math.inf] * size, 1, "x")]


def whole(vector):
    return [max(-(2**27), min(2**27, math.floor(256 * x))) for x in vector]


def taking_part(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def plain_clusters(rows, clusters, rounds):
    kept = {r[0]: np.array(whole(r[1])) for r in taking_part(rows)}
    ids = sorted(kept)
    centroids = np.array([kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]])
    points = np.array([kept[i] for i in ids])
    for n in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for c in set(nearest.tolist()) if n < rounds else ():
            own = points[nearest == c]
            centroids[c] = own.sum(axis=0) // len(own)
    return {i: (int(c), int(d[c])) for i, c, d in zip(ids, nearest, distance)}


@pytest.mark.parametrize(("clusters", "rounds"), [(12, 5), (1, 2), (500, 3)])
def test_clusters_match_full_search(spark, clusters, rounds):
    rows = vectors(160, 8)
    found = cluster(spark.createDataFrame(rows, ROWS).repartition(3), size=8, clusters=clusters, rounds=rounds).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == plain_clusters(rows, clusters, rounds)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for c in {r.cluster for r in found}:
        own = [r for r in found if r.cluster == c]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}
        assert len({r.centroid_sha256 for r in own}) == 1


def test_clusters_of_odd_tables(spark):
    assert cluster(spark.createDataFrame([], ROWS)).collect() == []
    assert cluster(spark.createDataFrame([(1, None, 1, "x"), (2, [1.0], 1, "x")], ROWS), size=2).collect() == []
    twice = [(None, [1.0, 1.0], 1, "x"), (4, [0.0, 0.0], 1, "x"), (4, [0.0, 0.0], 1, "x")]
    found = cluster(spark.createDataFrame(twice, ROWS), size=2, clusters=9).collect()
    assert sorted((r.vec_id is None, r.cluster, r.distance) for r in found) == [(False, 1, 0), (False, 1, 0), (True, 0, 0)]


def plain_negatives(rows, anchors, positives=5, negatives=5):
    """All windows of all anchors, by scoring every row."""
    kept = sorted((r[0], r[2], whole(r[1])) for r in taking_part(rows) if r[2] is not None)
    found = set()
    for i, label, own in (r for r in kept if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(own, other)), j, other_label) for j, other_label, other in kept if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p]
            found |= {(i, j, rank, k, -p, -s) for rank, (s, k, _) in enumerate(near[:negatives], 1)}
    return found


@pytest.mark.parametrize(("size", "cell_rows"), [(40, 1 << 18), (3, 50)])
def test_negatives_match_full_search(spark, monkeypatch, size, cell_rows):
    monkeypatch.setattr(negatives_module, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(negatives_module, "PRODUCTS", 300)
    rows = [r if r[0] % 11 else (r[0], r[1], None, "x") for r in vectors(200, size, kinds=3)]
    anchors = {r[0] for r in rows if r[0] % 9 == 0}
    found = hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 9 == 0).collect()
    assert len(found) == len({tuple(r) for r in found}) > 50
    assert {tuple(r) for r in found} == plain_negatives(rows, anchors)


def test_negatives_of_odd_tables(spark):
    anchor = F.col("vec_id") == 1
    assert hard_negatives(spark.createDataFrame([], ROWS), anchor).collect() == []
    rows = [(1, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [1.0], 1, "x"), (3, [0.9, 5.0], 2, None), (3, [0.9, 5.0], 2, None), (None, [1.0, 0.0], 2, "x")]
    found = hard_negatives(spark.createDataFrame(rows, ROWS), anchor).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 256 * 256, 256 * 230)]
    assert hard_negatives(spark.createDataFrame(rows[:3], ROWS), anchor).collect() == []
