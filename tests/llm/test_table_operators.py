"""Archives, neighbours and mixing against brute force, on small rows made up here."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from lakecurate.llm import mixing, neighbours, warc
from lakecurate.session import work_folder


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://a.test/", "<p>é"), (2, None, "<p>é"), (3, "http://a.test/\r\nx", None), (4, "u", ""), (5, "u", "a\r\n\r\nb" * 50_000), (5, "u", "other")]
    folder = work_folder(spark, "archives")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = warc.read_records(index, folder).collect()
    assert len(found) == len(pages)
    types = {(r.page_id, r.record_type, r.refers_to) for r in found}
    assert types == {(1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None)}
    payloads = {(i, (h or "").encode()) for i, _, h in pages}
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in found} == {
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for i, p in payloads}
    assert {bytes(r.payload) for r in found if r.payload is not None} == {p for _, p in payloads}
    one = warc.read_records(index.filter("page_id = 2"), folder).collect()
    assert [r.page_id for r in one] == [2]
    empty = work_folder(spark, "archives")
    assert warc.read_records(warc.write_archives(pages_frame(spark), empty), empty).count() == 0


def test_reading_tasks_grow_with_the_archives(spark, monkeypatch):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 256), 20) AS html")
    folder = work_folder(spark, "archives")
    index = warc.write_archives(pages, folder)
    size = index.agg(F.sum("length")).first()[0]
    for tasks in (1, 7):
        monkeypatch.setattr(warc, "TASK_BYTES", -(-size // tasks))
        records = warc.read_records(index, folder)
        assert records.rdd.getNumPartitions() == tasks and records.count() == 400


def pages_frame(spark):
    return spark.createDataFrame([], "page_id long, url string, html string")


def test_close_records_are_read_at_once():
    rows = [{"file": f, "offset": o, "length": 10} for f, o in (("a", 0), ("a", 10), ("a", 10 + warc.MAX_GAP + 11), ("b", 0))]
    assert [len(x) for x in warc._coalesced(rows)] == [2, 1, 1]


def test_neighbours_reach_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[300:700] = vectors[300]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0, None] * 8), (1080, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).collect()
    assert {r.query_id for r in found} == set(range(0, 900, 20)) and len(found) == 450
    hits = 0
    for q in range(0, 900, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:10].tolist()
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        hits += len(set(best) & set(own))
    assert hits >= 0.9 * 450
    assert neighbours.nearest_neighbours(df.filter("false"), F.lit(True)).count() == 0


def test_neighbours_are_found_among_vectors_of_the_same_length(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(4 if i % 3 else 6).tolist()) for i in range(60)] + [(60, [1.0] * 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=5).collect()
    for q in (0, 20, 40):
        scores = {i: float(np.dot(v, rows[q][1])) for i, v in rows if len(v) == len(rows[q][1]) and i != q}
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == sorted(scores, key=scores.get, reverse=True)[:5]
    assert len(found) == 15


def test_repeated_rows_are_one_query_and_one_neighbour(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.standard_normal(4).tolist()) for i in range(50)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    is_query = F.col("vec_id") % 20 == 0
    once = neighbours.nearest_neighbours(df, is_query, k=10).collect()
    assert len(once) == 30
    assert sorted(neighbours.nearest_neighbours(df.union(df).union(df.filter("vec_id < 9")), is_query, k=10).collect()) == sorted(once)
    # an id with two vectors counts with the better one
    other = spark.createDataFrame([(7, [100 * x for x in rows[20][1]])], df.schema)
    found = [r for r in neighbours.nearest_neighbours(df.union(other), is_query, k=10).collect() if r.query_id == 20]
    assert len({r.vec_id for r in found}) == 10 and [r.vec_id for r in found if r.rank == 1] == [7]


def test_one_long_document_does_not_upset_its_source(spark):
    rng = np.random.default_rng(9)
    for share in (0.2, 0.45, 0.9):  # of the source's words in one document
        sizes = rng.integers(1, 300, 200).tolist()
        rows = [(i, "a", n) for i, n in enumerate([*sizes, int(sum(sizes) * share / (1 - share))])] + [(1000 + i, "b", 150) for i in range(150)]
        mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
        assert len(mixed) == len(rows) and {r.copies for r in mixed} <= {0, 1, 2, 3}
        if share < 0.5:  # beyond, either choice is far off
            for source in "ab":
                taken, target = (sum(r.size * r.copies for r in mixed if r.source == source), next(r.target for r in mixed if r.source == source))
                assert abs(taken - target) <= 0.005 * target + 150


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 300)
    rng = np.random.default_rng(4)
    source = rng.choice(["a", "b", "c", None], 3000, p=[0.6, 0.3, 0.02, 0.08])
    rows = [(i, s, int(n)) for i, (s, n) in enumerate(zip(source.tolist(), rng.integers(0, 500, 3000), strict=True))]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(df).collect()
    assert sorted(mixed) == sorted(mixing.mix(df.repartition(5)).collect())
    assert len(mixed) == 3000 and {r.copies for r in mixed} <= {0, 1, 2, 3}
    total = {s: sum(n for _, t, n in rows if t == s) for s in ("a", "b", "c", None)}
    # weights 1, 2, 3, 1; c is capped at three times its size, and so is the null source
    capped = 3 * total["c"] + min(3 * total[None], (sum(total.values()) - 3 * total["c"]) / 4)
    share = (sum(total.values()) - capped) / 3
    targets = {r.source: r.target for r in mixed}
    assert abs(targets["c"] - 3 * total["c"]) < 1e-6 and abs(targets["a"] - share) < 1e-6 and abs(targets["b"] - 2 * share) < 1e-6
    for s in total:
        taken = sum(r.size * r.copies for r in mixed if r.source == s)
        assert abs(taken - targets[s]) <= 0.02 * targets[s] + 5
    assert mixing.mix(df.filter("false")).count() == 0
