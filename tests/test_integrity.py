"""Manifests, digests, checksum lists and recompression, with injected faults."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakecurate.operators import integrity as ig
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS
from lakecurate.plans.convert import convert_table
from lakecurate.plans.tree_jobs import footer_check_of, manifest_of
from lakecurate.sources.curated_tree import file_digests, footer_scan, list_tree
from lakecurate.sources.curated_writer import Provenance
from lakecurate.sources.recompress import recompress_tree
from lakecurate.sources.scraped import read_table


@pytest.fixture()
def tree(spark, sf_small, tmp_path):
    g = Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))
    for t in ("aoc_tenders", "tender_details"):
        convert_table(read_table(spark, sf_small, t, with_position=True), SPECS[t], g, str(tmp_path),
                      provenance=Provenance(run_timestamp="2026-07-01T00:00:00Z"))
    return str(tmp_path)


def test_digests_match_hashlib_and_zero_length_files_are_listed(spark, tree, tmp_path):
    (tmp_path / "aoc_tenders" / "year=2099").mkdir()
    (tmp_path / "aoc_tenders" / "year=2099" / "empty.parquet").write_bytes(b"")
    (tmp_path / "aoc_tenders" / "_ignored.parquet").write_bytes(b"x")
    got = {r.path: (r.size_bytes, r.sha256) for r in file_digests(spark, tree).collect()}
    assert "aoc_tenders/_ignored.parquet" not in got
    for p, (size, sha) in got.items():
        data = (tmp_path / p).read_bytes()
        assert size == len(data) and sha == hashlib.sha256(data).hexdigest()
    assert got["aoc_tenders/year=2099/empty.parquet"] == (0, hashlib.sha256(b"").hexdigest())


def test_manifest_verification_flags_each_fault(spark, tree, tmp_path):
    manifest = manifest_of(spark, tree).select("path", "size_bytes", "sha256").collect()
    m = spark.createDataFrame(manifest)
    files = sorted(r.path for r in manifest)
    altered, emptied, removed = files[0], files[1], files[2]
    raw = bytearray((tmp_path / altered).read_bytes())
    raw[len(raw) // 2] ^= 0xFF  # flip one byte
    (tmp_path / altered).write_bytes(bytes(raw))
    (tmp_path / emptied).write_bytes(b"")
    (tmp_path / removed).rename(tmp_path / (removed + ".moved"))
    (tmp_path / "tender_details" / "year=2011" / "extra.parquet").write_bytes(b"PAR1")
    status = {r.path: r.status for r in ig.verify_against_manifest(m, file_digests(spark, tree)).collect()}
    assert status[altered] == "changed"
    assert status[emptied] == "changed"
    assert status[removed] == "missing"
    assert status["tender_details/year=2011/extra.parquet"] == "unlisted"
    assert sum(1 for s in status.values() if s == "ok") == len(files) - 3


def test_footer_check_fails_on_truncated_file(spark, tree, tmp_path):
    victim = sorted(p for p, *_ in list_tree(tree))[0]
    with open(tmp_path / victim, "r+b") as fh:
        fh.truncate(100)
    footers = {r.path: r for r in footer_scan(spark, tree).collect()}
    assert footers[victim].rows is None and "_read_error" in dict(footers[victim].kv_metadata)
    check = {r.path: r for r in footer_check_of(spark, tree).collect()}
    assert set(check) == set(footers) and [p for p, r in check.items() if not r.passed] == [victim]
    assert check[victim].footer_rows is None and check[victim].actual_rows == 0


def test_recompression_keeps_rows_order_and_footers(spark, tree):
    before = {p: pq.ParquetFile(f"{tree}/{p}").read() for p, *_ in list_tree(tree)}
    meta_before = {p: dict(pq.read_metadata(f"{tree}/{p}").metadata) for p in before}
    rows = {r.path: r for r in recompress_tree(spark, tree, "zstd", 9).collect()}
    assert set(rows) == set(before) and all(r.same_rows for r in rows.values())
    for p, t in before.items():
        assert pq.ParquetFile(f"{tree}/{p}").read().equals(t)
        meta = dict(pq.read_metadata(f"{tree}/{p}").metadata)
        assert meta[b"zstd_level"] == b"9"
        assert {k: v for k, v in meta.items() if k != b"zstd_level"} == \
            {k: v for k, v in meta_before[p].items() if k != b"zstd_level"}
    rows = recompress_tree(spark, tree, "none").collect()
    assert sum(r.size_after for r in rows) > sum(r.size_before for r in rows)
    assert dict(pq.read_metadata(f"{tree}/{rows[0].path}").metadata)[b"zstd_level"] == b"none"


def test_checksum_statuses(spark):
    # made-up checksum list and snapshot contents
    blobs = spark.createDataFrame(
        [("snap/a.db", bytearray(b"alpha")), ("snap/b.db", bytearray(b"")), ("other/c.db", bytearray(b"gamma"))],
        "path string, content binary")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    lines = spark.createDataFrame([
        ("L", 1, sha(b"alpha").upper() + "  a.db\r"),
        ("L", 2, sha(b"") + " *b.db"),
        ("L", 3, sha(b"wrong") + "  c.db"),
        ("L", 4, sha(b"x") + "  missing.db"),
        ("L", 5, "# comment line"),
        ("L", 6, ""),
        ("L", 7, sha(b"lonely")),
        ("L", 8, sha(b"alpha") + "  a.db"),
    ], "list_name string, line_no int, line string")
    got = {r.file_name: (r.status, r.expected, r.actual) for r in
           ig.verify_checksums(lines, ig.blob_digests(blobs)).collect()}
    assert got == {
        "a.db": ("ok", sha(b"alpha"), sha(b"alpha")),
        "b.db": ("ok", sha(b""), sha(b"")),
        "c.db": ("mismatch", sha(b"wrong"), sha(b"gamma")),
        "missing.db": ("missing", sha(b"x"), None),
    }


def test_envelope_bounds_are_inclusive(spark):
    m = spark.createDataFrame([(f"f{i}", 100) for i in range(3)], "path string, size_bytes long")
    r = ig.envelope_check(m, min_files=3, max_files=3, min_bytes=300, max_bytes=300).first()
    assert (r.files, r.total_bytes, r.passed) == (3, 300, True)
    r = ig.envelope_check(m, min_files=4, max_files=9, min_bytes=0, max_bytes=1e9).first()
    assert (r.files_ok, r.bytes_ok, r.passed) == (False, True, False)


def test_compression_report_and_digest_diff(spark):
    before = spark.createDataFrame([("a", 100), ("b", 0), ("c", 50)], "path string, size_bytes long")
    after = spark.createDataFrame([("a", 50), ("b", 10), ("d", 5)], "path string, size_bytes long")
    rep = {r.path: (r.size_before, r.size_after, r.ratio) for r in ig.compression_report(before, after).collect()}
    assert rep == {"a": (100, 50, 0.5), "b": (0, 10, None), None: (100, 60, 0.6)}
    keys = "table_name string, year_partition string, shard int, sha256 string"
    base = spark.createDataFrame([("t", "2020", 0, "x"), ("t", "2021", 0, "y"), ("t", "2022", 0, "z")], keys)
    new = spark.createDataFrame([("t", "2020", 0, "x"), ("t", "2021", 0, "Y"), ("t", "2023", 0, "w")], keys)
    st = {r.year_partition: r.status for r in ig.digest_diff(base, new).collect()}
    assert st == {"2020": "same", "2021": "changed", "2022": "removed", "2023": "added"}


def test_round_trip_catches_altered_and_one_sided_null_fields(spark, sf_small):
    from lakecurate.operators import quality as qc
    from lakecurate.operators.curate import curate

    g = Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))
    spec = SPECS["aoc_details"]
    cur = curate(read_table(spark, sf_small, "aoc_details"), spec, g)
    clean = qc.round_trip(cur, spec).first()
    assert clean.total_mismatches == 0 and clean.clean_rows == clean.rows
    ids = [r.internal_id for r in cur.where("tender_type is not null and contract_value is not null")
           .select("internal_id").distinct().orderBy("internal_id").limit(2).collect()]
    altered = cur.withColumn(
        "contract_value", F.when(F.col("internal_id") == ids[0], F.col("contract_value") + 1)
        .otherwise(F.col("contract_value"))
    ).withColumn("tender_type", F.when(F.col("internal_id") == ids[1], F.lit(None)).otherwise(F.col("tender_type")))
    copies = cur.where(F.col("internal_id").isin(ids)).groupBy("internal_id").count().collect()
    bad = qc.round_trip(altered, spec).first()
    assert bad.total_mismatches == sum(r["count"] for r in copies)
    assert not bad.passed
    ex = {r.internal_id: r.failing_columns for r in qc.mismatch_examples(altered, spec).collect()}
    assert ex[ids[0]] == ["contract_value"] and ex[ids[1]] == ["tender_type"]


def test_row_count_check_fails_when_a_row_is_missing(spark, sf_small, tree):
    from lakecurate.plans.validate import row_count_reconciliation

    src = read_table(spark, sf_small, "aoc_tenders")
    ok = row_count_reconciliation(spark, {"aoc_tenders": src}, tree, ("aoc_tenders",)).first()
    assert ok.passed and ok.source_rows == ok.parquet_rows
    # one made-up source row that the tree does not hold
    extra = spark.createDataFrame([{"internal_id": "made-up-1"}], "internal_id string")
    more = src.unionByName(extra, allowMissingColumns=True)
    bad = row_count_reconciliation(spark, {"aoc_tenders": more}, tree, ("aoc_tenders",)).first()
    assert not bad.passed and bad.source_rows == ok.source_rows + 1
    empty = row_count_reconciliation(spark, {"tenders": read_table(spark, sf_small, "tenders")}, tree,
                                     ("tenders",)).first()
    assert empty.parquet_rows == 0 and not empty.passed


def test_file_order_check_uses_byte_order_across_row_groups(spark, tmp_path):
    import pyarrow as pa

    from lakecurate.sources.recompress import file_order_check

    folder = tmp_path / "t" / "year=1"
    folder.mkdir(parents=True)
    pq.write_table(pa.table({"internal_id": ["a", "b", None, "b", "c"]}), folder / "ok.parquet", row_group_size=2)
    pq.write_table(pa.table({"internal_id": ["a", "c", "b"]}), folder / "bad.parquet", row_group_size=2)
    pq.write_table(pa.table({"internal_id": ["Z", "a", "é"]}), folder / "bytes.parquet", row_group_size=1)
    got = {r.path.rsplit("/", 1)[1]: (r.rows, r.ordered) for r in file_order_check(spark, str(tmp_path)).collect()}
    assert got == {"ok.parquet": (5, True), "bad.parquet": (3, False), "bytes.parquet": (3, True)}
