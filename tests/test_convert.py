"""Conversion into a tree: rows, labels, footers, resume, shards, order, faults."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakecurate.operators.curate import curate
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS
from lakecurate.plans.convert import committed_labels, convert_table, convert_tables, run_summary
from lakecurate.sources.curated_tree import footer_scan, list_tree, read_curated
from lakecurate.sources.curated_writer import FOOTER_KEYS, Provenance, WriteOptions
from lakecurate.sources.scraped import read_table
from lakecurate.plans.validate import key_uniqueness

PROV = Provenance(source_url="https://portal.example.invalid/", script_sha="abc", script_path="convert.py",
                  run_timestamp="2026-07-01T00:00:00Z")


@pytest.fixture(scope="module")
def gaz(spark, sf_small):
    return Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))


def convert(spark, sf, table, out, gaz, **kw):
    src = read_table(spark, sf, table, with_position=True)
    return convert_table(src, SPECS[table], gaz, str(out), provenance=PROV, **kw)


def test_rows_out_equal_rows_in_and_one_label_each(spark, sf_small, gaz, tmp_path):
    run = convert(spark, sf_small, "aoc_details", tmp_path, gaz)
    assert run.passed
    src = read_table(spark, sf_small, "aoc_details")
    kept = src.where(F.col("internal_id").isNotNull() & (F.col("internal_id") != "test_id_1")).count()
    assert run.source_rows == kept == read_curated(spark, str(tmp_path), "aoc_details").count()
    assert run.excluded_rows == src.count() - kept
    assert sum(run.label_rows.values()) == kept
    # labels in the tree are those of the lazy curation, file by file
    cur = curate(src, SPECS["aoc_details"], gaz)
    want = {r[0]: r[1] for r in cur.groupBy("year_partition").count().collect()}
    got = {r[0]: r[1] for r in read_curated(spark, str(tmp_path), "aoc_details").groupBy("year_partition").count().collect()}
    assert got == want


def test_footers_carry_exactly_the_provenance_entries(spark, sf_small, gaz, tmp_path):
    convert(spark, sf_small, "tenders", tmp_path, gaz, source_db="notices.db", source_db_sha256="f" * 64)
    rows = footer_scan(spark, str(tmp_path)).collect()
    assert rows
    for r in rows:
        kv = dict(r.kv_metadata)
        assert set(kv) == set(FOOTER_KEYS)
        label = r.path.split("/")[1][len("year="):]
        assert kv["year_partition"] == label
        assert kv["row_count"] == str(r.rows)
        assert kv["source_db_sha256"] == "f" * 64
        assert kv["conversion_timestamp"] == "2026-07-01T00:00:00Z"
        assert kv["zstd_level"] == "3"


def test_rerun_skips_committed_labels_and_leaves_bytes(spark, sf_small, gaz, tmp_path):
    convert(spark, sf_small, "aoc_tenders", tmp_path, gaz)
    before = {p: os.path.getmtime(tmp_path / p) for p, *_ in list_tree(str(tmp_path))}
    run = convert(spark, sf_small, "aoc_tenders", tmp_path, gaz)
    assert run.files == [] and run.passed
    assert set(run.skipped) == set(run.label_rows)
    after = {p: os.path.getmtime(tmp_path / p) for p, *_ in list_tree(str(tmp_path))}
    assert before == after


def test_resume_rewrites_only_broken_labels(spark, sf_small, gaz, tmp_path):
    convert(spark, sf_small, "aoc_tenders", tmp_path, gaz)
    files = sorted(p for p, *_ in list_tree(str(tmp_path)))
    broken = files[0]
    # truncate one committed file: its footer is no longer readable
    with open(tmp_path / broken, "r+b") as fh:
        fh.truncate(10)
    done = committed_labels(spark, str(tmp_path), "aoc_tenders")
    assert broken.split("/")[1][len("year="):] not in done
    run = convert(spark, sf_small, "aoc_tenders", tmp_path, gaz)
    assert [f["path"] for f in run.files] == [broken]
    assert run.passed
    assert pq.read_metadata(tmp_path / broken).num_rows > 0


def test_skewed_label_is_split_into_shards(spark, sf_small, gaz, tmp_path):
    run = convert(spark, sf_small, "aoc_details", tmp_path, gaz, options=WriteOptions(rows_per_file=20))
    assert run.passed
    unparsed = [f for f in run.files if f["year_partition"] == "unparsed"]
    assert len(unparsed) == unparsed[0]["shards"] > 1
    assert sum(f["rows"] for f in unparsed) == run.label_rows["unparsed"]
    names = sorted(f["path"].rsplit("/", 1)[1] for f in unparsed)
    n = len(unparsed)
    assert names == [f"data-{i:05d}-of-{n:05d}.parquet" for i in range(n)]
    assert "unparsed" in committed_labels(spark, str(tmp_path), "aoc_details")


def test_ordered_rebuilds_are_byte_identical(spark, sf_small, gaz, tmp_path):
    import hashlib

    digests = []
    for i in range(2):
        out = tmp_path / f"t{i}"
        convert(spark, sf_small, "aoc_tenders", out, gaz, options=WriteOptions(order_rows=True))
        digests.append({p: hashlib.sha256((out / p).read_bytes()).hexdigest() for p, *_ in list_tree(str(out))})
    assert digests[0] == digests[1]
    # and each file is ordered by internal_id
    for p in digests[0]:
        ids = pq.ParquetFile(tmp_path / "t0" / p).read(columns=["internal_id"]).column(0).to_pylist()
        assert ids == sorted(ids, key=lambda s: s.encode())


def test_repeated_ids_fail_key_uniqueness(spark, sf_small, gaz, tmp_path):
    convert(spark, sf_small, "tenders", tmp_path, gaz)
    r = key_uniqueness(spark, str(tmp_path), ("tenders",)).first()
    src = read_table(spark, sf_small, "tenders").where("internal_id is not null and internal_id <> 'test_id_1'")
    assert r.total == src.count()
    assert r.passed == (src.select("internal_id").distinct().count() == src.count())


def test_run_summary_totals(spark, sf_small, gaz, tmp_path):
    srcs = {t: read_table(spark, sf_small, t, with_position=True) for t in ("aoc_tenders", "tenders")}
    runs = convert_tables(srcs, gaz, str(tmp_path), tables=("aoc_tenders", "tenders"), provenance=PROV)
    summary = run_summary(spark, runs).collect()
    totals = [r for r in summary if r.year_partition is None]
    assert len(totals) == 2 and all(r.passed for r in totals)
    for t in totals:
        parts = [r for r in summary if r.table_name == t.table_name and r.year_partition is not None]
        assert sum(p.rows_written for p in parts) == t.rows_written == t.source_rows


def test_quarterly_labels_and_year_only_rejection(spark, sf_small, gaz, tmp_path):
    import dataclasses

    quarterly = dataclasses.replace(SPECS["tenders"], quarterly=True)
    src = read_table(spark, sf_small, "tenders", with_position=True)
    run = convert_table(src, quarterly, gaz, str(tmp_path), provenance=PROV)
    assert run.passed
    labels = set(run.label_rows)
    assert any(lab.endswith("-q1") for lab in labels)
    assert all(lab in ("unparsed", "pre_2000", "future_typo") or lab[4:6] == "-q" for lab in labels)
    with pytest.raises(ValueError):
        dataclasses.replace(SPECS["aoc_tenders"], quarterly=True)


def test_resume_after_a_staged_stop(spark, sf_small, gaz, tmp_path):
    from lakecurate.plans.tree_jobs import resume_report

    out = str(tmp_path)
    src = read_table(spark, sf_small, "tenders", with_position=True)
    full = convert(spark, sf_small, "tenders", tmp_path / "reference", gaz)
    labels = sorted(full.label_rows)
    convert_table(src, SPECS["tenders"], gaz, out, provenance=PROV, force_labels=tuple(labels[:3]))
    partial = tmp_path / "tenders" / f"year={labels[3]}"
    partial.mkdir(parents=True)
    (partial / "data.parquet").write_bytes(b"PAR1 made-up partial file")
    rows = {(r.year_partition, r.action): r.rows for r in resume_report(spark, sf_small, out, ("tenders",)).collect()}
    assert {lab for lab, a in rows if a == "skipped"} == set(labels[:3])
    assert {lab for lab, a in rows if a == "written"} == set(labels[3:])
    assert {lab: n for (lab, _), n in rows.items()} == full.label_rows
    again = resume_report(spark, sf_small, out, ("tenders",)).collect()
    assert {r.action for r in again} == {"skipped"}


def test_forced_rewrite_touches_only_named_labels(spark, sf_small, gaz, tmp_path):
    from lakecurate.plans.tree_jobs import reconvert_labels

    out = str(tmp_path)
    run = convert(spark, sf_small, "tenders", tmp_path, gaz)
    before = {p: os.path.getmtime(tmp_path / p) for p, *_ in list_tree(out)}
    named = ("unparsed", sorted(run.label_rows)[0], "1850")
    res = {r.year_partition: (r.rows, r.rewritten) for r in reconvert_labels(spark, sf_small, out, "tenders", named).collect()}
    assert {lab for lab, (_, w) in res.items() if w} == set(named) & set(run.label_rows)
    assert {lab: n for lab, (n, _) in res.items()} == run.label_rows
    after = {p: os.path.getmtime(tmp_path / p) for p, *_ in list_tree(out)}
    changed = {p.split("/")[1][len("year="):] for p in before if before[p] != after.get(p)}
    assert changed == set(named) & set(run.label_rows)


def test_native_writer_reads_back_the_same_rows(spark, sf_small, gaz, tmp_path):
    from lakecurate.plans.convert import profile_source
    from lakecurate.sources.curated_writer import plan_shards, write_native
    from tests.compare import spark_rows

    spec = SPECS["aoc_tenders"]
    src = read_table(spark, sf_small, "aoc_tenders", with_position=True)
    shards = plan_shards(profile_source(src, spec)["label_rows"], 50)
    cur = curate(src, spec, gaz, keep=("_pos",))
    write_native(cur, str(tmp_path), "aoc_tenders", list(spec.columns), shards)
    back = read_curated(spark, str(tmp_path), "aoc_tenders")
    assert spark_rows(back) == spark_rows(cur.drop("_pos"))
    labels = {lab for _, _, lab, _ in list_tree(str(tmp_path))}
    assert labels == set(shards)


def test_files_are_planned_from_exact_counts(spark, sf_small, gaz, tmp_path):
    from lakecurate.plans.convert import profile_source

    src = read_table(spark, sf_small, "aoc_details", with_position=True)
    exact = profile_source(src, SPECS["aoc_details"])["label_rows"]
    run = convert(spark, sf_small, "aoc_details", tmp_path, gaz,
                  options=WriteOptions(rows_per_file=40))
    assert run.passed
    assert {f["year_partition"]: f["shards"] for f in run.files} == {label: -(-n // 40) for label, n in exact.items()}
    assert run.label_rows == exact
    assert run.malformed_json == profile_source(src, SPECS["aoc_details"])["malformed_json"]
    assert read_curated(spark, str(tmp_path), "aoc_details").count() == sum(exact.values())
    assert set(committed_labels(spark, str(tmp_path), "aoc_details")) == set(exact)


def test_row_groups_are_cut_by_bytes(spark, sf_small, gaz, tmp_path):
    run = convert(spark, sf_small, "tender_details", tmp_path, gaz,
                  options=WriteOptions(row_group_rows=1_000_000, row_group_bytes=4 << 10))
    assert run.passed
    biggest = max(run.files, key=lambda f: f["rows"])
    md = pq.read_metadata(tmp_path / biggest["path"])
    assert md.num_row_groups > 1 and md.num_rows == biggest["rows"]


def test_write_plan_parses_once_and_shuffles_once(spark, sf_small, gaz, tmp_path):
    """Guards the plan shape: no filter recomputing the curation, one shuffle by file."""
    from lakecurate.operators.curate import MALFORMED_FLAG
    from lakecurate.sources.curated_writer import write_curated

    spec = SPECS["tender_details"]
    src = read_table(spark, sf_small, "tender_details", with_position=True)
    cur = curate(src, spec, gaz, keep=("_pos", "scraped_at", MALFORMED_FLAG))
    status = write_curated(cur, str(tmp_path), spec.name, list(spec.columns), {"2020": 2}, provenance=PROV, flag_col=MALFORMED_FLAG)
    plan = status._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("ArrowEvalPython") == 1
