"""The manifest recorded while files are written says the same as the files do."""

import json

import pytest

from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS
from lakecurate.plans.convert import convert_table
from lakecurate.plans.tree_jobs import manifest_of, write_manifest
from lakecurate.sources import curated_tree
from lakecurate.sources.curated_writer import WriteOptions
from lakecurate.sources.recompress import recompress_tree
from lakecurate.sources.scraped import read_table


def entries(manifest):
    return {r.path: (r.table_name, r.year_partition, r.rows, r.size_bytes, r.sha256, r.kv_metadata) for r in manifest.collect()}


@pytest.fixture
def tree(spark, sf_small, tmp_path):
    gazetteer = Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))
    out = str(tmp_path / "tree")
    assert convert_table(read_table(spark, sf_small, "aoc_tenders", with_position=True), SPECS["aoc_tenders"], gazetteer, out, options=WriteOptions(rows_per_file=50)).passed
    return out


def test_manifest_after_a_conversion_reads_no_file(spark, tree, tmp_path, monkeypatch):
    wanted = entries(manifest_of(spark, tree))
    monkeypatch.setattr(curated_tree, "file_digests", None)
    monkeypatch.setattr(curated_tree, "footer_scan", None)
    assert entries(write_manifest(spark, tree, str(tmp_path / "manifest"))) == wanted
    lines = [json.loads(x) for f in (tmp_path / "manifest" / "files").glob("*.json") for x in f.read_text().splitlines()]
    assert {x["path"] for x in lines} == set(wanted)
    totals = json.loads((tmp_path / "manifest" / "totals.json").read_text())["totals"]
    assert {(t["table_name"], t["files"], t["rows"]) for t in totals} == {(t, len(wanted), sum(w[2] for w in wanted.values())) for t in ("aoc_tenders", None)}


def test_files_changed_since_are_read(spark, tree, tmp_path):
    recompress_tree(spark, tree, "none").collect()
    assert entries(write_manifest(spark, tree, str(tmp_path / "manifest"))) == entries(manifest_of(spark, tree))


def test_manifest_of_nothing(spark, tmp_path):
    assert write_manifest(spark, str(tmp_path / "none"), str(tmp_path / "manifest")).count() == 0
