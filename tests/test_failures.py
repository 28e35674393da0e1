"""Conversions that cannot write a label, damaged and altered trees, and changed sources."""

import json
import shutil

import pytest

from lakecurate.operators.curate import curate
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS
from lakecurate.plans import cli, context
from lakecurate.plans.tree_jobs import RebuildError, conversion_attempt, require_same
from lakecurate.sources.curated_tree import file_digests
from lakecurate.sources.scraped import read_table


def test_blocked_label_is_recorded_and_made_up_for(spark, sf_small, tmp_path):
    tree = tmp_path / "tree"
    (tree / "aoc_details").mkdir(parents=True)
    obstacle = tree / "aoc_details" / "year=unparsed"
    obstacle.write_text("")
    assert cli.main(["convert", "--source", sf_small, "--tree", str(tree), "--tables", "aoc_details", "--skip-checksums"]) == 1
    summary = json.loads((tree / "_reports" / "run_summary.json").read_text())
    assert [f["year"] for f in summary["failures"]][0] == "unparsed" and not summary["tables"][0]["passed"]
    before = {r.path: r.sha256 for r in file_digests(spark, str(tree)).collect()}
    assert before and not any("unparsed" in p for p in before)
    obstacle.unlink()
    runs = [conversion_attempt(spark, sf_small, str(tree), n).filter("table_name = 'aoc_details'").collect() for n in (2, 3)]
    assert [r.year_partition for r in runs[0] if r.action == "written"] == ["unparsed"]
    assert {r.action for r in runs[1]} == {"skipped"} and all(r.run_passed for r in runs[0] + runs[1])
    assert {r.year_partition: r.rows for r in runs[0]} == {r.year_partition: r.rows for r in runs[1]}
    after = {r.path: r.sha256 for r in file_digests(spark, str(tree)).collect()}
    assert before.items() <= after.items()


def test_any_difference_from_the_baseline_raises(spark):
    schema = "table_name string, year_partition string, shard int, baseline_sha256 string, rebuild_sha256 string, status string"
    same = spark.createDataFrame([("t", "2019", 0, "a", "a", "same")], schema)
    assert require_same(same).count() == 1
    with pytest.raises(RebuildError, match="t/2020 changed"):
        require_same(same.union(spark.createDataFrame([("t", "2020", 0, "a", "b", "changed")], schema)))


def test_gazetteer_follows_its_sources(spark, sf_small, sf_odd, tmp_path):
    for name in context.GAZETTEER_TABLES:
        shutil.copyfile(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    first = context.gazetteer(spark, str(tmp_path))
    assert context.gazetteer(spark, str(tmp_path)) is first
    read_table(spark, sf_small, "state_synonyms").limit(1).write.mode("overwrite").parquet(f"{tmp_path}/new")
    part = next((tmp_path / "new").glob("part-*.parquet"))
    shutil.copyfile(part, tmp_path / "state_synonyms.parquet")
    assert len(context.gazetteer(spark, str(tmp_path)).entries) < len(first.entries)


@pytest.mark.parametrize("table", ["aoc_tenders", "tender_details"])
def test_large_gazetteer_tags_as_the_small_one(spark, sf_small, table):
    names, synonyms = (read_table(spark, sf_small, t) for t in ("state_names", "state_synonyms"))
    by_pattern, by_join = Gazetteer.from_tables(names, synonyms), Gazetteer.from_tables(names, synonyms, max_needles=5)
    assert by_join.table is not None
    source = read_table(spark, sf_small, table)
    counted = [{tuple(r) for r in curate(source, SPECS[table], g).groupBy("internal_id", "state").count().collect()} for g in (by_pattern, by_join)]
    assert counted[0] == counted[1] and any(r[1] for r in counted[0])


def test_conversion_with_more_needles_than_a_pattern_holds(spark, sf_small):
    names = read_table(spark, sf_small, "state_names")
    # made-up place names
    places = spark.range(25_000).selectExpr("concat('Place ', id) AS alias", f"'{names.first()['name']}' AS target", "id AS pos")
    source = spark.createDataFrame([("1", "office at place 24999."), ("2", "Place 25000"), ("3", None)], "internal_id string, org_name string")
    full = read_table(spark, sf_small, "aoc_tenders").drop("internal_id", "org_name").limit(1).crossJoin(source)
    states = {r.internal_id: r.state for r in curate(full, SPECS["aoc_tenders"], Gazetteer.from_tables(names, places)).collect()}
    assert states == {"1": names.first()["name"], "2": None, "3": None}
