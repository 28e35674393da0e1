"""Rewrites with other numbers of files, failed ones, repeated stream batches, and digests that ignore files."""

import os

import pytest
from pyspark.sql import functions as F

from lakecurate.operators.curate import curate
from lakecurate.operators.digests import content_digests
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS
from lakecurate.plans import convert as convert_module
from lakecurate.plans.convert import committed_labels, convert_table
from lakecurate.sources.curated_tree import list_tree, read_curated
from lakecurate.sources.curated_writer import Provenance, WriteOptions, plan_shards, write_curated
from lakecurate.sources.scraped import POSITION_COL, read_table
from lakecurate.streaming.convert_stream import _converter

SPEC = SPECS["tenders"]


@pytest.fixture(scope="module")
def gaz(spark, sf_small):
    return Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))


@pytest.fixture(scope="module")
def source(spark, sf_small):
    return read_table(spark, sf_small, "tenders", with_position=True)


def digests(spark, out):
    rows = content_digests(read_curated(spark, str(out), "tenders"), ["year_partition"])
    return {r.year_partition: (r.rows, r.digest) for r in rows.collect()}


def stamps(out, but=()):
    return {p: os.stat(out / p).st_mtime_ns for p, _, label, _ in list_tree(str(out)) if label not in but}


def test_content_does_not_depend_on_files(spark, source, gaz, tmp_path):
    for name, rows_per_file, spread in (("few", None, 1), ("many", 7, 5)):
        assert convert_table(source.repartition(spread), SPEC, gaz, str(tmp_path / name), options=WriteOptions(rows_per_file=rows_per_file)).passed
    few = digests(spark, tmp_path / "few")
    assert len(list_tree(str(tmp_path / "many"))) > len(list_tree(str(tmp_path / "few")))
    assert few == digests(spark, tmp_path / "many")
    # the digests recorded by the writers are those of the rows read back
    assert {label: (d["rows"], d["digest"]) for label, d in committed_labels(spark, str(tmp_path / "many"), "tenders").items()} == few
    one = source.select("internal_id").filter("internal_id is not null").first()[0]
    altered = source.withColumn("title", F.when(F.col("internal_id") == one, F.concat("title", F.lit("!"))).otherwise(F.col("title")))
    convert_table(altered, SPEC, gaz, str(tmp_path / "altered"))
    assert sum(few[k] != v for k, v in digests(spark, tmp_path / "altered").items()) == 1


def test_layout_does_not_depend_on_the_number_of_tasks(spark, source, gaz, tmp_path):
    options = WriteOptions(bytes_per_file=2_000, order_rows=True)
    for spread in (1, 6):
        assert convert_table(source.repartition(spread), SPEC, gaz, str(tmp_path / str(spread)), provenance=Provenance(run_timestamp="x"), options=options).passed
    one, six = ({p: (tmp_path / n / p).read_bytes() for p, *_ in list_tree(str(tmp_path / n))} for n in ("1", "6"))
    assert one == six and len(one) > len(digests(spark, tmp_path / "1"))


def test_large_labels_are_split_and_sorted_only_if_asked(spark, source, gaz, tmp_path, capsys):
    options = WriteOptions()
    assert plan_shards({"a": 1_000_000, "b": 9}, options.rows_per_file, {"a": 2 << 30, "b": 900}, options.bytes_per_file) == {"a": 8, "b": 1}
    rows = curate(source, SPEC, gaz, keep=(POSITION_COL,))
    for ordered in (False, True):
        write_curated(rows, str(tmp_path), "tenders", list(SPEC.columns), {"unparsed": 2}, provenance=Provenance(), options=WriteOptions(order_rows=ordered)).explain()
        assert ("Sort [" in capsys.readouterr().out) == ordered


def test_label_is_rewritten_with_more_and_fewer_files(spark, source, gaz, tmp_path):
    assert convert_table(source, SPEC, gaz, str(tmp_path)).passed
    before = digests(spark, tmp_path)
    largest = max(before, key=lambda label: before[label][0])
    others = stamps(tmp_path, but=(largest,))
    for rows_per_file in (5, 9, None):
        run = convert_table(source, SPEC, gaz, str(tmp_path), force_labels=(largest,), options=WriteOptions(rows_per_file=rows_per_file))
        assert run.passed and {f["year_partition"] for f in run.files} == {largest}
        assert len([x for x in list_tree(str(tmp_path)) if x[2] == largest]) == len(run.files) == (-(-before[largest][0] // rows_per_file) if rows_per_file else 1)
        assert digests(spark, tmp_path) == before and stamps(tmp_path, but=(largest,)) == others
        # other readers see the same files
        seen = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "tenders" / f"year={largest}"))
        assert seen.count() == before[largest][0]
    assert not convert_table(source, SPEC, gaz, str(tmp_path)).files


def test_failed_rewrite_leaves_the_label_whole(spark, source, gaz, tmp_path, monkeypatch):
    assert convert_table(source, SPEC, gaz, str(tmp_path)).passed
    before, files = digests(spark, tmp_path), stamps(tmp_path)
    label = max(before, key=lambda x: before[x][0])
    (tmp_path / "tenders" / f"year={label}" / "r1-data-00001-of-00003.parquet").mkdir()  # one of the new files can't be put in place
    options = WriteOptions(rows_per_file=-(-before[label][0] // 3))
    run = convert_table(source, SPEC, gaz, str(tmp_path), force_labels=(label,), options=options)
    assert not run.passed and run.files_failed == 3
    assert digests(spark, tmp_path) == before and stamps(tmp_path) == files
    full = convert_table(source, SPEC, gaz, str(tmp_path), resume=False, options=options)
    assert not full.passed and digests(spark, tmp_path)[label] == before[label]
    before, files = digests(spark, tmp_path), stamps(tmp_path)
    # stopped before its end: the new files are there, but don't count
    monkeypatch.setattr(convert_module, "commit_files", lambda *_: None)
    (tmp_path / "tenders" / f"year={label}" / "r1-data-00001-of-00003.parquet").rmdir()
    convert_table(source, SPEC, gaz, str(tmp_path), force_labels=(label,), options=options)
    assert len(list((tmp_path / "tenders" / f"year={label}").glob("r1-*"))) == 3
    assert digests(spark, tmp_path) == before and stamps(tmp_path) == files


def test_label_without_rows_is_emptied(spark, source, gaz, tmp_path):
    assert convert_table(source, SPEC, gaz, str(tmp_path)).passed
    before = digests(spark, tmp_path)
    later = source.filter("coalesce(e_published_date, '') not like '%-2019 %'")
    run = convert_table(later, SPEC, gaz, str(tmp_path), force_labels=("2019",))
    assert run.passed and not run.files
    assert digests(spark, tmp_path) == {label: d for label, d in before.items() if label != "2019"}


def test_repeated_batch_adds_no_rows(spark, source, gaz, tmp_path):
    batches = [source.drop("_pos").filter(f"hash(internal_id) % 2 {sign} 0") for sign in ("=", "<>")]
    for number, batch, rows_per_file in ((0, 0, 5), (1, 1, 5), (1, 1, 3), (0, 0, None), (0, 0, 5)):
        _converter(SPEC, gaz, str(tmp_path), Provenance(), WriteOptions(rows_per_file=rows_per_file), "", "")(batches[batch], number)
    convert_table(source, SPEC, gaz, str(tmp_path / "whole"))
    assert digests(spark, tmp_path) == digests(spark, tmp_path / "whole")
