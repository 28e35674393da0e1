"""Streaming conversion across a restart, and the SQLite snapshot source."""

import os
import shutil
import sqlite3

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakecurate.operators.curate import curate
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS
from lakecurate.sources.curated_tree import read_curated
from lakecurate.sources.scraped import read_table
from lakecurate.sources.sqlite import read_sqlite
from lakecurate.streaming.convert_stream import latest_snapshot, stream_convert, stream_partition_profile
from tests.compare import spark_rows


def split_source(src_file, folder, parts):
    """Cut one Parquet table into several files, as scrape batches would arrive."""
    table = pq.ParquetFile(src_file).read()
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    step = -(-n // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_stream_restart_neither_loses_nor_repeats(spark, sf_small, tmp_path):
    g = Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))
    staged = tmp_path / "staged"
    files = split_source(os.path.join(sf_small, "tenders.parquet"), str(staged), 3)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    schema = read_table(spark, sf_small, "tenders").schema
    out, ck = str(tmp_path / "tree"), str(tmp_path / "ck")
    # first run sees two batches, then stops; the third arrives late
    for f in files[:2]:
        shutil.copy(f, incoming)
    stream_convert(spark, str(incoming), schema, SPECS["tenders"], g, out, ck).awaitTermination()
    shutil.copy(files[2], incoming)
    stream_convert(spark, str(incoming), schema, SPECS["tenders"], g, out, ck).awaitTermination()
    got = read_curated(spark, out, "tenders")
    want = curate(read_table(spark, sf_small, "tenders"), SPECS["tenders"], g)
    assert spark_rows(got) == spark_rows(want)
    # a third start with nothing new changes nothing
    stream_convert(spark, str(incoming), schema, SPECS["tenders"], g, out, ck).awaitTermination()
    assert read_curated(spark, out, "tenders").count() == want.count()


def test_stream_profile_equals_batch_profile(spark, sf_small, tmp_path):
    schema = read_table(spark, sf_small, "tenders").schema
    incoming = tmp_path / "incoming"
    for f in split_source(os.path.join(sf_small, "tenders.parquet"), str(tmp_path / "staged"), 2):
        incoming.mkdir(exist_ok=True)
        shutil.copy(f, incoming)
        stream_partition_profile(spark, str(incoming), schema, SPECS["tenders"], str(tmp_path / "snap"),
                                 str(tmp_path / "ck")).awaitTermination()
    got = {r.year_partition: (r.rows, r.scraped_at_min, r.scraped_at_max)
           for r in latest_snapshot(spark, str(tmp_path / "snap")).collect()}
    from lakecurate.operators.curate import labelled_rows
    rows = labelled_rows(read_table(spark, sf_small, "tenders"), SPECS["tenders"], keep=("scraped_at",))
    want = {r.label: (r.n, r.lo, r.hi) for r in rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.min("scraped_at").alias("lo"), F.max("scraped_at").alias("hi")).collect()}
    assert got == want


def make_db(path, rows, without_rowid=False):
    con = sqlite3.connect(path)
    suffix = " WITHOUT ROWID" if without_rowid else ""
    con.execute(f"CREATE TABLE t (id TEXT PRIMARY KEY, n, x, label){suffix}")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", rows)
    con.commit()
    con.close()


def test_sqlite_source_splits_and_coerces(spark, tmp_path):
    # made-up snapshot rows with SQLite's loose typing
    a = [(f"id{i}", i, float(i) / 2, f"L{i % 3}") for i in range(25)]
    b = [("b1", "42", "1.5", 7), ("b2", "x", None, None), ("b3", 3.0, 2, b"bytes"), ("b4", 2**40, "nan?", "z")]
    make_db(str(tmp_path / "a.db"), a)
    make_db(str(tmp_path / "b.db"), b, without_rowid=True)
    schema = "id string, n long, x double, label string"
    df = read_sqlite(spark, [str(tmp_path / "a.db"), str(tmp_path / "b.db")], "t", schema, rows_per_partition=10)
    assert df.rdd.getNumPartitions() == 4  # three rowid ranges plus one WITHOUT ROWID file
    got = {r.id: (r.n, r.x, r.label) for r in df.collect()}
    assert len(got) == 29
    assert got["id7"] == (7, 3.5, "L1")
    assert got["b1"] == (42, 1.5, "7")
    assert got["b2"] == (None, None, None)
    assert got["b3"] == (3, 2.0, "bytes")
    assert got["b4"][0] == 2**40 and got["b4"][1] is None


def test_sqlite_round_trip_of_a_scraped_table(spark, sf_small, tmp_path):
    from lakecurate.sources.sqlite import write_sqlite_shards

    src = read_table(spark, sf_small, "aoc_tenders").repartition(3)
    files = [r.path for r in write_sqlite_shards(src, str(tmp_path / "db"), "aoc_tenders").collect()]
    assert len(files) == 3
    back = read_sqlite(spark, files, "aoc_tenders", src.schema, rows_per_partition=200)
    assert spark_rows(back) == spark_rows(src)


def test_stream_counts_malformed_json(spark, sf_small, tmp_path):
    from lakecurate.plans.convert import profile_source
    from lakecurate.streaming.convert_stream import stream_status

    g = Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))
    incoming = tmp_path / "incoming"
    split_source(os.path.join(sf_small, "aoc_details.parquet"), str(incoming), 2)
    schema = read_table(spark, sf_small, "aoc_details").schema
    out = str(tmp_path / "tree")
    stream_convert(spark, str(incoming), schema, SPECS["aoc_details"], g, out, str(tmp_path / "ck")).awaitTermination()
    st = stream_status(spark, out, "aoc_details").agg(F.sum("rows"), F.sum("malformed_json")).first()
    prof = profile_source(read_table(spark, sf_small, "aoc_details"), SPECS["aoc_details"])
    assert st[0] == prof["source_rows"] and st[1] == prof["malformed_json"]
