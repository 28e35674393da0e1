"""Shared inputs of the ready-made jobs: source tables, gazetteer, curated rows and trees.

Jobs take ``(spark, source_root)`` where ``source_root`` holds one
``<table>.parquet`` per scraped table plus the gazetteer, snapshot and
checksum tables.  Trees are written under the session's shared checkpoint
folder; one converted tree per source root is reused within an application.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession

from lakecurate.operators.curate import curate, labelled_rows
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.integrity import blob_digests
from lakecurate.operators.specs import SPECS, TABLE_NAMES
from lakecurate.plans.convert import TableRun, convert_tables, source_db_for
from lakecurate.session import work_folder
from lakecurate.sources.curated_writer import Provenance, WriteOptions
from lakecurate.sources.scraped import read_table, table_path

SOURCE_URL = "https://procurement-portal.example.invalid/"
RUN_TIMESTAMP = "2026-07-15T00:00:00Z"
SCRIPT_PATH = "lakecurate/plans/convert.py"

GAZETTEER_TABLES = ("state_names", "state_synonyms")

_lock = threading.Lock()
_trees: dict[tuple, tuple[str, list[TableRun]]] = {}
_gazetteers: dict[tuple, Gazetteer] = {}


def script_sha() -> str:
    """SHA-256 of the conversion code, the script identity stamped into footers."""
    here = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha256()
    for rel in ("convert.py", "../operators/curate.py", "../sources/curated_writer.py"):
        with open(os.path.join(here, rel), "rb") as fh:
            h.update(fh.read())
    return h.hexdigest()


def provenance(run_timestamp: str = RUN_TIMESTAMP) -> Provenance:
    return Provenance(source_url=SOURCE_URL, script_sha=script_sha(), script_path=SCRIPT_PATH,
                      run_timestamp=run_timestamp)


def source_state(spark: SparkSession, root: str, *tables: str) -> tuple:
    """Path, size and time of every file of the tables; changes when a source does.  No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, t) for t in tables])
    return tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect())))


def gazetteer(spark: SparkSession, root: str) -> Gazetteer:
    key = (spark.sparkContext.applicationId, source_state(spark, root, *GAZETTEER_TABLES))
    with _lock:
        if key not in _gazetteers:
            _gazetteers[key] = Gazetteer.from_tables(read_table(spark, root, "state_names"),
                                                     read_table(spark, root, "state_synonyms"))
        return _gazetteers[key]


def source(spark: SparkSession, root: str, table: str, with_position: bool = False) -> DataFrame:
    """A source table; scans with fewer tasks than cores are spread first (see ``spread_scan``)."""
    return read_table(spark, root, table, with_position=with_position, spread=True)


def sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: source(spark, root, t, with_position=True) for t in TABLE_NAMES}


def curated(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Curated rows of one table as a lazy plan (nothing written)."""
    return curate(source(spark, root, table), SPECS[table], gazetteer(spark, root))


def labelled(spark: SparkSession, root: str, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return labelled_rows(source(spark, root, table), SPECS[table], keep=keep)


def snapshot_digests(spark: SparkSession, root: str) -> list[dict]:
    """Digests of the snapshot files (one small row per file)."""
    rows = blob_digests(read_table(spark, root, "source_blobs")).collect()
    return [r.asDict() for r in rows]


def source_db_for_table(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    return source_db_for(table, snapshot_digests(spark, root))


def run_summary_document(runs: list[TableRun]) -> dict:
    """The run summary as one nested document (tables, partitions, failures)."""
    tables = []
    failures = []
    for r in runs:
        parts = {}
        for f in r.files:
            p = parts.setdefault(f["year_partition"], {"year": f["year_partition"], "rows": 0, "files": 0,
                                                       "size_bytes": 0})
            if f["error"]:
                failures.append({"table": r.table, "year": f["year_partition"], "error": f["error"]})
                continue
            p["rows"] += int(f["rows"])
            p["files"] += 1
            p["size_bytes"] += int(f["size_bytes"] or 0)
        for lab, rows in r.skipped.items():
            parts[lab] = {"year": lab, "rows": rows, "skipped": True}
        tables.append({
            "table": r.table, "source_rows": r.source_rows, "excluded_rows": r.excluded_rows,
            "malformed_json": r.malformed_json, "rows_written": r.rows_written,
            "files_written": sum(1 for f in r.files if not f["error"]), "files_failed": r.files_failed,
            "passed": r.passed, "partitions": [parts[k] for k in sorted(parts)],
        })
        if r.error:
            failures.append({"table": r.table, "year": None, "error": r.error})
    return {"as_of": RUN_TIMESTAMP, "script_sha": script_sha(), "tables": tables, "failures": failures}


def convert_into(spark: SparkSession, root: str, out: str, *, options: WriteOptions = WriteOptions(),
                 tables: tuple[str, ...] = TABLE_NAMES, run_timestamp: str = RUN_TIMESTAMP,
                 resume: bool = True, raise_on_failure: bool = True) -> list[TableRun]:
    return convert_tables(sources(spark, root), gazetteer(spark, root), out, tables=tables,
                          provenance=provenance(run_timestamp), options=options,
                          digests=snapshot_digests(spark, root), resume=resume, raise_on_failure=raise_on_failure)


def converted_tree(spark: SparkSession, root: str, *, options: WriteOptions = WriteOptions(),
                   fresh: bool = False, raise_on_failure: bool = True) -> tuple[str, list[TableRun]]:
    """A tree converted from ``root`` with ``options``; reused unless ``fresh`` or a source file has changed."""
    key = (spark.sparkContext.applicationId, source_state(spark, root, *TABLE_NAMES, *GAZETTEER_TABLES), options)
    with _lock:
        if not fresh and key in _trees:
            return _trees[key]
    out = work_folder(spark, "tree")
    runs = convert_into(spark, root, out, options=options, raise_on_failure=raise_on_failure)
    with _lock:
        if not fresh and all(r.passed for r in runs):
            _trees[key] = (out, runs)
    return out, runs
