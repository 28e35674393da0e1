"""Convert scraped tables into curated, year-partitioned, footer-stamped Parquet.

Per table the job makes two passes over the source:

1. a profile aggregate that counts excluded rows, malformed JSON, and the rows
   and bytes of every year label; it sizes the files and decides what to write;
2. the write: one projection (curation), one shuffle that sends each file's rows to
   a task of their own, and executor-side Parquet writers that stamp each footer.

A label counts once all its files are written and hold the rows that the profile
found: then a record beside them names them.  Until then its earlier files
count, so a failed rewrite leaves the label as it was.  A rerun writes only labels
that are not done, so a stopped run resumes and a finished run is a no-op;
``force_labels`` rewrites chosen labels anyway, with any number of files.  Rows in
must equal rows out, or the table fails.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate.operators.curate import MALFORMED_FLAG, curate, labelled_rows
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS, TABLE_NAMES, TableSpec
from lakecurate.functions.dates import DEFAULT_MAX_YEAR, DEFAULT_MIN_YEAR
from lakecurate.operators.digests import digest_text
from lakecurate.sources.curated_tree import footer_scan, label_records, list_tree
from lakecurate.sources.curated_writer import Provenance, WriteOptions, plan_shards, write_curated
from lakecurate.sources.label_files import FILE_FACTS, commit_label
from lakecurate.sources.paths import filesystem
from lakecurate.sources.scraped import POSITION_COL

log = logging.getLogger(__name__)

_NULL_KEY = "#null"
_TEST_KEY = "#test"


class ConversionError(RuntimeError):
    """Raised when a table's rows out differ from its rows in, or a write failed."""


@dataclass
class TableRun:
    """What one table's conversion did."""

    table: str
    source_rows: int
    excluded_rows: int
    null_ids: int
    test_ids: int
    malformed_json: int
    label_rows: dict[str, int]
    files: list[dict] = field(default_factory=list)
    skipped: dict[str, int] = field(default_factory=dict)
    error: str | None = None

    @property
    def rows_written(self) -> int:
        return sum(int(f["rows"]) for f in self.files if not f["error"]) + sum(self.skipped.values())

    @property
    def files_failed(self) -> int:
        return sum(1 for f in self.files if f["error"])

    @property
    def passed(self) -> bool:
        return self.error is None and self.files_failed == 0 and self.rows_written == self.source_rows


def profile_source(df: DataFrame, spec: TableSpec, min_year: int = DEFAULT_MIN_YEAR,
                   max_year: int = DEFAULT_MAX_YEAR) -> dict:
    """One aggregate pass: excluded counts, malformed JSON, and rows and bytes of text per year label."""
    pk = F.col(spec.primary_key)
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    rows = labelled_rows(df, spec, min_year=min_year, max_year=max_year, keep=tuple(texts), exclude=False)
    key = F.when(pk.isNull(), F.lit(_NULL_KEY)).when(pk.isin(*spec.sentinels), F.lit(_TEST_KEY)).otherwise(
        F.col("label"))
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in texts), F.lit(0).cast("long"))
    bad = F.count_if(~F.col("_json_ok")) if spec.json_fields else F.lit(0).cast("long")
    out = rows.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes"), bad.alias("bad")).collect()
    labels = {r["k"]: r for r in out if r["k"] not in (_NULL_KEY, _TEST_KEY)}
    excluded = {r["k"]: int(r["rows"]) for r in out if r["k"] not in labels}
    return {
        "label_rows": {label: int(r["rows"]) for label, r in labels.items()},
        "label_bytes": {label: int(r["bytes"]) for label, r in labels.items()},
        "null_ids": excluded.get(_NULL_KEY, 0),
        "test_ids": excluded.get(_TEST_KEY, 0),
        "source_rows": sum(int(r["rows"]) for r in labels.values()),
        "malformed_json": sum(int(r["bad"]) for r in labels.values()),
    }


def committed_labels(spark: SparkSession, root: str, table: str) -> dict[str, dict]:
    """Labels of ``table`` whose recorded files are all there with readable footers.

    Returns ``{label: {"rows": n, "files": [...], "digest": ...}}`` for done labels only.
    """
    records = {label: record for label, record in label_records(root, table).items() if record.files}
    listed = [x for x in list_tree(root, (table,)) if x[2] in records]
    if not listed:
        return {}
    inv = spark.createDataFrame(listed, "path string, table_name string, year_partition string, size_bytes long")
    footers = {r["path"]: r for r in footer_scan(spark, root, inv).collect()}
    sound: dict[str, list[str]] = {}
    for path, _, label, _ in listed:
        found = footers[path]
        if found["rows"] == records[label].files[path.rpartition("/")[2]]["rows"] and (found["kv_metadata"] or {}).get("year_partition") == label:
            sound.setdefault(label, []).append(path)
    return {label: {"rows": records[label].rows, "files": paths, "digest": records[label].digest}
            for label, paths in sound.items() if len(paths) == len(records[label].files)}


def id_counts(df: DataFrame, spec: TableSpec) -> dict:
    """NULL ids, test ids and kept rows, reading only the key column."""
    pk = F.col(spec.primary_key)
    r = df.agg(
        F.count_if(pk.isNull()).alias("null_ids"),
        F.count_if(pk.isin(*spec.sentinels)).alias("test_ids"),
        F.count_if(pk.isNotNull() & ~pk.isin(*spec.sentinels)).alias("kept"),
    ).first()
    return {"null_ids": int(r["null_ids"]), "test_ids": int(r["test_ids"]), "kept": int(r["kept"])}


def rows_to_write(source: DataFrame, spec: TableSpec, skip: tuple[str, ...], only: tuple[str, ...] | None,
                  min_year: int = DEFAULT_MIN_YEAR, max_year: int = DEFAULT_MAX_YEAR) -> DataFrame:
    """Source rows of the labels ``only`` (all if None) but not of ``skip``, so that the others are never curated.

    The row number keeps the filter above the label's own projections, which
    would otherwise be repeated inside it.
    """
    columns = source.columns
    rows = labelled_rows(source, spec, min_year=min_year, max_year=max_year,
                         keep=tuple(c for c in columns if c not in (spec.primary_key, "year")))
    wanted = ~F.col("label").isin(*skip) if only is None else F.col("label").isin(*only)
    return rows.withColumn("_row", F.monotonically_increasing_id()).where(wanted & (F.col("_row") >= 0)).select(columns)


def convert_table(
    source: DataFrame,
    spec: TableSpec,
    gazetteer: Gazetteer,
    root: str,
    *,
    provenance: Provenance | None = None,
    options: WriteOptions = WriteOptions(),
    source_db: str = "",
    source_db_sha256: str = "UNKNOWN",
    resume: bool = True,
    force_labels: tuple[str, ...] | None = None,
    min_year: int = DEFAULT_MIN_YEAR,
    max_year: int = DEFAULT_MAX_YEAR,
) -> TableRun:
    """Convert one table into ``<root>/<table>/year=<label>/``.

    ``source`` should carry ``_pos`` (see ``read_table(with_position=True)``).
    With ``resume`` labels already committed are left byte for byte as they
    are; ``force_labels`` restricts the write to those labels and rewrites them, and
    empties those without source rows.  Rows in must equal rows out (written plus
    kept labels), or the run is marked failed.  A finished label keeps its rows until
    all its new files are written, also without ``resume``.
    """
    if POSITION_COL not in source.columns:
        raise ValueError("source needs a _pos column; read it with read_table(with_position=True)")
    spark = source.sparkSession
    present = committed_labels(spark, root, spec.name)
    done = present if resume or force_labels is not None else {}
    if resume and force_labels is None and done:
        ids = id_counts(source, spec)
        if sum(d["rows"] for d in done.values()) == ids["kept"]:
            # every source row is committed: nothing to plan, parse or write
            rows = {label: d["rows"] for label, d in done.items()}
            return TableRun(spec.name, ids["kept"], ids["null_ids"] + ids["test_ids"], ids["null_ids"], ids["test_ids"], 0, rows, skipped=dict(rows))
    profile = profile_source(source, spec, min_year, max_year)
    run = TableRun(spec.name, profile["source_rows"], profile["null_ids"] + profile["test_ids"], profile["null_ids"], profile["test_ids"],
                   profile["malformed_json"], {})
    planned = plan_shards(profile["label_rows"], options.rows_per_file, profile["label_bytes"], options.bytes_per_file)
    write = {label: n for label, n in planned.items() if (label not in done if force_labels is None else label in force_labels)}
    run.skipped = {label: d["rows"] for label, d in done.items() if label not in write and label not in (force_labels or ())}
    if len(write) < len(planned):
        source = rows_to_write(source, spec, tuple(sorted(done)), force_labels, min_year, max_year)
    keep = tuple(c for c in (spec.scraped_at, POSITION_COL) if c not in spec.columns) + (MALFORMED_FLAG,)
    curated = curate(source, spec, gazetteer, keep=keep, min_year=min_year, max_year=max_year)
    status = write_curated(
        curated, root, spec.name, list(spec.columns), write,
        provenance=provenance or Provenance(), source_db=source_db, source_db_sha256=source_db_sha256, options=options,
        stats_col=spec.scraped_at if spec.scraped_at in source.columns else None, key_col=spec.primary_key,
        prefixes=rewrite_prefixes(present, write), flag_col=MALFORMED_FLAG,
    )
    run.files = [r.asDict() for r in status.collect()]
    for f in run.files:
        if f["error"]:
            log.error("write failed: %s: %s", f["path"], f["error"])
    commit_files(root, run.files, {label: profile["label_rows"][label] for label in write})
    for label in set(force_labels or ()) - set(planned):
        if any(x[2] == label for x in list_tree(root, (spec.name,))):
            commit_label(root, spec.name, label, {})
    written: dict[str, int] = {}
    for f in run.files:
        if not f["error"]:
            written[f["year_partition"]] = written.get(f["year_partition"], 0) + int(f["rows"])
    run.label_rows = {**run.skipped, **written}
    if run.files_failed:
        run.error = f"{run.files_failed} files failed"
    elif not run.passed:
        run.error = f"rows written {run.rows_written} differ from source rows {run.source_rows}"
    return run


def rewrite_prefixes(present: dict[str, dict], write: dict[str, int]) -> dict[str, str]:
    """For finished labels that are written again, a start of file names that their present files don't have."""
    prefixes = {}
    for label in present.keys() & write.keys():
        first = present[label]["files"][0].rpartition("/")[2].partition("-data")[0]
        prefixes[label] = f"r{int(first[1:]) + 1 if first[1:].isdigit() else 1}"
    return prefixes


def commit_files(root: str, files: list[dict], planned: dict[str, int], batch: str = "") -> None:
    """Make the files just written count, label by label, if they hold the ``planned`` rows.

    Of a label that lacks a file or rows, the files just written are removed, so
    what counted before still does.
    """
    for label, rows in planned.items():
        own = [f for f in files if f["year_partition"] == label]
        problem = next((f"{f['path']} failed" for f in own if f["error"]), None)
        found = sum(int(f["rows"]) for f in own)
        if not problem and found == rows:
            sums = [sum(column) for column in zip(*[f["hashes"] for f in own])]
            commit_label(root, own[0]["table_name"], label, {f["path"].rpartition("/")[2]: {k: f[k] for k in FILE_FACTS} for f in own}, digest_text(sums), batch)
            continue
        fs, base = filesystem(root)
        for f in own:
            if not f["error"]:
                fs.delete_file(f"{base.rstrip('/')}/{f['path']}")
                f["error"] = f"withdrawn, because {problem or f'{found} rows were written of {rows}'}"


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("year_partition", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("excluded_rows", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("files_written", T.LongType()),
        T.StructField("files_failed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def run_summary(spark: SparkSession, runs: list[TableRun]) -> DataFrame:
    """One row per (table, label) written or kept, plus a table total row with ``year_partition`` NULL."""
    rows = []
    for run in runs:
        labels: dict[str, list[int]] = {}
        for f in run.files:
            rec = labels.setdefault(f["year_partition"], [0, 0, 0])
            if f["error"]:
                rec[2] += 1
            else:
                rec[0] += int(f["rows"])
                rec[1] += 1
        for lab, rws in run.skipped.items():
            rec = labels.setdefault(lab, [0, 0, 0])
            rec[0] += rws
        for lab in sorted(labels):
            w, fw, ff = labels[lab]
            rows.append((run.table, lab, run.source_rows, run.excluded_rows, w, fw, ff, None))
        rows.append((run.table, None, run.source_rows, run.excluded_rows, run.rows_written,
                     sum(1 for f in run.files if not f["error"]), run.files_failed, run.passed))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def source_db_for(table: str, digests: list[dict] | None) -> tuple[str, str]:
    """Snapshot file and digest a table was scraped into, matched on the file's name.

    Award listings come from ``scrape_awards*``, notices from ``scrape_notices*``
    and both detail tables from ``scrape_details*``; with several candidates the
    last in path order is taken.  Without digests the entry is ``UNKNOWN``.
    """
    prefix = {
        "aoc_tenders": "scrape_awards",
        "tenders": "scrape_notices",
        "aoc_details": "scrape_details",
        "tender_details": "scrape_details",
    }.get(table, table)
    if not digests:
        return "", "UNKNOWN"
    cands = sorted((d for d in digests if d["path"].rsplit("/", 1)[-1].startswith(prefix)),
                   key=lambda d: d["path"])
    if not cands:
        return "", "UNKNOWN"
    best = cands[-1]
    return best["path"].rsplit("/", 1)[-1], best["sha256"]


def convert_tables(
    sources: dict[str, DataFrame],
    gazetteer: Gazetteer,
    root: str,
    *,
    tables: tuple[str, ...] = TABLE_NAMES,
    provenance: Provenance | None = None,
    options: WriteOptions = WriteOptions(),
    digests: list[dict] | None = None,
    resume: bool = True,
    raise_on_failure: bool = True,
    concurrent_tables: int = 4,
) -> list[TableRun]:
    """Convert several tables; a failing table is recorded and the others still run.

    Tables are submitted from ``concurrent_tables`` threads, so the small
    stages of one table (a profile, a footer check) overlap with the work of
    another instead of leaving cores idle; on a busy cluster the scheduler
    simply queues their tasks.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(t: str) -> TableRun:
        db, sha = source_db_for(t, digests)
        try:
            return convert_table(sources[t], SPECS[t], gazetteer, root, provenance=provenance,
                                 options=options, source_db=db, source_db_sha256=sha, resume=resume)
        except Exception as exc:  # recorded; the run goes on with the other tables
            log.exception("table %s failed", t)
            return TableRun(t, 0, 0, 0, 0, 0, {}, error=f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_tables, len(tables)))) as pool:
        runs = list(pool.map(one, tables))
    if raise_on_failure:
        bad = [r for r in runs if not r.passed]
        if bad:
            raise ConversionError("; ".join(f"{r.table}: {r.error or 'failed writes'}" for r in bad))
    return runs
