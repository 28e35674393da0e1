"""Jobs that write, read and audit curated trees.

Each job converts the scraped tables at ``root`` into a tree under the
session's shared checkpoint folder (reusing one tree per application where
the job only reads it) and returns a DataFrame describing the result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators import integrity as ig
from lakecurate.operators.specs import SPECS, TABLE_NAMES
from lakecurate.plans import context as ctx
from lakecurate.plans.convert import ConversionError, TableRun, convert_table, run_summary
from lakecurate.session import stored, work_folder
from lakecurate.sources import curated_tree as tree
from lakecurate.sources.byte_ranges import fetch_rows, row_group_index
from lakecurate.sources.curated_writer import WriteOptions
from lakecurate.sources.reports import read_json_report, write_json_report
from lakecurate.sources.recompress import file_order_check, recompress_tree as recompress_files

log = logging.getLogger(__name__)

ORDERED = WriteOptions(order_rows=True)


class ChecksumError(RuntimeError):
    """A snapshot file does not match its listed SHA-256 digest."""


class RebuildError(RuntimeError):
    """A rebuilt tree differs from its baseline."""


def _convert_one(spark: SparkSession, root: str, table: str, options: WriteOptions = WriteOptions()) -> tuple[str, object]:
    out = work_folder(spark, f"convert-{table}")
    spec = SPECS[table]
    db, sha = ctx.source_db_for_table(spark, root, table)
    run = convert_table(ctx.source(spark, root, table, with_position=True), spec, ctx.gazetteer(spark, root), out,
                        provenance=ctx.provenance(), options=options, source_db=db, source_db_sha256=sha)
    if not run.passed:
        raise ConversionError(f"{table}: {run.error}")
    return out, run


def convert_aoc_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Curated award listings, written by year label and read back from the tree."""
    out, _ = _convert_one(spark, root, "aoc_tenders")
    return tree.read_curated(spark, out, "aoc_tenders")


def convert_aoc_details(spark: SparkSession, root: str) -> DataFrame:
    """Curated award details (flattened JSON beside the verbatim text), written and read back."""
    out, _ = _convert_one(spark, root, "aoc_details")
    return tree.read_curated(spark, out, "aoc_details")


def convert_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Curated tender notices with parsed dates, written and read back."""
    out, _ = _convert_one(spark, root, "tenders")
    return tree.read_curated(spark, out, "tenders")


def convert_tender_details(spark: SparkSession, root: str) -> DataFrame:
    """Curated tender details (21 flattened fields), written and read back."""
    out, _ = _convert_one(spark, root, "tender_details")
    return tree.read_curated(spark, out, "tender_details")


DEFAULT_SLICE_LABEL = "unparsed"


def partition_slice(spark: SparkSession, root: str, label: str = DEFAULT_SLICE_LABEL) -> DataFrame:
    """Curated tender notices of one year label, read from that label's folder only."""
    out, _ = _convert_one(spark, root, "tenders")
    return tree.read_curated(spark, out, "tenders", labels=(label,))


def read_curated_tree(spark: SparkSession, root: str, table: str = "aoc_tenders") -> DataFrame:
    """One curated table read back from a four-table tree, year label restored from folders."""
    out, _ = ctx.converted_tree(spark, root)
    return tree.read_curated(spark, out, table)


def verify_source_checksums(spark: SparkSession, root: str) -> DataFrame:
    """One status per listed snapshot file: 'ok', 'mismatch' or 'missing'."""
    return ig.verify_checksums(ctx.source(spark, root, "checksum_lines"),
                               ig.blob_digests(ctx.source(spark, root, "source_blobs")))


VERIFY_SOURCE_CHECKSUMS_SQL = """
WITH l AS (
    SELECT list_name, line_no, trim(regexp_replace(line, '\\r$', '')) AS t FROM checksum_lines
), f AS (
    SELECT list_name, line_no, string_split_regex(t, '\\s+') AS p FROM l
    WHERE t <> '' AND NOT starts_with(t, '#')
), listed AS (
    SELECT list_name, regexp_replace(p[2], '^\\*', '') AS file_name, arg_min(lower(p[1]), line_no) AS expected
    FROM f WHERE len(p) >= 2 GROUP BY ALL
), files AS (
    SELECT regexp_extract(path, '([^/]+)$', 1) AS file_name, sha256(content) AS actual FROM source_blobs
)
SELECT list_name, file_name, expected,
       coalesce(max(actual) FILTER (WHERE actual = expected), min(actual)) AS actual,
       CASE WHEN coalesce(max(actual) FILTER (WHERE actual = expected), min(actual)) IS NULL THEN 'missing'
            WHEN max(actual) FILTER (WHERE actual = expected) IS NOT NULL THEN 'ok' ELSE 'mismatch' END AS status
FROM listed LEFT JOIN files USING (file_name)
GROUP BY list_name, file_name, expected"""


def file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Size and SHA-256 of every snapshot file."""
    return ig.blob_digests(ctx.source(spark, root, "source_blobs"))


FILE_DIGESTS_SQL = "SELECT path, CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS sha256 FROM source_blobs"


def checked_sources(spark: SparkSession, root: str, *, force: bool = False, skip: bool = False) -> DataFrame | None:
    """Verify the snapshot checksums before a conversion.

    A mismatch raises unless ``force``; a missing file only warns; ``skip``
    leaves the check out.
    """
    if skip:
        return None
    status = verify_source_checksums(spark, root).collect()
    bad = [r for r in status if r["status"] == "mismatch"]
    for r in status:
        if r["status"] == "missing":
            log.warning("listed snapshot %s is missing", r["file_name"])
    if bad and not force:
        raise ChecksumError("checksum mismatch: " + ", ".join(r["file_name"] for r in bad))
    for r in bad:
        log.warning("snapshot %s differs from its listed digest", r["file_name"])
    return spark.createDataFrame(status)


def convert_run_summary(spark: SparkSession, root: str, *, force: bool = True, skip_checksums: bool = False,
                        summary_path: str | None = None) -> DataFrame:
    """Convert all four tables after the checksum check; one row per table label and per table.

    A forced run reports snapshots that differ from their listed digest and goes
    on; any other stops before it writes.  Labels that could not be written are
    counted in ``files_failed`` and make their table's total row fail.
    """
    checked_sources(spark, root, force=force, skip=skip_checksums)
    out, runs = ctx.converted_tree(spark, root, raise_on_failure=False)
    write_json_report(summary_path or f"{out}/_reports/run_summary.json", ctx.run_summary_document(runs))
    return run_summary(spark, runs)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Curated Parquet files with table, year label and size."""
    out, _ = ctx.converted_tree(spark, root)
    return tree.file_inventory(spark, out)


def footer_metadata_scan(spark: SparkSession, root: str) -> DataFrame:
    """Footer entries and row count of every curated file, without reading rows."""
    out, _ = ctx.converted_tree(spark, root)
    return tree.footer_scan(spark, out)


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every curated file with table, label, rows, size, SHA-256 and footer entries; also written as JSON with totals."""
    out, _ = ctx.converted_tree(spark, root)
    return write_manifest(spark, out, work_folder(spark, "manifest"))


def write_manifest(spark: SparkSession, out: str, folder: str) -> DataFrame:
    """Write the manifest of a tree under ``folder``: a JSON line per file in ``files``, and ``totals.json``.

    Right after a conversion no file is read again, since its writer recorded what
    the manifest says.  Only files changed since are read.
    """
    recorded = stored(tree.recorded_files(spark, out), "recorded")
    changed = recorded.filter("sha256 IS NULL").select("path", "table_name", "year_partition", "size_bytes")
    manifest = recorded.filter("sha256 IS NOT NULL")
    if not changed.isEmpty():
        manifest = stored(manifest.unionByName(manifest_of(spark, out, changed)), "manifest")
    manifest.write.json(f"{folder}/files")
    totals = [r.asDict() for r in ig.manifest_totals(manifest).collect()]
    write_json_report(f"{folder}/totals.json", {"as_of": ctx.RUN_TIMESTAMP, "source_url": ctx.SOURCE_URL, "totals": totals})
    return manifest


def manifest_of(spark: SparkSession, out: str, inventory: DataFrame | None = None) -> DataFrame:
    """The manifest of a tree, or of the files of an ``inventory``, read from the files themselves."""
    inv = inventory if inventory is not None else tree.file_inventory(spark, out)
    footers = tree.footer_scan(spark, out, inv)
    digests = tree.file_digests(spark, out, inv).select("path", "sha256")
    return inv.join(footers, "path").join(digests, "path").select(
        "path", "table_name", "year_partition", "rows", "size_bytes", "sha256", "kv_metadata"
    )


def manifest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and bytes of the tree per table and overall."""
    return ig.manifest_totals(build_manifest(spark, root))


def dataset_envelope_check(spark: SparkSession, root: str) -> DataFrame:
    """File count and total bytes of the tree against the default inclusive bounds."""
    return ig.envelope_check(build_manifest(spark, root))


def provenance_footers(spark: SparkSession, root: str) -> DataFrame:
    """The provenance entries of every file, with the footer row count checked against real rows."""
    out, _ = ctx.converted_tree(spark, root)
    return provenance_of(spark, out)


def actual_rows_per_file(spark: SparkSession, out: str) -> DataFrame:
    """Rows read from each curated file (``path`` relative to ``out``); damaged files give those that can be read, or no row."""
    frames = []
    base = out.rstrip("/")
    for t in TABLE_NAMES:
        if not tree.list_tree(out, (t,)):
            continue
        df = tree.read_curated(spark, out, t, with_path=True, skip_damaged=True)
        frames.append(df.groupBy("_file_path").agg(F.count(F.lit(1)).alias("actual_rows")))
    if not frames:
        return spark.createDataFrame([], "path string, actual_rows long")
    from functools import reduce
    allf = reduce(lambda a, b: a.unionByName(b), frames)
    rel = F.regexp_extract(F.col("_file_path"), r"([^/]+/year=[^/]+/[^/]+)$", 1)
    return allf.select(rel.alias("path"), "actual_rows").where(F.lit(base) != "")


def provenance_of(spark: SparkSession, out: str) -> DataFrame:
    footers = tree.footer_scan(spark, out)
    actual = actual_rows_per_file(spark, out)
    kv = F.col("kv_metadata")
    return footers.join(actual, "path", "left").select(
        "path",
        kv["source_table"].alias("source_table"),
        kv["year_partition"].alias("year_partition"),
        kv["row_count"].alias("row_count"),
        kv["scraped_at_min"].alias("scraped_at_min"),
        kv["scraped_at_max"].alias("scraped_at_max"),
        F.coalesce(kv["row_count"] == F.col("actual_rows").cast("string"), F.lit(False)).alias("rows_match"),
    )


def verify_footers_against_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per file: footer row count and label against the rows read and the folder label."""
    out, _ = ctx.converted_tree(spark, root)
    return footer_check_of(spark, out)


def footer_check_of(spark: SparkSession, out: str) -> DataFrame:
    inv = tree.file_inventory(spark, out)
    footers = tree.footer_scan(spark, out, inv)
    actual = actual_rows_per_file(spark, out)
    kv = F.col("kv_metadata")
    footer_rows = kv["row_count"].try_cast("long")
    j = inv.join(footers, "path", "left").join(actual, "path", "left")
    label_ok = F.coalesce(kv["year_partition"] == F.col("year_partition"), F.lit(False))
    return j.select(
        "path",
        footer_rows.alias("footer_rows"),
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
        label_ok.alias("label_ok"),
        (F.coalesce(footer_rows == F.coalesce(F.col("actual_rows"), F.lit(0)), F.lit(False)) & label_ok).alias(
            "passed"),
    )


def verify_manifest_digests(spark: SparkSession, root: str) -> DataFrame:
    """Re-hash the tree and compare every file with the manifest taken after conversion."""
    out, _ = ctx.converted_tree(spark, root)
    manifest = write_manifest(spark, out, work_folder(spark, "manifest")).select("path", "size_bytes", "sha256")
    current = tree.file_digests(spark, out)
    return ig.verify_against_manifest(manifest, current)


def layout_for_range_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write a tree whose row groups hold one state each, with an index of their byte ranges, and read every state back by these.

    One row per table, label and state with its rows, row groups and bytes.
    """
    out, _ = ctx.converted_tree(spark, root, options=WriteOptions(row_groups_by="state"), fresh=True)
    index = stored(row_group_index(spark, out, "state"), "range-index")
    keys = ["table_name", "year_partition", "value"]
    held = index.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.count("*").alias("row_groups"), F.sum("length").alias("bytes"))
    fetched = fetch_rows(index, out, "state").groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.sum("rows_read_back").alias("rows_read_back"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return held.join(fetched, same).select("table_name", "year_partition", F.col("value").alias("state"), "rows", "row_groups", "bytes", "rows_read_back")


def deterministic_file_order(spark: SparkSession, root: str) -> DataFrame:
    """Award listings written with rows ordered by key; per file, whether the order holds."""
    out, _ = _convert_one(spark, root, "aoc_tenders", ORDERED)
    inv = tree.file_inventory(spark, out)
    return file_order_check(spark, out, inventory=inv).join(inv.select("path", "year_partition"), "path").select(
        "path", "year_partition", "rows", "ordered")


def baseline_digests(spark: SparkSession, out: str) -> DataFrame:
    """``path, table_name, year_partition, shard, sha256`` of every file of a tree."""
    inv = tree.file_inventory(spark, out)
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    shard = F.when(name.endswith("data.parquet"), F.lit(0)).otherwise(
        F.regexp_extract(name, r"data-(\d+)-of-", 1).try_cast("int"))
    return tree.file_digests(spark, out, inv).join(inv, "path").select(
        "path", "table_name", "year_partition", shard.alias("shard"), "sha256")


def capture_baseline_digests(spark: SparkSession, root: str) -> DataFrame:
    """Convert with ordered rows and a fixed run timestamp; record every file's digest as a baseline."""
    out, _ = ctx.converted_tree(spark, root, options=ORDERED)
    base = baseline_digests(spark, out)
    return stored(base, "baseline")


def reproduce_and_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild from scratch in a fresh folder and compare digests with the captured baseline; any difference raises."""
    baseline = capture_baseline_digests(spark, root)
    rebuilt, _ = ctx.converted_tree(spark, root, options=ORDERED, fresh=True)
    return require_same(ig.digest_diff(baseline, baseline_digests(spark, rebuilt)))


def require_same(diff: DataFrame) -> DataFrame:
    """The diff of two trees, or ``RebuildError`` if a file was changed, added or removed."""
    diff = stored(diff, "diff")
    other = diff.filter("status != 'same'")
    if not other.isEmpty():
        shown = ", ".join(f"{r.table_name}/{r.year_partition} {r.status}" for r in other.limit(5).collect())
        raise RebuildError(f"{other.count()} files differ from the baseline, such as {shown}")
    return diff


def recompress_tree(spark: SparkSession, root: str, codec: str = "zstd", level: int = 3) -> DataFrame:
    """Convert a tree of its own, then rewrite every file under ``codec``/``level`` in place."""
    out, _ = ctx.converted_tree(spark, root, fresh=True)
    return stored(recompress_files(spark, out, codec, level), "recompress")


def compression_report(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of a tree's files before and after rewriting them uncompressed, per file and in total."""
    out, _ = ctx.converted_tree(spark, root, fresh=True)
    before = stored(tree.file_inventory(spark, out), "inventory-before")
    recompress_files(spark, out, "none").collect()
    after = tree.file_inventory(spark, out)
    return ig.compression_report(before, after)


def resume_report(spark: SparkSession, root: str, tree_root: str,
                  tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Resume a stopped conversion in ``tree_root``; one row per final (table, label).

    Labels whose files were all committed are left as they are ('skipped');
    the others are written ('written').  Running it again reports every label
    'skipped'.
    """
    runs = ctx.convert_into(spark, root, tree_root, tables=tables, resume=True)
    return spark.createDataFrame(label_actions(runs), "table_name string, year_partition string, action string, rows long")


def label_actions(runs: list[TableRun]) -> list[tuple[str, str, str, int]]:
    """Table, label, what a run did with it ('skipped', 'written' or 'failed'), and the rows it holds now."""
    actions = []
    for run in runs:
        actions += [(run.table, label, "skipped", int(n)) for label, n in run.skipped.items()]
        for label in sorted({f["year_partition"] for f in run.files}):
            files = [f for f in run.files if f["year_partition"] == label]
            failed = any(f["error"] for f in files)
            actions.append((run.table, label, "failed" if failed else "written", 0 if failed else sum(int(f["rows"]) for f in files)))
    return actions


def conversion_attempt(spark: SparkSession, root: str, tree_root: str, number: int) -> DataFrame:
    """Convert what ``tree_root`` lacks, going on past labels that cannot be written.

    One row per table label with what this run did; ``run_passed`` is false on
    all of them if any label failed.  The run's summary is written as JSON
    either way.  A table that failed as a whole raises.
    """
    runs = ctx.convert_into(spark, root, tree_root, raise_on_failure=False)
    write_json_report(f"{tree_root}/_reports/run_summary_{number}.json", ctx.run_summary_document(runs))
    lost = [r for r in runs if r.error and not r.files_failed]
    if lost:
        raise ConversionError("; ".join(f"{r.table}: {r.error}" for r in lost))
    passed = all(r.passed for r in runs)
    return spark.createDataFrame([(number, *action, passed) for action in label_actions(runs)],
                                 "run int, table_name string, year_partition string, action string, rows long, run_passed boolean")


RECONVERT_TABLE = "tenders"
RECONVERT_LABELS = ("unparsed", "2019", "1850")


def reconvert_forced(spark: SparkSession, root: str, table: str = RECONVERT_TABLE,
                     labels: tuple[str, ...] = RECONVERT_LABELS) -> DataFrame:
    """Rewrite chosen labels of a converted table from the source; one row per label in the tree."""
    tree_root, _ = ctx.converted_tree(spark, root, fresh=True)
    return reconvert_labels(spark, root, tree_root, table, labels)


def reconvert_labels(spark: SparkSession, root: str, tree_root: str, table: str,
                     labels: tuple[str, ...]) -> DataFrame:
    spec = SPECS[table]
    db, sha = ctx.source_db_for_table(spark, root, table)
    run = convert_table(ctx.source(spark, root, table, with_position=True), spec, ctx.gazetteer(spark, root),
                        tree_root, provenance=ctx.provenance(), source_db=db, source_db_sha256=sha,
                        force_labels=tuple(labels))
    if run.files_failed:
        raise ConversionError(f"{table}: {run.files_failed} files failed")
    rewritten = {f["year_partition"] for f in run.files if not f["error"]}
    footers = tree.footer_scan(spark, tree_root, tree.file_inventory(spark, tree_root, (table,)))
    inv = tree.file_inventory(spark, tree_root, (table,))
    per_label = inv.join(footers, "path").groupBy("year_partition").agg(F.sum("rows").cast("long").alias("rows"))
    flag = F.col("year_partition").isin(*sorted(rewritten)) if rewritten else F.lit(False)
    return per_label.select("year_partition", "rows", flag.alias("rewritten"))


def sharded_skewed_partition_write(spark: SparkSession, root: str, table: str = "aoc_details",
                                   shards_for_largest: int = 4) -> DataFrame:
    """Write a table whose largest label is split into shards; check the manifest and a rerun agree.

    One row per label: shards, files, rows written, rows listed by the
    manifest footers, and whether a rerun skipped the label as complete.
    """
    from lakecurate.plans.convert import profile_source

    src = ctx.source(spark, root, table, with_position=True)
    prof = profile_source(src, SPECS[table])
    largest = max(prof["label_rows"].values()) if prof["label_rows"] else 1
    rows_per_file = max(1, -(-largest // max(1, shards_for_largest)))
    out, run = _convert_one(spark, root, table, WriteOptions(rows_per_file=rows_per_file))
    db, sha = ctx.source_db_for_table(spark, root, table)
    rerun = convert_table(src, SPECS[table], ctx.gazetteer(spark, root), out, provenance=ctx.provenance(),
                          options=WriteOptions(rows_per_file=rows_per_file), source_db=db, source_db_sha256=sha)
    rows = []
    for lab in sorted(run.label_rows):
        files = [f for f in run.files if f["year_partition"] == lab and not f["error"]]
        rows.append((table, lab, files[0]["shards"] if files else 0, len(files),
                     sum(int(f["rows"]) for f in files), lab in rerun.skipped and not rerun.files))
    written = spark.createDataFrame(
        rows, "table_name string, year_partition string, shards int, files long, rows long, rerun_skipped boolean")
    listed = manifest_of(spark, out).groupBy("year_partition").agg(F.sum("rows").cast("long").alias("manifest_rows"))
    return written.join(listed, "year_partition", "left").select(
        "table_name", "year_partition", "shards", "files", "rows", "manifest_rows", "rerun_skipped")


def json_report_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the run summary, quality report and manifest as nested JSON documents; list them."""
    from lakecurate.plans import validate as v

    out = work_folder(spark, "reports")
    tree_root = f"{out}/tree"
    runs = ctx.convert_into(spark, root, tree_root)
    docs = {"run_summary": ctx.run_summary_document(runs)}
    report = v.quality_report(spark, ctx.sources(spark, root), tree_root, with_details=True).collect()
    docs["data_quality"] = v.quality_document(report, as_of=ctx.RUN_TIMESTAMP, source_url=ctx.SOURCE_URL,
                                              parquet_root="tree", sample_size=100)
    files = manifest_of(spark, tree_root).collect()
    docs["manifest"] = manifest_document(files)
    rows = []
    for name, doc in docs.items():
        path = write_json_report(f"{out}/{name}.json", doc)
        text = __import__("json").dumps(read_json_report(path), sort_keys=True)
        rows.append((name, path, len(text), text))
    return spark.createDataFrame(rows, "document string, path string, chars long, content string")


def manifest_document(files: list) -> dict:
    """The manifest as one nested document: totals, tables and one entry per file."""
    entries = sorted(({"path": r["path"], "table": r["table_name"], "year": r["year_partition"],
                       "rows": r["rows"], "size_bytes": r["size_bytes"], "sha256": r["sha256"],
                       "kv_metadata": dict(r["kv_metadata"] or {}), "source_table": r["table_name"]}
                      for r in files), key=lambda e: e["path"])
    return {
        "as_of": ctx.RUN_TIMESTAMP, "source_url": ctx.SOURCE_URL, "parquet_root": "tree",
        "partition_count": len(entries), "total_rows": sum(int(e["rows"] or 0) for e in entries),
        "total_size_bytes": sum(int(e["size_bytes"] or 0) for e in entries),
        "tables": sorted({e["table"] for e in entries}), "partitions": entries,
    }
