"""Command-line entry: convert, validate and manifest a tree.

    spark-submit lakecurate/plans/cli.py convert  --source ROOT --tree TREE [--force] [--skip-checksums]
    spark-submit lakecurate/plans/cli.py validate --source ROOT --tree TREE [--tables t1,t2] [--sample 100]
    spark-submit lakecurate/plans/cli.py manifest --tree TREE --out manifest.json

(``python -m lakecurate.plans.cli ...`` does the same with a local session.)

Each command writes its JSON report and exits non-zero when the run, the
quality report or the tree fails its checks.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakecurate.operators.specs import TABLE_NAMES
from lakecurate.plans import context as ctx
from lakecurate.plans import tree_jobs
from lakecurate.plans import validate as v
from lakecurate.session import RECOMMENDED_CONF
from lakecurate.sources.curated_writer import WriteOptions, utc_seconds
from lakecurate.sources.reports import write_json_report


def _tables(text: str | None) -> tuple[str, ...]:
    if not text:
        return TABLE_NAMES
    names = tuple(t.strip() for t in text.split(",") if t.strip())
    unknown = [t for t in names if t not in TABLE_NAMES]
    if unknown:
        raise SystemExit(f"unknown tables: {unknown}")
    return names


def convert(spark: SparkSession, args) -> int:
    tree_jobs.checked_sources(spark, args.source, force=args.force, skip=args.skip_checksums)
    options = WriteOptions(level=args.level, rows_per_file=args.rows_per_file or None, order_rows=args.ordered)
    runs = ctx.convert_into(spark, args.source, args.tree, options=options, tables=_tables(args.tables),
                            run_timestamp=args.run_timestamp or utc_seconds(), resume=not args.no_resume,
                            raise_on_failure=False)
    write_json_report(args.report or f"{args.tree.rstrip('/')}/_reports/run_summary.json",
                      ctx.run_summary_document(runs))
    return 0 if all(r.passed for r in runs) else 1


def validate(spark: SparkSession, args) -> int:
    tables = _tables(args.tables)
    report = v.quality_report(spark, ctx.sources(spark, args.source), args.tree, tables=tables,
                              sample_size=args.sample, with_details=True).collect()
    doc = v.quality_document(report, as_of=utc_seconds(), source_url=ctx.SOURCE_URL, parquet_root=args.tree,
                             sample_size=args.sample)
    write_json_report(args.report or f"{args.tree.rstrip('/')}/_reports/data_quality.json", doc)
    return 0 if doc["overall_passed"] else 1


def manifest(spark: SparkSession, args) -> int:
    files = tree_jobs.manifest_of(spark, args.tree).collect()
    doc = tree_jobs.manifest_document(files)
    write_json_report(args.out, doc)
    unreadable = [r["path"] for r in files if "_read_error" in dict(r["kv_metadata"] or {})]
    return 1 if unreadable or not files else 0


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="lakecurate")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("convert")
    c.add_argument("--source", required=True)
    c.add_argument("--tree", required=True)
    c.add_argument("--tables")
    c.add_argument("--force", action="store_true", help="convert even if a snapshot digest mismatches")
    c.add_argument("--skip-checksums", action="store_true")
    c.add_argument("--no-resume", action="store_true")
    c.add_argument("--level", type=int, default=3)
    c.add_argument("--rows-per-file", type=int, default=4_000_000)
    c.add_argument("--ordered", action="store_true", help="order rows by key for reproducible bytes")
    c.add_argument("--run-timestamp")
    c.add_argument("--report")
    val = sub.add_parser("validate")
    val.add_argument("--source", required=True)
    val.add_argument("--tree", required=True)
    val.add_argument("--tables")
    val.add_argument("--sample", type=int, default=100)
    val.add_argument("--report")
    m = sub.add_parser("manifest")
    m.add_argument("--tree", required=True)
    m.add_argument("--out", required=True)
    args = p.parse_args(argv)
    builder = SparkSession.builder.appName(f"lakecurate-{args.command}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return {"convert": convert, "validate": validate, "manifest": manifest}[args.command](spark, args)


if __name__ == "__main__":
    sys.exit(main())
