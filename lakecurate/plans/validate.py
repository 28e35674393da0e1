"""Validation of a curated tree against its sources.

Four checks per table, each one aggregate over the tree or the source:
row counts (source after exclusion against rows in the files), key
uniqueness, region coverage (diagnostic, never gates) and, for detail tables,
a JSON round trip of a fixed-size sample.  A table passes when no gating
check is false and it has files; the run passes when every table does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.operators import quality as qc
from lakecurate.operators.curate import exclude_sentinels
from lakecurate.operators.specs import SPECS, TABLE_NAMES
from lakecurate.session import stored
from lakecurate.sources.curated_tree import list_tree, read_curated


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count_reconciliation(spark: SparkSession, sources: dict[str, DataFrame], tree: str,
                             tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """``table_name, source_rows, parquet_rows, passed`` (a table with no files has 0 rows)."""
    frames = []
    for t in tables:
        src = exclude_sentinels(sources[t], SPECS[t]).select(F.lit(1).alias("_src"), F.lit(0).alias("_cur"))
        cur = read_curated(spark, tree, t).select(F.lit(0).alias("_src"), F.lit(1).alias("_cur"))
        counts = src.unionByName(cur).agg(
            F.sum("_src").cast("long").alias("source_rows"), F.sum("_cur").cast("long").alias("parquet_rows"))
        frames.append(counts.select(
            F.lit(t).alias("table_name"),
            F.coalesce(F.col("source_rows"), F.lit(0)).alias("source_rows"),
            F.coalesce(F.col("parquet_rows"), F.lit(0)).alias("parquet_rows"),
            (F.coalesce(F.col("source_rows"), F.lit(0)) == F.coalesce(F.col("parquet_rows"), F.lit(0))).alias("passed"),
        ))
    return _union(frames)


def key_uniqueness(spark: SparkSession, tree: str, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    return _union([qc.key_uniqueness(read_curated(spark, tree, t), t) for t in tables])


def state_coverage(spark: SparkSession, tree: str, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    return _union([qc.coverage(read_curated(spark, tree, t), t) for t in tables])


def json_round_trip(spark: SparkSession, tree: str, *, sample_size: int | None = 100, seed: int = 0,
                    tables: tuple[str, ...] = ("aoc_details", "tender_details")) -> DataFrame:
    """Round trip of each detail table; ``sample_size`` None checks every row."""
    frames = []
    for t in tables:
        cur = read_curated(spark, tree, t)
        if sample_size is None:
            frames.append(qc.round_trip(cur, SPECS[t], rows_name="rows"))
        else:
            sample = qc.fixed_size_sample(cur, sample_size, seed)
            frames.append(qc.round_trip(sample, SPECS[t], rows_name="sample_size"))
    return _union(frames)


def mismatch_examples(spark: SparkSession, tree: str, limit: int = 5,
                      tables: tuple[str, ...] = ("aoc_details", "tender_details")) -> DataFrame:
    return _union([qc.mismatch_examples(read_curated(spark, tree, t), SPECS[t], limit) for t in tables])


def _details(*cols: str):
    return F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])


def quality_report(spark: SparkSession, sources: dict[str, DataFrame], tree: str, *,
                   tables: tuple[str, ...] = TABLE_NAMES, sample_size: int = 100, seed: int = 0,
                   with_details: bool = False) -> DataFrame:
    """One row per (table, check): ``table_name, check_name, passed, table_passed, overall_passed``.

    Row count, key uniqueness and coverage of a table come from one aggregate
    over its curated files (and one count over its source), not three scans.
    With ``with_details`` a ``details`` map holds each check's figures (rows,
    distinct keys, coverage fraction, sample and mismatch counts).
    """
    present = {t for _, t, _, _ in list_tree(tree, tables)}
    curated_stats = _union([
        read_curated(spark, tree, t).agg(
            F.count(F.lit(1)).alias("parquet_rows"),
            F.count_distinct("internal_id").alias("distinct"),
            F.count("state").alias("non_null"),
        ).select(F.lit(t).alias("table_name"), "*")
        for t in tables
    ])
    source_stats = _union([
        exclude_sentinels(sources[t], SPECS[t]).agg(F.count(F.lit(1)).alias("source_rows"))
        .select(F.lit(t).alias("table_name"), "source_rows")
        for t in tables
    ])
    stats = curated_stats.join(source_stats, "table_name")
    fraction = F.coalesce(F.round(F.try_divide(F.col("non_null"), F.col("parquet_rows")), 4), F.lit(0.0))
    checks = F.array(
        F.struct(F.lit("row_count").alias("check_name"),
                 (F.col("source_rows") == F.col("parquet_rows")).alias("passed"),
                 F.create_map(F.lit("source_rows"), F.col("source_rows").cast("string"),
                              F.lit("parquet_rows"), F.col("parquet_rows").cast("string")).alias("details")),
        F.struct(F.lit("primary_key_unique").alias("check_name"),
                 (F.col("distinct") == F.col("parquet_rows")).alias("passed"),
                 F.create_map(F.lit("distinct"), F.col("distinct").cast("string"),
                              F.lit("total"), F.col("parquet_rows").cast("string")).alias("details")),
        F.struct(F.lit("state_population").alias("check_name"), F.lit(None).cast("boolean").alias("passed"),
                 F.create_map(F.lit("non_null"), F.col("non_null").cast("string"),
                              F.lit("total"), F.col("parquet_rows").cast("string"),
                              F.lit("fraction"), fraction.cast("double").cast("string")).alias("details")),
    )
    report = stats.select("table_name", F.explode(checks).alias("c")).select("table_name", "c.*")
    detail = tuple(t for t in tables if SPECS[t].json_fields)
    if detail:
        report = report.unionByName(json_round_trip(spark, tree, sample_size=sample_size, seed=seed,
                                                    tables=detail).select(
            "table_name", F.lit("json_round_trip").alias("check_name"), "passed",
            _details("sample_size", "clean_rows", "total_mismatches").alias("details")))
    no_files = F.when(F.col("table_name").isin(*present), F.lit(False)).otherwise(F.lit(True)) if present \
        else F.lit(True)
    report = stored(report, "quality")  # a few rows, used several times below
    verdicts = qc.overall(report.withColumn("_no_files", no_files))
    if not with_details:
        return verdicts
    return verdicts.join(report.select("table_name", "check_name", "details"), ["table_name", "check_name"])


def quality_document(report_rows: list, *, as_of: str, source_url: str, parquet_root: str,
                     sample_size: int) -> dict:
    """The quality report as one nested document: run, then tables, then checks."""
    tables: dict[str, dict] = {}
    overall = True
    for r in report_rows:
        t = tables.setdefault(r["table_name"], {"table": r["table_name"], "passed": r["table_passed"], "checks": {}})
        check = {k: v for k, v in sorted((r["details"] or {}).items())} if "details" in r.asDict() else {}
        check["passed"] = r["passed"]
        t["checks"][r["check_name"]] = check
        overall = overall and bool(r["overall_passed"])
    return {"as_of": as_of, "source_url": source_url, "parquet_root": parquet_root, "sample_size": sample_size,
            "overall_passed": overall, "tables": [tables[k] for k in sorted(tables)]}
