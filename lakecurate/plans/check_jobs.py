"""Ready-made validation jobs over a tree converted from the sources at ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecurate.operators import quality as qc
from lakecurate.plans import context as ctx
from lakecurate.plans import validate as v
from lakecurate.sources.reports import write_json_report


def row_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Source rows after exclusion against rows in the curated files, per table."""
    tree, _ = ctx.converted_tree(spark, root)
    return v.row_count_reconciliation(spark, ctx.sources(spark, root), tree)


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Whether internal_id is unique across all partitions of each curated table."""
    tree, _ = ctx.converted_tree(spark, root)
    return v.key_uniqueness(spark, tree)


def state_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows carrying a region, as a count and a four-place fraction."""
    tree, _ = ctx.converted_tree(spark, root)
    return v.state_coverage(spark, tree)


def json_round_trip_sample(spark: SparkSession, root: str, sample_size: int = 100) -> DataFrame:
    """JSON round trip over a fixed-size sample of each curated detail table."""
    tree, _ = ctx.converted_tree(spark, root)
    return v.json_round_trip(spark, tree, sample_size=sample_size)


def json_round_trip_full(spark: SparkSession, root: str) -> DataFrame:
    """JSON round trip over every curated detail row."""
    tree, _ = ctx.converted_tree(spark, root)
    return v.json_round_trip(spark, tree, sample_size=None)


def round_trip_mismatch_examples(spark: SparkSession, root: str) -> DataFrame:
    """Up to five curated detail rows per table whose fields disagree with their raw JSON."""
    tree, _ = ctx.converted_tree(spark, root)
    return v.mismatch_examples(spark, tree)


ROUND_TRIP_MISMATCH_EXAMPLES_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS internal_id, "
    "CAST(NULL AS VARCHAR) AS raw_json, CAST(NULL AS VARCHAR[]) AS failing_columns WHERE false"
)


def validate_quality_report(spark: SparkSession, root: str, *, report_path: str | None = None) -> DataFrame:
    """All checks, one row per table and check, with table and run verdicts; also written as JSON."""
    tree, _ = ctx.converted_tree(spark, root)
    report = v.quality_report(spark, ctx.sources(spark, root), tree, with_details=True)
    rows = report.collect()
    doc = v.quality_document(rows, as_of=ctx.RUN_TIMESTAMP, source_url=ctx.SOURCE_URL, parquet_root=tree,
                             sample_size=100)
    write_json_report(report_path or f"{tree}/_reports/data_quality.json", doc)
    return spark.createDataFrame(rows, report.schema).select(
        "table_name", "check_name", "passed", "table_passed", "overall_passed")


def fixed_size_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) curated award detail rows, reproducible for a seed."""
    return qc.fixed_size_sample(ctx.curated(spark, root, "aoc_details"), n, seed)
