"""Aggregate jobs over curated rows: counts by year bucket and region, profiles,
skew, repeats, estimates and stray JSON keys.

Curated rows are taken from the lazy curation plan, so column pruning keeps
each scan to the columns an aggregate needs, and every aggregate is partial
on the map side before its single shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.clean import stable_sum
from lakecurate.operators import profiles as pr
from lakecurate.operators.quality import coverage
from lakecurate.operators.specs import DETAIL_TABLES, SPECS, TABLE_NAMES
from lakecurate.plans import context as ctx


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def awards_by_year_state(spark: SparkSession, root: str) -> DataFrame:
    """Award details and contract value per year bucket and region."""
    cur = ctx.curated(spark, root, "aoc_details")
    return cur.groupBy("year_partition", "state").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count("contract_value").alias("valued"),
        stable_sum("contract_value").alias("total_value"),
    )


def award_listings_by_year_state(spark: SparkSession, root: str) -> DataFrame:
    """Award listings and distinct organisations per year bucket, region and portal type."""
    cur = ctx.curated(spark, root, "aoc_tenders")
    return cur.groupBy("year_partition", "state", "portal_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("org_name").alias("organisations"),
    )


def tenders_by_year_state(spark: SparkSession, root: str) -> DataFrame:
    """Tender notices and those with a corrigendum per year bucket, region and status."""
    cur = ctx.curated(spark, root, "tenders")
    return cur.groupBy("year_partition", "state", "status").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count("corrigendum_url").alias("with_corrigendum"),
    )


def tender_fees_by_year_state(spark: SparkSession, root: str) -> DataFrame:
    """Deposits (EMD) and fees asked per year bucket, region and tender category."""
    cur = ctx.curated(spark, root, "tender_details")
    return cur.groupBy("year_partition", "state", "tender_category").agg(
        F.count(F.lit(1)).alias("tenders"),
        F.count("emd_amount").alias("with_emd"),
        stable_sum("emd_amount").alias("emd_total"),
        stable_sum("tender_fee_amount").alias("fee_total"),
    )


def partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and year label: rows and the text range of scrape times."""
    frames = []
    for t in TABLE_NAMES:
        rows = ctx.labelled(spark, root, t, keep=("scraped_at",))
        frames.append(pr.partition_profile(rows, t, label_col="label"))
    return _union(frames)


def state_coverage_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Region coverage of each curated table per year label."""
    frames = [coverage(ctx.curated(spark, root, t), t, by=("year_partition",)) for t in TABLE_NAMES]
    return _union(frames)


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table: labels, rows, the largest label and its share, for sizing files and shards."""
    return pr.skew_report(partition_profile(spark, root))


def bad_date_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each special bucket per table and their share of all labelled rows."""
    return _union([pr.bad_date_share(ctx.labelled(spark, root, t), t) for t in TABLE_NAMES])


def duplicate_internal_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids found in two or more rows of a scraped table, with copies, variants and scrape range."""
    frames = []
    for t in TABLE_NAMES:
        df = ctx.source(spark, root, t)
        frames.append(pr.duplicate_keys(df, t, row_cols=list(df.columns)))
    return _union(frames)


DUPLICATE_INTERNAL_IDS_COLUMNS = {
    "aoc_tenders": ["internal_id", "portal_type", "year", "sl_no", "aoc_date", "closing_date", "title", "ref_no",
                    "tender_id", "org_name", "detail_url", "partition_id", "scraped_at"],
    "aoc_details": ["internal_id", "tender_id", "scraped_at", "details_json"],
    "tenders": ["internal_id", "tender_id", "detail_url", "status", "organisation_name", "title",
                "reference_number", "portal_type", "serial_number", "e_published_date",
                "bid_submission_closing_date", "tender_opening_date", "corrigendum_url", "scraped_at",
                "partition_id"],
    "tender_details": ["internal_id", "tender_id", "scraped_at", "details_json"],
}

DUPLICATE_INTERNAL_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, internal_id, count(*) AS copies, "
    f"count(DISTINCT struct_pack({', '.join(c + ' := ' + c for c in cols)})) AS variants, "
    f"min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped "
    f"FROM {t} WHERE internal_id IS NOT NULL GROUP BY internal_id HAVING count(*) >= 2"
    for t, cols in DUPLICATE_INTERNAL_IDS_COLUMNS.items()
)


def approx_distinct_internal_ids(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and estimated distinct ids per scraped table, and the implied duplicate share."""
    frames = [pr.approx_distinct_keys(ctx.source(spark, root, t), t) for t in TABLE_NAMES]
    return _union(frames).select(
        "table_name", "rows", "approx_distinct",
        (1 - F.try_divide(F.col("approx_distinct"), F.col("rows"))).cast("double").alias("approx_duplicate_share"),
    )


def approx_distinct_ids_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and estimated distinct ids per curated table and year label."""
    frames = [
        pr.approx_distinct_keys(ctx.labelled(spark, root, t).withColumnRenamed("label", "year_partition"), t,
                                by=("year_partition",))
        for t in TABLE_NAMES
    ]
    return _union(frames)


def unknown_json_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of valid detail documents that no flattened column holds, with document counts."""
    frames = [pr.unknown_json_keys(ctx.source(spark, root, t), t, SPECS[t].json_keys) for t in DETAIL_TABLES]
    return _union(frames)


def rescrape_changed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per scraped table and column: among ids scraped more than once, how many changed that column."""
    frames = []
    for t in TABLE_NAMES:
        df = ctx.source(spark, root, t)
        frames.append(pr.changed_columns(df, t, columns=DUPLICATE_INTERNAL_IDS_COLUMNS[t][1:]))
    return _union(frames)


RESCRAPE_CHANGED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, c.column_name, "
    f"CAST(count(*) FILTER (WHERE c.changed) AS BIGINT) AS changed_ids, CAST(count(*) AS BIGINT) AS repeated_ids "
    f"FROM (SELECT internal_id, count(*) AS n, "
    + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}, count({c}) AS c_{c}" for c in cols[1:])
    + f" FROM {t} WHERE internal_id IS NOT NULL GROUP BY internal_id HAVING count(*) >= 2) k, "
    f"LATERAL (VALUES "
    + ", ".join(f"('{c}', coalesce(lo_{c} <> hi_{c} OR (c_{c} > 0 AND c_{c} < n), false))" for c in cols[1:])
    + ") c(column_name, changed) GROUP BY c.column_name"
    for t, cols in DUPLICATE_INTERNAL_IDS_COLUMNS.items()
)
