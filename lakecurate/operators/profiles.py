"""Profiles of scraped and curated tables: labels, skew, repeats, odd values.

All are grouped aggregates with map-side partial aggregation, so even a label
or key holding a third of a table is counted without gathering its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.functions.json_text import json_valid_object

SPECIAL_BUCKETS = ("unparsed", "pre_2000", "future_typo")


def partition_profile(rows: DataFrame, table: str, label_col: str = "year_partition",
                      scraped_col: str = "scraped_at") -> DataFrame:
    """``table_name, year_partition, rows, scraped_at_min, scraped_at_max`` per label (text min/max)."""
    return rows.groupBy(F.col(label_col).alias("year_partition")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(scraped_col).alias("scraped_at_min"),
        F.max(scraped_col).alias("scraped_at_max"),
    ).select(F.lit(table).alias("table_name"), "year_partition", "rows", "scraped_at_min", "scraped_at_max")


def skew_report(profile: DataFrame) -> DataFrame:
    """Per table: labels with rows, total rows, the largest label (ties: smallest text) and its share."""
    return profile.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("rows").cast("long").alias("total"),
        F.min_by("year_partition", F.struct((-F.col("rows")).alias("r"), F.col("year_partition"))).alias(
            "largest_label"
        ),
        F.max("rows").cast("long").alias("largest_rows"),
    ).select(
        "table_name", "partitions", "total", "largest_label", "largest_rows",
        F.try_divide(F.col("largest_rows"), F.col("total")).cast("double").alias("largest_share"),
    )


def bad_date_share(labelled: DataFrame, table: str, label_col: str = "label") -> DataFrame:
    """Rows and share of each special bucket, with a row also when the count is 0."""
    counts = labelled.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(label_col) == b).alias(b) for b in SPECIAL_BUCKETS],
    )
    rows = F.explode(F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(b).alias("rows")) for b in SPECIAL_BUCKETS]))
    return counts.select("_total", rows.alias("_b")).select(
        F.lit(table).alias("table_name"),
        F.col("_b.bucket").alias("bucket"),
        F.col("_b.rows").cast("long").alias("rows"),
        F.try_divide(F.col("_b.rows"), F.col("_total")).cast("double").alias("share"),
    )


def duplicate_keys(df: DataFrame, table: str, key: str = "internal_id", scraped_col: str = "scraped_at",
                   row_cols: list[str] | None = None) -> DataFrame:
    """Keys in two or more rows: copies, distinct whole rows among them, first and last scrape."""
    cols = row_cols or [c for c in df.columns if not c.startswith("_")]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("internal_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            # Whole rows are compared through two independent 64- and 32-bit hashes, so the
            # shuffle carries 12 bytes per row instead of the row (large JSON documents).  Hashes
            # pass over NULLs, so each column's NULL mark is hashed too.
            F.count_distinct(F.struct(F.xxhash64(*[x for c in cols for x in (F.col(c), F.col(c).isNull())]),
                                      F.hash(*[x for c in cols for x in (F.col(c), F.col(c).isNull())]))).alias("variants"),
            F.min(scraped_col).alias("first_scraped"),
            F.max(scraped_col).alias("last_scraped"),
        )
        .where(F.col("copies") >= 2)
        .select(F.lit(table).alias("table_name"), "internal_id", "copies", "variants", "first_scraped",
                "last_scraped")
    )


def approx_distinct_keys(df: DataFrame, table: str, key: str = "internal_id", by: tuple[str, ...] = (),
                         rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-NULL keys.

    ``rsd`` 0.01 keeps the estimate within 2% of the exact count in about 95%
    of runs, with a sketch of a few KB per group instead of a shuffle of keys.
    """
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(key), rsd).cast("long").alias("approx_distinct"),
    ).select(F.lit(table).alias("table_name"), *by, "rows", "approx_distinct")


def unknown_json_keys(df: DataFrame, table: str, declared: tuple[str, ...], doc_col: str = "details_json") -> DataFrame:
    """Top-level keys of valid JSON objects that no flattened column holds, with document counts."""
    keys = F.array_distinct(F.json_object_keys(F.col(doc_col)))
    return (
        df.where(json_valid_object(F.col(doc_col)))
        .select(F.explode(keys).alias("json_key"))
        .where(~F.col("json_key").isin(*declared))
        .groupBy("json_key")
        .agg(F.count(F.lit(1)).alias("docs"))
        .select(F.lit(table).alias("table_name"), "json_key", "docs")
    )


def changed_columns(df: DataFrame, table: str, key: str = "internal_id", columns: list[str] | None = None) -> DataFrame:
    """For keys found in two or more rows, how many changed each column between their rows.

    A column changed for a key when its rows hold two different values, or a
    value in some rows and NULL in others.  Computed with per-key min, max and
    counts (all partial aggregates), so no key's rows are ever gathered.
    """
    cols = columns or [c for c in df.columns if c != key and not c.startswith("_")]
    # Values are compared through a 64-bit hash (NULL kept NULL), so partial
    # aggregates stay small even for columns holding whole documents.
    hashed = df.where(F.col(key).isNotNull()).select(
        key, *[F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias(c) for c in cols])
    per_key = hashed.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[x for c in cols for x in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"),
                                     F.count(c).alias(f"_c_{c}"))],
    ).where(F.col("_n") >= 2)
    changed = [
        ((F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | ((F.col(f"_c_{c}") > 0) & (F.col(f"_c_{c}") < F.col("_n"))))
        for c in cols
    ]
    totals = per_key.agg(
        F.count(F.lit(1)).alias("repeated_ids"),
        *[F.count_if(F.coalesce(ch, F.lit(False))).alias(f"_x{i}") for i, ch in enumerate(changed)],
    )
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_x{i}").alias("changed_ids"))
                               for i, c in enumerate(cols)]))
    return totals.select("repeated_ids", rows.alias("_r")).select(
        F.lit(table).alias("table_name"), F.col("_r.column_name").alias("column_name"),
        F.col("_r.changed_ids").cast("long").alias("changed_ids"), F.col("repeated_ids").cast("long"))
