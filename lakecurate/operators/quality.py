"""Quality checks of curated tables against their sources.

Each check is an aggregate that returns one row per table, so all of them
run as distributed jobs and only a handful of numbers reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.functions.clean import typed_field
from lakecurate.functions.json_text import flatten_json
from lakecurate.operators.specs import TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_uniqueness(curated: DataFrame, table: str, key: str = "internal_id") -> DataFrame:
    """``table_name, distinct, total, passed``: distinct non-NULL keys against rows.

    A NULL key or any key in two rows fails; comparison is exact.
    """
    return curated.agg(
        F.count_distinct(F.col(key)).alias("distinct"),
        F.count(F.lit(1)).alias("total"),
    ).select(
        F.lit(table).alias("table_name"),
        "distinct",
        "total",
        (F.col("distinct") == F.col("total")).alias("passed"),
    )


def coverage(curated: DataFrame, table: str, col: str = "state", by: tuple[str, ...] = ()) -> DataFrame:
    """``non_null, total, fraction`` of a column (fraction to four places, 0.0 for no rows)."""
    grouped = curated.groupBy(*by) if by else curated
    agg = grouped.agg(F.count(F.col(col)).alias("non_null"), F.count(F.lit(1)).alias("total"))
    fraction = F.coalesce(F.round(F.try_divide(F.col("non_null"), F.col("total")), 4), F.lit(0.0))
    return agg.select(F.lit(table).alias("table_name"), *by, "non_null", "total",
                      fraction.cast("double").alias("fraction"))


def with_mismatches(curated: DataFrame, spec: TableSpec, doc_col: str = "raw_json") -> DataFrame:
    """Curated rows with ``_mismatches`` (count) and ``failing_columns`` (sorted names).

    Each stored field is compared with the key's text re-derived from
    ``raw_json`` (parsed once per row), cleaned like the column's type; NULL on
    one side only is a mismatch.
    """
    aliases = [f"_e{i}" for i in range(len(spec.json_fields))]
    expected = flatten_json(curated, doc_col, [f.key for f in spec.json_fields], aliases)
    flags = {
        f.column: ~F.col(f.column).eqNullSafe(typed_field(F.col(a), f.type))
        for f, a in zip(spec.json_fields, aliases)
    }
    staged = expected.select(*curated.columns, *[v.alias(f"_m_{k}") for k, v in flags.items()])
    count = reduce(lambda a, b: a + b, [F.col(f"_m_{k}").cast("int") for k in flags])
    names = F.array_sort(
        F.filter(F.array(*[F.when(F.col(f"_m_{k}"), F.lit(k)) for k in flags]), lambda x: x.isNotNull())
    )
    return staged.select(*curated.columns, count.alias("_mismatches"), names.alias("failing_columns"))


def round_trip(curated: DataFrame, spec: TableSpec, rows_name: str = "rows") -> DataFrame:
    """``table_name, <rows_name>, clean_rows, total_mismatches, passed`` over every given row."""
    m = with_mismatches(curated, spec)
    return m.agg(
        F.count(F.lit(1)).alias(rows_name),
        F.count_if(F.col("_mismatches") == 0).alias("clean_rows"),
        F.coalesce(F.sum("_mismatches"), F.lit(0)).cast("long").alias("total_mismatches"),
    ).select(
        F.lit(spec.name).alias("table_name"),
        rows_name,
        "clean_rows",
        "total_mismatches",
        (F.col("total_mismatches") == 0).alias("passed"),
    )


def mismatch_examples(curated: DataFrame, spec: TableSpec, limit: int = 5, key: str = "internal_id") -> DataFrame:
    """Up to ``limit`` failing rows with the smallest keys: key, raw JSON and failing columns.

    Planned as a top-k (``TakeOrderedAndProject``), so no task gathers all
    failing rows.
    """
    m = with_mismatches(curated, spec).where(F.col("_mismatches") > 0)
    return (
        m.orderBy(F.col(key).asc_nulls_last())
        .limit(limit)
        .select(F.lit(spec.name).alias("table_name"), F.col(key).alias("internal_id"), "raw_json", "failing_columns")
    )


def fixed_size_sample(df: DataFrame, n: int = 100, seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the same for the same seed and input.

    Rows are ranked by a seeded hash of their content and the ``n`` smallest
    kept, a top-k that needs no full sort.  Every row is about equally likely;
    exact copies have the same rank, so either is an equal choice.
    """
    cols = columns or df.columns
    rank = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return df.withColumn("_rank", rank).orderBy("_rank", *cols).limit(int(n)).select(*df.columns)


def overall(report: DataFrame) -> DataFrame:
    """Adds ``table_passed`` and ``overall_passed`` to ``(table_name, check_name, passed)`` rows.

    A table passes when none of its gating checks is false; NULL (diagnostic)
    checks never gate.
    """
    per_table = report.groupBy("table_name").agg(
        F.bool_and(F.coalesce(F.col("passed"), F.lit(True))).alias("table_passed"),
        F.max(F.col("_no_files").cast("int")).alias("_nf"),
    ).select("table_name", (F.col("table_passed") & (F.col("_nf") == 0)).alias("table_passed"))
    # The report holds a few rows per table, so one window over all of it is cheap.
    everything = Window.partitionBy(F.lit(1))
    return (
        report.join(per_table, "table_name")
        .withColumn("overall_passed", F.bool_and("table_passed").over(everything))
        .select("table_name", "check_name", "passed", "table_passed", "overall_passed")
    )
