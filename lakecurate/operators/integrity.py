"""Digests, checksum lists, manifests and diffs as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blob_digests(blobs: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path, size_bytes, sha256`` of snapshot files held as binary content.

    ``size_bytes`` is the length of the content, which may differ from a
    recorded length; an empty file has the digest of empty input.
    """
    return blobs.select(
        F.col(path_col).alias("path"),
        F.length(F.col(content_col)).cast("long").alias("size_bytes"),
        F.sha2(F.col(content_col), 256).alias("sha256"),
    )


def parse_checksum_lines(lines: DataFrame) -> DataFrame:
    """``list_name, line_no, file_name, expected`` from ``SHA256SUMS``-style lines.

    A line counts if, after dropping a trailing carriage return and trimming,
    it has at least two blank-separated fields and is not a '#' comment.  The
    digest is lower-cased; a leading '*' (binary mode) is removed from the name.
    """
    text = F.trim(F.regexp_replace(F.col("line"), "\r$", ""))
    fields = F.split(text, r"\s+")
    parsed = lines.select("list_name", "line_no", text.alias("_t"), fields.alias("_f"))
    return (
        parsed.where((F.col("_t") != "") & ~F.col("_t").startswith("#") & (F.size("_f") >= 2))
        .select(
            "list_name",
            "line_no",
            F.regexp_replace(F.col("_f")[1], r"^\*", "").alias("file_name"),
            F.lower(F.col("_f")[0]).alias("expected"),
        )
    )


def verify_checksums(lines: DataFrame, digests: DataFrame) -> DataFrame:
    """One row per distinct listed ``(list_name, file_name)``: expected, actual and status.

    Files are matched on the last segment of their path.  Status is 'ok',
    'mismatch' or 'missing'.  Of a name listed with different digests the first
    line counts.
    """
    listed = parse_checksum_lines(lines).groupBy("list_name", "file_name").agg(F.min_by("expected", "line_no").alias("expected"))
    files = digests.select(
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("sha256").alias("actual"),
    )
    # Several files may share a last segment; any one equal to the listed digest counts.
    joined = listed.join(files, "file_name", "left")
    best = joined.groupBy("list_name", "file_name", "expected").agg(
        F.max(F.when(F.col("actual") == F.col("expected"), F.col("actual"))).alias("_ok"),
        F.min("actual").alias("_any"),
    )
    actual = F.coalesce(F.col("_ok"), F.col("_any"))
    return best.select(
        "list_name",
        "file_name",
        "expected",
        actual.alias("actual"),
        F.when(actual.isNull(), "missing").when(actual == F.col("expected"), "ok").otherwise("mismatch").alias(
            "status"
        ),
    )


def manifest_totals(manifest: DataFrame) -> DataFrame:
    """Files, rows and bytes per table plus one overall row (``table_name`` NULL).

    ``tables`` is the sorted list of distinct table names in each row's scope.
    """
    return (
        manifest.rollup("table_name")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("rows").cast("long").alias("rows"),
            F.sum("size_bytes").cast("long").alias("size_bytes"),
            F.sort_array(F.collect_set("table_name")).alias("tables"),
        )
        .select("table_name", "files", "rows", "size_bytes", "tables")
    )


def envelope_check(
    manifest: DataFrame,
    min_files: int = 50,
    max_files: int = 120,
    min_bytes: float = 3e9,
    max_bytes: float = 6e9,
) -> DataFrame:
    """One row: file count and total size against inclusive bounds."""
    agg = manifest.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )
    files_ok = F.col("files").between(min_files, max_files)
    bytes_ok = F.col("total_bytes").between(F.lit(min_bytes), F.lit(max_bytes))
    return agg.select(
        "files", "total_bytes", files_ok.alias("files_ok"), bytes_ok.alias("bytes_ok"),
        (files_ok & bytes_ok).alias("passed"),
    )


def compression_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bytes before and after and their ratio for paths in both inventories, plus a total row."""
    b = before.select("path", F.col("size_bytes").alias("size_before"))
    a = after.select("path", F.col("size_bytes").alias("size_after"))
    both = b.join(a, "path")
    rolled = both.rollup("path").agg(
        F.sum("size_before").cast("long").alias("size_before"),
        F.sum("size_after").cast("long").alias("size_after"),
    )
    ratio = F.when(F.col("size_before") != 0, F.col("size_after") / F.col("size_before"))
    return rolled.select("path", "size_before", "size_after", ratio.cast("double").alias("ratio"))


def digest_diff(baseline: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Compare two ``(table_name, year_partition, shard, sha256)`` sets.

    Status is 'same', 'changed', 'added' (only in the rebuild) or 'removed'.
    """
    keys = ["table_name", "year_partition", "shard"]
    b = baseline.select(*keys, F.col("sha256").alias("baseline_sha256"))
    r = rebuild.select(*keys, F.col("sha256").alias("rebuild_sha256"))
    j = b.join(r, keys, "full_outer")
    status = (
        F.when(F.col("baseline_sha256").isNull(), "added")
        .when(F.col("rebuild_sha256").isNull(), "removed")
        .when(F.col("baseline_sha256") == F.col("rebuild_sha256"), "same")
        .otherwise("changed")
    )
    return j.select(*keys, "baseline_sha256", "rebuild_sha256", status.alias("status"))


def verify_against_manifest(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """``path, status`` for paths in either: 'ok', 'changed', 'missing' or 'unlisted'."""
    m = manifest.select("path", F.col("size_bytes").alias("m_size"), F.col("sha256").alias("m_sha"))
    c = current.select("path", F.col("size_bytes").alias("c_size"), F.col("sha256").alias("c_sha"))
    j = m.join(c, "path", "full_outer")
    in_m = F.col("m_sha").isNotNull() | F.col("m_size").isNotNull()
    in_c = F.col("c_sha").isNotNull() | F.col("c_size").isNotNull()
    same = F.col("m_size").eqNullSafe(F.col("c_size")) & F.col("m_sha").eqNullSafe(F.col("c_sha"))
    status = (
        F.when(~in_c, "missing").when(~in_m, "unlisted").when(same, "ok").otherwise("changed")
    )
    return j.select("path", status.alias("status"))
