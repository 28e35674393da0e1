"""Digests of rows that depend on neither their order nor the files that hold them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two 64-bit hashes per row; a digest is the sum of each over all rows, so repeated rows count.
SEEDS = (1, 2)


def row_hashes(columns: list[str]) -> list[Column]:
    """A row's hashes.  Spark's hashes pass over NULLs, so each column's NULL mark is hashed too."""
    names = [f"`{c.replace('`', '``')}`" for c in columns]
    parts = ", ".join(f"{name}, {name} IS NULL" for name in names)  # as SQL, one call instead of one per column
    return [F.expr(f"xxhash64({seed}, {parts})") for seed in SEEDS]


def digest_text(sums: Iterable[int]) -> str:
    """The digest of rows whose hashes add up to ``sums``."""
    return "-".join(str(int(total) % 2**64) for total in sums)


def content_digest(columns: list[str]) -> Column:
    """An aggregate: the digest of all rows of a group, as :func:`digest_text` gives it."""
    sums = [F.sum(h.cast("decimal(38,0)")) for h in row_hashes(columns)]
    return F.concat_ws("-", *[F.pmod(total, F.lit(str(2**64)).cast("decimal(38,0)")).cast("decimal(20,0)").cast("string") for total in sums])


def content_digests(rows: DataFrame, by: list[str], columns: list[str] | None = None) -> DataFrame:
    """Number of rows and their digest per group: equal for equal rows, repeats counted, however they are stored."""
    columns = columns or [c for c in rows.columns if c not in by]
    return rows.groupBy(*by).agg(F.count("*").alias("rows"), content_digest(columns).alias("digest"))
