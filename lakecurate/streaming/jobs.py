"""Ready-made streaming jobs over the scraped tables at ``root``.

Each job reads its table as a file stream, runs until the files present are
consumed (``availableNow``) and returns the result read back, so the final
result can be compared with the batch conversion of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecurate.operators.specs import SPECS
from lakecurate.plans import context as ctx
from lakecurate.session import work_folder
from lakecurate.sources.curated_tree import read_curated
from lakecurate.streaming.convert_stream import latest_snapshot, stream_convert, stream_partition_profile


def stream_source(root: str, table: str) -> str:
    """A file-stream path matching exactly ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def _stream_convert(spark: SparkSession, root: str, table: str) -> DataFrame:
    folder = work_folder(spark, f"stream-{table}")
    schema = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").schema
    db, sha = ctx.source_db_for_table(spark, root, table)
    query = stream_convert(spark, stream_source(root, table), schema, SPECS[table], ctx.gazetteer(spark, root),
                           f"{folder}/tree", f"{folder}/checkpoint", provenance=ctx.provenance(),
                           source_db=db, source_db_sha256=sha)
    query.awaitTermination()
    return read_curated(spark, f"{folder}/tree", table)


def stream_convert_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Tender notices converted from a stream; the final tree equals the batch conversion."""
    return _stream_convert(spark, root, "tenders")


def stream_convert_aoc_details(spark: SparkSession, root: str) -> DataFrame:
    """Award details converted from a stream; the final tree equals the batch conversion."""
    return _stream_convert(spark, root, "aoc_details")


def stream_partition_profile_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Running per-label rows and scrape-time range of tender notices read as a stream."""
    folder = work_folder(spark, "stream-profile")
    schema = spark.read.parquet(f"{root.rstrip('/')}/tenders.parquet").schema
    query = stream_partition_profile(spark, stream_source(root, "tenders"), schema, SPECS["tenders"],
                                     f"{folder}/snapshot", f"{folder}/checkpoint")
    query.awaitTermination()
    return latest_snapshot(spark, f"{folder}/snapshot").select(
        "year_partition", "rows", "scraped_at_min", "scraped_at_max")


