"""Reading the scraped source tables and the gazetteer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION_COL = "_pos"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A source made of a few large row groups is read by a few tasks, and all
    per-row work after it (JSON parsing, tagging) would run on those few cores.
    Large inputs already scan as many tasks and are left alone, so the extra
    shuffle only happens where it is cheap.  Rows are dealt out by their ``_pos``:
    dealt out in turn, Spark would first sort all rows of a task, and a task of one
    large row group would hold that whole.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, POSITION_COL)
    return df


def read_table(spark: SparkSession, root: str, name: str, *, with_position: bool = False,
               spread: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    With ``with_position`` a stable row position ``_pos`` is added: a hash of
    the file name and the row's index inside it.  It does not depend on how
    the files are split into tasks, so shard assignment derived from it is the
    same on every run over the same files, and it separates exact copies of a
    row (which a content hash would keep together).
    """
    df = spark.read.parquet(table_path(root, name))
    if with_position or spread:
        df = df.withColumn(
            POSITION_COL,
            F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")),
        )
    if spread:
        df = spread_scan(df)
    return df if with_position else df.drop(POSITION_COL)
