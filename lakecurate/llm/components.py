"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.session import work_folder


def components(links: DataFrame) -> DataFrame:
    """The smallest member of its component for every node of ``links`` (columns a and b): node, component.

    Each round a node takes the smallest label around it, then its label's own
    label, so long chains shorten by more than half a round.  Every round is a
    written table, and the loop ends when no label changes.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    labels.write.parquet(f"{folder}/0")
    labels, n = spark.read.parquet(f"{folder}/0"), 0
    while True:
        n += 1
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(around, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        nearer.join(jump, "component", "left").select(
            "node", "was", F.least("component", "further").alias("component")).write.parquet(f"{folder}/{n}")
        new = spark.read.parquet(f"{folder}/{n}")
        labels = new.select("node", "component")
        if new.filter("component != was").isEmpty():
            return labels
