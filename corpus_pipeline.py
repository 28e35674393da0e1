"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the documents its predecessor kept, and all but the last
return the same columns.  Stages are written as Parquet in between, so a lost
executor never repeats more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.bpe import round_trip
from lakecurate.llm.mixing import mix, word_count
from lakecurate.llm.near_duplicates import near_duplicate_classes
from lakecurate.llm.repeated_text import cut_repeats
from lakecurate.llm.texts import read_table
from lakecurate.llm.toxicity import REJECT_AT, fit_toxicity, toxicity_score, training_rows
from lakecurate.session import work_folder


#: Bytes of rows that Spark hands to a Python worker at once; by default 10,000 rows go together, however long.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of long texts small in executors and workers, unless the session has its own bound."""
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones calls toxic; without examples of both kinds, none."""
    bound_batches(spark)
    model = fit_toxicity(training_rows(docs, read_table(spark, root, "labels")))
    if not model.weights.any():
        return docs
    return docs.filter(toxicity_score("text", model, spark) < REJECT_AT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.  Rows that share an id are one document."""
    bound_batches(spark)
    extra = near_duplicate_classes(docs).filter("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out of every document that an earlier one holds."""
    bound_batches(spark)
    return cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that sources reach their target weights; one taken twice or three times is as many rows."""
    bound_batches(spark)
    copies = mix(docs.select("doc_id", "source", word_count("text").alias("size"))).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    named = copies.filter("_copies > 0").withColumnRenamed("doc_id", "_id")
    taken = docs.join(named, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts: token ids as little-endian 32-bit integers, their number, and digests of ids and decoded text."""
    bound_batches(spark)
    return round_trip(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents under ``root``."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
