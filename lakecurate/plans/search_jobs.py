"""A word index over titles and descriptions, for search without a database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.functions.json_text import flatten_json
from lakecurate.operators.curate import exclude_sentinels
from lakecurate.operators.specs import SPECS
from lakecurate.plans import context as ctx
from lakecurate.session import stored

#: The curated columns that are searched, by table.
SEARCHED = {"aoc_tenders": ["title"], "tenders": ["title"], "aoc_details": ["tender_description"], "tender_details": ["tender_title", "work_description"]}
BLOCK_IDS = 1_000
TEXTS_PER_TASK = 25_000


def words(text: str) -> F.Column:
    """The different words of a text: longest runs of letters, combining marks and numbers of any script, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)")), F.lower))


def word_index(texts: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The ids that hold each word of a table, in order, cut into blocks of ``block_ids``.

    ``texts`` has table_name, internal_id and text.  Gives word, table_name, block,
    records (ids of that word and table in all) and ids, sorted by the first three.  The
    entries are sorted across tasks, and a word's place in its list is its place in its
    own task plus what earlier tasks hold of it, so a word that every record has is no
    single task's work.  The number of tasks grows with the texts.
    """
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-texts.count() // TEXTS_PER_TASK))
    entry = ["word", "table_name", "internal_id"]
    spread = texts.repartition(tasks, "internal_id")  # before the words, since these take many times the room
    entries = spread.select("table_name", "internal_id", F.explode(words("text")).alias("word")).distinct()
    ordered = entries.repartitionByRange(tasks, *entry).sortWithinPartitions(*entry)
    placed = stored(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "words")
    held = placed.groupBy("word", "table_name", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    listed = Window.partitionBy("word", "table_name")
    before = held.select("word", "table_name", "part", "first", F.sum("n").over(listed).alias("records"),
                         (F.sum("n").over(listed.orderBy("part")) - F.col("n")).alias("before"))
    numbered = placed.repartition(tasks, "word", "table_name", "part").join(before, ["word", "table_name", "part"])
    block = F.floor((F.col("before") + F.col("row") - F.col("first")) / block_ids).cast("int")
    order = ["word", "table_name", "block"]
    blocks = numbered.withColumn("block", block).repartition(tasks, *order).groupBy(*order, "records").agg(F.sort_array(F.collect_list("internal_id")).alias("ids"))
    return blocks.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def searched_texts(spark: SparkSession, root: str) -> DataFrame:
    """table_name, internal_id and text of every searched column of every curated row."""
    found = []
    for table, columns in SEARCHED.items():
        spec = SPECS[table]
        rows = exclude_sentinels(ctx.source(spark, root, table), spec)
        if spec.json_fields:
            keys = {f.column: f.key for f in spec.json_fields}
            rows = flatten_json(rows.select("internal_id", spec.json_col), spec.json_col, [keys[c] for c in columns], columns)
        found.append(rows.select(F.lit(table).alias("table_name"), "internal_id", F.concat_ws("\n", *columns).alias("text")))
    return reduce(DataFrame.unionByName, found)


def search_word_index(spark: SparkSession, root: str) -> DataFrame:
    """The word index of all scraped records, written as a table sorted by word, table and block."""
    return stored(word_index(searched_texts(spark, root)), "word-index")
