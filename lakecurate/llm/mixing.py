"""Mix sources to target weights by balanced sampling.

Every source gets a share of all words.  A source short of its target gives
whole extra copies first; the fraction left is an inclusion probability for
each of its documents.  A document that is a large part of its source's target is settled
first and the others' probabilities make up for it.  The cube method turns these into yes or no while the
number of documents and of words stays balanced: blocks of documents run the
flight phase in parallel, each leaves up to two undecided documents, and
these meet in larger blocks until one small landing problem per source is left.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.texts import read_table
from lakecurate.session import work_folder

MAX_REPEATS = 3
#: Documents of a source in a block, and blocks whose undecided documents meet in one of the next level.
BLOCK_DOCS, MERGED_BLOCKS = 5_000, 1_000
SETTLED = 1e-9
#: Documents per source kept back for the landing problem.
WAITING_DOCS = 12
#: A document with this share of its source's target is settled before the others.
LARGE_SHARE = 0.02


def source_targets(totals: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources weigh 1, 2, 3, repeating, by code point with null last.  A target
    is at most ``max_repeats`` times the source; the excess goes to the others
    by weight.  Seen in order of cap per weight, the sources up to some point
    are capped, and the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "position")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    weighed = totals.withColumn("position", F.row_number().over(by_name)).withColumns(
        {"weight": (F.col("position") - 1) % 3 + 1, "cap": F.col("source_size") * float(max_repeats)}).withColumn("ratio", F.col("cap") / F.col("weight"))
    all_words = F.sum("source_size").over(Window.partitionBy())
    level = (all_words - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = weighed.withColumn("level", level)
    final = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "position", "level"))).over(Window.partitionBy())
    return levels.withColumn("final", final.getField("level")).select(
        "source", "source_size", "source_docs", F.least("cap", F.coalesce(F.col("weight") * F.col("final"), "cap")).alias("target"))


def _flight(chance: list[float], size: list[int], draw: random.Random) -> list[float]:
    """Settle chances to 0 or 1 with their sum and their size-weighted sum unchanged; at most two stay open."""
    chance, active = list(chance), []
    for i in range(len(chance)):
        if 0 < chance[i] < 1:
            active.append(i)
        while len(active) == 3:
            a, b, c = (size[j] for j in active)
            # the direction in which neither total changes
            way = [b - c, c - a, a - b] if len({a, b, c}) > 1 else [1, -1, 0]
            steps = [(chance[j], w / max(map(abs, way))) for j, w in zip(active, way, strict=True)]
            up = min((1 - p) / w if w > 0 else -p / w for p, w in steps if w)
            down = min(p / w if w > 0 else (p - 1) / w for p, w in steps if w)
            step = up if draw.random() * (up + down) < down else -down
            for j, (p, w) in zip(active, steps, strict=True):
                moved = p + step * w
                chance[j] = float(round(moved)) if min(moved, 1 - moved) < SETTLED else moved
            active = [j for j in active if 0 < chance[j] < 1]
    return chance


def _landed(chance: list[float], size: list[int], draw: random.Random) -> list[float]:
    """Settle every chance.

    A few documents of all sizes wait while the others go through the flight
    phase.  Of all ways to settle these and what the flight left open, the one
    that keeps the totals closest is taken.
    """
    by_size = sorted((i for i, p in enumerate(chance) if 0 < p < 1), key=lambda i: (-size[i], i))
    waiting = by_size[:: max(1, len(by_size) // WAITING_DOCS)][:WAITING_DOCS]
    held = [0.0 if i in waiting else p for i, p in enumerate(chance)]
    settled = _flight(held, size, draw)
    left = waiting + [i for i, p in enumerate(settled) if 0 < p < 1]
    if left:
        sizes = np.array([size[i] for i in left], float)
        open_chance = np.array([chance[i] if i in waiting else settled[i] for i in left])
        ways = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
        words_off, docs_off = np.abs((ways - open_chance) @ sizes), np.abs((ways - open_chance).sum(axis=1))
        best = ways[np.argmin(words_off + docs_off * sizes.mean() / 50)]
        for i, taken in zip(left, best.tolist(), strict=True):
            settled[i] = float(taken)
    return settled


def _settled(units: DataFrame, land: bool) -> DataFrame:
    """Run the flight phase in every block of every source."""
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["order", "doc_id", "size"]).reset_index(drop=True)
        first = block.iloc[0]
        draw = random.Random(f"{first.source} {first.block} {len(block)} {land}")
        return block.assign(chance=(_landed if land else _flight)(block.chance.tolist(), block["size"].tolist(), draw))

    return units.groupBy("source", "block").applyInPandas(settle, units.schema)


def balanced(units: DataFrame, largest_source: int) -> DataFrame:
    """Turn the column ``chance`` into 0 or 1, balanced within each source.

    ``units`` has doc_id, source, size and chance; ``largest_source`` is the
    number of documents of the largest source and sets how many levels there are.
    """
    spark = units.sparkSession
    rows = units.withColumns({"order": F.xxhash64("doc_id", "size"), "block": F.lit(0)})
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(1)), F.greatest(F.lit(1), F.ceil(F.col("source_docs") / BLOCK_DOCS))))
    blocks = -(-largest_source // BLOCK_DOCS)
    decided = []
    while blocks > 1:
        folder = work_folder(spark, "mixing")
        _settled(rows, land=False).write.parquet(folder)
        done = spark.read.parquet(folder)
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(done.filter(~is_open))
        rows = done.filter(is_open).withColumn("block", F.floor(F.col("block") / MERGED_BLOCKS))
        blocks = -(-blocks // MERGED_BLOCKS)
    result = _settled(rows, land=True)
    for part in decided:
        result = result.unionByName(part)
    return result.drop("order", "block")


def _with_rates(units: DataFrame) -> DataFrame:
    """Add how often each document is taken on average: a whole number for large ones, one rate for a source's others.

    A source has at most ``MAX_REPEATS / LARGE_SHARE`` large documents.  Taken from the
    largest on, each gets the copies that keep their number near the source's rate.
    Where the others can't make up for these, or are too few to, all have the same rate.
    """
    folder = work_folder(units.sparkSession, "mixing-large")
    even = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    is_large = (F.col("size") >= LARGE_SHARE * F.col("target")) & (F.col("size") > 0)
    seen = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("size"), F.col("doc_id").asc_nulls_last()))
    large = units.filter(is_large).withColumns({"even": even, "seen": seen})
    copies = F.floor(F.col("even") * F.col("seen") + 0.5) - F.floor(F.col("even") * (F.col("seen") - 1) + 0.5)
    taken = large.withColumn("copies", copies).groupBy("source", "even", "source_size", "target", "source_docs").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.count("*").alias("n"))
    rest = (F.col("target") - F.col("taken")) / (F.col("source_size") - F.col("size"))
    able = (F.col("source_docs") - F.col("n") > WAITING_DOCS) & (F.col("size") < F.col("source_size"))
    taken.select(F.col("source").alias("_source"), F.when(able, rest).alias("rest")).filter(F.col("rest").between(0, MAX_REPEATS)).write.parquet(folder)
    settled = units.sparkSession.read.parquet(folder)
    joined = units.join(settled, F.col("source").eqNullSafe(F.col("_source")), "left").withColumns({"even": even, "large": is_large & F.col("_source").isNotNull()})
    order = Window.partitionBy("source", "large").orderBy(F.desc("size"), F.col("doc_id").asc_nulls_last())
    numbered = joined.filter("large").withColumn("seen", F.row_number().over(order)).withColumn("rate", copies.cast("double"))
    others = joined.filter("NOT large").withColumn("rate", F.coalesce("rest", "even"))
    return others.select(*units.columns, "rate").unionByName(numbered.select(*units.columns, "rate"))


def mix(sizes: DataFrame) -> DataFrame:
    """Decide how often every document is taken.

    ``sizes`` has doc_id, source and size.  Returns these with ``source_size``,
    the source's ``target`` and ``copies`` (0 to 3).  Rows repeated in the input
    are separate documents.  The same rows give the same mix, in any order.
    """
    spark = sizes.sparkSession
    folder = work_folder(spark, "mixing-sizes")
    sizes.select("doc_id", "source", F.col("size").cast("long").alias("size")).write.parquet(folder)
    sized = spark.read.parquet(folder)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    folder = work_folder(spark, "mixing-targets")
    source_targets(totals).write.parquet(folder)
    targets = spark.read.parquet(folder)
    largest = targets.agg(F.coalesce(F.max("source_docs"), F.lit(0))).first()[0]
    named = targets.withColumnRenamed("source", "_source")
    rated = _with_rates(sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    units = rated.withColumns({"whole": F.floor("rate"), "chance": F.col("rate") - F.floor("rate")}).drop("rate")
    is_sure = F.col("chance") < SETTLED
    chosen = balanced(units.filter(~is_sure), largest).unionByName(units.filter(is_sure).withColumn("chance", F.lit(0.0)))
    return chosen.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies"))


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source weights; ``taken`` counts the words that the mix takes of each, repeats included."""
    docs = read_table(spark, root, "documents")
    mixed = mix(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
