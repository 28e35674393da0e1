"""Near-duplicate classes from DartMinHash signatures of word shingles.

Each weighted element of a document is a region into which hashed darts are
thrown, the same ones in every document that holds it.  A dart has a rank and a
coordinate of the signature; each coordinate keeps its earliest dart.  Long
documents need only early ranks, so a signature costs about as many darts
whatever the length.  Bands of coordinates that agree give candidates, and the
exact similarity of the shingle sets decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.components import components
from lakecurate.llm.texts import blocks, mixed, plain, read_table, utf8
from lakecurate.session import work_folder

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Documents of just that similarity share a band with a chance of 99.95 %.
BANDS, BAND_ROWS = 32, 7
COORDINATES = BANDS * BAND_ROWS
#: Members of a bucket that one task compares with each other or with as many others.
BLOCK_MEMBERS = 1_000
#: Bits of the map that tells which texts have candidates: 8 MB, however many texts there are.
MAP_BITS = 1 << 26

_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit values that depends on the values and their order only."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_runs(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and the index of each text's first word (and the end)."""
    data, at = utf8(texts)
    inside = ~_BLANK[data]
    before = np.concatenate([[False], inside[:-1]])[: len(inside)]
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.concatenate([inside[1:], [False]])[: len(inside)]
    after[(at[1:] - 1)[at[1:] > 0]] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return run_hashes(_BYTE_CODES[data], starts, ends), np.searchsorted(starts, at)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, size: int = COORDINATES) -> np.ndarray:
    """The earliest dart's rank per owner and coordinate.

    ``elements`` are hashes with positive ``weights``, each belonging to an
    ``owner`` (0 to ``owners`` - 1).  Two owners agree in a coordinate with the
    probability of their weighted Jaccard similarity.  An owner without
    elements has infinite ranks.
    """
    cells = np.ceil(weights).astype(np.int64)
    level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    filled = np.repeat(weights, cells) - level  # below 1 in an element's last cell only
    cell, owner = mixed(np.repeat(elements, cells) + level.astype(np.uint64) * _BASE), np.repeat(owner, cells)
    total = np.bincount(owner, np.minimum(filled, 1), owners)
    ranks = np.full(owners * size, np.inf)
    # so many darts in all leave a coordinate empty in one document of twenty; those look further
    horizon = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    pending = total > 0
    while pending.any():
        live = np.flatnonzero(pending[owner])
        rank, throw = np.zeros(len(live)), 0
        while len(live):
            throw += 1
            dart = mixed(cell[live] + np.uint64(throw * int(_INVERSE) % (1 << 64)))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(float) + 1) * 2.0**-53)
            early = rank < horizon[owner[live]]
            live, rank, dart = live[early], rank[early], mixed(dart[early])
            hit = (dart >> np.uint64(32)).astype(float) * 2.0**-32 < filled[live]
            spot = owner[live] * size + (dart & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            np.minimum.at(ranks, spot[hit], rank[hit])
        pending &= np.isinf(ranks.reshape(owners, size)).any(axis=1)
        horizon = horizon * 2
    return ranks.reshape(owners, size)


SIGNED = "content long, bands array<long>, shingles binary"


def signed(text: Column | str) -> Column:
    """Per text: a hash of its words in order, its band hashes, and its distinct shingles as sorted 32-bit hashes.

    Words are what ASCII white space separates.  A text of one to four words is
    one shingle; null, empty and blank texts have no content and no bands.
    """
    order = mixed(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)

    @F.arrow_udf(SIGNED)
    def sign(texts: pa.Array) -> pa.Array:
        contents, bands, sets = [], [], []
        for _, part in blocks(plain(texts), 1 << 20):
            words, first = word_runs(part)
            n = len(words) - SHINGLE_WORDS + 1
            shingles = mixed(sum(words[i : max(n, 0) + i] * order[i] for i in range(SHINGLE_WORDS))) if n > 0 else words[:0]
            content = run_hashes(words, first[:-1], first[1:])
            own = [np.unique(shingles[a : b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS else content[i : i + 1] if b > a else words[:0]
                   for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True))]
            sizes = [len(x) for x in own]
            elements = np.concatenate(own)
            ranks = dart_signatures(elements, np.ones(len(elements)), np.repeat(np.arange(len(own)), sizes), len(own))
            keys = ranks.view(np.uint64).reshape(-1, BAND_ROWS)
            starts = np.arange(len(keys)) * BAND_ROWS
            hashed = run_hashes(keys.ravel(), starts, starts + BAND_ROWS).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
            contents += [int(c) if s else None for c, s in zip(content.view(np.int64), sizes, strict=True)]
            bands += [b if s else [] for b, s in zip(hashed.view(np.int64), sizes, strict=True)]
            sets += [np.unique(x.astype(np.uint32)).tobytes() for x in own]
        return pa.StructArray.from_arrays([pa.array(contents, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                                          names=["content", "bands", "shingles"])

    return sign(text)


def set_similarity(left: Column | str, right: Column | str) -> Column:
    """The Jaccard similarity of two sets of sorted 32-bit hashes."""
    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both / (len(x) + len(y) - both))
        return pa.array(out, pa.float64())

    return similarity(left, right)


def likely_in(value: str, wanted: DataFrame) -> Column:
    """Whether the hash in ``value`` is among those of ``wanted`` (one column): true for all of them and by chance for few others.

    It looks into a bitmap of fixed size, so a table can be thinned out where it
    lies before an exact join moves what is left.
    """
    place = F.pmod(F.col(wanted.columns[0]), F.lit(MAP_BITS)) + 1  # bits are numbered from 1
    parts = wanted.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in parts.collect():
        part = np.frombuffer(row.bits, np.uint8)
        bits[(row.part - 1) * len(part) : row.part * len(part)] = part

    @F.arrow_udf("boolean")
    def look(values: pa.Array) -> pa.Array:
        at = values.fill_null(0).to_numpy(zero_copy_only=False) % MAP_BITS
        return pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool))

    return look(value)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough."""
    joined = pairs.join(sets.select(F.col("content").alias("a"), F.col("s").alias("x")), "a").join(
        sets.select(F.col("content").alias("b"), F.col("s").alias("y")), "b")
    fits = F.least(F.length("x"), F.length("y")) >= SIMILARITY * F.greatest(F.length("x"), F.length("y"))
    return joined.filter(fits).filter(set_similarity("x", "y") >= SIMILARITY).select("a", "b")


def _sets(wanted: DataFrame, signatures: DataFrame) -> DataFrame:
    """The shingle set of each wanted content, once.  Sets of other texts, mostly the bulk, stay where they are."""
    near = signatures.select("content", "shingles").filter(likely_in("content", wanted))
    return near.join(wanted, "content").groupBy("content").agg(F.first("shingles").alias("s"))


def similar_members(sets: list[np.ndarray], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of similar sets from different classes, one pair for each two classes."""
    sizes = np.array([len(x) for x in sets])
    found, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column)
    row, column = row[order], column[order]
    for first in range(0, len(found), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        both += held @ held.T
    linked = (both >= SIMILARITY * (sizes[:, None] + sizes - both)) & (classes[:, None] < classes)
    left, right = np.nonzero(linked)
    once = np.unique(np.c_[classes[left], classes[right]], axis=0, return_index=True)[1]
    return left[once], right[once]


def _links_between_classes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of one bucket (band, content, class, n) that are in different classes so far."""
    blocks_of = F.ceil(F.col("n") / BLOCK_MEMBERS)
    own = F.pmod(F.xxhash64("content"), blocks_of)
    dealt = members.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks_of - 1))}).select(
        "band", "content", "class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        contents = table.column("content").to_numpy()
        a, b = similar_members([np.frombuffer(x.as_py(), np.uint32) for x in table.column("s")], table.column("class").to_numpy())
        return pa.table({"a": contents[a], "b": contents[b]})

    return dealt.join(sets, "content").groupBy("band", "low", "high").applyInArrow(link, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ``class_id``, the smallest id of its class.

    Texts are linked at a similarity of 0.8 of their five-word shingles, and
    linked texts are of one class.  Texts without words are classes of their own.

    Texts with the same words count as one.  The members of a bucket are first
    compared with one of them.  Buckets that still hold several classes are then
    compared in full, block against block inside the tasks, so no link is
    missed and no table of pairs is formed.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    docs.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*").write.parquet(f"{folder}/signed")
    signatures = spark.read.parquet(f"{folder}/signed")

    # dealt out once, for the buckets and for the join with them
    members = signatures.select("content", "bands").distinct().select("content", F.explode("bands").alias("band")).repartition("band")
    buckets = members.groupBy("band").agg(F.min("content").alias("centre"), F.max("content").alias("last")).filter("centre < last").drop("last")
    members.join(buckets, "band").write.parquet(f"{folder}/members")
    shared = spark.read.parquet(f"{folder}/members")
    _sets(shared.select("content").distinct(), signatures).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    stars = shared.filter("content != centre").select(F.col("centre").alias("a"), F.col("content").alias("b")).distinct()
    _links(stars, sets).write.parquet(f"{folder}/links/step=1")
    links = spark.read.parquet(f"{folder}/links/step=1")

    labelled = shared.join(components(links), F.col("content") == F.col("node"), "left").select(
        "band", "content", F.coalesce("component", "content").alias("class"))
    split = labelled.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n")).filter("low < high")
    labelled.join(split.select("band", "n"), "band").write.parquet(f"{folder}/split")
    _links_between_classes(spark.read.parquet(f"{folder}/split"), sets).write.parquet(f"{folder}/links/step=2")
    links = spark.read.parquet(f"{folder}/links/step=1", f"{folder}/links/step=2")
    classes = components(links)

    named = signatures.select("doc_id", "content").join(classes, F.col("content") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "content").alias("class"))
    first = named.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return named.join(first, "class", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents into classes of near duplicates."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
