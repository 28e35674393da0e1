"""Toxicity scores from a linear classifier on character n-grams.

Features are the distinct 3- to 5-grams of the lower-cased text, hashed into a
fixed space and scaled by their naive Bayes log-count ratio between toxic and
clean training texts; a logistic regression weighs them.  N-grams whose ratio
does not stand out from chance are left out, so length alone moves no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate.llm.texts import blocks, plain, read_table
from lakecurate.session import work_folder

SIZES = (3, 4, 5)
SPACE_BITS = 18
#: Labelled texts the classifier is fitted on, at most; they are drawn evenly by a hash of their id.
TRAINING_ROWS = 12_000
#: A log-count ratio makes an n-gram a feature if it stays beyond this even when three standard errors closer to zero.
MIN_RATIO = 1.5
REJECT_AT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for every hashed n-gram (zero for most) and the intercept."""

    weights: np.ndarray
    intercept: float


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: hashed n-grams at every character, and where each text starts and ends."""
    padded = [f" {t.lower()} " for t in texts]
    ends = np.cumsum([len(t) for t in padded])
    starts = ends - [len(t) for t in padded]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    code = chars.copy()
    for size in range(2, max(SIZES) + 1):
        code = code[:-1] * np.uint32(0x01000193) + chars[size - 1 :]
        if size in SIZES:
            hashed = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield (hashed >> np.uint32(32 - SPACE_BITS)), starts, ends - size + 1


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def distinct_grams(texts: pa.Array) -> pa.Array:
    """The distinct hashed n-grams of each text, in ascending order."""
    found = []
    for _, part in blocks(plain(texts), 1 << 20):
        keys = []
        for grams, starts, ends in _grams(part.to_pylist()):
            at = np.arange(len(grams))
            row = np.searchsorted(starts, at, side="right") - 1
            inside = at < ends[row]
            keys.append((row[inside] << SPACE_BITS) + grams[inside])
        keys = np.unique(np.concatenate(keys))
        grams = (keys & ((1 << SPACE_BITS) - 1)).astype(np.int32)
        found += np.split(grams, np.searchsorted(keys, np.arange(1, len(part)) << SPACE_BITS))
    return pa.array(found, pa.list_(pa.int32()))


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit the classifier on labelled texts; the caller bounds their number.

    Rows without a label are ignored.  With one class only, or no rows, every
    text gets that class's smoothed share as its score.
    """
    spark = labelled.sparkSession
    folder = work_folder(spark, "toxicity-training")
    kept = labelled.filter(F.col(toxic).isNotNull())
    kept.select(F.col(toxic).cast("double").alias("label"), distinct_grams(text).alias("grams")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    total, bad = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    weights = np.zeros(1 << SPACE_BITS, np.float32)
    if not 0 < bad < total:
        return ToxicityModel(weights, float(np.log((bad + 1) / (total - bad + 1))))
    in_bad, in_good = F.sum("label") + 1, F.count("*") - F.sum("label") + 1
    ratio = F.log(in_bad / (bad + 1)) - F.log(in_good / (total - bad + 1))
    # at most one row for each slot of the hash space
    counted = rows.select("label", F.explode("grams").alias("gram")).groupBy("gram").agg(
        ratio.alias("ratio"), F.sqrt(1 / in_bad + 1 / in_good).alias("error"))
    clear = counted.filter(F.abs("ratio") - 3 * F.col("error") > MIN_RATIO).select("gram", "ratio").toPandas().sort_values("gram")
    if clear.empty:
        return ToxicityModel(weights, float(np.log(bad / (total - bad))))
    shared = spark.sparkContext.broadcast((clear.gram.to_numpy(), clear.ratio.to_numpy()))

    @F.udf(VectorUDT())
    def scaled(grams: list[int]) -> SparseVector:
        features, ratios = shared.value
        _, own, _ = np.intersect1d(features, grams, assume_unique=True, return_indices=True)
        return SparseVector(len(features), own, ratios[own])

    points = rows.select("label", scaled("grams").alias("features")).coalesce(8)
    fitted = LogisticRegression(regParam=0.002, maxIter=40, standardization=False).fit(points)
    weights[clear.gram] = fitted.coefficients.toArray() * clear.ratio
    return ToxicityModel(weights, float(fitted.intercept))


def toxicity_score(text: Column | str, model: ToxicityModel, spark: SparkSession) -> Column:
    """The probability, 0 to 1, that a text is toxic.  Null and empty texts get the model's base rate."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, sums = shared.value.weights, []
        for _, part in blocks(plain(texts), 2 << 20):
            total = np.zeros(len(part))
            for grams, starts, ends in _grams(part.to_pylist()):
                at = np.flatnonzero(weights[grams])
                row = np.searchsorted(starts, at, side="right") - 1
                inside = at < ends[row]
                once = np.unique((row[inside] << SPACE_BITS) + grams[at[inside]])
                total += np.bincount(once >> SPACE_BITS, weights[once & ((1 << SPACE_BITS) - 1)], len(part))
            sums.append(total)
        margin = np.concatenate(sums or [np.zeros(0)]) + shared.value.intercept
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return score(text)


def is_held_out(doc_id: Column | str) -> Column:
    """True for the third of ids kept apart from training; a null id is never kept apart."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1 if isinstance(doc_id, str)
                      else F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` labelled texts outside the held-out third."""
    known = labels.filter(F.col("toxic").isNotNull() & ~is_held_out("doc_id")).select("doc_id", "toxic")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labelled ones.

    ``predicted`` is 1 from a score of 0.7; ``held_out`` marks ids the model never saw.
    """
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(training_rows(docs, read_table(spark, root, "labels")))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), toxicity_score("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))
