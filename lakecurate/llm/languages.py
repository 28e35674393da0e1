"""Language identification by cross-parsing against labelled text.

A suffix automaton of sample text per language gives, from every place in a
text, the longest match with that language's sample.  The text is cut greedily
into such phrases; the language that needs the fewest, each costed by the bits
that point into its sample, is the prediction.  Parsing restarts every 256
characters, so all pieces of a batch are parsed side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.texts import blocks, plain, read_table
from lakecurate.llm.toxicity import is_held_out

PIECE = 256
#: Labelled texts drawn for each language, the characters taken of each, and those an automaton covers.
SAMPLE_TEXTS, SAMPLE_TEXT_CHARS, SAMPLE_CHARS = 200, 1_000, 30_000
UNDETERMINED = "und"
# symbols: 0 fills up pieces, 1 is any character that is no letter, 2 a letter outside the alphabet
SYMBOLS, FIRST_LETTER = 64, 3
NEW_PHRASE = np.uint32(1 << 31)


def suffix_automaton(symbols: Iterable[int]) -> tuple[list[dict[int, int]], int]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    edges, link, length, last = [{}], [-1], [0], 0
    count = 0
    for s in symbols:
        count += 1
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and s not in edges[at]:
            edges[at][s] = new
            at = link[at]
        if at < 0:
            continue
        target = edges[at][s]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(edges)
        edges.append(dict(edges[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and edges[at].get(s) == target:
            edges[at][s] = copy
            at = link[at]
    return edges, count


@dataclass(frozen=True)
class LanguageModel:
    """Per language: a full transition table with phrase breaks marked, and the bits a phrase costs."""

    names: list[str]
    symbol_of: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray


def fit_languages(samples: dict[str, str]) -> LanguageModel:
    """Build the automata of one sample text per language."""
    samples = {name: text.lower() for name, text in samples.items()}
    letters = Counter(c for text in samples.values() for c in text if c.isalpha())
    alphabet = sorted(c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0]))[: SYMBOLS - FIRST_LETTER])
    symbol_of = np.ones(0x110000, np.uint8)
    symbol_of[[c for c in range(0x30000) if chr(c).isalpha()]] = 2
    symbol_of[[ord(c) for c in alphabet]] = np.arange(FIRST_LETTER, FIRST_LETTER + len(alphabet))
    names, tables, bits = sorted(samples), [], []
    for name in names:
        edges, size = suffix_automaton(symbol_of[_chars(samples[name])].tolist())
        start = np.full(SYMBOLS, NEW_PHRASE, np.uint32)
        for s, to in edges[0].items():
            start[s] |= np.uint32(to * SYMBOLS)
        table = np.tile(start, (len(edges), 1))
        table[:, 0] = np.arange(len(edges)) * SYMBOLS
        for state, own in enumerate(edges):
            if own:
                table[state, list(own)] = np.fromiter(own.values(), np.uint32) * np.uint32(SYMBOLS)
        tables.append(table.ravel())
        bits.append(np.log2(size + 2))
    return LanguageModel(names, symbol_of, tables, np.array(bits))


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def phrase_bits(texts: list[str], model: LanguageModel) -> np.ndarray:
    """For each text and language, the bits of all phrases that the text falls into."""
    lowered = [t.lower() for t in texts]
    lengths = np.array([len(t) for t in lowered])
    pieces = -(-lengths // PIECE)
    padded = np.zeros(pieces.sum() * PIECE, np.uint8)
    symbols = model.symbol_of[_chars("".join(lowered))]
    shift = np.repeat(np.cumsum(pieces) * PIECE - pieces * PIECE - (np.cumsum(lengths) - lengths), lengths)
    padded[np.arange(len(symbols)) + shift] = symbols
    columns = np.ascontiguousarray(padded.reshape(-1, PIECE).T).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), pieces)
    cost = np.zeros((len(texts), len(model.names)))
    for k, table in enumerate(model.tables):
        state = np.zeros(columns.shape[1], np.uint32)
        phrases = np.ones(columns.shape[1], np.uint32)
        for column in columns:
            state = table.take(state + column)
            phrases += state >> np.uint32(31)
            state &= ~NEW_PHRASE
        cost[:, k] = np.bincount(row, phrases, len(texts)) * model.bits[k]
    return cost


def predicted_language(text: Column | str, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang_pred`` and ``score``.

    The score is the runner-up's share of the two lowest costs: 0.5 for a tie,
    towards 1 for a clear case.  Null texts, texts without a letter and models
    without languages give ``und`` and 0; ties go to the name that sorts first.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, part in blocks(plain(texts)):
            rows = part.to_pylist()
            lettered = np.array([any(map(str.isalpha, t)) for t in rows]) & bool(shared.value.names)
            cost = phrase_bits(rows, shared.value) if lettered.any() else np.zeros((len(rows), 1))
            best = cost.argmin(axis=1)
            two = np.sort(np.c_[cost, np.full(len(rows), np.inf)], axis=1)[:, :2]
            share = np.where(np.isinf(two[:, 1]), 1.0, two[:, 1] / np.maximum(np.where(np.isinf(two[:, 1]), 0, two[:, 1]) + two[:, 0], 1e-9))
            names += [shared.value.names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, share, 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                                          names=["lang_pred", "score"])

    return predict(text)


def language_samples(docs: DataFrame) -> dict[str, str]:
    """Sample text per language from labelled rows outside the held-out third, of a bounded size per language."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out("doc_id"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = known.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= SAMPLE_TEXTS)
    texts = known.select("doc_id", F.substring("text", 1, SAMPLE_TEXT_CHARS).alias("part")).join(drawn, "doc_id")
    rows = texts.orderBy("lang", "_n", "part").collect()
    return {name: " ".join(r.part for r in rows if r.lang == name)[:SAMPLE_CHARS] for name in {r.lang for r in rows}}


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document from its text alone.

    ``held_out`` marks the documents that the language samples never include.
    """
    docs = read_table(spark, root, "documents")
    model = fit_languages(language_samples(docs))
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), predicted_language("text", model, spark).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")
