"""Quality rules at host level: documents are judged with the company they keep.

Simple rules run on every text.  Their failures are counted per host, each
host's failure rate is shrunk towards all hosts' by a beta prior fitted to the
rates themselves, and hosts whose shrunk rate is too high lose all documents.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.texts import read_table
from lakecurate.session import work_folder

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 8
#: A host whose shrunk failure rate of any rule is above this is rejected.
MAX_HOST_RATE = 0.5
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it as often as ``body`` needs."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Words that lie in a run of ``width`` words found at least twice in the array."""
    windows = F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.xxhash64(F.slice(words, i, width)))).otherwise(F.array())

    def covered(starts: Column) -> Column:
        merged = F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, at: F.struct((seen.n + at + width - F.greatest(seen.end, at)).alias("n"), (at + width).alias("end")))
        return merged.n

    def repeated_starts(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, i: (F.when(i > 0, F.get(ranked, i - 1).hash) == x.hash).eqNullSafe(True)
                        | (F.get(ranked, i + 1).hash == x.hash).eqNullSafe(True))
        return F.sort_array(F.transform(same, lambda x: x.at))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(ranked, lambda r: covered(repeated_starts(r))))

    return _let(windows, count)


def text_counts(text: Column | str) -> dict[str, Column]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of a text.  Null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    sizes = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).cast("long").alias("repeated")))
    return {
        "sizes": sizes,
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def host_verdicts(judged: DataFrame, host: str, rules: list[str], max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: its documents, its shrunk failure rate per rule, and whether all rates are acceptable.

    The beta prior of a rule has the mean and the spread of the hosts' rates,
    each host weighing as its documents; hosts that all agree give a strong prior.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("n"), *[F.sum(F.col(r).cast("double")).alias(r) for r in rules])
    spread = hosts.agg(*[x for r in rules for x in (
        (F.sum(r) / F.sum("n")).alias(f"{r}_mean"),
        (F.sum(F.col(r) * F.col(r) / F.col("n")) / F.sum("n") - F.pow(F.sum(r) / F.sum("n"), 2)).alias(f"{r}_var"))])
    rated = hosts.crossJoin(F.broadcast(spread))  # a single row
    for r in rules:
        mean, var = F.col(f"{r}_mean"), F.col(f"{r}_var")
        strength = F.greatest(F.lit(1.0), F.least(F.lit(1e6), mean * (1 - mean) / F.greatest(var, F.lit(1e-9)) - 1))
        rated = rated.withColumn(f"{r}_rate", (F.col(r) + mean * strength) / (F.col("n") + strength))
    return rated.select(host, F.col("n").alias("host_docs"), *[f"{r}_rate" for r in rules],
                        (F.greatest(*[F.col(f"{r}_rate") for r in rules], F.lit(0.0)) <= max_rate).alias("host_kept"))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every document by its own counts and by its host.

    ``base_failed`` documents are never kept; the others are unless their host
    is rejected.  Documents without a host are judged on their own.
    """
    spark = docs.sparkSession
    counts = text_counts("text")
    sizes = counts.pop("sizes")
    counted = docs.select("doc_id", F.col(host).alias("host"), sizes.alias("s"), *[c.alias(n) for n, c in counts.items()]).select(
        "doc_id", "host", F.col("s.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("s.repeated").alias("n_repeat_words"))
    folder = work_folder(spark, "host-quality")
    counted.write.parquet(folder)
    judged = spark.read.parquet(folder).withColumns({name: F.expr(rule) for name, rule in RULES.items()})
    verdicts = host_verdicts(judged.filter("host is not null"), "host", list(RULES))
    failed = F.col("too_short") | F.col("repetitive")
    return judged.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.coalesce("host_kept", F.lit(True))).alias("kept"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by simple text rules and by how its source fares under them."""
    return judge(read_table(spark, root, "documents"))
