"""Region gazetteer: ranked needles and longest-match tagging of free text.

A needle is a canonical region name or an alias, upper-cased and nothing else.
Text is normalised into padded upper-case tokens, and the text's region is the
target of the best-ranked needle that occurs in it as whole tokens.  Rank is by
needle length, longest first, ties kept in candidate order (names in file
order, then aliases in file order); where in the text a needle occurs never
matters.

Two strategies produce the same tags:

* ``Gazetteer.tag`` compiles the needles into one regular expression (a
  character trie, greedy so that the longest needle at each position wins) and
  keeps everything in one projection: no shuffle, no key, no join.  It suits
  gazetteers of up to some thousands of needles.
* ``tag_by_join`` joins the phrases of each text with the needles, first by their
  first token and then whole, and keeps the best rank per text.  It suits dictionaries too
  large for one expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.functions.text import normalise_tokens

# Needles that can occur in normalised text: tokens of A-Z/0-9 joined by single
# blanks (or the empty needle).  Others (dots, '&', lower-case letters after
# upper-casing, double blanks) can never match and are left out of the pattern.
_LIVE_NEEDLE = re.compile(r"^([A-Z0-9]+( [A-Z0-9]+)*)?$")

DEFAULT_MAX_PATTERN_NEEDLES = 20_000


def gazetteer_needles(
    names: DataFrame,
    *aliases: DataFrame,
    name_col: str = "name",
    name_pos_col: str = "pos",
    alias_col: str = "alias",
    target_col: str = "target",
    alias_pos_col: str = "pos",
) -> DataFrame:
    """Ranked ``(needle, target, rank)`` from region names and tables of aliases.

    Candidates are every name (its own target) in position order, then table by
    table every alias whose target is a known name, in position order.  A
    repeated ``(needle, target)`` pair keeps its first place; rank is by
    character length, longest first, and ties keep candidate order.
    """
    canon = names.select(F.col(name_col).alias("target")).where(F.col("target").isNotNull()).distinct()
    candidates = names.select(
        F.upper(F.col(name_col)).alias("needle"),
        F.col(name_col).alias("target"),
        F.lit(0).alias("src"),
        F.col(name_pos_col).cast("long").alias("pos"),
    )
    for number, table in enumerate(aliases, 1):
        candidates = candidates.unionByName(table.select(
            F.upper(F.col(alias_col)).alias("needle"),
            F.col(target_col).alias("target"),
            F.lit(number).alias("src"),
            F.col(alias_pos_col).cast("long").alias("pos"),
        ).join(canon, "target", "left_semi"))
    candidates = candidates.where(F.col("needle").isNotNull())
    first = candidates.groupBy("needle", "target").agg(F.min(F.struct("src", "pos")).alias("first")).withColumn(
        "len", F.length("needle"))
    # Rank = needles in longer length groups + place inside the own length group.
    # Each length group is ranked by its own window, and the per-length counts
    # (one row per distinct length) give the offsets, so no single task ever
    # holds the whole dictionary.
    within = Window.partitionBy("len").orderBy(F.col("first.src"), F.col("first.pos"))
    ranked = first.withColumn("_in", F.row_number().over(within))
    sizes = first.groupBy("len").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "len",
        (F.sum("_n").over(Window.orderBy(F.col("len").desc())) - F.col("_n")).alias("_before"),
    )
    return ranked.join(F.broadcast(offsets), "len").select(
        "needle", "target", (F.col("_before") + F.col("_in")).cast("int").alias("rank"))


def _trie_pattern(needles: list[str]) -> str:
    """Regex matching any of ``needles``, preferring the longest at a position."""
    trie: dict = {}
    for n in needles:
        node = trie
        for ch in n:
            node = node.setdefault(ch, {})
        node[""] = {}

    def build(node: dict) -> str:
        terminal = "" in node
        branches = [re.escape(ch) + build(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if terminal:
            return "(?:" + body + ")?"
        return body

    return build(trie)


@dataclass(frozen=True)
class Gazetteer:
    """Needles from :func:`gazetteer_needles`: collected in rank order, or kept as a ``table`` if there are too many."""

    entries: tuple[tuple[str, str, int], ...]
    table: DataFrame | None = None

    @classmethod
    def from_needles(cls, needles: DataFrame, max_needles: int = DEFAULT_MAX_PATTERN_NEEDLES) -> "Gazetteer":
        """Collect a ranked needle frame of up to ``max_needles`` rows; a larger one is joined with the texts instead."""
        rows = needles.orderBy("rank").limit(max_needles + 1).collect()
        if len(rows) > max_needles:
            return cls((), needles)
        return cls(tuple((r["needle"], r["target"], int(r["rank"])) for r in rows))

    @classmethod
    def from_tables(cls, names: DataFrame, *aliases: DataFrame, **kw) -> "Gazetteer":
        return cls.from_needles(gazetteer_needles(names, *aliases), **kw)

    def live(self) -> list[tuple[str, str, int]]:
        """Entries that can match normalised text, the best rank per needle text."""
        seen: set[str] = set()
        out = []
        for needle, target, rank in self.entries:
            if needle in seen or not _LIVE_NEEDLE.match(needle):
                continue
            seen.add(needle)
            out.append((needle, target, rank))
        return out

    def pattern(self) -> str | None:
        live = self.live()
        if not live:
            return None
        return "(?<= )(?=(" + _trie_pattern([n for n, _, _ in live]) + ") )"

    def _maps(self) -> tuple[Column, Column]:
        # Literal maps written as SQL text: one call each instead of one per needle.
        live = self.live()

        def q(text: str) -> str:
            return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

        rank_of = F.expr("map(" + ", ".join(f"{q(n)}, {r}" for n, _, r in live) + ")")
        target_of = F.expr("map(" + ", ".join(f"{r}, {q(t)}" for _, t, r in live) + ")")
        return rank_of, target_of

    def tag_normalised(self, norm: Column) -> Column:
        """Region of already normalised text (see :func:`normalise_tokens`)."""
        live = self.live()
        if not live:
            return F.lit(None).cast("string")
        rank_of, target_of = self._maps()
        matches = F.regexp_extract_all(norm, F.lit(self.pattern()), 1)
        best = F.array_min(F.transform(matches, lambda m: F.try_element_at(rank_of, m)))
        return F.try_element_at(target_of, best)

    def tag(self, text: Column) -> Column:
        """Region of raw text: normalise, then find the best-ranked whole-token needle."""
        return self.tag_normalised(normalise_tokens(text))

    def tagged(self, df: DataFrame, column: str = "state") -> DataFrame:
        """``df`` with the text in ``column`` replaced by its region, whatever the size of the gazetteer."""
        if self.table is None:
            return df.withColumn(column, self.tag(F.col(column)))
        found = tag_by_join(df.withColumnRenamed(column, "_tagged_text"), "_tagged_text", self.table, out_col=column)
        return found.select(df.columns)


def tag_by_join(df: DataFrame, text_col: str, needles: DataFrame, *, out_col: str = "state", needle_col: str = "_needle") -> DataFrame:
    """Add each text's region and the needle that gave it, by joining its token n-grams with ``needles``.

    A phrase is looked up only where some needle begins with its first token, and
    only in the lengths that such needles have.  Of what is found,
    the best rank of each text is joined back by the text's digest, so rows
    need no key and repeated texts are no matter.  Texts without a needle, and
    NULL ones, have NULL in both columns.  The empty needle occurs where the
    normalised text has two blanks in a row.
    """
    live = needles.where(F.col("needle").rlike(_LIVE_NEEDLE.pattern))
    best_live = live.groupBy("needle").agg(F.min(F.struct("rank", "target")).alias("b")).select("needle", "b.rank", "b.target")
    max_tokens = int(best_live.agg(F.max(F.size(F.split("needle", " ")))).first()[0] or 1)
    norm = normalise_tokens(F.col(text_col))
    tokens = df.where(F.col(text_col).isNotNull()).select(
        F.md5(text_col).alias("_k"), F.filter(F.split(norm, " "), lambda t: t != "").alias("_tok"), norm.contains("  ").alias("_blank"))
    # From every token on, as many tokens as the longest needle has; most end at the first join.
    ahead = F.transform(F.col("_tok"), lambda _, i: F.array_join(F.slice("_tok", i + 1, max_tokens), " "))
    phrases = tokens.select("_k", F.explode(F.array_distinct(ahead)).alias("_ahead")).withColumn("first", F.substring_index("_ahead", " ", 1))
    begun = best_live.where("needle != ''").groupBy(F.substring_index("needle", " ", 1).alias("first")).agg(
        F.collect_set(F.size(F.split("needle", " "))).alias("sizes"))
    grams = phrases.join(begun, "first").select("_k", "_ahead", F.explode("sizes").alias("_n")).select(
        "_k", F.expr("substring_index(_ahead, ' ', _n)").alias("needle"))
    blanks = tokens.where("_blank").select("_k", F.lit("").alias("needle"))
    best = grams.unionByName(blanks).join(best_live, "needle").groupBy("_k").agg(F.min(F.struct("rank", "target", "needle")).alias("_b"))
    found = best.select(F.col("_k").alias("_digest"), F.col("_b.target").alias(out_col), F.col("_b.needle").alias(needle_col))
    return df.join(found, F.md5(F.col(text_col)) == F.col("_digest"), "left").drop("_digest")
