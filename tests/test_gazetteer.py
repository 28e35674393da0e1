"""Needle ranking and whole-token tagging, and agreement of the two tagging strategies."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakecurate.operators.gazetteer import Gazetteer, gazetteer_needles, tag_by_join

# A small gazetteer of public region names and aliases, in file order.
NAMES = ["Tamil Nadu", "Odisha", "Punjab", "Chandigarh", "Bihar", "Delhi", "Jammu and Kashmir",
         "Uttar Pradesh", "Assam", "Jharkhand"]
ALIASES = [("Orissa", "Odisha"), ("New Delhi", "Delhi"), ("J K", "Jammu and Kashmir"),
           ("J&K", "Jammu and Kashmir"), ("U.P.", "Uttar Pradesh"), ("AS", "Assam"), ("JH", "Jharkhand"),
           ("UP", "Uttar Pradesh"), ("Nowhere Land", "Atlantis"), ("ODISHA", "Odisha")]


def frames(spark):
    names = spark.createDataFrame([(i, n) for i, n in enumerate(NAMES)], "pos int, name string")
    syn = spark.createDataFrame([(i, a, t) for i, (a, t) in enumerate(ALIASES)], "pos int, alias string, target string")
    return names, syn


def test_needles_rank_longest_first_keeping_file_order(spark):
    names, syn = frames(spark)
    rows = gazetteer_needles(names, syn).orderBy("rank").collect()
    needles = [(r.needle, r.target) for r in rows]
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert needles[0] == ("JAMMU AND KASHMIR", "Jammu and Kashmir")
    # alias whose target is unknown is dropped; the repeated (ODISHA, Odisha) pair keeps one place
    assert all(t != "Atlantis" for _, t in needles)
    assert needles.count(("ODISHA", "Odisha")) == 1
    # equal lengths keep candidate order: BIHAR (name 4) before DELHI (name 5)
    assert needles.index(("BIHAR", "Bihar")) < needles.index(("DELHI", "Delhi"))
    # dots and '&' stay in the needle
    assert ("U.P.", "Uttar Pradesh") in needles and ("J&K", "Jammu and Kashmir") in needles


CASES = [
    ("PWD, tamil-nadu", "Tamil Nadu"),
    ("Orissa Mining", "Odisha"),
    ("Punjab Board, Chandigarh", "Chandigarh"),
    ("Delhi Bihar", "Bihar"),
    ("New Delhi office, Bihar", "Delhi"),
    ("BHEL Jharkhandpur", None),
    ("BHEL JHANSI", None),
    ("J&K Bank", "Jammu and Kashmir"),
    ("U.P. Jal Nigam", None),
    ("UP Jal Nigam", "Uttar Pradesh"),
    ("Supply as per list", "Assam"),
    ("", None),
    (None, None),
]


def test_tagging_cases(spark):
    names, syn = frames(spark)
    g = Gazetteer.from_tables(names, syn)
    df = spark.createDataFrame(CASES, "text string, want string")
    got = df.select("want", g.tag(F.col("text")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_join_strategy_agrees_on_cases(spark):
    names, syn = frames(spark)
    needles = gazetteer_needles(names, syn)
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "k int, text string")
    got = {r.k: r.state for r in tag_by_join(df, "text", needles).collect()}
    assert [got[i] for i in range(len(CASES))] == [w for _, w in CASES]


WORDS = ["tamil", "nadu", "new", "delhi", "bihar", "as", "up", "j", "k", "and", "jammu", "kashmir", "punjab",
         "orissa", "x", "board", "-", ",", "&", "uttar", "pradesh", "chandigarh", "jh"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=12), min_size=1, max_size=20))
def test_strategies_agree(spark, texts):
    names, syn = frames(spark)
    needles = gazetteer_needles(names, syn)
    g = Gazetteer.from_tables(names, syn)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "k int, text string")
    by_regex = {r.k: r.s for r in df.select("k", g.tag(F.col("text")).alias("s")).collect()}
    by_join = {r.k: r.state for r in tag_by_join(df, "text", needles).collect()}
    assert by_regex == by_join


def test_tagging_ignores_partitioning(spark):
    names, syn = frames(spark)
    g = Gazetteer.from_tables(names, syn)
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES * 20)], "k int, text string")
    one = {r.k: r.s for r in df.coalesce(1).select("k", g.tag(F.col("text")).alias("s")).collect()}
    many = {r.k: r.s for r in df.repartition(7).select("k", g.tag(F.col("text")).alias("s")).collect()}
    assert one == many
