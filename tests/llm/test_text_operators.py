"""Text operators against brute force, round trips and held-out accuracy, on small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lakecurate.llm import bpe, host_quality, languages, licenses, near_duplicates, repeated_text, toxicity
from lakecurate.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, host string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


BASE = prose(120)
# odd rows: null and empty texts, blanks only, copies, a near copy, one very long text, a null id
TEXTS = [BASE, None, "", " \n\t ", BASE, BASE.replace(BASE.split()[60], "changed", 1), prose(30000), "one", "one",
         prose(30) + "\n" + BASE[100:300] + "\n" + prose(30), "a b c d e f g h " * 6, "é漢😀 " * 20, "#$% " * 40, "x" * 200, "x" * 120]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa" if i % 2 else None, f"s{i % 2}" if i % 5 else None, len(t or ""), 0.5, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, BASE, None, None, 1, None, None)], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.filter("false")
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert host_quality.judge(none).count() == 0
    assert bpe.round_trip(none).count() == 0
    assert none.select(licenses.license_scan("text")).count() == 0
    model = toxicity.fit_toxicity(none.withColumn("toxic", F.lit(1)))
    assert [r[0] for r in docs.select(toxicity.toxicity_score("text", model, spark)).distinct().collect()] == [0.5]
    nothing = languages.fit_languages({})
    assert {r[0].lang_pred for r in docs.select(languages.predicted_language("text", nothing, spark)).collect()} == {"und"}


def test_suffixes_are_in_order_as_far_as_asked():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = bytes(rng.integers(1, rng.integers(2, 5), rng.integers(1, 60)).tolist())
        depth = int(rng.integers(1, 70))
        order = suffix_order(np.frombuffer(text, np.uint8), depth)
        assert sorted(order) == list(range(len(text)))
        prefixes = [text[i : i + depth] for i in order]
        assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("step", [1 << 20, 500])
def test_repeated_passages_match_brute_force(docs, step, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", step * 2)
    monkeypatch.setattr(repeated_text, "STEP_BYTES", step)
    first = {}
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    for i, text in data.items():
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], i)
    found = by_id(repeated_text.remove_repeats(docs))
    for i, text in data.items():
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(found[i])[1:] == (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()), i
    assert found[None].n_removed == 0


def test_a_passage_in_every_document_is_no_single_task(spark, monkeypatch):
    # made-up documents: one passage between letters that differ in each
    passage = prose(40)[:150]
    texts = ["".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz", k=60)) + passage + "".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(3000)]
    spans = repeated_text.repeated_spans

    def bounded(doc, start, data, at):
        assert len(data) < 120_000, f"{len(data)} bytes of stretches in one group"
        return spans(doc, start, data, at)

    monkeypatch.setattr(repeated_text, "repeated_spans", bounded)
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_text, "STEP_BYTES", 20_000)
    first = {}
    for i, text in enumerate(texts):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], i)
    found = by_id(repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        gone = {q for p in range(len(text) - 49) if first[text[p : p + 50]] < i for q in range(p, p + 50)}
        kept = "".join(c for q, c in enumerate(text) if q not in gone)
        assert (found[i].n_removed, found[i].kept_sha256) == (len(gone), hashlib.sha256(kept.encode()).hexdigest()), i


def test_near_duplicates_match_brute_force(docs):
    found = by_id(near_duplicates.near_duplicate_classes(docs))
    assert len(found) == len(TEXTS) + 1
    assert [found[i].class_id for i in (0, 4, 5)] == [0, 0, 0]
    assert found[8].class_id == 7
    assert all(found[i].class_id == i for i in (1, 2, 3, 6, 9, 10, 11, 12, 13, 14))


def test_dart_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(0)
    left, weights = rng.integers(0, 2**63, 300).astype(np.uint64), rng.uniform(0.3, 3, 300)
    right = np.concatenate([left[:200], rng.integers(0, 2**63, 100).astype(np.uint64)])
    ranks = near_duplicates.dart_signatures(np.concatenate([left, right]), np.tile(weights, 2), np.repeat([0, 1], 300), 2, 20_000)
    shared = weights[:200].sum()
    assert abs((ranks[0] == ranks[1]).mean() - shared / (2 * weights.sum() - shared)) < 0.02


def test_members_of_other_classes_are_linked_once():
    sets = [np.arange(a, a + 100, dtype=np.uint32) for a in (0, 1, 5, 50, 500)]
    left, right = near_duplicates.similar_members(sets, np.array([1, 2, 2, 3, 4]))
    assert [(int(a), int(b)) for a, b in zip(left, right, strict=True)] == [(0, 1)]


def test_shingle_sets_of_texts_without_candidates_stay_where_they_are(spark):
    texts = spark.range(20_000).select(F.xxhash64("id").alias("content"), F.lit(b"1234").alias("shingles"))
    wanted = spark.range(0, 20_000, 100).select(F.xxhash64("id").alias("content"))
    left = texts.filter(near_duplicates.likely_in("content", wanted))
    assert left.join(wanted, "content").count() == 200 and left.count() < 210
    assert near_duplicates._sets(wanted, texts).count() == 200


def test_encoding_matches_tiktoken_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.ByteBpe.from_ranks(path)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    judge = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens.tokens)}, special_tokens={})
    pieces = [" ", "\n", "a", "ß", "1", "²", "'", "ll", " ", "\x1c", "\x85", "漢", "😀", "\x00", "<unk>", "▁", "ing", "!!", "́"]
    texts = ["".join(RANDOM.choices(pieces, k=RANDOM.randint(0, 30))) for _ in range(2000)]
    for text, ids in zip(texts, tokens.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == judge.encode_ordinary(text)
        assert tokens.decode(ids) == text.encode()
    # every character in a word, in texts with and without characters beyond U+FFFF
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for text in ("".join(f"a{c}b1{c} " for c in every[i : i + 5000]) + end for i in range(0, len(every), 5000) for end in ("", "😀")):
        assert np.frombuffer(tokens.encode([text])[0], "<u4").tolist() == judge.encode_ordinary(text)
    for i, row in by_id(bpe.round_trip(docs)).items():
        text = BASE if i is None else TEXTS[i] or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.n_tokens == len(judge.encode_ordinary(text))


def test_host_quality_counts_match_brute_force(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    found = by_id(host_quality.judge(docs))
    for i, text in enumerate(t or "" for t in TEXTS):
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        repeated = {j + k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(8)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_hosts_are_rejected_by_shrunk_rates(spark):
    rows = [("good", False)] * 95 + [("good", True)] * 5 + [("bad", True)] * 90 + [("bad", False)] * 10 + [("new", True)]
    verdicts = {r.host: r for r in host_quality.host_verdicts(spark.createDataFrame(rows, "host string, rule boolean"), "host", ["rule"]).collect()}
    assert verdicts["good"].host_kept and not verdicts["bad"].host_kept
    assert 0.4 < verdicts["new"].rule_rate < 1


def test_licenses_are_found_and_inner_detections_dropped():
    text = "Licensed under the Apache License, Version 2.0. See the MIT license, or mit\nLICENSE"
    assert licenses.scan(text) == (15, 3, 3, 13, "apache,mit", "apache,apache-2.0,mit", 0.95)
    assert licenses.scan("") == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan("submit license") == (2, 0, None, None, "", "", 0.0)
    assert [r.label for _, _, r in licenses.detections(" spdx license identifier gpl 2 0 ")] == ["gpl-2.0"]


def test_languages_are_told_apart(spark):
    # two made-up languages over different syllables
    def speak(syllables, n):
        return " ".join("".join(RANDOM.choices(syllables, k=RANDOM.randint(1, 3))) for _ in range(n))

    one, two = ["ka", "to", "mi", "ra"], ["ak", "ot", "im", "ra"]
    model = languages.fit_languages({"one": speak(one, 2000), "two": speak(two, 1000)})
    rows = [(speak(s, n), name) for s, name in ((one, "one"), (two, "two")) for n in (8, 50, 3000)]
    rows += [(None, "und"), ("", "und"), ("12 %", "und")]
    df = spark.createDataFrame(rows, "text string, lang string").withColumn("p", languages.predicted_language("text", model, spark))
    assert all(r.p.lang_pred == r.lang and 0 <= r.p.score <= 1 for r in df.collect())


def test_toxicity_holds_out(spark):
    # "zorgle" and "vexlop" stand for insults; a few labels are wrong
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        text = prose(60) + (f" {RANDOM.choice(['zorgle', 'vexlop'])} " * 2 + prose(5) if bad else "")
        rows.append((i, text, int(bad) if i % 31 else 1 - int(bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.filter("doc_id < 400"))
    scored = df.filter("doc_id >= 400").select("doc_id", toxicity.toxicity_score("text", model, spark).alias("s")).collect()
    assert sum((r.s >= 0.7) == (r.doc_id % 4 == 0) for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity_score("text", model, spark)).collect()
    assert odd[0] == odd[1] and 0 < odd[0][0] < 0.7
