"""Supplier groups and the word index against plain versions in Python."""

import unicodedata
from collections import defaultdict

import pytest
from lakecurate.plans.search_jobs import TEXTS_PER_TASK, search_word_index, word_index

AWARDS = "internal_id string, organisation_name string, selected_bidders string, selected_bidder_address string"


def plain_groups(rows):
    """Suppliers joined by walking from address to address."""
    tidy = [(org, " ".join(s.upper().split()), " ".join((a or "").upper().split())) for _, org, s, a in rows if s and s.split()]
    at, buyers = defaultdict(set), defaultdict(set)
    for org, supplier, address in tidy:
        buyers[supplier] |= {org} - {None}
        if any(c in "0123456789" for c in address):
            at[address].add(supplier)
    found = {}
    for supplier in buyers:
        group, left = set(), {supplier}
        while left:
            group |= left
            left = {s for members in at.values() if members & left for s in members} - group
        common = {b for b in set().union(*(buyers[s] for s in group)) if sum(b in buyers[s] for s in group) > 1}
        found[supplier] = (min(group), len(group), len(common))
    return found


def plain_words(text):
    found, word = set(), ""
    for c in (text or "") + " ":
        if unicodedata.category(c)[0] in "LMN":
            word += c
        else:
            found |= {word.lower()} - {""}
            word = ""
    return found


@pytest.mark.parametrize("block_ids", [3, 1000])
def test_word_index_matches_plain_lists(spark, block_ids):
    texts = ["Road works, road", "सड़क निर्माण कार्य", "É2é  x_y", "", None, "a-b a.b", "ROAD"] * 9
    rows = [("t" if i % 4 else "u", f"id{i * 7 % 50}", text) for i, text in enumerate(texts)]
    ids = defaultdict(set)
    for table, key, text in rows:
        for word in plain_words(text):
            ids[word, table].add(key)
    wanted = {(word, table, n // block_ids): (len(own), sorted(own)[n : n + block_ids]) for (word, table), own in ids.items() for n in range(0, len(own), block_ids)}
    found = word_index(spark.createDataFrame(rows, "table_name string, internal_id string, text string").repartition(4), block_ids).collect()
    assert {(r.word, r.table_name, r.block): (r.records, r.ids) for r in found} == wanted and len(found) == len(wanted)


def test_search_index_is_stored_in_order(spark, sf_small):
    index = search_word_index(spark, sf_small)
    keys = [tuple(r) for r in index.select("word", "table_name", "block").collect()]
    assert len(keys) == len(set(keys)) > 100
    assert all(len(r.ids) == min(1000, r.records - 1000 * r.block) for r in index.collect())


def test_word_index_takes_more_tasks_for_more_texts(spark, capsys):
    texts = spark.range(12 * TEXTS_PER_TASK).selectExpr("'t' table_name", "string(id) internal_id", "if(id % 50000 = 0, 'word', null) text")
    index = word_index(texts)
    assert index.select("records").distinct().collect() == [(6,)]
    index.explain()
    assert ", 12), REPARTITION_BY_NUM" in capsys.readouterr().out
