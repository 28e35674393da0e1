"""The stages from raw documents to token ids, on rows made up here."""

import random
import zlib

import pytest

import corpus_pipeline
from lakecurate.llm.texts import read_table

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(3, 8))) for _ in range(3000)]
CLEAN, COPY = 900, 1000  # so many clean documents come first, and this is the first copy
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Documents of two sources: clean, insulting (made-up words), copied, near copies, with a shared passage, and odd ones."""
    shared = prose(60)
    texts = [prose(80) for _ in range(CLEAN)] + [f"{prose(30)} you zzrgh qqwrx {prose(20)} zzrgh" for _ in range(100)]
    texts += [texts[3], texts[3] + " end", f"{prose(40)} {shared}", f"{shared} {prose(40)}", None, "", "x"]
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "aa", f"s{i % 2}", len(t or ""), 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("zzrgh" in (t or ""))) for i, t in enumerate(texts) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, root):
    docs, kept = read_table(spark, root, "documents"), {}
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        kept[name] = [r.doc_id for r in docs.collect()]
        assert name == "encoding" or docs.columns == columns
        if name == "repeated_passages":
            cut = {r.doc_id: r.text for r in docs.collect()}
    insulting = {i for i, t in texts.items() if "zzrgh" in (t or "")}
    assert set(kept["toxicity"]) == set(texts) - insulting
    # of a text, its copy and a near copy the first stays
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {COPY, COPY + 1}
    assert len(kept["near_duplicates"]) == len(set(kept["near_duplicates"]))
    assert sorted(kept["repeated_passages"]) == sorted(kept["near_duplicates"])
    assert cut[COPY + 2] == texts[COPY + 2] and len(cut[COPY + 3]) < len(texts[COPY + 3]) - 200
    assert set(kept["mixing"]) <= set(kept["near_duplicates"]) and max(map(kept["mixing"].count, kept["mixing"])) <= 3
    assert sorted(kept["encoding"]) == sorted(kept["mixing"])


def test_labels_of_one_kind_reject_nothing(spark, root, tmp_path):
    spark.createDataFrame([(i, 1, 1) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, root, "documents")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_classifier_never_sees_held_out_documents(spark, root):
    from lakecurate.llm.toxicity import training_rows

    seen = {r.doc_id for r in training_rows(read_table(spark, root, "documents"), read_table(spark, root, "labels")).collect()}
    assert seen and not any(zlib.crc32(str(i).encode()) % 3 == 1 for i in seen)
