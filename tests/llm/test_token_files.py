"""Bit-packed token files: exact round trips, random access, and the same ids as the tokenizer gives for whole texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakecurate.llm.texts import plain
from lakecurate.llm.token_files import Reader, WordEncoder, Writer, pack, read_documents, unpack, write_ids


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=70))
@settings(deadline=None)
def test_packed_ids_come_back(bits, ids):
    ids = np.array(ids, np.uint32) & np.uint32(2**bits - 1)
    data = pack(ids, bits)
    assert len(data) == -(-len(ids) * bits // 8)
    assert unpack(data, len(ids), bits).tolist() == ids.tolist()


def test_too_large_ids_are_refused():
    with pytest.raises(ValueError, match="more than 3 bits"):
        pack(np.array([1, 8], np.uint32), 3)


@pytest.mark.parametrize("lengths", [[], [1], [3, 0, 40, 1, 16, 16], [32]])
def test_random_access(tmp_path, lengths):
    ids = np.arange(sum(lengths), dtype=np.uint32) * 7 % 100
    path = str(tmp_path / "file.ids")
    writer = Writer(pa.OSFile(path, "wb"), bits=7, block_ids=16)
    for n, (length, own) in enumerate(zip(lengths, np.split(ids, np.cumsum(lengths)[:-1]) if lengths else [])):
        writer.add(np.array([n]), np.array([length]), own)
    assert writer.close() == (len(lengths), len(ids))
    reader = Reader(pa.OSFile(path))
    assert reader.documents.tolist() == list(range(len(lengths)))
    assert np.diff(reader.starts).tolist() == lengths
    for a in range(len(ids) + 1):
        for b in range(a, len(ids) + 1):
            assert reader.ids(a, b).tolist() == ids[a:b].tolist()


@pytest.fixture(scope="module")
def tokenizer(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


ODD_TEXTS = ["", " ", "The QUICK fox's  tail\tand\nmore\r\n", "naïve été ́x", " no break\x1cfile\x85line", "ΟΔΟΣ ΟΔΟΣ.", "日本語 text 12345",
             "<|endoftext|> a<|startoftext|>b", "a" * 5000, "👩‍👩‍👧 ok", " it's we'll ", "x\x00y ﻿ z", "İstanbul ẞ ǅ"]


def test_words_encode_like_whole_texts(tokenizer):
    ids, lengths = WordEncoder(tokenizer, 1).encode(plain(pa.array([*ODD_TEXTS, None])))
    whole = [x.ids + [1] for x in tokenizer.encode_batch([*ODD_TEXTS, ""], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == whole


@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=30), min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_any_text_encodes_like_the_whole(tokenizer, texts):
    ids, _ = WordEncoder(tokenizer, 1).encode(plain(pa.array(texts)))
    assert ids.tolist() == [i for x in tokenizer.encode_batch(texts, add_special_tokens=False) for i in [*x.ids, 1]]


def test_documents_come_back_in_order(spark, tmp_path, tokenizer, tokenizer_json):
    rows = [(i * 7 % 101, text, "clash") for i, text in enumerate(ODD_TEXTS * 5)] + [(None, "no id", None), (500, None, None), (500, "twice", None), (600, "long words " * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    files = write_ids(docs, str(tmp_path / "ids"), tokenizer_json, end_id=1)
    found = sorted((tuple(r) for r in read_documents(files, str(tmp_path / "ids"), at_once=100).collect()), key=lambda r: r[1])
    assert [r[0] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r[1] for r in found] == [sum(r[2] for r in found[:n]) for n in range(len(found))]
    want = {(i, zlib.crc32(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for i, text, _ in rows}
    assert {(r[0], r[3]) for r in found} == want


def test_no_documents(spark, tmp_path, tokenizer_json):
    files = write_ids(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), tokenizer_json, end_id=1)
    assert read_documents(files, str(tmp_path / "ids")).collect() == []
