"""Token ids of a corpus in bit-packed files that allow random access.

A file holds the ids of consecutive documents in blocks, each id in the fewest
bits that number the vocabulary.  After the blocks come the byte offset of each
block, the documents' ids and where each document starts, then a fixed-size end
that says how many there are.  A reader starts from the end and unpacks only the
blocks that it needs.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecurate.llm.texts import BLOCK_BYTES, blocks, plain, read_table
from lakecurate.session import stored, work_folder
from lakecurate.sources.paths import filesystem

BLOCK_IDS = 1 << 16
#: The end of a file: ids, documents, blocks, bits per id, ids per block, and the format's name.
END = "<qqqii8s"
FORMAT = b"packids1"
#: Words whose ids a task remembers, about, and words encoded at once.
REMEMBERED_WORDS, PORTION = 1_000_000, 5_000
#: Stands for a document without an id.
NO_ID = -(2**63)

FILES = "part int, file string, documents long, ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first, one after another; the last byte is filled up with zeros."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    columns = np.unpackbits(octets, axis=1, bitorder="little")
    return np.packbits(columns[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` put into ``data``."""
    if bits % 8 == 0:
        octets = np.zeros((count, 4), np.uint8)
        octets[:, : bits // 8] = np.frombuffer(data, np.uint8).reshape(count, bits // 8)
        return octets.view("<u4").ravel()
    columns = np.zeros((count, 32), np.uint8)
    columns[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little", count=count * bits).reshape(count, bits)
    return np.packbits(columns, axis=1, bitorder="little").view("<u4").ravel()


class Writer:
    """Appends documents to an open file; ids are packed as soon as a block is full."""

    def __init__(self, out: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, bits, block_ids
        self.waiting, self.count, self.at = np.zeros(0, np.uint32), 0, 0
        self.offsets: list[int] = []
        self.documents: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def add(self, documents: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(documents)
        self.lengths.append(lengths)
        self.count += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        while len(self.waiting) >= self.block_ids:
            self._block(self.waiting[: self.block_ids])
            self.waiting = self.waiting[self.block_ids :]

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        self.at += self.out.write(pack(ids, self.bits))

    def close(self) -> tuple[int, int]:
        """Write what is left and the file's end; gives the number of documents and ids."""
        if len(self.waiting):
            self._block(self.waiting)
        documents = np.concatenate([np.zeros(0, np.int64), *self.documents])
        starts = np.cumsum(np.concatenate([[0], *self.lengths]), dtype=np.int64)
        for table in (np.array([*self.offsets, self.at]), documents, starts):
            self.out.write(table.astype("<i8").tobytes())
        self.out.write(struct.pack(END, self.count, len(documents), len(self.offsets), self.bits, self.block_ids, FORMAT))
        self.out.close()
        return len(documents), self.count


class Reader:
    """Random access to an open file: ``documents`` are their ids, ``starts`` the place of each one's first id."""

    def __init__(self, file: pa.NativeFile):
        self.file, size, tail = file, file.size(), struct.calcsize(END)
        self.count, documents, n_blocks, self.bits, self.block_ids, name = struct.unpack(END, file.read_at(tail, size - tail))
        if name != FORMAT:
            raise ValueError("not a file of packed ids")
        tables = 8 * (n_blocks + 1 + documents + documents + 1)
        tables = np.frombuffer(file.read_at(tables, size - tail - tables), "<i8")
        self.offsets, self.documents, self.starts = np.split(tables, [n_blocks + 1, n_blocks + 1 + documents])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``, reading only their blocks."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        found = []
        for n in range(first, last + 1):
            own = data[self.offsets[n] - self.offsets[first] : self.offsets[n + 1] - self.offsets[first]]
            found.append(unpack(own, min(self.block_ids, self.count - n * self.block_ids), self.bits))
        return np.concatenate(found)[start - first * self.block_ids : end - first * self.block_ids]


class WordEncoder:
    """Encodes texts with a BPE tokenizer that treats what white space separates alone.

    Then every different word needs to be encoded only once, however often it
    occurs.  The tokenizer must also treat punctuation after letters alone.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.array([self.end_id], np.uint32), np.array([0, 1])  # the first entry closes a text

    def _add(self, *found: tuple[list[str], np.ndarray, np.ndarray]) -> None:
        """Remember words with their ids, one after another, and how many each has."""
        for words, _, _ in found:
            self.known.update(zip(words, range(len(self.known) + 1, len(self.known) + 1 + len(words)), strict=True))
        sizes = np.concatenate([np.zeros(0, np.int64), *(sizes for _, _, sizes in found)])
        self.ids, self.ends = np.concatenate([self.ids, *(ids for _, ids, _ in found)]), np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def _ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, by their numbers, one after another, and how many each has."""
        sizes = np.diff(self.ends)[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[numbers] - ends + sizes, sizes)], sizes

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``: letters many at once, and punctuation after letters apart from them."""
        stems = [word.rstrip(punctuation) for word in words]
        pairs = {word: (stem, word[len(stem) :]) for word, stem in zip(words, stems, strict=True) if len(stem) < len(word) and stem.isalpha()}
        new = [x for x in dict.fromkeys(x for word in words for x in pairs.get(word, (word,))) if x not in self.known]
        letters, others, found = [x for x in new if x.isalpha()], [x for x in new if not x.isalpha()], []
        for at in range(0, len(letters), PORTION):
            part = letters[at : at + PORTION]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids])
            if len(ends) == len(part):
                found.append((part, ids, np.diff(ends, prepend=-1)))
            else:  # the tokenizer doesn't take all these characters for letters
                others += part
        for at in range(0, len(others), PORTION):  # the tokenizer's results take far more memory than their ids
            part = others[at : at + PORTION]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            found.append((part, np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(x) for x in ids])))
        self._add(*found)
        ids, sizes = self._ids(np.array([self.known[x] for pair in pairs.values() for x in pair], np.int64))
        self._add((list(pairs), ids, sizes.reshape(-1, 2).sum(axis=1)))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each text's followed by the end id, and the number of ids of each."""
        for space in "\t\n\r":
            texts = pc.replace_substring(texts, space, " ")
        words = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        self._learn([word for word in different if word not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        which = np.insert(numbers[coded.indices.to_numpy()], np.cumsum(counts), 0)
        ids, sizes = self._ids(which)
        return ids, np.diff(np.cumsum(sizes)[np.cumsum(counts + 1) - 1], prepend=0)


def write_ids(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending order of doc_id; gives the files in that order.

    Null texts are empty, so only ``end_id`` stands for them.  Rows without an id
    come first; rows that share one follow each other by a hash of their text.  A
    file of a failed task is never listed.
    """
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    bits = max(1, (max(vocabulary, end_id + 1) - 1).bit_length())
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    placed = placed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        encoder, writer = WordEncoder(Tokenizer.from_str(shared.value), end_id), None
        store, inside = filesystem(folder)
        store.create_dir(inside, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        for batch in batches:
            names = pc.fill_null(batch["doc_id"], NO_ID).to_numpy()
            for at, part in blocks(plain(batch["text"]), 2 * BLOCK_BYTES):
                writer = writer or Writer(store.open_output_stream(f"{inside}/{name}", compression=None), bits)
                ids, lengths = encoder.encode(part)
                writer.add(names[at : at + len(part)], lengths, ids)
        if writer:
            documents, ids = writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name],
                                              "documents": [documents], "ids": [ids]})

    return stored(placed.mapInArrow(write, FILES), "token-files")


def read_documents(files: DataFrame, folder: str, at_once: int = 1 << 20) -> DataFrame:
    """Read files written by :func:`write_ids`: where each document's ids start in the corpus, their number and CRC-32.

    ``files`` has a row per file.  Whole documents are unpacked together, about ``at_once`` ids of them.
    """
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = filesystem(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with store.open_input_file(f"{inside}/{entry['file']}") as file:
                    reader, first = Reader(file), 0
                    while first < len(reader.documents):
                        last = max(first + 1, int(np.searchsorted(reader.starts, reader.starts[first] + at_once, side="right")) - 1)
                        starts = reader.starts[first : last + 1]
                        data = memoryview(reader.ids(int(starts[0]), int(starts[-1])).tobytes())
                        places = 4 * (starts - starts[0])
                        names = reader.documents[first:last]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names, mask=names == NO_ID), pa.array(starts[:-1] + entry["start"]), pa.array(np.diff(starts)),
                             pa.array([zlib.crc32(data[a:b]) for a, b in zip(places, places[1:])], pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])
                        first = last

    return listed.repartition(max(1, files.count()), "file").mapInArrow(read, DOCUMENTS)


def pack_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, each closed by id 1, and read them back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = work_folder(spark, "token-ids")
    return read_documents(write_ids(read_table(spark, root, "documents"), folder, tokenizer_json, end_id=1), folder)
