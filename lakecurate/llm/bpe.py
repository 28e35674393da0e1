"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file (``base64-token rank`` per line) is written out as a sentencepiece
BPE model: every byte becomes one printable character, every token the string
of its bytes' characters, scored by its negative rank, with no normalisation.
Texts are split by the vocabulary's pattern first; each part is encoded alone.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import sys

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.texts import blocks, plain, read_table

#: The split pattern of the rank files: {L} letters, {N} numbers, {W} white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{W}{L}{N}]+|[{W}]+(?![^{W}])|[{W}]+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "W": r"\s"}
#: Parts whose ids a worker remembers, at most.
REMEMBERED_PARTS = 100_000

# One printable character per byte: Latin letters and marks stand for themselves, the rest for characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARS = {**{b: chr(b) for b in _PRINTABLE}, **{b: chr(256 + i) for i, b in enumerate(_OTHERS)}}


def _as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length-delimited value."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the tokens' ranks, then one unknown piece."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _as_chars(t).encode()) + _field(2, float(-rank)) + _field(3, normal) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # no prefix, white space neither removed nor escaped
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


def character_classes() -> dict[str, str]:
    """The members of each class by the Unicode version of the tiktoken library, as ranges for a character class.

    Every engine has tables of another version, and a letter unknown to one would be split off its word.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    found = {}
    for name, pattern in CLASSES.items():
        matching = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        codes = np.frombuffer(bytes(matching.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32).astype(int)
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        found[name] = "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
    return found


def _short(members: str) -> str:
    """Those ranges of a character class that end by U+FFFF."""
    return "".join(members[i : i + 21] for i in range(0, len(members), 21) if int(members[i + 13 : i + 21], 16) <= 0xFFFF)


def _fill(pattern: str, **classes: str) -> str:
    for name, members in classes.items():
        pattern = pattern.replace(f"{{{name}}}", members)
    return pattern


class ByteBpe:
    """Encodes texts to token ids and back; it travels to workers as its list of tokens and character classes."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens, self.classes = tokens, character_classes()

    @classmethod
    def from_ranks(cls, path: str) -> ByteBpe:
        """Read a rank file; ranks must run from 0 without gaps."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
        if sorted(ranks) != list(range(len(ranks))):
            raise ValueError(f"ranks in {path} have gaps")
        return cls([ranks[i] for i in range(len(ranks))])

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "classes": self.classes}

    def _load(self) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        # matching is much faster with classes that end by U+FFFF
        self.split_short = re.compile(_fill(SPLIT_PATTERN, **{name: _short(members) for name, members in self.classes.items()})).findall
        self.split_any = re.compile(_fill(SPLIT_PATTERN, **self.classes)).findall
        self.whole = {token: struct.pack("<I", i) for i, token in enumerate(self.tokens)}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        if not hasattr(self, "known"):
            self._load()
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        parts = [self.split_short(t) if len(t.encode("utf-16-le")) == 2 * len(t) else self.split_any(t) for t in texts]
        left = []
        for part in set().union(*parts).difference(self.known):
            data = part.encode()
            if (own := self.whole.get(data)) is not None:
                self.known[part] = own
            else:
                left.append((part, _as_chars(data)))
        for (part, _), ids in zip(left, self.model.encode([chars for _, chars in left], num_threads=1), strict=True):
            self.known[part] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a text's ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(text: Column | str, bpe: ByteBpe, spark: SparkSession) -> Column:
    """A text's token ids as bytes (little-endian, four each).  Null and empty texts have none."""
    shared = spark.sparkContext.broadcast(bpe)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([x for _, part in blocks(plain(texts)) for x in shared.value.encode(part.to_pylist())], pa.binary())

    return ids(text)


def decoded(ids: Column | str, bpe: ByteBpe, spark: SparkSession) -> Column:
    """The UTF-8 bytes that token ids stand for; null ids stand for none."""
    shared = spark.sparkContext.broadcast(bpe)

    @F.arrow_udf("binary")
    def data(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(x or b"") for x in column.to_pylist()], pa.binary())

    return data(ids)


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: its token count, and digests of the ids and of the decoded bytes."""
    return round_trip(read_table(spark, root, "documents"), tokenizer_dir)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Token count and digests per row of ``docs``, with the ids themselves if asked for; one pass does both directions."""
    bpe = ByteBpe.from_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary")
    def digests(texts: pa.Array) -> pa.Array:
        rows = []
        for _, part in blocks(plain(texts), 1 << 20):
            for ids in shared.value.encode(part.to_pylist()):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(shared.value.decode(ids)).hexdigest(), ids if keep_ids else None))
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "ids": pa.binary()}
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    found = docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
    return found if keep_ids else found.drop("ids")
