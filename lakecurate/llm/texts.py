"""Array views of text columns, so operators work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that one block of rows holds at most (a single longer text is a block of its own).
BLOCK_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` kept as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """The texts as one array without nulls; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def utf8(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after another, and the offset where each begins (and the last ends)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(texts: pa.LargeStringArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """Runs of rows of about ``block_bytes``, each with the index of its first row, to bound what a step allocates."""
    _, at = utf8(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + block_bytes, side="right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every bit of the input moves every bit of the output."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x
