"""Remove passages that an earlier document already holds, by suffix sorting.

A passage is a run of 50 bytes.  Runs are first dealt out so that equal ones
meet: every run goes where the smallest hashed 10-byte string in it leads, and
neighbouring runs with the same one travel as one stretch of text.  Stretches
that cannot share a run with another document are set aside; equal stretches
count once.  What is left is suffix-sorted by difference cover, and suffixes
that agree with their neighbour in 50 bytes belong to one passage, which stays
in the document with the smallest id and goes from all others.

Around a passage that many documents hold, the stretches differ in each of them,
so those of one 10-byte string can outgrow a task.  Such frequent strings are
found beforehand; the runs they lead are dealt out one by one, by their own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.near_duplicates import run_hashes
from lakecurate.llm.suffixes import suffix_order
from lakecurate.llm.texts import blocks, mixed, plain, read_table, utf8
from lakecurate.session import work_folder

PASSAGE, CORE = 50, 10
#: Bytes of documents per bucket; a task holds about four times that in stretches.
BUCKET_BYTES = 2 << 20
#: Bytes of documents whose stretches are packed together.
PACKED_BYTES = 12 << 20
#: Bytes that one step hashes or suffix-sorts at once; only stretches with one core must stay together.
STEP_BYTES = 1 << 20
#: Frequent cores are looked for in this many bytes of documents, or in every 64th document if those are more.
SAMPLE_BYTES, SAMPLE_EVERY = 8 << 20, 64
SHARED = PASSAGE - CORE + 1

STRETCHES = "bucket long, docs binary, starts binary, lengths binary, text binary, kind string"
SPANS = "doc_id long, first long, last long"


def _packed(values: np.ndarray) -> bytes:
    """Compress integers by their differences, equal bytes of them side by side."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.cumsum(np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).ravel())


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one integer; positions without as many are left out."""
    n = max(0, len(data) - 7)
    words = np.empty(n, np.uint64)
    for i in range(min(8, n)):
        words[i::8] = np.frombuffer(data, "<u8", count=(n - i + 7) // 8, offset=i)
    return words


def core_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the ten bytes from every position, given the eight from each."""
    h = words[:-2] * np.uint64(0x9E3779B97F4A7C15)
    h ^= words[2:] * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xA24BAED4963EE407)
    return h


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    lowest, reach = values, 1
    while reach * 2 <= width:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), reach * 2
    return np.minimum(lowest[: len(values) - width + 1], lowest[width - reach :]) if reach < width else lowest


def stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into stretches whose 50-byte runs have the same smallest core.

    Returns for each its text's index, its start and end in ``data``, and the core's hash.
    """
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    core = _window_minima(core_hashes(eight_bytes(data)), PASSAGE - CORE + 1)
    # a run must end where its text does
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(at[1:] - PASSAGE + 1, at[:-1]), 1)
    np.add.at(edge, at[1:], -1)
    whole = np.cumsum(edge)[: len(core)] == 0
    changed = np.concatenate([[True], (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])])
    firsts = np.flatnonzero(changed)
    lasts = np.concatenate([firsts[1:], [len(core)]])
    inside = whole[firsts]
    firsts, lasts = firsts[inside], lasts[inside]
    return np.searchsorted(at, firsts, side="right") - 1, firsts, lasts + PASSAGE - 1, core[firsts]


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _smallest(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row, the smallest document among those with its key."""
    same = np.unique(key, return_inverse=True)[1]
    smallest = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, doc)
    return smallest[same]


def _joined(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans in order, those that touch the one before joined to it."""
    if not len(doc):
        return doc, first, last
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    opens = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] > last[:-1])]))
    return doc[opens], first[opens], np.maximum.reduceat(last, opens)


def _by_bucket(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """The rows of each bucket, by document and place."""
    order = np.lexsort((start, doc, bucket))
    return np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []


def _dealt(doc_ids: np.ndarray, texts: pa.LargeStringArray, buckets: int, frequent: np.ndarray) -> Iterator[dict]:
    """The stretches of a block of texts, packed by bucket; those of ``frequent`` cores as hashes of their runs.

    Of equal stretches or runs only those of the smallest document are sent; the
    others are sure to go and travel as places only, in any bucket.
    """
    data, at = utf8(texts)
    none = np.zeros(0, np.int64)
    steps, runs = [(none, none, none, none.view(np.uint64), none.view(np.uint64))], [(none, none, none.view(np.uint64))]
    for first, part in blocks(texts, STEP_BYTES):
        own, own_at = utf8(part)
        row, start, end, core = stretches(own, own_at)
        codes = _BYTES[own]
        split = np.isin(core, frequent)
        if split.any():
            count = (end - start - PASSAGE + 1)[split]
            place = np.repeat(start[split] - np.cumsum(count) + count, count) + np.arange(count.sum())
            text = np.repeat(row[split], count)
            runs.append((doc_ids[text + first], place - own_at[text], run_hashes(codes, place, place + PASSAGE)))
            row, start, end, core = row[~split], start[~split], end[~split], core[~split]
        steps.append((row + first, start + at[first], end + at[first], core, run_hashes(codes, start, end)))
    row, start, end, core, hashed = (np.concatenate(x) for x in zip(*steps, strict=True))
    run_doc, run_start, run_hash = (np.concatenate(x) for x in zip(*runs, strict=True))
    doc, place, length = doc_ids[row], start - at[row], end - start
    sure, run_sure = doc > _smallest(hashed, doc), run_doc > _smallest(run_hash, run_doc)

    gone, first, last = _joined(np.concatenate([doc[sure], run_doc[run_sure]]), np.concatenate([place[sure], run_start[run_sure]]),
                                np.concatenate([(place + length)[sure], run_start[run_sure] + PASSAGE]))
    if len(gone):
        yield {"bucket": int(mixed(gone[:1].view(np.uint64))[0] % np.uint64(buckets)), "docs": _packed(gone), "starts": _packed(first),
               "lengths": _packed(last - first), "text": b"", "kind": "gone"}

    run_doc, run_start, run_hash = run_doc[~run_sure], run_start[~run_sure], run_hash[~run_sure]
    bucket = (run_hash % np.uint64(buckets)).astype(np.int64)
    for part in _by_bucket(bucket, run_doc, run_start):
        yield {"bucket": int(bucket[part[0]]), "docs": _packed(run_doc[part]), "starts": _packed(run_start[part]),
               "lengths": _packed(np.full(len(part), PASSAGE)), "text": run_hash[part].tobytes(), "kind": "runs"}

    raw = data.tobytes()
    doc, place, length, start, end, core = (x[~sure] for x in (doc, place, length, start, end, core))
    bucket = (core % np.uint64(buckets)).astype(np.int64)
    for part in _by_bucket(bucket, doc, start):
        text = b"".join([raw[a:b] for a, b in zip(start[part].tolist(), end[part].tolist(), strict=True)])
        yield {"bucket": int(bucket[part[0]]), "docs": _packed(doc[part]), "starts": _packed(place[part]),
               "lengths": _packed(length[part]), "text": zstandard.compress(text, 3), "kind": "text"}


def _shared_by_docs(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each row's key also occurs with another document."""
    order = np.argsort(key)
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(key[order].view(np.int64)) != 0]))
    spread = np.maximum.reduceat(doc[order], firsts) != np.minimum.reduceat(doc[order], firsts)
    out = np.zeros(len(key), bool)
    out[order] = np.repeat(spread, np.diff(np.append(firsts, len(key))))
    return out


def _candidates(data: np.ndarray, at: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches may share a run with another document, and the hash of each one's core.

    Wherever a shared run lies around the core, it holds the 41 bytes from one of five places.
    """
    cores, keys, owners = [], [], []
    cuts = np.unique(np.append(np.searchsorted(at, np.arange(0, at[-1], STEP_BYTES)), len(doc)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part, part_at = data[at[a] : at[b]], at[a : b + 1] - at[a]
        words = eight_bytes(part)
        hashes = core_hashes(words)
        # positions whose core reaches into the next stretch do not count
        for back in range(1, CORE):
            hashes[part_at[1:-1] - back] = np.iinfo(np.uint64).max
        core = np.minimum.reduceat(hashes, part_at[:-1])
        where = np.flatnonzero(hashes == np.repeat(core, np.diff(part_at))[: len(hashes)])
        owner = np.searchsorted(part_at, where, side="right") - 1
        for ahead in range(0, PASSAGE - CORE + 1, CORE):
            first = where - ahead
            fits = (first >= part_at[owner]) & (first + SHARED <= part_at[owner + 1])
            first = first[fits]
            key = np.full(len(first), ahead, np.uint64)
            for i in (0, 8, 16, 24, 32, SHARED - 8):
                key = mixed(key ^ words[first + i])
            keys.append(key)
            owners.append(owner[fits] + a)
        cores.append(core)
    owner = np.concatenate(owners)
    may = np.zeros(len(doc), bool)
    may[owner[_shared_by_docs(np.concatenate(keys), doc[owner])]] = True
    return may, np.concatenate(cores)


def _taken(data: np.ndarray, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For every position that starts a run within its stretch: the smallest document with that run; else -1."""
    symbols = np.insert(data.astype(np.int64) + 2, at[1:], 1)
    shift = np.repeat(np.arange(len(doc)), np.diff(at))
    stretch_end = at[1:][shift]
    order = suffix_order(symbols, PASSAGE)
    back = np.full(len(symbols), -1)
    back[np.arange(len(data)) + shift] = np.arange(len(data))
    order = back[order]
    order = order[(order >= 0)]
    order = order[order + PASSAGE <= stretch_end[order]]
    taken = np.full(len(data), -1)
    if len(order):
        # compare neighbours in their first 50 bytes
        differs = np.zeros(len(order) - 1, bool)
        for i in range(PASSAGE):
            letters = data[order + i]
            differs |= letters[1:] != letters[:-1]
        firsts = np.flatnonzero(np.concatenate([[True], differs]))
        owners = np.minimum.reduceat(doc[shift[order]], firsts)
        taken[order] = np.repeat(owners, np.diff(np.append(firsts, len(order))))
    return taken


def _gathered(data: np.ndarray, at: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches one after another, and their offsets."""
    sizes = np.diff(at)[chosen]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(at[:-1][chosen] - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def repeated_spans(doc: np.ndarray, start: np.ndarray, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of the stretches that an earlier document holds: document, first byte, end."""
    may, core = _candidates(data, at, doc)
    chosen = np.flatnonzero(may)
    empty = np.zeros(0, np.int64)
    if not len(chosen):
        return empty, empty, empty
    chosen = chosen[np.argsort(core[chosen])]
    data, at = _gathered(data, at, chosen)
    doc, start, core = doc[chosen], start[chosen], core[chosen]
    # equal stretches are sorted once, for the smallest document that has them
    _, example, same = np.unique(run_hashes(_BYTES[data], at[:-1], at[1:]), return_index=True, return_inverse=True)
    smallest = np.full(len(example), np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, doc)
    distinct = np.sort(example)
    number = np.searchsorted(distinct, example)  # of each distinct stretch, by place
    text, offsets = _gathered(data, at, distinct)
    least = np.empty(len(distinct), np.int64)
    least[number] = smallest
    taken = np.repeat(least, np.diff(offsets))
    taken[np.concatenate([offsets[1:] - i for i in range(1, PASSAGE)])] = -1
    # a core with one stretch needs no sorting; the others are sorted in portions
    cores = core[distinct]
    firsts = np.flatnonzero(np.concatenate([[True], cores[1:] != cores[:-1]]))
    several = np.repeat(np.diff(np.append(firsts, len(cores))) > 1, np.diff(np.append(firsts, len(cores))))
    portion = np.repeat(offsets[firsts] // STEP_BYTES, np.diff(np.append(firsts, len(cores))))
    for p in np.unique(portion[several]):
        own = np.flatnonzero(several & (portion == p))
        part, part_at = _gathered(text, offsets, own)
        places = np.repeat(offsets[:-1][own] - part_at[:-1], np.diff(part_at)) + np.arange(part_at[-1])
        taken[places] = _taken(part, part_at, least[own])
    # back to every stretch: runs whose smallest document is an earlier one
    kind = number[same]
    sizes = np.diff(at)
    position = np.repeat(offsets[:-1][kind] - at[:-1], sizes) + np.arange(at[-1])
    owner = taken[position]
    goes = (owner >= 0) & (owner < np.repeat(doc, sizes))
    goes = np.concatenate([[False], goes, [False]])  # stretches end in bytes that start no run, so none run together
    opens, closes = np.flatnonzero(~goes[:-1] & goes[1:]), np.flatnonzero(goes[:-1] & ~goes[1:])
    stretch = np.searchsorted(at, opens, side="right") - 1
    offset = start[stretch] - at[stretch]
    return doc[stretch], opens + offset, closes + offset + PASSAGE - 1


def frequent_cores(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the cores whose differing stretches are, by a sample, more than one step can sort.

    ``size`` is the number of bytes in all texts.  Any choice of cores gives the same passages.
    """
    every = min(SAMPLE_EVERY, max(1, size // SAMPLE_BYTES))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in blocks(plain(batch.column("text")), STEP_BYTES):
                data, at = utf8(part)
                _, start, end, core = stretches(data, at)
                distinct = np.unique(run_hashes(_BYTES[data], start, end), return_index=True)[1]
                found, which = np.unique(core[distinct], return_inverse=True)
                sizes = np.bincount(which, (end - start)[distinct], len(found)).astype(np.int64)
                yield pa.record_batch({"core": found.view(np.int64), "size": sizes})

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    sizes = sample.mapInArrow(measure, "core long, size long").groupBy("core").agg(F.sum("size").alias("size"))
    return sizes.filter(F.col("size") * every > STEP_BYTES).toPandas().core.to_numpy(np.int64).view(np.uint64)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Spans of bytes (doc_id, first, last; the end is exclusive) that a document with a smaller id also holds.  Spans may overlap."""
    given = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = given.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(1, -(-size // BUCKET_BYTES))
    frequent = frequent_cores(given, size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("bucket", pa.int64()), *[(n, pa.binary()) for n in ("docs", "starts", "lengths", "text")], ("kind", pa.string())])
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, part in blocks(plain(batch.column("text")), PACKED_BYTES):
                rows = list(_dealt(ids[first : first + len(part)], part, buckets, frequent))
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        found, runs, kept = [], [], []
        for row in table.to_pylist():
            doc, start, length = (_unpacked(row[n]) for n in ("docs", "starts", "lengths"))
            if row["kind"] == "gone":
                found.append((doc, start, start + length))
            elif row["kind"] == "runs":
                runs.append((doc, start, np.frombuffer(row["text"], np.uint64)))
            else:
                kept.append((doc, start, length, np.frombuffer(zstandard.decompress(row["text"]), np.uint8)))
        if runs:
            doc, start, hashed = (np.concatenate(x) for x in zip(*runs, strict=True))
            goes = doc > _smallest(hashed, doc)
            found.append(_joined(doc[goes], start[goes], start[goes] + PASSAGE))
        if kept:
            doc, start, length, data = (np.concatenate(x) for x in zip(*kept, strict=True))
            found.append(repeated_spans(doc, start, data, np.concatenate([[0], np.cumsum(length)])))
        doc, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"doc_id": doc, "first": first, "last": last})

    return given.mapInArrow(deal, STRETCHES).groupBy("bucket").applyInArrow(sort, SPANS)


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of separate runs removed."""
    kept, at, runs, last = [], 0, 0, -1
    for first, end in sorted(spans):
        end = min(end, len(data))
        if first > last and first < end:
            runs += 1
        if first > at:
            kept.append(data[at:first])
        at = last = max(at, end)
    kept.append(data[at:])
    return b"".join(kept), runs


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``_spans``: each text's repeated spans, or null."""
    folder = work_folder(docs.sparkSession, "repeated-text")
    repeated_passages(docs).write.parquet(folder)
    spans = docs.sparkSession.read.parquet(folder).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    return docs.join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Null texts are empty; texts without an id stay whole and take nothing from
    others.  Ids name texts: rows that share one must share the text.
    """
    @F.arrow_udf("n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, runs, digests = [], [], []
        for text, own in zip(plain(texts), spans, strict=True):
            data = text.as_py().encode("utf-8", "surrogatepass")
            kept, n = without_spans(data, [(s["first"], s["last"]) for s in own.as_py() or []])
            removed.append(len(data) - len(kept))
            runs.append(n)
            digests.append(hashlib.sha256(kept).hexdigest())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
                                          names=["n_removed", "n_spans", "kept_sha256"])

    marked = with_spans(docs.select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return marked.select("doc_id", n_bytes, cut("text", "_spans").alias("c")).select("doc_id", "n_bytes", "c.*")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with its repeated passages cut out of ``text``, and ``n_chars`` to match; all rows stay.

    A character that a cut splits goes as well.
    """
    @F.arrow_udf("string")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t.as_py() if s.as_py() is None else without_spans(
            t.as_py().encode("utf-8", "surrogatepass"), [(x["first"], x["last"]) for x in s.as_py()])[0].decode("utf-8", "ignore")
            for t, s in zip(texts, spans, strict=True)], pa.string())

    cut = with_spans(docs).withColumn("text", kept("text", "_spans")).drop("_spans")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document the passages that an earlier one already holds."""
    return remove_repeats(read_table(spark, root, "documents"))
