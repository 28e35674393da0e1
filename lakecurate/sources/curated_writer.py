"""Year-partitioned Parquet writer that stamps provenance into every footer.

Spark's own Parquet writer cannot put per-file key/value entries into a
footer, so files are written by PyArrow inside ``mapInArrow`` tasks:

1. the files of all labels are numbered, and each row gets the number of a file
   of its label from its position, so a label holding most of a table is
   split into several files;
2. one shuffle sends each file's rows to a task of their own
   (``repartitionById``); ``sortWithinPartitions`` orders them by the key only when
   asked, so that rebuilds are byte-identical, and other rows pass through unsorted;
3. the task streams its rows into ``year=<label>/.tmp-...`` under the
   table folder, adds the footer entries (row count and scrape-time range
   known only at the end), closes, and renames the file into place.  A file
   therefore appears only when complete; a stopped task leaves a hidden
   temporary file that readers ignore.

Each task returns one status row per file, so the caller sees rows, sizes,
content digests and failures per file without reading the data again.  The files
count once ``label_files.commit_label`` records them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass, field

import pyspark
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate.operators.digests import row_hashes
from lakecurate.sources.paths import filesystem
from lakecurate.sources.scraped import POSITION_COL

LABEL_COL = "year_partition"
FILE_COL = "_file"
HASH_COLS = ("_hash_0", "_hash_1")

# Footer entries stamped into every curated file, in this order.
FOOTER_KEYS = (
    "source_url",
    "conversion_script_sha",
    "conversion_script_path",
    "conversion_timestamp",
    "source_table",
    "source_db",
    "source_db_sha256",
    "year_partition",
    "row_count",
    "scraped_at_min",
    "scraped_at_max",
    "engine_version",
    "zstd_level",
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("year_partition", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("shards", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("scraped_at_min", T.StringType()),
        T.StructField("scraped_at_max", T.StringType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("hashes", T.ArrayType(T.LongType())),
        T.StructField("sha256", T.StringType()),
        T.StructField("kv_metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def utc_seconds(ts: _dt.datetime | None = None) -> str:
    """A UTC timestamp to whole seconds, as written into footers."""
    ts = ts or _dt.datetime.now(_dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


@dataclass(frozen=True)
class Provenance:
    """Run-level provenance; the per-file entries are added by the writer."""

    source_url: str = ""
    script_sha: str = ""
    script_path: str = ""
    run_timestamp: str = field(default_factory=utc_seconds)
    engine_version: str = f"spark-{pyspark.__version__}"

    def footer(self, table: str, source_db: str, source_db_sha256: str, label: str,
               rows: int, smin: str | None, smax: str | None, level: str) -> dict[str, str]:
        values = {
            "source_url": self.source_url,
            "conversion_script_sha": self.script_sha,
            "conversion_script_path": self.script_path,
            "conversion_timestamp": self.run_timestamp,
            "source_table": table,
            "source_db": source_db,
            "source_db_sha256": source_db_sha256,
            "year_partition": label,
            "row_count": str(rows),
            "scraped_at_min": smin or "",
            "scraped_at_max": smax or "",
            "engine_version": self.engine_version,
            "zstd_level": level,
        }
        return {k: values[k] for k in FOOTER_KEYS}


@dataclass(frozen=True)
class WriteOptions:
    """Codec, level, file sizing and ordering of a curated write.

    ``rows_per_file`` and ``bytes_per_file`` (of text, before compression) bound
    what a file is planned to hold: a label with more is split into as many files
    as that takes (None: no bound).  A file is one task's work, so they also bound
    what a task reads and holds.  ``order_rows`` sorts each file by the key for
    reproducible bytes.  With ``row_groups_by`` a file's rows are sorted by that
    column and no row group holds two of its values.
    """

    codec: str = "zstd"
    level: int = 3
    rows_per_file: int | None = 4_000_000
    bytes_per_file: int | None = 256 << 20
    order_rows: bool = False
    row_group_rows: int = 262_144
    row_group_bytes: int = 64 << 20
    row_groups_by: str | None = None

    @property
    def level_entry(self) -> str:
        return "none" if self.codec.lower() in ("none", "uncompressed") else str(self.level)


def file_name(shard: int, shards: int, prefix: str = "") -> str:
    """``data.parquet`` for a single-file label, else ``data-<i>-of-<n>.parquet``; ``prefix`` names stream batches."""
    lead = f"{prefix}-" if prefix else ""
    if shards <= 1:
        return f"{lead}data.parquet"
    return f"{lead}data-{shard:05d}-of-{shards:05d}.parquet"


def label_dir(label: str) -> str:
    return f"year={label}"


def plan_shards(label_rows: dict[str, int], rows_per_file: int | None, label_bytes: dict[str, int] | None = None,
                bytes_per_file: int | None = None) -> dict[str, int]:
    """Files per label from its rows and bytes (at least one)."""
    sizes = [(label_rows, rows_per_file), (label_bytes or {}, bytes_per_file)]
    return {label: max([1, *(-(-size[label] // most) for size, most in sizes if most and label in size)]) for label in label_rows}


def _arrow_compression(options: WriteOptions) -> tuple[str, int | None]:
    if options.codec.lower() in ("none", "uncompressed"):
        return "none", None
    return options.codec.lower(), options.level


def parts_by(batch, column: str) -> list:
    """Runs of rows of a sorted batch that have one value in ``column``."""
    import pyarrow.compute as pc

    ends = pc.run_end_encode(batch.column(column)).run_ends.to_pylist()
    return [batch.slice(start, end - start) for start, end in zip([0, *ends], ends)]


class HashedFile:
    """An output stream that digests what is written to it."""

    def __init__(self, stream):
        self.stream, self.digest, self.size = stream, hashlib.sha256(), 0

    def write(self, data) -> int:
        self.digest.update(data)
        self.size += len(data)
        return self.stream.write(data)

    def tell(self) -> int:
        return self.size

    def flush(self) -> None:
        self.stream.flush()

    def close(self) -> None:
        self.stream.close()

    @property
    def closed(self) -> bool:
        return self.stream.closed


def _make_task(root: str, table: str, columns: list[str], stats_col: str | None, numbered: list[tuple[str, int, int, str]],
               footer_args: dict, options: WriteOptions, flag_col: str | None = None):
    """A task's work: write each file of ``numbered`` (label, shard, shards, name) whose rows arrive."""
    compression, level = _arrow_compression(options)
    level_entry = options.level_entry
    provenance: Provenance = footer_args["provenance"]
    source_db = footer_args["source_db"]
    source_db_sha256 = footer_args["source_db_sha256"]
    row_group_rows = options.row_group_rows
    row_group_bytes = options.row_group_bytes

    def task(batches):
        import uuid

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        fs, base = filesystem(root)
        base = base.rstrip("/")

        class Open:
            def __init__(self, number):
                self.number = number
                self.label, self.shard, self.n, name = numbered[number]
                folder = f"{base}/{table}/{label_dir(self.label)}"
                self.rel = f"{table}/{label_dir(self.label)}/{name}"
                self.final = f"{folder}/{name}"
                self.tmp = f"{folder}/.tmp-{uuid.uuid4().hex}-{name}"
                self.writer = None
                self.rows = 0
                self.smin = None
                self.smax = None
                self.buffer = []
                self.buffered = 0
                self.buffered_bytes = 0
                self.flagged = 0
                self.hashes = np.zeros(2, np.int64)
                self.error = None
                try:
                    fs.create_dir(folder, recursive=True)
                except Exception as exc:  # recorded in the status row; the run goes on
                    self.error = f"{type(exc).__name__}: {exc}"

            def add(self, rb):
                if self.error:
                    return
                try:
                    if options.row_groups_by:
                        value = rb.column(options.row_groups_by)[0].as_py()
                        if self.rows and value != self.value:
                            self.flush()
                        self.value = value
                    if stats_col is not None:
                        mm = pc.min_max(rb.column(stats_col))
                        lo, hi = mm["min"].as_py(), mm["max"].as_py()
                        if lo is not None:
                            self.smin = lo if self.smin is None else min(self.smin, lo)
                            self.smax = hi if self.smax is None else max(self.smax, hi)
                    if flag_col is not None:
                        self.flagged += int(pc.sum(pc.cast(rb.column(flag_col), pa.int64())).as_py() or 0)
                    self.hashes += [rb.column(c).to_numpy().sum() for c in HASH_COLS]  # wraps around at 64 bits
                    out = pa.RecordBatch.from_arrays([rb.column(c) for c in columns], names=columns)
                    # A row group is cut at a row count or a byte size, whichever
                    # comes first, so wide rows never pile up in task memory.
                    avg = max(1, out.nbytes // max(1, out.num_rows))
                    step = max(1, min(row_group_rows, row_group_bytes // avg))
                    for off in range(0, out.num_rows, step):
                        part = out.slice(off, step)
                        self.buffer.append(part)
                        self.buffered += part.num_rows
                        self.buffered_bytes += avg * part.num_rows
                        self.rows += part.num_rows
                        if self.buffered >= row_group_rows or self.buffered_bytes >= row_group_bytes:
                            self.flush()
                except Exception as exc:  # recorded in the status row; the run goes on
                    self.error = f"{type(exc).__name__}: {exc}"

            def flush(self):
                if not self.buffer:
                    return
                tbl = pa.Table.from_batches(self.buffer)
                if self.writer is None:
                    self.file = HashedFile(fs.open_output_stream(self.tmp))
                    self.writer = pq.ParquetWriter(
                        self.file, tbl.schema, compression=compression,
                        compression_level=level, store_schema=False, write_statistics=True,
                    )
                self.writer.write_table(tbl, row_group_size=max(1, tbl.num_rows))
                self.buffer, self.buffered, self.buffered_bytes = [], 0, 0

            def close(self):
                size, meta = None, {}
                if not self.error:
                    try:
                        self.flush()
                        meta = provenance.footer(table, source_db, source_db_sha256, self.label,
                                                 self.rows, self.smin, self.smax, level_entry)
                        self.writer.add_key_value_metadata(meta)
                        self.writer.close()
                        self.file.close()
                        size = self.file.tell()
                        fs.move(self.tmp, self.final)
                    except Exception as exc:
                        self.error = f"{type(exc).__name__}: {exc}"
                if self.error:
                    try:
                        if self.writer is not None:
                            self.writer.close()
                            self.file.close()
                    except Exception:
                        pass
                    try:  # only the temporary file this task made
                        if fs.get_file_info(self.tmp).type != pafs.FileType.NotFound:
                            fs.delete_file(self.tmp)
                    except Exception:
                        pass
                return pa.RecordBatch.from_pylist(
                    [{
                        "table_name": table, "year_partition": self.label, "shard": self.shard,
                        "shards": self.n, "path": self.rel, "rows": self.rows,
                        "size_bytes": None if self.error else size,
                        "scraped_at_min": self.smin, "scraped_at_max": self.smax, "flagged": self.flagged,
                        "hashes": self.hashes.tolist(), "error": self.error,
                        "sha256": None if self.error else self.file.digest.hexdigest(), "kv_metadata": list(meta.items()),
                    }],
                    schema=STATUS_ARROW,
                )

        current = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            files = batch.column(FILE_COL).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]
            for start, end in zip(cuts, cuts[1:]):
                if current is None or current.number != files[start]:
                    if current is not None:
                        yield current.close()
                    current = Open(int(files[start]))
                part = batch.slice(start, end - start)
                for rows in parts_by(part, options.row_groups_by) if options.row_groups_by else [part]:
                    current.add(rows)
        if current is not None:
            yield current.close()

    return task


def _status_arrow():
    import pyarrow as pa

    return pa.schema(
        [
            ("table_name", pa.string()), ("year_partition", pa.string()), ("shard", pa.int32()),
            ("shards", pa.int32()), ("path", pa.string()), ("rows", pa.int64()),
            ("size_bytes", pa.int64()), ("scraped_at_min", pa.string()),
            ("scraped_at_max", pa.string()), ("flagged", pa.int64()), ("hashes", pa.list_(pa.int64())),
            ("sha256", pa.string()), ("kv_metadata", pa.map_(pa.string(), pa.string())), ("error", pa.string()),
        ]
    )


STATUS_ARROW = _status_arrow()


def write_curated(
    curated: DataFrame,
    root: str,
    table: str,
    columns: list[str],
    shards: dict[str, int],
    *,
    provenance: Provenance,
    source_db: str = "",
    source_db_sha256: str = "UNKNOWN",
    options: WriteOptions = WriteOptions(),
    stats_col: str | None = "scraped_at",
    key_col: str = "internal_id",
    prefixes: dict[str, str] | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Write ``curated`` under ``<root>/<table>/year=<label>/`` and return one status row per file.

    ``curated`` holds ``columns`` (written to the files), ``year_partition``,
    ``_pos`` and ``stats_col``.  ``shards`` gives the number of files of each label
    to write; rows of other labels are left out.  ``prefixes`` start the file names
    of labels whose present files must stay whole.  ``flag_col`` (boolean) is
    counted per file as ``flagged``.  The result is lazy: the write runs when it is
    collected (one small row per file).
    """
    numbered = [(label, i, n, file_name(i, n, (prefixes or {}).get(label, ""))) for label, n in sorted(shards.items()) for i in range(n)]
    if not numbered:
        return curated.sparkSession.createDataFrame([], STATUS_SCHEMA)
    first = {label: number for number, (label, shard, _, _) in reversed(list(enumerate(numbered))) if shard == 0}
    known = F.create_map(*[x for label, n in sorted(shards.items()) for x in (F.lit(label), F.struct(F.lit(first[label]).alias("first"), F.lit(n).alias("n")))])
    place = F.try_element_at(known, F.col(LABEL_COL))
    # Rows of labels not being written get no file and are dropped before
    # the shuffle.  The row number keeps this filter above the curation
    # projections; pushed below, it would repeat the whole curation.
    hashes = dict(zip(HASH_COLS, row_hashes(columns)))
    rows = curated.withColumns({FILE_COL: (place["first"] + F.pmod(F.col(POSITION_COL), place["n"])).cast("int"),
                                "_row": F.monotonically_increasing_id(), **hashes})
    rows = rows.where(F.col(FILE_COL).isNotNull() & (F.col("_row") >= 0)).drop("_row")
    order = [*([options.row_groups_by] if options.row_groups_by else []), *([key_col, POSITION_COL] if options.order_rows else [])]
    needed = list(dict.fromkeys([*columns, FILE_COL, *HASH_COLS, *(c for c in (stats_col, flag_col) if c)]))
    dealt = rows.repartitionById(len(numbered), FILE_COL)
    grouped = (dealt.sortWithinPartitions(*order) if order else dealt).select(*needed)
    task = _make_task(root, table, list(columns), stats_col, numbered,
                      {"provenance": provenance, "source_db": source_db, "source_db_sha256": source_db_sha256}, options, flag_col)
    return grouped.mapInArrow(task, STATUS_SCHEMA)


def write_native(
    curated: DataFrame,
    root: str,
    table: str,
    columns: list[str],
    shards: dict[str, int],
    *,
    options: WriteOptions = WriteOptions(),
    key_col: str = "internal_id",
    mode: str = "errorifexists",
) -> None:
    """Write with Spark's own Parquet writer, for callers who need no footer entries.

    Folders are ``<root>/<table>/year_partition=<label>/`` (Spark's naming; the
    tree reader accepts both folder names).  Rows are spread over the same
    deterministic shards as :func:`write_curated`, so a skewed label is still
    written by several tasks, and Spark's commit protocol makes each write
    atomic.
    """
    labels = sorted(shards)
    shard_map = F.create_map(*[x for lab in labels for x in (F.lit(lab), F.lit(int(shards[lab])))])
    rows = curated.withColumn(
        "_shard", F.pmod(F.col(POSITION_COL), F.try_element_at(shard_map, F.col(LABEL_COL))).cast("int")
    ).where(F.col("_shard").isNotNull())
    order = [LABEL_COL, "_shard"] + ([key_col, POSITION_COL] if options.order_rows else [])
    n_files = max(1, sum(int(v) for v in shards.values()))
    out = rows.repartition(n_files, LABEL_COL, "_shard").sortWithinPartitions(*order).select(*columns, LABEL_COL)
    compression = "uncompressed" if options.level_entry == "none" else options.codec.lower()
    writer = out.write.mode(mode).partitionBy(LABEL_COL).option("compression", compression)
    if compression == "zstd":
        writer = writer.option("parquet.compression.codec.zstd.level", str(options.level))
    writer.parquet(f"{root.rstrip('/')}/{table}")
