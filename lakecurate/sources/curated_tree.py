"""Reading a curated tree: file listing, footers, digests and rows.

A curated tree is ``<root>/<table>/year=<label>/<file>.parquet``.  The label
lives in the directory name while ``year`` stays a numeric column inside the
files, so trees are read with recursive file lookup (no partition discovery)
and ``year_partition`` is restored from each row's file path.

Listing is metadata only and happens where Spark lists files too, on the
driver.  Footers and digests are read by executor tasks, one file per task
slot, so the work spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate.operators.specs import SPECS, TableSpec
from lakecurate.sources.label_files import LabelRecord, is_record, read_records
from lakecurate.sources.paths import filesystem

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("year_partition", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("kv_metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

DIGEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)

_TYPES = {
    "year": T.LongType(),
    "partition_id": T.LongType(),
    "contract_value": T.DoubleType(),
    "emd_amount": T.DoubleType(),
    "tender_fee_amount": T.DoubleType(),
    "num_bids_received": T.IntegerType(),
    "completion_period_days": T.IntegerType(),
}


def curated_schema(spec: TableSpec, with_label: bool = False) -> T.StructType:
    """Schema of a curated table's files (and optionally its ``year_partition``)."""
    fields = []
    for c in spec.columns:
        if c.endswith("_parsed"):
            t = T.TimestampNTZType()
        else:
            t = _TYPES.get(c, T.StringType())
        fields.append(T.StructField(c, t))
    if with_label:
        fields.append(T.StructField("year_partition", T.StringType()))
    return T.StructType(fields)


def _fs(root: str):
    fs, base = filesystem(root)
    return fs, base.rstrip("/")


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def _label(folder: str) -> str | None:
    """The year label that a folder is named for."""
    for part in folder.split("/"):
        if part.startswith(("year=", "year_partition=")):
            return part.partition("=")[2]
    return None


def _folders(root: str, tables: tuple[str, ...] | None) -> dict[str, tuple[dict[str, int], dict[str, LabelRecord]]]:
    """Visible Parquet files with their sizes, and the records that count, for every folder below the tables."""
    import pyarrow.fs as pafs

    fs, base = _fs(root)
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return {}
    folders: dict[str, list] = {}
    for tdir in fs.get_file_info(pafs.FileSelector(base)):
        if tdir.type != pafs.FileType.Directory or _hidden(tdir.base_name) or tables is not None and tdir.base_name not in tables:
            continue
        for f in fs.get_file_info(pafs.FileSelector(tdir.path, recursive=True)):
            folder = f.path[len(base) + 1 :].rpartition("/")[0]
            if f.type == pafs.FileType.File and not any(map(_hidden, folder.split("/"))):
                folders.setdefault(folder, []).append(f)
    found = {}
    for folder, files in sorted(folders.items()):
        names = [f.base_name for f in files]
        records = read_records(fs, f"{base}/{folder}", names) if any(map(is_record, names)) else {}
        found[folder] = {f.base_name: int(f.size or 0) for f in files if f.base_name.endswith(".parquet") and not _hidden(f.base_name)}, records
    return found


def list_tree(root: str, tables: tuple[str, ...] | None = None, strays: bool = False) -> list[tuple[str, str, str | None, int]]:
    """``(path, table_name, year_partition, size_bytes)`` for every Parquet file under ``root`` that counts.

    Where a label has records of finished writes, these say which files count; the
    others are listed only with ``strays``.  Zero-length files are listed; names starting with '_' or '.' (files or
    folders) are not.  Missing tables give nothing.
    """
    out = []
    for folder, (files, records) in _folders(root, tables).items():
        live = {name for record in records.values() for name in record.files} if records and not strays else files
        out += [(f"{folder}/{name}", folder.split("/")[0], _label(folder), size) for name, size in files.items() if name in live]
    return sorted(out)


def label_records(root: str, table: str) -> dict[str, LabelRecord]:
    """The record of each label of ``table`` that was written whole (not by stream batches)."""
    return {_label(folder): next(iter(records.values())) for folder, (_, records) in _folders(root, (table,)).items()
            if list(records) == ["_files.json"] and _label(folder) is not None}


def _leftovers(root: str, table: str) -> list[str]:
    """Visible files (``<folder>/<name>``) that no record names, in labels that have one."""
    return [f"{folder.split('/')[-1]}/{name}" for folder, (files, records) in _folders(root, (table,)).items() if records
            for name in files if not any(name in record.files for record in records.values())]


def file_inventory(spark: SparkSession, root: str, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Parquet files with table, year label and size, also those that no finished write names."""
    return spark.createDataFrame(list_tree(root, tables, strays=True), INVENTORY_SCHEMA)


def _spread(df: DataFrame, per_task: int = 1, max_tasks: int = 4096) -> DataFrame:
    """One or a few files per task, so per-file work runs in parallel."""
    n = df.count()
    return df.repartition(max(1, min(max_tasks, -(-n // per_task))))


def footer_scan(spark: SparkSession, root: str, inventory: DataFrame | None = None) -> DataFrame:
    """Footer key/value entries and row count of each file, without reading rows.

    An unreadable footer gives ``rows`` NULL and the single entry ``_read_error``.
    """
    inv = inventory if inventory is not None else file_inventory(spark, root)

    def task(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        fs, base = _fs(root)
        for b in batches:
            out = []
            for rel in b.column("path").to_pylist():
                try:
                    md = pq.read_metadata(f"{base}/{rel}", filesystem=fs)
                    kv = {k.decode("utf-8", "replace"): v.decode("utf-8", "replace")
                          for k, v in (md.metadata or {}).items()}
                    out.append({"path": rel, "rows": int(md.num_rows), "kv_metadata": list(kv.items())})
                except Exception as exc:
                    out.append({"path": rel, "rows": None,
                                "kv_metadata": [("_read_error", f"{type(exc).__name__}: {exc}")]})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("path", pa.string()), ("rows", pa.int64()),
                ("kv_metadata", pa.map_(pa.string(), pa.string())),
            ]))

    return _spread(inv.select("path")).mapInArrow(task, FOOTER_SCHEMA)


MANIFEST_SCHEMA = T.StructType([*INVENTORY_SCHEMA[:3], FOOTER_SCHEMA["rows"], INVENTORY_SCHEMA["size_bytes"], DIGEST_SCHEMA["sha256"],
                                FOOTER_SCHEMA["kv_metadata"]])


def recorded_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows, size, digest and footer of every file that counts, as they were recorded when it was written.

    No file is opened: tasks list the label folders and read the records there.  A
    file that isn't recorded, or has another size since, has NULL in these columns.
    """
    import pyarrow.fs as pafs

    fs, base = _fs(root)
    tables = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    folders = [f.path[len(base) + 1 :] for t in tables if t.type == pafs.FileType.Directory and not _hidden(t.base_name)
               for f in fs.get_file_info(pafs.FileSelector(t.path)) if f.type == pafs.FileType.Directory and not _hidden(f.base_name)]

    def task(batches):
        import pyarrow as pa

        fs, base = _fs(root)
        schema = pa.schema([("path", pa.string()), ("table_name", pa.string()), ("year_partition", pa.string()), ("rows", pa.int64()),
                            ("size_bytes", pa.int64()), ("sha256", pa.string()), ("kv_metadata", pa.map_(pa.string(), pa.string()))])
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                sizes = {f.base_name: f.size for f in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}")) if f.type == pafs.FileType.File}
                known = {name: facts for record in read_records(fs, f"{base}/{folder}", list(sizes)).values() for name, facts in record.files.items()}
                found = []
                for name in sorted(known or (n for n in sizes if n.endswith(".parquet") and not _hidden(n))):
                    if name in sizes:
                        facts = known.get(name, {}) if known.get(name, {}).get("size_bytes") == sizes[name] else {}
                        kv = facts.get("kv_metadata")
                        found.append({**facts, "kv_metadata": kv and list(kv.items()), "path": f"{folder}/{name}", "size_bytes": sizes[name],
                                      "table_name": folder.split("/")[0], "year_partition": _label(folder)})
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    listed = spark.createDataFrame([(f,) for f in sorted(folders)], "folder string")
    return listed.repartition(max(1, min(len(folders) // 16, 4096))).mapInArrow(task, MANIFEST_SCHEMA)


def file_digests(spark: SparkSession, root: str, inventory: DataFrame | None = None,
                 chunk_bytes: int = 8 << 20) -> DataFrame:
    """Size and lower-case hex SHA-256 of each listed file, streamed in chunks.

    Files are hashed in parallel across tasks; one file is hashed sequentially
    (SHA-256 cannot be split), without loading it whole into memory.
    """
    inv = inventory if inventory is not None else file_inventory(spark, root)

    def task(batches):
        import hashlib

        import pyarrow as pa

        fs, base = _fs(root)
        for b in batches:
            out = []
            for rel in b.column("path").to_pylist():
                h = hashlib.sha256()
                size = 0
                try:
                    with fs.open_input_stream(f"{base}/{rel}") as fh:
                        while True:
                            chunk = fh.read(chunk_bytes)
                            if not chunk:
                                break
                            size += len(chunk)
                            h.update(chunk)
                    out.append({"path": rel, "size_bytes": size, "sha256": h.hexdigest()})
                except FileNotFoundError:
                    out.append({"path": rel, "size_bytes": None, "sha256": None})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("path", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string()),
            ]))

    return _spread(inv.select("path")).mapInArrow(task, DIGEST_SCHEMA)


def read_curated(spark: SparkSession, root: str, table: str, spec: TableSpec | None = None,
                 with_path: bool = False, labels: tuple[str, ...] | None = None, skip_damaged: bool = False) -> DataFrame:
    """Rows of one curated table, files aligned by column name, ``year_partition`` from the folder.

    A column missing from a file reads as NULL; ``year_partition`` stays text
    even when every label is a year.  ``labels`` reads only those label
    folders, so the other files are never listed or opened.  A damaged file stops
    the read unless ``skip_damaged``, which is for checks that report such files.
    """
    spec = spec or SPECS[table]
    folder = f"{root.rstrip('/')}/{table}"
    schema = curated_schema(spec)
    listed = [x for x in list_tree(root, (table,)) if x[1] == table]
    if labels is not None:
        named = {lab: p.split("/")[1] for p, _, lab, _ in listed if lab is not None}
        paths = [f"{folder}/{named[lab]}" for lab in labels if lab in named]
    else:
        paths = [folder] if listed else []
    if not paths:
        empty = spark.createDataFrame([], schema)
        cols = [F.col(c) for c in spec.columns] + [F.lit(None).cast("string").alias("year_partition")]
        if with_path:
            cols.append(F.lit(None).cast("string").alias("_file_path"))
        return empty.select(*cols)
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("ignoreCorruptFiles", str(skip_damaged).lower())
        .parquet(*paths)
    )
    path = F.col("_metadata.file_path")
    if leftovers := _leftovers(root, table):  # of a write that was stopped before its end
        df = df.where(~F.regexp_extract(path, r"([^/]+/[^/]+)$", 1).isin(leftovers))
    cols = [F.col(c) for c in spec.columns]
    cols.append(F.regexp_extract(path, r"/year(?:_partition)?=([^/]+)/[^/]+$", 1).alias("year_partition"))
    if with_path:
        cols.append(path.alias("_file_path"))
    return df.select(*cols)
