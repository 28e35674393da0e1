"""Rewrite curated files under another codec or level, keeping rows, order and footers.

Each file is handled by one executor task: row groups are streamed from the
old file into a hidden temporary file beside it with the new codec, the footer
entries are copied (``zstd_level`` updated to the new level, or 'none'), the
new file is read back and compared batch by batch with the old one, and only
then renamed over the old path.  A stop at any point leaves either the old or
the new file in place, never a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakecurate.sources.curated_tree import _spread, file_inventory
from lakecurate.sources.paths import filesystem

RECOMPRESS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("size_before", T.LongType()),
        T.StructField("size_after", T.LongType()),
        T.StructField("same_rows", T.BooleanType()),
    ]
)


def recompress_tree(spark: SparkSession, root: str, codec: str = "zstd", level: int = 3,
                    inventory: DataFrame | None = None, batch_rows: int = 65_536) -> DataFrame:
    """Rewrite every listed file in place; one result row per file (lazy: runs when collected)."""
    inv = inventory if inventory is not None else file_inventory(spark, root)
    none = codec.lower() in ("none", "uncompressed")
    compression = "none" if none else codec.lower()
    comp_level = None if none else int(level)
    level_entry = "none" if none else str(int(level))

    def task(batches):
        import uuid

        import pyarrow as pa
        import pyarrow.parquet as pq

        fs, base = filesystem(root)
        base = base.rstrip("/")
        for b in batches:
            out = []
            for rel in b.column("path").to_pylist():
                src = f"{base}/{rel}"
                folder, name = src.rsplit("/", 1)
                tmp = f"{folder}/.tmp-{uuid.uuid4().hex}-{name}"
                size_before = fs.get_file_info(src).size
                old = pq.ParquetFile(src, filesystem=fs)
                kv = dict(old.metadata.metadata or {})
                if b"zstd_level" in kv:
                    kv[b"zstd_level"] = level_entry.encode()
                rows = old.metadata.num_rows
                rg_rows = max(1, max((old.metadata.row_group(i).num_rows
                                      for i in range(old.metadata.num_row_groups)), default=1))
                writer = pq.ParquetWriter(tmp, old.schema_arrow, filesystem=fs, compression=compression,
                                          compression_level=comp_level, store_schema=False)
                try:
                    for i in range(old.metadata.num_row_groups):
                        writer.write_table(old.read_row_group(i), row_group_size=rg_rows)
                    writer.add_key_value_metadata({k.decode(): v.decode() for k, v in kv.items()})
                finally:
                    writer.close()
                new = pq.ParquetFile(tmp, filesystem=fs)
                same = new.metadata.num_rows == rows
                if same:
                    for x, y in zip(old.iter_batches(batch_size=batch_rows), new.iter_batches(batch_size=batch_rows)):
                        if not x.equals(y):
                            same = False
                            break
                size_after = fs.get_file_info(tmp).size
                if same:
                    fs.move(tmp, src)
                else:  # keep the old file; drop only the temporary copy made here
                    fs.delete_file(tmp)
                    size_after = size_before
                out.append({"path": rel, "rows": int(rows), "size_before": int(size_before),
                            "size_after": int(size_after), "same_rows": bool(same)})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("path", pa.string()), ("rows", pa.int64()), ("size_before", pa.int64()),
                ("size_after", pa.int64()), ("same_rows", pa.bool_()),
            ]))

    return _spread(inv.select("path")).mapInArrow(task, RECOMPRESS_SCHEMA)


def file_order_check(spark: SparkSession, root: str, key: str = "internal_id",
                     inventory: DataFrame | None = None) -> DataFrame:
    """``path, rows, ordered``: whether each file's rows ascend by ``key`` (byte order), streamed per file."""
    inv = inventory if inventory is not None else file_inventory(spark, root)
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("rows", T.LongType()),
        T.StructField("ordered", T.BooleanType()),
    ])

    def task(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        fs, base = filesystem(root)
        base = base.rstrip("/")
        for b in batches:
            out = []
            for rel in b.column("path").to_pylist():
                pf = pq.ParquetFile(f"{base}/{rel}", filesystem=fs)
                prev = None
                ordered = True
                for rb in pf.iter_batches(columns=[key], batch_size=65_536):
                    # byte order of the text: compare as binary, vectorised per batch
                    col = pc.drop_null(rb.column(0)).cast(pa.binary())
                    if len(col) == 0:
                        continue
                    if prev is not None and pc.less(col[0], prev).as_py():
                        ordered = False
                    elif len(col) > 1 and pc.any(pc.less(col.slice(1), col.slice(0, len(col) - 1))).as_py():
                        ordered = False
                    prev = col[len(col) - 1]
                    if not ordered:
                        break
                out.append({"path": rel, "rows": int(pf.metadata.num_rows), "ordered": ordered})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("path", pa.string()), ("rows", pa.int64()), ("ordered", pa.bool_()),
            ]))

    return _spread(inv.select("path")).mapInArrow(task, schema)
