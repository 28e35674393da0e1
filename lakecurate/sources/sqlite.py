"""Read-only SQLite snapshots as a Spark data source, split by rowid ranges.

Scraped tables often arrive as SQLite files.  This Python data source reads
one table from one or more snapshot files in parallel: the planner asks each
file for its rowid range and cuts it into ranges of about
``rows_per_partition`` rows, one input partition each; executors open the
file read-only (every executor must see the path, as with any shared
storage) and stream their range.  SQLite values are dynamically typed, so
each value is coerced to the declared column type and NULL when it does not
fit.  Tables declared ``WITHOUT ROWID`` are read as one partition per file.

Usage::

    spark.dataSource.register(SqliteSnapshotSource)
    df = (spark.read.format("sqlite_snapshot")
          .option("paths", "/data/a.db,/data/b.db").option("table", "aoc_tenders")
          .schema("internal_id string, year bigint, ...").load())
"""

from __future__ import annotations

import sqlite3
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass
class RowidRange(InputPartition):
    path: str
    lo: int | None
    hi: int | None

    def __init__(self, path: str, lo: int | None, hi: int | None):
        super().__init__((path, lo, hi))
        self.path, self.lo, self.hi = path, lo, hi


def _coerce(value, dtype):
    if value is None:
        return None
    try:
        if isinstance(dtype, StringType):
            if isinstance(value, bytes):
                return value.decode("utf-8", "replace")
            if isinstance(value, float) and value.is_integer():
                return str(int(value)) if abs(value) < 2**53 else repr(value)
            return str(value)
        if isinstance(dtype, (LongType, IntegerType, ShortType)):
            if isinstance(value, bytes):
                value = value.decode("utf-8", "replace")
            if isinstance(value, str):
                value = value.strip()
                v = int(value) if value.lstrip("+-").isdigit() else int(float(value))
            elif isinstance(value, float):
                if not value.is_integer():
                    return None
                v = int(value)
            else:
                v = int(value)
            bits = 64 if isinstance(dtype, LongType) else 32 if isinstance(dtype, IntegerType) else 16
            return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
        if isinstance(dtype, (DoubleType, FloatType)):
            return float(value)
        if isinstance(dtype, BooleanType):
            return bool(int(value))
        if isinstance(dtype, BinaryType):
            return bytes(value) if isinstance(value, (bytes, bytearray)) else str(value).encode()
    except (TypeError, ValueError, OverflowError):
        return None
    return value


class SqliteSnapshotReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.paths = [p for p in options.get("paths", options.get("path", "")).split(",") if p]
        self.table = options["table"]
        self.rows_per_partition = int(options.get("rows_per_partition", "1000000"))
        self.schema = schema

    def partitions(self):
        parts = []
        for path in self.paths:
            con = _connect(path)
            try:
                try:
                    lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
                except sqlite3.OperationalError:  # WITHOUT ROWID: no rowid to split on
                    parts.append(RowidRange(path, None, None))
                    continue
            finally:
                con.close()
            if lo is None:
                continue
            start = lo
            while start <= hi:
                end = min(hi, start + self.rows_per_partition - 1)
                parts.append(RowidRange(path, start, end))
                start = end + 1
        return parts or [RowidRange("", None, None)]

    def read(self, partition: RowidRange):
        if not partition.path:
            return
        cols = ", ".join(_quote(f.name) for f in self.schema.fields)
        sql = f"SELECT {cols} FROM {_quote(self.table)}"
        args: tuple = ()
        if partition.lo is not None:
            sql += " WHERE rowid BETWEEN ? AND ? ORDER BY rowid"
            args = (partition.lo, partition.hi)
        con = _connect(partition.path)
        try:
            cur = con.execute(sql, args)
            types = [f.dataType for f in self.schema.fields]
            while True:
                batch = cur.fetchmany(10_000)
                if not batch:
                    break
                for row in batch:
                    yield tuple(_coerce(v, t) for v, t in zip(row, types))
        finally:
            con.close()


class SqliteSnapshotSource(DataSource):
    """``format("sqlite_snapshot")``: options ``paths`` (comma-separated), ``table``, ``rows_per_partition``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_snapshot"

    def schema(self):
        raise ValueError("pass the declared schema with .schema(...)")

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteSnapshotReader(self.options, schema)


def read_sqlite(spark, paths: list[str], table: str, schema, rows_per_partition: int = 1_000_000):
    """Read ``table`` from SQLite snapshot ``paths`` with the declared ``schema``."""
    spark.dataSource.register(SqliteSnapshotSource)
    return (spark.read.format("sqlite_snapshot").schema(schema).option("paths", ",".join(paths))
            .option("table", table).option("rows_per_partition", str(rows_per_partition)).load())


def write_sqlite_shards(df, folder: str, table: str):
    """Write each partition of ``df`` into its own SQLite file under a local or shared ``folder``.

    Returns one row per file (``path``, ``rows``).  Each task streams its rows
    into ``part-<n>.db``; values are stored with SQLite's own types.
    """
    import pyspark.sql.types as T

    cols = df.columns
    out_schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())])

    def task(batches):
        import os
        import uuid

        import pyarrow as pa

        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"part-{uuid.uuid4().hex}.db")
        con = sqlite3.connect(path)
        n = 0
        try:
            con.execute(f"CREATE TABLE {_quote(table)} ({', '.join(_quote(c) for c in cols)})")
            marks = ", ".join("?" for _ in cols)
            for b in batches:
                rows = list(zip(*[b.column(c).to_pylist() for c in cols])) if b.num_rows else []
                rows = [tuple(v.isoformat(" ") if hasattr(v, "isoformat") else v for v in r) for r in rows]
                con.executemany(f"INSERT INTO {_quote(table)} VALUES ({marks})", rows)
                n += len(rows)
            con.commit()
        finally:
            con.close()
        yield pa.RecordBatch.from_pylist([{"path": path, "rows": n}], schema=pa.schema([
            ("path", pa.string()), ("rows", pa.int64())]))

    return df.mapInArrow(task, out_schema)
