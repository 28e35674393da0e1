"""Find and fetch rows of a curated tree by byte ranges, as a browser does from plain file hosting."""

from __future__ import annotations

import io

from pyspark.sql import DataFrame, SparkSession

from lakecurate.sources.curated_tree import file_inventory
from lakecurate.sources.paths import filesystem

INDEX = ("table_name string, year_partition string, value string, path string, row_group int, first_byte long, length long, rows long, "
         "footer_byte long, size_bytes long")
FETCHED = "table_name string, year_partition string, value string, rows_read_back long"


class FetchedRanges(io.RawIOBase):
    """A file of which only some byte ranges are there; reading beyond them is an error."""

    def __init__(self, ranges: dict[int, bytes], size: int):
        self.ranges, self.size, self.at = ranges, size, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.at

    def seek(self, offset: int, whence: int = 0) -> int:
        self.at = offset + (0, self.at, self.size)[whence]
        return self.at

    def read(self, size: int = -1) -> bytes:
        end = self.size if size < 0 else min(self.size, self.at + size)
        for first, data in self.ranges.items():
            if first <= self.at and end <= first + len(data):
                found = data[self.at - first : end - first]
                self.at = end
                return found
        raise OSError(f"bytes {self.at} to {end} were not fetched")


def row_group_index(spark: SparkSession, root: str, column: str) -> DataFrame:
    """Every row group of a tree: the one value that ``column`` has in it, its place in the file, and where the footer starts.

    The tree must have been written with ``row_groups_by`` set to that column.
    """
    def task(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        fs, base = filesystem(root)
        for batch in batches:
            for file in batch.to_pylist():
                metadata, found = pq.read_metadata(f"{base}/{file['path']}", filesystem=fs), []
                for n in range(metadata.num_row_groups):
                    group = metadata.row_group(n)
                    chunks = [group.column(i) for i in range(group.num_columns)]
                    values = next(c for c in chunks if c.path_in_schema == column).statistics
                    starts = [c.dictionary_page_offset if c.has_dictionary_page else c.data_page_offset for c in chunks]
                    if values.has_min_max and (values.min != values.max or values.null_count):
                        raise ValueError(f"row group {n} of {file['path']} holds several values of {column}")
                    found.append({**file, "value": values.min if values.has_min_max else None, "row_group": n, "first_byte": min(starts),
                                  "length": max(s + c.total_compressed_size for s, c in zip(starts, chunks)) - min(starts), "rows": group.num_rows,
                                  "footer_byte": file["size_bytes"] - metadata.serialized_size - 8})
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                    (name, {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[kind]) for name, kind in map(str.split, INDEX.split(", "))]))

    files = file_inventory(spark, root)
    return files.repartition(max(1, min(4096, files.count()))).mapInArrow(task, INDEX)


def fetch_rows(index: DataFrame, root: str, column: str) -> DataFrame:
    """Count the rows of each row group's value, reading only its byte range and the file's footer."""
    def task(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        fs, base = filesystem(root)
        for batch in batches:
            found = []
            for group in batch.to_pylist():
                with fs.open_input_file(f"{base}/{group['path']}") as file:
                    ranges = {at: file.read_at(length, at) for at, length in (
                        (group["first_byte"], group["length"]), (group["footer_byte"], group["size_bytes"] - group["footer_byte"]))}
                footer = pq.read_metadata(pa.BufferReader(b"PAR1" + ranges[group["footer_byte"]]))
                rows = pq.ParquetFile(FetchedRanges(ranges, group["size_bytes"]), metadata=footer).read_row_group(group["row_group"])
                own = pc.is_null(rows[column]) if group["value"] is None else pc.equal(rows[column], group["value"])
                found.append({k: group[k] for k in ("table_name", "year_partition", "value")} | {"rows_read_back": pc.sum(own).as_py() or 0})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("table_name", pa.string()), ("year_partition", pa.string()), ("value", pa.string()), ("rows_read_back", pa.int64())]))

    return index.repartition("path", "row_group").mapInArrow(task, FETCHED)
