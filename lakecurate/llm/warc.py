"""Write pages as WARC archives with an index, and read chosen records back.

Every task writes one archive of gzip members, a member per record, and gives an
index row per record: file, offset, length, URL and payload digest.  Readers
start from the index: selected records are sorted by place, close ones are
fetched in one read, and the records are cut out of it.  A page whose payload
equals that of another is written as a revisit, without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.texts import read_table
from lakecurate.session import work_folder
from lakecurate.sources.paths import filesystem

INDEX = "file string, offset long, length long, page_id long, url string, digest string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
#: Records this close together are fetched in one read, which grows to the second size at most unless one record is longer.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
#: Bytes of records that one task reads, about.
TASK_BYTES = 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One record and its payload digest: a response, or a revisit of page ``refers_to`` that leaves the payload out."""
    digest = payload_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page_urn(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = _header_value(url)
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": _page_urn(refers_to), "WARC-Profile": SAME_PAYLOAD}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n", digest


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _urn_page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> dict:
    """The fields of an uncompressed record; checks a response's payload against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return {"page_id": _urn_page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": _urn_page(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if is_response else None}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 4) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder`` and return the index, which is kept beside the archives.

    Null html is an empty payload.  Of pages with equal payloads that with the
    largest id is the response.  A failed task's archive is never indexed.
    """
    spark = pages.sparkSession
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = own.select("page_id", F.sha2("html", 256).alias("payload"))
    shared = keyed.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = keyed.join(shared, "payload").filter("page_id != refers_to").distinct()
    sha = F.sha2("html", 256)
    resolved = own.withColumn("payload", sha).join(revisits, ["page_id", "payload"], "left").drop("payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = filesystem(folder)
        store.create_dir(f"{inside}/archives", recursive=True)
        name, out, offset = f"archives/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                data, digest = record(page["page_id"], page["url"], page["html"].encode("utf-8", "surrogatepass"), page["refers_to"], date)
                out = out or store.open_output_stream(f"{inside}/{name}", compression=None)
                member = gzip.compress(data, level, mtime=0)
                out.write(member)
                rows.append({"file": name, "offset": offset, "length": len(member), "page_id": page["page_id"], "url": page["url"], "digest": digest})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string())]))
        if out:
            out.close()

    resolved.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(chosen: DataFrame, folder: str) -> DataFrame:
    """Read the records of the given index rows back from the archives under ``folder``.

    The index is small beside the archives, so the number of tasks follows the
    length of the records and not that of the index.
    """
    size, records = chosen.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    tasks = max(1, -(-size // TASK_BYTES), min(chosen.sparkSession.sparkContext.defaultParallelism, records // 1000))
    placed = chosen.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = filesystem(folder)
        opened: tuple[str, pa.NativeFile] | None = None
        for batch in batches:
            for span in _coalesced(batch.to_pylist()):
                name, start = span[0]["file"], span[0]["offset"]
                if opened is None or opened[0] != name:
                    if opened:
                        opened[1].close()
                    opened = name, store.open_input_file(f"{inside}/{name}")
                data = opened[1].read_at(max(r["offset"] + r["length"] for r in span) - start, start)
                found = [parse_record(zlib.decompress(data[r["offset"] - start :][: r["length"]], wbits=31)) for r in span]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))
        if opened:
            opened[1].close()

    return placed.mapInArrow(fetch, RECORDS)


def _coalesced(rows: list[dict]) -> Iterator[list[dict]]:
    """Cut sorted index rows into runs that one read fetches."""
    span: list[dict] = []
    for row in rows:
        if span and (row["file"] != span[0]["file"] or row["offset"] - span[-1]["offset"] - span[-1]["length"] > MAX_GAP
                     or row["offset"] + row["length"] - span[0]["offset"] > MAX_READ):
            yield span
            span = []
        span.append(row)
    if span:
        yield span


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read all records back: payload size and digest, and which page a revisit repeats."""
    folder = work_folder(spark, "archives")
    index = write_archives(read_table(spark, root, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
