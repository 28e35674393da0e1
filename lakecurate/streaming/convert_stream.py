"""Convert scraped tables as they arrive, with Structured Streaming.

New source files in a folder are read as micro-batches.  Each batch is
curated with the same projection as the batch job and appended to the
year-partitioned tree through the footer-stamping writer.  Each batch has a record of
its files in every label that it adds to, so a batch replayed after a failure takes
the place of its first attempt, also with another number of files.  Progress lives in the checkpoint
folder, so a stopped stream resumes where it left off, neither losing nor
repeating rows.  A late row simply lands in its own year label.

The running profile keeps per-label row counts and scrape-time ranges as
streaming state and snapshots the (small) result after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecurate.operators.curate import MALFORMED_FLAG, curate, labelled_rows
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import TableSpec
from lakecurate.sources.curated_writer import STATUS_SCHEMA, Provenance, WriteOptions, plan_shards, write_curated
from lakecurate.plans.convert import commit_files, profile_source
from lakecurate.sources.scraped import POSITION_COL


def batch_file_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:08d}"


def _converter(spec: TableSpec, gazetteer: Gazetteer, out: str, provenance: Provenance, options: WriteOptions,
               source_db: str, source_db_sha256: str):
    def convert_batch(batch: DataFrame, batch_id: int) -> None:
        with_pos = batch.withColumn(
            POSITION_COL, F.xxhash64(*[F.col(c) for c in batch.columns if c != POSITION_COL]))
        profile = profile_source(with_pos, spec)
        if not profile["source_rows"]:
            return
        shards = plan_shards(profile["label_rows"], options.rows_per_file, profile["label_bytes"], options.bytes_per_file)
        keep = tuple(c for c in (spec.scraped_at, POSITION_COL) if c not in spec.columns) + (MALFORMED_FLAG,)
        cur = curate(with_pos, spec, gazetteer, keep=keep)
        stats = spec.scraped_at if spec.scraped_at in batch.columns else None
        name = batch_file_prefix(batch_id)
        status = [r.asDict() for r in write_curated(
            cur, out, spec.name, list(spec.columns), shards,
            provenance=provenance, source_db=source_db, source_db_sha256=source_db_sha256, options=options,
            stats_col=stats, key_col=spec.primary_key, prefixes=dict.fromkeys(shards, name), flag_col=MALFORMED_FLAG,
        ).collect()]
        commit_files(out, status, profile["label_rows"], name)
        failed = [s for s in status if s["error"]]
        if failed:
            raise RuntimeError(f"batch {batch_id}: {len(failed)} files failed: {failed[0]['error']}")
        # Per-batch status (rows, files, malformed JSON) beside the tree, in a folder readers skip.
        # A replayed batch adds a newer attempt; readers keep the newest attempt of each batch.
        import time
        import uuid

        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (batch.sparkSession.createDataFrame(status, STATUS_SCHEMA)
         .withColumn("batch_id", F.lit(int(batch_id))).withColumn("attempt", F.lit(attempt))
         .write.mode("errorifexists")
         .parquet(f"{out.rstrip('/')}/_stream_status/{spec.name}/{batch_file_prefix(batch_id)}-{attempt}"))

    return convert_batch


def stream_status(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Files, rows and malformed-JSON rows written by each stream batch."""
    from pyspark.sql import Window

    rows = spark.read.parquet(f"{out.rstrip('/')}/_stream_status/{table}/*")
    newest = rows.withColumn("_last", F.max("attempt").over(Window.partitionBy("batch_id")))
    return newest.where(F.col("attempt") == F.col("_last")).groupBy("year_partition").agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("flagged").alias("malformed_json"))


def stream_convert(
    spark: SparkSession,
    source_dir: str,
    schema,
    spec: TableSpec,
    gazetteer: Gazetteer,
    out: str,
    checkpoint: str,
    *,
    provenance: Provenance | None = None,
    options: WriteOptions = WriteOptions(),
    source_db: str = "",
    source_db_sha256: str = "UNKNOWN",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start converting Parquet files arriving in ``source_dir`` into ``out``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(
        _converter(spec, gazetteer, out, provenance or Provenance(), options, source_db, source_db_sha256)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_partition_profile(
    spark: SparkSession,
    source_dir: str,
    schema,
    spec: TableSpec,
    snapshot: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-label rows and scrape-time range as state; write the whole (small) result after each batch."""
    stream = spark.readStream.schema(schema).parquet(source_dir)
    rows = labelled_rows(stream, spec, keep=(spec.scraped_at,))
    profile = rows.groupBy(F.col("label").alias("year_partition")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(spec.scraped_at).alias("scraped_at_min"),
        F.max(spec.scraped_at).alias("scraped_at_max"),
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        import uuid

        # A replayed batch writes a new folder; readers take the last batch's newest complete folder.
        batch.coalesce(1).write.mode("errorifexists").parquet(
            f"{snapshot}/{batch_file_prefix(batch_id)}-{uuid.uuid4().hex[:8]}")

    writer = profile.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The profile written by the last completed batch."""
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(snapshot)
    names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(base))
                   if i.type == pafs.FileType.Directory and i.base_name.startswith("batch-")
                   and fs.get_file_info(f"{i.path}/_SUCCESS").type == pafs.FileType.File)
    if not names:
        raise FileNotFoundError(f"no profile snapshot under {snapshot}")
    return spark.read.parquet(f"{snapshot.rstrip('/')}/{names[-1]}")
