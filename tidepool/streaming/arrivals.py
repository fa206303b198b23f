"""Object-arrival jobs on Structured Streaming.

Notifications of created objects land as Parquet files in a folder; the file
source picks up each new file once and the checkpoint records which files were
processed, so a restart neither loses nor repeats an object. Jobs run with the
``availableNow`` trigger: each run processes exactly the arrivals since the last
run and stops. Per-batch work is an ordinary DataFrame function; outputs are
keyed by batch id and replaced on replay, which makes at-least-once
``foreachBatch`` delivery exactly-once in effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.text import count_lines
from tidepool.plans.drops import (
    enriched_table_schema,
    process_enrich_batch,
    process_transcode_batch,
    read_enriched_csv,
    read_transcoded_csv,
)
from tidepool.sinks.tables import create_table
from tidepool.sources.objects import LANDED_SCHEMA
from tidepool.tables import table_path


def landed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of object notifications from the Parquet files arriving anywhere under
    ``source_dir``, or from that one file."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process every arrival since the last run through ``process(batch, batch_id)``, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def arrival_summary(objects: DataFrame) -> DataFrame:
    """Per arrival: generation, bucket, name, size, and its number of lines
    (terminators, CRLF once, plus an unterminated last line). Bytes are read as
    ISO-8859-1, which maps each byte to one character and never fails."""
    text = F.decode(F.col("body"), "ISO-8859-1")
    return objects.select("generation", "bucket", "name", "size", count_lines(text).alias("lines"))


def ingest_on_arrival(spark: SparkSession, source_dir: str, out: str, checkpoint: str, file_glob: str | None = None) -> DataFrame:
    """Summarise each new object into the Parquet folder ``out`` (exactly-once file
    sink: readers see only committed batches) and return the folder's contents."""
    stream = arrival_summary(landed_stream(spark, source_dir, file_glob))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(out)


def ingest_on_arrival_job(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the arrival summary over the notifications in ``tables_dir``.

    Call it again with the same ``out`` and ``checkpoint`` to add only what arrived since;
    without them every call starts afresh. The other arrival jobs work alike.
    """
    session.configure(spark)
    return ingest_on_arrival(
        spark,
        table_path(tables_dir, "landed_objects"),
        out or session.scratch_path(spark, "arrivals"),
        checkpoint or session.scratch_path(spark, "arrivals_checkpoint"),
    )


def enrich_csv(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint: str,
    table: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **params,
) -> None:
    """CSV arrival job: enrich every accepted object into ``out_root`` (and ``table``).

    A batch keeps its parsed records until both are written; ``max_files_per_trigger``
    bounds it where many notification files wait, as on the first run.
    """
    _check_outside(out_root, source_dir)
    if table is not None:
        create_table(spark, table, enriched_table_schema(params.get("column", "tag")), partitioned_by=["batch_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        process_enrich_batch(batch, batch_id, out_root, table=table, **params)

    run_available(landed_stream(spark, source_dir, file_glob, max_files_per_trigger), checkpoint, process)


def enrich_csv_to_table(spark: SparkSession, source_dir: str, out_root: str, table: str, checkpoint: str, file_glob: str | None = None, **params) -> None:
    """The CSV arrival job writing both the per-object CSVs and ``table`` (created
    on first use, one partition per batch so a replay replaces its rows)."""
    enrich_csv(spark, source_dir, out_root, checkpoint, table=table, file_glob=file_glob, **params)


def _check_outside(out_root: str, source_dir: str) -> None:
    src = source_dir.rstrip("/") + "/"
    if (out_root.rstrip("/") + "/").startswith(src):
        raise ValueError("output must not be written inside the watched input location")


def enrich_csv_job(spark: SparkSession, tables_dir: str, out_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Enrich the accepted comment exports; returns the CSV output read back."""
    session.configure(spark)
    out_root = out_root or session.scratch_path(spark, "enriched")
    enrich_csv(spark, table_path(tables_dir, "landed_objects"), out_root, checkpoint or session.scratch_path(spark, "enrich_checkpoint"))
    return read_enriched_csv(spark, out_root)


def enrich_csv_to_table_job(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """The enrich job writing both the CSVs and a table; returns the table's rows."""
    session.configure(spark)
    out_root = out_root or session.scratch_path(spark, "enriched")
    table = table or session.fresh_table(spark, "enriched_comments")
    enrich_csv_to_table(spark, table_path(tables_dir, "landed_objects"), out_root, table, checkpoint or session.scratch_path(spark, "enrich_checkpoint"))
    return spark.table(table).drop("batch_id")


QUARANTINE_OBJECTS_SCHEMA = "generation BIGINT, bucket STRING, name STRING, reason STRING, batch_id BIGINT"


def transcode_and_trim(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str, quarantine_table: str | None = None, file_glob: str | None = None) -> None:
    """Shift-JIS drop job: every new object of the bucket as a trimmed UTF-8 CSV."""
    _check_outside(out_root, source_dir)
    if quarantine_table is not None:
        create_table(spark, quarantine_table, QUARANTINE_OBJECTS_SCHEMA, partitioned_by=["batch_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        process_transcode_batch(batch, batch_id, out_root, quarantine_table)

    run_available(landed_stream(spark, source_dir, file_glob), checkpoint, process)


def transcode_and_trim_job(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    checkpoint: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Transcode the Shift-JIS drops; returns the written CSVs read back."""
    session.configure(spark)
    out_root = out_root or session.scratch_path(spark, "transcoded")
    quarantine = quarantine or session.fresh_table(spark, "undecodable_objects")
    transcode_and_trim(spark, table_path(tables_dir, "landed_objects"), out_root, checkpoint or session.scratch_path(spark, "transcode_checkpoint"), quarantine)
    return read_transcoded_csv(spark, out_root)


