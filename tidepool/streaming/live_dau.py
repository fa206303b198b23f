"""Daily paid and free counts kept current as event files land, late files included.

Lines arrive as a file stream. Each micro-batch:

1. takes its distinct (day folder, id) pairs (two-phase aggregate);
2. appends the pairs not seen before to an ``active ids`` table partitioned by
   day, so repeated lines or files, and a replayed batch, add nothing;
3. recounts only the days the batch touched from that table joined to the users
   and replaces those days' rows of the dau table.

The state is the set of distinct daily pairs, in a table rather than the
stream's state store, so late files for any past day update that day without a
watermark, and the checkpoint makes a restart neither lose nor repeat a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.dates import parse_date_key
from tidepool.plans.dau import build_user_counts, per_day_counts, replace_dau_days
from tidepool.sinks.tables import create_table, drop_table, insert_into
from tidepool.sources.events import day_active_pairs
from tidepool.streaming.arrivals import run_available
from tidepool.tables import load, table_path

EVENT_LINES_SCHEMA = "object_name STRING, line_no BIGINT, dt_folder STRING, landed_at TIMESTAMP_NTZ, line STRING"
ACTIVE_IDS_SCHEMA = "user_pseudo_id STRING, dt_folder STRING"


def line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def update_days(spark: SparkSession, batch: DataFrame, user_counts: DataFrame, active_table: str, dau_table: str) -> None:
    """Fold one batch of lines into the active-id table and refresh its days in ``dau_table``.

    ``user_counts`` comes from :func:`tidepool.plans.dau.build_user_counts`.
    """
    session.checkpoint_root(spark)
    # The day keys of a batch are few (one per folder); filtering the state on
    # its partition column reads only the touched days.
    day_keys = [r["dt_folder"] for r in batch.select("dt_folder").distinct().collect()]
    if not day_keys:
        return
    days = spark.createDataFrame([(k,) for k in day_keys], "dt_folder string")
    in_days = F.col("dt_folder").isin(day_keys)
    known = spark.table(active_table).filter(in_days)
    fresh = day_active_pairs(batch).join(known, ["dt_folder", "user_pseudo_id"], "left_anti")
    # An append may read the table it appends to; a replayed batch finds its
    # pairs already present and adds nothing.
    insert_into(fresh.select("user_pseudo_id", "dt_folder"), active_table)
    touched = spark.table(active_table).filter(in_days)
    counts = per_day_counts(touched, user_counts)
    rows = days.join(counts, "dt_folder", "left").select(
        parse_date_key(F.col("dt_folder")).alias("dt"),
        F.coalesce("paid_users", F.lit(0)).cast("bigint").alias("paid_users"),
        F.coalesce("free_to_play_users", F.lit(0)).cast("bigint").alias("free_to_play_users"),
    )
    replace_dau_days(spark, rows, dau_table)


def dau_streaming(spark: SparkSession, source_dir: str, users: DataFrame, active_table: str, dau_table: str, checkpoint: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every line file landed since the last run, then stop.

    The users are reduced to one row per id once a run, in a table bucketed by id that
    every micro-batch joins to.
    """
    create_table(spark, active_table, ACTIVE_IDS_SCHEMA, partitioned_by=["dt_folder"])
    user_counts = session.fresh_table(spark, "user_counts")
    build_user_counts(spark, users, user_counts)

    def process(batch: DataFrame, batch_id: int) -> None:
        update_days(spark, batch, spark.table(user_counts), active_table, dau_table)

    try:
        run_available(line_stream(spark, source_dir, file_glob, max_files_per_trigger), checkpoint, process)
    finally:
        drop_table(spark, user_counts)


def dau_streaming_job(
    spark: SparkSession,
    tables_dir: str,
    active_table: str | None = None,
    dau_table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the live count over the event lines in ``tables_dir``; return the dau
    rows of every day the stream has seen.

    Call it again with the same ``active_table``, ``dau_table`` and ``checkpoint`` to add
    only what landed since; without them every call counts afresh.
    """
    session.configure(spark)
    active = active_table or session.fresh_table(spark, "dau_active_ids")
    dau_table = dau_table or f"{session.work_database(spark)}.dau"
    dau_streaming(
        spark,
        table_path(tables_dir, "event_lines"),
        load(spark, tables_dir, "app_users"),
        active,
        dau_table,
        checkpoint or session.scratch_path(spark, "dau_stream_checkpoint"),
    )
    seen = spark.table(active).select(parse_date_key(F.col("dt_folder")).alias("dt")).distinct()
    days = load(spark, tables_dir, "event_lines").select(parse_date_key(F.col("dt_folder")).alias("dt")).distinct()
    # Materialised now: the dau table is shared with the other daily jobs.
    return (
        spark.table(dau_table)
        .join(seen.unionByName(days).distinct(), "dt", "left_semi")
        .select("dt", "paid_users", "free_to_play_users")
        .checkpoint(eager=True)
    )
