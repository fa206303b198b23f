"""Daily active users, split into paid and free users.

A user is active on a day when a JSON-object line of that day's folder carries
its ``user_pseudo_id``; ids compare exactly (case and white space count). Each
active id is joined to every user row with an equal id, so a repeated user row
counts once per copy; true flags count as paid, false as free, NULL in neither.

Plan shape shared by every variant: parse lines -> distinct (day, id) pairs
(two-phase aggregate, so a device sending a tenth of all lines collapses to one
row per task) -> join to the user table reduced to one row per id
(n_true, n_false, ...) -> sum per day. Both join sides are unique per key, so
the join cannot skew, and the only rows shuffled are distinct pairs and users.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.dates import date_key, format_date_key, iso_day, parse_date_key
from tidepool.operators.aggregates import resolved_flag, user_flag_counts
from tidepool.operators.columns import stamp_run_date
from tidepool.sinks.tables import (
    append_table,
    create_table,
    drop_table,
    overwrite_partitions,
    rebalanced,
    replacing_writer,
    require_not_null,
    table_exists,
)
from tidepool.sources.events import day_active_pairs, day_lines, require_day, with_event_fields
from tidepool.tables import load

DAU_COLUMNS = ["dt", "paid_users", "free_to_play_users"]
# Table layout: partitioned by day so a day can be replaced on its own.
DAU_TABLE_SCHEMA = "paid_users BIGINT, free_to_play_users BIGINT, dt DATE"


def _day_literal(day: str):
    return F.lit(_dt.date.fromisoformat(iso_day(day)))


def ensure_dau_table(spark: SparkSession, table: str) -> None:
    create_table(spark, table, DAU_TABLE_SCHEMA, partitioned_by=["dt"])


def _table_layout(df: DataFrame) -> DataFrame:
    return df.select("paid_users", "free_to_play_users", "dt")


def append_dau(spark: SparkSession, rows: DataFrame, table: str, order: str | None = None) -> None:
    """Append DAU rows (creating the table), rejecting a NULL in any column.

    Rows of one day are written in the order of the column ``order``, if given.
    """
    ensure_dau_table(spark, table)
    rows = require_not_null(rebalanced(rows, table), DAU_COLUMNS)
    if order:
        rows = rows.sortWithinPartitions("dt", order)
    _table_layout(rows).write.insertInto(table)


def replace_dau_days(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace the rows of exactly the days present in ``rows``; other days stay."""
    ensure_dau_table(spark, table)
    overwrite_partitions(_table_layout(rows), table, required=DAU_COLUMNS)


def per_day_counts(pairs: DataFrame, user_counts: DataFrame) -> DataFrame:
    """``(dt_folder, paid_users, free_to_play_users)`` from distinct (day, id) pairs.

    ``user_counts`` has one row per id, from ``user_flag_counts`` or
    :func:`build_user_counts`. Days whose ids match no user row are absent; callers add
    zero rows.
    """
    return (
        pairs.join(user_counts, "user_pseudo_id")
        .groupBy("dt_folder")
        .agg(F.sum("n_true").alias("paid_users"), F.sum("n_false").alias("free_to_play_users"))
    )


def build_user_counts(spark: SparkSession, users: DataFrame, table: str, buckets: int | None = None) -> None:
    """Materialise the user table reduced to one row per id (paid, free, NULL and
    total rows), bucketed and sorted by id.

    Daily jobs that pass ``spark.table(table)`` as ``user_counts`` join to it
    without shuffling or re-aggregating the user side; only the day's distinct
    ids move. Spark keeps the buckets only when there are at least
    ``spark.sql.shuffle.partitions`` of them, which is the default count.
    Rebuild the table when the user table changes.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        replacing_writer(user_flag_counts(users), table)
        .bucketBy(buckets, "user_pseudo_id")
        .sortBy("user_pseudo_id")
        .saveAsTable(table)
    )


def dau(lines: DataFrame, users: DataFrame | None, day: str, user_counts: DataFrame | None = None) -> DataFrame:
    """One row ``(dt, paid_users, free_to_play_users)`` for one day folder.

    ``user_counts`` (from :func:`build_user_counts`) replaces the per-run
    reduction of ``users``.
    """
    parsed = with_event_fields(day_lines(lines, day).select("line"))
    ids = (
        parsed.filter(F.col("ev_valid") & F.col("ev_user_pseudo_id").isNotNull())
        .select(F.col("ev_user_pseudo_id").alias("user_pseudo_id"))
        .distinct()
    )
    counts = user_counts if user_counts is not None else user_flag_counts(users)
    total = ids.join(counts, "user_pseudo_id").agg(
        F.coalesce(F.sum("n_true"), F.lit(0)).cast("bigint").alias("paid_users"),
        F.coalesce(F.sum("n_false"), F.lit(0)).cast("bigint").alias("free_to_play_users"),
    )
    return stamp_run_date(total, day).select(*DAU_COLUMNS)


def run_dau(spark: SparkSession, lines: DataFrame, users: DataFrame | None, day: str, table: str, user_counts: DataFrame | None = None) -> DataFrame:
    """Count one day and append the row to ``table``; a missing folder raises.

    The one-row result is checkpointed so the write and the caller read the same
    row without counting twice.
    """
    session.checkpoint_root(spark)
    require_day(lines, day)
    row = dau(lines, users, day, user_counts).checkpoint(eager=True)
    append_dau(spark, row, table)
    return row


def dau_job(spark: SparkSession, tables_dir: str, day: str = "20240315", table: str | None = None, user_counts_table: str | None = None) -> DataFrame:
    """Daily active users of folder ``day``, appended to the ``dau`` table.

    With ``user_counts_table`` (built by :func:`build_user_counts`) the user
    side is read pre-aggregated and bucketed instead of reduced in this run.
    """
    session.configure(spark)
    table = table or f"{session.work_database(spark)}.dau"
    counts = spark.table(user_counts_table) if user_counts_table else None
    users = None if counts is not None else load(spark, tables_dir, "app_users")
    return run_dau(spark, load(spark, tables_dir, "event_lines"), users, day, table, counts)


# --- strict variant -------------------------------------------------------------------------


def dau_strict(lines: DataFrame, users: DataFrame, day: str) -> DataFrame:
    """Strict count: raises on any line that is not a JSON object (blank included)
    or any active id (NULL included) without a user row; each id counts once,
    true if any of its rows is true, else free (false or NULL)."""
    parsed = with_event_fields(day_lines(lines, day).select("line"))
    per_id = parsed.groupBy(F.col("ev_user_pseudo_id").alias("user_pseudo_id")).agg(
        F.bool_or(F.col("ev_valid")).alias("active"),
        F.bool_or(~F.col("ev_valid")).alias("bad"),
    )
    flags = users.groupBy(F.col("user_pseudo_id").alias("uid")).agg(
        resolved_flag(F.col("is_paid_user")).alias("flag"), F.lit(True).alias("found")
    )
    joined = per_id.join(flags, per_id["user_pseudo_id"].eqNullSafe(flags["uid"]), "left")
    active = F.coalesce(F.col("active"), F.lit(False))
    totals = joined.agg(
        F.coalesce(F.bool_or("bad"), F.lit(False)).alias("any_bad"),
        F.count_if(active & F.col("found").isNull()).alias("unknown"),
        F.count_if(active & F.coalesce(F.col("flag"), F.lit(False))).alias("paid"),
        F.count_if(active & ~F.coalesce(F.col("flag"), F.lit(False))).alias("free"),
    )
    key = date_key(day)
    fail_bad = F.raise_error(F.lit(f"folder {key} holds a line that is not a JSON object")).cast("bigint")
    fail_unknown = F.raise_error(
        F.concat(F.lit(f"folder {key}: "), F.col("unknown").cast("string"), F.lit(" active ids have no user row"))
    ).cast("bigint")
    paid = F.when(F.col("any_bad"), fail_bad).when(F.col("unknown") > 0, fail_unknown).otherwise(F.col("paid"))
    return totals.select(_day_literal(day).alias("dt"), paid.alias("paid_users"), F.col("free").alias("free_to_play_users"))


def dau_strict_job(spark: SparkSession, tables_dir: str, day: str = "20240315", table: str | None = None) -> DataFrame:
    """Strict daily count; the whole job fails, writing nothing, on dirty input or a missing folder."""
    session.configure(spark)
    session.checkpoint_root(spark)
    table = table or f"{session.work_database(spark)}.dau"
    lines = require_day(load(spark, tables_dir, "event_lines"), day)
    row = dau_strict(lines, load(spark, tables_dir, "app_users"), day)
    row = row.checkpoint(eager=True)
    append_dau(spark, row, table)
    return row


# --- staged SQL variant -----------------------------------------------------------------------

STAGED_COLUMNS = "event_date STRING, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, platform STRING"

# Paid and free user rows of the ids in a table or view of ids. A user's rows are
# summed first, so each id meets one row.
ACTIVE_USER_COUNTS = """
WITH per_user AS (
  SELECT user_pseudo_id, sum(int(is_paid_user)) AS paid, count(is_paid_user) AS flagged
  FROM IDENTIFIER(:users) GROUP BY user_pseudo_id
)
SELECT coalesce(sum(paid), 0) AS paid_users, coalesce(sum(flagged - coalesce(paid, 0)), 0) AS free_to_play_users
FROM per_user WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM IDENTIFIER(:active))
"""
STAGED_DAU_SELECT = f"SELECT paid_users, free_to_play_users, CAST(:day AS DATE) AS dt FROM ({ACTIVE_USER_COUNTS})"


def stage_day(lines: DataFrame, day: str) -> DataFrame:
    """Parsed non-blank lines of one folder; any line that is not a JSON object
    fails the load (the query raises)."""
    parsed = with_event_fields(day_lines(lines, day).select("line")).filter(~F.col("ev_blank"))
    bad = F.raise_error(F.lit(f"folder {date_key(day)}: a line is not a JSON object"))
    return parsed.select(
        F.when(F.col("ev_valid"), F.col("ev_event_date")).otherwise(bad.cast("string")).alias("event_date"),
        F.col("ev_event_timestamp").alias("event_timestamp"),
        F.col("ev_event_name").alias("event_name"),
        F.col("ev_user_pseudo_id").alias("user_pseudo_id"),
        F.col("ev_platform").alias("platform"),
    )


def load_json_to_table(spark: SparkSession, lines: DataFrame, day: str, table: str) -> DataFrame:
    """Bulk-load one folder into a new staging table; on a malformed line or a missing
    folder the load raises and no table is left behind. A table that exists is left alone."""
    if table_exists(spark, table):
        raise ValueError(f"table {table} exists already")
    require_day(lines, day)
    try:
        stage_day(lines, day).write.format("parquet").mode("errorifexists").saveAsTable(table)
    except Exception:
        drop_table(spark, table, if_exists=True)
        raise
    return spark.table(table)


def dau_staged_sql(spark: SparkSession, lines: DataFrame, users: DataFrame, day: str, table: str) -> DataFrame:
    """Stage the folder, insert its count into ``table`` by parameterised SQL,
    and drop the staging table whether the job succeeds or fails."""
    session.checkpoint_root(spark)
    staging = session.fresh_table(spark, "events_staging")
    users_view = f"app_users_{uuid.uuid4().hex[:12]}"
    users.createOrReplaceTempView(users_view)
    args = {"day": iso_day(day), "active": staging, "users": users_view}
    try:
        load_json_to_table(spark, lines, day, staging)
        row = spark.sql(STAGED_DAU_SELECT, args=args).checkpoint(eager=True)
        append_dau(spark, row, table)
        return row.select(*DAU_COLUMNS)
    finally:
        drop_table(spark, staging, if_exists=True)
        spark.catalog.dropTempView(users_view)


def dau_staged_sql_job(spark: SparkSession, tables_dir: str, day: str = "20240315", table: str | None = None) -> DataFrame:
    session.configure(spark)
    table = table or f"{session.work_database(spark)}.dau"
    return dau_staged_sql(spark, load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"), day, table)


def load_json_to_table_job(spark: SparkSession, tables_dir: str, day: str = "20240315") -> DataFrame:
    """One day's events loaded into a fresh staging table, which is returned."""
    session.configure(spark)
    return load_json_to_table(spark, load(spark, tables_dir, "event_lines"), day, session.fresh_table(spark, "events_staging"))


# --- date ranges and long form ---------------------------------------------------------------


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per date in ``[start, end]``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(iso_day(start)).cast("date"), F.lit(iso_day(end)).cast("date"))).alias("dt")
    )


def dau_daily(spark: SparkSession, lines: DataFrame, users: DataFrame, start: str, end: str) -> DataFrame:
    """The rows daily runs would build for every date in ``[start, end]``, zeros
    for days without a folder or without matched users."""
    lo, hi = date_key(start), date_key(end)
    selected = lines.filter(F.col("dt_folder").between(lo, hi))
    counts = per_day_counts(day_active_pairs(selected), user_flag_counts(users)).withColumn("dt", parse_date_key(F.col("dt_folder")))
    return (
        calendar(spark, start, end)
        .join(counts.drop("dt_folder"), "dt", "left")
        .select(
            "dt",
            F.coalesce("paid_users", F.lit(0)).cast("bigint").alias("paid_users"),
            F.coalesce("free_to_play_users", F.lit(0)).cast("bigint").alias("free_to_play_users"),
        )
    )


def dau_daily_job(spark: SparkSession, tables_dir: str, start: str = "2024-03-01", end: str = "2024-03-31", table: str | None = None) -> DataFrame:
    """Build the dau table for a date range in one job, replacing only those dates."""
    session.configure(spark)
    session.checkpoint_root(spark)
    table = table or f"{session.work_database(spark)}.dau"
    rows = dau_daily(spark, load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"), start, end)
    rows = rows.checkpoint(eager=True)
    replace_dau_days(spark, rows, table)
    return rows


BY_USER_TYPE_SCHEMA = "dt STRING NOT NULL, is_paid_user BOOLEAN NOT NULL, users BIGINT NOT NULL"


def dau_by_user_type(lines: DataFrame, users: DataFrame, day: str) -> DataFrame:
    """Long form ``(dt STRING, is_paid_user, users)``: one row per flag value with
    at least one joined row; NULL flags dropped. Sums to dau's two counts."""
    pairs = day_active_pairs(day_lines(lines, day))
    totals = pairs.join(user_flag_counts(users), "user_pseudo_id").agg(
        F.sum("n_true").alias("t"), F.sum("n_false").alias("f")
    )
    long = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("is_paid_user"), F.col("t").alias("users")),
                F.struct(F.lit(False).alias("is_paid_user"), F.col("f").alias("users")),
            )
        )
    )
    counted = long.filter(F.col("users") > 0).select("is_paid_user", F.col("users").cast("bigint").alias("users"))
    return stamp_run_date(counted, day, as_string=True).select("dt", "is_paid_user", "users")


def dau_by_user_type_job(spark: SparkSession, tables_dir: str, day: str = "20240315", table: str | None = None) -> DataFrame:
    session.configure(spark)
    session.checkpoint_root(spark)
    table = table or f"{session.work_database(spark)}.dau_by_user_type"
    create_table(spark, table, BY_USER_TYPE_SCHEMA)
    rows = dau_by_user_type(load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"), day)
    rows = rows.checkpoint(eager=True)
    append_table(rows, table, required=["dt", "is_paid_user", "users"])
    return rows


# --- the scheduler's runs ---------------------------------------------------------------------


def successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("state") == "success").select(
        "run_id", "logical_date", "started_at", format_date_key(F.col("logical_date")).alias("folder")
    )


def first_landed_pairs(lines: DataFrame) -> DataFrame:
    """Per (day folder, id): when a line with that id first landed."""
    parsed = with_event_fields(lines.select("dt_folder", "landed_at", "line"))
    return (
        parsed.filter(F.col("ev_valid") & F.col("ev_user_pseudo_id").isNotNull())
        .groupBy("dt_folder", F.col("ev_user_pseudo_id").alias("user_pseudo_id"))
        .agg(F.min("landed_at").alias("first_landed"))
    )


def counts_per_run(lines: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """For each given run: counts over its folder's lines landed by its start.

    An id counts for a run iff its first line in the folder landed at or before
    the run started, so one aggregate of the lines serves every run. The run
    list is small (one row per scheduled run), so its join is a broadcast.
    """
    # One folder per scheduled day: a short list, used as a partition filter.
    folders = [r["folder"] for r in runs.select("folder").distinct().collect()]
    pairs = first_landed_pairs(lines.filter(F.col("dt_folder").isin(folders)))
    seen = pairs.join(
        runs.select("run_id", "folder", "started_at"),
        (pairs["dt_folder"] == runs["folder"]) & (pairs["first_landed"] <= runs["started_at"]),
    )
    per_run = (
        seen.join(user_flag_counts(users), "user_pseudo_id")
        .groupBy("run_id")
        .agg(F.sum("n_true").alias("paid_users"), F.sum("n_false").alias("free_to_play_users"))
    )
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.col("logical_date").alias("dt"),
        "started_at",
        F.coalesce("paid_users", F.lit(0)).cast("bigint").alias("paid_users"),
        F.coalesce("free_to_play_users", F.lit(0)).cast("bigint").alias("free_to_play_users"),
    )


def dau_schedule_replay(lines: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per successful run, as the scheduler's appends left the dau table."""
    return counts_per_run(lines, users, successful_runs(runs))


def dau_schedule_replay_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    session.configure(spark)
    session.checkpoint_root(spark)
    table = table or f"{session.work_database(spark)}.dau"
    rows = dau_schedule_replay(
        load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"), load(spark, tables_dir, "run_requests")
    ).checkpoint(eager=True)
    append_dau(spark, rows, table, order="started_at")
    return rows.select("run_id", "dt", "paid_users", "free_to_play_users")


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """The last successful run of each logical date (by start time)."""
    ok = successful_runs(runs)
    latest = ok.groupBy("logical_date").agg(F.max_by("run_id", "started_at").alias("run_id"))
    return ok.join(latest.select("run_id"), "run_id", "left_semi")


def dau_rerun_overwrite(lines: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """The dau table after applying every successful run with replace-by-day
    semantics: each date holds the counts of its latest successful run."""
    rows = counts_per_run(lines, users, latest_successful_runs(runs))
    return rows.select("dt", "paid_users", "free_to_play_users", F.col("run_id").alias("last_run_id"))


def dau_rerun_overwrite_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    session.configure(spark)
    session.checkpoint_root(spark)
    table = table or f"{session.work_database(spark)}.dau"
    rows = dau_rerun_overwrite(
        load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"), load(spark, tables_dir, "run_requests")
    ).checkpoint(eager=True)
    replace_dau_days(spark, rows, table)
    return rows


def dau_late_refresh(lines: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """Days whose folder received lines after the day's last successful count,
    with the number of late files and fresh counts over all the folder's lines."""
    last = successful_runs(runs).groupBy("logical_date", "folder").agg(F.max("started_at").alias("counted_at"))
    scoped = lines.select("dt_folder", "object_name", "landed_at", "line").join(
        last, lines["dt_folder"] == last["folder"]
    )
    late = (
        scoped.filter(F.col("landed_at") > F.col("counted_at"))
        .groupBy("dt_folder", "logical_date")
        .agg(F.count_distinct("object_name").alias("late_files"))
    )
    stale_lines = scoped.join(late.select("dt_folder"), "dt_folder", "left_semi")
    counts = per_day_counts(day_active_pairs(stale_lines), user_flag_counts(users))
    return late.join(counts, "dt_folder", "left").select(
        F.col("logical_date").alias("dt"),
        F.col("late_files").cast("bigint").alias("late_files"),
        F.coalesce("paid_users", F.lit(0)).cast("bigint").alias("paid_users"),
        F.coalesce("free_to_play_users", F.lit(0)).cast("bigint").alias("free_to_play_users"),
    )


def dau_late_refresh_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    session.configure(spark)
    session.checkpoint_root(spark)
    table = table or f"{session.work_database(spark)}.dau"
    rows = dau_late_refresh(
        load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"), load(spark, tables_dir, "run_requests")
    ).checkpoint(eager=True)
    replace_dau_days(spark, rows, table)
    return rows


# --- approximate counts -----------------------------------------------------------------------

# log2 of the sketch's bucket count: 2^14 buckets, about 0.8% relative error.
SKETCH_LG_K = 14


def approx_dau(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Per day folder: estimated active, paid and free users (HLL sketches).

    ``daily_sketches`` keeps the mergeable sketches so weekly or monthly
    dashboards union them instead of recounting ids.
    """
    sk = daily_sketches(lines, users)
    def est(c: str):
        return F.hll_sketch_estimate(c).cast("double")

    return sk.select(
        parse_date_key(F.col("dt_folder")).alias("dt"),
        est("active_sketch").alias("active_users"),
        est("paid_sketch").alias("paid_users"),
        est("free_sketch").alias("free_users"),
    )


def daily_sketches(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Per day folder, HLL sketches of active ids and of active paid and free ids."""
    flags = users.filter(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.bool_or("is_paid_user").alias("any_true"), F.bool_or(~F.col("is_paid_user")).alias("any_false")
    )
    pairs = day_active_pairs(lines).join(flags, "user_pseudo_id", "left")
    uid = F.col("user_pseudo_id")
    return pairs.groupBy("dt_folder").agg(
        F.hll_sketch_agg(uid, SKETCH_LG_K).alias("active_sketch"),
        F.hll_sketch_agg(F.when(F.col("any_true"), uid), SKETCH_LG_K).alias("paid_sketch"),
        F.hll_sketch_agg(F.when(F.col("any_false"), uid), SKETCH_LG_K).alias("free_sketch"),
    )


def approx_dau_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return approx_dau(load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"))


def approx_mau(lines: DataFrame) -> DataFrame:
    """Estimated distinct active ids per platform over the whole span.

    Sketches are built per (platform, day) as a partial aggregate, so no id is
    ever shuffled, then unioned per platform; NULL platform is its own group.
    """
    parsed = with_event_fields(lines.select("dt_folder", "line"))
    ids = parsed.filter(F.col("ev_valid") & F.col("ev_user_pseudo_id").isNotNull()).select(
        "dt_folder", F.col("ev_platform").alias("platform"), F.col("ev_user_pseudo_id").alias("user_pseudo_id")
    )
    daily = ids.groupBy("platform", "dt_folder").agg(F.hll_sketch_agg("user_pseudo_id", SKETCH_LG_K).alias("sketch"))
    return daily.groupBy("platform").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("active_users")
    )


def approx_mau_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return approx_mau(load(spark, tables_dir, "event_lines"))


def weekly_active_users(lines: DataFrame, users: DataFrame, window_days: int = 7) -> DataFrame:
    """Per day folder D: estimated distinct active users over folders D-6 .. D.

    Each day's sketch is sent to the ``window_days`` days whose window holds it
    (an explode of a fixed offset list, not a join), then the sketches of each
    window are unioned in one aggregate. Ids are sketched once per day and
    never re-counted.
    """
    daily = daily_sketches(lines, users).select(
        parse_date_key(F.col("dt_folder")).alias("day"), "active_sketch"
    )
    spread_days = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("offset"), "day", "active_sketch"
    ).select(F.date_add("day", F.col("offset")).alias("dt"), "offset", "active_sketch")
    windows = spread_days.groupBy("dt").agg(
        F.hll_sketch_estimate(F.hll_union_agg("active_sketch")).cast("double").alias("active_users_7d"),
        F.bool_or(F.col("offset") == 0).alias("present"),
    )
    # Only days with a folder of their own are reported (offset 0 is the day itself).
    return windows.filter("present").select("dt", "active_users_7d")


def weekly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return weekly_active_users(load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"))
