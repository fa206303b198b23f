"""Counts and session lengths straight from the gzip event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.dates import parse_date_key
from tidepool.operators.aggregates import user_flag_counts
from tidepool.plans.dau import append_dau
from tidepool.sinks.tables import append_table
from tidepool.sources.event_files import event_file_lines, read_event_files
from tidepool.sources.events import with_event_fields
from tidepool.tables import load


def ids_and_damage(files: DataFrame) -> DataFrame:
    """Distinct active ids per day folder; a damaged file is a row of its own with ``damaged_file`` set."""
    parsed = with_event_fields(event_file_lines(files))
    return parsed.select(
        "dt_folder",
        F.col("ev_user_pseudo_id").alias("user_pseudo_id"),
        F.when(F.col("damaged"), F.struct("generation", "object_name")).alias("damaged_file"),
    ).distinct()


def dau_of_files(seen: DataFrame, users: DataFrame) -> DataFrame:
    """Per day folder of :func:`ids_and_damage`: paid and free users, and files set aside."""
    joined = seen.join(user_flag_counts(users), "user_pseudo_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    days = joined.groupBy("dt_folder").agg(
        total("n_true").alias("paid_users"),
        total("n_false").alias("free_to_play_users"),
        F.count("damaged_file").alias("damaged_files"),
    )
    return days.select(parse_date_key(F.col("dt_folder")).alias("dt"), "paid_users", "free_to_play_users", "damaged_files")


def dau_from_files(spark: SparkSession, files: DataFrame, users: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Count every day folder, append the counts to ``table`` and list damaged files in ``quarantine``."""
    session.checkpoint_root(spark)
    seen = ids_and_damage(files).checkpoint(eager=True)
    counts = dau_of_files(seen, users).checkpoint(eager=True)
    append_table(seen.where("damaged_file IS NOT NULL").select("dt_folder", "damaged_file.*"), quarantine)
    append_dau(spark, counts, table)
    return counts


def dau_from_files_job(spark: SparkSession, tables_dir: str, files_root: str | None = None, table: str | None = None) -> DataFrame:
    """Daily counts from the files under ``files_root``, or from the table ``event_files`` that holds their bytes."""
    session.configure(spark)
    files = read_event_files(spark, files_root) if files_root else load(spark, tables_dir, "event_files")
    database = session.work_database(spark)
    return dau_from_files(
        spark, files, load(spark, tables_dir, "app_users"), table or f"{database}.dau", f"{database}.damaged_event_files"
    )


SESSION = ["user", "platform", "session"]


def session_events(files: DataFrame, *names: str) -> DataFrame:
    """Events of these names that carry a user, a session and a time (``at``, microseconds)."""
    parsed = with_event_fields(event_file_lines(files).select("dt_folder", "line"))
    events = parsed.where(F.col("ev_valid") & F.col("ev_event_name").isin(*names)).select(
        "dt_folder",
        F.col("ev_user_pseudo_id").alias("user"),
        F.col("ev_platform").alias("platform"),
        F.get_json_object("ev_event_params", "$.ga_session_id").alias("session"),
        F.col("ev_event_name").alias("name"),
        F.col("ev_event_timestamp").alias("at"),
        F.col("ev_event_params").alias("params"),
    )
    return events.where("user IS NOT NULL AND session IS NOT NULL AND at IS NOT NULL")


def sessions(files: DataFrame) -> DataFrame:
    """Every session: its first day folder, ``platform``, ``start`` and ``length`` in microseconds.

    A session lasts from its first ``session_start`` to its last ``user_engagement``.
    """
    started = F.col("name") == "session_start"
    return (
        session_events(files, "session_start", "user_engagement")
        .groupBy(*SESSION)
        .agg(
            F.min(F.when(started, F.col("at"))).alias("start"),
            F.max(F.when(~started, F.col("at"))).alias("end"),
            F.min(F.when(started, F.col("dt_folder"))).alias("dt_folder"),
        )
        .where("start IS NOT NULL")
        .select("dt_folder", "platform", "start", F.greatest(F.coalesce(F.col("end") - F.col("start"), F.lit(0)), F.lit(0)).alias("length"))
    )


def session_lengths(files: DataFrame) -> DataFrame:
    """Per day and platform: sessions and their mean, median, 90th percentile and longest length in seconds.

    Percentiles are exact: the whole second that holds one is found from the counts per
    second, and only the lengths within that second are ranked.
    """
    session.checkpoint_root(files.sparkSession)
    lengths = sessions(files).groupBy("dt_folder", "platform", "length").agg(F.count("*").alias("n")).checkpoint(eager=True)
    group = Window.partitionBy("dt_folder", "platform")
    seconds = (
        lengths.groupBy("dt_folder", "platform", F.expr("length div 1000000").alias("second"))
        .agg(F.sum("n").alias("n"), F.sum(F.col("length") * F.col("n")).alias("time"), F.max("length").alias("longest"))
        .withColumn("up_to", F.sum("n").over(group.orderBy("second")))
        .withColumn("total", F.sum("n").over(group))
    )
    holding = seconds.select("*", F.explode(F.array(F.lit(50), F.lit(90))).alias("percent")).where(
        "up_to * 100 >= total * percent AND (up_to - n) * 100 < total * percent"
    )
    same_second = "l.dt_folder = h.dt_folder AND l.platform <=> h.platform AND l.length div 1000000 = h.second"
    ranked = lengths.alias("l").join(holding.alias("h"), F.expr(same_second)).select(
        "h.dt_folder", "h.platform", "percent", "total", "length", (F.col("h.up_to") - F.col("h.n")).alias("before"), "l.n"
    )
    within = F.sum("n").over(Window.partitionBy("dt_folder", "platform", "percent").orderBy("length"))
    reached = ranked.withColumn("up_to", F.col("before") + within).where("up_to * 100 >= total * percent")
    percentile = lambda percent: F.min(F.when(F.col("percent") == percent, F.col("length") / 1e6))
    percentiles = reached.groupBy("dt_folder", "platform").agg(
        percentile(50).alias("p50_seconds"), percentile(90).alias("p90_seconds")
    )
    totals = seconds.groupBy("dt_folder", "platform").agg(
        F.sum("n").alias("sessions"),
        (F.sum("time") / F.sum("n") / 1e6).alias("mean_seconds"),
        (F.max("longest") / 1e6).alias("max_seconds"),
    )
    joined = totals.alias("t").join(percentiles.alias("p"), F.expr("t.dt_folder = p.dt_folder AND t.platform <=> p.platform"))
    return joined.select(
        parse_date_key(F.col("t.dt_folder")).alias("dt"),
        "t.platform",
        "sessions",
        "mean_seconds",
        "p50_seconds",
        "p90_seconds",
        "max_seconds",
    )


def session_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return session_lengths(load(spark, tables_dir, "event_files"))


MINUTE, HOUR = 60_000_000, 3_600_000_000  # microseconds


def concurrent_sessions(files: DataFrame) -> DataFrame:
    """Per UTC hour with an open session: the most sessions open at one moment, and the first such moment.

    Openings and endings are summed per minute first, which gives the number open before
    each minute. Within the minutes the moments are then counted side by side.
    """
    session.checkpoint_root(files.sparkSession)
    # A session is still open at its last microsecond.
    both = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("start") + F.col("length") + 1).alias("at"), F.lit(-1).alias("change")),
    )
    changes = sessions(files).select(F.inline(both)).groupBy("at").agg(F.sum("change").alias("change")).checkpoint(eager=True)
    # Sessions can be open through an hour without a change, so its first moment counts too.
    span = changes.agg(F.min("at").alias("low"), F.max("at").alias("high"))
    hours = span.select(F.explode(F.expr(f"sequence(low div {HOUR}, high div {HOUR})")).alias("hour"))
    moments = changes.union(hours.select(F.col("hour") * HOUR, F.lit(0).cast("long"))).withColumn("minute", F.expr(f"at div {MINUTE}"))
    # One row a minute, so a single ordered window over them is small.
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.sum("change").alias("n")).select(
        "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    opened = moments.join(minutes, "minute").select("at", (F.col("before") + so_far).alias("open"))
    most = F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak")
    moment = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return opened.groupBy(F.expr(f"at div {HOUR}").alias("hour")).agg(most).where("peak.open > 0").select(
        moment(F.col("hour") * HOUR).alias("hour"),
        F.col("peak.open").alias("peak_sessions"),
        moment(-F.col("peak.earliest")).alias("peak_at"),
    )


def concurrent_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return concurrent_sessions(load(spark, tables_dir, "event_files"))


def screen_flow(files: DataFrame) -> DataFrame:
    """Per pair of screens: how often the second was opened after the first, and in how many sessions.

    A session's first view comes from NULL and its last goes to NULL. Views equal in
    session, time and screen are one; views at one time are in the order of their screens.
    """
    events = session_events(files, "session_start", "screen_view")
    shown = F.when(F.col("name") == "screen_view", F.get_json_object("params", "$.firebase_screen"))
    # The starts of a session become one row without screen and time, which sorts first.
    views = (
        events.withColumn("screen", shown)
        .where("screen IS NOT NULL OR name = 'session_start'")
        .select(*SESSION, "screen", F.when(F.col("screen").isNotNull(), F.col("at")).alias("at"))
        .distinct()
    )
    own = Window.partitionBy(*SESSION)
    moves = views.select(
        *SESSION,
        F.col("screen").alias("from_screen"),
        F.lead("screen").over(own.orderBy("at", "screen")).alias("to_screen"),
        F.count_if(F.col("screen").isNull()).over(own).alias("starts"),
    ).where("starts > 0 AND coalesce(from_screen, to_screen) IS NOT NULL")
    per_session = moves.groupBy(*SESSION, "from_screen", "to_screen").agg(F.count("*").alias("n"))
    return per_session.groupBy("from_screen", "to_screen").agg(F.sum("n").alias("moves"), F.count("*").alias("sessions"))


def screen_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return screen_flow(load(spark, tables_dir, "event_files"))
