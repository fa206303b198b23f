"""Event-log sources.

The app exports one folder of gzip NDJSON files per day,
``<root>/YYYYMMDD/*.json.gz``. The folder decides the day, never the event
timestamp. Two forms are supported: the files themselves
(:func:`read_event_day_files`) and a table of their lines (``event_lines``:
object_name, line_no, dt_folder, landed_at, line), which is what downstream jobs
receive once the files are catalogued.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import date_key, iso_day
from tidepool.functions.events import event_columns, parse_event_json, valid_event

# Declared schema of the fields the jobs read from an event file.
EVENT_FILE_SCHEMA = (
    "event_date STRING, event_timestamp BIGINT, event_name STRING, "
    "user_pseudo_id STRING, platform STRING, _corrupt_record STRING"
)


def read_event_day_files(spark: SparkSession, root: str, day: str, mode: str = "PERMISSIVE") -> DataFrame:
    """All NDJSON files of one day folder, with a declared schema (no inference pass).

    ``mode`` is ``PERMISSIVE`` (malformed lines become rows flagged in
    ``_corrupt_record``) or ``FAILFAST`` (the read raises). A missing folder raises
    ``PATH_NOT_FOUND``: a missing day is not a day with no users.
    Gzip files are not splittable, so parallelism is the number of files.
    """
    key = date_key(day)
    return (
        spark.read.schema(EVENT_FILE_SCHEMA)
        .option("mode", mode)
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(f"{root.rstrip('/')}/{key}/*.json.gz")
        .withColumn("dt", F.lit(iso_day(key)).cast("date"))
    )


def event_day_file_lines(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The raw lines of one day folder's files, ``(dt_folder, line)``, as the counting jobs take them.

    A missing folder raises ``PATH_NOT_FOUND``.
    """
    key = date_key(day)
    lines = spark.read.text(f"{root.rstrip('/')}/{key}/*.json.gz")
    return lines.select(F.lit(key).alias("dt_folder"), F.col("value").alias("line"))


def day_lines(lines: DataFrame, day: str) -> DataFrame:
    """Lines of one day folder; the equality filter reaches the Parquet scan."""
    return lines.filter(F.col("dt_folder") == F.lit(date_key(day)))


def require_day(lines: DataFrame, day: str) -> DataFrame:
    """Raise FileNotFoundError when the folder has no lines at all; else return them.

    The probe reads at most one row, like listing a folder.
    """
    selected = day_lines(lines, day)
    if not selected.select("dt_folder").limit(1).collect():
        raise FileNotFoundError(f"event folder {date_key(day)} does not exist")
    return selected


def with_event_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed event fields as columns ``ev_<name>`` (see
    :func:`tidepool.functions.events.event_columns`).

    The line is parsed and its shape checked once, into hidden columns, and the fields
    are derived from them; filters on the fields stay above the parse.
    """
    line, event = F.col(line_col), F.col("__event_json")
    parsed = lines.withColumn("__event_json", parse_event_json(line))
    checked = parsed.select("*", one_row(valid_event(line, event).alias("__valid")))
    fields = event_columns(line, event, F.col("__valid"))
    return checked.select(*lines.columns, one_row(*[c.alias(f"ev_{n}") for n, c in fields.items()]))


def one_row(*columns: Column) -> Column:
    """``columns`` out of a generator of one row.

    A filter on them cannot be pushed below it and no later step copies them, so each is
    computed once for a row.
    """
    return F.inline(F.array(F.struct(*columns)))


def active_ids(lines: DataFrame, keep_null: bool = False) -> DataFrame:
    """Ids of the JSON-object lines, one column ``user_pseudo_id`` (not de-duplicated).

    With ``keep_null`` a valid line with an absent or null id contributes a NULL id.
    """
    parsed = with_event_fields(lines.select("line"))
    parsed = parsed.filter(F.col("ev_valid"))
    if not keep_null:
        parsed = parsed.filter(F.col("ev_user_pseudo_id").isNotNull())
    return parsed.select(F.col("ev_user_pseudo_id").alias("user_pseudo_id"))


def day_active_pairs(lines: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Distinct ``(dt_folder, user_pseudo_id)`` pairs of JSON-object lines with an id.

    The distinct is a two-phase hash aggregate, so a device that sends a large
    share of all lines collapses to one row per task before the shuffle.
    """
    parsed = with_event_fields(lines.select("dt_folder", "line"))
    return (
        parsed.filter(F.col("ev_valid") & F.col("ev_user_pseudo_id").isNotNull())
        .select("dt_folder", F.col("ev_user_pseudo_id").alias("user_pseudo_id"), *(extra or []))
        .distinct()
    )
