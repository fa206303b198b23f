"""Line jobs over the text notes and CSV exports dropped in the app bucket.

Lines are cut from each decoded body inside the task holding it (LF, CRLF or a
lone CR end a line; a final terminator adds no line), then transformed with
built-in expressions and written as LF-terminated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.text import append_suffix, replace_if_contains
from tidepool.operators.udfs import flat_map_rows, map_rows, run_observed
from tidepool.sinks.files import read_written_lines, write_lines
from tidepool.sources.objects import decoded, in_bucket, latest_per_name, object_lines
from tidepool.tables import load

SUFFIX = "hoge"
NEEDLE = "a"
MESSAGE = "this string has a!!!!!"


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return load(spark, tables_dir, "landed_objects")


def note_lines(objects: DataFrame, bucket: str = "app-drop-in", prefix: str = "text/") -> DataFrame:
    """``(generation, line_no, value)`` for every line of the latest text notes."""
    notes = decoded(latest_per_name(in_bucket(objects, bucket, prefix=prefix)), drop_bom=False)
    return object_lines(notes)


def export_lines(objects: DataFrame, bucket: str = "app-drop-in", text_prefix: str = "text/") -> DataFrame:
    """Physical lines of the latest CSV exports (everything but the notes), BOM dropped."""
    exports = decoded(latest_per_name(in_bucket(objects, bucket, exclude_prefix=text_prefix)))
    return object_lines(exports)


def suffix_lines(lines: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    return lines.select(append_suffix(F.col("value"), suffix).alias("value"))


def rewrite_lines(lines: DataFrame, needle: str = NEEDLE, message: str = MESSAGE, suffix: str = SUFFIX) -> DataFrame:
    return lines.select(append_suffix(replace_if_contains(F.col("value"), needle, message), suffix).alias("value"))


def _write_and_return(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write the values as text into a new folder; return what the folder holds."""
    path = session.scratch_path(spark, purpose)
    write_lines(df, path)
    return read_written_lines(spark, path)


def read_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return note_lines(_objects(spark, tables_dir)).select("generation", "value")


def suffix_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_return(spark, suffix_lines(note_lines(_objects(spark, tables_dir))), "suffixed")


def rewrite_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_return(spark, rewrite_lines(note_lines(_objects(spark, tables_dir))), "rewritten")


def copy_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the CSV exports as raw lines, counting the lines in flight."""
    lines = export_lines(_objects(spark, tables_dir)).select("value")
    return run_observed(lines, lambda df: _write_and_return(spark, df, "copied"), name="copied_lines")


def add_suffix(line: str | None) -> str | None:
    """Plain-Python suffix function, as a caller would hand it over."""
    return None if line is None else line + SUFFIX


def rewrite_generator(line: str | None):
    """Plain-Python generator yielding one rewritten value per line."""
    if line is None:
        return
    yield (MESSAGE if NEEDLE in line else line) + SUFFIX


def map_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_rows(note_lines(_objects(spark, tables_dir)), add_suffix, "value")


def flat_map_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_map_rows(note_lines(_objects(spark, tables_dir)), rewrite_generator, "value")
