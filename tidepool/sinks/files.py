"""Text and CSV folder writes that read back exactly.

Spark's CSV writer trims white space and writes timestamps to the millisecond by
default; the options here keep values byte for byte: spaces kept, ``"`` as both
quote and escape, timestamps to the microsecond, NULL as an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
    "encoding": "UTF-8",
}

CSV_ROUNDTRIP_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A value no file holds: an unquoted empty field is NULL all the same, and a
    # quoted one stays an empty string.
    "nullValue": "\u0000",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}

# Options for rendering one record with to_csv (no header, same quoting).
RECORD_OPTIONS = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("header", "lineSep", "encoding")}


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Sharded text files, one LF-terminated line per row, into a new folder."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_lines`, splitting on LF only."""
    return spark.read.option("lineSep", "\n").text(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV with a header, replacing the target folder's contents."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with the original schema."""
    return spark.read.options(**CSV_ROUNDTRIP_READ_OPTIONS).schema(schema).csv(path)


def csv_line(*cols: Column) -> Column:
    """One CSV record (no terminator) from the given columns, quoted as needed."""
    return F.to_csv(F.struct(*cols), RECORD_OPTIONS)


def write_csv_per_object(rendered: DataFrame, path: str, key: str = "generation", order: str = "line_index", mode: str = "overwrite") -> None:
    """Write pre-rendered CSV lines as one file per object.

    ``rendered`` holds ``key``, ``order`` (0 for the header line) and ``line``
    (one CSV record). Rows of one object come from one body, so they already sit
    in one task; sorting within the partition by ``(key, order)`` keeps the
    header first and satisfies the writer's own ordering, so it adds no sort.
    Output: ``path/<key>=<value>/part-*.csv``.
    """
    (
        rendered.select(key, order, "line")
        .sortWithinPartitions(key, order)
        .select(key, F.col("line").alias("value"))
        .write.mode(mode)
        .partitionBy(key)
        .option("lineSep", "\n")
        .text(path)
    )
