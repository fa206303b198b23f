"""File sources: text lines and CSV (UTF-8 or Shift-JIS) read from a path or URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidepool.sources.objects import REPLACEMENT_CHAR

# Holds a record that has a value its column's type cannot hold, where a schema names it.
UNREAD = "_unread_record"

CSV_READ_OPTIONS = {
    "columnNameOfCorruptRecord": UNREAD,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One ``value`` row per line; empty lines and an unterminated last line are kept.

    By default LF, CRLF and a lone CR all end a line; pass ``line_sep`` to use one.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = True,
    header: bool = True,
) -> DataFrame:
    """CSV with a header; quoted fields may span lines, ``""`` is one quote.

    Pass a ``schema`` to skip the inference pass. ``multi_line`` makes each file
    one task; turn it off for large files without line breaks in quotes so they
    split. Shift-JIS needs :func:`tidepool.session.configure`.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", header).option("multiLine", multi_line)
    reader = reader.option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_encoded(spark: SparkSession, path: str, encoding: str = "Shift_JIS", schema: StructType | str | None = None) -> DataFrame:
    """:func:`read_csv` decoding another charset (Shift-JIS by default).

    A byte that does not decode raises when its record is read. The reader turns such a
    byte into U+FFFD, which only Unicode charsets can hold, so with those it stays.
    """
    if encoding.upper().startswith("UTF"):
        return read_csv(spark, path, schema=schema, encoding=encoding)
    if schema is not None:
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = StructType([*declared.fields, StructField(UNREAD, StringType())])
    df = read_csv(spark, path, schema=schema, encoding=encoding)
    if any(REPLACEMENT_CHAR in name for name in df.columns):
        raise ValueError(f"the header of {path} does not decode as {encoding}")
    # A number or date spoilt by the byte is NULL; its record is in the column UNREAD.
    texts = [F.col(f"`{name}`").cast("string") for name in df.columns]
    spoilt = F.contains(F.concat_ws("", *texts), F.lit(REPLACEMENT_CHAR))
    fail = F.raise_error(F.lit(f"a record does not decode as {encoding}")).cast("boolean")
    return df.filter(F.when(spoilt, fail).otherwise(F.lit(True))).drop(UNREAD)


def read_csv_skip_rows(spark: SparkSession, path: str, skip: int, n_fields: int, encoding: str = "UTF-8") -> DataFrame:
    """CSV files with the first ``skip`` physical lines of each file dropped.

    Spark ignores a skip-rows option for CSV. Leading lines can only sit in a
    file's first split (offset 0), so only that split's lines are numbered, by
    scan order within the file; later splits pass through untouched. The
    numbering task is bounded by one split, however large the file. Lines must
    not break inside quotes here; for such files read the bodies as objects.
    """
    raw = (
        spark.read.option("encoding", encoding)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    w = Window.partitionBy("file_path").orderBy("seq")
    head = raw.filter(F.col("block") == 0).withColumn("line_no", F.row_number().over(w) - 1).filter(F.col("line_no") >= skip)
    rest = raw.filter(F.col("block") != 0).withColumn("line_no", F.lit(None).cast("long"))
    kept = head.unionByName(rest)
    schema = ", ".join(f"c{i + 1} STRING" for i in range(n_fields))
    parsed = kept.select("file_path", "block", "line_no", F.from_csv("value", schema, CSV_READ_OPTIONS).alias("r"))
    return parsed.select("file_path", "block", "line_no", "r.*")
