"""Landed objects: object-created notifications that carry the object's bytes.

Columns: generation (unique object version), bucket, name, content_type, size,
time_created, body. Bodies are decoded, split into lines or CSV records and
exploded inside the task that holds the object, so no shuffle moves a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import split_lines, strip_bom
from tidepool.session import LENIENT_DECODE, scoped_conf

LANDED_SCHEMA = (
    "generation BIGINT, bucket STRING, name STRING, content_type STRING, "
    "size BIGINT, time_created TIMESTAMP_NTZ, body BINARY"
)
REPLACEMENT_CHAR = "�"


def in_bucket(objects: DataFrame, bucket: str, prefix: str | None = None, exclude_prefix: str | None = None) -> DataFrame:
    """Objects of one bucket, optionally under (or outside) a name prefix."""
    cond = F.col("bucket") == F.lit(bucket)
    if prefix is not None:
        cond = cond & F.col("name").startswith(prefix)
    if exclude_prefix is not None:
        cond = cond & ~F.col("name").startswith(exclude_prefix)
    return objects.filter(cond)


def latest_per_name(objects: DataFrame) -> DataFrame:
    """Keep the latest generation of each ``(bucket, name)``; a later upload replaces an earlier one.

    Only metadata is aggregated (two-phase, so a name uploaded many times costs
    one row per task before the shuffle). Names uploaded more than once are a
    small share; their superseded generations are removed from the objects by
    an anti join that adaptive execution broadcasts when that set is small, so
    bodies are not shuffled.
    """
    meta = objects.select("generation", "bucket", "name")
    reused = (
        meta.groupBy("bucket", "name")
        .agg(F.max("generation").alias("keep"), F.count(F.lit(1)).alias("uploads"))
        .filter(F.col("uploads") > 1)
    )
    superseded = (
        meta.join(reused, ["bucket", "name"])
        .filter(F.col("generation") != F.col("keep"))
        .select("generation")
    )
    return objects.join(superseded, "generation", "left_anti")


def decoded(objects: DataFrame, charset: str = "UTF-8", drop_bom: bool = True) -> DataFrame:
    """Add ``text`` (the body decoded) and ``decodable`` (no byte failed to decode).

    Undecodable bytes become U+FFFD in this expression only (the lenient
    setting is scoped to building it); other charsets than UTF-8 need
    :func:`tidepool.session.configure`. For UTF-8 a body may legitimately hold U+FFFD, so validity is checked on the
    bytes; Shift_JIS cannot encode U+FFFD, so its presence marks a bad byte.
    """
    spark = objects.sparkSession
    with scoped_conf(spark, LENIENT_DECODE):
        base = objects.withColumn("__raw_text", F.decode(F.col("body"), charset))
    text = strip_bom(F.col("__raw_text")) if drop_bom else F.col("__raw_text")
    if charset.upper().replace("-", "") == "UTF8":
        ok = F.is_valid_utf8(F.col("body").cast("string"))
    else:
        ok = ~F.contains(F.col("__raw_text"), F.lit(REPLACEMENT_CHAR))
    # Text and flag come out of a one-row generator, so a filter on them stays
    # above the decode instead of pulling it into the narrow scan.
    row = F.array(F.struct(text.alias("text"), ok.alias("decodable")))
    return base.select(*objects.columns, F.inline(row))


def object_lines(objects: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line of each decoded object: ``keep`` columns, ``line_no``, ``value``."""
    keep = keep or ["generation"]
    # The outer form infers no "array not empty" filter, which would copy the
    # split below the explode; the one NULL row of an empty object is dropped.
    lines = objects.select(*keep, F.posexplode_outer(split_lines(F.col("text"))).alias("line_no", "value"))
    return lines.filter(F.col("line_no").isNotNull()).withColumn("line_no", F.col("line_no").cast("bigint"))

