"""Filters on landed-object metadata: which objects an arrival job takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_segment(name: Column) -> Column:
    """The part of an object name before the first ``/`` (the whole name if none)."""
    return F.substring_index(name, "/", 1)


def in_folder(name: Column, folder: str) -> Column:
    """True when the first path segment equals ``folder`` exactly: ``in1/sub/x`` passes,
    ``in10/x`` and ``x/in1/y`` do not."""
    return first_segment(name) == F.lit(folder)


def is_csv_type(content_type: Column) -> Column:
    """True when the MIME type contains ``csv``, case-sensitively; NULL is false."""
    return F.coalesce(content_type.contains("csv"), F.lit(False))


def filter_by_folder(objects: DataFrame, folder: str) -> DataFrame:
    return objects.filter(in_folder(F.col("name"), folder))


def filter_by_content_type(objects: DataFrame) -> DataFrame:
    return objects.filter(is_csv_type(F.col("content_type")))


def arrival_decision(objects: DataFrame, bucket: str, folder: str) -> DataFrame:
    """Per object of ``bucket``: accepted, and the first failing test as ``reason``
    (``folder`` before ``content_type``); the file extension plays no part."""
    reason = (
        F.when(~in_folder(F.col("name"), folder), F.lit("folder"))
        .when(~is_csv_type(F.col("content_type")), F.lit("content_type"))
    )
    return (
        objects.filter(F.col("bucket") == F.lit(bucket))
        .select("generation", "name", reason.alias("reason"))
        .select("generation", "name", F.col("reason").isNull().alias("accepted"), "reason")
    )


def accepted_objects(objects: DataFrame, bucket: str, folder: str) -> DataFrame:
    """Objects an arrival job takes; rejected objects are dropped before any body is decoded."""
    return objects.filter(
        (F.col("bucket") == F.lit(bucket)) & in_folder(F.col("name"), folder) & is_csv_type(F.col("content_type"))
    )
