"""Text-line functions: splitting bodies into lines, suffixes and rewrites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
# A line ends at LF, CRLF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark; it is an encoding marker, not data."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``, terminators removed.

    A terminator at the very end starts no further line and an empty text has
    no lines, so ``"a\\n"`` is one line and ``"\\n"`` is one empty line.
    """
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.endswith("\n") | text.endswith("\r")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def count_lines(text: Column) -> Column:
    """Number of lines :func:`split_lines` yields, without building the array.

    Counts terminators (CRLF once), plus one for an unterminated last line.
    """
    breaks = F.size(F.split(text, LINE_BREAK, -1)) - 1
    unterminated = (text != "") & ~(text.endswith("\n") | text.endswith("\r"))
    return (breaks + F.when(unterminated, 1).otherwise(0)).cast("bigint")


def append_suffix(c: Column, suffix: str) -> Column:
    """``c`` followed by ``suffix``; an empty line becomes the suffix itself."""
    return F.concat(c, F.lit(suffix))


def replace_if_contains(c: Column, needle: str, message: str) -> Column:
    """The whole value replaced by ``message`` when it contains ``needle`` (case-sensitive)."""
    return F.when(c.contains(needle), F.lit(message)).otherwise(c)
