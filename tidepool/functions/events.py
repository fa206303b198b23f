"""Parsing of raw NDJSON event lines.

A line is usable when it is exactly one JSON object. Spark's JSON parser marks
syntax errors in a corrupt-record column, but it accepts a blank line as an
all-NULL record and stops reading after the first value. So two more checks
apply: the first non-blank character is a brace, and the line is one value both
as the element of an array and as a field of an object, which together reject
anything after it (a second object, a stray brace or bracket, junk).

Top-level fields are parsed as strings, which accept any JSON value (a number
keeps its digits, an object its JSON text), so a field of an unexpected type
never turns a well-formed line into a corrupt one. ``user_pseudo_id`` is parsed
as a VARIANT so its JSON type (string, number, null) stays visible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Top-level fields of an app event as the jobs read them.
EVENT_JSON_SCHEMA = (
    "event_date STRING, event_timestamp STRING, event_name STRING, "
    "user_pseudo_id VARIANT, platform STRING, app_info STRING, geo STRING, "
    f"event_params STRING, {CORRUPT} STRING"
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# JSON white space: space, tab, line feed, carriage return.
_LEADING_BRACE = r"^[ \t\r\n]*\{"


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return F.regexp_like(line, F.lit(r"^\s*$"))


def object_shaped(line: Column) -> Column:
    """One JSON value that starts with a brace and has nothing after it."""
    starts = F.when(line.startswith("{"), F.lit(True)).otherwise(F.regexp_like(line, F.lit(_LEADING_BRACE)))
    # Either check alone accepts a bracket of its own kind after the object.
    in_list = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), line, F.lit("}")))) == 1
    return F.coalesce(starts & in_list & in_object, F.lit(False))


def parse_event_json(line: Column) -> Column:
    """The raw parse of a line against the event schema (with its corrupt-record field)."""
    return F.from_json(line, EVENT_JSON_SCHEMA, JSON_OPTIONS)


def valid_event(line: Column, parsed: Column) -> Column:
    """Whether a line is one JSON object, given ``parsed = parse_event_json(line)``."""
    # One CASE on the parse result: the shape checks run only for lines that
    # parsed, and the optimizer cannot split them off.
    return F.when(parsed[CORRUPT].isNull(), object_shaped(line)).otherwise(F.lit(False))


def event_columns(line: Column, parsed: Column, valid: Column) -> dict[str, Column]:
    """Typed top-level fields of an event line, given its parse and :func:`valid_event`.

    Every field names ``valid``, so pass a column that holds it, not the expression.

    ``valid`` (the line is one JSON object), ``blank``, ``user_pseudo_id`` (text,
    a number as its digits, NULL when absent or null), ``user_id_type``
    (``STRING``, ``BIGINT``, ``VOID`` ... or NULL when absent), ``event_date``,
    ``event_timestamp`` (BIGINT), ``event_name``, ``platform``, and the JSON text
    of ``app_info``, ``geo`` and ``event_params``. Every field is NULL on an
    invalid line, so partial parses of truncated lines never leak through.
    """
    uid = parsed["user_pseudo_id"]

    def keep(c: Column) -> Column:
        return F.when(valid, c)

    return {
        "valid": valid,
        "blank": is_blank(line),
        "user_pseudo_id": keep(F.variant_get(uid, "$", "string")),
        "user_id_type": keep(F.schema_of_variant(uid)),
        "event_date": keep(parsed["event_date"]),
        "event_timestamp": keep(parsed["event_timestamp"].try_cast("bigint")),
        "event_name": keep(parsed["event_name"]),
        "platform": keep(parsed["platform"]),
        "app_info": keep(parsed["app_info"]),
        "geo": keep(parsed["geo"]),
        "event_params": keep(parsed["event_params"]),
    }


def event_fields(line: Column) -> Column:
    """:func:`event_columns` as one struct Column, for use inside expressions."""
    parsed = parse_event_json(line)
    return F.struct(*[c.alias(n) for n, c in event_columns(line, parsed, valid_event(line, parsed)).items()])
