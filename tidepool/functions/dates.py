"""Day keys: the ``YYYYMMDD`` folder names that decide an event's day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_key(key: Column) -> Column:
    """``YYYYMMDD`` to a date; anything that is not eight digits of a real date raises."""
    parsed = F.when(key.rlike("^[0-9]{8}$"), F.to_date(key, "yyyyMMdd"))
    return F.coalesce(
        parsed,
        F.raise_error(F.concat(F.lit("not a YYYYMMDD day key: "), F.coalesce(key, F.lit("NULL")))),
    ).cast("date")


def format_date_key(day: Column) -> Column:
    """A date as its ``YYYYMMDD`` folder name."""
    return F.date_format(day, "yyyyMMdd")


def date_key(day: str) -> str:
    """Normalise a day given as ``YYYYMMDD`` or ``YYYY-MM-DD`` to ``YYYYMMDD``."""
    key = day.replace("-", "")
    if len(key) != 8 or not key.isdigit():
        raise ValueError(f"not a day: {day!r}")
    return key


def iso_day(day: str) -> str:
    key = date_key(day)
    return f"{key[0:4]}-{key[4:6]}-{key[6:8]}"
