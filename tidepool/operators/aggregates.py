"""Aggregates: distinct keys, paid and free counts, per-flag counts, user de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str = "user_pseudo_id") -> DataFrame:
    """Exact de-duplication of one column; NULL survives once."""
    return df.select(key).distinct()


def count_by_condition(df: DataFrame, cond: Column, true_name: str = "paid_users", false_name: str = "free_to_play_users") -> DataFrame:
    """Rows where ``cond`` is true and where it is false, in one pass; NULL in neither.

    Empty input gives ``(0, 0)``.
    """
    return df.agg(F.count_if(cond).alias(true_name), F.count_if(~cond).alias(false_name))


def count_truthy(df: DataFrame, flag: str = "is_paid_user", true_name: str = "paid_users", false_name: str = "free_to_play_users") -> DataFrame:
    """True values, and false-or-NULL values; the two add up to the row count."""
    c = F.coalesce(F.col(flag), F.lit(False))
    return df.agg(F.count_if(c).alias(true_name), F.count_if(~c).alias(false_name))


def count_by_group(df: DataFrame, key: str, name: str = "users") -> DataFrame:
    """Rows per distinct value of ``key``, NULL forming its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def resolved_flag(flag: Column) -> Column:
    """Aggregate of a boolean flag: true if any true, else false if any false, else NULL."""
    return F.when(F.bool_or(flag), F.lit(True)).when(F.bool_or(~flag), F.lit(False))


def user_flag_counts(users: DataFrame, key: str = "user_pseudo_id", flag: str = "is_paid_user") -> DataFrame:
    """Per user id: how many of its rows are paid, free, NULL-flagged, and in all.

    Reducing the user table to one row per id lets every join with active ids be
    one-to-one while still counting a repeated user row once per copy.
    """
    f = F.col(flag)
    return users.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if(f).alias("n_true"),
        F.count_if(~f).alias("n_false"),
        F.count_if(f.isNull()).alias("n_null"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def users_dedup(users: DataFrame, key: str = "user_pseudo_id", flag: str = "is_paid_user") -> DataFrame:
    """One row per non-NULL id: the resolved flag, the number of copies and the
    earliest non-NULL ``first_open_at``."""
    return users.filter(F.col(key).isNotNull()).groupBy(key).agg(
        resolved_flag(F.col(flag)).alias(flag),
        F.count(F.lit(1)).alias("copies"),
        F.min("first_open_at").alias("first_open_at"),
    )
