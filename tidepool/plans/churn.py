"""Churn risk: the chance that a user stays away for the coming week.

The model learns from one week earlier: what users had done by then, and who came back
in the week that followed. Nothing after the last known day is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.dates import date_key, iso_day, parse_date_key
from tidepool.plans.propensity import fit_logistic, logit
from tidepool.sources.events import with_event_fields
from tidepool.tables import load

WEEK = 7
SPANS = [3, 7, 14, 28]
FEATURES = ["away", "log_away", "known", "days", "log_events", "rate", *[f"days_{n}" for n in SPANS]]


def user_days(lines: DataFrame, last_day: str) -> DataFrame:
    """``user_pseudo_id``, ``dt`` and ``events`` per user and active day up to ``last_day``."""
    parsed = with_event_fields(lines.where(F.col("dt_folder") <= date_key(last_day)).select("dt_folder", "line"))
    return (
        parsed.where(F.col("ev_valid") & F.col("ev_user_pseudo_id").isNotNull())
        .groupBy(F.col("ev_user_pseudo_id").alias("user_pseudo_id"), parse_date_key(F.col("dt_folder")).alias("dt"))
        .agg(F.count("*").alias("events"))
    )


def activity_by(days: DataFrame, last_day: dt.date) -> DataFrame:
    """Features per user seen by ``last_day``, and ``label``: 1 if the week after holds no active day."""
    ago = F.datediff(F.lit(last_day), "dt")
    past = ago >= 0
    seen = days.groupBy("user_pseudo_id").agg(
        F.min(F.when(past, ago)).cast("double").alias("away"),
        F.max(F.when(past, ago)).cast("double").alias("known"),
        F.count_if(past).cast("double").alias("days"),
        F.log1p(F.sum(F.when(past, F.col("events")))).alias("log_events"),
        *[F.count_if(past & (ago < n)).cast("double").alias(f"days_{n}") for n in SPANS],
        F.when(F.count_if((ago < 0) & (ago >= -WEEK)) == 0, 1.0).otherwise(0.0).alias("label"),
    )
    return seen.where("days > 0").select("*", F.log1p("away").alias("log_away"), (F.col("days") / (F.col("known") + 1)).alias("rate"))


def churn_risk(lines: DataFrame, last_day: str) -> DataFrame:
    """``user_pseudo_id`` and ``churn_probability`` for every user seen by ``last_day``.

    Without a week of history to learn from, every user gets one half.
    """
    session.checkpoint_root(lines.sparkSession)
    known = dt.date.fromisoformat(iso_day(last_day))
    days = user_days(lines, last_day).checkpoint(eager=True)
    past = activity_by(days, known - dt.timedelta(days=WEEK))
    chance = F.lit(0.5)
    if past.select("label").distinct().count() == 2:
        chance = 1 / (1 + F.exp(-logit(fit_logistic(past, FEATURES), FEATURES)))
    return activity_by(days, known).select("user_pseudo_id", chance.alias("churn_probability"))


def churn_risk_job(spark: SparkSession, tables_dir: str, last_day: str = "20240323") -> DataFrame:
    session.configure(spark)
    return churn_risk(load(spark, tables_dir, "event_lines"), last_day)
