"""Engagement beyond the daily count: platforms, cohort retention and purchase revenue.

Both reuse the daily building blocks: distinct (day folder, id) pairs for
retention, and purchase lines de-duplicated by their text within a folder
for revenue, so repeated lines and re-uploaded files never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.dates import parse_date_key
from tidepool.operators.aggregates import user_flag_counts
from tidepool.sources.events import day_active_pairs, with_event_fields
from tidepool.tables import load


def retention(lines: DataFrame) -> DataFrame:
    """Per first-activity day (cohort): its users and how many were active again
    one and seven day folders later.

    One pass: distinct (day, id) pairs, then per id the set of its active days
    (at most one entry per day of the span, so bounded), from which the cohort
    day and the day-1 and day-7 returns are read; then a count per cohort.
    """
    pairs = day_active_pairs(lines).select("user_pseudo_id", parse_date_key(F.col("dt_folder")).alias("dt"))
    per_user = pairs.groupBy("user_pseudo_id").agg(F.collect_set("dt").alias("days"))
    cohort = F.array_min("days")
    flags = per_user.select(
        cohort.alias("cohort_dt"),
        F.array_contains("days", F.date_add(cohort, 1)).alias("d1"),
        F.array_contains("days", F.date_add(cohort, 7)).alias("d7"),
    )
    counts = flags.groupBy("cohort_dt").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.count_if("d1").alias("d1_users"),
        F.count_if("d7").alias("d7_users"),
    )
    return counts.select(
        "cohort_dt",
        "cohort_users",
        "d1_users",
        "d7_users",
        (F.col("d1_users") / F.col("cohort_users")).alias("d1_rate"),
        (F.col("d7_users") / F.col("cohort_users")).alias("d7_rate"),
    )


def retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return retention(load(spark, tables_dir, "event_lines"))


def purchase_revenue_daily(lines: DataFrame) -> DataFrame:
    """Per day folder and currency: distinct purchase events and their total value.

    Only purchase lines are de-duplicated (by folder and exact line text), after
    the event-name filter, so the shuffle carries a small share of the lines.
    """
    parsed = with_event_fields(lines.select("dt_folder", "line"))
    purchases = parsed.filter(F.col("ev_valid") & (F.col("ev_event_name") == "purchase")).select(
        "dt_folder",
        "line",
        F.get_json_object(F.col("ev_event_params"), "$.currency").alias("currency"),
        F.get_json_object(F.col("ev_event_params"), "$.value").try_cast("double").alias("value"),
    )
    unique = purchases.dropDuplicates(["dt_folder", "line"])
    return unique.groupBy("dt_folder", "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue")
    ).select(parse_date_key(F.col("dt_folder")).alias("dt"), "currency", "purchases", "revenue")


def purchase_revenue_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return purchase_revenue_daily(load(spark, tables_dir, "event_lines"))


def dau_by_platform(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Per day folder and platform: active ids and their paid and free user rows.

    An id active on two platforms in a day counts on each (NULL platform is its
    own group); as in the daily count, each id joins every user row with an
    equal id, true flags paid, false free, NULL in neither.
    """
    pairs = day_active_pairs(lines, extra=[F.col("ev_platform").alias("platform")])
    counts = user_flag_counts(users)
    joined = pairs.join(counts, "user_pseudo_id", "left")
    return joined.groupBy("dt_folder", "platform").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum("n_true"), F.lit(0)).cast("bigint").alias("paid_users"),
        F.coalesce(F.sum("n_false"), F.lit(0)).cast("bigint").alias("free_to_play_users"),
    ).select(parse_date_key(F.col("dt_folder")).alias("dt"), "platform", "active_users", "paid_users", "free_to_play_users")


def dau_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return dau_by_platform(load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"))


def onboarding_funnel(lines: DataFrame) -> DataFrame:
    """Per first-open day: new users, those who finished the tutorial, and those who then bought.

    Steps count in order of their event time, on whatever later day they fall. Repeated
    events are merged before any join, so each user's first open meets few rows. The
    merged events are stored, so the lines are parsed once.
    """
    session.checkpoint_root(lines.sparkSession)
    parsed = with_event_fields(lines.select("dt_folder", "line"))
    name = F.col("ev_event_name")
    events = (
        parsed.where(F.col("ev_valid") & name.isin("first_open", "tutorial_complete", "purchase"))
        .where("ev_user_pseudo_id IS NOT NULL AND ev_event_timestamp IS NOT NULL")
        .groupBy(F.col("ev_user_pseudo_id").alias("user"), name.alias("name"), F.col("ev_event_timestamp").alias("at"))
        .agg(F.min("dt_folder").alias("dt_folder"))
        .checkpoint(eager=True)
    )
    opened = events.where("name = 'first_open'").groupBy("user").agg(F.min(F.struct("at", "dt_folder")).alias("open"))
    later = (
        events.where("name <> 'first_open'")
        .join(opened, "user")
        .where("at >= open.at")
        .groupBy("user")
        .agg(
            F.min(F.when(F.col("name") == "tutorial_complete", F.col("at"))).alias("finished"),
            F.max(F.when(F.col("name") == "purchase", F.col("at"))).alias("bought"),
        )
    )
    return opened.join(later, "user", "left").groupBy(parse_date_key(F.col("open.dt_folder")).alias("dt")).agg(
        F.count("*").alias("opened"),
        F.count("finished").alias("finished_tutorial"),
        F.count_if(F.col("bought") >= F.col("finished")).alias("purchased"),
    )


def onboarding_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return onboarding_funnel(load(spark, tables_dir, "event_lines"))


def cohort_revenue(lines: DataFrame, currency: str = "JPY") -> DataFrame:
    """Per first-open day and age in days: its users, how many have bought by that age, and for how much.

    Counts purchases in ``currency`` with a number as their value, from the user's first
    open on. Equal lines are one purchase, on their earliest day. Ages run to the last day
    folder, with or without purchases.
    """
    session.checkpoint_root(lines.sparkSession)
    parsed = with_event_fields(lines.select("dt_folder", "line"))
    name, params = F.col("ev_event_name"), F.try_parse_json("ev_event_params")
    value = F.try_variant_get(params, "$.value", "variant")
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    bought = (name == "purchase") & (F.try_variant_get(params, "$.currency", "string") == currency) & is_number
    events = (
        parsed.where(F.col("ev_valid") & name.isin("first_open", "purchase"))
        .where("ev_user_pseudo_id IS NOT NULL AND ev_event_timestamp IS NOT NULL")
        .select(
            "dt_folder",
            F.col("ev_user_pseudo_id").alias("user"),
            F.col("ev_event_timestamp").alias("at"),
            (name == "first_open").alias("opens"),
            F.when(bought, F.try_variant_get(value, "$", "double")).alias("value"),
            F.when(name == "purchase", F.col("line")).alias("line"),
        )
        .where("opens OR value IS NOT NULL")
        .groupBy("user", "at", "opens", "value", "line")
        .agg(F.min("dt_folder").alias("dt_folder"))
        .checkpoint(eager=True)
    )
    first = F.min(F.struct("at", parse_date_key(F.col("dt_folder")).alias("dt"))).alias("first")
    opened = events.where("opens").groupBy("user").agg(first).select("user", F.col("first.at").alias("start"), "first.dt")
    age = F.greatest(F.datediff(parse_date_key(F.col("dt_folder")), F.col("dt")), F.lit(0)).alias("age")
    spent = (
        events.where("NOT opens")
        .join(opened, "user")
        .where("at >= start")
        .groupBy("dt", "user", age)
        .agg(F.sum("value").alias("value"))
        .withColumn("new", F.col("age") == F.min("age").over(Window.partitionBy("dt", "user")))
        .groupBy("dt", "age")
        .agg(F.count_if("new").alias("buyers"), F.sum("value").alias("revenue"))
    )
    last = parse_date_key(F.lit(lines.agg(F.max("dt_folder")).first()[0]).cast("string"))
    ages = opened.groupBy("dt").agg(F.count("*").alias("users")).select(
        "dt", "users", F.explode(F.sequence(F.lit(0), F.datediff(last, F.col("dt")))).alias("age")
    )
    up_to = lambda c, none: F.sum(F.coalesce(F.col(c), none)).over(Window.partitionBy("dt").orderBy("age")).alias(c)
    return ages.join(spent, ["dt", "age"], "left").select(
        "dt", F.col("age").cast("bigint").alias("age"), "users", up_to("buyers", F.lit(0)), up_to("revenue", F.lit(0.0))
    )


def cohort_revenue_job(spark: SparkSession, tables_dir: str, currency: str = "JPY") -> DataFrame:
    session.configure(spark)
    return cohort_revenue(load(spark, tables_dir, "event_lines"), currency)
