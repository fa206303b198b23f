"""Paid propensity: the chance that an active user is paid, learned from activity.

Features are per-user aggregates of the event lines (a two-phase aggregate by
id, so a hot device costs one row per task before the shuffle). Users with a
known flag are split deterministically by a hash of the id into training and
held-out sets; a logistic regression (Spark ML, distributed L-BFGS) is fitted on
the training users and every active user is scored.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.operators.aggregates import resolved_flag
from tidepool.sources.events import with_event_fields
from tidepool.tables import load

log = logging.getLogger(__name__)

FEATURES = [
    "events", "active_days", "purchases", "purchase_value", "sessions", "ad_impressions",
    "level_ends", "screen_views", "platforms", "log_events",
]
HOLDOUT_PERCENT = 20


def user_features(lines: DataFrame) -> DataFrame:
    """Activity features per id of the JSON-object lines.

    Events are counted per user, day and platform first, so the sets that give a user's
    distinct days and platforms see one row for each of those, not every event.
    """
    parsed = with_event_fields(lines.select("dt_folder", "line"))
    ev = parsed.filter(F.col("ev_valid") & F.col("ev_user_pseudo_id").isNotNull()).select(
        F.col("ev_user_pseudo_id").alias("user_pseudo_id"),
        "dt_folder",
        F.lower(F.col("ev_event_name")).alias("name"),
        F.col("ev_platform").alias("platform"),
        F.get_json_object(F.col("ev_event_params"), "$.value").try_cast("double").alias("value"),
    )
    name = F.col("name")
    counted = {
        "purchases": "purchase",
        "sessions": "session_start",
        "ad_impressions": "ad_impression",
        "level_ends": "level_end",
        "screen_views": "screen_view",
    }
    daily = ev.groupBy("user_pseudo_id", "dt_folder", "platform").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(name == "purchase", F.col("value"))).alias("purchase_value"),
        *[F.count_if(name == event).alias(feature) for feature, event in counted.items()],
    )
    feats = daily.groupBy("user_pseudo_id").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("events", *counted)],
        F.coalesce(F.sum("purchase_value"), F.lit(0.0)).alias("purchase_value"),
        F.size(F.collect_set("dt_folder")).cast("double").alias("active_days"),
        F.size(F.collect_set("platform")).cast("double").alias("platforms"),
    )
    return feats.withColumn("log_events", F.log1p("events"))


def labelled(features: DataFrame, users: DataFrame) -> DataFrame:
    flags = users.filter(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        resolved_flag(F.col("is_paid_user")).alias("is_paid_user")
    )
    bucket = F.pmod(F.xxhash64("user_pseudo_id"), F.lit(100))
    return features.join(flags, "user_pseudo_id", "left").withColumn("held_out", bucket < HOLDOUT_PERCENT)


def fit_logistic(train: DataFrame, features: list[str]):
    """A logistic regression of ``label`` on scaled ``features``."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def logit(model, features: list[str]):
    """The fitted pipeline's log-odds as a built-in Column expression.

    The model is ten numbers, so scoring needs no UDF: intercept plus each
    feature scaled by its training standard deviation times its coefficient.
    """
    scaler, lr = model.stages[1], model.stages[2]
    std = scaler.std.toArray()
    weights = lr.coefficients.toArray()
    z = F.lit(float(lr.intercept))
    for name, w, s in zip(features, weights, std):
        if s > 0:
            z = z + F.col(name) * F.lit(float(w / s))
    return z


def paid_propensity(lines: DataFrame, users: DataFrame) -> tuple[DataFrame, float | None]:
    """Score every active user; returns the scores and the held-out ROC AUC."""
    session.checkpoint_root(lines.sparkSession)
    # One row per user: materialised once so fitting, evaluation and scoring
    # do not parse the event lines again.
    data = labelled(user_features(lines), users).checkpoint(eager=True)
    known = data.filter(F.col("is_paid_user").isNotNull()).withColumn("label", F.col("is_paid_user").cast("double"))
    train = known.filter(~F.col("held_out"))
    model = fit_logistic(train, FEATURES)
    z = logit(model, FEATURES)
    test = known.filter(F.col("held_out")).withColumn("score", z)
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(test)
        log.info("paid propensity held-out ROC AUC %.4f", auc)
    scored = data.select(
        "user_pseudo_id",
        *FEATURES,
        "is_paid_user",
        "held_out",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("p_paid"),
    )
    return scored, auc


def paid_propensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    scored, _ = paid_propensity(load(spark, tables_dir, "event_lines"), load(spark, tables_dir, "app_users"))
    return scored
