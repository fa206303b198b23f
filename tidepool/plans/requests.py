"""Backlog of service requests per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool import session
from tidepool.plans.drops import transfer_rows
from tidepool.tables import load


def request_backlog(requests: DataFrame) -> DataFrame:
    """Per calendar date: requests created, closed, and open at its end.

    ``requests`` has generation, record_no, unique_key and the request's times. The
    latest update of a key counts. A request cannot close before it was created.
    """
    order = F.struct("last_update_date", "generation", "record_no")
    latest = (
        requests.where("unique_key IS NOT NULL AND created_date IS NOT NULL")
        .groupBy("unique_key")
        .agg(F.max_by(F.struct("created_date", "close_date"), order).alias("r"))
    )
    created = F.to_date("r.created_date")
    closed = F.when(F.col("r.close_date").isNotNull(), F.greatest(F.to_date("r.close_date"), created))
    changes = (
        latest.select(F.inline(F.array(
            F.struct(created.alias("dt"), F.lit(1).alias("created"), F.lit(0).alias("closed")),
            F.struct(closed.alias("dt"), F.lit(0).alias("created"), F.lit(1).alias("closed")),
        )))
        .where("dt IS NOT NULL")
        .groupBy("dt")
        .agg(F.sum("created").alias("created"), F.sum("closed").alias("closed"))
    )
    calendar = changes.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("dt")
    )
    # One row per calendar day from here on, so a single ordered window is small.
    days = calendar.join(changes, "dt", "left").na.fill(0, ["created", "closed"])
    so_far = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("dt", "created", "closed", F.sum(F.col("created") - F.col("closed")).over(so_far).alias("open_at_end"))


def request_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return request_backlog(transfer_rows(load(spark, tables_dir, "landed_objects")))
