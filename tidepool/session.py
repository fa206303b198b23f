"""Session settings and the shared scratch location jobs write to."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. Shift_JIS is only accepted by decode() and the CSV
# reader with the legacy charset flag.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job expects; safe to call repeatedly."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# With this flag an undecodable byte becomes U+FFFD instead of failing the task,
# which lets a job set one bad object aside rather than lose the whole batch.
LENIENT_DECODE = {"spark.sql.legacy.codingErrorAction": "true"}


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings while DataFrames are built, then restore the old values.

    Settings that Spark reads when it analyses an expression (such as the
    coding-error flag of ``decode``) stay baked into DataFrames built inside the
    block; the caller's other queries keep the session's own behaviour.
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder. On a cluster executors share no
    local folder, so a missing setting raises ``ValueError``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def work_database(spark: SparkSession) -> str:
    """The database that holds the jobs' own tables (dau, quarantines, ...), in the warehouse.

    Later applications on the same warehouse find the tables again, also with a catalog
    that forgets them: see :func:`tidepool.sinks.tables.create_table`. It is named
    ``tidepool``, or as ``spark.tidepool.database`` says.
    """
    name = spark.conf.get("spark.tidepool.database", "tidepool")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def scratch_database(spark: SparkSession) -> str:
    """A database for this application's one-off tables, stored under the checkpoint root."""
    app = re.sub(r"[^0-9a-zA-Z]", "_", spark.sparkContext.applicationId).lower()
    name = f"tidepool_{app}"
    location = f"{checkpoint_root(spark)}/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def fresh_table(spark: SparkSession, base: str) -> str:
    """A qualified table name not used before, for staging and one-off tables."""
    return f"{scratch_database(spark)}.{base}_{uuid.uuid4().hex[:12]}"
