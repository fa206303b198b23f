"""Jobs over the user table and the scheduler's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions.dates import format_date_key
from tidepool.operators.aggregates import count_by_group, count_truthy, users_dedup
from tidepool.operators.columns import preview, rename_columns, slice_columns
from tidepool.operators.udfs import combine, filter_rows, observe_rows
from tidepool.sinks.files import read_written_csv, write_csv
from tidepool.sinks.tables import append_table, create_table_from, replace_table
from tidepool.tables import load


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return load(spark, tables_dir, "app_users")


def users_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user id: greatest paid flag, copies, earliest first open."""
    return users_dedup(_users(spark, tables_dir))


def count_truthy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_truthy(_users(spark, tables_dir))


def count_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_group(_users(spark, tables_dir), "is_paid_user")


class PaidFreeCounter:
    """Mergeable (paid, free) counter: true counts as paid, false or NULL as free."""

    def create_accumulator(self):
        return (0, 0)

    def add_input(self, acc, value):
        return (acc[0] + 1, acc[1]) if value is True else (acc[0], acc[1] + 1)

    def merge_accumulators(self, accs):
        paid = free = 0
        for p, f in accs:
            paid, free = paid + p, free + f
        return (paid, free)

    def extract_output(self, acc):
        return acc


def combine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine(
        _users(spark, tables_dir), "is_paid_user", PaidFreeCounter(), "paid_users bigint, free_to_play_users bigint"
    )


def is_paid(row: dict) -> bool:
    return row["is_paid_user"] is True


def filter_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by an opaque Python predicate (here: the paid users)."""
    return filter_rows(_users(spark, tables_dir), is_paid)


def observe_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table unchanged, with the number of rows that passed reported."""
    observed, _ = observe_rows(_users(spark, tables_dir), name="app_users_rows")
    return observed


def preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five user rows in a repeatable order, for logging."""
    return preview(_users(spark, tables_dir), 5)


def slice_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_columns(_users(spark, tables_dir), 0, 3)


# Mapping of the rename example: a swap, a plain rename and an absent column.
RENAMES = {"user_pseudo_id": "uid", "country": "updated_at", "updated_at": "country", "missing_col": "other"}


def rename_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rename_columns(_users(spark, tables_dir), RENAMES)


def write_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table written as CSV twice to one folder (the second replaces the
    first), then read back with the table's schema."""
    users = _users(spark, tables_dir)
    path = session.scratch_path(spark, "users_csv")
    write_csv(users, path)
    write_csv(users, path)
    return read_written_csv(spark, path, users.schema)


def format_date_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's logical date as the ``YYYYMMDD`` folder its job reads."""
    session.configure(spark)
    runs = load(spark, tables_dir, "run_requests")
    return runs.select("run_id", format_date_key(F.col("logical_date")).alias("folder"))


def append_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the run log twice to a new table with required columns; the first
    append creates it."""
    session.configure(spark)
    runs = load(spark, tables_dir, "run_requests").select("run_id", "logical_date", "state")
    table = session.fresh_table(spark, "runs")
    required = ["run_id", "logical_date", "state"]
    append_table(runs, table, required=required)
    append_table(runs, table, required=required)
    return spark.table(table)


def replace_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table first holding the run log, then replaced by user ids and flags."""
    session.configure(spark)
    table = session.fresh_table(spark, "replaced")
    create_table_from(load(spark, tables_dir, "run_requests"), table)
    replace_table(_users(spark, tables_dir).select("user_pseudo_id", "is_paid_user"), table)
    return spark.table(table)


def create_table_from_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = session.fresh_table(spark, "users_copy")
    create_table_from(_users(spark, tables_dir), table)
    return spark.table(table)

