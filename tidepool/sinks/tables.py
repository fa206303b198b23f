"""Table writes with the guarantees the jobs need.

Tables are Parquet tables in the session catalog. Parquet tables do not enforce
NOT NULL, so required columns are guarded in the write itself: a NULL fails the
task and the commit protocol keeps every file of that write out of the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail the query on a NULL in any of ``columns``; other columns pass through."""
    required = set(columns)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in required:
            msg = F.lit(f"NULL in required column {field.name}")
            c = F.coalesce(c, F.raise_error(msg).cast(field.dataType)).alias(field.name)
        out.append(c)
    return df.select(*out)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def rebalanced(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a rebalance hint on ``table``'s partition columns.

    Without it every task writes a file for every partition value it holds
    (tasks times days small files). With it adaptive execution groups rows by
    partition, packs small partitions into one task and splits a large one, so
    a day holding a third of the rows is still written by many tasks.
    """
    cols = partition_columns(df.sparkSession, table)
    return df.hint("rebalance", *cols) if cols else df


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """``INSERT INTO`` (by position) an existing table, rebalanced on its partitions."""
    rebalanced(df, table).write.insertInto(table, overwrite=overwrite)


def kept_folder(spark: SparkSession, table: str) -> str | None:
    """The folder of a table's files where dropping the table leaves them, else None.

    That is an external table's folder, or the one an earlier application filled: a
    catalog in memory forgets its tables when their application ends, the files stay.
    """
    if table_exists(spark, table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            return None
        return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    *database, name = table.lower().split(".")
    root = spark.catalog.getDatabase(".".join(database) or spark.catalog.currentDatabase()).locationUri
    folder = spark._jvm.org.apache.hadoop.fs.Path(root, name)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return folder.toString() if files.exists(folder) else None


def _create(spark: SparkSession, table: str, schema: str, partitioned_by: list[str] | None, folder: str | None) -> None:
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    place = f" LOCATION '{folder}'" if folder else ""
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet{part}{place}")
    if folder and partitioned_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def create_table(spark: SparkSession, table: str, schema: str, partitioned_by: list[str] | None = None, if_not_exists: bool = True) -> None:
    """``CREATE TABLE`` with a declared schema (Parquet).

    Where an earlier application left the table's files (:func:`kept_folder`), the table
    is registered over them, with their rows.
    """
    if not (if_not_exists and table_exists(spark, table)):
        _create(spark, table, schema, partitioned_by, kept_folder(spark, table) if if_not_exists else None)


def create_or_replace_table(spark: SparkSession, table: str, schema: str, partitioned_by: list[str] | None = None) -> None:
    """Reset a table to empty with a declared schema. Parquet tables have no
    atomic replace, so this is a drop followed by a create."""
    folder = kept_folder(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    _create(spark, table, schema, partitioned_by, folder)
    if folder:
        spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)


def append_table(df: DataFrame, table: str, required: Iterable[str] = (), partitioned_by: list[str] | None = None) -> None:
    """Append rows, creating the table on first use; NULL in a required column raises
    and adds nothing. Columns are matched by name."""
    spark = df.sparkSession
    if not table_exists(spark, table) and kept_folder(spark, table):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        create_table(spark, table, schema, partitioned_by)
    guarded = require_not_null(df, required)
    writer = guarded.write.mode("append").format("parquet")
    if partitioned_by and not table_exists(spark, table):
        writer = writer.partitionBy(*partitioned_by)
    writer.saveAsTable(table)


def overwrite_partitions(df: DataFrame, table: str, required: Iterable[str] = ()) -> None:
    """Replace only the partitions present in ``df`` (e.g. the days written); other
    partitions are untouched. Columns are matched by position, partition columns last."""
    guarded = require_not_null(df, required)
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    # insertInto ignores the per-write option, so the session setting is scoped to this write.
    spark.conf.set(key, "dynamic")
    try:
        insert_into(guarded, table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def replacing_writer(df: DataFrame, table: str) -> DataFrameWriter:
    """A writer whose ``saveAsTable(table)`` replaces the table, its files staying in their folder."""
    writer = df.write.mode("overwrite").format("parquet")
    folder = kept_folder(df.sparkSession, table)
    return writer.option("path", folder) if folder else writer


def replace_table(df: DataFrame, table: str) -> None:
    """Replace both the rows and the schema of ``table`` (created if missing)."""
    replacing_writer(df, table).saveAsTable(table)


def create_table_from(df: DataFrame, table: str) -> None:
    """Create and fill ``table``; raises if it already exists, leaving it unchanged."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def insert_select(spark: SparkSession, table: str, select_sql: str, args: dict | None = None) -> None:
    """``INSERT INTO table SELECT ...``: parameterised SQL, columns matched by position."""
    spark.sql(f"INSERT INTO {table} {select_sql}", args=args or {})


def drop_table(spark: SparkSession, table: str, if_exists: bool = False) -> None:
    """Drop a table; without ``if_exists`` a missing table raises."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{table}")
