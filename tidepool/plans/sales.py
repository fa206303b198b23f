"""Till exports: one typed sales table, sales per customer prefecture, and customer scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidepool import session
from tidepool.plans.drops import MASTER_RENAMES, records
from tidepool.sinks.tables import replace_table
from tidepool.sources.objects import decoded, in_bucket, latest_per_name
from tidepool.tables import load

SALES_COLUMNS = ["order_id", "sold_at", "customer_id", "item", "quantity", "amount", "note"]
SALES_INTEGERS = ["customer_id", "quantity", "amount"]


def _typed(name: str) -> Column:
    text = F.col(name)
    if name in SALES_INTEGERS:
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
    if name == "sold_at":
        return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return text


def export_records(exports: DataFrame) -> DataFrame:
    """Records of the latest exports as text, with the ``reason`` for rejecting one or NULL.

    Columns are found by header name, so their order and number may differ from file to
    file; one that a file lacks is NULL. A record with an unreadable number or time is
    rejected whole.
    """
    objects = decoded(latest_per_name(exports.withColumn("bucket", F.lit("tills"))))
    unreadable = [
        F.when(F.col(c).isNotNull() & _typed(c).isNull(), F.concat(F.lit(f"unreadable {c}: "), F.col(c)))
        for c in ("sold_at", *SALES_INTEGERS)
    ]
    return records(objects, SALES_COLUMNS, cr_ends=False).select("*", F.coalesce(*unreadable).alias("reason"))


def typed_sales(rows: DataFrame) -> DataFrame:
    """The accepted rows of :func:`export_records`, typed."""
    return rows.where("reason IS NULL").select("generation", "record_no", *[_typed(c).alias(c) for c in SALES_COLUMNS])


def merge_store_exports_job(spark: SparkSession, tables_dir: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Replace the sales table and the table of rejected records."""
    session.configure(spark)
    session.checkpoint_root(spark)
    # Stored, since both tables are written from it.
    rows = export_records(load(spark, tables_dir, "store_exports")).checkpoint(eager=True)
    database = session.work_database(spark)
    table = table or f"{database}.store_sales"
    replace_table(rows.where("reason IS NOT NULL"), quarantine or f"{database}.store_sales_rejected")
    replace_table(typed_sales(rows), table)
    return spark.table(table)


def customer_prefectures(objects: DataFrame, bucket: str = "etl-import", prefix: str = "master/") -> DataFrame:
    """``customer_id`` and ``prefecture`` of the customer master, the latest record of each id.

    Chunks with bytes that do not decode are left out whole.
    """
    chunks = decoded(latest_per_name(in_bucket(objects, bucket, prefix=prefix)), charset="Shift_JIS").where("decodable")
    headers = {english: japanese for japanese, english in MASTER_RENAMES.items()}
    found = records(chunks, [headers["customer_id"], headers["prefecture"]], cr_ends=False)
    rows = found.toDF("generation", "record_no", "id", "prefecture")
    return (
        rows.select("*", F.col("id").try_cast("bigint").alias("customer_id"))
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.max_by("prefecture", F.struct("generation", "record_no")).alias("prefecture"))
    )


def sales_by_prefecture(sales: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Sales, distinct customers and amount per prefecture; NULL where it is unknown.

    Sales are summed per customer before the join, so sales without one are a single row.
    """
    per_customer = sales.groupBy("customer_id").agg(F.count("*").alias("sales"), F.sum("amount").alias("amount"))
    return per_customer.join(prefectures, "customer_id", "left").groupBy("prefecture").agg(
        F.sum("sales").alias("sales"),
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
    )


def lower_counts(rows: DataFrame, column: str) -> DataFrame:
    """Per distinct ``value`` of a column: ``lower``, how many rows have a lower one. NULL is the lowest.

    The values are sorted over all tasks. Only the number of rows in each task's range
    comes together in one place.
    """
    ranges = (
        rows.groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
        .repartitionByRange("value")
        .select("value", "n", F.spark_partition_id().alias("range"))
        .checkpoint(eager=True)
    )

    def earlier(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    before = ranges.groupBy("range").agg(F.sum("n").alias("n")).select("range", earlier(Window.orderBy("range")).alias("before"))
    within = earlier(Window.partitionBy("range").orderBy("value"))
    return ranges.join(before, "range").select("value", (F.col("before") + within).alias("lower"))


def customer_segments(sales: DataFrame) -> DataFrame:
    """Per customer: last purchase, number of sales and amount, each with a score from 1 to 5.

    A score is the fifth of all customers that a value falls in, 5 being the latest, most
    or highest; equal values have equal scores. Sales without a customer are left out.
    """
    session.checkpoint_root(sales.sparkSession)
    customers = (
        sales.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("sold_at").alias("last_sold_at"),
            F.count("*").alias("sales"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        )
        .checkpoint(eager=True)
    )
    total = max(1, customers.count())
    scored = customers
    for score, column in {"recency": "last_sold_at", "frequency": "sales", "monetary": "amount"}.items():
        lower = lower_counts(customers, column)
        joined = scored.join(lower, F.col(column).eqNullSafe(F.col("value")))
        scored = joined.select(*scored.columns, F.expr(f"1 + 5 * lower div {total}").alias(score))
    return scored


def customer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return customer_segments(typed_sales(export_records(load(spark, tables_dir, "store_exports"))))


def sales_by_prefecture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    sales = typed_sales(export_records(load(spark, tables_dir, "store_exports")))
    return sales_by_prefecture(sales, customer_prefectures(load(spark, tables_dir, "landed_objects")))
