"""File-drop ETL over landed objects: CSV enrichment, Shift-JIS transcoding,
master and transfer loads.

Each object arrives as one row holding its bytes. Bodies are decoded, cut into
CSV records and fields inside the task that holds them, so the only shuffles are
over object metadata. Every transform here is DataFrame -> DataFrame and is used
unchanged by the batch jobs and inside streaming micro-batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool import session
from tidepool.functions.delimited import csv_records, csv_values, let
from tidepool.operators.columns import add_constant, rename_columns
from tidepool.operators.filters import accepted_objects, arrival_decision, filter_by_content_type, filter_by_folder
from tidepool.operators.udfs import log_rows
from tidepool.sinks.files import CSV_ROUNDTRIP_READ_OPTIONS, csv_line, write_csv_per_object
from tidepool.sinks.tables import create_table, insert_into, overwrite_partitions, replace_table
from tidepool.sources.objects import decoded, in_bucket, latest_per_name
from tidepool.tables import load

# Header of the comment exports dropped in the app bucket.
COMMENT_COLUMNS = [
    "by", "score", "time", "title", "type", "url", "text",
    "parent", "deleted", "dead", "descendants", "id", "ranking",
]
COMMENT_INTEGERS = {"score", "time", "parent", "descendants", "id", "ranking"}
COMMENT_BOOLEANS = {"deleted", "dead"}

# Japanese headers of the customer master and their English names.
MASTER_RENAMES = {
    "顧客 Id": "customer_id",
    "名前": "name",
    "性別": "sex",
    "年齢": "age",
    "誕生日": "birth_day",
    "婚姻": "married_flag",
    "血液型": "blood",
    "都道府県": "prefecture",
    "キャリア": "career",
    "カレーの食べ方": "eating",
}
MASTER_COLUMNS = list(MASTER_RENAMES.values())

# Declared columns of the service-request transfer table.
TRANSFER_SCHEMA = (
    "unique_key STRING, complaint_description STRING, source STRING, status STRING, "
    "status_change_date TIMESTAMP_NTZ, created_date TIMESTAMP_NTZ, last_update_date TIMESTAMP_NTZ, "
    "close_date TIMESTAMP_NTZ, incident_address STRING, street_number STRING, street_name STRING, "
    "city STRING, incident_zip STRING, county STRING, state_plane_x_coordinate DOUBLE, "
    "state_plane_y_coordinate DOUBLE, latitude DOUBLE, longitude DOUBLE, location STRING, "
    "council_district_code BIGINT, map_page STRING, map_tile STRING"
)
TRANSFER_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return load(spark, tables_dir, "landed_objects")


def record_rows(
    objects: DataFrame,
    names: list[str],
    keep: list[str] | None = None,
    by_header: bool = False,
    skip: int = 0,
    cr_ends: bool = True,
) -> DataFrame:
    """Every CSV record of each decoded object, header included, in one row-local step.

    Columns: ``keep``, ``record_index`` (0 = header), ``r`` (fields under ``names``) and
    ``hdr`` (the first record's fields, built once per object). Fields are taken by
    position or, with ``by_header``, from the column whose header is the name; one
    that the object lacks is NULL. ``skip`` leading records, blank ones included, are
    left out first. ``cr_ends``: a carriage return alone ends a record.
    """
    keep = keep or ["generation"]
    found = csv_records(F.col("text"), keep_blank=True, cr_ends=cr_ends)
    if skip:
        found = let(found, lambda all_: F.slice(all_, skip + 1, F.greatest(F.size(all_), F.lit(1))))
    parsed = F.transform(F.filter(found, lambda record: record != ""), csv_values)
    # One generated row per object: its records are parsed once, before the explode,
    # and the body stays behind. The outer form infers no "array not empty" filter
    # (which would copy the parse); an empty object's NULL row is dropped.
    per_object = objects.select(*keep, F.explode_outer(F.array(parsed)).alias("__records"))
    exploded = per_object.select(
        *keep, F.get("__records", F.lit(0)).alias("hdr"), F.posexplode_outer("__records").alias("record_index", "v")
    ).filter(F.col("record_index").isNotNull())

    def field(i: int, name: str) -> Column:
        place = (F.array_position("hdr", name) - 1).cast("int") if by_header else F.lit(i)
        return F.get("v", place).alias(name)

    return exploded.select(
        *keep,
        F.col("record_index").cast("bigint").alias("record_index"),
        F.struct(*[field(i, name) for i, name in enumerate(names)]).alias("r"),
        "hdr",
    )


def records(objects: DataFrame, names: list[str], cr_ends: bool = True) -> DataFrame:
    """Data records of decoded objects: ``generation``, ``record_no`` (0-based after
    the header) and the fields under the headers ``names``, as text."""
    rows = record_rows(objects, names, by_header=True, cr_ends=cr_ends).filter(F.col("record_index") >= 1)
    return rows.select(
        "generation", (F.col("record_index") - 1).alias("record_no"), *[F.col("r").getField(n).alias(n) for n in names]
    )


# --- comment exports ---------------------------------------------------------------------------


def comment_objects(objects: DataFrame, bucket: str = "app-drop-in", text_prefix: str = "text/") -> DataFrame:
    """Latest generation of every CSV export of the bucket (not the text notes), decoded."""
    return decoded(latest_per_name(in_bucket(objects, bucket, exclude_prefix=text_prefix)))


def typed_comments(rows: DataFrame) -> DataFrame:
    """Cast the comment fields to their declared types: integers, booleans, text."""
    def typed(c: str):
        if c in COMMENT_INTEGERS:
            return F.col(c).try_cast("bigint").alias(c)
        if c in COMMENT_BOOLEANS:
            return F.col(c).try_cast("boolean").alias(c)
        return F.col(c)

    return rows.select("generation", "record_no", *[typed(c) for c in COMMENT_COLUMNS])


def read_csv_objects(objects: DataFrame) -> DataFrame:
    """Typed rows of every latest comment export."""
    return typed_comments(records(comment_objects(objects), COMMENT_COLUMNS))


def read_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_csv_objects(_objects(spark, tables_dir))


def enrich_records(objects: DataFrame, bucket: str, folder: str, column: str, value: str) -> DataFrame:
    """All records (header included) of accepted objects, with the constant column.

    Rejected objects are filtered on metadata before any body is decoded.
    """
    accepted = decoded(accepted_objects(objects, bucket, folder))
    return add_constant(record_rows(accepted, COMMENT_COLUMNS, by_header=True), column, value)


def enrich_rows(objects: DataFrame, bucket: str, folder: str, column: str, value: str) -> DataFrame:
    """Data records of accepted objects with a constant column appended, fields as text."""
    return _enriched_data(enrich_records(objects, bucket, folder, column, value), column)


def _enriched_data(recs: DataFrame, column: str) -> DataFrame:
    return recs.filter(F.col("record_index") >= 1).select(
        "generation",
        (F.col("record_index") - 1).alias("record_no"),
        *[F.col("r").getField(c).alias(c) for c in COMMENT_COLUMNS],
        column,
    )


def render_records(recs: DataFrame, header: list[str], fields: list) -> DataFrame:
    """CSV lines per object from :func:`record_rows` output: the fixed ``header``
    for record 0, ``fields`` (Columns) rendered for every other record.
    Header and records of an object stay in the task that held its body."""
    # An empty header name is written as an empty field, not as a quoted "".
    header_line = csv_line(*[(F.lit(h) if h else F.lit(None).cast("string")).alias(f"c{i}") for i, h in enumerate(header)])
    line = F.when(F.col("record_index") == 0, header_line).otherwise(csv_line(*fields))
    return recs.select("generation", F.col("record_index").alias("line_index"), line.alias("line"))


def process_enrich_batch(
    batch: DataFrame,
    batch_id: int,
    out_root: str,
    table: str | None = None,
    bucket: str = "app-drop-in",
    folder: str = "in1",
    column: str = "tag",
    value: str = "landed",
    logged: int = 5,
) -> None:
    """One micro-batch of the CSV arrival job.

    The first ``logged`` records of each object go to the log of the executor that
    holds them.

    Writes each accepted object as a UTF-8 CSV under ``out_root/batch_id=<id>``
    and, with ``table``, appends the same rows to it in partition
    ``batch_id=<id>``. Both writes replace their batch's output, so a replayed
    batch neither loses nor duplicates rows. Failures propagate.
    """
    recs = enrich_records(batch, bucket, folder, column, value).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fields = [F.col("r").getField(c).alias(c) for c in COMMENT_COLUMNS] + [F.col(column)]
        rendered = render_records(recs, [*COMMENT_COLUMNS, column], fields)
        write_csv_per_object(rendered, f"{out_root}/batch_id={batch_id}")
        rows = _enriched_data(recs, column)
        log_rows(rows.filter(F.col("record_no") < logged), "landed record")
        if table is not None:
            overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table)
    finally:
        recs.unpersist()


def enriched_table_schema(column: str = "tag") -> str:
    cols = ", ".join(f"`{c}` STRING" for c in [*COMMENT_COLUMNS, column])
    return f"generation BIGINT, record_no BIGINT, {cols}, batch_id BIGINT"


def read_enriched_csv(spark: SparkSession, out_root: str, column: str = "tag") -> DataFrame:
    """Read back the per-object CSV files: ``generation`` from the folder and
    ``record_no`` from the record's place in its file (files are read whole)."""
    cols = [*COMMENT_COLUMNS, column]
    schema = ", ".join(f"`{c}` STRING" for c in cols)
    opts = {k: v for k, v in CSV_ROUNDTRIP_READ_OPTIONS.items() if not k.startswith("timestamp")}
    raw = (
        spark.read.options(**opts)
        .schema(f"{schema}, batch_id BIGINT, generation BIGINT")
        .csv(out_root)
        .withColumn("__file", F.col("_metadata.file_path"))
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    w = Window.partitionBy("__file").orderBy("__seq")
    return raw.select("generation", (F.row_number().over(w) - 1).cast("bigint").alias("record_no"), *cols)


# --- Shift-JIS drops -------------------------------------------------------------------------


def transcode_records(objects: DataFrame, bucket: str = "sjis-drop", width: int = 3) -> tuple[DataFrame, DataFrame]:
    """Decode every Shift-JIS object of ``bucket``; keep the first ``width`` columns.

    Returns ``(recs, rejected)``: :func:`record_rows` output of the decodable
    objects, and the objects whose bytes do not decode (they give no rows).
    """
    objs = decoded(in_bucket(objects, bucket), charset="Shift_JIS")
    rejected = objs.filter(~F.col("decodable")).select("generation", "bucket", "name", F.lit("undecodable").alias("reason"))
    names = [f"col{i + 1}" for i in range(width)]
    return record_rows(objs.filter(F.col("decodable")), names, cr_ends=False), rejected


def transcoded_rows(recs: DataFrame, width: int = 3) -> DataFrame:
    """``(generation, row_index, col1..colN)`` per data record."""
    return recs.filter(F.col("record_index") >= 1).select(
        "generation",
        (F.col("record_index") - 1).alias("row_index"),
        *[F.col("r").getField(f"col{i + 1}").alias(f"col{i + 1}") for i in range(width)],
    )


def render_transcoded(recs: DataFrame, width: int = 3) -> DataFrame:
    """CSV lines per object: an empty name then the kept header names, then
    ``index,col1..`` per record; columns the object lacks are left out."""
    hnames = [F.get("hdr", F.lit(i)) for i in range(width)]
    n = F.least(F.size("hdr"), F.lit(width))

    def fields(cols: list) -> Column:
        rendered = [F.when(c.isNull(), "").otherwise(csv_line(c.alias("v"))) for c in cols]
        return F.array_join(F.slice(F.array(*rendered), 1, n), ",")

    values = [F.col("r").getField(f"col{i + 1}") for i in range(width)]
    line = F.when(F.col("record_index") == 0, F.concat(F.lit(","), fields(hnames))).otherwise(
        F.concat((F.col("record_index") - 1).cast("string"), F.lit(","), fields(values))
    )
    return recs.select("generation", F.col("record_index").alias("line_index"), line.alias("line"))


def process_transcode_batch(batch: DataFrame, batch_id: int, out_root: str, quarantine_table: str | None = None) -> None:
    """One micro-batch of the Shift-JIS drop job: UTF-8 CSVs under
    ``out_root/batch_id=<id>``, undecodable objects listed in the quarantine."""
    recs, rejected = transcode_records(batch)
    write_csv_per_object(render_transcoded(recs), f"{out_root}/batch_id={batch_id}")
    if quarantine_table is not None:
        overwrite_partitions(rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint")), quarantine_table)


def read_transcoded_csv(spark: SparkSession, out_root: str, width: int = 3) -> DataFrame:
    """Read back transcoded files: the unnamed first column is the row index."""
    schema = "row_index BIGINT, " + ", ".join(f"col{i + 1} STRING" for i in range(width)) + ", batch_id BIGINT, generation BIGINT"
    opts = {k: v for k, v in CSV_ROUNDTRIP_READ_OPTIONS.items() if not k.startswith("timestamp")}
    opts["mode"] = "PERMISSIVE"
    df = spark.read.options(**opts).schema(schema).csv(out_root)
    return df.select("generation", "row_index", *[f"col{i + 1}" for i in range(width)])


# --- master and transfer loads -----------------------------------------------------------------


def master_rows(objects: DataFrame, bucket: str = "etl-import", prefix: str = "master/") -> DataFrame:
    """Rows of the customer master (latest generation of each chunk), headers in English.

    Raises ``ValueError`` when any chunk has bytes that do not decode; the check
    reads object metadata only after decoding and stops at the first bad chunk.
    """
    chunks = decoded(latest_per_name(in_bucket(objects, bucket, prefix=prefix)), charset="Shift_JIS")
    bad = chunks.filter(~F.col("decodable")).select("name").limit(1).collect()
    if bad:
        raise ValueError(f"master chunk {bad[0]['name']} has bytes that do not decode as Shift-JIS")
    japanese = list(MASTER_RENAMES)
    named = rename_columns(records(chunks, japanese, cr_ends=False), MASTER_RENAMES)
    return named.select(
        *[F.col(c).try_cast("bigint").alias(c) if c in ("customer_id", "age") else F.col(c) for c in MASTER_COLUMNS]
    )


def load_master_table(spark: SparkSession, objects: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with the master; on an undecodable chunk it raises first
    and the old table is untouched."""
    rows = master_rows(objects).checkpoint(eager=True)
    replace_table(rows, table)
    return spark.table(table)


def load_master_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.checkpoint_root(spark)
    return load_master_table(spark, _objects(spark, tables_dir), f"{session.work_database(spark)}.customer_master")


def skipped_rows(objects: DataFrame, skip: int, n_fields: int, bucket: str = "etl-import", prefix: str = "transfer/") -> DataFrame:
    """Records of each latest transfer object after its first ``skip`` records, as
    ``c1..cN`` text."""
    objs = decoded(latest_per_name(in_bucket(objects, bucket, prefix=prefix)))
    names = [f"c{i + 1}" for i in range(n_fields)]
    rows = record_rows(objs, names, skip=skip)
    return rows.select("generation", F.col("record_index").alias("record_no"), *[F.col("r").getField(n).alias(n) for n in names])


def read_csv_skip_rows_job(spark: SparkSession, tables_dir: str, skip: int = 2) -> DataFrame:
    return skipped_rows(_objects(spark, tables_dir), skip, 22)


def transfer_rows(objects: DataFrame, schema: StructType | str = TRANSFER_SCHEMA, skip: int = 2) -> DataFrame:
    """Transfer records with their ``generation`` and ``record_no``, fields typed by position.

    A value that its column's type cannot hold raises.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = skipped_rows(objects, skip, len(target.fields))
    typed = []
    for i, field in enumerate(target.fields):
        c = text = F.col(f"c{i + 1}")
        kind = field.dataType.simpleString()
        if kind.startswith("timestamp"):
            c = F.try_to_timestamp(c, F.lit(TRANSFER_TIMESTAMP_FORMAT)).cast(field.dataType)
        elif kind != "string":
            c = c.try_cast(field.dataType)
        unreadable = F.raise_error(F.concat(F.lit(f"{field.name} is not a {kind}: "), text))
        typed.append(F.when(text.isNull() | c.isNotNull(), c).otherwise(unreadable).alias(field.name))
    return raw.select("generation", "record_no", *typed)


def transfer_csv_to_table(spark: SparkSession, objects: DataFrame, table: str, skip: int = 2) -> DataFrame:
    """Load transfer CSVs into an existing ``table``: fields mapped by position to
    its declared columns and typed from its schema, then appended.

    A value that its column's type cannot hold raises, and nothing is appended.
    """
    target = spark.table(table).schema
    rows = transfer_rows(objects, target, skip).select(*target.names)
    insert_into(rows, table)
    return spark.table(table)


def transfer_csv_to_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = _objects(spark, tables_dir)
    table = session.fresh_table(spark, "service_requests")
    create_table(spark, table, TRANSFER_SCHEMA, if_not_exists=False)
    return transfer_csv_to_table(spark, objects, table)


# --- arrival decisions ---------------------------------------------------------------------------


def arrival_manifest_job(spark: SparkSession, tables_dir: str, bucket: str = "app-drop-in", folder: str = "in1") -> DataFrame:
    return arrival_decision(_objects(spark, tables_dir), bucket, folder)


def filter_by_folder_job(spark: SparkSession, tables_dir: str, folder: str = "in1") -> DataFrame:
    return filter_by_folder(_objects(spark, tables_dir), folder).select("generation", "bucket", "name")


def filter_by_content_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_by_content_type(_objects(spark, tables_dir)).select("generation", "name", "content_type")


# --- indexed copies ---------------------------------------------------------------------------


def write_csv_indexed(objects: DataFrame, out: str) -> None:
    """Write each comment export as its own CSV with a leading unnamed column
    holding each record's 0-based position in the object."""
    recs = record_rows(comment_objects(objects), COMMENT_COLUMNS, by_header=True)
    fields = [(F.col("record_index") - 1).alias("idx")] + [F.col("r").getField(c).alias(c) for c in COMMENT_COLUMNS]
    write_csv_per_object(render_records(recs, ["", *COMMENT_COLUMNS], fields), out)


def write_csv_indexed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = session.scratch_path(spark, "indexed_csv")
    write_csv_indexed(_objects(spark, tables_dir), out)
    opts = {k: v for k, v in CSV_ROUNDTRIP_READ_OPTIONS.items() if not k.startswith("timestamp")}
    schema = "idx BIGINT, " + ", ".join(f"`{c}` STRING" for c in COMMENT_COLUMNS) + ", generation BIGINT"
    back = spark.read.options(**opts).schema(schema).csv(out)
    return back.select("generation", "idx", F.col("id").try_cast("bigint").alias("id"), "text")




# --- master upsert -------------------------------------------------------------------------------

MASTER_UPSERT_SCHEMA = (
    "customer_id BIGINT, name STRING, sex STRING, age BIGINT, birth_day STRING, married_flag STRING, "
    "blood STRING, prefecture STRING, career STRING, eating STRING, source_generation BIGINT, source_record BIGINT"
)


def master_updates(objects: DataFrame, bucket: str = "etl-import", prefix: str = "master/") -> DataFrame:
    """One row per customer id from every master chunk: the row of the chunk
    with the highest generation, the last such record within that chunk.

    Raises ``ValueError`` when a chunk has bytes that do not decode. Rows without
    a customer id have no key to merge on and are left out. The choice is a
    two-phase ``max_by``, so an id repeated across many chunks costs one row
    per task before the shuffle.
    """
    chunks = decoded(in_bucket(objects, bucket, prefix=prefix), charset="Shift_JIS")
    bad = chunks.filter(~F.col("decodable")).select("name").limit(1).collect()
    if bad:
        raise ValueError(f"master chunk {bad[0]['name']} has bytes that do not decode as Shift-JIS")
    rows = rename_columns(records(chunks, list(MASTER_RENAMES), cr_ends=False), MASTER_RENAMES)
    typed = rows.select(
        "generation",
        "record_no",
        *[
            F.col(c).try_cast("bigint").alias(c) if c in ("customer_id", "age") else F.col(c)
            for c in MASTER_COLUMNS
        ],
    ).filter(F.col("customer_id").isNotNull())
    order = F.struct("generation", "record_no")
    latest = typed.groupBy("customer_id").agg(
        F.max_by(F.struct(*MASTER_COLUMNS[1:], "generation", "record_no"), order).alias("row")
    )
    return latest.select(
        "customer_id",
        *[F.col("row")[c].alias(c) for c in MASTER_COLUMNS[1:]],
        F.col("row.generation").alias("source_generation"),
        F.col("row.record_no").alias("source_record"),
    )


def master_upsert(spark: SparkSession, objects: DataFrame, table: str) -> DataFrame:
    """Merge the chunks into ``table`` by customer id and return its new contents.

    A row is replaced only by one from a later chunk (or a later record of the
    same chunk), so applying chunks again, or in any order, gives the same
    table. The merged state is checkpointed before it replaces the table,
    since a Parquet table cannot be overwritten while it is read.
    """
    session.checkpoint_root(spark)
    create_table(spark, table, MASTER_UPSERT_SCHEMA)
    # Two joins use the updates; stored, the bodies are parsed once.
    updates = master_updates(objects).checkpoint(eager=True)
    current = spark.table(table)
    keep = current.join(updates.select("customer_id", "source_generation", "source_record").alias("u"), "customer_id", "left")
    newer = F.struct(F.col("u.source_generation"), F.col("u.source_record")) > F.struct(
        current["source_generation"], current["source_record"]
    )
    unchanged = keep.filter(F.col("u.source_generation").isNull() | ~newer).select(current["*"])
    replaced = updates.join(current.select("customer_id", "source_generation", "source_record").alias("c"), "customer_id", "left")
    wins = replaced.filter(
        F.col("c.source_generation").isNull()
        | (F.struct(updates["source_generation"], updates["source_record"]) > F.struct(F.col("c.source_generation"), F.col("c.source_record")))
    ).select(updates["*"])
    merged = unchanged.unionByName(wins).checkpoint(eager=True)
    insert_into(merged, table, overwrite=True)
    return spark.table(table)


def master_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every master chunk into a fresh master table."""
    return master_upsert(spark, _objects(spark, tables_dir), session.fresh_table(spark, "customer_master_merged"))
