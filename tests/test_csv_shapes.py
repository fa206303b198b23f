"""CSV objects of unusual shape: every record must come back in its own columns."""

import datetime as dt

import pytest

from tidepool import session
from tidepool.plans import drops
from tidepool.sources.objects import LANDED_SCHEMA
from tidepool.tables import load


def landed(spark, bucket, name, text, charset="utf-8"):
    body = text.encode(charset)
    row = (1, bucket, name, "text/csv", len(body), dt.datetime(2024, 3, 1), bytearray(body))
    return spark.createDataFrame([row], LANDED_SCHEMA)


def test_empty_fields_keep_their_place(spark):
    # Made up: an empty header name and an empty middle value.
    objects = landed(spark, "sjis-drop", "uploads/a.csv", "a,,c\r\n1,,3\r\n1,2,3\r\n", "shift_jis")
    recs, _ = drops.transcode_records(objects)
    lines = [r["line"] for r in drops.render_transcoded(recs).orderBy("line_index").collect()]
    assert lines == [",a,,c", "0,1,,3", "1,1,2,3"]


def test_blank_title_line_counts_as_a_skipped_record(spark):
    objects = landed(spark, "etl-import", "transfer/a.csv", "\nk,v\n1,a\n\n2,b\n")
    rows = drops.skipped_rows(objects, 2, 2).orderBy("record_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, "1", "a"), (1, "2", "b")]


def test_columns_are_found_by_header(spark):
    columns = drops.COMMENT_COLUMNS
    values = {c: "" for c in columns} | {"by": "ann", "id": "7", "text": "hello"}
    orders = columns, columns[::-1]
    texts = [",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n" for order in orders]
    straight, turned = (
        [tuple(r) for r in drops.read_csv_objects(landed(spark, "app-drop-in", "in1/a.csv", t)).collect()] for t in texts
    )
    assert straight == turned
    names = list(drops.MASTER_RENAMES)
    names[:2] = names[1::-1]
    text = ",".join(names) + "\r\n" + ",".join(["山田", "12", "男", "", "", "", "", "", "", ""]) + "\r\n"
    row = drops.master_rows(landed(spark, "etl-import", "master/a.csv", text, "shift_jis")).first()
    assert (row["customer_id"], row["name"]) == (12, "山田")


def test_building_a_csv_query_runs_no_job(spark, small):
    objects = load(spark, small, "landed_objects")
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building")
    drops.read_csv_objects(objects)
    jobs = status.getJobIdsForGroup("build-only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs


def test_unreadable_typed_values_raise_and_append_nothing(spark):
    table = session.fresh_table(spark, "typed")
    spark.sql(f"CREATE TABLE {table} (k STRING, v BIGINT) USING parquet")
    good = landed(spark, "etl-import", "transfer/a.csv", "title\nk,v\na,1\nb,\n")
    assert drops.transfer_csv_to_table(spark, good, table).count() == 2
    bad = landed(spark, "etl-import", "transfer/a.csv", "title\nk,v\na,1\nb,one\n")
    with pytest.raises(Exception, match="v is not a bigint: one"):
        drops.transfer_csv_to_table(spark, bad, table)
    assert spark.table(table).count() == 2
