"""File sources: gzip NDJSON day folders, multi-line and Shift-JIS CSV, skipped rows."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tidepool import session
from tidepool.plans import dau
from tidepool.sinks.tables import create_or_replace_table
from tidepool.sources.events import event_day_file_lines, read_event_day_files
from tidepool.sources.files import read_csv, read_csv_encoded, read_csv_skip_rows, read_lines


def local_dir(spark, purpose):
    path = session.scratch_path(spark, purpose)
    local = path.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    return local


def test_event_day_folder(spark):
    root = local_dir(spark, "events")
    os.makedirs(f"{root}/20240315")
    # Made-up events, one of them truncated.
    body = '{"user_pseudo_id":"a","event_timestamp":1}\n{"user_pseudo_id":"b"\n{"user_pseudo_id":"c"}\n'
    with gzip.open(f"{root}/20240315/e_0.json.gz", "wt") as f:
        f.write(body)
    df = read_event_day_files(spark, root, "20240315")
    rows = sorted(df.select("user_pseudo_id", F.col("_corrupt_record").isNotNull().alias("bad")).collect(), key=str)
    assert [(r["user_pseudo_id"], r["bad"]) for r in rows] == sorted([("a", False), (None, True), ("c", False)], key=str)
    assert {r["dt"].isoformat() for r in df.select("dt").collect()} == {"2024-03-15"}
    with pytest.raises(Exception):
        read_event_day_files(spark, root, "20240316").collect()
    with pytest.raises(Exception):
        read_event_day_files(spark, root, "20240315", mode="FAILFAST").collect()


def test_multiline_and_shift_jis_csv(spark):
    root = local_dir(spark, "csv")
    with open(f"{root}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,text\n1,"two\nlines, ""quoted"""\n2,back\\slash\n')
    rows = read_csv(spark, f"{root}/a.csv", schema="id BIGINT, text STRING").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'two\nlines, "quoted"'), (2, "back\\slash")]
    with open(f"{root}/m.csv", "wb") as f:
        f.write("顧客 Id,名前\r\n1,表ソ能\r\n".encode("shift_jis"))
    sj = read_csv_encoded(spark, f"{root}/m.csv", schema="id BIGINT, name STRING").collect()
    assert [tuple(r) for r in sj] == [(1, "表ソ能")]


def test_skip_rows_per_file(spark):
    root = local_dir(spark, "skip")
    for name in ("a", "b"):
        with open(f"{root}/{name}.csv", "w") as f:
            f.write(f"title {name}\nk,v\n{name}1,1\n{name}2,2\n")
    rows = read_csv_skip_rows(spark, root, skip=2, n_fields=2).collect()
    assert sorted((r["c1"], r["c2"]) for r in rows) == [("a1", "1"), ("a2", "2"), ("b1", "1"), ("b2", "2")]


def test_read_lines_keeps_empty_and_unterminated(spark):
    root = local_dir(spark, "lines")
    with open(f"{root}/s.txt", "w") as f:
        f.write("tyomotyonmo\naaaaaa\n\niiiiiiiiiiii")
    assert [r["value"] for r in read_lines(spark, root).collect()] == ["tyomotyonmo", "aaaaaa", "", "iiiiiiiiiiii"]


def test_create_or_replace_resets_table(spark):
    table = session.fresh_table(spark, "by_type")
    create_or_replace_table(spark, table, "dt STRING NOT NULL, is_paid_user BOOLEAN NOT NULL, users BIGINT NOT NULL")
    spark.createDataFrame([("2024-03-15", True, 3)], "dt string, is_paid_user boolean, users long").write.insertInto(table)
    create_or_replace_table(spark, table, "dt STRING NOT NULL, is_paid_user BOOLEAN NOT NULL, users BIGINT NOT NULL")
    assert spark.table(table).count() == 0


def test_daily_users_from_day_files(spark):
    root = local_dir(spark, "events")
    os.makedirs(f"{root}/20240315")
    # Made-up events of two users, one of them paid.
    with gzip.open(f"{root}/20240315/e_0.json.gz", "wt") as f:
        f.write('{"user_pseudo_id":"a"}\n{"user_pseudo_id":"b"}\n{"user_pseudo_id":"a"}\n')
    users = spark.createDataFrame([("a", True), ("b", False), ("c", True)], "user_pseudo_id string, is_paid_user boolean")
    row = dau.dau(event_day_file_lines(spark, root, "20240315"), users, "20240315").first()
    assert (row["paid_users"], row["free_to_play_users"]) == (1, 1)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        event_day_file_lines(spark, root, "20240316").collect()


def test_a_named_database_lasts(spark):
    with session.scoped_conf(spark, {"spark.tidepool.database": "default"}):
        assert session.work_database(spark) == "default"


def test_undecodable_bytes_raise(spark, tmp_path):
    # Made up: one lead byte without its second byte, in a text or in a number.
    header = "名前,年齢\n".encode("shift_jis")
    (tmp_path / "good.csv").write_bytes(header + "表,7\nソ,x\n".encode("shift_jis"))
    (tmp_path / "text.csv").write_bytes(header + b"a,1\nb\x81,2\n")
    (tmp_path / "number.csv").write_bytes(header + b"a,1\nb,2\x81\n")
    schema = "name string, age int"
    for kind in (None, schema):
        rows = read_csv_encoded(spark, str(tmp_path / "good.csv"), schema=kind)
        assert len(rows.columns) == 2
        assert [r[0] for r in rows.collect()] == ["表", "ソ"]
        for name in ("text.csv", "number.csv"):
            with pytest.raises(Exception, match="does not decode"):
                read_csv_encoded(spark, str(tmp_path / name), schema=kind).count()
