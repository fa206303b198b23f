import datetime as dt

import pytest

from tidepool import session
from tidepool.sinks.files import read_written_csv, read_written_lines, write_csv, write_lines
from tidepool.sinks.tables import append_table, create_table_from, replace_table


def test_append_rejects_null_and_adds_nothing(spark):
    table = session.fresh_table(spark, "runs")
    good = spark.createDataFrame([(1, dt.date(2024, 3, 1), "success")], "run_id long, logical_date date, state string")
    append_table(good, table, required=["run_id", "logical_date", "state"])
    bad = spark.createDataFrame([(2, dt.date(2024, 3, 2), "ok"), (3, None, "ok")], "run_id long, logical_date date, state string")
    with pytest.raises(Exception, match="NULL in required column logical_date"):
        append_table(bad, table, required=["run_id", "logical_date", "state"])
    assert [r["run_id"] for r in spark.table(table).collect()] == [1]


def test_create_fails_when_exists_and_replace_swaps_schema(spark):
    table = session.fresh_table(spark, "t")
    a = spark.createDataFrame([(1,)], "a int")
    create_table_from(a, table)
    with pytest.raises(Exception):
        create_table_from(spark.createDataFrame([(2,)], "a int"), table)
    assert [r["a"] for r in spark.table(table).collect()] == [1]
    replace_table(spark.createDataFrame([("x", True)], "b string, c boolean"), table)
    assert spark.table(table).columns == ["b", "c"]


def test_text_and_csv_round_trip_odd_values(spark):
    # Made-up values with spaces, quotes, commas, a carriage return and NULLs.
    rows = [(" lead", "a,\"b\"", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)), ("x\ry", None, None), ("", "日本", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "s string, t string, ts timestamp_ntz")
    text_dir = session.scratch_path(spark, "t")
    write_lines(df.filter("s != ''"), text_dir, column="s")
    assert sorted(r["value"] for r in read_written_lines(spark, text_dir).collect()) == sorted([" lead", "x\ry"])
    csv_dir = session.scratch_path(spark, "c")
    write_csv(df, csv_dir)
    write_csv(df, csv_dir)
    back = sorted(read_written_csv(spark, csv_dir, df.schema).collect(), key=str)
    want = sorted([(" lead", "a,\"b\"", rows[0][2]), ("x\ry", None, None), ("", "日本", dt.datetime(2024, 1, 1))], key=str)
    assert [tuple(r) for r in back] == want
