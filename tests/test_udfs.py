"""Hosts of opaque Python logic equal their Column-expression twins, on empty input too."""

import os

from pyspark.sql import functions as F

from tidepool.operators.aggregates import count_truthy
from tidepool.operators.udfs import combine, filter_rows, flat_map_rows, log_rows, map_rows, observe_rows, run_observed
from tidepool.plans.lines import rewrite_lines, rewrite_generator, add_suffix, suffix_lines
from tidepool.plans.users import PaidFreeCounter, is_paid

LINES = ["abc", "", "xyz", "日本", "A only"]


def test_map_and_flat_map_equal_expressions(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "value string")
    assert sorted(map_rows(df, add_suffix, "value").collect()) == sorted(suffix_lines(df).collect())
    assert sorted(flat_map_rows(df, rewrite_generator, "value").collect()) == sorted(rewrite_lines(df).collect())
    empty = df.limit(0)
    assert map_rows(empty, add_suffix, "value").count() == 0
    assert flat_map_rows(empty, rewrite_generator, "value").count() == 0


def test_flat_map_may_yield_nothing(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "value string")
    out = flat_map_rows(df, lambda v: [v] * (len(v) % 2), "value").collect()
    assert sorted(r["value"] for r in out) == sorted(v for v in LINES if len(v) % 2)


def test_filter_rows_equals_filter(spark):
    df = spark.createDataFrame([("a", True), ("b", False), ("c", None), ("a", True)], "user_pseudo_id string, is_paid_user boolean")
    assert sorted(filter_rows(df, is_paid).collect()) == sorted(df.filter(F.col("is_paid_user")).collect())
    assert filter_rows(df.limit(0), is_paid).count() == 0


def test_combine_equals_count_truthy_for_any_split(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,), (None,)] * 7, "is_paid_user boolean")
    want = tuple(count_truthy(df).collect()[0])
    for parts in (1, 3, 11):
        got = combine(df.repartition(parts), "is_paid_user", PaidFreeCounter(), "paid_users bigint, free_to_play_users bigint")
        assert tuple(got.collect()[0]) == want
    empty = combine(df.limit(0), "is_paid_user", PaidFreeCounter(), "paid_users bigint, free_to_play_users bigint")
    assert tuple(empty.collect()[0]) == (0, 0)


def test_observe_reports_row_count_once(spark):
    seen = []
    df = spark.createDataFrame([(i,) for i in range(13)], "x int")
    observed, obs = observe_rows(df, name="t", report=seen.append)
    assert observed.count() == 13
    assert obs.get["rows"] == 13
    import time

    for _ in range(50):
        if seen:
            break
        time.sleep(0.1)
    assert seen == [13]


def test_each_observed_run_is_reported(spark):
    seen = []
    df = spark.range(13)
    assert run_observed(df, lambda d: d.count(), report=seen.append) == 13
    assert len(run_observed(df, lambda d: d.collect(), report=seen.append)) == 13
    run_observed(df.limit(0), lambda d: d.collect(), report=seen.append)
    assert seen == [13, 13, 0]


def test_rows_are_logged_outside_the_driver(spark, tmp_path):
    def emit(message):
        with open(tmp_path / str(os.getpid()), "a") as f:
            f.write(message + "\n")

    log_rows(spark.range(4), "row", emit)
    written = {int(p.name): p.read_text() for p in tmp_path.iterdir()}
    assert os.getpid() not in written
    assert sorted("".join(written.values()).split("\n"))[1:] == [f"row: {{'id': {i}}}" for i in range(4)]
