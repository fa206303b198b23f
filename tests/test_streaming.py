"""Streaming jobs: each arrival processed once across stops and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool import session
from tidepool.plans import dau as D
from tidepool.sources.objects import LANDED_SCHEMA
from tidepool.streaming import arrivals, live_dau
from tidepool.tables import load


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def obj(g, body):
    return (g, "app-drop-in", f"text/n{g}.txt", "text/plain", len(body), dt.datetime(2024, 3, 1, g), bytearray(body))


def test_ingest_exactly_once_across_restarts(spark):
    src = session.scratch_path(spark, "landing")
    out = session.scratch_path(spark, "ingested")
    ck = session.scratch_path(spark, "ingest_ck")
    land(spark, src, [obj(1, b"a\r\nb"), obj(2, b"")], "n1")
    arrivals.ingest_on_arrival(spark, src, out, ck)
    land(spark, src, [obj(3, b"x\ry\n"), obj(4, b"\n\n")], "n2")
    arrivals.ingest_on_arrival(spark, src, out, ck)
    arrivals.ingest_on_arrival(spark, src, out, ck)
    got = sorted((r["generation"], r["lines"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, 2), (2, 0), (3, 2), (4, 2)]


def test_arrival_jobs_resume(spark, small):
    places = [session.scratch_path(spark, purpose) for purpose in ("out", "resume")]
    first = arrivals.ingest_on_arrival_job(spark, small, *places).count()
    assert arrivals.ingest_on_arrival_job(spark, small, *places).count() == first > 0
    places = [session.scratch_path(spark, purpose) for purpose in ("out", "resume")]
    first = arrivals.enrich_csv_job(spark, small, *places).count()
    assert arrivals.enrich_csv_job(spark, small, *places).count() == first > 0


@pytest.mark.parametrize("job", [arrivals.enrich_csv_job, arrivals.enrich_csv_to_table_job, arrivals.ingest_on_arrival_job, arrivals.transcode_and_trim_job])
def test_arrivals_may_lie_in_many_files(spark, small, job):
    """A table's folder may hold any number of Parquet files, whatever their names."""
    folder = session.scratch_path(spark, "tables")
    load(spark, small, "landed_objects").repartition(3).write.parquet(f"{folder}/landed_objects.parquet")
    got = [sorted(map(tuple, job(spark, tables).collect()), key=str) for tables in (small, folder)]
    assert got[0] == got[1] != []


def test_live_dau_job_resumes(spark, small):
    places = [session.fresh_table(spark, "active"), session.fresh_table(spark, "dau_live"), session.scratch_path(spark, "resume")]
    first = sorted(live_dau.dau_streaming_job(spark, small, *places).collect())
    ids = spark.table(places[0]).count()
    assert sorted(live_dau.dau_streaming_job(spark, small, *places).collect()) == first
    assert spark.table(places[0]).count() == ids > 0


def test_live_dau_counts_lines_of_many_files(spark, small):
    folder = session.scratch_path(spark, "tables")
    for name in ("event_lines", "app_users"):
        load(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = [sorted(live_dau.dau_streaming_job(spark, tables, dau_table=session.fresh_table(spark, "dau_live")).collect()) for tables in (small, folder)]
    assert got[0] == got[1] != []


def test_output_inside_the_watched_folder_is_refused(spark, small):
    with pytest.raises(ValueError):
        arrivals.enrich_csv(spark, small, f"{small}/out", session.scratch_path(spark, "refused"))


def test_live_dau_equals_batch_dau_with_late_and_repeated_files(spark, small):
    lines = load(spark, small, "event_lines")
    users = load(spark, small, "app_users")
    src = session.scratch_path(spark, "line_landing")
    ck = session.scratch_path(spark, "line_ck")
    active = session.fresh_table(spark, "active")
    table = session.fresh_table(spark, "dau_live")
    cut = dt.datetime(2024, 3, 16)
    lines.filter(F.col("landed_at") < cut).write.parquet(f"{src}/part1")
    live_dau.dau_streaming(spark, src, users, active, table, ck)
    lines.filter(F.col("landed_at") >= cut).write.parquet(f"{src}/part2")
    lines.filter(F.col("dt_folder") == "20240305").write.parquet(f"{src}/repeat")
    live_dau.dau_streaming(spark, src, users, active, table, ck)
    live = {r["dt"]: (r["paid_users"], r["free_to_play_users"]) for r in spark.table(table).collect()}
    daily = {r["dt"]: (r["paid_users"], r["free_to_play_users"]) for r in D.dau_daily(spark, lines, users, "2024-03-01", "2024-03-30").collect()}
    assert live == daily


def test_enrich_to_table_exactly_once_across_restarts(spark):
    from tidepool.plans.drops import read_enriched_csv

    header = "by,score,time,title,type,url,text,parent,deleted,dead,descendants,id,ranking\n"

    def drop(g, name, rows):
        body = (header + "".join(f"u{g}{i},,{i},,comment,,\"t {i}, x\",0,,,,{g}{i},\n" for i in range(rows))).encode()
        return (g, "app-drop-in", name, "text/csv", len(body), dt.datetime(2024, 3, 1, g), bytearray(body))

    src = session.scratch_path(spark, "csv_landing")
    out = session.scratch_path(spark, "csv_out")
    ck = session.scratch_path(spark, "csv_ck")
    table = session.fresh_table(spark, "enriched")
    land(spark, src, [drop(1, "in1/a.csv", 2), drop(2, "in10/b.csv", 3)], "n1")
    arrivals.enrich_csv_to_table(spark, src, out, table, ck)
    land(spark, src, [drop(3, "in1/a.csv", 1)], "n2")
    arrivals.enrich_csv_to_table(spark, src, out, table, ck)
    arrivals.enrich_csv_to_table(spark, src, out, table, ck)
    rows = sorted((r["generation"], r["record_no"], r["tag"]) for r in spark.table(table).collect())
    assert rows == [(1, 0, "landed"), (1, 1, "landed"), (3, 0, "landed")]
    back = sorted((r["generation"], r["record_no"]) for r in read_enriched_csv(spark, out).collect())
    assert back == [(1, 0), (1, 1), (3, 0)]


def test_output_inside_input_is_refused(spark):
    import pytest

    src = session.scratch_path(spark, "watched")
    with pytest.raises(ValueError):
        arrivals.transcode_and_trim(spark, src, f"{src}/out", session.scratch_path(spark, "ck"))
