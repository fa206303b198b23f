"""DAU variants on a small dirty fixture that separates their rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool import session
from tidepool.plans import dau as D

DAY = "20240315"
USERS = [("u1", True), ("u2", False), ("u3", None), ("u4", True), ("u4", True), ("u5", True)]


def event_line(uid):
    # Made-up app event; the id may be absent (None) for the missing-id case.
    if uid is None:
        return '{"event_name":"screen_view"}'
    return '{"event_name":"screen_view","user_pseudo_id":"%s"}' % uid


def lines_df(spark, ids, day=DAY, extra=()):
    rows = [(f"data/events/{day}/f.json.gz", i, day, dt.datetime(2024, 3, 16, 1), event_line(u)) for i, u in enumerate(ids)]
    rows += [(f"data/events/{day}/g.json.gz", i, day, dt.datetime(2024, 3, 16, 1), l) for i, l in enumerate(extra)]
    return spark.createDataFrame(rows, "object_name string, line_no long, dt_folder string, landed_at timestamp_ntz, line string")


def users_df(spark, rows=USERS):
    return spark.createDataFrame(rows, "user_pseudo_id string, is_paid_user boolean")


def counts(df):
    r = df.collect()
    assert len(r) == 1
    return r[0]["paid_users"], r[0]["free_to_play_users"]


IDS = ["u1", "u1", "u2", "u3", "u4", "u9", None]


def test_dau_default_rules(spark):
    assert counts(D.dau(lines_df(spark, IDS), users_df(spark), DAY)) == (3, 1)


def test_strict_raises_on_unknown_and_null_ids(spark):
    with pytest.raises(Exception, match="no user row"):
        D.dau_strict(lines_df(spark, IDS), users_df(spark), DAY).collect()


def test_strict_counts_each_user_once_null_as_free(spark):
    ids = [i for i in IDS if i not in ("u9", None)]
    assert counts(D.dau_strict(lines_df(spark, ids), users_df(spark), DAY)) == (2, 2)


def test_strict_raises_on_blank_line(spark):
    df = lines_df(spark, ["u1"], extra=[""])
    with pytest.raises(Exception, match="not a JSON object"):
        D.dau_strict(df, users_df(spark), DAY).collect()


def test_strict_null_id_matches_null_user(spark):
    users = users_df(spark, USERS + [(None, False)])
    assert counts(D.dau_strict(lines_df(spark, ["u1", None]), users, DAY)) == (1, 1)


def test_by_user_type_sums_to_dau(spark):
    rows = {(r["is_paid_user"], r["users"]) for r in D.dau_by_user_type(lines_df(spark, IDS), users_df(spark), DAY).collect()}
    assert rows == {(True, 3), (False, 1)}


def test_no_events_gives_zeros(spark):
    empty = lines_df(spark, [], extra=["not json"])
    assert counts(D.dau(empty, users_df(spark), DAY)) == (0, 0)
    assert counts(D.dau_strict(lines_df(spark, []), users_df(spark), DAY)) == (0, 0)


def test_repeating_lines_and_repartitioning_change_nothing(spark):
    base = lines_df(spark, IDS)
    doubled = base.unionByName(base).repartition(7)
    assert counts(D.dau(doubled, users_df(spark), DAY)) == counts(D.dau(base, users_df(spark), DAY))


def test_case_and_space_count(spark):
    users = users_df(spark, [("u1", True), ("u1 ", False)])
    assert counts(D.dau(lines_df(spark, ["U1", "u1 "]), users, DAY)) == (0, 1)


def test_daily_equals_dau_per_day(spark):
    a = lines_df(spark, ["u1", "u2"], day="20240301")
    b = lines_df(spark, ["u1", "u4"], day="20240303")
    lines = a.unionByName(b)
    daily = {r["dt"]: (r["paid_users"], r["free_to_play_users"]) for r in D.dau_daily(spark, lines, users_df(spark), "2024-03-01", "2024-03-04").collect()}
    assert daily[dt.date(2024, 3, 1)] == counts(D.dau(lines, users_df(spark), "20240301"))
    assert daily[dt.date(2024, 3, 3)] == counts(D.dau(lines, users_df(spark), "20240303"))
    assert daily[dt.date(2024, 3, 2)] == (0, 0) and daily[dt.date(2024, 3, 4)] == (0, 0)
    assert daily[dt.date(2024, 3, 3)] == (3, 0)


def test_schedule_replay_counts_only_landed_lines(spark):
    early = spark.createDataFrame(
        [("f1", 0, DAY, dt.datetime(2024, 3, 16, 1), event_line("u1")), ("f2", 0, DAY, dt.datetime(2024, 3, 18, 1), event_line("u2"))],
        "object_name string, line_no long, dt_folder string, landed_at timestamp_ntz, line string",
    )
    runs = spark.createDataFrame(
        [
            (1, dt.date(2024, 3, 15), 1, dt.datetime(2024, 3, 16, 17), "success", "scheduled"),
            (2, dt.date(2024, 3, 15), 1, dt.datetime(2024, 3, 19, 17), "success", "manual"),
            (3, dt.date(2024, 3, 15), 1, dt.datetime(2024, 3, 20, 17), "failed", "manual"),
        ],
        "run_id long, logical_date date, try_number long, started_at timestamp_ntz, state string, run_type string",
    )
    replay = {r["run_id"]: (r["paid_users"], r["free_to_play_users"]) for r in D.dau_schedule_replay(early, users_df(spark), runs).collect()}
    assert replay == {1: (1, 0), 2: (1, 1)}
    final = D.dau_rerun_overwrite(early, users_df(spark), runs).collect()
    assert [(r["last_run_id"], r["paid_users"], r["free_to_play_users"]) for r in final] == [(2, 1, 1)]
    late = D.dau_late_refresh(early, users_df(spark), runs.filter(F.col("run_id") == 1)).collect()
    assert [(r["late_files"], r["paid_users"], r["free_to_play_users"]) for r in late] == [(1, 1, 1)]


def test_appended_rows_of_a_day_keep_the_run_order(spark):
    table = session.fresh_table(spark, "dau_order")
    day = dt.date(2024, 3, 15)
    rows = [(day, n, 0, (n * 7) % 20) for n in range(20)]
    runs = spark.createDataFrame(rows, "dt date, paid_users long, free_to_play_users long, started int").repartition(5)
    D.append_dau(spark, runs, table, order="started")
    written = [r["paid_users"] for r in spark.table(table).collect()]
    assert written == [r[1] for r in sorted(rows, key=lambda r: r[3])]


def test_dau_job_appends_and_raises_on_missing_folder(spark, small):
    first = D.dau_job(spark, small).collect()
    assert len(first) == 1 and first[0]["dt"] == dt.date(2024, 3, 15)
    with pytest.raises(FileNotFoundError):
        D.dau_job(spark, small, day="20240401")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_within_five_percent(spark, data_root, sf):
    from tidepool.sources.events import day_active_pairs
    from tidepool.tables import load

    tables = f"{data_root}/{sf}"
    lines, users = load(spark, tables, "event_lines"), load(spark, tables, "app_users")
    approx = {r["dt"]: r for r in D.approx_dau(lines, users).collect()}
    flags = {}
    for r in users.collect():
        if r["user_pseudo_id"] is not None and r["is_paid_user"] is not None:
            flags.setdefault(r["user_pseudo_id"], set()).add(r["is_paid_user"])
    exact = {}
    for r in day_active_pairs(lines).collect():
        day = dt.date(int(r["dt_folder"][:4]), int(r["dt_folder"][4:6]), int(r["dt_folder"][6:]))
        e = exact.setdefault(day, [0, 0, 0])
        e[0] += 1
        e[1] += True in flags.get(r["user_pseudo_id"], ())
        e[2] += False in flags.get(r["user_pseudo_id"], ())
    assert set(approx) == set(exact)
    for day, (active, paid, free) in exact.items():
        got = approx[day]
        for estimate, value in ((got["active_users"], active), (got["paid_users"], paid), (got["free_users"], free)):
            assert abs(estimate - value) <= 0.05 * value


def test_weekly_active_users_within_five_percent(spark, data_root):
    sf = f"{data_root}/sf0.01"
    from tidepool.tables import load
    from tidepool.sources.events import day_active_pairs

    lines, users = load(spark, sf, "event_lines"), load(spark, sf, "app_users")
    est = {r["dt"]: r["active_users_7d"] for r in D.weekly_active_users(lines, users).collect()}
    pairs = [(r["dt_folder"], r["user_pseudo_id"]) for r in day_active_pairs(lines).collect()]
    by_day = {}
    for folder, uid in pairs:
        day = dt.date(int(folder[:4]), int(folder[4:6]), int(folder[6:]))
        by_day.setdefault(day, set()).add(uid)
    assert set(est) == set(by_day)
    for day in by_day:
        exact = set().union(*[by_day.get(day - dt.timedelta(days=k), set()) for k in range(7)])
        assert abs(est[day] - len(exact)) <= 0.05 * len(exact)


def test_approx_mau_within_five_percent(spark, data_root):
    import json

    from tidepool.tables import load

    lines = load(spark, f"{data_root}/sf0.01", "event_lines")
    exact = {}
    for r in lines.select("line").collect():
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(obj, dict) and obj.get("user_pseudo_id") is not None:
            exact.setdefault(obj.get("platform"), set()).add(str(obj["user_pseudo_id"]))
    got = {r["platform"]: r["active_users"] for r in D.approx_mau(lines).collect()}
    assert set(got) == set(exact)
    for platform, ids in exact.items():
        assert abs(got[platform] - len(ids)) <= 0.05 * len(ids)
