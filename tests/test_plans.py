"""Plan checks and properties of the DAU pipelines."""

import contextlib
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.plans import dau as D
from tidepool.tables import load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dau_pipelines_have_no_python_and_push_the_day_filter(spark, small):
    lines, users, runs = (load(spark, small, t) for t in ("event_lines", "app_users", "run_requests"))
    plans = [
        D.dau(lines, users, "20240315"),
        D.dau_strict(lines, users, "20240315"),
        D.dau_daily(spark, lines, users, "2024-03-01", "2024-03-31"),
        D.dau_by_user_type(lines, users, "20240315"),
        D.dau_schedule_replay(lines, users, runs),
        D.dau_late_refresh(lines, users, runs),
        D.approx_dau(lines, users),
        D.approx_mau(lines),
    ]
    for df in plans:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EqualTo(dt_folder,20240315)" in plan_text(plans[0])


IDS = st.lists(st.sampled_from(["a", "b", "c", "B", "c ", None]), max_size=25)
USERS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "B", "d", None]), st.sampled_from([True, False, None])), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(ids=IDS, users=USERS)
def test_dau_matches_brute_force(spark, ids, users):
    # Made-up lines: an id, an absent id, or junk in place of a line.
    lines = [
        ("f", i, "20240315", dt.datetime(2024, 3, 16), '{"user_pseudo_id":"%s"}' % u if u else '{"x":1}')
        for i, u in enumerate(ids)
    ]
    lines.append(("f", len(ids), "20240315", dt.datetime(2024, 3, 16), '{"user_pseudo_id":"a"'))
    ldf = spark.createDataFrame(lines, "object_name string, line_no long, dt_folder string, landed_at timestamp_ntz, line string")
    udf = spark.createDataFrame(users, "user_pseudo_id string, is_paid_user boolean")
    active = {u for u in ids if u}
    paid = sum(1 for u, f in users if u in active and f is True)
    free = sum(1 for u, f in users if u in active and f is False)
    row = D.dau(ldf, udf, "20240315").collect()[0]
    assert (row["paid_users"], row["free_to_play_users"]) == (paid, free)
    long = {r["is_paid_user"]: r["users"] for r in D.dau_by_user_type(ldf, udf, "20240315").collect()}
    assert sum(long.values()) == paid + free


CLEAN_IDS = st.lists(st.sampled_from(["a", "b", "c", "d"]), min_size=1, max_size=20)
FLAGS = st.fixed_dictionaries({k: st.booleans() for k in ["a", "b", "c", "d"]})


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ids=CLEAN_IDS, flags=FLAGS)
def test_variants_agree_on_clean_data(spark, ids, flags):
    # Made-up clean day: every id known once, no NULL flag, no bad line.
    lines = [("f", i, "20240315", dt.datetime(2024, 3, 16), '{"user_pseudo_id":"%s"}' % u) for i, u in enumerate(ids)]
    ldf = spark.createDataFrame(lines, "object_name string, line_no long, dt_folder string, landed_at timestamp_ntz, line string")
    udf = spark.createDataFrame(list(flags.items()), "user_pseudo_id string, is_paid_user boolean")
    default = tuple(D.dau(ldf, udf, "20240315").collect()[0])
    strict = tuple(D.dau_strict(ldf, udf, "20240315").collect()[0])
    from tidepool import session

    staged = tuple(D.dau_staged_sql(spark, ldf, udf, "20240315", session.fresh_table(spark, "dau")).collect()[0])
    assert default == strict == staged


def test_bucketed_user_counts_skip_the_user_shuffle(spark, small):
    from tidepool import session

    lines, users = load(spark, small, "event_lines"), load(spark, small, "app_users")
    table = session.fresh_table(spark, "user_counts")
    D.build_user_counts(spark, users, table)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with_table = D.dau(lines, None, "20240315", user_counts=spark.table(table))
        assert tuple(with_table.collect()[0]) == tuple(D.dau(lines, users, "20240315").collect()[0])
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            with_table.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree = out.getvalue().split("== Initial Plan ==")[0].splitlines()
    scan = next(i for i, line in enumerate(tree) if "FileScan" in line and table.split(".")[-1] in line)
    depth = len(tree[scan]) - len(tree[scan].lstrip(" :+-"))
    path = []
    for line in reversed(tree[:scan]):
        d = len(line) - len(line.lstrip(" :+-"))
        if d < depth:
            path.append(line.strip(" :+-"))
            depth = d
            if line.strip(" :+-").startswith("*") and "SortMergeJoin" in line:
                break
    assert any("SortMergeJoin" in p for p in path), path
    assert not any("Exchange" in p for p in path[: [i for i, p in enumerate(path) if "SortMergeJoin" in p][0]]), path


def simple_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
