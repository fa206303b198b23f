"""Event files, till exports, request backlog, onboarding and churn against plain Python."""

import datetime as dt
import gzip
import json
import math
from collections import Counter, defaultdict

import pytest

from tidepool import session
from tidepool.plans import churn, engagement, event_files, requests, sales
from tidepool.sources.event_files import is_whole, read_event_files
from tidepool.tables import load


def one_object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def day(folder):
    return dt.datetime.strptime(folder, "%Y%m%d").date()


def file_events(spark, tables):
    for row in load(spark, tables, "event_files").collect():
        folder = row["object_name"].split("/")[-2]
        try:
            text = gzip.decompress(bytes(row["body"])).decode()
        except (EOFError, OSError):
            yield folder, None
            continue
        yield folder, [e for e in map(one_object, text.split("\n")) if e is not None]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_dau_from_files(spark, request, tables):
    tables = request.getfixturevalue(tables)
    ids, damaged = defaultdict(set), Counter()
    for folder, events in file_events(spark, tables):
        damaged[folder] += events is None
        ids[folder] |= {e["user_pseudo_id"] for e in events or () if e.get("user_pseudo_id") is not None}
    flags = Counter((r["user_pseudo_id"], r["is_paid_user"]) for r in load(spark, tables, "app_users").collect())
    want = {
        (day(f), sum(flags[i, True] for i in ids[f]), sum(flags[i, False] for i in ids[f]), n)
        for f, n in damaged.items()
    }
    before = spark.catalog.tableExists(f"{session.work_database(spark)}.dau")
    assert {tuple(r) for r in event_files.dau_from_files_job(spark, tables).collect()} == want
    assert before or spark.table(f"{session.work_database(spark)}.dau").count() == len(want)


def test_files_on_disk(spark, tmp_path):
    # Made up: two gzip members back to back and a file cut short.
    line = lambda user: gzip.compress(json.dumps({"user_pseudo_id": user}).encode() + b"\n")
    folder = tmp_path / "20240301"
    folder.mkdir()
    (folder / "a.json.gz").write_bytes(line("a") + line("b"))
    (folder / "b.json.gz").write_bytes(line("c")[:-6])
    assert not is_whole(line("a") + b"junk") and not is_whole(b"")
    users = spark.createDataFrame([("a", True), ("b", False), ("b", False), ("c", True)], "user_pseudo_id string, is_paid_user boolean")
    seen = event_files.ids_and_damage(read_event_files(spark, str(tmp_path)))
    assert [tuple(r) for r in event_files.dau_of_files(seen, users).collect()] == [(dt.date(2024, 3, 1), 1, 2, 1)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_session_lengths(spark, request, tables):
    tables = request.getfixturevalue(tables)
    starts, ends = defaultdict(list), defaultdict(list)
    for folder, events in file_events(spark, tables):
        for e in events or ():
            params = e.get("event_params") or {}
            key = (e.get("user_pseudo_id"), e.get("platform"), params.get("ga_session_id"))
            if key[0] is None or key[2] is None or e.get("event_timestamp") is None:
                continue
            at = int(e["event_timestamp"])
            if e.get("event_name") == "session_start":
                starts[key].append((at, folder))
            elif e.get("event_name") == "user_engagement":
                ends[key].append(at)
    groups = defaultdict(list)
    for key, found in starts.items():
        length = max(0, max(ends[key], default=0) - min(found)[0])
        groups[day(min(f for _, f in found)), key[1]].append(length / 1e6)
    got = {(r[0], r[1]): tuple(r)[2:] for r in event_files.session_lengths_job(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, lengths in groups.items():
        lengths.sort()
        at = lambda percent: lengths[math.ceil(len(lengths) * percent / 100) - 1]
        assert got[key] == pytest.approx((len(lengths), sum(lengths) / len(lengths), at(50), at(90), lengths[-1]))


def plain_sessions(spark, tables):
    """Start, length and views of every session."""
    starts, ends, views = defaultdict(list), defaultdict(list), defaultdict(set)
    for _, events in file_events(spark, tables):
        for e in events or ():
            params = e.get("event_params") or {}
            key = (e.get("user_pseudo_id"), e.get("platform"), params.get("ga_session_id"))
            if key[0] is None or key[2] is None or e.get("event_timestamp") is None:
                continue
            at = int(e["event_timestamp"])
            if e.get("event_name") == "session_start":
                starts[key].append(at)
            elif e.get("event_name") == "user_engagement":
                ends[key].append(at)
            elif e.get("event_name") == "screen_view" and params.get("firebase_screen") is not None:
                views[key].add((at, params["firebase_screen"]))
    return [(min(s), max(0, max(ends[key], default=0) - min(s)), sorted(views[key])) for key, s in starts.items()]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_concurrent_sessions(spark, request, tables):
    tables = request.getfixturevalue(tables)
    hour, moments = 3_600_000_000, Counter()
    for start, length, _ in plain_sessions(spark, tables):
        moments[start] += 1
        moments[start + length + 1] -= 1
    for h in range(min(moments) // hour, max(moments) // hour + 1):
        moments[h * hour] += 0
    open_now, peaks = 0, {}
    for at in sorted(moments):
        open_now += moments[at]
        if open_now > peaks.get(at // hour, (0,))[0]:
            peaks[at // hour] = (open_now, at)
    moment = lambda micros: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    want = {(moment(h * hour), n, moment(at)) for h, (n, at) in peaks.items()}
    assert {tuple(r) for r in event_files.concurrent_sessions_job(spark, tables).collect()} == want


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_screen_flow(spark, request, tables):
    tables = request.getfixturevalue(tables)
    moves, within = Counter(), Counter()
    for _, _, views in plain_sessions(spark, tables):
        screens = [None, *(screen for _, screen in views), None]
        found = Counter(zip(screens, screens[1:])) if views else {}
        moves.update(found)
        within.update(set(found))
    got = {(r[0], r[1]): (r[2], r[3]) for r in event_files.screen_flow_job(spark, tables).collect()}
    assert got == {pair: (n, within[pair]) for pair, n in moves.items()}


def split_records(text):
    """Records of a CSV in which a quote counts only at the start of a field."""
    records, fields, i = [], [], 0
    while i < len(text):
        value = ""
        if text[i] == '"':
            i += 1
            while i < len(text) and (text[i] != '"' or text[i : i + 2] == '""'):
                value += text[i]
                i += 2 if text[i] == '"' else 1
            i += 1
        while i < len(text) and text[i] not in ",\r\n":
            value += text[i]
            i += 1
        fields.append(value or None)
        if text[i : i + 1] == ",":
            i += 1
            if i < len(text):
                continue
            fields.append(None)
        if fields != [None]:
            records.append(fields)
        fields = []
        i += 2 if text[i : i + 2] == "\r\n" else 1
    return records


def plain_sales(spark, tables):
    latest = {}
    for row in load(spark, tables, "store_exports").collect():
        if row["name"] not in latest or latest[row["name"]]["generation"] < row["generation"]:
            latest[row["name"]] = row
    for row in latest.values():
        header, *records = split_records(bytes(row["body"]).decode("utf-8-sig"))
        for n, record in enumerate(records):
            found = dict(zip(header, record))
            values = [found.get(c) for c in sales.SALES_COLUMNS]
            try:
                values[1] = values[1] and dt.datetime.strptime(values[1], "%Y-%m-%d %H:%M:%S")
                for i in (2, 4, 5):
                    values[i] = None if values[i] is None else int(values[i])
            except ValueError:
                continue
            yield (row["generation"], n, *values)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_store_exports(spark, request, tables):
    tables = request.getfixturevalue(tables)
    want = set(plain_sales(spark, tables))
    got = [tuple(r) for r in sales.merge_store_exports_job(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want
    per_prefecture = sales.sales_by_prefecture_job(spark, tables).collect()
    assert sum(r["sales"] for r in per_prefecture) == len(want)
    assert sum(r["amount"] for r in per_prefecture) == sum(r[7] or 0 for r in want)
    assert sum(r["customers"] for r in per_prefecture) == len({r[4] for r in want} - {None})


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_customer_segments(spark, request, tables):
    tables = request.getfixturevalue(tables)
    customers = defaultdict(list)
    for row in plain_sales(spark, tables):
        if row[4] is not None:
            customers[row[4]].append(row)
    never = dt.datetime.min
    values = {
        c: (max(r[3] or never for r in rows), len(rows), sum(r[7] or 0 for r in rows)) for c, rows in customers.items()
    }
    columns = [sorted(v[i] for v in values.values()) for i in range(3)]
    score = lambda i, value: 1 + 5 * columns[i].index(value) // len(values)
    want = {(c, v[0] if v[0] != never else None, *v[1:], *(score(i, v[i]) for i in range(3))) for c, v in values.items()}
    assert {tuple(r) for r in sales.customer_segments_job(spark, tables).collect()} == want


def test_master_of_latest_record_decides(spark):
    # Made up: an id repeats, and a later chunk does not decode.
    chunk = lambda *rows: "\r\n".join(["都道府県,顧客 Id", *rows]).encode("shift_jis")
    bodies = [chunk("東京都,1", "大阪府,2", "京都府,1"), chunk(",2"), chunk("奈良県,1") + b"\r\n\x81"]
    rows = [(i, "etl-import", f"master/{i}.csv", "text/csv", 1, dt.datetime(2024, 3, 1), bytearray(b)) for i, b in enumerate(bodies)]
    objects = spark.createDataFrame(rows, "generation long, bucket string, name string, content_type string, size long, time_created timestamp_ntz, body binary")
    assert {tuple(r) for r in sales.customer_prefectures(objects).collect()} == {(1, "京都府"), (2, None)}


def test_request_backlog(spark, small):
    d = lambda n, hour=0: dt.datetime(2024, 3, n, hour)
    rows = [
        (1, 0, "a", d(1), d(9), d(2)),  # replaced by its later update
        (1, 1, "a", d(1), d(3), d(3)),
        (1, 2, "b", d(1, 5), None, None),
        (2, 0, "c", d(5), d(4), None),  # closed before it was created
        (2, 1, None, d(1), None, None),
        (2, 2, "d", None, d(7), None),
    ]
    schema = "generation long, record_no long, unique_key string, created_date timestamp_ntz, close_date timestamp_ntz, last_update_date timestamp_ntz"
    got = [tuple(r)[1:] for r in requests.request_backlog(spark.createDataFrame(rows, schema)).orderBy("dt").collect()]
    assert got == [(2, 0, 2), (0, 0, 2), (0, 1, 1), (0, 0, 1), (1, 1, 1)]
    assert requests.request_backlog(spark.createDataFrame([], schema)).count() == 0
    days = requests.request_backlog_job(spark, small).orderBy("dt").collect()
    for before, after in zip(days, days[1:]):
        assert after["dt"] - before["dt"] == dt.timedelta(days=1)
        assert after["open_at_end"] == before["open_at_end"] + after["created"] - after["closed"]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_onboarding_funnel(spark, request, tables):
    tables = request.getfixturevalue(tables)
    events = defaultdict(list)
    for row in load(spark, tables, "event_lines").select("dt_folder", "line").collect():
        e = one_object(row["line"]) if row["line"] else None
        if e and e.get("user_pseudo_id") is not None and e.get("event_timestamp") is not None:
            events[str(e["user_pseudo_id"]), e.get("event_name")].append((int(e["event_timestamp"]), row["dt_folder"]))
    want = defaultdict(lambda: [0, 0, 0])
    for (user, name), found in list(events.items()):
        if name == "first_open":
            start, folder = min(found)
            done = min((t for t, _ in events.get((user, "tutorial_complete"), ()) if t >= start), default=None)
            bought = done is not None and any(t >= done for t, _ in events.get((user, "purchase"), ()))
            for i, step in enumerate((True, done is not None, bought)):
                want[day(folder)][i] += step
    got = {r[0]: list(r)[1:] for r in engagement.onboarding_funnel_job(spark, tables).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_cohort_revenue(spark, request, tables):
    tables = request.getfixturevalue(tables)
    opens, purchases, last = {}, {}, ""
    for row in load(spark, tables, "event_lines").select("dt_folder", "line").collect():
        folder, last = row["dt_folder"], max(last, row["dt_folder"])
        e = one_object(row["line"]) if row["line"] else None
        if not e or e.get("user_pseudo_id") is None or e.get("event_timestamp") is None:
            continue
        user, at, params = str(e["user_pseudo_id"]), int(e["event_timestamp"]), e.get("event_params") or {}
        if e.get("event_name") == "first_open":
            opens[user] = min(opens.get(user, (at, folder)), (at, folder))
        elif e.get("event_name") == "purchase" and params.get("currency") == "JPY" and type(params.get("value")) in (int, float):
            purchases[row["line"]] = (user, at, params["value"], min(folder, purchases.get(row["line"], (0, 0, 0, folder))[3]))
    want = {}
    for dt_ in {folder for _, folder in opens.values()}:
        users = {user for user, (_, folder) in opens.items() if folder == dt_}
        own = [(u, max(0, (day(f) - day(dt_)).days), v) for u, at, v, f in purchases.values() if u in users and at >= opens[u][0]]
        for age in range((day(last) - day(dt_)).days + 1):
            by_then = [(u, v) for u, a, v in own if a <= age]
            want[day(dt_), age] = (len(users), len({u for u, _ in by_then}), pytest.approx(sum(v for _, v in by_then)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in engagement.cohort_revenue_job(spark, tables).collect()}
    assert got == want


def test_churn_risk_ranks_leavers_first_and_reads_no_later_day(spark, data_root):
    lines = load(spark, f"{data_root}/sf0.01", "event_lines")
    scores = {r[0]: r[1] for r in churn.churn_risk(lines, "20240323").collect()}
    assert scores == pytest.approx({r[0]: r[1] for r in churn.churn_risk(lines.where("dt_folder <= '20240323'"), "20240323").collect()})
    active = {r[0] for r in churn.user_days(lines.where("dt_folder > '20240323'"), "20240330").collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    ranked = sorted((s, user not in active) for user, s in scores.items())
    stayed = wins = 0
    for _, left in ranked:
        stayed += not left
        wins += stayed * left
    pairs = stayed * (len(ranked) - stayed)
    assert wins / pairs > 0.8


def test_churn_risk_without_history(spark):
    line = json.dumps({"user_pseudo_id": "a"})
    lines = spark.createDataFrame([("20240323", line), ("20240323", "")], "dt_folder string, line string")
    assert [tuple(r) for r in churn.churn_risk(lines, "20240323").collect()] == [("a", 0.5)]
