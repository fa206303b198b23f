"""File-drop jobs against a brute-force Python reading of the same object bytes."""

import csv
import datetime as dt
import io

import pytest

from tidepool import session
from tidepool.plans import drops, sales
from tidepool.sources.objects import LANDED_SCHEMA
from tidepool.tables import load


def latest(objs):
    best = {}
    for o in objs:
        k = (o["bucket"], o["name"])
        if k not in best or o["generation"] > best[k]["generation"]:
            best[k] = o
    return list(best.values())


def py_records(text):
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def objects(spark, sf):
    return [r.asDict() for r in load(spark, sf, "landed_objects").collect()]


def test_read_csv_matches_python_csv(spark, small):
    objs = [o for o in latest(objects(spark, small)) if o["bucket"] == "app-drop-in" and not o["name"].startswith("text/")]
    expected = set()
    for o in objs:
        text = bytes(o["body"]).decode("utf-8-sig")
        for i, rec in enumerate(py_records(text)[1:]):
            rec = rec + [""] * (13 - len(rec))
            expected.add((o["generation"], i, rec[0] or None, rec[6] or None, int(rec[11]) if rec[11] else None))
    got = {(r["generation"], r["record_no"], r["by"], r["text"], r["id"]) for r in drops.read_csv_job(spark, small).collect()}
    assert got == expected


def test_skip_rows_matches_python_csv(spark, small):
    objs = [o for o in latest(objects(spark, small)) if o["bucket"] == "etl-import" and o["name"].startswith("transfer/")]
    expected = set()
    for o in objs:
        for i, rec in enumerate(py_records(bytes(o["body"]).decode("utf-8"))[2:]):
            rec = (rec + [""] * 22)[:22]
            expected.add((o["generation"], i, *[v or None for v in rec]))
    got = {tuple(r) for r in drops.read_csv_skip_rows_job(spark, small).collect()}
    assert got == expected


def test_indexed_copy_round_trip(spark, small):
    direct = {(r["generation"], r["record_no"], r["id"], r["text"]) for r in drops.read_csv_job(spark, small).collect()}
    back = {(r["generation"], r["idx"], r["id"], r["text"]) for r in drops.write_csv_indexed_job(spark, small).collect()}
    assert back == direct


def made_up_objects(spark):
    # Made-up drops: a BOM, a header-only file, a reused name, a Shift-JIS file
    # with backslash second bytes and one with an undecodable tail.
    header = "by,score,time,title,type,url,text,parent,deleted,dead,descendants,id,ranking\n"
    rows = [
        (1, "app-drop-in", "in1/a.csv", "text/csv", "﻿" + header + 'u1,,1,,comment,,"x, ""y""\r\nz",0,,True,,7,\n'),
        (2, "app-drop-in", "in1/sub/b.csv", "application/csv", header),
        (3, "app-drop-in", "in10/c.csv", "text/csv", header + "u3,,3,,c,,t,0,,,,9,\n"),
        (4, "app-drop-in", "in1/d.csv", "text/CSV", header + "u4,,4,,c,,t,0,,,,9,\n"),
        (5, "app-drop-in", "in1/a.csv", "text/csv; charset=utf-8", header + "u5,,5,,c,,t,0,,,,11,\n"),
    ]
    out = [(g, b, n, c, len(t.encode()), dt.datetime(2024, 3, 1, g), bytearray(t.encode("utf-8"))) for g, b, n, c, t in rows]
    sj = "受注番号,顧客 Id,商品名\r\nA-1,10,表ソ能\r\nA-2,11,\"x,\r\ny\"\r\n".encode("shift_jis")
    out.append((6, "sjis-drop", "uploads/o.csv", "text/csv", len(sj), dt.datetime(2024, 3, 2), bytearray(sj)))
    bad = "受注番号,商品名\r\nB-1,ok\r\n".encode("shift_jis") + b"\x81"
    out.append((7, "sjis-drop", "uploads/p.csv", "text/csv", len(bad), dt.datetime(2024, 3, 3), bytearray(bad)))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def test_enrich_accepts_by_folder_and_type(spark):
    rows = drops.enrich_rows(made_up_objects(spark), "app-drop-in", "in1", "tag", "landed").collect()
    got = {(r["generation"], r["record_no"], r["by"], r["text"], r["dead"], r["tag"]) for r in rows}
    assert got == {(1, 0, "u1", 'x, "y"\r\nz', "True", "landed"), (5, 0, "u5", "t", None, "landed")}


def test_enrich_batch_replay_is_idempotent(spark):
    out = session.scratch_path(spark, "enrich_test")
    table = session.fresh_table(spark, "enriched")
    from tidepool.sinks.tables import create_table

    create_table(spark, table, drops.enriched_table_schema(), partitioned_by=["batch_id"])
    batch = made_up_objects(spark)
    drops.process_enrich_batch(batch, 0, out, table=table)
    drops.process_enrich_batch(batch, 0, out, table=table)
    assert spark.table(table).count() == 2
    back = drops.read_enriched_csv(spark, out).collect()
    assert {(r["generation"], r["record_no"], r["text"]) for r in back} == {(1, 0, 'x, "y"\r\nz'), (5, 0, "t")}


def test_transcode_keeps_three_columns_and_rejects_bad_bytes(spark):
    recs, rejected = drops.transcode_records(made_up_objects(spark))
    rows = {tuple(r) for r in drops.transcoded_rows(recs).collect()}
    assert rows == {(6, 0, "A-1", "10", "表ソ能"), (6, 1, "A-2", "11", "x,\r\ny")}
    assert [r["generation"] for r in rejected.collect()] == [7]


def test_master_raises_on_undecodable_chunk(spark):
    good = "顧客 Id,名前,性別,年齢,誕生日,婚姻,血液型,都道府県,キャリア,カレーの食べ方\r\n1,表 ソ,男,,2000/1/1,未婚,A,東京都,docomo,混ぜる\r\n".encode("shift_jis")
    df = spark.createDataFrame(
        [(1, "etl-import", "master/a.csv", "text/csv", len(good), dt.datetime(2024, 3, 1), bytearray(good))], LANDED_SCHEMA
    )
    rows = drops.master_rows(df).collect()
    assert [(r["customer_id"], r["name"], r["age"], r["eating"]) for r in rows] == [(1, "表 ソ", None, "混ぜる")]
    broken = df.unionByName(
        spark.createDataFrame([(2, "etl-import", "master/b.csv", "text/csv", 2, dt.datetime(2024, 3, 2), bytearray(b"\x81\xff"))], LANDED_SCHEMA)
    )
    with pytest.raises(ValueError):
        drops.master_rows(broken)


def test_a_lone_carriage_return_stays_in_its_field(spark, tmp_path):
    # Made-up records; only LF and CRLF end one.
    def landed(bucket, name, text):
        body = text.encode("shift_jis")
        row = (1, bucket, name, "text/csv", len(body), dt.datetime(2024, 3, 1), bytearray(body))
        return spark.createDataFrame([row], LANDED_SCHEMA)

    drop = landed("sjis-drop", "a.csv", "x,y\r\n1\r2,b\r\r\n3,c\n")
    recs, _ = drops.transcode_records(drop)
    assert [tuple(r)[2:4] for r in drops.transcoded_rows(recs).collect()] == [("1\r2", "b\r"), ("3", "c")]
    drops.process_transcode_batch(drop, 0, str(tmp_path / "out"))
    back = drops.read_transcoded_csv(spark, str(tmp_path / "out")).orderBy("row_index").collect()
    assert [tuple(r)[1:4] for r in back] == [(0, "1\r2", "b\r"), (1, "3", "c")]
    master = landed("etl-import", "master/a.csv", "顧客 Id,名前\n1,表\rソ\n2,b\n")
    assert [(r["customer_id"], r["name"]) for r in drops.master_rows(master).collect()] == [(1, "表\rソ"), (2, "b")]
    exports = landed("tills", "a.csv", "order_id,amount,note\no1,5,a\rb\no2,6,\n").drop("bucket")
    rows = sales.typed_sales(sales.export_records(exports)).collect()
    assert [(r["order_id"], r["amount"], r["note"]) for r in rows] == [("o1", 5, "a\rb"), ("o2", 6, None)]


def test_transfer_types_from_table(spark, small):
    rows = drops.transfer_csv_to_table_job(spark, small)
    kinds = dict(rows.dtypes)
    assert kinds["created_date"] == "timestamp_ntz" and kinds["latitude"] == "double" and kinds["council_district_code"] == "bigint"
    assert rows.count() == drops.read_csv_skip_rows_job(spark, small).count()


def test_arrival_manifest_reasons(spark):
    from tidepool.operators.filters import arrival_decision

    got = {r["generation"]: (r["accepted"], r["reason"]) for r in arrival_decision(made_up_objects(spark), "app-drop-in", "in1").collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, "folder"), 4: (False, "content_type"), 5: (True, None)}


def test_latest_per_name_keeps_last_upload(spark):
    from tidepool.sources.objects import latest_per_name

    df = made_up_objects(spark)
    got = sorted((r["name"], r["generation"]) for r in latest_per_name(df).collect())
    want = sorted([("in1/a.csv", 5), ("in1/sub/b.csv", 2), ("in10/c.csv", 3), ("in1/d.csv", 4), ("uploads/o.csv", 6), ("uploads/p.csv", 7)])
    assert got == want


def nz(v):
    return v if v != "" else None


def pad(record, n):
    return [nz(v) for v in (list(record) + [""] * n)[:n]]


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_enrich_matches_python_csv(spark, tables_dir):
    want = []
    for o in objects(spark, tables_dir):
        if o["bucket"] == "app-drop-in" and o["name"].split("/")[0] == "in1" and "csv" in (o["content_type"] or ""):
            for i, rec in enumerate(py_records(bytes(o["body"]).decode("utf-8-sig"))[1:]):
                want.append((o["generation"], i, *pad(rec, 13), "landed"))
    from tidepool.streaming import arrivals

    assert sorted(map(tuple, arrivals.enrich_csv_job(spark, tables_dir).collect()), key=str) == sorted(want, key=str)


def test_transcode_matches_python_shift_jis(spark, tables_dir):
    want = []
    for o in objects(spark, tables_dir):
        if o["bucket"] != "sjis-drop":
            continue
        try:
            text = bytes(o["body"]).decode("shift_jis")
        except UnicodeDecodeError:
            continue
        for i, rec in enumerate(py_records(text)[1:]):
            want.append((o["generation"], i, *pad(rec, 3)))
    from tidepool.streaming import arrivals

    assert sorted(map(tuple, arrivals.transcode_and_trim_job(spark, tables_dir).collect()), key=str) == sorted(want, key=str)


def test_master_matches_python_shift_jis(spark, tables_dir):
    want, bad = [], False
    for o in latest(objects(spark, tables_dir)):
        if o["bucket"] == "etl-import" and o["name"].startswith("master/"):
            try:
                text = bytes(o["body"]).decode("shift_jis")
            except UnicodeDecodeError:
                bad = True
                continue
            for rec in py_records(text)[1:]:
                r = pad(rec, 10)
                r[0], r[3] = (int(r[0]) if r[0] else None), (int(r[3]) if r[3] else None)
                want.append(tuple(r))
    if bad:
        with pytest.raises(ValueError):
            drops.load_master_table_job(spark, tables_dir)
    else:
        assert sorted(map(tuple, drops.load_master_table_job(spark, tables_dir).collect()), key=str) == sorted(want, key=str)


def test_arrival_lines_match_byte_count(spark, tables_dir):
    def n_lines(b: bytes) -> int:
        text = b.decode("latin-1")
        return len(text.replace("\r\n", "\n").replace("\r", "\n").split("\n")) - (1 if text.endswith(("\n", "\r")) else 0) if text else 0

    want = {(o["generation"], n_lines(bytes(o["body"]))) for o in objects(spark, tables_dir)}
    from tidepool.streaming import arrivals

    assert {(r["generation"], r["lines"]) for r in arrivals.ingest_on_arrival_job(spark, tables_dir).collect()} == want


def test_per_object_files_keep_header_and_order_across_tasks(spark):
    # Made-up exports: 40 objects whose records carry their own position in `id`.
    header = "by,score,time,title,type,url,text,parent,deleted,dead,descendants,id,ranking\n"
    rows = []
    for g in range(40):
        body = header + "".join(f'u,,{i},,c,,"line {i}\nnext",0,,,,{i},\n' for i in range(g % 9))
        data = body.encode()
        rows.append((1000 + g, "app-drop-in", f"in1/o{g}.csv", "text/csv", len(data), dt.datetime(2024, 3, 1), bytearray(data)))
    objs = spark.createDataFrame(rows, LANDED_SCHEMA).repartition(7)
    out = session.scratch_path(spark, "order")
    drops.process_enrich_batch(objs, 3, out)
    back = drops.read_enriched_csv(spark, out).collect()
    assert len(back) == sum(g % 9 for g in range(40))
    assert all(int(r["id"]) == r["record_no"] and r["text"] == f"line {r['record_no']}\nnext" for r in back)


def master_chunk(g, lines):
    # Made-up customer-master chunk in Shift-JIS.
    header = "顧客 Id,名前,性別,年齢,誕生日,婚姻,血液型,都道府県,キャリア,カレーの食べ方\r\n"
    body = (header + "".join(f"{cid},{name},男,30,2000/1/1,未婚,A,東京都,au,混ぜる\r\n" for cid, name in lines)).encode("shift_jis")
    return (g, "etl-import", f"master/m{g}.csv", "text/csv", len(body), dt.datetime(2024, 3, g), bytearray(body))


def test_master_upsert_latest_wins_and_is_idempotent(spark):
    table = session.fresh_table(spark, "master")
    first = spark.createDataFrame([master_chunk(1, [(1, "表一"), (2, "二"), (2, "二b")])], LANDED_SCHEMA)
    second = spark.createDataFrame([master_chunk(2, [(2, "ソ二"), (3, "能三")])], LANDED_SCHEMA)
    drops.master_upsert(spark, first, table)
    drops.master_upsert(spark, second, table)
    state = sorted((r["customer_id"], r["name"], r["source_generation"]) for r in spark.table(table).collect())
    assert state == [(1, "表一", 1), (2, "ソ二", 2), (3, "能三", 2)]
    drops.master_upsert(spark, first, table)
    assert sorted((r["customer_id"], r["name"], r["source_generation"]) for r in spark.table(table).collect()) == state


def test_master_upsert_matches_python(spark, tables_dir):
    best = {}
    bad = False
    for o in objects(spark, tables_dir):
        if o["bucket"] == "etl-import" and o["name"].startswith("master/"):
            try:
                text = bytes(o["body"]).decode("shift_jis")
            except UnicodeDecodeError:
                bad = True
                continue
            for i, rec in enumerate(py_records(text)[1:]):
                r = pad(rec, 10)
                if not r[0]:
                    continue
                key = (o["generation"], i)
                if int(r[0]) not in best or key > best[int(r[0])][0]:
                    best[int(r[0])] = (key, r[1])
    if bad:
        with pytest.raises(ValueError):
            drops.master_upsert_job(spark, tables_dir)
        return
    got = {r["customer_id"]: r["name"] for r in drops.master_upsert_job(spark, tables_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}
