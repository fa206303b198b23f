from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.dates import format_date_key, parse_date_key
from tidepool.functions.events import event_fields
from tidepool.functions.text import count_lines, split_lines, strip_bom


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).collect()[0]["out"]


def py_lines(text):
    """Brute-force reference: split at LF, CRLF or lone CR; a final terminator adds no line."""
    out, cur, i = [], "", 0
    while i < len(text):
        ch = text[i]
        if ch == "\r":
            out.append(cur)
            cur = ""
            if i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        elif ch == "\n":
            out.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    if cur:
        out.append(cur)
    return out


def test_split_lines_matches_brute_force(spark):
    samples = ["", "\n", "a", "a\n", "a\r\nb", "a\rb\r", "\n\n", "x\r\n\r\ny", " lead\tand trail ", "日本\r語\n"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = df.select("v", split_lines(F.col("v")).alias("l"), count_lines(F.col("v")).alias("n")).collect()
    for row in got:
        assert row["l"] == py_lines(row["v"]), row["v"]
        assert row["n"] == len(py_lines(row["v"]))


def test_strip_bom(spark):
    assert one(spark, "﻿abc", strip_bom) == "abc"
    assert one(spark, "abc﻿", strip_bom) == "abc﻿"


def test_event_fields_validity(spark):
    # Made-up event lines covering each way a line can be unusable.
    lines = [
        ('{"user_pseudo_id":"abc","event_name":"x","event_timestamp":17}', True, "abc", "STRING"),
        ('{"user_pseudo_id":12345}', True, "12345", "BIGINT"),
        ('{"user_pseudo_id":null}', True, None, "VOID"),
        ('{"event_name":"x"}', True, None, None),
        ('  {"user_pseudo_id":"sp"}  ', True, "sp", "STRING"),
        ('{"event_date":"2024', False, None, None),
        ("", False, None, None),
        ("   ", False, None, None),
        ('[{"user_pseudo_id":"a"}]', False, None, None),
        ('"text"', False, None, None),
        ('{"user_pseudo_id":"a"} junk', False, None, None),
        ('{"user_pseudo_id":"a"}{"user_pseudo_id":"b"}', False, None, None),
        ('{"user_pseudo_id":"a"},{"b":1}', False, None, None),
        ('{"user_pseudo_id":"a"}}', False, None, None),
        ('{"user_pseudo_id":"a"}]', False, None, None),
        ('{"user_pseudo_id":"a"}] junk', False, None, None),
        ('{"user_pseudo_id":"a","n":{"m":[1,{"k":2}]}}', True, "a", "STRING"),
        ("{'user_pseudo_id':'a'}", False, None, None),
    ]
    df = spark.createDataFrame([(l,) for l, *_ in lines], "line string")
    got = df.select("line", event_fields(F.col("line")).alias("ev")).collect()
    for row, (_, valid, uid, kind) in zip(got, lines):
        assert row["ev"]["valid"] is valid, row["line"]
        assert row["ev"]["user_pseudo_id"] == uid, row["line"]
        assert row["ev"]["user_id_type"] == kind, row["line"]
    assert got[0]["ev"]["event_timestamp"] == 17


def test_date_keys(spark):
    import datetime as dt

    assert one(spark, "20240229", parse_date_key) == dt.date(2024, 2, 29)
    assert one(spark, dt.date(2024, 3, 5), format_date_key, "v date") == "20240305"
    for bad in ["20240230", "2024031", "2024-03-01", None]:
        try:
            one(spark, bad, parse_date_key)
        except Exception:
            continue
        raise AssertionError(f"{bad!r} should raise")


def test_lenient_decode_stays_inside_the_object_reader(spark):
    import datetime as dt

    from tidepool.sources.objects import LANDED_SCHEMA, decoded

    # Made-up object whose last byte is not valid Shift-JIS.
    df = spark.createDataFrame([(1, "b", "n", "t", 3, dt.datetime(2024, 3, 1), bytearray(b"ok\x81"))], LANDED_SCHEMA)
    row = decoded(df, charset="Shift_JIS").collect()[0]
    assert row["decodable"] is False
    try:
        df.select(F.decode("body", "Shift_JIS")).collect()
    except Exception:
        return
    raise AssertionError("decode outside the reader should keep failing on bad bytes")


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\r\n\\é表')), max_size=6)
