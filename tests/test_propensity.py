import json

from pyspark.sql import functions as F

from tidepool.plans.propensity import paid_propensity, user_features
from tidepool.tables import load


def test_features_match_brute_force(spark, small):
    lines = load(spark, small, "event_lines")
    feats = {r["user_pseudo_id"]: r for r in user_features(lines).collect()}
    counts = {}
    for r in lines.select("dt_folder", "line").collect():
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("user_pseudo_id") is None:
            continue
        uid = str(obj["user_pseudo_id"])
        c = counts.setdefault(uid, {"events": 0, "days": set(), "purchases": 0})
        c["events"] += 1
        c["days"].add(r["dt_folder"])
        c["purchases"] += (obj.get("event_name") or "").lower() == "purchase"
    assert set(feats) == set(counts)
    for uid, c in counts.items():
        assert feats[uid]["events"] == c["events"]
        assert feats[uid]["active_days"] == len(c["days"])
        assert feats[uid]["purchases"] == c["purchases"]


def test_scores_every_active_user(spark, data_root):
    sf = f"{data_root}/sf0.01"
    scored, auc = paid_propensity(load(spark, sf, "event_lines"), load(spark, sf, "app_users"))
    n = user_features(load(spark, sf, "event_lines")).count()
    assert scored.count() == n
    assert scored.filter((F.col("p_paid") < 0) | (F.col("p_paid") > 1) | F.col("p_paid").isNull()).count() == 0
    assert auc is None or 0.0 <= auc <= 1.0


def test_learns_a_planted_signal(spark):
    import datetime as dt

    # Made-up activity: paid users make purchases, free users only view screens.
    lines, users = [], []
    for i in range(400):
        uid = f"user{i:04d}"
        paid = i % 3 == 0
        users.append((uid, paid))
        for k in range(6):
            name = "purchase" if paid and k < 3 else "screen_view"
            line = '{"user_pseudo_id":"%s","event_name":"%s","platform":"IOS","event_params":{"value":120.0}}' % (uid, name)
            lines.append(("f", i * 10 + k, f"202403{1 + k % 5:02d}", dt.datetime(2024, 3, 9), line))
    ldf = spark.createDataFrame(lines, "object_name string, line_no long, dt_folder string, landed_at timestamp_ntz, line string")
    udf = spark.createDataFrame(users, "user_pseudo_id string, is_paid_user boolean")
    scored, auc = paid_propensity(ldf, udf)
    assert auc is not None and auc > 0.95
    mean = {r["is_paid_user"]: r["p"] for r in scored.groupBy("is_paid_user").agg(F.avg("p_paid").alias("p")).collect()}
    assert mean[True] > 0.8 and mean[False] < 0.2
