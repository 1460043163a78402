"""Profile checks, UTF-8 positions, client table merges and the bot model's held-out quality."""

import os
import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from logbrook.functions.json_check import profile_problem
from logbrook.functions.unicode import first_invalid_utf8
from logbrook.plans import activity, bots
from logbrook.plans.access import requests


def test_profile_problems():
    # Made-up profile values for the test.
    assert profile_problem('{"user": "u1", "age": 3}', "u1") is None
    assert profile_problem('{"user": "u1"', "u1") == "invalid_json"
    assert profile_problem("{'user': 'u1'}", "u1") == "invalid_json"
    assert profile_problem('{"user": NaN}', "u1") == "invalid_json"
    deep = "[" * 60_000 + "]" * 60_000
    assert profile_problem('{"user": "u1", "x": %s}' % deep, "u1") is None
    assert profile_problem('{"user": "u2", "x": %s}' % deep, "u1") == "key_mismatch"
    assert profile_problem(deep, "u1") == "not_object"
    for broken in ('{"user": "u1", "x": %s]}', '{"user": "u1", "x": %s} 1', '{"user": "u1", "x" %s}'):
        assert profile_problem(broken % deep, "u1") == "invalid_json"
    assert profile_problem('{"user": "u1"} x', "u1") == "invalid_json"
    assert profile_problem('["u1"]', "u1") == "not_object"
    assert profile_problem('{"user": "u2"}', "u1") == "key_mismatch"
    assert profile_problem('{"user": 1}', "1") == "key_mismatch"
    assert profile_problem('{"user": "u1"}', None) == "key_mismatch"


def test_first_invalid_byte(spark):
    # Deliberately corrupted byte strings, made up for this test.
    cases = [(b"ok", -1), (b"ab\xffcd", 2), (b"\xe2\x82", 0), (b"a\xed\xa0\x80", 1), (b"\xf4\x90\x80\x80", 0)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "b binary")
    assert [r[0] for r in df.select(first_invalid_utf8("b")).collect()] == [p for _, p in cases]


def test_client_table_merges_are_idempotent_and_split_invariant(spark, sf_small):
    req = requests(spark, sf_small).persist()
    one, two = tempfile.mkdtemp(), tempfile.mkdtemp()
    activity.merge_requests(os.path.join(one, "t"), req)
    cut = F.col("timestamp") < F.lit("2026-03-02 12:00:00").cast("timestamp")
    activity.merge_requests(os.path.join(two, "t"), req.where(cut))
    activity.merge_requests(os.path.join(two, "t"), req.where(~cut))
    activity.merge_requests(os.path.join(two, "t"), req.where(cut))
    a = sorted(activity.client_table(spark, os.path.join(one, "t")).collect())
    b = sorted(activity.client_table(spark, os.path.join(two, "t")).collect())
    assert a == b
    assert sum(r.requests for r in a) == req.count()


def test_bot_model_ranks_held_out_clients(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    feats = bots.labeled_features(spark, data).where("label IS NOT NULL AND requests >= 5").persist()
    aucs = []
    for seed in (1, 2):
        train, test = feats.randomSplit([0.8, 0.2], seed)
        scored = bots.score(bots.fit_bot_model(train), test).join(test.select("client_ip", "label"), "client_ip")
        aucs.append(BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label").evaluate(scored))
    assert min(aucs) >= 0.85, aucs


def test_half_done_merge_is_redone(spark, sf_small):
    req = requests(spark, sf_small).persist()
    table = os.path.join(tempfile.mkdtemp(), "t")
    cut = F.col("timestamp") < F.lit("2026-03-02 12:00:00").cast("timestamp")
    activity.merge_requests(table, req.where(cut))
    # A merge that stopped after recording its ids but before committing its snapshot.
    (req.where(~cut).select("topic", "partition", "offset", F.lit(2).alias("version"))
     .write.mode("append").partitionBy("topic", "partition").parquet(os.path.join(table, "seen")))
    activity.merge_requests(table, req.where(~cut))
    assert sum(r.requests for r in activity.client_table(spark, table).collect()) == req.count()


def test_behavior_clusters_cover_every_client_once(spark, sf_small):
    a = {r.client_ip: r.cluster for r in bots.client_behavior_clusters(spark, sf_small).collect()}
    b = {r.client_ip: r.cluster for r in bots.client_behavior_clusters(spark, sf_small).collect()}
    clients = {r.client_ip for r in requests(spark, sf_small).select("client_ip").distinct().collect()}
    assert set(a) == clients
    assert set(a.values()) <= set(range(6)) and len(set(a.values())) > 1
    assert a == b
