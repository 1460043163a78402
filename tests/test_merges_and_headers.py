"""Merges after empty and half-finished ones, null header keys, and profiles passed on whole."""

import datetime as dt

import pytest
from logbrook.functions.json_check import profile_problem
from logbrook.operators.merge import insert_new
from logbrook.plans import activity, archive, profiles

T0 = dt.datetime(2026, 3, 2)
RECORDS = ("topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, "
           "timestamp_type INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>")
REQUESTS = ("topic STRING, partition INT, offset BIGINT, client_ip STRING, event_time TIMESTAMP, status INT, "
            "vhost STRING, user_agent STRING")


def test_first_merge_may_be_empty(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "id LONG, v STRING"
    insert_new(table, spark.createDataFrame([], schema), ["id"])
    insert_new(table, spark.createDataFrame([(1, "a")], schema), ["id"])
    insert_new(table, spark.createDataFrame([(1, "a"), (2, "b")], schema), ["id"])
    assert spark.read.parquet(table).count() == 2


def test_client_table_survives_a_merge_that_died(spark, tmp_path, monkeypatch):
    def batch(*offsets):
        return spark.createDataFrame([("t", 0, o, "10.0.0.1", T0, 200, "h", "a") for o in offsets], REQUESTS)

    def dies(*args, **kwargs):
        raise OSError("made up: the driver is lost before the snapshot")

    table = str(tmp_path / "clients")
    activity.merge_requests(table, batch())
    activity.merge_requests(table, batch(1, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(activity, "write_snapshot", dies)
        activity.merge_requests(table, batch(3, 4))
    activity.merge_requests(table, batch(5))
    activity.merge_requests(table, batch(2, 3, 4))
    assert activity.client_table(spark, table).first()["requests"] == 5


def test_header_without_a_key_counts_its_values(spark, tmp_path):
    headers = [(None, b"x"), (None, b"y"), ("k", b"x"), ("k", None)]
    spark.createDataFrame([("t", 0, 0, None, b"v", T0, 0, headers)], RECORDS).write.parquet(
        str(tmp_path / "topic_records.parquet"))
    found = {r.header_key: (r.records, r.occurrences, r.distinct_values)
             for r in archive.header_key_counts(spark, str(tmp_path)).collect()}
    assert found == {None: (1, 2, 2), "k": (1, 2, 1)}


def test_valid_profiles_pass_on_whole(spark):
    records = spark.createDataFrame([("user.profiles", 1, 7, b"u1", b'{"user":"u1"}', T0, 0, [("k", b"x")])], RECORDS)
    row = profiles.validate_profiles(records).first()
    assert row.asDict() == {**records.first().asDict(), "reason": None}


def test_numbers_of_any_length_are_json():
    assert profile_problem('{"user": "u1", "n": ' + "9" * 5000 + "}", "u1") is None


def test_a_merge_writes_one_file_per_folder_and_each_key_once(spark, tmp_path):
    table = str(tmp_path / "t")
    keep = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for upto in (100, 150):  # the second batch repeats the first
            rows = spark.range(upto).selectExpr("id % 2 AS part", "id", "cast(cast(id AS STRING) AS BINARY) AS v")
            insert_new(table, rows.union(rows), ["part", "id"], partition_by=["part"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", keep)
    merged = spark.read.parquet(table)
    assert merged.count() == merged.select("id").distinct().count() == 150
    assert [len(list((tmp_path / "t" / f"part={p}").glob("*.parquet"))) for p in (0, 1)] == [2, 2]
