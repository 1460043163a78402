"""When consumer groups got past each record, against a search over all commits.  All rows are made up."""

import datetime as dt
import random

import pytest
from logbrook.operators import progress

START = dt.datetime(2026, 3, 2)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def compare(spark, records, commits):
    rec = spark.createDataFrame(records, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    com = spark.createDataFrame(commits, "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, commit_ts TIMESTAMP")
    got = {(r.group_id, r.topic, r.partition, r.offset): r.processed_at for r in progress.with_processed_at(rec, com).collect()}
    want = {}
    for group, topic, partition in {c[:3] for c in commits}:
        own = [c for c in commits if c[:3] == (group, topic, partition)]
        for t, p, offset, ts in records:
            if (t, p) == (topic, partition):
                want[group, t, p, offset] = min((c[4] for c in own if c[4] >= ts and c[3] > offset), default=None)
    assert got == want


@pytest.mark.parametrize("seed,offsets", [(1, 4), (2, 1024), (3, 16)])
def test_equals_a_search_over_all_commits(spark, monkeypatch, seed, offsets):
    monkeypatch.setattr(progress, "OFFSETS", offsets)
    draw = random.Random(seed)
    records = [("t", p, 50 + 3 * k, at(k * 7 + draw.randint(-90, 90) + draw.random())) for p in range(2) for k in range(150)]
    commits = []
    for group in ("fast", "slow", "reset"):
        for p in range(3):  # partition 2 holds no records
            where, now = 40, draw.randint(-100, 300)
            for _ in range(draw.randint(1, 60)):
                now += draw.choice([0, 1, 30, 200])
                where += draw.randint(0, 40) if group != "reset" or draw.random() < .7 else -draw.randint(0, 200)
                commits.append((group, "t", p, where, at(now)))
    commits += commits[:20] + [("past", "t", 0, 2**62, at(500)), ("past", "t", 0, 60, at(90_000)), ("other", "gone", 0, 5, at(1))]
    compare(spark, records, commits)


def test_without_commits_or_records(spark):
    record, commit = ("t", 0, 5, at(0)), ("g", "t", 0, 6, at(0))
    compare(spark, [record], [commit])
    compare(spark, [], [commit])
    compare(spark, [record], [])
