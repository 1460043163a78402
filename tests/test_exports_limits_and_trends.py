"""Topic exports, request limits, purges and trending words against plain code.  All rows are made up."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from logbrook.operators.cuts import number_limited_runs
from logbrook.plans import export, limits, profiles
from logbrook.sources.topics import TOPIC_TABLE_SCHEMA
from tests.conftest import rows

START = dt.datetime(2026, 3, 2)


def cut(sizes, limit):
    run, used, out = -1, limit + 1, []
    for size in sizes:
        if used + size > limit:
            run, used = run + 1, 0
        used += size
        out.append(run)
    return out


@pytest.mark.parametrize("block", [3, 50, 1 << 20])
@pytest.mark.parametrize("largest", [4, 30, 250])
def test_runs_are_cut_as_by_one_pass(spark, block, largest):
    draw = random.Random(largest)
    made, want = [], set()
    for key in range(3):
        orders = sorted(draw.sample(range(2000), 400))
        sizes = [draw.randint(1, largest) for _ in orders]
        made += [(key, *row) for row in zip(orders, sizes)]
        want |= {(key, *row) for row in zip(orders, sizes, cut(sizes, 100))}
    draw.shuffle(made)
    table = spark.createDataFrame(made, "key INT, at LONG, size LONG")
    assert {tuple(r) for r in number_limited_runs(table, ["key"], "at", "size", 100, block=block).collect()} == want


def test_exported_files_give_every_value_back(spark, tmp_path):
    draw = random.Random(3)
    odd = [None, b"", b"\\N", b"\\n", b"a\nb\r\n", b"\xff\\\xe2\x82", b"\\\\", "ü ".encode(), b"x" * 700]
    made = [(3 * k, None, draw.choice(odd), START, 0, None, topic, p)
            for topic in ("notes.text_a", "web.access") for p in range(2) for k in range(300)]
    records = spark.createDataFrame(made + made[::7], TOPIC_TABLE_SCHEMA)
    files = export.export_topics(records, str(tmp_path / "files"), file_bytes=500, block=64).collect()
    back = defaultdict(list)
    for row in export.read_export(spark, str(tmp_path / "files")).orderBy("file_no", "line_no").collect():
        back[row.topic, row.partition].append(row.value if row.value is None else bytes(row.value))
    want = defaultdict(list)
    for offset, _, value, *_, topic, partition in made:
        want[topic, partition].append(value)
    assert back == want
    written = list((tmp_path / "files").glob("*/*/*/*.txt"))
    assert sorted(f.stat().st_size for f in written) == sorted(f.bytes for f in files) and len(files) > 100
    assert all(f.bytes <= 500 or f.records == 1 for f in files)
    assert sum(f.records for f in files) == len(made)


@pytest.mark.parametrize("batch", [7, 10_000])
def test_limit_refuses_as_a_request_by_request_replay(spark, batch):
    draw = random.Random(4)
    made = [(f"10.0.0.{min(int(draw.expovariate(.4)), 9)}", START + dt.timedelta(seconds=draw.randint(0, 900)))
            for _ in range(2500)]
    want = {}
    for client in {c for c, _ in made}:
        accepted, refused = [], []
        for time in sorted(t for c, t in made if c == client):
            full = sum(t > time - dt.timedelta(seconds=30) for t in accepted) >= 5
            (refused if full else accepted).append(time)
        want[client] = (len(accepted) + len(refused), len(refused), refused[0] if refused else None)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = limits.replay_limit(spark.createDataFrame(made, "client_ip STRING, event_time TIMESTAMP")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.client_ip: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_purge_leaves_nothing_of_deleted_users(spark):
    draw = random.Random(5)
    made = [(k, draw.choice([None, b"", b"a", b"b", b"\xff"]), draw.choice([None, b"", b"1", b"2", b"3", b"4"]),
             START + dt.timedelta(seconds=draw.randint(0, 40)), 0, [("h", b"1")], "user.profiles", p)
            for p in range(3) for k in range(12)] + [(1, b"a", b"1", START, 0, None, "other", 0)]
    markers = [r for r in made if r[6] == "user.profiles" and r[1] is not None and r[2] is None]

    def erased(r):
        return r[6] == "user.profiles" and r[2] is not None and any(
            m[1] == r[1] and (r[0] < m[0] if m[7] == r[7] else r[3] <= m[3]) for m in markers)

    records = spark.createDataFrame(made + made[::3], TOPIC_TABLE_SCHEMA)
    purged = profiles.purge_deleted(records)
    assert rows(purged) == rows(spark.createDataFrame([r for r in made if not erased(r)], TOPIC_TABLE_SCHEMA))
    assert 0 < sum(map(erased, made)) and rows(profiles.purge_deleted(purged)) == rows(purged)
