"""Streaming jobs on small topic tables built by the tests: batches, restarts, positions."""

import datetime as dt
import os
import random
import tempfile
import time

import numpy as np

from logbrook.sources.topics import TOPIC_TABLE_SCHEMA
from logbrook.streaming import jobs, seen, topics

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def append(spark, table_dir, rows):
    """rows: (topic, partition, offset, key, text or None, seconds after T0).

    The records the tests pass here (texts, profile objects, access lines) are made up for the tests.
    """
    data = [(o, k.encode() if k else None, None if v is None else v.encode(), T0 + dt.timedelta(seconds=s), 0, None,
             t, p) for t, p, o, k, v, s in rows]
    df = spark.createDataFrame(data, "offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, "
                                     "timestamp_type INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, "
                                     "topic STRING, partition INT")
    df.write.mode("append").partitionBy("topic", "partition").parquet(table_dir)


def fresh():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_replay_resumes_with_same_state_and_replays_with_new(spark):
    root = fresh()
    table = os.path.join(root, "t")
    append(spark, table, [("a", 0, 0, None, "x", 1), ("a", 0, 1, None, "y", 2), ("b", 0, 0, None, "z", 3)])
    first = jobs.replay_topic(spark, table, "a", os.path.join(root, "s1"))
    last = max(r.batch_id for r in first.collect())
    append(spark, table, [("a", 0, 2, None, "w", 4), ("a", 1, 0, None, None, 5)])
    again = jobs.replay_topic(spark, table, "a", os.path.join(root, "s1")).collect()
    assert sorted((r.partition, r.offset, r.value) for r in again if r.batch_id > last) == [(0, 2, "w"), (1, 0, None)]
    replay = jobs.replay_topic(spark, table, "a", os.path.join(root, "s2")).collect()
    assert len(replay) == 4


def test_live_word_count_skips_backlog_and_counts_per_batch(spark):
    root = fresh()
    table, state = os.path.join(root, "t"), os.path.join(root, "s")
    append(spark, table, [("notes.text_a", 0, 0, None, "old old", 1)])
    assert jobs.live_word_count(spark, table, state, print_top=False).count() == 0
    append(spark, table, [("notes.text_a", 0, 1, None, "a b a", 2), ("notes.text_a", 0, 1, None, "a b a", 2)])
    jobs.live_word_count(spark, table, state, print_top=False)
    append(spark, table, [("notes.text_b", 0, 0, None, "a c", 3), ("notes.text_a", 0, 2, None, " ", 4)])
    out = jobs.live_word_count(spark, table, state, print_top=False).collect()
    batches = sorted({r.batch_id for r in out})
    assert len(batches) == 2
    first = {r.word: r.cnt for r in out if r.batch_id == batches[0]}
    second = {r.word: r.cnt for r in out if r.batch_id == batches[1]}
    assert first == {"a": 2, "b": 1}
    assert second == {"a": 1, "c": 1}


def test_records_of_any_age_are_counted_and_archived_once(spark):
    root = fresh()
    table, hour = os.path.join(root, "t"), 3600

    def path(name):
        return os.path.join(root, name)

    line = "a//tb//tc//td//t10.0.0.1"
    for start in (20 * hour, 8 * hour):  # the second append is twelve hours older
        append(spark, table, [("web.access.legacy", 0, start + i, None, line, start + i) for i in range(3)]
               + [("notes.text_a", 0, start, None, "w", start)])
    append(spark, table, [("web.access.legacy", 0, 20 * hour, None, line, 20 * hour)])  # a late copy
    assert jobs.replay_topic(spark, table, "web.access.legacy", path("r")).count() == 6
    jobs.start_live_ip_count(spark, table, path("ip"), trigger=jobs.AVAILABLE_NOW, print_top=False,
                             max_files_per_trigger=1).awaitTermination()
    counted = jobs.read_batches(spark, path("ip/out"), "ip STRING, cnt BIGINT")
    assert counted.agg({"cnt": "sum"}).first()[0] == 6
    assert jobs.live_ip_sliding_count(spark, table, path("sl")).agg({"cnt": "sum"}).first()[0] == 18
    assert {r.word: r.cnt for r in jobs.running_word_count(spark, table, path("wc")).collect()} == {"w": 2}
    assert jobs.archive_stream(spark, table, path("as"), path("archive")).count() == 8


def test_running_totals_and_profile_upserts(spark):
    root = fresh()
    table = os.path.join(root, "t")
    append(spark, table, [("notes.text_a", 0, 0, None, "a b", 1), ("user.profiles", 0, 0, "u1", '{"user":"u1"}', 1),
                          ("user.profiles", 0, 1, "u2", '{"user":"u2"}', 2)])
    jobs.running_word_count(spark, table, os.path.join(root, "wc"))
    jobs.profile_state_upsert(spark, table, os.path.join(root, "pr"))
    append(spark, table, [("notes.text_a", 0, 1, None, "a", 5), ("user.profiles", 0, 2, "u1", None, 6),
                          ("user.profiles", 1, 0, "u2", '{"user":"u2","v":2}', 7)])
    totals = {r.word: r.cnt for r in jobs.running_word_count(spark, table, os.path.join(root, "wc")).collect()}
    assert totals == {"a": 2, "b": 1}
    state = {r.key: (r.partition, r.offset, r.value) for r in
             jobs.profile_state_upsert(spark, table, os.path.join(root, "pr")).collect()}
    assert state == {"u2": (1, 0, '{"user":"u2","v":2}')}


def access_line(event_time, vhost="h.test", status="200"):
    # A made-up access line in the tab-separated layout.
    return "\t".join(["0123456789abcdef", event_time, vhost, "GET /p HTTP/1.1", "10.0.0.9", status, "12", "-",
                      "agent/1", "5"])


def test_watermark_drops_late_rows(spark):
    root = fresh()
    table, state = os.path.join(root, "t"), os.path.join(root, "s")
    append(spark, table, [("web.access", 0, 0, None, access_line("2026-03-02 12:00:10"), 1)])
    jobs.watermark_late_drops(spark, table, state)
    append(spark, table, [("web.access", 0, 1, None, access_line("2026-03-02 12:30:00"), 2)])
    jobs.watermark_late_drops(spark, table, state)
    append(spark, table, [("web.access", 0, 2, None, access_line("2026-03-02 12:05:00"), 3)])
    out = jobs.watermark_late_drops(spark, table, state).collect()
    assert [(r.minute, r.requests) for r in out] == [(dt.datetime(2026, 3, 2, 12, 0), 1)]
    dropped = spark.read.parquet(os.path.join(state, "dropped")).agg({"dropped": "sum"}).first()[0]
    assert dropped == 1


def test_file_cap_splits_catch_up_into_batches(spark):
    root = fresh()
    table, state = os.path.join(root, "t"), os.path.join(root, "s")
    for i in range(3):
        append(spark, table, [("web.access.legacy", 0, i, None, f"a//tb//tc//td//t10.0.0.{i}", i)])
    query = jobs.start_live_ip_count(spark, table, state, trigger=jobs.AVAILABLE_NOW, print_top=False,
                                     max_files_per_trigger=1)
    query.awaitTermination()
    out = jobs.read_batches(spark, os.path.join(state, "out"), "ip STRING, cnt BIGINT").collect()
    assert len({r.batch_id for r in out}) == 3 and sum(r.cnt for r in out) == 3


def test_starting_at_latest_goes_by_offset_not_by_time(spark):
    root = fresh()
    table, state = os.path.join(root, "t"), os.path.join(root, "s")
    append(spark, table, [("a", 0, 0, None, "old", 1), ("a", 0, 4, None, "newest of the backlog", 900)])
    assert jobs.subscribe_latest(spark, table, ["a"], state).count() == 0
    append(spark, table, [("a", 0, 5, None, "earlier time", 2), ("a", 0, 4, None, "newest of the backlog", 900),
                          ("a", 1, 0, None, "new partition", 0)])
    append(spark, table, [("a", 0, 5, None, "earlier time", 2)])
    got = jobs.subscribe_latest(spark, table, ["a"], state).collect()
    assert sorted((r.partition, r.offset) for r in got) == [(0, 5), (1, 0)]


def test_runs_of_offsets_equal_a_set():
    draw = random.Random(3)
    runs, known = np.empty((0, 2), np.int64), set()
    for _ in range(200):
        offsets = np.array(sorted({draw.randint(0, 300) for _ in range(draw.randint(1, 9))}))
        inside = seen.inside_runs(runs, offsets)
        assert inside.tolist() == [o in known for o in offsets.tolist()]
        if not inside.all():
            runs = seen.merge_runs(runs, offsets[~inside])
            known.update(offsets.tolist())
        assert (runs[1:, 0] > runs[:-1, 1] + 1).all() and sum(b - a + 1 for a, b in runs.tolist()) == len(known)


def test_late_copies_are_dropped_with_a_state_that_follows_gaps(spark):
    root = fresh()
    table, state = os.path.join(root, "t"), os.path.join(root, "s")
    rows = [("a", p, o, None, None if o % 7 == 0 else f"v{o}", o % 50) for p in (0, 1) for o in range(3000) if p == 0 or o % 3]
    append(spark, table, rows[:2500] + rows[:10])
    jobs.replay_topic(spark, table, "a", state)
    append(spark, table, rows[2000:] + rows[:5])
    got = jobs.replay_topic(spark, table, "a", state).collect()
    assert sorted((r.topic, r.partition, r.offset, r.value) for r in got) == sorted((t, p, o, v) for t, p, o, _, v, _ in rows)
    kept = spark.read.format("statestore").load(os.path.join(state, "checkpoint")).select("value.*").collect()
    runs = [value for row in kept for value in row.asDict(recursive=True).values()]
    assert len(kept) == 2 and str(runs).count("2999") == 2  # one entry for each partition's range of offsets


def test_jobs_take_a_stream_from_elsewhere(spark):
    root = fresh()
    table, state = os.path.join(root, "t"), os.path.join(root, "s")
    append(spark, table, [("notes.text_a", 0, 3, None, "a b a", 2), ("notes.text_a", 0, 3, None, "a b a", 2), ("x", 0, 0, None, "c", 1)])
    stream = spark.readStream.schema(TOPIC_TABLE_SCHEMA).parquet(table)
    assert {r.word: r.cnt for r in jobs.live_word_count(spark, stream, state, print_top=False).collect()} == {"a": 2, "b": 1}
    assert topics.latest_start(spark, stream, ["x"], state) is None
