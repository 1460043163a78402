"""Cluster migration, pseudonyms, delivery audits and the enriched topic.  All rows are made up unless read from a table."""

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from logbrook import tables
from logbrook.plans import audit, migration, sharing
from logbrook.sinks.topic_table import append_records, assign_offsets, read_back


@pytest.mark.parametrize("bucket", [4, 1 << 16])
def test_positions_in_gaps_and_past_the_end(spark, monkeypatch, bucket):
    monkeypatch.setattr(migration, "OFFSET_BUCKET", bucket)
    stored = {("a", 0): [5, 6, 7, 20, 21, 40], ("a", 1): [0], ("b", 0): list(range(100, 130))}
    offsets = spark.createDataFrame([(*p, o) for p, own in stored.items() for o in own], "topic STRING, partition INT, offset BIGINT")
    asked = [(*p, c) for p in [*stored, ("gone", 0)] for c in (0, 1, 6, 8, 15, 21, 41, 115, 10**12)]
    positions = spark.createDataFrame(asked + asked[:1], "topic STRING, partition INT, committed_offset BIGINT")
    got = Counter(map(tuple, migration.translate_positions(positions, offsets).collect()))
    want = Counter((t, p, c, sum(o < c for o in stored[t, p]), sum(o >= c for o in stored[t, p]))
                   for t, p, c in asked + asked[:1] if (t, p) in stored)
    assert got == want


def test_migration_keeps_every_record_in_order(spark, sf_small, tmp_path):
    migration.cluster_migration(spark, sf_small, str(tmp_path))
    old = defaultdict(dict)
    for r in tables.topic_records(spark, sf_small).collect():
        old[r.topic, r.partition][r.offset] = (r.key, r.value, r.timestamp, r.timestamp_type, r.headers)
    new = defaultdict(dict)
    for r in spark.read.parquet(str(tmp_path / "topics")).collect():
        assert r.offset not in new[r.topic, r.partition]
        new[r.topic, r.partition][r.offset] = (r.key, r.value, r.timestamp, r.timestamp_type, r.headers)
    assert old.keys() == new.keys()
    for place, records in old.items():
        assert [new[place][k] for k in range(len(records))] == [records[o] for o in sorted(records)]
    assert spark.read.parquet(str(tmp_path / "offsets")).count() == sum(map(len, old.values()))


def test_pseudonyms_need_the_secret(spark):
    line = "id\ttime\thost\tGET / HTTP/1.1\t{}\t200\t\t"
    values = [("web.access", 0, "10.0.0.1", line.format(" 10.0.0.1 ")), ("web.access", 1, " ", line.format("  ")),
              ("web.access", 2, None, "a\tb"), ("web.access", 3, "10.0.0.2", None), ("web.access", 4, "é", line.format("::1")),
              ("web.access.legacy", 5, " 10.0.0.1", "a//tb//tc//td//t10.0.0.1//t//t"), ("notes.text_a", 6, "k", "v")]
    records = spark.createDataFrame([(t, 0, o, k and k.encode(), v and v.encode()) for t, o, k, v in values + values[:2]],
                                    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY")

    def digest(secret, text):
        return hmac.new(secret, text.strip(" ").encode(), hashlib.sha256).hexdigest()[:32]

    found = {}
    for secret in (b"made up secret 1", b"made up secret two"):
        shared = sharing.pseudonymize_access(records, secret)
        rows = {r.offset: (r.key, r.client, r.value) for r in shared.collect()}
        one, local = digest(secret, "10.0.0.1"), digest(secret, "::1")
        assert rows == {
            0: (one, one, line.format(one)), 1: (" ", None, values[1][3]), 2: (None, None, "a\tb"),
            3: (digest(secret, "10.0.0.2"), None, None), 4: (digest(secret, "é"), local, line.format(local)),
            5: (one, one, f"a//tb//tc//td//t{one}//t//t")}
        plan = shared._jdf.queryExecution().toString()
        padded = bytes(b ^ 0x36 for b in secret)
        for form in (secret.decode(), secret.hex(), padded.hex(), padded.hex().upper(), padded.decode("latin-1")):
            assert form not in plan
        found[secret] = {row[1] for row in rows.values() if row[1]}
    assert not set.intersection(*found.values())
    with pytest.raises(ValueError):
        sharing.pseudonymize_access(records, b"short")


def test_missing_lines_are_sent_again(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(audit, "COPIES", 3)
    landed = ["a"] * 5 + ["a "] * 2 + [""] * 11 + ["b", "c", "c"]
    sent = ["a"] * 2 + ["a "] * 3 + [""] + ["b", "c", "c", "unknown"]
    lines = spark.createDataFrame([(v,) for v in landed], "value STRING")
    topic = str(tmp_path / "topic")
    append_records(assign_offsets(spark.createDataFrame(list(enumerate(sent)), "seq LONG, value STRING"), "seq", 2), topic, "t")
    found = sorted(map(tuple, audit.repair_deliveries(lines, topic, "t", partitions=2).collect()))
    assert found == [("", 11, 1, 10, 0), ("a", 5, 2, 3, 0), ("a ", 2, 3, 0, 1), ("unknown", 0, 1, 0, 1)]
    after = read_back(spark, topic, "t")
    assert {tuple(r) for r in audit.compare_deliveries(lines, after).collect()} == {("a ", 2, 3, 0, 1), ("unknown", 0, 1, 0, 1)}
    assert after.select("partition", "offset").distinct().count() == after.count()
