"""Landed files published as they arrive, and delivery receipts.  All rows are made up."""

import os
import shutil

from logbrook.plans import publish
from logbrook.sinks.topic_table import read_topic_table
from logbrook.streaming import landing
from logbrook.streaming.files import ingest_landing
from logbrook.streaming.jobs import AVAILABLE_NOW, finish


def test_totals_survive_stops_copies_and_a_repeated_batch(spark, tmp_path):
    files = {"a.tsv": b"id\tt\tv\tr\tip\n1\t\t\t\t10.0.0.1\tx\r\n\nshort\tline\n", "b.tsv": b"2\t\t\t\t10.0.0.2\t\t\n3\t\t\t\t10.0.0.1\n",
             "copy.tsv": b"2\t\t\t\t10.0.0.2\t\t\n3\t\t\t\t10.0.0.1\n", "c.tsv": b"4\t\t\t\t 10.0.0.1\n5\t\t\t\t\tx", "empty.tsv": b""}
    landed, topic = str(tmp_path / "landed"), str(tmp_path / "topic")

    def run(state):
        arriving = spark.readStream.schema("path STRING, content BINARY").parquet(landed)
        finish(landing.publish_arrivals(arriving, topic, "t", str(tmp_path / state), 2, AVAILABLE_NOW))
        finish(landing.count_clients(spark, topic, "t", str(tmp_path / "count"), AVAILABLE_NOW))
        return {r.ip: r.cnt for r in landing.client_totals(spark, str(tmp_path / "count")).collect()}

    rows = [(name, bytearray(content)) for name, content in files.items()]
    spark.createDataFrame(rows[:2], "path STRING, content BINARY").coalesce(1).write.parquet(landed)
    assert run("publish") == {"ip": 1, "10.0.0.1": 2, "10.0.0.2": 1}
    # The first batch again, as after a stop before it was noted as done: only its start positions are known.
    shutil.copytree(tmp_path / "publish" / "starts", tmp_path / "again" / "starts")
    assert run("again") == {"ip": 1, "10.0.0.1": 2, "10.0.0.2": 1}
    assert spark.read.parquet(topic).count() == 12
    spark.createDataFrame(rows[2:], "path STRING, content BINARY").write.mode("append").parquet(landed)
    assert run("publish") == {"ip": 1, "10.0.0.1": 2, "10.0.0.2": 1, " 10.0.0.1": 1, "": 1}


def test_many_small_files_are_published_in_one_batch_and_once_when_it_is_repeated(spark, tmp_path):
    landing, table, state = (str(tmp_path / name) for name in ("landing", "topic", "state"))
    os.makedirs(landing)
    expected = set()

    def land(name, lines, time):
        with open(f"{landing}/{name}", "w") as out:
            out.write("\n".join(lines))
        os.utime(f"{landing}/{name}", (time, time))
        expected.update((name, n, line) for n, line in enumerate(lines, 1))

    def ingest():
        rows = ingest_landing(spark, landing, table, "t", state, partitions=2).collect()
        assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.value) for r in rows) == sorted(expected)

    def batches():
        return sorted(int(name) for name in os.listdir(f"{state}/checkpoint/commits") if name.isdigit())

    for k in range(5):  # later names are older
        land(f"f{k}", [f"{k}-{n}" for n in range(k + 1)], 1_000_000 - k)
    ingest()
    assert batches() == [0]
    first = read_topic_table(spark, table).where("offset = 0 and partition = 0").first()
    assert bytes(first.value) == b"4-0"
    land("late", ["x", "", "y"], 1_000_100)
    ingest()
    for name in ("1", ".1.crc"):  # made up: the job stopped after it wrote the lines, before it saved that it had
        os.remove(f"{state}/checkpoint/commits/{name}")
    ingest()
    assert batches() == [0, 1]
