"""Publishing laws, file numbering and manifests on the small tables."""

from collections import Counter

from pyspark.sql import functions as F

from logbrook.plans import files, publish


def test_round_robin_is_dense_and_even(spark, sf_small):
    out = publish.publish_round_robin(spark, sf_small).collect()
    sizes = Counter(r.partition for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for p in sizes:
        assert sorted(r.offset for r in out if r.partition == p) == list(range(sizes[p]))


def test_random_partition_is_repeatable(spark, sf_small):
    a = Counter((r.partition, r.value) for r in publish.publish_random_partition(spark, sf_small).collect())
    b = Counter((r.partition, r.value) for r in publish.publish_random_partition(spark, sf_small).collect())
    assert a == b and set(p for p, _ in a) <= set(range(5))


def test_echo_and_receipts_hold_every_line(spark, sf_small):
    lines = files.file_lines_numbered(spark, sf_small).where(F.col("path").startswith("hdfs://"))
    expected = Counter(r.value for r in lines.collect())
    echo = publish.hdfs_lines_to_topic_echo(spark, sf_small).collect()
    assert Counter(r.value for r in echo if r.sink == "topic") == expected
    assert Counter(r.value for r in echo if r.sink == "echo") == expected
    from pyspark.sql import Observation
    sent = Observation("sent")
    receipts = publish.hdfs_lines_to_topic_receipts(spark, sf_small, observation=sent).collect()
    assert Counter(r.value for r in receipts) == expected
    assert sent.get["sent"] == len(receipts)
    per_part = Counter(r.partition for r in receipts)
    assert len({(r.partition, r.offset) for r in receipts}) == len(receipts)
    for p, n in per_part.items():
        assert sorted(r.offset for r in receipts if r.partition == p) == list(range(n))


def test_numbering_is_dense(spark, sf_small):
    out = files.file_lines_numbered(spark, sf_small).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(len(out)))
    assert [(r.path, r.line_no) for r in out] == sorted((r.path, r.line_no) for r in out)


def test_manifest_counts_lines(spark, sf_small):
    m = {r.path: r for r in files.file_ingest_manifest(spark, sf_small).collect()}
    lines = Counter(r.path for r in files.file_lines_numbered(spark, sf_small).collect())
    assert {p: r.lines for p, r in m.items() if r.lines} == dict(lines)
