"""Publishing jobs: republish a topic, and publish landed files' lines with receipts or echo.

Targets are topic tables under a folder given by the caller (by default a new
folder under the session's shared work folder); results are read back from
what was written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.records import md5_partition
from logbrook.functions.text import decode_utf8
from logbrook.operators.sequences import number_rows
from logbrook.functions.reference_sql import records_once, utf8_text
from logbrook.plans.files import LANDED_LINES_SQL, landed_lines_sql, numbered_file_lines
from logbrook.session import new_work_dir
from logbrook.sinks import kafka
from logbrook.sinks.topic_table import append_records, assign_offsets, end_offsets_snapshot, read_back
from logbrook.sources.topics import ACCESS_TOPIC, RECORD_ID, distinct_records, select_topics

#: Offsets per bucket when numbering a topic's records in (partition, offset) order.
SEQ_BUCKET = 1 << 20


def numbered_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Distinct records of one topic with text ``value`` and ``seq`` in (partition, offset) order."""
    rec = distinct_records(select_topics(tables.topic_records(spark, data_dir), topic)
                           .select(*RECORD_ID, "value"))
    numbered = number_rows(rec, ["partition", "offset"],
                           [F.col("partition"), F.floor(F.col("offset") / SEQ_BUCKET)])
    return numbered.select("seq", decode_utf8("value").alias("value"))


def publish_round_robin(spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC,
                        partitions: int = 4, target_dir: str | None = None,
                        target_topic: str = "republished") -> DataFrame:
    """Republish one topic into an empty ``partitions``-partition topic, round robin."""
    target = target_dir or new_work_dir(spark, "publish_round_robin")
    rows = assign_offsets(numbered_topic(spark, data_dir, topic), "seq", partitions)
    append_records(rows, target, target_topic)
    return read_back(spark, target, target_topic).select("partition", "offset", "value")


def publish_random_partition(spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC,
                             partitions: int = 5, seed: int = 42, target_dir: str | None = None,
                             target_topic: str = "republished") -> DataFrame:
    """Republish one topic into ``partitions`` partitions drawn by seeded MD5 per record."""
    target = target_dir or new_work_dir(spark, "publish_random_partition")
    numbered = numbered_topic(spark, data_dir, topic)
    rows = assign_offsets(numbered, "seq", partitions,
                          partition=md5_partition(seed, F.col("seq"), partitions))
    append_records(rows, target, target_topic)
    return read_back(spark, target, target_topic).select("partition", "value")


def landed_lines(spark: SparkSession, data_dir: str, scheme: str) -> DataFrame:
    """Numbered lines of the landed files whose URI starts with ``scheme``."""
    files = tables.landed_files(spark, data_dir).where(F.col("path").startswith(scheme))
    return numbered_file_lines(files)


def publish_with_echo(lines: DataFrame, target_dir: str, topic: str, echo_dir: str,
                      kafka_bootstrap: str | None = None, acks: str | None = "all",
                      retries: int | None = 0) -> DataFrame:
    """Publish keyless lines to ``topic`` and write an echo copy of each line.

    The lines are persisted once and written twice; the result is both outputs
    read back as ``sink, value``.  With ``kafka_bootstrap`` the records go to
    a Kafka topic with the given delivery settings (``acks``/``retries``;
    None keeps the client defaults) and a failed send fails the job;
    otherwise they are appended to the topic table in ``target_dir``.
    """
    spark = lines.sparkSession
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kafka_bootstrap:
            kafka.publish_kafka(lines, kafka_bootstrap, topic, acks=acks, retries=retries)
        else:
            rows = assign_offsets(lines, "seq", 1, prior_ends=end_offsets_snapshot(spark, target_dir, topic))
            append_records(rows, target_dir, topic)
        lines.select("value").write.parquet(echo_dir)
    finally:
        lines.unpersist()
    if kafka_bootstrap:
        read = kafka.read_kafka(spark, **kafka.source_options(kafka_bootstrap, topic, ending="latest"))
        published = read.select(F.lit("topic").alias("sink"), decode_utf8("value").alias("value"))
    else:
        published = read_back(spark, target_dir, topic).select(F.lit("topic").alias("sink"), "value")
    echoed = spark.read.parquet(echo_dir).select(F.lit("echo").alias("sink"), "value")
    return published.unionByName(echoed)


def hdfs_lines_to_topic_echo(spark: SparkSession, data_dir: str, topic: str = "landing.web",
                             work_dir: str | None = None, kafka_bootstrap: str | None = None) -> DataFrame:
    """Publish every line of the ``hdfs://`` landed files (acks from all replicas, no retries)
    and echo it to a second output."""
    work = work_dir or new_work_dir(spark, "hdfs_lines_to_topic_echo")
    return publish_with_echo(landed_lines(spark, data_dir, "hdfs://"), f"{work}/topics", topic,
                             f"{work}/echo", kafka_bootstrap=kafka_bootstrap, acks="all", retries=0)


def local_lines_to_topic_echo(spark: SparkSession, data_dir: str, topic: str = "landing.local",
                              work_dir: str | None = None, kafka_bootstrap: str | None = None) -> DataFrame:
    """Publish every line of the ``file:///`` landed files with default delivery settings,
    and echo it to a second output."""
    work = work_dir or new_work_dir(spark, "local_lines_to_topic_echo")
    return publish_with_echo(landed_lines(spark, data_dir, "file:///"), f"{work}/topics", topic,
                             f"{work}/echo", kafka_bootstrap=kafka_bootstrap, acks=None, retries=None)


def hdfs_lines_to_topic_receipts(spark: SparkSession, data_dir: str, topic: str = "landing.web",
                                 partitions: int = 5, target_dir: str | None = None,
                                 observation=None, kafka_bootstrap: str | None = None) -> DataFrame:
    """Publish the ``hdfs://`` lines round robin and report each record's delivered position.

    Receipts are the written records read back between the end offsets before
    and after the write; they are exact when the topic has a single writer.
    Pass a :class:`pyspark.sql.Observation` to receive the ``sent`` count of
    the write itself.

    With ``kafka_bootstrap`` the lines go to a broker, acknowledged by all
    replicas and without retries; a failed send fails the job.
    """
    lines = landed_lines(spark, data_dir, "hdfs://")
    if observation is not None:
        lines = lines.observe(observation, F.count(F.lit(1)).alias("sent"))
    if kafka_bootstrap:
        return kafka.publish_with_receipts(lines, kafka_bootstrap, topic, acks="all", retries=0)
    target = target_dir or new_work_dir(spark, "hdfs_lines_to_topic_receipts")
    before = end_offsets_snapshot(spark, target, topic)
    rows = assign_offsets(lines, "seq", partitions, prior_ends=before)
    append_records(rows, target, topic)
    written = read_back(spark, target, topic)
    # ``before`` has one row per partition (bounded in end_offsets_snapshot).
    receipts = written.join(F.broadcast(before), "partition", "left").where(
        F.col("offset") >= F.coalesce("end_offset", F.lit(0)))
    return receipts.select("topic", "partition", "offset", "value")


def publish_lines(spark: SparkSession, data_dir: str, topic: str = "landing.all",
                  target_dir: str | None = None, kafka_bootstrap: str | None = None, acks: str | None = None,
                  retries: int | None = None) -> DataFrame:
    """Publish every line of every landed file as a keyless record; read the records back.

    With ``kafka_bootstrap`` they go to a broker with the given delivery
    settings (None keeps the client's defaults); a failed send fails the job.
    """
    lines = numbered_file_lines(tables.landed_files(spark, data_dir))
    if kafka_bootstrap:
        return kafka.publish_with_receipts(lines, kafka_bootstrap, topic, acks, retries).select(
            "topic", F.lit(None).cast("string").alias("key"), "value")
    target = target_dir or new_work_dir(spark, "publish_lines")
    append_records(assign_offsets(lines, "seq", 1), target, topic)
    return read_back(spark, target, topic).select("topic", "key", "value")


# Reference SQL (DuckDB) of the publishing jobs, over the input tables as views.
_ACCESS_SEQ = ("SELECT row_number() OVER (ORDER BY \"partition\", \"offset\") - 1 AS seq, "
               f"{utf8_text('value')} AS value FROM {records_once(chr(39).join(['topic = ', 'web.access', '']))}")

PUBLISH_ROUND_ROBIN_SQL = (f"SELECT CAST(seq % 4 AS INTEGER) AS \"partition\", seq // 4 AS \"offset\", value "
                           f"FROM ({_ACCESS_SEQ})")

PUBLISH_RANDOM_PARTITION_SQL = (
    "SELECT CAST(CAST('0x' || substr(md5('42:' || seq), 1, 8) AS BIGINT) % 5 AS INTEGER) AS \"partition\", value "
    f"FROM ({_ACCESS_SEQ})")

HDFS_LINES_TO_TOPIC_ECHO_SQL = (f"SELECT sink, value FROM ({landed_lines_sql(chr(39).join(['path LIKE ', 'hdfs://%', '']))}), "
                                "(VALUES ('topic'), ('echo')) s(sink)")

LOCAL_LINES_TO_TOPIC_ECHO_SQL = (f"SELECT sink, value FROM ({landed_lines_sql(chr(39).join(['path LIKE ', 'file:///%', '']))}), "
                                 "(VALUES ('topic'), ('echo')) s(sink)")

PUBLISH_LINES_SQL = f"SELECT 'landing.all' AS topic, CAST(NULL AS VARCHAR) AS key, value FROM ({LANDED_LINES_SQL})"

INCREMENTAL_FILE_INGEST_SQL = f"SELECT path, line_no, value FROM ({LANDED_LINES_SQL})"
