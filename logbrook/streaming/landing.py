"""Landed access files published to a topic as they arrive, and live request totals per client.

The two jobs run apart from each other, each with its own saved progress.  Both
start a query with a micro-batch every 10 seconds, which runs until it is stopped;
with the trigger ``{"availableNow": True}`` it ends when all that is there is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logbrook.functions.text import TAB, decode_utf8, field_at, java_split
from logbrook.plans.files import numbered_file_lines
from logbrook.sinks import kafka
from logbrook.sinks.attempts import committed_path, write_committed
from logbrook.sinks.topic_table import append_records, assign_offsets, end_offsets_snapshot
from logbrook.streaming.jobs import EVERY_10_SECONDS, print_top_rows
from logbrook.streaming.topics import latest_per_key, read_batches, read_topic_stream, run, write_batch

ENDS = "partition INT, end_offset BIGINT"


def publish_arrivals(files: DataFrame, table_dir: str, topic: str, state_dir: str, partitions: int = 4,
                     trigger: dict | None = EVERY_10_SECONDS, kafka_bootstrap: str | None = None) -> StreamingQuery:
    """Start publishing the lines of arriving files (a stream with ``content``) as keyless records of ``topic``.

    A file with the bytes of an earlier one is left out; the state remembers one
    digest per distinct file.  The positions at which a micro-batch begins are saved
    before it writes, so a repeated batch writes the same records at the same
    offsets, which readers take as redelivered copies.

    With ``kafka_bootstrap`` the records go to a broker instead, acknowledged by
    all replicas and without retries; a failed send fails the job.  A broker may
    get a batch again that failed half way.
    """
    spark = files.sparkSession
    # The digest stands for the file's name, so that line order does not depend on which copy came first.
    once = files.select(F.sha2("content", 256).alias("path"), "content").dropDuplicates(["path"])

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = numbered_file_lines(df)
        if kafka_bootstrap:
            kafka.publish_kafka(lines, kafka_bootstrap, topic, acks="all", retries=0)
            return
        start = f"{state_dir}/starts/batch_id={batch_id}"
        if committed_path(spark, start, "ends") is None:
            write_committed({"ends": end_offsets_snapshot(spark, table_dir, topic)}, start)
        ends = spark.read.schema(ENDS).parquet(committed_path(spark, start, "ends"))
        append_records(assign_offsets(lines, "seq", partitions, prior_ends=ends), table_dir, topic)

    return run(once, f"{state_dir}/checkpoint", batch, trigger=trigger)


def count_clients(spark: SparkSession, source: str | DataFrame, topic: str, state_dir: str,
                  trigger: dict | None = EVERY_10_SECONDS) -> StreamingQuery:
    """Start counting lines per client value (field 4 of tab-separated lines) from the beginning of ``topic``.

    Each micro-batch writes the totals it changed and prints the ten largest of
    them, and how many lines with fewer than five fields have been dropped so far.
    """
    lines = read_topic_stream(spark, source, topic).where(F.col("value").isNotNull())
    totals = (lines.select(field_at(java_split(decode_utf8("value"), TAB), 4).alias("ip"))
              .groupBy("ip").agg(F.count(F.lit(1)).alias("cnt")))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch(df, f"{state_dir}/updates", batch_id)
        print_top_rows(df.where("ip is not null"), "ip", batch_id)
        for row in df.where("ip is null").collect():  # the short lines: one group
            print(f"   {row['cnt']} lines with fewer than five fields dropped so far")
        df.unpersist()

    return run(totals, f"{state_dir}/checkpoint", batch, output_mode="update", trigger=trigger)


def client_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The totals that :func:`count_clients` has reached, as ``ip`` and ``cnt``."""
    updates = read_batches(spark, f"{state_dir}/updates", "ip STRING, cnt BIGINT")
    return latest_per_key(updates, ["ip"], ["cnt"]).where("ip is not null")
