"""Incremental ingest of a landing folder into a topic, exactly once across restarts.

New files are picked up by Spark's file stream source (text format, oldest
first, large files split between tasks), numbered per file from their
splits, and published round robin as keyless records whose headers carry the
source ``path`` and ``line_no``.  Progress is
the query checkpoint; a retried batch first drops lines the topic already
holds, so no line is published twice and none is skipped.  The end offsets at
which a batch begins are saved before it writes: only a retried batch reads the
topic for lines, and only those from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.plans.files import number_lines
from logbrook.sinks.attempts import committed_path, write_committed
from logbrook.sinks.topic_table import append_records, assign_offsets, end_offsets_snapshot, read_topic_table
from logbrook.sources.files import number_split_lines
from logbrook.streaming.topics import run

AVAILABLE_NOW = {"availableNow": True}


def _header(name: str):
    return F.filter("headers", lambda h: h["key"] == F.lit(name))[0]["value"].cast("string")


def published_lines(spark: SparkSession, table_dir: str, topic: str, since: DataFrame | None = None) -> DataFrame:
    """The published lines of ``topic`` as ``path, line_no, value`` (from record headers).

    ``since`` leaves out what lies before these end offsets.
    """
    t = read_topic_table(spark, table_dir).where(F.col("topic") == topic)
    if since is not None:
        # One row per partition (see end_offsets_snapshot), so it is broadcast.
        t = t.join(F.broadcast(since), "partition", "left").where(F.col("offset") >= F.coalesce("end_offset", F.lit(0)))
    return t.select(_header("path").alias("path"), _header("line_no").cast("long").alias("line_no"),
                    F.col("value").cast("string").alias("value"))


def ingest_landing(spark: SparkSession, landing_dir: str, table_dir: str, topic: str, state_dir: str,
                   partitions: int = 4, trigger: dict | None = AVAILABLE_NOW,
                   max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Publish the lines of every newly landed file; returns all published lines read back.

    A micro-batch takes files in the order of their times until they reach
    ``max_bytes_per_trigger``, so the number of batches does not grow with the number of files.
    """
    files = (spark.readStream.format("text").option("maxBytesPerTrigger", str(max_bytes_per_trigger))
             .load(landing_dir)
             .select(F.make_valid_utf8(F.col("value")).alias("value"),
                     F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified"),
                     F.col("_metadata.file_block_start").alias("block")))

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = number_split_lines(df.withColumn("_id", F.monotonically_increasing_id()), "modified")
        fresh, ends = number_lines(lines, "modified"), end_offsets_snapshot(spark, table_dir, topic)
        start = f"{state_dir}/starts/batch_id={batch_id}"
        begun = committed_path(spark, start, "ends")
        if begun is None:
            write_committed({"ends": ends}, start)
        else:
            done = published_lines(spark, table_dir, topic, spark.read.schema(ends.schema).parquet(begun))
            fresh = fresh.join(done.select("path", "line_no"), ["path", "line_no"], "left_anti")
        headers = F.array(
            F.struct(F.lit("path").alias("key"), F.col("path").cast("binary").alias("value")),
            F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value")))
        rows = assign_offsets(fresh.withColumn("headers", headers), "seq", partitions, prior_ends=ends)
        append_records(rows, table_dir, topic)

    query = run(files, f"{state_dir}/checkpoint", batch, trigger=trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return published_lines(spark, table_dir, topic)
