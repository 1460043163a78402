"""Streaming reads of topic tables, start positions and micro-batch outputs.

A topic table grows by appended Parquet files; Spark's file stream source
turns it into an unbounded table of records and records progress in the
query checkpoint.  A new checkpoint replays everything; a reused one resumes
after the last completed batch.

Records may arrive in any order and at any age, so no read has a watermark and
none is dropped as late.  Redelivered copies are removed with a state that
grows with the gaps between offsets, not with the records (``seen``).

Every reader also takes a stream instead of a folder, such as one from a broker
(``logbrook.sinks.kafka.stream_kafka``), with the columns of a topic table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logbrook.session import apply_conf
from logbrook.sinks.attempts import committed_children, committed_path, write_committed
from logbrook.sinks.topic_table import read_topic_table
from logbrook.sources.topics import TOPIC_TABLE_SCHEMA
from logbrook.streaming.seen import first_deliveries


def read_topic_stream(spark: SparkSession, source: str | DataFrame, topics: Iterable[str] | str | None = None,
                      max_files_per_trigger: int | None = None, dedupe: bool = True,
                      starts: DataFrame | None = None) -> DataFrame:
    """An unbounded stream of the records of some topics (session pinned to UTC).

    ``source`` is a topic-table folder or a stream with its columns.  With
    ``dedupe`` each record comes once, as id, timestamp and value; without it
    all columns come, redelivered copies too.  ``starts`` skips what lies
    before the positions of :func:`latest_start`.
    """
    apply_conf(spark)
    if isinstance(source, str):
        reader = spark.readStream.schema(TOPIC_TABLE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        source = reader.parquet(source)
    if topics is not None:
        source = source.where(F.col("topic").isin([topics] if isinstance(topics, str) else list(topics)))
    if starts is not None:
        # One row per partition.  A partition that is new since then is read from its beginning.
        source = (source.join(F.broadcast(starts), ["topic", "partition"], "left")
                  .where(F.col("offset") >= F.coalesce("start_offset", "offset")).drop("start_offset"))
    return first_deliveries(source) if dedupe else source


def latest_start(spark: SparkSession, source: str | DataFrame, topics: list[str], state_dir: str) -> DataFrame | None:
    """The end offset of every partition at first start, where reading from ``latest`` begins.

    The offsets are saved under ``state_dir`` and later starts reuse them, so a
    restart never jumps to the end again.  Whatever is appended later lies at
    or above them, whatever its timestamp.  A stream that is passed in has
    its own start position (None).
    """
    if not isinstance(source, str):
        return None
    target = f"{state_dir}/start"
    if committed_path(spark, target, "offsets") is None:
        table = read_topic_table(spark, source).where(F.col("topic").isin(topics))
        ends = table.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset"))
        write_committed({"offsets": ends}, target)
    return spark.read.schema("topic STRING, partition INT, start_offset BIGINT").parquet(
        committed_path(spark, target, "offsets"))


def run(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
        output_mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``batch_fn``.

    ``trigger`` defaults to one micro-batch every 10 seconds; pass
    ``{"availableNow": True}`` to process what is there and stop.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.foreachBatch(batch_fn).start()


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>`` as a committed attempt.

    A retried batch writes a new attempt; readers use one committed attempt
    per batch, so the output is exactly once and nothing is deleted.
    """
    write_committed({"rows": df}, f"{out_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All micro-batch outputs with their ``batch_id`` (BIGINT)."""
    done = committed_children(spark, out_dir, "batch_id=")
    if not done:
        return spark.createDataFrame([], f"batch_id BIGINT, {schema}")
    paths = [f"{out_dir}/{name}/a={attempt}/rows" for name, attempt in sorted(done.items())]
    rows = spark.read.schema(schema).parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch_id=([0-9]+)/", 1).cast("long")
    return rows.select(batch.alias("batch_id"), "*")


def latest_per_key(updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """From appended per-batch updates, each key's row of the newest batch."""
    return (updates.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in columns]))
