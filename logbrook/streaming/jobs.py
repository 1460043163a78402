"""Structured Streaming jobs over topic tables.

Every job takes the topic table folder (or a stream with its columns, such as
one from a broker), a state folder (checkpoint and outputs) and a trigger.  Outputs are written per micro-batch under
``batch_id=<n>`` (overwritten when a batch is retried), so each batch's
result is exactly once; results are read back from those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from logbrook.functions.access import parse_access_fields
from logbrook.functions.text import LEGACY_SEPARATOR, decode_utf8, field_at, java_split, split_access_fields, words
from logbrook.operators.counts import count_by
from logbrook.operators.merge import insert_new, read_or_empty, read_state, update_state
from logbrook.plans.access import error_minutes, spike_filter
from logbrook.plans.profiles import latest_per_key as latest_profile_per_key
from logbrook.sources.topics import ACCESS_TOPICS, LEGACY_ACCESS_TOPIC, NOTES_TOPICS, PROFILES_TOPIC, RECORD_ID
from logbrook.streaming.topics import (
    latest_per_key, latest_start, read_batches, read_topic_stream, run, write_batch)

AVAILABLE_NOW = {"availableNow": True}
#: The micro-batch interval of the live counts.
EVERY_10_SECONDS = {"processingTime": "10 seconds"}


#: Batches between two looks at the progress reports, of which a query keeps the last 100.
NOTE_EVERY = 25


def finish(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def print_top_rows(df: DataFrame, key: str, batch_id: int, n: int = 10) -> None:
    top = df.orderBy(F.col("cnt").desc(), F.col(key)).limit(n).collect()
    print(f"-- batch {batch_id}: " + ", ".join(f"({r[key]!r},{r['cnt']})" for r in top))


# -- replay and positions ---------------------------------------------------------------

def replay_topic(spark: SparkSession, table_dir: str | DataFrame, topic: str | list[str], state_dir: str,
                 trigger: dict | None = AVAILABLE_NOW) -> DataFrame:
    """Replay one or more topics as one stream from saved progress.

    A new state folder starts at the earliest offset.  Returns every row
    emitted so far with its ``batch_id``.
    """
    stream = read_topic_stream(spark, table_dir, topic).select(
        "topic", "partition", "offset", decode_utf8("value").alias("value"))
    out = f"{state_dir}/out"
    finish(run(stream, f"{state_dir}/checkpoint", lambda df, b: write_batch(df, out, b), trigger=trigger))
    return read_batches(spark, out, "topic STRING, partition INT, offset BIGINT, value STRING")


def subscribe_latest(spark: SparkSession, table_dir: str | DataFrame, topics: list[str], state_dir: str,
                     trigger: dict | None = AVAILABLE_NOW) -> DataFrame:
    """Read only records appended after the first start (the backlog is skipped)."""
    starts = latest_start(spark, table_dir, topics, state_dir)
    stream = read_topic_stream(spark, table_dir, topics, starts=starts).select(
        "topic", "partition", "offset", decode_utf8("value").alias("value"))
    out = f"{state_dir}/out"
    finish(run(stream, f"{state_dir}/checkpoint", lambda df, b: write_batch(df, out, b), trigger=trigger))
    return read_batches(spark, out, "topic STRING, partition INT, offset BIGINT, value STRING")


# -- per-batch counts -------------------------------------------------------------------

def start_live_word_count(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                          trigger: dict | None = EVERY_10_SECONDS, print_top: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the word count of both notes topics, one micro-batch every 10 seconds.

    The first start skips the backlog (what lies before the end offsets then); counts are
    per micro-batch, written under ``<state_dir>/out/batch_id=<n>``, and each
    batch's ten most frequent words are printed.  Progress is the checkpoint
    in ``state_dir``, so a restart resumes after the last completed batch.
    ``max_files_per_trigger`` caps how much one micro-batch reads.
    """
    starts = latest_start(spark, table_dir, list(NOTES_TOPICS), state_dir)
    stream = read_topic_stream(spark, table_dir, NOTES_TOPICS, max_files_per_trigger, starts=starts)
    out = f"{state_dir}/out"

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = df.where(F.col("value").isNotNull()).select(decode_utf8("value").alias("text"))
        counts = count_by(lines.select(F.explode(words("text")).alias("word")), "word").persist()
        write_batch(counts, out, batch_id)
        if print_top:
            print_top_rows(counts, "word", batch_id)
        counts.unpersist()

    return run(stream, f"{state_dir}/checkpoint", batch, trigger=trigger)


def live_word_count(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                    trigger: dict | None = AVAILABLE_NOW, print_top: bool = True) -> DataFrame:
    """Catch up :func:`start_live_word_count` on what has arrived; returns every batch's counts."""
    finish(start_live_word_count(spark, table_dir, state_dir, trigger, print_top))
    return read_batches(spark, f"{state_dir}/out", "word STRING, cnt BIGINT").select("batch_id", "word", "cnt")


def start_live_ip_count(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                        trigger: dict | None = EVERY_10_SECONDS, print_top: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the field-4 count of the legacy access topic, one micro-batch every 10 seconds.

    Reads from the earliest offset.  Short records (under five fields) are
    dropped; their number per batch is written to ``<state_dir>/dropped``
    and each batch's ten most frequent values are printed.  ``max_files_per_trigger``
    caps how much one micro-batch reads.
    """
    stream = read_topic_stream(spark, table_dir, LEGACY_ACCESS_TOPIC, max_files_per_trigger=max_files_per_trigger)
    out, dropped = f"{state_dir}/out", f"{state_dir}/dropped"

    def batch(df: DataFrame, batch_id: int) -> None:
        fields = (df.where(F.col("value").isNotNull())
                  .select(java_split(decode_utf8("value"), LEGACY_SEPARATOR).alias("f")).persist())
        kept = fields.where(F.size("f") >= 5)
        counts = count_by(kept.select(field_at("f", 4).alias("ip")), "ip").persist()
        write_batch(counts, out, batch_id)
        write_batch(fields.agg(F.count(F.when(F.size("f") < 5, 1)).alias("dropped_short"),
                               F.count(F.lit(1)).alias("records")), dropped, batch_id)
        fields.unpersist()
        if print_top:
            print_top_rows(counts, "ip", batch_id)
        counts.unpersist()

    return run(stream, f"{state_dir}/checkpoint", batch, trigger=trigger)


def live_ip_count(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                  trigger: dict | None = AVAILABLE_NOW, print_top: bool = True) -> DataFrame:
    """Catch up :func:`start_live_ip_count` on what has arrived; returns every batch's counts."""
    finish(start_live_ip_count(spark, table_dir, state_dir, trigger, print_top))
    return read_batches(spark, f"{state_dir}/out", "ip STRING, cnt BIGINT").select("batch_id", "ip", "cnt")


# -- stateful results -----------------------------------------------------------------

def live_ip_sliding_count(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                          trigger: dict | None = AVAILABLE_NOW, size: str = "30 seconds",
                          slide: str = "10 seconds") -> DataFrame:
    """Client values of the legacy topic over sliding record-time windows, updated per batch."""
    stream = read_topic_stream(spark, table_dir, LEGACY_ACCESS_TOPIC)
    fields = (stream.where(F.col("value").isNotNull())
              .select("timestamp", java_split(decode_utf8("value"), LEGACY_SEPARATOR).alias("f"))
              .where(F.size("f") >= 5).select("timestamp", field_at("f", 4).alias("ip")))
    counts = (fields.groupBy(F.window("timestamp", size, slide).alias("w"), "ip")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select(F.col("w.end").alias("window_end"), "ip", "cnt"))
    out = f"{state_dir}/updates"
    finish(run(counts, f"{state_dir}/checkpoint", lambda df, b: write_batch(df, out, b),
               output_mode="update", trigger=trigger))
    updates = read_batches(spark, out, "window_end TIMESTAMP, ip STRING, cnt BIGINT")
    return latest_per_key(updates, ["window_end", "ip"], ["cnt"])


def running_word_count(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                       trigger: dict | None = AVAILABLE_NOW) -> DataFrame:
    """Cumulative word counts of both notes topics, emitted as changed totals per batch."""
    stream = read_topic_stream(spark, table_dir, NOTES_TOPICS)
    totals = (stream.where(F.col("value").isNotNull())
              .select(F.explode(words(decode_utf8("value"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))
    out = f"{state_dir}/updates"
    finish(run(totals, f"{state_dir}/checkpoint", lambda df, b: write_batch(df, out, b),
               output_mode="update", trigger=trigger))
    return latest_per_key(read_batches(spark, out, "word STRING, cnt BIGINT"), ["word"], ["cnt"])


def profile_state_upsert(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                         trigger: dict | None = AVAILABLE_NOW) -> DataFrame:
    """Upsert ``user.profiles`` into a table keyed by user; deletion markers remove keys.

    The latest record of every (key, partition) is Spark streaming state
    (kept in the state store and checkpointed, so it survives restarts);
    each micro-batch writes only the (key, partition) rows it changed, under
    its batch id.  The keyed table picks per key the latest of those rows
    (later timestamp, then larger partition) and hides deleted keys.
    Redelivered copies need no dedupe: taking the largest offset is
    idempotent, and so is replaying a batch.
    """
    stream = read_topic_stream(spark, table_dir, PROFILES_TOPIC, dedupe=False).where(
        F.col("key").isNotNull())
    latest = (stream.groupBy("key", "partition")
              .agg(F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("r"))
              .select("key", "partition", "r.offset", "r.timestamp", "r.value"))
    changes = f"{state_dir}/changes"
    finish(run(latest, f"{state_dir}/checkpoint", lambda df, b: write_batch(df, changes, b),
               output_mode="update", trigger=trigger))
    return profile_table(spark, state_dir)


def profile_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The keyed profile table from the changed rows written so far."""
    changes = read_batches(spark, f"{state_dir}/changes",
                           "key BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    per_partition = latest_per_key(changes, ["key", "partition"], ["offset", "timestamp", "value"])
    latest = latest_profile_per_key(per_partition).where(F.col("value").isNotNull())
    return latest.select(decode_utf8("key").alias("key"), "partition", "offset", "timestamp",
                         decode_utf8("value").alias("value"))


def parsed_access_stream(spark: SparkSession, table_dir: str | DataFrame, dedupe: bool = True) -> DataFrame:
    stream = (read_topic_stream(spark, table_dir, ACCESS_TOPICS, dedupe=dedupe)
              .where(F.col("value").isNotNull()))
    fields = stream.select(*RECORD_ID, "timestamp",
                           split_access_fields(decode_utf8("value"), F.col("topic")).alias("fields"))
    return parse_access_fields(fields)


def live_error_spike_alerts(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                            trigger: dict | None = AVAILABLE_NOW) -> DataFrame:
    """Parse access records as they arrive, quarantine bad lines, keep per-minute counts, alert.

    Per-minute request and error counts are state kept across batches; the
    alerts are the minutes that currently pass the rule, so an alert whose
    share later drops is withdrawn.
    """
    parsed = parsed_access_stream(spark, table_dir)
    quarantine, minutes = f"{state_dir}/quarantine", f"{state_dir}/minutes"

    def combine(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        fresh = error_minutes(batch)
        if previous is not None:
            fresh = previous.unionByName(fresh)
        return fresh.groupBy("vhost", "minute").agg(F.sum("requests").cast("long").alias("requests"),
                                                     F.sum("errors").cast("long").alias("errors"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch(df.where(F.col("reason").isNotNull()).select(*RECORD_ID, "reason"), quarantine, batch_id)
        update_state(minutes, batch_id, df.where(F.col("reason").isNull()), combine)
        df.unpersist()

    finish(run(parsed, f"{state_dir}/checkpoint", batch, trigger=trigger))
    state = read_state(spark, minutes)
    if state is None:
        return spark.createDataFrame([], "vhost STRING, minute TIMESTAMP, requests BIGINT, errors BIGINT, error_share DOUBLE")
    return spike_filter(state)


def watermark_late_drops(spark: SparkSession, table_dir: str | DataFrame, state_dir: str,
                         trigger: dict | None = AVAILABLE_NOW, delay: str = "10 minutes") -> DataFrame:
    """Event-time minute counts of access requests with a watermark; late rows are dropped.

    Minutes are emitted once the watermark passes them (append mode); the
    number of rows the watermark dropped per batch is written to
    ``<state_dir>/dropped`` from the query's progress reports.
    """
    req = (parsed_access_stream(spark, table_dir, dedupe=False).where(F.col("reason").isNull())
           .withWatermark("event_time", delay).dropDuplicatesWithinWatermark(RECORD_ID))
    counts = (req
              .groupBy(F.window("event_time", "1 minute").alias("w"), "vhost")
              .agg(F.count(F.lit(1)).alias("requests"))
              .select(F.col("w.start").alias("minute"), "vhost", "requests"))
    out, dropped, started = f"{state_dir}/out", {}, []

    def note_drops() -> None:
        for report in started[0].recentProgress:
            dropped[report["batchId"]] = sum(op.get("numRowsDroppedByWatermark", 0) for op in report.get("stateOperators", []))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)
        if started and batch_id % NOTE_EVERY == 0:
            note_drops()

    started.append(run(counts, f"{state_dir}/checkpoint", batch, output_mode="append", trigger=trigger))
    finish(started[0])
    note_drops()
    spark.createDataFrame(sorted(dropped.items()), "batch_id BIGINT, dropped BIGINT").write.mode("append").parquet(
        f"{state_dir}/dropped")
    return read_batches(spark, out, "minute TIMESTAMP, vhost STRING, requests BIGINT").select(
        "minute", "vhost", "requests")


def archive_stream(spark: SparkSession, table_dir: str | DataFrame, state_dir: str, archive_dir: str,
                   trigger: dict | None = AVAILABLE_NOW) -> DataFrame:
    """Copy every topic into an archive partitioned by topic, partition and day, each record once.

    Every batch inserts only record ids that the archive does not hold yet
    (the join is pruned to the batch's topics, partitions and days), so
    redeliveries, retried batches and restarts never write a record twice.
    """
    stream = read_topic_stream(spark, table_dir, dedupe=False).select(
        *RECORD_ID, "key", "value", "timestamp", "timestamp_type",
        F.to_date("timestamp").alias("day"))

    def batch(df: DataFrame, batch_id: int) -> None:
        insert_new(archive_dir, df, [*RECORD_ID, "day"], partition_by=["topic", "partition", "day"])

    finish(run(stream, f"{state_dir}/checkpoint", batch, trigger=trigger))
    return read_or_empty(spark, archive_dir, stream.schema)
