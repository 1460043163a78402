"""Consumer-group jobs: lag, restart positions, regressions and stalled partitions.

``group_commits`` holds one row per offset commit: the next offset a group
will read on a topic partition.  Partition ends come from the record archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.reference_sql import records_once, utc
from logbrook.operators.progress import with_processed_at
from logbrook.operators.sequences import with_previous
from logbrook.sources.topics import RECORD_ID, partition_ends

GROUP_PARTITION = ["group_id", "topic", "partition"]


def last_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the commit with the greatest time, then offset."""
    last = F.max_by(F.struct("commit_ts", "committed_offset"),
                    F.struct("commit_ts", "committed_offset"))
    return (commits.groupBy(*GROUP_PARTITION).agg(last.alias("c"))
            .select(*GROUP_PARTITION, F.col("c.committed_offset").alias("committed_offset"),
                    F.col("c.commit_ts").alias("last_commit_ts")))


def archive_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_ends(tables.topic_records(spark, data_dir).select(*RECORD_ID))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last committed offset, partition end and lag per group and topic partition."""
    last = last_commits(tables.group_commits(spark, data_dir))
    ends = archive_ends(spark, data_dir).select("topic", "partition", "end_offset")
    return (last.join(ends, ["topic", "partition"], "left")
            .select(*GROUP_PARTITION, "committed_offset", "last_commit_ts", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


def group_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each group restarts every partition of its topics, falling back to earliest."""
    commits = tables.group_commits(spark, data_dir)
    ends = archive_ends(spark, data_dir)
    groups = commits.select("group_id", "topic").distinct()
    targets = groups.join(ends, "topic")
    last = last_commits(commits).select(*GROUP_PARTITION, "committed_offset")
    j = targets.join(last, GROUP_PARTITION, "left")
    in_range = F.col("committed_offset").between(F.col("first_offset"), F.col("end_offset"))
    return j.select(
        *GROUP_PARTITION,
        F.when(in_range, F.col("committed_offset")).otherwise(F.col("first_offset")).alias("start_offset"),
        F.when(F.col("committed_offset").isNull(), "no_commit")
        .when(in_range, "committed").otherwise("out_of_range").alias("reason"))


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that move a group backwards on a partition, with the size of the rewind.

    Commits are ordered by (time, offset) within each group partition; the
    order is taken per hour of commit time with the previous commit carried
    across hours, so a group partition with a huge commit history is spread
    over many tasks.
    """
    commits = (tables.group_commits(spark, data_dir)
               .select(*GROUP_PARTITION, "commit_ts", "committed_offset").distinct()
               .withColumn("_order", F.struct("commit_ts", "committed_offset")))
    prev = with_previous(commits, GROUP_PARTITION, "_order", F.date_trunc("hour", "commit_ts"), name="_prev")
    return (prev.where(F.col("committed_offset") < F.col("_prev.committed_offset"))
            .select(*GROUP_PARTITION, "commit_ts", "committed_offset",
                    F.col("_prev.committed_offset").alias("previous_offset"),
                    (F.col("_prev.committed_offset") - F.col("committed_offset")).alias("rewind")))


def stalled_partitions(spark: SparkSession, data_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Partitions with unread records whose group has not committed for over 30 minutes."""
    records = tables.topic_records(spark, data_dir)
    # One scalar: the newest record time, the clock the idle time is measured on.
    as_of = records.agg(F.max("timestamp")).first()[0]
    last = last_commits(tables.group_commits(spark, data_dir))
    ends = archive_ends(spark, data_dir).select("topic", "partition", "end_offset")
    j = last.join(ends, ["topic", "partition"])
    idle_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_commit_ts")
    lag = F.col("end_offset") - F.col("committed_offset")
    return (j.where((lag > 0) & (idle_us > idle_minutes * 60 * 1_000_000))
            .select(*GROUP_PARTITION, "last_commit_ts", "committed_offset", "end_offset",
                    lag.alias("lag"), F.floor(idle_us / 60_000_000).cast("long").alias("idle_minutes")))


def group_processing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the records of each topic and hour waited until each consumer group had committed past them."""
    records = tables.topic_records(spark, data_dir).select(*RECORD_ID, "timestamp").distinct()
    delay = F.unix_micros("processed_at") - F.unix_micros("timestamp")
    return (with_processed_at(records, tables.group_commits(spark, data_dir))
            .groupBy("group_id", "topic", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("processed_at").isNull(), 1)).alias("pending"),
                 (F.sum(delay.cast("decimal(20,0)")).cast("double") / F.count("processed_at") / 1_000_000).alias("mean_delay_s"),
                 (F.max(delay) / 1_000_000).alias("max_delay_s")))


# Reference SQL (DuckDB) of what the group jobs return, over the input tables as views.
_LAST_COMMIT = (
    "SELECT group_id, topic, \"partition\", committed_offset, timezone('UTC', commit_ts) AS last_commit_ts "
    "FROM group_commits QUALIFY row_number() OVER (PARTITION BY group_id, topic, \"partition\" "
    "ORDER BY commit_ts DESC, committed_offset DESC) = 1")
_ENDS = ("SELECT topic, \"partition\", min(\"offset\") AS first_offset, max(\"offset\") + 1 AS end_offset "
         "FROM topic_records GROUP BY ALL")

CONSUMER_GROUP_LAG_SQL = (
    f"SELECT c.group_id, c.topic, c.\"partition\", c.committed_offset, c.last_commit_ts, e.end_offset, "
    f"e.end_offset - c.committed_offset AS lag FROM ({_LAST_COMMIT}) c LEFT JOIN ({_ENDS}) e "
    "USING (topic, \"partition\")")

GROUP_RESUME_OFFSETS_SQL = (
    f"SELECT g.group_id, e.topic, e.\"partition\", CASE WHEN c.committed_offset BETWEEN e.first_offset AND "
    "e.end_offset THEN c.committed_offset ELSE e.first_offset END AS start_offset, CASE WHEN "
    "c.committed_offset IS NULL THEN 'no_commit' WHEN c.committed_offset BETWEEN e.first_offset AND e.end_offset "
    f"THEN 'committed' ELSE 'out_of_range' END AS reason FROM (SELECT DISTINCT group_id, topic FROM group_commits) g "
    f"JOIN ({_ENDS}) e USING (topic) LEFT JOIN ({_LAST_COMMIT}) c ON c.group_id = g.group_id AND "
    "c.topic = e.topic AND c.\"partition\" = e.\"partition\"")

COMMIT_REGRESSIONS_SQL = (
    "SELECT group_id, topic, \"partition\", commit_ts, committed_offset, previous_offset, "
    "previous_offset - committed_offset AS rewind FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY "
    "group_id, topic, \"partition\" ORDER BY commit_ts, committed_offset) AS previous_offset FROM "
    "(SELECT DISTINCT group_id, topic, \"partition\", committed_offset, timezone('UTC', commit_ts) AS commit_ts "
    "FROM group_commits)) WHERE committed_offset < previous_offset")

STALLED_PARTITIONS_SQL = (
    f"SELECT c.group_id, c.topic, c.\"partition\", c.last_commit_ts, c.committed_offset, e.end_offset, "
    "e.end_offset - c.committed_offset AS lag, CAST(floor((epoch_us(a.as_of) - epoch_us(c.last_commit_ts)) / "
    f"60000000) AS BIGINT) AS idle_minutes FROM ({_LAST_COMMIT}) c JOIN ({_ENDS}) e USING (topic, \"partition\"), "
    "(SELECT timezone('UTC', max(timestamp)) AS as_of FROM topic_records) a WHERE e.end_offset - c.committed_offset > 0 "
    "AND epoch_us(a.as_of) - epoch_us(c.last_commit_ts) > 30 * 60000000")

GROUP_PROCESSING_DELAY_SQL = (
    "WITH g AS (SELECT DISTINCT group_id, topic, \"partition\" FROM group_commits), "
    f"r AS (SELECT g.group_id, o.* FROM g JOIN {records_once()} o USING (topic, \"partition\")), "
    "p AS (SELECT r.group_id, r.topic, r.timestamp AS ts, min(c.commit_ts) AS done FROM r LEFT JOIN group_commits c ON "
    "c.group_id = r.group_id AND c.topic = r.topic AND c.\"partition\" = r.\"partition\" AND c.commit_ts >= r.timestamp "
    "AND c.committed_offset > r.\"offset\" GROUP BY r.group_id, r.topic, r.\"partition\", r.\"offset\", r.timestamp) "
    f"SELECT group_id, topic, date_trunc('hour', {utc('ts')}) AS hour, count(*) AS records, "
    "count(*) FILTER (WHERE done IS NULL) AS pending, "
    "CAST(sum(epoch_us(done) - epoch_us(ts)) AS DOUBLE) / count(done) / 1000000 AS mean_delay_s, "
    "max(epoch_us(done) - epoch_us(ts)) / 1000000 AS max_delay_s FROM p GROUP BY ALL")
