"""When readers got past each record of a partitioned log.

A record is processed at the earliest commit that is both no older than the
record and beyond its offset.  Commits may move backwards, so neither a join by
time nor one by offset finds it.  The search goes by minutes: the commits of the
record's own minute are looked at one by one; all later minutes fall into blocks
of 1, 2, 4 ... minutes, and the first block whose largest committed offset lies
beyond the record holds the answer.  Within a block only commits beyond all
earlier ones count, which makes it a lookup by offset.

Every step joins by partition and minute, or by partition and a short range of
offsets, so no partition of the log is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.operators.sequences import with_previous, with_running_max
from logbrook.session import stored

READER = ["group_id", "topic", "partition"]
BLOCK = [*READER, "level", "block"]

#: Offsets that share one list of commits; it holds no more commits than offsets.
OFFSETS = 1024


def _minute(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / 60)


def _shift(minute: str) -> Column:
    """A minute's block of ``2 ** level`` minutes."""
    return F.call_function("shiftright", F.col(minute), F.col("level"))


def with_processed_at(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Every record once for each group that reads its partition, with ``processed_at`` (null: not yet).

    ``records`` holds ``topic, partition, offset, timestamp``, each record once;
    ``commits`` holds ``group_id, topic, partition, committed_offset, commit_ts``.
    A group reads the partitions that it has commits for.
    """
    # Of the commits at one time only the farthest matters.
    commits = stored(commits.groupBy(*READER, "commit_ts").agg(F.max("committed_offset").alias("reach"))
                     .withColumn("minute", _minute("commit_ts")), "commits")
    span = commits.agg(F.min("minute").alias("first"), F.max("minute").alias("last")).first()
    first = (span["first"] or 0) - 1  # minutes count from here: older records all see the same commits
    levels = ((span["last"] or 0) - first).bit_length()
    commits = commits.withColumn("minute", F.col("minute") - first)
    records = records.withColumn("minute", F.greatest(_minute("timestamp") - first, F.lit(0)))
    every_level = F.explode(F.sequence(F.lit(0), F.lit(max(levels - 1, 0)))).alias("level")

    # Only the second block of each pair is ever behind a minute of the first.
    in_blocks = (commits.select("*", every_level).withColumn("block", _shift("minute")).where("block % 2 = 1"))
    minutes = records.select("topic", "partition", "minute").distinct().join(
        commits.select(*READER).distinct(), ["topic", "partition"])
    later = (minutes.select("*", every_level).withColumn("block", _shift("minute") + 1).where("block % 2 = 1")
             .join(in_blocks.groupBy(*BLOCK).agg(F.max("reach").alias("farthest")), BLOCK)
             .groupBy(*READER, "minute").agg(F.sort_array(F.collect_list(F.struct("level", "block", "farthest"))).alias("later")))
    own = commits.groupBy(*READER, "minute").agg(F.collect_list(F.struct("commit_ts", "reach")).alias("own"))
    around = minutes.join(own, [*READER, "minute"], "left").join(later, [*READER, "minute"], "left")

    offset = F.col("offset")
    soon = F.array_min(F.transform(F.filter("own", lambda c: (c.commit_ts >= F.col("timestamp")) & (c.reach > offset)),
                                   lambda c: c.commit_ts))
    searched = (records.join(around, ["topic", "partition", "minute"])
                .withColumn("soon", soon)
                .withColumn("at", F.when(F.col("soon").isNull(), F.get(F.filter("later", lambda b: b.farthest > offset), F.lit(0))))
                .select(*READER, "offset", "timestamp", "soon", "at.level", "at.block",
                        F.floor(offset / OFFSETS).alias("offsets")))
    found = searched.join(_steps(in_blocks, records), [*BLOCK, "offsets"], "left")
    late = F.array_min(F.transform(F.filter("steps", lambda s: s.reach > offset), lambda s: s.commit_ts))
    return found.select(*READER, "offset", "timestamp", F.coalesce("soon", late).alias("processed_at"))


def _steps(in_blocks: DataFrame, records: DataFrame) -> DataFrame:
    """For every block and range of offsets: the commits that were the first to pass some offset in it."""
    highs = with_running_max(in_blocks.drop("minute"), BLOCK, "commit_ts", F.col("reach"), _minute("commit_ts"), "high")
    steps = highs.groupBy(*BLOCK, F.col("high").alias("reach")).agg(F.min("commit_ts").alias("commit_ts"))
    steps = with_previous(steps, BLOCK, "reach", F.floor(F.col("reach") / (OFFSETS * OFFSETS)), "before")
    # Commits past the end of a partition cover no more than its records.
    ends = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    low, high = F.greatest("before", "first"), F.least(F.col("reach") - 1, "last")
    return (steps.join(ends, ["topic", "partition"]).withColumns({"low": low, "high": high}).where("low <= high")
            .withColumn("offsets", F.explode(F.sequence(F.floor(F.col("low") / OFFSETS), F.floor(F.col("high") / OFFSETS))))
            .groupBy(*BLOCK, "offsets").agg(F.collect_list(F.struct("reach", "commit_ts")).alias("steps")))
