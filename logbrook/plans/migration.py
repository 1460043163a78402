"""Moving a topic archive to a new, empty cluster without losing any group's position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.reference_sql import records_once
from logbrook.operators.sequences import number_rows
from logbrook.plans.groups import GROUP_PARTITION, last_commits
from logbrook.session import new_work_dir, written
from logbrook.sources.topics import ENVELOPE_COLUMNS, distinct_records

#: Offsets per bucket when renumbering a partition in parallel.
OFFSET_BUCKET = 1 << 16


def translate_positions(positions: DataFrame, offsets: DataFrame) -> DataFrame:
    """The new offset of any old position, stored or not: the number of records below it.

    ``positions`` holds ``topic, partition, committed_offset`` and any other columns;
    ``offsets`` holds ``topic, partition, offset``, each record once.  Adds
    ``new_offset`` and ``remaining``, the records at or above the position.
    Positions in partitions without records are left out.

    Whole buckets of offsets are counted first, so that a position only meets
    the offsets of its own bucket.
    """
    place = ["topic", "partition"]
    keyed = positions.select(*place, "committed_offset").distinct().withColumn(
        "own", F.floor(F.col("committed_offset") / OFFSET_BUCKET))
    bucketed = offsets.select(*place, "offset", F.floor(F.col("offset") / OFFSET_BUCKET).alias("bucket"))
    whole = (keyed.join(bucketed.groupBy(*place, "bucket").agg(F.count(F.lit(1)).alias("n")), place)
             .groupBy(*place, "committed_offset", "own")
             .agg(F.sum("n").alias("records"), F.sum(F.when(F.col("bucket") < F.col("own"), F.col("n")).otherwise(0)).alias("lower")))
    inside = (keyed.join(bucketed.withColumnRenamed("bucket", "own"), [*place, "own"])
              .groupBy(*place, "committed_offset")
              .agg(F.count(F.when(F.col("offset") < F.col("committed_offset"), 1)).alias("inside")))
    new = F.col("lower") + F.coalesce("inside", F.lit(0))
    ranks = whole.join(inside, [*place, "committed_offset"], "left").select(
        *place, "committed_offset", new.alias("new_offset"), (F.col("records") - new).alias("remaining"))
    return positions.join(ranks, [*place, "committed_offset"])


def cluster_migration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy every archived record once to new topics and translate the groups' positions.

    Records keep topic, partition, order and content; their offsets run from 0
    without gaps.  Writes the new ``topics`` and ``offsets``, the old and new
    offset of every record.
    """
    out = out_dir or new_work_dir(spark, "cluster_migration")
    records = distinct_records(tables.topic_records(spark, data_dir).select(*ENVELOPE_COLUMNS))
    numbered = number_rows(records, ["offset"], [F.floor(F.col("offset") / OFFSET_BUCKET)], ["topic", "partition"], "new_offset")
    moved = written(numbered.withColumnRenamed("offset", "old_offset").withColumnRenamed("new_offset", "offset"),
                    f"{out}/topics", ["topic", "partition"])
    offsets = written(moved.select("topic", "partition", "old_offset", F.col("offset").alias("new_offset")), f"{out}/offsets")
    positions = last_commits(tables.group_commits(spark, data_dir)).drop("last_commit_ts")
    return translate_positions(positions, offsets.withColumnRenamed("old_offset", "offset")).select(
        *GROUP_PARTITION, "committed_offset", "new_offset", "remaining")


# Reference SQL (DuckDB) of the translated positions, over the input tables as views.
CLUSTER_MIGRATION_SQL = (
    "WITH c AS (SELECT group_id, topic, \"partition\", arg_max(committed_offset, (commit_ts, committed_offset)) AS "
    f"committed_offset FROM group_commits GROUP BY ALL), r AS (SELECT * FROM {records_once()}) "
    "SELECT group_id, topic, \"partition\", committed_offset, count(*) FILTER (WHERE r.\"offset\" < committed_offset) AS "
    "new_offset, count(*) FILTER (WHERE r.\"offset\" >= committed_offset) AS remaining FROM c JOIN r USING (topic, "
    "\"partition\") GROUP BY group_id, topic, \"partition\", committed_offset")
