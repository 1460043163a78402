"""Checking what a publish run delivered, and sending what it lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.session import stored
from logbrook.operators.sequences import number_rows
from logbrook.sinks.topic_table import append_records, assign_offsets, end_offsets_snapshot, read_back

#: Copies of one missing line that are made at a time.
COPIES = 10_000


def compare_deliveries(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every distinct ``value`` that the two tables hold in different numbers.

    Returns ``landed`` and ``delivered``, its rows in each, and the difference as
    ``missing`` or ``extra``.  Both sides are counted in one pass; nothing is joined.
    """
    both = lines.select("value", F.lit(1).alias("l"), F.lit(0).alias("d")).union(
        delivered.select("value", F.lit(0), F.lit(1)))
    landed, arrived = F.col("landed"), F.col("delivered")
    return (both.groupBy("value").agg(F.sum("l").alias("landed"), F.sum("d").alias("delivered")).where(landed != arrived)
            .select("value", "landed", "delivered", F.greatest(landed - arrived, F.lit(0)).alias("missing"),
                    F.greatest(arrived - landed, F.lit(0)).alias("extra")))


def repair_deliveries(lines: DataFrame, topic_dir: str, topic: str, partitions: int = 1) -> DataFrame:
    """Republish every line that ``topic`` lacks, as often as it is missing, and audit again.

    Returns the first audit (:func:`compare_deliveries`); the job fails if the
    second one still finds a missing line.  Extra copies stay.
    """
    spark = lines.sparkSession
    found = stored(compare_deliveries(lines, read_back(spark, topic_dir, topic)), "audit")
    more = (found.where("missing > 0")
            .withColumn("from", F.explode(F.sequence(F.lit(0), F.col("missing") - 1, F.lit(COPIES))))
            .withColumn("copy", F.explode(F.sequence("from", F.least(F.col("from") + COPIES, F.col("missing")) - 1)))
            .select("value", "copy", F.pmod(F.xxhash64("value", "copy"), F.lit(1024)).alias("bucket")))
    numbered = number_rows(more, ["bucket", "value", "copy"], [F.col("bucket")])
    append_records(assign_offsets(numbered, "seq", partitions, prior_ends=end_offsets_snapshot(spark, topic_dir, topic)),
                   topic_dir, topic)
    left = compare_deliveries(lines, read_back(spark, topic_dir, topic)).agg(F.sum("missing")).first()[0]
    if left:
        raise RuntimeError(f"{left} lines are still missing from {topic} after the repair")
    return found
