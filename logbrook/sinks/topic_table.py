"""Publishing records to a topic table, and reading topic tables back.

A topic table is a Parquet folder partitioned by ``topic`` and ``partition``
holding the record envelope.  Publishing assigns offsets the way a broker
does: each record gets the next offset of its target partition, starting at
that partition's end before the write.  Offsets are computed from a dense
sequence number (see :func:`logbrook.operators.sequences.number_rows`), so
assignment is a narrow, repeatable expression and a retried task writes the
same rows.

The same DataFrames can be sent to Kafka with :mod:`logbrook.sinks.kafka`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.functions.text import decode_utf8, encode_utf8
from logbrook.operators.sequences import number_rows
from logbrook.sources.topics import TOPIC_TABLE_SCHEMA


def read_topic_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """A topic table as envelope rows (an empty frame when nothing was published)."""
    try:
        return spark.read.schema(TOPIC_TABLE_SCHEMA).parquet(table_dir)
    except AnalysisException as err:
        # A folder that does not exist yet is a topic nobody has written to.
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], TOPIC_TABLE_SCHEMA)


def end_offsets(spark: SparkSession, table_dir: str, topic: str) -> DataFrame:
    """Per partition of ``topic``: the next offset a writer gets (largest + 1)."""
    t = read_topic_table(spark, table_dir).where(F.col("topic") == topic)
    return t.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


#: Most partitions a topic may have for its end offsets to be collected and broadcast.
MAX_PARTITIONS = 100_000


def end_offsets_snapshot(spark: SparkSession, table_dir: str, topic: str) -> DataFrame:
    """End offsets as they are now, fixed before a write changes them.

    The result has one row per partition of the topic (checked against a
    bound), so it is collected and rebuilt as a small local frame that later
    joins broadcast.
    """
    rows = [(r["partition"], r["end_offset"])
            for r in end_offsets(spark, table_dir, topic).limit(MAX_PARTITIONS + 1).collect()]
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"topic {topic} has more than {MAX_PARTITIONS} partitions")
    return spark.createDataFrame(rows, "partition INT, end_offset BIGINT")


def assign_offsets(df: DataFrame, seq: str, partitions: int, partition: Column | None = None,
                   prior_ends: DataFrame | None = None) -> DataFrame:
    """Choose each row's target partition and offset from its dense ``seq``.

    Without ``partition`` rows go round robin (``seq mod n``) and take offset
    ``end + seq div n``.  With an explicit partition column the offset is the
    row's rank within its partition (by ``seq``) after that partition's end.
    """
    if partition is None:
        out = df.withColumn("partition", F.pmod(F.col(seq), F.lit(partitions)).cast("int")) \
                .withColumn("_rank", F.floor(F.col(seq) / partitions).cast("long"))
    else:
        out = number_rows(df.withColumn("partition", partition.cast("int")), [seq],
                          [F.floor(F.col(seq) / (1 << 20))], group_cols=["partition"], name="_rank")
    if prior_ends is not None:
        # One row per target partition (see end_offsets_snapshot), so it is broadcast.
        out = out.join(F.broadcast(prior_ends), "partition", "left")
    else:
        out = out.withColumn("end_offset", F.lit(None).cast("long"))
    return (out.withColumn("offset", F.coalesce("end_offset", F.lit(0)) + F.col("_rank"))
            .drop("_rank", "end_offset"))


def append_records(df: DataFrame, table_dir: str, topic: str) -> None:
    """Append keyless text records (``partition, offset, value``) to ``topic``.

    ``key`` is null, ``value`` is the UTF-8 bytes of the text, ``timestamp``
    the write time and ``timestamp_type`` 1 (log-append time).  A ``headers``
    column, when present, is written as the record headers.
    """
    headers = (F.col("headers") if "headers" in df.columns
               else F.lit(None).cast("array<struct<key:string,value:binary>>"))
    rows = df.select(
        "offset", F.lit(None).cast("binary").alias("key"), encode_utf8("value").alias("value"),
        F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestamp_type"),
        headers.alias("headers"),
        F.lit(topic).alias("topic"), F.col("partition").cast("int").alias("partition"))
    rows.write.mode("append").partitionBy("topic", "partition").parquet(table_dir)


def read_back(spark: SparkSession, table_dir: str, topic: str) -> DataFrame:
    """The records of ``topic`` with key and value decoded to text."""
    t = read_topic_table(spark, table_dir).where(F.col("topic") == topic)
    return t.select("topic", "partition", "offset", decode_utf8("key").alias("key"),
                    decode_utf8("value").alias("value"), "timestamp")
