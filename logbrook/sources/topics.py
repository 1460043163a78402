"""Topic archives: the record envelope, deduplication and partition selection.

A topic table stores one row per record as a reader receives it:
``topic, partition, offset, key, value, timestamp, timestamp_type, headers``.
Redelivered records appear more than once with identical content, so the
triple ``(topic, partition, offset)`` identifies a record.

Deduplicating on the triple shuffles on a key that is unique per record, so it
spreads evenly even when one partition or key is hot; only the columns a job
needs survive column pruning into that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.functions.text import decode_utf8

RECORD_ID = ["topic", "partition", "offset"]

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp",
                    "timestamp_type", "headers"]

#: Schema of a topic table, with topic and partition last so that a table
#: partitioned by them reads back in the same column order.
TOPIC_TABLE_SCHEMA = ("offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, "
                      "timestamp_type INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, "
                      "topic STRING, partition INT")

NOTES_TOPICS = ("notes.text_a", "notes.text_b")
ACCESS_TOPIC = "web.access"
LEGACY_ACCESS_TOPIC = "web.access.legacy"
ACCESS_TOPICS = (ACCESS_TOPIC, LEGACY_ACCESS_TOPIC)
PROFILES_TOPIC = "user.profiles"


def select_topics(records: DataFrame, topics: Iterable[str] | str) -> DataFrame:
    """Records of the given topics (a filter Spark pushes into the scan)."""
    if isinstance(topics, str):
        topics = [topics]
    return records.where(F.col("topic").isin(list(topics)))


def select_partitions(records: DataFrame, partitions: Iterable[int] | None) -> DataFrame:
    """Records of the given partitions; partitions that do not exist add nothing."""
    if partitions is None:
        return records
    return records.where(F.col("partition").isin([int(p) for p in partitions]))


def even_partitions() -> Column:
    """Predicate selecting the partitions whose number is even."""
    return F.pmod(F.col("partition"), F.lit(2)) == 0


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record triple; copies of a triple are identical, any is kept.

    Because copies agree in every column, a plain ``distinct`` over the
    projected columns is the same as deduplicating on the triple, and it runs
    as a hash aggregate (partial and final) instead of sorting the records.
    The input must include the triple.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"records lack {missing}")
    return records.distinct()


def decode_envelope(records: DataFrame) -> DataFrame:
    """Decode binary key and value to text, keeping the rest of the envelope."""
    return records.withColumn("key", decode_utf8("key")).withColumn("value", decode_utf8("value"))


def partition_ends(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first stored offset and end offset (largest + 1)."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("end_offset")))


def record_text(records: DataFrame, topics: Iterable[str] | str | None = None,
                skip_null: bool = True) -> DataFrame:
    """Distinct records of some topics with their value decoded to ``text``."""
    df = records if topics is None else select_topics(records, topics)
    if skip_null:
        df = df.where(F.col("value").isNotNull())
    df = distinct_records(df.select(*RECORD_ID, "timestamp", "value"))
    return df.withColumn("text", decode_utf8("value")).drop("value")
