"""Copies of the archive that can leave the house."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.pseudonyms import pseudonymizer
from logbrook.functions.text import LEGACY_SEPARATOR, TAB, decode_utf8, field_at, split_access_fields
from logbrook.session import new_work_dir, written
from logbrook.sources.topics import ACCESS_TOPICS, LEGACY_ACCESS_TOPIC, RECORD_ID, distinct_records, select_topics


def pseudonymize_access(records: DataFrame, secret: bytes) -> DataFrame:
    """Access records with client addresses replaced by pseudonyms, in the key and in field 4 of the text.

    Addresses are compared without surrounding spaces.  Everything else in the
    text stays, trailing separators too.  ``client`` is null where a record has no
    address in its text; a null or blank key stays as it is.
    """
    pseudonym = pseudonymizer(records.sparkSession, secret)
    rec = distinct_records(select_topics(records, ACCESS_TOPICS).select(*RECORD_ID, "key", "value")).select(
        *RECORD_ID, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
    address = F.trim(field_at(split_access_fields("value", "topic"), 4))
    rec = rec.withColumn("client", F.when(address != "", pseudonym(address)))

    def replaced(separator: str):
        parts = F.split("value", F.lit(separator), -1)  # unlike the fields, these keep trailing empty ones
        return F.array_join(F.concat(F.slice(parts, 1, 4), F.array("client"), F.slice(parts, F.lit(6), F.size(parts))), separator)

    text = F.when(F.col("topic") == LEGACY_ACCESS_TOPIC, replaced(LEGACY_SEPARATOR)).otherwise(replaced(TAB))
    key = F.trim("key")
    return rec.select(*RECORD_ID, F.when(key != "", pseudonym(key)).otherwise(F.col("key")).alias("key"), "client",
                      F.when(F.col("client").isNull(), F.col("value")).otherwise(text).alias("value"))


def access_archive_pseudonymized(spark: SparkSession, data_dir: str, secret: bytes, out_dir: str | None = None) -> DataFrame:
    """Write a copy of both access topics that tells clients apart without naming them."""
    out = out_dir or f"{new_work_dir(spark, 'access_archive_pseudonymized')}/archive"
    return written(pseudonymize_access(tables.topic_records(spark, data_dir), secret), out)
