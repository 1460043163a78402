"""Jobs over the compacted ``user.profiles`` topic: current state and value checks.

A profile record is keyed by user; the latest record of a key is its state,
and a null value (deletion marker) removes the key.  Within a partition the
larger offset is later; across partitions the later timestamp wins, then the
larger partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.json_check import profile_check
from logbrook.functions.reference_sql import records_once, utc, utf8_text
from logbrook.functions.text import decode_utf8
from logbrook.operators.sequences import with_previous, with_running_max
from logbrook.session import new_work_dir, written
from logbrook.sources.topics import ENVELOPE_COLUMNS, PROFILES_TOPIC, RECORD_ID, distinct_records, select_topics

STATE_COLUMNS = ["key", "partition", "offset", "timestamp", "value"]


def latest_per_key(records: DataFrame) -> DataFrame:
    """The latest record of every key (binary key), deletion markers included.

    Two partial aggregates: the largest offset per (key, partition), then the
    latest of those per key, so a hot key is reduced map-side.
    """
    rec = records.where(F.col("key").isNotNull()).select("key", "partition", "offset", "timestamp", "value")
    per_part = rec.groupBy("key", "partition").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("r"))
    per_key = per_part.groupBy("key").agg(
        F.max_by(F.struct("partition", "r"), F.struct(F.col("r.timestamp"), F.col("partition"))).alias("l"))
    return per_key.select("key", F.col("l.partition").alias("partition"), F.col("l.r.offset").alias("offset"),
                          F.col("l.r.timestamp").alias("timestamp"), F.col("l.r.value").alias("value"))


def compact(records: DataFrame) -> DataFrame:
    """Compacted state: latest value of every live key, key and value decoded."""
    latest = latest_per_key(records).where(F.col("value").isNotNull())
    return latest.select(decode_utf8("key").alias("key"), "partition", "offset", "timestamp",
                         decode_utf8("value").alias("value"))


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_topics(tables.topic_records(spark, data_dir), PROFILES_TOPIC)


def compacted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of every user key, with deleted keys removed."""
    return compact(profile_records(spark, data_dir))


def validate_profiles(records: DataFrame) -> DataFrame:
    """Every record with a profile value, unchanged, and ``reason`` (null when it is well-formed)."""
    rec = distinct_records(records.where(F.col("value").isNotNull()))
    valid_utf8 = F.is_valid_utf8(F.col("value").cast("string"))
    reason = F.when(~valid_utf8, F.lit("invalid_utf8")).otherwise(
        profile_check(decode_utf8("value"), decode_utf8("key")))
    return rec.withColumn("reason", reason)


def profile_value_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine profile values that are not well-formed objects keyed by their user.

    Failing records are written to a quarantine table; valid ones pass on
    unchanged to a table of good profiles.  The result is the quarantine.
    """
    out = out_dir or new_work_dir(spark, "profile_value_validation")
    checked = validate_profiles(profile_records(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    return (written(checked.withColumn("outcome", outcome), out, ["outcome"]).where(F.col("outcome") == "quarantine")
            .select("partition", "offset", decode_utf8("key").alias("key"), "reason"))


#: Offsets per bucket when following one key's records in parallel.
HISTORY_BUCKET = 1 << 16


def profile_versions(records: DataFrame) -> DataFrame:
    """Every version of every keyed profile with the time span in which it was valid.

    The records of a key in one partition are its history, in offset order.  A
    version is a longest run of records with the same value; a deletion marker
    ends one and starts none.  Time never runs back: a record has the latest
    timestamp seen so far.  Returns binary ``key`` and ``value``, ``partition``,
    ``first_offset``, ``valid_from`` and ``valid_to`` (null while current).

    Histories are followed in buckets of offsets, so a key that holds a large
    share of all records is spread over tasks.
    """
    history = ["key", "partition"]
    rec = distinct_records(records.where(F.col("key").isNotNull()).select(*RECORD_ID, "key", "value", "timestamp"))
    timed = with_running_max(rec.drop("topic"), history, "offset", F.col("timestamp"),
                             F.floor(F.col("offset") / HISTORY_BUCKET), "time").drop("timestamp")
    before = with_previous(timed.withColumn("at", F.struct("offset", "value")), history, "at",
                           F.floor(F.col("offset") / HISTORY_BUCKET), "before")
    changes = before.where(F.col("before").isNull() | ~F.col("value").eqNullSafe(F.col("before.value")))
    # Going back in time, the previous change is the one that ends a version.
    backwards = changes.select(*history, "offset", "value", "time", F.struct((-F.col("offset")).alias("o"), "time").alias("back"))
    ended = with_previous(backwards, history, "back", F.floor(F.col("back.o") / HISTORY_BUCKET), "end")
    return ended.where(F.col("value").isNotNull()).select(
        "key", "partition", F.col("offset").alias("first_offset"), "value", F.col("time").alias("valid_from"),
        F.col("end.time").alias("valid_to"))


def profile_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all profiles as a table and return it, keys and values as text."""
    out = out_dir or f"{new_work_dir(spark, 'profile_history')}/history"
    versions = profile_versions(profile_records(spark, data_dir))
    return written(versions.select(decode_utf8("key").alias("key"), "partition", "first_offset",
                                   decode_utf8("value").alias("value"), "valid_from", "valid_to"), out)


def purge_deleted(records: DataFrame) -> DataFrame:
    """An archive without the profiles that were deleted later, every record once.

    A deletion marker erases the earlier profiles of its key: those at smaller
    offsets of its partition, and in other partitions those with no later
    timestamp.  Markers, records without a key and other topics stay.

    All markers of a key are reduced to one row before they meet its profiles:
    the last one of each partition, and the latest two of different partitions,
    of which one lies outside any given partition.
    """
    erasable = F.coalesce((F.col("topic") == PROFILES_TOPIC) & F.col("key").isNotNull() & F.col("value").isNotNull(), F.lit(False))
    markers = (select_topics(records, PROFILES_TOPIC).where("key is not null and value is null")
               .groupBy("key", "partition").agg(F.max("offset").alias("last"), F.max("timestamp").alias("time"))
               .groupBy("key").agg(
                   F.map_from_entries(F.collect_list(F.struct("partition", "last"))).alias("last"),
                   F.slice(F.sort_array(F.collect_list(F.struct("time", "partition")), False), 1, 2).alias("latest")))
    erased = (F.col("offset") < F.col("last")[F.col("partition")]) | F.exists(
        "latest", lambda marker: (marker["partition"] != F.col("partition")) & (F.col("timestamp") <= marker["time"]))
    profiles = (records.where(erasable).join(markers, "key", "left")
                .where(~F.coalesce(erased, F.lit(False))).select(*records.columns))
    return distinct_records(records.where(~erasable).unionByName(profiles))


def erased_users_purge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive without any profile of users deleted later, as a new table, and return it."""
    out = out_dir or f"{new_work_dir(spark, 'erased_users_purge')}/archive"
    return written(purge_deleted(tables.topic_records(spark, data_dir).select(*ENVELOPE_COLUMNS)), out, ["topic"])


# Reference SQL (DuckDB) of the compacted profile state and its history, over the input tables as views.
COMPACTED_PROFILES_SQL = (
    f"SELECT {utf8_text('key')} AS key, \"partition\", \"offset\", timezone('UTC', timestamp) AS timestamp, "
    f"{utf8_text('value')} AS value FROM (SELECT * FROM topic_records WHERE topic = 'user.profiles' AND key IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY key, \"partition\" ORDER BY \"offset\" DESC) = 1) "
    "QUALIFY row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, \"partition\" DESC) = 1 AND value IS NOT NULL")

PROFILE_HISTORY_SQL = (
    f"WITH r AS (SELECT *, max({utc('timestamp')}) OVER (PARTITION BY key, \"partition\" ORDER BY \"offset\") AS t, "
    "lag(value) OVER w AS v0, row_number() OVER w AS n "
    f"FROM {records_once(chr(39).join(['topic = ', 'user.profiles', ' AND key IS NOT NULL']))} "
    "WINDOW w AS (PARTITION BY key, \"partition\" ORDER BY \"offset\")), "
    "c AS (SELECT *, lead(t) OVER (PARTITION BY key, \"partition\" ORDER BY \"offset\") AS valid_to FROM r "
    "WHERE n = 1 OR value IS DISTINCT FROM v0) "
    f"SELECT {utf8_text('key')} AS key, \"partition\", \"offset\" AS first_offset, {utf8_text('value')} AS value, "
    "t AS valid_from, valid_to FROM c WHERE value IS NOT NULL")

ERASED_USERS_PURGE_SQL = (
    f"SELECT topic, \"partition\", \"offset\", key, value, {utc('timestamp')} AS timestamp, timestamp_type, headers "
    f"FROM {records_once()} r WHERE topic <> 'user.profiles' OR key IS NULL OR value IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM topic_records m WHERE m.topic = r.topic AND m.key = r.key AND m.value IS NULL AND CASE "
    "WHEN m.\"partition\" = r.\"partition\" THEN r.\"offset\" < m.\"offset\" ELSE r.timestamp <= m.timestamp END)")
