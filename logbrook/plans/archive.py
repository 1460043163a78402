"""Inspection and maintenance jobs over a topic-record archive.

Each job reads ``topic_records`` from a data folder.  A record is identified
by ``(topic, partition, offset)``; redelivered copies are identical and count
once unless a job is about the copies themselves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.records import connection_line, record_summary
from logbrook.functions.reference_sql import VALID_SEQUENCE, java_split, records_once, utc, utf8_text, utf8_tokens
from logbrook.functions.text import decode_utf8, split_access_fields
from logbrook.functions.unicode import first_invalid_utf8
from logbrook.operators.counts import top_n
from logbrook.operators.merge import insert_new
from logbrook.operators.sequences import with_previous
from logbrook.session import new_work_dir, written
from logbrook.sources.topics import (
    ACCESS_TOPIC, ACCESS_TOPICS, ENVELOPE_COLUMNS, RECORD_ID, distinct_records,
    select_partitions, select_topics)

#: Offsets per bucket when ordering a partition's offsets in parallel.
OFFSET_BUCKET = 1 << 16


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic_records(spark, data_dir)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive row with key and value decoded from UTF-8 (U+FFFD for bad bytes)."""
    return _records(spark, data_dir).select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"), "timestamp")


def topic_partition_scan(spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC,
                         partitions: Iterable[int] | None = None) -> DataFrame:
    """Records of chosen partitions of one topic (default: even partitions), each once."""
    df = select_topics(_records(spark, data_dir), topic)
    if partitions is None:
        df = df.where(F.pmod("partition", F.lit(2)) == 0)
    else:
        df = select_partitions(df, partitions)
    df = distinct_records(df.select(*RECORD_ID, "value"))
    return df.select("partition", "offset", decode_utf8("value").alias("value"))


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: first/end offset, records held, missing offsets and extra copies."""
    per_offset = _records(spark, data_dir).groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("rows"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("rows") - 1).cast("long").alias("copies"))
    return agg.select("topic", "partition", "first_offset", "end_offset", "records",
                      (F.col("end_offset") - F.col("first_offset") - F.col("records")).alias("missing"),
                      "copies")


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal run of absent offsets between a partition's first and last offset."""
    offsets = _records(spark, data_dir).select(*RECORD_ID).distinct()
    with_prev = with_previous(offsets, ["topic", "partition"], "offset",
                              F.floor(F.col("offset") / OFFSET_BUCKET), name="prev")
    gaps = with_prev.where(F.col("offset") - F.col("prev") > 1)
    return gaps.select("topic", "partition",
                       (F.col("prev") + 1).alias("gap_first"),
                       (F.col("offset") - 1).alias("gap_last"),
                       (F.col("offset") - F.col("prev") - 1).alias("gap_size"))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples stored more than once, flagging copies that differ in any column."""
    content = ENVELOPE_COLUMNS[3:]
    variants = _records(spark, data_dir).groupBy(*RECORD_ID, *content).agg(
        F.count(F.lit(1)).alias("n"))
    return (variants.groupBy(*RECORD_ID)
            .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1)
            .select(*RECORD_ID, "copies", (F.col("variants") > 1).alias("conflicting")))


def hourly_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes, deletion markers and keyed records per topic and hour."""
    rec = distinct_records(_records(spark, data_dir).select(*RECORD_ID, "timestamp", "key", "value"))
    return (rec.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.count("key").alias("keyed")))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: partitions, records, largest and smallest partition, and max / mean."""
    per_part = (_records(spark, data_dir).select(*RECORD_ID).distinct()
                .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n")))
    agg = per_part.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n").cast("long").alias("records"),
        F.max("n").alias("max_records"), F.min("n").alias("min_records"))
    return agg.withColumn("skew", F.col("max_records") / (F.col("records") / F.col("partitions")))


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = _records(spark, data_dir).where(F.col("key").isNotNull())
    return distinct_records(rec.select(*RECORD_ID, "key"))


def hot_keys_per_topic(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with most records per topic and their share of keyed records."""
    per_key = _keyed(spark, data_dir).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = top_n(per_key, ["topic"], [F.col("records").desc(), F.col("key")], n)
    return (ranked.join(totals, "topic")
            .select("topic", "rank", decode_utf8("key").alias("key"), "records",
                    (F.col("records") / F.col("_total")).alias("share")))


def key_partition_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose records lie in more than one partition of their topic."""
    per_part = _keyed(spark, data_dir).groupBy("topic", "key", "partition").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_part.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").cast("long").alias("records"))
            .where(F.col("partitions") >= 2)
            .select("topic", decode_utf8("key").alias("key"), "partitions", "records"))


def offsets_for_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every partition and whole hour, the first offset a replay from that time reads."""
    rec = _records(spark, data_dir).select(*RECORD_ID, "timestamp")
    # One row per partition and hour: kept for the two passes below.
    per_hour = rec.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.min("offset").alias("first_in_hour")).persist()
    bounds = per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return per_hour.select("topic", "partition", F.col("hour").alias("at"),
                               F.col("first_in_hour").alias("offset")).limit(0)
    hours = (per_hour.select("topic", "partition").distinct()
             .select("topic", "partition", F.explode(F.sequence(
                 F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 HOUR"))).alias("at")))
    filled = hours.join(per_hour.withColumnRenamed("hour", "at"), ["topic", "partition", "at"], "left")
    later = (Window.partitionBy("topic", "partition").orderBy(F.col("at").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("topic", "partition", "at", F.min("first_in_hour").over(later).alias("offset"))


def header_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header keys per topic: records carrying them, occurrences and distinct values."""
    rec = distinct_records(_records(spark, data_dir).where(F.size("headers") > 0)
                           .select(*RECORD_ID, "headers"))
    hdr = rec.select(*RECORD_ID, F.explode("headers").alias("h")).select(
        *RECORD_ID, F.col("h.key").alias("header_key"), F.col("h.value").alias("hv"))
    per_record = hdr.groupBy(*RECORD_ID, "header_key").agg(F.count(F.lit(1)).alias("n"))
    counts = per_record.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").cast("long").alias("occurrences"))
    values = (hdr.where(F.col("hv").isNotNull()).select("topic", "header_key", "hv").distinct()
              .groupBy("topic", "header_key").agg(F.count(F.lit(1)).alias("distinct_values")))
    same_key = (counts["topic"] == values["topic"]) & counts["header_key"].eqNullSafe(values["header_key"])
    return (counts.join(values, same_key, "left")
            .select(counts["topic"], counts["header_key"], "records", "occurrences",
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


def invalid_utf8_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values that are not valid UTF-8, with the first bad byte position."""
    rec = distinct_records(_records(spark, data_dir).select(*RECORD_ID, "key", "value"))
    fields = rec.select(*RECORD_ID, F.explode(F.array(
        F.struct(F.lit("key").alias("field"), F.col("key").alias("bytes")),
        F.struct(F.lit("value").alias("field"), F.col("value").alias("bytes")))).alias("f"))
    bad = (fields.select(*RECORD_ID, "f.field", "f.bytes")
           .where(F.col("bytes").isNotNull() & ~F.is_valid_utf8(F.col("bytes").cast("string"))))
    return bad.select(*RECORD_ID, "field", first_invalid_utf8("bytes").alias("first_bad_byte"),
                      F.octet_length("bytes").cast("long").alias("byte_length"))


def topic_connection_log(spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC) -> DataFrame:
    """One connection entry per record of a full replay: offset as url, record time as clock."""
    rec = distinct_records(select_topics(_records(spark, data_dir), topic)
                           .select(*RECORD_ID, "timestamp"))
    url = F.col("offset").cast("string")
    return rec.select("partition", "offset", url.alias("url"), F.col("timestamp").alias("local_date"),
                      connection_line(url, F.col("timestamp")).alias("line"))


def group_replay_summaries(spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC,
                           readers: int = 3) -> DataFrame:
    """Records of one topic shared among ``readers`` by partition, with their summary line."""
    rec = distinct_records(select_topics(_records(spark, data_dir), topic).select(*RECORD_ID, "value"))
    value = decode_utf8("value")
    return rec.select(F.pmod("partition", F.lit(readers)).cast("int").alias("reader"),
                      "partition", "offset", value.alias("value"),
                      record_summary(F.col("partition"), F.col("offset"), value).alias("line"))


def access_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access record split into its fields by its topic's separator."""
    rec = distinct_records(select_topics(_records(spark, data_dir), ACCESS_TOPICS)
                           .where(F.col("value").isNotNull()).select(*RECORD_ID, "value"))
    fields = split_access_fields(decode_utf8("value"), F.col("topic"))
    return rec.select("topic", "partition", "offset", fields.alias("fields")).select(
        "topic", "partition", "offset", F.size("fields").cast("int").alias("n_fields"), "fields")


def archive_columns() -> list[str]:
    return list(ENVELOPE_COLUMNS)


def project_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the envelope and keep the payload text of every archived record."""
    return _records(spark, data_dir).select(decode_utf8("value").alias("value"))


def topic_replay(spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Replay a topic from its earliest offset without saving a position: every run sees it all."""
    rec = distinct_records(select_topics(_records(spark, data_dir), topic).select(*RECORD_ID, "value"))
    return rec.select("partition", "offset", decode_utf8("value").alias("value"))


def record_metadata(spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Partition, offset and value of each record, with its ``{partition=.., offset=.., value=..}`` text."""
    return group_replay_summaries(spark, data_dir, topic).drop("reader")


ARCHIVE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]


def archive_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the archive with each (topic, partition, offset) once, as a table by topic."""
    out = out_dir or new_work_dir(spark, "archive_dedupe")
    return written(distinct_records(_records(spark, data_dir).select(*ENVELOPE_COLUMNS)), out, ["topic"])


def merge_into_archive(archive_dir: str, batch: DataFrame) -> None:
    """Insert the batch's records whose triple is not yet in the archive table."""
    insert_new(archive_dir, batch.select(*ARCHIVE_COLUMNS), RECORD_ID, partition_by=["topic"])


# Reference SQL (DuckDB) of what the archive jobs return, over the input tables as views.
_P, _O = '"partition"', '"offset"'
_ONCE = records_once()

DECODE_RECORDS_SQL = (f"SELECT topic, {_P}, {_O}, {utf8_text('key')} AS key, {utf8_text('value')} AS value, "
                      f"{utc('timestamp')} AS timestamp FROM topic_records")

TOPIC_PARTITION_SCAN_SQL = (f"SELECT {_P}, {_O}, {utf8_text('value')} AS value "
                            f"FROM {records_once(chr(39).join(['topic = ', 'web.access', ' AND partition % 2 = 0']))}")

PARTITION_OFFSET_RANGES_SQL = (
    f"SELECT topic, {_P}, min({_O}) AS first_offset, max({_O}) + 1 AS end_offset, "
    f"count(DISTINCT {_O}) AS records, max({_O}) + 1 - min({_O}) - count(DISTINCT {_O}) AS missing, "
    f"count(*) - count(DISTINCT {_O}) AS copies FROM topic_records GROUP BY ALL")

OFFSET_GAPS_SQL = (
    f"SELECT topic, {_P}, prev + 1 AS gap_first, {_O} - 1 AS gap_last, {_O} - prev - 1 AS gap_size FROM ("
    f"SELECT topic, {_P}, {_O}, lag({_O}) OVER (PARTITION BY topic, {_P} ORDER BY {_O}) AS prev "
    f"FROM (SELECT DISTINCT topic, {_P}, {_O} FROM topic_records)) WHERE {_O} - prev > 1")

REDELIVERED_RECORDS_SQL = (
    f"SELECT topic, {_P}, {_O}, count(*) AS copies, count(DISTINCT (key, value, timestamp, timestamp_type, "
    f"headers)) > 1 AS conflicting FROM topic_records GROUP BY ALL HAVING count(*) > 1")

HOURLY_TOPIC_THROUGHPUT_SQL = (
    f"SELECT topic, date_trunc('hour', {utc('timestamp')}) AS hour, count(*) AS records, "
    f"coalesce(sum(octet_length(value)), 0) AS value_bytes, count(*) FILTER (WHERE value IS NULL) AS null_values, "
    f"count(key) AS keyed FROM {_ONCE} GROUP BY ALL")

PARTITION_SKEW_REPORT_SQL = (
    "SELECT topic, count(*) AS partitions, sum(n) AS records, max(n) AS max_records, min(n) AS min_records, "
    "max(n) / (sum(n) / count(*)) AS skew FROM "
    f"(SELECT topic, {_P}, count(*) AS n FROM {_ONCE} GROUP BY ALL) GROUP BY topic")

HOT_KEYS_PER_TOPIC_SQL = (
    "SELECT topic, CAST(rank AS INTEGER) AS rank, " + utf8_text("key") + " AS key, records, share FROM ("
    "SELECT topic, key, records, records / sum(records) OVER (PARTITION BY topic) AS share, "
    "row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM "
    f"(SELECT topic, key, count(*) AS records FROM {records_once('key IS NOT NULL')} GROUP BY ALL)) "
    "WHERE rank <= 10")

KEY_PARTITION_CONSISTENCY_SQL = (
    f"SELECT topic, {utf8_text('key')} AS key, count(DISTINCT {_P}) AS partitions, count(*) AS records "
    f"FROM {records_once('key IS NOT NULL')} GROUP BY topic, key HAVING count(DISTINCT {_P}) >= 2")

OFFSETS_FOR_TIMES_SQL = (
    f"WITH r AS (SELECT topic, {_P}, {_O}, {utc('timestamp')} AS ts FROM topic_records), "
    "b AS (SELECT date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi FROM r), "
    f"h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS at FROM b), "
    f"p AS (SELECT DISTINCT topic, {_P} FROM r) "
    f"SELECT p.topic, p.{_P}, h.at, (SELECT min(r.{_O}) FROM r WHERE r.topic = p.topic AND r.{_P} = p.{_P} "
    "AND r.ts >= h.at) AS offset FROM p, h")

HEADER_KEY_COUNTS_SQL = (
    f"WITH h AS (SELECT topic, {_P}, {_O}, unnest(headers) AS h FROM {records_once('len(headers) > 0')}) "
    f"SELECT topic, h.key AS header_key, count(DISTINCT ({_P}, {_O})) AS records, count(*) AS occurrences, "
    "count(DISTINCT h.value) AS distinct_values FROM h GROUP BY topic, h.key")

TOPIC_CONNECTION_LOG_SQL = (
    f"SELECT {_P}, {_O}, CAST({_O} AS VARCHAR) AS url, {utc('timestamp')} AS local_date, "
    f"CAST({_O} AS VARCHAR) || '-' || strftime({utc('timestamp')}, '%a %b %d %H:%M:%S UTC %Y') AS line "
    f"FROM {records_once(chr(39).join(['topic = ', 'web.access', '']))}")

GROUP_REPLAY_SUMMARIES_SQL = (
    f"SELECT CAST({_P} % 3 AS INTEGER) AS reader, {_P}, {_O}, {utf8_text('value')} AS value, "
    f"'{{partition=' || {_P} || ', offset=' || {_O} || ', value=' || coalesce({utf8_text('value')}, 'null') || '}}' "
    f"AS line FROM {records_once(chr(39).join(['topic = ', 'web.access', '']))}")

_ACCESS_ROWS = records_once("topic IN ('web.access', 'web.access.legacy') AND value IS NOT NULL")
ACCESS_SPLIT_FIELDS_SQL = (
    f"SELECT topic, {_P}, {_O}, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM ("
    f"SELECT topic, {_P}, {_O}, CASE WHEN topic = 'web.access.legacy' THEN "
    f"{java_split(utf8_text('value'), chr(39) + '//t' + chr(39), '//t')} ELSE "
    f"{java_split(utf8_text('value'), 'chr(9)', chr(9))} END AS fields FROM {_ACCESS_ROWS})")

ARCHIVE_DEDUPE_SQL = (f"SELECT topic, {_P}, {_O}, key, value, {utc('timestamp')} AS timestamp, timestamp_type, "
                      f"headers FROM {_ONCE}")

ARCHIVE_UPSERT_MERGE_SQL = (f"SELECT topic, {_P}, {_O}, key, value, {utc('timestamp')} AS timestamp, "
                            f"timestamp_type FROM {_ONCE}")

_TOKENS = "tk"
INVALID_UTF8_RECORDS_SQL = (
    f"SELECT topic, {_P}, {_O}, field, CAST(len(array_to_string({_TOKENS}[1:list_position(ok, false) - 1], '')) / 2 "
    "AS BIGINT) AS first_bad_byte, byte_length FROM (SELECT *, list_transform(tk, lambda t: regexp_full_match(t, "
    f"'{VALID_SEQUENCE}')) AS ok FROM (SELECT topic, {_P}, {_O}, f.field AS field, octet_length(f.b) AS byte_length, "
    f"{utf8_tokens('f.b')} AS tk FROM (SELECT topic, {_P}, {_O}, unnest([{{'field': 'key', 'b': key}}, "
    f"{{'field': 'value', 'b': value}}]) AS f FROM {_ONCE}) WHERE f.b IS NOT NULL)) WHERE NOT list_bool_and(ok)")

_AFTER_NOON = "topic = 'web.access' AND timestamp >= TIMESTAMPTZ '2026-03-02 12:00:00+00'"
TOPIC_APPENDED_SQL = f"SELECT {_P}, {_O}, {utf8_text('value')} AS value FROM {records_once(_AFTER_NOON)}"

TOPIC_ARCHIVE_STREAM_SQL = (f"SELECT topic, {_P}, {_O}, key, value, {utc('timestamp')} AS timestamp, timestamp_type, "
                            f"CAST({utc('timestamp')} AS DATE) AS day FROM {_ONCE}")

PROJECT_VALUE_SQL = f"SELECT {utf8_text('value')} AS value FROM topic_records"

TOPIC_REPLAY_SQL = (f"SELECT {_P}, {_O}, {utf8_text('value')} AS value "
                    f"FROM {records_once(chr(39).join(['topic = ', 'web.access', '']))}")

TOPIC_STREAM_SQL = (f"SELECT {_P}, {_O}, {utf8_text('value')} AS value "
                    f"FROM {records_once(chr(39).join(['topic = ', 'notes.text_a', '']))}")

TOPIC_UNION_SQL = (f"SELECT topic, {_P}, {_O}, {utf8_text('value')} AS value "
                   f"FROM {records_once(chr(39) + 'notes.text_a' + chr(39) + ' = topic OR topic = ' + chr(39) + 'notes.text_b' + chr(39))}")

RECORD_METADATA_SQL = f"SELECT * EXCLUDE (reader) FROM ({GROUP_REPLAY_SUMMARIES_SQL})"
