"""Access-log jobs: parsing with quarantine, and traffic reports over the requests.

Both access topics carry the same lines; ``web.access`` separates fields by a
tab and ``web.access.legacy`` by the three characters ``//t``.  Reports use
the well-formed rows ("requests"), each record once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.access import PARSED_COLUMNS, parse_access_fields
from logbrook.functions import reference_sql as rsql
from logbrook.functions.text import TAB, decode_utf8, field_at, java_split, keep_present, split_access_fields
from logbrook.operators.baskets import frequent_pairs
from logbrook.operators.counts import count_by, top_n, windowed_count
from logbrook.operators.sequences import with_previous, with_running_max
from logbrook.session import new_work_dir, written
from logbrook.sources.topics import ACCESS_TOPIC, ACCESS_TOPICS, RECORD_ID, select_topics, distinct_records

PARSE_COLUMNS = ["topic", "partition", "offset", "reason", *PARSED_COLUMNS]


def parse_records(records: DataFrame, good_only: bool = False, columns: tuple[str, ...] = ()) -> DataFrame:
    """Parse access records (any topics given) into one row per record with a reason.

    Copies are removed after parsing, by record id and the ``columns`` that the
    caller needs (default: all), so whole lines never enter the shuffle.
    """
    rec = (select_topics(records, ACCESS_TOPICS).where(F.col("value").isNotNull())
           .select(*RECORD_ID, "timestamp",
                   split_access_fields(decode_utf8("value"), F.col("topic")).alias("fields")))
    parsed = parse_access_fields(rec, good_only=good_only)
    return distinct_records(parsed.select(*RECORD_ID, *columns) if columns else parsed)


def requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Well-formed requests of both access topics, each record once: its id and ``columns`` (default: all)."""
    return parse_records(tables.topic_records(spark, data_dir), good_only=True, columns=columns)


def access_log_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse both access topics; write requests and quarantined lines as two tables.

    One pass writes a table partitioned by ``outcome``: the ``outcome=request``
    folder is the request table and ``outcome=quarantine`` the quarantine
    table.  The result reads both back, one row per record.
    """
    out = out_dir or new_work_dir(spark, "access_log_parse")
    parsed = parse_records(tables.topic_records(spark, data_dir)).drop("timestamp")
    outcome = F.when(F.col("reason").isNull(), "request").otherwise("quarantine")
    return written(parsed.withColumn("outcome", outcome), out, ["outcome"]).select(*PARSE_COLUMNS)


def ip_count(spark: SparkSession, data_dir: str, observation=None, on_error: str = "drop") -> DataFrame:
    """Records of ``web.access`` per field-4 client value; short records are dropped.

    Pass a :class:`pyspark.sql.Observation` to receive ``kept`` and
    ``dropped_short`` once the result has been computed (in Spark 4.1 a session
    that has observed a query can no longer fit some models);
    :func:`ip_count_with_report` needs none.  ``on_error="fail"`` raises on the first
    short record instead of dropping it.
    """
    ips = _client_values(spark, data_dir)
    if observation is not None:
        ips = ips.observe(observation, F.count("ip").alias("kept"),
                          F.count(F.when(F.col("ip").isNull(), 1)).alias("dropped_short"))
    return count_by(keep_present(ips, "ip", on_error), "ip")


def ip_count_with_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """:func:`ip_count` as a stored table, printing how many short records were dropped.

    One pass counts both: the short records are the group without a value.
    """
    out = out_dir or f"{new_work_dir(spark, 'ip_count')}/counts"
    counts = written(count_by(_client_values(spark, data_dir), "ip"), out)
    dropped = counts.where("ip is null").first()
    print(f"ip_count: {dropped['cnt'] if dropped else 0} records with fewer than five fields dropped")
    return counts.where("ip is not null")


def _client_values(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Field 4 of every ``web.access`` record, each once; null where the record is shorter.

    The field leaves the split through a one-row generator, so that later
    filters on it do not split the line again.
    """
    fields = java_split(decode_utf8("value"), TAB)
    return distinct_records(select_topics(tables.topic_records(spark, data_dir), ACCESS_TOPIC)
                            .where(F.col("value").isNotNull())
                            .select(*RECORD_ID, *columns, F.explode(F.array(field_at(fields, 4))).alias("ip")))


def access_ips(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Record time and field-4 client value of every ``web.access`` record (each once)."""
    return keep_present(_client_values(spark, data_dir, "timestamp"), "ip", on_error).select("timestamp", "ip")


def extract_field(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Field 4 (the client value) of every ``web.access`` record with five or more fields."""
    return keep_present(_client_values(spark, data_dir), "ip", on_error).select("ip")


def top_ips_per_window(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` client values with most ``web.access`` records per 10-second window."""
    counts = windowed_count(access_ips(spark, data_dir), "timestamp", "ip", "10 seconds")
    return top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("ip")], n).select(
        "window_end", "rank", "ip", "cnt")


def status_class_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per virtual host, minute of event time and status class."""
    req = requests(spark, data_dir, "vhost", "event_time", "status")
    cls = F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx"))
    return count_by(req.select("vhost", F.date_trunc("minute", "event_time").alias("minute"),
                               cls.alias("status_class")),
                    "vhost", "minute", "status_class", name="requests")


def top_paths_per_vhost(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested paths of each virtual host, with distinct clients."""
    req = requests(spark, data_dir, "vhost", "path", "client_ip")
    per_client = req.groupBy("vhost", "path", "client_ip").agg(F.count(F.lit(1)).alias("n"))
    per_path = per_client.groupBy("vhost", "path").agg(
        F.sum("n").cast("long").alias("requests"), F.count(F.lit(1)).alias("clients"))
    return top_n(per_path, ["vhost"], [F.col("requests").desc(), F.col("path")], n).select(
        "vhost", "rank", "path", "requests", "clients")


def vhost_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests, bytes, distinct clients, server errors and mean duration per host."""
    req = (requests(spark, data_dir, "vhost", "event_time", "client_ip", "bytes", "status", "duration_ms")
           .withColumn("hour", F.date_trunc("hour", "event_time")))
    per_client = req.groupBy("vhost", "hour", "client_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("b"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("e"),
        F.sum("duration_ms").alias("d"))
    return per_client.groupBy("vhost", "hour").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("b").cast("long").alias("bytes"),
        F.count(F.lit(1)).alias("clients"),
        F.sum("e").cast("long").alias("errors"),
        (F.sum("d") / F.sum("n")).cast("double").alias("mean_duration_ms"))


def error_minutes(req: DataFrame) -> DataFrame:
    """Requests and server errors per virtual host and minute of event time."""
    return (req.groupBy("vhost", F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors")))


def spike_filter(per_minute: DataFrame, min_requests: int = 20, min_share: float = 0.05) -> DataFrame:
    share = F.col("errors") / F.col("requests")
    return (per_minute.where((F.col("requests") >= min_requests) & (share >= min_share))
            .select("vhost", "minute", "requests", "errors", share.alias("error_share")))


def error_spike_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host minutes with at least 20 requests and a server-error share of 5% or more."""
    return spike_filter(error_minutes(requests(spark, data_dir, "vhost", "event_time", "status")))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access topic and hour of record time: late (>10 min) and ahead (>1 min) requests."""
    req = requests(spark, data_dir, "timestamp", "event_time")
    lag = F.unix_micros("timestamp") - F.unix_micros("event_time")
    late = lag > 10 * 60 * 1_000_000
    ahead = -lag > 60 * 1_000_000
    return (req.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(late, 1)).alias("late"),
                 F.count(F.when(ahead, 1)).alias("ahead"),
                 F.max(F.when(late, F.floor(lag / 1_000_000))).cast("long").alias("max_lag_seconds")))


def latency_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of request duration per host and hour (rank error 1/accuracy)."""
    req = requests(spark, data_dir, "vhost", "event_time", "duration_ms")
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (req.groupBy("vhost", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("vhost", "hour", "requests", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def approx_distinct_clients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Requests and a HyperLogLog++ estimate of distinct clients per host and hour."""
    req = requests(spark, data_dir, "vhost", "event_time", "client_ip")
    return (req.groupBy("vhost", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("client_ip", rsd).cast("long").alias("clients_est")))


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Client values holding at least ``support`` of ``web.access`` records, with estimated counts.

    One frequent-items sketch per task, merged at the end, keeps the memory
    bounded however many clients there are.  It tracks 100 / ``support`` values,
    so a count is off by under a twentieth of the threshold: every value at
    the threshold is reported and none below nine tenths of it.
    """
    reported, tracked = math.ceil(1.2 / support), math.ceil(100 / support)
    sketch = access_ips(spark, data_dir).agg(
        F.expr(f"approx_top_k(ip, {reported}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (sketch.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (0.95 * support))
            .select(F.col("item").alias("ip"), F.col("count").alias("cnt_est")))


#: Session gap: a longer pause in a client's requests starts a new session.
SESSION_GAP_SECONDS = 30 * 60


def session_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request (``client_ip, event_time, path, vhost``) with the start of its session."""
    req = (requests(spark, data_dir, "client_ip", "event_time", "path", "vhost")
           .select("client_ip", "event_time", "path", "vhost"))
    bucket = F.floor(F.unix_seconds("event_time") / 60)
    with_prev = with_previous(req, ["client_ip"], "event_time", bucket, name="prev_time")
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("prev_time").isNull()
               | (F.unix_micros("event_time") - F.unix_micros("prev_time") > SESSION_GAP_SECONDS * 1_000_000),
               F.col("event_time")))
    return with_running_max(starts, ["client_ip"], "event_time", F.col("_start"), bucket, name="session_start")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each client: requests separated by at most 30 minutes of event time.

    Ordering is done per (client, minute bucket) with the edges carried
    through a small per-bucket table, so a gateway address with a large share
    of all traffic is still spread over many tasks.
    """
    return (session_requests(spark, data_dir).groupBy("client_ip", "session_start")
            .agg(F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("path").alias("paths"),
                 F.count_distinct("vhost").alias("vhosts")))


def pages_visited_together(spark: SparkSession, data_dir: str, least_percent: int = 1) -> DataFrame:
    """Pairs of pages that at least ``least_percent`` of all sessions visit both, with support and lift.

    A page is a virtual host and path.  Lift compares with chance: 1 means
    that visits to the two pages are independent of each other.
    """
    visits = session_requests(spark, data_dir).select(
        "client_ip", "session_start", F.concat("vhost", "path").alias("page"))
    return frequent_pairs(visits, ["client_ip", "session_start"], "page", least_percent).select(
        F.col("first").alias("page_a"), F.col("second").alias("page_b"), F.col("groups").alias("sessions"), "support", "lift")


#: Length of the baseline before each minute, in minutes.
BASELINE_MINUTES = 60


def traffic_anomaly_minutes(spark: SparkSession, data_dir: str, z_min: int = 3) -> DataFrame:
    """Host minutes whose requests are at least 3 standard deviations above the previous hour.

    Minutes without requests count as zero in the baseline, but are never built.
    """
    per_minute = (requests(spark, data_dir, "vhost", "event_time")
                  .groupBy("vhost", F.date_trunc("minute", "event_time").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("requests")))
    host = Window.partitionBy("vhost").orderBy("_minute_no")
    w = host.rangeBetween(-BASELINE_MINUTES, -1)
    exact = "decimal(38,0)"
    r = F.col("requests").cast(exact)
    stats = (per_minute.withColumn("_minute_no", F.floor(F.unix_seconds("minute") / 60))
             .withColumn("_age", F.col("_minute_no") - F.first("_minute_no").over(
                 host.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_s1", F.sum(r).over(w).cast(exact))
             .withColumn("_s2", F.sum(r * r).over(w).cast(exact)))
    # With n = 60, s1 = sum and s2 = sum of squares of the baseline:
    # std = sqrt(n*s2 - s1^2) / n and z = (n*r - s1) / sqrt(n*s2 - s1^2), so
    # "std > 0 and z >= z_min" is decided exactly in integers.
    n = F.lit(BASELINE_MINUTES).cast(exact)
    spread = n * F.col("_s2") - F.col("_s1") * F.col("_s1")
    excess = n * r - F.col("_s1")
    cond = ((F.col("_age") >= BASELINE_MINUTES) & (spread > 0) & (excess >= 0)
            & (excess * excess >= F.lit(z_min * z_min) * spread))
    return (stats.where(cond).select(
        "vhost", "minute", "requests",
        (F.col("_s1").cast("double") / BASELINE_MINUTES).alias("baseline_mean"),
        (F.sqrt(spread.cast("double")) / BASELINE_MINUTES).alias("baseline_std"),
        (excess.cast("double") / F.sqrt(spread.cast("double"))).alias("z")))


__all__ = ["parse_records", "requests", "access_log_parse", "ip_count", "top_ips_per_window",
           "status_class_per_minute", "top_paths_per_vhost", "vhost_hourly_traffic",
           "error_spike_minutes", "late_event_report", "latency_percentiles_approx",
           "approx_distinct_clients", "approx_heavy_hitter_ips", "client_sessions",
           "traffic_anomaly_minutes", "error_minutes", "spike_filter", "access_ips"]


# Reference SQL (DuckDB) of what the field-4 jobs return, over the input tables as views.
_ACCESS_ONCE = rsql.records_once("topic = 'web.access' AND value IS NOT NULL")
_ACCESS_FIELDS = (f"SELECT {rsql.utc('timestamp')} AS ts, {rsql.java_split(rsql.utf8_text('value'), 'chr(9)', chr(9))} AS f "
                  f"FROM {_ACCESS_ONCE}")
_ACCESS_IPS = f"SELECT ts, f[5] AS ip FROM ({_ACCESS_FIELDS}) WHERE len(f) >= 5"

IP_COUNT_SQL = f"SELECT ip, count(*) AS cnt FROM ({_ACCESS_IPS}) GROUP BY ip"

EXTRACT_FIELD_SQL = f"SELECT ip FROM ({_ACCESS_IPS})"

TOP_IPS_PER_WINDOW_SQL = (
    "SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, ip) AS INTEGER) AS rank, "
    "ip, cnt FROM (SELECT to_timestamp((epoch_us(ts) // 10000000 + 1) * 10) AT TIME ZONE 'UTC' AS window_end, ip, "
    f"count(*) AS cnt FROM ({_ACCESS_IPS}) GROUP BY ALL) QUALIFY rank <= 10")

_LEGACY_ONCE = rsql.records_once("topic = 'web.access.legacy' AND value IS NOT NULL")
LIVE_IP_SLIDING_COUNT_SQL = (
    "SELECT to_timestamp((epoch_us(ts) // 10000000 + k) * 10) AT TIME ZONE 'UTC' AS window_end, f[5] AS ip, "
    "count(*) AS cnt "
    f"FROM (SELECT {rsql.utc('timestamp')} AS ts, {rsql.java_split(rsql.utf8_text('value'), chr(39) + '//t' + chr(39), '//t')} AS f "
    f"FROM {_LEGACY_ONCE}), range(1, 4) r(k) WHERE len(f) >= 5 GROUP BY window_end, ip")


def _field(i: int) -> str:
    return f"f[{i + 1}]"


_ACCESS_BOTH = rsql.records_once("topic IN ('web.access', 'web.access.legacy') AND value IS NOT NULL")
_SPLIT = (f"CASE WHEN topic = 'web.access.legacy' THEN {rsql.java_split('text', chr(39) + '//t' + chr(39), '//t')} "
          f"ELSE {rsql.java_split('text', 'chr(9)', chr(9))} END")
_TIME = (f"CASE WHEN regexp_full_match({_field(1)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         f"THEN try_strptime({_field(1)}, '%Y-%m-%d %H:%M:%S') "
         f"WHEN regexp_full_match({_field(1)}, '[0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+]0000') "
         f"THEN try_strptime({_field(1)}, '%d/%b/%Y:%H:%M:%S +0000') END")
_REASON = (
    f"CASE WHEN len(f) < 10 THEN 'short' WHEN len(f) > 10 THEN 'long' WHEN t IS NULL THEN 'bad_time' "
    f"WHEN NOT regexp_full_match({_field(3)}, '[^ ]+ [^ ]+ [^ ]+') THEN 'bad_request' "
    f"WHEN trim({_field(4)}, ' ') = '' THEN 'no_client' "
    f"WHEN NOT (regexp_full_match({_field(5)}, '[0-9]{{1,9}}') AND TRY_CAST({_field(5)} AS INTEGER) BETWEEN 100 AND 599) "
    f"OR NOT ({_field(6)} = '-' OR (regexp_full_match({_field(6)}, '[0-9]+') AND TRY_CAST({_field(6)} AS BIGINT) IS NOT NULL)) "
    f"OR NOT (regexp_full_match({_field(9)}, '[0-9]+') AND TRY_CAST({_field(9)} AS BIGINT) IS NOT NULL) THEN 'bad_number' END")

_PARSED = (
    "SELECT topic, \"partition\", \"offset\", reason, "
    f"CASE WHEN reason IS NULL THEN {_field(0)} END AS request_id, CASE WHEN reason IS NULL THEN t END AS event_time, "
    f"CASE WHEN reason IS NULL THEN {_field(2)} END AS vhost, "
    f"CASE WHEN reason IS NULL THEN split_part({_field(3)}, ' ', 1) END AS method, "
    f"CASE WHEN reason IS NULL THEN split_part(split_part({_field(3)}, ' ', 2), '?', 1) END AS path, "
    f"CASE WHEN reason IS NULL THEN trim({_field(4)}, ' ') END AS client_ip, "
    f"CASE WHEN reason IS NULL THEN CAST({_field(5)} AS INTEGER) END AS status, "
    f"CASE WHEN reason IS NULL AND {_field(6)} <> '-' THEN CAST({_field(6)} AS BIGINT) END AS bytes, "
    f"CASE WHEN reason IS NULL THEN nullif({_field(7)}, '-') END AS referer, "
    f"CASE WHEN reason IS NULL THEN {_field(8)} END AS user_agent, "
    f"CASE WHEN reason IS NULL THEN CAST({_field(9)} AS BIGINT) END AS duration_ms, ts FROM ("
    f"SELECT *, {_REASON} AS reason FROM (SELECT *, {_TIME} AS t FROM ("
    f"SELECT topic, \"partition\", \"offset\", {rsql.utc('timestamp')} AS ts, {_SPLIT} AS f FROM ("
    f"SELECT topic, \"partition\", \"offset\", timestamp, {rsql.utf8_text('value')} AS text FROM {_ACCESS_BOTH}))))")

#: Every access record once, with its quarantine reason and (for good rows) typed fields.
ACCESS_LOG_PARSE_SQL = f"SELECT * EXCLUDE (ts) FROM ({_PARSED})"

_GOOD = f"(SELECT * FROM ({_PARSED}) WHERE reason IS NULL)"

STATUS_CLASS_PER_MINUTE_SQL = (
    "SELECT vhost, date_trunc('minute', event_time) AS minute, (status // 100) || 'xx' AS status_class, "
    f"count(*) AS requests FROM {_GOOD} GROUP BY ALL")

TOP_PATHS_PER_VHOST_SQL = (
    "SELECT vhost, CAST(row_number() OVER (PARTITION BY vhost ORDER BY requests DESC, path) AS INTEGER) AS rank, "
    f"path, requests, clients FROM (SELECT vhost, path, count(*) AS requests, count(DISTINCT client_ip) AS clients "
    f"FROM {_GOOD} GROUP BY ALL) QUALIFY rank <= 10")

VHOST_HOURLY_TRAFFIC_SQL = (
    "SELECT vhost, date_trunc('hour', event_time) AS hour, count(*) AS requests, coalesce(sum(bytes), 0) AS bytes, "
    "count(DISTINCT client_ip) AS clients, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors, "
    f"avg(duration_ms) AS mean_duration_ms FROM {_GOOD} GROUP BY ALL")

ERROR_SPIKE_MINUTES_SQL = (
    "SELECT vhost, minute, requests, errors, errors / requests AS error_share FROM (SELECT vhost, "
    "date_trunc('minute', event_time) AS minute, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 "
    f"AND 599) AS errors FROM {_GOOD} GROUP BY ALL) WHERE requests >= 20 AND errors / requests >= 0.05")

LATE_EVENT_REPORT_SQL = (
    "SELECT topic, date_trunc('hour', ts) AS hour, count(*) AS records, "
    "count(*) FILTER (WHERE epoch_us(ts) - epoch_us(event_time) > 600000000) AS late, "
    "count(*) FILTER (WHERE epoch_us(event_time) - epoch_us(ts) > 60000000) AS ahead, "
    "CAST(max(floor((epoch_us(ts) - epoch_us(event_time)) / 1000000)) FILTER (WHERE epoch_us(ts) - "
    f"epoch_us(event_time) > 600000000) AS BIGINT) AS max_lag_seconds FROM {_GOOD} GROUP BY ALL")

CLIENT_SESSIONS_SQL = (
    "SELECT client_ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests, "
    "count(DISTINCT path) AS paths, count(DISTINCT vhost) AS vhosts FROM (SELECT *, sum(new) OVER (PARTITION BY "
    "client_ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM (SELECT *, CASE WHEN lag(event_time) OVER w "
    "IS NULL OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new "
    f"FROM {_GOOD} WINDOW w AS (PARTITION BY client_ip ORDER BY event_time))) GROUP BY client_ip, sid")

REQUESTS_BY_NETWORK_SQL = (
    "WITH c AS (SELECT client_ip, count(*) AS n, CASE WHEN regexp_full_match(client_ip, "
    "'[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}') AND list_max(list_transform(string_split(client_ip, '.'), "
    "lambda x: CAST(x AS INTEGER))) <= 255 THEN list_reduce(list_transform(string_split(client_ip, '.'), "
    "lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS num "
    f"FROM {_GOOD} GROUP BY client_ip), m AS (SELECT c.client_ip, c.n, arg_min(r.range_id, (r.last_num - r.first_num, "
    "r.range_id)) AS range_id FROM c LEFT JOIN ip_ranges r ON c.num BETWEEN r.first_num AND r.last_num "
    "GROUP BY c.client_ip, c.n) SELECT m.range_id, r.cidr, r.owner, r.country, sum(m.n) AS requests, "
    "count(*) AS clients FROM m LEFT JOIN ip_ranges r USING (range_id) GROUP BY ALL")

PAGES_VISITED_TOGETHER_SQL = (
    "WITH v AS (SELECT DISTINCT client_ip, sid, vhost || path AS page FROM (SELECT *, sum(new) OVER (PARTITION BY "
    "client_ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM (SELECT *, CASE WHEN lag(event_time) OVER w "
    "IS NULL OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new "
    f"FROM {_GOOD} WINDOW w AS (PARTITION BY client_ip ORDER BY event_time)))), "
    "n AS (SELECT count(*) AS n FROM (SELECT DISTINCT client_ip, sid FROM v)), "
    "p AS (SELECT page, count(*) AS c FROM v GROUP BY page), "
    "f AS (SELECT v.* FROM v JOIN p USING (page), n WHERE c * 100 >= n) "
    "SELECT a.page AS page_a, b.page AS page_b, count(*) AS sessions, count(*) / any_value(n) AS support, "
    "CAST(count(*) AS DOUBLE) * any_value(n) / (any_value(pa.c) * any_value(pb.c)) AS lift FROM f a JOIN f b ON "
    "a.client_ip = b.client_ip AND a.sid = b.sid AND a.page < b.page JOIN p pa ON pa.page = a.page "
    "JOIN p pb ON pb.page = b.page, n GROUP BY a.page, b.page HAVING count(*) * 100 >= any_value(n)")

TRAFFIC_ANOMALY_MINUTES_SQL = (
    "WITH pm AS (SELECT vhost, date_trunc('minute', event_time) AS minute, count(*) AS requests FROM "
    f"{_GOOD} GROUP BY ALL), span AS (SELECT vhost, min(minute) AS lo, max(minute) AS hi FROM pm GROUP BY vhost), "
    "allm AS (SELECT vhost, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM span), "
    "f AS (SELECT a.vhost, a.minute, coalesce(pm.requests, 0) AS requests FROM allm a LEFT JOIN pm USING (vhost, minute)), "
    "s AS (SELECT *, count(*) OVER w AS k, CAST(sum(requests) OVER w AS HUGEINT) AS s1, "
    "CAST(sum(requests * requests) OVER w AS HUGEINT) AS s2 FROM f WINDOW w AS (PARTITION BY vhost ORDER BY minute "
    "ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)), d AS (SELECT *, 60 * s2 - s1 * s1 AS spread, "
    "60 * CAST(requests AS HUGEINT) - s1 AS excess FROM s) "
    "SELECT vhost, minute, requests, CAST(s1 AS DOUBLE) / 60 AS baseline_mean, sqrt(CAST(spread AS DOUBLE)) / 60 "
    "AS baseline_std, CAST(excess AS DOUBLE) / sqrt(CAST(spread AS DOUBLE)) AS z FROM d WHERE k = 60 AND spread > 0 "
    "AND excess >= 0 AND excess * excess >= 9 * spread")
