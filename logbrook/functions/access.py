"""Parsing access lines into typed request columns, with a quarantine reason.

An access line has ten fields: request id, event time, virtual host,
request (``METHOD target PROTOCOL``), client IP, status, bytes (``-`` for
none), referer (``-`` for none), user agent and duration in milliseconds.
The first failing check names the reason a line is quarantined:

``short`` / ``long``  fewer / more than ten fields
``bad_time``          time neither ``yyyy-MM-dd HH:mm:ss`` nor ``dd/MMM/yyyy:HH:mm:ss +0000``
``bad_request``       request not three parts separated by single spaces
``no_client``         client empty after trimming spaces
``bad_number``        status not 100..599, bytes neither digits nor ``-``, duration not digits

All checks are built-in expressions; times are read in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.functions.text import field_at

ISO_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
CLF_TIME_SHAPE = r"^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} \+0000\z"
CLF_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss '+0000'"
REQUEST_SHAPE = r"^[^ ]+ [^ ]+ [^ ]+\z"

PARSED_COLUMNS = ["request_id", "event_time", "vhost", "method", "path", "client_ip", "status",
                  "bytes", "referer", "user_agent", "duration_ms"]


def parse_event_time(text: Column) -> Column:
    """Event time from either accepted form; null when it is neither."""
    iso = F.when(text.rlike(ISO_TIME_SHAPE), F.try_to_timestamp(text, F.lit(ISO_TIME_PATTERN)))
    clf = F.when(text.rlike(CLF_TIME_SHAPE), F.try_to_timestamp(text, F.lit(CLF_TIME_PATTERN)))
    return F.coalesce(iso, clf)


def parse_access_fields(df: DataFrame, fields: str = "fields", good_only: bool = False) -> DataFrame:
    """Add ``reason`` and the typed request columns (null when quarantined).

    With ``good_only`` the quarantined rows are dropped and the typed columns
    are left unguarded, which keeps the generated code of later stages small.

    The work is staged through columns so that each field is split, parsed
    and checked once; the optimizer keeps stages apart when merging them
    would repeat an expensive expression.
    """
    f = [F.col(f"_f{i}") for i in range(10)]
    staged = df.select("*", F.size(fields).alias("_n"),
                       *[field_at(fields, i).alias(f"_f{i}") for i in range(10)])
    staged = staged.select(
        "*",
        parse_event_time(f[1]).alias("_time"),
        f[3].rlike(REQUEST_SHAPE).alias("_request_ok"),
        F.split(f[3], " ").alias("_parts"),
        F.trim(f[4]).alias("_client"),
        (f[5].rlike(r"^[0-9]{1,9}\z") & f[5].try_cast("int").between(100, 599)).alias("_status_ok"),
        F.when(f[6].rlike(r"^[0-9]+\z"), f[6].try_cast("long")).alias("_bytes"),
        F.when(f[9].rlike(r"^[0-9]+\z"), f[9].try_cast("long")).alias("_duration"))
    reason = (F.when(F.col("_n") < 10, F.lit("short"))
              .when(F.col("_n") > 10, F.lit("long"))
              .when(F.col("_time").isNull(), F.lit("bad_time"))
              .when(~F.col("_request_ok"), F.lit("bad_request"))
              .when(F.col("_client") == "", F.lit("no_client"))
              .when(~(F.col("_status_ok") & ((f[6] == "-") | F.col("_bytes").isNotNull())
                      & F.col("_duration").isNotNull()), F.lit("bad_number")))
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return c if good_only else F.when(good, c)

    target = F.get(F.col("_parts"), 1)
    parsed = F.struct(
        F.col("reason"),
        keep(f[0]).alias("request_id"),
        keep(F.col("_time")).alias("event_time"),
        keep(f[2]).alias("vhost"),
        keep(F.get(F.col("_parts"), 0)).alias("method"),
        keep(F.split_part(target, F.lit("?"), F.lit(1))).alias("path"),
        keep(F.col("_client")).alias("client_ip"),
        keep(f[5].try_cast("int")).alias("status"),
        keep(F.col("_bytes")).alias("bytes"),
        keep(F.when(f[7] != "-", f[7])).alias("referer"),
        keep(f[8]).alias("user_agent"),
        keep(F.col("_duration")).alias("duration_ms"))
    # The parsed row is emitted through a one-row generator: filters that
    # later jobs put on the parsed columns then stay above it instead of
    # being pushed down and re-expanded into every use of the split fields.
    out = staged.select(*[c for c in df.columns if c != fields], F.inline(F.array(parsed)))
    return out.where(F.col("reason").isNull()) if good_only else out
