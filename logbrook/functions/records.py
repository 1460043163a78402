"""Column expressions that render record envelopes as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java's ``Date.toString`` form, rendered in UTC: ``Mon Mar 02 00:00:07 UTC 2026``.
JAVA_DATE_PATTERN = "EEE MMM dd HH:mm:ss 'UTC' yyyy"


def record_summary(partition: Column, offset: Column, value: Column) -> Column:
    """``{partition=P, offset=O, value=V}``, with the word null for a null value."""
    return F.format_string("{partition=%s, offset=%s, value=%s}", partition.cast("string"),
                           offset.cast("string"), F.coalesce(value, F.lit("null")))


def connection_line(url: Column, local_date: Column) -> Column:
    """``<url>-<date as Java prints it>``, e.g. ``7-Mon Mar 02 00:00:07 UTC 2026``."""
    return F.concat(url, F.lit("-"), F.date_format(local_date, JAVA_DATE_PATTERN))


def md5_partition(seed: int | str, seq: Column, n: int) -> Column:
    """Repeatable pseudo-random partition in ``0..n-1``.

    The first 8 hex digits of ``md5(seed + ':' + seq)`` read as an unsigned
    number, modulo ``n``; stable across task retries and reruns.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), seq.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(n)).cast("int")
