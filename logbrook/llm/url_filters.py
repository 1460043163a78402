"""Allow and block rules for URLs, looked up by hash.

A rule names a host and the beginning of a path.  It fits that host and all its
subdomains, where the URL's path begins with the rule's.  Every URL is expanded
into the expressions that a rule fitting it could consist of: some last labels
of its host and some first characters of its path.  The expressions meet the
rules by a short prefix of their SHA-256; the full digests are compared only for
the few that meet.  Of the rules that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.llm.inputs import stored

RULE_SCHEMA = "host string, path string, verdict string"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, and from there up to ``?``, ``#`` or the end.

    Only A-Z of the host are lower-cased.  Both are empty for a null URL and one without ``://``.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    parts = "^([^/?#]*)([^?#]*)"
    return _lower_ascii(F.regexp_extract(rest, parts, 1)), F.regexp_extract(rest, parts, 2)


def _expression(host: Column, path: Column, labels: Column, chars: Column) -> Column:
    """The last ``labels`` labels of a host and the first ``chars`` characters of a path."""
    return F.concat(F.call_function("substring_index", host, F.lit("."), -labels), F.substring(path, F.lit(1), chars))


def _hashed_rules(rules: DataFrame, prefix_digits: int) -> DataFrame:
    """One row for every host and path, with its digest and its shape: labels of the host, characters of the path."""
    host, path = _lower_ascii(F.trim("host")), F.coalesce("path", F.lit(""))
    return (rules.select(host.alias("host"), path.alias("path"), "verdict").where("host <> '' and verdict is not null")
            .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
            .select(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_chars"),
                    F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
            .withColumn("digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("digest", 1, prefix_digits)))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_digits: int = 8,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every URL: that of the longest rule (host and path) that fits it, else ``default``.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule without a host or verdict fits nothing, a null path is an empty one,
    and of two verdicts for the same host and path ``block`` wins.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null where none fits) and
    ``verdict`` for every row; repeated rows and null ids stay, and null or
    odd URLs have an empty host, which no rule fits.

    A URL has one expression for every shape of rule, and n different path
    lengths take rules of n * n / 2 characters, so shapes stay few.  Only a row
    number and a hash prefix of each expression are shuffled, and Spark sends
    the rules to all tasks only while their stored size is under its limit.
    """
    rules = stored(_hashed_rules(rules, prefix_digits), "url_rules")
    shapes = [F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars"))
              for s in rules.select("labels", "chars").distinct().collect()]
    host, path = url_host_and_path(F.col(url_col).cast("string"))
    urls = pages.select(F.col(id_col).alias("page_id"), F.coalesce(host, F.lit("")).alias("host"),
                        F.coalesce(path, F.lit("")).alias("path"), F.monotonically_increasing_id().alias("row_key"))
    if not shapes:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    urls = stored(urls, "urls")
    host, path = F.col("host"), F.col("path")
    possible = F.filter(F.array(*shapes), lambda s: (s.labels <= F.size(F.split(host, r"\."))) & (s.chars <= F.length(path)))
    prefixes = F.transform(possible, lambda s: F.substring(
        F.sha2(_expression(host, path, s.labels, s.chars), 256), 1, prefix_digits))
    met = (urls.where("host <> ''").select("row_key", F.explode(prefixes).alias("prefix")).join(rules, "prefix")
           .groupBy("row_key").agg(F.collect_list(F.struct(
               F.length("rule").alias("length"), "host_chars", "rule", "verdict", "labels", "chars", "digest")).alias("met")))
    fitting = F.filter("met", lambda r: F.sha2(_expression(host, path, r.labels, r.chars), 256) == r.digest)
    return (urls.join(met, "row_key", "left").withColumn("best", F.array_max(fitting))
            .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
