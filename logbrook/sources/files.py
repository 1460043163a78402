"""Landed text files: whole-file bytes to numbered lines.

A line ends at LF, CR or CRLF (as ``BufferedReader`` and Hadoop's line
reader see it); a leading UTF-8 byte-order mark is dropped; a final line end
starts no extra line; blank lines are kept; invalid byte sequences become
U+FFFD; an empty file has no lines.  Decoding before splitting is safe
because CR and LF bytes never occur inside a multi-byte UTF-8 sequence.

Two sources give the same lines:

* :func:`file_lines` splits a table of whole files (``path, content``),
* :func:`read_files` reads files by URI (``hdfs://``, ``file://``, ...) with
  Spark's binary-file source, the file system chosen by the URI scheme.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook.functions.text import decode_utf8

BOM = "\ufeff"
LINE_END = r"\r\n|\r|\n"


def _text_without_bom(content: Column) -> Column:
    return F.regexp_replace(decode_utf8(content), F.lit("^" + BOM), F.lit(""))


def split_lines(content: Column) -> Column:
    """Array of the lines of a file's bytes."""
    text = _text_without_bom(content)
    body = F.regexp_replace(text, F.lit(f"(?:{LINE_END})\\z"), F.lit(""))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_END))


def file_lines(files: DataFrame, *keep: str) -> DataFrame:
    """One row per line: ``path, line_no`` (1-based in its file) and ``value``, and columns to ``keep``."""
    exploded = files.select("path", *keep, F.posexplode(split_lines(F.col("content"))).alias("pos", "value"))
    return exploded.select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "value", *keep)


def read_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Whole files by URI as ``path, modified_ts, size_bytes, content``."""
    df = spark.read.format("binaryFile").load(paths)
    return df.select("path", F.col("modificationTime").alias("modified_ts"),
                     F.col("length").alias("size_bytes"), "content")


def scan_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files by URI as ``value``, split across tasks by file block.

    This is the scalable reader for large landing areas: Spark's text source
    splits big files between tasks.  Lines are decoded with U+FFFD for
    invalid bytes; line order is not kept (use :func:`file_lines` for that).
    """
    raw = spark.read.format("text").option("wholetext", "false").load(paths)
    return raw.select(F.make_valid_utf8(F.col("value")).alias("value"))


def line_end_style(content: Column) -> Column:
    """``lf``, ``crlf``, ``cr``, ``mixed`` or ``none``: the kinds of line ends in a file."""
    text = decode_utf8(content)
    crlf = F.regexp_count(text, F.lit(r"\r\n"))
    cr = F.regexp_count(text, F.lit(r"\r(?!\n)"))
    lf = F.regexp_count(text, F.lit(r"(?<!\r)\n"))
    kinds = (F.when(crlf > 0, 1).otherwise(0) + F.when(cr > 0, 1).otherwise(0)
             + F.when(lf > 0, 1).otherwise(0))
    return (F.when(kinds == 0, "none").when(kinds > 1, "mixed")
            .when(crlf > 0, "crlf").when(cr > 0, "cr").otherwise("lf"))


def numbered_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files by URI with their 1-based ``line_no``, read in parallel splits.

    Spark's text source splits large files between tasks; every line belongs
    to the split it starts in, and inside a task rows keep file order.  Each
    line is tagged with its split (file, block start) and a monotonically
    increasing id taken at the scan; per-split line counts and first ids form
    a small table whose prefix sums (by file, then block start) give each
    split's first line number.  A file holding a large share of all lines is
    therefore read, decoded and numbered by many tasks.
    """
    raw = spark.read.format("text").load(paths).select(
        F.make_valid_utf8(F.col("value")).alias("value"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"))
    return number_split_lines(raw)


def number_split_lines(raw: DataFrame, *keep: str) -> DataFrame:
    """``line_no`` from ``path, block, _id`` as produced by a split file scan, and columns to ``keep``."""
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select("path", "block", "_first",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (raw.join(bases, ["path", "block"])
            .select("path", (F.col("_base") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
                    "value", *keep))
