"""Topics written back to plain text files of limited size, and read from them again.

One line per record holds the bytes of its value.  A backslash, line feed or
carriage return inside a value is written as two characters (``\\\\``, ``\\n``,
``\\r``), and a null value as ``\\N``, so every value can be restored exactly.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from logbrook import tables
from logbrook.operators.cuts import BLOCK, number_limited_runs
from logbrook.session import new_work_dir, stored
from logbrook.sources.files import number_split_lines
from logbrook.sources.topics import ACCESS_TOPICS, NOTES_TOPICS, RECORD_ID, distinct_records, select_topics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_TOPICS = (*ACCESS_TOPICS, *NOTES_TOPICS)
FILE_BYTES = 1 << 20
NULL_LINE = "\\N"


def escaped_line(value: Column) -> Column:
    """A binary value as one line of text; bytes that are no valid UTF-8 stay as they are."""
    line = value.cast("string")
    for raw, shown in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(raw), F.lit(shown))
    return F.coalesce(line, F.lit(NULL_LINE))


@pandas_udf(BinaryType())
def restored_value(lines: pd.Series) -> pd.Series:
    """The values that :func:`escaped_line` wrote, from the lines' bytes."""
    marks = {b"n": b"\n", b"r": b"\r"}
    return pd.Series([None if line == NULL_LINE.encode() else re.sub(rb"\\(.)", lambda m: marks.get(m[1], m[1]), line)
                      for line in lines], dtype="object")


def export_topics(records: DataFrame, out_dir: str, file_bytes: int = FILE_BYTES, block: int = BLOCK) -> DataFrame:
    """Write every record once as a line and return one row per file.

    A file holds lines of one partition in offset order, in the folder
    ``topic=/partition=/file_no=``.  A new one begins when the next line would take
    the current one above ``file_bytes``; a longer line has a file of its own.
    Which record goes where is decided from the lengths alone; the values are
    shuffled once, to the task that writes their file.
    """
    lines = records.select(*RECORD_ID, escaped_line(F.col("value")).alias("line"))
    lengths = stored(distinct_records(lines.select(*RECORD_ID, (F.octet_length("line") + 1).alias("bytes"))), "line_lengths")
    placed = stored(number_limited_runs(lengths, ["topic", "partition"], "offset", "bytes", file_bytes, "file_no", block),
                    "placed_lines")
    folder = ["topic", "partition", "file_no"]
    (lines.join(placed.select(*RECORD_ID, "file_no"), RECORD_ID)
     .repartition(*folder).distinct().sortWithinPartitions(*folder, "offset")
     .select(*folder, "line").write.partitionBy(*folder).text(out_dir))
    return placed.groupBy(*folder).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """The exported values as ``topic, partition, file_no, line_no`` (from 1) and binary ``value``."""
    lines = number_split_lines(spark.read.text(export_dir).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("_id")))

    def part(name: str) -> Column:
        return F.regexp_extract("path", f"/{name}=([^/]*)/", 1)

    return lines.select(part("topic").alias("topic"), part("partition").cast("int").alias("partition"),
                        part("file_no").cast("long").alias("file_no"), "line_no", restored_value("value").alias("value"))


def topic_export_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the topics that hold lines to text files of at most one mebibyte; one row per file."""
    out = out_dir or f"{new_work_dir(spark, 'topic_export_files')}/files"
    return export_topics(select_topics(tables.topic_records(spark, data_dir), LINE_TOPICS), out)
