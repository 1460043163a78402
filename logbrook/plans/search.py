"""A stored search index over the prose topics: for every word, the records that hold it.

The index is one table, ordered by word over all its files and inside each, so
that a lookup skips every file part whose range of words does not hold it.  A
very common word simply fills several files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.functions.text import normalized_words
from logbrook.plans.words import folded_lines
from logbrook.session import new_work_dir, stored
from logbrook.sources.topics import RECORD_ID

POSTINGS = "word STRING, topic STRING, partition INT, offset BIGINT, occurrences BIGINT, first_position BIGINT"

#: Uncompressed bytes of a file part, the least that a lookup reads.
PART_BYTES = 8 << 20


def write_index(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` (record id and the ``words`` in it) as the new table ``path``.

    All occurrences of a word in a record meet in one task, because they are
    dealt out by ranges of the very columns they are counted by; so the index is
    counted and ordered by a single shuffle.
    """
    found = lines.select(*RECORD_ID, F.posexplode("words").alias("position", "word"))
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (found.repartitionByRange(parts, "word", *RECORD_ID)
     .groupBy("word", *RECORD_ID)
     .agg(F.count(F.lit(1)).alias("occurrences"), F.min("position").cast("long").alias("first_position"))
     .sortWithinPartitions("word", *RECORD_ID)
     .write.option("parquet.block.size", str(PART_BYTES)).parquet(path))


def look_up(spark: SparkSession, path: str, words: str | Iterable[str]) -> DataFrame:
    """The index rows of some words, in the form the index holds them (lower case, composed)."""
    words = [words] if isinstance(words, str) else list(words)
    return spark.read.schema(POSTINGS).parquet(path).where(F.col("word").isin(words))


def notes_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index both notes topics by normalised word: occurrences in each record and words before the first one."""
    out = out_dir or f"{new_work_dir(spark, 'notes_search_index')}/index"
    # Stored, because ranges are drawn from a first pass over the words.
    lines = folded_lines(spark, data_dir).select(*RECORD_ID, normalized_words("folded").alias("words"))
    write_index(stored(lines, "notes_words"), out)
    return spark.read.schema(POSTINGS).parquet(out)
