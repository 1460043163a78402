"""Jobs over the landing area: numbered lines, a file manifest and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook import tables
from logbrook.functions.reference_sql import VALID_SEQUENCE, utf8_text, utf8_tokens
from logbrook.session import new_work_dir
from logbrook.sources.files import file_lines, line_end_style, split_lines


def number_lines(lines: DataFrame, *order: str) -> DataFrame:
    """Add ``seq``: 0-based position over all lines, by path then line number.

    Columns of the file in ``order`` come before the path.

    Per-file line counts form a small table (one row per file); their prefix
    sums give each file's first ``seq``, so lines are never globally sorted.
    """
    bases = _first_numbers(lines.groupBy("path", *order).agg(F.count(F.lit(1)).alias("_n")), *order)
    return _numbered(lines.join(bases, "path"))


def numbered_file_lines(files: DataFrame) -> DataFrame:
    """The lines of whole files (``path, content``) with their ``seq``, as :func:`number_lines` gives it.

    Each file takes its first number before its lines are taken apart, so
    lines are not shuffled and a long file is one row of the join.
    """
    counts = files.groupBy("path").agg(F.sum(F.size(split_lines(F.col("content")))).alias("_n"))
    return _numbered(file_lines(files.join(_first_numbers(counts), "path"), "_base"))


def _first_numbers(counts: DataFrame, *order: str) -> DataFrame:
    before = Window.orderBy(*order, "path").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("path", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))


def _numbered(lines: DataFrame) -> DataFrame:
    return lines.withColumn("seq", (F.col("_base") + F.col("line_no") - 1).cast("long")).drop("_base")


def file_lines_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file as lines, numbered per file and densely across files."""
    return numbered_file_lines(tables.landed_files(spark, data_dir)).select("path", "line_no", "seq", "value")


def manifest(files: DataFrame) -> DataFrame:
    """One row per file: lines, bytes, BOM, line-end style, invalid bytes, header."""
    lines = split_lines(F.col("content"))
    first = F.get(lines, 0)
    return files.select(
        "path",
        F.size(lines).cast("long").alias("lines"),
        F.octet_length("content").cast("long").alias("bytes"),
        (F.hex(F.substring("content", 1, 3)) == "EFBBBF").alias("has_bom"),
        line_end_style(F.col("content")).alias("line_ends"),
        (~F.is_valid_utf8(F.col("content").cast("string"))).alias("has_invalid"),
        F.coalesce(first.startswith("request_id\t"), F.lit(False)).alias("has_header"))


def file_ingest_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the manifest of all landed files as a table and return it."""
    out = out_dir or new_work_dir(spark, "file_ingest_manifest")
    manifest(tables.landed_files(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose bytes equal an earlier file's (earliest time, then path, is the original).

    Files are compared by length and SHA-256 digest, computed where each
    file is read; only (digest, length, path, time) rows are shuffled, never
    the file contents.
    """
    files = (tables.landed_files(spark, data_dir).where(F.octet_length("content") > 0)
             .select("path", "modified_ts", "size_bytes", F.octet_length("content").alias("_len"),
                     F.sha2("content", 256).alias("_digest")))
    # One original per content: a partial aggregate, so a large group of copies is
    # reduced map-side; each file then meets its group's single row in the join.
    originals = files.groupBy("_digest", "_len").agg(
        F.min_by(F.col("path"), F.struct("modified_ts", "path")).alias("original_path"))
    return (files.join(originals, ["_digest", "_len"])
            .where(F.col("path") != F.col("original_path"))
            .select("path", "original_path", "size_bytes"))


# Reference SQL (DuckDB) of the landed-file jobs, over the input tables as views.
def landed_lines_sql(where: str = "TRUE") -> str:
    text = f"regexp_replace({utf8_text('content')}, '^\\x{{FEFF}}', '')"
    split = (f"CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(t, '(\\r\\n|\\r|\\n)$', ''), "
             f"'\\r\\n|\\r|\\n') END")
    return (f"SELECT path, CAST(generate_subscripts(l, 1) AS BIGINT) AS line_no, unnest(l) AS value FROM "
            f"(SELECT path, {split} AS l FROM (SELECT path, {text} AS t FROM landed_files WHERE {where}))")


LANDED_LINES_SQL = landed_lines_sql()

FILE_LINES_NUMBERED_SQL = (
    "SELECT path, line_no, row_number() OVER (ORDER BY path, line_no) - 1 AS seq, value "
    f"FROM ({LANDED_LINES_SQL})")

FILE_INGEST_MANIFEST_SQL = (
    "SELECT path, CAST(coalesce(n, 0) AS BIGINT) AS lines, octet_length(content) AS bytes, "
    "substr(hex(content), 1, 6) = 'EFBBBF' AS has_bom, CASE WHEN kinds = 0 THEN 'none' WHEN kinds > 1 THEN 'mixed' "
    "WHEN crlf > 0 THEN 'crlf' WHEN cr > 0 THEN 'cr' ELSE 'lf' END AS line_ends, NOT coalesce(list_bool_and("
    f"list_transform({utf8_tokens('content')}, lambda t: regexp_full_match(t, '{VALID_SEQUENCE}'))), TRUE) "
    "AS has_invalid, coalesce(starts_with(first_line, 'request_id' || chr(9)), FALSE) AS has_header FROM ("
    "SELECT *, (crlf > 0)::INT + (cr > 0)::INT + (lf > 0)::INT AS kinds FROM (SELECT f.path, f.content, "
    "len(regexp_extract_all(txt, '\\r\\n')) AS crlf, len(regexp_extract_all(txt, '\\r')) - "
    "len(regexp_extract_all(txt, '\\r\\n')) AS cr, len(regexp_extract_all(txt, '\\n')) - "
    "len(regexp_extract_all(txt, '\\r\\n')) AS lf, l.n, l.first_line FROM (SELECT path, content, "
    f"{utf8_text('content')} AS txt FROM landed_files) f LEFT JOIN (SELECT path, count(*) AS n, "
    f"arg_min(value, line_no) AS first_line FROM ({LANDED_LINES_SQL}) GROUP BY path) l USING (path)))")

DUPLICATE_LANDED_FILES_SQL = (
    "SELECT path, original_path, size_bytes FROM (SELECT path, size_bytes, arg_min(path, (modified_ts, path)) "
    "OVER (PARTITION BY content) AS original_path FROM landed_files WHERE octet_length(content) > 0) "
    "WHERE path <> original_path")

SCAN_TEXT_LINES_SQL = f"SELECT value FROM ({LANDED_LINES_SQL})"
