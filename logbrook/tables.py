"""Readers for the input tables of the jobs.

Every job takes the folder that holds the tables (one Parquet file or folder
per table, named after it) and reads them through Spark's file source, so
column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbrook.session import apply_conf

TOPIC_RECORDS = "topic_records"
GROUP_COMMITS = "group_commits"
LANDED_FILES = "landed_files"
IP_RANGES = "ip_ranges"
CLIENT_VERDICTS = "client_verdicts"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; pins the session time zone to UTC, which all jobs assume."""
    apply_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_RECORDS)


def group_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GROUP_COMMITS)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_FILES)


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IP_RANGES)


def client_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLIENT_VERDICTS)
