"""Idempotent merges into tables stored as Parquet folders.

Without a transactional table format, a merge that only inserts new keys is
a search for the keys it holds followed by an append: rerunning it with the same batch finds
nothing new and appends nothing.  Tables whose rows change on merge are kept
as numbered snapshots (``v=<n>`` folders, each written as a committed
attempt); a merge reads the latest snapshot and writes the next one, so a
failed merge leaves the previous state intact and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logbrook.sinks.attempts import committed_children, committed_path, write_committed


#: Most distinct values per partition column used to prune the existing table.
PRUNE_MAX_VALUES = 10_000

#: Rows of one batch that go into one file of a partitioned table.
FILE_ROWS = 250_000


def read_or_empty(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """A table that grows by appends; empty while nothing has been written."""
    try:
        table = spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        table = spark.createDataFrame([], schema)
    return table.select(*schema.names)


def insert_new(table_dir: str, batch: DataFrame, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``batch`` whose key is not yet in the table (each key once).

    When the table is partitioned, only the partitions the batch touches are
    read for their keys: the batch's distinct partition values (a short
    list, checked against a bound) become filters on the partition columns,
    which Spark applies by listing only those folders.

    Rows meet the keys that the table holds where they are written: one shuffle
    brings together what belongs in one file, and one sort finds the copies and
    orders the rows for the writer.  So a folder gets a new file for every
    ``FILE_ROWS`` rows, not one from every task.
    """
    spark, files = batch.sparkSession, 1
    rows = batch.withColumn("_held", F.lit(False))
    touched = []
    if partition_by:
        touched = (batch.groupBy(*partition_by).count().orderBy(F.desc("count")).limit(PRUNE_MAX_VALUES + 1).collect())
        files = -(-touched[0]["count"] // FILE_ROWS) if touched else 1
    try:
        existing = spark.read.schema(batch.schema).parquet(table_dir)
        if len(touched) <= PRUNE_MAX_VALUES:
            for i, col in enumerate(partition_by):
                values = {r[i] for r in touched}
                cond = F.col(col).isin(sorted((v for v in values if v is not None), key=str))
                existing = existing.where(cond | F.col(col).isNull() if None in values else cond)
        held = [F.col(f.name) if f.name in keys else F.lit(None).cast(f.dataType).alias(f.name) for f in batch.schema]
        rows = rows.unionByName(existing.select(*held, F.lit(True).alias("_held")))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    order = [*(c for c in partition_by if c in keys), "_file", *(k for k in keys if k not in partition_by)]
    rows = rows.withColumn("_file", F.pmod(F.xxhash64(*keys), F.lit(files)))
    if partition_by:
        rows = rows.repartition(*partition_by, "_file")
    first = F.row_number().over(Window.partitionBy(*order).orderBy(F.desc("_held")))
    writer = rows.withColumn("_copy", first).where("_copy = 1 and not _held").select(*batch.columns).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_dir)


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the committed snapshots of a table, oldest first.

    A snapshot counts only once one of its attempts has committed, so a write
    that failed half way is never read.
    """
    return sorted(int(name[2:]) for name in committed_children(spark, table_dir, "v="))


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest committed snapshot of a table, or None when there is none."""
    vs = versions(spark, table_dir)
    return vs[-1] if vs else None


def snapshot_part(spark: SparkSession, table_dir: str, version: int, name: str) -> DataFrame:
    return spark.read.parquet(committed_path(spark, f"{table_dir}/v={version}", name))


def read_latest(spark: SparkSession, table_dir: str, name: str) -> DataFrame | None:
    v = latest_version(spark, table_dir)
    return None if v is None else snapshot_part(spark, table_dir, v, name)


def write_snapshot(table_dir: str, parts: dict[str, DataFrame], version: int | None = None) -> int:
    """Write and commit the next snapshot (all named parts), returning its number."""
    spark = next(iter(parts.values())).sparkSession
    v = version if version is not None else (latest_version(spark, table_dir) or 0) + 1
    write_committed(parts, f"{table_dir}/v={v}")
    return v


def update_state(table_dir: str, batch_id: int, batch: DataFrame, combine) -> None:
    """Write state version ``batch_id + 1`` from the newest version at or below ``batch_id``.

    ``combine(previous_state_or_None, batch)`` returns the new state.  A
    retried micro-batch recomputes the same version from the same previous
    one, so replays leave the state unchanged.
    """
    spark = batch.sparkSession
    prior = [v for v in versions(spark, table_dir) if v <= batch_id]
    previous = snapshot_part(spark, table_dir, prior[-1], "state") if prior else None
    write_snapshot(table_dir, {"state": combine(previous, batch)}, version=batch_id + 1)


def read_state(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed state version, or None before the first batch."""
    return read_latest(spark, table_dir, "state")
