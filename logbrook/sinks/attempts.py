"""Outputs that are written once per attempt and committed by a marker file.

A step that may run again (a retried micro-batch, a restarted merge) writes
its rows into a fresh folder ``a=<id>`` under its target and then creates the
marker ``_COMMITTED-<id>``.  Readers use one committed attempt per target and
ignore folders of attempts that never committed, so no step has to delete
what an earlier attempt left behind.  Committed attempts of one target hold
the same rows, because each step recomputes them from the same inputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_committed(parts: dict[str, DataFrame], target: str, partition_by: Sequence[str] = ()) -> str:
    """Write every named part of one attempt under ``target`` and commit it; returns the attempt id."""
    spark = next(iter(parts.values())).sparkSession
    attempt = uuid.uuid4().hex[:16]
    for name, df in parts.items():
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{target}/a={attempt}/{name}")
    marker, fs = _fs(spark, f"{target}/{MARKER}{attempt}")
    fs.create(marker, False).close()
    return attempt


def committed_attempt(spark: SparkSession, target: str) -> str | None:
    """The id of a committed attempt of ``target`` (the first by name), or None."""
    path, fs = _fs(spark, target)
    if not fs.exists(path):
        return None
    ids = sorted(st.getPath().getName()[len(MARKER):] for st in fs.listStatus(path)
                 if st.getPath().getName().startswith(MARKER))
    return ids[0] if ids else None


def committed_path(spark: SparkSession, target: str, name: str) -> str | None:
    attempt = committed_attempt(spark, target)
    return None if attempt is None else f"{target}/a={attempt}/{name}"


def committed_children(spark: SparkSession, parent: str, prefix: str) -> dict[str, str]:
    """Child folders of ``parent`` named ``prefix...`` that hold a committed attempt: name -> attempt."""
    path, fs = _fs(spark, parent)
    if not fs.exists(path):
        return {}
    out = {}
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            attempt = committed_attempt(spark, f"{parent}/{name}")
            if attempt is not None:
                out[name] = attempt
    return out
