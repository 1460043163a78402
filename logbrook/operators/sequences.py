"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned by a hot key (one client, one topic partition) puts the
whole key into one task.  These operators split every key into ordered
buckets (an offset range, a minute of event time), do the order-dependent work
inside each bucket, and carry what crosses bucket edges through a small
per-bucket table.  The result equals the single-window answer exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALL_BEFORE = (Window.unboundedPreceding, -1)


def _named(cols: Sequence[Column], prefix: str) -> tuple[list[Column], list[str]]:
    names = [f"{prefix}{i}" for i in range(len(cols))]
    return [c.alias(n) for c, n in zip(cols, names)], names


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str,
                  bucket: Column, name: str = "prev") -> DataFrame:
    """Add the previous ``order_col`` value within each key (null for the first).

    ``bucket`` must not decrease along ``order_col`` within a key.  The
    per-bucket table is derived from the bucket-partitioned rows themselves,
    so both branches share one shuffle of the input and it is read once.
    """
    w_bucket = Window.partitionBy(*keys, "_bucket")
    local = (df.withColumn("_bucket", bucket)
             .withColumn("_prev_local", F.lag(order_col).over(w_bucket.orderBy(order_col)))
             .withColumn("_bmax", F.max(order_col).over(w_bucket)))
    edges = (local.groupBy(*keys, "_bucket").agg(F.max("_bmax").alias("_bmax"))
             .withColumn("_prev_bucket",
                         F.lag("_bmax").over(Window.partitionBy(*keys).orderBy("_bucket")))
             .drop("_bmax"))
    return (local.join(edges, [*keys, "_bucket"])
            .withColumn(name, F.coalesce("_prev_local", "_prev_bucket"))
            .drop("_prev_local", "_prev_bucket", "_bucket", "_bmax"))


def with_running_max(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                     bucket: Column, name: str) -> DataFrame:
    """Add the running maximum of ``value`` up to and including each row, within each key.

    Rows are ordered by ``order_col``; rows with equal ``order_col`` see each
    other (a RANGE frame), so the result does not depend on tie order.
    """
    w_bucket = Window.partitionBy(*keys, "_bucket")
    local = (df.withColumn("_bucket", bucket).withColumn("_v", value)
             .withColumn("_run_local", F.max("_v").over(
                 w_bucket.orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_bmax", F.max("_v").over(w_bucket)))
    carried = (local.groupBy(*keys, "_bucket").agg(F.max("_bmax").alias("_bmax"))
               .withColumn("_carry", F.max("_bmax").over(
                   Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*_ALL_BEFORE)))
               .drop("_bmax"))
    return (local.join(carried, [*keys, "_bucket"])
            .withColumn(name, F.greatest("_run_local", "_carry"))
            .drop("_run_local", "_carry", "_bucket", "_v", "_bmax"))


def number_rows(df: DataFrame, order_cols: Sequence[str], buckets: Sequence[Column],
                group_cols: Sequence[str] = (), name: str = "seq") -> DataFrame:
    """Number rows densely from 0 in ``order_cols`` order, within ``group_cols``.

    ``buckets`` are coarsenings of the order: their tuple never decreases along
    ``order_cols``.  Rows are counted per bucket, bucket bases are prefix sums
    over the small per-bucket table, and each row adds its position inside its
    bucket, so no task ever sorts more than one bucket.
    """
    bcols, bnames = _named(list(buckets), "_nb")
    b = df.select("*", *bcols)
    counts = b.groupBy(*group_cols, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    w_base = Window.partitionBy(*group_cols).orderBy(*bnames).rowsBetween(*_ALL_BEFORE)
    if not group_cols:
        w_base = Window.orderBy(*bnames).rowsBetween(*_ALL_BEFORE)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(w_base), F.lit(0))).drop("_n")
    w_row = Window.partitionBy(*group_cols, *bnames).orderBy(*order_cols)
    return (b.join(bases, [*group_cols, *bnames])
            .withColumn(name, (F.col("_base") + F.row_number().over(w_row) - 1).cast("long"))
            .drop("_base", *bnames))
