"""Keyed counts, event-time window counts and per-group top-n.

Counting is ``count(*)`` grouped by a key, which Spark runs as a partial
(map-side) hash aggregate, one shuffle of partial counts, and a final
aggregate; a hot key costs one partial row per task, not one row per record.

Top-n per group ranks an already aggregated table with ``row_number`` and a
``<= n`` filter.  Spark plans that as a per-partition group limit before the
shuffle and the exact ranking after it, so a group with many candidates never
moves more than ``n`` rows per task into the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "cnt") -> DataFrame:
    """Rows per distinct key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def window_end(ts: Column | str, size: str, slide: str | None = None) -> Column:
    """The window struct of ``ts`` (start inclusive, end exclusive, epoch aligned)."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts_col, size, slide) if slide else F.window(ts_col, size)


def windowed_count(df: DataFrame, ts: str, key: str, size: str,
                   slide: str | None = None, name: str = "cnt") -> DataFrame:
    """Records per (window end, key) over tumbling or sliding event-time windows."""
    return (df.groupBy(window_end(ts, size, slide).alias("w"), key)
            .agg(F.count(F.lit(1)).alias(name))
            .select(F.col("w.end").alias("window_end"), key, name))


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in the given order, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n)
            .withColumn(rank_name, F.col(rank_name).cast("int")))
