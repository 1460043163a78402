"""Ordered rows cut into runs of limited total size, also when one key holds most rows.

Where a run ends depends on where it began, and so on all rows before it.  Rows
are therefore taken in blocks of the order column.  A block first states, for
every way in which the run before it can end inside it, how many runs then begin
there and how full the last one is.  Different beginnings soon meet at the same
row, so this is a short list.  One pass over these lists (a row per block)
links the blocks, and each block then numbers its rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks are worked on by executors; ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Values of the order column per block: the most rows that a task holds at once.
BLOCK = 1 << 20


def _next_begins(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the total size up to it, and where the next run begins if one begins at it."""
    ends = np.cumsum(sizes)
    after = np.searchsorted(ends, ends - sizes + limit, "right")
    return ends, np.maximum(after, np.arange(1, len(sizes) + 1))


def block_outcomes(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a block leads to, by the row at which its first run begins.

    Returns three arrays: the total size up to the last row that leads to the
    outcome, how many runs begin, and how full the last one is at the end.
    """
    ends, after = _next_begins(sizes, limit)
    first = np.arange(np.searchsorted(ends - sizes, limit, "right"))
    last, begun = first.copy(), np.ones(len(first), np.int64)
    while (more := after[last] < len(sizes)).any():
        last, begun = np.where(more, after[last], last), begun + more
    differs = np.append((last[1:] != last[:-1]) | (begun[1:] != begun[:-1]), True)
    return ends[first][differs], begun[differs], (ends[-1] - ends[last] + sizes[last])[differs]


def run_numbers(sizes: np.ndarray, limit: int, used: int, begun: int) -> np.ndarray:
    """The run of every row of a block, after ``begun`` runs of which the last holds ``used``."""
    ends, after = _next_begins(sizes, limit)
    begins, at = np.zeros(len(sizes), np.int64), int(np.searchsorted(ends, limit - used, "right"))
    while at < len(sizes):
        begins[at] = 1
        at = int(after[at])
    return begun - 1 + np.cumsum(begins)


def number_limited_runs(rows: DataFrame, keys: Sequence[str], order: str, size: str, limit: int, name: str = "run",
                        block: int = BLOCK) -> DataFrame:
    """``keys``, ``order``, ``size`` and the number of each row's run, from 0 within its key.

    In ``order`` a new run begins exactly when the next row would take the
    current one above ``limit``; a larger row is a run of its own.  ``order`` is
    a whole number that no two rows of a key share; sizes are positive.
    """
    keys, blocks = list(keys), [*keys, "_block"]
    cut = rows.select(*keys, F.col(order).cast("long").alias(order), F.col(size).cast("long").alias(size),
                      F.floor(F.col(order) / block).alias("_block"))
    key_types = ", ".join(f"`{key}` {cut.schema[key].dataType.simpleString()}" for key in keys)

    def outcomes(group: pa.Table) -> pa.Table:
        sizes = group.sort_by(order)[size].to_numpy()
        lists = [pa.array([found], pa.list_(pa.int64())) for found in block_outcomes(sizes, limit)]
        return pa.table([*[group[name].slice(0, 1) for name in blocks], *lists, pa.array([int(sizes.sum())])],
                        names=[*blocks, "upto", "begun", "used", "total"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, used, begun = None, limit, 0
        for batch in batches:
            before = []
            for row in batch.to_pylist():
                if (key := [row[name] for name in keys]) != current:
                    current, used, begun = key, limit, 0  # as if after a full run, so that the first row begins one
                before.append((used, begun))
                at = int(np.searchsorted(row["upto"], limit - used, "right"))
                if at < len(row["upto"]):
                    used, begun = row["used"][at], begun + row["begun"][at]
                else:
                    used += row["total"]
            yield pa.record_batch([*[batch[name] for name in blocks],
                                   *[pa.array(column, pa.int64()) for column in (zip(*before) if before else ((), ()))]],
                                  names=[*blocks, "_used", "_begun"])

    def numbered(group: pa.Table) -> pa.Table:
        group = group.sort_by(order)
        runs = run_numbers(group[size].to_numpy(), limit, group["_used"][0].as_py(), group["_begun"][0].as_py())
        return group.select([*keys, order, size]).append_column(name, pa.array(runs))

    found = cut.groupBy(*blocks).applyInArrow(
        outcomes, f"{key_types}, _block long, upto array<long>, begun array<long>, used array<long>, total long")
    states = (found.repartition(*keys).sortWithinPartitions(*blocks)
              .mapInArrow(linked, f"{key_types}, _block long, _used long, _begun long"))
    return cut.join(states, blocks).groupBy(*blocks).applyInArrow(
        numbered, f"{key_types}, `{order}` long, `{size}` long, `{name}` long")
