"""Dropping redelivered records from a stream with a state that does not grow with the records.

Offsets of a partition mostly arrive without gaps.  So what a stream has
delivered is remembered as runs of neighbouring offsets, one short list for
every range of offsets, and a range that has arrived whole is a single run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the state function to the Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets whose runs are kept together; there are half as many runs at most.
RANGE = 1 << 14

#: What a deduplicated stream carries besides the record id.
CONTENT = ["timestamp", "value"]


def merge_runs(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Disjoint runs (rows of first and last offset, ascending) with more offsets added to them."""
    both = np.concatenate([runs, np.stack([offsets, offsets], axis=1)])
    both = both[np.argsort(both[:, 0])]
    starts = np.flatnonzero(np.append(True, both[1:, 0] > both[:-1, 1] + 1))
    return np.stack([both[starts, 0], both[np.append(starts[1:], len(both)) - 1, 1]], axis=1)


def inside_runs(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    if not len(runs):
        return np.zeros(len(offsets), bool)
    run = np.searchsorted(runs[:, 0], offsets, side="right") - 1
    return (run >= 0) & (offsets <= runs[run, 1])


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    runs = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 2)
    for frame in frames:
        frame = frame[~frame["offset"].duplicated()]
        fresh = frame[~inside_runs(runs, frame["offset"].to_numpy())]
        if len(fresh):
            runs = merge_runs(runs, fresh["offset"].to_numpy())
            yield fresh
    state.update((runs.reshape(-1).tolist(),))


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The records of a topic stream without copies: ``topic, partition, offset, timestamp, value``.

    Copies may come at any time, also after a restart from the same checkpoint.
    """
    keyed = stream.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("us"), "value",
                          F.floor(F.col("offset") / RANGE).alias("range"))
    fresh = keyed.groupBy("topic", "partition", "range").applyInPandasWithState(
        _unseen, "topic STRING, partition INT, offset BIGINT, us BIGINT, value BINARY, range BIGINT", "runs ARRAY<BIGINT>",
        "append", "NoTimeout")
    return fresh.select("topic", "partition", "offset", F.timestamp_micros("us").alias("timestamp"), "value")
