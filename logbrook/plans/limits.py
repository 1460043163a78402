"""Replay of past requests through a rate limit per client, before it is switched on."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.plans.access import requests

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT, SPAN_SECONDS = 5, 30


class ClientReplay:
    """One client's requests in time order; knows only those accepted within the last ``span``."""

    def __init__(self, client: str, limit: int, span: int):
        self.client, self.limit, self.span = client, limit, span
        self.recent, self.requests, self.accepted, self.first_refused = deque(), 0, 0, None

    def add(self, times: np.ndarray, counts: np.ndarray) -> None:
        """More requests: ``counts`` at each of the rising ``times``."""
        self.requests += int(counts.sum())
        at = 0
        while at < len(times):
            now = int(times[at])
            while self.recent and self.recent[0] <= now - self.span:
                self.recent.popleft()
            taken = min(self.limit - len(self.recent), int(counts[at]))
            self.recent.extend([now] * taken)
            self.accepted += taken
            refused_from = at if taken < counts[at] else at + 1
            at += 1
            if len(self.recent) == self.limit:  # nothing is accepted until the oldest has left
                at = max(at, int(np.searchsorted(times, self.recent[0] + self.span)))
            if refused_from < at and self.first_refused is None:
                self.first_refused = int(times[refused_from])

    def row(self) -> tuple:
        return self.client, self.requests, self.requests - self.accepted, self.first_refused


def replay_limit(requests: DataFrame, limit: int = LIMIT, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Per ``client_ip``: its requests, how many the limit refuses, and the time of the first refused one.

    A request is refused if ``limit`` requests of its client were accepted less
    than ``span_seconds`` before it; refused ones don't count.  Requests are first
    counted per client and time, since of those at one time the first are
    accepted.  What is left of a client is at most one row per distinct time,
    which passes through its task in order without being held there.
    """
    span = span_seconds * 1_000_000

    def replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                   names=["client_ip", "requests", "refused", "first_us"])

        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            done, begin = [], 0
            runs = pc.run_end_encode(batch["client_ip"])
            times, counts = batch["us"].to_numpy(), batch["n"].to_numpy()
            for client, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if current is None or current.client != client:
                    done += [current.row()] if current else []
                    current = ClientReplay(client, limit, span)
                current.add(times[begin:end], counts[begin:end])
                begin = end
            if done:
                yield table(done)
        if current:
            yield table([current.row()])

    counted = requests.groupBy("client_ip", F.unix_micros("event_time").alias("us")).agg(F.count(F.lit(1)).alias("n"))
    return (counted.repartition("client_ip").sortWithinPartitions("client_ip", "us")
            .mapInArrow(replayed, "client_ip string, requests long, refused long, first_us long")
            .select("client_ip", "requests", "refused", F.timestamp_micros("first_us").alias("first_refused")))


def request_limit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom a limit of 5 requests in 30 seconds would have refused, by client."""
    return replay_limit(requests(spark, data_dir, "client_ip", "event_time"))
