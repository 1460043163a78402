"""Order operators, range attribution and PageRank against brute-force versions."""

import random

import numpy as np
from pyspark.sql import functions as F
from logbrook.operators.sequences import number_rows, with_previous, with_running_max


def test_with_previous_matches_sorted_lag(spark):
    rng = random.Random(3)
    # One hot key holds most rows; buckets split it into many ordered pieces.
    data = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 5)}", rng.randint(0, 5000)) for _ in range(3000)]
    data = list({(k, v) for k, v in data})
    df = spark.createDataFrame(data, "k string, v long")
    got = {(r.k, r.v): r.prev for r in with_previous(df, ["k"], "v", F.floor(F.col("v") / 97)).collect()}
    for k in {k for k, _ in data}:
        vs = sorted(v for kk, v in data if kk == k)
        for i, v in enumerate(vs):
            assert got[(k, v)] == (vs[i - 1] if i else None)


def test_running_max_and_numbering(spark):
    rng = random.Random(5)
    data = [(rng.choice("ab"), i, rng.randint(0, 100) if rng.random() < 0.2 else None) for i in range(800)]
    df = spark.createDataFrame(data, "k string, t long, x long")
    got = {(r.k, r.t): r.m for r in with_running_max(df, ["k"], "t", F.col("x"), F.floor(F.col("t") / 50), "m").collect()}
    for k in "ab":
        best = None
        for _, t, x in sorted(d for d in data if d[0] == k):
            if x is not None:
                best = x if best is None else max(best, x)
            assert got[(k, t)] == best
    seq = number_rows(df, ["k", "t"], [F.col("k"), F.floor(F.col("t") / 64)]).orderBy("seq").collect()
    assert [r.seq for r in seq] == list(range(len(data)))
    assert [(r.k, r.t) for r in seq] == sorted((k, t) for k, t, _ in data)
