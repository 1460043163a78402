"""Periodic runs against a search over all periods.  All texts here are made up."""

import hashlib
import random

import pytest
from logbrook.llm import periodic_runs
from logbrook.llm.queries import described_runs


def all_runs(words, least_length, least_exponent):
    found, n = {}, len(words)
    for period in range(1, n // least_exponent + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, least_exponent * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((*stretch, period) for stretch, period in found.items())


def made_up(draw, parts):
    words = []
    for _ in range(parts):
        words += [draw.choice("abc") for _ in range(draw.randint(1, 7))] * draw.randint(1, 12)
        words = words[:len(words) - draw.randint(0, 3)]
    return words


@pytest.mark.parametrize("limits", [(24, 3), (6, 3), (4, 2), (2, 2), (9, 4)])
def test_runs_equal_a_search_over_all_periods(limits):
    draw = random.Random(str(limits))
    for _ in range(150):
        texts = [[w.encode() for w in made_up(draw, draw.randint(0, 5))] for _ in range(4)]
        found = periodic_runs.runs_of_texts(texts, *limits)
        for k, words in enumerate(texts):
            assert [tuple(run) for run in found.get(k, periodic_runs.np.empty((0, 3))).tolist()] == all_runs(words, *limits)


def test_documents_of_every_kind(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "AT_ONCE", 500)
    draw = random.Random(8)
    texts = [None, "", " \t ", "a " * 24, "a " * 23, "x y\x1cz " * 30, " ".join(str(k) for k in range(900)),
             *(draw.choice([" ", "\n", " \t"]).join(made_up(draw, 6)) for _ in range(60)), "la le " * 20_000]
    texts += texts[5:9]
    docs = spark.createDataFrame([(k or None, t, 1, "x") for k, t in enumerate(texts)],
                                 "doc_id LONG, text STRING, runs INT, start STRING").repartition(2)
    rows = {row.doc_id or 0: row for row in described_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words, 24, 3) if len(words) < 5000 else [(0, len(words), 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{a},{b},{c}\n" for a, b, c in runs), kept)]
        assert tuple(rows[k])[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None, *sha)
    assert described_runs(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(docs, least_exponent=1)
