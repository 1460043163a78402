"""Normalised words against a Python brute force, and approximate jobs against exact answers."""

import os
import unicodedata

import pyarrow.parquet as pq
from logbrook.plans import access


def normalized_tokens(text):
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())
    out, cur = [], []
    for ch in folded:
        if unicodedata.category(ch)[0] in "LMN":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def notes_texts(sf_dir):
    t = pq.read_table(os.path.join(sf_dir, "topic_records.parquet"),
                      columns=["topic", "partition", "offset", "value"]).to_pylist()
    seen = {}
    for r in t:
        if r["topic"] in ("notes.text_a", "notes.text_b") and r["value"] is not None:
            seen[(r["topic"], r["partition"], r["offset"])] = r["value"].decode("utf-8", "replace")
    return list(seen.values())


def test_distinct_estimates_within_bounds(spark, sf_small, duck):
    exact = dict(((r[0], r[1].replace(tzinfo=None)), r[2]) for r in duck.execute(
        "SELECT vhost, date_trunc('hour', event_time) AS hour, count(DISTINCT client_ip) "
        f"FROM ({access.ACCESS_LOG_PARSE_SQL}) WHERE reason IS NULL GROUP BY ALL").fetchall())
    est = {(r.vhost, r.hour): r.clients_est for r in access.approx_distinct_clients(spark, sf_small).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_percentiles_within_rank_error(spark, sf_small, duck):
    rows = duck.execute(
        f"SELECT vhost, date_trunc('hour', event_time), list(duration_ms ORDER BY duration_ms) FROM "
        f"({access.ACCESS_LOG_PARSE_SQL}) WHERE reason IS NULL GROUP BY ALL").fetchall()
    sorted_durations = {(v, h.replace(tzinfo=None)): d for v, h, d in rows}
    got = access.latency_percentiles_approx(spark, sf_small).collect()
    assert len(got) == len(sorted_durations)
    for r in got:
        d = sorted_durations[(r.vhost, r.hour)]
        n = len(d)
        assert r.requests == n and r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(d) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_cover_the_support(spark, sf_small, duck):
    counts = dict(duck.execute(access.IP_COUNT_SQL).fetchall())
    n = sum(counts.values())
    got = {r.ip: r.cnt_est for r in access.approx_heavy_hitter_ips(spark, sf_small).collect()}
    assert {ip for ip, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[ip] >= 0.009 * n and abs(c - counts[ip]) <= 0.001 * n for ip, c in got.items())
