"""Profile histories, frequent pairs and the search index against plain code.  All rows are made up."""

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from logbrook.functions.text import normalized_words
from logbrook.functions.unicode import fold_text
from logbrook.operators.baskets import frequent_pairs
from logbrook.plans import profiles, search

START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("per_task", [3, 256])
def test_pairs_equal_all_combinations(spark, per_task):
    draw = random.Random(5)
    visits = {k: {f"p{min(int(draw.expovariate(.2)), 40)}" for _ in range(draw.randint(1, 12))} for k in range(200)}
    visits[0] = {f"p{k}" for k in range(3000)}  # a crawler
    visits[1] = set()
    rows = [(k, page) for k, pages in visits.items() for page in (pages or {None})]
    got = frequent_pairs(spark.createDataFrame(rows + rows[:50], "session LONG, page STRING"), ["session"], "page", 1, per_task)
    single = Counter(page for pages in visits.values() for page in pages)
    both = Counter(pair for pages in visits.values()
                   for pair in combinations(sorted(p for p in pages if single[p] * 100 >= len(visits)), 2))
    want = {(*pair, n): (n / 200, n * 200 / (single[pair[0]] * single[pair[1]])) for pair, n in both.items() if n * 100 >= 200}
    found = {(r.first, r.second, r.groups): (r.support, r.lift) for r in got.collect()}
    assert found.keys() == want.keys() and len(want) > 20
    assert all(found[key] == pytest.approx(want[key]) for key in want)


@pytest.mark.parametrize("bucket", [4, 1 << 16])
def test_profile_versions_follow_every_change(spark, monkeypatch, bucket):
    monkeypatch.setattr(profiles, "HISTORY_BUCKET", bucket)
    draw = random.Random(6)
    rows = []
    for partition in range(2):
        for k in range(200):
            key = draw.choice([b"hot"] * 4 + [b"a", b"\xff", b"b"])
            value = draw.choice([None, b"", b"1", b"1", b"2"])
            time = START + dt.timedelta(seconds=k + draw.choice([0, 0, -300, 40]))
            rows.append(("user.profiles", partition, 10 + 3 * k, key, value, time))
    rows.append(("user.profiles", 0, 5, None, b"no key", START))
    want = set()
    for key, partition in {(r[3], r[1]) for r in rows if r[3] is not None}:
        history = sorted(r for r in rows if (r[3], r[1]) == (key, partition))
        latest, last, version = START - dt.timedelta(days=1), None, None
        for _, _, offset, _, value, time in history:
            latest = max(latest, time)
            if value != last and version:
                want.add((*version, latest))
                version = None
            if value != last and value is not None:
                version = (key, partition, offset, value, latest)
            last = value
        if version:
            want.add((*version, None))
    records = spark.createDataFrame(rows + rows[:30], "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
                                                      "timestamp TIMESTAMP")
    got = profiles.profile_versions(records).collect()
    assert len(got) == len(want)
    assert {(bytes(r.key), r.partition, r.first_offset, bytes(r.value), r.valid_from, r.valid_to) for r in got} == want


def test_current_versions_are_the_compacted_profiles(spark, sf_small):
    history = profiles.profile_history(spark, sf_small).where("valid_to is null").collect()
    compacted = {r.key: r.value for r in profiles.compacted_profiles(spark, sf_small).collect()}
    places = defaultdict(set)
    for r in profiles.profile_history(spark, sf_small).collect():
        places[r.key].add(r.partition)
    once = {r.key: r.value for r in history if len(places[r.key]) == 1}
    assert once and all(compacted[key] == value for key, value in once.items())


def test_search_index_counts_words_and_reads_little(spark, tmp_path):
    draw = random.Random(7)
    vocabulary = [*"The the É é STRASSE straße x1 漢字".split(), *(f"w{k:04}" for k in range(3000))]
    texts = ["", " .. ", *(draw.choice([" ", ", ", "--"]).join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(600))]
    texts.append("common " * 5000)
    texts += ["common word"] * 2000
    lines = spark.createDataFrame([("t", k % 3, k, t) for k, t in enumerate(texts)],
                                  "topic STRING, partition INT, offset BIGINT, text STRING")
    path = str(tmp_path / "index")
    search.write_index(lines.select("topic", "partition", "offset", normalized_words(fold_text("text")).alias("words")), path)
    want = {}
    for k, text in enumerate(texts):
        folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())
        words = re.findall(r"\w+", folded)
        for word, n in Counter(words).items():
            want[word, "t", k % 3, k] = (n, words.index(word))
    index = spark.read.parquet(path)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in index.collect()} == want
    assert index.count() == len(want)
    for word in ("w0100", "strasse", "é", "missing"):
        assert {tuple(r)[:4]: tuple(r)[4:] for r in search.look_up(spark, path, word).collect()} == {
            key: found for key, found in want.items() if key[0] == word}
    parts = [group.column(0).statistics for file in (tmp_path / "index").glob("*.parquet")
             for metadata in [pq.ParquetFile(file).metadata] for group in map(metadata.row_group, range(metadata.num_row_groups))]
    assert len(parts) >= 6
    assert sum(part.min <= "w0100" <= part.max for part in parts) <= 2
    assert sum(part.min <= "common" <= part.max for part in parts) >= 2
