"""Corpus text operators against libraries and brute force.  All texts here are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from logbrook.llm import licenses, packing, pieces, quality, repeats, simhash, simple8b, token_counts, token_files
from logbrook.llm.additive_model import fit
from logbrook.llm.chunked_tokenizer import ChunkedTokenizer
from logbrook.llm.inputs import read_bytes, tokenizer_file
from tokenizers import Tokenizer

WORDS = "the of report, river's Zürich STONE 42 end.\n漢字 🙂 \t it's café <|endoftext|> \x1c a".split(" ")


def made_up(seed, n, longest=60):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=draw.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    found = [None, "", " ", "x", "a  b\n\n c ", *made_up(1, 30), "long words " * 3000]
    return found + found[5:8]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with the operators' own names must not disturb them.
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)],
                                 "doc_id LONG, text STRING, start INT, ids STRING").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id LONG, text STRING")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_the_library(name):
    tokenizer = ChunkedTokenizer(read_bytes(tokenizer_file(name)).decode())
    spans = token_counts.TokenSpans(read_bytes(tokenizer_file(name)).decode())
    draw = random.Random(3)
    for _ in range(1500):
        text = "".join(draw.choices("ab Z'9.,!\n\t \x1c  é́漢🙂s\r", k=draw.randint(0, 30)))
        assert tokenizer.encode(text).tolist() == tokenizer.whole(text).tolist()
        assert spans(text).tolist() == spans.whole(text).tolist()


def test_word_coding_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 300, 5000):
        values = rng.integers(0, 2**63, n).astype(np.uint64) >> rng.integers(0, 63, n).astype(np.uint64)
        values[:n // 4] = 2**64 - 1  # wider than a word's payload
        assert (simple8b.unpack(simple8b.pack(values)) == values).all()


def test_token_files_give_back_all_ids_in_order(spark, docs, texts, nothing, tmp_path):
    spec = read_bytes(tokenizer_file("word_bpe_49k.json")).decode()
    token_files.write_token_files(docs, str(tmp_path / "f"), spec, end_id=2)
    rows = token_files.read_token_files(spark, str(tmp_path / "f")).orderBy("doc_id").collect()
    tokenizer, start = ChunkedTokenizer(spec), 0
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = [*tokenizer.whole(text or ""), 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(nothing, str(tmp_path / "e"), spec, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_packing_places_every_id_once(docs, texts, nothing):
    spec = read_bytes(tokenizer_file("byte_bpe_50k.json")).decode()
    tokenizer = ChunkedTokenizer(spec)
    ids = [[*tokenizer.whole(text or "").tolist(), 0] for text in texts]
    found, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for row in packing.pack_documents(docs, spec, end_id=0, step_tokens=2048).collect():
        steps[row.context, row.step_group].add(row.sequence_id)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id][row.start:row.start + row.length]
        assert row.doc_tokens == len(ids[row.doc_id])
        found[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for number, own in enumerate(ids):
        assert Counter(k for start, n in found[number] for k in range(start, start + n)) == Counter(range(len(own)))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
    assert len({group for _, group in steps}) == len(steps)
    for context in {context for context, _ in steps}:
        sizes = [len(own) * context for (length, _), own in sorted(steps.items()) if length == context]
        assert all(size == 2048 for size in sizes[:-1]) and sizes[-1] <= 2048
    assert packing.pack_documents(nothing, spec, end_id=0).count() == 0


def test_pieces_equal_the_library(docs, texts, nothing):
    model = read_bytes(tokenizer_file("piece_bpe_32k.model"))
    merger = pieces.PieceMerger(model)
    for row in pieces.encode_pieces(docs, model).collect():
        ids = merger.library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.decoded, row.agreed) == (ids, merger.library.decode(ids), True)
    assert pieces.encode_pieces(nothing, model).count() == 0


def test_section_counts_add_up(docs, texts):
    spec = read_bytes(tokenizer_file("byte_bpe_50k.json")).decode()
    tokenizer, total, length = ChunkedTokenizer(spec), Counter(), Counter()
    for row in token_counts.section_token_counts(docs, spec).collect():
        total[row.doc_id] += row.n_tokens
        length[row.doc_id] += row.length
    for number, text in enumerate(texts):
        assert (total[number], length[number]) == (len(tokenizer.whole(text or "")), len(text or ""))


def slow_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, nothing):
    draw, base = random.Random(5), made_up(9, 4, 300)
    texts = [None, "", "Z z", *base, *base[:2]]
    for text in base * 8:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = [slow_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = simhash.simhash_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    assert simhash.simhash_groups(nothing).count() == 0


def test_repeated_passages_equal_brute_force(spark, nothing):
    draw, length = random.Random(2), 200
    passage = ["".join(draw.choices("abc é", k=500)) for _ in range(4)]
    texts = [None, "", "a" * 700, "ab" * 300, "\0" * 260, "x" * 199]
    for _ in range(40):
        texts.append("".join(p[draw.randint(0, 200):][:draw.randint(100, 500)] if draw.random() < .5 else
                             "".join(draw.choices("defg é", k=draw.randint(0, 300))) for p in draw.choices(passage, k=3)))
    texts += texts[8:11]
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    rows = repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = data[row.doc_id]
        gone = {k + i for k in range(len(own) - length + 1) if seen[own[k:k + length]] > 1 for i in range(length)}
        kept = bytes(b for k, b in enumerate(own) if k not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == sum(k - 1 not in gone for k in gone)
    assert repeats.cut_repeats(nothing, length).count() == 0


def test_a_common_passage_is_not_ordered_in_one_task(spark, monkeypatch):
    draw, length, most = random.Random(8), 200, 20
    common = "".join(draw.choices("abcdefg ", k=500))
    texts = ["".join(draw.choices("abcdefg ", k=300)) + common + "".join(draw.choices("abcdefg ", k=300)) for _ in range(90)]
    texts += [texts[0][:250], "a" * 3000, "y" + "a" * 900]
    ordered = repeats._sorted_stretches

    def watched(batches, length):
        def seen():
            met = Counter()
            for batch in batches:
                met.update(batch.column(0).to_pylist())
                assert max(met.values(), default=0) <= most
                yield batch
        return ordered(seen(), length)

    monkeypatch.setattr(repeats, "_sorted_stretches", watched)
    monkeypatch.setattr(repeats, "SORTED_BYTES", most * 2 * length)
    data = [text.encode() for text in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for row in repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), length).collect():
        own = data[row.doc_id]
        gone = {k + i for k in range(len(own) - length + 1) if seen[own[k:k + length]] > 1 for i in range(length)}
        kept = bytes(b for k, b in enumerate(own) if k not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_a_long_run_of_one_character_is_compared_once(spark, monkeypatch):
    length, most = 200, 20
    # Made up: rules of different length, drawn with one character.
    texts = [chr(97 + k) + "-" * (900 + k) + chr(65 + k) for k in range(12)]
    assert len(repeats.anchors(np.frombuffer(b"-" * 3000, np.uint8), length, 5000)) <= 3000 // length
    neighbours = repeats._equal_neighbours

    def watched(batches, columns):
        def seen():
            met = Counter()
            for batch in batches:
                met.update(zip(*(batch.column(name).to_pylist() for name in ("own_hash", "own_more", "passage"))))
                assert max(met.values(), default=0) <= 1
                yield batch
        return neighbours(seen(), columns)

    monkeypatch.setattr(repeats, "_equal_neighbours", watched)
    monkeypatch.setattr(repeats, "SORTED_BYTES", most * 2 * length)
    rows = repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), length).collect()
    assert {row.doc_id: row.n_removed for row in rows} == {k: 900 + k for k in range(12)}


def test_small_groups_are_ordered_a_few_at_a_time(monkeypatch):
    draw, length, ordered = random.Random(9), 200, []
    starts = repeats.repeated_starts

    def watched(texts, counts, length):
        ordered.append(sum(map(len, texts)))
        return starts(texts, counts, length)

    monkeypatch.setattr(repeats, "repeated_starts", watched)
    rows = [(k // 2, k, 0, 1, draw.randbytes(1000)) for k in range(1600)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], ["anchor", *repeats.OWN, "n", "bytes"])
    assert sum(found.num_rows for found in repeats._sorted_stretches(iter([batch]), length)) == 0
    assert sum(ordered) == 1_600_000 and max(ordered) < 600_000


def test_repeated_rows_are_cut_once_each(spark):
    draw = random.Random(6)
    one, two, other = ("".join(draw.choices("abcdefg ", k=400)) for _ in range(3))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, two), (3, two), (4, other), (5, "x" + one[:250])]
    found = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert Counter((r.doc_id, r.n_removed) for r in found) == Counter(
        [(1, 400), (1, 400), (None, 400), (None, 400), (None, 400), (3, 400), (4, 0), (5, 250)])


def test_a_document_that_stands_several_times_stays_once(spark):
    draw = random.Random(7)
    one, two, three, four = (" ".join("".join(draw.choices("abcdefg", k=6)) for _ in range(80)) for _ in range(4))
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (4, four), (4, one + " end"), (5, four)]
    docs = spark.createDataFrame([(i, text, len(text), 77) for i, text in rows],
                                 "doc_id LONG, text STRING, n_chars LONG, row_key LONG")
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeats):
        docs = stage(spark, docs, "")
        found = Counter((r.doc_id, r.text) for r in docs.collect())
        assert found == Counter([(1, one), (2, two), (None, three), (4, four)])
        assert {r.row_key for r in docs.collect()} == {77}


def test_additive_model_learns_single_and_joint_effects():
    rng = np.random.default_rng(4)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > .7) | ((x[:, 1] > .5) ^ (x[:, 2] > .5))).astype(float)
    model = fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > .5) == y[4000:]).mean() > .95
    assert fit(x[:0], y[:0]).score(x[:2]).tolist() == [.5, .5]


def test_quality_scores_every_row(spark, docs, texts):
    features = quality.text_features(docs)
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))] + [(None, 1), (1, None)], "doc_id LONG, label INT")
    scores = [r.score for r in quality.quality_scores(features, quality.learn_quality(features, labels)).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_license_notices_by_exact_wording(spark):
    texts = ["Some words. Released under the MIT License. More words.", "We discussed a license yesterday.", None,
             "This work is licensed under the GNU General Public License, version 2.",
             "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0."]
    rows = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "MIT"), (3, "GPL-2.0"), (4, "CC-BY-NC-4.0"), (4, "GPL-3.0")]


GNU_HEADER = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED."""
THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""


def licenses_in(text):
    return [found[2] for found in licenses.NoticeFinder(licenses.NOTICES, 0.9)(text)]


def test_a_short_notice_beside_a_mention_of_another_license():
    assert licenses_in("Parts were once published by the Free Software Foundation under the terms of the GNU General Public "
                       "License, either version 3 of the License or any later version. Licensed under CC BY 4.0.") == ["CC-BY-4.0"]


def test_a_changed_word_does_not_stretch_a_notice_over_the_text_before():
    header = GNU_HEADER.format("The program", "General", "3")
    found = licenses.NoticeFinder(licenses.NOTICES, 0.9)("We wrote this some years ago, and much was changed since. " + header)
    assert [(name, start) for start, _, name, _, _ in found] == [("GPL-3.0-or-later", 62)]


@pytest.mark.parametrize("text, license", [
    *((f"This work is licensed under a Creative Commons {name} 4.0 International License.", f"CC-{short}-4.0") for short, name in (
        ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"))),
    (GNU_HEADER.format("This program", "General", "2"), "GPL-2.0-or-later"),
    (GNU_HEADER.format("This program", "General", "3"), "GPL-3.0-or-later"),
    (GNU_HEADER.format("This library", "Lesser General", "2.1"), "LGPL-2.1-or-later"),
    (GNU_HEADER.format("This program", "Affero General", "3"), "AGPL-3.0-or-later"),
    ("This work is licensed under the GNU General Public License, version 2 or later.", "GPL-2.0-or-later"),
    (BSD_TEXT.format(""), "BSD-2-Clause"),
    (BSD_TEXT.format(THIRD_CLAUSE), "BSD-3-Clause"),
])
def test_variants_of_a_license_are_told_apart(text, license):
    assert licenses_in("Some words before. " + text + " Some words after.") == [license]
