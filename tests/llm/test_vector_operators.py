"""Vector operators against brute force, on made-up vectors with odd rows among them."""

import math

import numpy as np
import pytest
from logbrook.llm import neighbours
from logbrook.llm.bit_planes import close_pairs
from logbrook.llm.neighbours import nearest
from logbrook.llm.vector_links import vector_links

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, size INT"
ODD = [(900, None, 1, 0), (901, [0.0] * 8, 1, 0), (902, [math.nan] + [1.0] * 7, 1, 0), (903, [None] + [1.0] * 7, 1, 0)]


def rows(n=300):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, n)] + rng.normal(size=(n, 8)) * .12).astype(np.float32)
    vectors[n // 2:n // 2 + 40] = vectors[0]  # copies
    return [(i, v.tolist(), i % 2, 0) for i, v in enumerate(vectors)]


def test_links_equal_all_pairs(spark):
    made = rows()
    vectors, labels = np.array([r[1] for r in made]), np.array([r[2] for r in made])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= .98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(made))
    while (lower := np.minimum(group, np.where(near, group, len(made)).min(1))).tolist() != group.tolist():
        group = lower
    table = spark.createDataFrame([*made, *ODD, (904, made[0][1], None, 0)], SCHEMA)
    found = {r.vec_id: r for r in vector_links(table).collect()}
    for i in range(len(made)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum(), group[i], group[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(900, 905))
    assert vector_links(table.limit(0)).count() == 0


@pytest.mark.parametrize("nodes,block", [(neighbours.SHARD_NODES, neighbours.BLOCK_QUERIES), (60, 7)])
def test_nearest_recall_and_exact_scores(spark, monkeypatch, nodes, block):
    monkeypatch.setattr(neighbours, "SHARD_NODES", nodes)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block)
    made = rows()
    vectors = np.array([r[1] for r in made])
    table = spark.createDataFrame([*made, *ODD], SCHEMA)
    found = nearest(table, table.where("vec_id % 10 = 0"), k=10).collect()
    hits = 0
    for query in range(0, len(made), 10):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert np.allclose([r[2] for r in own], apart[[r[1] for r in own]])
        hits += len({r[1] for r in own} & set(np.lexsort((np.arange(len(made)), apart))[:10].tolist()))
    assert hits >= .95 * len(made)
    assert len({r.query_id for r in found}) == len(made) // 10
    assert nearest(table.limit(0), table.limit(0)).count() == 0
    few = nearest(table.where("vec_id < 3"), table.where("vec_id = 0"))
    assert sorted(r.rank for r in few.collect()) == [1, 2]


def test_bit_planes_find_exactly_the_close_pairs():
    rng = np.random.default_rng(0)
    for radius in (0, 3, 8):
        runs = np.sort(rng.integers(0, 4, 300))
        prints = rng.integers(0, 2**63, 5).astype(np.uint64)[rng.integers(0, 5, 300)]
        for _ in range(4):
            prints ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
        found = {pair for i, j in close_pairs(prints, runs, radius) for pair in zip(i.tolist(), j.tolist())}
        assert found == {(i, j) for i in range(300) for j in range(i + 1, 300)
                         if runs[i] == runs[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
