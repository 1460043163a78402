"""A hierarchical navigable small-world graph in flat neighbour arrays.

Nodes are numbered by falling level, so the nodes of a level are the first
rows of its neighbour array and node 0 is where every search begins.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np


def _distances(vectors: np.ndarray, nodes, query: np.ndarray) -> np.ndarray:
    apart = vectors[nodes] - query
    return np.einsum("ij,ij->i", apart, apart)


def _walk(vectors: np.ndarray, links: np.ndarray, query: np.ndarray, entries: list[tuple[float, int]],
          width: int) -> list[tuple[float, int]]:
    """The ``width`` nearest nodes that a best-first walk over one level finds, nearest first."""
    seen = {node for _, node in entries}
    todo = sorted(entries)
    best = [(-distance, node) for distance, node in todo]
    best.sort()
    while todo:
        distance, node = heappop(todo)
        if len(best) >= width and distance > -best[0][0]:
            break
        new = [x for x in links[node].tolist() if x >= 0 and x not in seen]
        if not new:
            continue
        seen.update(new)
        for x, distance in zip(new, _distances(vectors, new, query).tolist()):
            if len(best) < width:
                heappush(best, (-distance, x))
            elif distance < -best[0][0]:
                heapreplace(best, (-distance, x))
            else:
                continue
            heappush(todo, (distance, x))
    return sorted((-distance, node) for distance, node in best)


def _spread(vectors: np.ndarray, distances: np.ndarray, nodes: np.ndarray, room: int) -> np.ndarray:
    """Up to ``room`` of the nodes (nearest first): those nearer to the centre than to one already
    taken, so that links lead in all directions, then the nearest others."""
    if len(nodes) <= room:
        return nodes
    own = vectors[nodes]
    square = np.einsum("ij,ij->i", own, own)
    between = square[:, None] + square - 2 * own @ own.T
    nearest = np.full(len(nodes), np.inf)
    taken = np.zeros(len(nodes), bool)
    for k in range(len(nodes)):
        if nearest[k] > distances[k]:
            taken[k] = True
            nearest = np.minimum(nearest, between[k])
            if taken.sum() == room:
                break
    others = np.flatnonzero(~taken)[:room - int(taken.sum())]
    return nodes[np.sort(np.concatenate([np.flatnonzero(taken), others]))]


def build(vectors: np.ndarray, degree: int, width: int, seed: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """Graph over the rows of ``vectors``: their order in the graph and a neighbour array per level.

    ``degree`` links a node on every upper level and twice as many on the
    lowest; ``width`` nodes are weighed for them.  Unused places hold -1.
    """
    n = len(vectors)
    random = np.random.default_rng(seed)
    level = np.sort((-np.log(1 - random.random(n)) / np.log(degree)).astype(int))[::-1]
    order = random.permutation(n)
    vectors = vectors[order]
    links = [np.full((int((level >= k).sum()), degree * (1 if k else 2)), -1, np.int32)
             for k in range(int(level[0]) + 1 if n else 0)]
    for node in range(1, n):
        query = vectors[node]
        entries = [(float(_distances(vectors, [0], query)[0]), 0)]
        for k in range(len(links) - 1, -1, -1):
            if k > level[node]:
                entries = _walk(vectors, links[k], query, entries, 1)
                continue
            entries = _walk(vectors, links[k], query, entries, width)
            distances, near = (np.array(x) for x in zip(*entries))
            chosen = _spread(vectors, distances, near, degree)
            links[k][node, :len(chosen)] = chosen
            for other in chosen.tolist():
                row = links[k][other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                    continue
                all_of = np.append(row, node)
                away = _distances(vectors, all_of, vectors[other])
                by_distance = np.argsort(away)
                kept = _spread(vectors, away[by_distance], all_of[by_distance], len(row))
                row[:] = -1
                row[:len(kept)] = kept
    return order, links


def search(vectors: np.ndarray, links: list[np.ndarray], query: np.ndarray, width: int) -> list[tuple[float, int]]:
    """(squared distance, node) of up to ``width`` near nodes, nearest first.  ``vectors`` are in graph order."""
    entries = [(float(_distances(vectors, [0], query)[0]), 0)]
    for level in links[:0:-1]:
        entries = _walk(vectors, level, query, entries, 1)
    return _walk(vectors, links[0], query, entries, width)
