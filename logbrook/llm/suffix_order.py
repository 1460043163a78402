"""Suffixes of many short strings in order, by the difference-cover method.

Of every three neighbouring symbols of a string two positions are sampled.
Their symbol triples are sorted and named, and ordering the strings of names
(by the same method) ranks the sampled suffixes.  The others are ordered by
their first symbol and the sampled suffix behind it, and all are merged.  Each
step multiplies the number of symbols that decide by three.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int64).min  # behind the end of a string


def _names(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows by several keys, the first one foremost."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _less(among: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.sort(among), values)


def suffix_places(symbols: np.ndarray, place: np.ndarray, room: np.ndarray, stride: int, steps: int,
                  active: np.ndarray | None = None) -> np.ndarray:
    """For every position, how many suffixes come before its own.

    ``place`` is a position's distance from the start of its text and ``room`` that to
    the end; symbols ``stride`` apart follow one another.  At least the first
    ``3 ** steps`` symbols decide, so suffixes that agree in those lie side by side.
    """
    active = np.arange(len(symbols)) if active is None else active

    def ahead(values: np.ndarray, at: np.ndarray, distance: int) -> np.ndarray:
        return np.where(room[at] > distance, values[np.minimum(at + distance, len(values) - 1)], NONE)

    kind = place[active] // stride % 3
    sampled = active[kind != 0]
    rank = np.full(len(symbols), NONE)
    rank[sampled] = _names(symbols[sampled], ahead(symbols, sampled, stride), ahead(symbols, sampled, 2 * stride))
    if steps > 1:
        rank = suffix_places(rank, place, room, stride * 3, steps - 1, sampled)
    rest, first, second = (active[kind == k] for k in range(3))
    before = np.full(len(symbols), NONE)
    before[sampled] = _less(rank[sampled], rank[sampled])
    for other, keys in ((first, lambda at: (symbols[at], ahead(rank, at, stride))),
                        (second, lambda at: (symbols[at], ahead(symbols, at, stride), ahead(rank, at, 2 * stride)))):
        merged = _names(*keys(np.concatenate([rest, other])))
        of_rest, of_other = merged[:len(rest)], merged[len(rest):]
        before[other] += _less(of_rest, of_other)
        if other is first:
            before[rest] = _less(of_rest, of_rest)
        before[rest] += _less(of_other, of_rest)
    return before
