"""Stretches of words that repeat with a period, and texts without the repetitions.

A run is a stretch whose words recur at a distance, its period, and which no
neighbouring word extends.  Seen from the suffixes of a text, two places form a
maximal pair if the words that follow them agree for some length, while the
next words and the words to their left differ.  A maximal pair whose places lie
closer together than it is long overlaps itself: it is a run, and its distance
the period.

Maximal pairs are found bottom-up in the tree of LCP intervals, the groups of
suffixes that share a beginning.  When groups join at some common length, only
places that become neighbours in the text are compared: a place between two
others would give a smaller period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logbrook.llm.inputs import id_and_text

SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

#: Words whose suffixes are ordered at a time, about; a longer text is taken alone.
AT_ONCE = 1_000_000


def _recurring(words: np.ndarray, width: int) -> np.ndarray:
    """Places whose next ``width`` (a power of two) words hash like those of another place."""
    hashes, reach = words.astype(np.uint64), 1
    while reach < width and len(hashes) > reach:
        hashes = (hashes[:-reach] * np.uint64(0x9E3779B97F4A7C15) + hashes[reach:]) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        reach *= 2
    if reach < width:
        return np.empty(0, np.int64)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    return order[np.append(same, False) | np.append(False, same)]


def shared_beginnings(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that agree in at least ``least`` words: both places and the number of words.

    Ranks by the first word are refined to ranks by the first 2, 4, 8 ... words,
    as long as some suffixes share theirs.  The ranks of all steps then tell
    how long two suffixes agree.
    """
    n = len(words)
    _, inverse, counts = np.unique(words, return_inverse=True, return_counts=True)
    ranks = [np.append((np.cumsum(counts) - counts)[inverse], -1).astype(np.int32)]
    open_ = np.flatnonzero(counts[inverse] > 1)
    while len(open_):
        rank, reach = ranks[-1], 1 << len(ranks) - 1
        behind = rank[np.minimum(open_ + reach, n)]
        order = np.lexsort((behind, rank[open_]))
        at, own, behind = open_[order], rank[open_][order], behind[order]
        group = np.append(True, own[1:] != own[:-1])
        fresh = group | np.append(True, behind[1:] != behind[:-1])
        spot = np.arange(len(at))
        first_of_group = np.maximum.accumulate(np.where(group, spot, 0))
        first = np.maximum.accumulate(np.where(fresh, spot, 0))
        refined = rank.copy()
        refined[at] = own + first - first_of_group
        ranks.append(refined)
        alone = fresh & np.append(fresh[1:], True)
        open_ = at[~alone]
    order = np.empty(n, np.int64)
    order[ranks[-1][:n]] = np.arange(n)
    left, right = order[:-1], order[1:]
    near = ranks[min(least.bit_length(), len(ranks)) - 1]  # most neighbours differ early
    close = near[left] == near[right]
    left, right = left[close], right[close]
    agree = np.zeros(len(left), np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        rank = ranks[step]
        agree += (rank[np.minimum(left + agree, n)] == rank[np.minimum(right + agree, n)]).astype(np.int64) << step
    close = agree >= least
    return left[close], right[close], agree[close]


def _overlapping(left: np.ndarray, right: np.ndarray, agree: np.ndarray, times: int) -> np.ndarray:
    """Neighbours of those groups in which some places lie so close that what they share could overlap ``times`` times.

    Most repeated stretches of a text lie far apart; their groups end here.
    """
    starts = np.flatnonzero(np.append(True, left[1:] != right[:-1]))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(left))))
    places = np.concatenate([left[starts], right])
    of_group = np.concatenate([np.arange(len(starts)), group])
    order = np.lexsort((places, of_group))
    gaps = np.diff(places[order])
    gaps[np.diff(of_group[order]) > 0] = np.iinfo(np.int64).max
    nearest = np.minimum.reduceat(gaps, np.searchsorted(of_group[order], np.arange(len(starts))))
    return (nearest <= np.maximum.reduceat(agree, starts) // times)[group]


def find_runs(words: np.ndarray, least_length: int, least_exponent: int) -> np.ndarray:
    """All runs of a word sequence as rows (start, length, period), in ascending order.

    ``words`` are numbers from 0; a run has at least ``least_length`` words and
    ``least_exponent`` (2 or more) periods.
    """
    times = least_exponent - 1  # a pair is shorter than its run by one period
    left, right, agree = shared_beginnings(words, _least_shared(least_length, least_exponent))
    if not len(left):
        return np.empty((0, 3), np.int64)
    close = _overlapping(left, right, agree, times)
    left, right, agree = left[close], right[close], agree[close]
    before = np.append(-1, words[:-1]).tolist()  # the class of a place: the word to its left
    groups: dict[int, list[int]] = {}  # by one of its places, every group's places in text order
    joined: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}

    def group_of(place: int) -> int:
        while place in joined:
            place = joined[place]
        return place

    order = np.argsort(-agree, kind="stable")
    for a, b, common in zip(left[order].tolist(), right[order].tolist(), agree[order].tolist()):
        a, b = group_of(a), group_of(b)
        large, small = groups.pop(a, None) or [a], groups.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        pairs = []
        for k, place in enumerate(small):
            at = bisect_left(large, place)
            if at and (not k or small[k - 1] < large[at - 1]):
                pairs.append((large[at - 1], place))
            if at < len(large) and (k + 1 == len(small) or small[k + 1] > large[at]):
                pairs.append((place, large[at]))
        for first, second in pairs:
            period = second - first
            length = common + period
            if period * times <= common and length >= least_length and before[first] != before[second]:
                # Three groups that join at one length may first show a multiple of the period.
                found[first, length] = min(period, found.get((first, length), period))
        if len(small) * 16 < len(large):
            for place in small:
                insort(large, place)
        else:
            large = sorted(large + small)
        joined[b], groups[a] = a, large
    return np.array(sorted((*key, period) for key, period in found.items()), np.int64).reshape(-1, 3)


def _least_shared(least_length: int, least_exponent: int) -> int:
    return -(-least_length * (least_exponent - 1) // least_exponent)


def runs_of_texts(texts: list[list[bytes]], least_length: int, least_exponent: int) -> dict[int, np.ndarray]:
    """The runs of every text (a list of words) that has any, by its place in ``texts``."""
    def joined(chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers for the words, which texts do not share, a number that occurs once behind every text, and the starts."""
        parts, used = [], 0
        for k in chosen:
            number = {word: used + i for i, word in enumerate(dict.fromkeys(texts[k]))}
            used += len(number) + 1
            parts += [np.fromiter(map(number.__getitem__, texts[k]), np.int64, len(texts[k])), np.array([used - 1])]
        starts = np.cumsum([0, *(len(texts[k]) + 1 for k in chosen)])
        return np.concatenate(parts) if parts else np.empty(0, np.int64), starts

    long_enough = [k for k, words in enumerate(texts) if len(words) >= least_length]
    words, starts = joined(long_enough)
    width = 1 << _least_shared(least_length, least_exponent).bit_length() - 1
    having = np.unique(np.searchsorted(starts, _recurring(words, width), side="right") - 1)
    chosen = [long_enough[k] for k in having.tolist()]
    words, starts = joined(chosen)
    if not chosen:
        return {}
    runs = find_runs(words, least_length, least_exponent)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    ends = np.searchsorted(owner, np.arange(len(chosen) + 1))
    return {k: runs[a:b] for k, a, b in zip(chosen, ends[:-1], ends[1:]) if b > a}


def without_repetitions(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words, keeping only the first period of every run."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, least_length: int = 24, least_exponent: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Runs of words in every document, and its text without their repetitions.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch with smallest period ``period`` that no neighbouring word extends,
    of at least ``least_length`` words and ``least_exponent`` periods (whole
    numbers, the latter 2 or more).  Returns ``doc_id``, ``runs`` in ascending
    order and ``collapsed``: the words joined by single spaces, but for those
    that a run contains after its first period.

    Null and empty texts have no runs and an empty ``collapsed``.  Texts are
    judged one by one, so repeated rows give repeated rows; a null id stays.
    """
    if least_exponent < 2 or least_length < 2:
        raise ValueError("a run has at least two periods and two words")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0

        def decided() -> pa.RecordBatch:
            runs = runs_of_texts(texts, least_length, least_exponent)
            collapsed = [b" ".join(without_repetitions(words, runs[k]) if k in runs else words).decode()
                         for k, words in enumerate(texts)]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in runs[k].tolist()] if k in runs else []
                    for k in range(len(texts))]
            return pa.record_batch([pa.array(ids, pa.int64()), pa.array(rows, _RUNS), pa.array(collapsed, pa.string())],
                                   ["doc_id", "runs", "collapsed"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py().encode().split())
                held += len(texts[-1])
                if held >= AT_ONCE:
                    yield decided()
                    ids, texts, held = [], [], 0
        if ids:
            yield decided()

    return id_and_text(docs, id_col, text_col).mapInArrow(found, SCHEMA)
