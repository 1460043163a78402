"""Bit-sliced Hamming distances: 64 fingerprints are compared by a few word operations.

Sixty-four fingerprints are stored as planes: word p holds bit p of each.
Comparing all of them with one more fingerprint adds up the differing planes
in bitwise counters, one lane per fingerprint.  Once every lane of a block has
passed the radius, the block is abandoned.
"""

from __future__ import annotations

import numpy as np

LANES = 64
ALL = np.uint64(2**64 - 1)
ONE = np.uint64(1)

#: Comparisons of a fingerprint with a block that are under way at once.
AT_ONCE = 500_000


def _beyond(planes: np.ndarray, block: np.ndarray, query: np.ndarray, radius: int) -> np.ndarray:
    """For pairs of block and query: the lanes whose distance is over the radius, as a mask."""
    result = np.full(len(block), ALL)
    digits = [np.zeros(len(block), np.uint64) for _ in range((radius + 1).bit_length())]
    over, alive = np.zeros(len(block), np.uint64), np.arange(len(block))
    for plane in range(64):
        carry = planes[plane, block] ^ (np.uint64(0) - (query >> np.uint64(plane) & ONE))
        for k, digit in enumerate(digits):  # one more where the planes differ
            digits[k], carry = digit ^ carry, digit & carry
        reached = ALL
        for k, digit in enumerate(digits):
            reached = reached & (digit if radius + 1 >> k & 1 else ~digit)
        over |= reached
        if plane % 8 == 7:
            keep = over != ALL
            if not keep.all():
                block, query, over, alive = block[keep], query[keep], over[keep], alive[keep]
                digits = [digit[keep] for digit in digits]
    result[alive] = over
    return result


def close_pairs(fingerprints: np.ndarray, run: np.ndarray, radius: int):
    """Yield arrays (i, j), i < j, of all rows of one run that differ in at most ``radius`` bits.

    ``run`` numbers the runs and ascends.
    """
    n = len(run)
    first = np.searchsorted(run, run, side="left")
    place = np.arange(n) - first
    lane = (place % LANES).astype(np.uint64)
    starts = np.flatnonzero(lane == 0)
    block_of = np.cumsum(lane == 0) - 1
    planes = np.stack([np.bitwise_or.reduceat((fingerprints >> np.uint64(p) & ONE) << lane, starts)
                       for p in range(64)]) if n else np.empty((64, 0), np.uint64)
    held = np.bitwise_or.reduceat(ONE << lane, starts) if n else np.empty(0, np.uint64)
    last_block = block_of[np.searchsorted(run, run, side="right") - 1] if n else block_of
    todo = last_block - block_of + 1  # each row meets its own block and the later ones of its run
    ends = np.cumsum(todo)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + AT_ONCE, side="right")))
        rows = np.repeat(np.arange(row, stop), todo[row:stop])
        before = ends[row:stop] - todo[row:stop] - (ends[row] - todo[row])
        blocks = block_of[rows] + np.arange(len(rows)) - np.repeat(before, todo[row:stop])
        near = ~_beyond(planes, blocks, fingerprints[rows], radius) & held[blocks]
        own = blocks == block_of[rows]
        near[own] &= ALL << lane[rows[own]] << ONE  # later rows only
        hit = np.flatnonzero(near)
        for k in range(LANES):
            found = hit[near[hit] >> np.uint64(k) & ONE != 0]
            if len(found):
                yield rows[found], starts[blocks[found]] + k
        row = stop


def join_sets(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of rows i and j; ``label`` holds each row's smallest known set member."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]
