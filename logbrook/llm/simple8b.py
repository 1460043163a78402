"""Word-aligned integer coding: each 64-bit word holds as many values as fit.

The top four bits of a word select how many values it holds and how wide they
are; the other 60 bits hold the values, the first one lowest.  A word with
selector 15 is an escape: the next word is one raw 64-bit value.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, by selector; each takes 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15


def pack(values: np.ndarray) -> np.ndarray:
    """Unsigned integers to words."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64)
    selector = np.full(n, ESCAPE, np.uint8)
    largest, fitting = int(values.max()), None
    for code in range(len(COUNTS) - 1, -1, -1):  # wider counts overwrite narrower ones
        count = COUNTS[code]
        if count > n:
            break
        if not largest >> 60 // count:
            selector[:n - count + 1] = code
            continue
        # Only where a count fits can a larger one, which has narrower values.
        narrow = values < np.uint64(1 << 60 // count)
        fitting = np.flatnonzero(narrow) if fitting is None else fitting
        fitting = fitting[fitting <= n - count]
        for k in range(count):
            fitting = fitting[narrow[fitting + k]]
        if not len(fitting):
            break
        selector[fitting] = code
    steps = np.array([*COUNTS, 0, 1])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = selector[starts]
    escaped = chosen == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = values[starts[escaped]]
    for code, count in enumerate(COUNTS):
        own = np.flatnonzero(chosen == code)
        for k in range(count if len(own) else 0):
            words[place[own]] |= values[starts[own] + k] << np.uint64(k * (60 // count))
    return words


def layout(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its selector, whether it is a raw value, and the number of values before it."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    at = 0
    for escape in np.flatnonzero(selector == ESCAPE).tolist():
        if escape >= at:  # else it is itself a raw value that looks like an escape
            raw[escape + 1] = True
            at = escape + 2
    counts = np.array([*COUNTS, 0, 0], np.int64)[selector]
    counts[raw] = 1
    return selector, raw, np.cumsum(counts) - counts


def unpack(words: np.ndarray) -> np.ndarray:
    """Words to the values they hold, all words of one selector at a time."""
    words = np.ascontiguousarray(words, np.uint64)
    if not len(words):
        return words
    selector, raw, first = layout(words)
    values = np.empty(int(first[-1]) + (1 if raw[-1] else COUNTS[selector[-1]]), np.uint64)
    values[first[raw]] = words[raw]
    for code, count in enumerate(COUNTS):
        own = np.flatnonzero((selector == code) & ~raw)
        mask = np.uint64((1 << 60 // count) - 1)
        for k in range(count if len(own) else 0):
            values[first[own] + k] = words[own] >> np.uint64(k * (60 // count)) & mask
    return values
