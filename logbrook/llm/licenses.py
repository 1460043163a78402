"""License notices in documents, found by how well known wordings compress them.

A text that mentions licensing is cut to blocks around those mentions.  Each
block is compressed with every known notice as a raw dictionary; the notices
that save bytes are possible.  Their exact wording then decides: a notice
counts when the block holds its words in order, and the differences are
reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame

from logbrook.llm.inputs import id_and_text

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_CLAUSES = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
                "of conditions and the following disclaimer in the documentation and/or other materials provided ")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, version in (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1"),
                                 ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")):
        full = f"GNU {name}General Public License"
        only = f"{short}-{version if '.' in version else version + '.0'}"
        work = f"This work is licensed under the {{{full}, version {version}"
        program = "This program is free software: you can redistribute it and/or modify it under the terms of the "
        yield only, f"{work}}}."
        yield f"{only}-or-later", f"{work} or later}}."
        yield f"{only}-or-later", f"{work}, or any later version}}."
        yield f"{only}-or-later", f"{work}, or (at your option) any later version}}."
        yield only, f"{program}{{{full}}} as published by the {{Free Software Foundation, version {version}}} of the License."
        yield only, f"{program}{{{full} version {version}}} as published by the Free Software Foundation."
        yield f"{only}-or-later", (f"{program}{{{full}}} as published by the Free Software Foundation, either "
                                   f"{{version {version}}} of the License, or (at your option) {{any later version}}.")


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        yield f"CC-{short}-4.0", f"Licensed under {{CC {short} 4.0}}."
        yield f"CC-{short}-4.0", f"This work is licensed under a {{Creative Commons {name} 4.0}} International License."


#: Wordings of common notices, by SPDX license identifier.  Words in braces name the license, its
#: variant or its version: they must stand in a text exactly so.
NOTICES = (
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    ("MIT", _MIT),
    ("MIT-0", _MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                     "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                     "{furnished to do so. THE SOFTWARE IS PROVIDED}"),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    # The first sentence alone does not say which BSD license it is.
    ("LicenseRef-BSD", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CLAUSES + "{with the distribution. THIS SOFTWARE IS PROVIDED}"),
    ("BSD-3-Clause", _BSD + _BSD_CLAUSES + "with the distribution. 3. {Neither the name} of the copyright holder nor the names "
                     "of its contributors may be used to {endorse or promote products} derived from this software without "
                     "specific prior written permission."),
    ("BSD-2-Clause", "Licensed under the {BSD 2-Clause} License."),
    ("BSD-3-Clause", "Licensed under the {BSD 3-Clause} License."),
    *_gnu_notices(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    *_creative_commons_notices(),
    ("CC0-1.0", "This work is dedicated to the public domain under {CC0 1.0}."),
)

MENTION = re.compile(r"licen[cs]e|public domain|permission is hereby|redistribution|endorse|free software", re.I)
WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")

#: Words of context on either side of a mention.
CONTEXT = 60

SCHEMA = "doc_id long, start long, length long, license string, bytes_saved int, differences array<string>"


def _outward(notice: list[str], block: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in both, in order from the start, as far as they outnumber the words between them."""
    pairs, best, length, score, end = [], 0, 0, 0, 0
    for m in SequenceMatcher(None, notice, block, autojunk=False).get_matching_blocks():
        pairs += [(m.a + i, m.b + i) for i in range(m.size)]
        score, end = score + m.size - (m.b - end), m.b + m.size
        if m.size and score >= best:
            best, length = score, len(pairs)
    return pairs[:length]


def aligned(notice: list[str], block: list[str], a: int, b: int, size: int, slack: int) -> list[tuple[int, int]]:
    """Places of equal words around the ``size`` ones that both hold from ``a`` and ``b`` on.

    Only as much of the block is read as the notice is long, and ``slack`` words more on either side.
    """
    before = _outward(notice[:a][::-1], block[max(0, b - a - slack):b][::-1])
    after = _outward(notice[a + size:], block[b + size:b + len(notice) - a + slack])
    return ([(a - 1 - i, b - 1 - j) for i, j in reversed(before)] + [(a + i, b + i) for i in range(size)]
            + [(a + size + i, b + size + j) for i, j in after])


def words_of(text: str) -> list[str]:
    """Lower-case words; version 3.0 is version 3."""
    return [plain_word(word) for word in WORD.findall(text)]


def plain_word(word: str) -> str:
    return word.lower().removesuffix(".0")


class Notice:
    """A known wording: its words and which of them, as (first, after last), must stand exactly so."""

    def __init__(self, license: str, marked: str):
        import zstandard
        self.license, self.words, self.exact = license, [], []
        for k, part in enumerate(re.split("[{}]", marked)):
            first = len(self.words)
            self.words += words_of(part)
            if k % 2:
                self.exact.append((first, len(self.words)))
        self.phrases = [f" {' '.join(self.words[a:b])} " for a, b in self.exact]
        text = re.sub("[{}]", "", marked).encode()
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            text, dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def alignments(self, block: list[str], slack: int) -> Iterator[list[tuple[int, int]]]:
        """Places of equal words in the notice and the block, around each place that names the license."""
        if not self.exact:
            a, b, size = SequenceMatcher(None, self.words, block, autojunk=False).find_longest_match()
            if size:
                yield aligned(self.words, block, a, b, size, slack)
            return
        first, end = self.exact[0]
        for at in range(len(block) - (end - first) + 1):
            if block[at:at + end - first] == self.words[first:end]:
                same = aligned(self.words, block, first, at, end - first, slack)
                place = dict(same)
                if all(i in place and place[i] - i == place[a] - a for a, b in self.exact for i in range(a, b)):
                    yield same


class NoticeFinder:
    def __init__(self, notices: tuple[tuple[str, str], ...], least_match: float):
        import zstandard
        self.least_match = least_match
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices = [Notice(*notice) for notice in notices]

    def blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Words around each mention; blocks that overlap are one."""
        mentions = [m.start() for m in MENTION.finditer(text)]
        if not mentions:
            return
        words, low, high, at = list(WORD.finditer(text)), 0, -1, 0
        for mention in mentions:
            while at < len(words) and words[at].end() <= mention:
                at += 1
            if high >= 0 and at - CONTEXT > high:
                yield words[low:high]
                high = -1
            if high < 0:
                low = max(0, at - CONTEXT)
            high = at + CONTEXT
        yield words[low:high]

    def __call__(self, text: str) -> list[tuple[int, int, str, int, list[str]]]:
        found = []
        for block in self.blocks(text):
            left = [block]
            while left:  # a block may hold several notices
                words = left.pop()
                if words and (best := self._best(text, words)):
                    low, high, *rest = best
                    found.append((words[low].start(), words[high - 1].end() - words[low].start(), *rest))
                    left += [words[:low], words[high:]]
        return sorted(found)

    def _best(self, text: str, words: list[re.Match]):
        block, best = [plain_word(w.group()) for w in words], None
        joined = f" {' '.join(block)} "
        possible = [notice for notice in self.notices if all(phrase in joined for phrase in notice.phrases)]
        if not possible:
            return None
        raw = text[words[0].start():words[-1].end()].encode()
        size = len(self.plain.compress(raw))
        for notice in possible:
            saved = size - len(notice.compressor.compress(raw))
            if saved <= 0:
                continue
            allowed = (1 - self.least_match) * len(notice.words)
            for same in notice.alignments(block, int(allowed)):
                low, high = same[0][1], same[-1][1] + 1
                extra = high - low - len(same)
                if len(same) < self.least_match * len(notice.words) or extra > allowed:
                    continue  # too much is missing, or its words are scattered over other text
                key = (len(same) - extra, saved)
                if best is None or key > best[0]:
                    kept, added = ({pair[side] for pair in same} for side in (0, 1))
                    best = (key, (low, high, notice.license, saved,
                                  [f"-{w}" for i, w in enumerate(notice.words) if i not in kept]
                                  + [f"+{block[i]}" for i in range(low, high) if i not in added]))
        return best and best[1]


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least_match: float = 0.9,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per license notice: where it stands (in characters), which license it names, the bytes
    its wording saved and the words that are missing (``-``) or added (``+``).

    At least ``least_match`` of a notice's words must be there, so notices of under
    ten words must match in full, and words that ``notices`` holds in braces must
    stand there exactly so.  Texts that are null, empty or mention no
    license give no rows.  Repeated rows are reported once each, null ids stay.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, least_match)
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = [pa.int64()] * 3 + [pa.string(), pa.int32(), pa.list_(pa.string())]
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for notice in finder(text.as_py())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names)

    return id_and_text(docs, id_col, text_col).mapInArrow(scanned, SCHEMA)
