"""Token counts of a document's sections from the tokens of the whole document.

Encoding each section on its own miscounts: a token may span two sections, and
the text around a word changes its tokens.  So the tokens are those of the whole
document, put together from its chunks, which no token crosses and each of which
is encoded once.  Their characters are laid against those of the sections.  A
token belongs to the section that holds its first character; ``n_shared``
says how many tokens of a section also reach into the next one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logbrook.llm.chunked_tokenizer import CHUNKS, ChunkedTokenizer
from logbrook.llm.inputs import id_and_text

SCHEMA = "doc_id long, section int, start long, length long, n_tokens long, n_shared long"
TYPES = [pa.int64(), pa.int32()] + [pa.int64()] * 4

_loaded: dict[str, "TokenSpans"] = {}


class TokenSpans:
    """Character spans of the tokens of whole texts; each distinct chunk is encoded once."""

    def __init__(self, spec: str, cached_chunks: int = 700_000):
        self.library = ChunkedTokenizer(spec).library
        self.cached_chunks = cached_chunks
        self.spans: dict[str, bytes] = {}

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)

    def __call__(self, text: str) -> np.ndarray:
        """An array of (first character, character after the last), one row per token."""
        chunks = CHUNKS.findall(text)
        new = [chunk for chunk in dict.fromkeys(chunks) if chunk not in self.spans]
        found = self.library.encode_batch(new, add_special_tokens=False)
        known = self.spans
        fresh = {chunk: np.array(x.offsets, "<i4").tobytes() for chunk, x in zip(new, found)}
        if len(known) + len(fresh) <= self.cached_chunks:
            known.update(fresh)
            packed = list(map(known.__getitem__, chunks))
        else:
            packed = [fresh[chunk] if chunk in fresh else known[chunk] for chunk in chunks]
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        tokens = np.fromiter(map(len, packed), np.int64, len(chunks)) // 8
        spans = np.frombuffer(b"".join(packed), "<i4").reshape(-1, 2)
        return spans + np.repeat(np.cumsum(lengths) - lengths, tokens)[:, None]


def section_token_counts(docs: DataFrame, tokenizer_json: str, section_end: str = r"\n", id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Tokens of every section of every document.

    A section runs up to and including a match of ``section_end`` (by default
    a line with its line end), so the sections of a text cover it without
    overlap and their counts add up to the document's.  ``start`` and
    ``length`` are in characters.  A null or empty text has one empty section
    without tokens.  Repeated rows are counted once each, a null id stays null.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = _loaded.setdefault(tokenizer_json, None) or TokenSpans(tokenizer_json)
        _loaded[tokenizer_json] = spans
        ends = re.compile(section_end)
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in TYPES]
            ids = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                starts = np.array([0, *(m.end() for m in ends.finditer(text) if 0 < m.end() < len(text))])
                stops = np.append(starts[1:], len(text))
                token = spans(text)
                own = np.searchsorted(starts, token[:, 0], side="right") - 1
                shared = token[:, 1] > stops[own]
                ids += [doc_id] * len(starts)
                for column, values in zip(columns[1:], (
                        np.arange(len(starts)), starts, stops - starts, np.bincount(own, minlength=len(starts)),
                        np.bincount(own[shared], minlength=len(starts)))):
                    column.append(values)
            if ids:
                values = [ids, *(np.concatenate(c) for c in columns[1:])]
                yield pa.record_batch([pa.array(v, t) for v, t in zip(values, TYPES)],
                                      [field.split()[0] for field in SCHEMA.split(", ")])

    return id_and_text(docs, id_col, text_col).mapInArrow(counted, SCHEMA)
