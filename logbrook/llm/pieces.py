"""SentencePiece encoding by merges, and decoding, for BPE-type vocabularies.

Every pair of neighbouring symbols that spells a piece waits on an agenda, the
best score first and the leftmost first among equals.  Taking a pair merges it
and puts its new neighbours on the agenda.  Merges never cross the start of a
run of spaces, a character that no longer piece holds, or the end of a word
before a mark that no piece joins to a letter.  So texts are cut there and each
distinct chunk is merged once.  Every text's ids are checked against the
sentencepiece library's.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logbrook.llm.inputs import id_and_text

SPACE = "▁"

#: Chunks remembered per Python worker, about 150 bytes each.
CACHED_CHUNKS = 1_000_000

#: Characters of text that a task encodes and decodes at a time.
AT_ONCE = 4_000_000

_loaded: dict[str, "PieceMerger"] = {}


def shared_merger(model: bytes) -> "PieceMerger":
    """One merger per Python worker and model, so that tasks share its cache."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _loaded:
        _loaded[key] = PieceMerger(model)
    return _loaded[key]


class PieceMerger:
    def __init__(self, model: bytes):
        import sentencepiece
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.order = {piece: -lib.get_score(i) for piece, i in self.ids.items()}  # the best score comes first
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        longer = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in longer):
            self.chunks = re.compile("(?s).+")  # merges may cross any place
        elif any("\n" in piece for piece in longer):
            self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            joined = {b for piece in longer for a, b in zip(piece, piece[1:]) if a.isalnum()}
            marks = "".join(mark for mark in ".,;:!?" if mark not in joined)
            more = f"(?:[^{SPACE}\n{marks}]+|(?<![^\\W_])[{marks}])*" if marks else f"[^{SPACE}\n]*"
            self.chunks = re.compile(f"{SPACE}*[^{SPACE}\n]{more}|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk."""
        order, symbols, n = self.order.get, list(chunk), len(chunk)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(rank, i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if (rank := order(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has merged with another neighbour
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                new = pair + symbols[following]
                if (rank := order(new)) is not None:
                    heappush(agenda, (rank, left, new))
            if (previous := before[left]) >= 0:
                new = symbols[previous] + pair
                if (rank := order(new)) is not None:
                    heappush(agenda, (rank, previous, new))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def encode(self, text: str) -> np.ndarray:
        chunks = self.chunks.findall(self.library.normalize(text))
        known = self.known
        try:
            return np.frombuffer(b"".join(map(known.__getitem__, chunks)), "<i4")
        except KeyError:
            fresh = {chunk: np.array(self.merge(chunk), "<i4").tobytes()
                     for chunk in dict.fromkeys(chunks) if chunk not in known}
        if len(known) + len(fresh) <= CACHED_CHUNKS:
            known.update(fresh)
        return np.frombuffer(b"".join([fresh[c] if c in fresh else known[c] for c in chunks]), "<i4")


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the text that the ids give back) for every row.

    The ids come from the merges and are checked against the library's: where
    those differ, ``agreed`` is false and the row carries the library's.  There are no begin or end ids.  A null or
    empty text has no ids.  Repeated rows and null ids stay.  The model needs
    byte pieces, for characters that no piece holds.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = shared_merger(model)

        def rows(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
            merged = [merger.encode(text).tolist() for text in texts]
            expected = merger.library.encode(texts, num_threads=1)
            agreed = [ids == checked for ids, checked in zip(merged, expected)]
            ids = [own if same else checked for own, same, checked in zip(merged, agreed, expected)]
            decoded = merger.library.decode(ids, num_threads=1)
            return pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                                    pa.array(decoded, pa.string()), pa.array(agreed)],
                                   ["doc_id", "ids", "decoded", "agreed"])

        for batch in batches:
            doc_ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held >= AT_ONCE:
                    yield rows(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
            if texts:
                yield rows(doc_ids, texts)

    return id_and_text(docs, id_col, text_col).mapInArrow(
        encoded, "doc_id long, ids array<int>, decoded string, agreed boolean")
