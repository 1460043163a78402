"""Hierarchical packing of documents into training sequences of several lengths.

Each document goes to the tier of the shortest context that holds it.  A
longer document fills whole windows of the longest tier, and its tail is
routed like a document of its own.  Tails in the longest tier leave gaps,
which pieces from the shorter tiers fill, the largest that fits first; a piece
is cut when none fits.  What remains in a short tier fills windows of exactly
that tier's length.  Sequences of equal length then form step groups of equal
token counts.

Packing needs no shuffle: each task packs the documents of its own partition
while it encodes them, holds a bounded number of open pieces and leaves at most
one padded sequence at its end.  Step groups run through all tasks: how many
sequences of each length the tasks made tells where each one's numbers begin.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbrook.llm.chunked_tokenizer import shared_tokenizer
from logbrook.llm.inputs import id_and_text, stored

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context int, number long, ids binary")

#: Sequence numbers that each task has to itself.
TASK_BITS = 33

#: Open pieces a task gathers before it packs them, and the ids they may hold.
HELD_PIECES, HELD_IDS = 20_000, 8_000_000


class _Packer:
    """Packs the pieces of one task.  A piece is (length, document number, start)."""

    def __init__(self, tiers: tuple[int, ...], slack: int, task: int):
        self.tiers, self.slack = sorted(tiers), slack
        self.first_id = task << TASK_BITS
        self.sequences = 0
        self.by_tier = dict.fromkeys(self.tiers, 0)
        self.placed: list[tuple] = []
        self.short: list[tuple[int, int, int]] = []  # of all short tiers, by length
        self.tails: list[tuple[int, int, int]] = []

    def add(self, document: int, length: int) -> None:
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            self._close([(longest, document, start)], longest)
            start += longest
        if start < length:
            piece = (length - start, document, start)
            (self.tails if piece[0] > self.tiers[-2] else self.short).append(piece)

    def _close(self, pieces: list[tuple[int, int, int]], context: int) -> None:
        number, offset, sequence = self.by_tier[context], 0, self.first_id + self.sequences
        self.by_tier[context] += 1
        self.sequences += 1
        for length, document, start in pieces:
            self.placed.append((document, start, length, sequence, offset, context, number))
            offset += length

    def _fill(self, pieces: list[tuple[int, int, int]], gap: int) -> None:
        """Fill a gap from the short tiers, up to the slack."""
        while gap > self.slack and self.short:
            at = bisect_right(self.short, (gap, float("inf"))) - 1
            length, document, start = self.short.pop(max(at, 0))
            if length > gap:
                insort(self.short, (length - gap, document, start + gap))
                length = gap
            pieces.append((length, document, start))
            gap -= length

    def pack(self, last: bool) -> None:
        self.short.sort()
        for tail in sorted(self.tails, reverse=True):
            self._fill(pieces := [tail], self.tiers[-1] - tail[0])
            self._close(pieces, self.tiers[-1])
        self.tails = []
        left: list[tuple[int, int, int]] = []
        lower = 0
        for tier in self.tiers[:-1]:
            own = [piece for piece in self.short if lower < piece[0] <= tier]
            left = self._windows(left + own, tier)
            lower = tier
        left = self._windows(left, self.tiers[-1])
        self.short = []
        if left and last:
            self._close(left, self.tiers[-1])
            left = []
        self.short = left

    def _windows(self, pieces: list[tuple[int, int, int]], context: int) -> list[tuple[int, int, int]]:
        """Full windows of one tier; returns the pieces that do not fill another."""
        window, room = [], context
        for length, document, start in pieces:
            while length >= room:
                window.append((room, document, start))
                self._close(window, context)
                length, start = length - room, start + room
                window, room = [], context
            if length:
                window.append((length, document, start))
                room -= length
        return window


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, tiers: tuple[int, ...] = (128, 256, 512, 1024),
                   step_tokens: int = 65_536, slack: int = 8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Encode every document, append ``end_id`` and pack all ids into sequences.

    Returns one row per piece: the ids ``[start, start + length)`` of document
    ``doc_id`` (which has ``doc_tokens`` ids) lie at ``offset`` of sequence
    ``sequence_id``.  ``context`` is the sequence's length after padding and
    ``step_group`` names sequences of one length that make up a step of
    ``step_tokens``; only the last group of each length may be smaller.  ``ids``
    holds the piece as little-endian unsigned 32-bit integers.

    Null and empty texts consist of the end id alone.  Repeated rows are packed
    once each; a null id stays null.  An empty table gives no rows.
    """
    if len(tiers) < 2 or any(step_tokens % tier for tier in tiers):
        raise ValueError("packing needs at least two tiers, each a divisor of step_tokens")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_json)
        end = np.array([end_id], "<u4")
        packer = _Packer(tiers, slack, TaskContext.get().partitionId())
        documents: dict[int, tuple[int | None, np.ndarray]] = {}
        added = held = 0

        def rows() -> pa.RecordBatch:
            placed, packer.placed = packer.placed, []
            document, start, length, sequence, offset, context, number = zip(*placed) if placed else [()] * 7
            ids = [documents[d][1][s:s + n].tobytes() for d, s, n in zip(document, start, length)]
            columns = [[documents[d][0] for d in document], start, length, [len(documents[d][1]) for d in document],
                       sequence, offset, context, number, ids]
            types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            open_documents = {piece[1] for piece in packer.short}
            for d in [d for d in documents if d not in open_documents]:
                del documents[d]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([tokenizer.encode(text.as_py()), end])
                documents[added] = (doc_id, ids)
                packer.add(added, len(ids))
                added, held = added + 1, held + len(ids)
                if len(documents) >= HELD_PIECES or held >= HELD_IDS:
                    packer.pack(last=False)
                    held = 0
                    yield rows()
        packer.pack(last=True)
        yield rows()

    pieces = stored(id_and_text(docs, id_col, text_col).mapInArrow(packed, SCHEMA), "packed").withColumn(
        "task", F.shiftright("sequence_id", TASK_BITS))
    # One row for every task and sequence length.
    made = pieces.groupBy("context", "task").agg((F.max("number") + 1).alias("made"))
    before = made.select("context", "task", (F.sum("made").over(
        Window.partitionBy("context").orderBy("task")) - F.col("made")).alias("before"))
    step = F.floor((F.col("before") + F.col("number")) * F.col("context") / step_tokens)
    tier = F.array_position(F.array(*map(F.lit, sorted(tiers))), F.col("context")) - 1
    return pieces.join(F.broadcast(before), ["context", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "context",
        (step * len(tiers) + tier).alias("step_group"), "ids")
