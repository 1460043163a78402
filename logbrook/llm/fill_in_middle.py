"""Documents rearranged for fill-in-the-middle training.

A text is cut at two line ends into prefix, middle and suffix, and the middle is
moved behind the suffix, so that a model learns to fill gaps.

Texts are stored as independent zstandard frames of whole lines with running
counts of the lines before each.  So a cut is found by decompressing the one
frame that holds it, and all other frames pass once, in their new order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.llm.inputs import id_and_text, stored

#: What marks the beginning of prefix, suffix and middle in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes after which a frame ends; a longer line makes a longer frame.
FRAME_BYTES = 65_536

#: Bytes of output that a task holds before it passes them on, about.
HELD_BYTES = 8_000_000

#: ``lines_before`` and ``chars_before`` count what lies before each frame; ``frames`` are its compressed lines.
FRAME_SCHEMA = ("doc_id long, n_lines long, marked boolean, lines_before array<long>, chars_before array<long>, "
                "frames array<binary>")
OUTPUT_SCHEMA = ("doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string, "
                 "output_sha256 string")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
             "array<binary>": pa.list_(pa.binary())}
    fields = [field.split() for field in schema.split(", ")]
    return pa.record_batch([pa.array(column, types[kind]) for column, (_, kind) in zip(zip(*rows), fields)],
                           [name for name, _ in fields])


def _frames(text: bytes, frame_bytes: int) -> Iterator[bytes]:
    """A text in pieces of whole lines, each but the last with at least ``frame_bytes``."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + frame_bytes - 1) + 1 or len(text)
        yield text[start:end]
        start = end


def store_in_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every text as compressed frames of whole lines (see ``FRAME_SCHEMA``), written to the work folder.

    ``marked`` tells whether a text holds one of the marks itself.  A null or empty text has no lines and no frames.
    """
    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            rows = []
            for doc_id, text, marked in zip(*(batch.column(k) for k in range(3))):
                lines, chars, before, frames = 0, 0, ([], []), []
                for piece in _frames(text.as_py().encode(), frame_bytes):
                    before[0].append(lines)
                    before[1].append(chars)
                    frames.append(compressor.compress(piece))
                    lines += piece.count(b"\n") + (not piece.endswith(b"\n"))
                    chars += len(piece.decode())
                rows.append((doc_id.as_py(), lines, marked.as_py(), *before, frames))
            if rows:
                yield _batch(rows, FRAME_SCHEMA)

    texts = id_and_text(docs, id_col, text_col)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    return stored(texts.withColumn("marked", marked).mapInArrow(framed, FRAME_SCHEMA), "frames")


class _Store:
    """One stored text, read by ranges of bytes in its frames."""

    def __init__(self, lines_before: list[int], chars_before: list[int], frames: list[bytes]):
        self.lines_before, self.chars_before, self.frames = lines_before, chars_before, frames
        self.decompressor = zstandard.ZstdDecompressor()
        self.open_frame, self.open_data = -1, b""

    def lines(self, frame: int) -> bytes:
        if frame != self.open_frame:
            self.open_frame, self.open_data = frame, self.decompressor.decompress(self.frames[frame])
        return self.open_data

    def cut(self, line: int) -> tuple[int, int, int]:
        """Where a line begins: frame, byte in the frame, characters before it."""
        if not self.frames:
            return 0, 0, 0
        frame = bisect_right(self.lines_before, line) - 1
        data, at = self.lines(frame), 0
        for _ in range(line - self.lines_before[frame]):
            at = data.find(b"\n", at) + 1 or len(data)
        return frame, at, self.chars_before[frame] + len(data[:at].decode())

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int] | None) -> Iterator[bytes]:
        """The bytes from one cut to another, frame by frame; without an end all that follow."""
        last = end[0] if end else len(self.frames) - 1
        for frame in range(start[0], min(last + 1, len(self.frames))):
            data = self.lines(frame)
            yield data[start[1] if frame == start[0] else 0:end[1] if end and frame == last else len(data)]


def _draw(seed: int, number: int) -> Column:
    """An unsigned 32-bit number drawn for a document: one of the 8-digit groups of a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 1 + 8 * number, 8), 16, 10).cast("long")


def fill_in_middle(frames: DataFrame, seed: int, moved_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange stored texts (``store_in_frames``): prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

    A text of n lines is cut before two lines drawn from 0 to n by ``seed`` and
    ``doc_id``, so a document always gets the same form.  A share of ``moved_percent`` is
    rearranged, and of that ``suffix_first_percent`` as ``spm``; the rest, empty
    texts and those that hold a mark themselves stay ``plain``.  Returns
    ``doc_id``, ``n_lines``, ``form``, ``prefix_chars`` and ``middle_chars`` (null where
    plain), ``output`` and its SHA-256.  Repeated rows give repeated rows; null ids
    share one draw.
    """
    low, high = (_draw(seed, k) % (F.col("n_lines") + 1) for k in (0, 1))
    plain = F.col("marked") | (F.col("n_lines") == 0) | (_draw(seed, 2) % 100 >= moved_percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, n_lines, form, first, second, *held = (column[row].as_py() for column in batch.columns)
                text = _Store(*held)
                begin, a, b = (0, 0, 0), None, None
                if form == "plain":
                    order = [("", begin, None)]
                else:
                    a, b = text.cut(first), text.cut(second)
                    prefix, middle, suffix = (PREFIX, begin, a), (MIDDLE, a, b), (SUFFIX, b, None)
                    order = [prefix, suffix, middle] if form == "psm" else [suffix, prefix, middle]
                digest, pieces = hashlib.sha256(), []
                for mark, start, end in order:
                    for piece in (mark.encode(), *text.between(start, end)):
                        digest.update(piece)
                        pieces.append(piece)
                output = b"".join(pieces).decode()
                rows.append((doc_id, n_lines, form, a and a[2], b and b[2] - a[2], output, digest.hexdigest()))
                size += len(output)
                if size >= HELD_BYTES:
                    yield _batch(rows, OUTPUT_SCHEMA)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, OUTPUT_SCHEMA)

    return frames.select("doc_id", "n_lines", form.alias("form"), F.least(low, high).alias("first"),
                         F.greatest(low, high).alias("second"), "lines_before", "chars_before", "frames"
                         ).mapInArrow(rearranged, OUTPUT_SCHEMA)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, put together again from its output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # nothing stands before the first mark
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
