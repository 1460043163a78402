"""Text quality scores from an additive model over whole-text measurements."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.additive_model import AdditiveModel, fit
from logbrook.llm.inputs import id_and_text

#: What is measured of a text, in this order.
FEATURES = ("log_bytes", "word_length", "capitals", "digits", "white_space", "line_ends", "non_ascii", "sentence_marks",
            "other_marks", "most_common_mark", "distinct_words", "top_word", "repeated_lines", "words_with_marks")

_BYTES = np.arange(256)
_CLASSES = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90), "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "white_space": np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), "line_ends": _BYTES == 10, "non_ascii": _BYTES >= 128,
    "sentence_marks": np.isin(_BYTES, list(b".,;:?'\"()-")),
}
_LETTERS = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_OTHER = ~(_LETTERS | _CLASSES["digits"] | _CLASSES["white_space"] | _CLASSES["sentence_marks"])
_NOT_MARKS = bytes(np.flatnonzero(_LETTERS | _CLASSES["digits"] | _CLASSES["white_space"]).tolist())


def measure(text: str) -> list[float]:
    """The measurements of one whole text; shares are 0 for an empty one."""
    data = text.encode()
    size = max(len(data), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    n_words = max(len(words), 1)
    common = Counter(words)
    marked = data.translate(None, _NOT_MARKS)
    return [float(np.log1p(len(data))), sum(map(len, words)) / n_words,
            *(float(counts[own].sum()) / size for own in _CLASSES.values()),
            float(counts[_OTHER].sum()) / size, float(counts[_OTHER].max()) / size,
            len(common) / n_words, max(common.values(), default=0) / n_words,
            1 - len(set(lines)) / max(len(lines), 1), len(marked) / n_words]


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``features`` for every row."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return id_and_text(docs, id_col, text_col).mapInArrow(measured, "doc_id long, features array<double>")


def learn_quality(features: DataFrame, labels: DataFrame, sample_rows: int = 100_000) -> AdditiveModel:
    """Fit a model to ``labels`` (``doc_id``, ``label`` 0 or 1).

    The fit uses at most ``sample_rows`` labelled documents, about 12 MB, picked
    by a hash of their ids; more rows would not change so few parameters.
    Rows with a null id or a label other than 0 and 1 teach nothing.
    """
    rows = (features.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows).select("features", "label").toArrow())
    table = np.array(rows.column(0).combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit(table, np.array(rows.column(1), np.float64))


def quality_scores(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: class 1 is likelier) for every row."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array(batch.column(1).flatten()).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column(0), pa.array(model.score(table))], ["doc_id", "score"])

    return features.mapInArrow(scored, "doc_id long, score double")
